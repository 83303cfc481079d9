"""Report jobs over the marts and the scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.jobs.common import warehouse
from cadence.jobs.monitoring import quality_scorecard
from cadence.plans import reports


def dimension_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean scorecard value per quality dimension with a traffic-light band."""
    return reports.dimension_status(quality_scorecard(spark, tables_dir))


def dimension_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score, tests passed and tests total per quality dimension."""
    return reports.dimension_scores(quality_scorecard(spark, tables_dir))


def metric_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard metrics with PASS or FAIL, failures first."""
    return reports.metric_report(quality_scorecard(spark, tables_dir))


def pass_fail_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing, failing and total scorecard metrics."""
    return reports.pass_fail_totals(quality_scorecard(spark, tables_dir))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each mart, largest first."""
    wh = warehouse(spark, tables_dir).share_tracks()
    return reports.table_row_counts(
        {
            "fct_tracks": wh.plain_fact,
            "dim_artists": wh.dim_artists,
            "dim_genres": wh.dim_genres,
            "dim_countries": wh.dim_countries,
            "dim_labels": wh.dim_labels,
        }
    )


def top_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 (genre, country, year) segments by streams."""
    return reports.top_segments(warehouse(spark, tables_dir).fct_streaming_metrics)


def top_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most streamed tracks."""
    return reports.top_tracks(warehouse(spark, tables_dir).plain_fact)


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks and share per popularity tier."""
    return reports.tier_distribution(warehouse(spark, tables_dir).plain_fact)


def top_genres_by_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 largest genres."""
    return reports.top_genres_by_tracks(warehouse(spark, tables_dir).dim_genres)


def top_artists_by_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 most streamed artists."""
    return reports.top_artists_by_streams(warehouse(spark, tables_dir).dim_artists)


def countries_by_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All countries by track count."""
    return reports.countries_by_tracks(warehouse(spark, tables_dir).dim_countries)


def streams_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten genres with the most streams, from the aggregate fact."""
    return reports.streams_by_genre(warehouse(spark, tables_dir).fct_streaming_metrics)


def streams_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams and tracks per release year 2015..2025."""
    return reports.streams_by_year(warehouse(spark, tables_dir).fct_streaming_metrics)


def streaming_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks, artists and streams by genre, country and year with all subtotals."""
    return reports.streaming_cube(warehouse(spark, tables_dir).plain_fact)


def audio_feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of audio features, popularity and streams."""
    return reports.audio_feature_correlation(warehouse(spark, tables_dir).plain_fact)


def genre_audio_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten genres with the highest mean danceability."""
    return reports.genre_audio_profile(warehouse(spark, tables_dir).plain_fact)
