"""Jobs that return one warehouse model each, and the comparison of two builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.jobs.common import context, tables, warehouse
from cadence.operators.ranking import approx_percent_rank
from cadence.plans import intermediate, marts, matching, staging
from cadence.plans.comparison import compare_builds, without_latest_day
from cadence.plans.warehouse import TrackWarehouse


def stage_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged raw rows: key, trimmed text, parsed date, typed measures, tiers."""
    return warehouse(spark, tables_dir).staged


def staged_tier_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity, tempo and energy labels of every named raw row."""
    return staging.staged_tier_labels(warehouse(spark, tables_dir).raw)


def dedup_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One staged row per normalised (name, artist, album), the most popular."""
    return warehouse(spark, tables_dir).deduplicated


def genre_relative_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deduplicated track against its genre's mean popularity."""
    dedup = warehouse(spark, tables_dir).deduplicated_shared
    return intermediate.with_genre_statistics(dedup).select(
        "track_id", "genre", "genre_avg_popularity", "genre_avg_streams", "genre_track_count",
        "relative_popularity",
    )


def genre_popularity_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact percent rank of popularity within genre, and the genre-hit flag."""
    dedup = warehouse(spark, tables_dir).deduplicated_shared
    return intermediate.with_genre_percentile(dedup).select(
        "track_id", "genre", "popularity_percentile_in_genre", "is_genre_hit"
    )


def global_stream_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact percent rank of stream counts over all deduplicated tracks."""
    dedup = warehouse(spark, tables_dir).deduplicated_shared
    return intermediate.with_stream_percentile(dedup).select("track_id", "streaming_percentile")


def approx_streaming_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based global percent rank of stream counts, no shuffle of the rows."""
    dedup = warehouse(spark, tables_dir).deduplicated_shared.select("track_id", "streaming_counts")
    return approx_percent_rank(dedup, "streaming_counts", out="approx_percentile").select(
        "track_id", "approx_percentile"
    )


def enriched_tier_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream tier, decade, audio profile, loudness, danceability and valence labels."""
    return intermediate.enriched_tier_labels(warehouse(spark, tables_dir).deduplicated)


def enrich_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated tracks with genre statistics, percent ranks and labels."""
    return warehouse(spark, tables_dir).enriched


def artist_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individual artist names split out of each track's credit."""
    return warehouse(spark, tables_dir).credits


def artist_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per case-insensitive artist name."""
    return warehouse(spark, tables_dir).artist_profile


def duplicate_group_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of staged rows merged by deduplication, with the kept track."""
    wh = warehouse(spark, tables_dir)
    return intermediate.duplicate_group_audit(wh.staged, wh.deduplicated)


def dim_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist dimension."""
    return warehouse(spark, tables_dir).dim_artists


def dim_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre dimension."""
    return warehouse(spark, tables_dir).dim_genres


def dim_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country dimension."""
    return warehouse(spark, tables_dir).dim_countries


def dim_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record-label dimension."""
    return warehouse(spark, tables_dir).dim_labels


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month calendar dimension, 2015-01 to 2025-12."""
    return warehouse(spark, tables_dir).dim_date


def fct_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track fact with dimension keys (published columns)."""
    fact = warehouse(spark, tables_dir).plain_fact
    return fact.select(*marts.FACT_COLUMNS, "updated_at")


def fct_streaming_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate fact by genre, country and release year."""
    return warehouse(spark, tables_dir).fct_streaming_metrics


def track_artist_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks linked to their credited artists, with each artist's share of the streams."""
    return matching.track_artist_bridge(warehouse(spark, tables_dir).deduplicated)


def missed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks that only white space, Unicode form or case kept apart, with the one to keep."""
    return matching.missed_duplicates(warehouse(spark, tables_dir).deduplicated_shared)


COMPARED = [
    "genre", "country", "record_label", "release_year", "release_month", "popularity_score", "streaming_counts",
]


def compare_daily_builds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The track fact of all raw rows against that without the latest day's loads, column by column.

    Rows without a load time are in both. The fact takes the compared columns from the
    deduplicated tracks as they are, so no ranks or tiers are computed.
    """
    t = tables(spark, tables_dir)
    before, after = (
        TrackWarehouse(rows, t.country_seed, context(spark)).deduplicated for rows in (without_latest_day(t.tracks_raw), t.tracks_raw)
    )
    return compare_builds(before, after, "track_id", COMPARED)
