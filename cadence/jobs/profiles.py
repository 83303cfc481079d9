"""Profiling jobs over the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.jobs.common import tables, warehouse
from cadence.operators.ranking import exact_quantiles_of
from cadence.plans import matching, profiling


def raw_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and blank counts of every raw column."""
    return profiling.raw_null_profile(tables(spark, tables_dir).tracks_raw)


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract files loaded after the date in their name, with the delay."""
    return profiling.late_file_report(tables(spark, tables_dir).tracks_raw)


def approx_distinct_artists_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows and sketch-estimated distinct artist credits per genre."""
    return profiling.approx_distinct_artists_by_genre(tables(spark, tables_dir).tracks_raw)


def approx_stream_quantile_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the 99th percentile of raw stream counts within 0..1e10."""
    return profiling.approx_quantile_check(tables(spark, tables_dir).tracks_raw, "stream_count", 0.99, 0, 1e10)


def stream_count_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated tracks with outlying stream counts for their genre and year."""
    return profiling.stream_count_outliers(warehouse(spark, tables_dir).deduplicated)


#: Raw number columns whose bounds are set from the data.
MEASURES = ["energy", "danceability", "instrumentalness", "tempo", "loudness", "duration_ms", "popularity", "stream_count"]


def measure_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quantiles of every raw measure, to set the bounds of range and distribution checks."""
    quantiles = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    found = exact_quantiles_of(tables(spark, tables_dir).tracks_raw, {c: quantiles for c in MEASURES})
    return found.select("column_name", "quantile", F.col("value_count").alias("non_null_rows"), "value")


def resolve_lookup_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw country and genre value, its rows, and the lookup entry that it stands for."""
    t = tables(spark, tables_dir)
    return matching.resolve_lookup_values(t.tracks_raw, t.country_seed, t.genre_seed)
