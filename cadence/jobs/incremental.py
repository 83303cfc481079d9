"""Jobs that apply new loads to stored state and never read older raw rows again.

Each job keeps its state in the shared warehouse folder, with a log of the days it has
applied. A run takes the raw rows loaded after the last of these days, oldest first and
``LOADS_AT_ONCE`` days in one plan, so a first run over a long history takes a few steps
and a daily run one. Apply a day when its last load has arrived. A run that was stopped
applies its days again with the same result.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import timestamp_lit, utc_date
from cadence.jobs.common import context, output_path, tables
from cadence.plans import incremental
from cadence.plans.staging import stage_tracks
from cadence.sources.bucketed import add_rows, bucketed_table
from cadence.sources.sinks import table_exists, write_run_partition

LOADS_AT_ONCE = 10
KEY_BUCKETS = 64


def apply_new_loads(spark: SparkSession, tables_dir: str, log_path: str, apply: Callable[[DataFrame, list[date]], None]) -> None:
    """Call ``apply(staged rows, load dates)`` for the days after the last one in the log, and log them."""
    ctx = context(spark)
    raw = tables(spark, tables_dir).tracks_raw
    start = lambda day: timestamp_lit(datetime.combine(day, time()))
    if table_exists(spark, log_path):
        last = spark.read.parquet(log_path).agg(F.max("load_date")).first()[0]
        raw = raw.where(F.col("_loaded_at") >= start(last + timedelta(days=1)))
    found = raw.where("_loaded_at is not null").select(utc_date("_loaded_at").alias("day")).distinct().collect()  # a row a day
    days = sorted(r["day"] for r in found)
    for i in range(0, len(days), LOADS_AT_ONCE):
        some = days[i : i + LOADS_AT_ONCE]
        loaded = raw.where((F.col("_loaded_at") >= start(some[0])) & (F.col("_loaded_at") < start(some[-1] + timedelta(days=1))))
        apply(stage_tracks(loaded, ctx.now, ctx.run_id), some)
        spark.createDataFrame([(d,) for d in some], "load_date date").coalesce(1).write.mode("append").parquet(log_path)


LOG_SCHEMA = (
    "load_date date, track_group binary, place string, new struct<{row}>, old struct<{row}>"
).format(row="track_id: string, genre: string, country: string, record_label: string, release_year: int, popularity_score: int, streaming_counts: bigint")


def update_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply new loads to the stored catalogue and return its log of changed tracks."""
    path = output_path(spark, tables_dir, "incremental", "catalogue")
    stored = lambda: spark.read.schema(LOG_SCHEMA).parquet(path)

    def apply(staged: DataFrame, days: list[date]) -> None:
        log = stored() if table_exists(spark, path) else None
        write_run_partition(incremental.catalogue_changes(log, staged, days), path, "load_date")

    apply_new_loads(spark, tables_dir, output_path(spark, tables_dir, "incremental", "catalogue_loads"), apply)
    return stored()


def incremental_warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply new loads to the catalogue; per load date, the genres whose tracks or streams it changed."""
    return incremental.figures_after_loads(update_catalogue(spark, tables_dir), "genre")


LOADS_SCHEMA = "loaded_at timestamp, rows bigint, new_keys bigint, known_keys bigint, repeated_keys bigint"


def cross_load_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the track keys of new loads against those of all earlier loads; one row per load.

    Earlier keys are stored in buckets and joined where they lie: only a load\'s own keys move.
    """
    index_path = output_path(spark, tables_dir, "incremental", "track_keys")
    results = output_path(spark, tables_dir, "incremental", "key_checks")
    name = bucketed_table(spark, index_path, "track_id STRING, first_load TIMESTAMP", "track_id", KEY_BUCKETS)

    def apply(staged: DataFrame, days: list[date]) -> None:
        loads, added = incremental.keys_by_load(staged, spark.table(name))
        write_run_partition(loads.withColumn("load_date", utc_date("loaded_at")), results, "load_date")
        add_rows(added, name, "track_id", KEY_BUCKETS)

    apply_new_loads(spark, tables_dir, output_path(spark, tables_dir, "incremental", "key_loads"), apply)
    return spark.read.schema(LOADS_SCHEMA).parquet(results).drop("load_date")


def quality_after_each_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all data delivered up to each day, from stored counts of each load."""
    loads = cross_load_uniqueness(spark, tables_dir)
    path = output_path(spark, tables_dir, "incremental", "quality_counts")

    def apply(staged: DataFrame, days: list[date]) -> None:
        write_run_partition(incremental.quality_counts(staged), path, "load_date")

    apply_new_loads(spark, tables_dir, output_path(spark, tables_dir, "incremental", "quality_loads"), apply)
    return incremental.quality_after_loads(spark.read.parquet(path), loads)
