"""Streams that follow alerts and freshness from their start to their end.

Each micro-batch adds what it brings to a small stored table: the logged ratios, or the load
times of the files. An episode (an alert, a stretch without loads) is a row that follows
from this table, so it is reported once when it opens, and the same row is completed when it
closes. Batches that are replayed and files that are delivered twice add nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence.config import QualityThresholds
from cadence.functions import timestamp_lit
from cadence.plans.history import metric_history_dedup
from cadence.sources.sinks import table_exists
from cadence.sources.tables import SCHEMAS
from cadence.streaming.extracts import read_extract_stream


def _start(stream: DataFrame, root: str, checkpoint: str, keep: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Store ``keep(batch)`` for each micro-batch; a batch that runs again replaces its own part."""

    def write(batch: DataFrame, batch_id: int) -> None:
        keep(batch).write.mode("overwrite").parquet(f"{root}/stream={stream_id}/batch={batch_id}")

    # Parts of a stream that starts anew, with another checkpoint, lie beside those of the first.
    stream_id = checkpoint.rstrip("/").rsplit("/", 1)[-1]
    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_alert_log(spark: SparkSession, landing_dir: str, root: str, checkpoint: str, files_per_batch: int = 50) -> StreamingQuery:
    """Start collecting the ratios of arriving metric-log files under ``root``."""
    stream = read_extract_stream(spark, landing_dir, SCHEMAS["metric_log"], files_per_batch)
    return _start(stream, root, checkpoint, lambda batch: batch.where(F.col("metric_name").contains("ratio")))


def alert_episodes(log: DataFrame, thresholds: QualityThresholds = QualityThresholds()) -> DataFrame:
    """Each alert of a logged ratio, from the first run in alert to the next run that is not.

    Of a run that was logged several times the latest attempt counts. Runs are taken by time
    and id; one that did not log the metric changes nothing. ``closed_at`` is NULL while the
    alert is open.
    """
    is_duplicates = F.col("metric_name") == "duplicate_ratio"
    v = F.col("metric_value")
    alert = F.when(is_duplicates, v > F.lit(thresholds.alert_duplicate_ratio)).otherwise(v < F.lit(thresholds.alert_low_ratio))
    runs = metric_history_dedup(log).where(
        F.col("run_timestamp").isNotNull() & v.isNotNull() & F.col("metric_name").contains("ratio")
    ).select("metric_name", "run_timestamp", "run_id", "metric_value", alert.alias("alert"))
    # A metric has one row for each run of the monitor.
    in_order = Window.partitionBy("metric_name").orderBy("run_timestamp", "run_id")
    quiet = F.sum(F.when(~F.col("alert"), 1).otherwise(0)).over(in_order)
    # A quiet run ends the episode of the alerts before it.
    episodes = runs.select("*", F.when(F.col("alert"), quiet).otherwise(quiet - 1).alias("episode"))
    bad = lambda c: F.when(F.col("alert"), F.col(c))
    found = episodes.groupBy("metric_name", "episode").agg(
        F.min(bad("run_timestamp")).alias("opened_at"), F.max(F.when(~F.col("alert"), F.col("run_timestamp"))).alias("closed_at"),
        F.count_if("alert").alias("alert_runs"), F.min(bad("metric_value")).alias("least"), F.max(bad("metric_value")).alias("most"),
    )
    worst = F.when(is_duplicates, F.col("most")).otherwise(F.col("least"))
    return found.where("alert_runs > 0").select("metric_name", "opened_at", "closed_at", "alert_runs", worst.alias("worst_value"))


def read_alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """The alerts after all batches so far."""
    schema = SCHEMAS["metric_log"]
    stored = spark.read.schema(schema).parquet(root) if table_exists(spark, root) else spark.createDataFrame([], schema)
    return alert_episodes(stored.select(*schema.names))


def start_load_times(spark: SparkSession, landing_dir: str, root: str, checkpoint: str, files_per_batch: int = 50) -> StreamingQuery:
    """Start collecting the load times of arriving extracts under ``root``."""
    stream = read_extract_stream(spark, landing_dir, files_per_batch=files_per_batch)
    return _start(stream, root, checkpoint, lambda batch: batch.where("_loaded_at is not null").select("_loaded_at").distinct())


def freshness_breaches(loads: DataFrame, now: datetime, sla_hours: int = 24) -> DataFrame:
    """Each stretch of more than ``sla_hours`` without a load, up to ``now``.

    ``restored_at`` is the load that ended it, NULL if none did yet.
    """
    times = loads.where(F.col("_loaded_at") <= timestamp_lit(now)).select(F.col("_loaded_at").alias("last_load")).distinct()
    # One row for each load.
    following = F.lead("last_load").over(Window.orderBy("last_load"))
    ended = F.coalesce("restored_at", timestamp_lit(now))
    stale = times.select(
        "last_load", (F.col("last_load") + F.lit(timedelta(hours=sla_hours))).alias("stale_from"), following.alias("restored_at")
    )
    hours = (F.unix_micros(ended) - F.unix_micros("stale_from")) / F.lit(3.6e9)
    return stale.where(ended > F.col("stale_from")).select("*", hours.alias("hours_stale"))


def read_freshness_breaches(spark: SparkSession, root: str, now: datetime) -> DataFrame:
    """The breaches after all batches so far."""
    schema = "_loaded_at timestamp"
    stored = spark.read.schema(schema).parquet(root) if table_exists(spark, root) else spark.createDataFrame([], schema)
    return freshness_breaches(stored, now)
