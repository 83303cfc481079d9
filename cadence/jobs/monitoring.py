"""Jobs of the quality monitor: scorecard, monitor metrics, SLA, alerts and history logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.jobs.checks import failure_summary as stored_failure_summary
from cadence.jobs.common import context, output_path, tables, warehouse
from cadence.plans import history, quality
from cadence.sources.sinks import append_run


def quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirteen-metric scorecard of the track fact over six quality dimensions."""
    wh = warehouse(spark, tables_dir).share_tracks()
    ctx = context(spark)
    return quality.quality_scorecard(wh.plain_fact, wh.dim_genres, wh.dim_countries, ctx.now, ctx.run_id)


def monitor_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten monitor metrics of the track fact with thresholds and verdicts."""
    return quality.monitor_metrics(warehouse(spark, tables_dir).plain_fact)


def sla_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest processing time of the fact, hours since it, and the 24-hour SLA verdict."""
    return quality.sla_status(warehouse(spark, tables_dir).plain_fact, context(spark).now)


def evaluate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts from failing checks, an SLA miss and out-of-line monitor ratios."""
    summary = stored_failure_summary(spark, tables_dir)
    fact = warehouse(spark, tables_dir).share_tracks().plain_fact
    return quality.evaluate_alerts(
        summary, quality.sla_status(fact, context(spark).now), quality.monitor_metrics(fact)
    )


def metric_history_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metric history with one row per run and metric, from the latest attempt."""
    return history.metric_history_dedup(tables(spark, tables_dir).metric_log)


def metric_history_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean, range and pass share of every logged metric, retries counted once."""
    return history.metric_history_trend(metric_history_dedup(spark, tables_dir))


def metric_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged monitor metrics far from the mean of their previous runs."""
    return history.metric_anomalies(metric_history_dedup(spark, tables_dir))


def sla_compliance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SLA runs, met, missed, unfinished and lateness per scheduled job."""
    return history.sla_compliance_summary(tables(spark, tables_dir).sla_log)


def append_metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add this run's monitor metrics to the run-partitioned metric history.

    The history store is partitioned by run_id; a run replaces only its own
    partition, so a retry never duplicates rows or touches other runs.
    """
    ctx = context(spark)
    return append_run(
        tables(spark, tables_dir).metric_log,
        history.append_metric_rows(monitor_metrics(spark, tables_dir), ctx.run_id, ctx.now),
        output_path(spark, tables_dir, "history", "metric_log"), ["run_id"], "metric_name",
    )


def append_sla_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add this build's SLA verdict to the SLA log, one row per run id."""
    ctx = context(spark)
    pipeline = "track_catalogue_daily"
    log = append_run(
        tables(spark, tables_dir).sla_log,
        history.sla_log_row(sla_status(spark, tables_dir), ctx.run_id, ctx.now, pipeline),
        output_path(spark, tables_dir, "history", "sla_log"), ["dag_run_id", "pipeline_name"], "pipeline_name",
    )
    # The monitor logs a verdict of its own under the same run id.
    other = (F.col("dag_run_id") == ctx.run_id) & (F.col("pipeline_name") != pipeline)
    return log.where(~F.coalesce(other, F.lit(False)))
