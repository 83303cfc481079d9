"""The scheduled jobs: the daily build, the monitor, and the check suite that both run.

* ``daily_warehouse_build``: raw extracts to staged, deduplicated and enriched
  tracks, five dimensions, two facts and the scorecard, each written once into a
  new release; the whole declared suite is evaluated, raw failures are stored, the
  gate is decided and the release published. A failed gate keeps the scorecard
  published before.
* ``quality_monitor_run``: reads the track fact that the last build published;
  monitor metrics and SLA status are appended to their run-partitioned logs,
  failures of the catalog checks stored, and alerts returned with samples.
* ``monitor_scorecard_refresh``: runs the whole suite on the published warehouse
  and then replaces its scorecard.

Models that several later steps read are written once and read back, which cuts
their lineage: a lost executor costs a re-read of stored files, not a
recomputation from the raw extracts. Models that do not need each other are
written side by side, so that one model's last tasks do not leave the cluster idle.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.jobs.common import context, output_path, tables, warehouse
from cadence.operators.suite import checks_from_catalog, failing_rows, run_checks, suite_failures
from cadence.plans import history, quality
from cadence.plans.comparison import compare_checks, without_latest_day
from cadence.plans.suite import declared_suite, warehouse_suite
from cadence.plans.warehouse import TrackWarehouse
from cadence.sources.releases import Release, current_tables, register_tables, row_counts
from cadence.sources.sinks import append_run, publish_table, store_failures, write_run_partition

#: Models by the step in which they can be written: each needs earlier steps only.
BUILD_STEPS = [
    ["raw_tracks", "staged"],
    ["deduplicated"],
    ["enriched", "artist_profile"],
    ["fct_tracks", "dim_artists", "dim_genres", "dim_countries", "dim_labels", "dim_date"],
    ["fct_streaming_metrics", "dq_metrics_summary"],
]


def _scorecard(wh: TrackWarehouse) -> DataFrame:
    return quality.quality_scorecard(wh.fct_tracks, wh.dim_genres, wh.dim_countries, wh.ctx.now, wh.ctx.run_id)


def materialize(wh: TrackWarehouse, write: Callable[[DataFrame, str], DataFrame]) -> dict[str, DataFrame]:
    """Write every model once with ``write(rows, name)`` and return the stored copies, raw rows included."""
    own = {"raw_tracks": lambda: wh.raw, "dq_metrics_summary": lambda: _scorecard(wh)}
    stored: dict[str, DataFrame] = {}
    with ThreadPoolExecutor(max(map(len, BUILD_STEPS))) as pool:
        for step in BUILD_STEPS:
            models = [own[name]() if name in own else getattr(wh, name) for name in step]
            stored |= zip(step, pool.map(write, models, step))
            wh.replace(**{name: stored[name] for name in step if name not in own})
            # Spark frees the shuffle files of a finished step once the driver drops its plans.
            del models
            wh.spark._jvm.System.gc()
    return stored | {"tracks_raw": wh.raw}


def build_folder(spark: SparkSession, tables_dir: str) -> Callable[[DataFrame, str], DataFrame]:
    """A writer of models that are read by this run only; the next build replaces them.

    Raw rows are not copied, but read from the delivered table.
    """
    return lambda df, name: df if name == "raw_tracks" else publish_table(df, output_path(spark, tables_dir, "build", name))


def warehouse_root(spark: SparkSession, tables_dir: str) -> str:
    """Where the releases of the warehouse over ``tables_dir`` are."""
    return output_path(spark, tables_dir, "warehouse", "").rstrip("/")


def release_warehouse(wh: TrackWarehouse, root: str) -> str:
    """Build all tables from the rows of ``wh`` and publish them together at ``root``; returns the release's id.

    If a table fails, the error is raised and readers keep what was published before.
    """
    release = Release(wh.spark, root)
    materialize(wh, release.write)
    release.publish()
    return release.id


#: Published tables that are queryable by name.
PUBLISHED = [
    "raw_tracks", "dim_artists", "dim_genres", "dim_countries", "dim_labels", "dim_date",
    "fct_tracks", "fct_streaming_metrics", "dq_metrics_summary",
]


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of ``PUBLISHED`` as the newest release at ``root`` has them, also as views of these names."""
    current = current_tables(spark, root)
    tables = {name: current[name] for name in PUBLISHED if name in current}
    register_tables(tables)
    return tables


def publish_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the raw table and every mart together; report the row counts that readers see."""
    root = warehouse_root(spark, tables_dir)
    release_warehouse(warehouse(spark, tables_dir), root)
    return row_counts(published_tables(spark, root))


def row_limit(spark: SparkSession) -> int | None:
    """Most rows that the staged and deduplicated tables may have: ``cadence.max_rows``, or any number."""
    limit = spark.conf.get("cadence.max_rows", None)
    return int(limit) if limit else None


def full_check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All declared checks over raw, staged, intermediate, mart and scorecard layers."""
    wh = warehouse(spark, tables_dir)
    built = materialize(wh, build_folder(spark, tables_dir))
    return run_checks(spark, built, warehouse_suite(row_limit(spark)), wh.ctx.now)


#: Built models under the names that the suite catalog gives them.
CATALOG_NAMES = {
    "stage_tracks": "staged", "dedup_tracks": "deduplicated", "enrich_tracks": "enriched",
    "quality_scorecard": "dq_metrics_summary",
}


def catalog_models(built: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Stored models under their own names and those of the suite catalog."""
    return {"tracks_raw": built["raw_tracks"]} | built | {name: built[model] for name, model in CATALOG_NAMES.items()}


def store_suite_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store what each check of the suite catalog found wrong in any layer, replacing all earlier rows."""
    wh = warehouse(spark, tables_dir)
    models = catalog_models(materialize(wh, build_folder(spark, tables_dir)))
    suite = declared_suite(tables(spark, tables_dir).suite_catalog)
    found = suite_failures(spark, models, suite, wh.ctx.now)
    return store_failures(found, output_path(spark, tables_dir, "failures", "suite"))


def refresh_scorecard(wh: TrackWarehouse, catalog: DataFrame, root: str) -> DataFrame:
    """Build the warehouse under ``root`` and let the gate decide on its scorecard.

    The raw table and the marts are always replaced. The scorecard is replaced only if no
    check of ``catalog`` with severity ``error`` fails on the raw rows; most rows allowed
    are not checked, so growth alone fails no run. Returns the scorecard published then,
    without rows if no run has passed yet.
    """
    release = Release(wh.spark, root)
    materialize(wh, release.write)
    checks = [
        replace(c, max_value=None) if c.check_type == "row_count_between" else c
        for c in checks_from_catalog(catalog, "tracks_raw")
    ]
    verdict = quality.quality_gate(run_checks(wh.spark, {"tracks_raw": wh.raw}, checks, wh.ctx.now)).first()
    release.publish(held_back=set() if verdict["gate"] == "pass" else {"dq_metrics_summary"})
    current = current_tables(wh.spark, root)
    return current.get("dq_metrics_summary", _scorecard(wh).where(F.lit(False)))


def daily_warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, check, gate and publish the warehouse; one summary row per step output."""
    wh = warehouse(spark, tables_dir)
    root = warehouse_root(spark, tables_dir)
    release = Release(spark, root)
    built = materialize(wh, release.write)
    results = publish_table(
        run_checks(spark, built, warehouse_suite(row_limit(spark)), wh.ctx.now),
        output_path(spark, tables_dir, "build", "check_results"),
        "check_results",
    )
    catalog = checks_from_catalog(tables(spark, tables_dir).check_catalog, "tracks_raw")
    store_failures(
        failing_rows(wh.raw, catalog, source_col="_source_file"),
        output_path(spark, tables_dir, "failures", "raw_checks"),
    )
    gate = quality.quality_gate(results).first()
    release.publish(held_back=set() if gate["gate"] == "pass" else {"dq_metrics_summary"})
    counts = row_counts(published_tables(spark, root))
    summary = counts.select(
        F.lit("publish").alias("step"), "table_name", "row_count", F.lit("written").alias("status")
    )
    gate_row = spark.createDataFrame(
        [("gate", "check_results", int(gate["checks"]), str(gate["gate"]))],
        "step string, table_name string, row_count bigint, status string",
    )
    return summary.unionByName(gate_row)


def quality_monitor_run(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    """Four-hourly monitor: metrics and SLA to their logs, checks, alerts with samples of failing values.

    Reads the track fact of the newest release at ``published`` (by default that of
    ``daily_warehouse_build``) and fails if there is none.
    """
    ctx = context(spark)
    t = tables(spark, tables_dir)
    fact = current_tables(spark, published or warehouse_root(spark, tables_dir))["fct_tracks"]
    metrics = quality.monitor_metrics(fact)
    sla = quality.sla_status(fact, ctx.now)

    logged = append_run(
        t.metric_log, history.append_metric_rows(metrics, ctx.run_id, ctx.now),
        output_path(spark, tables_dir, "history", "metric_log"), ["run_id"], "metric_name",
    ).where(F.col("run_id") == ctx.run_id)
    append_run(
        t.sla_log, history.sla_log_row(sla, ctx.run_id, ctx.now, "quality_monitor"),
        output_path(spark, tables_dir, "history", "sla_log"), ["dag_run_id", "pipeline_name"], "pipeline_name",
    )

    catalog = checks_from_catalog(t.check_catalog, "tracks_raw")
    stored = store_failures(
        failing_rows(t.tracks_raw, catalog, source_col="_source_file"),
        output_path(spark, tables_dir, "failures", "raw_checks"),
    )
    summary = quality.failure_summary(stored, t.check_catalog)
    alerts = quality.evaluate_alerts(summary, sla, logged.select("metric_name", "metric_value"))
    return quality.with_samples(alerts, quality.failure_samples(stored))


def _log_results(results: DataFrame, path: str, run_id: str) -> DataFrame:
    """Add a run's check results to the history at ``path``, replacing those of the same run, and return them."""
    write_run_partition(results.withColumn("run_id", F.lit(run_id)), path, "run_id")
    return results.sparkSession.read.schema(results.schema.add("run_id", "string")).parquet(path).where(F.col("run_id") == run_id)


def monitor_scorecard_refresh(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    """Run the whole declared suite on the published warehouse, then replace its scorecard and return that.

    No mart is built anew. Check results go to the history, what failing checks found is
    stored in place of earlier failures, and the scorecard is refreshed whatever they found.
    """
    ctx = context(spark)
    root = published or warehouse_root(spark, tables_dir)
    current = current_tables(spark, root)
    models = catalog_models(current)
    suite = declared_suite(tables(spark, tables_dir).suite_catalog)
    results = _log_results(run_checks(spark, models, suite, ctx.now), f"{root}/check_results", ctx.run_id)
    failing = {r["check_id"] for r in results.where("failures > 0").select("check_id").collect()}  # a row a check at most
    if failing:
        found = suite_failures(spark, models, [c for c in suite if c.check_id in failing], ctx.now)
        store_failures(found, f"{root}/failures")
    release = Release(spark, root)
    release.write(
        quality.quality_scorecard(current["fct_tracks"], current["dim_genres"], current["dim_countries"], ctx.now, ctx.run_id),
        "dq_metrics_summary",
    )
    release.publish()
    return current_tables(spark, root)["dq_metrics_summary"]


def check_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the latest day's loads changed in the results of the declared suite, check by check.

    The suite runs on the warehouse without and with these loads. Both runs' results are
    kept in the test history, where a repeated run replaces its own. The models of the first
    are replaced by those of the second, so that only one build takes room at a time.
    """
    t = tables(spark, tables_dir)
    suite = declared_suite(t.suite_catalog)
    history = output_path(spark, tables_dir, "history", "check_results")
    runs = []
    for name, rows in zip(("before", "after"), (without_latest_day(t.tracks_raw), t.tracks_raw)):
        wh = TrackWarehouse(rows, t.country_seed, context(spark))
        built = materialize(wh, build_folder(spark, tables_dir))
        runs.append(_log_results(run_checks(spark, catalog_models(built), suite, wh.ctx.now), history, f"{wh.ctx.run_id}-{name}"))
    return compare_checks(*runs)
