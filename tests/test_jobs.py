"""Jobs without a SQL statement: approximations, outliers, samples, writers and the scheduled jobs."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from cadence.jobs import checks, models, monitoring, profiles, scheduled
from cadence.jobs.common import warehouse
from cadence.plans import profiling
from tests.rows import raw_rows


def test_approx_quantile_within_stated_rank_error(spark, data_root):
    sf = f"{data_root}/sf0.01"
    got = profiles.approx_stream_quantile_check(spark, sf).first()
    values = np.sort(np.array([r.stream_count for r in spark.read.parquet(f"{sf}/tracks_raw.parquet").select("stream_count").collect() if r.stream_count is not None]))
    m = len(values)
    assert got.value_count == m
    at_or_below = int(np.searchsorted(values, got.estimate, side="right"))
    assert abs(at_or_below - 0.99 * m) <= 0.001 * m + 1
    assert got.passed == (0 <= got.estimate <= 1e10)


def test_approx_streaming_percentile_close_to_exact(spark, data_root):
    sf = f"{data_root}/sf0.01"
    approx = {r.track_id: r.approx_percentile for r in models.approx_streaming_percentile(spark, sf).collect()}
    exact = {r.track_id: float(r.streaming_percentile) for r in models.global_stream_percentile(spark, sf).collect()}
    assert approx.keys() == exact.keys()
    assert max(abs(approx[k] - exact[k]) for k in exact) <= 0.5


def test_stream_outliers_match_brute_force(spark):
    # Made-up tracks: one genre-year group with a clear outlier and one group too small to assess.
    rows = [{"track_name": f"t{i}", "stream_count": 1000 + 10 * i, "release_date": "2020-01-01"} for i in range(40)]
    rows.append({"track_name": "spike", "stream_count": 5_000_000_000, "release_date": "2020-01-01"})
    rows += [{"track_name": f"s{i}", "genre": "jazz", "stream_count": 10 ** i} for i in range(5)]
    wh_dedup = models.intermediate.dedup_tracks(
        models.staging.stage_tracks(raw_rows(spark, *rows), dt.datetime(2027, 1, 7), "r")
    )
    got = {r.track_name for r in profiling.stream_count_outliers(wh_dedup, accuracy=100000).collect()}
    pdf = pd.DataFrame([r for r in rows if r.get("genre", "pop") == "pop"])
    logs = np.log10(pdf.stream_count + 1.0)
    q1, q3 = np.quantile(logs, 0.25), np.quantile(logs, 0.75)
    fence = 3.0 * (q3 - q1)
    want = set(pdf[(logs > q3 + fence) | (logs < q1 - fence)].track_name)
    assert got == want == {"spike"}


def test_failure_samples_are_short_distinct_and_at_most_three(spark, data_root):
    out = checks.failure_samples(spark, f"{data_root}/sf0.01").collect()
    assert out
    for r in out:
        parts = r.samples.split(", ")
        assert 1 <= len(parts) <= 3 and all(0 < len(p) <= 25 for p in parts)


def test_publish_twice_gives_the_same_counts(spark, data_root):
    sf = f"{data_root}/sf0.001"
    first = {r.table_name: r.row_count for r in scheduled.publish_warehouse_tables(spark, sf).collect()}
    second = {r.table_name: r.row_count for r in scheduled.publish_warehouse_tables(spark, sf).collect()}
    assert first == second and len(first) == 9 and first["dq_metrics_summary"] == 13
    assert spark.sql("select count(*) c from fct_tracks").first().c == first["fct_tracks"]


def test_appending_history_twice_changes_only_ids(spark, data_root):
    sf = f"{data_root}/sf0.001"
    original = spark.read.parquet(f"{sf}/metric_log.parquet").count()
    a = monitoring.append_metric_history(spark, sf)
    rows_a = sorted((r.run_id, r.metric_name, r.metric_value) for r in a.collect())
    b = monitoring.append_metric_history(spark, sf)
    rows_b = sorted((r.run_id, r.metric_name, r.metric_value) for r in b.collect())
    assert rows_a == rows_b and len(rows_a) == original + 10
    ids = [r.id for r in b.collect()]
    assert len(ids) == len(set(ids))
    sla = monitoring.append_sla_log(spark, sf).collect()
    assert sum(r.dag_run_id == "run-0001" for r in sla) == 1
    again = monitoring.append_sla_log(spark, sf).collect()
    assert sorted((r.dag_run_id, r.pipeline_name) for r in again) == sorted((r.dag_run_id, r.pipeline_name) for r in sla)


def test_scheduled_jobs_run_end_to_end(spark, data_root):
    sf = f"{data_root}/sf0.001"
    build = {r.table_name: r for r in scheduled.daily_warehouse_build(spark, sf).collect()}
    assert build["check_results"].status in ("pass", "fail") and build["check_results"].row_count == 140
    assert build["fct_tracks"].row_count == warehouse(spark, sf).enriched.count()
    alerts = scheduled.quality_monitor_run(spark, sf).collect()
    assert all(r.alert_type in ("CHECK", "SLA", "HIGH", "LOW") for r in alerts)
    assert all(r.samples is None or r.alert_type == "CHECK" for r in alerts)
    assert not math.isnan(sum(r.value for r in alerts if r.value is not None))
