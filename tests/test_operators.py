"""Generic operators: ranks, quantiles, approximations, checks, the suite and the writers."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadence.operators import checks as ck
from cadence.operators.dedup import split_by_hashes, split_by_repetition
from cadence.operators.ranking import approx_percent_rank, exact_percent_rank, exact_quantiles, exact_quantiles_of, integer_percent_rank, value_ranks
from cadence.operators.suite import Check, failing_rows, run_checks
from cadence.plans import quality
from cadence.sources.sinks import store_failures
from tests.rows import raw_rows

NOW = dt.datetime(2027, 1, 7)


def _values(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = rng.choice(["a", "b", "c", None])
        v = None if rng.random() < 0.05 else rng.choice([rng.randint(0, 40), 10 ** rng.randint(0, 9)])
        rows.append((i, g, v))
    return spark.createDataFrame(rows, "id int, g string, v bigint")


def _native_pct(df, groups):
    w = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    r = F.percent_rank().over(w.orderBy(F.col("v").asc_nulls_last()))
    return {row.id: row.r for row in df.select("id", r.alias("r")).collect()}


def test_exact_percent_rank_equals_native_and_ignores_partitioning(spark):
    df = _values(spark)
    for groups in ([], ["g"]):
        native = _native_pct(df, groups)
        for parts in (1, 7):
            got = exact_percent_rank(df.repartition(parts), "v", groups, out="p", buckets=5).collect()
            assert len(got) == len(native)
            for row in got:
                want = native[row.id]
                assert abs(float(row.p) - want * 100) <= 0.005 + 1e-9, (groups, row, want)


def test_integer_percent_rank_equals_the_exact_rank(spark):
    large = spark.createDataFrame([(i, 2**53 + i // 2) for i in range(9)] + [(9, None), (10, -5)], "id int, v bigint")
    none = spark.createDataFrame([(1, None), (2, None)], "id int, v bigint")
    for df in (_values(spark), large, none, large.limit(1), none.limit(0)):
        got = {r.id: r.p for r in integer_percent_rank(df, "v", out="p").collect()}
        assert got == {r.id: r.p for r in exact_percent_rank(df, "v", out="p").collect()}


def test_integer_percent_rank_leaves_the_rows_in_place(spark):
    plan = integer_percent_rank(_values(spark), "v")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_exact_quantiles_match_interpolation(spark):
    df = _values(spark)
    vals = np.array([r.v for r in df.collect() if r.v is not None], dtype=float)
    got = {r.quantile: r for r in exact_quantiles(df, "v", [0.5, 0.99, 0.0, 1.0]).collect()}
    for q in (0.5, 0.99, 0.0, 1.0):
        assert got[q].value_count == len(vals)
        assert abs(got[q].value - float(np.quantile(vals, q))) <= 1e-6 * max(1.0, abs(got[q].value))


def test_quantiles_of_large_columns_come_from_their_brackets(spark):
    random = np.random.default_rng(2)
    rows = [(float(a), int(b), None if i % 3 else 0.5) for i, (a, b) in enumerate(zip(random.lognormal(3, 2, 20_000), random.integers(0, 4, 20_000)))]
    df = spark.createDataFrame(rows, "wide double, tied int, half double").repartition(6)
    quantiles = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    found = exact_quantiles_of(df, {c: quantiles for c in df.columns}, accuracy=1000)
    got = {(r.column_name, r.quantile): (r.value, r.value_count) for r in found.collect()}
    assert len(got) == 21
    for i, name in enumerate(df.columns):
        values = np.array([r[i] for r in rows if r[i] is not None], float)
        for q in quantiles:
            assert got[name, q] == (pytest.approx(np.quantile(values, q), rel=1e-12), len(values))


def test_exact_quantiles_of_no_values_is_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    row = exact_quantiles(df, "v", [0.5]).first()
    assert row.value is None and row.value_count == 0


def test_approx_percent_rank_within_half_a_point_and_monotone(spark):
    df = _values(spark, n=5000, seed=3)
    exact = {r.id: float(r.p) for r in exact_percent_rank(df, "v", [], out="p").collect()}
    approx = approx_percent_rank(df, "v", out="a").select("id", "v", "a").collect()
    for r in approx:
        assert abs(r.a - exact[r.id]) <= 0.5, (r, exact[r.id])
    by_value = {}
    for r in approx:
        by_value.setdefault(r.v, set()).add(round(r.a, 12))
    assert all(len(s) == 1 for s in by_value.values())
    ordered = sorted((v, next(iter(s))) for v, s in by_value.items() if v is not None)
    assert all(a <= b for (_, a), (_, b) in zip(ordered, ordered[1:]))


def test_unique_and_combination_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "k int")
    assert ck.check_unique(df, "k").count() == 1
    assert ck.check_unique_combination(df, ["k"]).count() == 2


def test_referential_integrity_null_handling(spark):
    child = spark.createDataFrame([(9,), (9,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "p int")
    assert ck.check_referential_integrity(child, "k", parent, "p").count() == 1
    assert ck.check_referential_integrity(child, "k", parent, "p", allow_null=False).count() == 2
    row = ck.check_referential_integrity(child, "k", parent, "p").first()
    assert row.orphaned_value == 9 and row.n_records == 2


def test_freshness_exactly_24_hours_passes_and_empty_table(spark):
    at = spark.createDataFrame([(dt.datetime(2027, 1, 6),)], "t timestamp")
    empty = spark.createDataFrame([], "t timestamp")
    assert ck.check_freshness_sla(at, "t", NOW, 24).count() == 0
    assert ck.check_freshness_sla(empty, "t", NOW, 24).count() == 0
    sla = quality.sla_status(empty.withColumnRenamed("t", "_processed_at"), NOW).first()
    assert sla.hours_since_load == 999.0 and sla.sla_met is False
    sla = quality.sla_status(spark.createDataFrame([(NOW,)], "_processed_at timestamp"), NOW).first()
    assert sla.hours_since_load == 0.0 and sla.sla_met is True


def _fact(spark, rows):
    schema = (
        "track_id string, track_name string, genre string, country string, genre_sk string, country_sk string, "
        "popularity_score int, danceability decimal(5,4), energy decimal(5,4), valence decimal(5,4), "
        "tempo_bpm decimal(6,2), popularity_tier string, streaming_counts bigint, release_year int, "
        "_processed_at timestamp"
    )
    return spark.createDataFrame(rows, schema)


def test_scorecard_empty_fact_gives_null_values(spark):
    fact = _fact(spark, [])
    dims = spark.createDataFrame([], "genre_sk string, country_sk string")
    out = quality.quality_scorecard(fact, dims, dims, NOW, "r").collect()
    assert len(out) == 13 and all(r.metric_value is None and r.passed is None for r in out)


def test_scorecard_rounds_value_but_tests_exact_ratio(spark):
    ok = ("t", "n", "g", "c", None, None, 50, Decimal("0.5"), Decimal("0.5"), Decimal("0.5"), Decimal("100"), "Moderate", 1, 2020, NOW)
    rows = [(f"t{i}",) + ok[1:] for i in range(100000)]
    # 5004 of 100000 track names missing: ratio 0.94996 shows as 0.9500 but is below 0.95.
    for i in range(5004):
        rows[i] = rows[i][:1] + (None,) + rows[i][2:]
    fact = _fact(spark, rows)
    dims = spark.createDataFrame([], "genre_sk string, country_sk string")
    got = {r.metric_name: r for r in quality.quality_scorecard(fact, dims, dims, NOW, "r").collect()}
    assert got["track_name_completeness"].metric_value == 0.95
    assert got["track_name_completeness"].passed is False


def test_alerts_thresholds_are_strict(spark):
    summary = spark.createDataFrame([], "check_id string, failed_records bigint, severity string")
    sla = spark.createDataFrame([(NOW, 0.0, 24, True)], "latest_load timestamp, hours_since_load double, sla_hours int, sla_met boolean")
    metrics = spark.createDataFrame(
        [("genre_ratio", 0.90), ("duplicate_ratio", 0.10), ("total_rows", 5.0), ("country_ratio", 0.8999)],
        "metric_name string, metric_value double",
    )
    out = quality.evaluate_alerts(summary, sla, metrics).collect()
    assert [(r.alert_type, r.subject) for r in out] == [("LOW", "country_ratio")]


def test_gate_fails_only_on_errors(spark):
    res = spark.createDataFrame([("a", "pass"), ("b", "warn"), ("c", "warn")], "check_id string, status string")
    assert quality.quality_gate(res).first().gate == "pass"
    res = res.unionByName(spark.createDataFrame([("d", "error")], "check_id string, status string"))
    g = quality.quality_gate(res).first()
    assert (g.checks, g.passed, g.warned, g.errored, g.gate) == (4, 1, 2, 1, "fail")


def test_fused_suite_agrees_with_single_checks(spark):
    # Made-up raw rows with planted defects.
    raw = raw_rows(
        spark,
        {"track_name": None, "energy": 1.2, "popularity": 120},
        {"track_name": "a", "energy": -0.1, "explicit": 2},
        {"track_name": "a", "artist_name": "x" * 1001},
        {"track_name": "b", "genre": None, "stream_count": -5},
        {"track_name": "c", "tempo": 1000.0},
    )
    decls = [
        Check("nn", "not_null", "t", "track_name", severity="error"),
        Check("bt", "between", "t", "energy", min_value=0.0, max_value=1.0, severity="error"),
        Check("len", "length_between", "t", "artist_name", min_value=1, max_value=1000),
        Check("acc", "accepted_values", "t", "explicit", accepted=("0", "1")),
        Check("uq", "unique", "t", "track_id"),
        Check("dc", "distinct_count_below", "t", "track_name", max_value=3),
        Check("mean", "mean_between", "t", "tempo", min_value=80, max_value=160),
        Check("med", "median_between", "t", "energy", min_value=0.2, max_value=0.9),
        Check("rc", "row_count_between", "t", min_value=100, max_value=None, severity="error"),
        Check("gt", "between", "t", "stream_count", min_value=0, max_value=None),
    ]
    got = {r.check_id: (r.failures, r.status) for r in run_checks(spark, {"t": raw}, decls, NOW).collect()}
    assert got == {
        "nn": (1, "error"), "bt": (2, "error"), "len": (1, "warn"), "acc": (1, "warn"), "uq": (1, "warn"),
        "dc": (1, "warn"), "mean": (1, "warn"), "med": (0, "pass"), "rc": (1, "error"), "gt": (1, "warn"),
    }
    stored = failing_rows(raw, decls, "_source_file").collect()
    assert sorted(r.check_id for r in stored) == sorted(["nn", "bt", "bt", "len", "acc", "gt"])
    assert {r.tested_value for r in stored if r.check_id == "bt"} == {"1.2", "-0.1"}


def test_stored_failures_are_replaced_per_run(spark):
    path = tempfile.mkdtemp(prefix="fail-") + "/store"
    decl = [Check("bt", "between", "t", "energy", min_value=0.0, max_value=1.0)]
    bad = raw_rows(spark, {"energy": 2.0}, {"energy": 3.0})
    good = raw_rows(spark, {"energy": 0.5})
    assert store_failures(failing_rows(bad, decl, "_source_file"), path).count() == 2
    assert store_failures(failing_rows(good, decl, "_source_file"), path).count() == 0


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    df = spark.range(400_000).select(F.pmod(F.xxhash64("id"), F.lit(1 << 40)).alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = value_ranks(df, "v", buckets=16)
        placed = ranks.select("v", "_before").toPandas().sort_values("v")
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert placed["_before"].tolist() == list(range(len(placed)))


def test_unknown_check_type_is_an_error(spark):
    with pytest.raises(ValueError, match="not_nul"):
        run_checks(spark, {"t": spark.range(1)}, [Check("c", "not_nul", "t", "id")], NOW)


@pytest.mark.parametrize("marks", [8, 1 << 27])
def test_rows_with_repeated_keys_are_told_from_single_ones(spark, marks):
    rows = [(i, f"key {i}", None) for i in range(300)] + [(i, "twice", i % 4) for i in range(300, 308)] + [(308, None, None), (309, None, None)]
    df = spark.createDataFrame(rows, "id int, a string, b int").repartition(3)
    single, others = ([r.id for r in part.collect()] for part in split_by_repetition(df, [F.col("a"), F.col("b")], marks))
    assert sorted(single + others) == list(range(310))
    assert set(range(300, 310)) <= set(others)
    if marks > 8:
        assert sorted(single) == list(range(300))


def test_rows_are_told_apart_by_hashes_of_other_keys(spark):
    df = spark.createDataFrame([(i, f"key {i}") for i in range(300)] + [(300, None)], "id int, a string").repartition(3)
    wanted = df.where("id % 50 = 0").select(F.xxhash64("a"))
    others, found = ([r.id for r in part.collect()] for part in split_by_hashes(df, [F.col("a")], wanted))
    assert sorted(others + found) == list(range(301)) and sorted(found) == list(range(0, 301, 50))


def test_repeated_values_are_counted_among_many_single_ones(spark):
    df = spark.createDataFrame([(str(i % 500),) for i in range(503)] + [(None,)] * 3, "v string").repartition(4)
    decl = [Check("u", "unique", "t", "v"), Check("c", "unique_combination", "t", columns=("v",)), Check("d", "distinct_count_below", "t", "v", max_value=500)]
    found = {r.check_id: (r.failures, r.statistic) for r in run_checks(spark, {"t": df}, decl, NOW).collect()}
    assert found == {"u": (3, "500"), "c": (4, "501"), "d": (1, "500")}
