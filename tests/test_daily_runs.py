"""Jobs that depend on earlier runs or on two builds, over made-up rows with worked-out results."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from cadence.jobs import scheduled
from cadence.operators.suite import Check, run_checks, suite_failures
from cadence.sources.storage import table_path
from cadence.sources.tables import COUNTRY_SEED_SCHEMA, SUITE_CATALOG_SCHEMA
from tests.rows import raw_rows

DAY = [dt.datetime(2027, 1, d, 12) for d in range(1, 8)]


@pytest.fixture
def folder(spark):
    return table_path(spark, "tests", uuid.uuid4().hex)


def test_stored_failures_of_every_type_match_the_counted_ones(spark):
    child = spark.createDataFrame(
        [(1, "x", 0.5), (1, "x", 3.0), (2, None, None), (3, "y", 0.1), (3, "z", 0.1)], "id long, parent string, v double"
    )
    tables = {"child": child, "parent": spark.createDataFrame([("x",), ("z",)], "parent string")}
    checks = [
        Check("null", "not_null", "child", "v"),
        Check("range", "between", "child", "v", max_value=1.0, severity="error"),
        Check("key", "unique", "child", "id"),
        Check("pair", "unique_combination", "child", columns=("id", "parent")),
        Check("orphan", "relationship", "child", "parent", other_table="parent", other_column="parent"),
        Check("mean", "mean_between", "child", "v", max_value=0.1),
        Check("median", "median_between", "child", "v", min_value=0.0, max_value=1.0),
        Check("rows", "row_count_equal", "child", other_table="parent"),
        Check("query", "singular", "child", singular=lambda t: t["child"].where("v > 0.2")),
    ]
    found = suite_failures(spark, tables, checks, DAY[0]).collect()
    values = {}
    for r in found:
        values.setdefault(r.check_id, []).append(r.tested_value)
        assert r.table_name == "child" and r.severity == ("error" if r.check_id == "range" else "warn")
    assert {k: sorted(v, key=str) for k, v in values.items()} == {
        "null": [None], "range": ["3.0"], "key": ["1", "3"], "pair": [None], "orphan": ["y"],
        "mean": [None], "rows": [None], "query": [None, None],
    }
    counted = {r.check_id: r.failures for r in run_checks(spark, tables, checks, DAY[0]).collect()}
    assert counted == {c.check_id: len(values.get(c.check_id, [])) for c in checks}
    statistic = next(json.loads(r.failing_row)["statistic"] for r in found if r.check_id == "mean")
    assert float(statistic) == pytest.approx(0.925)


def test_check_runs_are_compared_with_room_for_one_build(spark, tmp_path, monkeypatch):
    raw_rows(spark, {"track_name": None, "_loaded_at": DAY[0]}, {"track_name": None, "_loaded_at": DAY[1]}).write.parquet(f"{tmp_path}/tracks_raw.parquet")
    spark.createDataFrame([("AA", "A", "r")], COUNTRY_SEED_SCHEMA).write.parquet(f"{tmp_path}/country_seed.parquet")
    check = {"table_name": "tracks_raw", "check_id": "named", "check_type": "not_null", "column_name": "track_name", "severity": "warn"}
    rows = [tuple(check.get(c) for c in SUITE_CATALOG_SCHEMA.names)]
    spark.createDataFrame(rows, SUITE_CATALOG_SCHEMA).write.parquet(f"{tmp_path}/suite_catalog.parquet")
    written = []

    def few_models(wh, write):
        models = {name: write(wh.raw, name) for name in ("raw_tracks", *scheduled.CATALOG_NAMES.values())}
        written.append({name: df.inputFiles()[0].rsplit("/", 1)[0] for name, df in models.items()})
        return models

    monkeypatch.setattr(scheduled, "materialize", few_models)
    assert [tuple(r) for r in scheduled.check_regressions(spark, str(tmp_path)).collect()] == [("named", "warn", 1, 2, "worse")]
    assert written[0] == written[1] and written[0]["raw_tracks"].endswith("/tracks_raw.parquet")
