"""State kept load by load equals what one pass over all rows gives; all rows are made up."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.config import RunContext
from cadence.functions import utc_date
from cadence.jobs import incremental as jobs
from cadence.plans import incremental
from cadence.plans.intermediate import dedup_tracks
from cadence.plans.quality import scorecard_counts
from cadence.plans.staging import stage_tracks
from cadence.sources.bucketed import add_rows, bucketed_table
from cadence.sources.storage import table_path
from tests.rows import raw_rows

CTX = RunContext()
FIRST = dt.date(2026, 12, 1)


def deliveries(days: int = 6, tracks: int = 12) -> list[dict]:
    """Loads that deliver some of the same tracks again with other scores, genres and spellings."""
    random = np.random.default_rng(7)
    rows = []
    for day in range(days):
        for hour in range(1, 3):
            for track in random.integers(0, tracks, 8).tolist():
                rows.append({
                    "track_name": f"Song {track}" + (" " if track % 3 else ""), "artist_name": None if track == 1 else "A-B" if track == 2 else "A",
                    "album_name": "C" if track == 2 else "B-C" if track == 3 else None,
                    "genre": [None, "pop", "jazz"][random.integers(3)], "popularity": [None, 5, 7][random.integers(3)],
                    "stream_count": [None, 10, 20][random.integers(3)], "release_date": ["2020", None, "1999"][random.integers(3)],
                    "_loaded_at": dt.datetime.combine(FIRST, dt.time(hour * 11)) + dt.timedelta(days=day),
                })
    return rows


def staged(spark, rows):
    return stage_tracks(raw_rows(spark, *rows), CTX.now, CTX.run_id)


def test_stored_rows_of_other_groups_are_not_moved(spark):
    days = [FIRST, FIRST + dt.timedelta(days=1)]
    loaded = [dt.datetime.combine(d, dt.time(9)) for d in days]
    old = staged(spark, [{"track_name": f"Song {i}", "popularity": 5, "_loaded_at": loaded[0]} for i in range(200)])
    first = incremental.catalogue_changes(None, old, days[:1])
    log = spark.createDataFrame(first.collect(), first.schema)
    new = staged(spark, [{"track_name": "Song 3", "popularity": 7, "_loaded_at": loaded[1]}])
    changes = incremental.catalogue_changes(log, new, days[1:])
    assert [(r.old.popularity_score, r.new.popularity_score) for r in changes.collect()] == [(5, 7)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the log were large
    try:
        plan = incremental.catalogue_changes(log, new, days[1:])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_an_updated_catalogue_equals_a_full_build(spark):
    rows = deliveries()
    all_staged = staged(spark, rows + [{"track_name": "never loaded", "_loaded_at": None}]).cache()
    days = [FIRST + dt.timedelta(days=i) for i in range(6)]
    of = lambda some: all_staged.where(utc_date("_loaded_at").isin(some))
    logs = {}
    # One by one, all at once, and in steps with a load applied twice.
    for name, steps in {"daily": [[d] for d in days], "once": [days], "again": [days[:2], days[1:4], days[1:2], days[4:]]}.items():
        log = None
        for some in steps:
            part = incremental.catalogue_changes(log, of(some), some)
            kept = log.where(~F.col("load_date").isin(some)) if log is not None else part.limit(0)
            log = spark.createDataFrame(kept.unionByName(part).collect(), part.schema)
        logs[name] = log
    figures = {k: {tuple(r) for r in incremental.figures_after_loads(v).collect()} for k, v in logs.items()}
    assert figures["daily"] == figures["once"] == figures["again"]

    full = dedup_tracks(all_staged.where("_loaded_at is not null"))
    order = ["track_id", "popularity_score", "streaming_counts"]
    best = incremental.current_catalogue(logs["daily"])
    assert sorted(best.select(*order).collect(), key=str) == sorted(full.select(*order).collect(), key=str)
    assert len(figures["daily"]) > 6 and any(f[4] < 0 for f in figures["daily"])
    want = defaultdict(lambda: [0, 0])
    for r in best.where("genre is not null").collect():
        want[r.genre][0] += 1
        want[r.genre][1] += r.streaming_counts or 0
    last = {}
    for day, genre, count, streams, *_ in sorted(figures["daily"]):
        last[genre] = [count, streams]
    assert {g: v for g, v in last.items() if v != [0, 0]} == dict(want)


def test_ties_keep_the_earlier_load_and_the_smaller_genre(spark):
    at = lambda day: dt.datetime(2026, 12, day, 12)
    rows = [{"genre": None, "_loaded_at": at(1)}, {"genre": "pop", "_loaded_at": at(1)}, {"genre": "jazz", "_loaded_at": at(2)}, {"genre": "rock", "popularity": 51, "_loaded_at": at(3)}]
    days = [dt.date(2026, 12, d) for d in (1, 2, 3)]
    log = incremental.catalogue_changes(None, staged(spark, rows), days)
    got = sorted(map(tuple, incremental.figures_after_loads(log).collect()))
    assert got == [(days[0], "pop", 1, 1000, 1, 1000), (days[2], "pop", 0, 0, -1, -1000), (days[2], "rock", 1, 1000, 1, 1000)]


def test_keys_are_checked_against_an_index_that_stays_in_place(spark):
    name = bucketed_table(spark, table_path(spark, "tests", uuid.uuid4().hex), "track_id STRING, first_load TIMESTAMP", "track_id", 8)
    at = lambda day: dt.datetime(2026, 12, day)

    def check(*rows):
        found = staged(spark, [{"track_name": t, "_loaded_at": at(day)} for day, t in rows])
        loads, added = incremental.keys_by_load(found, spark.table(name))
        got = sorted((r.loaded_at.day, r.rows, r.new_keys, r.known_keys, r.repeated_keys) for r in loads.collect())
        add_rows(added, name, "track_id", 8)
        return got

    first = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (2, "B")]
    assert check(*first) == [(1, 3, 2, 0, 1), (2, 2, 1, 1, 0)]
    assert check((3, "a"), (3, "a"), (3, "c")) == [(3, 3, 1, 1, 1)]
    assert check(*first) == [(1, 3, 2, 0, 1), (2, 2, 1, 1, 0)]
    assert spark.table(name).count() == 4
    loads, _ = incremental.keys_by_load(staged(spark, [{}]), spark.table(name).hint("merge"))
    plan = loads._jdf.queryExecution().executedPlan().toString()
    index_side = plan[plan.index("SortMergeJoin"):].split("Exchange")[-1]
    assert "Bucketed: true" in index_side


@pytest.fixture
def tables_dir(spark):
    folder = table_path(spark, "tests", uuid.uuid4().hex)

    def write(rows):
        raw_rows(spark, *rows).write.mode("overwrite").parquet(f"{folder}/tracks_raw.parquet")
        return folder

    return write


def test_jobs_apply_only_new_days_and_a_repeat_changes_nothing(spark, tables_dir):
    rows = deliveries()
    cut = dt.datetime.combine(FIRST, dt.time()) + dt.timedelta(days=4)
    folder = tables_dir([r for r in rows if r["_loaded_at"] < cut])
    runs = [jobs.incremental_warehouse_build, jobs.quality_after_each_load, jobs.cross_load_uniqueness]
    before = [{tuple(r) for r in job(spark, folder).collect()} for job in runs]
    # The older rows are gone from the raw table: nothing may read them again.
    tables_dir([r for r in rows if r["_loaded_at"] >= cut])
    after = [{tuple(r) for r in job(spark, folder).collect()} for job in runs]
    assert all(b < a for b, a in zip(before, after))
    assert after == [{tuple(r) for r in job(spark, folder).collect()} for job in runs]

    everything = staged(spark, rows)
    names = [m[1] for m in incremental.ROW_METRICS]
    whole = everything.agg(F.count(F.lit(1)).alias("n"), *scorecard_counts(), F.count_distinct("track_id").alias("track_id_unique")).first()
    last = {r[2]: r for r in after[1] if r[0] == FIRST + dt.timedelta(days=5)}
    assert set(last) == set(names) and len(after[1]) == 6 * len(names)
    for name in names:
        of = whole["_years" if name == "release_year_valid" else "n"]
        assert last[name][3] == pytest.approx(whole[name] / of) and last[name][5] == (whole[name] / of >= last[name][4])
    assert sum(r[2] for r in after[2]) == everything.select("track_id").distinct().count()
