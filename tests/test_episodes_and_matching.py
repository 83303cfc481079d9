"""Alerts, freshness breaches and near-equal texts, on made-up rows with worked-out results."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from cadence.config import RunContext
from cadence.plans.matching import missed_duplicates, resolve_lookup_values, track_artist_bridge
from cadence.plans.intermediate import dedup_tracks
from cadence.plans.staging import stage_tracks
from cadence.sources.storage import table_path
from cadence.sources.tables import SCHEMAS
from cadence.streaming import episodes
from tests.rows import raw_rows

T0 = dt.datetime(2027, 1, 1)


def hour(n: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


def logged(spark, *rows):
    """Metric-log rows from (run hour, metric, value, hours until it was logged)."""
    data = [(i, f"run-{h:02}", hour(h), "d", "t", None, m, v, None, True, None, None, hour(h + wait)) for i, (h, m, v, wait) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["metric_log"])


@pytest.fixture
def folder(spark):
    return table_path(spark, "tests", uuid.uuid4().hex)


def test_each_alert_opens_and_closes_once_however_batches_fall(spark, folder):
    low, high = "genre_ratio", "duplicate_ratio"
    parts = [
        [(0, low, 0.5, 0), (1, low, 0.89, 0), (0, high, 0.2, 0), (1, high, 0.1, 0), (0, "total_rows", 0.0, 0)],
        [(2, low, 0.9, 0), (3, low, None, 0), (4, low, 0.3, 0), (4, high, 0.3, 0), (5, high, 0.4, 0)],
        [(4, low, 0.95, 9), (6, low, 0.1, 0)],  # the run of hour 4 was tried again and is not in alert
    ]
    want_first = {(low, hour(0), None, 2, 0.5), (high, hour(0), hour(1), 1, 0.2)}
    want = {(low, hour(0), hour(2), 2, 0.5), (low, hour(6), None, 1, 0.1), (high, hour(0), hour(1), 1, 0.2), (high, hour(4), None, 2, 0.4)}
    for i, rows in enumerate(parts):
        logged(spark, *rows).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        episodes.start_alert_log(spark, f"{folder}/landing", f"{folder}/ratios", f"{folder}/checkpoint", 1).awaitTermination()
        got = [tuple(r) for r in episodes.read_alert_episodes(spark, f"{folder}/ratios").collect()]
        if i == 0:
            assert sorted(got, key=str) == sorted(want_first, key=str)
    assert sorted(got, key=str) == sorted(want, key=str)
    episodes.start_alert_log(spark, f"{folder}/landing", f"{folder}/ratios", f"{folder}/replay", 2).awaitTermination()
    assert {tuple(r) for r in episodes.read_alert_episodes(spark, f"{folder}/ratios").collect()} == want


def test_breaches_last_from_the_limit_to_the_next_load(spark, folder):
    raw_rows(spark, *[{"_loaded_at": at} for at in (hour(0), hour(0), hour(24), hour(50), None, hour(500))]).write.parquet(f"{folder}/landing")
    for checkpoint in ("first", "again"):
        episodes.start_load_times(spark, f"{folder}/landing", f"{folder}/loads", f"{folder}/{checkpoint}").awaitTermination()
    got = [tuple(r) for r in episodes.read_freshness_breaches(spark, f"{folder}/loads", hour(74.5)).collect()]
    assert sorted(got) == [(hour(24), hour(48), hour(50), 2.0), (hour(50), hour(74), None, 0.5)]
    assert episodes.read_freshness_breaches(spark, f"{folder}/none", T0).count() == 0


def tracks(spark, *rows):
    ctx = RunContext()
    return dedup_tracks(stage_tracks(raw_rows(spark, *rows), ctx.now, ctx.run_id))


def test_tracks_apart_only_in_form_are_found(spark):
    found = missed_duplicates(tracks(
        spark,
        {"track_name": "Straße  été", "popularity": 9}, {"track_name": "\tSTRASSE　été", "popularity": 80},
        {"track_name": "Ｓtrasse été", "popularity": 80, "stream_count": None}, {"track_name": "Strasse ete"},
        {"track_name": "x", "artist_name": None}, {"track_name": "x\t", "artist_name": ""}, {"track_name": "x\n", "artist_name": None, "album_name": None},
        {"track_name": "y", "album_name": None}, {"track_name": "Y\t", "album_name": ""},
    ).cache()).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.keep_track_id, {})[r.track_id] = r.track_name
        assert r.group_tracks in (2, 3)
    assert sorted(sorted(g.values()) for g in groups.values()) == [["\tSTRASSE　été", "Straße  été", "Ｓtrasse été"], ["Y\t", "y"]]
    assert "\tSTRASSE　été" in [g[k] for k, g in groups.items()]


def test_lookup_values_are_resolved_by_code_then_name(spark):
    countries = spark.createDataFrame([("US", "United States", "A"), ("GB", "us", "B"), ("DE", "Germany", "C")], "country_code string, country_name string, region string")
    genres = spark.createDataFrame([("pop", "x")], "genre_name string, genre_category string")
    raw = raw_rows(spark, *[{"country": c, "genre": g} for c, g in (("US", "pop"), ("us\t", "Pop "), (" GERMANY", "pop"), ("??", None), (None, "polka"))])
    got = {tuple(r) for r in resolve_lookup_values(raw, countries, genres).collect()}
    assert got == {
        ("country", "US", 1, "US", "exact"), ("country", "us\t", 1, "US", "repaired"), ("country", " GERMANY", 1, "DE", "repaired"),
        ("country", "??", 1, None, "unknown"), ("genre", "pop", 2, "pop", "exact"), ("genre", "Pop ", 1, "pop", "repaired"), ("genre", "polka", 1, None, "unknown"),
    }


def test_streams_are_shared_among_the_credited_artists(spark):
    rows = [{"artist_name": "Ana feat. BO; ana ; Cy", "stream_count": 9}, {"artist_name": " ; ", "track_name": "none"}, {"artist_name": "Bo", "track_name": "solo", "stream_count": None}]
    got = sorted([(r.credited_artists, r.stream_share) for r in track_artist_bridge(tracks(spark, *rows)).collect()], key=str)
    assert got == [(1, None), (3, 3.0), (3, 3.0), (3, 3.0)]
