"""Edge cases of the staging, deduplication, enrichment and artist models."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cadence.plans import intermediate, marts, staging
from tests.rows import raw_rows

NOW = dt.datetime(2027, 1, 7)


def staged_of(spark, *rows):
    return staging.stage_tracks(raw_rows(spark, *rows), NOW, "run-test")


def test_blank_name_kept_and_null_name_dropped(spark):
    out = staged_of(spark, {"track_name": None}, {"track_name": " "}).collect()
    assert [r.track_name for r in out] == [""]


def test_partial_dates(spark):
    dates = ["2020-03-15", "2020", "2020-03", " 2020", "2020-13-45", "2020-01-01\n", None, "TBD"]
    out = staged_of(spark, *[{"release_date": d, "track_name": f"t{i}"} for i, d in enumerate(dates)])
    got = {r.track_name: (r.release_year, r.release_month) for r in out.collect()}
    assert got == {
        "t0": (2020, 3), "t1": (2020, None), "t2": (None, None), "t3": (None, None),
        "t4": (2020, 13), "t5": (None, None), "t6": (None, None), "t7": (None, None),
    }


def test_staging_tiers_cut_points_and_nulls(spark):
    rows = [
        {"track_name": "a", "popularity": 80, "tempo": 79.999, "energy": 0.33},
        {"track_name": "b", "popularity": 79, "tempo": 80.0, "energy": 0.3299},
        {"track_name": "c", "popularity": None, "tempo": None, "energy": None},
        {"track_name": "d", "popularity": 120, "tempo": 0.0, "energy": 0.66},
    ]
    got = {r.track_name: (r.popularity_tier, r.tempo_category, r.energy_category) for r in staged_of(spark, *rows).collect()}
    assert got["a"] == ("Very Popular", "Slow", "Medium Energy")
    assert got["b"] == ("Popular", "Moderate", "Low Energy")
    assert got["c"] == ("Very Low", "Very Fast", "High Energy")
    assert got["d"] == ("Very Popular", "Slow", "High Energy")


def test_decimals_round_half_away_from_zero_from_shortest_text(spark):
    out = staged_of(spark, {"energy": 0.12345, "danceability": 0.12346, "tempo": 1.005, "loudness": -1.005}).first()
    assert out.energy == Decimal("0.1235")
    assert out.tempo_bpm == Decimal("1.01")
    assert out.loudness_db == Decimal("-1.01")
    # (0.12345 + 0.12346) / 2 = 0.123455 -> 0.1235
    assert out.valence == Decimal("0.1235") and out.mood_score == out.valence


def test_track_key_hashes_untrimmed_text_with_null_sentinel(spark):
    out = staged_of(spark, {"track_name": " Song", "album_name": None}).first()
    import hashlib

    want = hashlib.md5(" Song-Artist-_dbt_utils_surrogate_key_null_".encode()).hexdigest()
    assert out.track_id == want and out.track_name == "Song"


def test_dedup_keeps_most_popular_across_case_space_and_null_album(spark):
    staged = staged_of(
        spark,
        {"track_name": "Song", "artist_name": "A", "album_name": None, "popularity": 10},
        {"track_name": " song ", "artist_name": "a", "album_name": "", "popularity": 50},
        {"track_name": "Song\t", "artist_name": "A", "album_name": None, "popularity": 99},
    )
    out = intermediate.dedup_tracks(staged).collect()
    assert len(out) == 2
    kept = [r for r in out if r.duplicate_count == 2][0]
    assert kept.track_name == "song" and kept.popularity_score == 50 and kept.had_duplicates
    assert sum(r.duplicate_count for r in out) == 3


def test_dedup_tie_breaks_on_streams_then_track_id(spark):
    staged = staged_of(
        spark,
        {"track_name": "X", "popularity": None, "stream_count": 5},
        {"track_name": "x", "popularity": None, "stream_count": 7},
        {"track_name": "x ", "popularity": None, "stream_count": None},
    )
    out = intermediate.dedup_tracks(staged).collect()
    assert len(out) == 1 and out[0].streaming_counts == 7


def test_dedup_hot_group_is_counted_whole(spark):
    # One group of copies holding most of the rows, spread over many partitions.
    rows = [{"track_name": "Hot", "popularity": i % 90, "stream_count": i} for i in range(3000)]
    rows += [{"track_name": f"cold{i}"} for i in range(50)]
    staged = staged_of(spark, *rows).repartition(16)
    out = intermediate.dedup_tracks(staged)
    hot = out.where(F.col("track_name") == "Hot").collect()
    assert len(hot) == 1 and hot[0].duplicate_count == 3000
    assert hot[0].popularity_score == 89 and hot[0].streaming_counts == 2969
    assert out.count() == 51


def test_relative_popularity_and_unknown(spark):
    rows = [
        {"track_name": "a", "popularity": 60},
        {"track_name": "b", "popularity": 30},
        {"track_name": "c", "popularity": 29},
        {"track_name": "d", "popularity": 41},
        {"track_name": "e", "popularity": 50, "genre": None},
    ]
    dedup = intermediate.dedup_tracks(staged_of(spark, *rows))
    got = {r.track_name: r.relative_popularity for r in intermediate.with_genre_statistics(dedup).collect()}
    assert got == {"a": "Above Average", "b": "Average", "c": "Below Average", "d": "Average", "e": "Unknown"}


def test_genre_percentile_null_ranks_highest_and_single_track_genre(spark):
    rows = [
        {"track_name": "p1", "popularity": 1},
        {"track_name": "p2", "popularity": 2},
        {"track_name": "p2b", "popularity": 2},
        {"track_name": "pn", "popularity": None},
        {"track_name": "solo", "popularity": 70, "genre": "jazz"},
    ]
    dedup = intermediate.dedup_tracks(staged_of(spark, *rows))
    got = {
        r.track_name: (r.popularity_percentile_in_genre, r.is_genre_hit)
        for r in intermediate.with_genre_percentile(dedup).collect()
    }
    assert got["p1"] == (Decimal("0.00"), False)
    assert got["p2"] == (Decimal("33.33"), False) and got["p2b"] == got["p2"]
    assert got["pn"] == (Decimal("100.00"), True)
    assert got["solo"] == (Decimal("0.00"), False)


def test_credits_split_only_on_featuring_markers(spark):
    rows = [
        {"track_name": "1", "artist_name": "A feat. B"},
        {"track_name": "2", "artist_name": "C FT D;; E"},
        {"track_name": "3", "artist_name": "F & G"},
        {"track_name": "4", "artist_name": "H, I"},
        {"track_name": "5", "artist_name": "J Featuring K;"},
        {"track_name": "6", "artist_name": "L ft M\tx N"},
    ]
    dedup = intermediate.dedup_tracks(staged_of(spark, *rows))
    got = sorted(r.artist_name for r in intermediate.artist_credits(dedup).collect())
    assert got == sorted(["A", "B", "C", "D", "E", "F & G", "H, I", "J", "K", "L", "M\tx N"])


def test_artist_profile_merges_case_variants(spark):
    rows = [
        {"track_name": "1", "artist_name": "Abc", "genre": "rock", "popularity": 10},
        {"track_name": "2", "artist_name": "ABC", "genre": "jazz", "popularity": 21},
    ]
    dedup = intermediate.dedup_tracks(staged_of(spark, *rows))
    out = intermediate.artist_profile(intermediate.artist_credits(dedup)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.artist_name == "ABC" and r.artist_name_normalized == "abc"
    assert r.primary_genre == "jazz" and r.track_count == 2 and r.avg_popularity == 15.5


def test_simple_case_mapping_keeps_final_sigma_simple(spark):
    rows = [
        {"track_name": "ΟΔΟΣ", "artist_name": "ΣΑΣ"},
        {"track_name": "οδοσ", "artist_name": "σασ"},
    ]
    out = intermediate.dedup_tracks(staged_of(spark, *rows)).collect()
    assert len(out) == 1 and out[0].duplicate_count == 2


def test_dim_genres_single_track_has_null_stddev(spark):
    dedup = intermediate.dedup_tracks(staged_of(spark, {"track_name": "x", "genre": "solo"}))
    out = marts.dim_genres(intermediate.enrich_tracks(dedup)).first()
    assert out.stddev_popularity is None and out.track_count == 1 and out.genre_size_tier == "Micro Genre"


def test_dim_date_spine(spark):
    dates = marts.dim_date(spark, NOW)
    rows = {(r.year, r.month): r for r in dates.collect()}
    assert len(rows) == 132
    assert rows[(2016, 2)].days_in_month == 29
    assert rows[(2015, 5)].month_name == "May      "
    assert rows[(2015, 1)].season == "Winter" and rows[(2025, 12)].half_year == "H2"
    import hashlib

    assert rows[(2015, 1)].date_sk == hashlib.md5(b"2015-01-01 00:00:00").hexdigest()


def test_fact_keys_exist_in_dimensions(spark):
    rows = [
        {"track_name": "a", "genre": "pop", "country": "US", "label": "L1", "release_date": "2016-02-01"},
        {"track_name": "b", "genre": None, "country": "united states", "label": "", "release_date": "2016"},
        {"track_name": "c", "genre": "rock", "country": None, "label": None, "release_date": "2020-13-01"},
    ]
    seed = spark.createDataFrame([("US", "United States", "Americas")], "country_code string, country_name string, region string")
    enriched = intermediate.enrich_tracks(intermediate.dedup_tracks(staged_of(spark, *rows)))
    fact = marts.fct_tracks(enriched, NOW)
    for dim, key in [
        (marts.dim_genres(enriched), "genre_sk"),
        (marts.dim_countries(enriched, seed), "country_sk"),
        (marts.dim_labels(enriched), "label_sk"),
        (marts.dim_date(spark, NOW).withColumnRenamed("date_sk", "release_date_sk"), "release_date_sk"),
    ]:
        orphans = fact.where(F.col(key).isNotNull()).join(dim.select(key), key, "left_anti").count()
        assert orphans == 0, key
    got = {r.track_name: r for r in fact.collect()}
    assert got["b"].genre_sk is None and got["b"].label_sk is None and got["b"].release_date_sk is None
    assert got["c"].release_date_sk is None and got["a"].release_date_sk is not None
    countries = {r.country_code: r for r in marts.dim_countries(enriched, seed).collect()}
    assert countries["US"].region == "Americas" and countries["united states"].country_name == "united states"
    assert countries["united states"].region is None


def test_dedup_of_raw_rows_is_that_of_staged_rows(spark):
    raw = raw_rows(
        spark,
        {"track_name": "a", "artist_name": "b c", "album_name": None, "popularity": 3, "tempo": 99.996, "release_date": "2020"},
        {"track_name": "a b", "artist_name": "c", "album_name": ""},
        {"track_name": "A ", "artist_name": "B C", "album_name": " ", "popularity": 4, "energy": None},
        {"track_name": "a", "artist_name": None, "album_name": None},
        {"track_name": "a", "artist_name": "", "album_name": None},
        {"track_name": None, "artist_name": "b c"},
    )
    got = intermediate.dedup_raw_tracks(raw, NOW, "run-test")
    want = intermediate.dedup_tracks(staging.stage_tracks(raw, NOW, "run-test"))
    assert got.schema.names == want.schema.names
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    assert sorted(r.duplicate_count for r in got.collect()) == [1, 1, 1, 2]
