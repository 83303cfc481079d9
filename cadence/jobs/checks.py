"""Jobs that evaluate checks on the raw catalogue and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.jobs.common import context, output_path, tables, warehouse
from cadence.operators import checks as ck
from cadence.operators.suite import checks_from_catalog, failing_rows, run_checks
from cadence.plans import quality
from cadence.sources.sinks import store_failures

RAW_KEEP = ["track_id", "_source_file"]


def not_null_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows missing a track name or an artist credit, one row per missing column."""
    return ck.check_not_null(tables(spark, tables_dir).tracks_raw, ["track_name", "artist_name"], RAW_KEEP)


def staged_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged track keys occurring more than once, with their counts."""
    return ck.check_unique(warehouse(spark, tables_dir).staged, "track_id")


def duplicate_combination_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated exact (track name, artist, album) combinations in the raw rows."""
    return ck.check_unique_combination(
        tables(spark, tables_dir).tracks_raw, ["track_name", "artist_name", "album_name"]
    )


def accepted_values_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit and mode flag values other than 0 and 1, with their counts."""
    return ck.check_accepted_values(tables(spark, tables_dir).tracks_raw, ["explicit", "mode"], ["0", "1"])


def country_relationship_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose space-trimmed country is not a code of the valid-countries seed."""
    t = tables(spark, tables_dir)
    return ck.check_relationship(
        t.tracks_raw,
        "country",
        t.country_seed,
        "country_code",
        ["track_id", "country", "_source_file"],
        normalize=lambda c: F.btrim(c, F.lit(" ")),
    )


RAW_BOUNDS = [
    ("energy", 0.0, 1.0),
    ("danceability", 0.0, 1.0),
    ("instrumentalness", 0.0, 1.0),
    ("tempo", 40.0, 250.0),
    ("loudness", -60.0, 5.0),
    ("popularity", 0.0, 100.0),
    ("stream_count", 0.0, None),
]


def range_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values outside their inclusive bounds, all columns in one scan."""
    return ck.check_between(tables(spark, tables_dir).tracks_raw, RAW_BOUNDS, RAW_KEEP)


def length_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track names outside 1..500 and credits outside 1..1000 code points."""
    return ck.check_length_between(
        tables(spark, tables_dir).tracks_raw, [("track_name", 1, 500), ("artist_name", 1, 1000)], RAW_KEEP
    )


def audio_features_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged audio features outside 0..1, with the reason."""
    return quality.audio_features_bounded(warehouse(spark, tables_dir).staged)


def release_year_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged tracks released before 2015 or after 2025."""
    return quality.release_year_failures(warehouse(spark, tables_dir).staged)


def negative_stream_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged tracks with a negative stream count."""
    return quality.negative_stream_failures(warehouse(spark, tables_dir).staged)


def tempo_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged tracks with tempo below 40 or above 250 BPM."""
    return quality.tempo_failures(warehouse(spark, tables_dir).staged)


def popularity_value_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw popularity outside 0..100 or NULL, with the reason."""
    out = ck.check_value_in_range(
        tables(spark, tables_dir).tracks_raw, "popularity", 0, 100, ["track_id"], allow_null=False
    )
    return out.select(
        "tested_value",
        F.col("min_bound").cast("long").alias("min_bound"),
        F.col("max_bound").cast("long").alias("max_bound"),
        "failure_reason",
        "track_id",
    )


def distinct_count_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct genres below 100 and distinct countries below 200."""
    return ck.check_distinct_count_below(tables(spark, tables_dir).tracks_raw, [("genre", 100), ("country", 200)])


def distribution_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tempo and popularity, exact median energy and 99th percentile of streams, within bounds."""
    return ck.distribution_statistics(
        tables(spark, tables_dir).tracks_raw,
        [
            ("mean_tempo", "mean", "tempo", 80, 160, None),
            ("mean_popularity", "mean", "popularity", 10, 80, None),
            ("median_energy", "quantile", "energy", 0.2, 0.9, 0.5),
            ("p99_stream_count", "quantile", "stream_count", 0, 1e10, 0.99),
        ],
    )


def row_count_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows within 100..200,000; enriched rows equal deduplicated rows."""
    wh = warehouse(spark, tables_dir)
    return ck.check_row_count_between(wh.staged, "staged_row_count", 100, 200_000).unionByName(
        ck.check_row_count_equal(wh.enriched, wh.deduplicated, "enriched_equals_deduplicated")
    )


def source_freshness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the newest raw load against 24-hour warn and 48-hour error limits."""
    return ck.check_source_freshness(tables(spark, tables_dir).tracks_raw, "_loaded_at", context(spark).now, 24, 48)


def recent_data_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a raw row was loaded within the last 48 hours."""
    return ck.check_recent_data(tables(spark, tables_dir).tracks_raw, "_loaded_at", context(spark).now, 48)


def completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw album, genre, country and label columns under 95% non-NULL."""
    return ck.check_completeness(
        tables(spark, tables_dir).tracks_raw, ["album_name", "genre", "country", "label"], 0.95
    )


def freshness_sla_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row when the newest raw load is more than 24 hours old."""
    return ck.check_freshness_sla(tables(spark, tables_dir).tracks_raw, "_loaded_at", context(spark).now, 24)


def country_referential_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw country values missing from the seed, with row counts."""
    t = tables(spark, tables_dir)
    return ck.check_referential_integrity(t.tracks_raw, "country", t.country_seed, "country_code")


def orphan_genre_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose genre key is missing from the genre dimension."""
    wh = warehouse(spark, tables_dir).share_tracks()
    return quality.orphan_genre_facts(wh.plain_fact, wh.dim_genres)


def raw_check_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog check evaluated on the raw table, one result row per check."""
    t = tables(spark, tables_dir)
    declared = checks_from_catalog(t.check_catalog, "tracks_raw")
    results = run_checks(spark, {"tracks_raw": t.tracks_raw}, declared, context(spark).now)
    return results


def run_raw_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog checks on the raw table: check, type, severity, failures and status."""
    return raw_check_results(spark, tables_dir).select("check_id", "check_type", "severity", "failures", "status")


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass or fail verdict of the raw catalog checks: fail on any error."""
    return quality.quality_gate(raw_check_results(spark, tables_dir))


def store_check_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the failing raw rows of every row-level catalog check, replacing earlier ones."""
    t = tables(spark, tables_dir)
    declared = checks_from_catalog(t.check_catalog, "tracks_raw")
    rows = failing_rows(t.tracks_raw, declared, source_col="_source_file")
    return store_failures(rows, output_path(spark, tables_dir, "failures", "raw_checks"))


def failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored failures per check with count, declared severity, type and colour band."""
    stored = store_check_failures(spark, tables_dir)
    return quality.failure_summary(stored, tables(spark, tables_dir).check_catalog)


def failure_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three short failing values per failing check."""
    return quality.failure_samples(store_check_failures(spark, tables_dir))


def failure_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored failing rows of the raw energy range check, most popular first, 20 rows."""
    from cadence.plans.reports import failure_drilldown as drill

    return drill(store_check_failures(spark, tables_dir), "raw_between_energy", 20)
