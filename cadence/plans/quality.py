"""Quality of the track warehouse: singular checks, scorecard, monitor metrics, SLA,
failure summaries, alerts and the build gate."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cadence.config import QualityThresholds
from cadence.functions import hours_between, round_ratio, timestamp_lit
from cadence.plans import tiers

# ---------------------------------------------------------------------------
# Singular checks (hand-written failure queries)
# ---------------------------------------------------------------------------

AUDIO_FEATURES = ["energy", "danceability", "instrumentalness", "valence"]


def audio_features_bounded(staged: DataFrame) -> DataFrame:
    """Each (staged row, feature) outside 0..1, found in one scan via unpivot."""
    long = staged.select(
        "track_id",
        "track_name",
        F.inline(
            F.array(
                *[F.struct(F.lit(f).alias("feature_name"), F.col(f).alias("feature_value")) for f in AUDIO_FEATURES]
            )
        ),
    )
    v = F.col("feature_value")
    reason = F.when(v < 0, "BELOW_ZERO").when(v > 1, "ABOVE_ONE")
    return long.select("track_id", "track_name", "feature_name", "feature_value", reason.alias("failure_reason")).where(
        F.col("failure_reason").isNotNull()
    )


def release_year_failures(staged: DataFrame, first: int = 2015, last: int = 2025) -> DataFrame:
    y = F.col("release_year")
    reason = F.when(y < first, "YEAR_TOO_EARLY").when(y > last, "YEAR_TOO_LATE")
    return staged.select(
        "track_id", "track_name", "release_date_raw", "release_year", reason.alias("failure_reason")
    ).where(F.col("failure_reason").isNotNull())


def negative_stream_failures(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("streaming_counts") < 0).select(
        "track_id", "track_name", "streaming_counts", F.lit("NEGATIVE_STREAMS").alias("failure_reason")
    )


def tempo_failures(staged: DataFrame, low: int = 40, high: int = 250) -> DataFrame:
    t = F.col("tempo_bpm")
    reason = F.when(t < low, "TEMPO_TOO_LOW").when(t > high, "TEMPO_TOO_HIGH")
    return staged.select("track_id", "track_name", "tempo_bpm", reason.alias("failure_reason")).where(
        F.col("failure_reason").isNotNull()
    )


def orphan_genre_facts(fact: DataFrame, genres: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL genre key is missing from the genre dimension."""
    keys = genres.select(F.col("genre_sk").alias("_dim_sk")).distinct()
    return (
        fact.where(F.col("genre_sk").isNotNull())
        .join(keys, F.col("genre_sk") == F.col("_dim_sk"), "left_anti")
        .select("track_id", "genre_sk", F.lit("ORPHAN_GENRE_FK").alias("failure_reason"))
    )


# ---------------------------------------------------------------------------
# Scorecard
# ---------------------------------------------------------------------------

# (dimension, metric_name, threshold, lower_is_better)
SCORECARD_METRICS = [
    ("Completeness", "track_name_completeness", 0.95, False),
    ("Completeness", "genre_completeness", 0.90, False),
    ("Completeness", "country_completeness", 0.85, False),
    ("Accuracy", "popularity_in_range", 0.999, False),
    ("Accuracy", "audio_features_valid", 0.999, False),
    ("Accuracy", "tempo_reasonable", 0.95, False),
    ("Consistency", "genre_fk_valid", 0.99, False),
    ("Consistency", "country_fk_valid", 0.99, False),
    ("Timeliness", "data_freshness_hours", 48.0, True),
    ("Validity", "popularity_tier_valid", 1.0, False),
    ("Validity", "streaming_counts_positive", 1.0, False),
    ("Validity", "release_year_valid", 0.95, False),
    ("Uniqueness", "track_id_unique", 1.0, False),
]


def _in(c: str, lo: float, hi: float) -> Column:
    return F.col(c).between(F.lit(lo), F.lit(hi))


def _with_fk_flags(fact: DataFrame, genres: DataFrame, countries: DataFrame) -> DataFrame:
    g = genres.select(F.col("genre_sk").alias("_g_sk")).distinct().withColumn("_g_hit", F.lit(True))
    c = countries.select(F.col("country_sk").alias("_c_sk")).distinct().withColumn("_c_hit", F.lit(True))
    return fact.join(g, F.col("genre_sk") == F.col("_g_sk"), "left").join(
        c, F.col("country_sk") == F.col("_c_sk"), "left"
    )


#: Scorecard metrics that test each row by itself.
ROW_CONDITIONS = {
    "track_name_completeness": lambda: F.col("track_name").isNotNull(),
    "genre_completeness": lambda: F.col("genre").isNotNull(),
    "country_completeness": lambda: F.col("country").isNotNull(),
    "popularity_in_range": lambda: _in("popularity_score", 0, 100),
    "audio_features_valid": lambda: _in("danceability", 0, 1) & _in("energy", 0, 1) & _in("valence", 0, 1),
    "tempo_reasonable": lambda: _in("tempo_bpm", 40, 250),
    "popularity_tier_valid": lambda: F.col("popularity_tier").isin(tiers.POPULARITY_LABELS),
    "streaming_counts_positive": lambda: F.col("streaming_counts") >= 0,
    "release_year_valid": lambda: _in("release_year", 2015, 2025),
}


def scorecard_counts() -> list[Column]:
    """Rows that pass each of ``ROW_CONDITIONS``, and those with a release year (``_years``)."""
    return [*[F.count_if(test()).alias(name) for name, test in ROW_CONDITIONS.items()], F.count("release_year").alias("_years")]


def quality_scorecard(
    fact: DataFrame,
    genres: DataFrame,
    countries: DataFrame,
    now: datetime,
    run_id: str,
    table_name: str = "fct_tracks",
) -> DataFrame:
    """The thirteen metrics of the track fact, fused into one aggregate.

    Each ratio is kept as an exact (numerator, denominator) pair; the
    published value is rounded to 4 places and the verdict uses the exact
    value. On an empty fact every value and verdict is NULL.
    """
    tested = fact.groupBy("genre_sk", "country_sk").agg(
        F.count(F.lit(1)).alias("n"), F.max("_processed_at").alias("_latest"), *scorecard_counts()
    )
    # Keys are looked up once for each pair, however many rows have it.
    flagged = _with_fk_flags(tested, genres, countries)
    known = lambda key, hit: F.sum(F.when(F.col(key).isNull() | F.col(hit).isNotNull(), F.col("n")).otherwise(0))
    sums = flagged.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["n", "_years", *ROW_CONDITIONS]],
        known("genre_sk", "_g_hit").alias("genre_fk_valid"),
        known("country_sk", "_c_hit").alias("country_fk_valid"),
        F.max("_latest").alias("_latest"),
    )
    unique = fact.agg(F.count_distinct("track_id").alias("track_id_unique"))
    stats = sums.join(F.broadcast(unique))  # one row each
    n = F.col("n")
    rows = []
    for dim, name, threshold, lower in SCORECARD_METRICS:
        thr = F.lit(Decimal(str(threshold)))
        if name == "data_freshness_hours":
            exact = hours_between(timestamp_lit(now), F.col("_latest"))
            value = F.round(exact, 4).cast("double")
            passed = exact <= thr
        else:
            den = F.col("_years") if name == "release_year_valid" else n
            num = F.col(name)
            value = round_ratio(num, den, 4)
            passed = F.when(den > 0, num.cast(DecimalType(38, 6)) >= thr * den)
        rows.append(
            F.struct(
                F.lit(dim).alias("dimension"),
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("metric_name"),
                F.when(n > 0, value).alias("metric_value"),
                F.lit(float(threshold)).alias("threshold_value"),
                F.when(n > 0, passed).alias("passed"),
            )
        )
    return stats.select(F.inline(F.array(*rows))).select(
        "*", timestamp_lit(now).alias("calculated_at"), F.lit(run_id).alias("run_id")
    )


# ---------------------------------------------------------------------------
# Four-hourly monitor
# ---------------------------------------------------------------------------


def monitor_metrics(fact: DataFrame, thresholds: QualityThresholds = QualityThresholds()) -> DataFrame:
    """Ten monitor metrics of the fact in one aggregate; no rows for an empty fact.

    Ratios are rounded half away from zero (4 places, duplicate ratio 6) and
    verdicts use the rounded value. Counts always pass.
    """
    stats = fact.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("track_name").alias("track_name"),
        F.count("genre").alias("genre"),
        F.count("country").alias("country"),
        F.count_distinct("track_id").alias("unique"),
        F.count_if(_in("popularity_score", 0, 100)).alias("popularity"),
        F.count_if(_in("danceability", 0, 1)).alias("danceability"),
        F.count_if(_in("energy", 0, 1)).alias("energy"),
    )
    n = F.col("n")
    ratio_pass = float(thresholds.monitor_ratio_pass)
    dup_max = float(thresholds.max_duplicate_ratio)

    def row(dim: str, name: str, value: Column, threshold: float | None, passed: Column) -> Column:
        return F.struct(
            F.lit(dim).alias("dimension"),
            F.lit(name).alias("metric_name"),
            value.cast("double").alias("metric_value"),
            F.lit(threshold).cast("double").alias("threshold_value"),
            passed.alias("passed"),
        )

    def ratio(name: str, col: str, dim: str) -> Column:
        v = round_ratio(col, "n", 4)
        return row(dim, name, v, ratio_pass, v >= F.lit(ratio_pass))

    # 1 - unique / n to 6 places = (n - unique) / n to 6 places.
    dup = round_ratio(n - F.col("unique"), n, 6)
    rows = [
        row("Completeness", "total_rows", n, None, F.lit(True)),
        ratio("track_name_ratio", "track_name", "Completeness"),
        ratio("genre_ratio", "genre", "Completeness"),
        ratio("country_ratio", "country", "Completeness"),
        row("Uniqueness", "total_records", n, None, F.lit(True)),
        row("Uniqueness", "unique_records", F.col("unique"), None, F.lit(True)),
        row("Uniqueness", "duplicate_ratio", dup, dup_max, dup <= F.lit(dup_max)),
        ratio("popularity_valid_ratio", "popularity", "Accuracy"),
        ratio("danceability_valid_ratio", "danceability", "Accuracy"),
        ratio("energy_valid_ratio", "energy", "Accuracy"),
    ]
    return stats.where(n > 0).select(F.inline(F.array(*rows)))


def sla_status(fact: DataFrame, now: datetime, sla_hours: int = 24, column: str = "_processed_at") -> DataFrame:
    """Newest processing time, hours since it (999 when empty) and the SLA verdict."""
    latest = fact.agg(F.max(column).alias("latest_load"))
    hours = F.coalesce(
        F.round(hours_between(timestamp_lit(now), F.col("latest_load")), 2).cast("double"), F.lit(999.0)
    )
    return latest.select(
        "latest_load",
        hours.alias("hours_since_load"),
        F.lit(sla_hours).cast("int").alias("sla_hours"),
        (hours <= F.lit(sla_hours)).alias("sla_met"),
    )


# ---------------------------------------------------------------------------
# Failure summary, samples, alerts, gate
# ---------------------------------------------------------------------------


def test_type(check_type: Column) -> Column:
    return (
        F.when(check_type == "not_null", "NULL Check")
        .when(check_type == "unique", "Uniqueness")
        .when(check_type == "accepted_values", "Valid Values")
        .when(check_type == "relationship", "FK Reference")
        .when(check_type.isin("between", "length_between"), "Expectation")
        .otherwise("Other")
    )


def failure_summary(failures: DataFrame, catalog: DataFrame, red_from: int = 10) -> DataFrame:
    """One row per check with stored failures: count, declared severity, type, colour band."""
    counts = failures.groupBy("check_id").agg(F.count(F.lit(1)).alias("failed_records"))
    meta = catalog.select("check_id", F.col("severity").alias("_declared"), "check_type")
    joined = counts.join(meta, "check_id", "left")
    return joined.select(
        "check_id",
        "failed_records",
        F.col("_declared").alias("severity"),
        test_type(F.col("check_type")).alias("test_type"),
        F.when(F.col("failed_records") >= red_from, "red").otherwise("yellow").alias("band"),
    ).orderBy(
        F.when(F.col("severity") == "error", 0).otherwise(1),
        F.col("failed_records").desc(),
        "check_id",
    )


def failure_samples(failures: DataFrame, per_check: int = 3, width: int = 25) -> DataFrame:
    """Up to ``per_check`` short samples of failing values per check, for alert text.

    Samples are the smallest distinct short texts of each check, chosen by
    ``per_check`` rounds of ``min`` over the distinct texts. Every round is a
    map-side combined aggregate, so a check with millions of failures never
    gathers them in one task. Empty values are skipped.
    """
    short = failures.select(
        "check_id", F.substring(F.coalesce("tested_value", F.lit("")), 1, width).alias("sample")
    ).where(F.col("sample") != "")
    distinct = short.groupBy("check_id", "sample").agg(F.count(F.lit(1)).alias("_rows"))
    picked = distinct.groupBy("check_id").agg(F.min("sample").alias("_s0"))
    for i in range(1, per_check):
        last = picked.select(F.col("check_id").alias("_cid"), F.col(f"_s{i - 1}").alias("_last"))
        nxt = (
            distinct.join(last, F.col("check_id") == F.col("_cid"), "inner")
            .where(F.col("sample") > F.col("_last"))
            .groupBy("check_id")
            .agg(F.min("sample").alias(f"_s{i}"))
        )
        picked = picked.join(nxt, "check_id", "left")
    samples = F.array_compact(F.array(*[F.col(f"_s{i}") for i in range(per_check)]))
    readable = F.initcap(F.regexp_replace(F.col("check_id"), "_", " "))
    return picked.select("check_id", readable.alias("check_name"), F.array_join(samples, ", ").alias("samples"))


def evaluate_alerts(
    summary: DataFrame,
    sla: DataFrame,
    metrics: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Alert rows: failing checks, an SLA miss, a high duplicate ratio, low quality ratios."""
    checks = summary.select(
        F.lit("CHECK").alias("alert_type"),
        F.col("check_id").alias("subject"),
        F.col("failed_records").cast("double").alias("value"),
        "severity",
        F.format_string("Check %s failed on %d records", F.col("check_id"), F.col("failed_records")).alias("message"),
    )
    sla_rows = sla.where(F.col("sla_met") == F.lit(False)).select(
        F.lit("SLA").alias("alert_type"),
        F.lit("sla").alias("subject"),
        F.col("hours_since_load").cast("double").alias("value"),
        F.lit("error").alias("severity"),
        F.format_string("SLA missed: %.2f hours since last load", F.col("hours_since_load")).alias("message"),
    )
    v = F.col("metric_value")
    is_dup = F.col("metric_name") == "duplicate_ratio"
    high = is_dup & (v > F.lit(thresholds.alert_duplicate_ratio))
    low = ~is_dup & F.col("metric_name").contains("ratio") & (v < F.lit(thresholds.alert_low_ratio))
    metric_rows = metrics.where(high | low).select(
        F.when(is_dup, "HIGH").otherwise("LOW").alias("alert_type"),
        F.col("metric_name").alias("subject"),
        v.alias("value"),
        F.lit("warn").alias("severity"),
        F.format_string("Metric %s is %.4f", F.col("metric_name"), v).alias("message"),
    )
    return checks.unionByName(sla_rows).unionByName(metric_rows)


def with_samples(alerts: DataFrame, samples: DataFrame) -> DataFrame:
    """Alerts with the samples of failing values of their check, NULL where there are none."""
    of_check = (F.col("alert_type") == "CHECK") & (F.col("subject") == F.col("check_id"))
    return alerts.join(samples.select("check_id", "samples"), of_check, "left").drop("check_id")


def quality_gate(results: DataFrame) -> DataFrame:
    """One verdict for a run: fail on any error-status check; warnings never fail."""
    s = F.col("status")
    return results.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(s == "pass").alias("passed"),
        F.count_if(s == "warn").alias("warned"),
        F.count_if(s == "error").alias("errored"),
    ).select("*", F.when(F.col("errored") > 0, "fail").otherwise("pass").alias("gate"))
