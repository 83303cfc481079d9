"""Reports over the marts and the scorecard: dashboard panels and notebook summaries.

Top-k reports order by their measure and break ties on their key, then
``limit`` (planned as a bounded top-k per partition plus one small merge).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import round_half_up, round_ratio

CORRELATION_FEATURES = [
    "danceability", "energy", "valence", "tempo_bpm", "loudness_db", "popularity_score", "streaming_counts",
]


def dimension_status(scorecard: DataFrame) -> DataFrame:
    """Mean metric per dimension with a red, yellow or green band."""
    mean = scorecard.groupBy("dimension").agg(F.avg("metric_value").alias("mean_value"))
    d, v = F.col("dimension"), F.col("mean_value")

    def band(green: float, yellow: float):
        return F.when(v >= green, "green").when(v >= yellow, "yellow").otherwise("red")

    return mean.select(
        "dimension",
        "mean_value",
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(d.isin("Completeness", "Consistency"), band(0.95, 0.90))
        .when(d.isin("Accuracy", "Validity"), band(0.99, 0.95))
        .when(d == "Uniqueness", band(1.0, 0.99))
        .when(d == "Timeliness", F.when(v >= 48, "red").when(v >= 24, "yellow").otherwise("green"))
        .alias("band"),
    )


def dimension_scores(scorecard: DataFrame) -> DataFrame:
    """Score per dimension (Timeliness as 1 - least(hours / threshold, 1)), tests passed and total."""
    score = F.when(
        F.col("dimension") == "Timeliness",
        F.lit(1.0) - F.least(F.col("metric_value") / F.col("threshold_value"), F.lit(1.0)),
    ).otherwise(F.col("metric_value"))
    return scorecard.groupBy("dimension").agg(
        round_half_up(F.avg(score), 4).alias("score"),
        F.count_if(F.col("passed") == F.lit(True)).alias("tests_passed"),
        F.count(F.lit(1)).alias("tests_total"),
    )


def metric_report(scorecard: DataFrame, failed_only: bool = False) -> DataFrame:
    """Metrics with PASS or FAIL, failures first, then by dimension and name."""
    status = F.when(F.col("passed") == F.lit(True), "PASS").when(F.col("passed") == F.lit(False), "FAIL")
    out = scorecard.select("dimension", "metric_name", "metric_value", "threshold_value", status.alias("status"))
    if failed_only:
        out = out.where(F.col("status") == "FAIL")
    return out.orderBy(F.when(F.col("status") == "FAIL", 0).otherwise(1), "dimension", "metric_name")


def pass_fail_totals(scorecard: DataFrame) -> DataFrame:
    return scorecard.agg(
        F.count_if(F.col("passed") == F.lit(True)).alias("passing"),
        F.count_if(F.col("passed") == F.lit(False)).alias("failing"),
        F.count(F.lit(1)).alias("total"),
    )


def failure_drilldown(stored: DataFrame, check_id: str, k: int = 20) -> DataFrame:
    """One check's stored failing rows, most popular first, first ``k``.

    Reads only the check's partition; the failing row's JSON is parsed for
    the four shown fields only.
    """
    rows = stored.where(F.col("check_id") == check_id).select(
        F.from_json(
            "failing_row", "track_id string, track_name string, popularity bigint, energy double"
        ).alias("r")
    )
    return rows.select("r.track_id", "r.track_name", "r.popularity", "r.energy").orderBy(
        F.col("popularity").desc_nulls_last(), F.col("track_id").asc_nulls_last()
    ).limit(k)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.col("row_count").desc(), "table_name")


def top_segments(metrics: DataFrame, k: int = 20) -> DataFrame:
    return metrics.orderBy(
        F.col("total_streams").desc_nulls_last(), "genre", "country", "release_year"
    ).limit(k).select(
        "genre", "country", F.col("release_year").alias("year"), "track_count", "total_streams", "avg_popularity"
    )


def top_tracks(fact: DataFrame, k: int = 10) -> DataFrame:
    return fact.orderBy(F.col("streaming_counts").desc_nulls_last(), F.col("track_id").asc_nulls_last()).limit(k).select(
        "track_id", "track_name", "artists", "genre", "streaming_counts", "popularity_score"
    )


def tier_distribution(fact: DataFrame) -> DataFrame:
    """Tracks and share of tracks per popularity tier.

    The total is a window over the grouped counts, which hold one row per
    tier, so it never touches the fact rows again.
    """
    counts = fact.groupBy("popularity_tier").agg(F.count(F.lit(1)).alias("track_count"))
    total = F.sum("track_count").over(Window.partitionBy())
    return counts.select(
        "popularity_tier",
        "track_count",
        (F.col("track_count").cast("double") / total.cast("double")).alias("share"),
    ).orderBy(F.col("track_count").desc(), "popularity_tier")


def top_genres_by_tracks(genres: DataFrame, k: int = 15) -> DataFrame:
    return genres.orderBy(F.col("track_count").desc(), F.col("genre_name").asc()).limit(k).select(
        "genre_name", "track_count", "avg_popularity", "total_streams", "genre_size_tier"
    )


def top_artists_by_streams(artists: DataFrame, k: int = 15) -> DataFrame:
    return artists.orderBy(F.col("total_streams").desc_nulls_last(), F.col("artist_sk").asc()).limit(k).select(
        "artist_sk", "artist_name", "track_count", "total_streams", "artist_tier"
    )


def countries_by_tracks(countries: DataFrame) -> DataFrame:
    return countries.select(
        "country_code", "country_name", "region", "track_count", "total_streams", "market_tier"
    ).orderBy(F.col("track_count").desc(), F.col("country_code").asc())


def streams_by_genre(metrics: DataFrame, k: int = 10) -> DataFrame:
    rolled = metrics.groupBy("genre").agg(
        F.sum("total_streams").alias("total_streams"), F.sum("track_count").alias("track_count")
    )
    return rolled.orderBy(F.col("total_streams").desc_nulls_last(), "genre").limit(k)


def streams_by_year(metrics: DataFrame, first: int = 2015, last: int = 2025) -> DataFrame:
    return (
        metrics.where(F.col("release_year").between(first, last))
        .groupBy("release_year")
        .agg(F.sum("total_streams").alias("total_streams"), F.sum("track_count").alias("track_count"))
        .orderBy("release_year")
    )


def streaming_cube(fact: DataFrame) -> DataFrame:
    """Tracks, artists and streams for every combination of genre, country and year, with all subtotals.

    NULL stands for all values. Rows are first counted per combination and artist, so the
    eight levels are built from these counts instead of the fact.
    """
    levels = ["genre", "country", "release_year"]
    present = fact.where(" and ".join(f"{c} is not null" for c in levels))
    counted = present.groupBy(*levels, "artists").agg(
        F.count(F.lit(1)).alias("n"), F.sum("streaming_counts").alias("streams"),
        F.sum("popularity_score").alias("points"), F.count("popularity_score").alias("rated"),
    )
    cube = counted.cube(*levels).agg(
        F.sum("n").alias("track_count"), F.count_distinct("artists").alias("artist_count"), F.sum("streams").alias("total_streams"),
        F.try_divide(F.sum("points"), F.sum("rated")).alias("avg_popularity"),
    )
    # Without any row there is no total either.
    return cube.where("track_count > 0")


def audio_feature_correlation(fact: DataFrame, features: list[str] = CORRELATION_FEATURES) -> DataFrame:
    """Pairwise sample Pearson correlation over fact rows with danceability, all rows used.

    One aggregate computes, for every pair, the count of rows where both are
    present and the co-moments over exactly those rows, so NULLs elsewhere do
    not bias a pair. A zero variance gives NULL instead of an error.
    """
    rows = fact.where(F.col("danceability").isNotNull()).select(
        *[F.col(c).cast("double").alias(c) for c in features]
    )
    aggs, pairs = [], []
    for i, a in enumerate(features):
        for b in features[i + 1:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
            key = f"{a}__{b}"
            aggs += [
                F.count_if(both).alias(f"n_{key}"),
                F.covar_samp(x, y).alias(f"cov_{key}"),
                F.stddev_samp(x).alias(f"sx_{key}"),
                F.stddev_samp(y).alias(f"sy_{key}"),
            ]
            pairs.append((a, b, key))
    stats = rows.agg(*aggs)
    structs = []
    for a, b, key in pairs:
        n, sx, sy = F.col(f"n_{key}"), F.col(f"sx_{key}"), F.col(f"sy_{key}")
        corr = F.when((n >= 2) & (sx > 0) & (sy > 0), F.col(f"cov_{key}") / (sx * sy))
        corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))
        structs.append(
            F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), n.alias("pairs"), corr.alias("correlation"))
        )
    return stats.select(F.inline(F.array(*structs)))


def genre_audio_profile(fact: DataFrame, k: int = 10) -> DataFrame:
    """Ten genres (NULL genre included) with the highest mean danceability."""
    from pyspark.sql.types import DecimalType

    def s(c):
        return F.sum(F.col(c).cast(DecimalType(38, 6)))

    grouped = fact.groupBy("genre").agg(
        F.count(F.lit(1)).alias("track_count"),
        s("danceability").alias("_sd"), F.count("danceability").alias("_nd"),
        s("energy").alias("_se"), F.count("energy").alias("_ne"),
        s("valence").alias("_sv"), F.count("valence").alias("_nv"),
        s("tempo_bpm").alias("_st"), F.count("tempo_bpm").alias("_nt"),
        (s("danceability") / F.count("danceability").cast(DecimalType(12, 0))).alias("_rank"),
    )
    return grouped.orderBy(F.col("_rank").desc_nulls_last(), F.col("genre").asc_nulls_last()).limit(k).select(
        "genre",
        "track_count",
        round_ratio("_sd", "_nd", 3).alias("avg_danceability"),
        round_ratio("_se", "_ne", 3).alias("avg_energy"),
        round_ratio("_sv", "_nv", 3).alias("avg_valence"),
        round_ratio("_st", "_nt", 1).alias("avg_tempo"),
    )
