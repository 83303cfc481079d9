"""Star schema of the catalogue: five dimensions and two facts.

Every dimension is one ``groupBy`` over the enriched tracks with map-side
partial aggregation. Averages are rounded half away from zero from exact sums
(``round_ratio``), so a published average never carries binary rounding error.
Lookups of dimension keys are left equi-joins whose strategy adaptive
execution picks from measured sizes.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cadence.functions import first_match, round_ratio, surrogate_key, threshold_tier, timestamp_lit
from cadence.operators.aggregates import aggregate_with_distinct
from cadence.plans import tiers


def _exact_sum(c: str) -> Column:
    return F.sum(F.col(c).cast(DecimalType(38, 6)))


def _mean(c: str, places: int, alias: str) -> list[Column]:
    """Aggregates for a rounded mean of non-NULL values: (sum, count) pair."""
    return [_exact_sum(c).alias(f"_s_{alias}"), F.count(c).alias(f"_n_{alias}")]


def _mean_out(alias: str, places: int) -> Column:
    return round_ratio(f"_s_{alias}", f"_n_{alias}", places).alias(alias)


def _share(cond: Column, alias: str) -> Column:
    return F.count_if(cond).alias(alias)


def _d(x: float) -> Column:
    return F.lit(Decimal(str(x)))


def _stddev2(c: str) -> Column:
    return F.round(F.stddev_samp(F.col(c).cast("double")), 2)


def dim_artists(profile: DataFrame, now: datetime) -> DataFrame:
    """Artist profile with activity, consistency, versatility and reach tiers."""
    spread = F.col("max_popularity") - F.col("min_popularity")
    return profile.select(
        F.col("artist_id").alias("artist_sk"),
        "artist_name",
        "track_count",
        "avg_popularity",
        "total_streams",
        "genre_count",
        "country_count",
        "last_release_year",
        "artist_tier",
        "streaming_tier",
        threshold_tier("last_release_year", tiers.ACTIVITY_STATUS, tiers.ACTIVITY_DEFAULT).alias(
            "activity_status"
        ),
        threshold_tier(spread, tiers.CONSISTENCY_LEVELS, tiers.CONSISTENCY_DEFAULT, "<").alias(
            "consistency_level"
        ),
        threshold_tier("genre_count", tiers.VERSATILITY_LEVELS, tiers.VERSATILITY_DEFAULT).alias(
            "versatility_level"
        ),
        threshold_tier("country_count", tiers.GEOGRAPHIC_REACH, tiers.GEOGRAPHIC_DEFAULT).alias(
            "geographic_reach"
        ),
        timestamp_lit(now).alias("updated_at"),
    )


def dim_genres(enriched: DataFrame) -> DataFrame:
    """Per exact genre text: size, popularity, streams, audio means, shares and tiers."""
    n = F.col("track_count")
    agg = aggregate_with_distinct(
        enriched.where(F.col("genre").isNotNull()).withColumnRenamed("genre", "genre_name"),
        ["genre_name"],
        [
            F.count(F.lit(1)).alias("track_count"),
            *_mean("popularity_score", 2, "avg_popularity"),
            _stddev2("popularity_score").alias("stddev_popularity"),
            F.max("popularity_score").alias("max_popularity"),
            F.min("popularity_score").alias("min_popularity"),
            _exact_sum("streaming_counts").alias("_streams"),
            *_mean("streaming_counts", 0, "avg_streams_per_track"),
            *_mean("danceability", 4, "avg_danceability"),
            *_mean("energy", 4, "avg_energy"),
            *_mean("valence", 4, "avg_valence"),
            *_mean("instrumentalness", 4, "avg_instrumentalness"),
            *_mean("tempo_bpm", 2, "avg_tempo"),
            *_mean("loudness_db", 2, "avg_loudness"),
            *_mean("mood_score", 4, "avg_mood_score"),
            _share(F.col("energy_category") == "High Energy", "_high_energy"),
            _share(F.col("danceability_category").isin("Very Danceable", "Danceable"), "_danceable"),
            _share(F.col("valence_category").isin("Very Positive", "Positive"), "_positive"),
            _share(F.col("is_genre_hit"), "_hits"),
            F.mode("release_decade", True).alias("dominant_decade"),
        ],
        {"artist_count": "artist_names_raw", "years_active": "release_year"},
    )
    out = agg.select(
        surrogate_key("genre_name").alias("genre_sk"),
        "genre_name",
        "track_count",
        "artist_count",
        _mean_out("avg_popularity", 2),
        "stddev_popularity",
        "max_popularity",
        "min_popularity",
        F.col("_streams").cast("long").alias("total_streams"),
        _mean_out("avg_streams_per_track", 0),
        _mean_out("avg_danceability", 4),
        _mean_out("avg_energy", 4),
        _mean_out("avg_valence", 4),
        _mean_out("avg_instrumentalness", 4),
        _mean_out("avg_tempo", 2),
        _mean_out("avg_loudness", 2),
        _mean_out("avg_mood_score", 4),
        round_ratio("_high_energy", n, 4).alias("pct_high_energy"),
        round_ratio("_danceable", n, 4).alias("pct_danceable"),
        round_ratio("_positive", n, 4).alias("pct_positive_mood"),
        round_ratio("_hits", n, 4).alias("hit_rate"),
        "dominant_decade",
        "years_active",
    )
    e, d, i, v = (F.col(c) for c in ["avg_energy", "avg_danceability", "avg_instrumentalness", "avg_valence"])
    return out.withColumn(
        "genre_profile",
        first_match(
            [
                ((e > 0.7) & (d > 0.6), "High Energy Dance"),
                (i > 0.5, "Instrumental"),
                ((v < 0.3) & (e < 0.4), "Melancholic"),
                (d > 0.7, "Dance-Focused"),
                (e < 0.4, "Chill/Ambient"),
            ],
            "Balanced",
        ),
    ).withColumn(
        "genre_size_tier", threshold_tier("track_count", tiers.GENRE_SIZE_TIERS, tiers.GENRE_SIZE_DEFAULT)
    )


def dim_countries(enriched: DataFrame, country_seed: DataFrame) -> DataFrame:
    """Per exact country text: statistics, modal genre, seed name and region, two tiers.

    The seed is a fixed lookup keyed by country code; it is joined after
    aggregation, to one row per country, so the join is tiny either way.
    """
    agg = aggregate_with_distinct(
        enriched.where(F.col("country").isNotNull()).withColumnRenamed("country", "country_code"),
        ["country_code"],
        [
            F.count(F.lit(1)).alias("track_count"),
            *_mean("popularity_score", 2, "avg_popularity"),
            F.max("popularity_score").alias("max_popularity"),
            _exact_sum("streaming_counts").alias("_streams"),
            *_mean("streaming_counts", 0, "avg_streams_per_track"),
            *_mean("danceability", 4, "avg_danceability"),
            *_mean("energy", 4, "avg_energy"),
            *_mean("valence", 4, "avg_valence"),
            *_mean("tempo_bpm", 2, "avg_tempo"),
            *_mean("mood_score", 4, "avg_mood_score"),
            F.mode("genre", True).alias("dominant_genre"),
            F.min("release_year").alias("first_release_year"),
            F.max("release_year").alias("last_release_year"),
        ],
        {"artist_count": "artist_names_raw", "genre_count": "genre", "label_count": "record_label"},
    )
    seed = country_seed.select(
        F.col("country_code").alias("_seed_code"),
        F.col("country_name").alias("_seed_name"),
        F.col("region").alias("_seed_region"),
    )
    joined = agg.join(seed, F.col("country_code") == F.col("_seed_code"), "left")
    out = joined.select(
        surrogate_key("country_code").alias("country_sk"),
        "country_code",
        F.coalesce("_seed_name", "country_code").alias("country_name"),
        F.col("_seed_region").alias("region"),
        "track_count",
        "artist_count",
        "genre_count",
        "label_count",
        _mean_out("avg_popularity", 2),
        "max_popularity",
        F.col("_streams").cast("long").alias("total_streams"),
        _mean_out("avg_streams_per_track", 0),
        _mean_out("avg_danceability", 4),
        _mean_out("avg_energy", 4),
        _mean_out("avg_valence", 4),
        _mean_out("avg_tempo", 2),
        _mean_out("avg_mood_score", 4),
        "dominant_genre",
        "first_release_year",
        "last_release_year",
    )
    e, d, v = F.col("avg_energy"), F.col("avg_danceability"), F.col("avg_valence")
    return out.withColumn(
        "market_tier", threshold_tier("track_count", tiers.MARKET_TIERS, tiers.MARKET_DEFAULT)
    ).withColumn(
        "music_mood_profile",
        first_match(
            [
                ((e > 0.65) & (d > 0.6), "High Energy"),
                (v > 0.6, "Upbeat"),
                (v < 0.4, "Melancholic"),
            ],
            "Balanced",
        ),
    )


def dim_labels(enriched: DataFrame) -> DataFrame:
    """Per exact record-label text (non-NULL, non-empty): portfolio statistics and three tiers."""
    n = F.col("track_count")
    agg = aggregate_with_distinct(
        enriched.where(F.col("record_label").isNotNull() & (F.col("record_label") != "")).withColumnRenamed(
            "record_label", "label_name"
        ),
        ["label_name"],
        [
            F.count(F.lit(1)).alias("track_count"),
            *_mean("popularity_score", 2, "avg_popularity"),
            _stddev2("popularity_score").alias("stddev_popularity"),
            F.max("popularity_score").alias("max_popularity"),
            _exact_sum("streaming_counts").alias("_streams"),
            *_mean("streaming_counts", 0, "avg_streams_per_track"),
            F.max("streaming_counts").alias("max_streams_single_track"),
            _share(F.col("is_genre_hit"), "_hits"),
            _share(F.col("popularity_tier") == "Very Popular", "_top"),
            *_mean("danceability", 4, "avg_danceability"),
            *_mean("energy", 4, "avg_energy"),
            *_mean("valence", 4, "avg_valence"),
            F.mode("genre", True).alias("primary_genre"),
            F.min("release_year").alias("first_release_year"),
            F.max("release_year").alias("last_release_year"),
        ],
        {"artist_count": "artist_names_raw", "genre_count": "genre", "country_count": "country"},
    )
    out = agg.select(
        surrogate_key("label_name").alias("label_sk"),
        "label_name",
        "track_count",
        "artist_count",
        "genre_count",
        "country_count",
        _mean_out("avg_popularity", 2),
        "stddev_popularity",
        "max_popularity",
        F.col("_streams").cast("long").alias("total_streams"),
        _mean_out("avg_streams_per_track", 0),
        "max_streams_single_track",
        round_ratio("_hits", n, 4).alias("hit_rate"),
        round_ratio("_top", n, 4).alias("top_tier_rate"),
        _mean_out("avg_danceability", 4),
        _mean_out("avg_energy", 4),
        _mean_out("avg_valence", 4),
        "primary_genre",
        "first_release_year",
        "last_release_year",
    )
    tc, ap = F.col("track_count"), F.col("avg_popularity")
    return (
        out.withColumn(
            "label_tier",
            first_match(
                [
                    ((tc >= 1000) & (ap >= 50), "Major Label"),
                    ((tc >= 100) & (ap >= 40), "Mid-Size Label"),
                    (tc >= 10, "Indie Label"),
                ],
                "Micro Label",
            ),
        )
        .withColumn(
            "success_classification",
            threshold_tier("hit_rate", tiers.SUCCESS_CLASSES, tiers.SUCCESS_DEFAULT),
        )
        .withColumn(
            "portfolio_diversity",
            threshold_tier("genre_count", tiers.PORTFOLIO_DIVERSITY, tiers.PORTFOLIO_DEFAULT),
        )
    )


def date_key(month_start: Column) -> Column:
    """Key of a month: MD5 of its first instant as ``YYYY-MM-DD HH:MM:SS`` text."""
    return surrogate_key(F.date_format(month_start, "yyyy-MM-dd HH:mm:ss"))


def dim_date(
    spark: SparkSession,
    now: datetime,
    start: date = date(2015, 1, 1),
    end: date = date(2026, 1, 1),
) -> DataFrame:
    """Month spine from ``start`` up to, not including, ``end`` with calendar attributes.

    The spine has one row per month (132 for 2015-2025); it is generated by
    ``sequence`` inside one tiny plan rather than read from anywhere.
    """
    months = spark.range(1).select(
        F.explode(
            F.sequence(
                F.lit(start), F.add_months(F.lit(end), -1), F.expr("interval 1 month")
            )
        ).alias("m")
    )
    m = F.col("m")
    month = F.month(m)
    return months.select(
        date_key(m.cast("timestamp")).alias("date_sk"),
        m.alias("date_month_start"),
        F.year(m).alias("year"),
        month.alias("month"),
        F.quarter(m).alias("quarter"),
        F.rpad(F.date_format(m, "MMMM"), 9, " ").alias("month_name"),
        F.date_format(m, "MMM").alias("month_name_short"),
        F.concat(F.lit("Q"), F.quarter(m).cast("string")).alias("quarter_name"),
        F.date_format(m, "yyyy-MM").alias("year_month"),
        threshold_tier(F.year(m), tiers.DECADES, tiers.DECADE_DEFAULT).alias("decade"),
        F.when(month <= 6, "H1").otherwise("H2").alias("half_year"),
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
        .alias("season"),
        (F.year(m) == F.lit(now.year)).alias("is_current_year"),
        F.dayofmonth(F.last_day(m)).alias("days_in_month"),
        timestamp_lit(now).alias("updated_at"),
    )


FACT_COLUMNS = [
    "track_sk", "track_id", "genre_sk", "country_sk", "label_sk", "release_date_sk",
    "track_name", "artists", "genre", "country", "record_label", "release_year",
    "release_month", "popularity_score", "streaming_counts",
]

FACT_EXTRA_COLUMNS = [
    "album_name", "energy", "danceability", "instrumentalness", "valence", "tempo_bpm",
    "loudness_db", "mood_score", "popularity_tier", "tempo_category", "energy_category",
    "streaming_tier", "release_decade", "audio_profile", "loudness_category",
    "danceability_category", "valence_category", "relative_popularity",
    "popularity_percentile_in_genre", "streaming_percentile", "is_genre_hit",
    "genre_avg_popularity", "had_duplicates", "_loaded_at", "_processed_at", "_run_id",
]


def release_month_key(year: Column, month: Column, first_year: int = 2015, last_year: int = 2025) -> Column:
    """``dim_date`` key of (year, month), NULL when the month is outside the calendar spine."""
    inside = year.between(first_year, last_year) & month.between(1, 12)
    return F.when(inside, surrogate_key(F.format_string("%04d-%02d-01 00:00:00", year, month)))


def natural_key_lookup(natural: Column, blank_is_missing: bool = False) -> Column:
    """Surrogate key of a dimension row from its natural key, NULL for a NULL key.

    Dimension keys are deterministic hashes of their natural key, and every
    dimension is built from the same enriched rows as the fact, so the key
    of each non-NULL value is known without joining the dimension. The
    relationship checks of the suite confirm that every key exists.
    """
    present = natural.isNotNull() & (natural != "") if blank_is_missing else natural.isNotNull()
    return F.when(present, surrogate_key(natural))


def fct_tracks(enriched: DataFrame, now: datetime) -> DataFrame:
    """Every enriched track with genre, country, label and release-month keys.

    One projection over the enriched rows, no join: keys are the same
    deterministic hashes the dimensions use (labels skip the empty text, as
    the label dimension does), and the release month resolves against the
    2015-2025 month spine. Ranks and genre statistics are passed on if
    ``enriched`` has them.
    """
    return enriched.select(
        surrogate_key("track_id").alias("track_sk"),
        "track_id",
        natural_key_lookup(F.col("genre")).alias("genre_sk"),
        natural_key_lookup(F.col("country")).alias("country_sk"),
        natural_key_lookup(F.col("record_label"), blank_is_missing=True).alias("label_sk"),
        release_month_key(F.col("release_year"), F.col("release_month")).alias("release_date_sk"),
        "track_name",
        F.col("artist_names_raw").alias("artists"),
        "genre",
        "country",
        "record_label",
        "release_year",
        "release_month",
        "popularity_score",
        "streaming_counts",
        timestamp_lit(now).alias("updated_at"),
        *[c for c in FACT_EXTRA_COLUMNS if c in enriched.columns],
    )


def fct_streaming_metrics(fact: DataFrame) -> DataFrame:
    """Aggregate fact by (genre, country, release_year), all three non-NULL."""
    n = F.col("track_count")
    agg = aggregate_with_distinct(
        fact.where(F.col("genre").isNotNull() & F.col("country").isNotNull() & F.col("release_year").isNotNull()),
        ["genre", "country", "release_year"],
        [
            F.count(F.lit(1)).alias("track_count"),
            _exact_sum("streaming_counts").alias("_streams"),
            *_mean("streaming_counts", 0, "avg_streams_per_track"),
            F.max("streaming_counts").alias("max_streams"),
            F.min("streaming_counts").alias("min_streams"),
            *_mean("popularity_score", 2, "avg_popularity"),
            _stddev2("popularity_score").alias("stddev_popularity"),
            F.max("popularity_score").alias("max_popularity"),
            *_mean("danceability", 4, "avg_danceability"),
            *_mean("energy", 4, "avg_energy"),
            *_mean("valence", 4, "avg_valence"),
            *_mean("tempo_bpm", 2, "avg_tempo"),
            *_mean("mood_score", 4, "avg_mood_score"),
            _share(F.col("popularity_tier") == "Very Popular", "very_popular_count"),
            _share(F.col("popularity_tier") == "Popular", "popular_count"),
            _share(F.col("streaming_tier") == "Billion Club", "billion_club_count"),
            _share(F.col("is_genre_hit"), "hit_count"),
            _share(F.col("energy_category") == "High Energy", "high_energy_count"),
            _share(F.col("danceability_category").isin("Very Danceable", "Danceable"), "danceable_count"),
            _share(F.col("valence_category").isin("Very Positive", "Positive"), "positive_mood_count"),
        ],
        {"artist_count": "artists"},
    )
    joined = agg.withColumn("genre_sk", natural_key_lookup(F.col("genre"))).withColumn(
        "country_sk", natural_key_lookup(F.col("country"))
    )
    return joined.select(
        surrogate_key("genre", "country", "release_year").alias("metric_sk"),
        "genre",
        "country",
        "release_year",
        "genre_sk",
        "country_sk",
        "track_count",
        "artist_count",
        F.col("_streams").cast("long").alias("total_streams"),
        _mean_out("avg_streams_per_track", 0),
        "max_streams",
        "min_streams",
        _mean_out("avg_popularity", 2),
        "stddev_popularity",
        "max_popularity",
        _mean_out("avg_danceability", 4),
        _mean_out("avg_energy", 4),
        _mean_out("avg_valence", 4),
        _mean_out("avg_tempo", 2),
        _mean_out("avg_mood_score", 4),
        "very_popular_count",
        "popular_count",
        "billion_club_count",
        "hit_count",
        "high_energy_count",
        "danceable_count",
        "positive_mood_count",
        round_ratio("hit_count", n, 4).alias("hit_rate"),
        round_ratio("very_popular_count", n, 4).alias("very_popular_rate"),
        round_ratio("high_energy_count", n, 4).alias("high_energy_rate"),
        round_ratio("danceable_count", n, 4).alias("danceable_rate"),
        round_ratio("positive_mood_count", n, 4).alias("positive_mood_rate"),
    )
