"""Intermediate models: deduplicated, enriched and artist-level tracks."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cadence.functions import (
    first_match,
    round_ratio,
    simple_lower,
    strip_whitespace,
    surrogate_key,
    threshold_tier,
)
from cadence.operators.aggregates import aggregate_with_distinct, sent_if_small
from cadence.operators.dedup import SortKey, keep_best, split_by_repetition
from cadence.operators.ranking import (
    integer_percent_rank,
    percent_rank_2dp,
    rank_at_least,
    value_ranks_from_counts,
)
from cadence.plans import tiers
from cadence.plans.staging import SOURCE_COLUMNS, STAGED_COLUMNS, stage_tracks

HIT_RANK = Decimal("0.9")

# Credit separators replaced by ';', case-insensitively and in this order.
CREDIT_SEPARATORS = [r" feat\.? ", r" ft\.? ", r" featuring "]


def dedup_key_columns() -> list[Column]:
    """Normalised (name, artist, album): lower-cased, space-trimmed, NULL album as ''."""
    def norm(c: str) -> Column:
        return simple_lower(F.btrim(F.col(c), F.lit(" ")))

    return [norm("track_name"), norm("artist_names_raw"), F.coalesce(norm("album_name"), F.lit(""))]


DEDUP_ORDER = [
    SortKey("popularity_score", descending=True),
    SortKey("streaming_counts", descending=True),
    SortKey("track_id", text=True, hexadecimal=True),
    SortKey("_load_micros", descending=True),
    SortKey("_tie", text=True, hexadecimal=True),
]

# Fields that tell apart rows tied on popularity, streams and key.
TIE_FIELDS = [
    "genre", "country", "record_label", "release_date_raw", "energy", "danceability",
    "instrumentalness", "tempo_bpm", "loudness_db",
]


def tie_break() -> Column:
    """MD5 of a canonical text of the row's other fields, for a reproducible choice among ties."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u2400")) for c in TIE_FIELDS]
    return F.md5(F.concat_ws("|", *parts))


def dedup_group() -> Column:
    """128-bit hash of the normalised name, artist and album; their lengths keep them apart."""
    parts = dedup_key_columns()
    lengths = [F.coalesce(F.length(p), F.lit(-1)) for p in parts]
    return F.unhex(F.md5(F.concat_ws(" ", *lengths, *parts)))


def _best_rows(staged: DataFrame, kept: list[str]) -> DataFrame:
    ordered = staged.select(*kept, *[c for c in STAGED_COLUMNS if c not in kept], F.unix_micros("_loaded_at").alias("_load_micros"), tie_break().alias("_tie"))
    return keep_best(ordered, [dedup_group()], DEDUP_ORDER, key_names=["_group"], count_col="duplicate_count", kept=kept)


def _with_duplicate_flags(best: DataFrame) -> DataFrame:
    return best.select(
        *STAGED_COLUMNS,
        F.lit(1).alias("duplicate_rank"),
        F.col("duplicate_count"),
        (F.col("duplicate_count") > 1).alias("had_duplicates"),
    )


def dedup_tracks(staged: DataFrame) -> DataFrame:
    """Keep the most popular staged row per normalised (name, artist, album).

    Ties go to more streams, then the smaller track_id; rows still tied go
    to the latest load and then to a hash of their other fields, so the same
    input always keeps the same row whatever its order or partitioning. Adds
    duplicate_rank (always 1), duplicate_count and had_duplicates.
    """
    return _with_duplicate_flags(_best_rows(staged, STAGED_COLUMNS))


def dedup_raw_tracks(raw: DataFrame, now: datetime, run_id: str) -> DataFrame:
    """``dedup_tracks`` of the staged ``raw`` rows, moving only rows that may have duplicates.

    Rows alone in their group stay where they are. Staging more than doubles a row. So the raw
    values of the best row of the other groups are sent, and staged there again.
    """
    staged = stage_tracks(raw, now, run_id, F.struct(*SOURCE_COLUMNS).alias("_source"))
    single, others = split_by_repetition(staged, dedup_key_columns())
    best = _best_rows(others, ["_source"]).select("_source.*", "duplicate_count")
    rows = single.select(*STAGED_COLUMNS, F.lit(1).cast("long").alias("duplicate_count")).unionByName(
        stage_tracks(best, now, run_id, F.col("duplicate_count"))
    )
    return _with_duplicate_flags(rows)


def duplicate_group_audit(staged: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Groups of two or more staged rows merged into one track, with spread of scores."""
    keyed = staged.select(*[k.alias(n) for k, n in zip(dedup_key_columns(), ["_n", "_a", "_b"])],
                          "track_id", "popularity_score")
    _, repeated = split_by_repetition(keyed, [F.col("_n"), F.col("_a"), F.col("_b")])
    groups = repeated.groupBy("_n", "_a", "_b").agg(
        F.count(F.lit(1)).alias("group_rows"),
        F.count_distinct("track_id").alias("distinct_track_ids"),
        F.min("popularity_score").alias("min_popularity"),
        F.max("popularity_score").alias("max_popularity"),
    ).where(F.col("group_rows") >= 2)
    kept = deduplicated.where(F.col("duplicate_count") >= 2).select(
        *[k.alias(n) for k, n in zip(dedup_key_columns(), ["_kn", "_ka", "_kb"])],
        F.col("track_id").alias("kept_track_id"),
    )
    on = [F.col(a).eqNullSafe(F.col(b)) for a, b in [("_n", "_kn"), ("_a", "_ka"), ("_b", "_kb")]]
    return groups.join(kept, on, "inner").select(
        "kept_track_id", "group_rows", "distinct_track_ids", "min_popularity", "max_popularity"
    )


def genre_popularity_counts(deduplicated: DataFrame) -> DataFrame:
    """Rows, and stream sums, per (exact genre, popularity); NULL genres form one group.

    This small table carries everything the genre statistics and the
    within-genre popularity ranks need, so the deduplicated rows are
    aggregated once for both.
    """
    return deduplicated.groupBy("genre", "popularity_score").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.sum(F.col("streaming_counts").cast(DecimalType(38, 0))).alias("_ss"),
        F.count("streaming_counts").alias("_sn"),
    )


def genre_statistics(counts: DataFrame) -> DataFrame:
    """Per non-NULL genre: mean popularity, mean streams and size, with exact sums."""
    pop = F.col("popularity_score")
    return (
        counts.where(F.col("genre").isNotNull())
        .groupBy(F.col("genre").alias("_stats_genre"))
        .agg(
            F.sum(pop.cast(DecimalType(38, 0)) * F.col("_cnt")).alias("_pop_sum"),
            F.sum(F.when(pop.isNotNull(), F.col("_cnt"))).alias("_pop_n"),
            F.sum("_ss").alias("_streams_sum"),
            F.sum("_sn").alias("_streams_n"),
            F.sum("_cnt").alias("genre_track_count"),
        )
        .select(
            "_stats_genre",
            "_pop_sum",
            "_pop_n",
            F.when(F.col("_pop_n") > 0, F.col("_pop_sum").cast("double") / F.col("_pop_n")).alias(
                "genre_avg_popularity"
            ),
            F.when(
                F.col("_streams_n") > 0, F.col("_streams_sum").cast("double") / F.col("_streams_n")
            ).alias("genre_avg_streams"),
            "genre_track_count",
        )
    )


def relative_popularity(pop: Column, pop_sum: Column, pop_n: Column) -> Column:
    """Compare a popularity with its genre mean using exact integer arithmetic."""
    scaled = pop.cast(DecimalType(38, 0)) * pop_n
    return (
        F.when(pop_n.isNull() | (pop_n == 0), F.lit("Unknown"))
        .when(scaled * 2 >= pop_sum * 3, F.lit("Above Average"))
        .when(scaled * 4 >= pop_sum * 3, F.lit("Average"))
        .otherwise(F.lit("Below Average"))
    )


GENRE_COLUMNS = [
    "genre_avg_popularity", "genre_avg_streams", "genre_track_count", "relative_popularity",
    "popularity_percentile_in_genre", "is_genre_hit",
]


def with_genre_context(deduplicated: DataFrame) -> DataFrame:
    """Attach genre statistics, relative popularity and the within-genre percent rank.

    One aggregate of the rows by (genre, popularity) feeds both the genre
    statistics and the exact rank; the combined table, one row per
    (genre, popularity), is joined back once. It is counted first and sent to all
    executors if it is small, so that the rows stay where they are.
    """
    counts = genre_popularity_counts(deduplicated)
    ranks = value_ranks_from_counts(
        counts.select("genre", "popularity_score", "_cnt"), "popularity_score", ["genre"]
    )
    ranks = ranks.select(
        F.col("genre").alias("_rk_genre"),
        F.col("popularity_score").alias("_rk_pop"),
        percent_rank_2dp(F.col("_before"), F.col("_group_n")).alias("popularity_percentile_in_genre"),
        rank_at_least(F.col("_before"), F.col("_group_n"), HIT_RANK).alias("is_genre_hit"),
    )
    stats = genre_statistics(counts)
    context = ranks.join(stats, F.col("_rk_genre") == F.col("_stats_genre"), "left").withColumn(
        "relative_popularity",
        relative_popularity(F.col("_rk_pop"), F.col("_pop_sum"), F.col("_pop_n")),
    )
    context = context.select("_rk_genre", "_rk_pop", *GENRE_COLUMNS)
    on = [F.col("genre").eqNullSafe(F.col("_rk_genre")), F.col("popularity_score").eqNullSafe(F.col("_rk_pop"))]
    return deduplicated.join(sent_if_small(context), on, "left").drop("_rk_genre", "_rk_pop")


def with_genre_statistics(deduplicated: DataFrame) -> DataFrame:
    """Attach genre mean popularity, mean streams, size and relative popularity."""
    return with_genre_context(deduplicated).drop("popularity_percentile_in_genre", "is_genre_hit")


def with_genre_percentile(deduplicated: DataFrame) -> DataFrame:
    """Attach popularity_percentile_in_genre and is_genre_hit (rank >= 0.9)."""
    return with_genre_context(deduplicated).drop(
        "genre_avg_popularity", "genre_avg_streams", "genre_track_count", "relative_popularity"
    )


def with_stream_percentile(deduplicated: DataFrame) -> DataFrame:
    """Attach the exact global percent rank of streaming_counts."""
    return integer_percent_rank(deduplicated, "streaming_counts", out="streaming_percentile")


def _d(x: float) -> Column:
    return F.lit(Decimal(str(x)))


def audio_profile(instr: Column, energy: Column, dance: Column, valence: Column) -> Column:
    return first_match(
        [
            (instr > _d(0.5), "Instrumental"),
            ((energy > _d(0.7)) & (dance > _d(0.6)), "High Energy Dance"),
            ((valence > _d(0.7)) & (energy > _d(0.5)), "Upbeat"),
            ((valence < _d(0.3)) & (energy < _d(0.4)), "Melancholic"),
            (dance > _d(0.7), "Dance"),
            (energy < _d(0.4), "Chill"),
        ],
        "Balanced",
    )


def _dec_cuts(cuts):
    return [(Decimal(str(c)), label) for c, label in cuts]


def enriched_tier_columns() -> list[Column]:
    """The six enrichment labels of a deduplicated track."""
    return [
        threshold_tier("streaming_counts", tiers.TRACK_STREAM_TIERS, tiers.TRACK_STREAM_DEFAULT).alias(
            "streaming_tier"
        ),
        threshold_tier("release_year", tiers.DECADES, tiers.DECADE_DEFAULT).alias("release_decade"),
        audio_profile(
            F.col("instrumentalness"), F.col("energy"), F.col("danceability"), F.col("valence")
        ).alias("audio_profile"),
        threshold_tier(
            "loudness_db", _dec_cuts(tiers.LOUDNESS_CATEGORIES), tiers.LOUDNESS_DEFAULT
        ).alias("loudness_category"),
        threshold_tier(
            "danceability", _dec_cuts(tiers.DANCEABILITY_CATEGORIES), tiers.DANCEABILITY_DEFAULT
        ).alias("danceability_category"),
        threshold_tier("valence", _dec_cuts(tiers.VALENCE_CATEGORIES), tiers.VALENCE_DEFAULT).alias(
            "valence_category"
        ),
    ]


def enriched_tier_labels(deduplicated: DataFrame) -> DataFrame:
    return deduplicated.select("track_id", *enriched_tier_columns())


ENRICHED_COLUMNS = STAGED_COLUMNS[:22] + [
    "streaming_tier", "release_decade", "audio_profile", "loudness_category",
    "danceability_category", "valence_category", "relative_popularity",
    "popularity_percentile_in_genre", "streaming_percentile", "is_genre_hit",
    "genre_avg_popularity", "genre_avg_streams", "genre_track_count", "had_duplicates",
    "_loaded_at", "_processed_at", "_run_id",
]


def label_tracks(deduplicated: DataFrame) -> DataFrame:
    """Deduplicated tracks with their six labels: all of enrichment that needs no other row."""
    return deduplicated.select(*STAGED_COLUMNS, "had_duplicates", *enriched_tier_columns())


def enrich_tracks(deduplicated: DataFrame) -> DataFrame:
    """Deduplicated tracks with genre statistics, percent ranks and six labels.

    Row count is unchanged: every attached table is keyed by what it is
    joined on and every join is a left join.
    """
    with_streams = with_stream_percentile(with_genre_context(label_tracks(deduplicated)))
    return with_streams.select(*ENRICHED_COLUMNS)


def artist_credits(deduplicated: DataFrame) -> DataFrame:
    """One row per artist named in a track's credit.

    Featuring markers become ';', the credit is split on ';', pieces are
    stripped of whitespace and empty pieces dropped. A name repeated within
    one credit gives repeated rows.
    """
    credit = F.col("artist_names_raw")
    for pattern in CREDIT_SEPARATORS:
        credit = F.regexp_replace(credit, "(?i)" + pattern, ";")
    exploded = deduplicated.select(
        "track_id",
        F.explode(F.split(credit, ";")).alias("_piece"),
        "popularity_score",
        "streaming_counts",
        "genre",
        "country",
        "release_year",
    )
    return exploded.select(
        "track_id",
        strip_whitespace("_piece").alias("artist_name"),
        "popularity_score",
        "streaming_counts",
        "genre",
        "country",
        "release_year",
    ).where(F.col("artist_name") != "")


def artist_profile(credits: DataFrame) -> DataFrame:
    """One profile per case-insensitive artist name.

    One ``groupBy`` with map-side partial aggregation for the sums, extremes
    and modes: a very common credit (for example a compilation credit) is
    combined before the shuffle. The distinct counts are a separate narrow
    aggregate grouped on (artist, value) first, which spreads a hot artist
    over many tasks; the two per-artist results are joined.
    """
    keyed = credits.withColumn("artist_name_normalized", simple_lower("artist_name"))
    grouped = aggregate_with_distinct(keyed, ["artist_name_normalized"], [
        F.min("artist_name").alias("artist_name"),
        F.sum(F.col("popularity_score").cast(DecimalType(38, 0))).alias("_pop_sum"),
        F.count("popularity_score").alias("_pop_n"),
        F.max("popularity_score").alias("max_popularity"),
        F.min("popularity_score").alias("min_popularity"),
        F.sum(F.col("streaming_counts").cast(DecimalType(38, 0))).alias("_streams_sum"),
        F.count("streaming_counts").alias("_streams_n"),
        F.mode("genre", True).alias("primary_genre"),
        F.mode("country", True).alias("primary_country"),
        F.min("release_year").alias("first_release_year"),
        F.max("release_year").alias("last_release_year"),
    ], {"track_count": "track_id", "genre_count": "genre", "country_count": "country"})
    avg_pop = round_ratio("_pop_sum", "_pop_n", 2)
    profile = grouped.select(
        surrogate_key("artist_name_normalized").alias("artist_id"),
        "artist_name",
        "artist_name_normalized",
        "track_count",
        avg_pop.alias("avg_popularity"),
        "max_popularity",
        "min_popularity",
        F.col("_streams_sum").cast("long").alias("total_streams"),
        round_ratio("_streams_sum", "_streams_n", 0).alias("avg_streams_per_track"),
        "genre_count",
        "primary_genre",
        "country_count",
        "primary_country",
        "first_release_year",
        "last_release_year",
        (F.col("last_release_year") - F.col("first_release_year")).alias("career_span_years"),
    )
    tc, ap = F.col("track_count"), F.col("avg_popularity")
    return profile.withColumn(
        "artist_tier",
        first_match(
            [((tc >= t) & (ap >= p), label) for (t, p), label in tiers.ARTIST_TIERS],
            tiers.ARTIST_TIER_DEFAULT,
        ),
    ).withColumn(
        "streaming_tier",
        threshold_tier("total_streams", tiers.ARTIST_STREAM_TIERS, tiers.ARTIST_STREAM_DEFAULT),
    )
