"""Profiles of the raw extracts: nulls and blanks, late files, cardinality, quantiles, outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadence.functions import is_blank, utc_date
from cadence.sources.tables import RAW_TRACKS_SCHEMA


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """NULL and blank counts of every raw column in one aggregate, one row per column."""
    fields = RAW_TRACKS_SCHEMA.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(is_blank(c)).alias(f"_blank{i}"))
    stats = raw.agg(*aggs)
    n = F.col("_n")
    rows = []
    for i, f in enumerate(fields):
        nulls = F.col(f"_null{i}")
        blanks = F.col(f"_blank{i}") if isinstance(f.dataType, StringType) else F.lit(0).cast("long")
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                nulls.alias("null_rows"),
                blanks.alias("blank_rows"),
                F.when(n > 0, (n - nulls).cast("double") / n.cast("double")).alias("non_null_ratio"),
            )
        )
    return stats.select(F.inline(F.array(*rows)))


def file_date(path: str) -> F.Column:
    """Date in the ``dt=YYYY-MM-DD`` segment of an extract path, NULL if absent or invalid."""
    text = F.regexp_extract(F.col(path), r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def late_file_report(raw: DataFrame) -> DataFrame:
    """Extract files whose newest load falls on a UTC date after the date in their name."""
    files = raw.groupBy("_source_file").agg(
        F.max("_loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows")
    )
    dated = files.select("_source_file", file_date("_source_file").alias("file_date"), "loaded_at", "rows")
    load_day = utc_date("loaded_at")
    return dated.where(F.col("loaded_at").isNotNull() & (load_day > F.col("file_date"))).select(
        "_source_file",
        "file_date",
        "loaded_at",
        F.datediff(load_day, F.col("file_date")).alias("delay_days"),
        "rows",
    )


def approx_distinct_artists_by_genre(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct artist credits per genre.

    With a relative standard deviation of 1%, a 5% error is a five-sigma
    event; the sketches merge map-side, so a hot genre costs one sketch per task.
    """
    return (
        raw.where(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("track_rows"),
            F.approx_count_distinct("artist_name", rsd).alias("approx_artists"),
        )
    )


def approx_quantile_check(
    raw: DataFrame, column: str, q: float, lo: float, hi: float, accuracy: int = 10000
) -> DataFrame:
    """Sketch estimate of a quantile (rank error 1/accuracy) checked against bounds."""
    return raw.agg(
        F.percentile_approx(F.col(column), q, accuracy).alias("estimate"),
        F.count(column).alias("value_count"),
    ).select(
        F.col("estimate").cast("long").alias("estimate"),
        "value_count",
        F.lit(float(lo)).alias("min_bound"),
        F.lit(float(hi)).alias("max_bound"),
        F.when(
            F.col("estimate").isNotNull(), F.col("estimate").between(F.lit(lo), F.lit(hi))
        ).alias("passed"),
    )


def stream_count_outliers(
    tracks: DataFrame, fence: float = 3.0, accuracy: int = 10000
) -> DataFrame:
    """Tracks whose stream count is an outlier for their (genre, release year).

    Stream counts are heavy-tailed, so fences are set on log10(1 + streams):
    a track is flagged when it lies more than ``fence`` interquartile ranges
    beyond the quartiles of its group. Quartiles come from per-group
    sketches (bounded memory even for a hot genre), ``group_tracks`` tells how
    many tracks they rest on, and negative counts are left to the
    validity checks. The group table holds one row per (genre, year) and is
    joined back to the tracks.
    """
    logged = tracks.where(
        F.col("genre").isNotNull() & F.col("release_year").isNotNull() & (F.col("streaming_counts") >= 0)
    ).withColumn("_log", F.log10(F.col("streaming_counts").cast("double") + F.lit(1.0)))
    groups = logged.groupBy(F.col("genre").alias("_g"), F.col("release_year").alias("_y")).agg(
        F.count(F.lit(1)).alias("group_tracks"),
        F.percentile_approx("_log", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    iqr = F.col("_q")[2] - F.col("_q")[0]
    groups = groups.select(
        "_g",
        "_y",
        "group_tracks",
        (F.pow(F.lit(10.0), F.col("_q")[1]) - 1).alias("group_median_streams"),
        (F.col("_q")[0] - F.lit(fence) * iqr).alias("_lo"),
        (F.col("_q")[2] + F.lit(fence) * iqr).alias("_hi"),
    )
    joined = logged.join(
        groups, (F.col("genre") == F.col("_g")) & (F.col("release_year") == F.col("_y")), "inner"
    )
    side = F.when(F.col("_log") > F.col("_hi"), "HIGH").when(F.col("_log") < F.col("_lo"), "LOW")
    return joined.where(side.isNotNull()).select(
        "track_id",
        "track_name",
        "genre",
        "release_year",
        "streaming_counts",
        "group_tracks",
        F.round("group_median_streams", 0).alias("group_median_streams"),
        (F.pow(F.lit(10.0), F.col("_lo")) - 1).alias("lower_fence_streams"),
        (F.pow(F.lit(10.0), F.col("_hi")) - 1).alias("upper_fence_streams"),
        side.alias("outlier_side"),
    )
