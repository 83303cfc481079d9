"""Exact and approximate ranks and quantiles that never sort a table in one task.

A window with no partition sorts everything in a single task. Instead:

* Ranks: rows are counted per distinct value. A quantile sketch of these values gives the
  limits of about equal buckets, so a value alone decides its bucket. Running counts are
  taken inside each bucket and start at the exact count of the buckets before it.
* Quantiles: a sketch brackets each quantile, and a second scan counts what lies between
  the brackets. Only values inside them are moved and sorted, about one in ten thousand.

Everything is one lazy plan. Limits and what is counted with them travel in the same row,
so results do not depend on Spark computing a shared part only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

RANK_COLUMNS = ("_cnt", "_before", "_group_n")


def _default_buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def value_ranks(
    df: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Per distinct (groups, value): ``_cnt``, ``_before`` and ``_group_n``.

    Order is ascending with NULL after every value, in the value and in the
    groups; NULL groups form one group. ``_before`` counts rows of the same
    group with a smaller value (NULL counted as largest).
    """
    groups = list(groups)
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_cnt"))
    return value_ranks_from_counts(counts, value, groups, buckets)


def value_ranks_from_counts(
    counts: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """``value_ranks`` over a table already counted per distinct (groups, value) in ``_cnt``.

    Without groups the distinct values are dealt to about ``buckets`` tasks. With groups,
    one task sorts a group's distinct values, however many rows they stand for.
    """
    groups = list(groups)
    out = [*groups, value, "_cnt", "_before", "_group_n"]
    order = F.col(value).asc_nulls_last()
    earlier = lambda *keys: F.coalesce(
        F.sum("_cnt").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    if groups:
        return counts.select("*", earlier(*groups).alias("_before"), F.sum("_cnt").over(Window.partitionBy(*groups)).alias("_group_n")).select(*out)

    n = buckets or _default_buckets(counts)
    sketch = F.percentile_approx(value, [i / n for i in range(1, n)], 20 * n)
    limits = counts.agg(F.array_distinct(F.coalesce(sketch, F.array())).alias("_limits"))
    # NULL comes after every value and has a bucket of its own.
    bucket = lambda tops, of_null: F.when(F.col(value).isNull(), of_null).otherwise(F.size(F.filter(tops, lambda x: x < F.col(value))))
    sizes = counts.join(F.broadcast(limits)).groupBy(bucket("_limits", F.lit(n))).agg(F.max(value).alias("top"), F.sum("_cnt").alias("n"))
    # One row: each bucket's largest value and the rows in it.
    whole = sizes.agg(F.array_sort(F.collect_list(F.struct(F.col("top").isNull().alias("last"), "top", "n"))).alias("_sizes"), F.sum("n").alias("_group_n"))
    before = F.transform(
        F.sequence(F.lit(0), F.size("_sizes")),
        lambda b: F.aggregate(F.slice("_sizes", F.lit(1), b), F.lit(0).cast("long"), lambda n, x: n + x["n"]),
    )
    dealt = whole.select(F.col("_sizes.top").alias("_tops"), before.alias("_offsets"), "_group_n")
    ranged = counts.join(F.broadcast(dealt)).withColumn("_bucket", bucket("_tops", F.size(F.array_compact("_tops"))))
    ranged = ranged.select(value, "_cnt", "_bucket", F.get("_offsets", "_bucket").alias("_offset"), "_group_n")
    return ranged.withColumn("_before", earlier("_bucket") + F.col("_offset")).select(*out)


def percent_rank_2dp(before: Column, group_n: Column) -> Column:
    """100 * before / (n - 1) rounded half away from zero to 2 places, 0 when n = 1.

    Integer arithmetic only: round(10000 b / (n - 1)) = (20000 b + (n - 1)) div (2 (n - 1)).
    """
    span = group_n - F.lit(1)
    hundredths = F.call_function(
        "div",
        (before * F.lit(20000) + span).cast(DecimalType(38, 0)),
        (span * F.lit(2)).cast(DecimalType(38, 0)),
    )
    value = (hundredths.cast(DecimalType(20, 0)) / F.lit(Decimal(100))).cast(DecimalType(5, 2))
    return F.when(span > 0, value).otherwise(F.lit(Decimal("0.00")).cast(DecimalType(5, 2)))


def rank_at_least(before: Column, group_n: Column, fraction: Decimal) -> Column:
    """Exact test ``before / (n - 1) >= fraction``; rank 0 when n = 1."""
    num, den = fraction.as_integer_ratio()
    span = group_n - F.lit(1)
    return F.when(span > 0, before * F.lit(den) >= span * F.lit(num)).otherwise(
        F.lit(0) >= F.lit(fraction)
    )


def exact_percent_rank(
    df: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    out: str = "percent_rank",
    hit_at: Decimal | None = None,
    hit_col: str = "is_hit",
    buckets: int | None = None,
) -> DataFrame:
    """Attach the exact percent rank (x100, 2 places) of ``value`` within ``groups``.

    Equal values share a rank, NULL ranks above every value. The rank table
    is joined back on (groups, value) with NULL-safe equality; the join
    strategy is left to adaptive execution, which broadcasts the rank table
    only when its measured size is small and otherwise splits skewed keys.
    """
    groups = list(groups)
    ranks = value_ranks(df, value, groups, buckets)
    cols = [percent_rank_2dp(F.col("_before"), F.col("_group_n")).alias(out)]
    if hit_at is not None:
        cols.append(rank_at_least(F.col("_before"), F.col("_group_n"), hit_at).alias(hit_col))
    ranks = ranks.select(*[F.col(k).alias(f"_k_{k}") for k in groups + [value]], *cols)
    on = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in groups + [value]]
    joined = df.join(ranks, on, "left")
    return joined.drop(*[f"_k_{k}" for k in groups + [value]])


def integer_percent_rank(df: DataFrame, value: str, out: str = "percent_rank") -> DataFrame:
    """Attach the exact percent rank (x100, 2 places) of an integer column without moving the rows.

    The rank never falls as the value grows and has at most 10,001 values. So it is found
    now from the values alone, and only the smallest value of each rank is sent to the rows.
    Ranks are those of ``exact_percent_rank``.
    """
    v = F.col(value)
    ranked = value_ranks(df.select(v.cast("long").alias("v")), "v").select("v", percent_rank_2dp(F.col("_before"), F.col("_group_n")).alias("r"))
    found = ranked.groupBy((F.col("r") * 100).cast("int").alias("r"), F.col("v").isNull().alias("missing")).agg(F.min("v").alias("v")).collect()
    steps = sorted((row["v"], row["r"]) for row in found if not row["missing"])
    starts, ranks = (np.array([s[i] for s in steps], np.int64) for i in (0, 1))
    of_null = next((row["r"] for row in found if row["missing"]), 0)

    @F.pandas_udf("int")
    def rank(values: pd.Series) -> pd.Series:
        return pd.Series(ranks[np.searchsorted(starts, values.to_numpy(), "right") - 1])

    known = rank(F.coalesce(v.cast("long"), F.lit(steps[0][0]))) if steps else F.lit(of_null)
    hundredths = F.when(v.isNull(), F.lit(of_null)).otherwise(known)
    return df.withColumn(out, (hundredths.cast(DecimalType(20, 0)) / F.lit(Decimal(100))).cast(DecimalType(5, 2)))


#: Ranks between a bracket's ends and its quantile, in shares of 1 / accuracy; a sketch is off by one at most.
MARGIN = 5


def exact_quantiles_of(df: DataFrame, wanted: Mapping[str, Sequence[float]], accuracy: int = 100_000) -> DataFrame:
    """Exact interpolated quantiles of several numeric columns in two scans.

    ``wanted`` maps columns to quantiles. One row for each: ``column_name``, ``quantile``,
    ``value`` (NULL without values) and ``value_count``. With m sorted values v0..v(m-1) and
    p = q (m - 1), the value is v[floor p] + (p - floor p) (v[floor p + 1] - v[floor p]).
    Columns with at most ``accuracy`` values are counted whole.
    """
    columns = {c: [Decimal(str(q)) for q in sorted(set(qs))] for c, qs in wanted.items()}

    def bracket(c: str, side: int) -> Column:
        at = [min(1.0, max(0.0, float(q) + side * MARGIN / accuracy)) for q in columns[c]]
        return F.percentile_approx(F.col(c).cast("double"), at, accuracy)

    ends = df.agg(*[
        F.struct(F.when(F.count(c) > accuracy, bracket(c, -1)).alias("low"), bracket(c, 1).alias("high")).alias(c) for c in columns
    ])
    ends = ends.select(F.struct(*columns).alias("_ends"))
    cells = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"), F.col(f"_ends.`{c}`").alias("e")) for c in columns
    ]))
    values = df.select(*columns).join(F.broadcast(ends)).select(cells).where("v is not null")
    v = F.col("v")
    begun, ended = F.size(F.filter("e.low", lambda x: x <= v)), F.size(F.filter("e.high", lambda x: x < v))
    # Values between two brackets are one row; its least value tells its place.
    whole = F.col("e.low").isNull()
    cut = values.select("column_name", "v", F.when(~whole & (begun <= ended), ended).alias("gap"))
    counted = cut.groupBy("column_name", "gap", F.when(F.col("gap").isNull(), v).alias("inside")).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("first")
    )
    by_value = Window.partitionBy("column_name").orderBy("first")
    placed = counted.select(
        "column_name", "inside", "n", (F.sum("n").over(by_value) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy("column_name")).alias("m"),
    )
    asked = df.sparkSession.createDataFrame([(c, q) for c, qs in columns.items() for q in qs], "column_name string, quantile decimal(10,8)")
    position = F.col("quantile") * (F.col("m") - 1).cast(DecimalType(28, 0))
    found = placed.join(F.broadcast(asked), "column_name").select("*", F.floor(position).cast("long").alias("k"), (position - F.floor(position)).alias("part"))
    holds = lambda k: (F.col("before") <= k) & (k < F.col("before") + F.col("n"))
    here, following = holds(F.col("k")), holds(F.col("k") + 1)
    sure = F.coalesce("inside", F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))
    picked = found.where(here | (following & (F.col("part") > 0))).groupBy("column_name", "quantile").agg(
        F.max(F.when(here, sure)).alias("low"), F.max(F.when(following, sure)).alias("high"), F.max("part").alias("part"), F.max("m").alias("m")
    )
    low, high = F.col("low"), F.coalesce("high", "low")
    return asked.join(picked, ["column_name", "quantile"], "left").select(
        "column_name", F.col("quantile").cast("double").alias("quantile"),
        (low + F.col("part").cast("double") * (high - low)).alias("value"), F.coalesce("m", F.lit(0)).cast("long").alias("value_count"),
    )


def exact_quantiles(df: DataFrame, value: str, quantiles: Sequence[float], accuracy: int = 100_000) -> DataFrame:
    """``exact_quantiles_of`` one column: ``quantile``, ``value`` and ``value_count``."""
    return exact_quantiles_of(df, {value: quantiles}, accuracy).drop("column_name")


def quantile_grid(df: DataFrame, value: str, grid: int = 1000, accuracy: int = 100000) -> tuple[list, int, int]:
    """Sketch ``grid - 1`` evenly spaced quantiles of ``value`` in one aggregate pass.

    Returns (grid values, non-NULL count, row count). The grid holds at most
    ``grid - 1`` numbers whatever the input size, so it is safe to keep on the
    driver and ship to every task as a literal.
    """
    probs = [i / grid for i in range(1, grid)]
    row = df.agg(
        F.percentile_approx(F.col(value), probs, accuracy).alias("g"),
        F.count(F.col(value)).alias("m"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return list(row["g"] or []), int(row["m"]), int(row["n"])


def approx_percent_rank(
    df: DataFrame, value: str, out: str = "approx_percentile", grid: int = 1000, accuracy: int = 100000
) -> DataFrame:
    """Approximate global percent rank (x100) of ``value`` without shuffling the rows.

    One aggregate pass sketches the value distribution at ``grid`` evenly
    spaced probabilities; each row then reads its rank from where its value
    falls in that small array. Equal values get equal ranks and ranks never
    decrease with the value; NULL ranks above every value. The error is at
    most about 50 / grid plus 100 / accuracy percentage points (0.05 + 0.001
    with the defaults).
    """
    points, m, n = quantile_grid(df, value, grid, accuracy)
    if n <= 1:
        return df.withColumn(out, F.lit(0.0))
    arr = F.lit(points) if points else F.array().cast("array<bigint>")
    below = F.size(F.filter(arr, lambda g: g < F.col(value)))
    # With k grid points below the value, the share of values strictly below
    # it lies between k / grid and (k + 1) / grid; take the middle. A value
    # with many ties keeps the grid points that fall inside its tie out of k.
    frac = (below.cast("double") + F.lit(0.5)) / F.lit(float(grid))
    scale = float(m) / float(n - 1)
    ratio = F.when(F.col(value).isNull(), F.lit(scale)).otherwise(frac * F.lit(scale))
    return df.withColumn(out, F.least(F.lit(1.0), ratio) * F.lit(100.0))
