"""Data-quality checks as DataFrame operators.

A check returns its failures: no rows means it passes. Row-level checks
return the failing rows, key checks return the failing values with their
counts, and table-level checks return one row describing the failure.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import col_of, hours_between, timestamp_lit
from cadence.operators.ranking import exact_quantiles_of


def outside(c: Column, lo: float | None, hi: float | None) -> Column:
    """True when a non-NULL value lies outside the inclusive bounds (absent bounds ignored)."""
    tests = []
    if lo is not None:
        tests.append(c < F.lit(lo))
    if hi is not None:
        tests.append(c > F.lit(hi))
    if not tests:
        return F.lit(False)
    cond = tests[0]
    for t in tests[1:]:
        cond = cond | t
    return c.isNotNull() & cond


def value_text(c: Column) -> Column:
    """A value as text: integers without decimals, doubles in shortest form."""
    return c.cast("string")


def check_not_null(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per (tested column, row) whose value is NULL."""
    parts = [
        df.where(F.col(c).isNull()).select(F.lit(c).alias("column_name"), *keep) for c in columns
    ]
    return _union(parts)


def check_not_null_where(df: DataFrame, column: str, condition: Column, keep: Sequence[str]) -> DataFrame:
    return df.where(condition & F.col(column).isNull()).select(F.lit(column).alias("column_name"), *keep)


def check_unique(df: DataFrame, column: str, count_col: str = "n_records") -> DataFrame:
    """Each non-NULL value seen twice or more, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str], count_col: str = "n_records") -> DataFrame:
    """Each repeated combination of exact values; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def check_accepted_values(
    df: DataFrame, columns: Sequence[str], accepted: Sequence[str]
) -> DataFrame:
    """Each (column, distinct non-NULL value) outside the accepted list, with its row count."""
    parts = []
    for c in columns:
        text = value_text(F.col(c))
        parts.append(
            df.where(F.col(c).isNotNull() & ~text.isin(list(accepted)))
            .groupBy(text.alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .select(F.lit(c).alias("column_name"), "value", "n_records")
        )
    return _union(parts)


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, key: str, keep: Sequence[str], normalize=None
) -> DataFrame:
    """Each child row whose non-NULL key has no parent row.

    A left anti join: adaptive execution broadcasts the parent keys when
    they are small and falls back to a sort-merge join when they are not.
    """
    probe = col_of(normalize(F.col(column))) if normalize else F.col(column)
    keyed = child.select(*keep, probe.alias("_probe")).where(F.col("_probe").isNotNull())
    parents = parent.select(F.col(key).alias("_parent_key")).distinct()
    return keyed.join(parents, F.col("_probe") == F.col("_parent_key"), "left_anti").drop("_probe")


def check_between(
    df: DataFrame, bounds: Sequence[tuple[str, float | None, float | None]], keep: Sequence[str]
) -> DataFrame:
    """One row per (column, row) whose non-NULL value lies outside its inclusive bounds.

    All columns are tested in one scan: each row carries an array of its
    failures, which is exploded, so the input is read once whatever the
    number of bounds.
    """
    failures = F.array_compact(
        F.array(
            *[
                F.when(
                    outside(F.col(c), lo, hi),
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")),
                )
                for c, lo, hi in bounds
            ]
        )
    )
    tested = df.select(*keep, failures.alias("_f")).where(F.size("_f") > 0)
    return tested.select(F.explode("_f").alias("_x"), *keep).select("_x.column_name", "_x.value", *keep)


def check_length_between(
    df: DataFrame, bounds: Sequence[tuple[str, int, int]], keep: Sequence[str]
) -> DataFrame:
    """One row per (column, row) whose text length in code points is out of bounds; NULL passes."""
    failures = F.array_compact(
        F.array(
            *[
                F.when(
                    outside(F.length(F.col(c)), lo, hi),
                    F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("value_length")),
                )
                for c, lo, hi in bounds
            ]
        )
    )
    tested = df.select(*keep, failures.alias("_f")).where(F.size("_f") > 0)
    return tested.select(F.explode("_f").alias("_x"), *keep).select(
        "_x.column_name", "_x.value_length", *keep
    )


def check_distinct_count_below(df: DataFrame, limits: Sequence[tuple[str, int]]) -> DataFrame:
    """One row per tested column: exact distinct non-NULL count against its limit.

    All columns are counted by one shuffle: each row emits (column, value)
    pairs, which are grouped once, instead of one distinct aggregate each.
    """
    spark = df.sparkSession
    census = _value_census(df, [c for c, _ in limits])
    counts = census.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    asked = spark.createDataFrame([(c, int(n)) for c, n in limits], "column_name string, limit_value bigint")
    joined = asked.join(counts, "column_name", "left")
    dc = F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long")
    return joined.select(
        "column_name", dc.alias("distinct_count"), "limit_value", (dc < F.col("limit_value")).alias("passed")
    )


def _value_census(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value text, rows) for every distinct non-NULL value of each column."""
    pairs = F.array_compact(
        F.array(
            *[
                F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("k"), value_text(F.col(c)).alias("v")))
                for c in columns
            ]
        )
    )
    exploded = df.select(F.explode(pairs).alias("_p"))
    return exploded.groupBy(F.col("_p.k").alias("column_name"), F.col("_p.v").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def check_row_count_between(df: DataFrame, name: str, lo: int | None, hi: int | None) -> DataFrame:
    n = F.count(F.lit(1))
    passed = F.lit(True)
    if lo is not None:
        passed = passed & (n >= F.lit(lo))
    if hi is not None:
        passed = passed & (n <= F.lit(hi))
    return df.agg(
        F.lit(name).alias("check_name"),
        n.alias("observed"),
        F.lit(lo).cast("long").alias("expected_min"),
        F.lit(hi).cast("long").alias("expected_max"),
        passed.alias("passed"),
    )


def check_row_count_equal(df: DataFrame, other: DataFrame, name: str) -> DataFrame:
    """Observed rows of ``df`` against the row count of ``other``.

    Both counts are one-row aggregates tagged with a side and combined by a
    grouping, not a join.
    """
    a = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit("observed").alias("side"), "n")
    b = other.agg(F.count(F.lit(1)).alias("n")).select(F.lit("expected").alias("side"), "n")
    both = a.unionByName(b).agg(
        F.max(F.when(F.col("side") == "observed", F.col("n"))).alias("observed"),
        F.max(F.when(F.col("side") == "expected", F.col("n"))).alias("expected"),
    )
    return both.select(
        F.lit(name).alias("check_name"),
        "observed",
        F.col("expected").alias("expected_min"),
        F.col("expected").alias("expected_max"),
        (F.col("observed") == F.col("expected")).alias("passed"),
    )


def check_recent_data(df: DataFrame, column: str, now: datetime, hours: int) -> DataFrame:
    """Passes when the newest value is at or after ``now - hours``."""
    threshold = timestamp_lit(now - timedelta(hours=hours))
    latest = F.max(column)
    return df.agg(latest.alias("latest_value")).select(
        "latest_value",
        threshold.alias("threshold"),
        F.coalesce(F.col("latest_value") >= threshold, F.lit(False)).alias("passed"),
    )


def check_source_freshness(
    df: DataFrame, column: str, now: datetime, warn_hours: float, error_hours: float
) -> DataFrame:
    """Age of the newest load: ``error`` beyond ``error_hours``, ``warn`` beyond ``warn_hours``."""
    latest = df.agg(F.max(column).alias("latest_loaded_at"))
    age = hours_between(timestamp_lit(now), F.col("latest_loaded_at"))
    return latest.select(
        "latest_loaded_at",
        F.round(age, 2).cast("double").alias("age_hours"),
        F.when(F.col("latest_loaded_at").isNull(), "error")
        .when(age > F.lit(error_hours), "error")
        .when(age > F.lit(warn_hours), "warn")
        .otherwise("pass")
        .alias("status"),
    )


def check_completeness(df: DataFrame, columns: Sequence[str], threshold: float) -> DataFrame:
    """One row per column whose non-NULL share is below ``threshold``; an empty table passes."""
    stats = df.agg(F.count(F.lit(1)).alias("total_rows"), *[F.count(c).alias(f"_nn_{c}") for c in columns])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_nn_{c}").alias("non_null_rows"))
            for c in columns
        ]
    )
    long = stats.select("total_rows", F.inline(rows))
    ratio = F.try_divide(F.col("non_null_rows").cast("double"), F.col("total_rows").cast("double"))
    return long.select(
        "column_name",
        "total_rows",
        "non_null_rows",
        ratio.alias("completeness_ratio"),
        F.lit(float(threshold)).alias("threshold_value"),
        F.format_string(
            "Completeness %.4f is below threshold %.2f", ratio, F.lit(float(threshold))
        ).alias("failure_reason"),
    ).where((F.col("total_rows") > 0) & (F.col("completeness_ratio") < F.lit(threshold)))


def check_freshness_sla(df: DataFrame, column: str, now: datetime, max_hours: int) -> DataFrame:
    """One row when the newest value is strictly more than ``max_hours`` old; an empty table passes."""
    latest = df.agg(F.max(column).alias("last_update"))
    stale = hours_between(timestamp_lit(now), F.col("last_update"))
    return latest.where(F.col("last_update").isNotNull() & (stale > F.lit(max_hours))).select(
        "last_update",
        timestamp_lit(now).alias("check_timestamp"),
        F.round(stale, 2).cast("double").alias("hours_stale"),
        F.lit(max_hours).cast("int").alias("max_allowed_hours"),
        F.format_string("Data is %.2f hours old, limit %d", F.round(stale, 2).cast("double"), F.lit(max_hours)).alias(
            "failure_reason"
        ),
    )


def check_referential_integrity(
    child: DataFrame, column: str, parent: DataFrame, key: str, allow_null: bool = True
) -> DataFrame:
    """Each distinct orphaned child value with its row count.

    Child values are counted first (map-side combine), then anti-joined
    against the distinct parent keys, so the join sees one row per value.
    """
    values = child.groupBy(F.col(column).alias("orphaned_value")).agg(F.count(F.lit(1)).alias("n_records"))
    if allow_null:
        values = values.where(F.col("orphaned_value").isNotNull())
    parents = parent.select(F.col(key).alias("_parent_key")).distinct()
    return values.join(parents, F.col("orphaned_value") == F.col("_parent_key"), "left_anti")


def check_value_in_range(
    df: DataFrame, column: str, lo: float, hi: float, keep: Sequence[str], allow_null: bool = True
) -> DataFrame:
    """Each row outside [lo, hi] with the reason; NULL fails too when not allowed."""
    c = F.col(column)
    reason = F.when(c < F.lit(lo), "BELOW_MIN").when(c > F.lit(hi), "ABOVE_MAX")
    if not allow_null:
        reason = F.when(c.isNull(), "NULL_VALUE").otherwise(reason)
    return df.select(
        c.alias("tested_value"),
        F.lit(lo).alias("min_bound"),
        F.lit(hi).alias("max_bound"),
        reason.alias("failure_reason"),
        *keep,
    ).where(F.col("failure_reason").isNotNull())


def distribution_statistics(
    df: DataFrame, checks: Sequence[tuple[str, str, str, float, float, float | None]]
) -> DataFrame:
    """Aggregate checks: (name, kind, column, lo, hi, quantile) with kind ``mean`` or ``quantile``.

    Means come from one fused aggregate. Quantiles are exact and
    interpolated, all from two scans.
    """
    spark = df.sparkSession
    parts = []
    means = [(n, c, lo, hi) for n, kind, c, lo, hi, _ in checks if kind == "mean"]
    if means:
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(n) for n, c, _, _ in means])
        rows = F.array(
            *[
                F.struct(
                    F.lit(n).alias("check_name"),
                    F.col(n).alias("value"),
                    F.lit(float(lo)).alias("min_bound"),
                    F.lit(float(hi)).alias("max_bound"),
                )
                for n, _, lo, hi in means
            ]
        )
        parts.append(row.select(F.inline(rows)))
    quantiles = [(n, c, lo, hi, q) for n, kind, c, lo, hi, q in checks if kind == "quantile"]
    if quantiles:
        asked = spark.createDataFrame(
            [(c, float(q), n, float(lo), float(hi)) for n, c, lo, hi, q in quantiles],
            "column_name string, quantile double, check_name string, min_bound double, max_bound double",
        )
        wanted: dict[str, list[float]] = {}
        for _, c, _, _, q in quantiles:
            wanted.setdefault(c, []).append(q)
        found = exact_quantiles_of(df, wanted).join(F.broadcast(asked), ["column_name", "quantile"])
        parts.append(found.select("check_name", "value", "min_bound", "max_bound"))
    out = _union(parts)
    v = F.col("value")
    return out.select(
        "check_name",
        "value",
        "min_bound",
        "max_bound",
        F.when(v.isNotNull(), (v >= F.col("min_bound")) & (v <= F.col("max_bound"))).alias("passed"),
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [n for n in dir() if n.startswith("check_")] + [
    "distribution_statistics", "outside", "value_text",
]
