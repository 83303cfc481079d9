"""Grouped aggregation helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a few columns that may be sent to every executor.
SENT_ROWS = 200_000


def sent_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` in a join if it has at most ``SENT_ROWS`` rows, which are counted now."""
    return F.broadcast(df) if df.limit(SENT_ROWS + 1).count() <= SENT_ROWS else df


def aggregate_with_distinct(
    df: DataFrame, keys: list[str], aggs: list[Column], distinct: dict[str, str]
) -> DataFrame:
    """``groupBy(keys).agg(aggs)`` plus exact distinct counts, computed apart and joined.

    Mixing distinct counts with other aggregates makes Spark expand every row
    once per distinct column and run all aggregates through that expansion.
    Counting the distinct values in a separate, narrow aggregate and joining
    the two per-key results keeps the wide aggregate a plain map-side
    combined one. Both results have one row per key.
    """
    plain = df.groupBy(*keys).agg(*aggs)
    if not distinct:
        return plain
    counted = df.groupBy(*[F.col(k).alias(f"_d_{k}") for k in keys]).agg(
        *[F.count_distinct(col).alias(alias) for alias, col in distinct.items()]
    )
    on = [F.col(k).eqNullSafe(F.col(f"_d_{k}")) for k in keys]
    return plain.join(counted, on, "left").drop(*[f"_d_{k}" for k in keys])
