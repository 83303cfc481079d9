"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.workspace import Workspace


def connected_components(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    """``node`` and the smallest node reachable from it, ``component``, for each node with a link.

    ``links`` has columns ``a`` and ``b``. Each round joins every node's neighbours to the
    least of them, first the larger neighbours and then the smaller, until the links are
    stars around the least node of each component. Rounds grow with the logarithm of a
    component's size. Each round is stored, and sums over its links tell when it
    changed nothing.
    """
    links = space.store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0")
    state, turn = None, 0
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        nearest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(nearest, "a").select(F.inline(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b"))
        )))
        turn += 1
        links = space.store(smaller.where("a != b").distinct(), f"{name}-{turn}")
        row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if row == state:
            break
        state = row
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
