"""Shards of equal size that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cadence.llm.workspace import Workspace


def shares(n_rows: int, n_shards: int) -> list[int]:
    """Rows of each shard: equal, or one more in the first shards."""
    return [n_rows // n_shards + (s < n_rows % n_shards) for s in range(n_shards)]


def admit(wanted: list[Row], free: dict[int, int]) -> list[tuple[int, int, int, float]]:
    """Which share of the documents that want to move may do so: (shard, to, size, share).

    ``wanted`` has the number ``n`` of documents in parts of each size class that want to
    go from one shard to another. Two shards exchange equal numbers, so full shards do
    not block each other; beyond that, documents take free places. Small parts come first.
    """
    flows: dict[tuple[int, int], int] = {}
    for r in wanted:
        flows[r.shard, r.to] = flows.get((r.shard, r.to), 0) + r.n
    swaps = {(a, b): min(n, flows.get((b, a), 0)) for (a, b), n in flows.items()}
    free = {shard: max(0, n) for shard, n in free.items()}
    shares = []
    for r in sorted(wanted, key=lambda r: (r["size"], r.to, r.shard)):
        swapped = min(r.n, swaps[r.shard, r.to])
        placed = min(r.n - swapped, free[r.to])
        swaps[r.shard, r.to] -= swapped
        free[r.to] -= placed
        if swapped + placed:
            shares.append((r.shard, r.to, r["size"], (swapped + placed) / r.n))
    return shares


def propagate(held: DataFrame, room: list[int], space: Workspace) -> DataFrame:
    """Move linked documents towards the shard where most of their neighbours are.

    ``held`` (link, shard, n) counts the documents of each link in each shard.
    Documents of one link in one shard are alike, so they move as a number, and a
    link of any size is a few rows. In each round a link's largest part attracts its
    smaller ones, in every other round only its largest part in a shard with free places.
    ``admit`` decides how many may move; the driver holds a few numbers for every
    two shards. Each move makes a larger part larger, so the rounds come to an end: they
    stop when two in a row moved nothing.
    """
    square = F.sum(F.col("n").cast("decimal(18,0)") * F.col("n").cast("decimal(18,0)"))
    gathered, idle, turn = None, 0, 0
    while True:
        loads = held.groupBy("shard").agg(F.sum("n").alias("n"), square.alias("square")).collect()
        before, gathered = gathered, sum(r.square for r in loads)
        idle = idle + 1 if gathered == before else 0
        if idle == 2 or not loads:
            return held
        free = dict(enumerate(room))
        for r in loads:
            free[r.shard] -= r.n
        attracting = held.where(F.col("shard").isin([s for s, n in free.items() if n > 0])) if turn % 2 else held
        best = (
            attracting.groupBy("link")
            .agg(F.max(F.struct("n", F.xxhash64("link", "shard", F.lit(turn)).alias("tie"), "shard")).alias("best"))
            .select("link", F.col("best.shard").alias("to"), F.col("best.n").alias("to_n"))
        )
        leaves = (F.col("to") != F.col("shard")) & (F.col("n") <= F.col("to_n"))
        moves = held.join(best, "link", "left").select(
            "link", "shard", "n", F.when(leaves, F.col("to")).alias("to"), F.floor(F.log2("n")).cast("int").alias("size")
        )
        wanted = moves.where("to is not null").groupBy("shard", "to", "size").agg(F.sum("n").alias("n")).collect()
        shares = space.spark.createDataFrame(admit(wanted, free), "shard int, to int, size int, share double")
        chance = F.pmod(F.xxhash64("link", "shard", F.lit(turn)), F.lit(1 << 20)) / F.lit(float(1 << 20))
        moved = F.least("n", F.floor(F.col("n") * F.coalesce("share", F.lit(0.0)) + chance))
        parts = F.array(
            F.struct(F.col("shard"), (F.col("n") - F.col("moved")).alias("n")),
            F.struct(F.col("to").alias("shard"), F.col("moved").alias("n")),
        )
        held = space.store(
            moves.join(F.broadcast(shares), ["shard", "to", "size"], "left")
            .withColumn("moved", moved)
            .select("link", F.inline(parts))
            .where("n > 0")
            .groupBy("link", "shard")
            .agg(F.sum("n").alias("n")),
            f"held-{turn}",
        )
        if turn:
            space.drop(f"held-{turn - 1}")
        turn += 1


def shard_documents(rows: DataFrame, n_shards: int) -> DataFrame:
    """Give every row of ``rows`` a ``shard`` and a ``slot`` in it.

    ``rows`` has ``doc_id`` and ``link``; rows with an equal link are linked, a null
    link has no neighbours. Further columns are kept. Shards differ by one row at
    most and their slots run from 0 without gaps. Links are cut only where one is
    larger than a shard's room, where no shard has room for it whole, and at most once
    or twice for each shard where rows beyond its room go to the next. Those are of the
    largest links. A row is placed as often as it occurs; an empty table gives an empty result.
    """
    space = Workspace(rows.sparkSession, "shards")
    rows = space.store(rows, "rows")
    total = rows.count()
    room = shares(total, n_shards)
    start = F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int").alias("shard")
    first = rows.where("link is not null").groupBy("link", start).agg(F.count(F.lit(1)).alias("n"))
    several = first.groupBy("link").agg(F.sum("n").alias("of")).where("of > 1").select("link")
    held = propagate(space.store(first.join(several, "link"), "linked"), room, space)

    # A link in several shards deals its rows by their hash, in the shares that the shards hold.
    places = held.groupBy("link").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("parts"), F.sum("n").alias("of"))
    drawn = F.expr(
        "aggregate(parts, struct(pmod(xxhash64(doc_id, 'draw'), of) as left, cast(null as int) as shard),"
        " (a, p) -> struct(a.left - p.n as left, if(a.shard is null and a.left < p.n, p.shard, a.shard) as shard),"
        " a -> a.shard)"
    )
    wanted = rows.join(places, "link", "left").withColumn("shard", F.coalesce(drawn, F.lit(n_shards)))
    ordered = space.store(
        wanted.drop("parts")
        .repartitionByRange("shard", "of", "link", "doc_id")
        .sortWithinPartitions("shard", "of", "link", "doc_id")
        .drop("of")
        .withColumn("_row", F.monotonically_increasing_id()),
        "ordered",
    )
    return space.finish(_fill(ordered, room))


def _fill(ordered: DataFrame, room: list[int]) -> DataFrame:
    """Slots for rows in order of their wanted shard; what is beyond its room fills the others."""
    n = len(room)
    counted = ordered.groupBy(F.shiftright("_row", 33).alias("part"), "shard").agg(F.count(F.lit(1)).alias("n"))
    before: dict[int, int] = {}
    want, seen = np.zeros(n + 1, np.int64), 0
    for r in sorted(counted.collect()):  # a row for each partition and each border between shards
        before.setdefault(r.part, seen)
        want[r.shard] += r.n
        seen += r.n
    limit = np.array([*room, 0])
    begin = np.cumsum(want) - want
    over = np.maximum(want - limit, 0)
    over_begin = np.cumsum(over) - over
    own = np.minimum(want, limit)[:n]
    free_end = np.cumsum(limit[:n] - own)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            row = batch.column("_row").to_numpy()
            shard = batch.column("shard").to_numpy().astype(np.int64)
            place = np.array([before[p] for p in (row >> 33).tolist()]) + (row & ((1 << 33) - 1)) - begin[shard]
            beyond = place >= limit[shard]
            number = (over_begin[shard] + place - limit[shard])[beyond]
            target = np.searchsorted(free_end, number, side="right")
            shard[beyond] = target
            place[beyond] = own[target] + number - (free_end - (limit[:n] - own))[target]
            kept = [c for c in batch.schema.names if c not in ("shard", "_row")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(shard.astype(np.int32)), pa.array(place)],
                names=[*kept, "shard", "slot"],
            )

    rest = ordered.drop("shard", "_row")
    schema = rest.withColumn("shard", F.lit(0)).withColumn("slot", F.lit(0).cast("long")).schema
    return ordered.mapInArrow(fill, schema)
