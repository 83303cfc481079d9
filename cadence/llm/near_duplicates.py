"""Near-duplicate documents by an LSH forest over MinHash signatures.

Signatures are sorted in several orders, each beginning with other hash values. In an
order, documents with a long common prefix stand together, so candidates are the
neighbours of a document that share at least ``LEAST_PREFIX`` values with it. Links are
confirmed on the full shingle sets. Where more documents share a prefix than are looked at
as neighbours, all their sets are compared with each other, block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cadence.llm.components import connected_components
from cadence.llm.workspace import Workspace, sent_if_small

ORDERS = 16
HASHES = 64
LEAST_PREFIX = 3
#: Neighbours of a document that are looked at on each side in each order.
REACH = 128
#: Documents, and shingles of all of them, in a block of a crowded region, on average at most.
BLOCK = 1024
BLOCK_SHINGLES = 500_000
_STEP = HASHES // ORDERS
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.array([xxh3_64_intdigest(b"factor %d" % i) | 1 for i in range(HASHES)], np.uint64)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the different runs of ``size`` words; of all words if there are fewer.

    Words are split at ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    n = len(words) - size + 1
    mixed = np.full(n, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + n]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least of ``HASHES`` different hashes over a set, 32 bits each."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[i : i + 2048, None] * _FACTORS).min(axis=0))
    return (least >> np.uint64(32)).astype("<u4")


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Set size, a key of the whole set, and signature of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signs = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), size)
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                signs.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signs, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, signature binary"
    )


def _order(of: str, length: int) -> str:
    """SQL for the first ``length`` values of a signature in order ``of``, read as a ring."""
    return f"substring(concat(signature, signature), {4 * _STEP} * {of} + 1, {4 * length})"


def crowded(signs: DataFrame) -> DataFrame:
    """Documents that share a least prefix with another in any order."""
    prefixes = signs.select(
        "doc_id", F.expr(f"explode(transform(sequence(0, {ORDERS - 1}), t -> xxhash64(t, {_order('t', LEAST_PREFIX)})))").alias("prefix")
    )
    shared = prefixes.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return prefixes.join(shared, "prefix", "left_semi").select("doc_id").distinct()


def places(signs: DataFrame) -> DataFrame:
    """Every document once in each order (``turn``), with the ``region`` of those that share its least prefix there."""
    turns = signs.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))))
    return turns.withColumn("region", F.expr(f"xxhash64(turn, {_order('turn', LEAST_PREFIX)})"))


def candidates(placed: DataFrame, threshold: float, best_only: bool) -> DataFrame:
    """Pairs (``low``, ``high``) of prefix neighbours whose signatures agree well enough.

    ``placed`` is from ``places``, with ``label``; pairs with an equal label are left out.
    With ``best_only`` each document is paired with its most similar earlier one among
    those near it. Otherwise regions stay whole, and all pairs are found in those of up to
    ``REACH`` + 1 documents.
    """
    likely = threshold - 4 * (threshold * (1 - threshold) / HASHES) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            own = [
                np.frombuffer(b"".join(batch.column("sorted").to_pylist()), "<u4").reshape(-1, HASHES),
                batch.column("turn").to_numpy(), batch.column("doc_id").to_numpy(), batch.column("label").to_numpy(),
            ]
            before = 0 if held is None else len(held[1])
            rows = own if held is None else [np.concatenate(x) for x in zip(held, own)]
            values, turn, doc, label = rows
            found = []
            for reach in range(1, min(REACH, len(doc) - 1) + 1):
                i = np.arange(max(0, before - reach), len(doc) - reach)
                j = i + reach
                near = (turn[i] == turn[j]) & (values[i, :LEAST_PREFIX] == values[j, :LEAST_PREFIX]).all(axis=1)
                if not near.any():
                    break
                near &= label[i] != label[j]
                i, j = i[near], j[near]
                alike = (values[i] == values[j]).mean(axis=1)
                i, j, alike = i[alike >= likely], j[alike >= likely], alike[alike >= likely]
                found.append((np.minimum(doc[i], doc[j]), np.maximum(doc[i], doc[j]), alike))
            held = [x[-REACH:] for x in rows]
            if not found:
                continue
            low, high, alike = map(np.concatenate, zip(*found))
            if best_only:
                order = np.lexsort((low, -alike, high))
                first = order[np.r_[True, np.diff(high[order]) != 0]] if len(order) else order
                low, high, alike = low[first], high[first], alike[first]
            yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high), pa.array(alike)], names=["low", "high", "alike"])

    orders = placed.withColumn("sorted", F.expr(_order("turn", HASHES))).select("doc_id", "label", "turn", "region", "sorted")
    dealt = orders.repartitionByRange("turn", "sorted") if best_only else orders.repartition("region")
    pairs = dealt.sortWithinPartitions("turn", "sorted").mapInArrow(run, "low long, high long, alike double")
    if best_only:
        best = pairs.groupBy("high").agg(F.max(F.struct("alike", "low")).alias("best"))
        return best.select(F.col("best.low").alias("low"), "high")
    return pairs.select("low", "high").distinct()


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` of the pairs whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                x, y = (x, y) if len(x) < len(y) else (y, x)
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                same.append(100 * common >= percent * (len(x) + len(y) - common))
            links = batch.select(["low", "high"]).filter(pa.array(same, pa.bool_()))
            yield links.rename_columns(["a", "b"])

    low = sets.select(F.col("doc_id").alias("low"), F.col("shingles").alias("x"))
    high = sets.select(F.col("doc_id").alias("high"), F.col("shingles").alias("y"))
    return pairs.join(low, "low").join(high, "high").select("low", "high", "x", "y").mapInArrow(run, "a long, b long")


def linked(sets: list[np.ndarray], label: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which similar pairs of different labels connect, one less than each group has sets."""
    n = len(sets)
    sizes = np.fromiter(map(len, sets), np.int64, n)
    owner = np.repeat(np.arange(n), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    of = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], of[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)  # exact up to 2**24 shingles
    for begin in range(0, int(shared.sum()), 2048):
        own = slice(*np.searchsorted(column, [begin, begin + 2048]))
        has = np.zeros((n, 2048), np.float32)
        has[owner[own], column[own] - begin] = 1
        common += has @ has.T
    found, left = [], np.ones(n, bool)
    for root in range(n):
        reached = [root] if left[root] else []
        left[root] = False
        while reached:
            at = reached.pop()
            both = common[at].astype(np.int64)
            new = np.flatnonzero(left & (label != label[at]) & (100 * both >= percent * (sizes[at] + sizes - both)))
            left[new] = False
            reached += new.tolist()
            found += [(at, i) for i in new.tolist()]
    return found


def crowd_links(placed: DataFrame, regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` inside ``regions`` (region, n, size), from comparing every two sets of different labels.

    A region is dealt into blocks, and each two blocks meet in a group of their own, so
    its pairs spread over tasks and only links become rows.
    """

    def run(group: pa.Table) -> pa.Table:
        found = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
        doc = group.column("doc_id").to_numpy()
        pairs = np.array(linked(found, group.column("label").to_numpy(), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": doc[pairs[:, 0]], "b": doc[pairs[:, 1]]})

    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("size") / BLOCK_SHINGLES)).cast("int")
    dealt = (
        placed.select("doc_id", "label", "region").join(sent_if_small(regions), "region")
        .withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .join(sets, "doc_id")
        .withColumn("other", F.expr("explode(if(blocks = 1, array(0), filter(sequence(0, blocks - 1), b -> b != block)))"))
    )
    groups = dealt.select("region", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "label", "shingles")
    return groups.groupBy("region", "low", "high").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (doc_id, text).

    Two documents are linked if their common shingles are at least ``percent`` of all
    that either has. ``component_id`` is the smallest id reachable over links, and the
    document with that id is ``kept``. Documents with equal sets are one node of the
    search, however many they are. First each node is compared with its most similar
    earlier neighbour. Only pairs in different components can still change the result,
    so the second search takes all of those that share a least prefix in any order.

    A text without words is linked with nothing. A row without doc_id is kept and has no
    component. Other columns are not read.
    """
    space = Workspace(docs.sparkSession, "near-duplicates")
    sketches = space.store(sketch(docs, shingle_words), "sketches")
    nodes = space.store(
        sketches.where("set_key is not null and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature"), F.min("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("n")),
        "nodes",
    )
    busy = space.store(crowded(nodes), "crowded")
    signs = space.store(nodes.join(busy, "doc_id").select("doc_id", "signature", "n_shingles", F.col("doc_id").alias("label")), "signatures")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                found = [shingle_set(t.as_py(), shingle_words).tobytes() for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(busy, "doc_id")
    sets = space.store(texts.mapInArrow(shingles, "doc_id long, shingles binary"), "sets")
    threshold = percent / 100
    first = space.store(confirm(candidates(places(signs), threshold, True), sets, percent), "first")
    found = connected_components(first, space, "first-components")
    labelled = signs.drop("label").join(found, signs["doc_id"] == found["node"], "left").select(
        "doc_id", "signature", "n_shingles", F.coalesce("component", "doc_id").alias("label")
    )
    placed = places(space.store(labelled, "labelled"))
    regions = placed.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"), (F.min("label") != F.max("label")).alias("mixed")
    )
    crowds = space.store(regions.where(F.col("n") > REACH + 1), "crowds")
    sparse = placed.join(sent_if_small(crowds.select("region")), "region", "left_anti")
    second = space.store(confirm(candidates(sparse, threshold, False), sets, percent), "second")
    third = space.store(crowd_links(placed, crowds.where("mixed").drop("mixed"), sets, percent), "third")
    parts = connected_components(first.union(second).union(third), space, "components")
    classes = (
        nodes.join(parts, nodes["doc_id"] == parts["node"], "left")
        .where("n > 1 or component is not null")
        .select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    )
    result = sketches.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return space.finish(result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
