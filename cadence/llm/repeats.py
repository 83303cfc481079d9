"""Removal of text that repeats earlier text, by suffix arrays.

A repeat is a string of ``length`` bytes that also starts earlier. Such a string holds
the same *anchor* wherever it occurs: its short run of bytes with the least hash. The
strings around one occurrence of an anchor are a *piece*. Pieces with an anchor or
content that occurs once need no sorting. Of the others, equal pieces repeat whole, and
pieces that differ around a common anchor go to shards, each with its suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.workspace import Workspace

ANCHOR = 40
#: Text that one suffix array covers; its sorting takes about a hundred times as much memory.
SHARD_BYTES = 1_000_000
_TIE_BITS = np.uint64((1 << 24) - 1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 1 << 16), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


class Hashes:
    """Hashes of any stretches of one text, from running sums modulo 2**64."""

    def __init__(self, raw: np.ndarray):
        up, self._down = _power_tables(len(raw) + 1)
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTES[raw] * up[: len(raw)], out=self._sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (self._sums[end] - self._sums[start]) * self._down[start]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(29)


def pieces(raw: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, end, anchor hash and content hash of each piece of a text; a piece ends where its last string does."""
    n = len(raw) - length + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    size = min(ANCHOR, length)
    hashes = Hashes(raw)
    grams = len(raw) - size + 1
    anchors = hashes.of(slice(0, grams), slice(size, size + grams))
    # The place in the low bits makes the first of equal anchors the least.
    least = anchors & ~_TIE_BITS | np.arange(grams, dtype=np.uint64) & _TIE_BITS
    have, want = 1, length - size + 1
    while have < want:
        step = min(have, want - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    end = np.r_[start[1:], n] - 1 + length
    low = (least[start] & _TIE_BITS).astype(np.int64)
    at = start + ((low - start) & int(_TIE_BITS))
    return start, end, anchors[at], hashes.of(start, end) + (end - start).astype(np.uint64)


def joined(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches in order of their start, with those that touch or overlap made one."""
    if not len(start):
        return start, end
    upto = np.maximum.accumulate(end)
    first = np.r_[True, start[1:] > upto[:-1]]
    return start[first], upto[np.r_[np.flatnonzero(first)[1:], len(start)] - 1]


def suffix_array(codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``depth`` codes (0 to 256) at least, each one's position and its rank.

    Suffixes that agree so far have one rank.

    Larsson-Sadakane refinement: suffixes with equal beginnings form a group. Each round
    sorts the members of groups that are left by the rank of what follows their known
    beginning, which doubles it.
    """
    n = len(codes)
    padded = np.r_[codes, np.zeros(7, codes.dtype)].astype(np.int64)
    key = np.zeros(n, np.int64)
    for i in range(7):
        key = key * 257 + padded[i : i + n]
    order = np.argsort(key, kind="stable")
    new = np.r_[True, key[order][1:] != key[order][:-1]]
    known = 7
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while known < depth:
        alone = new & np.r_[new[1:], True]
        left = np.flatnonzero(~alone)
        if not len(left):
            break
        suffix = order[left]
        after = np.where(suffix + known < n, rank[np.minimum(suffix + known, n - 1)] + 1, 0)
        by = np.lexsort((after, rank[suffix]))
        suffix, after = suffix[by], after[by]
        order[left] = suffix
        group = rank[suffix]
        new[left] = np.r_[True, (group[1:] != group[:-1]) | (after[1:] != after[:-1])]
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        known *= 2
    position = np.empty(n, np.int64)
    position[order] = np.arange(n)
    return order, position, rank


def common_prefixes(
    codes: np.ndarray, suffixes: tuple[np.ndarray, np.ndarray, np.ndarray], begin: np.ndarray, count: np.ndarray, most: int
) -> np.ndarray:
    """Codes that suffixes share with the one before them in order, ``most`` at most, by Kasai's rule.

    The prefix of a suffix is at most one shorter than that of the suffix before it in the
    text; after one of equal rank, whose order is open, it is counted anew. All pieces take
    their steps side by side; ``begin`` and ``count`` name the suffixes of each piece that
    are asked for.
    """
    order, position, rank = suffixes
    shared = np.zeros(len(codes), np.int64)
    padded = np.r_[codes, np.full(most, -1)]
    other = np.r_[codes, np.full(most, -2)]
    known = np.zeros(len(begin), np.int64)
    for step in range(int(count.max(initial=0))):
        lanes = np.flatnonzero(count > step)
        at = begin[lanes] + step
        place = position[at]
        has = place > 0
        before = order[np.maximum(place - 1, 0)]
        equal = has & (rank[at] == rank[before])
        length = np.where(equal, most, np.where(has, np.maximum(known[lanes] - 1, 0), 0))
        going = np.flatnonzero(has & (length < most))
        while len(going):
            going = going[padded[at[going] + length[going]] == other[before[going] + length[going]]]
            length[going] += 1
            going = going[length[going] < most]
        shared[at] = length
        known[lanes] = np.where(equal, 0, length)
    return shared


def repeated_in_shard(texts: list[bytes], doc: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings of a shard's texts that also start earlier: text number, first byte in its document, and all different ones' first places."""
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes + 1) - sizes - 1
    codes = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 1
    codes[begin + sizes] = 0
    suffixes = suffix_array(codes, length)
    position = suffixes[1]
    count = np.maximum(sizes - length + 1, 0)
    shared = common_prefixes(codes, suffixes, begin, count, length)
    text = np.repeat(np.arange(len(texts)), count)
    at = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + begin[text]
    # Strings that stand together and share their whole length are equal.
    sort = np.argsort(position[at])
    at, text = at[sort], text[sort]
    same = np.cumsum(shared[at] < length)
    place = start[text] + at - begin[text]
    by = np.lexsort((place, doc[text], same))
    same, text, place, at = same[by], text[by], place[by], at[by]
    first = np.r_[True, same[1:] != same[:-1]]
    lead = np.flatnonzero(first)[np.cumsum(first) - 1]
    later = (doc[text] != doc[text[lead]]) | (place != place[lead])
    return text[later], place[later], np.column_stack([text[first], place[first], at[first]])


MARKS = "doc_id long, start long, end long"


def find_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of stretches of bytes that repeat earlier text, several per document.

    Every byte of a string of ``length`` bytes that also starts earlier is in one: in a
    document with a smaller id, or before in the same. Strings do not cross documents.
    Texts are read as UTF-8; null and short ones repeat nothing. Rows with the same
    doc_id are read as one document, so a repeated row does not remove itself; a row
    without doc_id is left as it is.
    """
    space = Workspace(docs.sparkSession, "repeats")
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and octet_length(text) >= " + str(length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                batch = whole.slice(i, 1000)
                parts = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    found = pieces(np.frombuffer(text.as_py().encode("utf-8", "replace"), np.uint8), length)
                    parts.append((np.full(len(found[0]), doc_id), *found))
                doc, start, end, anchor, content = map(np.concatenate, zip(*parts))
                # What repeats a piece of the same batch is known here; only the first goes on.
                by = np.lexsort((start, doc, content, anchor))
                same = np.r_[False, (anchor[by][1:] == anchor[by][:-1]) & (content[by][1:] == content[by][:-1])]
                lead = np.flatnonzero(~same)[np.cumsum(~same) - 1]
                later = (doc[by] != doc[by][lead]) | (start[by] != start[by][lead])
                repeat = np.zeros(len(doc), bool)
                repeat[by[later]] = True
                gone = np.flatnonzero(repeat)
                runs = np.split(gone, np.flatnonzero(np.diff(gone) != 1) + 1) if len(gone) else []
                runs = [r for whole_run in runs for r in np.split(whole_run, np.flatnonzero(np.diff(doc[whole_run])) + 1)]
                head, tail = np.array([r[0] for r in runs], int), np.array([r[-1] for r in runs], int)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.r_[doc[~repeat], doc[head]]),
                        pa.array(np.r_[start[~repeat], start[head]]),
                        pa.array(np.r_[end[~repeat], end[tail]]),
                        pa.array(np.r_[anchor[~repeat].view(np.int64), anchor[head].view(np.int64)]),
                        pa.array(np.r_[content[~repeat].view(np.int64), np.zeros(len(head), np.int64)]),
                        pa.array(np.r_[np.zeros((~repeat).sum(), bool), np.ones(len(head), bool)]),
                    ],
                    names=["doc_id", "start", "end", "anchor", "content", "known"],
                )

    cuts = texts.mapInArrow(cut, MARKS + ", anchor long, content long, known boolean")
    judged = space.store(
        cuts.withColumn("anchor", F.when(~F.col("known"), F.col("anchor")).otherwise(F.xxhash64("doc_id", "start")))
        .repartition("anchor")
        .selectExpr(
            "*",
            "dense_rank() over (partition by anchor, known, content order by doc_id, start) as turn",
            "min(content) over (partition by anchor, known) != max(content) over (partition by anchor, known) as mixed",
        )
        .where("known or turn > 1 or mixed")
        .selectExpr("doc_id", "start", "end", "anchor", "known or turn > 1 as whole"),
        "judged",
    )

    edges = judged.where("not whole").groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "anchor")).alias("edges"))
    strings = (
        texts.join(edges, "doc_id")
        .select("doc_id", F.col("text").cast("binary").alias("text"), F.explode("edges").alias("edge"))
        .selectExpr(
            "edge.anchor", "doc_id", "edge.start",
            "substring(text, cast(edge.start as int) + 1, cast(edge.end - edge.start as int)) as part",
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shards of whole anchors; one too large for a shard is merged over its shards by binary search."""
        held: list[pa.RecordBatch] = []
        size = 0
        seen: tuple[int, np.ndarray] | None = None

        def shard() -> Iterator[pa.RecordBatch]:
            nonlocal seen
            rows = pa.Table.from_batches(held)
            anchor, doc, start = (rows[c].to_numpy() for c in ("anchor", "doc_id", "start"))
            parts = rows["part"].to_pylist()
            text, place, firsts = repeated_in_shard(parts, doc, start, length)
            prints = Hashes(np.frombuffer(b"\0".join(parts), np.uint8)).of(firsts[:, 2], firsts[:, 2] + length)
            own = anchor[firsts[:, 0]]
            if seen and seen[0] == anchor[0]:
                at = np.minimum(np.searchsorted(seen[1], prints), len(seen[1]) - 1)
                known = (own == anchor[0]) & (seen[1][at] == prints)
                text, place = np.r_[text, firsts[known, 0]], np.r_[place, firsts[known, 1]]
            before = seen[1] if seen and seen[0] == anchor[-1] else prints[:0]
            seen = (anchor[-1], np.unique(np.r_[before, prints[own == anchor[-1]]]))
            by = np.lexsort((place, doc[text]))
            owner, place = doc[text][by], place[by]
            first = np.r_[True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)] if len(owner) else np.zeros(0, bool)
            ends = np.r_[np.flatnonzero(first)[1:], len(owner)] - 1 if len(owner) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner[first]), pa.array(place[first]), pa.array(place[ends] + length)], names=["doc_id", "start", "end"]
            )

        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                held.append(batch.slice(i, 1000))
                size += held[-1].column("part").nbytes
                if size >= SHARD_BYTES:
                    yield from shard()
                    held, size = [], 0
        if held:
            yield from shard()

    found = strings.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(compare, MARKS)
    return space.finish(judged.where("whole").select("doc_id", "start", "end").union(found))


def remove_repeats(docs: DataFrame, length: int = 100, as_text: bool = False) -> DataFrame:
    """``docs`` with what is left of each text, ``kept`` (binary), and ``n_bytes``, ``n_removed`` and ``n_spans``.

    Removed are the bytes that ``find_repeats`` names; spans that touch are one. With
    ``as_text`` the rest is a string, without the characters that a span cut in two. Other
    columns stay as they are, and so does each repeated row.
    """
    marks = find_repeats(docs, length)
    by_doc = marks.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    plain = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    rows = plain.join(by_doc.withColumnRenamed("doc_id", "_id"), plain["doc_id"] == F.col("_id"), "left").drop("_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, spans in zip(batch.column("text"), batch.column("_spans")):
                raw = (text.as_py() or "").encode("utf-8", "replace")
                spans = spans.as_py() or []
                start, end = joined(np.array([s["start"] for s in spans], int), np.array([s["end"] for s in spans], int))
                left = [raw[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(raw)])]
                kept.append(b"".join(left))
                counts.append((len(raw), len(raw) - len(kept[-1]), len(start)))
            rest = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            names = [c for c in batch.schema.names if c != "_spans"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), rest, *(pa.array(c, pa.int64()) for c in (zip(*counts) if counts else [[]] * 3))],
                names=[*names, "kept", "n_bytes", "n_removed", "n_spans"],
            )

    zero = F.lit(0).cast("long")
    schema = plain.withColumns({"kept": F.lit("" if as_text else b""), "n_bytes": zero, "n_removed": zero, "n_spans": zero}).schema
    return rows.mapInArrow(cut, schema)
