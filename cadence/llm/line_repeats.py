"""Lines that many documents share, found with two Bloom filters.

One filter holds the lines seen once, the other those seen in a second document. Every
task fills a pair over the lines that it reads, and the pairs are merged piece by piece.
Only lines that the second filter knows are moved between machines, as 128-bit hashes,
to be counted exactly. A filter may take a line for a repeat that is none, never the
other way round, so the filters decide how much is moved and not what is found.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.workspace import Workspace

#: Most bits of a filter, so that at most 64 MB are sent to an executor. A corpus of more
#: than about 40 million long lines fills the filters further and moves more hashes.
MOST_BITS = 1 << 29
BITS_A_LINE = 12
PROBES = 2
_PIECE = 1 << 17  # bytes
_SPACE = b" \t\n\x0b\x0c\r"


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """For each line its bytes without white space at the ends and with A-Z in lower case; None for shorter lines."""
    keys: list[bytes | None] = []
    for line in text.lower().split(b"\n"):
        key = line.strip(_SPACE)
        long = len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars)
        keys.append(key if long else None)
    return keys


def _digests(text: bytes | None, min_chars: int) -> list[bytes]:
    """A hash for each different long line of a text."""
    from xxhash import xxh3_128_digest

    if not text or len(text) < min_chars:
        return []
    return [xxh3_128_digest(key) for key in set(line_keys(text, min_chars)) if key is not None]


class SeenTwice:
    """Two Bloom filters of ``bits`` bits: hashes seen, and hashes seen again."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros(bits // 8, np.uint8)
        self.twice = np.zeros(bits // 8, np.uint8)

    def places(self, digests: np.ndarray) -> np.ndarray:
        """The bits of each 128-bit hash, given as two numbers."""
        steps = np.arange(PROBES, dtype=np.uint64)
        return (digests[:, :1] + digests[:, 1:] * steps) & np.uint64(self.bits - 1)

    def add(self, digests: np.ndarray) -> None:
        """Add the hashes of different lines of some documents, a line once for each document."""
        lines, counts = np.unique(digests, axis=0, return_counts=True)
        places = self.places(lines)
        again = (counts > 1) | holds(self.once, places)
        for seen, found in ((self.once, places), (self.twice, places[again])):
            np.bitwise_or.at(seen, found >> np.uint64(3), np.uint8(1) << (found & np.uint64(7)).astype(np.uint8))


def holds(filled: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether all bits of each row of ``places`` are set."""
    bits = filled[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1
    return bits.all(axis=1)


def _as_numbers(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def repeat_filter(texts: DataFrame, bits: int, min_chars: int) -> np.ndarray:
    """The second filter over all ``texts`` (text: binary): lines that two documents have are in it."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(bits)
        for batch in batches:
            found = [d for text in batch.column("text").to_pylist() for d in _digests(text, min_chars)]
            if found:
                seen.add(_as_numbers(found))
        for at in range(0, bits // 8, _PIECE):
            pair = [f[at : at + _PIECE] for f in (seen.once, seen.twice)]
            if pair[0].any():
                packed = [pa.array([zlib.compress(f.tobytes(), 1)], pa.binary()) for f in pair]
                yield pa.RecordBatch.from_arrays([pa.array([at // _PIECE], pa.int32()), *packed], names=["piece", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(zlib.decompress(row[c]), np.uint8) for c in ("once", "twice"))
                if row["piece"] in merged:
                    before, again = merged[row["piece"]]
                    once, twice = before | once, again | twice | (before & once)
                merged[row["piece"]] = once, twice
        for piece, (_, twice) in merged.items():
            if twice.any():
                packed = pa.array([zlib.compress(twice.tobytes(), 1)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), packed], names=["piece", "twice"])

    pieces = texts.mapInArrow(fill, "piece int, once binary, twice binary").repartition("piece")
    whole = np.zeros(bits // 8, np.uint8)
    for row in pieces.mapInArrow(merge, "piece int, twice binary").collect():
        part = np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
        whole[row["piece"] * _PIECE : row["piece"] * _PIECE + len(part)] = part
    return whole


def filter_bits(texts: DataFrame, min_chars: int) -> int:
    """A power of two with room for all long lines of ``texts``, up to ``MOST_BITS``."""
    size = F.octet_length("text")
    feeds = size - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    # A text has a line more than line feeds, and no more long lines than fit in its bytes.
    most = F.least(feeds + 1, F.floor((size + 1) / F.lit(min_chars + 1)))
    lines = texts.agg(F.coalesce(F.sum(most), F.lit(0)).alias("n")).first()["n"]
    return min(MOST_BITS, max(8 * _PIECE, 1 << int(lines * BITS_A_LINE).bit_length()))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Take lines that ``min_docs`` documents or more share out of all of them but the one with the largest doc_id.

    Lines are compared without white space at their ends and without regard to the case of
    A-Z; those of fewer than ``min_chars`` characters stay. Reads ``doc_id`` and ``text``
    and returns for each row ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept``, the
    other lines joined by line feeds. Each row counts as a document. Rows that share the
    largest doc_id all keep the line; one without doc_id comes before all others. A null
    or empty text is one empty line. Other columns are not read.
    """
    if min_docs < 2:
        raise ValueError("a repeated line is one that two documents have at least")
    spark = docs.sparkSession
    space = Workspace(spark, "line-repeats")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    bits = filter_bits(docs.select("text"), min_chars)
    known = spark.sparkContext.broadcast(repeat_filter(texts.select("text"), bits, min_chars))

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = SeenTwice(8 * len(known.value)).places
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                lines = _digests(text, min_chars)
                found += lines
                ids += [doc_id] * len(lines)
            if found:
                sure = pa.array(holds(known.value, places(_as_numbers(found))))
                rows = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], names=["doc_id", "line"])
                yield rows.filter(sure)

    suspects = space.store(texts.mapInArrow(suspect, "doc_id long, line binary"), "suspects")
    repeated = suspects.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= min_docs)
    repeated = space.store(repeated.where("last is not null").select("line", "last"), "repeated")
    lost = suspects.join(repeated, "line").where("doc_id is null or doc_id < last")
    lost = space.store(lost.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("line").alias("lost")), "lost")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            rows = []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("lost").to_pylist()):
                text = text or b""
                if not gone:
                    rows.append((text.count(b"\n") + 1, 0, text))
                    continue
                gone, keys = set(gone), line_keys(text, min_chars)
                kept = [x for x, key in zip(text.split(b"\n"), keys) if key is None or xxh3_128_digest(key) not in gone]
                rows.append((len(keys), len(keys) - len(kept), b"\n".join(kept)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))] if rows else []
            if columns:
                columns[2] = columns[2].cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_lines", "n_dropped", "kept"])

    # The same plan at every size: texts move once and are not sorted.
    joined = texts.join(lost.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_of")), "left").select("doc_id", "text", "lost")
    return space.finish(joined.mapInArrow(cut, "doc_id long, n_lines long, n_dropped long, kept string"))
