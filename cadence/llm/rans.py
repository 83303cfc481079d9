"""Token ids in compressed files: a range asymmetric numeral system over static tables.

A *segment* holds whole documents in order. Its frequency table is shared by its
blocks, and each block interleaves ``LANES`` coder states, so numpy codes that many
ids at a time. Blocks are independent. Inside a block, checkpoints keep all coder
states and the place in the stream, so decoding may also start there; a checksum
guards the ids between two checkpoints.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.token_ids import default_tokenizer, encoder, slices

LANES = 1024
SCALE_BITS = 18  # frequencies of a table add up to 2**18, so it holds as many different ids at most
BLOCK_IDS = 1 << 19
CHECKPOINT_STEPS = 256
SEGMENT_IDS = 1 << 22
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_MASK = np.uint64((1 << SCALE_BITS) - 1)
_SCALE = np.uint64(SCALE_BITS)

SEGMENT = "part int, number int, first_id long, n_ids long, doc_ids binary, doc_lengths binary, symbols binary, frequencies binary, blocks array<binary>"


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different ids and their frequencies, each 1 at least, adding up to 2**SCALE_BITS."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << SCALE_BITS
    if len(symbols) > total:
        raise ValueError(f"a segment has more than {total} different ids")
    if not len(symbols):
        return symbols.astype("<u4"), counts.astype("<u4")
    freq = np.maximum(1, counts * (total - len(symbols)) // counts.sum())
    for i in np.argsort(-freq, kind="stable"):  # the few that rounding left over or took too many
        rest = total - int(freq.sum())
        if not rest:
            break
        freq[i] = max(1, freq[i] + rest)
    return symbols.astype("<u4"), freq.astype("<u4")


def encode_block(coded: np.ndarray, freq: np.ndarray, ids: np.ndarray) -> bytes:
    """One block: counts, checkpoints (states, place, checksum) and the stream of 32-bit words.

    ``coded`` are positions in the frequency table, ``ids`` what the checksums cover.
    """
    begin = (np.cumsum(freq) - freq).astype(np.uint64)
    freq = freq.astype(np.uint64)
    steps = -(-len(coded) // LANES)
    states = np.full(LANES, _LOW, np.uint64)
    words: list[np.ndarray] = []
    marks: list[tuple[np.ndarray, int, int]] = []
    written = 0
    for step in range(steps - 1, -1, -1):
        part = coded[step * LANES : (step + 1) * LANES]
        f, x = freq[part], states[: len(part)]
        large = x >= f << np.uint64(63 - SCALE_BITS)
        out = x[large]
        if len(out):
            words.append(out.astype("<u4"))
            written += len(out)
            x[large] = out >> _WORD
        whole = x // f
        states[: len(part)] = (whole << _SCALE) + (x - whole * f) + begin[part]
        if step % CHECKPOINT_STEPS == 0:
            covered = ids[step * LANES : (step + CHECKPOINT_STEPS) * LANES]
            marks.append((states.copy(), written, zlib.crc32(np.ascontiguousarray(covered, "<u4"))))
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")
    head = struct.pack("<III", len(coded), len(marks), len(stream))
    for at, left, check in reversed(marks):
        head += struct.pack("<II", written - left, check) + at.astype("<u8").tobytes()
    return head + stream.tobytes()


def decode_block(block: bytes, symbols: np.ndarray, freq: np.ndarray, first_checkpoint: int = 0) -> np.ndarray:
    """Ids of a block from one of its checkpoints on; raises ValueError if a checksum fails."""
    n, n_marks, n_words = struct.unpack_from("<III", block)
    if not n:
        return np.zeros(0, "<u4")
    mark = 8 + 8 * LANES
    stream = np.frombuffer(block, "<u4", n_words, 12 + n_marks * mark)
    at, _ = struct.unpack_from("<II", block, 12 + first_checkpoint * mark)
    states = np.frombuffer(block, "<u8", LANES, 12 + first_checkpoint * mark + 8).astype(np.uint64)
    slot = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)
    begin = (np.cumsum(freq) - freq).astype(np.uint64)
    wide = freq.astype(np.uint64)
    start = first_checkpoint * CHECKPOINT_STEPS * LANES
    out = np.empty(n - start, np.uint32)
    for i in range(0, len(out), LANES):
        x = states[: min(LANES, len(out) - i)]
        low = x & _MASK
        found = slot[low]
        out[i : i + LANES] = found
        x = wide[found] * (x >> _SCALE) + low - begin[found]
        small = np.flatnonzero(x < _LOW)
        x[small] = (x[small] << _WORD) | stream[at : at + len(small)]
        at += len(small)
        states[: len(x)] = x
    ids = symbols[out].astype("<u4")
    span = CHECKPOINT_STEPS * LANES
    for k in range(first_checkpoint, n_marks):
        check = struct.unpack_from("<II", block, 12 + k * mark)[1]
        if zlib.crc32(ids[(k - first_checkpoint) * span : (k - first_checkpoint + 1) * span]) != check:
            raise ValueError(f"checksum of checkpoint {k} does not match")
    return ids


def encode_segment(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    symbols, freq = frequency_table(ids)
    coded = np.searchsorted(symbols, ids)
    parts = range(0, len(ids), BLOCK_IDS)
    return symbols, freq, [encode_block(coded[i : i + BLOCK_IDS], freq, ids[i : i + BLOCK_IDS]) for i in parts]


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text), each with ``end_id``, in ascending doc_id.

    Each file is one range of doc_id and holds rows of type ``SEGMENT``. A null or
    empty text is ``end_id`` alone; repeated rows are written as often as they occur;
    rows without a doc_id come first. Other columns are not read.
    """
    source = tokenizer or default_tokenizer()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, part = encoder(source).encode, TaskContext.get().partitionId()
        schema = pa.schema(
            [("part", pa.int32()), ("number", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64())]
            + [(c, pa.binary()) for c in ("doc_ids", "doc_lengths", "symbols", "frequencies")]
            + [("blocks", pa.list_(pa.binary()))]
        )
        doc_ids: list[int | None] = []
        held: list[bytes] = []
        number = first = 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            symbols, freq, blocks = encode_segment(ids)
            row = {
                "part": part, "number": number, "first_id": first, "n_ids": len(ids),
                "doc_ids": pack_doc_ids(doc_ids), "doc_lengths": np.array([len(h) // 4 for h in held], "<u8").tobytes(),
                "symbols": symbols.tobytes(), "frequencies": freq.tobytes(), "blocks": blocks,
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        size = 0
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for i, texts in slices(batch.column("text").to_pylist()):
                for doc_id, ids in zip(keys[i : i + len(texts)], to_ids(texts)):
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
                        number, first, size = number + 1, first + size, 0
                        doc_ids.clear()
                        held.clear()
        if held:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The payload is compressed already.
    ordered.mapInArrow(encode, SEGMENT).write.option("compression", "none").parquet(path)


def pack_doc_ids(doc_ids: list[int | None]) -> bytes:
    """Eight bytes for each id; the smallest 64-bit number stands for null."""
    return np.array([-(1 << 63) if d is None else d for d in doc_ids], "<i8").tobytes()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary, 32-bit)."""
    segments = spark.read.schema(SEGMENT).parquet(path)
    sizes = sorted(segments.groupBy("part").agg(F.sum("n_ids")).collect())  # a row for each file
    before, seen = {}, 0
    for part, size in sizes:
        before[part], seen = seen, seen + size

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols, freq = np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["frequencies"], "<u4")
                raw = b"".join(decode_block(b, symbols, freq).tobytes() for b in row["blocks"])
                lengths = np.frombuffer(row["doc_lengths"], "<u8").astype(np.int64)
                ends = np.cumsum(lengths)
                keys = [None if d == -(1 << 63) else d for d in np.frombuffer(row["doc_ids"], "<i8").tolist()]
                starts = ends - lengths
                for i in range(0, len(keys), 1000):
                    cut = slice(i, i + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys[cut], pa.int64()),
                            pa.array(starts[cut] + before[row["part"]] + row["first_id"]),
                            pa.array([raw[4 * a : 4 * b] for a, b in zip(starts[cut].tolist(), ends[cut].tolist())], pa.binary()),
                        ],
                        names=["doc_id", "start", "ids"],
                    )

    return segments.mapInArrow(decode, "doc_id long, start long, ids binary")
