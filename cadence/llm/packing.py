"""Packing of tokenized documents into training windows by best-fit decreasing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cadence.llm.token_ids import default_tokenizer, encoder, slices

NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree.

    Leaf ``c`` counts the windows with ``c`` free places and inner nodes count
    their leaves, so the tightest window for a piece is found in logarithmic time.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _change(self, free: int, by: int) -> None:
        node = self.leaves + free
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, window: int, free: int) -> None:
        if free > 0:
            self.windows[free].append(window)
            self._change(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the tightest (window, free places) that holds ``length``."""
        node = self.leaves + length
        while not self.counts[node]:
            while node & 1:  # a right child: what is larger lies above
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        free = node - self.leaves
        self._change(free, -1)
        return self.windows[free].pop(), free


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset in it for each length of 1 to ``capacity``."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    full = int((lengths == capacity).sum())
    window[order[:full]] = np.arange(full)
    tree, opened = OpenWindows(capacity), full
    for i, length in zip(order[full:].tolist(), lengths[order[full:]].tolist()):
        found = tree.take(length)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        window[i], offset[i] = found[0], capacity - found[1]
        tree.add(found[0], found[1] - length)
    return window, offset


def pack_documents(
    docs: DataFrame, capacity: int = 1024, end_id: int = 0, tokenizer: str | None = None
) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into windows of ``capacity`` ids.

    A document is its ids and ``end_id``. One longer than a window is first cut
    into full windows; what is left of it, and every shorter document, goes whole
    to the tightest window that holds it, longest first. Each task packs the
    documents it reads, so nothing is shuffled and a task holds only a few numbers
    for each piece.

    Returns a row for each piece: its document, first id and length there, the
    CRC-32 of its ids as little-endian 32-bit integers, the document's ids, and
    its window and place in it. A null or empty text is ``end_id`` alone. Repeated
    rows are packed as often as they occur; other columns are not read.
    """
    path = tokenizer or default_tokenizer()
    end = np.array([end_id], dtype="<u4").tobytes()
    width = 4 * capacity

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, found = encoder(path).encode, []
        for batch in batches:
            rows = []
            ids_of = batch.column("doc_id").to_pylist()
            for i, texts in slices(batch.column("text").to_pylist()):
                for doc_id, ids in zip(ids_of[i : i + len(texts)], encode(texts)):
                    ids += end
                    for at in range(0, len(ids), width):
                        piece = ids[at : at + width]
                        rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            if rows:
                found.append(pa.table([pa.array(c, pa.int64()) for c in zip(*rows)], names=NAMES[:5]))
        if not found:
            return
        pieces = pa.concat_tables(found)
        window, offset = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
        window += TaskContext.get().partitionId() << 33
        pieces = pieces.append_column(NAMES[5], pa.array(window)).append_column(NAMES[6], pa.array(offset))
        yield from pieces.to_batches(max_chunksize=50_000)

    return docs.select("doc_id", "text").mapInArrow(pack, ", ".join(f"{n} long" for n in NAMES))
