"""Tokens of two tokenizers laid side by side over the same bytes of text.

Both tokenizers see the text with one space before it. In each batch of documents
``merge_asof`` finds for the start of every token the token of the other side that covers
it. The two directions together are all overlapping pairs, and a byte at which tokens of
both sides end closes a group. How often a pair of ids is linked in the whole corpus tells
usual partners from chance ones.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.token_ids import default_tokenizer, encoder
from cadence.llm.workspace import Workspace

BATCH_BYTES = 2_000_000
#: Different id pairs of a batch that one stored row holds, so that no row grows with the batch.
PART_PAIRS = 8192
LONG = pa.int64()
#: Rows of a batch: first its different id pairs (first id * 2**32 + second) with their links, in ``part``s, then
#: its documents, each with the place of every link's pair among those of the batch.
ROW = {
    "batch": LONG, "part": pa.int32(), "pairs": pa.list_(LONG), "pair_links": pa.list_(pa.int32()), "doc_id": LONG, "n_a": LONG,
    "n_b": LONG, "n_groups": LONG, "n_links": LONG, "groups_sha256": pa.string(), "links": pa.binary(),
}
STORED = (
    "batch long, part int, pairs array<long>, pair_links array<int>, doc_id long, n_a long, n_b long, n_groups long, n_links long,"
    " groups_sha256 string, links binary"
)
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def default_pieces() -> str:
    """The sentence-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class TwoTokenizers:
    """Ids of both tokenizers and the bytes that each id stands for."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = encoder(byte_level, plain=True)
        self.second = SentencePieceProcessor(model_file=pieces)
        # Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        vocabulary = Tokenizer.from_file(byte_level)
        names = [vocabulary.id_to_token(i) or "" for i in range(vocabulary.get_vocab_size())]
        # Added tokens are written as they are and never occur in plain text.
        self.bytes_a = [bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in names]
        self.bytes_b = [self._piece(i) for i in range(self.second.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array([len(b) for b in side]) for side in (self.bytes_a, self.bytes_b))
        #: Ids as text, with the sign that follows them inside a group and at its end.
        self.texts = [
            f"{i}{sign}".encode() for size, signs in ((len(names), ",|"), (len(self.bytes_b), ",;")) for sign in signs for i in range(size)
        ]

    def _piece(self, i: int) -> bytes:
        if self.second.is_byte(i):
            return bytes([int(self.second.id_to_piece(i)[3:-1], 16)])
        return self.second.id_to_piece(i).replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides per text; none if the text is empty or a side's bytes are not those of the text."""
        spaced = [" " + t if t else "" for t in texts]
        a = [np.frombuffer(ids, "<u4").astype(np.int64) for ids in self.first.encode(spaced)]
        b = [np.array(ids, np.int64) for ids in self.second.encode([t or "" for t in texts], num_threads=1)]
        none = np.zeros(0, np.int64)
        for i, text in enumerate(spaced):
            raw = text.encode()
            same = all(b"".join(map(of.__getitem__, ids.tolist())) == raw for of, ids in ((self.bytes_a, a[i]), (self.bytes_b, b[i])))
            if not text or not same:
                a[i] = b[i] = none
        return a, b


@lru_cache(maxsize=2)
def two_tokenizers(byte_level: str, pieces: str) -> TwoTokenizers:
    """One pair per worker process."""
    return TwoTokenizers(byte_level, pieces)


def overlaps(starts_a: np.ndarray, starts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, as their numbers, in the order of the text.

    Tokens of each side leave no gaps. Documents lie end to end, so that a start also
    names its document, and both sides have a token at each document's first byte.
    """
    a = pd.DataFrame({"at": starts_a, "a": np.arange(len(starts_a))})
    b = pd.DataFrame({"at": starts_b, "b": np.arange(len(starts_b))})
    covered_a = pd.merge_asof(a, b, on="at")
    covered_b = pd.merge_asof(b, a, on="at", allow_exact_matches=True)
    # Tokens that start together were found from the other side already.
    covered_b = covered_b[starts_a[covered_b["a"].to_numpy()] != starts_b]
    both = np.concatenate([covered_a[["at", "a", "b"]].to_numpy(), covered_b[["at", "a", "b"]].to_numpy()])
    both = both[np.argsort(both[:, 0], kind="stable")]
    return both[:, 1], both[:, 2]


def _spread(sizes: np.ndarray) -> np.ndarray:
    """Starts of things of these sizes laid end to end."""
    return np.cumsum(sizes) - sizes


def align_batch(doc_ids: list[int | None], texts: list[str | None], both: TwoTokenizers) -> dict:
    """Groups and links of some documents: one array for each column of ``ROW`` that is known, ``links`` end to end."""
    a, b = both.encode(texts)
    n_a, n_b = (np.fromiter(map(len, side), np.int64, len(texts)) for side in (a, b))
    ids_a, ids_b = np.concatenate(a), np.concatenate(b)
    sizes_a, sizes_b = both.sizes_a[ids_a], both.sizes_b[ids_b]
    starts_a, starts_b = _spread(sizes_a), _spread(sizes_b)
    link_a, link_b = overlaps(starts_a, starts_b)
    doc_of_a, doc_of_b = (np.repeat(np.arange(len(texts)), n) for n in (n_a, n_b))
    ends_a, ends_b = starts_a + sizes_a, starts_b + sizes_b
    last_a, last_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)

    # A group is written as its first tokens, then its second ones: each moves behind the other side's earlier groups.
    before_a, before_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    upto_a = np.append(np.flatnonzero(last_a) + 1, len(ids_a))
    upto_b = np.concatenate([[0], np.flatnonzero(last_b) + 1])
    signs = np.empty(len(ids_a) + len(ids_b), np.int64)
    signs[np.arange(len(ids_a)) + upto_b[before_a]] = ids_a + last_a * len(both.bytes_a)
    signs[np.arange(len(ids_b)) + upto_a[before_b]] = ids_b + last_b * len(both.bytes_b) + 2 * len(both.bytes_a)
    written = list(map(both.texts.__getitem__, signs.tolist()))
    hashes, at = [], 0
    for n in (n_a + n_b).tolist():
        hashes.append(hashlib.sha256(b"".join(written[at : at + n])[:-1]).hexdigest() if n else "")
        at += n

    pairs, links, counts = np.unique(ids_a[link_a] << 32 | ids_b[link_b], return_inverse=True, return_counts=True)
    docs = len(texts)
    return {
        "doc_id": doc_ids, "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(doc_of_a[last_a], minlength=docs),
        "n_links": np.bincount(doc_of_a[link_a], minlength=docs), "groups_sha256": hashes,
        "pairs": pairs, "pair_links": counts.astype(np.int32), "links": links.astype("<i4"),
    }


def stored_rows(batch: int, found: dict) -> Iterator[pa.RecordBatch]:
    """What ``align_batch`` found, as rows of ``ROW``."""

    def rows(n: int, **known) -> pa.RecordBatch:
        known["batch"] = np.full(n, batch)
        return pa.RecordBatch.from_arrays([pa.array(known[c], t) if c in known else pa.nulls(n, t) for c, t in ROW.items()], names=list(ROW))

    cuts = range(PART_PAIRS, len(found["pairs"]), PART_PAIRS)
    if len(found["pairs"]):
        yield rows(len(cuts) + 1, part=np.arange(len(cuts) + 1), **{c: np.split(found[c], cuts) for c in ("pairs", "pair_links")})
    links = [part.tobytes() for part in np.split(found["links"], np.cumsum(found["n_links"])[:-1])]
    yield rows(len(links), links=links, **{c: found[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")})


def align_tokenizers(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align a byte-level BPE (first side) with a sentence-piece BPE (second side) over ``docs`` (doc_id, text).

    Returns per row ``doc_id``, the tokens ``n_a`` and ``n_b``, the groups between two bytes
    at which both sides end (``n_groups``, ``groups_sha256``), the overlapping pairs of tokens
    ``n_links``, those of them whose ids are linked as often in the corpus as any pair with
    the same second id (``n_best``), and ``count_sum``, how often the ids of the document's
    links are linked in the corpus. Null and empty texts, and texts that a side does not give
    back byte by byte, have no tokens. Repeated rows count as often as they occur; other
    columns are not read.
    """
    paths = byte_level or default_tokenizer(), pieces or default_pieces()
    space = Workspace(docs.sparkSession, "alignment")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, first = two_tokenizers(*paths), TaskContext.get().partitionId() << 33
        doc_ids: list[int | None] = []
        texts: list[str | None] = []
        size = done = 0

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                doc_ids.append(doc_id)
                texts.append(text)
                size += len(text or "") + 100
                if size > BATCH_BYTES:
                    yield from stored_rows(first + done, align_batch(doc_ids, texts, both))
                    doc_ids, texts, size, done = [], [], 0, done + 1
        if texts:
            yield from stored_rows(first + done, align_batch(doc_ids, texts, both))

    aligned = space.store(docs.select("doc_id", "text").mapInArrow(align, STORED), "batches")
    seen = aligned.select("batch", "part", F.explode(F.arrays_zip("pairs", "pair_links")).alias("p")).select("batch", "part", "p.*")
    counts = space.store(seen.groupBy("pairs").agg(F.sum("pair_links").alias("count")), "counts")
    second = F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF))
    highest = counts.groupBy(second.alias("second")).agg(F.max("count").alias("highest"))
    # At most one row for each id of the second side.
    rated = counts.join(F.broadcast(highest), second == F.col("second")).select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    told = seen.select("batch", "part", "pairs").join(rated, "pairs").groupBy("batch", "part").agg(
        F.sort_array(F.collect_list(F.struct("pairs", "count", "best"))).alias("told")
    )
    told = told.select("batch", "part", F.col("told.count").alias("counts"), F.col("told.best").alias("best"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts, best = None, np.zeros(0, np.int64), np.zeros(0, bool)
        for rows in batches:
            numbers = rows.column("batch").to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(np.diff(numbers)) + 1, [len(numbers)]])
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                of = rows.slice(start, end - start)
                if numbers[start] != current:
                    current, counts, best = numbers[start], counts[:0], best[:0]
                parts = of.num_rows - of.column("part").null_count
                if parts:
                    told = of.slice(0, parts)
                    counts = np.concatenate([counts, told.column("counts").flatten().to_numpy()])
                    best = np.concatenate([best, told.column("best").flatten().to_numpy(zero_copy_only=False)])
                held = of.slice(parts)
                if not held.num_rows:
                    continue
                links = np.frombuffer(b"".join(held.column("links").to_pylist()), "<i4")
                doc = np.repeat(np.arange(held.num_rows), held.column("n_links").to_numpy())
                totals = np.zeros((2, held.num_rows), np.int64)
                np.add.at(totals[0], doc[best[links]], 1)
                np.add.at(totals[1], doc, counts[links])
                columns = [held.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(totals[0]), pa.array(totals[1]), held.column("groups_sha256")], names=[f.split()[0] for f in RESULT.split(", ")]
                )

    # A batch's counts come before its documents, and only one batch's counts are held at a time.
    rows = aligned.where("part is null").drop("pairs", "pair_links").unionByName(told, allowMissingColumns=True)
    rows = rows.repartition("batch").sortWithinPartitions("batch", F.col("part").asc_nulls_last())
    return space.finish(rows.mapInArrow(rate, RESULT))
