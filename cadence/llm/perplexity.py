"""Word n-gram perplexity under a modified Kneser-Ney model counted with Spark."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cadence.llm.workspace import Workspace

#: Text that one row of the words table holds, unless a single document is longer.
CHUNK_CHARS = 4_000_000
#: Words of all texts for each cell of pairs that one task counts.
GROUP_WORDS = 4_000_000
#: Pairs are counted and chunks scored in so many parts, one after the other, so that
#: only one part's pairs and answers are moved at a time.
PARTS = 8

_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "text_key")
_DOCUMENT = ", ".join(["doc_id: long", "lang: string", *(f"{s}: long" for s in _SIGNALS)])
#: Mean loss of a document's words after those before them, and by themselves.
_LOSSES = ("log_perplexity", "log_perplexity_alone")
_TALLY = ("contexts", "follows", "followers", "n1", "n2", "n3", "n4")
#: What a chunk learns of each of its words: the different words before it,
#: how many contexts all pairs that it begins have, and how many of these are left to the words alone.
_KNOWN = {"contexts": np.int64, "follows": np.int64, "left": np.float32}
_COUNTED = f"chunk long, cell long, totals binary, tallies array<struct<word: int, {', '.join(f'{c}: long' for c in _TALLY)}>>"


class WordKeys(dict):
    """32-bit hashes of words, kept for up to a million words; 0 stands for the start of a text."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 20:
            self.clear()
        key = self[word] = xxh3_64_intdigest(word) & 0xFFFFFFFF or 1
        return key


def read_words(docs: DataFrame) -> DataFrame:
    """Word hashes and quality signals of every document, many documents to a row.

    Each row is a ``chunk`` with its ``docs``, its ``vocabulary`` of hashes, the most frequent
    first and the start of a text last, and the place of each of its ``words`` in that.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, chunk = WordKeys(), TaskContext.get().partitionId() << 32
        names = ["doc_id", "lang", *_SIGNALS]
        rows: list[tuple] = []
        words: list[np.ndarray] = []
        size = 0

        def packed() -> pa.RecordBatch:
            types = [pa.int64(), pa.string()] + [pa.int64()] * len(_SIGNALS)
            held = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
            found, at, times = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
            order = np.argsort(-times, kind="stable")
            rank = np.empty(len(found), np.uint32)
            rank[order] = np.arange(len(found))
            packed_words = [pack_sorted(np.append(found[order], np.uint32(0))), pack(rank[at])]
            columns = [pa.array([chunk]), *(pa.array([p], pa.binary()) for p in packed_words), pa.ListArray.from_arrays([0, len(rows)], held)]
            return pa.RecordBatch.from_arrays(columns, names=["chunk", "vocabulary", "words", "docs"])

        for batch in batches:
            for doc_id, lang, text in zip(*(batch.column(c) for c in ("doc_id", "lang", "text"))):
                text = text.as_py() or ""
                raw = text.encode("utf-8", "replace")
                found = raw.split()
                words.append(np.fromiter(map(keys.__getitem__, found), np.uint32, len(found)))
                rows.append((doc_id.as_py(), lang.as_py(), *text_signals(text), xxh3_64_intdigest(raw) - (1 << 63)))
                size += len(text)
                if size >= CHUNK_CHARS:
                    yield packed()
                    rows, words, size, chunk = [], [], 0, chunk + 1
        if rows:
            yield packed()

    columns = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text")
    return columns.mapInArrow(read, f"chunk long, vocabulary binary, words binary, docs array<struct<{_DOCUMENT}>>")


def pack(values: np.ndarray) -> bytes:
    """Numbers byte by byte, so that their leading zeros compress."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Unsigned numbers, best if mostly sorted, as differences."""
    return pack(np.diff(keys, prepend=keys.dtype.type(0)))


def unpack_sorted(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.cumsum(unpack(packed, kind), dtype=kind)


def chunk_words(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's vocabulary, the places in it of all words and of the word before each, and where each document's words end."""
    vocabulary = unpack_sorted(batch.column("vocabulary")[row].as_py(), np.uint32)
    words = unpack(batch.column("words")[row].as_py(), np.uint32)
    lengths = batch.column("docs")[row].values.field("n_words").to_numpy()
    ends = np.cumsum(lengths)
    before = np.zeros(len(words), np.uint32)
    before[1:] = words[:-1]
    before[(ends - lengths)[lengths > 0]] = len(vocabulary) - 1
    return vocabulary, words, before, ends


def pair_cells(pairs: np.ndarray, bits: int) -> np.ndarray:
    """The cell that counts each pair: a part by the second word, and in it one of ``2 ** bits`` groups by both.

    Cells form a grid, so a word's pairs meet in few cells, and a frequent word's are still spread.
    """
    second = bits // 2
    before, word = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)
    group = (before % np.uint64(1 << bits - second) << np.uint64(second)) + word // np.uint64(PARTS) % np.uint64(1 << second)
    return ((word % np.uint64(PARTS) << np.uint64(bits)) + group).astype(np.int64)


def split_by_cell(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal cells together, the cells, and where each but the first starts in that order."""
    order = np.argsort(cells, kind="stable")
    found, starts = np.unique(cells[order], return_index=True)
    return order, found, starts[1:]


def tally_words(pairs: np.ndarray, totals: np.ndarray) -> pa.StructArray:
    """What distinct sorted pairs and their counts say about each word, after others and before others."""
    words, contexts = np.unique(pairs.astype(np.uint32), return_counts=True)
    before, starts = np.unique((pairs >> np.uint64(32)).astype(np.uint32), return_index=True)
    sums = [np.add.reduceat(c, starts, dtype=np.int64) for c in (totals, totals > 0, *(totals == k for k in (1, 2, 3, 4)))]
    columns = [np.append(contexts, np.zeros(len(before), np.int64)), *(np.append(np.zeros(len(words), np.int64), s) for s in sums)]
    return pa.StructArray.from_arrays([pa.array(np.append(words, before).view(np.int32)), *map(pa.array, columns)], names=["word", *_TALLY])


def contexts_of_pairs(at: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many different words precede each pair, and these words; ``at`` numbers the pair that each ``first`` precedes."""
    found = np.unique(at.astype(np.uint64) << np.uint64(32) | first)
    return np.bincount((found >> np.uint64(32)).astype(np.int64)), found.astype(np.uint32)


def count_pairs(chunks: DataFrame, bits: int, turn: int) -> DataFrame:
    """After how many different words each pair of words of one part occurs in all texts.

    Each chunk sends its distinct pairs, and the words before them, to the pairs' cells as sorted
    arrays. It gets a row for each cell back, with the ``totals`` of the pairs that it sent there.
    Other rows hold ``tallies`` of words.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunk in enumerate(batch.column("chunk").to_pylist()):
                vocabulary, words, before, _ = chunk_words(batch, row)
                counted = vocabulary[words] % PARTS == turn
                if not counted.any():
                    continue
                first = np.append(before[:1], before[:-1])
                first[before == len(vocabulary) - 1] = len(vocabulary) - 1
                words, before, first = (vocabulary[w[counted]] for w in (words, before, first))
                pairs, at = np.unique(before.astype(np.uint64) << np.uint64(32) | words, return_inverse=True)
                times, first = contexts_of_pairs(at, first)
                of = pair_cells(pairs, bits)
                order, cells, starts = split_by_cell(of)
                columns = [[f(part) for part in np.split(c[order], starts)] for f, c in ((pack_sorted, pairs), (pack, times))]
                order, _, starts = split_by_cell(np.repeat(of, times))
                columns.append([part.tobytes() for part in np.split(first[order], starts)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cells), chunk)), pa.array(cells), *(pa.array(c, pa.binary()) for c in columns)],
                    names=["chunk", "cell", "pairs", "times", "first"],
                )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not sent:
            return
        pairs = [unpack_sorted(p.as_py()) for p in sent["pairs"]]
        ends = np.cumsum([len(p) for p in pairs])
        distinct, at = np.unique(np.concatenate(pairs), return_inverse=True)
        del pairs
        times = np.concatenate([unpack(t.as_py(), np.int64) for t in sent["times"]])
        first = np.concatenate([np.frombuffer(f.as_py(), np.uint32) for f in sent["first"]])
        totals, _ = contexts_of_pairs(np.repeat(at, times), first)
        answers = [pack(part) for part in np.split(totals[at], ends[:-1])]
        tallies = tally_words(distinct, totals)
        limits = np.append(np.arange(0, len(tallies), 100_000), len(tallies))
        held = pa.ListArray.from_arrays(pa.array(limits, pa.int32()), tallies)
        chunk, cell = (sent[c].combine_chunks() for c in ("chunk", "cell"))
        names = ["chunk", "cell", "totals", "tallies"]
        yield pa.RecordBatch.from_arrays([chunk, cell, pa.array(answers, pa.binary()), pa.nulls(len(sent), held.type)], names=names)
        nothing = [pa.nulls(len(held), kind) for kind in (pa.int64(), pa.int64(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*nothing, held], names=names)

    sent = chunks.mapInArrow(send, "chunk long, cell long, pairs binary, times binary, first binary")
    group = F.pmod("cell", F.lit(1 << bits)).cast("int")
    return sent.repartitionById(1 << bits, group).mapInArrow(count, _COUNTED)


def discounts(of: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more, from how many n-grams have counts 1 to 4."""
    of = [max(1, n) for n in of]
    y = of[0] / (of[0] + 2 * of[1])
    return np.array([0.0] + [min(k - 0.05, max(0.05, k - (k + 1) * y * of[k] / of[k - 1])) for k in (1, 2, 3)])


@dataclass
class WordLevel:
    """Probability of a word from the number of different words that it follows.

    Copies of a text add no contexts, so they make no word likelier. A word with one
    context is as good as unknown: it says nothing about any other text.
    """

    pairs: int
    known: int
    discount: np.ndarray
    left: float

    @classmethod
    def fit(cls, seen: Row) -> WordLevel:
        """From the sum of all contexts, the number of words, and how many words have 1 to 4 contexts."""
        discount = discounts([seen.n1, seen.n2, seen.n3, seen.n4])
        taken = seen.n1 + discount[2] * seen.n2 + discount[3] * (seen.words - seen.n1 - seen.n2)
        return cls(seen.pairs, seen.words - seen.n1, discount, taken / seen.pairs)

    def log_p(self, contexts: np.ndarray) -> np.ndarray:
        own = np.where(contexts > 1, contexts - self.discount[np.minimum(contexts, 3)], 0.0)
        return np.log(own / self.pairs + self.left / (self.known + 1))


def places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted key in a sorted array, or the array's length where it is missing."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, len(keys))


@dataclass
class PairLevel:
    """Probability of a word after another from the number of different words before both.

    Copies of a text make no pair likelier, as they make no word likelier. A pair with one context
    says nothing about any other text, so all of it goes to the word alone.
    """

    discount: np.ndarray

    @classmethod
    def fit(cls, of: list[int]) -> PairLevel:
        """From how many pairs have 1 to 4 contexts."""
        discount = discounts(of)
        discount[1] = 1.0
        return cls(discount)

    def left(self, n1, n2, more):
        """How many contexts of a word's pairs are left to the words alone, if so many pairs have one, two and more contexts."""
        return n1 + n2 * float(self.discount[2]) + more * float(self.discount[3])

    def log_p(self, totals: np.ndarray, follows: np.ndarray, left: np.ndarray, log_alone: np.ndarray) -> np.ndarray:
        own = totals - self.discount[np.minimum(totals, 3)]
        return np.log((own + left * np.exp(log_alone)) / follows)


def answer_words(asked: DataFrame, words: DataFrame, bits: int) -> DataFrame:
    """What is known of each chunk's vocabulary, as arrays in the order of its words in each of ``2 ** bits`` cells."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunk in enumerate(batch.column("chunk").to_pylist()):
                vocabulary = unpack_sorted(batch.column("vocabulary")[row].as_py(), np.uint32)
                order, cells, starts = split_by_cell(vocabulary % (1 << bits))
                parts = [pack_sorted(part) for part in np.split(vocabulary[order], starts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cells), chunk)), pa.array(cells.astype(np.int64)), pa.array(parts, pa.binary())],
                    names=["chunk", "cell", "words"],
                )

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys = known["word"].to_numpy().view(np.uint32)
        order = np.argsort(keys)
        values = [np.append(known[c].to_numpy()[order].astype(kind), kind(1)) for c, kind in _KNOWN.items()]
        at = [places(keys[order], unpack_sorted(w.as_py(), np.uint32)) for w in asked["words"]]
        answers = [pa.array([pack(v[a]) for a in at], pa.binary()) for v in values]
        return pa.table([asked["chunk"], asked["cell"], *answers], names=["chunk", "cell", *_KNOWN])

    sent = asked.select("chunk", "vocabulary").mapInArrow(ask, "chunk long, cell long, words binary")
    known = words.withColumn("cell", F.pmod(F.col("word").cast("long"), F.lit(1 << bits)))
    schema = f"chunk long, cell long, {', '.join(f'{c} binary' for c in _KNOWN)}"
    return sent.groupBy("cell").cogroup(known.groupBy("cell")).applyInArrow(answer, schema)


def in_order(cells: np.ndarray, answers: list[dict], name: str, kind: type) -> np.ndarray:
    """Answers of all cells, put back where their questions were."""
    values = np.zeros(len(cells), kind)
    if len(cells):
        parts = [unpack(a[name], kind) for a in sorted(answers, key=lambda a: a["cell"])]
        values[np.argsort(cells, kind="stable")] = np.concatenate(parts)
    return values


def log_perplexities(space: Workspace, docs: DataFrame) -> DataFrame:
    """Signals of every document with the mean loss of its words, in context and alone, and their spread.

    Chunks ask for the counts of all their pairs and words and get them as arrays. Only a
    few discounts go to every executor.
    """
    chunks = space.store(read_words(docs), "chunks")
    total = int(chunks.agg(F.sum(F.octet_length("words") / 4)).first()[0] or 0)
    bits = max(3, (total // PARTS // GROUP_WORDS).bit_length())
    counted = reduce(DataFrame.union, [space.store(count_pairs(chunks, bits, turn), f"pairs-{turn}") for turn in range(PARTS)])
    tallies = counted.where("tallies is not null").selectExpr("inline(tallies)")
    times = tallies.agg(*[F.sum(f"n{k}") for k in (1, 2, 3, 4)]).first()
    pair_level = PairLevel.fit([n or 0 for n in times])
    left = pair_level.left(F.col("n1"), F.col("n2"), F.col("followers") - F.col("n1") - F.col("n2"))
    sums = [F.sum(c).alias(c) for c in _KNOWN]
    words = space.store(tallies.select("word", "contexts", "follows", left.alias("left")).groupBy("word").agg(*sums), "words")
    having = [F.count_if(F.col("contexts") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]
    seen = words.where("contexts > 0").agg(F.sum("contexts").alias("pairs"), F.count(F.lit(1)).alias("words"), *having).first()
    level = WordLevel.fit(seen) if seen.pairs else None
    # Without an answer, a word counts as one with a single context, and so do its pairs.
    known = space.store(answer_words(chunks, words.where("contexts > 1 or follows > left"), bits + 3), "known")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                vocabulary, words, before, ends = chunk_words(batch, row)
                held = batch.column("docs")[row].values
                log_p = log_alone = np.zeros(0)
                if len(words):
                    answers = batch.column("known")[row].as_py()
                    contexts, follows, left = (in_order(vocabulary % (1 << bits + 3), answers, c, kind) for c, kind in _KNOWN.items())
                    pairs, at = np.unique(vocabulary[before].astype(np.uint64) << np.uint64(32) | vocabulary[words], return_inverse=True)
                    totals = in_order(pair_cells(pairs, bits), batch.column("counted")[row].as_py(), "totals", np.int64)[at]
                    log_alone = level.log_p(contexts)[words]
                    log_p = pair_level.log_p(totals, follows[before], left[before], log_alone)
                n = held.field("n_words").to_numpy()
                losses = []  # rounded, so that texts of equally likely words are equal
                for log in (log_p, log_alone):
                    sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (log, log**2)]
                    mean, square = ((s[ends] - s[ends - n]) / np.maximum(n, 1) for s in sums)
                    losses += [pa.array(x, mask=n == 0) for x in (np.round(-mean, 6), np.sqrt(np.maximum(square - mean**2, 0)))]
                fields = [held.field(i) for i in range(held.type.num_fields)]
                names = [c for loss in _LOSSES for c in (loss, f"{loss}_spread")]
                yield pa.RecordBatch.from_arrays([*fields, *losses], names=[*(f.name for f in held.type), *names])

    def answers(rows: DataFrame, name: str, columns: list[str]) -> DataFrame:
        return rows.groupBy("chunk").agg(F.collect_list(F.struct("cell", *columns)).alias(name))

    scored = []
    for turn in range(PARTS):
        part, totals, of_words = (
            rows.where(F.pmod(F.xxhash64("chunk"), F.lit(PARTS)) == turn) for rows in (chunks, counted.where("chunk is not null"), known)
        )
        answered = part.join(answers(totals, "counted", ["totals"]), "chunk", "left").join(answers(of_words, "known", list(_KNOWN)), "chunk", "left")
        losses = answered.mapInArrow(score, ", ".join([_DOCUMENT.replace(":", ""), *(f"{c} double, {c}_spread double" for c in _LOSSES)]))
        scored.append(space.store(losses, f"losses-{turn}"))
    return reduce(DataFrame.union, scored)


#: Half the width of a band, in robust standard deviations of the language's documents.
BAND_WIDTH = 3.5
_WORD_SPACE = " \t\n\x0b\x0c\r"


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """Words inside windows that occur twice or more in the text, the first occurrence included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    _, at, times = np.unique(mixed, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[at] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges)[:-1] > 0).sum())


def text_signals(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, noise symbols, repeated lines and words in repeated windows."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    seen: set[str] = set()
    repeated = 0
    for line in text.split("\n"):
        if line in seen:
            repeated += 1
        elif line.strip(_WORD_SPACE):
            seen.add(line)
    chars = len(text) - sum(map(text.count, _WORD_SPACE))
    return len(words), chars, sum(map(text.count, "#*$%&|<>")), repeated, repeated_words(words)


def score_documents(docs: DataFrame) -> DataFrame:
    """Quality signals, perplexity and verdict for every row of ``docs`` (doc_id, text, lang).

    The model is counted over the words of all texts: how many different words each one
    follows, and how many different words precede each two. Documents with fewer than 20 words, or
    with over 30 % of their words in repeated windows, fail outright. Of the others,
    those stay whose perplexity lies inside the band of their language, both in context and for the words alone: ``BAND_WIDTH``
    robust deviations around its median, wider for short texts by the square root of
    their length. Median and deviation are those of the language's different texts that
    did not fail, so copies do not narrow a band. A deviation counts at least as much as
    that of all languages together, so that small and uniform languages keep a band; if
    that is zero too, as much as chance gives texts of that length. A null language is a
    language of its own. Null and empty texts have no words and fail. Repeated rows are scored alike; other columns are not read.
    """
    space = Workspace(docs.sparkSession, "perplexity")
    scored = log_perplexities(space, docs)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed)
    values = [F.first(c).alias(c) for c in ("n_words", *_LOSSES, *(f"{c}_spread" for c in _LOSSES))]
    texts = space.store(scored.where("not base_failed").groupBy("lang", "text_key").agg(*values), "texts")
    middle = texts.groupBy(F.col("lang").alias("of")).agg(*[F.percentile_approx(c, 0.5).alias(f"{c}_middle") for c in _LOSSES])
    away = {c: F.abs(F.col(c) - F.col(f"{c}_middle")) * F.sqrt("n_words") for c in _LOSSES}
    apart = texts.join(middle, F.col("lang").eqNullSafe(F.col("of"))).select("of", *[f"{c}_spread" for c in _LOSSES], *[a.alias(c) for c, a in away.items()])
    deviation = {c: 1.4826 * F.percentile_approx(c, 0.5) for c in _LOSSES}
    least = apart.agg(*[F.coalesce(F.nullif(d, F.lit(0.0)), F.percentile_approx(f"{c}_spread", 0.5)) for c, d in deviation.items()]).first()
    scale = apart.groupBy(F.col("of").alias("also")).agg(*[F.greatest(d, F.lit(x)).alias(f"{c}_scale") for (c, d), x in zip(deviation.items(), least)])
    bands = middle.join(scale, F.col("of").eqNullSafe(F.col("also")))
    judged = scored.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
    inside = reduce(Column.__and__, [F.coalesce(a <= BAND_WIDTH * F.col(f"{c}_scale"), F.lit(False)) for c, a in away.items()])
    return space.finish(
        judged.withColumn("kept", ~F.col("base_failed") & inside).select("doc_id", "lang", *_SIGNALS[:-1], "log_perplexity", "base_failed", "kept")
    )
