"""Spelling variants of the words of a corpus, found in a trie of letter counts.

A word is placed by how often it has each of 26 groups of letters. One inserted letter
raises one of these counts, a deleted one lowers one, and a replaced one does both. So a
depth-first search that may once go one count up and once one count down reaches every
word that is one edit away. The words that it reaches are compared letter by letter.

The top of the trie deals the words out: each of its leaves is searched in one task, by
its own words and by those whose counts can lead there.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.workspace import Workspace

#: Letters by group, the most telling counts first; further letters are spread over all groups.
GROUPS = "etaoinshrldcumfgpwybvkxjqz"
LEAF_WORDS = 20_000
_COMPARED = 48  # words compared side by side at the end of a search
_WIDTH = 32  # letters at each end that are compared at once
_HELD_WORDS = 200_000
_GROUP_OF = np.array([GROUPS.find(chr(c)) if chr(c) in GROUPS else c % len(GROUPS) for c in range(256)])


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each word (Latin-1) has the letters of each group."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    groups = _GROUP_OF[np.frombuffer(b"".join(words), np.uint8)]
    cells = np.repeat(np.arange(len(words)) * len(GROUPS), lengths) + groups
    return np.bincount(cells, minlength=len(words) * len(GROUPS)).reshape(-1, len(GROUPS)).astype(np.int32)


def descend(
    trie: np.ndarray, depths: np.ndarray, seekers: np.ndarray, few: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Depth-first search of all ``seekers`` through the sorted rows of ``trie``.

    Both hold letter counts. Row ``i`` of the trie is decided by its first ``depths[i]``
    counts. Yields a range of at most ``few`` rows (or of equal ones) and the seekers that
    can reach it with one count too many and one too few.
    """
    everyone = np.arange(len(seekers))
    free = np.ones(len(seekers), bool)
    todo = [(0, len(trie), 0, everyone, free, free)]
    while todo:
        low, high, depth, who, surplus, deficit = todo.pop()
        if not len(who) or low == high:
            continue
        if depth == trie.shape[1] or (high - low <= few and depth >= depths[low:high].max()):
            yield low, high, who
            continue
        column = trie[low:high, depth]
        cuts = [0, *(np.flatnonzero(column[1:] != column[:-1]) + 1).tolist(), high - low]
        own = seekers[who, depth]
        for start, end in zip(cuts, cuts[1:]):
            over = column[start] - own
            up, down = over == 1, over == -1
            left = (over == 0) | (up & surplus) | (down & deficit)
            todo.append((low + start, low + end, depth + 1, who[left], (surplus & ~up)[left], (deficit & ~down)[left]))


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether exactly one letter is inserted, deleted or replaced between two words."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(a) == len(b)) :] == long[same + 1 :]


class Ends:
    """The first and last letters of words in matrices, to compare many pairs at once."""

    def __init__(self, words: list[bytes]):
        self.words = words
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.width = min(_WIDTH, int(self.lengths.max(initial=1)))
        first = b"".join(w[: self.width].ljust(self.width, b"\0") for w in words)
        last = b"".join(w[: -self.width - 1 : -1].ljust(self.width, b"\0") for w in words)
        self.first, self.last = (np.frombuffer(x, np.uint8).reshape(-1, self.width) for x in (first, last))
        #: Three letters at each end: one edit in a word of seven letters or more leaves one of the two as it is.
        self.start, self.end = (m[:, :3].astype(np.int32) @ np.array([1, 256, 65536], np.int32) for m in (self.first, self.last))

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``one_edit_apart`` for pairs of word numbers."""
        longer = np.maximum(self.lengths[a], self.lengths[b])

        def shared(ends: np.ndarray) -> np.ndarray:
            differ = ends[a] != ends[b]
            return np.where(differ.any(axis=1), differ.argmax(axis=1), self.width)

        # What the two share at both ends is all of the longer word but one letter.
        near = (np.abs(self.lengths[a] - self.lengths[b]) < 2) & (a != b)
        near &= shared(self.first) + shared(self.last) >= np.minimum(longer - 1, self.width)
        for i in np.flatnonzero(near & (longer > self.width)).tolist():
            near[i] = one_edit_apart(self.words[a[i]], self.words[b[i]])
        return near


def search_leaf(words: list[bytes], counts: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, how many of the leaf's ``own`` words are one edit away, and the most frequent of them or -1.

    Equally frequent ones go by code point. All words have at least seven letters.
    """
    vectors, ends = letter_counts(words), Ends(words)
    inside = np.flatnonzero(own)
    inside = inside[np.lexsort(vectors[inside].T[::-1])]
    rank = np.empty(len(words), np.int64)
    by_rank = np.array(sorted(range(len(words)), key=lambda i: (-counts[i], words[i])), np.int64)
    rank[by_rank] = np.arange(len(words))
    n_near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words), np.int64)
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def verify() -> None:
        if held:
            seeker, found = (np.concatenate(c) for c in zip(*held))
            held.clear()
            near = ends.one_edit(seeker, found)
            np.add.at(n_near, seeker[near], 1)
            np.minimum.at(best, seeker[near], rank[found[near]])

    waiting = 0
    for low, high, who in descend(vectors[inside], np.zeros(len(inside), int), vectors, _COMPARED):
        for at in range(low, high, _COMPARED):  # more than one turn only for words of equal counts
            some = inside[at : min(high, at + _COMPARED)]
            alike = (ends.start[who][:, None] == ends.start[some]) | (ends.end[who][:, None] == ends.end[some])
            seeker, found = np.nonzero(alike)
            held.append((who[seeker], some[found]))
            waiting += len(seeker)
            if waiting > 500_000:
                verify()
                waiting = 0
    verify()
    return n_near, np.where(best < len(words), by_rank[np.minimum(best, len(words) - 1)], -1)


def count_words(docs: DataFrame, min_letters: int = 7, damage_one_in: int | None = None) -> DataFrame:
    """Runs of Latin letters of at least ``min_letters`` with their number ``n`` in all ``docs`` (doc_id, text).

    A-Z become lower case. With ``damage_one_in``, about one in so many words of a document
    loses a letter, chosen by the CRC-32 of ``doc_id:word``: variants with a known origin.
    """
    run = re.compile("[A-Za-zÀ-ÿ]{%d,}" % min_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                # Bytes are lower-cased in A-Z only.
                said = run.findall((text or "").encode().lower().decode())
                if damage_one_in is None:
                    held.update(said)
                else:
                    seed = zlib.crc32(f"{doc_id}:".encode())
                    for word, n in Counter(said).items():
                        mark = zlib.crc32(word.encode(), seed)
                        if mark % damage_one_in == 0:
                            at = mark % len(word)
                            word = word[:at] + word[at + 1 :]
                            if len(word) < min_letters:
                                continue
                        held[word] += n
                if len(held) > _HELD_WORDS:
                    yield rows()
                    held.clear()
        if held:
            yield rows()

    found = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _placed(words: DataFrame) -> DataFrame:
    """``words`` with ``place``, a byte for each letter count, in the order of the trie."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = letter_counts([w.encode("latin-1") for w in batch["word"]])
            yield batch.assign(place=[row.tobytes() for row in np.minimum(counts, 255).astype(np.uint8)])

    return words.mapInPandas(place, "word string, n long, place binary")


def trie_leaves(placed: DataFrame, leaf_words: int) -> list[tuple[bytes, int]]:
    """Leaves of the trie's top: first letter counts, and how many tasks share the leaf.

    A leaf with more than ``leaf_words`` words is split by its next count. The list has a
    few entries for each ``leaf_words`` words, whatever these are.
    """
    leaves: list[tuple[bytes, int]] = []
    large = [b""]
    for depth in range(1, len(GROUPS) + 1):
        start = lambda d: F.substring("place", 1, d)
        inside = placed.where(start(depth - 1).isin(large)) if depth > 1 else placed
        sizes = inside.groupBy(start(depth).alias("start")).count().collect()
        last = depth == len(GROUPS)
        leaves += [(bytes(r["start"]), -(-r["count"] // leaf_words)) for r in sizes if last or r["count"] <= leaf_words]
        large = [bytes(r["start"]) for r in sizes if r["count"] > leaf_words]
        if last or not large:
            break
    return sorted(leaves)


def near_words(words: DataFrame, leaf_words: int = LEAF_WORDS) -> DataFrame:
    """For each of ``words`` (word, n) that has any: how many are one edit away, and the most frequent of them.

    Words are different, of at least seven Latin-1 letters. Returns ``word``, ``n_near``,
    ``form`` and ``form_n``.
    """
    leaves = trie_leaves(words, leaf_words)
    if not leaves:
        return words.select("word", F.lit(0).cast("long").alias("n_near"), F.col("word").alias("form"), F.col("n").alias("form_n")).where("false")
    depths = np.array([len(start) for start, _ in leaves])
    parts = np.array([n for _, n in leaves])
    trie = np.frombuffer(b"".join(start.ljust(len(GROUPS), b"\0") for start, _ in leaves), np.uint8)
    trie = trie.reshape(-1, len(GROUPS)).astype(np.int32)
    first_task = np.cumsum(parts) - parts

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seekers = np.frombuffer(b"".join(batch["place"]), np.uint8).reshape(-1, len(GROUPS)).astype(np.int32)
            part_of = np.fromiter((zlib.crc32(w.encode()) for w in batch["word"]), np.int64, len(batch))
            for leaf, _, who in descend(trie, depths, seekers, 1):
                home = (seekers[who, : depths[leaf]] == trie[leaf, : depths[leaf]]).all(axis=1)
                rows = batch.iloc[who]
                for part in range(parts[leaf]):
                    own = home & (part_of[who] % parts[leaf] == part)
                    yield pd.DataFrame({"leaf": first_task[leaf] + part, "word": rows["word"], "n": rows["n"], "own": own})

    def search(group: pa.Table) -> pa.Table:
        texts = group.column("word").to_pylist()
        counts = group.column("n").to_numpy()
        n_near, best = search_leaf([t.encode("latin-1") for t in texts], counts, group.column("own").to_numpy())
        found = np.flatnonzero(n_near)
        word = group.column("word")
        return pa.table({"word": word.take(found), "n_near": n_near[found], "form": word.take(best[found]), "form_n": counts[best[found]]})

    dealt = words.mapInPandas(deal, "leaf long, word string, n long, own boolean")
    found = dealt.groupBy("leaf").applyInArrow(search, "word string, n_near long, form string, form_n long")
    first: Column = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", "first.form", (-F.col("first.order")).alias("form_n")
    )


def follow_forms(forms: DataFrame, space: Workspace) -> DataFrame:
    """The last word that each ``word`` leads to through ``form``: ``word`` and ``root``.

    A form is always more frequent than its word, so there are no circles. Each turn
    doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    turn = 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        moved = space.store(moved, f"roots-{turn}")
        roots, turn = moved.select("word", "root"), turn + 1
        if moved.where("moved").isEmpty():
            return roots


def group_variants(
    docs: DataFrame, min_count: int = 2, times: int = 10, damage_one_in: int | None = None, leaf_words: int = LEAF_WORDS
) -> DataFrame:
    """Trace each word of ``docs`` (doc_id, text) to the much more frequent word that it is a variant of.

    Words are runs of at least seven Latin letters with A-Z in lower case that occur
    ``min_count`` times or more. Two are near if one letter is inserted, deleted or
    replaced. A word's ``form`` is its most frequent near word (the first by code point
    among equals) if that is at least ``times`` as frequent; ``root`` is what following the
    forms ends at, the word itself without any. Returns ``word``, ``form``, ``root``, ``n``,
    ``n_near`` and ``form_n``. Null and empty texts have no words; repeated rows count as
    often as they occur; other columns are not read.
    """
    space = Workspace(docs.sparkSession, "spelling")
    counted = count_words(docs, damage_one_in=damage_one_in).where(F.col("n") >= min_count)
    words = space.store(_placed(counted), "words")
    near = space.store(near_words(words, leaf_words), "near")
    joined = words.select("word", "n").join(near, "word", "left")
    enough = F.col("form_n") >= F.col("n") * times
    joined = space.store(
        joined.select(
            "word", F.when(enough, F.col("form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = follow_forms(joined.where("form is not null"), space)
    return space.finish(
        joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )
