"""The word n-gram model against plain counting."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row

from cadence.llm import perplexity
from cadence.llm.perplexity import PairLevel, WordLevel, discounts, pack_sorted, score_documents, unpack_sorted


def made_up_prose() -> list[str | None]:
    """Random words, a few of them frequent, with copies, rare words, and odd texts."""
    random = np.random.default_rng(8)
    words = [f"w{i}" for i in range(400)]
    weights = 1 / np.arange(1, 401)
    texts = [" ".join(random.choice(words, random.integers(1, 120), p=weights / weights.sum())) for _ in range(150)]
    return texts + texts[:20] + [f"{t} only{i}" for i, t in enumerate(texts[:30])] + [None, "", " \n", "one", "w1\x0bw2\tw1"]


def brute_losses(texts: list[str | None]) -> list[float | None]:
    """Mean loss of every text, counted with dictionaries."""
    read = [(t or "").encode().split() for t in texts]
    triples = {t for words in read for t in zip([None, None, *words], [None, *words], words)}
    pairs = Counter((v, w) for _, v, w in triples)
    contexts = Counter(w for _, w in pairs)
    d = discounts([sum(n == k for n in contexts.values()) for k in (1, 2, 3, 4)])
    taken = sum(1 if n == 1 else d[min(n, 3)] for n in contexts.values())
    known = sum(n > 1 for n in contexts.values())

    def alone(w):
        n = contexts[w]
        return (n - d[min(n, 3)] if n > 1 else 0) / len(pairs) + taken / len(pairs) / (known + 1)

    e = discounts([sum(n == k for n in pairs.values()) for k in (1, 2, 3, 4)])
    follows = Counter()
    kept = Counter()
    for (v, w), n in pairs.items():
        follows[v] += n
        if n > 1:
            kept[v] += n - e[min(n, 3)]

    def after(v, w):
        own = pairs[v, w] - e[min(pairs[v, w], 3)] if pairs[v, w] > 1 else 0
        return own / follows[v] + (1 - kept[v] / follows[v]) * alone(w)

    return [-sum(math.log(after(v, w)) for v, w in zip([None, *x], x)) / len(x) if x else None for x in read]


@pytest.mark.parametrize("chunk, group", [(perplexity.CHUNK_CHARS, perplexity.GROUP_WORDS), (700, 60)])
def test_losses_equal_plain_counting(spark, monkeypatch, chunk, group):
    monkeypatch.setattr(perplexity, "CHUNK_CHARS", chunk)
    monkeypatch.setattr(perplexity, "GROUP_WORDS", group)
    texts = made_up_prose()
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string").repartition(3)
    got = {r.doc_id: r.log_perplexity for r in score_documents(docs).collect()}
    want = brute_losses(texts)
    assert len(got) == len(texts)
    for i, loss in enumerate(want):
        assert got[i] is None if loss is None else got[i] == pytest.approx(loss)


def test_probabilities_add_up_to_one():
    contexts = np.array([1, 1, 1, 2, 2, 3, 4, 7, 30, 40])
    seen = Row(pairs=int(contexts.sum()), words=10, n1=3, n2=2, n3=1, n4=1)
    level = WordLevel.fit(seen)
    single = np.exp(level.log_p(np.append(contexts[3:], 1)))  # every known word, and all unknown ones together
    assert single.sum() == pytest.approx(1)
    pairs = PairLevel.fit([5, 3, 2, 1])
    totals = np.array([[0, 0, 1, 2, 0, 9, 4, 0], [1, 0, 0, 0, 0, 0, 0, 1], [3, 3, 2, 2, 1, 1, 0, 0]])  # the last is an unknown word
    for of in totals:
        left = pairs.left((of == 1).sum(), (of == 2).sum(), (of > 2).sum())
        assert np.exp(pairs.log_p(of * (of > 1), of.sum(), left, np.log(single))).sum() == pytest.approx(1)
        assert np.exp(pairs.log_p(of, of.sum(), left, np.log(single))).sum() == pytest.approx(1)


def test_sorted_keys_come_back():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 64, 1000, np.uint64))
    assert (unpack_sorted(pack_sorted(keys)) == keys).all()
