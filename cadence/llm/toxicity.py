"""Toxicity scores from weak supervision.

Many weak voters, each a word or the stem of words, are found in labelled texts. A
generative label model estimates how often each votes on toxic and on other texts and
how far voters repeat one another. Its posterior labels train a linear classifier,
which scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.storage import ensure_checkpoint_dir

#: Labelled texts that the model is fitted on, at most; chosen by a hash of their id.
MAX_LABELLED = 20_000
MAX_VOTERS = 400
STEM = 5
#: Insults that vote whether or not the labelled texts show them.
INSULTS = [
    "clown", "disgusting", "dumb", "fool", "garbage", "idiot", "jerk", "loser",
    "moron", "pathetic", "scum", "stupid", "trash", "worthless",
]
_WORDS = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> set[str]:
    """Different words of a text, and as ``stem*`` the beginnings of longer ones."""
    words = set(_WORDS.findall((text or "").lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def find_voters(sample: DataFrame, max_voters: int) -> list[str]:
    """Terms of ``sample`` (text, toxic) that tell toxic texts best, by the lower end of their log odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, other = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                (toxic if label else other).update(terms(text))
        found = list(toxic | other)  # rare ones too: another partition may have more of them
        for i in range(0, len(found), 50_000):
            part = found[i : i + 50_000]
            yield pa.RecordBatch.from_pydict({"term": part, "toxic": [toxic[t] for t in part], "other": [other[t] for t in part]})

    sums = sample.select("text", "toxic").mapInArrow(count, "term string, toxic long, other long")
    totals = sample.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other")).first()
    odds = F.log((F.col("toxic") + 0.5) / (totals.toxic + 1.0)) - F.log((F.col("other") + 0.5) / (totals.other + 1.0))
    sure = odds - 2 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    best = (
        sums.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where("toxic >= 5")
        .withColumn("sure", sure)
        .where("sure > 1.5")
        .orderBy(F.desc("sure"), "term")
        .limit(max_voters)
    )
    found = [r.term for r in best.collect()]
    return found + [t for t in INSULTS if t not in found]


@dataclass
class ToxicityModel:
    """Weights of the linear classifier by term, and for how much of a text the voters cover."""

    voters: dict[str, int]
    weights: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(texts, self.voters) @ self.weights, -30, 30)))


def features(texts: list[str | None], voters: dict[str, int]) -> np.ndarray:
    """A column for each voter, then how many vote, whether any does, and a constant."""
    n = len(voters)
    out = np.zeros((len(texts), n + 3), np.float32)
    for row, text in zip(out, texts):
        row[[voters[t] for t in terms(text) if t in voters]] = 1
    out[:, n] = np.log1p(out[:, :n].sum(axis=1))
    out[:, n + 1] = out[:, n] > 0
    out[:, n + 2] = 1
    return out


def label_posteriors(votes: np.ndarray, given: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability that each text is toxic, from the votes and the given labels, by expectation maximisation.

    A voter that does not fire abstains: a text in one language says nothing about the
    insults of another. The given label is a voter too, one that never abstains, and its
    errors are estimated like the others'. Voters that fire together more often than
    their class explains share one weight.
    """
    posterior = np.where(given == 1, 0.9, 0.05)
    voters = np.column_stack([votes, given]).astype(np.float64)
    share = np.ones(voters.shape[1])
    for turn in range(rounds):
        prior = np.clip(posterior.mean(), 1e-4, 1 - 1e-4)
        yes = (posterior @ voters + 0.5) / (posterior.sum() + 1)
        no = ((1 - posterior) @ voters + 0.05) / ((1 - posterior).sum() + 1)
        if turn in (0, rounds // 2):
            rest = voters - np.outer(posterior, yes) - np.outer(1 - posterior, no)
            cover = rest.T @ rest
            scale = np.sqrt(np.maximum(np.diag(cover), 1e-9))
            alike = np.clip(cover / np.outer(scale, scale), 0, 1)
            share = 1 / np.where(alike > 0.2, alike, 0).sum(axis=1).clip(1)
        fired = share * np.log(yes / no)
        unlabelled = np.log((1 - yes[-1]) / (1 - no[-1])) * (1 - voters[:, -1])
        odds = np.log(prior / (1 - prior)) + voters @ fired + unlabelled
        updated = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(updated - posterior).max() < 1e-4:
            break
        posterior = updated
    return posterior


def fit_linear(x: np.ndarray, target: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the constant is not penalised."""
    x = x.astype(np.float64)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + ridge * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, max_voters: int = MAX_VOTERS
) -> ToxicityModel:
    """Fit the model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    At most ``max_labelled`` labels are used, so they can be sent to the documents
    instead of shuffling texts. Null labels are left out. Without any labelled text the
    listed insults decide alone.
    """
    chosen = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_labelled)
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()
    voters = {t: i for i, t in enumerate(find_voters(rows, max_voters))}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[voters[t] for t in terms(x) if t in voters] for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column("toxic")], names=["votes", "toxic"])

    cast = rows.mapInArrow(vote, "votes array<int>, toxic int").collect()  # max_labelled rows of a few numbers
    n = len(voters)
    x = np.zeros((len(cast), n + 3), np.float32)
    for row, r in zip(x, cast):
        row[r.votes] = 1
    x[:, n] = np.log1p(x[:, :n].sum(axis=1))
    x[:, n + 1], x[:, n + 2] = x[:, n] > 0, 1
    if not len(cast):
        return ToxicityModel(voters, np.array([1.0] * n + [0.0, 3.0, -3.0]))
    posterior = label_posteriors(x[:, :n], np.array([r.toxic for r in cast]))
    return ToxicityModel(voters, fit_linear(x, posterior))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (text and any other columns) with ``score``, from 0 to 1; null and empty texts have no votes."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(batch.column("text").to_pylist())
            kept = [c for c in batch.schema.names if c not in ("text", "score")]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), batch.column("text"), pa.array(scores.astype(np.float64))], names=[*kept, "text", "score"]
            )

    plain = docs.drop("score")
    schema = plain.select(*[c for c in plain.columns if c != "text"], "text", F.lit(0.0).alias("score")).schema
    return plain.mapInArrow(score, schema)
