"""Toxicity by weak supervision: many voters, a generative label model, a linear classifier.

Voters are noisy rules.  Most say "toxic" when a text holds a word with a
certain stem; the stems are the word beginnings that stand out in toxic texts
of a bounded labelled sample.  Pattern voters look at how a text is written
(shouting, runs of exclamation marks, repeated jibes).  No single voter is right
often enough.  The label model estimates, without labels, how often each voter
speaks in either class, by expectation maximisation.  Voters that nearly always
speak together, like stems of one word, are correlated; their votes share one
weight.  A logistic regression then learns from the posterior labels of the
sample and scores every whole text.

Only texts are inputs of a score.  Null and empty texts are scored like any
other: no voter speaks.  Without labelled rows of both classes nothing can be
learned and every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.sources.sinks import run_folder, stored

#: Labelled rows that the label model and the classifier are fitted on, at most.
SAMPLE_ROWS = 20_000
STEM_LETTERS = range(4, 9)
MAX_STEMS = 400
WORD = re.compile(r"[^\W\d_]+")
PATTERNS = ("shouted words", "exclamation runs", "masked letters", "jibes at the reader")
MASKED = re.compile(r"\b[A-Za-z]+[*#@$]{2,}[A-Za-z]*\b")
JIBE = re.compile(r"\byou(?:'re| are)? (?:a|an|such|so)\b", re.IGNORECASE)
CACHED_WORDS = 500_000


def stems(word: str) -> set[str]:
    return {word[:n] for n in STEM_LETTERS if len(word) >= n}


def pattern_votes(text: str) -> list[bool]:
    letters = max(1, len(text))
    return [
        sum(map(text.count, ascii_uppercase)) * 2 > letters,
        text.count("!!") * 40 > letters,
        MASKED.search(text) is not None,
        JIBE.search(text) is not None,
    ]


class Voters(dict):
    """The stem voters that a word makes speak, remembered by word."""

    def __init__(self, known: list[str]):
        super().__init__()
        self.at = {stem: i for i, stem in enumerate(known)}

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = {self.at[s] for word in WORD.findall(chunk.lower()) for s in stems(word) if s in self.at}
        self[chunk] = votes = tuple(sorted(found))
        return votes

    def of(self, text: str | None) -> list[int]:
        """Voters that say "toxic", stems first, then patterns."""
        text = text or ""
        spoken = {i for votes in filter(None, map(self.__getitem__, text.split())) for i in votes}
        patterns = (len(self.at) + i for i, vote in enumerate(pattern_votes(text)) if vote)
        return [*sorted(spoken), *patterns]


@dataclass
class Model:
    stems: list[str]
    weights: np.ndarray
    bias: float

    def score(self, votes: list[int]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[votes].sum(), -30, 30))))


def standing_out(sample: DataFrame, most: int = MAX_STEMS) -> list[str]:
    """Stems that toxic texts of the sample hold far more often than the others, by log odds."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(WORD.findall((text or "").lower()))
                counts[int(toxic)].update(set().union(*map(stems, words)))
            for toxic, found in counts.items():
                yield pd.DataFrame({"stem": list(found), "toxic": toxic, "n": list(found.values())})

    sizes = dict(sample.groupBy("toxic").count().collect())
    if not sizes.get(0) or not sizes.get(1):
        return []
    counts = sample.select("text", "toxic").mapInPandas(run, "stem string, toxic int, n long")
    both = counts.groupBy("stem").agg(
        F.sum(F.expr("if(toxic = 1, n, 0)")).alias("hits"), F.sum(F.expr("if(toxic = 0, n, 0)")).alias("misses")
    )
    lift = (F.col("hits") / sizes[1]) / ((F.col("misses") + 1) / sizes[0])
    least = max(3, sizes[1] // 400)
    found = both.where((F.col("hits") >= least) & (lift > 8)).orderBy(F.desc("hits"), "stem").limit(most)
    return [row.stem for row in found.collect()]


def label_model(votes: np.ndarray, prior: float, rounds: int = 100) -> np.ndarray:
    """Posterior probability of "toxic" for each row of a 0/1 vote matrix."""
    spoken = votes.sum(0)
    together = votes.T @ votes
    agree = together / np.maximum(1, spoken[:, None] + spoken[None, :] - together)
    weight = 1 / np.maximum(1, np.where(agree > 0.5, agree, 0).sum(1))
    posterior = np.where(votes @ weight > 1, 0.9, np.where(votes.any(1), 0.5, 0.02))
    for _ in range(rounds):
        speaks = {
            1: (posterior @ votes + 1) / (posterior.sum() + 2),
            0: ((1 - posterior) @ votes + 0.1) / ((1 - posterior).sum() + 2),
        }
        odds = np.log(prior / (1 - prior)) + votes @ (weight * np.log(speaks[1] / speaks[0]))
        odds += (1 - votes) @ (weight * np.log((1 - speaks[1]) / (1 - speaks[0])))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - posterior).max() < 1e-4:
            break
        posterior = new
    return posterior


def _regression(votes: np.ndarray, target: np.ndarray, steps: int = 2000, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by gradient steps with momentum."""
    weights, bias = np.zeros(votes.shape[1]), 0.0
    speed, lift = np.zeros_like(weights), 0.0
    for _ in range(steps):
        miss = 1 / (1 + np.exp(-np.clip(votes @ weights + bias, -30, 30))) - target
        speed = 0.9 * speed - votes.T @ miss / len(target) - decay * weights
        lift = 0.9 * lift - miss.mean()
        weights, bias = weights + speed, bias + lift
    return weights, bias


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``rows`` labelled texts, chosen by a hash of their id."""
    folder = run_folder(docs.sparkSession, "toxicity")
    known = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = stored(known.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id")).limit(rows), f"{folder}/chosen")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "id"), f"{folder}/sample")
    found = standing_out(sample)
    if not found:
        return Model([], np.zeros(len(PATTERNS)), -30.0)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        voters = Voters(found)
        for batch in batches:
            yield pd.DataFrame({"votes": list(map(voters.of, batch["text"])), "toxic": batch["toxic"]})

    spoken = sample.select("text", "toxic").mapInPandas(run, "votes array<int>, toxic int").toPandas()
    votes = np.zeros((len(spoken), len(found) + len(PATTERNS)))
    for row, at in enumerate(spoken["votes"]):
        votes[row, at] = 1
    posterior = label_model(votes, float(np.clip(spoken["toxic"].mean(), 0.01, 0.5)))
    return Model(found, *_regression(votes, posterior))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``score``) for each row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        voters = Voters(model.stems)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": [model.score(voters.of(t)) for t in batch["text"]]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, score double").withColumnRenamed("id", id_col)


def clean(docs: DataFrame, model: Model, limit: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts score below ``limit``."""

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        voters = Voters(model.stems)
        for batch in texts:
            yield pd.Series([model.score(voters.of(t)) for t in batch], dtype="float64")

    return docs.where(scores(text_col) < limit)
