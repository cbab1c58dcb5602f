"""Benchmark decontamination: rare word pairs as seeds, then Smith-Waterman alignment.

A passage scores the alignment's share of a test item's best possible score:
1 for a verbatim copy, less for one that was edited or paraphrased.  The
least score limits how many neighbouring words of the item can be torn
apart, so every passage that reaches it holds a known number of the item's
word pairs within a known distance.  Texts are searched for these pairs, the
rarest of each item; where enough of them meet, the stretch is aligned with
the item word by word.  Nothing that would reach the least score is lost.

Words are compared without case and surrounding punctuation.  Test items go
to the tasks in blocks of bounded size, so a large benchmark needs more scans,
not more memory.  Items too short or too repetitive for pairs are sought by
single words.  Null texts count as empty, and items without words match
nothing.  Rows that repeat an id, or have none, count as one text: the result
has one row for each id and item, with the best passage of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20
#: Alignment scores for an equal word, a replaced word, and a word without a partner.
EQUAL, REPLACED, GAP = 2, -1, -1
EDGE = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»„“”‘’…–—"
FACTOR = np.uint64(0x9E3779B97F4A7C15)
CACHED_WORDS = 1_000_000


class Vocabulary(dict):
    """Numbers of the benchmark's words; other words are 0, and chunks without a word are -1."""

    def __init__(self, texts: list[str]):
        super().__init__()
        self.known: dict[str, int] = {}
        for text in texts:
            for word in text.lower().split():
                if word := word.strip(EDGE):
                    self.known.setdefault(word, len(self.known) + 1)

    def __missing__(self, chunk: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        word = chunk.lower().strip(EDGE)
        self[chunk] = number = self.known.get(word, 0) if word else -1
        return number

    def numbers(self, text: str | None) -> np.ndarray:
        chunks = (text or "").split()
        found = np.fromiter(map(self.__getitem__, chunks), dtype=np.int64, count=len(chunks))
        return found[found >= 0]


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words."""
    out = np.zeros(max(0, len(words) - n + 1), dtype=np.uint64)
    for i in range(n):
        out = (out ^ words[i : i + len(out)].astype(np.uint64)) * FACTOR
        out ^= out >> np.uint64(29)
    return out


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment by Smith-Waterman: its score, and where it ends in the item and the passage."""
    steps = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, dtype=np.int64), (0, 0, 0)
    for i, word in enumerate(item):
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(passage == word, EQUAL, REPLACED), row[1:] + GAP)
        new = np.maximum(np.maximum.accumulate(new - steps) + steps, 0)
        if (top := int(new.max())) > best[0]:
            best = (top, i + 1, int(new.argmax()))
        row = new
    return best


class Aligner:
    """Scores passages against test items; copies of a passage are aligned once."""

    def __init__(self, items: list[np.ndarray], least: float):
        self.items, self.least = items, least
        self.counts = [np.unique(item, return_counts=True) for item in items]
        self.known: dict[tuple[int, bytes], tuple[float, int] | None] = {}
        self.words = 0

    def score(self, item: int, passage: np.ndarray) -> tuple[float, int] | None:
        """The share of the best possible score, and the word after the match; None below the least share."""
        key = int(item), passage.tobytes()
        if key not in self.known:
            if self.words >= CACHED_WORDS:
                self.known.clear()
                self.words = 0
            self.words += len(passage)
            self.known[key] = self._score(item, passage)
        return self.known[key]

    def _score(self, item: int, passage: np.ndarray) -> tuple[float, int] | None:
        (words, held), best = self.counts[item], EQUAL * len(self.items[item])
        at = np.minimum(np.searchsorted(words, passage), len(words) - 1)
        shared = np.minimum(np.bincount(at[words[at] == passage], minlength=len(words)), held).sum()
        if EQUAL * shared / best < self.least:
            return None
        score, _, end = align(self.items[item], passage)
        return (score / best, end) if score / best >= self.least else None


class Seeds:
    """For runs of ``size`` words: which items hold them, and how many of an item's seeds a passage must hold."""

    def __init__(self, size: int, n_items: int):
        self.size, self.need, self.reach = size, np.full(n_items, np.iinfo(np.int64).max), np.zeros(n_items, dtype=np.int64)
        self.of: dict[int, np.ndarray] = {}

    def add(self, item: int, codes: np.ndarray, need: int, reach: int) -> None:
        self.of[item], self.need[item], self.reach[item] = codes, need, reach

    def seal(self) -> None:
        codes = np.concatenate([*self.of.values(), np.zeros(0, dtype=np.uint64)])
        owner = np.repeat(list(self.of), [len(c) for c in self.of.values()]).astype(np.int64)
        order = np.argsort(codes, kind="stable")
        self.codes, self.owner = codes[order], owner[order]

    def passages(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, start, end) of each stretch of ``words`` where enough seeds of an item meet."""
        if len(words) < self.size or not len(self.codes):
            return
        found = grams(words, self.size)
        distinct = np.unique(found)
        low, high = np.searchsorted(self.codes, distinct), np.searchsorted(self.codes, distinct, side="right")
        held = [self.owner[a:b] for a, b in zip(low[high > low], high[high > low])]
        if not held:
            return
        for item in np.flatnonzero(np.bincount(np.concatenate(held), minlength=len(self.need)) >= self.need):
            need, reach = self.need[item], self.reach[item]
            places = np.flatnonzero(np.isin(found, self.of[item]))
            first, last = places[: len(places) - need + 1], places[need - 1 :]
            meet = last - first <= reach
            starts, ends = np.maximum(0, first[meet] - reach), last[meet] + reach + self.size
            apart = np.flatnonzero(starts[1:] > ends[:-1]) + 1
            for own in np.split(np.arange(len(starts)), apart):
                if len(own):
                    yield item, int(starts[own[0]]), int(ends[own[-1]])


def plan_seeds(items: list[np.ndarray], least: float) -> list[Seeds]:
    """Seeds that every passage with at least the ``least`` score must hold.

    An inserted word costs one point and parts one pair of neighbours; any
    other edit costs more for each pair.  So the points that may be lost
    bound the pairs that may be missing, and the words that may be inserted.
    """
    pairs, words = Seeds(2, len(items)), Seeds(1, len(items))
    own = [np.unique(grams(item, 2)) if len(item) > 1 else np.zeros(0, dtype=np.uint64) for item in items]
    codes, uses = np.unique(np.concatenate([*own, np.zeros(0, dtype=np.uint64)]), return_counts=True)
    for i, item in enumerate(items):
        lost = int(EQUAL * len(item) * (1 - least) / -GAP + 1e-9)
        need = len(own[i]) - lost
        if need > 0:
            spared = need // 2
            by_use = np.argsort(uses[np.searchsorted(codes, own[i])], kind="stable")
            pairs.add(i, own[i][by_use[: len(by_use) - spared]], need - spared, len(item) + lost)
        elif len(item):
            single = np.unique(grams(item, 1))
            words.add(i, single, max(1, len(single) - int(len(item) * (1 - least) + 1e-9)), len(item) + lost)
    for seeds in (pairs, words):
        seeds.seal()
    return [pairs, words]


def _scan(docs: DataFrame, items: pd.DataFrame, least: float) -> DataFrame:
    """Passages (id, item_id, score, end_word) that reach the least score, for a block of items."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(list(shared.value["text"]))
        numbers = [vocabulary.numbers(t) for t in shared.value["text"]]
        aligner, planned = Aligner(numbers, least), plan_seeds(numbers, least)
        item_ids = shared.value["item_id"].astype("Int64")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"].astype("Int64"), batch["text"]):
                words = vocabulary.numbers(text)
                for item, start, end in (passage for seeds in planned for passage in seeds.passages(words)):
                    if match := aligner.score(item, words[start:end]):
                        rows.append((doc_id, item_ids.iloc[item], match[0], start + match[1]))
            yield pd.DataFrame(rows, columns=["id", "item_id", "score", "end_word"])

    return docs.mapInPandas(run, "id long, item_id long, score double, end_word long")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    least_score: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, ``item_id``, ``score``, ``end_word``, ``passages``): each text that holds a test item, with its best passage."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    wanted = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    sizes = wanted.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-sizes // BLOCK_BYTES) or 1
    found = []
    for block in range(blocks):
        items = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().toPandas()
        found.append(_scan(rows, items, least_score))
    best = reduce(DataFrame.unionAll, found).groupBy("id", "item_id").agg(
        F.max(F.struct("score", "end_word")).alias("best"), F.count("*").alias("passages")
    )
    return best.select(F.col("id").alias(id_col), "item_id", "best.score", "best.end_word", "passages")
