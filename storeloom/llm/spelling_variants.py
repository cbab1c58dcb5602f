"""Spelling variants of words: words one letter apart, found with partition-and-enumerate signatures.

A word is seen as the set of its letters, each numbered by repetition: a
binary vector.  One inserted or deleted letter changes it in one place, one
replaced letter in two.  The alphabet is dealt into ``PARTS`` parts of about
equal use; two vectors that differ in at most two places agree on all parts
but two.  So every word emits one signature for each choice of parts left
out, an equi-join on signatures finds all pairs in question, and the edit
distance is checked.  As one edit cannot touch both ends of a word, each
signature also holds the word's first or its last letters, which keeps
words with common letters apart.

Null texts hold no words, and repeated rows count each time.  Ids are not
read.  An empty table gives no words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.sources.sinks import run_folder, stored

LETTERS = "A-Za-zÀ-ÿ"
#: Letters of about equal total frequency in European languages; the last part takes all others.
PARTS = ("ejxq", "nsfüö", "aldvk", "tiyßéè")
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 100_000
#: A variant's form is at least so many times as frequent.
FORM_RATIO = 10


def fold(word: str) -> str:
    """``word`` with A-Z in lower case; other letters stay."""
    return word.lower() if word.isascii() else "".join(c.lower() if c.isascii() else c for c in word)


def word_counts(docs: DataFrame, min_length: int, text_col: str = "text") -> DataFrame:
    """(word, n): occurrences of each word of ``min_length`` letters or more."""
    words = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def table(counts: Counter[str]) -> pd.DataFrame:
        return pd.DataFrame({"word": [fold(w) for w in counts], "n": list(counts.values())})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words.findall(text))
                if len(counts) > COUNTED_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    return texts.mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _signatures(words: DataFrame, min_length: int) -> DataFrame:
    """(signature, word, n): what two words one edit apart have in common at least once."""
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    parts = [F.regexp_replace("letters", f"[^{p}]", "") for p in PARTS] + [F.regexp_replace("letters", f"[{''.join(PARTS)}]", "")]
    names = [f"part{i}" for i in range(len(parts))]
    end = (min_length - 1) // 2
    ends = [F.substring("word", 1, end), F.substring("word", -end, end)]
    kept = combinations(enumerate(names), len(names) - 2)
    chosen = [[x for i, name in part for x in (F.lit(i), F.col(name))] for part in kept]
    hashes = [F.xxhash64(F.lit(side), e, *part) for side, e in enumerate(ends) for part in chosen]
    split = words.withColumn("letters", letters).select("word", "n", *(p.alias(name) for p, name in zip(parts, names)))
    return split.select(F.explode(F.array(*hashes)).alias("signature"), "word", "n")


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """(a, n_a, b, n_b) with a < b: all pairs of distinct words that are one edit apart, each once."""
    a = _signatures(words, min_length).toDF("signature", "a", "n_a")
    b = a.toDF("signature", "b", "n_b")
    near = (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    return a.join(b, "signature").where(near).select("a", "n_a", "b", "n_b").distinct()


def group_variants(words: DataFrame, min_length: int, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of each row of ``words`` (word, n), whose words are distinct.

    ``form`` is the most frequent word near the word, the first in
    code-point order of several, if it is ``ratio`` times as frequent or
    more.  Following forms from word to word leads to ``root``.
    """
    folder = run_folder(words.sparkSession, "spelling")
    words = stored(words, f"{folder}/words")
    pairs = stored(near_words(words, min_length), f"{folder}/pairs")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionAll(
        pairs.select("b", "a", "n_a")
    )
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    is_form = -F.col("best.col1") >= ratio * F.col("n")
    found = stored(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.col1")).alias("form_n"),
        ),
        f"{folder}/forms",
    )
    forms = found.where("form is not null").select("word", F.col("form").alias("root"))
    step = 0
    while True:
        step += 1
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = forms.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        longer = stored(longer, f"{folder}/roots{step}")
        forms = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return found.join(forms, "word", "left").withColumn("root", F.coalesce("root", "word"))
