"""Benchmark leaks against aligning every item with every text; items and edits are made up."""

import random

import numpy as np

from storeloom.llm import decontaminate as D

WORDS = "river stone cloud window garden letter market silver yellow winter bridge candle forest pocket mirror the of and".split()


def test_edited_copies_above_the_least_score_are_found(spark):
    item = [f"word{i}" for i in range(30)]
    inserted = [w for i, word in enumerate(item, 1) for w in ([word, "more"] if i % 3 == 0 else [word])]
    replaced = ["changed" if i % 4 == 3 else word for i, word in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(inserted)), (2, " ".join(replaced))], "doc_id long, text string")
    found = {r.doc_id: r.score for r in D.find_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()}
    assert {i: round(s, 2) for i, s in found.items()} == {1: 0.85, 2: 0.65}


def test_leaks_equal_aligning_everything(spark):
    pick = random.Random(11)
    prose = lambda n: [pick.choice(WORDS) for _ in range(n)]
    items = [prose(n) for n in (1, 2, 3, 4, 5, 6, 8, 12, 20, 30, 30, 45)] + [["the"] * 12, ["river", "stone"] * 8, []]

    def edited(words):
        out = []
        for word in words:
            kind = pick.random()
            out += [word] if kind > 0.3 else [word, *prose(pick.randrange(1, 3))] if kind > 0.15 else prose(1) if kind > 0.08 else []
        return out

    texts = [prose(pick.randrange(60)) + edited(pick.choice(items)) + prose(pick.randrange(60)) for _ in range(250)]
    texts += [items[9], items[9] * 3, [], None, prose(30_000) + items[8]]
    docs = spark.createDataFrame([(i, " ".join(t) if t is not None else None, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in D.find_leaks(docs, benchmark).collect()}
    vocabulary = D.Vocabulary([" ".join(t) for t in items])
    numbers = lambda t: vocabulary.numbers(" ".join(t or []))
    expected = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            if item and text and (score := D.align(numbers(item), numbers(text))[0] / (D.EQUAL * len(item))) >= 0.6:
                expected[i, j] = score
    assert got == expected and len(got) > 300
    repeated = docs.where("doc_id in (250, 251)").selectExpr("null as doc_id", "text")
    assert [(r.doc_id, r.item_id) for r in D.find_leaks(repeated, benchmark.where("item_id = 9")).collect()] == [(None, 9)]
    assert D.find_leaks(docs.limit(0), benchmark).count() == D.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_seeds_of_short_and_repetitive_items():
    items = [np.arange(1, n + 1) for n in (1, 4, 40)] + [np.ones(10, dtype=np.int64)]
    pairs, words = D.plan_seeds(items, 0.6)
    assert list(words.of) == [0, 1, 3] and list(pairs.of) == [2]
