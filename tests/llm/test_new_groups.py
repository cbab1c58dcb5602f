"""Filter audit, embedding links and spelling variants against brute force, on small rows made for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from storeloom.llm import embedding_links, filter_audit, spelling_variants

DOCS = "doc_id long, text string, lang string, id long, hash string, part int, bits int"


def _audit(rows, labels):
    """Every order applied to the documents themselves."""
    marks = {}
    for i, quality, toxic in labels:
        good, bad = marks.get(i, (False, False))
        marks[i] = good or quality == 1, bad or toxic == 1
    failed = []
    for i, text, lang in rows:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows),
        }
        failed.append((lang or "", {f for f, hit in fails.items() if hit}, *marks.get(i, (False, False))))
    found, total = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {f[0] for f in failed}:
            own = left = [f for f in failed if f[0] == part]
            for step, letter in enumerate(order, 1):
                gone, left = [f for f in left if letter in f[1]], [f for f in left if letter not in f[1]]
                failing = sum(letter in f[1] for f in own)
                found[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(f[1] == {letter} for f in own), sum(f[2] for f in gone), sum(f[3] for f in gone)
                ]
                total[part, letter] += len(gone)
    return {key: (*counts, total[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def test_filter_orders_equal_filtering(spark):
    pick = random.Random(2)
    long = " ".join(f"word{i}" for i in range(250))
    texts = [None, "", "SHOUTING text", "few words", long, long + " $", "a b " * 200, "A B " * 200 + "#", "\x0b\t x \n"]
    rows = [(i, pick.choice(texts), pick.choice(["en", "de", None])) for i in range(60)] + [(None, long, "en"), (5, long, "en"), (5, long, "en")]
    labels = [(i, pick.randrange(2), pick.randrange(2)) for i in range(0, 60, 2)] + [(4, 1, 0), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, 1, "x", 2, 3) for r in rows], DOCS).repartition(5)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.replay_orders(filter_audit.failure_counts(docs, marks)).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == _audit(rows, labels)
    assert len(got) == 3 * 600
    assert filter_audit.replay_orders(filter_audit.failure_counts(docs.limit(0), marks)).count() == 0


def _linked(rows, least):
    """All pairs of usable vectors with equal labels."""
    usable = [
        r for r in rows if r[2] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])
    ]
    size = max(len(r[1]) for r in usable)
    unit = np.array([np.pad(np.array(r[1], dtype=float), (0, size - len(r[1]))) for r in usable])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= least) & (np.array([r[2] for r in usable])[:, None] == np.array([r[2] for r in usable]))
    label = np.array([r[0] for r in usable])
    while not (label == (new := np.where(near, label, 1 << 40).min(1))).all():
        label = new
    found = {r[0]: (0, r[0], True) for r in rows}
    return found | {r[0]: (int(n) - 1, int(c), r[0] == c) for r, n, c in zip(usable, near.sum(1), label)}


@pytest.mark.parametrize("block_rows", [8, 1024])
def test_embedding_links_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_links, "BLOCK_ROWS", block_rows)
    chosen = np.random.default_rng(3)
    centres = chosen.normal(size=(6, 16))
    vectors = [c + chosen.normal(size=16) * spread for c in centres for spread in (0, 0, 0.05, 0.1, 0.1, 0.15, 0.2, 0.3, 1)]
    rows = [(i, [float(np.float32(x)) for x in v], int(i % 7 > 4)) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf")] * 16, [1e30] * 16, [1e-30] * 16, [3.0], [5.0, 0.0]]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, rows[0][1], None)]
    table = spark.createDataFrame([(*r, 9, 9) for r in rows], "vec_id long, embedding array<float>, label int, node int, id int").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_links.near_duplicates(table).collect()}
    expected = _linked(rows, 0.98)
    assert got == expected and sum(n > 0 for n, _, _ in expected.values()) > 20
    assert embedding_links.near_duplicates(table.limit(0)).count() == 0
    named = embedding_links.near_duplicates(table.where("vec_id < 2").selectExpr("if(vec_id = 0, null, vec_id) as vec_id", "embedding", "label"))
    assert sorted(map(tuple, named.collect()), key=str) == [(1, 1, 1, True), (None, 1, 1, False)]


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_all_pairs(spark):
    pick = random.Random(6)
    stems = ["Kettles", "kettlesé", "whisker", "aaaaaaa", "lanterns", "lantern", "Éclairs", "umbrellas", "overnight"]
    texts = [None, "", "short words only", "lantern's x" + "y" * 5000]
    for _ in range(120):
        words = []
        for word in pick.choices(stems, weights=[40, 2, 30, 9, 25, 3, 5, 20, 10], k=60):
            at = pick.randrange(len(word))
            words.append(pick.choice([word] * 12 + [word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "q" + word[at + 1 :]]))
        texts.append(pick.choice([" ", ", ", "\n"]).join(words))
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, n int, word int").repartition(3)
    counts = Counter(
        "".join(c.lower() if c.isascii() else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7
    )
    words = spelling_variants.word_counts(docs, 7)
    assert dict(map(tuple, words.collect())) == counts
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {w: best for w, held in near.items() if held and counts[best := min(held, key=lambda v: (-counts[v], v))] >= 10 * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants.group_variants(words, 7).collect()}
    assert got == {w: (n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}
    assert len(form) > 20
    assert spelling_variants.group_variants(spelling_variants.word_counts(docs.limit(0), 7), 7).count() == 0
