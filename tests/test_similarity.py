"""Best matches by words and by letters: equal to comparing all pairs, with candidates that grow like the texts."""

import random
import re

from pyspark.sql import functions as F

from storeloom.operators import similarity as S

BRANDS = "orrin kestrell ostbay norwynd sarnel juniper isola gantry".split()
KINDS = "eco slim ultra classic premium compact".split()
THINGS = "desk lamp drill kettle jacket sofa speaker tent blender mirror".split()


def _names(pick, n):
    return [f"{pick.choice(BRANDS)} {pick.choice(KINDS)} {pick.choice(THINGS)} {10 * pick.randrange(100)}".title() for _ in range(n)]


def _titles(pick, names, n):
    """Made-up titles: generic ones, damaged names, long texts and rubbish."""
    found = ["Sofa", "sofa  ", "", " ", "!!", "ab", None, "Dining set", "a b c d e f g h i desk lamp", "zzzzzz"]
    for _ in range(n):
        title = pick.choice(names)
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(title))
            title = title[:at] + pick.choice(["", "x", title[at] * 2]) + title[at + 1 :]
        found.append(title + pick.choice(["", " - like new", " 10"]))
    return found


def _words(text):
    return {w for w in re.split(r"[\W_]+", text.lower()) if w}


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_best_matches_equal_all_pairs(spark):
    pick = random.Random(8)
    names = [*_names(pick, 60), "Desk", "One Two Three Four Five Six Seven Eight Nine Desk", None, "sofa"]
    titles = _titles(pick, [n for n in names if n], 60)
    ref = spark.createDataFrame([(f"S{i:03d}", n) for i, n in enumerate(names)], "sku string, name string")
    rec = spark.createDataFrame(list(enumerate(titles)), "id int, title string")
    by_words = {r.id: (r.sku, r.score) for r in S.best_token_match(rec, ref, "id", "title", "sku", "name").collect()}
    by_letters = {r.id: (r.sku, r.similarity) for r in S.best_edit_match(rec, ref, "id", "title", "sku", "name").collect()}
    flat = lambda t: re.sub(r"\s+", " ", t.strip(" ").lower())
    for i, title in enumerate(titles):
        if title is None:
            assert i not in by_words and i not in by_letters
            continue
        scores = [(-len(a & b) / len(a | b), f"S{j:03d}") for j, n in enumerate(names) if n and (a := _words(title)) & (b := _words(n))]
        assert by_words.get(i) == ((min(scores)[1], -min(scores)[0]) if scores else None)
        a = flat(title)
        best = min((-(1.0 - _distance(a, flat(n)) / max(len(a), len(flat(n)))), f"S{j:03d}") for j, n in enumerate(names) if n)
        assert by_letters[i] == (best[1], -best[0])


def test_candidates_grow_like_the_texts(spark):
    def candidates(n):
        pick = random.Random(n)
        names = _names(pick, n)
        sets = lambda rows: spark.createDataFrame(sorted({(tuple(sorted(_words(t))),) for t in rows}), "words array<string>")
        refs = sets(names).selectExpr("words", "array_join(words, ' ') as ref_id")
        return S.word_set_candidates(sets([t for t in _titles(pick, names, n) if t and _words(t)]), refs).count()

    assert candidates(2000) < 14 * candidates(200)


def test_word_sets_are_dealt_to_the_given_tasks(spark):
    sets = spark.range(300).selectExpr("array(concat('a', id), concat('b', id % 40)) as words", "cast(id as string) as ref_id")
    found = S.word_set_candidates(sets.select("words"), sets, 50).withColumn("task", F.spark_partition_id())
    assert found.count() == 900
    assert found.groupBy("task").count().agg(F.max("count")).first()[0] < 90


def test_pairs_of_small_tables_are_compared_in_many_tasks(spark):
    pick = random.Random(3)
    names = _names(pick, 40)
    ref = spark.createDataFrame([(f"S{i:03d}", n) for i, n in enumerate(names)], "sku string, name string")
    rec = spark.createDataFrame(list(enumerate(_titles(pick, names, 40))), "id int, title string")
    marked = lambda df, text, side: S._with_marks(df.select(F.lower(text).alias(side)).distinct(), side, side)
    texts = marked(rec.where("title is not null"), "title", "a").withColumn("least", F.lit(0.0))
    refs = marked(ref, "name", "b").selectExpr("*", "b as ref_id", "length(b) as length", "0 as slice")
    sizes = refs.select("length", F.lit(1).alias("slices")).distinct()
    pairs = S._at_least(texts, refs, sizes, 16).withColumn("task", F.spark_partition_id()).cache()
    assert pairs.count() == texts.count() * refs.count()
    assert pairs.select("task").distinct().count() > 4
