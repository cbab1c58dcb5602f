"""Text similarity matching of free-text records against a reference list.

Both matches are exact: they return what comparing all pairs would.  Texts
that occur many times are matched once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.sources.sinks import run_folder, stored

#: Texts with up to so many words are found by the sets of words that they share.
MAX_SET_WORDS = 8
#: Texts and names whose word sets one task holds; each text has up to 2 ** ``MAX_SET_WORDS`` sets.
TEXTS_PER_TASK = 2000
#: Names of one length that a text is compared with at a time.
SLICE = 1000
#: Similarities that names are searched for one after the other, until each text has found some.
LEVELS = (0.8, 0.6, 0.0)
#: Absorbs rounding where an edit distance is derived from a similarity.
ROUNDING = 1e-9


def _tasks(spark: SparkSession) -> int:
    """Tasks for steps that make many rows of few: Spark would deal them by their small input, to one task at worst."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def token_set(text: Column) -> Column:
    """Lower-cased tokens split on every run of non-letters/digits, empties dropped, as a set."""
    parts = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(parts, lambda t: t != ""))


def _subsets(words: str) -> Column:
    """All non-empty subsets of an array without repeats, in its order."""
    return F.expr(
        f"transform(sequence(1L, shiftleft(1L, size({words})) - 1), "
        f"chosen -> filter({words}, (w, i) -> getbit(chosen, i) = 1))"
    )


def word_set_candidates(texts: DataFrame, names: DataFrame, tasks: int = 200) -> DataFrame:
    """(words, k, m, ref_id): for each set of words that a text shares with a name, the best name that holds it.

    The score k / (n + m - k) of a text with n and a name with m words only
    depends on m once the k shared words are known.  So the index keeps one
    name for each set, the shortest with the smallest id, and the number of
    candidates of a text does not depend on the number of names.  The index
    grows with the names, so both sides are dealt to ``tasks`` by their sets.
    """
    found = names.select("ref_id", F.size("words").alias("m"), F.explode(_subsets("words")).alias("shared"))
    index = found.groupBy("shared").agg(F.min(F.struct("m", "ref_id")).alias("best"))
    asked = texts.select("words", F.explode(_subsets("words")).alias("shared"))
    dealt = index.repartition(tasks, "shared").hint("merge")
    return asked.repartition(tasks, "shared").join(dealt, "shared").select("words", F.size("shared").alias("k"), "best.m", "best.ref_id")


def _shared_word_candidates(texts: DataFrame, names: DataFrame) -> DataFrame:
    """The same columns for every pair with a word in common."""
    word = names.select("ref_id", F.size("words").alias("m"), F.explode("words").alias("word"))
    pairs = texts.select("words", F.explode("words").alias("word")).join(word, "word")
    return pairs.groupBy("words", "m", "ref_id").agg(F.count("*").cast("int").alias("k")).select("words", "k", "m", "ref_id")


def best_token_match(
    records: DataFrame,
    reference: DataFrame,
    record_id: str,
    record_text: str,
    ref_id: str,
    ref_text: str,
) -> DataFrame:
    """(record_id, ref_id, score) of the best Jaccard match sharing at least one token.

    Ties go to the smallest ``ref_id``.  Texts with more than
    ``MAX_SET_WORDS`` words are compared with all that share a word.
    """
    sets = lambda df, text: df.where(F.col(text).isNotNull()).withColumn("words", F.array_sort(token_set(F.col(text))))
    rec = sets(records, record_text).select(F.col(record_id).alias("record"), "words")
    tasks = max(_tasks(records.sparkSession), (records.count() + reference.count()) // TEXTS_PER_TASK)
    names = sets(reference, ref_text).where(F.size("words") > 0).repartition(tasks, "words").groupBy("words").agg(F.min(ref_id).alias("ref_id"))
    texts = rec.where(F.size("words") > 0).select("words").repartition(tasks, "words").distinct()
    short = F.size("words") <= MAX_SET_WORDS
    candidates = (
        word_set_candidates(texts.where(short), names.where(short), tasks)
        .unionByName(_shared_word_candidates(texts.where(short), names.where(~short)))
        .unionByName(_shared_word_candidates(texts.where(~short), names))
    )
    score = F.col("k") / (F.size("words") + F.col("m") - F.col("k")).cast("double")
    best = candidates.groupBy("words").agg(F.min(F.struct((-score).alias("worse"), "ref_id")).alias("best"))
    return rec.join(best, "words").select(
        F.col("record").alias(record_id), F.col("best.ref_id").alias(ref_id), (-F.col("best.worse")).alias("score")
    )


def normalise_text(c: Column) -> Column:
    return F.regexp_replace(F.trim(F.lower(c)), r"\s+", " ")


def edit_similarity(a: str, b: str) -> Column:
    longest = F.greatest(F.length(a), F.length(b)).cast("double")
    return F.when(F.col(a) == F.col(b), F.lit(1.0)).otherwise(F.lit(1.0) - F.levenshtein(a, b) / longest)


def _with_marks(texts: DataFrame, text: str, side: str) -> DataFrame:
    """Adds the letters of ``text``, each numbered by repetition, as 128 bits in two columns.

    One edit takes away at most one such letter and adds at most one, so a
    text has no more marks that the other lacks than edits between them.
    """
    letters = texts.withColumn("letters", F.array_sort(F.filter(F.split(text, ""), lambda c: c != "")))
    numbered = "transform(letters, (c, i) -> cast(pmod(xxhash64(c, i - array_position(letters, c)), 128) as int))"
    half = "aggregate(marks, 0L, (held, mark) -> if(mark div 64 = {}, held | shiftleft(1L, mark % 64), held))"
    marked = letters.withColumn("marks", F.expr(numbered))
    return marked.withColumns({f"{side}{i}": F.expr(half.format(i)) for i in (0, 1)}).drop("letters", "marks")


def _at_least(texts: DataFrame, names: DataFrame, sizes: DataFrame, tasks: int) -> DataFrame:
    """(a, ref_id, similarity) of all names whose similarity to a text (a, least, a0, a1) is ``least`` or better.

    Lengths and letters rule out most pairs before any edits are counted.
    Texts meet the names of each length in slices of about ``SLICE``, so
    the work is spread evenly over the ``tasks`` however small the tables are.
    """
    most = F.floor((1 - F.col("least")) * F.greatest(F.length("a"), "length") + ROUNDING).cast("int")
    longer = F.col("length") - F.length("a")
    asked = (
        texts.join(F.broadcast(sizes), F.abs(longer) <= most)
        .select("*", most.alias("edits"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
        .withColumns({"lost": F.col("edits") - F.greatest(longer, F.lit(0)), "added": F.col("edits") - F.greatest(-longer, F.lit(0))})
        .drop("slices").repartition(tasks, "length", "slice")
    )
    near = F.expr(
        "bit_count(a0 & ~b0) + bit_count(a1 & ~b1) <= lost and bit_count(b0 & ~a0) + bit_count(b1 & ~a1) <= added "
        "and levenshtein(a, b, edits) >= 0"
    )
    pairs = asked.join(names.repartition(tasks, "length", "slice"), ["length", "slice"]).where(near)
    return pairs.select("a", "ref_id", edit_similarity("a", "b").alias("similarity"))


def best_edit_match(
    records: DataFrame,
    reference: DataFrame,
    record_id: str,
    record_text: str,
    ref_id: str,
    ref_text: str,
) -> DataFrame:
    """(record_id, ref_id, similarity) with similarity = 1 - levenshtein / longer length; exact best.

    Texts are trimmed, lower-cased and inner white space collapsed.  The best
    match by words gives each text a similarity to beat.  Passes over the
    names that can reach it find the best similarity, close names first, so
    that only texts unlike every name are compared with most of them.  A last
    pass finds the names that have it; ties go to the smallest ``ref_id``.
    So no task holds more than one number for each of its texts.
    """
    spark = records.sparkSession
    folder = run_folder(spark, "edit-match")
    rec = records.where(F.col(record_text).isNotNull()).select(
        F.col(record_id).alias("record"), normalise_text(F.col(record_text)).alias("a")
    )
    ref = reference.where(F.col(ref_text).isNotNull()).withColumn("b", normalise_text(F.col(ref_text)))
    names = ref.groupBy("b").agg(F.min(ref_id).alias("ref_id")).withColumn("length", F.length("b"))
    sizes = names.groupBy("length").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices"))
    dealt = names.join(F.broadcast(sizes), "length").withColumn("slice", F.expr("cast(pmod(xxhash64(b), slices) as int)"))
    names = stored(_with_marks(dealt.drop("slices"), "b", "b"), f"{folder}/names")
    sizes = names.groupBy("length").agg((F.max("slice") + 1).alias("slices"))
    tasks = max(_tasks(spark), names.count() // SLICE)

    texts = rec.select("a").distinct()
    by_words = best_token_match(texts.withColumn("text", F.col("a")), names, "a", "text", "b", "b").select("a", "b")
    first = texts.join(by_words, "a", "left").select("a", F.coalesce(edit_similarity("a", "b"), F.lit(0.0)).alias("least"))
    texts = stored(_with_marks(first, "a", "a"), f"{folder}/texts")
    reached = []
    for i, level in enumerate(LEVELS):
        tried = texts.withColumn("least", F.greatest("least", F.lit(level)))
        highest = _at_least(tried, names, sizes, tasks).groupBy("a").agg(F.max("similarity").alias("least"))
        reached.append(stored(texts.drop("least").join(highest, "a"), f"{folder}/reached{i}"))
        texts = texts.join(reached[-1], "a", "left_anti")
    reached = reduce(DataFrame.unionByName, reached)
    best = _at_least(reached, names, sizes, tasks).groupBy("a").agg(F.min("ref_id").alias("ref_id"), F.max("similarity").alias("similarity"))
    return rec.join(best, "a").select(F.col("record").alias(record_id), F.col("ref_id").alias(ref_id), "similarity")
