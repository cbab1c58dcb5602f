"""How corpus filters interact: what each removes, alone and after the others, in every order.

Five filters look for texts that are too short (A), repetitive (B), shouting
(C), full of symbols (D) or copies of a document with a smaller id (E).  Each
document is tested once.  Copies come from a left-semi join on text hash,
exact text and smaller id; their ids join those of the other failures, and
equal combinations of failures are counted.  All orders are then replayed on
these counts, at most 128 a part, instead of on the documents.

Null texts count as empty, and a null part as the empty string.  Rows with a
null id are no copies of others and have no labels.  Rows that repeat an id
are documents of their own and share its labels; repeated labels count as
good or toxic if one of them is.  An empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeloom.llm.storage import if_small
from storeloom.sources.sinks import run_folder, stored

GAPS = r"[\x20\x09-\x0D]+"
COPIES = "E"
FILTERS = "ABCD" + COPIES


def text_failures(text: Column) -> list[Column]:
    """The failure conditions of the filters that look at one text, in the order of their letters."""
    words = F.filter(F.split(text, GAPS), lambda w: w != "")
    count, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return [count < 200, 100 * distinct < 50 * count, 100 * capitals > 3 * F.char_length(text), text.rlike("[#$%&*|]")]


def _later_copies(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Rows (id, part, hash, text) whose text belongs to a smaller id, too; only repeated hashes are shuffled."""
    maybe = rows.join(if_small(repeated, 16), "hash", "left_semi")
    first = maybe.groupBy("hash", "text").agg(F.min("id").alias("first_id"))
    same = (maybe.hash == first.hash) & (maybe.text == first.text) & (first.first_id < maybe.id)
    return maybe.join(first, same, "left_semi").select("id", "part", "hash")


def failure_counts(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """(part, fails, good, toxic, n): documents by the letters of all filters that they fail, and by label."""
    folder = run_folder(docs.sparkSession, "filter-audit")
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("hash", F.xxhash64("text"))
    bits = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(text_failures(F.col("text")))), F.lit(0))
    tested = stored(rows.select("id", "part", "hash", bits.alias("bits"), F.lit(1).alias("n")), f"{folder}/tested")
    repeated = stored(tested.groupBy("hash").count().where("count > 1").select("hash"), f"{folder}/repeated")
    copies = _later_copies(rows, repeated).select("*", F.lit(1 << FILTERS.index(COPIES)).alias("bits"), F.lit(0).alias("n"))
    failures = tested.unionByName(copies).groupBy("id", "part", "hash").agg(F.bit_or("bits").alias("bits"), F.sum("n").alias("n"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    letters = F.concat(*(F.when(F.col("bits").bitwiseAND(1 << i) > 0, f).otherwise("") for i, f in enumerate(FILTERS)))
    keys = [letters.alias("fails"), *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))]
    return failures.join(marks, "id", "left").groupBy("part", *keys).agg(F.sum("n").alias("n"))


def replay_orders(counts: DataFrame) -> DataFrame:
    """Apply the filters to the counted failures in every order; one row per part, order and step."""
    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    steps = (
        counts.withColumn("filter_order", F.explode(orders))
        .withColumn("leaves_at", F.expr("if(fails = '', null, array_min(transform(split(fails, ''), f -> instr(filter_order, f))))"))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("filter", F.expr("substr(filter_order, step, 1)"))
    )
    removed, fails = F.col("leaves_at") == F.col("step"), F.expr("instr(fails, filter) > 0")
    total = lambda chosen: F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0))
    by_step = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(F.col("leaves_at").isNull() | (F.col("leaves_at") > F.col("step"))).alias("kept"),
        total(removed).alias("removed"),
        total(fails & (F.col("leaves_at") < F.col("step"))).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return by_step.withColumn("shapley", shapley).drop("filter")
