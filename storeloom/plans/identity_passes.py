"""Identity resolution in four passes: shared customer id, card, email hash, and similar names at one phone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.operators.components import connected_components
from storeloom.plans.identity import identity_keys, phone_e164
from storeloom.session import use_utc
from storeloom.sources.sinks import run_folder, stored
from storeloom.sources.tables import Sources

#: Passes by the first letter of the keys that :func:`identity_keys` makes.
EXACT_PASSES = {"C": 1, "L": 2, "E": 3}
NAME_PASS = 4
LEAST_NAME_SIMILARITY = 0.6


def letter_pairs(name: str) -> F.Column:
    """The set of adjacent letter pairs within the words of a name, in order; word order and case do not matter."""
    words = F.filter(F.split(F.lower(name), r"[\s,]+"), lambda w: F.length(w) > 1)
    pairs = F.transform(words, lambda w: F.transform(F.sequence(F.lit(1), F.length(w) - 1), lambda i: w.substr(i, F.lit(2))))
    return F.array_sort(F.array_distinct(F.flatten(pairs)))


def similar_names(names: DataFrame, least: float) -> DataFrame:
    """(a, b, similarity) of distinct names (id, phone, pairs) at one phone that are at least ``least`` alike.

    Names as much alike share one of their first pairs in any common order,
    so only those are joined: a phone with very many names never meets
    itself in full.
    """
    size = F.size("pairs")
    needed = size - F.ceil(size * least - 1e-9) + 1
    first = names.select("phone", "id", "pairs", F.explode(F.slice("pairs", F.lit(1), needed.cast("int"))).alias("pair"))
    other = first.select("phone", F.col("id").alias("b"), F.col("pairs").alias("pairs_b"), "pair")
    alike = F.size(F.array_intersect("pairs", "pairs_b")) / F.size(F.array_union("pairs", "pairs_b")).cast("double")
    met = first.join(other, ["phone", "pair"]).where("id < b")
    return met.select(F.col("id").alias("a"), "b", alike.alias("similarity")).where(F.col("similarity") >= least).distinct()


def match_in_passes(shoppers: DataFrame, least_similarity: float = LEAST_NAME_SIMILARITY) -> DataFrame:
    """(record_id, entity_id, match_pass, match_confidence) of each record; the last two are null without links.

    ``match_pass`` is the first pass that links the record to another.
    Exact passes are certain, and names count by their similarity.
    """
    folder = run_folder(shoppers.sparkSession, "identity-passes")
    exact = stored(identity_keys(shoppers), f"{folder}/exact")
    phone, pairs = phone_e164(F.col("phone")), letter_pairs("full_name")
    named = shoppers.select("record_id", phone.alias("phone"), pairs.alias("pairs")).where("phone is not null and size(pairs) > 0")
    groups = stored(
        named.groupBy("phone", "pairs").agg(F.min("record_id").alias("id"), F.count("*").alias("n")), f"{folder}/names"
    )
    alike = stored(similar_names(groups, least_similarity), f"{folder}/alike")

    shared = exact.where("key is not null").groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    number = F.coalesce(*(F.when(F.substring("key", 1, 1) == letter, number) for letter, number in EXACT_PASSES.items()))
    by_key = exact.join(shared, "key").select("record_id", number.alias("match_pass"), F.lit(1.0).alias("match_confidence"))
    both_ways = alike.select(F.col("a").alias("id"), "similarity").unionAll(alike.select("b", "similarity"))
    same = groups.where("n > 1").select("id", F.lit(1.0).alias("similarity"))
    best = both_ways.unionAll(same).groupBy("id").agg(F.max("similarity").alias("similarity"))
    members = named.join(groups.select("phone", "pairs", "id"), ["phone", "pairs"]).select("record_id", "id")
    by_name = members.join(best, "id").select("record_id", F.lit(NAME_PASS), "similarity")
    first = by_key.unionAll(by_name).groupBy("record_id").agg(F.min(F.struct("match_pass", -F.col("match_confidence"))).alias("m"))

    link = F.concat_ws("-", F.lit("N"), "a", "b")
    links = alike.select(F.col("a").alias("record_id"), link.alias("key")).unionAll(alike.select("b", link))
    names = members.select("record_id", F.concat(F.lit("P:"), F.col("id").cast("string")).alias("key"))
    entities = connected_components(exact.unionAll(names).unionAll(links), node="record_id", key="key")
    return entities.join(first, "record_id", "left").select(
        "record_id", F.col("component").alias("entity_id"), "m.match_pass", (-F.col("m.col2")).alias("match_confidence")
    )


def identity_match_passes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return match_in_passes(Sources(spark, root).shoppers)
