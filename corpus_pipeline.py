"""From raw documents to packed training sequences, in stages that each read what the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.llm import decontaminate, exact_dedup, jobs, packing, simhash, toxicity
from storeloom.llm.storage import read_table, without_ids
from storeloom.sources.sinks import run_folder, stored


#: Names each stored row; document ids can be missing or repeated.
ROW = "corpus_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row; numbers given before stay."""
    if ROW in docs.columns:
        return docs
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), run_folder(docs.sparkSession, "numbered-rows"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject, with their row numbers."""
    rest = toxicity.clean(docs, jobs.toxicity_model(spark, sf_dir))
    return rest if ROW in docs.columns else rest.withColumn(ROW, F.monotonically_increasing_id())


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate component: the one with the smallest id."""
    docs, folder = numbered(docs), run_folder(spark, "near-duplicates")
    found = simhash.near_duplicates(docs, ROW).join(docs.select(ROW, "doc_id"), ROW)
    found = stored(found.select(ROW, "doc_id", "component_id"), f"{folder}/components")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    kept = found.groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    return without_ids(docs, stored(found.select(ROW).join(kept, ROW, "left_anti"), f"{folder}/rejected"), ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs = numbered(docs)
    leaks = decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark"), id_col=ROW)
    return without_ids(docs, stored(leaks.select(ROW).distinct(), run_folder(spark, "benchmark-leaks")), ROW)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all remaining documents with their places in training sequences."""
    return packing.pack(docs, jobs.tokenizer_path(), jobs.END_ID, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
