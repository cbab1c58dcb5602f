"""Corpus jobs: each takes a Spark session and the folder of the raw tables."""

from __future__ import annotations

import os
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from storeloom.llm import (
    decontaminate,
    embedding_links,
    exact_dedup,
    filter_audit,
    packing,
    personal_data,
    repeated_text,
    secret_scan,
    simhash,
    tokens,
    toxicity,
    warc,
)
from storeloom.llm.storage import read_table

END_ID = 2
SEQUENCE_TOKENS = 4096
ARCHIVE_DATE = "2024-09-14T00:00:00Z"


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@F.pandas_udf(LongType())
def _crc32(data: pd.Series) -> pd.Series:
    return data.map(zlib.crc32)


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents into files of ranked ids, read them back and report each document's ids."""
    shards = tokens.token_files(read_table(spark, sf_dir, "documents"), tokenizer_path(), END_ID)
    return tokens.read_corpus(shards).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", _crc32("ids").alias("ids_crc32")
    )


def web_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, equal payloads once, and report every record from the files."""
    return warc.read_archives(warc.write_archives(read_table(spark, sf_dir, "pages"), ARCHIVE_DATE))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts."""
    return exact_dedup.find_copies(read_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences that hold the sources in proportion."""
    return packing.pack(read_table(spark, sf_dir, "documents"), tokenizer_path(), END_ID, SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, verbatim or edited."""
    return decontaminate.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.Model:
    """Fitted on labelled documents; one id in five is held out for measuring."""
    labels = read_table(spark, sf_dir, "labels").where(~_held_out())
    return toxicity.fit(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scored = toxicity.score(read_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _span_list(spans: str, kinds: tuple[str, ...]):
    """``kind:start:end`` of the array's spans of these kinds, comma-joined in their order."""
    wanted = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, base: tuple[str, ...], kinds: tuple[str, ...]) -> DataFrame:
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in base]
    sha = F.sha2(_span_list("spans", base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, sha, _span_list("spans", kinds).alias("spans"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of secrets in every document."""
    found = secret_scan.scan(read_table(spark, sf_dir, "documents"))
    return _span_report(found, secret_scan.KINDS[:3], secret_scan.KINDS)


def repeated_text_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occurred before."""
    found = repeated_text.remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))
    return _span_report(found, personal_data.BASE_KINDS, personal_data.KINDS)


def filter_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five filters removes from the documents, in every order of the filters."""
    counts = filter_audit.failure_counts(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return filter_audit.replay_orders(counts)


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return embedding_links.near_duplicates(read_table(spark, sf_dir, "embeddings"))
