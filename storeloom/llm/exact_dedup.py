"""Exact duplicates with two passes over a Bloom filter, in DataFrame functions only.

The first pass sends every text hash to a few cells of a Bloom filter and
keeps the cells that were hit twice or more.  The second pass tests every
row against them: a row with a cell of its own is certainly unique and goes
straight to the result; only the rest are shuffled and grouped by their full
SHA-256 hash, which removes chance hits.  A group of copies is reduced
before the shuffle, so its size does not matter.

Null texts count as empty.  Texts are equal when they are identical after
lower-casing A to Z.  Of equal texts the row with the largest id stays (null
ids come last); if rows repeat that id as well, exactly one of them stays.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloom.llm.storage import if_small
from storeloom.sources.sinks import run_folder, stored

#: Cells per row and hash functions: about one unique row in 70 is shuffled in vain.
CELLS_PER_ROW = 16
HASHES = 2


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of the UTF-8 text with A-Z in lower case; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.sha2(F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)), 256)


def _cell(digest: str, i: int, cells: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(cells))


def _repeated_cells(digests: DataFrame, cells: int, folder: str) -> DataFrame:
    """First pass: the filter's 64-bit words (word, bits), with a bit for each cell hit twice or more."""
    hits = digests.select(F.explode(F.array(*(_cell("digest", i, cells) for i in range(HASHES)))).alias("cell"))
    twice = hits.groupBy("cell").count().where("count > 1")
    words = twice.groupBy(F.shiftright("cell", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits")
    )
    return stored(words, folder)


def _maybe_repeated(rows: DataFrame, words: DataFrame, cells: int) -> DataFrame:
    """Second pass: add ``maybe``, true where every cell of the row's digest was hit twice."""
    words, maybe = if_small(words, 16), F.lit(True)
    for i in range(HASHES):
        cell = _cell("digest", i, cells)
        side = words.select(F.col("word").alias(f"word{i}"), F.col("bits").alias(f"bits{i}"))
        rows = rows.join(side, F.shiftright(cell, 6) == F.col(f"word{i}"), "left")
        hit = F.expr(f"getbit(bits{i}, cast(pmod(xxhash64(digest, {i}), {cells}) & 63 as int)) = 1")
        maybe = maybe & F.coalesce(hit, F.lit(False))
    return rows.withColumn("maybe", maybe).drop(*(f"{c}{i}" for c in ("word", "bits") for i in range(HASHES)))


def _filter_for(digests: DataFrame, folder: str) -> tuple[DataFrame, int]:
    cells = 1 << max(10, (CELLS_PER_ROW * max(1, digests.count()) - 1).bit_length())
    return _repeated_cells(digests, cells, f"{folder}/filter"), cells


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    folder = run_folder(docs.sparkSession, "exact-dedup")
    digests = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.unhex(text_digest(F.col(text_col))).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        f"{folder}/digests",
    )
    words, cells = _filter_for(digests, folder)
    tested = stored(_maybe_repeated(digests, words, cells), f"{folder}/tested")
    groups = stored(
        tested.where("maybe").groupBy("digest").agg(
            F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size")
        ),
        f"{folder}/groups",
    )
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    straight = tested.where("not maybe").select(
        F.col("id").alias(id_col), F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), sha,
    )
    grouped = tested.where("maybe").join(groups, "digest").select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), sha,
    )
    return straight.unionAll(grouped)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts; columns and values stay as they are."""
    folder = run_folder(docs.sparkSession, "exact-dedup")
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.unhex(text_digest(F.col(text_col))).alias("digest")
    )
    words, cells = _filter_for(stored(rows.select("digest"), f"{folder}/digests"), folder)
    tested = _maybe_repeated(rows, words, cells)
    last = tested.where("maybe").groupBy("digest").agg(
        F.max_by("doc", F.struct("id", F.xxhash64(F.to_json("doc")))).alias("doc")
    )
    return tested.where("not maybe").select("doc.*").unionAll(last.select("doc.*"))
