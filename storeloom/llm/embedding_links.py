"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of c or more lie within sqrt(2 - 2c) of each
other.  A grid of that cell width on the leading principal dimensions puts
all vectors of a label in one order, which is cut into blocks of consecutive
vectors.  The join then descends through intervals of this order: it starts
from whole labels and splits only pairs of intervals whose bounding boxes
are near enough.  What remains are pairs of blocks; each is one matrix
product, whatever cluster it belongs to.  A task reports how many links each
vector has and the groups that they form, never the single links.

Equal vectors of a label are compared once; their copies count as links of
each other.  Vectors that are null, zero or hold null or non-finite
components, and rows without a label, link with nothing.  A shorter vector
counts as ending in zeros.  Rows with a null id count as links but never
name a component; rows that repeat an id are vectors of their own.  An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloom.llm.simhash import _roots as spanning_links
from storeloom.llm.storage import new_file, read_range
from storeloom.operators.components import component_of
from storeloom.sources.sinks import run_folder, stored

BLOCK_ROWS = 1024
#: Leading principal dimensions that order the vectors and bound the intervals.
GRID_DIMS = 12
AXIS_COMPONENTS = 256
#: Each interval splits into 2 ** SPLIT_BITS smaller ones.
SPLIT_BITS = 3
#: Rounding of projections may not separate vectors that are just near enough.
SLACK = 1e-6


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Columns are the leading principal axes of ``vector``; distances along them never exceed real ones.

    They are sought among the first ``AXIS_COMPONENTS`` components, so that
    what the driver reads does not grow with the vectors.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                unit = _unit(np.stack(batch["vector"]).astype(float))[:, :AXIS_COMPONENTS]
                total = total + unit.T @ unit
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "moment": total.ravel()})

    moments = vectors.select("vector").mapInPandas(run, "i int, j int, moment double").groupBy("i", "j").agg(F.sum("moment").alias("m"))
    found = moments.toPandas().pivot(index="i", columns="j", values="m").to_numpy()
    leading = np.linalg.eigh(found)[1][:, ::-1][:, :dims]
    length = vectors.agg(F.max(F.size("vector"))).first()[0]
    return np.pad(leading, ((0, length - len(leading)), (0, 0)))


def _in_grid_order(vectors: DataFrame, axes: np.ndarray, reach: float) -> DataFrame:
    """Add ``place``, the projection on the axes, and ``cell``, which sorts like the tuple of its grid cells."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                place = _unit(np.stack(batch["vector"]).astype(float)) @ axes
                cells = np.floor(place / reach).clip(-(1 << 15), (1 << 15) - 1).astype(int) + (1 << 15)
                yield batch.assign(place=list(place), cell=[c.tobytes() for c in cells.astype(">u2")])

    return vectors.mapInPandas(run, f"{_fields(vectors)}, place array<double>, cell binary")


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _write_blocks(ordered: DataFrame, folder: str, dims: int) -> DataFrame:
    """Store sorted vectors in blocks; returns (label, part, block, path, start, size, low, high) of each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, path, found, start = pd.DataFrame(), f"{folder}/{uuid4().hex}.blocks", [], 0
        with new_file(path) as out:

            def write(rows: pd.DataFrame) -> None:
                nonlocal start
                block = np.zeros(len(rows), dtype=[("node", "<i8"), ("copies", "<i8"), ("unit", "<f8", (dims,))])
                block["node"], block["copies"] = rows["node"], rows["copies"]
                block["unit"] = _unit(np.stack(rows["vector"]).astype(float))
                place = np.stack(rows["place"])
                out.write(block.tobytes())
                found.append((rows["label"].iloc[0], rows["part"].iloc[0], len(found), path, start, block.nbytes, place.min(0), place.max(0)))
                start += block.nbytes

            for batch in batches:
                held = pd.concat([held, batch]) if len(held) else batch
                while len(held):
                    same = int(held["label"].searchsorted(held["label"].iloc[0], side="right"))
                    if same == len(held) and same < BLOCK_ROWS:
                        break
                    write(held.iloc[: min(same, BLOCK_ROWS)])
                    held = held.iloc[min(same, BLOCK_ROWS) :]
            if len(held):
                write(held)
        yield pd.DataFrame(found, columns=["label", "part", "block", "path", "start", "size", "low", "high"])

    label = dict(ordered.dtypes)["label"]
    return ordered.withColumn("part", F.spark_partition_id()).mapInPandas(
        run, f"label {label}, part long, block long, path string, start long, size long, low array<double>, high array<double>"
    )


def _near_blocks(blocks: DataFrame, bits: int, dims: int, reach: float) -> DataFrame:
    """Pairs (label, a, b) of ``position`` with a <= b whose boxes are within ``reach``, found from the top down."""

    def intervals(level: int) -> DataFrame:
        box = [F.array(*(f(F.col(side)[i]) for i in range(dims))).alias(side) for f, side in ((F.min, "low"), (F.max, "high"))]
        return blocks.groupBy("label", F.shiftright("position", level).alias("at")).agg(*box)

    level = -(-bits // SPLIT_BITS) * SPLIT_BITS
    pairs = intervals(level).select("label", F.col("at").alias("a"), F.col("at").alias("b"))
    while level:
        level -= SPLIT_BITS
        parts = intervals(level).withColumn("whole", F.shiftright("at", SPLIT_BITS))
        a = parts.select("label", F.col("whole").alias("a"), F.struct("at", "low", "high").alias("x"))
        b = parts.select("label", F.col("whole").alias("b"), F.struct("at", "low", "high").alias("y"))
        gaps = (
            F.greatest(F.col("x.low")[i] - F.col("y.high")[i], F.col("y.low")[i] - F.col("x.high")[i], F.lit(0.0))
            for i in range(dims)
        )
        near = sum((gap * gap for gap in gaps), F.lit(0.0)) <= reach * reach
        pairs = pairs.join(a, ["label", "a"]).join(b, ["label", "b"]).where((F.col("x.at") <= F.col("y.at")) & near)
        pairs = pairs.select("label", F.col("x.at").alias("a"), F.col("y.at").alias("b"))
    return pairs


def _compare(pairs: DataFrame, dims: int, least_cosine: float) -> DataFrame:
    """(node, other, links): a vector's links within a pair of blocks, and the smallest vector that they lead to."""
    layout = np.dtype([("node", "<i8"), ("copies", "<i8"), ("unit", "<f8", (dims,))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                a = np.frombuffer(read_range(pair.path, pair.start, pair.size), dtype=layout)
                b = a if pair.a == pair.b else np.frombuffer(read_range(pair.path_b, pair.start_b, pair.size_b), dtype=layout)
                near = a["unit"] @ b["unit"].T >= least_cosine
                if a is b:
                    np.fill_diagonal(near, False)
                i, j = np.nonzero(near)
                if not len(i):
                    continue
                links = pd.Series(near @ b["copies"], index=a["node"])
                if a is not b:
                    links = pd.concat([links, pd.Series(a["copies"] @ near, index=b["node"])])
                links = links[links > 0]
                root = spanning_links(a["node"][i], b["node"][j]).set_index("a")["b"]
                other = root.reindex(links.index).fillna(links.index.to_series()).astype("int64")
                yield pd.DataFrame({"node": links.index, "other": other.to_numpy(), "links": links.to_numpy()})

    found = pairs.mapInPandas(run, "node long, other long, links long")
    return found.groupBy("node", "other").agg(F.sum("links").alias("links"))


def near_duplicates(
    rows: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per row of ``rows``: id, ``n_links``, ``component_id`` (the smallest id reachable) and ``kept``."""
    spark, reach = rows.sparkSession, (2 - 2 * least_cosine) ** 0.5 + SLACK
    folder = run_folder(spark, "embeddings")
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    key = F.when(F.col("label").isNotNull() & _usable(F.col("vector")), F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")))
    rows = rows.withColumn("key", key)
    vectors = rows.where("key is not null").groupBy("label", "key").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("least_id")
    )
    vectors = stored(vectors.withColumn("node", F.monotonically_increasing_id()), f"{folder}/vectors")
    dims = vectors.agg(F.max(F.size("vector"))).first()[0]
    alone = F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    if dims is None:
        return rows.select(F.col("id").alias(id_col), *alone, F.lit(True).alias("kept"))

    full = F.concat("vector", F.array_repeat(F.lit(0).cast("float"), F.lit(dims) - F.size("vector")))
    padded = vectors.select("node", "label", "copies", full.alias("vector"))
    axes = principal_axes(padded, GRID_DIMS)
    placed = stored(_in_grid_order(padded, axes, reach), f"{folder}/placed")
    order = ["label", "cell", "node"]
    blocks = stored(
        _write_blocks(placed.repartitionByRange(*order).sortWithinPartitions(*order), f"{folder}/blocks", dims), f"{folder}/list"
    )
    last = blocks.agg(F.max("part"), F.max("block")).first()
    width = int(last[1]).bit_length()
    blocks = blocks.withColumn("position", F.shiftleft("part", width) + F.col("block"))
    pairs = stored(_near_blocks(blocks, int(last[0]).bit_length() + width, axes.shape[1], reach), f"{folder}/pairs")
    at = blocks.select("label", "position", "path", "start", "size")
    located = pairs.join(at.withColumnRenamed("position", "a"), ["label", "a"]).join(
        at.toDF("label", "b", "path_b", "start_b", "size_b"), ["label", "b"]
    )
    tasks = max(1, min(pairs.count(), spark.sparkContext.defaultParallelism * 4), pairs.count() // 256)
    links = stored(_compare(located.repartition(tasks, "label", "a", "b"), dims, least_cosine), f"{folder}/links")

    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = stored(
        vectors.drop("vector").join(counted, "node", "left").join(component_of(links, "node", "other"), "node", "left")
        .select("label", "key", "least_id", F.coalesce("component", "node").alias("component"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        f"{folder}/labelled",
    )
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = labelled.join(least, "component").select("label", "key", "n_links", "component_id")
    linked = rows.where("key is not null").select("id", "label", "key").join(named, ["label", "key"])
    result = linked.select("id", "n_links", "component_id").unionAll(rows.where("key is null").select("id", *alone))
    return result.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
