"""Chunked transfer of a large table to and from a relational store over JDBC.

The table is range-partitioned on an integer key into ``segments`` slices,
written with batched inserts (one connection per slice), and read back with
Spark's partitioned JDBC reader over the same key range.  The target is
replaced on every run (overwrite with truncate), so it never holds a run's
rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(df: DataFrame, key: str) -> tuple[int, int] | None:
    """Smallest and largest key (one aggregate row), or None for an empty table."""
    row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).collect()[0]
    if row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def write_in_key_ranges(
    df: DataFrame,
    url: str,
    table: str,
    key: str,
    segments: int = 16,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Replace ``table`` with ``df``, one key range per writing task."""
    props = dict(properties or {})
    (
        df.repartitionByRange(segments, key)
        .write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=props)
    )


def read_in_key_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    bounds: tuple[int, int],
    segments: int = 16,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` back in ``segments`` key ranges; rows outside the bounds still land in the edge ranges."""
    lo, hi = bounds
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=segments,
        properties=dict(properties or {}),
    )


def transfer_in_key_ranges(
    df: DataFrame,
    url: str,
    table: str,
    key: str,
    segments: int = 16,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` to the store in key ranges and return what reads back, column order kept."""
    spark = df.sparkSession
    bounds = key_bounds(df, key)
    write_in_key_ranges(df, url, table, key, segments, properties)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=dict(properties or {})).select(df.columns)
    back = read_in_key_ranges(spark, url, table, key, bounds, segments, properties)
    return back.select([F.col(f.name).cast(f.dataType) for f in df.schema.fields])
