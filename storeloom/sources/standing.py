"""Tables that batches are merged into: a batch rewrites only the parts that it touches.

A standing table lies in parts, such as hash buckets of its key or months.
Each write adds a version folder with the parts that it replaces, and the
newest complete version of every part is current.  So a failed write changes
nothing, and parts that no batch touches keep their files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeloom.sources.sinks import complete_versions, matching_paths, new_version

#: Parts of a table that is kept by hash of its key.  A table keeps the number that it began with.
BUCKETS = 32


def part_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The current folder of each part of the table at ``path``."""
    complete = set(complete_versions(spark, path))
    folders = [f for f in matching_paths(spark, f"{path}/v*/part=*") if f.rpartition("/")[0] in complete]
    return {folder.rpartition("/part=")[2]: folder for folder in folders}


def read_parts(spark: SparkSession, path: str, schema: StructType, parts: Iterable[str] | None = None) -> DataFrame:
    """The table's rows, of the named parts only if given; parts that are missing hold no rows."""
    known = part_folders(spark, path)
    folders = [known[part] for part in (known if parts is None else parts) if part in known]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_parts(df: DataFrame, path: str, part: Column, emptied: Iterable[str] = ()) -> None:
    """Put ``df`` in place of the parts that its rows belong to, and clear the ``emptied`` ones, all at once."""
    spark = df.sparkSession
    folder = new_version(spark, path)
    for name in emptied:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/part={name}")
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(place)
    rows = df.withColumn("part", part.cast("string")).hint("rebalance", F.col("part"))
    rows.write.mode("append").partitionBy("part").parquet(folder)


def merge_batch(
    batch: DataFrame, path: str, key: list[str], columns: str, combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` and return the whole table.

    ``combine`` turns stored rows and rows of the batch, both with the
    given ``columns`` (names and types), into the rows to store.  It sees all rows of a
    key together, and all keys of the buckets that the batch touches.
    """
    spark, bucket = batch.sparkSession, F.pmod(F.xxhash64(*key), F.lit(BUCKETS))
    schema = spark.createDataFrame([], columns).schema
    batch = batch.select(*(F.col(f.name).cast(f.dataType) for f in schema))
    touched = [str(row[0]) for row in batch.select(bucket).distinct().collect()]
    if touched:
        stored = read_parts(spark, path, schema, touched)
        replace_parts(combine(stored.unionByName(batch)).select(schema.names), path, bucket)
    return read_parts(spark, path, schema)
