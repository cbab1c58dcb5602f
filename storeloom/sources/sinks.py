"""Writing warehouse tables: replace a layer table and read it back.

Each write goes into a new version folder of the table.  A version counts
once Spark has put its ``_SUCCESS`` file there, which it does last; until
then, and if the write fails, readers see the version before.  Queries that
still read an older version are not disturbed, as nothing is deleted.

Reading the written table back cuts the lineage, so later steps start from
files in the shared warehouse instead of recomputing the whole plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.session import shared_dir

#: Spark then deletes a query's shuffle files when the query ends, not when the driver collects garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
LAYERS = ("bronze", "silver", "gold", "marts", "quarantine")


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match ``pattern``, in their order by name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Version folders of the table at ``path`` whose write ended well, oldest first."""
    return [done.rpartition("/")[0] for done in matching_paths(spark, f"{path}/v*/_SUCCESS")]


def new_version(spark: SparkSession, path: str) -> str:
    """The folder for the table's next version; unfinished ones keep their numbers."""
    last = [int(folder.rpartition("/v")[2]) for folder in matching_paths(spark, f"{path}/v*")]
    return f"{path}/v{max(last, default=0) + 1:09d}"


def write_overwrite(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    partition_month_of: str | None = None,
    cluster_by: list[str] | None = None,
) -> DataFrame:
    """Replace ``layer/name`` under ``root`` with ``df`` and return the written table.

    With ``partition_month_of`` (a date column) the table is written in one
    folder per month (``month_start``), so month filters prune whole folders.
    Rows are gathered by month, and adaptive execution splits or joins the
    months to its advisory partition size, so files follow the size of the data.
    Within a file, rows are sorted by ``cluster_by``.
    """
    path = new_version(df.sparkSession, layer_path(root, layer, name))
    if partition_month_of:
        monthly = df.withColumn("month_start", F.trunc(partition_month_of, "month"))
        laid_out = monthly.hint("rebalance", F.col("month_start")).sortWithinPartitions("month_start", *(cluster_by or []))
        laid_out.write.partitionBy("month_start").parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def layer_folder(spark: SparkSession, root: str, layer: str, name: str) -> str | None:
    """The folder that holds the current version of ``layer/name``, None if it was never written."""
    return next(reversed(complete_versions(spark, layer_path(root, layer, name))), None)


def read_layer(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    folder = layer_folder(spark, root, layer, name)
    if folder is None:
        raise FileNotFoundError(f"{layer}/{name} has not been written under {root}")
    return spark.read.parquet(folder)


def layer_exists(spark: SparkSession, root: str, layer: str, name: str) -> bool:
    """Whether ``layer/name`` has been written in full."""
    return layer_folder(spark, root, layer, name) is not None


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder of this run under the shared folder; nothing else writes to it."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to the new ``folder`` and read it back: the lineage ends at those files.

    Once the files are complete, the shuffle files behind them are released.
    """
    spark = df.sparkSession
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)
