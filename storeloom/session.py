"""Session settings and the shared folders that jobs write into.

Jobs that write tables or checkpoints need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
the warehouse layers live beneath it unless ``spark.storeloom.warehouse``
names another shared root.  Only a local-mode session without a checkpoint
folder gets a fresh temporary one.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.storeloom.warehouse"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: every date in the model is a UTC date."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    """Whether all tasks run in this process: ``local`` or ``local[n]``, but not ``local-cluster``."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, set up for local sessions if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="storeloom-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def warehouse_root(spark: SparkSession, source_root: str) -> str:
    """Root of the bronze, silver, gold and marts layers built from ``source_root``.

    The folder is derived from the source path, so rerunning a job on the
    same inputs overwrites the same tables (idempotent), while two source
    folders never overwrite each other.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if not base:
        base = shared_dir(spark).rstrip("/") + "/warehouse"
    tag = hashlib.sha256(source_root.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/{tag}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A named folder under the shared checkpoint folder (stream checkpoints, staging)."""
    return shared_dir(spark).rstrip("/") + "/" + name
