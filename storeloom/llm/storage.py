"""Intermediate tables, binary files and grouped batches shared by the corpus operators.

Everything is written below the session's shared checkpoint folder, in a
folder of its own for each run, so that every executor can read it and a
lost executor costs no more than its running tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def if_small(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if its rows fit into ``limit`` bytes; otherwise Spark shuffles it."""
    return F.broadcast(df) if df.count() * row_bytes <= limit else df


def without_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not among the stored, distinct ``ids``; rows without a key stay."""
    return rows.join(if_small(ids.select(key), 48), key, "left_anti").select(*rows.columns)


@contextmanager
def new_file(uri: str) -> Iterator[pafs.NativeFile if hasattr(pafs, "NativeFile") else object]:
    """A binary file on any file system that pyarrow knows; its folder is made if missing."""
    fs, path = pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    with fs.open_output_stream(path, compression=None) as out:
        yield out


def open_file(uri: str):
    """The byte stream of a file that :func:`new_file` wrote, uncompressed as it lies there."""
    fs, path = pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")
    return fs.open_input_stream(path, compression=None)


def read_range(uri: str, start: int, size: int) -> bytes:
    """``size`` bytes from ``start`` of a file that :func:`new_file` wrote."""
    fs, path = pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")
    with fs.open_input_file(path) as source:
        return source.read_at(size, start)


def whole_groups(batches: Iterator[pd.DataFrame], key: str, least: int = 200_000) -> Iterator[pd.DataFrame]:
    """Regroup batches that are sorted by ``key`` so that no group is cut; each frame has about ``least`` rows."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += len(batch)
        if size < least:
            continue
        last = batch[key].iloc[-1]
        cut = int(batch[key].searchsorted(last))
        if cut == 0 and held[0][key].iloc[0] == last:
            continue
        frame = pd.concat(held, ignore_index=True)
        cut = int(frame[key].searchsorted(last))
        if cut:
            yield frame.iloc[:cut]
        held = [frame.iloc[cut:]]
        size = len(held[0])
    if size:
        yield pd.concat(held, ignore_index=True)


def one_per_task(spark: SparkSession, files: pd.DataFrame, schema: str) -> DataFrame:
    """A DataFrame of ``files`` with a partition for each row: every task reads one file."""
    rows = [tuple(x.item() if hasattr(x, "item") else x for x in row) for row in files.itertuples(index=False)]
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), schema)
