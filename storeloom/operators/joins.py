"""The time-window (range) join.

Spark has no native range join; a join on a time range alone plans as a
nested loop.  ``time_window_join`` always joins on an equality key plus a
time bucket, so the work stays partitioned, and a hot key is spread over
its buckets instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def time_window_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_ts: str,
    right_ts: str,
    before_seconds: int,
    after_seconds: int,
) -> DataFrame:
    """Pairs of equal ``keys`` with ``left_ts - before <= right_ts <= left_ts + after``.

    Time is cut into buckets of width ``before + after``; each right row is
    copied into the (at most two) left buckets that can reach it, and the
    join runs on (keys, bucket).  The exact bounds are then tested in
    microseconds, both ends inclusive.
    """
    width = max(before_seconds + after_seconds, 1)
    lb = left.withColumn("_bucket", F.floor(F.unix_seconds(F.col(left_ts)) / width).cast("long"))
    r_sec = F.unix_seconds(F.col(right_ts))
    rb = right.withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                F.floor((r_sec - after_seconds) / width).cast("long"),
                F.floor((r_sec + before_seconds) / width).cast("long"),
            )
        ),
    )
    joined = lb.join(rb, keys + ["_bucket"], "inner").drop("_bucket")
    gap = F.unix_micros(F.col(right_ts)) - F.unix_micros(F.col(left_ts))
    return joined.where(
        (gap >= F.lit(-before_seconds * 1_000_000)) & (gap <= F.lit(after_seconds * 1_000_000))
    )
