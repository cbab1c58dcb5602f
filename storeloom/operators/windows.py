"""Ordered-window results that stay correct when one group holds a large share of the rows.

A Spark window cannot split one partition key across tasks, so a window
over a hot group (a bot's session, a photo relisted thousands of times) runs
in a single task.  These operators cut every group into time buckets: the
row-level window runs per (group, bucket), and a second window over the
group's buckets (one row per bucket, not per event) carries values across
bucket boundaries.  The results equal those of a window over the whole
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: str, seconds: int):
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(seconds)).cast("long")


def next_time_in_group(
    df: DataFrame, group: list[str], ts: str, tiebreak: str, out: str, bucket_seconds: int = 60
) -> DataFrame:
    """Add ``out``: the ``ts`` of the next row of the group ordered by (ts, tiebreak); NULL for the last."""
    b = df.withColumn("_b", _bucket(ts, bucket_seconds))
    within = Window.partitionBy(*group, "_b").orderBy(ts, tiebreak)
    b = b.withColumn("_next_in", F.lead(ts).over(within))
    firsts = b.groupBy(*group, "_b").agg(F.min(ts).alias("_first"))
    across = Window.partitionBy(*group).orderBy("_b")
    firsts = firsts.withColumn("_next_first", F.lead("_first").over(across)).drop("_first")
    return (
        b.join(firsts, [*group, "_b"], "left")
        .withColumn(out, F.coalesce("_next_in", "_next_first"))
        .drop("_b", "_next_in", "_next_first")
    )


def earlier_matches(
    df: DataFrame,
    group: list[str],
    ts: str,
    tiebreak: str,
    condition: str,
    count_out: str,
    last_out: str,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """Add the number of earlier rows of the group where ``condition`` holds, and the latest one's ``tiebreak``.

    Earlier means smaller (ts, tiebreak).  Rows whose group key is NULL get
    no matches.
    """
    b = df.withColumn("_b", _bucket(ts, bucket_seconds)).withColumn(
        "_hit", F.coalesce(F.col(condition), F.lit(False))
    )
    before = (
        Window.partitionBy(*group, "_b")
        .orderBy(ts, tiebreak)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    b = b.withColumn("_cnt_in", F.count(F.when(F.col("_hit"), 1)).over(before)).withColumn(
        "_last_in", F.last(F.when(F.col("_hit"), F.col(tiebreak)), ignorenulls=True).over(before)
    )
    per_bucket = b.groupBy(*group, "_b").agg(
        F.count(F.when(F.col("_hit"), 1)).alias("_cnt_b"),
        F.max_by(F.when(F.col("_hit"), F.col(tiebreak)), F.when(F.col("_hit"), F.struct(ts, tiebreak))).alias(
            "_last_b"
        ),
    )
    prior = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *group,
        "_b",
        F.coalesce(F.sum("_cnt_b").over(prior), F.lit(0)).alias("_cnt_prior"),
        F.last("_last_b", ignorenulls=True).over(prior).alias("_last_prior"),
    )
    keyed = F.lit(True)
    for g in group:
        keyed = keyed & F.col(g).isNotNull()
    return (
        b.join(per_bucket, [*group, "_b"], "left")
        .withColumn(
            count_out,
            F.when(keyed, F.col("_cnt_in") + F.coalesce("_cnt_prior", F.lit(0))).otherwise(F.lit(0)).cast("int"),
        )
        .withColumn(last_out, F.when(keyed, F.coalesce("_last_in", "_last_prior")))
        .drop("_b", "_hit", "_cnt_in", "_last_in", "_cnt_prior", "_last_prior")
    )


def nearest_in_group(
    df: DataFrame, points: DataFrame, group: list[str], ts: str, point_ts: str, label: str, within_seconds: int,
    bucket_seconds: int = 900,
) -> DataFrame:
    """Add to each row the (``point_ts``, ``label``) of the group's nearest point, at most ``within_seconds`` away.

    Of equally near points the earlier wins, then the smaller label.  Rows and
    points are sorted together, never paired, so the work grows with their
    number however often a group occurs.  Rows without a point get NULLs.
    """
    marks = points.groupBy(*group, F.col(point_ts).alias("_t")).agg(F.min(label).alias("_label"))
    mark = F.struct("_t", "_label")
    row = F.struct(*df.columns)
    both = df.select(*group, F.col(ts).alias("_t"), row.alias("_row")).unionByName(
        marks.select(*group, "_t", mark.alias("_mark")), allowMissingColumns=True
    ).withColumn("_b", _bucket("_t", bucket_seconds))
    inside = Window.partitionBy(*group, "_b")
    upto = (Window.unboundedPreceding, Window.currentRow)
    known = F.last("_mark", ignorenulls=True)
    both = both.withColumn("_before", known.over(inside.orderBy("_t").rangeBetween(*upto))).withColumn(
        "_after", known.over(inside.orderBy(F.desc("_t")).rangeBetween(*upto))
    )
    ends = both.groupBy(*group, "_b").agg(F.min("_mark").alias("_first"), F.max("_mark").alias("_last"))
    across, earlier = Window.partitionBy(*group), (Window.unboundedPreceding, -1)
    ends = ends.select(
        *group,
        "_b",
        F.last("_last", ignorenulls=True).over(across.orderBy("_b").rowsBetween(*earlier)).alias("_prior"),
        F.last("_first", ignorenulls=True).over(across.orderBy(F.desc("_b")).rowsBetween(*earlier)).alias("_next"),
    )
    found = both.where(F.col("_row").isNotNull()).join(ends, [*group, "_b"], "left")
    found = found.select("_row", "_t", F.coalesce("_before", "_prior").alias("_before"), F.coalesce("_after", "_next").alias("_after"))
    gaps = [F.abs(F.unix_micros(f"{side}._t") - F.unix_micros("_t")) for side in ("_before", "_after")]
    limit = within_seconds * 1_000_000
    near = F.when((gaps[0] <= limit) & (gaps[0] <= F.coalesce(gaps[1], gaps[0])), F.col("_before")).when(
        gaps[1] <= limit, F.col("_after")
    )
    return found.select("_row.*", near.alias("_near")).select(
        *df.columns, F.col("_near._t").alias(point_ts), F.col("_near._label").alias(label)
    )
