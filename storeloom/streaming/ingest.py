"""Continuous ingestion with Structured Streaming.

Three streams read raw extracts as they land (file source, one schema per
table) and keep their silver outputs current:

* the stock ledger, classified row by row, repeats merged by key;
* web session summaries, updated by late hits;
* hourly classified activity, with events later than 48 hours discarded.

No stream has a watermark, so no row is lost however late its file lands or
however files are grouped into batches.  Each micro-batch writes its rows to a
folder named by its id and replaces that folder on replay.  Where a result
depends on earlier rows, only the sessions or hours that the batch touches are
computed anew, from the months they span.  Readers take the newest version
of each key, and the engine keeps no state between batches.

``stage_arrivals`` replays a stored table into a landing folder in arrival
order, slice by slice, which is how a historical table is backfilled
through the same streaming job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.functions.columns import norm_code, whole_seconds
from storeloom.plans import gold as G
from storeloom.plans import silver as S
from storeloom.session import scratch_dir, use_utc, warehouse_root
from storeloom.sources.sinks import write_overwrite
from storeloom.sources.tables import SCHEMAS, read_table

LATE_EVENT_LIMIT_HOURS = 48
FILES_PER_TRIGGER = 1000  # upper bound of files read by one micro-batch


# --------------------------------------------------------------------------
# Landing and sinks
# --------------------------------------------------------------------------


def arrival_bounds(df: DataFrame, arrival_col: str, slices: int) -> list:
    """Arrival-time cut points splitting ``df`` into ``slices`` slices of similar size."""
    probs = [i / slices for i in range(1, slices)]
    secs = df.select(F.unix_micros(arrival_col).cast("double").alias("t")).approxQuantile("t", probs, 0.001)
    return sorted(set(int(s) for s in secs))


def stage_arrivals(
    df: DataFrame, arrival_col: str, landing: str, bounds: list, first: int, last: int
) -> None:
    """Write arrival slices ``first``..``last`` (inclusive) of ``df`` to ``landing``, oldest first.

    Rows without an arrival time come with the first slice.
    """
    t = F.unix_micros(arrival_col)
    edges = [None, *bounds, None]
    for i in range(first, last + 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > F.lit(lo))
        if hi is not None:
            cond = cond & (t <= F.lit(hi))
        if i == 0:
            cond = cond | t.isNull()
        df.where(cond).write.mode("append").parquet(landing)


def versioned_sink(target: str):
    """foreachBatch writer: each batch lands in ``target/batch_id=N``, replaced on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def _same_keys(a: DataFrame, b: DataFrame, keys: list[str]):
    return reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])


def recomputing_sink(
    target: str, keys: list[str], summarise: Callable[[DataFrame], DataFrame], first: str, last: str
):
    """foreachBatch writer: store the batch's rows, then summarise every key that the batch touches anew.

    ``first`` and ``last`` are the columns of a summary that bound the
    ``event_ts`` of its rows; they tell which months of stored rows to read.
    """
    rows, results = f"{target}/rows", f"{target}/results"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("month_start", F.trunc("event_ts", "month"))
        own = f"{rows}/batch_id={batch_id}"
        batch.write.mode("overwrite").partitionBy("month_start").parquet(own)
        new = spark.read.schema(batch.schema).parquet(own)
        touched = new.select(*keys).distinct()
        spans = new.select(F.col("event_ts").alias("lo"), F.col("event_ts").alias("hi"))
        if batch_id:
            known = spark.read.parquet(results).where(F.col("batch_id") < batch_id)
            known = known.join(touched, _same_keys(known, touched, keys), "left_semi")
            spans = spans.unionAll(known.select(first, last))
        lo, hi = spans.agg(F.trunc(F.min("lo"), "month"), F.trunc(F.max("hi"), "month")).first()
        month = F.col("month_start")
        stored = spark.read.schema(batch.schema).parquet(rows).where(
            (F.col("batch_id") <= batch_id) & (month.isNull() | month.between(F.lit(lo), F.lit(hi)))
        )
        affected = stored.join(touched, _same_keys(stored, touched, keys), "left_semi")
        summarise(affected).write.mode("overwrite").parquet(f"{results}/batch_id={batch_id}")

    return write


def latest_versions(spark: SparkSession, target: str, keys: list[str], schema_cols: list[str]) -> DataFrame:
    """Newest version of every key across the batch folders of a recomputing sink."""
    rows = spark.read.parquet(f"{target}/results")
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in schema_cols if c not in keys]), "batch_id").alias("_v")
    )
    return latest.select(*keys, "_v.*").select(*schema_cols)


def run_available(stream_writer) -> None:
    """Process everything that has landed, in as many micro-batches as the source allows, then stop."""
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _landing_stream(spark: SparkSession, table: str, landing: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _run(rows: DataFrame, sink, checkpoint: str) -> None:
    run_available(rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))


# --------------------------------------------------------------------------
# Stock ledger
# --------------------------------------------------------------------------

MOVEMENT_KEYS = ["node_type", "movement_id"]
MOVEMENT_VALUES = ["node_id", "sku", "movement_class", "quantity_delta", "movement_ts", "recorded_at"]
MOVEMENT_STREAM_COLUMNS = [*MOVEMENT_KEYS, *MOVEMENT_VALUES, "arrival_delay_seconds"]


def start_movement_stream(spark, landing, checkpoint, target, files_per_batch=FILES_PER_TRIGGER) -> None:
    raw = _landing_stream(spark, "stock_movements", landing, files_per_batch)
    rows = S.classify_movement_rows(raw).select(*MOVEMENT_KEYS, *MOVEMENT_VALUES)
    _run(rows, versioned_sink(target), checkpoint)


def read_movement_table(spark: SparkSession, target: str) -> DataFrame:
    """One row per movement; of redelivered copies the first recorded one counts."""
    first = F.min_by(F.struct(*MOVEMENT_VALUES), F.coalesce("recorded_at", F.lit("9999-12-31").cast("timestamp")))
    rows = spark.read.parquet(target).groupBy(*MOVEMENT_KEYS).agg(first.alias("_v")).select(*MOVEMENT_KEYS, "_v.*")
    return rows.withColumn("arrival_delay_seconds", whole_seconds("movement_ts", "recorded_at"))


# --------------------------------------------------------------------------
# Web sessions
# --------------------------------------------------------------------------

SESSION_STATE_COLUMNS = [
    "session_id",
    "visitor_id",
    "customer_id",
    "session_start_ts",
    "session_end_ts",
    "hit_count",
    "page_count",
    "has_cart",
    "has_checkout_start",
    "has_purchase",
    "utm_campaign",
]


def _summarise_sessions(hits: DataFrame) -> DataFrame:
    return G.session_summary(G.distinct_hits(hits))


def start_session_stream(spark, landing, checkpoint, target, files_per_batch=FILES_PER_TRIGGER) -> None:
    """Per-session summary; a late hit updates its session whenever it arrives."""
    raw = _landing_stream(spark, "page_events", landing, files_per_batch)
    sink = recomputing_sink(target, ["session_id"], _summarise_sessions, "session_start_ts", "session_end_ts")
    _run(raw.drop("recorded_at"), sink, checkpoint)


def read_session_table(spark: SparkSession, target: str) -> DataFrame:
    return G.finish_sessions(latest_versions(spark, target, ["session_id"], SESSION_STATE_COLUMNS))


# --------------------------------------------------------------------------
# Hourly classified activity
# --------------------------------------------------------------------------

ACTIVITY_KEYS = ["window_start", "event_type"]


def timely_events(listing_events: DataFrame, late_hours: int = LATE_EVENT_LIMIT_HOURS) -> DataFrame:
    """Events with their UTC hour and type, without those recorded over ``late_hours`` after they happened."""
    delay = F.unix_micros("recorded_at") - F.unix_micros("event_ts")
    return listing_events.where(delay <= F.lit(late_hours * 3_600_000_000)).select(
        "event_id",
        "listing_id",
        "event_ts",
        F.date_trunc("hour", "event_ts").alias("window_start"),
        norm_code("event_type_code").alias("event_type"),
    )


def hourly_activity(events: DataFrame) -> DataFrame:
    """Distinct events and listings per hour and type."""
    return events.dropDuplicates(["event_id"]).groupBy(*ACTIVITY_KEYS).agg(
        F.count("*").alias("events"), F.countDistinct("listing_id").alias("listings")
    )


def start_activity_stream(spark, landing, checkpoint, target, files_per_batch=FILES_PER_TRIGGER) -> None:
    events = timely_events(_landing_stream(spark, "listing_events", landing, files_per_batch))
    _run(events, recomputing_sink(target, ACTIVITY_KEYS, hourly_activity, "window_start", "window_start"), checkpoint)


def read_activity_table(spark: SparkSession, target: str) -> DataFrame:
    return latest_versions(spark, target, ACTIVITY_KEYS, [*ACTIVITY_KEYS, "events", "listings"])


def activity_batch(listing_events: DataFrame, late_hours: int = LATE_EVENT_LIMIT_HOURS) -> DataFrame:
    """The same result over a stored table."""
    return hourly_activity(timely_events(listing_events, late_hours))


# --------------------------------------------------------------------------
# Jobs: replay a stored table through the stream, stopping half way and resuming
# --------------------------------------------------------------------------


def _replay(spark: SparkSession, root: str, table: str, arrival_col: str, starter, slices: int = 4) -> str:
    """Backfill ``table`` through a stream: stage half the arrival slices, run, stop, stage the rest, resume."""
    use_utc(spark)
    base = scratch_dir(spark, f"streams/{table}-{uuid.uuid4().hex[:12]}")
    landing, checkpoint, target = f"{base}/landing", f"{base}/checkpoint", f"{base}/silver"
    df = read_table(spark, root, table)
    bounds = arrival_bounds(df, arrival_col, slices)
    n = len(bounds) + 1
    half = max(1, n // 2)
    stage_arrivals(df, arrival_col, landing, bounds, 0, half - 1)
    starter(spark, landing, checkpoint, target)
    if half < n:
        stage_arrivals(df, arrival_col, landing, bounds, half, n - 1)
        starter(spark, landing, checkpoint, target)
    return target


def movement_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Replay the ledger through the stream and publish the merged silver table."""
    target = _replay(spark, root, "stock_movements", "recorded_at", start_movement_stream)
    return write_overwrite(
        read_movement_table(spark, target), warehouse_root(spark, root), "silver", "streamed_movements"
    )


def clickstream_session_stream(spark: SparkSession, root: str) -> DataFrame:
    target = _replay(spark, root, "page_events", "recorded_at", start_session_stream)
    return read_session_table(spark, target)


def listing_activity_stream(spark: SparkSession, root: str) -> DataFrame:
    target = _replay(spark, root, "listing_events", "recorded_at", start_activity_stream)
    return read_activity_table(spark, target)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB): the batch meaning of each stream's final table
# --------------------------------------------------------------------------

def _stream_sql() -> tuple[str, str, str]:
    from storeloom.plans.gold import WEB_SESSIONS_SQL
    from storeloom.plans.silver import SILVER_INVENTORY_MOVEMENTS_SQL

    movements = f"""
WITH m AS ({SILVER_INVENTORY_MOVEMENTS_SQL}),
r AS (SELECT upper(trim(node_type)) AS node_type, movement_id, min(recorded_at) AS recorded_at
      FROM stock_movements GROUP BY 1, 2)
SELECT m.node_type, m.movement_id, node_id, sku, movement_class, quantity_delta, movement_ts, r.recorded_at,
       CAST(floor((epoch_us(r.recorded_at) - epoch_us(movement_ts)) / 1000000) AS BIGINT) AS arrival_delay_seconds
FROM m JOIN r USING (node_type, movement_id)
"""
    activity = """
WITH e AS (
    SELECT DISTINCT event_id, listing_id, upper(trim(event_type_code)) AS event_type, event_ts FROM listing_events
    WHERE (epoch_us(recorded_at) - epoch_us(event_ts)) <= CAST(172800000000 AS BIGINT)
)
SELECT date_trunc('hour', event_ts AT TIME ZONE 'UTC') AS window_start, event_type, count(*) AS events,
       count(DISTINCT listing_id) AS listings
FROM e GROUP BY 1, 2
"""
    return movements, WEB_SESSIONS_SQL, activity


MOVEMENT_STREAM_FINAL_SQL, SESSION_STREAM_FINAL_SQL, LISTING_ACTIVITY_FINAL_SQL = _stream_sql()
