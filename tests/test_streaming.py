"""Streams equal their batch results, however files arrive and are grouped into batches."""

import os

import pytest
from pyspark.sql import functions as F

from compare import normalise
from storeloom.functions.columns import whole_seconds
from storeloom.plans import silver as S
from storeloom.plans.gold import Star
from storeloom.session import use_utc
from storeloom.sources.tables import read_table
from storeloom.streaming import ingest


def _same(a, b):
    assert normalise(tuple(r) for r in a.collect()) == normalise(tuple(r) for r in b.collect())


def _movements(star):
    first = star.src.stock_movements.groupBy(F.upper(F.trim("node_type")).alias("node_type"), "movement_id").agg(
        F.min("recorded_at").alias("recorded_at")
    )
    rows = S.classify_movements(star.src.stock_movements).drop("recorded_at").join(first, ["node_type", "movement_id"])
    delay = whole_seconds("movement_ts", "recorded_at").alias("arrival_delay_seconds")
    return rows.select(*ingest.MOVEMENT_STREAM_COLUMNS[:-1], delay)


STREAMS = {
    "stock_movements": (ingest.start_movement_stream, ingest.read_movement_table, _movements),
    "page_events": (ingest.start_session_stream, ingest.read_session_table, lambda star: star.fact_web_session()),
    "listing_events": (
        ingest.start_activity_stream,
        ingest.read_activity_table,
        lambda star: ingest.activity_batch(star.src.listing_events),
    ),
}


@pytest.mark.parametrize("table", STREAMS)
def test_files_out_of_order_one_per_batch_with_a_restart(spark, tmp_path, table):
    """Twelve files in no order of arrival time, each a batch of its own; the stream stops half way."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    use_utc(spark)
    start, read, batch = STREAMS[table]
    landing, checkpoint, target = (str(tmp_path / name) for name in ("landing", "checkpoint", "silver"))
    rows = read_table(spark, root, table)
    part = F.pmod(F.xxhash64("recorded_at"), F.lit(2))
    for half in (1, 0):
        rows.where(part == half).repartition(6).write.mode("append").parquet(landing)
        start(spark, landing, checkpoint, target, files_per_batch=1)
    _same(read(spark, target), batch(Star(spark, root)))


def test_replayed_tables_equal_batch(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    star = Star(spark, root)
    _same(ingest.movement_stream_ingest(spark, root), _movements(star))
    _same(ingest.clickstream_session_stream(spark, root), star.fact_web_session())
    _same(ingest.listing_activity_stream(spark, root), ingest.activity_batch(star.src.listing_events))
