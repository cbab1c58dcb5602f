"""Time-window links between channels: web orders to prior sessions, and
unreferenced stock picks to the web orders they probably served.

Both are range joins on an equality key (customer or SKU) plus a time
window.  ``time_window_join`` buckets time, so a busy customer or a
best-selling SKU is spread over many (key, bucket) partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.functions.calendar import phase
from storeloom.functions.columns import SCORE_TYPE, norm_code, whole_seconds
from storeloom.operators.joins import time_window_join
from storeloom.operators.windows import nearest_in_group
from storeloom.plans import silver as S
from storeloom.session import use_utc
from storeloom.sources.tables import Sources

ATTRIBUTION_WINDOW_SECONDS = 120 * 60
PICK_MATCH_WINDOW_SECONDS = 24 * 3600
DEFAULT_CAMPAIGN_TAG = "aug_mega_sale"
ATTRIBUTION_CONFIDENCE = "0.85"


def web_sessions(page_events: DataFrame) -> DataFrame:
    """Session start, customer and first campaign tag; repeats cannot change min-type aggregates."""
    first = F.struct("event_ts", "event_id")
    return page_events.groupBy("session_id").agg(
        F.min("event_ts").alias("session_start"),
        F.min("customer_id").alias("customer_id"),
        F.min_by(F.trim("utm_campaign"), F.when(F.col("utm_campaign").isNotNull(), first)).alias(
            "utm_campaign"
        ),
    )


def known_customer_orders(web_orders: DataFrame) -> DataFrame:
    return web_orders.where(
        F.col("customer_id").isNotNull() & (F.col("customer_id") != S.GUEST_CUSTOMER_ID)
    ).select(norm_code("order_number").alias("order_number"), "customer_id", "placed_ts")


def sessions_before_orders(orders: DataFrame, sessions: DataFrame, window_seconds: int) -> DataFrame:
    """(order, session) pairs of one customer with placed - window <= session_start <= placed."""
    return time_window_join(
        orders,
        sessions.where(F.col("customer_id").isNotNull()),
        ["customer_id"],
        "placed_ts",
        "session_start",
        before_seconds=window_seconds,
        after_seconds=0,
    )


def last_touch(web_orders: DataFrame, page_events: DataFrame, window_seconds: int = ATTRIBUTION_WINDOW_SECONDS) -> DataFrame:
    """Each known-customer order's latest session within the window (ties: smallest session id)."""
    pairs = sessions_before_orders(known_customer_orders(web_orders), web_sessions(page_events), window_seconds)
    best = pairs.groupBy("order_number").agg(
        F.min_by(
            F.struct("session_id", "utm_campaign", "session_start", "placed_ts"),
            F.struct(-F.unix_micros("session_start"), F.col("session_id")),
        ).alias("_b")
    )
    return best.select(
        "order_number",
        F.col("_b.session_id").alias("session_id"),
        F.col("_b.utm_campaign").alias("utm_campaign"),
        whole_seconds(F.col("_b.session_start"), F.col("_b.placed_ts")).alias("lag_seconds"),
    )


def attribute_campaign(
    web_orders: DataFrame,
    page_events: DataFrame,
    tag: str = DEFAULT_CAMPAIGN_TAG,
    window_seconds: int = ATTRIBUTION_WINDOW_SECONDS,
    campaign_start: dt.date | None = None,
    campaign_end: dt.date | None = None,
) -> DataFrame:
    """Campaign-period orders without a promo code, attributed when a tagged session preceded them."""
    p = phase("CAMPAIGN")
    start, end = campaign_start or p.start, campaign_end or p.end
    scope = web_orders.where(
        F.to_date("placed_ts").between(F.lit(start), F.lit(end))
        & F.coalesce(F.trim("promo_code") == "", F.lit(True))
    ).select(norm_code("order_number").alias("order_number"), "customer_id", "placed_ts")
    tagged = web_sessions(page_events).where(
        F.lower(F.col("utm_campaign")) == F.lit(tag.strip().lower())
    )
    eligible = scope.where(
        F.col("customer_id").isNotNull() & (F.col("customer_id") != S.GUEST_CUSTOMER_ID)
    )
    hits = sessions_before_orders(eligible, tagged, window_seconds).select("order_number").distinct()
    attributed = F.col("_hit").isNotNull()
    return (
        scope.join(hits.withColumn("_hit", F.lit(True)), "order_number", "left")
        .select(
            "order_number",
            F.when(attributed, F.lit("ATTRIBUTED"))
            .otherwise(F.lit("UNATTRIBUTED"))
            .alias("attribution_status"),
            F.when(attributed, F.lit(ATTRIBUTION_CONFIDENCE).cast(SCORE_TYPE)).alias(
                "attribution_confidence"
            ),
            F.when(attributed, F.lit("INFERRED")).alias("metric_certainty_level"),
        )
    )


def nearest_order_for_picks(
    movements: DataFrame, web_orders: DataFrame, window_seconds: int = PICK_MATCH_WINDOW_SECONDS
) -> DataFrame:
    """For each pick without an order reference, the nearest web order with the same SKU."""
    picks = (
        S.classify_movements(movements)
        .where(F.col("anomaly_reason_code") == "INVENTORY_MOVEMENT_NO_ORDER_REF")
        .select("node_type", "movement_id", "sku", norm_code("sku").alias("_sku"), "movement_ts")
    )
    order_skus = (
        web_orders.select(
            norm_code("order_number").alias("order_number"),
            "placed_ts",
            F.explode("lines").alias("_l"),
        )
        .select("order_number", "placed_ts", norm_code(F.col("_l.sku")).alias("_sku"))
        .where(F.col("_sku").isNotNull())
    )
    out = nearest_in_group(picks, order_skus, ["_sku"], "movement_ts", "placed_ts", "order_number", window_seconds)
    signed = F.unix_micros("placed_ts") - F.unix_micros("movement_ts")
    return out.select(
        "node_type",
        "movement_id",
        "sku",
        "movement_ts",
        F.col("order_number").alias("nearest_order_number"),
        (signed / F.lit(1_000_000)).cast("long").alias("gap_seconds"),
        F.lit("PROBABLE_MISSING_REF").alias("b_classification"),
    )


def attribution_bridge(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    s = Sources(spark, root)
    return last_touch(s.web_orders, s.page_events)


def campaign_attribution(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    s = Sources(spark, root)
    return attribute_campaign(s.web_orders, s.page_events)


def unreferenced_pick_candidates(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    s = Sources(spark, root)
    return nearest_order_for_picks(s.stock_movements, s.web_orders)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables
# --------------------------------------------------------------------------

_SESSIONS_CTE = """
s AS (
    SELECT session_id, min(event_ts) AS session_start, min(customer_id) AS customer_id,
           trim(arg_min(utm_campaign, (event_ts, event_id)) FILTER (WHERE utm_campaign IS NOT NULL)) AS utm_campaign
    FROM page_events GROUP BY session_id
)"""

LAST_TOUCH_ATTRIBUTION_SQL = f"""
WITH {_SESSIONS_CTE},
o AS (
    SELECT upper(trim(order_number)) AS order_number, customer_id, placed_ts FROM web_orders
    WHERE customer_id IS NOT NULL AND customer_id <> 9999
),
p AS (
    SELECT o.order_number, s.session_id, s.utm_campaign, s.session_start, o.placed_ts,
           row_number() OVER (PARTITION BY o.order_number ORDER BY s.session_start DESC, s.session_id) AS rn
    FROM o JOIN s ON s.customer_id = o.customer_id
     AND s.session_start BETWEEN o.placed_ts - INTERVAL 120 MINUTE AND o.placed_ts
)
SELECT order_number, session_id, utm_campaign,
       CAST(floor((epoch_us(placed_ts) - epoch_us(session_start)) / 1000000) AS BIGINT) AS lag_seconds
FROM p WHERE rn = 1
"""

CAMPAIGN_ATTRIBUTION_SQL = f"""
WITH {_SESSIONS_CTE},
o AS (
    SELECT upper(trim(order_number)) AS order_number, customer_id, placed_ts FROM web_orders
    WHERE CAST(placed_ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-08-08' AND DATE '2024-08-28'
      AND coalesce(trim(promo_code), '') = ''
),
a AS (
    SELECT o.*, EXISTS (
        SELECT 1 FROM s WHERE s.customer_id = o.customer_id AND lower(s.utm_campaign) = 'aug_mega_sale'
          AND s.session_start BETWEEN o.placed_ts - INTERVAL 120 MINUTE AND o.placed_ts
    ) AND o.customer_id IS NOT NULL AND o.customer_id <> 9999 AS hit
    FROM o
)
SELECT order_number, CASE WHEN hit THEN 'ATTRIBUTED' ELSE 'UNATTRIBUTED' END AS attribution_status,
       CASE WHEN hit THEN CAST(0.85 AS DECIMAL(9,6)) END AS attribution_confidence,
       CASE WHEN hit THEN 'INFERRED' END AS metric_certainty_level
FROM a
"""

UNREFERENCED_PICKS_SQL = """
WITH m AS (
    SELECT DISTINCT upper(trim(node_type)) AS node_type, movement_id, sku, movement_type, reference_number, movement_ts
    FROM stock_movements
),
picks AS (
    SELECT node_type, movement_id, sku, movement_ts FROM m
    WHERE upper(trim(movement_type)) IN ('SALE_PICK', 'PICK') AND coalesce(trim(reference_number), '') = ''
),
ol AS (
    SELECT DISTINCT upper(trim(order_number)) AS order_number, placed_ts, upper(trim(l.sku)) AS sku
    FROM (SELECT order_number, placed_ts, unnest(lines) AS l FROM web_orders)
),
c AS (
    SELECT p.node_type, p.movement_id, ol.order_number, ol.placed_ts,
           row_number() OVER (PARTITION BY p.node_type, p.movement_id
                              ORDER BY abs((epoch_us(ol.placed_ts) - epoch_us(p.movement_ts))), ol.placed_ts, ol.order_number) AS rn
    FROM picks p JOIN ol ON ol.sku = upper(trim(p.sku))
     AND ol.placed_ts BETWEEN p.movement_ts - INTERVAL 24 HOUR AND p.movement_ts + INTERVAL 24 HOUR
)
SELECT p.node_type, p.movement_id, p.sku, p.movement_ts, c.order_number AS nearest_order_number,
       CAST(trunc((epoch_us(c.placed_ts) - epoch_us(p.movement_ts)) / 1000000) AS BIGINT) AS gap_seconds,
       'PROBABLE_MISSING_REF' AS b_classification
FROM picks p LEFT JOIN c ON c.node_type = p.node_type AND c.movement_id = p.movement_id AND c.rn = 1
"""
