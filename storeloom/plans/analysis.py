"""Analyses across channels: customer cohorts, sales by product hierarchy, abandoned carts against
stock, and stock estimated between counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeloom.functions.columns import MONEY_TYPE, norm_code
from storeloom.plans import silver as S
from storeloom.plans.gold import CART_TYPES, ECOMMERCE_ORDER_LINES_SQL, STORE_SALE_LINES_SQL, Star, distinct_hits
from storeloom.plans.identity import resolve_identity_frame

HIERARCHY = ("department", "category", "subcategory")


def cohort_retention(shoppers: DataFrame, entities: DataFrame, silver_orders: DataFrame, silver_till: DataFrame) -> DataFrame:
    """Per month in which persons first bought, how many of them bought again n months later.

    Purchases shrink to distinct (customer or card, month) before they meet the persons.
    """
    people = shoppers.join(entities.select("record_id", "entity_id"), "record_id")
    ids = people.select("entity_id", F.concat(F.lit("C"), F.col("customer_id").cast("string")).alias("buyer")).where(
        F.col("customer_id") != S.GUEST_CUSTOMER_ID
    )
    card = norm_code("loyalty_card_number")
    cards = people.where(card != "").select("entity_id", F.concat(F.lit("L"), card).alias("buyer"))
    web = silver_orders.where(~F.col("status").eqNullSafe("CANCELLED")).select(
        F.concat(F.lit("C"), F.col("customer_id").cast("string")).alias("buyer"), F.trunc("placed_ts", "month").alias("month")
    )
    store = silver_till.where(F.col("status") == "COMPLETED").select(
        F.concat(F.lit("L"), card).alias("buyer"), F.trunc("txn_ts", "month").alias("month")
    )
    active = (
        web.unionByName(store)
        .dropna()
        .distinct()
        .join(ids.unionByName(cards).distinct(), "buyer")
        .select("entity_id", "month")
        .distinct()
    )
    # A person has one row per month here, so the window stays small for any buyer.
    first = F.min("month").over(Window.partitionBy("entity_id"))
    counts = (
        active.withColumn("cohort_month", first)
        .withColumn("months_later", F.round(F.months_between("month", "cohort_month")).cast("int"))
        .groupBy("cohort_month", "months_later")
        .agg(F.count("*").alias("buyers"))
    )
    # In month 0 the whole cohort bought.
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_later", size.alias("cohort_size"), "buyers")


def sales_by_hierarchy(web_lines: DataFrame, store_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Web and store revenue and units per subcategory, category and department, and in total.

    Lines are summed per SKU first, so the product join and the rollup see one row per SKU and channel.
    """
    zero = F.lit(0).cast(MONEY_TYPE)
    sold = F.when(~F.col("status").eqNullSafe("CANCELLED"), F.col("quantity"))
    web = web_lines.groupBy("sku").agg(F.sum("confirmed_revenue_excl_tax").alias("web"), F.sum(sold).alias("units"))
    store = store_lines.groupBy("sku").agg(F.sum("net_amount").alias("store"), F.sum("quantity").alias("units"))
    levels = products.groupBy("sku").agg(F.lit(True).alias("_known"), *[F.min(c).alias(c) for c in HIERARCHY])
    lines = web.unionByName(store, allowMissingColumns=True).join(levels, "sku", "left")
    named = lines.select(
        "web", "store", "units", *[F.when(F.col("_known"), F.col(c)).otherwise("UNKNOWN").alias(c) for c in HIERARCHY]
    )
    sums = [
        F.coalesce(F.sum("web"), zero).cast(MONEY_TYPE).alias("web_revenue"),
        F.coalesce(F.sum("store"), zero).cast(MONEY_TYPE).alias("store_revenue"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
    ]
    # grouping_id has one bit for each name that a subtotal leaves out: 0, 1, 3 and 7.
    level = F.lit(3) - F.bit_count(F.grouping_id())
    parts = named.rollup(*HIERARCHY).agg(level.cast("int").alias("level"), *sums).where("level > 0")
    total = named.agg(F.lit(0).alias("level"), *[F.lit(None).cast("string").alias(c) for c in HIERARCHY], *sums)
    return parts.unionByName(total).select("level", *HIERARCHY, "web_revenue", "store_revenue", "units")


def carts_by_stock(page_events: DataFrame, sessions: DataFrame, silver_warehouse: DataFrame) -> DataFrame:
    """Carted products and abandoned ones by whether the retailer had stock that day."""
    carted = (
        distinct_hits(page_events)
        .where(F.col("event_type").isin(*CART_TYPES) & F.col("sku").isNotNull())
        .select("session_id", norm_code("sku").alias("sku"), F.to_date("event_ts").alias("day"))
        .distinct()
    )
    stock = silver_warehouse.groupBy(norm_code("sku").alias("sku"), F.col("snapshot_date").alias("day")).agg(
        F.sum(F.coalesce("core_atp_qty", F.lit(0))).alias("available")
    )
    state = F.when(F.col("available") > 0, "IN_STOCK").when(F.col("available").isNotNull(), "OUT_OF_STOCK").otherwise("UNKNOWN")
    return (
        carted.join(sessions.select("session_id", "cart_abandoned"), "session_id")
        .join(stock, ["sku", "day"], "left")
        .groupBy(state.alias("stock_state"))
        .agg(F.count("*").alias("carted"), F.count(F.when(F.col("cart_abandoned"), 1)).alias("abandoned"))
        .withColumn("metric_certainty_level", F.lit("INFERRED"))
    )


def interpolate_store_stock(snapshots: DataFrame) -> DataFrame:
    """Stock of uncounted store days on the straight line between the counts around them.

    After the last count of a series, its quantities stand.
    """
    series = Window.partitionBy("node_id", "sku").orderBy("snapshot_date")
    counts = S.present_store_days(snapshots).select(
        "*",
        F.lead("snapshot_date").over(series).isNull().alias("_last"),
        F.lead("physical_qty").over(series).alias("_physical"),
        F.lead("sellable_qty").over(series).alias("_sellable"),
    )
    gaps = counts.where(F.datediff("_next", "snapshot_date") > 1).select(
        "*", F.explode(F.sequence(F.date_add("snapshot_date", 1), F.date_sub("_next", 1))).alias("day")
    )
    d, g = F.datediff("day", "snapshot_date"), F.datediff("_next", "snapshot_date")

    def estimate(before: str, after: str) -> Column:
        # Whole numbers throughout, so halves round up exactly; no count is negative.
        twice = 2 * (F.col(before) * (g - d) + F.col(after) * d)
        line = ((twice + g - F.pmod(twice + g, 2 * g)) / (2 * g)).cast("long")
        return F.when(F.col("_last"), F.col(before)).otherwise(line)

    return gaps.select(
        "node_id",
        "sku",
        F.col("day").alias("snapshot_date"),
        estimate("physical_qty", "_physical").alias("physical_qty"),
        estimate("sellable_qty", "_sellable").alias("sellable_qty"),
        F.when(F.col("_last"), "LAST_KNOWN").otherwise("INTERPOLATED").alias("method"),
        F.lit("INFERRED").alias("metric_certainty_level"),
    )


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    shoppers = star.src.shoppers
    return cohort_retention(shoppers, resolve_identity_frame(shoppers), star.silver_web_orders(), star.silver_till())


def sales_hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return sales_by_hierarchy(star.fact_ecommerce_order_line(), star.fact_store_sale_line(), star.dim_product())


def abandonment_by_stock(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return carts_by_stock(star.src.page_events, star.fact_web_session(), star.silver_warehouse_snapshots())


def store_stock_interpolated(spark: SparkSession, root: str) -> DataFrame:
    return interpolate_store_stock(Star(spark, root).src.stock_snapshots)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables
# --------------------------------------------------------------------------

SALES_HIERARCHY_SQL = f"""
WITH l AS (
    SELECT sku, confirmed_revenue_excl_tax AS w, 0 AS s, CASE WHEN status IS DISTINCT FROM 'CANCELLED' THEN quantity END AS q
    FROM ({ECOMMERCE_ORDER_LINES_SQL})
    UNION ALL SELECT sku, 0, net_amount, quantity FROM ({STORE_SALE_LINES_SQL})
),
p AS (
    SELECT upper(trim(sku)) AS sku, min(trim(department)) AS a, min(trim(category)) AS b, min(trim(subcategory)) AS c
    FROM catalogue GROUP BY 1
),
n AS (
    SELECT w, s, q, CASE WHEN p.sku IS NULL THEN 'UNKNOWN' ELSE a END AS a, CASE WHEN p.sku IS NULL THEN 'UNKNOWN' ELSE b END AS b,
           CASE WHEN p.sku IS NULL THEN 'UNKNOWN' ELSE c END AS c
    FROM l LEFT JOIN p USING (sku)
)
SELECT 3 AS level, a AS department, b AS category, c AS subcategory, coalesce(sum(w), 0) AS web_revenue,
       coalesce(sum(s), 0) AS store_revenue, coalesce(sum(q), 0) AS units FROM n GROUP BY a, b, c
UNION ALL SELECT 2, a, b, NULL, coalesce(sum(w), 0), coalesce(sum(s), 0), coalesce(sum(q), 0) FROM n GROUP BY a, b
UNION ALL SELECT 1, a, NULL, NULL, coalesce(sum(w), 0), coalesce(sum(s), 0), coalesce(sum(q), 0) FROM n GROUP BY a
UNION ALL SELECT 0, NULL, NULL, NULL, coalesce(sum(w), 0), coalesce(sum(s), 0), coalesce(sum(q), 0) FROM n
"""

CARTS_BY_STOCK_SQL = f"""
WITH h AS (SELECT DISTINCT event_id, session_id, sku, event_ts, upper(trim(event_type_code)) AS t FROM page_events),
bought AS (
    SELECT DISTINCT session_id FROM h WHERE t IN ('CHECKOUT_COMPLETE', 'PURCHASE', 'ORDER_CONFIRMED', 'ORDER_PLACED')
),
c AS (
    SELECT DISTINCT session_id, upper(trim(sku)) AS sku, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS d
    FROM h WHERE sku IS NOT NULL AND t IN ('ADD_TO_CART', 'CART_ADD', 'ADD_CART')
),
s AS (
    SELECT upper(trim(sku)) AS sku, snapshot_date AS d, sum(coalesce(core_atp_qty, 0)) AS q
    FROM ({S.SILVER_WAREHOUSE_SNAPSHOTS_SQL}) GROUP BY 1, 2
)
SELECT CASE WHEN q IS NULL THEN 'UNKNOWN' WHEN q > 0 THEN 'IN_STOCK' ELSE 'OUT_OF_STOCK' END AS stock_state,
       count(*) AS carted, count(*) FILTER (WHERE session_id NOT IN (SELECT session_id FROM bought)) AS abandoned,
       'INFERRED' AS metric_certainty_level
FROM c LEFT JOIN s USING (sku, d) GROUP BY 1
"""

INTERPOLATED_STOCK_SQL = f"""
WITH s AS ({S.SILVER_STORE_SNAPSHOTS_SQL}),
m AS (
    SELECT s.node_id, s.sku, s.snapshot_date AS d,
           (SELECT max(p.snapshot_date) FROM s p WHERE p.node_id = s.node_id AND p.sku = s.sku AND NOT p.is_reconstructed
                AND p.snapshot_date < s.snapshot_date) AS d0,
           (SELECT min(p.snapshot_date) FROM s p WHERE p.node_id = s.node_id AND p.sku = s.sku AND NOT p.is_reconstructed
                AND p.snapshot_date > s.snapshot_date) AS d1
    FROM s WHERE is_reconstructed
)
SELECT m.node_id, m.sku, m.d AS snapshot_date,
       CASE WHEN d1 IS NULL THEN a.physical_qty
            ELSE (2 * (a.physical_qty * (d1 - d) + b.physical_qty * (d - d0)) + (d1 - d0)) // (2 * (d1 - d0)) END AS physical_qty,
       CASE WHEN d1 IS NULL THEN a.sellable_qty
            ELSE (2 * (a.sellable_qty * (d1 - d) + b.sellable_qty * (d - d0)) + (d1 - d0)) // (2 * (d1 - d0)) END AS sellable_qty,
       CASE WHEN d1 IS NULL THEN 'LAST_KNOWN' ELSE 'INTERPOLATED' END AS method, 'INFERRED' AS metric_certainty_level
FROM m JOIN s a ON a.node_id = m.node_id AND a.sku = m.sku AND a.snapshot_date = d0
LEFT JOIN s b ON b.node_id = m.node_id AND b.sku = m.sku AND b.snapshot_date = d1
"""
