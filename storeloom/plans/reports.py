"""Reports over the silver and gold layers: anomaly counts and repairs, silver
quality, revenue reconciliation, campaign lift, the shopping funnel,
stock movers and approximate clickstream and delivery statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeloom.functions.calendar import phase, phase_of
from storeloom.functions.columns import MONEY_TYPE, has_code, hours_between, money, norm_code
from storeloom.plans import silver as S
from storeloom.plans.aftersales import (
    COMPLAINT_FACT_SQL,
    REVIEW_FACT_SQL,
    SKU_CONFLICTS_SQL,
    canonical_cases,
    flag_sku_conflicts,
    unverify_early_reviews,
)
from storeloom.plans.analysis import interpolate_store_stock
from storeloom.plans.attribution import CAMPAIGN_ATTRIBUTION_SQL, attribute_campaign
from storeloom.plans.gold import Star, build_fact_web_page_event
from storeloom.plans.identity import NORMALISED_CONTACTS_SQL, merge_keys
from storeloom.plans.marketplace import classify_catalogue_match, trust_of_sellers
from storeloom.plans.sqlparts import EC_LINES_CTE as _EC, STORE_LINES_CTE as _ST, phase as _phase

# The 24 anomaly rules: rule id, reason code, in report order.
ANOMALY_RULES = (
    ("A1", "CANCELLED_ORDER_IN_REVENUE"),
    ("A2", "PAYMENT_CAPTURED_AFTER_CANCELLATION"),
    ("A3", "TAX_SHIPPING_INCLUSION_MISMATCH"),
    ("A4", "CLASSIFIED_SOLD_AS_CONFIRMED_REVENUE"),
    ("A5", "ATP_MISMATCH_WEBSITE_VS_WAREHOUSE"),
    ("A6", "NEGATIVE_ATP"),
    ("A7", "RETURNED_STOCK_COUNTED_BEFORE_INSPECTION"),
    ("A8", "MISSING_INVENTORY_SNAPSHOT_DAY"),
    ("A9", "SKU_MAPPED_TO_DIFFERENT_PRODUCTS"),
    ("A10", "OPEN_BOX_SOLD_AS_NEW"),
    ("A11", "PLACEHOLDER_CUSTOMER_ID_COLLISION"),
    ("A12", "LISTING_SOLD_THEN_RELISTED"),
    ("A13", "COORDINATED_FAKE_LISTING_RING"),
    ("A14", "DELIVERED_BEFORE_SHIPPED"),
    ("A15", "REVIEW_BEFORE_DELIVERY"),
    ("A16", "DUPLICATE_COMPLAINT_CASE"),
    ("B1", "CAMPAIGN_ATTRIBUTION_AMBIGUOUS"),
    ("B2", "PARTIAL_REFUND_PERIOD_AMBIGUOUS"),
    ("B3", "INVENTORY_MOVEMENT_NO_ORDER_REF"),
    ("B4", "CLASSIFIED_PRODUCT_IDENTITY_AMBIGUOUS"),
    ("B5", "CROSS_CHANNEL_IDENTITY_AMBIGUOUS"),
    ("B6", "ESTIMATED_CLASSIFIED_GMV"),
    ("B7", "BOPIS_PICKUP_CONFIRMATION_MISSING"),
    ("B8", "SELLER_TRUST_SCORE_DESIGN_AMBIGUOUS"),
)

FUNNEL_STAGES = ("BROWSE", "PRODUCT", "CART", "CHECKOUT", "PURCHASE")


# --------------------------------------------------------------------------
# Anomaly counts and repairs
# --------------------------------------------------------------------------


def flagged_silver_tables(star: Star) -> dict[str, DataFrame]:
    """Silver outputs carrying reason codes, each with (anomaly_reason_code, resolved_codes)."""
    src = star.src

    def judged(df: DataFrame, code: str) -> DataFrame:
        """Rows that are ambiguous by nature and carry a chosen reading."""
        return df.select(F.lit(code).alias("anomaly_reason_code"), F.lit(True).alias("resolution_applied"))

    def repaired(df: DataFrame) -> DataFrame:
        return df.withColumn("resolution_applied", F.col("resolution_method").isNotNull())

    merged = merge_keys(src.shoppers).select("record_id").distinct()
    deliveries = star.silver_deliveries()
    movements = star.silver_movements().withColumn(
        "resolution_applied", F.col("b_classification").isNotNull()
    )
    tables = {
        "web_orders": star.silver_web_orders(),
        "till_transactions": star.silver_till(),
        "payments": star.silver_payments(),
        "deliveries": deliveries,
        "store_snapshots": star.silver_store_snapshots(),
        "warehouse_snapshots": star.silver_warehouse_snapshots(),
        "inventory_movements": movements,
        "returns": star.silver_returns(),
        "listings": star.silver_listings(),
        "listing_events": star.silver_listing_events(),
        "sku_conflicts": repaired(flag_sku_conflicts(src.marketplace_offers, src.catalogue)),
        "reviews": repaired(unverify_early_reviews(src.reviews, deliveries)),
        "cases": repaired(canonical_cases(src.support_cases)),
        "campaign_attribution": judged(
            attribute_campaign(src.web_orders, src.page_events), "CAMPAIGN_ATTRIBUTION_AMBIGUOUS"
        ),
        "catalogue_match": judged(
            classify_catalogue_match(src.listings, src.catalogue), "CLASSIFIED_PRODUCT_IDENTITY_AMBIGUOUS"
        ),
        "identity_merge": judged(merged, "CROSS_CHANNEL_IDENTITY_AMBIGUOUS"),
        "seller_trust": judged(trust_of_sellers(src), "SELLER_TRUST_SCORE_DESIGN_AMBIGUOUS"),
    }
    codes = F.split("anomaly_reason_code", ",")
    return {
        k: v.select(
            "anomaly_reason_code",
            "resolved_codes" if "resolved_codes" in v.columns else F.when(F.col("resolution_applied"), codes).alias("resolved_codes"),
        )
        for k, v in tables.items()
    }


def code_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(reason_code, flagged, resolved) summed over tables: one pass and one explode per table."""
    parts = []
    for df in tables.values():
        parts.append(
            df.where(F.col("anomaly_reason_code").isNotNull()).select(
                F.explode(F.array_distinct(F.split("anomaly_reason_code", ","))).alias("reason_code"),
                "resolved_codes",
            ).select("reason_code", F.expr("array_contains(resolved_codes, reason_code)").alias("resolved"))
        )
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    return allc.groupBy("reason_code").agg(
        F.count("*").alias("flagged"), F.count(F.when(F.col("resolved"), 1)).alias("resolved")
    )


def rules_frame(spark: SparkSession) -> DataFrame:
    rows = [
        (i, rid, code, "DEFECT" if rid.startswith("A") else "AMBIGUOUS")
        for i, (rid, code) in enumerate(ANOMALY_RULES)
    ]
    return spark.createDataFrame(rows, "rule_order int, anomaly_code string, reason_code string, category string")


def anomaly_summary(star: Star) -> DataFrame:
    counts = code_counts(flagged_silver_tables(star))
    rules = F.broadcast(rules_frame(star.spark))
    return (
        rules.join(counts, "reason_code", "left")
        .select(
            "rule_order",
            "anomaly_code",
            "reason_code",
            "category",
            F.coalesce("flagged", F.lit(0).cast("long")).alias("total_flagged"),
            F.coalesce("resolved", F.lit(0).cast("long")).alias("successfully_resolved"),
        )
        .orderBy("rule_order")
    )


def anomaly_discovery_summary(spark: SparkSession, root: str) -> DataFrame:
    s = anomaly_summary(Star(spark, root))
    return s.select(
        "anomaly_code", "reason_code", "category", F.col("total_flagged").alias("affected_rows")
    )


def anomaly_resolution_summary(spark: SparkSession, root: str) -> DataFrame:
    return anomaly_summary(Star(spark, root)).drop("rule_order")


# --------------------------------------------------------------------------
# Silver quality report
# --------------------------------------------------------------------------


def silver_quality_report(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    silver = {
        "ec_orders": star.silver_web_orders(),
        "pos_transactions": star.silver_till(),
        "returns": star.silver_returns(),
        "store_snapshots": star.silver_store_snapshots().withColumn(
            "data_quality_status", F.lit(None).cast("string")
        ),
    }
    dist = []
    parity = []
    sources = {
        "ec_orders": star.src.web_orders,
        "pos_transactions": star.src.till_transactions,
        "returns": star.src.return_cases,
        "store_snapshots": star.src.stock_snapshots.where(norm_code("node_type") == "STORE").distinct(),
    }
    for name, df in silver.items():
        codes = F.when(
            F.col("anomaly_reason_code").isNotNull(), F.split("anomaly_reason_code", ",")
        ).otherwise(F.array(F.coalesce("data_quality_status", F.lit("CLEAN"))))
        dist.append(
            df.select(F.explode(codes).alias("m"))
            .groupBy(F.trim("m").alias("metric_name"))
            .agg(F.count("*").cast("string").alias("metric_value"))
            .select(
                F.lit("ANOMALY_DISTRIBUTION").alias("check_type"),
                F.lit(name).alias("table_name"),
                "metric_name",
                "metric_value",
            )
        )
        counted = df.where(~F.col("is_reconstructed")) if "is_reconstructed" in df.columns else df
        n_silver = counted.agg(F.count("*").alias("ns"))
        n_source = sources[name].agg(F.count("*").alias("nb"))
        parity.append(
            n_silver.crossJoin(n_source).select(
                F.lit("LAYER_PARITY").alias("check_type"),
                F.lit(name).alias("table_name"),
                F.lit("ROW_COUNT_MATCH").alias("metric_name"),
                F.concat(
                    F.when(F.col("ns") == F.col("nb"), F.lit("TRUE")).otherwise(F.lit("FALSE")),
                    F.lit(" ("),
                    F.col("ns").cast("string"),
                    F.lit(")"),
                ).alias("metric_value"),
            )
        )
    nulls = []
    for table, col in (
        ("web_orders", "session_id"),
        ("web_orders", "promo_code"),
        ("till_transactions", "loyalty_card_number"),
        ("return_cases", "refund_amount"),
    ):
        nulls.append(
            star.src.table(table).select(
                F.lit("NULL_DISTRIBUTION").alias("check_type"),
                F.lit(table).alias("table_name"),
                F.lit(col).alias("metric_name"),
                F.col(col).isNull().alias("_null"),
            )
        )
    null_rows = nulls[0]
    for n in nulls[1:]:
        null_rows = null_rows.unionByName(n)
    null_rows = null_rows.groupBy("check_type", "table_name", "metric_name").agg(
        F.count(F.when(F.col("_null"), 1)).cast("string").alias("metric_value")
    )
    out = null_rows
    for part in dist + parity:
        out = out.unionByName(part)
    return out.orderBy("check_type", "table_name", "metric_name")


# --------------------------------------------------------------------------
# Revenue reconciliation and campaign lift
# --------------------------------------------------------------------------


def revenue_waterfall_frame(star: Star) -> DataFrame:
    zero = F.lit(0).cast(MONEY_TYPE)
    ec = star.fact_ecommerce_order_line().agg(
        F.coalesce(F.sum("line_subtotal_excl_tax"), zero).alias("ec_gross"),
        F.coalesce(
            F.sum(F.when(F.col("status") == "CANCELLED", F.col("line_subtotal_excl_tax"))), zero
        ).alias("ec_cancelled"),
        F.coalesce(F.sum("confirmed_revenue_excl_tax"), zero).alias("ec_ncr"),
    )
    st = star.fact_store_sale_line().agg(
        F.coalesce(F.sum("gross_amount"), zero).alias("st_gross"),
        F.coalesce(F.sum("discount_amount"), zero).alias("st_disc"),
        F.coalesce(F.sum("net_amount"), zero).alias("st_net"),
    )
    both = ec.crossJoin(st)
    steps = F.array(
        F.struct(F.lit(1).alias("step_order"), F.lit("GROSS_SALE_VALUE").alias("step"), (F.col("ec_gross") + F.col("st_gross")).cast(MONEY_TYPE).alias("amount")),
        F.struct(F.lit(2).alias("step_order"), F.lit("CANCELLED_EC_REVENUE").alias("step"), (-F.col("ec_cancelled")).cast(MONEY_TYPE).alias("amount")),
        F.struct(F.lit(3).alias("step_order"), F.lit("STORE_DISCOUNTS").alias("step"), (-F.col("st_disc")).cast(MONEY_TYPE).alias("amount")),
        F.struct(F.lit(4).alias("step_order"), F.lit("NET_CONFIRMED_REVENUE").alias("step"), (F.col("ec_ncr") + F.col("st_net")).cast(MONEY_TYPE).alias("amount")),
    )
    return both.select(F.explode(steps).alias("s")).select("s.step_order", "s.step", "s.amount")


def revenue_waterfall(spark: SparkSession, root: str) -> DataFrame:
    return revenue_waterfall_frame(Star(spark, root))


def campaign_lift(spark: SparkSession, root: str) -> DataFrame:
    from storeloom.plans.kpis import channel_values

    star = Star(spark, root)
    camp, base = phase("CAMPAIGN"), phase("BASELINE")
    v = channel_values(star, "confirmed_revenue_excl_tax", "net_amount").withColumn(
        "p", phase_of("date_iso")
    )
    agg = v.agg(
        F.coalesce(F.sum(F.when(F.col("p") == "CAMPAIGN", F.col("value"))), F.lit(0)).alias("c"),
        F.coalesce(F.sum(F.when(F.col("p") == "BASELINE", F.col("value"))), F.lit(0)).alias("b"),
    )
    c_rate = F.col("c") / F.lit(camp.days)
    b_rate = F.col("b") / F.lit(base.days)
    return agg.select(
        money(c_rate).alias("campaign_per_day"),
        money(b_rate).alias("baseline_per_day"),
        F.when(
            F.col("b") != 0,
            (c_rate.cast("double") / b_rate.cast("double")) - F.lit(1.0),
        ).alias("lift"),
    )


# --------------------------------------------------------------------------
# Funnel, stock movers, impact of corrections
# --------------------------------------------------------------------------


def journey_funnel(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    steps = build_fact_web_page_event(star.src.page_events)
    per_session = steps.groupBy("session_id").agg(F.max("journey_step").alias("m"))
    counts = per_session.agg(
        *[F.count(F.when(F.col("m") >= i + 1, 1)).alias(f"s{i + 1}") for i in range(len(FUNNEL_STAGES))]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("stage_order"),
                F.lit(name).alias("stage"),
                F.col(f"s{i + 1}").alias("sessions"),
                (F.col(f"s{i}") if i > 0 else F.lit(None).cast("long")).alias("previous_sessions"),
            )
            for i, name in enumerate(FUNNEL_STAGES)
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def top_moving_skus(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` SKUs by movement count; the top-k itself is the report."""
    star = Star(spark, root)
    per_sku = star.silver_movements().groupBy("sku").agg(
        F.count("*").alias("movements"),
        F.coalesce(F.sum(F.when(F.col("quantity_delta") < 0, -F.col("quantity_delta"))), F.lit(0)).alias("units_out"),
        F.coalesce(F.sum(F.when(F.col("quantity_delta") > 0, F.col("quantity_delta"))), F.lit(0)).alias("units_in"),
    )
    best = per_sku.orderBy(F.desc("movements"), F.asc("sku")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("movements"), F.asc("sku"))).cast("int")
    return best.select(rank.alias("rank"), "sku", "movements", "units_out", "units_in")


def anomaly_impact(spark: SparkSession, root: str) -> DataFrame:
    """Claimed against corrected value per reason code, with the certainty of the corrected figure.

    ``claimed_value`` is what the raw data would report, ``corrected_value``
    what the repair reports, and ``rejected_alternative_value`` the figure
    of another repair that was weighed and not applied; it is null where the
    repair has no alternative.
    """
    star = Star(spark, root)
    total = "decimal(38,2)"

    def row(df, code, unit, claimed, corrected, alternative=None, certainty="CONFIRMED"):
        def summed(c):
            return F.coalesce(F.sum(c), F.lit(0)).cast(total)

        flagged = df.where(has_code("anomaly_reason_code", code)) if "anomaly_reason_code" in df.columns else df
        return flagged.agg(
            summed(claimed).alias("claimed_value"),
            summed(corrected).alias("corrected_value"),
            (F.lit(None).cast(total) if alternative is None else summed(alternative)).alias("rejected_alternative_value"),
        ).select(
            F.lit(code).alias("reason_code"),
            F.lit(unit).alias("unit"),
            F.lit(certainty).alias("metric_certainty_level"),
            "claimed_value",
            "corrected_value",
            (F.col("claimed_value") - F.col("corrected_value")).alias("delta"),
            "rejected_alternative_value",
        )

    c, nothing = F.col, F.lit(0)
    web, till, returns = star.silver_web_orders(), star.silver_till(), star.silver_returns()
    # Both channels report cancelled sales under one code.
    cancelled = web.select("anomaly_reason_code", c("subtotal_excl_tax").alias("raw"), c("confirmed_revenue_excl_tax").alias("kept")).unionByName(
        till.select("anomaly_reason_code", c("amount_excl_tax").alias("raw"), c("confirmed_amount_excl_tax").alias("kept"))
    )
    guests = web.where(has_code("anomaly_reason_code", "PLACEHOLDER_CUSTOMER_ID_COLLISION")).groupBy("customer_id").agg(
        F.countDistinct("customer_key").alias("guests")
    )
    warehouse = star.silver_warehouse_snapshots()
    store = star.src.stock_snapshots.where(norm_code("node_type") == "STORE").distinct().where("sellable_qty < 0")
    negative = warehouse.where(has_code("anomaly_reason_code", "NEGATIVE_ATP") & (c("original_atp_qty") < 0)).select(
        c("original_atp_qty").alias("raw")
    ).unionByName(store.select(c("sellable_qty").alias("raw")))
    # The last count stands in for a missing day; a line between two counts was the alternative.
    missing = star.silver_store_snapshots().where("is_reconstructed").select(c("physical_qty").alias("last"), nothing.alias("line")).unionByName(
        interpolate_store_stock(star.src.stock_snapshots).select(nothing.alias("last"), c("physical_qty").alias("line"))
    )
    events = star.silver_listing_events().join(star.src.listings.select("listing_id", "asking_price"), "listing_id", "left")
    declared = events.where(c("event_type") == "SELLER_SOLD")
    rate = F.lit(S.STORE_TAX_RATE).cast("decimal(2,1)")
    parts = [
        row(cancelled, "CANCELLED_ORDER_IN_REVENUE", "MONEY", c("raw"), c("kept")),
        # Alternative: one flat rate for every till, whatever tax it recorded.
        row(till, "TAX_SHIPPING_INCLUSION_MISMATCH", "MONEY", c("total_incl_tax"), c("amount_excl_tax"), money(c("total_incl_tax") / rate)),
        # Alternative: reverse only what was captured strictly after the cancellation.
        row(star.silver_payments(), "PAYMENT_CAPTURED_AFTER_CANCELLATION", "MONEY", c("amount"), nothing, F.when(~c("strictly_after"), c("amount"))),
        # Alternative: leave sales that only the seller declares out of every figure.
        row(declared, "CLASSIFIED_SOLD_AS_CONFIRMED_REVENUE", "MONEY", c("asking_price"), c("estimated_gmv"), nothing, "ESTIMATED"),
        # Alternative: estimate from declared sales alone.
        row(
            events.where(c("estimated_gmv").isNotNull()).drop("anomaly_reason_code"), "ESTIMATED_CLASSIFIED_GMV", "MONEY", c("asking_price"),
            c("estimated_gmv"), F.when(c("event_type") == "SELLER_SOLD", c("estimated_gmv")), "ESTIMATED",
        ),
        row(warehouse, "ATP_MISMATCH_WEBSITE_VS_WAREHOUSE", "UNITS", c("original_atp_qty"), c("atp_qty")),
        # Alternative: read a negative count as one with the wrong sign.
        row(negative, "NEGATIVE_ATP", "UNITS", c("raw"), nothing, -c("raw")),
        row(missing, "MISSING_INVENTORY_SNAPSHOT_DAY", "UNITS", nothing, c("last"), c("line"), "INFERRED"),
        row(returns, "RETURNED_STOCK_COUNTED_BEFORE_INSPECTION", "UNITS", c("original_restocked_qty"), c("restocked_qty")),
        row(returns, "OPEN_BOX_SOLD_AS_NEW", "UNITS", c("original_restocked_qty"), nothing),
        # Alternative: charge the refund to the month of the sale.
        row(returns, "PARTIAL_REFUND_PERIOD_AMBIGUOUS", "MONEY", nothing, c("revenue_impact_return_period"), nothing, "INFERRED"),
        # Alternative: leave guests out of the customer count.
        row(guests, "PLACEHOLDER_CUSTOMER_ID_COLLISION", "CUSTOMERS", F.lit(1), c("guests"), nothing),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Approximate statistics
# --------------------------------------------------------------------------


def approx_daily_visitors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct visitors per UTC day (relative standard deviation ``rsd``)."""
    star = Star(spark, root)
    return (
        star.src.page_events.groupBy(F.to_date("event_ts").alias("visit_date"))
        .agg(
            F.approx_count_distinct("visitor_id", rsd).cast("double").alias("approx_visitors"),
            F.count("*").alias("hits"),
        )
    )


def approx_delivery_hours_quantiles(spark: SparkSession, root: str, accuracy: int = 100_000) -> DataFrame:
    """Per-carrier p50, p90, p99 of pickup-to-delivery hours with a rank error of 1 / ``accuracy``."""
    star = Star(spark, root)
    d = star.silver_deliveries().where(
        F.col("pickup_ts").isNotNull() & F.col("delivered_ts").isNotNull()
    ).withColumn("h", hours_between("pickup_ts", "delivered_ts"))
    q = d.groupBy("carrier_code").agg(
        F.count("*").alias("shipments"),
        F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "carrier_code",
        "shipments",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables
# --------------------------------------------------------------------------


REVENUE_WATERFALL_SQL = f"""
WITH {_EC}, {_ST},
a AS (SELECT coalesce(sum(gross), 0) AS g, coalesce(sum(gross) FILTER (WHERE status = 'CANCELLED'), 0) AS c,
             coalesce(sum(ncr), 0) AS n FROM ec),
b AS (SELECT coalesce(sum(gross), 0) AS g, coalesce(sum(disc), 0) AS d, coalesce(sum(net), 0) AS n FROM store)
SELECT 1 AS step_order, 'GROSS_SALE_VALUE' AS step, CAST(a.g + b.g AS DECIMAL(18,2)) AS amount FROM a, b
UNION ALL SELECT 2, 'CANCELLED_EC_REVENUE', CAST(-a.c AS DECIMAL(18,2)) FROM a
UNION ALL SELECT 3, 'STORE_DISCOUNTS', CAST(-b.d AS DECIMAL(18,2)) FROM b
UNION ALL SELECT 4, 'NET_CONFIRMED_REVENUE', CAST(a.n + b.n AS DECIMAL(18,2)) FROM a, b
"""

CAMPAIGN_LIFT_SQL = f"""
WITH {_EC}, {_ST},
v AS (SELECT date_iso, ncr AS v FROM ec UNION ALL SELECT date_iso, net FROM store),
p AS (SELECT {_phase('date_iso')} AS ph, v FROM v),
a AS (SELECT coalesce(sum(v) FILTER (WHERE ph = 'CAMPAIGN'), 0) AS c,
             coalesce(sum(v) FILTER (WHERE ph = 'BASELINE'), 0) AS b FROM p)
SELECT CAST(round(CAST(c AS DECIMAL(38,10)) / 21, 2) AS DECIMAL(18,2)) AS campaign_per_day,
       CAST(round(CAST(b AS DECIMAL(38,10)) / 213, 2) AS DECIMAL(18,2)) AS baseline_per_day,
       CASE WHEN b <> 0 THEN (CAST(c AS DOUBLE) / 21) / (CAST(b AS DOUBLE) / 213) - 1 END AS lift
FROM a
"""

JOURNEY_FUNNEL_SQL = """
WITH h AS (
    SELECT session_id,
           max(CASE WHEN t IN ('PAGE_VIEW', 'SEARCH', 'CLASSIFIED_VIEW') THEN 1 WHEN t = 'PRODUCT_VIEW' THEN 2
                    WHEN t IN ('ADD_TO_CART', 'CART_ADD', 'ADD_CART') THEN 3
                    WHEN t IN ('CHECKOUT_START', 'CHECKOUT_INIT', 'CHECKOUT_INITIATED') THEN 4
                    WHEN t IN ('CHECKOUT_COMPLETE', 'PURCHASE', 'ORDER_CONFIRMED', 'ORDER_PLACED') THEN 5 END) AS m
    FROM (SELECT session_id, upper(trim(event_type_code)) AS t FROM page_events) GROUP BY session_id
),
st AS (SELECT * FROM (VALUES (1, 'BROWSE'), (2, 'PRODUCT'), (3, 'CART'), (4, 'CHECKOUT'), (5, 'PURCHASE')) v(o, s)),
c AS (SELECT o, s, (SELECT count(*) FROM h WHERE m >= o) AS n FROM st)
SELECT CAST(o AS INTEGER) AS stage_order, s AS stage, n AS sessions, lag(n) OVER (ORDER BY o) AS previous_sessions
FROM c
"""

TOP_MOVING_SKUS_SQL = """
WITH m AS (
    SELECT DISTINCT upper(trim(node_type)) AS node_type, movement_id, sku, movement_type, quantity FROM stock_movements
),
d AS (
    SELECT sku, CASE WHEN upper(trim(movement_type)) IN ('SALE_PICK', 'PICK', 'DAMAGE', 'DMG', 'TRANSFER_OUT', 'XFER_OUT')
                     THEN -quantity
                     WHEN upper(trim(movement_type)) IN ('RECEIPT', 'INBOUND', 'RETURN', 'RTN', 'TRANSFER_IN', 'XFER_IN',
                                                         'ADJUST', 'ADJ') THEN quantity END AS q
    FROM m
),
s AS (
    SELECT sku, count(*) AS movements, coalesce(sum(-q) FILTER (WHERE q < 0), 0) AS units_out,
           coalesce(sum(q) FILTER (WHERE q > 0), 0) AS units_in
    FROM d GROUP BY sku
)
SELECT CAST(row_number() OVER (ORDER BY movements DESC, sku) AS INTEGER) AS rank, sku, movements, units_out, units_in
FROM s ORDER BY movements DESC, sku LIMIT 20
"""

_RULES_VALUES = ", ".join(f"({i}, '{rid}', '{code}')" for i, (rid, code) in enumerate(ANOMALY_RULES))

ANOMALY_DISCOVERY_SQL = f"""
WITH wo AS ({S.SILVER_WEB_ORDERS_SQL}),
ti AS ({S.SILVER_TILL_TRANSACTIONS_SQL}),
pa AS ({S.SILVER_PAYMENTS_SQL}),
de AS ({S.SILVER_DELIVERIES_SQL}),
ss AS ({S.SILVER_STORE_SNAPSHOTS_SQL}),
ws AS ({S.SILVER_WAREHOUSE_SNAPSHOTS_SQL}),
mv AS ({S.SILVER_INVENTORY_MOVEMENTS_SQL}),
re AS ({S.SILVER_RETURNS_SQL}),
li AS ({S.SILVER_LISTINGS_SQL}),
le AS ({S.SILVER_LISTING_EVENTS_SQL}),
ca AS ({CAMPAIGN_ATTRIBUTION_SQL}),
contacts AS ({NORMALISED_CONTACTS_SQL}),
person AS (
    SELECT record_id, upper(trim(source_system)) AS system, phone_e164 AS phone, upper(trim(country_code)) AS country,
           CASE WHEN customer_id IS NOT NULL THEN 1 END AS known,
           lower(trim(regexp_replace(regexp_replace(trim(full_name), '^([^,]+),([^,]+)$', '\\2 \\1'), '\\s+', ' ', 'g'))) AS name
    FROM shoppers JOIN (SELECT DISTINCT * FROM contacts) USING (record_id)
),
same AS (
    SELECT record_id, min(system) OVER c < max(system) OVER c AND country IS NOT NULL
                      OR min(system) OVER k < max(system) OVER k AND known IS NOT NULL AS merged
    FROM person WHERE phone IS NOT NULL AND name IS NOT NULL
    WINDOW c AS (PARTITION BY phone, name, country), k AS (PARTITION BY phone, name, known)
),
seller AS (SELECT seller_id FROM listings UNION SELECT seller_id FROM marketplace_offers UNION SELECT seller_id FROM marketplace_orders),
coded AS (
    SELECT 'CROSS_CHANNEL_IDENTITY_AMBIGUOUS' AS c FROM (SELECT DISTINCT record_id FROM same WHERE merged)
    UNION ALL SELECT 'SELLER_TRUST_SCORE_DESIGN_AMBIGUOUS' FROM seller WHERE seller_id IS NOT NULL
    UNION ALL SELECT 'CLASSIFIED_PRODUCT_IDENTITY_AMBIGUOUS' FROM listings WHERE title IS NOT NULL
    UNION ALL SELECT 'SKU_MAPPED_TO_DIFFERENT_PRODUCTS' FROM ({SKU_CONFLICTS_SQL})
    UNION ALL SELECT anomaly_reason_code FROM ({REVIEW_FACT_SQL})
    UNION ALL SELECT CASE WHEN is_duplicate THEN 'DUPLICATE_COMPLAINT_CASE' END FROM ({COMPLAINT_FACT_SQL})
    UNION ALL
    SELECT anomaly_reason_code AS c FROM wo UNION ALL SELECT anomaly_reason_code FROM ti
    UNION ALL SELECT CASE WHEN anomaly_flag THEN 'PAYMENT_CAPTURED_AFTER_CANCELLATION' END FROM pa
    UNION ALL SELECT CASE WHEN resolution_method IS NOT NULL THEN 'DELIVERED_BEFORE_SHIPPED' END FROM de
    UNION ALL SELECT CASE WHEN collection_unconfirmed THEN 'BOPIS_PICKUP_CONFIRMATION_MISSING' END FROM de
    UNION ALL SELECT anomaly_reason_code FROM ss UNION ALL SELECT anomaly_reason_code FROM ws
    UNION ALL SELECT anomaly_reason_code FROM mv UNION ALL SELECT anomaly_reason_code FROM re
    UNION ALL SELECT anomaly_reason_code FROM li UNION ALL SELECT anomaly_reason_code FROM le
    UNION ALL SELECT 'CAMPAIGN_ATTRIBUTION_AMBIGUOUS' FROM ca
),
n AS (
    SELECT code, count(*) AS k
    FROM (SELECT unnest(list_distinct(string_split(c, ','))) AS code FROM coded WHERE c IS NOT NULL)
    GROUP BY code
),
rules(o, anomaly_code, reason_code) AS (VALUES {_RULES_VALUES})
SELECT anomaly_code, reason_code, CASE WHEN anomaly_code LIKE 'A%' THEN 'DEFECT' ELSE 'AMBIGUOUS' END AS category,
       coalesce(k, 0) AS affected_rows
FROM rules LEFT JOIN n ON n.code = rules.reason_code
ORDER BY o
"""

SILVER_QUALITY_REPORT_SQL = f"""
WITH ec_orders AS ({S.SILVER_WEB_ORDERS_SQL}),
pos_transactions AS ({S.SILVER_TILL_TRANSACTIONS_SQL}),
returns_s AS ({S.SILVER_RETURNS_SQL}),
store_snapshots AS ({S.SILVER_STORE_SNAPSHOTS_SQL}),
codes AS (
    SELECT 'ec_orders' AS t, anomaly_reason_code AS c FROM ec_orders
    UNION ALL SELECT 'pos_transactions', anomaly_reason_code FROM pos_transactions
    UNION ALL SELECT 'returns', anomaly_reason_code FROM returns_s
    UNION ALL SELECT 'store_snapshots', anomaly_reason_code FROM store_snapshots
),
dist AS (
    SELECT t, trim(m) AS m, count(*) AS n
    FROM (SELECT t, unnest(CASE WHEN c IS NULL THEN ['CLEAN'] ELSE string_split(c, ',') END) AS m FROM codes)
    GROUP BY t, trim(m)
),
parity AS (
    SELECT 'ec_orders' AS t, (SELECT count(*) FROM ec_orders) AS s, (SELECT count(*) FROM web_orders) AS b
    UNION ALL SELECT 'pos_transactions', (SELECT count(*) FROM pos_transactions), (SELECT count(*) FROM till_transactions)
    UNION ALL SELECT 'returns', (SELECT count(*) FROM returns_s), (SELECT count(*) FROM return_cases)
    UNION ALL SELECT 'store_snapshots', (SELECT count(*) FROM store_snapshots WHERE NOT is_reconstructed),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_snapshots WHERE upper(trim(node_type)) = 'STORE'))
)
SELECT 'ANOMALY_DISTRIBUTION' AS check_type, t AS table_name, m AS metric_name, CAST(n AS VARCHAR) AS metric_value FROM dist
UNION ALL
SELECT 'LAYER_PARITY', t, 'ROW_COUNT_MATCH', CASE WHEN s = b THEN 'TRUE' ELSE 'FALSE' END || ' (' || CAST(s AS VARCHAR) || ')'
FROM parity
UNION ALL SELECT 'NULL_DISTRIBUTION', 'web_orders', 'session_id', CAST(count(*) - count(session_id) AS VARCHAR) FROM web_orders
UNION ALL SELECT 'NULL_DISTRIBUTION', 'web_orders', 'promo_code', CAST(count(*) - count(promo_code) AS VARCHAR) FROM web_orders
UNION ALL SELECT 'NULL_DISTRIBUTION', 'till_transactions', 'loyalty_card_number',
    CAST(count(*) - count(loyalty_card_number) AS VARCHAR) FROM till_transactions
UNION ALL SELECT 'NULL_DISTRIBUTION', 'return_cases', 'refund_amount',
    CAST(count(*) - count(refund_amount) AS VARCHAR) FROM return_cases
ORDER BY check_type, table_name, metric_name
"""
