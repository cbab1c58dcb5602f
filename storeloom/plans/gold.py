"""Gold layer: conformed dimensions and facts of the star schema.

Facts hash their own surrogate keys (SHA-256 of the natural key), so no
fact build joins a dimension to look a key up.  Each builder takes silver
DataFrames and returns a lazy DataFrame; KPI queries compose them, letting
Catalyst prune every column a KPI does not read.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeloom.functions.calendar import CALENDAR_END, CALENDAR_START, DEFAULT_PHASES, phase_of
from storeloom.functions.columns import (
    MONEY_TYPE,
    collapse_spaces,
    date_key,
    hours_between,
    money,
    norm_code,
    sha256_hex,
    whole_seconds,
)
from storeloom.operators.windows import next_time_in_group
from storeloom.plans import aftersales, dimensions, payments
from storeloom.plans import silver as S
from storeloom.plans.marketplace import trust_of_sellers
from storeloom.session import use_utc
from storeloom.sources.tables import Sources
from storeloom.plans.sqlparts import ORDER_STATUS as ORDER_STATUS_SQL, money_div_12_10 as money_div_12_10_sql
from storeloom.plans.silver import SILVER_LISTING_EVENTS_SQL as _LISTING_EVENTS_SQL
from storeloom.plans.silver import SILVER_STORE_SNAPSHOTS_SQL
from storeloom.plans.silver import SILVER_WAREHOUSE_SNAPSHOTS_SQL as _WAREHOUSE_SQL

# Clickstream event type families.
CART_TYPES = ("ADD_TO_CART", "CART_ADD", "ADD_CART")
CHECKOUT_START_TYPES = ("CHECKOUT_START", "CHECKOUT_INIT", "CHECKOUT_INITIATED")
PURCHASE_TYPES = ("CHECKOUT_COMPLETE", "PURCHASE", "ORDER_CONFIRMED", "ORDER_PLACED")
PAGE_TYPES = ("PAGE_VIEW", "PRODUCT_VIEW", "CLASSIFIED_VIEW")
BROWSE_TYPES = ("PAGE_VIEW", "SEARCH", "CLASSIFIED_VIEW")

# Classified buyer contact events.
CONTACT_TYPES = ("CHAT_START", "PHN_REVEAL", "OFFER_MADE", "OFFER_ACC")

# Promised delivery time per delivery method, in days.
DELIVERY_SLA_DAYS = {"HOME_EXPRESS": 1, "HOME_STANDARD": 3, "BOPIS": 2}


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------


def dim_date_frame(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END, phases=DEFAULT_PHASES) -> DataFrame:
    """One row per calendar day with its key, fiscal attributes and campaign phase."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_iso")
    )
    return days.select(
        date_key("date_iso").alias("date_key"),
        "date_iso",
        F.year("date_iso").alias("year"),
        F.quarter("date_iso").alias("quarter"),
        F.month("date_iso").alias("month"),
        F.date_trunc("week", "date_iso").cast("date").alias("week_start"),
        F.dayofweek("date_iso").alias("day_of_week"),
        phase_of("date_iso", phases).alias("campaign_phase"),
    )


def build_dim_product(catalogue: DataFrame) -> DataFrame:
    """Product dimension: three-level hierarchy, cost, tax-exclusive list price; keyed by SKU hash."""
    sku = norm_code("sku")
    return catalogue.select(
        sha256_hex(sku).alias("product_key"),
        sku.alias("sku"),
        F.trim("product_name").alias("product_name"),
        F.trim("brand").alias("brand"),
        F.trim("department").alias("department"),
        F.trim("category").alias("category"),
        F.trim("subcategory").alias("subcategory"),
        "unit_cost",
        "list_price",
        money(F.col("list_price") / F.lit(S.STORE_TAX_RATE).cast("decimal(2,1)")).alias(
            "list_price_excl_tax"
        ),
        "is_active",
    )


def product_costs(catalogue: DataFrame) -> DataFrame:
    """SKU to unit cost, one row per normalised SKU (the catalogue is a bounded reference list)."""
    return (
        catalogue.select(norm_code("sku").alias("sku"), "unit_cost", "updated_at")
        .groupBy("sku")
        .agg(F.max_by("unit_cost", "updated_at").alias("unit_cost"))
    )


def build_dim_static_lookups(
    till: DataFrame,
    payments: DataFrame,
    web_orders: DataFrame,
    returns: DataFrame,
    movements: DataFrame,
) -> DataFrame:
    """Channel, payment method, delivery method, return reason and movement class in one keyed table."""
    spark = till.sparkSession

    def codes(df: DataFrame, col: str, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("lookup_type"), norm_code(col).alias("code"))

    channels = spark.createDataFrame(
        [("CHANNEL", c) for c in ("EC", "STORE", "CLASSIFIED")], "lookup_type string, code string"
    )
    classes = S.classify_movement_rows(movements).select(
        F.lit("MOVEMENT_CLASS").alias("lookup_type"), F.col("movement_class").alias("code")
    )
    parts = [
        channels,
        codes(till, "payment_method", "PAYMENT_METHOD"),
        codes(payments, "instrument_type", "PAYMENT_METHOD"),
        codes(web_orders, "delivery_method", "DELIVERY_METHOD"),
        codes(returns, "reason_code", "RETURN_REASON"),
        classes,
    ]
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    return (
        allc.where(F.col("code").isNotNull() & (F.col("code") != ""))
        .distinct()
        .withColumn(
            "lookup_key", sha256_hex(F.concat(F.col("lookup_type"), F.lit(":"), F.col("code")))
        )
        .select("lookup_type", "code", "lookup_key")
    )


def build_dim_customer_scd2(shoppers: DataFrame) -> DataFrame:
    """Versions of loyalty customers: a new version whenever the normalised name or tier changes."""
    recs = shoppers.where(
        (norm_code("source_system") == "LOYALTY") & F.col("customer_id").isNotNull()
    ).select(
        "customer_id",
        "record_id",
        "updated_at",
        F.lower(collapse_spaces("full_name")).alias("name"),
        norm_code("loyalty_tier").alias("tier"),
    )
    order = Window.partitionBy("customer_id").orderBy("updated_at", "record_id")
    prev_name = F.lag("name").over(order)
    prev_tier = F.lag("tier").over(order)
    first = F.row_number().over(order) == 1
    changed = first | ~prev_name.eqNullSafe(F.col("name")) | ~prev_tier.eqNullSafe(F.col("tier"))
    marked = recs.withColumn("_new", changed.cast("int"))
    versioned = marked.withColumn(
        "version", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    ).where(F.col("_new") == 1)
    per_customer = Window.partitionBy("customer_id").orderBy("version")
    return versioned.select(
        "customer_id",
        "version",
        sha256_hex(
            F.concat(F.col("customer_id").cast("string"), F.lit("|"), F.col("version").cast("string"))
        ).alias("customer_key"),
        "name",
        "tier",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(per_customer).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


# --------------------------------------------------------------------------
# Sales facts
# --------------------------------------------------------------------------


def build_fact_ecommerce_order_line(silver_orders: DataFrame) -> DataFrame:
    """Order-line grain; confirmed revenue is zero on cancelled orders, gross is kept."""
    lines = silver_orders.select(
        "order_number",
        "status",
        "placed_ts",
        "anomaly_reason_code",
        "customer_id",
        F.posexplode("lines").alias("_pos", "_line"),
    )
    sku = norm_code(F.col("_line.sku"))
    subtotal = F.col("_line.line_subtotal_excl_tax")
    return lines.select(
        "order_number",
        (F.col("_pos") + 1).cast("int").alias("line_position"),
        F.col("_line.line_id").alias("line_id"),
        sku.alias("sku"),
        sha256_hex(sku).alias("product_key"),
        F.col("_line.quantity").alias("quantity"),
        "status",
        subtotal.alias("line_subtotal_excl_tax"),
        F.when(F.col("status") == "CANCELLED", F.lit(0).cast(MONEY_TYPE))
        .otherwise(subtotal)
        .alias("confirmed_revenue_excl_tax"),
        F.to_date("placed_ts").alias("date_iso"),
        date_key(F.to_date("placed_ts")).alias("date_key"),
        "anomaly_reason_code",
        F.lit("CONFIRMED").alias("metric_certainty_level"),
        "customer_id",
    )


FACT_EC_LINE_COLUMNS = [
    "order_number",
    "line_position",
    "line_id",
    "sku",
    "product_key",
    "quantity",
    "status",
    "line_subtotal_excl_tax",
    "confirmed_revenue_excl_tax",
    "date_iso",
    "date_key",
    "anomaly_reason_code",
    "metric_certainty_level",
]


def build_fact_store_sale_line(till: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Till-line grain, tax-exclusive: gross, discount, net = gross - discount, tax, cost of goods."""
    rate = F.lit(S.STORE_TAX_RATE).cast("decimal(2,1)")
    lines = till.select(
        "txn_id",
        "status_code",
        "txn_ts",
        "loyalty_card_number",
        F.posexplode("lines").alias("_pos", "_line"),
    ).select(
        "txn_id",
        (F.col("_pos") + 1).cast("int").alias("line_position"),
        F.col("_line.line_no").alias("line_no"),
        norm_code(F.col("_line.sku")).alias("sku"),
        F.col("_line.quantity").alias("quantity"),
        norm_code("status_code").alias("status"),
        F.to_date("txn_ts").alias("date_iso"),
        F.col("_line.gross_amount_incl_tax").alias("_gross_incl"),
        F.coalesce(F.col("_line.discount_amount"), F.lit(0).cast(MONEY_TYPE)).alias("_disc_incl"),
        norm_code("loyalty_card_number").alias("loyalty_card"),
    )
    costs = product_costs(catalogue)
    gross = money(F.col("_gross_incl") / rate)
    disc = money(F.col("_disc_incl") / rate)
    return (
        lines.join(costs, "sku", "left")
        .withColumn("gross_amount", gross)
        .withColumn("discount_amount", disc)
        .withColumn("net_amount", (F.col("gross_amount") - F.col("discount_amount")).cast(MONEY_TYPE))
        .withColumn(
            "tax_amount",
            (F.col("_gross_incl") - F.col("_disc_incl") - F.col("net_amount")).cast(MONEY_TYPE),
        )
        .withColumn("cogs_amount", (F.col("quantity") * F.col("unit_cost")).cast(MONEY_TYPE))
        .withColumn("date_key", date_key("date_iso"))
        .withColumn("metric_certainty_level", F.lit("CONFIRMED"))
        .drop("_gross_incl", "_disc_incl", "unit_cost")
    )


FACT_STORE_LINE_COLUMNS = [
    "txn_id",
    "line_position",
    "line_no",
    "sku",
    "quantity",
    "status",
    "date_iso",
    "gross_amount",
    "discount_amount",
    "net_amount",
    "tax_amount",
    "cogs_amount",
]


def build_fact_order_header(silver_orders: DataFrame, silver_till: DataFrame) -> DataFrame:
    """Header-level sales over both channels with tax-exclusive, confirmed-safe amounts."""
    web = silver_orders.select(
        F.lit("EC").alias("channel"),
        F.col("order_number").alias("order_ref"),
        F.to_date("placed_ts").alias("date_iso"),
        "subtotal_excl_tax",
        "tax_amount",
        F.col("confirmed_revenue_excl_tax").alias("confirmed_amount_excl_tax"),
    )
    store = silver_till.select(
        F.lit("STORE").alias("channel"),
        F.concat(F.lit("POS-"), F.col("txn_id").cast("string")).alias("order_ref"),
        F.to_date("txn_ts").alias("date_iso"),
        F.col("amount_excl_tax").alias("subtotal_excl_tax"),
        (F.col("total_incl_tax") - F.col("amount_excl_tax")).cast(MONEY_TYPE).alias("tax_amount"),
        "confirmed_amount_excl_tax",
    )
    return web.unionByName(store).withColumn("metric_certainty_level", F.lit("CONFIRMED"))


def build_fact_return_line(silver_returns: DataFrame) -> DataFrame:
    return silver_returns.select(
        "return_id",
        "line_no",
        norm_code("order_ref").alias("order_ref"),
        norm_code("sku").alias("sku"),
        F.col("request_date").alias("return_request_date"),
        F.col("receipt_date").alias("return_receipt_date"),
        date_key("request_date").alias("request_date_key"),
        date_key("receipt_date").alias("receipt_date_key"),
        "refund_amount",
        "revenue_impact_return_period",
        "is_boris_return",
        "restocked_qty",
        F.lit("CONFIRMED").alias("metric_certainty_level"),
    )


# --------------------------------------------------------------------------
# Fulfilment
# --------------------------------------------------------------------------


def build_fact_order_fulfilment(
    silver_orders: DataFrame, silver_payments: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Accumulating snapshot per web order: placed, captured, picked, delivered and lags in hours.

    Payments and shipments are aggregated to one row per order before the
    joins, so neither join can fan out.
    """
    captures = (
        silver_payments.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(F.min("captured_ts").alias("captured_ts"))
    )
    level_rank = F.when(F.col("metric_certainty_level") == "UNRELIABLE", 2).when(
        F.col("metric_certainty_level") == "INFERRED", 1
    ).otherwise(0)
    ships = (
        deliveries.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            F.min("pickup_ts").alias("picked_ts"),
            F.min("delivered_ts").alias("delivered_ts"),
            F.max(level_rank).alias("_level"),
            F.max("collection_unconfirmed").alias("_uncollected"),
        )
    )
    df = (
        silver_orders.select("order_number", "status", "delivery_method", "placed_ts")
        .join(captures, "order_number", "left")
        .join(ships, "order_number", "left")
    )
    return df.select(
        "order_number",
        "status",
        "delivery_method",
        "placed_ts",
        "captured_ts",
        "picked_ts",
        "delivered_ts",
        hours_between("placed_ts", "captured_ts").alias("placed_to_captured_hours"),
        hours_between("picked_ts", "delivered_ts").alias("picked_to_delivered_hours"),
        hours_between("placed_ts", "delivered_ts").alias("total_lifecycle_hours"),
        F.when(F.col("_level") == 2, F.lit("UNRELIABLE"))
        .when(F.col("_level") == 1, F.lit("INFERRED"))
        .otherwise(F.lit("CONFIRMED"))
        .alias("metric_certainty_level"),
        F.coalesce(F.col("_uncollected"), F.lit(False)).alias("collection_unconfirmed"),
    )


def build_fact_delivery(deliveries: DataFrame, sla_days: dict[str, int] = DELIVERY_SLA_DAYS) -> DataFrame:
    """Per shipment: carrier, days from pickup to delivery and compliance with the method's SLA."""
    spark = deliveries.sparkSession
    sla = spark.createDataFrame(list(sla_days.items()), "delivery_method string, promised_days int")
    return (
        deliveries.join(F.broadcast(sla), "delivery_method", "left")
        .select(
            "shipment_id",
            "order_number",
            "carrier_code",
            "delivery_method",
            "pickup_ts",
            "delivered_ts",
            F.datediff(F.to_date("delivered_ts"), F.to_date("pickup_ts")).alias("delivery_days"),
            hours_between("pickup_ts", "delivered_ts").alias("delivery_hours"),
            "promised_days",
            "metric_certainty_level",
        )
        .withColumn(
            "sla_met",
            F.when(
                F.col("delivery_days").isNotNull() & F.col("promised_days").isNotNull(),
                F.col("delivery_days") <= F.col("promised_days"),
            ),
        )
        .withColumn("date_key", date_key(F.to_date("delivered_ts")))
    )


# --------------------------------------------------------------------------
# Inventory
# --------------------------------------------------------------------------


def build_fact_inventory_transaction(silver_movements: DataFrame) -> DataFrame:
    return silver_movements.select(
        "movement_id",
        "node_type",
        "node_id",
        F.col("sku").alias("product_code"),
        sha256_hex("sku").alias("product_key"),
        F.col("movement_date").alias("mdate"),
        date_key("movement_date").alias("date_key"),
        "movement_class",
        "quantity_delta",
        "metric_certainty_level",
    )


def build_fact_store_inventory_snapshot(silver_store: DataFrame) -> DataFrame:
    return silver_store.select(
        F.col("node_id").alias("store_id"),
        F.col("sku").alias("product_code"),
        "snapshot_date",
        date_key("snapshot_date").alias("date_key"),
        "physical_qty",
        "sellable_qty",
        "is_reconstructed",
        F.col("anomaly_reason_code").isNotNull().alias("anomaly_flag"),
        "metric_certainty_level",
    )


def build_fact_warehouse_inventory_snapshot(silver_wh: DataFrame) -> DataFrame:
    return silver_wh.select(
        "sku",
        F.col("node_id").alias("warehouse_id"),
        "snapshot_date",
        date_key("snapshot_date").alias("date_key"),
        "physical_qty",
        "atp_qty",
        "core_atp_qty",
        "is_third_party",
        "anomaly_reason_code",
        F.lit("CONFIRMED").alias("metric_certainty_level"),
    )


# --------------------------------------------------------------------------
# Clickstream
# --------------------------------------------------------------------------


def distinct_hits(page_events: DataFrame) -> DataFrame:
    """Clickstream hits with redelivered copies collapsed (copies share the event id)."""
    return page_events.dropDuplicates(["event_id"]).withColumn(
        "event_type", norm_code("event_type_code")
    )


def session_summary(hits: DataFrame) -> DataFrame:
    """Aggregate distinct hits to one row per session (all aggregates combine map-side)."""
    first = F.struct("event_ts", "event_id")
    t = F.col("event_type")
    return hits.groupBy("session_id").agg(
        F.min_by("visitor_id", first).alias("visitor_id"),
        F.min("customer_id").alias("customer_id"),
        F.min("event_ts").alias("session_start_ts"),
        F.max("event_ts").alias("session_end_ts"),
        F.count("*").alias("hit_count"),
        F.count(F.when(t.isin(*PAGE_TYPES), 1)).alias("page_count"),
        F.max(t.isin(*CART_TYPES)).alias("has_cart"),
        F.max(t.isin(*CHECKOUT_START_TYPES)).alias("has_checkout_start"),
        F.max(t.isin(*PURCHASE_TYPES)).alias("has_purchase"),
        F.min_by(
            F.lower(F.trim("utm_campaign")),
            F.when(F.col("utm_campaign").isNotNull(), first),
        ).alias("utm_campaign"),
    )


def finish_sessions(summary: DataFrame) -> DataFrame:
    return summary.select(
        "session_id",
        "visitor_id",
        "customer_id",
        "session_start_ts",
        "session_end_ts",
        whole_seconds("session_start_ts", "session_end_ts").alias("duration_seconds"),
        "hit_count",
        "page_count",
        F.coalesce("has_cart", F.lit(False)).alias("has_cart"),
        F.coalesce("has_checkout_start", F.lit(False)).alias("has_checkout_start"),
        F.coalesce("has_purchase", F.lit(False)).alias("has_purchase"),
        (F.coalesce("has_cart", F.lit(False)) & ~F.coalesce("has_purchase", F.lit(False))).alias(
            "cart_abandoned"
        ),
        "utm_campaign",
    )


def build_fact_web_session(page_events: DataFrame) -> DataFrame:
    return finish_sessions(session_summary(distinct_hits(page_events)))


def journey_step(t):
    return (
        F.when(t.isin(*BROWSE_TYPES), 1)
        .when(t == "PRODUCT_VIEW", 2)
        .when(t.isin(*CART_TYPES), 3)
        .when(t.isin(*CHECKOUT_START_TYPES), 4)
        .when(t.isin(*PURCHASE_TYPES), 5)
        .cast("int")
    )


def build_fact_web_page_event(page_events: DataFrame) -> DataFrame:
    """Hit grain with time on page (to the next hit of the session) and the journey step.

    The next hit is found per (session, minute) and carried across minutes,
    so a very long or very busy session is spread over many tasks; the
    session's campaign is a partial aggregation joined back.
    """
    hits = distinct_hits(page_events)
    first = F.struct("event_ts", "event_id")
    campaigns = hits.groupBy("session_id").agg(
        F.min_by(
            F.lower(F.trim("utm_campaign")), F.when(F.col("utm_campaign").isNotNull(), first)
        ).alias("utm_campaign")
    )
    timed = next_time_in_group(
        hits.drop("utm_campaign"), ["session_id"], "event_ts", "event_id", "_next_ts"
    )
    sku = norm_code("sku")
    return timed.join(campaigns, "session_id", "left").select(
        "session_id",
        "event_id",
        "event_type",
        "event_ts",
        F.to_date("event_ts").alias("date_iso"),
        sha256_hex(sku).alias("product_key"),
        whole_seconds("event_ts", "_next_ts").alias("time_on_page_seconds"),
        journey_step(F.col("event_type")).alias("journey_step"),
        "utm_campaign",
    )


# --------------------------------------------------------------------------
# Classifieds
# --------------------------------------------------------------------------


def listing_engagement(valued_events: DataFrame) -> DataFrame:
    t = F.col("event_type")
    return valued_events.groupBy("listing_id").agg(
        F.count(F.when(t == "VIEW", 1)).alias("view_count"),
        F.count(F.when(t.isin(*CONTACT_TYPES), 1)).alias("contact_count"),
        F.count(F.when(t == "REPORTED", 1)).alias("report_count"),
        F.sum("estimated_gmv").alias("estimated_gmv"),
    )


def build_fact_classified_listing_snapshot(
    silver_listings: DataFrame, valued_events: DataFrame
) -> DataFrame:
    eng = listing_engagement(valued_events)
    zero = F.lit(0).cast("long")
    return silver_listings.join(eng, "listing_id", "left").select(
        "listing_id",
        "seller_id",
        "status",
        "asking_price",
        "relist_count",
        "anomaly_flag",
        "anomaly_reason_code",
        F.coalesce("view_count", zero).alias("view_count"),
        F.coalesce("contact_count", zero).alias("contact_count"),
        F.coalesce("report_count", zero).alias("report_count"),
        F.coalesce("estimated_gmv", F.lit(0).cast(MONEY_TYPE)).cast(MONEY_TYPE).alias("estimated_gmv"),
        F.lit("CONFIRMED").alias("metric_certainty_level"),
    )


def build_fact_classified_listing_event(valued_events: DataFrame) -> DataFrame:
    return valued_events.select(
        "event_id",
        "listing_id",
        F.col("event_type").alias("event_type_code"),
        "event_ts",
        date_key(F.to_date("event_ts")).alias("date_key"),
        "gmv_weight",
        "estimated_gmv",
        "anomaly_reason_code",
        "metric_certainty_level",
    )


def build_fact_seller_performance_snapshot(
    listings: DataFrame, valued_events: DataFrame
) -> DataFrame:
    """Seller x week (weeks start on Monday) activity on the classifieds site."""
    owners = listings.select("listing_id", "seller_id")
    t = F.col("event_type")
    ev = (
        valued_events.join(owners, "listing_id", "inner")
        .select(
            "seller_id",
            F.date_trunc("week", "event_ts").cast("date").alias("week_start"),
            F.lit(0).cast("long").alias("listings_created"),
            t.isin(*CONTACT_TYPES).cast("long").alias("contacts"),
            (t == "SELLER_SOLD").cast("long").alias("declared_sales"),
            (t == "REPORTED").cast("long").alias("reports"),
            "estimated_gmv",
        )
    )
    created = listings.select(
        "seller_id",
        F.date_trunc("week", "created_at").cast("date").alias("week_start"),
        F.lit(1).cast("long").alias("listings_created"),
        F.lit(0).cast("long").alias("contacts"),
        F.lit(0).cast("long").alias("declared_sales"),
        F.lit(0).cast("long").alias("reports"),
        F.lit(0).cast(MONEY_TYPE).alias("estimated_gmv"),
    )
    agg = ev.unionByName(created).groupBy("seller_id", "week_start").agg(
        F.sum("listings_created").alias("listings_created"),
        F.sum("contacts").alias("contacts"),
        F.sum("declared_sales").alias("declared_sales"),
        F.sum("reports").alias("reports"),
        F.sum("estimated_gmv").cast(MONEY_TYPE).alias("estimated_gmv"),
    )
    return agg.where(
        (F.col("listings_created") > 0)
        | (F.col("contacts") > 0)
        | (F.col("declared_sales") > 0)
        | (F.col("reports") > 0)
        | (F.col("estimated_gmv") > 0)
    )


# --------------------------------------------------------------------------
# Star built lazily from the raw tables
# --------------------------------------------------------------------------


class Star:
    """Lazy gold tables of one source folder, each built from the silver transforms.

    Nothing is computed until a query runs; a KPI that reads one fact only
    plans the scans that fact needs.
    """

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.src = Sources(spark, root)

    # silver
    def silver_web_orders(self) -> DataFrame:
        return S.standardise_web_orders(self.src.web_orders)

    def silver_till(self) -> DataFrame:
        return S.standardise_till_transactions(self.src.till_transactions)

    def silver_payments(self) -> DataFrame:
        return S.link_payments(self.src.payment_captures, self.src.web_orders)

    def silver_deliveries(self) -> DataFrame:
        return S.delivery_milestones(S.parse_scans(self.src.courier_scans), self.src.web_orders)

    def silver_store_snapshots(self) -> DataFrame:
        return S.clean_store_snapshots(self.src.stock_snapshots)

    def silver_warehouse_snapshots(self) -> DataFrame:
        return S.clean_warehouse_snapshots(self.src.stock_snapshots)

    def silver_movements(self) -> DataFrame:
        return S.classify_movements(self.src.stock_movements)

    def silver_returns(self) -> DataFrame:
        return S.repair_returns(self.src.return_cases)

    def silver_listings(self) -> DataFrame:
        return S.flag_listings(self.src.listings)

    def silver_listing_events(self) -> DataFrame:
        return S.value_listing_events(self.src.listing_events, self.src.listings)

    # dimensions
    def dim_date(self) -> DataFrame:
        return dim_date_frame(self.spark)

    def dim_product(self) -> DataFrame:
        return build_dim_product(self.src.catalogue)

    def dim_static_lookups(self) -> DataFrame:
        s = self.src
        return build_dim_static_lookups(
            s.till_transactions, s.payment_captures, s.web_orders, s.return_cases, s.stock_movements
        )

    def dim_customer_scd2(self) -> DataFrame:
        return build_dim_customer_scd2(self.src.shoppers)

    def dim_store(self) -> DataFrame:
        s = self.src
        return dimensions.build_dim_store(s.till_transactions, s.web_orders, s.stock_snapshots, s.stock_movements)

    def dim_promotion(self) -> DataFrame:
        return dimensions.build_dim_promotion(self.src.web_orders)

    def dim_seller(self) -> DataFrame:
        return dimensions.build_dim_seller(trust_of_sellers(self.src))

    # facts
    def fact_ecommerce_order_line(self) -> DataFrame:
        return build_fact_ecommerce_order_line(self.silver_web_orders())

    def fact_store_sale_line(self) -> DataFrame:
        return build_fact_store_sale_line(self.src.till_transactions, self.src.catalogue)

    def fact_order_header(self) -> DataFrame:
        return build_fact_order_header(self.silver_web_orders(), self.silver_till())

    def fact_return_line(self) -> DataFrame:
        return build_fact_return_line(self.silver_returns())

    def fact_order_fulfilment(self) -> DataFrame:
        return build_fact_order_fulfilment(
            self.silver_web_orders(), self.silver_payments(), self.silver_deliveries()
        )

    def fact_payment(self) -> DataFrame:
        return payments.build_fact_payment(self.silver_payments())

    def fact_refund(self) -> DataFrame:
        return payments.build_fact_refund(self.silver_returns())

    def fact_customer_review(self) -> DataFrame:
        checked = aftersales.unverify_early_reviews(self.src.reviews, self.silver_deliveries())
        return aftersales.build_fact_customer_review(checked)

    def fact_customer_complaint(self) -> DataFrame:
        return aftersales.build_fact_customer_complaint(aftersales.canonical_cases(self.src.support_cases))

    def fact_delivery(self) -> DataFrame:
        return build_fact_delivery(self.silver_deliveries())

    def fact_inventory_transaction(self) -> DataFrame:
        return build_fact_inventory_transaction(self.silver_movements())

    def fact_store_inventory_snapshot(self) -> DataFrame:
        return build_fact_store_inventory_snapshot(self.silver_store_snapshots())

    def fact_warehouse_inventory_snapshot(self) -> DataFrame:
        return build_fact_warehouse_inventory_snapshot(self.silver_warehouse_snapshots())

    def fact_web_session(self) -> DataFrame:
        return build_fact_web_session(self.src.page_events)

    def fact_web_page_event(self) -> DataFrame:
        return build_fact_web_page_event(self.src.page_events)

    def fact_classified_listing_snapshot(self) -> DataFrame:
        return build_fact_classified_listing_snapshot(
            self.silver_listings(), self.silver_listing_events()
        )

    def fact_classified_listing_event(self) -> DataFrame:
        return build_fact_classified_listing_event(self.silver_listing_events())

    def fact_seller_performance_snapshot(self) -> DataFrame:
        return build_fact_seller_performance_snapshot(self.src.listings, self.silver_listing_events())



class SilverStar(Star):
    """A star whose silver tables are written once to the silver layer and read back.

    Jobs that build many facts (the full star, the marts) would otherwise
    recompute the same silver transforms once per fact; here each transform
    runs once, its output lands in the shared warehouse, and every fact
    starts from those files.  The silver tables are built on first use.
    """

    SILVER = (
        "silver_web_orders",
        "silver_till",
        "silver_payments",
        "silver_deliveries",
        "silver_store_snapshots",
        "silver_warehouse_snapshots",
        "silver_movements",
        "silver_returns",
        "silver_listings",
        "silver_listing_events",
    )

    def __init__(self, spark: SparkSession, root: str, warehouse: str):
        super().__init__(spark, root)
        self.warehouse = warehouse
        self._written: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def _silver(self, name: str) -> DataFrame:
        from storeloom.sources.sinks import write_overwrite

        # Facts built side by side wait for the one that writes a table they share.
        with self._locks.setdefault(name, Lock()):
            if name not in self._written:
                built = getattr(Star, name)(self)
                self._written[name] = write_overwrite(built, self.warehouse, "silver", f"wide_{name}")
            return self._written[name]

    def silver_web_orders(self) -> DataFrame:
        return self._silver("silver_web_orders")

    def silver_till(self) -> DataFrame:
        return self._silver("silver_till")

    def silver_payments(self) -> DataFrame:
        return self._silver("silver_payments")

    def silver_deliveries(self) -> DataFrame:
        return self._silver("silver_deliveries")

    def silver_store_snapshots(self) -> DataFrame:
        return self._silver("silver_store_snapshots")

    def silver_warehouse_snapshots(self) -> DataFrame:
        return self._silver("silver_warehouse_snapshots")

    def silver_movements(self) -> DataFrame:
        return self._silver("silver_movements")

    def silver_returns(self) -> DataFrame:
        return self._silver("silver_returns")

    def silver_listings(self) -> DataFrame:
        return self._silver("silver_listings")

    def silver_listing_events(self) -> DataFrame:
        return self._silver("silver_listing_events")


class MartStar(SilverStar):
    """Also writes the facts that several KPIs read once, instead of building them for each KPI."""

    def fact_ecommerce_order_line(self) -> DataFrame:
        return self._silver("fact_ecommerce_order_line")

    def fact_store_sale_line(self) -> DataFrame:
        return self._silver("fact_store_sale_line")

    def fact_order_fulfilment(self) -> DataFrame:
        return self._silver("fact_order_fulfilment")


# Gold tables checked for completeness, in the order they are built.
GOLD_TABLES = (
    "dim_date",
    "dim_product",
    "dim_static_lookups",
    "dim_customer_scd2",
    "fact_ecommerce_order_line",
    "fact_store_sale_line",
    "fact_return_line",
    "fact_order_fulfilment",
    "fact_inventory_transaction",
    "fact_store_inventory_snapshot",
    "fact_web_session",
    "fact_web_page_event",
    "fact_classified_listing_snapshot",
    "fact_seller_performance_snapshot",
)


def gold_table(star: Star, name: str) -> DataFrame:
    return getattr(star, name)()


# --------------------------------------------------------------------------
# Jobs returning one gold table
# --------------------------------------------------------------------------


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).dim_product()


def dim_static_lookups(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).dim_static_lookups()


def dim_customer_scd2(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).dim_customer_scd2()


def fact_ecommerce_order_line(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact_ecommerce_order_line().select(FACT_EC_LINE_COLUMNS)


def fact_store_sale_line(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact_store_sale_line().select(FACT_STORE_LINE_COLUMNS)


def fact_order_header(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact_order_header()


def fact_return_line(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact_return_line()


def fact_order_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact_order_fulfilment()


def fact_delivery(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact_delivery()


def fact_inventory_transaction(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact_inventory_transaction()


def fact_store_inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact_store_inventory_snapshot()


def fact_web_session(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact_web_session()


def fact_web_page_event(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact_web_page_event()


def fact_classified_listing_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact_classified_listing_snapshot().drop("metric_certainty_level")


def fact_seller_performance_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact_seller_performance_snapshot()


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables
# --------------------------------------------------------------------------

ECOMMERCE_ORDER_LINES_SQL = f"""
WITH o AS (
    SELECT upper(trim(order_number)) AS order_number, {ORDER_STATUS_SQL} AS status,
           CAST(placed_ts AT TIME ZONE 'UTC' AS DATE) AS date_iso, customer_id, subtotal_excl_tax, lines
    FROM web_orders
),
c AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN status = 'CANCELLED' AND subtotal_excl_tax > 0 THEN 'CANCELLED_ORDER_IN_REVENUE' END,
        CASE WHEN customer_id = 9999 THEN 'PLACEHOLDER_CUSTOMER_ID_COLLISION' END), '') AS codes
    FROM o
),
x AS (
    SELECT order_number, status, date_iso, codes,
           unnest(range(1, len(lines) + 1)) AS pos, unnest(lines) AS l
    FROM c
)
SELECT order_number, CAST(pos AS INTEGER) AS line_position, l.line_id, upper(trim(l.sku)) AS sku,
       sha256(upper(trim(l.sku))) AS product_key, l.quantity, status,
       l.line_subtotal_excl_tax,
       CAST(CASE WHEN status = 'CANCELLED' THEN 0 ELSE l.line_subtotal_excl_tax END AS DECIMAL(18,2))
           AS confirmed_revenue_excl_tax,
       date_iso, sha256(strftime(date_iso, '%Y-%m-%d')) AS date_key,
       codes AS anomaly_reason_code, 'CONFIRMED' AS metric_certainty_level
FROM x
"""

STORE_SALE_LINES_SQL = f"""
WITH t AS (
    SELECT txn_id, upper(trim(status_code)) AS status, CAST(txn_ts AT TIME ZONE 'UTC' AS DATE) AS date_iso,
           unnest(range(1, len(lines) + 1)) AS pos, unnest(lines) AS l
    FROM till_transactions
),
a AS (
    SELECT *, {money_div_12_10_sql('l.gross_amount_incl_tax')} AS gross,
              {money_div_12_10_sql('coalesce(l.discount_amount, 0)')} AS disc
    FROM t
),
cost AS (SELECT upper(trim(sku)) AS sku, max(unit_cost) AS unit_cost FROM catalogue GROUP BY 1)
SELECT txn_id, CAST(pos AS INTEGER) AS line_position, l.line_no, upper(trim(l.sku)) AS sku, l.quantity,
       status, date_iso, gross AS gross_amount, disc AS discount_amount,
       CAST(gross - disc AS DECIMAL(18,2)) AS net_amount,
       CAST(l.gross_amount_incl_tax - coalesce(l.discount_amount, 0) - (gross - disc) AS DECIMAL(18,2)) AS tax_amount,
       CAST(l.quantity * cost.unit_cost AS DECIMAL(18,2)) AS cogs_amount
FROM a LEFT JOIN cost ON cost.sku = upper(trim(a.l.sku))
"""

RETURN_LINES_SQL = """
SELECT return_id, line_no, upper(trim(order_ref)) AS order_ref, upper(trim(sku)) AS sku,
       request_date AS return_request_date, receipt_date AS return_receipt_date,
       sha256(strftime(request_date, '%Y-%m-%d')) AS request_date_key,
       sha256(strftime(receipt_date, '%Y-%m-%d')) AS receipt_date_key,
       refund_amount,
       CAST(CASE WHEN date_trunc('month', refund_date) <> date_trunc('month', sale_date)
                 THEN coalesce(refund_amount, 0) ELSE 0 END AS DECIMAL(18,2)) AS revenue_impact_return_period,
       coalesce(upper(trim(origin_channel)) = 'EC' AND upper(trim(return_channel)) = 'STORE', FALSE) AS is_boris_return,
       CASE WHEN upper(trim(inspection_status)) = 'PENDING' AND restocked_qty > 0 THEN 0 ELSE restocked_qty END
           AS restocked_qty,
       'CONFIRMED' AS metric_certainty_level
FROM return_cases
"""

WEB_SESSIONS_SQL = """
WITH h AS (
    SELECT DISTINCT event_id, session_id, visitor_id, customer_id, event_ts,
           upper(trim(event_type_code)) AS t, utm_campaign
    FROM page_events
)
SELECT session_id,
       arg_min(visitor_id, (event_ts, event_id)) AS visitor_id,
       min(customer_id) AS customer_id,
       min(event_ts) AS session_start_ts, max(event_ts) AS session_end_ts,
       CAST(floor((epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1000000) AS BIGINT) AS duration_seconds,
       count(*) AS hit_count,
       count(*) FILTER (WHERE t IN ('PAGE_VIEW', 'PRODUCT_VIEW', 'CLASSIFIED_VIEW')) AS page_count,
       bool_or(t IN ('ADD_TO_CART', 'CART_ADD', 'ADD_CART')) AS has_cart,
       bool_or(t IN ('CHECKOUT_START', 'CHECKOUT_INIT', 'CHECKOUT_INITIATED')) AS has_checkout_start,
       bool_or(t IN ('CHECKOUT_COMPLETE', 'PURCHASE', 'ORDER_CONFIRMED', 'ORDER_PLACED')) AS has_purchase,
       bool_or(t IN ('ADD_TO_CART', 'CART_ADD', 'ADD_CART'))
           AND NOT bool_or(t IN ('CHECKOUT_COMPLETE', 'PURCHASE', 'ORDER_CONFIRMED', 'ORDER_PLACED')) AS cart_abandoned,
       lower(trim(arg_min(utm_campaign, (event_ts, event_id)) FILTER (WHERE utm_campaign IS NOT NULL))) AS utm_campaign
FROM h GROUP BY session_id
"""

INVENTORY_TRANSACTIONS_SQL = """
WITH m AS (
    SELECT DISTINCT upper(trim(node_type)) AS node_type, movement_id, node_id, sku, movement_type,
           quantity, reference_number, movement_ts
    FROM stock_movements
),
c AS (
    SELECT *, CASE upper(trim(movement_type))
        WHEN 'SALE_PICK' THEN 'PICK' WHEN 'PICK' THEN 'PICK' WHEN 'RECEIPT' THEN 'RECEIPT' WHEN 'INBOUND' THEN 'RECEIPT'
        WHEN 'RETURN' THEN 'RETURN' WHEN 'RTN' THEN 'RETURN' WHEN 'DAMAGE' THEN 'DAMAGE' WHEN 'DMG' THEN 'DAMAGE'
        WHEN 'ADJUST' THEN 'ADJUSTMENT' WHEN 'ADJ' THEN 'ADJUSTMENT'
        WHEN 'TRANSFER_IN' THEN 'TRANSFER_IN' WHEN 'XFER_IN' THEN 'TRANSFER_IN'
        WHEN 'TRANSFER_OUT' THEN 'TRANSFER_OUT' WHEN 'XFER_OUT' THEN 'TRANSFER_OUT' ELSE 'UNMAPPED' END AS cls,
        CAST(movement_ts AT TIME ZONE 'UTC' AS DATE) AS mdate
    FROM m
)
SELECT movement_id, node_type, node_id, sku AS product_code, sha256(sku) AS product_key, mdate,
       sha256(strftime(mdate, '%Y-%m-%d')) AS date_key, cls AS movement_class,
       CASE WHEN cls IN ('PICK', 'DAMAGE', 'TRANSFER_OUT') THEN -quantity
            WHEN cls IN ('RECEIPT', 'RETURN', 'TRANSFER_IN', 'ADJUSTMENT') THEN quantity END AS quantity_delta,
       CASE WHEN cls = 'PICK' AND coalesce(trim(reference_number), '') = '' THEN 'INFERRED' ELSE 'CONFIRMED' END
           AS metric_certainty_level
FROM c
"""

DIM_PRODUCT_SQL = f"""
SELECT sha256(upper(trim(sku))) AS product_key, upper(trim(sku)) AS sku, trim(product_name) AS product_name,
       trim(brand) AS brand, trim(department) AS department, trim(category) AS category,
       trim(subcategory) AS subcategory, unit_cost, list_price,
       {money_div_12_10_sql('list_price')} AS list_price_excl_tax, is_active
FROM catalogue
"""

CUSTOMER_VERSIONS_SQL = """
WITH r AS (
    SELECT customer_id, record_id, updated_at,
           lower(regexp_replace(trim(full_name), '\\s+', ' ', 'g')) AS name, upper(trim(loyalty_tier)) AS tier
    FROM shoppers WHERE upper(trim(source_system)) = 'LOYALTY' AND customer_id IS NOT NULL
),
f AS (
    SELECT *, CASE WHEN lag(record_id) OVER w IS NULL THEN 1
                   WHEN lag(name) OVER w IS DISTINCT FROM name OR lag(tier) OVER w IS DISTINCT FROM tier THEN 1
                   ELSE 0 END AS starts
    FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at, record_id)
),
v AS (
    SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY updated_at, record_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM f
),
firsts AS (SELECT * FROM v WHERE starts = 1)
SELECT customer_id, CAST(version AS INTEGER) AS version,
       sha256(CAST(customer_id AS VARCHAR) || '|' || CAST(version AS VARCHAR)) AS customer_key,
       name, tier, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current
FROM firsts
"""

SCAN_TIMES_CTE = """
scans AS (
    SELECT shipment_id, upper(trim(order_ref)) AS onum, upper(trim(carrier_code)) AS carrier,
           upper(trim(event_type)) AS t,
           coalesce(
               timezone('UTC', try_strptime(trim(scan_time), '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP),
               try_strptime(trim(scan_time), '%Y-%m-%dT%H:%M:%S%z')::TIMESTAMPTZ,
               timezone('UTC', try_strptime(trim(scan_time), '%Y-%m-%d %H:%M:%S')::TIMESTAMP)) AS ts
    FROM courier_scans
),
ship AS (
    SELECT shipment_id, min(onum) AS onum, min(carrier) AS carrier,
           min(ts) FILTER (WHERE t = 'PICKED_UP') AS pickup,
           min(ts) FILTER (WHERE t = 'DELIVERED') AS raw_delivered,
           bool_or(t = 'BOPIS_COLLECTED') AS collected
    FROM scans GROUP BY shipment_id
),
ship2 AS (
    SELECT *, raw_delivered < pickup AS drift,
           raw_delivered < pickup AND epoch_us(pickup) - epoch_us(raw_delivered) <= CAST(259200000000 AS BIGINT) AS fixable
    FROM ship
),
ship3 AS (
    SELECT *, CASE WHEN fixable THEN pickup + INTERVAL 36 HOUR ELSE raw_delivered END AS delivered,
           CASE WHEN fixable THEN 1 WHEN drift THEN 2 ELSE 0 END AS lvl
    FROM ship2
)"""

ORDER_FULFILMENT_SQL = f"""
WITH {SCAN_TIMES_CTE},
o AS (
    SELECT upper(trim(order_number)) AS order_number, {ORDER_STATUS_SQL} AS status,
           upper(trim(delivery_method)) AS delivery_method, placed_ts
    FROM web_orders
),
pay AS (
    SELECT upper(trim(order_ref)) AS order_number, min(to_timestamp(captured_epoch)) AS captured_ts
    FROM payment_captures GROUP BY 1
),
sh AS (
    SELECT s.onum AS order_number, min(pickup) AS picked_ts, min(delivered) AS delivered_ts, max(lvl) AS lvl,
           bool_or(coalesce(m.delivery_method = 'BOPIS' AND raw_delivered IS NOT NULL AND NOT coalesce(collected, FALSE), FALSE))
               AS uncollected
    FROM ship3 s LEFT JOIN (SELECT upper(trim(order_number)) AS onum, min(upper(trim(delivery_method))) AS delivery_method
                            FROM web_orders GROUP BY 1) m ON m.onum = s.onum
    GROUP BY s.onum
)
SELECT o.order_number, o.status, o.delivery_method, o.placed_ts, pay.captured_ts, sh.picked_ts, sh.delivered_ts,
       (epoch_us(pay.captured_ts) - epoch_us(o.placed_ts)) / 1e6 / 3600 AS placed_to_captured_hours,
       (epoch_us(sh.delivered_ts) - epoch_us(sh.picked_ts)) / 1e6 / 3600 AS picked_to_delivered_hours,
       (epoch_us(sh.delivered_ts) - epoch_us(o.placed_ts)) / 1e6 / 3600 AS total_lifecycle_hours,
       CASE sh.lvl WHEN 2 THEN 'UNRELIABLE' WHEN 1 THEN 'INFERRED' ELSE 'CONFIRMED' END AS metric_certainty_level,
       coalesce(sh.uncollected, FALSE) AS collection_unconfirmed
FROM o LEFT JOIN pay USING (order_number) LEFT JOIN sh USING (order_number)
"""

WEB_PAGE_EVENTS_SQL = """
WITH h AS (
    SELECT DISTINCT event_id, session_id, event_ts, upper(trim(event_type_code)) AS t, sku, utm_campaign
    FROM page_events
),
c AS (
    SELECT session_id,
           lower(trim(arg_min(utm_campaign, (event_ts, event_id)) FILTER (WHERE utm_campaign IS NOT NULL))) AS utm
    FROM h GROUP BY session_id
)
SELECT h.session_id, event_id, t AS event_type, event_ts, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date_iso,
       sha256(upper(trim(sku))) AS product_key,
       CAST(floor((epoch_us(lead(event_ts) OVER (PARTITION BY h.session_id ORDER BY event_ts, event_id)) - epoch_us(event_ts))
                  / 1000000) AS BIGINT) AS time_on_page_seconds,
       CAST(CASE WHEN t IN ('PAGE_VIEW', 'SEARCH', 'CLASSIFIED_VIEW') THEN 1 WHEN t = 'PRODUCT_VIEW' THEN 2
                 WHEN t IN ('ADD_TO_CART', 'CART_ADD', 'ADD_CART') THEN 3
                 WHEN t IN ('CHECKOUT_START', 'CHECKOUT_INIT', 'CHECKOUT_INITIATED') THEN 4
                 WHEN t IN ('CHECKOUT_COMPLETE', 'PURCHASE', 'ORDER_CONFIRMED', 'ORDER_PLACED') THEN 5 END AS INTEGER)
           AS journey_step,
       c.utm AS utm_campaign
FROM h JOIN c USING (session_id)
"""

LISTING_SNAPSHOT_SQL = """
WITH l AS (SELECT *, lower(trim(image_hash)) AS img, upper(trim(status_code)) AS st FROM listings),
earlier AS (
    SELECT a.listing_id, count(b.listing_id) AS relist_count,
           arg_max(b.listing_id, (b.created_at, b.listing_id)) AS last_closed
    FROM l a LEFT JOIN l b
      ON a.seller_id = b.seller_id AND a.img = b.img AND b.st IN ('SOLD', 'EXPIRED')
     AND (b.created_at < a.created_at OR (b.created_at = a.created_at AND b.listing_id < a.listing_id))
    GROUP BY a.listing_id
),
rings AS (SELECT img, count(DISTINCT seller_id) AS n FROM l WHERE img IS NOT NULL GROUP BY img),
x AS (
    SELECT l.listing_id, l.seller_id, l.st, l.asking_price, CAST(e.relist_count AS INTEGER) AS relist_count,
           l.st = 'ACTIVE' AND e.relist_count > 0 AS relisted, coalesce(r.n, 1) >= 2 AS ring
    FROM l JOIN earlier e USING (listing_id) LEFT JOIN rings r ON r.img = l.img
),
ev AS (
    SELECT DISTINCT e.event_id, e.listing_id, upper(trim(e.event_type_code)) AS t,
           coalesce(li.asking_price, 0) AS price
    FROM listing_events e LEFT JOIN listings li USING (listing_id)
),
agg AS (
    SELECT listing_id, count(*) FILTER (WHERE t = 'VIEW') AS v,
           count(*) FILTER (WHERE t IN ('CHAT_START', 'PHN_REVEAL', 'OFFER_MADE', 'OFFER_ACC')) AS c,
           count(*) FILTER (WHERE t = 'REPORTED') AS r,
           sum(round(CASE t WHEN 'SELLER_SOLD' THEN 0.60 WHEN 'OFFER_ACC' THEN 0.30 WHEN 'PHN_REVEAL' THEN 0.15
                            WHEN 'CHAT_START' THEN 0.08 ELSE 0 END * price, 2)) AS g
    FROM ev GROUP BY listing_id
)
SELECT x.listing_id, seller_id, st AS status, asking_price, relist_count, relisted OR ring AS anomaly_flag,
       nullif(concat_ws(',', CASE WHEN ring THEN 'COORDINATED_FAKE_LISTING_RING' END,
                             CASE WHEN relisted THEN 'LISTING_SOLD_THEN_RELISTED' END), '') AS anomaly_reason_code,
       coalesce(v, 0) AS view_count, coalesce(c, 0) AS contact_count, coalesce(r, 0) AS report_count,
       CAST(coalesce(g, 0) AS DECIMAL(18,2)) AS estimated_gmv
FROM x LEFT JOIN agg USING (listing_id)
"""

SELLER_WEEKS_SQL = """
WITH ev AS (
    SELECT DISTINCT e.event_id, e.listing_id, upper(trim(e.event_type_code)) AS t, e.event_ts FROM listing_events e
),
v AS (
    SELECT l.seller_id, CAST(date_trunc('week', ev.event_ts AT TIME ZONE 'UTC') AS DATE) AS week_start,
           0 AS created, CASE WHEN t IN ('CHAT_START', 'PHN_REVEAL', 'OFFER_MADE', 'OFFER_ACC') THEN 1 ELSE 0 END AS c,
           CASE WHEN t = 'SELLER_SOLD' THEN 1 ELSE 0 END AS s, CASE WHEN t = 'REPORTED' THEN 1 ELSE 0 END AS r,
           round(CASE t WHEN 'SELLER_SOLD' THEN 0.60 WHEN 'OFFER_ACC' THEN 0.30 WHEN 'PHN_REVEAL' THEN 0.15
                        WHEN 'CHAT_START' THEN 0.08 ELSE 0 END * coalesce(l.asking_price, 0), 2) AS g
    FROM ev JOIN listings l USING (listing_id)
    UNION ALL
    SELECT seller_id, CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE), 1, 0, 0, 0, 0 FROM listings
)
SELECT seller_id, week_start, sum(created) AS listings_created, sum(c) AS contacts, sum(s) AS declared_sales,
       sum(r) AS reports, CAST(sum(g) AS DECIMAL(18,2)) AS estimated_gmv
FROM v GROUP BY seller_id, week_start
HAVING sum(created) > 0 OR sum(c) > 0 OR sum(s) > 0 OR sum(r) > 0 OR sum(g) > 0
"""


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).dim_date()


def fact_warehouse_inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact_warehouse_inventory_snapshot()


def fact_classified_listing_event(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact_classified_listing_event()


STATIC_LOOKUPS_SQL = """
WITH codes AS (
    SELECT 'CHANNEL' AS lookup_type, c AS code FROM (VALUES ('EC'), ('STORE'), ('CLASSIFIED')) v(c)
    UNION SELECT 'PAYMENT_METHOD', upper(trim(payment_method)) FROM till_transactions
    UNION SELECT 'PAYMENT_METHOD', upper(trim(instrument_type)) FROM payment_captures
    UNION SELECT 'DELIVERY_METHOD', upper(trim(delivery_method)) FROM web_orders
    UNION SELECT 'RETURN_REASON', upper(trim(reason_code)) FROM return_cases
    UNION SELECT 'MOVEMENT_CLASS', CASE upper(trim(movement_type))
        WHEN 'SALE_PICK' THEN 'PICK' WHEN 'PICK' THEN 'PICK' WHEN 'RECEIPT' THEN 'RECEIPT' WHEN 'INBOUND' THEN 'RECEIPT'
        WHEN 'RETURN' THEN 'RETURN' WHEN 'RTN' THEN 'RETURN' WHEN 'DAMAGE' THEN 'DAMAGE' WHEN 'DMG' THEN 'DAMAGE'
        WHEN 'ADJUST' THEN 'ADJUSTMENT' WHEN 'ADJ' THEN 'ADJUSTMENT' WHEN 'TRANSFER_IN' THEN 'TRANSFER_IN'
        WHEN 'XFER_IN' THEN 'TRANSFER_IN' WHEN 'TRANSFER_OUT' THEN 'TRANSFER_OUT' WHEN 'XFER_OUT' THEN 'TRANSFER_OUT'
        ELSE 'UNMAPPED' END FROM stock_movements
)
SELECT lookup_type, code, sha256(lookup_type || ':' || code) AS lookup_key
FROM codes WHERE code IS NOT NULL AND code <> ''
"""

STORE_SNAPSHOT_FACT_SQL = f"""
WITH s AS ({SILVER_STORE_SNAPSHOTS_SQL})
SELECT node_id AS store_id, sku AS product_code, snapshot_date, sha256(strftime(snapshot_date, '%Y-%m-%d')) AS date_key,
       physical_qty, sellable_qty, is_reconstructed, anomaly_reason_code IS NOT NULL AS anomaly_flag,
       metric_certainty_level
FROM s
"""

ORDER_HEADER_SQL = f"""
SELECT 'EC' AS channel, upper(trim(order_number)) AS order_ref, CAST(placed_ts AT TIME ZONE 'UTC' AS DATE) AS date_iso,
       subtotal_excl_tax, tax_amount,
       CAST(CASE WHEN {ORDER_STATUS_SQL} = 'CANCELLED' THEN 0 ELSE subtotal_excl_tax END AS DECIMAL(18,2))
           AS confirmed_amount_excl_tax,
       'CONFIRMED' AS metric_certainty_level
FROM web_orders
UNION ALL
SELECT 'STORE', 'POS-' || CAST(txn_id AS VARCHAR), CAST(txn_ts AT TIME ZONE 'UTC' AS DATE), excl,
       CAST(total_incl_tax - excl AS DECIMAL(18,2)),
       CAST(CASE WHEN upper(trim(status_code)) IN ('CANCELLED', 'VOIDED') THEN 0 ELSE excl END AS DECIMAL(18,2)),
       'CONFIRMED'
FROM (SELECT *, CASE WHEN tax_amount IS NULL THEN {money_div_12_10_sql('total_incl_tax')}
                     ELSE CAST(total_incl_tax - tax_amount AS DECIMAL(18,2)) END AS excl FROM till_transactions)
"""


WAREHOUSE_SNAPSHOT_FACT_SQL = f"""
SELECT sku, node_id AS warehouse_id, snapshot_date, sha256(strftime(snapshot_date, '%Y-%m-%d')) AS date_key,
       physical_qty, atp_qty, core_atp_qty, is_third_party, anomaly_reason_code, 'CONFIRMED' AS metric_certainty_level
FROM ({_WAREHOUSE_SQL})
"""

LISTING_EVENT_FACT_SQL = f"""
SELECT event_id, listing_id, event_type AS event_type_code, event_ts,
       sha256(strftime(CAST(event_ts AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d')) AS date_key,
       gmv_weight, estimated_gmv, anomaly_reason_code, metric_certainty_level
FROM ({_LISTING_EVENTS_SQL})
"""
