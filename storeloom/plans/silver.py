"""Silver layer: standardise the raw tables, flag anomalies and repair them.

Every transform keeps every input row (rows are flagged, never deleted) and
records which rule fired in ``anomaly_reason_code``: the sorted,
comma-joined reason codes.  Repairs keep the original value beside the
repaired one where the rule needs it.  The transforms are pure
``DataFrame -> DataFrame`` functions; the ``silver_*`` jobs at the bottom
read the raw tables, run one transform, write the silver table and return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeloom.functions.columns import (
    MONEY_TYPE,
    SCORE_TYPE,
    codes_list,
    codes_text,
    money,
    norm_code,
)
from storeloom.operators.windows import earlier_matches
from storeloom.session import use_utc, warehouse_root
from storeloom.sources.sinks import write_overwrite
from storeloom.sources.tables import Sources
from storeloom.plans.sqlparts import ORDER_STATUS as ORDER_STATUS_SQL, money_div_12_10 as money_div_12_10_sql

GUEST_CUSTOMER_ID = 9999
STORE_TAX_RATE = "1.2"  # store amounts include 20% tax

# Raw web order statuses mapped to one taxonomy (after trim and upper case).
ORDER_STATUS_SYNONYMS = {
    "CANCELED": "CANCELLED",
    "DISPATCHED": "SHIPPED",
    "PENDING": "PLACED",
    "IN PROGRESS": "PROCESSING",
}

# Store and warehouse movement types mapped to one signed taxonomy.
MOVEMENT_CLASSES = {
    "SALE_PICK": "PICK",
    "PICK": "PICK",
    "RECEIPT": "RECEIPT",
    "INBOUND": "RECEIPT",
    "RETURN": "RETURN",
    "RTN": "RETURN",
    "DAMAGE": "DAMAGE",
    "DMG": "DAMAGE",
    "ADJUST": "ADJUSTMENT",
    "ADJ": "ADJUSTMENT",
    "TRANSFER_IN": "TRANSFER_IN",
    "XFER_IN": "TRANSFER_IN",
    "TRANSFER_OUT": "TRANSFER_OUT",
    "XFER_OUT": "TRANSFER_OUT",
}
OUTBOUND_CLASSES = ("PICK", "DAMAGE", "TRANSFER_OUT")
INBOUND_CLASSES = ("RECEIPT", "RETURN", "TRANSFER_IN")
# Stock movements, and snapshots or listing events, that one task sorts to find redelivered copies.
MOVEMENTS_PER_TASK = 1_000_000
ROWS_PER_TASK = 500_000

# Estimated-GMV weight of each classified buyer signal.
GMV_WEIGHTS = {
    "SELLER_SOLD": "0.60",
    "OFFER_ACC": "0.30",
    "PHN_REVEAL": "0.15",
    "CHAT_START": "0.08",
}

# Courier scan time layouts: ISO with 'Z' or an offset, and a bare UTC form.
SCAN_TIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ssXXX", "yyyy-MM-dd HH:mm:ssXXX")
DRIFT_REPAIR_MAX_HOURS = 72
DRIFT_REPAIR_OFFSET_HOURS = 36


def _map_values(c, mapping: dict[str, str], default=None):
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr.otherwise(default if default is not None else c)


def _dealt(rows: DataFrame, count: int, per_task: int, *key: str) -> DataFrame:
    """Rows to be grouped by ``key``; those of a long table are dealt to tasks of about ``per_task``.

    Left alone, Spark joins tasks by their compressed size, and these tables
    compress so well that one task would sort millions of rows.
    """
    spark = rows.sparkSession
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    tasks = count // per_task
    return rows.repartition(tasks, *key) if tasks > usual else rows


# --------------------------------------------------------------------------
# Web orders
# --------------------------------------------------------------------------


def standardise_web_orders(web_orders: DataFrame) -> DataFrame:
    """Standardise statuses, zero cancelled revenue and rekey guest checkouts."""
    status = _map_values(norm_code("order_status"), ORDER_STATUS_SYNONYMS)
    df = web_orders.select(
        norm_code("order_number").alias("order_number"),
        "customer_id",
        "session_id",
        status.alias("status"),
        "placed_ts",
        "subtotal_excl_tax",
        "tax_amount",
        "shipping_fee",
        "promo_code",
        norm_code("delivery_method").alias("delivery_method"),
        "pickup_store_id",
        "lines",
        "status_history",
    )
    is_guest = F.col("customer_id") == GUEST_CUSTOMER_ID
    cancelled = F.col("status") == "CANCELLED"
    codes = codes_list(
        (cancelled & (F.col("subtotal_excl_tax") > 0), "CANCELLED_ORDER_IN_REVENUE"),
        (is_guest, "PLACEHOLDER_CUSTOMER_ID_COLLISION"),
    )
    return (
        df.withColumn(
            "customer_key",
            F.when(
                is_guest,
                F.concat(F.lit("GUEST-"), F.coalesce("session_id", "order_number")),
            ).otherwise(F.col("customer_id").cast("string")),
        )
        .withColumn(
            "confirmed_revenue_excl_tax",
            F.when(cancelled, F.lit(0).cast(MONEY_TYPE)).otherwise(F.col("subtotal_excl_tax")),
        )
        .withColumn("_codes", codes)
        .withColumn("anomaly_reason_code", codes_text(F.col("_codes")))
        .withColumn("anomaly_flag", F.size("_codes") > 0)
        .withColumn("resolution_applied", F.col("anomaly_flag"))
        .withColumn(
            "data_quality_status",
            F.when(F.col("anomaly_flag"), F.lit("RESOLVED")).otherwise(F.lit("CLEAN")),
        )
        .drop("_codes")
    )


SILVER_WEB_ORDER_COLUMNS = [
    "order_number",
    "customer_key",
    "status",
    "placed_ts",
    "subtotal_excl_tax",
    "confirmed_revenue_excl_tax",
    "anomaly_flag",
    "anomaly_reason_code",
    "data_quality_status",
]


# --------------------------------------------------------------------------
# Store till transactions
# --------------------------------------------------------------------------


def standardise_till_transactions(till: DataFrame) -> DataFrame:
    """Tax-exclusive store amounts; cancelled or voided sales carry no confirmed revenue."""
    status = norm_code("status_code")
    excl = F.when(
        F.col("tax_amount").isNull(),
        money(F.col("total_incl_tax") / F.lit(STORE_TAX_RATE).cast("decimal(2,1)")),
    ).otherwise((F.col("total_incl_tax") - F.col("tax_amount")).cast(MONEY_TYPE))
    void = F.col("status").isin("CANCELLED", "VOIDED")
    codes = codes_list(
        (F.lit(True), "TAX_SHIPPING_INCLUSION_MISMATCH"),
        (void & (F.col("total_incl_tax") > 0), "CANCELLED_ORDER_IN_REVENUE"),
    )
    return (
        till.withColumn("status", status)
        .withColumn("amount_excl_tax", excl)
        .withColumn(
            "confirmed_amount_excl_tax",
            F.when(void, F.lit(0).cast(MONEY_TYPE)).otherwise(F.col("amount_excl_tax")),
        )
        .withColumn("_codes", codes)
        .withColumn("anomaly_reason_code", codes_text(F.col("_codes")))
        .withColumn("anomaly_flag", F.size("_codes") > 0)
        .withColumn("resolution_applied", F.col("anomaly_flag"))
        .withColumn(
            "data_quality_status",
            F.when(F.col("anomaly_flag"), F.lit("RESOLVED")).otherwise(F.lit("CLEAN")),
        )
        .drop("_codes")
    )


SILVER_TILL_COLUMNS = [
    "txn_id",
    "store_id",
    "status",
    "txn_ts",
    "total_incl_tax",
    "amount_excl_tax",
    "confirmed_amount_excl_tax",
    "anomaly_flag",
    "anomaly_reason_code",
    "data_quality_status",
]


# --------------------------------------------------------------------------
# Payments
# --------------------------------------------------------------------------


def first_cancelled_epoch():
    """Earliest cancellation of an order row, in epoch seconds.

    The status history is an array inside the order row, so higher-order
    functions reduce it without exploding.
    """
    cancelled = F.filter("status_history", lambda h: norm_code(h["status"]).isin("CANCELLED", "CANCELED"))
    return F.array_min(F.transform(cancelled, lambda h: h["status_epoch"]))


def order_cancellations(web_orders: DataFrame) -> DataFrame:
    """One row per normalised order number with its earliest cancellation time."""
    return (
        web_orders.select(
            norm_code("order_number").alias("order_number"), first_cancelled_epoch().alias("cancelled_epoch")
        )
        .groupBy("order_number")
        .agg(F.min("cancelled_epoch").alias("cancelled_epoch"))
    )


def link_payments(payments: DataFrame, web_orders: DataFrame) -> DataFrame:
    """Link gateway attempts to orders by their damaged reference and flag captures on cancelled orders."""
    orders = order_cancellations(web_orders)
    p = payments.withColumn("_ref", norm_code("order_ref"))
    joined = p.join(orders, p["_ref"] == orders["order_number"], "left")
    captured = F.timestamp_seconds("captured_epoch")
    cancelled = F.timestamp_seconds("cancelled_epoch")
    fires = F.col("captured_ts").isNotNull() & F.col("cancelled_ts").isNotNull()
    return (
        joined.select(
            "payment_id",
            F.col("order_number"),
            F.col("order_number").isNotNull().alias("matched"),
            norm_code("status_code").alias("status"),
            norm_code("instrument_type").alias("instrument_type"),
            "amount",
            F.timestamp_seconds("attempted_epoch").alias("attempted_ts"),
            captured.alias("captured_ts"),
            cancelled.alias("cancelled_ts"),
        )
        .withColumn("anomaly_flag", fires)
        .withColumn(
            "anomaly_reason_code",
            F.when(fires, F.lit("PAYMENT_CAPTURED_AFTER_CANCELLATION")),
        )
        .withColumn("strictly_after", F.when(fires, F.col("captured_ts") > F.col("cancelled_ts")))
        .withColumn("resolution_method", F.when(fires, F.lit("FLAGGED_REVERSAL_REQUIRED")))
        .withColumn("resolution_applied", fires)
    )


SILVER_PAYMENT_COLUMNS = [
    "payment_id",
    "order_number",
    "matched",
    "status",
    "amount",
    "attempted_ts",
    "captured_ts",
    "cancelled_ts",
    "anomaly_flag",
    "strictly_after",
    "resolution_method",
]


# --------------------------------------------------------------------------
# Courier scans and delivery milestones
# --------------------------------------------------------------------------


def parse_scan_time(c, formats=SCAN_TIME_FORMATS):
    """Parse the courier time layouts to UTC; a bare time is UTC, an offset converts."""
    s = F.trim(c)
    zoned = F.when(s.rlike(r"(Z|[+-]\d\d:\d\d)$"), s).otherwise(F.concat(s, F.lit("Z")))
    parsed = [F.try_to_timestamp(zoned, F.lit(f)) for f in formats]
    epoch = F.when(s.rlike(r"^\d{9,10}$"), F.timestamp_seconds(s.cast("long")))
    return F.coalesce(*parsed, epoch)


def parse_scans(scans: DataFrame) -> DataFrame:
    """Scan-level silver: parsed UTC time, normalised codes, unparseable times flagged."""
    ts = parse_scan_time(F.col("scan_time"))
    return scans.select(
        "scan_id",
        "shipment_id",
        norm_code("order_ref").alias("order_number"),
        norm_code("carrier_code").alias("carrier_code"),
        norm_code("event_type").alias("event_type"),
        "scan_time",
        ts.alias("scan_ts"),
        ts.isNull().alias("scan_time_unparsed"),
        "depot",
    )


def delivery_milestones(parsed_scans: DataFrame, web_orders: DataFrame) -> DataFrame:
    """One row per shipment: pickup and delivery, clock drift repaired, BOPIS collection check.

    Repeated scans need no deduplication here: every milestone is a minimum
    or an existence test, which repeats do not change.
    """
    per_shipment = parsed_scans.groupBy("shipment_id").agg(
        F.min("order_number").alias("order_number"),
        F.min("carrier_code").alias("carrier_code"),
        F.min(F.when(F.col("event_type") == "PICKED_UP", F.col("scan_ts"))).alias("pickup_ts"),
        F.min(F.when(F.col("event_type") == "DELIVERED", F.col("scan_ts"))).alias(
            "delivered_raw_ts"
        ),
        F.max(F.col("event_type") == "BOPIS_COLLECTED").alias("_collected"),
    )
    methods = (
        web_orders.select(
            norm_code("order_number").alias("order_number"),
            norm_code("delivery_method").alias("delivery_method"),
        )
        .groupBy("order_number")
        .agg(F.min("delivery_method").alias("delivery_method"))
    )
    df = per_shipment.join(methods, "order_number", "left")
    drift = F.col("delivered_raw_ts") < F.col("pickup_ts")
    gap_micros = F.unix_micros("pickup_ts") - F.unix_micros("delivered_raw_ts")
    repairable = drift & (gap_micros <= F.lit(DRIFT_REPAIR_MAX_HOURS * 3_600_000_000))
    return (
        df.withColumn(
            "delivered_ts",
            F.when(
                repairable,
                F.col("pickup_ts") + F.expr(f"INTERVAL {DRIFT_REPAIR_OFFSET_HOURS} HOURS"),
            ).otherwise(F.col("delivered_raw_ts")),
        )
        .withColumn(
            "resolution_method",
            F.when(repairable, F.lit("CORRECTED_DELIVERY_TS")).when(
                drift, F.lit("ESCALATED_MANUAL_REVIEW")
            ),
        )
        .withColumn(
            "metric_certainty_level",
            F.when(repairable, F.lit("INFERRED"))
            .when(drift, F.lit("UNRELIABLE"))
            .otherwise(F.lit("CONFIRMED")),
        )
        .withColumn(
            "collection_unconfirmed",
            (F.col("delivery_method") == "BOPIS")
            & F.col("delivered_raw_ts").isNotNull()
            & ~F.coalesce(F.col("_collected"), F.lit(False)),
        )
        .withColumn("collection_unconfirmed", F.coalesce("collection_unconfirmed", F.lit(False)))
        .withColumn(
            "anomaly_reason_code",
            codes_text(
                codes_list(
                    (drift, "DELIVERED_BEFORE_SHIPPED"),
                    (F.col("collection_unconfirmed"), "BOPIS_PICKUP_CONFIRMATION_MISSING"),
                )
            ),
        )
        .withColumn(
            "b_classification",
            F.when(F.col("collection_unconfirmed"), F.lit("TREAT_AS_FULFILLED")),
        )
        .withColumn(
            "resolved_codes",
            codes_list(
                (repairable, "DELIVERED_BEFORE_SHIPPED"),
                (F.col("collection_unconfirmed"), "BOPIS_PICKUP_CONFIRMATION_MISSING"),
            ),
        )
        .drop("_collected")
    )


SILVER_DELIVERY_COLUMNS = [
    "shipment_id",
    "order_number",
    "pickup_ts",
    "delivered_raw_ts",
    "delivered_ts",
    "resolution_method",
    "metric_certainty_level",
    "collection_unconfirmed",
]


# --------------------------------------------------------------------------
# Stock snapshots
# --------------------------------------------------------------------------


def _node_rows(snapshots: DataFrame, node_type: str) -> DataFrame:
    """Rows of one node type with repeated copies collapsed (copies share the grain)."""
    rows = snapshots.where(norm_code("node_type") == node_type)
    return _dealt(rows, snapshots.count(), ROWS_PER_TASK, "node_id", "sku").dropDuplicates(
        ["node_id", "sku", "snapshot_date"]
    )


def present_store_days(snapshots: DataFrame) -> DataFrame:
    """Counted store days with negative stock clamped; ``_next`` is the next counted day of the series.

    After the last count of a series, ``_next`` is the day after the latest date of any store snapshot.
    """
    present = _node_rows(snapshots, "STORE").select(
        "node_id", "sku", "snapshot_date", "physical_qty", "sellable_qty"
    )
    last_date = snapshots.where(norm_code("node_type") == "STORE").agg(F.max("snapshot_date").alias("_d"))
    negative = (F.col("physical_qty") < 0) | (F.col("sellable_qty") < 0)
    series = Window.partitionBy("node_id", "sku").orderBy("snapshot_date")
    return (
        present.crossJoin(F.broadcast(last_date))
        .withColumn("_negative", F.coalesce(negative, F.lit(False)))
        .withColumn(
            "physical_qty",
            F.when(F.col("physical_qty") < 0, F.lit(0).cast("long")).otherwise(F.col("physical_qty")),
        )
        .withColumn(
            "sellable_qty",
            F.when(F.col("sellable_qty") < 0, F.lit(0).cast("long")).otherwise(F.col("sellable_qty")),
        )
        .withColumn("_next", F.coalesce(F.lead("snapshot_date").over(series), F.date_add("_d", 1)))
    )


def clean_store_snapshots(snapshots: DataFrame) -> DataFrame:
    """Clamp negative store stock and fill missing days up to the latest snapshot date.

    A series is (node_id, sku).  Each present day is followed by the filled
    days up to the next present day (or up to the latest date ``D`` of any
    store snapshot), generated with ``sequence`` on the row itself, so the
    fill never joins against a calendar.
    """
    repaired = present_store_days(snapshots)
    present_rows = repaired.select(
        "node_id",
        "sku",
        "snapshot_date",
        "physical_qty",
        "sellable_qty",
        F.col("_negative").alias("oversell_flag"),
        F.lit(False).alias("is_reconstructed"),
        F.when(F.col("_negative"), F.lit("NEGATIVE_ATP")).alias("anomaly_reason_code"),
        F.lit("CONFIRMED").alias("metric_certainty_level"),
    )
    gaps = repaired.where(F.datediff("_next", "snapshot_date") > 1)
    filled_rows = gaps.select(
        "node_id",
        "sku",
        F.explode(
            F.sequence(F.date_add("snapshot_date", 1), F.date_sub("_next", 1))
        ).alias("snapshot_date"),
        "physical_qty",
        "sellable_qty",
        F.lit(False).alias("oversell_flag"),
        F.lit(True).alias("is_reconstructed"),
        F.lit("MISSING_INVENTORY_SNAPSHOT_DAY").alias("anomaly_reason_code"),
        F.lit("INFERRED").alias("metric_certainty_level"),
    )
    return present_rows.unionByName(filled_rows).withColumn(
        "resolution_applied", F.col("anomaly_reason_code").isNotNull()
    )


SILVER_STORE_SNAPSHOT_COLUMNS = [
    "node_id",
    "sku",
    "snapshot_date",
    "physical_qty",
    "sellable_qty",
    "oversell_flag",
    "is_reconstructed",
    "anomaly_reason_code",
    "metric_certainty_level",
]


def clean_warehouse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Zero phantom and negative ATP, clamp negative stock, split owned from third-party stock."""
    rows = _node_rows(snapshots, "WAREHOUSE")
    atp = F.col("atp_qty")
    phantom = (atp > 0) & (F.col("physical_qty") == 0)
    negative_atp = atp < 0
    negative_phys = F.col("physical_qty") < 0
    repaired_atp = F.when(phantom | negative_atp, F.lit(0).cast("long")).otherwise(atp)
    codes = codes_list(
        (phantom, "ATP_MISMATCH_WEBSITE_VS_WAREHOUSE"),
        (negative_atp | negative_phys, "NEGATIVE_ATP"),
    )
    return (
        rows.select(
            "node_id",
            "sku",
            "snapshot_date",
            F.when(negative_phys, F.lit(0).cast("long"))
            .otherwise(F.col("physical_qty"))
            .alias("physical_qty"),
            atp.alias("original_atp_qty"),
            repaired_atp.alias("atp_qty"),
            "is_third_party",
            codes.alias("_codes"),
        )
        .withColumn(
            "core_atp_qty",
            F.when(F.col("is_third_party"), F.lit(0).cast("long")).otherwise(F.col("atp_qty")),
        )
        .withColumn("anomaly_reason_code", codes_text(F.col("_codes")))
        .withColumn("anomaly_flag", F.size("_codes") > 0)
        .withColumn("resolution_applied", F.col("anomaly_flag"))
        .drop("_codes")
    )


SILVER_WAREHOUSE_SNAPSHOT_COLUMNS = [
    "node_id",
    "sku",
    "snapshot_date",
    "physical_qty",
    "original_atp_qty",
    "atp_qty",
    "core_atp_qty",
    "is_third_party",
    "anomaly_reason_code",
]


# --------------------------------------------------------------------------
# Stock movements
# --------------------------------------------------------------------------


def movement_class(movement_type):
    return _map_values(norm_code(movement_type), MOVEMENT_CLASSES, F.lit("UNMAPPED"))


def signed_quantity(cls, quantity):
    return (
        F.when(cls.isin(*OUTBOUND_CLASSES), -quantity)
        .when(cls.isin(*INBOUND_CLASSES), quantity)
        .when(cls == "ADJUSTMENT", quantity)
    )


def classify_movement_rows(movements: DataFrame) -> DataFrame:
    """Signed taxonomy of movement rows, without deduplication (row-level, streaming-safe)."""
    cls = movement_class(F.col("movement_type"))
    missing_ref = (cls == "PICK") & F.coalesce(
        F.trim(F.col("reference_number")) == "", F.lit(True)
    )
    return movements.select(
        norm_code("node_type").alias("node_type"),
        "movement_id",
        "node_id",
        "sku",
        cls.alias("movement_class"),
        signed_quantity(cls, F.col("quantity")).alias("quantity_delta"),
        "movement_ts",
        F.to_date("movement_ts").alias("movement_date"),
        F.when(missing_ref, F.lit("INVENTORY_MOVEMENT_NO_ORDER_REF")).alias(
            "anomaly_reason_code"
        ),
        F.when(missing_ref, F.lit("PROBABLE_MISSING_REF")).alias("b_classification"),
        F.when(missing_ref, F.lit("INFERRED"))
        .otherwise(F.lit("CONFIRMED"))
        .alias("metric_certainty_level"),
        "reference_number",
        "recorded_at",
    )


def classify_movements(movements: DataFrame) -> DataFrame:
    """One row per (node_type, movement_id): redelivered copies collapse to one.

    Finding the copies means sorting the ledger, so a long one is dealt to
    more tasks, each with about ``MOVEMENTS_PER_TASK`` rows.
    """
    key = ["node_type", "movement_id"]
    rows = classify_movement_rows(movements)
    return _dealt(rows, movements.count(), MOVEMENTS_PER_TASK, *key).dropDuplicates(key)


SILVER_MOVEMENT_COLUMNS = [
    "node_type",
    "movement_id",
    "node_id",
    "sku",
    "movement_class",
    "quantity_delta",
    "movement_ts",
    "movement_date",
    "anomaly_reason_code",
    "b_classification",
    "metric_certainty_level",
]


# --------------------------------------------------------------------------
# Returns
# --------------------------------------------------------------------------


def repair_returns(returns: DataFrame) -> DataFrame:
    """Repair restock-before-inspection and open-box-as-new; classify cross-month partial refunds."""
    pending_restock = (norm_code("inspection_status") == "PENDING") & (
        F.col("restocked_qty") > 0
    )
    open_as_new = (norm_code("condition_on_receipt") == "OPENED") & (
        norm_code("restocked_as_condition") == "NEW"
    )
    sale_month = F.trunc("sale_date", "month")
    refund_month = F.trunc("refund_date", "month")
    partial_later = (F.col("refund_amount") < F.col("sale_amount")) & (refund_month > sale_month)
    codes = codes_list(
        (pending_restock, "RETURNED_STOCK_COUNTED_BEFORE_INSPECTION"),
        (open_as_new, "OPEN_BOX_SOLD_AS_NEW"),
        (partial_later, "PARTIAL_REFUND_PERIOD_AMBIGUOUS"),
    )
    return (
        returns.withColumn("original_restocked_qty", F.col("restocked_qty"))
        .withColumn("original_restocked_as_condition", F.col("restocked_as_condition"))
        .withColumn("_codes", codes)
        .withColumn("_pending_restock", pending_restock)
        .withColumn("_open_as_new", open_as_new)
        .withColumn(
            "restocked_qty",
            F.when(F.col("_pending_restock"), F.lit(0).cast("long")).otherwise(F.col("restocked_qty")),
        )
        .withColumn(
            "restocked_as_condition",
            F.when(F.col("_open_as_new"), F.lit("OPEN_BOX")).otherwise(F.col("restocked_as_condition")),
        )
        .withColumn(
            "b_classification",
            F.when(partial_later, F.lit("RECOGNISE_IN_RETURN_PERIOD")),
        )
        .withColumn(
            "revenue_impact_return_period",
            F.when(
                refund_month != sale_month,
                F.coalesce(F.col("refund_amount"), F.lit(0).cast(MONEY_TYPE)),
            )
            .otherwise(F.lit(0).cast(MONEY_TYPE))
            .cast(MONEY_TYPE),
        )
        .withColumn(
            "is_boris_return",
            F.coalesce(
                (norm_code("origin_channel") == "EC") & (norm_code("return_channel") == "STORE"),
                F.lit(False),
            ),
        )
        .withColumn("anomaly_reason_code", codes_text(F.col("_codes")))
        .withColumn("anomaly_flag", F.size("_codes") > 0)
        .withColumn("resolution_applied", F.col("anomaly_flag"))
        .withColumn(
            "data_quality_status",
            F.when(F.col("anomaly_flag"), F.lit("RESOLVED")).otherwise(F.lit("CLEAN")),
        )
        .drop("_codes", "_pending_restock", "_open_as_new")
    )


SILVER_RETURN_COLUMNS = [
    "return_id",
    "restocked_qty",
    "restocked_as_condition",
    "b_classification",
    "revenue_impact_return_period",
    "is_boris_return",
    "anomaly_reason_code",
]


# --------------------------------------------------------------------------
# Classified listings and their events
# --------------------------------------------------------------------------


def image_key(c="image_hash"):
    return F.lower(F.trim(F.col(c)))


def flag_listings(listings: DataFrame) -> DataFrame:
    """Relists of sold or expired listings and photos shared by several sellers.

    ``relist_count`` counts the earlier closed listings of one seller and
    photo (split by creation day, so a photo relisted thousands of times is
    not one task); the ring size is a two-phase distinct count per photo
    joined back, which adaptive execution splits when one photo is hot.
    """
    df = (
        listings.withColumn("_image", image_key())
        .withColumn("status", norm_code("status_code"))
        .withColumn("_closed", F.col("status").isin("SOLD", "EXPIRED"))
    )
    df = earlier_matches(
        df, ["seller_id", "_image"], "created_at", "listing_id", "_closed", "relist_count", "_last_closed"
    )
    df = df.withColumn(
        "relisted_from_listing_id",
        F.when((F.col("status") == "ACTIVE") & (F.col("relist_count") > 0), F.col("_last_closed")),
    ).drop("_closed", "_last_closed")
    rings = (
        df.where(F.col("_image").isNotNull())
        .groupBy("_image")
        .agg(F.countDistinct("seller_id").alias("ring_seller_count"))
    )
    df = df.join(rings, "_image", "left").withColumn(
        "ring_seller_count", F.coalesce(F.col("ring_seller_count"), F.lit(1).cast("long"))
    )
    relisted = F.col("relisted_from_listing_id").isNotNull()
    ring = F.col("ring_seller_count") >= 2
    codes = codes_list(
        (relisted, "LISTING_SOLD_THEN_RELISTED"),
        (ring, "COORDINATED_FAKE_LISTING_RING"),
    )
    return (
        df.withColumn("exclude_from_gmv", relisted)
        .withColumn("_codes", codes)
        .withColumn("anomaly_reason_code", codes_text(F.col("_codes")))
        .withColumn("anomaly_flag", F.size("_codes") > 0)
        .withColumn("resolution_applied", F.col("anomaly_flag"))
        .withColumn(
            "resolution_method",
            F.when(relisted, F.lit("LINKED_RELISTING_EXCLUDED")).when(
                ring, F.lit("FLAGGED_FRAUD_RING")
            ),
        )
        .withColumn(
            "reliability",
            F.when(relisted | ring, F.lit("LOW")).otherwise(F.lit("NORMAL")),
        )
        .drop("_codes")
    )


SILVER_LISTING_COLUMNS = [
    "listing_id",
    "seller_id",
    "status",
    "asking_price",
    "relist_count",
    "relisted_from_listing_id",
    "ring_seller_count",
    "exclude_from_gmv",
    "anomaly_flag",
    "anomaly_reason_code",
]


def gmv_weight(event_type):
    expr = None
    for code, w in GMV_WEIGHTS.items():
        lit = F.lit(w).cast(SCORE_TYPE)
        expr = F.when(event_type == code, lit) if expr is None else expr.when(event_type == code, lit)
    return expr.otherwise(F.lit(0).cast(SCORE_TYPE))


def distinct_listing_events(events: DataFrame) -> DataFrame:
    """Listing events with redelivered copies collapsed (copies share the event id)."""
    return _dealt(events, events.count(), ROWS_PER_TASK, "event_id").dropDuplicates(["event_id"])


def value_listing_events(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Relabel seller-declared sales as estimates and value buyer signals with the GMV weights."""
    ev = distinct_listing_events(events).withColumn("event_type", norm_code("event_type_code"))
    prices = listings.select("listing_id", F.col("asking_price").alias("_price"))
    df = ev.join(prices, "listing_id", "left")
    weight = gmv_weight(F.col("event_type"))
    codes = codes_list(
        (F.col("event_type") == "SELLER_SOLD", "CLASSIFIED_SOLD_AS_CONFIRMED_REVENUE"),
        (F.col("gmv_weight") > 0, "ESTIMATED_CLASSIFIED_GMV"),
    )
    return (
        df.withColumn("gmv_weight", weight)
        .withColumn(
            "estimated_gmv",
            money(F.col("gmv_weight") * F.coalesce(F.col("_price"), F.lit(0).cast(MONEY_TYPE))),
        )
        .withColumn("_codes", codes)
        .withColumn("anomaly_reason_code", codes_text(F.col("_codes")))
        .withColumn("anomaly_flag", F.size("_codes") > 0)
        .withColumn("resolution_applied", F.col("anomaly_flag"))
        .withColumn(
            "metric_certainty_level",
            F.when(F.col("gmv_weight") > 0, F.lit("ESTIMATED")).otherwise(F.lit("CONFIRMED")),
        )
        .drop("_codes", "_price")
    )


SILVER_LISTING_EVENT_COLUMNS = [
    "event_id",
    "listing_id",
    "event_type",
    "event_ts",
    "gmv_weight",
    "estimated_gmv",
    "anomaly_reason_code",
    "metric_certainty_level",
]


# --------------------------------------------------------------------------
# Jobs: read raw tables, transform, write the silver table, return it
# --------------------------------------------------------------------------


def _job(spark: SparkSession, root: str) -> tuple[Sources, str]:
    use_utc(spark)
    return Sources(spark, root), warehouse_root(spark, root)


def silver_web_orders(spark: SparkSession, root: str) -> DataFrame:
    src, wh = _job(spark, root)
    out = standardise_web_orders(src.web_orders).select(SILVER_WEB_ORDER_COLUMNS)
    return write_overwrite(out, wh, "silver", "web_orders")


def silver_till_transactions(spark: SparkSession, root: str) -> DataFrame:
    src, wh = _job(spark, root)
    out = standardise_till_transactions(src.till_transactions).select(SILVER_TILL_COLUMNS)
    return write_overwrite(out, wh, "silver", "till_transactions")


def silver_payments(spark: SparkSession, root: str) -> DataFrame:
    src, wh = _job(spark, root)
    out = link_payments(src.payment_captures, src.web_orders).select(SILVER_PAYMENT_COLUMNS)
    return write_overwrite(out, wh, "silver", "payments")


def silver_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Writes the scan-level table (unparseable times flagged) and the milestone table."""
    src, wh = _job(spark, root)
    scans = write_overwrite(parse_scans(src.courier_scans), wh, "silver", "courier_scans")
    out = delivery_milestones(scans, src.web_orders).select(SILVER_DELIVERY_COLUMNS)
    return write_overwrite(out, wh, "silver", "deliveries")


def silver_store_snapshots(spark: SparkSession, root: str) -> DataFrame:
    src, wh = _job(spark, root)
    out = clean_store_snapshots(src.stock_snapshots).select(SILVER_STORE_SNAPSHOT_COLUMNS)
    return write_overwrite(out, wh, "silver", "store_snapshots")


def silver_warehouse_snapshots(spark: SparkSession, root: str) -> DataFrame:
    src, wh = _job(spark, root)
    out = clean_warehouse_snapshots(src.stock_snapshots).select(
        SILVER_WAREHOUSE_SNAPSHOT_COLUMNS
    )
    return write_overwrite(out, wh, "silver", "warehouse_snapshots")


def silver_inventory_movements(spark: SparkSession, root: str) -> DataFrame:
    src, wh = _job(spark, root)
    out = classify_movements(src.stock_movements).select(SILVER_MOVEMENT_COLUMNS)
    return write_overwrite(out, wh, "silver", "inventory_movements")


def silver_returns(spark: SparkSession, root: str) -> DataFrame:
    """Writes the full repaired table (originals kept beside repairs); returns the summary columns."""
    src, wh = _job(spark, root)
    full = write_overwrite(repair_returns(src.return_cases), wh, "silver", "returns")
    return full.select(SILVER_RETURN_COLUMNS)


def silver_listings(spark: SparkSession, root: str) -> DataFrame:
    """Writes the listing table plus the ring flags on sellers' accounts and on events."""
    src, wh = _job(spark, root)
    full = write_overwrite(flag_listings(src.listings), wh, "silver", "listings")
    ring = full.where(F.array_contains(F.split("anomaly_reason_code", ","), "COORDINATED_FAKE_LISTING_RING"))
    write_overwrite(
        ring.groupBy("seller_id").agg(F.count("*").alias("ring_listings")),
        wh,
        "silver",
        "ring_accounts",
    )
    ring_events = distinct_listing_events(src.listing_events).join(
        ring.select("listing_id"), "listing_id", "left_semi"
    )
    write_overwrite(
        ring_events.withColumn("anomaly_reason_code", F.lit("COORDINATED_FAKE_LISTING_RING")),
        wh,
        "silver",
        "ring_listing_events",
    )
    return full.select(SILVER_LISTING_COLUMNS)


def silver_listing_events(spark: SparkSession, root: str) -> DataFrame:
    src, wh = _job(spark, root)
    out = value_listing_events(src.listing_events, src.listings).select(
        SILVER_LISTING_EVENT_COLUMNS
    )
    return write_overwrite(out, wh, "silver", "listing_events")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables
# --------------------------------------------------------------------------

SILVER_WEB_ORDERS_SQL = f"""
WITH o AS (
    SELECT *, upper(trim(order_number)) AS onum, {ORDER_STATUS_SQL} AS st FROM web_orders
),
c AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN st = 'CANCELLED' AND subtotal_excl_tax > 0 THEN 'CANCELLED_ORDER_IN_REVENUE' END,
        CASE WHEN customer_id = 9999 THEN 'PLACEHOLDER_CUSTOMER_ID_COLLISION' END), '') AS codes
    FROM o
)
SELECT onum AS order_number,
       CASE WHEN customer_id = 9999 THEN 'GUEST-' || coalesce(session_id, onum)
            ELSE CAST(customer_id AS VARCHAR) END AS customer_key,
       st AS status, placed_ts, subtotal_excl_tax,
       CAST(CASE WHEN st = 'CANCELLED' THEN 0 ELSE subtotal_excl_tax END AS DECIMAL(18,2)) AS confirmed_revenue_excl_tax,
       codes IS NOT NULL AS anomaly_flag, codes AS anomaly_reason_code,
       CASE WHEN codes IS NOT NULL THEN 'RESOLVED' ELSE 'CLEAN' END AS data_quality_status
FROM c
"""

SILVER_TILL_TRANSACTIONS_SQL = f"""
WITH t AS (
    SELECT *, upper(trim(status_code)) AS st,
           CASE WHEN tax_amount IS NULL THEN {money_div_12_10_sql('total_incl_tax')}
                ELSE CAST(total_incl_tax - tax_amount AS DECIMAL(18,2)) END AS excl
    FROM till_transactions
),
c AS (
    SELECT *, concat_ws(',',
        CASE WHEN st IN ('CANCELLED', 'VOIDED') AND total_incl_tax > 0 THEN 'CANCELLED_ORDER_IN_REVENUE' END,
        'TAX_SHIPPING_INCLUSION_MISMATCH') AS codes
    FROM t
)
SELECT txn_id, store_id, st AS status, txn_ts, total_incl_tax, excl AS amount_excl_tax,
       CAST(CASE WHEN st IN ('CANCELLED', 'VOIDED') THEN 0 ELSE excl END AS DECIMAL(18,2)) AS confirmed_amount_excl_tax,
       TRUE AS anomaly_flag, codes AS anomaly_reason_code, 'RESOLVED' AS data_quality_status
FROM c
"""

SILVER_PAYMENTS_SQL = """
WITH orders AS (SELECT DISTINCT upper(trim(order_number)) AS onum FROM web_orders),
hist AS (SELECT upper(trim(order_number)) AS onum, unnest(status_history) AS h FROM web_orders),
canc AS (
    SELECT onum, min(h.status_epoch) AS ce FROM hist
    WHERE upper(trim(h.status)) IN ('CANCELLED', 'CANCELED') GROUP BY onum
),
p AS (
    SELECT p.*, o.onum, to_timestamp(c.ce) AS cancelled_ts, to_timestamp(p.captured_epoch) AS captured_ts
    FROM payment_captures p
    LEFT JOIN orders o ON o.onum = upper(trim(p.order_ref))
    LEFT JOIN canc c ON c.onum = o.onum
)
SELECT payment_id, onum AS order_number, onum IS NOT NULL AS matched, upper(trim(status_code)) AS status,
       amount, to_timestamp(attempted_epoch) AS attempted_ts, captured_ts, cancelled_ts,
       (captured_ts IS NOT NULL AND cancelled_ts IS NOT NULL) AS anomaly_flag,
       CASE WHEN captured_ts IS NOT NULL AND cancelled_ts IS NOT NULL THEN captured_ts > cancelled_ts END AS strictly_after,
       CASE WHEN captured_ts IS NOT NULL AND cancelled_ts IS NOT NULL THEN 'FLAGGED_REVERSAL_REQUIRED' END AS resolution_method
FROM p
"""

SILVER_RETURNS_SQL = """
WITH r AS (
    SELECT *,
        upper(trim(inspection_status)) = 'PENDING' AND restocked_qty > 0 AS pending_restock,
        upper(trim(condition_on_receipt)) = 'OPENED' AND upper(trim(restocked_as_condition)) = 'NEW' AS open_as_new,
        refund_amount < sale_amount AND date_trunc('month', refund_date) > date_trunc('month', sale_date) AS partial_later
    FROM return_cases
)
SELECT return_id,
       CASE WHEN pending_restock THEN 0 ELSE restocked_qty END AS restocked_qty,
       CASE WHEN open_as_new THEN 'OPEN_BOX' ELSE restocked_as_condition END AS restocked_as_condition,
       CASE WHEN partial_later THEN 'RECOGNISE_IN_RETURN_PERIOD' END AS b_classification,
       CAST(CASE WHEN date_trunc('month', refund_date) <> date_trunc('month', sale_date)
                 THEN coalesce(refund_amount, 0) ELSE 0 END AS DECIMAL(18,2)) AS revenue_impact_return_period,
       coalesce(upper(trim(origin_channel)) = 'EC' AND upper(trim(return_channel)) = 'STORE', FALSE) AS is_boris_return,
       nullif(concat_ws(',',
           CASE WHEN partial_later THEN 'PARTIAL_REFUND_PERIOD_AMBIGUOUS' END,
           CASE WHEN open_as_new THEN 'OPEN_BOX_SOLD_AS_NEW' END,
           CASE WHEN pending_restock THEN 'RETURNED_STOCK_COUNTED_BEFORE_INSPECTION' END), '') AS anomaly_reason_code
FROM r
"""

SILVER_WAREHOUSE_SNAPSHOTS_SQL = """
WITH w AS (
    SELECT DISTINCT node_id, sku, snapshot_date, physical_qty, atp_qty, is_third_party
    FROM stock_snapshots WHERE upper(trim(node_type)) = 'WAREHOUSE'
),
f AS (
    SELECT *, atp_qty > 0 AND physical_qty = 0 AS phantom,
           coalesce(atp_qty < 0, FALSE) OR coalesce(physical_qty < 0, FALSE) AS neg
    FROM w
),
r AS (
    SELECT node_id, sku, snapshot_date,
           CASE WHEN physical_qty < 0 THEN 0 ELSE physical_qty END AS physical_qty,
           atp_qty AS original_atp_qty,
           CASE WHEN phantom OR atp_qty < 0 THEN 0 ELSE atp_qty END AS atp_qty,
           is_third_party,
           nullif(concat_ws(',', CASE WHEN phantom THEN 'ATP_MISMATCH_WEBSITE_VS_WAREHOUSE' END,
                                 CASE WHEN neg THEN 'NEGATIVE_ATP' END), '') AS anomaly_reason_code
    FROM f
)
SELECT node_id, sku, snapshot_date, physical_qty, original_atp_qty, atp_qty,
       CASE WHEN is_third_party THEN 0 ELSE atp_qty END AS core_atp_qty,
       is_third_party, anomaly_reason_code
FROM r
"""

SILVER_INVENTORY_MOVEMENTS_SQL = """
WITH m AS (
    SELECT DISTINCT upper(trim(node_type)) AS node_type, movement_id, node_id, sku, movement_type,
           quantity, reference_number, movement_ts
    FROM stock_movements
),
c AS (
    SELECT *, CASE upper(trim(movement_type))
        WHEN 'SALE_PICK' THEN 'PICK' WHEN 'PICK' THEN 'PICK'
        WHEN 'RECEIPT' THEN 'RECEIPT' WHEN 'INBOUND' THEN 'RECEIPT'
        WHEN 'RETURN' THEN 'RETURN' WHEN 'RTN' THEN 'RETURN'
        WHEN 'DAMAGE' THEN 'DAMAGE' WHEN 'DMG' THEN 'DAMAGE'
        WHEN 'ADJUST' THEN 'ADJUSTMENT' WHEN 'ADJ' THEN 'ADJUSTMENT'
        WHEN 'TRANSFER_IN' THEN 'TRANSFER_IN' WHEN 'XFER_IN' THEN 'TRANSFER_IN'
        WHEN 'TRANSFER_OUT' THEN 'TRANSFER_OUT' WHEN 'XFER_OUT' THEN 'TRANSFER_OUT'
        ELSE 'UNMAPPED' END AS movement_class
    FROM m
),
f AS (SELECT *, movement_class = 'PICK' AND coalesce(trim(reference_number), '') = '' AS noref FROM c)
SELECT node_type, movement_id, node_id, sku, movement_class,
       CASE WHEN movement_class IN ('PICK', 'DAMAGE', 'TRANSFER_OUT') THEN -quantity
            WHEN movement_class IN ('RECEIPT', 'RETURN', 'TRANSFER_IN', 'ADJUSTMENT') THEN quantity END AS quantity_delta,
       movement_ts, CAST(movement_ts AT TIME ZONE 'UTC' AS DATE) AS movement_date,
       CASE WHEN noref THEN 'INVENTORY_MOVEMENT_NO_ORDER_REF' END AS anomaly_reason_code,
       CASE WHEN noref THEN 'PROBABLE_MISSING_REF' END AS b_classification,
       CASE WHEN noref THEN 'INFERRED' ELSE 'CONFIRMED' END AS metric_certainty_level
FROM f
"""

SILVER_LISTING_EVENTS_SQL = """
WITH e AS (
    SELECT DISTINCT event_id, listing_id, upper(trim(event_type_code)) AS event_type, event_ts FROM listing_events
),
w AS (
    SELECT e.*, CAST(CASE event_type WHEN 'SELLER_SOLD' THEN 0.60 WHEN 'OFFER_ACC' THEN 0.30
                       WHEN 'PHN_REVEAL' THEN 0.15 WHEN 'CHAT_START' THEN 0.08 ELSE 0 END AS DECIMAL(9,6)) AS gmv_weight,
           coalesce(l.asking_price, 0) AS price
    FROM e LEFT JOIN listings l USING (listing_id)
)
SELECT event_id, listing_id, event_type, event_ts, gmv_weight,
       CAST(round(gmv_weight * price, 2) AS DECIMAL(18,2)) AS estimated_gmv,
       nullif(concat_ws(',', CASE WHEN event_type = 'SELLER_SOLD' THEN 'CLASSIFIED_SOLD_AS_CONFIRMED_REVENUE' END,
                             CASE WHEN gmv_weight > 0 THEN 'ESTIMATED_CLASSIFIED_GMV' END), '') AS anomaly_reason_code,
       CASE WHEN gmv_weight > 0 THEN 'ESTIMATED' ELSE 'CONFIRMED' END AS metric_certainty_level
FROM w
"""

SILVER_LISTINGS_SQL = """
WITH l AS (
    SELECT *, lower(trim(image_hash)) AS img, upper(trim(status_code)) AS st FROM listings
),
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
           CASE WHEN l.st = 'ACTIVE' AND e.relist_count > 0 THEN e.last_closed END AS relisted_from_listing_id,
           coalesce(r.n, 1) AS ring_seller_count
    FROM l JOIN earlier e USING (listing_id) LEFT JOIN rings r ON r.img = l.img
)
SELECT listing_id, seller_id, st AS status, asking_price, relist_count, relisted_from_listing_id,
       ring_seller_count, relisted_from_listing_id IS NOT NULL AS exclude_from_gmv,
       relisted_from_listing_id IS NOT NULL OR ring_seller_count >= 2 AS anomaly_flag,
       nullif(concat_ws(',', CASE WHEN ring_seller_count >= 2 THEN 'COORDINATED_FAKE_LISTING_RING' END,
                             CASE WHEN relisted_from_listing_id IS NOT NULL THEN 'LISTING_SOLD_THEN_RELISTED' END), '')
           AS anomaly_reason_code
FROM x
"""

SILVER_STORE_SNAPSHOTS_SQL = """
WITH s AS (
    SELECT DISTINCT node_id, sku, snapshot_date, physical_qty, sellable_qty
    FROM stock_snapshots WHERE upper(trim(node_type)) = 'STORE'
),
d AS (SELECT max(snapshot_date) AS last_day FROM s),
series AS (SELECT node_id, sku, min(snapshot_date) AS first_day FROM s GROUP BY node_id, sku),
grid AS (
    SELECT node_id, sku, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS snapshot_date
    FROM series, d
),
j AS (
    SELECT g.node_id, g.sku, g.snapshot_date, s.snapshot_date IS NULL AS missing,
           CASE WHEN s.physical_qty < 0 THEN 0 ELSE s.physical_qty END AS p,
           CASE WHEN s.sellable_qty < 0 THEN 0 ELSE s.sellable_qty END AS q,
           coalesce(s.physical_qty < 0, FALSE) OR coalesce(s.sellable_qty < 0, FALSE) AS neg,
           CASE WHEN s.snapshot_date IS NOT NULL THEN g.snapshot_date END AS present_day
    FROM grid g LEFT JOIN s USING (node_id, sku, snapshot_date)
),
k AS (
    SELECT *, max(present_day) OVER (PARTITION BY node_id, sku ORDER BY snapshot_date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS src_day
    FROM j
)
SELECT k.node_id, k.sku, k.snapshot_date,
       CASE WHEN k.missing THEN src.p ELSE k.p END AS physical_qty,
       CASE WHEN k.missing THEN src.q ELSE k.q END AS sellable_qty,
       (NOT k.missing AND k.neg) AS oversell_flag,
       k.missing AS is_reconstructed,
       CASE WHEN k.missing THEN 'MISSING_INVENTORY_SNAPSHOT_DAY' WHEN k.neg THEN 'NEGATIVE_ATP' END AS anomaly_reason_code,
       CASE WHEN k.missing THEN 'INFERRED' ELSE 'CONFIRMED' END AS metric_certainty_level
FROM k JOIN j AS src ON src.node_id = k.node_id AND src.sku = k.sku AND src.snapshot_date = k.src_day
"""

SILVER_DELIVERIES_SQL = """
WITH sc AS (
    SELECT shipment_id, upper(trim(order_ref)) AS onum, upper(trim(event_type)) AS t,
           coalesce(
               timezone('UTC', try_strptime(trim(scan_time), '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP),
               try_strptime(trim(scan_time), '%Y-%m-%dT%H:%M:%S%z')::TIMESTAMPTZ,
               timezone('UTC', try_strptime(trim(scan_time), '%Y-%m-%d %H:%M:%S')::TIMESTAMP)) AS ts
    FROM courier_scans
),
per AS (
    SELECT shipment_id, min(onum) AS order_number,
           min(ts) FILTER (WHERE t = 'PICKED_UP') AS pickup_ts,
           min(ts) FILTER (WHERE t = 'DELIVERED') AS delivered_raw_ts,
           bool_or(t = 'BOPIS_COLLECTED') AS collected
    FROM sc GROUP BY shipment_id
),
m AS (
    SELECT upper(trim(order_number)) AS order_number, min(upper(trim(delivery_method))) AS method
    FROM web_orders GROUP BY 1
),
x AS (
    SELECT per.*, m.method,
           delivered_raw_ts < pickup_ts AS drift,
           delivered_raw_ts < pickup_ts AND epoch_us(pickup_ts) - epoch_us(delivered_raw_ts) <= CAST(259200000000 AS BIGINT) AS fixable
    FROM per LEFT JOIN m USING (order_number)
)
SELECT shipment_id, order_number, pickup_ts, delivered_raw_ts,
       CASE WHEN fixable THEN pickup_ts + INTERVAL 36 HOUR ELSE delivered_raw_ts END AS delivered_ts,
       CASE WHEN fixable THEN 'CORRECTED_DELIVERY_TS' WHEN drift THEN 'ESCALATED_MANUAL_REVIEW' END AS resolution_method,
       CASE WHEN fixable THEN 'INFERRED' WHEN drift THEN 'UNRELIABLE' ELSE 'CONFIRMED' END AS metric_certainty_level,
       coalesce(method = 'BOPIS' AND delivered_raw_ts IS NOT NULL AND NOT coalesce(collected, FALSE), FALSE)
           AS collection_unconfirmed
FROM x
"""
