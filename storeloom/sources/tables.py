"""Declared schemas of the twelve raw source tables and their readers.

Reading with a declared schema skips schema inference (no footer scan of
every file on a large dataset) and fails fast when an extract drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "catalogue": _schema(
        ("sku", StringType()),
        ("product_name", StringType()),
        ("brand", StringType()),
        ("department", StringType()),
        ("category", StringType()),
        ("subcategory", StringType()),
        ("unit_cost", MONEY),
        ("list_price", MONEY),
        ("is_active", BooleanType()),
        ("updated_at", TimestampType()),
    ),
    "shoppers": _schema(
        ("record_id", LongType()),
        ("source_system", StringType()),
        ("customer_id", LongType()),
        ("loyalty_card_number", StringType()),
        ("account_id", LongType()),
        ("full_name", StringType()),
        ("email", StringType()),
        ("email_md5", StringType()),
        ("phone", StringType()),
        ("country_code", StringType()),
        ("loyalty_tier", StringType()),
        ("updated_at", TimestampType()),
    ),
    "web_orders": _schema(
        ("order_number", StringType()),
        ("customer_id", LongType()),
        ("session_id", StringType()),
        ("order_status", StringType()),
        ("placed_ts", TimestampType()),
        ("subtotal_excl_tax", MONEY),
        ("tax_amount", MONEY),
        ("shipping_fee", MONEY),
        ("promo_code", StringType()),
        ("delivery_method", StringType()),
        ("pickup_store_id", LongType()),
        (
            "lines",
            ArrayType(
                _schema(
                    ("line_id", IntegerType()),
                    ("sku", StringType()),
                    ("quantity", IntegerType()),
                    ("unit_price_excl_tax", MONEY),
                    ("line_subtotal_excl_tax", MONEY),
                )
            ),
        ),
        (
            "status_history",
            ArrayType(_schema(("status", StringType()), ("status_epoch", LongType()))),
        ),
    ),
    "till_transactions": _schema(
        ("txn_id", LongType()),
        ("store_id", LongType()),
        ("status_code", StringType()),
        ("txn_ts", TimestampType()),
        ("loyalty_card_number", StringType()),
        ("total_incl_tax", MONEY),
        ("tax_amount", MONEY),
        ("payment_method", StringType()),
        (
            "lines",
            ArrayType(
                _schema(
                    ("line_no", IntegerType()),
                    ("sku", StringType()),
                    ("quantity", IntegerType()),
                    ("gross_amount_incl_tax", MONEY),
                    ("discount_amount", MONEY),
                )
            ),
        ),
    ),
    "payment_captures": _schema(
        ("payment_id", LongType()),
        ("order_ref", StringType()),
        ("status_code", StringType()),
        ("instrument_type", StringType()),
        ("amount", MONEY),
        ("attempted_epoch", LongType()),
        ("captured_epoch", LongType()),
    ),
    "courier_scans": _schema(
        ("scan_id", LongType()),
        ("shipment_id", StringType()),
        ("order_ref", StringType()),
        ("carrier_code", StringType()),
        ("event_type", StringType()),
        ("scan_time", StringType()),
        ("depot", StringType()),
    ),
    "stock_movements": _schema(
        ("movement_id", LongType()),
        ("node_type", StringType()),
        ("node_id", LongType()),
        ("sku", StringType()),
        ("movement_type", StringType()),
        ("quantity", LongType()),
        ("reference_number", StringType()),
        ("movement_ts", TimestampType()),
        ("recorded_at", TimestampType()),
    ),
    "stock_snapshots": _schema(
        ("node_type", StringType()),
        ("node_id", LongType()),
        ("sku", StringType()),
        ("snapshot_date", DateType()),
        ("physical_qty", LongType()),
        ("sellable_qty", LongType()),
        ("atp_qty", LongType()),
        ("is_third_party", BooleanType()),
    ),
    "return_cases": _schema(
        ("return_id", LongType()),
        ("order_ref", StringType()),
        ("origin_channel", StringType()),
        ("return_channel", StringType()),
        ("line_no", IntegerType()),
        ("sku", StringType()),
        ("quantity", IntegerType()),
        ("reason_code", StringType()),
        ("request_date", DateType()),
        ("receipt_date", DateType()),
        ("inspection_status", StringType()),
        ("condition_on_receipt", StringType()),
        ("restocked_as_condition", StringType()),
        ("restocked_qty", LongType()),
        ("sale_date", DateType()),
        ("sale_amount", MONEY),
        ("refund_amount", MONEY),
        ("refund_date", DateType()),
    ),
    "listings": _schema(
        ("listing_id", LongType()),
        ("seller_id", LongType()),
        ("title", StringType()),
        ("description", StringType()),
        ("image_hash", StringType()),
        ("status_code", StringType()),
        ("asking_price", MONEY),
        ("category", StringType()),
        ("created_at", TimestampType()),
    ),
    "listing_events": _schema(
        ("event_id", LongType()),
        ("listing_id", LongType()),
        ("actor_id", LongType()),
        ("event_type_code", StringType()),
        ("offer_amount", MONEY),
        ("event_ts", TimestampType()),
        ("recorded_at", TimestampType()),
    ),
    "page_events": _schema(
        ("event_id", LongType()),
        ("session_id", StringType()),
        ("visitor_id", StringType()),
        ("customer_id", LongType()),
        ("event_ts", TimestampType()),
        ("event_type_code", StringType()),
        ("sku", StringType()),
        ("page_url", StringType()),
        ("utm_source", StringType()),
        ("utm_campaign", StringType()),
        ("recorded_at", TimestampType()),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Feeds of customer care and of third-party sellers. Jobs read them in place; they have no bronze copy.
FEED_SCHEMAS: dict[str, StructType] = {
    "reviews": _schema(
        ("review_id", LongType()),
        ("order_number", StringType()),
        ("customer_id", LongType()),
        ("review_type", StringType()),
        ("sku", StringType()),
        ("stars", IntegerType()),
        ("submitted_at", TimestampType()),
        ("is_verified_purchase", BooleanType()),
        ("body", StringType()),
    ),
    "support_cases": _schema(
        ("case_id", LongType()),
        ("customer_id", LongType()),
        ("channel", StringType()),
        ("category", StringType()),
        ("incident_ref", StringType()),
        ("opened_at", TimestampType()),
        ("closed_at", TimestampType()),
        ("outcome", StringType()),
        ("fault_party", StringType()),
        ("is_duplicate_flag", BooleanType()),
    ),
    "marketplace_offers": _schema(
        ("offer_id", LongType()),
        ("seller_id", LongType()),
        ("sku", StringType()),
        ("title", StringType()),
        ("description", StringType()),
        ("offer_price", MONEY),
        ("fulfilled_by", StringType()),
        ("updated_at", TimestampType()),
    ),
    "marketplace_orders": _schema(
        ("seller_order_id", LongType()),
        ("offer_id", LongType()),
        ("seller_id", LongType()),
        ("customer_id", LongType()),
        ("status_code", StringType()),
        ("placed_at", TimestampType()),
        ("promised_ship_at", TimestampType()),
        ("shipped_at", TimestampType()),
        ("amount_excl_tax", MONEY),
        ("buyer_asked_at", TimestampType()),
        ("seller_replied_at", TimestampType()),
    ),
}
_READABLE = {**SCHEMAS, **FEED_SCHEMAS}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw source table from ``root`` with its declared schema."""
    return spark.read.schema(_READABLE[name]).parquet(table_path(root, name))


class Sources:
    """Lazy access to the raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in _READABLE:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
