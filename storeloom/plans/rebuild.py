"""Gold builds: the full star, the partial rebuild of facts fed by corrected
silver tables, and the quarantine split of flagged silver rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from storeloom.plans.checks import FACT_GRAINS
from storeloom.plans.gold import GOLD_TABLES, SilverStar, Star, gold_table
from storeloom.session import warehouse_root
from storeloom.sources.sinks import layer_exists, read_layer, write_overwrite

# Facts and the silver tables that feed them.
FACT_FEEDERS = {
    "fact_ecommerce_order_line": ("web_orders",),
    "fact_store_sale_line": ("till_transactions",),
    "fact_return_line": ("returns",),
    "fact_order_fulfilment": ("web_orders", "payments", "deliveries"),
    "fact_inventory_transaction": ("inventory_movements",),
    "fact_store_inventory_snapshot": ("store_snapshots",),
    "fact_warehouse_inventory_snapshot": ("warehouse_snapshots",),
    "fact_classified_listing_event": ("listing_events",),
    "fact_classified_listing_snapshot": ("listings",),
}

REBUILD_GRAINS = {
    **FACT_GRAINS,
    "fact_order_fulfilment": ["order_number"],
    "fact_warehouse_inventory_snapshot": ["sku", "warehouse_id", "snapshot_date"],
    "fact_classified_listing_event": ["event_id"],
}

# Date column and clustering key of the large facts, written one folder per month.
FACT_LAYOUT = {
    "fact_ecommerce_order_line": ("date_iso", ["order_number"]),
    "fact_store_sale_line": ("date_iso", ["txn_id"]),
    "fact_inventory_transaction": ("mdate", ["node_id", "product_code"]),
    "fact_store_inventory_snapshot": ("snapshot_date", ["store_id", "product_code"]),
    "fact_warehouse_inventory_snapshot": ("snapshot_date", ["warehouse_id", "sku"]),
    "fact_web_page_event": ("date_iso", ["session_id"]),
}


def write_gold(df: DataFrame, warehouse: str, name: str) -> DataFrame:
    date_col, keys = FACT_LAYOUT.get(name, (None, None))
    return write_overwrite(df, warehouse, "gold", name, partition_month_of=date_col, cluster_by=keys)


# Facts rebuilt side by side, so that the last tasks of one leave no cores idle.
FACTS_AT_ONCE = 4

STAR_TABLES = GOLD_TABLES + (
    "fact_warehouse_inventory_snapshot",
    "fact_classified_listing_event",
    "fact_order_header",
    "fact_delivery",
    "dim_store",
    "dim_promotion",
    "dim_seller",
    "fact_payment",
    "fact_refund",
    "fact_customer_review",
    "fact_customer_complaint",
)


class GrainViolation(AssertionError):
    pass


def assert_grain(name: str, df: DataFrame, grain: list[str]) -> None:
    """Raise when any grain value is held by more than one row."""
    dup = df.groupBy(*grain).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).limit(1).count()
    if dup:
        raise GrainViolation(f"{name} repeats its grain {grain}")


def build_star(spark: SparkSession, root: str, tables=STAR_TABLES) -> DataFrame:
    """Write every dimension and fact to the gold layer; return (table_name, row_count).

    The silver tables are written first and every fact is built from them.
    """
    wh = warehouse_root(spark, root)
    star = SilverStar(spark, root, wh)
    parts = []
    for name in tables:
        written = write_gold(gold_table(star, name), wh, name)
        parts.append(
            written.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_affected(
    spark: SparkSession, root: str, corrected: tuple[str, ...] | None = None
) -> DataFrame:
    """Overwrite only the facts fed by ``corrected`` silver tables (default: all).

    The row count of each fact before the rebuild comes from the gold layer
    (built in full first if absent); the grain of every rebuilt fact is
    asserted before it is written.  Repairs keep the grain, so the delta
    must be 0.

    Facts start from silver tables that are written once, so the grain is
    read from there and each rebuilt fact is written only to its own place.
    """
    wh = warehouse_root(spark, root)
    star = SilverStar(spark, root, wh)

    def rebuilt(name: str) -> tuple[str, int, int, int]:
        if not layer_exists(spark, wh, "gold", name):
            write_gold(gold_table(star, name), wh, name)
        before = read_layer(spark, wh, "gold", name).count()
        fresh = gold_table(star, name)
        assert_grain(name, fresh, REBUILD_GRAINS[name])
        after = write_gold(fresh, wh, name).count()
        return name, before, after, after - before

    affected = [
        f for f, feeders in FACT_FEEDERS.items() if corrected is None or set(feeders) & set(corrected)
    ]
    with ThreadPoolExecutor(FACTS_AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(rebuilt), name) for name in affected]
        rows = [fact.result() for fact in running]
    return spark.createDataFrame(rows, "fact_name string, rows_before long, rows_after long, delta long")


def gold_star_build(spark: SparkSession, root: str) -> DataFrame:
    return build_star(spark, root)


def gold_rebuild_affected(spark: SparkSession, root: str) -> DataFrame:
    return rebuild_affected(spark, root)


def quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean and the quarantined part of four silver tables; report the split."""
    star = Star(spark, root)
    wh = warehouse_root(spark, root)
    tables = {
        "silver_web_orders": (star.silver_web_orders(), star.src.web_orders),
        "silver_till_transactions": (star.silver_till(), star.src.till_transactions),
        "silver_returns": (star.silver_returns(), star.src.return_cases),
        "silver_listings": (star.silver_listings(), star.src.listings),
    }
    parts = []
    for name, (df, source) in tables.items():
        flagged = F.col("anomaly_reason_code").isNotNull()
        clean = write_overwrite(df.where(~flagged), wh, "silver", f"{name}_clean")
        held = write_overwrite(df.where(flagged), wh, "quarantine", name)
        c = clean.agg(F.count("*").alias("clean_rows"))
        q = held.agg(F.count("*").alias("quarantined_rows"))
        total = source.agg(F.count("*").alias("total_rows"))
        parts.append(
            c.crossJoin(q).crossJoin(total).select(
                F.lit(name).alias("table_name"),
                "clean_rows",
                "quarantined_rows",
                "total_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables
# --------------------------------------------------------------------------

def _quarantine_sql() -> str:
    from storeloom.plans import silver as S

    tables = {
        "silver_web_orders": S.SILVER_WEB_ORDERS_SQL,
        "silver_till_transactions": S.SILVER_TILL_TRANSACTIONS_SQL,
        "silver_returns": S.SILVER_RETURNS_SQL,
        "silver_listings": S.SILVER_LISTINGS_SQL,
    }
    parts = [
        f"SELECT '{n}' AS table_name, count(*) FILTER (WHERE anomaly_reason_code IS NULL) AS clean_rows, "
        f"count(*) FILTER (WHERE anomaly_reason_code IS NOT NULL) AS quarantined_rows, count(*) AS total_rows "
        f"FROM ({sql})"
        for n, sql in tables.items()
    ]
    return "\nUNION ALL\n".join(parts)


# Clean and quarantined row counts of four silver tables.
QUARANTINE_SPLIT_SQL = _quarantine_sql()
