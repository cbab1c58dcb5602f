"""Store, promotion and seller dimensions with the current values of every key in use, and versioned products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeloom.functions.calendar import DEFAULT_PHASES, phase_of
from storeloom.functions.columns import any_true, norm_code, sha256_hex
from storeloom.plans.marketplace import trust_of_sellers
from storeloom.plans.sqlparts import phase as _phase, utc_date as _utc_date
from storeloom.session import use_utc
from storeloom.sources.standing import merge_batch
from storeloom.sources.tables import Sources


def build_dim_store(till: DataFrame, web_orders: DataFrame, snapshots: DataFrame, movements: DataFrame) -> DataFrame:
    """Every store that tills, pickups or stock records know, with what it is known for."""

    def seen(df: DataFrame, column: str, kind: str) -> DataFrame:
        return df.select(F.col(column).alias("store_id"), F.lit(kind).alias("kind"))

    def in_stores(df: DataFrame) -> DataFrame:
        return df.where(norm_code("node_type") == "STORE")

    stores = (
        seen(till, "store_id", "till")
        .unionByName(seen(web_orders, "pickup_store_id", "pickup"))
        .unionByName(seen(in_stores(snapshots), "node_id", "stock"))
        .unionByName(seen(in_stores(movements), "node_id", "stock"))
        .where(F.col("store_id").isNotNull())
    )
    return stores.groupBy("store_id").agg(
        *[any_true(F.col("kind") == k).alias(c) for k, c in (("till", "has_tills"), ("pickup", "has_pickup"), ("stock", "has_stock"))]
    ).select(sha256_hex("store_id").alias("store_key"), "store_id", "has_tills", "has_pickup", "has_stock")


def build_dim_promotion(web_orders: DataFrame, phases=DEFAULT_PHASES) -> DataFrame:
    """Promo codes in use, when they were used, and whether the campaign used them."""
    used = web_orders.select(norm_code("promo_code").alias("promo_code"), F.to_date("placed_ts").alias("d")).where("promo_code != ''")
    return (
        used.groupBy("promo_code")
        .agg(
            F.min("d").alias("first_used"),
            F.max("d").alias("last_used"),
            any_true(phase_of("d", phases) == "CAMPAIGN").alias("used_in_campaign"),
        )
        .select(sha256_hex("promo_code").alias("promotion_key"), "promo_code", "first_used", "last_used", "used_in_campaign")
    )


def build_dim_seller(trust: DataFrame) -> DataFrame:
    """Business and private sellers with their current risk and trust tier."""
    private, business = F.col("listings") > 0, F.col("offers") + F.col("orders") > 0
    return trust.select(
        sha256_hex("seller_id").alias("seller_key"),
        "seller_id",
        F.when(private & business, "BOTH").when(private, "PRIVATE").otherwise("BUSINESS").alias("seller_type"),
        (F.lit(1) - F.col("trust_score")).cast("double").alias("seller_risk_score"),
        "trust_tier",
    )


PRODUCT_VALUES = ("product_name", "category", "unit_cost", "list_price")
#: Every delivered record; those that changed a value start a version.
PRODUCT_RECORDS = (
    "sku string, effective_at timestamp, delivery int, product_name string, category string, "
    "unit_cost decimal(18,2), list_price decimal(18,2), starts_version boolean"
)


def mark_product_versions(records: DataFrame) -> DataFrame:
    """The last delivered record of each product and time, marked where it differs from the record before."""
    each = records.groupBy("sku", "effective_at").agg(F.max_by(F.struct("delivery", *PRODUCT_VALUES), "delivery").alias("v"))
    values, by_time = F.struct(*PRODUCT_VALUES), Window.partitionBy("sku").orderBy("effective_at")
    return each.select("sku", "effective_at", "v.*").withColumn("starts_version", ~F.lag(values).over(by_time).eqNullSafe(values))


def merge_product_changes(changes: DataFrame, path: str) -> DataFrame:
    """Merge delivered changes into the standing product history at ``path``; returns the versioned dimension.

    ``changes`` has the catalogue's columns, ``effective_at`` and the number
    of its ``delivery``.  The history keeps records that changed nothing, so
    that a late one can split a period in two or join its neighbours:
    deliveries may come in any order, in parts and more than once.
    """
    changes = changes.where(F.col("sku").isNotNull()).withColumn("starts_version", F.lit(None))
    history = merge_batch(changes, path, ["sku"], PRODUCT_RECORDS, mark_product_versions)
    by_time, until = Window.partitionBy("sku").orderBy("effective_at"), F.col("valid_to")
    return (
        history.where("starts_version")
        .withColumn("version", F.row_number().over(by_time))
        .withColumn("valid_to", F.lead("effective_at").over(by_time))
        .select("sku", "version", *PRODUCT_VALUES, F.col("effective_at").alias("valid_from"), "valid_to", until.isNull().alias("is_current"))
    )


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    s = Sources(spark, root)
    return build_dim_store(s.till_transactions, s.web_orders, s.stock_snapshots, s.stock_movements)


def dim_promotion(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return build_dim_promotion(Sources(spark, root).web_orders)


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return build_dim_seller(trust_of_sellers(Sources(spark, root)))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables
# --------------------------------------------------------------------------

STORES_SQL = """
WITH t AS (SELECT DISTINCT store_id AS s FROM till_transactions),
w AS (SELECT DISTINCT pickup_store_id AS s FROM web_orders),
k AS (SELECT node_id AS s FROM stock_snapshots WHERE upper(trim(node_type)) = 'STORE'
      UNION SELECT node_id FROM stock_movements WHERE upper(trim(node_type)) = 'STORE'),
a AS (SELECT s FROM t UNION SELECT s FROM w UNION SELECT s FROM k)
SELECT sha256(CAST(s AS VARCHAR)) AS store_key, s AS store_id, EXISTS (SELECT 1 FROM t WHERE t.s = a.s) AS has_tills,
       EXISTS (SELECT 1 FROM w WHERE w.s = a.s) AS has_pickup, EXISTS (SELECT 1 FROM k WHERE k.s = a.s) AS has_stock
FROM a WHERE s IS NOT NULL
"""

PROMOTIONS_SQL = f"""
WITH p AS (SELECT upper(trim(promo_code)) AS c, {_utc_date('placed_ts')} AS d FROM web_orders)
SELECT sha256(c) AS promotion_key, c AS promo_code, min(d) AS first_used, max(d) AS last_used,
       coalesce(bool_or({_phase('d')} = 'CAMPAIGN'), FALSE) AS used_in_campaign
FROM p WHERE c <> '' GROUP BY c
"""
