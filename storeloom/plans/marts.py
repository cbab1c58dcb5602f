"""Marts layer: one job per KPI and the publication of all KPIs as named views.

Each ``kpi_*`` job takes a Spark session and the folder of raw tables and
returns the KPI as a lazy DataFrame planned from the raw scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.plans import kpis as K
from storeloom.plans.gold import MartStar, Star
from storeloom.session import warehouse_root
from storeloom.sources.sinks import layer_folder, layer_path, write_overwrite

MARTS_DATABASE = "marts"


def kpi_gsv(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_gsv(Star(spark, root))


def kpi_ncr(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_ncr(Star(spark, root))


def kpi_revenue_leakage(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_revenue_leakage(Star(spark, root))


def kpi_gross_margin_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_gross_margin_by_channel(Star(spark, root))


def kpi_net_margin_after_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_net_margin_after_fulfilment(Star(spark, root))


def kpi_confirmed_gmv(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_confirmed_gmv(Star(spark, root))


def kpi_estimated_classified_gmv(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_estimated_classified_gmv(Star(spark, root))


def kpi_campaign_incremental_revenue(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_campaign_incremental_revenue(Star(spark, root))


def kpi_atp_sku_loc_date(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_atp_sku_loc_date(Star(spark, root))


def kpi_stockout_rate(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_stockout_rate(Star(spark, root))


def kpi_oversell_count(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_oversell_count(Star(spark, root))


def kpi_inventory_accuracy_rate(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_inventory_accuracy_rate(Star(spark, root))


def kpi_return_to_restock_cycle_time(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_return_to_restock_cycle_time(Star(spark, root))


def kpi_open_box_conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_open_box_conversion_rate(Star(spark, root))


def kpi_cart_abandonment_rate(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_cart_abandonment_rate(Star(spark, root))


def kpi_checkout_conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_checkout_conversion_rate(Star(spark, root))


def kpi_browse_online_buy_in_store_rate(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_browse_online_buy_in_store_rate(Star(spark, root))


def kpi_browse_online_contact_classified_rate(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_browse_online_contact_classified_rate(Star(spark, root))


def kpi_bopis_pickup_readiness_time(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_bopis_pickup_readiness_time(Star(spark, root))


def kpi_boris_count(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_boris_count(Star(spark, root))


def kpi_on_time_delivery_rate(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_on_time_delivery_rate(Star(spark, root))


def kpi_payment_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_payment_failure_rate(Star(spark, root))


def kpi_active_listing_count(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_active_listing_count(Star(spark, root))


def kpi_listing_contact_rate(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_listing_contact_rate(Star(spark, root))


def kpi_relisting_rate(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_relisting_rate(Star(spark, root))


def kpi_duplicate_listing_inflation_factor(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_duplicate_listing_inflation_factor(Star(spark, root))


def kpi_seller_risk_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_seller_risk_score_distribution(Star(spark, root))


def kpi_validated_report_rate(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_validated_report_rate(Star(spark, root))


def publish_marts(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Materialise every KPI in the marts layer and expose it as ``<database>.vw_<kpi>``.

    The marts database lives in the shared warehouse folder; each view reads
    its materialised table, so dashboards never recompute the star.  The
    default database carries the tag of the source folder, so the marts of
    two folders stand side by side.
    Returns (view_name, location, row_count).
    """
    wh = warehouse_root(spark, root)
    database = database or f"{MARTS_DATABASE}_{wh.rsplit('/', 1)[-1]}"
    star = MartStar(spark, root, wh)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{layer_path(wh, 'marts', '_db')}'")
    published = []
    for name, kpi in K.KPIS.items():
        table = write_overwrite(kpi(star), wh, "marts", name)
        location = layer_folder(spark, wh, "marts", name)
        view = f"vw_{name[len('kpi_'):]}"
        spark.sql(f"DROP VIEW IF EXISTS {database}.{view}")
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{location}'")
        spark.sql(f"CREATE VIEW {database}.{view} AS SELECT * FROM {database}.{name}")
        published.append(
            table.agg(F.count("*").alias("row_count")).select(
                F.lit(f"{database}.{view}").alias("view_name"),
                F.lit(location).alias("location"),
                "row_count",
            )
        )
    out = published[0]
    for p in published[1:]:
        out = out.unionByName(p)
    return out


def marts_publish(spark: SparkSession, root: str) -> DataFrame:
    return publish_marts(spark, root)
