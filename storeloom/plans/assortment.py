"""What sells and what runs out: products bought together, days of stock cover in stores, and demand by department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.functions.calendar import DEFAULT_PHASES, phase_of
from storeloom.functions.columns import norm_code
from storeloom.plans.gold import STORE_SALE_LINES_SQL, Star
from storeloom.plans.silver import SILVER_STORE_SNAPSHOTS_SQL, SILVER_WEB_ORDERS_SQL
from storeloom.sources.sinks import run_folder, stored

COVER_DAYS = 28
FORECAST_DAYS = 14
#: Days before the forecast from which levels are learned.
LEARNED_DAYS = 84
#: Phases of the calendar with sales of their own; all other days are ordinary.
SPECIAL_PHASES = ("RAMP", "CAMPAIGN")


def bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share a basket (a row with an array ``skus``), with their lift over chance.

    Pairs are formed within each row, so only sums per pair are shuffled.
    """
    products = F.array_sort(F.array_distinct(F.filter(F.transform("skus", norm_code), lambda s: s != "")))
    held = baskets.select(products.alias("skus")).where(F.size("skus") > 0)
    later = "transform(slice(skus, i + 2, size(skus)), b -> struct(a as sku_a, b as sku_b))"
    pairs = held.select(F.explode(F.expr(f"flatten(transform(skus, (a, i) -> {later}))")).alias("pair"))
    together = pairs.groupBy("pair.sku_a", "pair.sku_b").agg(F.count("*").alias("baskets_together"))
    each = held.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count("*").alias("n"))
    total = held.agg(F.count("*").alias("baskets"))
    lift = F.col("baskets_together") * F.col("baskets").cast("double") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return (
        together.join(each.toDF("sku_a", "baskets_a"), "sku_a").join(each.toDF("sku_b", "baskets_b"), "sku_b")
        .crossJoin(F.broadcast(total))
        .select("sku_a", "sku_b", "baskets_together", "baskets_a", "baskets_b", lift.alias("lift"))
    )


def stock_cover(snapshots: DataFrame, till: DataFrame, days: int = COVER_DAYS) -> DataFrame:
    """Days that each store's stock lasts at the rate of its last ``days`` days of completed sales."""
    latest = F.broadcast(snapshots.agg(F.max("snapshot_date").alias("latest")))
    on_latest = F.when(F.col("snapshot_date") == F.col("latest"), F.col("sellable_qty"))
    stock = snapshots.crossJoin(latest).groupBy(F.col("node_id").alias("store_id"), norm_code("sku").alias("sku")).agg(
        F.sum(on_latest).alias("sellable_qty")
    )
    sold = (
        till.where(F.col("status") == "COMPLETED").crossJoin(latest)
        .where(F.to_date("txn_ts").between(F.date_sub("latest", days - 1), F.col("latest")))
        .select("store_id", F.explode("lines").alias("line"))
        .groupBy("store_id", norm_code("line.sku").alias("sku")).agg(F.sum("line.quantity").alias("units_sold"))
        .where("sku is not null and units_sold > 0")
    )
    units = F.coalesce("units_sold", F.lit(0)).alias("units_sold")
    cover = F.when(F.col("units_sold") > 0, F.col("sellable_qty") / (F.col("units_sold") / F.lit(float(days))))
    return stock.join(sold, ["store_id", "sku"], "full").select("store_id", "sku", "sellable_qty", units, cover.alias("days_of_cover"))


def forecast_units(daily: DataFrame, departments: DataFrame, days: int = FORECAST_DAYS, phases=DEFAULT_PHASES) -> DataFrame:
    """Forecast, actual and last week's units of each department on the last ``days`` dates of ``daily``.

    ``daily`` has (department, date_iso, units).  A forecast is the
    department's mean of recent ordinary days, times how much the weekday and
    the campaign phase lift sales over all departments.
    """
    daily = stored(daily, run_folder(daily.sparkSession, "daily-units"))
    ends = F.broadcast(daily.agg(F.max("date_iso").alias("last"), F.min("date_iso").alias("first")))
    phase = phase_of("date_iso", phases)
    kind = F.when(phase.isin(*SPECIAL_PHASES), phase).otherwise("ORDINARY").alias("kind")
    start = F.greatest("first", F.date_sub("last", days + LEARNED_DAYS - 1))
    every_date = ends.select("last", F.explode(F.sequence(start, F.col("last"))).alias("date_iso"))
    dates = every_date.select("date_iso", kind, F.dayofweek("date_iso").alias("weekday"), (F.date_diff("last", "date_iso") < days).alias("held_out"))
    totals = daily.groupBy("date_iso").agg(F.sum("units").alias("units"))
    past = dates.where(~F.col("held_out")).join(totals, "date_iso", "left").fillna(0, ["units"])
    ordinary = past.where("kind = 'ORDINARY'")
    level = F.broadcast(ordinary.agg(F.avg("units").alias("level"), F.count("*").alias("n_dates")))
    lift = lambda rows, by: rows.groupBy(by).agg(F.avg("units").alias("mean")).crossJoin(level).select(
        by, F.when(F.col("level") > 0, F.col("mean") / F.col("level")).alias(f"{by}_lift")
    )
    recent = (
        daily.join(F.broadcast(ordinary.select("date_iso")), "date_iso").groupBy("department").agg(F.sum("units").alias("units"))
        .crossJoin(level).select("department", (F.col("units") / F.col("n_dates")).alias("usual"))
    )
    rows = departments.crossJoin(F.broadcast(dates.where("held_out").drop("held_out")))
    rows = rows.join(recent, "department", "left").join(F.broadcast(lift(ordinary, "weekday")), "weekday", "left")
    rows = rows.join(F.broadcast(lift(past, "kind")), "kind", "left").join(daily, ["department", "date_iso"], "left")
    held_out_weeks = F.floor((days - 1 - F.date_diff("last", "date_iso")) / 7).cast("int") + 1
    week_before = F.date_sub("date_iso", 7 * held_out_weeks)
    rows = rows.crossJoin(ends.select("last")).withColumn("week_before", week_before)
    before = daily.select("department", F.col("date_iso").alias("week_before"), F.col("units").alias("naive"))
    known = lambda c, default: F.coalesce(F.col(c), F.lit(default))
    forecast = known("usual", 0.0) * known("weekday_lift", 1.0) * known("kind_lift", 1.0)
    return rows.join(before, ["department", "week_before"], "left").select(
        "department", "date_iso", forecast.alias("forecast_units"), known("units", 0).alias("actual_units"), known("naive", 0).alias("naive_units")
    )


def frequently_bought_together(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    web = star.silver_web_orders().where(~F.col("status").eqNullSafe("CANCELLED")).select(F.col("lines.sku").alias("skus"))
    store = star.src.till_transactions.where(norm_code("status_code") == "COMPLETED").select(F.col("lines.sku").alias("skus"))
    return bought_together(web.unionAll(store))


def store_stock_cover(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return stock_cover(star.silver_store_snapshots(), star.silver_till())


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    web = star.fact_ecommerce_order_line().where(~F.col("status").eqNullSafe("CANCELLED")).select("sku", "date_iso", "quantity")
    store = star.fact_store_sale_line().where("status = 'COMPLETED'").select("sku", "date_iso", "quantity")
    products = star.dim_product().select("sku", "department")
    sold = web.unionAll(store).groupBy("sku", "date_iso").agg(F.sum("quantity").alias("units"))
    daily = sold.join(products, "sku").groupBy("department", "date_iso").agg(F.sum("units").alias("units"))
    return forecast_units(daily, products.select("department").distinct())


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables
# --------------------------------------------------------------------------

# Products that share a basket, by joining the lines of each basket.
BOUGHT_TOGETHER_SQL = f"""
WITH o AS ({SILVER_WEB_ORDERS_SQL}),
l AS (
    SELECT 'W' || w.order_number AS basket, unnest(lines) AS line FROM web_orders w
    JOIN o ON o.order_number = upper(trim(w.order_number)) WHERE o.status IS DISTINCT FROM 'CANCELLED'
    UNION ALL
    SELECT 'T' || txn_id, unnest(list_transform(lines, lambda x: {{'line_id': x.line_no, 'sku': x.sku, 'quantity': x.quantity,
        'unit_price_excl_tax': NULL, 'line_subtotal_excl_tax': NULL}}))
    FROM till_transactions WHERE upper(trim(status_code)) = 'COMPLETED'
),
b AS (SELECT DISTINCT basket, upper(trim(line.sku)) AS sku FROM l WHERE trim(line.sku) <> ''),
n AS (SELECT sku, count(*) AS n FROM b GROUP BY sku)
SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS baskets_together, any_value(na.n) AS baskets_a, any_value(nb.n) AS baskets_b,
       count(*) * (SELECT count(DISTINCT basket) FROM b) / (any_value(na.n) * any_value(nb.n)) AS lift
FROM b x JOIN b y ON x.basket = y.basket AND x.sku < y.sku JOIN n na ON na.sku = x.sku JOIN n nb ON nb.sku = y.sku
GROUP BY x.sku, y.sku
"""

# Stock on the latest snapshot date against completed till sales of the 28 dates that end with it.
STORE_STOCK_COVER_SQL = f"""
WITH s AS ({SILVER_STORE_SNAPSHOTS_SQL}),
d AS (SELECT max(snapshot_date) AS d FROM s),
k AS (
    SELECT node_id AS store_id, upper(trim(sku)) AS sku, sum(sellable_qty) FILTER (WHERE snapshot_date = (SELECT d FROM d)) AS q
    FROM s GROUP BY ALL
),
u AS (
    SELECT t.store_id, f.sku, sum(f.quantity) AS n FROM ({STORE_SALE_LINES_SQL}) f JOIN till_transactions t USING (txn_id)
    WHERE f.status = 'COMPLETED' AND f.sku IS NOT NULL AND f.date_iso BETWEEN (SELECT d - 27 FROM d) AND (SELECT d FROM d)
    GROUP BY ALL HAVING sum(f.quantity) > 0
)
SELECT store_id, sku, CAST(q AS BIGINT) AS sellable_qty, CAST(coalesce(n, 0) AS BIGINT) AS units_sold,
       CASE WHEN n > 0 THEN q / (n / 28) END AS days_of_cover
FROM k FULL JOIN u USING (store_id, sku)
"""
