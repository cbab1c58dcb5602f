"""Validation of the gold layer.

Each check returns its offending counts (or rows) and a ``passed`` column;
the inputs are parameters, so a check can be run against any table,
including a deliberately broken one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.functions.calendar import phase
from storeloom.functions.columns import norm_code
from storeloom.plans.gold import GOLD_TABLES, Star, gold_table
from storeloom.plans import kpis as K
from storeloom.plans.gold import SCAN_TIMES_CTE as _SCANS
from storeloom.plans.silver import SILVER_STORE_SNAPSHOTS_SQL as _STORE
from storeloom.plans.silver import ORDER_STATUS_SYNONYMS
from storeloom.plans.sqlparts import ORDER_STATUS, STORE_LINES_CTE as _ST

DEFAULT_TOLERANCE = "0.01"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """(name, row_count) of each table; all counts run in one job."""
    return _union(
        [df.agg(F.count("*").alias("row_count")).select(F.lit(n).alias(name_col), "row_count") for n, df in tables.items()]
    )


def completeness(tables: dict[str, DataFrame]) -> DataFrame:
    return (
        table_row_counts(tables, "gold_table")
        .withColumn("passed", F.col("row_count") > 0)
        .orderBy("row_count", "gold_table")
    )


def grain_duplicates(fact: str, df: DataFrame, grain: list[str]) -> DataFrame:
    """Number of grain values held by more than one row (NULL is a value)."""
    dups = df.groupBy(*grain).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    return dups.agg(F.count("*").alias("dup_groups")).select(F.lit(fact).alias("fact"), "dup_groups")


def orphan_keys(fk: str, df: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).alias("_k"))
    orphans = keys.join(F.broadcast(dim.select(F.col(dim_key).alias("_k"))), "_k", "left_anti")
    return orphans.agg(F.count("*").alias("orphan_rows")).select(F.lit(fk).alias("fk"), "orphan_rows")


def additive_breaks(store_lines: DataFrame, tolerance: str = DEFAULT_TOLERANCE) -> DataFrame:
    diff = F.abs(F.col("net_amount") - (F.col("gross_amount") - F.col("discount_amount")))
    out = store_lines.agg(
        F.count(F.when(diff > F.lit(tolerance).cast("decimal(18,2)"), 1)).alias("broken_rows")
    )
    return out.withColumn("passed", F.col("broken_rows") == 0)


def closing_balance_by_month(snapshots: DataFrame) -> DataFrame:
    """Semi-additive rollup: last snapshot per product and month, then summed over products."""
    last = snapshots.groupBy(
        "store_id", "product_code", F.trunc("snapshot_date", "month").alias("month_start")
    ).agg(F.max_by("physical_qty", "snapshot_date").alias("closing"))
    return last.groupBy("store_id", "month_start").agg(
        F.sum("closing").alias("closing_physical_qty"), F.count("*").alias("products")
    )


def inventory_balance(
    snapshots: DataFrame, movements: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Store-product pairs whose stock change over [start, end] differs from net ledger movements."""
    win = snapshots.where(F.col("snapshot_date").between(F.lit(start), F.lit(end)))
    ends = win.groupBy("store_id", "product_code").agg(
        F.min_by("physical_qty", "snapshot_date").alias("opening_qty"),
        F.max_by("physical_qty", "snapshot_date").alias("closing_qty"),
    )
    moves = (
        movements.where(
            (F.col("node_type") == "STORE") & F.col("mdate").between(F.lit(start), F.lit(end))
        )
        .groupBy(F.col("node_id").alias("store_id"), "product_code")
        .agg(F.sum("quantity_delta").alias("net_movement"))
    )
    out = ends.join(moves, ["store_id", "product_code"], "left").select(
        "store_id",
        "product_code",
        "opening_qty",
        "closing_qty",
        F.coalesce("net_movement", F.lit(0).cast("long")).alias("net_movement"),
        (F.col("closing_qty") - F.col("opening_qty")).alias("observed_change"),
    )
    return out.where(~F.col("observed_change").eqNullSafe(F.col("net_movement")))


def certainty_segregation(views: dict[str, DataFrame], estimated_view: str) -> DataFrame:
    parts = []
    for name, df in views.items():
        bad = (F.col("metric_certainty_level") == "ESTIMATED") & F.coalesce(
            F.col("is_confirmed_transaction"), F.lit(False)
        )
        if name == estimated_view:
            bad = bad | ~F.col("metric_certainty_level").eqNullSafe(F.lit("ESTIMATED"))
        parts.append(
            df.agg(F.count(F.when(bad, 1)).alias("bad_rows")).select(
                F.lit(name).alias("finance_view"), "bad_rows"
            )
        )
    return _union(parts).withColumn("passed", F.col("bad_rows") == 0)


def uncorrected_drift(deliveries: DataFrame, max_h: int = 72) -> DataFrame:
    gap = F.unix_micros("delivered_ts") - F.unix_micros("pickup_ts")
    bad = (
        (gap >= F.lit(-max_h * 3_600_000_000))
        & (gap < 0)
        & ~F.col("metric_certainty_level").eqNullSafe(F.lit("UNRELIABLE"))
    )
    out = deliveries.where(
        F.col("pickup_ts").isNotNull() & F.col("delivered_ts").isNotNull()
    ).agg(F.count(F.when(bad, 1)).alias("uncorrected_violations"))
    return out.withColumn("passed", F.col("uncorrected_violations") == 0)


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def check_completeness(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return completeness({n: gold_table(star, n) for n in GOLD_TABLES})


FACT_GRAINS = {
    "fact_ecommerce_order_line": ["order_number", "line_id"],
    "fact_store_sale_line": ["txn_id", "line_no"],
    "fact_return_line": ["return_id"],
    "fact_inventory_transaction": ["movement_id", "node_type"],
    "fact_store_inventory_snapshot": ["store_id", "product_code", "snapshot_date"],
    "fact_web_page_event": ["session_id", "event_id"],
    "fact_classified_listing_snapshot": ["listing_id"],
}


def check_grain(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    parts = [grain_duplicates(f, gold_table(star, f).select(*g), g) for f, g in FACT_GRAINS.items()]
    return _union(parts).withColumn("passed", F.col("dup_groups") == 0)


def check_date_key_integrity(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    dim = star.dim_date()
    keys = [
        ("fact_ecommerce_order_line.date_key", star.fact_ecommerce_order_line(), "date_key"),
        ("fact_return_line.request_date_key", star.fact_return_line(), "request_date_key"),
        ("fact_return_line.receipt_date_key", star.fact_return_line(), "receipt_date_key"),
        ("fact_inventory_transaction.date_key", star.fact_inventory_transaction(), "date_key"),
        ("fact_store_inventory_snapshot.date_key", star.fact_store_inventory_snapshot(), "date_key"),
    ]
    parts = [orphan_keys(fk, df, col, dim, "date_key") for fk, df, col in keys]
    return _union(parts).withColumn("passed", F.col("orphan_rows") == 0)


def check_additive(spark: SparkSession, root: str, tolerance: str = DEFAULT_TOLERANCE) -> DataFrame:
    return additive_breaks(Star(spark, root).fact_store_sale_line(), tolerance)


def semi_additive_rollup(spark: SparkSession, root: str) -> DataFrame:
    return closing_balance_by_month(Star(spark, root).fact_store_inventory_snapshot())


def check_certainty_complete(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    facts = (
        "fact_ecommerce_order_line",
        "fact_return_line",
        "fact_order_fulfilment",
        "fact_inventory_transaction",
        "fact_store_inventory_snapshot",
    )
    parts = [
        gold_table(star, f)
        .agg(F.count(F.when(F.col("metric_certainty_level").isNull(), 1)).alias("null_certainty"))
        .select(F.lit(f).alias("fact"), "null_certainty")
        for f in facts
    ]
    return _union(parts).withColumn("passed", F.col("null_certainty") == 0)


def check_period_coverage(
    spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    star = Star(spark, root)
    p = phase("CAMPAIGN")
    start, end = start or p.start, end or p.end
    facts = [
        ("fact_ecommerce_order_line", star.fact_ecommerce_order_line(), "date_iso"),
        ("fact_store_sale_line", star.fact_store_sale_line(), "date_iso"),
        ("fact_inventory_transaction", star.fact_inventory_transaction(), "mdate"),
        ("fact_web_page_event", star.fact_web_page_event(), "date_iso"),
    ]
    parts = [
        df.agg(
            F.count(F.when(F.col(c).between(F.lit(start), F.lit(end)), 1)).alias("rows_in_window")
        ).select(F.lit(n).alias("fact"), "rows_in_window")
        for n, df, c in facts
    ]
    return _union(parts).withColumn("passed", F.col("rows_in_window") >= 1)


def check_inventory_balance(
    spark: SparkSession,
    root: str,
    start: dt.date = dt.date(2024, 8, 1),
    end: dt.date = dt.date(2024, 8, 31),
) -> DataFrame:
    star = Star(spark, root)
    return inventory_balance(
        star.fact_store_inventory_snapshot(), star.fact_inventory_transaction(), start, end
    )


def check_certainty_segregation(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    views = {name: K.KPIS[name](star) for name in K.FINANCE_KPIS}
    return certainty_segregation(views, "kpi_estimated_classified_gmv")


def check_temporal(spark: SparkSession, root: str, max_h: int = 72) -> DataFrame:
    return uncorrected_drift(Star(spark, root).silver_deliveries(), max_h)


#: Status column and known codes of each system that reports one.
STATUS_CODES = {
    "WEB": ("web_orders", "order_status", ("PLACED", "PAID", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")),
    "TILL": ("till_transactions", "status_code", ("COMPLETED", "VOIDED", "CANCELLED", "REFUNDED")),
    "PAYMENT": ("payment_captures", "status_code", ("CAPTURED", "DECLINED", "AUTHORISED", "VOIDED", "REFUNDED")),
    "LISTING": ("listings", "status_code", ("ACTIVE", "SOLD", "EXPIRED", "REMOVED", "DRAFT")),
    "MARKETPLACE": ("marketplace_orders", "status_code", ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")),
}


def check_status_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every status code in use, what it means, and whether any mapping covers it."""
    src = Star(spark, root).src
    parts = []
    for source, (table, column, known) in STATUS_CODES.items():
        meaning = dict(zip(known, known)) | (ORDER_STATUS_SYNONYMS if source == "WEB" else {})
        canonical = F.create_map(*[F.lit(x) for pair in meaning.items() for x in pair])[F.col("code")]
        counts = src.table(table).groupBy(norm_code(column).alias("code")).agg(F.count("*").alias("row_count"))
        parts.append(
            counts.where(F.col("code").isNotNull()).select(
                F.lit(source).alias("source"),
                "code",
                canonical.alias("canonical_status"),
                canonical.isNotNull().alias("is_mapped"),
                "row_count",
            )
        )
    return _union(parts)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables
# --------------------------------------------------------------------------


UNCORRECTED_DRIFT_SQL = f"""
WITH {_SCANS}
SELECT count(*) FILTER (WHERE epoch_us(delivered) - epoch_us(pickup) >= CAST(-259200000000 AS BIGINT) AND delivered < pickup AND lvl <> 2)
           AS uncorrected_violations,
       count(*) FILTER (WHERE epoch_us(delivered) - epoch_us(pickup) >= CAST(-259200000000 AS BIGINT) AND delivered < pickup AND lvl <> 2) = 0 AS passed
FROM ship3 WHERE pickup IS NOT NULL AND delivered IS NOT NULL
"""

ADDITIVE_BREAKS_SQL = f"""
WITH {_ST}
SELECT count(*) FILTER (WHERE abs(net - (gross - disc)) > 0.01) AS broken_rows,
       count(*) FILTER (WHERE abs(net - (gross - disc)) > 0.01) = 0 AS passed
FROM store
"""

SEMI_ADDITIVE_ROLLUP_SQL = f"""
WITH snap AS ({_STORE}),
last AS (
    SELECT node_id, sku, date_trunc('month', snapshot_date) AS m, arg_max(physical_qty, snapshot_date) AS q
    FROM snap GROUP BY 1, 2, 3
)
SELECT node_id AS store_id, CAST(m AS DATE) AS month_start, sum(q) AS closing_physical_qty, count(*) AS products
FROM last GROUP BY 1, 2
"""

INVENTORY_BALANCE_SQL = f"""
WITH snap AS ({_STORE}),
w AS (
    SELECT node_id, sku, arg_min(physical_qty, snapshot_date) AS opening_qty,
           arg_max(physical_qty, snapshot_date) AS closing_qty
    FROM snap WHERE snapshot_date BETWEEN DATE '2024-08-01' AND DATE '2024-08-31' GROUP BY 1, 2
),
mv AS (
    SELECT node_id, sku, sum(CASE WHEN upper(trim(movement_type)) IN ('SALE_PICK', 'DAMAGE', 'TRANSFER_OUT') THEN -quantity
                                  WHEN upper(trim(movement_type)) IN ('RECEIPT', 'RETURN', 'TRANSFER_IN', 'ADJUST')
                                  THEN quantity END) AS net
    FROM (SELECT DISTINCT upper(trim(node_type)) AS nt, movement_id, node_id, sku, movement_type, quantity, movement_ts
          FROM stock_movements)
    WHERE nt = 'STORE' AND CAST(movement_ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-08-01' AND DATE '2024-08-31'
    GROUP BY 1, 2
)
SELECT w.node_id AS store_id, w.sku AS product_code, opening_qty, closing_qty, coalesce(net, 0) AS net_movement,
       closing_qty - opening_qty AS observed_change
FROM w LEFT JOIN mv USING (node_id, sku)
WHERE closing_qty - opening_qty IS DISTINCT FROM coalesce(net, 0)
"""

PERIOD_COVERAGE_SQL = """
SELECT 'fact_ecommerce_order_line' AS fact,
       count(*) FILTER (WHERE CAST(o.placed_ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-08-08' AND DATE '2024-08-28')
           AS rows_in_window
FROM (SELECT placed_ts, unnest(lines) AS l FROM web_orders) o
UNION ALL
SELECT 'fact_store_sale_line',
       count(*) FILTER (WHERE CAST(t.txn_ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-08-08' AND DATE '2024-08-28')
FROM (SELECT txn_ts, unnest(lines) AS l FROM till_transactions) t
UNION ALL
SELECT 'fact_inventory_transaction',
       count(*) FILTER (WHERE CAST(movement_ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-08-08' AND DATE '2024-08-28')
FROM (SELECT DISTINCT upper(trim(node_type)), movement_id, movement_ts FROM stock_movements)
UNION ALL
SELECT 'fact_web_page_event',
       count(*) FILTER (WHERE CAST(event_ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-08-08' AND DATE '2024-08-28')
FROM (SELECT DISTINCT event_id, event_ts FROM page_events)
"""

PERIOD_COVERAGE_CHECK_SQL = f"""
SELECT fact, rows_in_window, rows_in_window >= 1 AS passed FROM ({PERIOD_COVERAGE_SQL})
"""


def _gold_sql() -> dict[str, str]:
    from storeloom.plans import gold as G
    from storeloom.plans import kpis as KP

    return {
        "dim_date": """SELECT sha256(strftime(d, '%Y-%m-%d')) AS date_key, d AS date_iso
                       FROM (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-09-14', INTERVAL 1 DAY)) AS DATE) AS d)""",
        "dim_product": G.DIM_PRODUCT_SQL,
        "dim_static_lookups": G.STATIC_LOOKUPS_SQL,
        "dim_customer_scd2": G.CUSTOMER_VERSIONS_SQL,
        "fact_ecommerce_order_line": G.ECOMMERCE_ORDER_LINES_SQL,
        "fact_store_sale_line": G.STORE_SALE_LINES_SQL,
        "fact_return_line": G.RETURN_LINES_SQL,
        "fact_order_fulfilment": G.ORDER_FULFILMENT_SQL,
        "fact_inventory_transaction": G.INVENTORY_TRANSACTIONS_SQL,
        "fact_store_inventory_snapshot": G.STORE_SNAPSHOT_FACT_SQL,
        "fact_web_session": G.WEB_SESSIONS_SQL,
        "fact_web_page_event": G.WEB_PAGE_EVENTS_SQL,
        "fact_classified_listing_snapshot": G.LISTING_SNAPSHOT_SQL,
        "fact_seller_performance_snapshot": G.SELLER_WEEKS_SQL,
        "kpis": KP,
    }


def _completeness_sql() -> str:
    g = _gold_sql()
    parts = [f"SELECT '{n}' AS gold_table, (SELECT count(*) FROM ({g[n]})) AS row_count" for n in GOLD_TABLES]
    return (
        "SELECT gold_table, row_count, row_count > 0 AS passed FROM (\n"
        + "\nUNION ALL\n".join(parts)
        + "\n) ORDER BY row_count, gold_table"
    )


def _grain_sql() -> str:
    g = _gold_sql()
    parts = [
        f"SELECT '{f}' AS fact, (SELECT count(*) FROM (SELECT {', '.join(cols)} FROM ({g[f]}) "
        f"GROUP BY ALL HAVING count(*) > 1)) AS dup_groups"
        for f, cols in FACT_GRAINS.items()
    ]
    return "SELECT fact, dup_groups, dup_groups = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _date_key_sql() -> str:
    g = _gold_sql()
    keys = [
        ("fact_ecommerce_order_line", "date_key"),
        ("fact_return_line", "request_date_key"),
        ("fact_return_line", "receipt_date_key"),
        ("fact_inventory_transaction", "date_key"),
        ("fact_store_inventory_snapshot", "date_key"),
    ]
    parts = [
        f"SELECT '{f}.{k}' AS fk, (SELECT count(*) FROM ({g[f]}) x WHERE x.{k} IS NOT NULL "
        f"AND x.{k} NOT IN (SELECT date_key FROM ({g['dim_date']}))) AS orphan_rows"
        for f, k in keys
    ]
    return "SELECT fk, orphan_rows, orphan_rows = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _certainty_complete_sql() -> str:
    g = _gold_sql()
    facts = (
        "fact_ecommerce_order_line",
        "fact_return_line",
        "fact_order_fulfilment",
        "fact_inventory_transaction",
        "fact_store_inventory_snapshot",
    )
    parts = [
        f"SELECT '{f}' AS fact, (SELECT count(*) FROM ({g[f]}) WHERE metric_certainty_level IS NULL) AS null_certainty"
        for f in facts
    ]
    return "SELECT fact, null_certainty, null_certainty = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _segregation_sql() -> str:
    KP = _gold_sql()["kpis"]
    views = {
        "kpi_gsv": KP.GROSS_SALE_VALUE_SQL,
        "kpi_ncr": KP.NET_CONFIRMED_REVENUE_SQL,
        "kpi_revenue_leakage": KP.REVENUE_LEAKAGE_SQL,
        "kpi_gross_margin_by_channel": KP.GROSS_MARGIN_BY_CHANNEL_SQL,
        "kpi_net_margin_after_fulfilment": KP.NET_MARGIN_SQL,
        "kpi_confirmed_gmv": KP.CONFIRMED_GMV_BY_PHASE_SQL,
        "kpi_estimated_classified_gmv": KP.ESTIMATED_CLASSIFIED_GMV_SQL,
        "kpi_campaign_incremental_revenue": KP.CAMPAIGN_INCREMENTAL_REVENUE_SQL,
    }
    parts = []
    for name, sql in views.items():
        extra = " OR metric_certainty_level IS DISTINCT FROM 'ESTIMATED'" if name == "kpi_estimated_classified_gmv" else ""
        parts.append(
            f"SELECT '{name}' AS finance_view, (SELECT count(*) FROM ({sql}) WHERE "
            f"(metric_certainty_level = 'ESTIMATED' AND coalesce(is_confirmed_transaction, FALSE)){extra}) AS bad_rows"
        )
    return "SELECT finance_view, bad_rows, bad_rows = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


# Gold checks restated over the reference SQL of each gold table.
COMPLETENESS_SQL = _completeness_sql()
GRAIN_SQL = _grain_sql()
DATE_KEY_INTEGRITY_SQL = _date_key_sql()
CERTAINTY_COMPLETE_SQL = _certainty_complete_sql()
CERTAINTY_SEGREGATION_SQL = _segregation_sql()


def _status_sql() -> str:
    parts = []
    for source, (table, column, known) in STATUS_CODES.items():
        code = f"upper(trim({column}))"
        status = ORDER_STATUS if source == "WEB" else code
        codes = ", ".join(f"'{k}'" for k in known)
        parts.append(
            f"SELECT '{source}' AS source, {code} AS code, CASE WHEN {status} IN ({codes}) THEN {status} END AS canonical_status, "
            f"{status} IN ({codes}) AS is_mapped, count(*) AS row_count FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL"
        )
    return "\nUNION ALL\n".join(parts)


STATUS_CODES_SQL = _status_sql()
