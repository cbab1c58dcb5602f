"""Money in and out of the web shop: payment and refund facts, payments reconciled
with what orders owe, and revenue restated after later cancellations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.functions.columns import MONEY_TYPE, date_key, norm_code, sha256_hex
from storeloom.plans import silver as S
from storeloom.plans.sqlparts import ORDER_STATUS as _ORDER_STATUS
from storeloom.session import use_utc
from storeloom.sources.tables import Sources


def build_fact_payment(silver_payments: DataFrame) -> DataFrame:
    """One row per gateway payment: what it charged, what went back, and whether it must be reversed."""
    status = F.col("status")
    day = F.to_date("attempted_ts")
    return silver_payments.select(
        sha256_hex("payment_id").alias("payment_key"),
        "payment_id",
        "order_number",
        F.col("instrument_type").alias("payment_method"),
        "status",
        F.when(status.isin("CAPTURED", "REFUNDED"), F.col("amount")).otherwise(F.lit(0).cast(MONEY_TYPE)).alias("amount_charged"),
        F.when(status == "REFUNDED", F.col("amount")).otherwise(F.lit(0).cast(MONEY_TYPE)).alias("amount_refunded"),
        F.col("anomaly_flag").alias("reversal_required"),
        day.alias("date_iso"),
        date_key(day).alias("date_key"),
        F.lit("CONFIRMED").alias("metric_certainty_level"),
    )


def build_fact_refund(silver_returns: DataFrame) -> DataFrame:
    """One row per refunded return; its amount counts either in the sale's month or in the refund's."""
    later = F.col("revenue_impact_return_period")
    return silver_returns.where(F.col("refund_amount").isNotNull()).select(
        sha256_hex("return_id").alias("refund_key"),
        "return_id",
        norm_code("order_ref").alias("order_ref"),
        "refund_amount",
        "refund_date",
        date_key("refund_date").alias("refund_date_key"),
        (F.col("refund_amount") - later).cast(MONEY_TYPE).alias("revenue_impact_sale_period"),
        later.alias("revenue_impact_return_period"),
        "b_classification",
        F.lit("CONFIRMED").alias("metric_certainty_level"),
    )


def reconcile_payments(silver_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order, or per payment reference without an order: owed, captured and what the difference means.

    Both sides are summed per order before they meet, so the join holds one row per order and side.
    """
    owed = F.col("subtotal_excl_tax") + F.col("tax_amount") + F.col("shipping_fee")
    due = silver_orders.groupBy("order_number").agg(
        F.sum(F.when(F.col("status") == "CANCELLED", F.lit(0)).otherwise(owed)).alias("due"),
        F.lit(True).alias("known"),
    )
    captured = payments.groupBy(norm_code("order_ref").alias("order_number")).agg(
        F.sum(F.when(norm_code("status_code") == "CAPTURED", F.col("amount"))).alias("captured")
    )
    rows = due.join(captured, "order_number", "full").select(
        "order_number",
        "known",
        F.coalesce("due", F.lit(0)).cast(MONEY_TYPE).alias("amount_due"),
        F.coalesce("captured", F.lit(0)).cast(MONEY_TYPE).alias("amount_captured"),
    )
    difference = (F.col("amount_captured") - F.col("amount_due")).cast(MONEY_TYPE)
    return rows.withColumn("difference", difference).select(
        "order_number",
        "amount_due",
        "amount_captured",
        "difference",
        F.when(F.col("known").isNull(), "UNKNOWN_ORDER")
        .when(F.col("difference") == 0, "MATCHED")
        .when(F.col("amount_captured") == 0, "UNPAID")
        .when(F.col("amount_due") == 0, "REVERSAL_DUE")
        .when(F.col("difference") < 0, "UNDERPAID")
        .otherwise("OVERPAID")
        .alias("result"),
    )


def restate_revenue(silver_orders: DataFrame) -> DataFrame:
    """Per order date, web revenue as reported that evening and as confirmed today.

    An order counts that evening unless it was cancelled on its own day or before.
    """
    cancelled_on = F.to_date(F.timestamp_seconds(S.first_cancelled_epoch()))
    orders = silver_orders.where(F.col("placed_ts").isNotNull()).select(
        F.to_date("placed_ts").alias("order_date"),
        "status",
        "subtotal_excl_tax",
        "confirmed_revenue_excl_tax",
        cancelled_on.alias("cancelled_on"),
    )
    reported = F.col("cancelled_on").isNull() | (F.col("cancelled_on") > F.col("order_date"))
    days = orders.groupBy("order_date").agg(
        F.coalesce(F.sum(F.when(reported, F.col("subtotal_excl_tax"))), F.lit(0)).cast(MONEY_TYPE).alias("reported_revenue"),
        F.coalesce(F.sum("confirmed_revenue_excl_tax"), F.lit(0)).cast(MONEY_TYPE).alias("confirmed_revenue"),
        F.count(F.when(reported & (F.col("status") == "CANCELLED"), 1)).alias("later_cancelled_orders"),
    )
    return days.select(
        "order_date",
        "reported_revenue",
        "confirmed_revenue",
        (F.col("confirmed_revenue") - F.col("reported_revenue")).cast(MONEY_TYPE).alias("restated_amount"),
        "later_cancelled_orders",
    )


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def fact_payment(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    src = Sources(spark, root)
    return build_fact_payment(S.link_payments(src.payment_captures, src.web_orders))


def fact_refund(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return build_fact_refund(S.repair_returns(Sources(spark, root).return_cases))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    src = Sources(spark, root)
    return reconcile_payments(S.standardise_web_orders(src.web_orders), src.payment_captures)


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return restate_revenue(S.standardise_web_orders(Sources(spark, root).web_orders))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables
# --------------------------------------------------------------------------

_CANCELLED_EPOCH = (
    "list_min(list_transform(list_filter(status_history, lambda h: upper(trim(h.status)) IN ('CANCELLED', 'CANCELED')), "
    "lambda h: h.status_epoch))"
)

PAYMENT_FACT_SQL = f"""
WITH o AS (
    SELECT upper(trim(order_number)) AS order_number, min({_CANCELLED_EPOCH}) AS cancelled_epoch FROM web_orders GROUP BY 1
),
p AS (
    SELECT payment_id, upper(trim(order_ref)) AS ref, upper(trim(instrument_type)) AS payment_method,
           upper(trim(status_code)) AS status, amount, captured_epoch,
           CAST(to_timestamp(attempted_epoch) AT TIME ZONE 'UTC' AS DATE) AS d
    FROM payment_captures
)
SELECT sha256(CAST(payment_id AS VARCHAR)) AS payment_key, payment_id, order_number, payment_method, status,
       CASE WHEN status IN ('CAPTURED', 'REFUNDED') THEN amount ELSE 0 END AS amount_charged,
       CASE WHEN status = 'REFUNDED' THEN amount ELSE 0 END AS amount_refunded,
       captured_epoch IS NOT NULL AND cancelled_epoch IS NOT NULL AS reversal_required,
       d AS date_iso, sha256(strftime(d, '%Y-%m-%d')) AS date_key, 'CONFIRMED' AS metric_certainty_level
FROM p LEFT JOIN o ON o.order_number = p.ref
"""

REFUND_FACT_SQL = """
WITH r AS (
    SELECT *, coalesce(date_trunc('month', refund_date) <> date_trunc('month', sale_date), FALSE) AS other_month
    FROM return_cases WHERE refund_amount IS NOT NULL
)
SELECT sha256(CAST(return_id AS VARCHAR)) AS refund_key, return_id, upper(trim(order_ref)) AS order_ref, refund_amount,
       refund_date, sha256(strftime(refund_date, '%Y-%m-%d')) AS refund_date_key,
       CASE WHEN other_month THEN 0 ELSE refund_amount END AS revenue_impact_sale_period,
       CASE WHEN other_month THEN refund_amount ELSE 0 END AS revenue_impact_return_period,
       CASE WHEN refund_amount < sale_amount AND date_trunc('month', refund_date) > date_trunc('month', sale_date)
            THEN 'RECOGNISE_IN_RETURN_PERIOD' END AS b_classification,
       'CONFIRMED' AS metric_certainty_level
FROM r
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH o AS (
    SELECT upper(trim(order_number)) AS order_number,
           sum(CASE WHEN {_ORDER_STATUS} = 'CANCELLED' THEN 0 ELSE subtotal_excl_tax + tax_amount + shipping_fee END) AS due
    FROM web_orders GROUP BY 1
),
p AS (
    SELECT upper(trim(order_ref)) AS order_number,
           coalesce(sum(amount) FILTER (WHERE upper(trim(status_code)) = 'CAPTURED'), 0) AS captured
    FROM payment_captures GROUP BY 1
),
x AS (
    SELECT order_number, due, coalesce(captured, 0) AS captured FROM o LEFT JOIN p USING (order_number)
    UNION ALL
    SELECT order_number, NULL, captured FROM p WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_number = p.order_number)
)
SELECT order_number, coalesce(due, 0) AS amount_due, captured AS amount_captured, captured - coalesce(due, 0) AS difference,
       CASE WHEN due IS NULL THEN 'UNKNOWN_ORDER' WHEN captured = due THEN 'MATCHED' WHEN captured = 0 THEN 'UNPAID'
            WHEN due = 0 THEN 'REVERSAL_DUE' WHEN captured < due THEN 'UNDERPAID' ELSE 'OVERPAID' END AS result
FROM x
"""

REVENUE_RESTATEMENT_SQL = f"""
WITH o AS (
    SELECT CAST(placed_ts AT TIME ZONE 'UTC' AS DATE) AS d, {_ORDER_STATUS} AS status, subtotal_excl_tax AS v,
           {_CANCELLED_EPOCH} AS c
    FROM web_orders WHERE placed_ts IS NOT NULL
),
k AS (SELECT *, c IS NULL OR c >= epoch(CAST(d + 1 AS TIMESTAMP)) AS reported FROM o),
g AS (
    SELECT d, coalesce(sum(v) FILTER (WHERE reported), 0) AS reported,
           coalesce(sum(v) FILTER (WHERE status IS DISTINCT FROM 'CANCELLED'), 0) AS confirmed,
           count(*) FILTER (WHERE reported AND status = 'CANCELLED') AS n
    FROM k GROUP BY d
)
SELECT d AS order_date, reported AS reported_revenue, confirmed AS confirmed_revenue, confirmed - reported AS restated_amount,
       n AS later_cancelled_orders
FROM g
"""
