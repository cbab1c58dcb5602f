"""Shared fragments of the DuckDB reference SQL (see the ``*_SQL`` constants of each module).

The reference SQL restates each query's meaning in plain SQL over the raw
tables, independently of the DataFrame code, so tests can compare the two.
"""

from __future__ import annotations


def utc_date(ts: str) -> str:
    return f"CAST(({ts}) AT TIME ZONE 'UTC' AS DATE)"


def money_div_12_10(x: str) -> str:
    """``x / 1.2`` rounded half-up to cents, in exact integer arithmetic (DuckDB divides decimals as doubles)."""
    cents = (
        f"(CASE WHEN ({x}) >= 0 THEN (CAST(round(({x}) * 100) AS BIGINT) * 10 + 6) // 12 "
        f"ELSE -((CAST(round(-({x}) * 100) AS BIGINT) * 10 + 6) // 12) END)"
    )
    return f"CAST(CAST({cents} AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))"


def phase(d: str) -> str:
    return (
        f"CASE WHEN {d} BETWEEN DATE '2024-01-01' AND DATE '2024-07-31' THEN 'BASELINE' "
        f"WHEN {d} BETWEEN DATE '2024-08-01' AND DATE '2024-08-07' THEN 'RAMP' "
        f"WHEN {d} BETWEEN DATE '2024-08-08' AND DATE '2024-08-28' THEN 'CAMPAIGN' "
        f"WHEN {d} BETWEEN DATE '2024-08-29' AND DATE '2024-09-14' THEN 'POST' END"
    )


ORDER_STATUS = (
    "CASE upper(trim(order_status)) WHEN 'CANCELED' THEN 'CANCELLED' WHEN 'DISPATCHED' THEN 'SHIPPED' "
    "WHEN 'PENDING' THEN 'PLACED' WHEN 'IN PROGRESS' THEN 'PROCESSING' ELSE upper(trim(order_status)) END"
)

# Web order lines: one row per element of the lines list.
EC_LINES_CTE = f"""
ec_orders AS (
    SELECT upper(trim(order_number)) AS order_number, {ORDER_STATUS} AS status,
           customer_id, {utc_date('placed_ts')} AS date_iso, lines
    FROM web_orders
),
ec_lines AS (
    SELECT order_number, status, customer_id, date_iso, unnest(lines) AS l FROM ec_orders
),
ec AS (
    SELECT order_number, status, customer_id, date_iso,
           l.line_subtotal_excl_tax AS gross,
           CASE WHEN status = 'CANCELLED' THEN CAST(0 AS DECIMAL(18,2)) ELSE l.line_subtotal_excl_tax END AS ncr
    FROM ec_lines
)"""

# Store till lines with tax-exclusive amounts.
STORE_LINES_CTE = f"""
st_lines AS (
    SELECT txn_id, upper(trim(loyalty_card_number)) AS card, {utc_date('txn_ts')} AS date_iso,
           unnest(lines) AS l
    FROM till_transactions
),
st AS (
    SELECT txn_id, card, date_iso, upper(trim(l.sku)) AS sku, l.quantity AS quantity,
           {money_div_12_10('l.gross_amount_incl_tax')} AS gross,
           {money_div_12_10('coalesce(l.discount_amount, 0)')} AS disc
    FROM st_lines
),
store AS (
    SELECT st.*, CAST(gross - disc AS DECIMAL(18,2)) AS net,
           CAST(st.quantity * c.unit_cost AS DECIMAL(18,2)) AS cogs
    FROM st LEFT JOIN (SELECT upper(trim(sku)) AS sku, max(unit_cost) AS unit_cost
                       FROM catalogue GROUP BY 1) c USING (sku)
)"""
