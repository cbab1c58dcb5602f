"""Marts: the 28 KPI queries over the star schema.

Rates expose numerator and denominator, never the quotient, so dashboards
can re-aggregate them.  Every KPI carries ``metric_certainty_level``; the
finance KPIs also carry ``is_confirmed_transaction`` and never mix estimated
classified values with confirmed revenue.  Money is summed exactly in
decimals and rounded half-up to cents at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.functions.calendar import DEFAULT_PHASES, Phase, phase_of
from storeloom.functions.columns import MONEY_TYPE, SCORE_TYPE, has_code, money, norm_code
from storeloom.plans.gold import Star
from storeloom.plans import silver as S
from storeloom.plans.sqlparts import EC_LINES_CTE, STORE_LINES_CTE, phase as _phase_sql
from storeloom.plans.gold import ORDER_FULFILMENT_SQL
from storeloom.plans.silver import SILVER_LISTINGS_SQL, SILVER_STORE_SNAPSHOTS_SQL

# Classified contact events as the contact-rate KPIs define them.
LISTING_CONTACT_CODES = ("CHAT", "PHN_REVEAL", "OFFER_ACC", "OFFER_MADE")
CROSS_CHANNEL_CONTACT_CODES = ("CHAT", "PHN_REVEAL", "OFFER_ACC")

ESTIMATE_BAND = ("0.65", "1.35")  # lower and upper factors of the estimated GMV band
ON_TIME_HOURS = 120
RISK_BANDS = (("HIGH", "0.65"), ("MEDIUM", "0.40"))


def _labels(df: DataFrame, level: str = "CONFIRMED", confirmed: bool | None = None) -> DataFrame:
    df = df.withColumn("metric_certainty_level", F.lit(level))
    if confirmed is not None:
        df = df.withColumn("is_confirmed_transaction", F.lit(confirmed))
    return df


def _sum_money(c) -> F.Column:
    return money(F.sum(c))


# --------------------------------------------------------------------------
# Finance
# --------------------------------------------------------------------------


def channel_values(star: Star, ec_value: str, store_value: str) -> DataFrame:
    """(channel, date_iso, value) over web order lines and store sale lines."""
    ec = star.fact_ecommerce_order_line().select(
        F.lit("EC").alias("channel"), "date_iso", F.col(ec_value).alias("value")
    )
    store = star.fact_store_sale_line().select(
        F.lit("STORE").alias("channel"), "date_iso", F.col(store_value).alias("value")
    )
    return ec.unionByName(store)


def _by_channel_phase(values: DataFrame, out: str, phases: tuple[Phase, ...]) -> DataFrame:
    phased = values.withColumn("campaign_phase", phase_of("date_iso", phases)).where(
        F.col("campaign_phase").isNotNull()
    )
    agg = phased.groupBy("channel", "campaign_phase").agg(_sum_money("value").alias(out))
    return _labels(agg, confirmed=True)


def kpi_gsv(star: Star, phases: tuple[Phase, ...] = DEFAULT_PHASES) -> DataFrame:
    return _by_channel_phase(channel_values(star, "line_subtotal_excl_tax", "gross_amount"), "gsv", phases)


def kpi_ncr(star: Star, phases: tuple[Phase, ...] = DEFAULT_PHASES) -> DataFrame:
    return _by_channel_phase(channel_values(star, "confirmed_revenue_excl_tax", "net_amount"), "ncr", phases)


def kpi_revenue_leakage(star: Star) -> DataFrame:
    cancelled = star.fact_ecommerce_order_line().agg(
        F.sum(F.when(F.col("status") == "CANCELLED", F.col("line_subtotal_excl_tax"))).alias("v")
    )
    refunds = star.src.return_cases.agg(F.sum("refund_amount").alias("v"))
    zero = F.lit(0).cast(MONEY_TYPE)
    out = cancelled.select(F.lit("CANCELLATION").alias("leakage_type"), "v").unionByName(
        refunds.select(F.lit("RETURN_REFUND").alias("leakage_type"), "v")
    )
    out = out.select("leakage_type", money(F.coalesce("v", zero)).alias("leakage_amount"))
    return _labels(out, confirmed=True)


def _channel_margins(star: Star) -> DataFrame:
    ec = star.fact_ecommerce_order_line().groupBy(F.lit("EC").alias("channel")).agg(
        F.sum("confirmed_revenue_excl_tax").alias("revenue"),
        F.sum("confirmed_revenue_excl_tax").alias("margin"),
    )
    store = star.fact_store_sale_line().groupBy(F.lit("STORE").alias("channel")).agg(
        F.sum("net_amount").alias("revenue"),
        F.sum(F.col("net_amount") - F.coalesce("cogs_amount", F.lit(0).cast(MONEY_TYPE))).alias(
            "margin"
        ),
    )
    return ec.unionByName(store)


def kpi_gross_margin_by_channel(star: Star) -> DataFrame:
    out = _channel_margins(star).select(
        "channel",
        money("revenue").alias("revenue_denominator"),
        money("margin").alias("gross_margin_numerator"),
    )
    return _labels(out, confirmed=True)


def kpi_net_margin_after_fulfilment(star: Star) -> DataFrame:
    out = _channel_margins(star).agg(
        money(F.sum("margin")).alias("net_margin_numerator"),
        money(F.sum("revenue")).alias("revenue_denominator"),
    )
    return _labels(out, confirmed=True)


def kpi_confirmed_gmv(star: Star, phases: tuple[Phase, ...] = DEFAULT_PHASES) -> DataFrame:
    values = channel_values(star, "confirmed_revenue_excl_tax", "net_amount")
    phased = values.withColumn("campaign_phase", phase_of("date_iso", phases)).where(
        F.col("campaign_phase").isNotNull()
    )
    out = phased.groupBy("campaign_phase").agg(_sum_money("value").alias("confirmed_gmv"))
    return _labels(out, confirmed=True)


def kpi_estimated_classified_gmv(star: Star) -> DataFrame:
    events = S.distinct_listing_events(star.src.listing_events).select(
        "listing_id", S.gmv_weight(norm_code("event_type_code")).alias("w")
    )
    prices = star.src.listings.select("listing_id", "asking_price")
    valued = events.where(F.col("w") > 0).join(prices, "listing_id", "inner")
    total = valued.agg(
        F.coalesce(
            F.sum(F.col("w") * F.coalesce("asking_price", F.lit(0).cast(MONEY_TYPE))),
            F.lit(0),
        ).alias("s")
    )
    lo, hi = ESTIMATE_BAND
    out = total.select(
        money("s").alias("gmv_point"),
        money(F.col("s") * F.lit(lo).cast("decimal(3,2)")).alias("gmv_lower"),
        money(F.col("s") * F.lit(hi).cast("decimal(3,2)")).alias("gmv_upper"),
    )
    return _labels(out, level="ESTIMATED", confirmed=False)


def kpi_campaign_incremental_revenue(star: Star, phases: tuple[Phase, ...] = DEFAULT_PHASES) -> DataFrame:
    """Revenue of the phase CAMPAIGN against the daily rate of the phase BASELINE."""
    lines = star.fact_ecommerce_order_line().withColumn("p", phase_of("date_iso", phases))
    agg = lines.agg(
        F.sum(F.when(F.col("p") == "CAMPAIGN", F.col("confirmed_revenue_excl_tax"))).alias("nc"),
        F.sum(F.when(F.col("p") == "BASELINE", F.col("confirmed_revenue_excl_tax"))).alias("nb"),
        F.countDistinct(F.when(F.col("p") == "CAMPAIGN", F.col("date_iso"))).alias("dc"),
        F.countDistinct(F.when(F.col("p") == "BASELINE", F.col("date_iso"))).alias("db"),
    )
    base_rate = F.try_divide(F.col("nb"), F.when(F.col("db") > 0, F.col("db")))
    normalised = base_rate * F.when(F.col("dc") > 0, F.col("dc"))
    out = agg.select(
        money("nc").alias("campaign_ncr"),
        money(normalised).alias("baseline_normalised_ncr"),
        money(F.col("nc") - normalised).alias("incremental_revenue"),
    )
    return _labels(out, confirmed=True)


# --------------------------------------------------------------------------
# Inventory
# --------------------------------------------------------------------------


def kpi_atp_sku_loc_date(star: Star) -> DataFrame:
    out = star.silver_warehouse_snapshots().select(
        "sku",
        F.col("node_id").alias("location_id"),
        "snapshot_date",
        "atp_qty",
        "core_atp_qty",
    )
    return _labels(out)


def kpi_stockout_rate(star: Star) -> DataFrame:
    out = star.silver_warehouse_snapshots().groupBy("snapshot_date").agg(
        F.count(F.when(F.col("atp_qty") == 0, 1)).alias("stockout_numerator"),
        F.count("*").alias("sku_day_denominator"),
    )
    return _labels(out)


def kpi_oversell_count(star: Star) -> DataFrame:
    code = has_code("anomaly_reason_code", "ATP_MISMATCH_WEBSITE_VS_WAREHOUSE")
    out = star.silver_warehouse_snapshots().groupBy("snapshot_date").agg(
        F.count(F.when(code, 1)).alias("oversell_risk_snapshots")
    )
    return _labels(out)


def kpi_inventory_accuracy_rate(star: Star) -> DataFrame:
    out = star.fact_store_inventory_snapshot().agg(
        F.count(F.when(~F.col("anomaly_flag"), 1)).alias("accurate_numerator"),
        F.count("*").alias("snapshot_denominator"),
    )
    return _labels(out)


def kpi_return_to_restock_cycle_time(star: Star) -> DataFrame:
    both = star.src.return_cases.where(
        F.col("request_date").isNotNull() & F.col("receipt_date").isNotNull()
    )
    out = both.agg(
        money(F.avg(F.datediff("receipt_date", "request_date").cast("decimal(18,0)"))).alias(
            "avg_cycle_days"
        ),
        F.count("*").alias("restocked_returns"),
    )
    return _labels(out)


def kpi_open_box_conversion_rate(star: Star) -> DataFrame:
    out = star.fact_return_line().agg(
        F.count(F.when(F.coalesce("revenue_impact_return_period", F.lit(0)) > 0, 1)).alias(
            "converted_numerator"
        ),
        F.count("*").alias("returns_denominator"),
    )
    return _labels(out, level="INFERRED")


# --------------------------------------------------------------------------
# Commerce
# --------------------------------------------------------------------------


def session_flags(page_events: DataFrame) -> DataFrame:
    """Per session: reached cart, checkout start, purchase.

    The flags are existence tests, which repeated hits cannot change, so
    they are aggregated straight from the raw hits (one shuffle, combined
    map-side) without first collapsing copies.
    """
    from storeloom.plans.gold import CART_TYPES, CHECKOUT_START_TYPES, PURCHASE_TYPES

    t = norm_code("event_type_code")
    return page_events.groupBy("session_id").agg(
        F.max(t.isin(*CART_TYPES)).alias("has_cart"),
        F.max(t.isin(*CHECKOUT_START_TYPES)).alias("has_checkout_start"),
        F.max(t.isin(*PURCHASE_TYPES)).alias("has_purchase"),
    )


def kpi_cart_abandonment_rate(star: Star) -> DataFrame:
    out = session_flags(star.src.page_events).agg(
        F.count(F.when(F.col("has_cart") & ~F.col("has_purchase"), 1)).alias("abandoned_numerator"),
        F.count(F.when(F.col("has_cart"), 1)).alias("cart_sessions_denominator"),
    )
    return _labels(out)


def kpi_checkout_conversion_rate(star: Star) -> DataFrame:
    out = session_flags(star.src.page_events).agg(
        F.count(F.when(F.col("has_purchase"), 1)).alias("purchase_numerator"),
        F.count(F.when(F.col("has_checkout_start"), 1)).alias("checkout_init_denominator"),
    )
    return _labels(out)


def customer_cards(shoppers: DataFrame) -> DataFrame:
    """(customer_id, card) pairs known from any customer record."""
    return (
        shoppers.where(F.col("customer_id").isNotNull() & F.col("loyalty_card_number").isNotNull())
        .select("customer_id", norm_code("loyalty_card_number").alias("card"))
        .distinct()
    )


def kpi_browse_online_buy_in_store_rate(star: Star, max_days: int = 0) -> DataFrame:
    """Viewed (customer, sku) pairs bought in store by one of the customer's cards within ``max_days``.

    The date window is turned into an equi-join by expanding each view to
    the ``max_days + 1`` dates it accepts, so the join never degrades to a
    nested loop.
    """
    views = (
        star.src.page_events.where(
            (norm_code("event_type_code") == "PRODUCT_VIEW")
            & F.col("customer_id").isNotNull()
            & F.col("sku").isNotNull()
        )
        .select("customer_id", norm_code("sku").alias("sku"), F.to_date("event_ts").alias("v"))
        .distinct()
    )
    purchases = (
        star.fact_store_sale_line()
        .where(F.col("loyalty_card").isNotNull() & F.col("sku").isNotNull())
        .select(F.col("loyalty_card").alias("card"), "sku", F.col("date_iso").alias("d"))
        .distinct()
    )
    accepted = views.select(
        "customer_id",
        "sku",
        F.explode(F.sequence(F.col("v"), F.date_add("v", max_days))).alias("d"),
    )
    cards = customer_cards(star.src.shoppers)
    hits = (
        accepted.join(cards, "customer_id")
        .join(purchases, ["card", "sku", "d"], "left_semi")
        .select("customer_id", "sku")
        .distinct()
    )
    pairs = views.select("customer_id", "sku").distinct()
    out = pairs.agg(F.count("*").alias("browse_denominator")).crossJoin(
        hits.agg(F.count("*").alias("browse_buy_numerator"))
    )
    return _labels(out.select("browse_buy_numerator", "browse_denominator"), level="INFERRED")


def kpi_browse_online_contact_classified_rate(
    star: Star, contact_codes=CROSS_CHANNEL_CONTACT_CODES
) -> DataFrame:
    from storeloom.plans.identity import hashed_identity_links

    view_days = (
        star.src.page_events.where(
            (norm_code("event_type_code") == "PRODUCT_VIEW") & F.col("customer_id").isNotNull()
        )
        .select("customer_id", F.to_date("event_ts").alias("d"))
        .distinct()
    )
    accounts = hashed_identity_links(star.src.shoppers).select("account_id", "customer_id")
    contacts = (
        S.distinct_listing_events(star.src.listing_events)
        .where(norm_code("event_type_code").isin(*contact_codes) & F.col("actor_id").isNotNull())
        .select(F.col("actor_id").alias("account_id"), F.to_date("event_ts").alias("d"))
        .distinct()
    )
    contacted = contacts.join(accounts, "account_id").select("customer_id", "d").distinct()
    hits = view_days.join(contacted, ["customer_id", "d"], "left_semi")
    out = hits.agg(F.count("*").alias("contact_followup_numerator")).crossJoin(
        view_days.agg(F.count("*").alias("product_view_days_denominator"))
    )
    return _labels(out, level="INFERRED")


def kpi_bopis_pickup_readiness_time(star: Star, bopis_only: bool = False) -> DataFrame:
    f = star.fact_order_fulfilment().where(F.col("placed_to_captured_hours").isNotNull())
    if bopis_only:
        f = f.where(F.col("delivery_method") == "BOPIS")
    out = f.agg(
        money(F.avg(F.col("placed_to_captured_hours").cast("decimal(30,12)"))).alias(
            "avg_readiness_hours"
        ),
        F.count("*").alias("bopis_orders"),
    )
    return _labels(out)


def kpi_boris_count(star: Star) -> DataFrame:
    out = star.fact_return_line().agg(
        F.count(F.when(F.col("is_boris_return"), 1)).alias("boris_returns")
    )
    return _labels(out)


def kpi_on_time_delivery_rate(star: Star) -> DataFrame:
    f = star.fact_order_fulfilment()
    out = f.agg(
        F.count(F.when(F.col("total_lifecycle_hours") <= ON_TIME_HOURS, 1)).alias(
            "on_time_numerator"
        ),
        F.count(F.when(F.col("delivered_ts").isNotNull(), 1)).alias("delivered_denominator"),
    )
    return _labels(out)


def kpi_payment_failure_rate(star: Star) -> DataFrame:
    out = star.fact_order_fulfilment().agg(
        F.count(F.when(F.col("captured_ts").isNull(), 1)).alias("failed_numerator"),
        F.count("*").alias("attempts_denominator"),
    )
    return _labels(out)


# --------------------------------------------------------------------------
# Classifieds
# --------------------------------------------------------------------------


def _active_listings(star: Star) -> DataFrame:
    return star.src.listings.agg(
        F.count(F.when(norm_code("status_code") == "ACTIVE", 1)).alias("active_listings")
    )


def kpi_active_listing_count(star: Star) -> DataFrame:
    return _labels(_active_listings(star))


def kpi_listing_contact_rate(star: Star, contact_codes=LISTING_CONTACT_CODES) -> DataFrame:
    contacts = (
        star.src.listing_events.where(norm_code("event_type_code").isin(*contact_codes))
        .agg(F.countDistinct("event_id").alias("contact_numerator"))
    )
    out = contacts.crossJoin(
        _active_listings(star).select(F.col("active_listings").alias("active_listing_denominator"))
    )
    return _labels(out)


def kpi_relisting_rate(star: Star) -> DataFrame:
    sl = star.silver_listings()
    relisted = (F.col("relist_count") > 0) | has_code(
        "anomaly_reason_code", "LISTING_SOLD_THEN_RELISTED"
    )
    out = sl.agg(
        F.count(F.when(relisted, 1)).alias("relisted_numerator"),
        F.count("*").alias("listing_denominator"),
    )
    return _labels(out)


def kpi_duplicate_listing_inflation_factor(star: Star) -> DataFrame:
    sl = star.silver_listings()
    dup = has_code("anomaly_reason_code", "LISTING_SOLD_THEN_RELISTED") | has_code(
        "anomaly_reason_code", "COORDINATED_FAKE_LISTING_RING"
    )
    out = sl.agg(
        F.count("*").alias("total_listings"),
        (F.count("*") - F.count(F.when(dup, 1))).alias("deduplicated_listings"),
    )
    return _labels(out)


def kpi_validated_report_rate(star: Star) -> DataFrame:
    sl = star.silver_listings()
    out = sl.agg(
        F.count(F.when(has_code("anomaly_reason_code", "COORDINATED_FAKE_LISTING_RING"), 1)).alias(
            "corroborated_numerator"
        ),
        F.count(F.when(F.col("anomaly_flag"), 1)).alias("flagged_denominator"),
    )
    return _labels(out, level="INFERRED")


def kpi_seller_risk_score_distribution(star: Star) -> DataFrame:
    """Sellers per risk band, risk = 1 - trust; a seller with no score lands in LOW, as NULL compares false."""
    from storeloom.plans.marketplace import trust_of_sellers

    scores = trust_of_sellers(star.src)
    risk = (F.lit(1).cast(SCORE_TYPE) - F.col("trust_score")).cast(SCORE_TYPE)
    band = None
    for name, edge in RISK_BANDS:
        cond = risk >= F.lit(edge).cast(SCORE_TYPE)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    band = band.otherwise(F.lit("LOW"))
    out = scores.groupBy(band.alias("risk_tier")).agg(F.count("*").alias("seller_count"))
    return _labels(out)


# --------------------------------------------------------------------------
# Registry used by the marts layer and the certainty checks
# --------------------------------------------------------------------------

KPIS = {
    "kpi_gsv": kpi_gsv,
    "kpi_ncr": kpi_ncr,
    "kpi_revenue_leakage": kpi_revenue_leakage,
    "kpi_gross_margin_by_channel": kpi_gross_margin_by_channel,
    "kpi_net_margin_after_fulfilment": kpi_net_margin_after_fulfilment,
    "kpi_confirmed_gmv": kpi_confirmed_gmv,
    "kpi_estimated_classified_gmv": kpi_estimated_classified_gmv,
    "kpi_campaign_incremental_revenue": kpi_campaign_incremental_revenue,
    "kpi_atp_sku_loc_date": kpi_atp_sku_loc_date,
    "kpi_stockout_rate": kpi_stockout_rate,
    "kpi_oversell_count": kpi_oversell_count,
    "kpi_inventory_accuracy_rate": kpi_inventory_accuracy_rate,
    "kpi_return_to_restock_cycle_time": kpi_return_to_restock_cycle_time,
    "kpi_open_box_conversion_rate": kpi_open_box_conversion_rate,
    "kpi_cart_abandonment_rate": kpi_cart_abandonment_rate,
    "kpi_checkout_conversion_rate": kpi_checkout_conversion_rate,
    "kpi_browse_online_buy_in_store_rate": kpi_browse_online_buy_in_store_rate,
    "kpi_browse_online_contact_classified_rate": kpi_browse_online_contact_classified_rate,
    "kpi_bopis_pickup_readiness_time": kpi_bopis_pickup_readiness_time,
    "kpi_boris_count": kpi_boris_count,
    "kpi_on_time_delivery_rate": kpi_on_time_delivery_rate,
    "kpi_payment_failure_rate": kpi_payment_failure_rate,
    "kpi_active_listing_count": kpi_active_listing_count,
    "kpi_listing_contact_rate": kpi_listing_contact_rate,
    "kpi_relisting_rate": kpi_relisting_rate,
    "kpi_duplicate_listing_inflation_factor": kpi_duplicate_listing_inflation_factor,
    "kpi_seller_risk_score_distribution": kpi_seller_risk_score_distribution,
    "kpi_validated_report_rate": kpi_validated_report_rate,
}

FINANCE_KPIS = (
    "kpi_gsv",
    "kpi_ncr",
    "kpi_revenue_leakage",
    "kpi_gross_margin_by_channel",
    "kpi_net_margin_after_fulfilment",
    "kpi_confirmed_gmv",
    "kpi_estimated_classified_gmv",
    "kpi_campaign_incremental_revenue",
)


def run_kpi(spark: SparkSession, root: str, name: str) -> DataFrame:
    return KPIS[name](Star(spark, root))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables
# --------------------------------------------------------------------------


GROSS_SALE_VALUE_SQL = f"""
WITH {EC_LINES_CTE}, {STORE_LINES_CTE},
vals AS (
    SELECT 'EC' AS channel, date_iso, gross AS v FROM ec
    UNION ALL SELECT 'STORE', date_iso, gross FROM store
)
SELECT channel, campaign_phase, CAST(round(sum(v), 2) AS DECIMAL(18,2)) AS gsv,
       'CONFIRMED' AS metric_certainty_level, TRUE AS is_confirmed_transaction
FROM (SELECT *, {_phase_sql('date_iso')} AS campaign_phase FROM vals)
WHERE campaign_phase IS NOT NULL
GROUP BY channel, campaign_phase
"""

NET_CONFIRMED_REVENUE_SQL = f"""
WITH {EC_LINES_CTE}, {STORE_LINES_CTE},
vals AS (
    SELECT 'EC' AS channel, date_iso, ncr AS v FROM ec
    UNION ALL SELECT 'STORE', date_iso, net FROM store
)
SELECT channel, campaign_phase, CAST(round(sum(v), 2) AS DECIMAL(18,2)) AS ncr,
       'CONFIRMED' AS metric_certainty_level, TRUE AS is_confirmed_transaction
FROM (SELECT *, {_phase_sql('date_iso')} AS campaign_phase FROM vals)
WHERE campaign_phase IS NOT NULL
GROUP BY channel, campaign_phase
"""

CONFIRMED_GMV_BY_PHASE_SQL = f"""
WITH {EC_LINES_CTE}, {STORE_LINES_CTE},
vals AS (SELECT date_iso, ncr AS v FROM ec UNION ALL SELECT date_iso, net FROM store)
SELECT campaign_phase, CAST(round(sum(v), 2) AS DECIMAL(18,2)) AS confirmed_gmv,
       'CONFIRMED' AS metric_certainty_level, TRUE AS is_confirmed_transaction
FROM (SELECT *, {_phase_sql('date_iso')} AS campaign_phase FROM vals)
WHERE campaign_phase IS NOT NULL
GROUP BY campaign_phase
"""

REVENUE_LEAKAGE_SQL = f"""
WITH {EC_LINES_CTE}
SELECT 'CANCELLATION' AS leakage_type,
       CAST(round(coalesce(sum(gross) FILTER (WHERE status = 'CANCELLED'), 0), 2) AS DECIMAL(18,2)) AS leakage_amount,
       'CONFIRMED' AS metric_certainty_level, TRUE AS is_confirmed_transaction
FROM ec
UNION ALL
SELECT 'RETURN_REFUND', CAST(round(coalesce(sum(refund_amount), 0), 2) AS DECIMAL(18,2)), 'CONFIRMED', TRUE
FROM return_cases
"""

GROSS_MARGIN_BY_CHANNEL_SQL = f"""
WITH {EC_LINES_CTE}, {STORE_LINES_CTE}
SELECT 'EC' AS channel, CAST(round(sum(ncr), 2) AS DECIMAL(18,2)) AS revenue_denominator,
       CAST(round(sum(ncr), 2) AS DECIMAL(18,2)) AS gross_margin_numerator,
       'CONFIRMED' AS metric_certainty_level, TRUE AS is_confirmed_transaction
FROM ec HAVING count(*) > 0
UNION ALL
SELECT 'STORE', CAST(round(sum(net), 2) AS DECIMAL(18,2)),
       CAST(round(sum(net - coalesce(cogs, 0)), 2) AS DECIMAL(18,2)), 'CONFIRMED', TRUE
FROM store HAVING count(*) > 0
"""

NET_MARGIN_SQL = f"""
WITH {EC_LINES_CTE}, {STORE_LINES_CTE},
m AS (
    SELECT ncr AS rev, ncr AS margin FROM ec
    UNION ALL SELECT net, net - coalesce(cogs, 0) FROM store
)
SELECT CAST(round(sum(margin), 2) AS DECIMAL(18,2)) AS net_margin_numerator,
       CAST(round(sum(rev), 2) AS DECIMAL(18,2)) AS revenue_denominator,
       'CONFIRMED' AS metric_certainty_level, TRUE AS is_confirmed_transaction
FROM m
"""

ESTIMATED_CLASSIFIED_GMV_SQL = """
WITH ev AS (
    SELECT DISTINCT event_id, listing_id, upper(trim(event_type_code)) AS t FROM listing_events
),
w AS (
    SELECT ev.event_id,
           CASE t WHEN 'SELLER_SOLD' THEN 0.60 WHEN 'OFFER_ACC' THEN 0.30
                  WHEN 'PHN_REVEAL' THEN 0.15 WHEN 'CHAT_START' THEN 0.08 END AS weight,
           coalesce(l.asking_price, 0) AS price
    FROM ev JOIN listings l USING (listing_id)
),
s AS (SELECT coalesce(sum(weight * price), 0) AS s FROM w WHERE weight IS NOT NULL)
SELECT CAST(round(s, 2) AS DECIMAL(18,2)) AS gmv_point,
       CAST(round(s * 0.65, 2) AS DECIMAL(18,2)) AS gmv_lower,
       CAST(round(s * 1.35, 2) AS DECIMAL(18,2)) AS gmv_upper,
       'ESTIMATED' AS metric_certainty_level, FALSE AS is_confirmed_transaction
FROM s
"""

CAMPAIGN_INCREMENTAL_REVENUE_SQL = f"""
WITH {EC_LINES_CTE},
p AS (SELECT *, {_phase_sql('date_iso')} AS ph FROM ec),
a AS (
    SELECT sum(ncr) FILTER (WHERE ph = 'CAMPAIGN') AS nc,
           sum(ncr) FILTER (WHERE ph = 'BASELINE') AS nb,
           count(DISTINCT date_iso) FILTER (WHERE ph = 'CAMPAIGN') AS dc,
           count(DISTINCT date_iso) FILTER (WHERE ph = 'BASELINE') AS db
    FROM p
)
SELECT CAST(round(nc, 2) AS DECIMAL(18,2)) AS campaign_ncr,
       CAST(round(CAST(nb AS DECIMAL(38,10)) * dc / nullif(db, 0), 2) AS DECIMAL(18,2)) AS baseline_normalised_ncr,
       CAST(round(nc - CAST(nb AS DECIMAL(38,10)) * dc / nullif(db, 0), 2) AS DECIMAL(18,2)) AS incremental_revenue,
       'CONFIRMED' AS metric_certainty_level, TRUE AS is_confirmed_transaction
FROM a
"""

_WAREHOUSE_ROWS = """
w AS (
    SELECT DISTINCT node_id, sku, snapshot_date, physical_qty, atp_qty, is_third_party
    FROM stock_snapshots WHERE upper(trim(node_type)) = 'WAREHOUSE'
),
wr AS (
    SELECT *, atp_qty > 0 AND physical_qty = 0 AS phantom,
           CASE WHEN (atp_qty > 0 AND physical_qty = 0) OR atp_qty < 0 THEN 0 ELSE atp_qty END AS atp
    FROM w
)"""

ATP_BY_SKU_LOCATION_DATE_SQL = f"""
WITH {_WAREHOUSE_ROWS}
SELECT sku, node_id AS location_id, snapshot_date, atp AS atp_qty,
       CASE WHEN is_third_party THEN 0 ELSE atp END AS core_atp_qty, 'CONFIRMED' AS metric_certainty_level
FROM wr
"""

STOCKOUT_RATE_SQL = f"""
WITH {_WAREHOUSE_ROWS}
SELECT snapshot_date, count(*) FILTER (WHERE atp = 0) AS stockout_numerator, count(*) AS sku_day_denominator,
       'CONFIRMED' AS metric_certainty_level
FROM wr GROUP BY snapshot_date
"""

OVERSELL_COUNT_SQL = f"""
WITH {_WAREHOUSE_ROWS}
SELECT snapshot_date, count(*) FILTER (WHERE phantom) AS oversell_risk_snapshots, 'CONFIRMED' AS metric_certainty_level
FROM wr GROUP BY snapshot_date
"""

RETURN_TO_RESTOCK_CYCLE_SQL = """
SELECT CAST(round(avg(CAST(receipt_date - request_date AS DECIMAL(18,0))), 2) AS DECIMAL(18,2)) AS avg_cycle_days,
       count(*) AS restocked_returns, 'CONFIRMED' AS metric_certainty_level
FROM return_cases WHERE request_date IS NOT NULL AND receipt_date IS NOT NULL
"""

OPEN_BOX_CONVERSION_SQL = """
SELECT count(*) FILTER (WHERE date_trunc('month', refund_date) <> date_trunc('month', sale_date)
                          AND coalesce(refund_amount, 0) > 0) AS converted_numerator,
       count(*) AS returns_denominator, 'INFERRED' AS metric_certainty_level
FROM return_cases
"""

BORIS_COUNT_SQL = """
SELECT count(*) FILTER (WHERE upper(trim(origin_channel)) = 'EC' AND upper(trim(return_channel)) = 'STORE')
           AS boris_returns,
       'CONFIRMED' AS metric_certainty_level
FROM return_cases
"""

_SESSION_FLAGS = """
s AS (
    SELECT session_id,
           bool_or(upper(trim(event_type_code)) IN ('ADD_TO_CART', 'CART_ADD', 'ADD_CART')) AS cart,
           bool_or(upper(trim(event_type_code)) IN ('CHECKOUT_START', 'CHECKOUT_INIT', 'CHECKOUT_INITIATED')) AS chk,
           bool_or(upper(trim(event_type_code)) IN ('CHECKOUT_COMPLETE', 'PURCHASE', 'ORDER_CONFIRMED', 'ORDER_PLACED'))
               AS buy
    FROM page_events GROUP BY session_id
)"""

CART_ABANDONMENT_SQL = f"""
WITH {_SESSION_FLAGS}
SELECT count(*) FILTER (WHERE cart AND NOT buy) AS abandoned_numerator,
       count(*) FILTER (WHERE cart) AS cart_sessions_denominator, 'CONFIRMED' AS metric_certainty_level
FROM s
"""

CHECKOUT_CONVERSION_SQL = f"""
WITH {_SESSION_FLAGS}
SELECT count(*) FILTER (WHERE buy) AS purchase_numerator,
       count(*) FILTER (WHERE chk) AS checkout_init_denominator, 'CONFIRMED' AS metric_certainty_level
FROM s
"""

ACTIVE_LISTINGS_SQL = """
SELECT count(*) FILTER (WHERE upper(trim(status_code)) = 'ACTIVE') AS active_listings,
       'CONFIRMED' AS metric_certainty_level
FROM listings
"""

LISTING_CONTACT_RATE_SQL = """
SELECT (SELECT count(DISTINCT event_id) FROM listing_events
        WHERE upper(trim(event_type_code)) IN ('CHAT', 'PHN_REVEAL', 'OFFER_ACC', 'OFFER_MADE')) AS contact_numerator,
       (SELECT count(*) FROM listings WHERE upper(trim(status_code)) = 'ACTIVE') AS active_listing_denominator,
       'CONFIRMED' AS metric_certainty_level
"""

BROWSE_ONLINE_BUY_IN_STORE_SQL = """
WITH v AS (
    SELECT DISTINCT customer_id, upper(trim(sku)) AS sku, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS d
    FROM page_events
    WHERE upper(trim(event_type_code)) = 'PRODUCT_VIEW' AND customer_id IS NOT NULL AND sku IS NOT NULL
),
cards AS (
    SELECT DISTINCT customer_id, upper(trim(loyalty_card_number)) AS card FROM shoppers
    WHERE customer_id IS NOT NULL AND loyalty_card_number IS NOT NULL
),
b AS (
    SELECT DISTINCT upper(trim(loyalty_card_number)) AS card, upper(trim(l.sku)) AS sku,
           CAST(txn_ts AT TIME ZONE 'UTC' AS DATE) AS d
    FROM (SELECT loyalty_card_number, txn_ts, unnest(lines) AS l FROM till_transactions)
    WHERE loyalty_card_number IS NOT NULL
),
hit AS (
    SELECT DISTINCT v.customer_id, v.sku FROM v
    JOIN cards c ON c.customer_id = v.customer_id
    JOIN b ON b.card = c.card AND b.sku = v.sku AND b.d BETWEEN v.d AND v.d + INTERVAL 0 DAY
)
SELECT (SELECT count(*) FROM hit) AS browse_buy_numerator,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, sku FROM v)) AS browse_denominator,
       'INFERRED' AS metric_certainty_level
"""

BROWSE_ONLINE_CONTACT_CLASSIFIED_SQL = """
WITH vd AS (
    SELECT DISTINCT customer_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS d FROM page_events
    WHERE upper(trim(event_type_code)) = 'PRODUCT_VIEW' AND customer_id IS NOT NULL
),
acc AS (
    SELECT DISTINCT a.account_id, c.customer_id
    FROM (SELECT account_id, lower(trim(email_md5)) AS h FROM shoppers
          WHERE account_id IS NOT NULL AND email_md5 IS NOT NULL) a
    JOIN (SELECT customer_id, md5(regexp_replace(lower(email), '\\s', '', 'g')) AS h FROM shoppers
          WHERE customer_id IS NOT NULL AND email IS NOT NULL) c USING (h)
),
ct AS (
    SELECT DISTINCT acc.customer_id, CAST(e.event_ts AT TIME ZONE 'UTC' AS DATE) AS d
    FROM listing_events e JOIN acc ON acc.account_id = e.actor_id
    WHERE upper(trim(e.event_type_code)) IN ('CHAT', 'PHN_REVEAL', 'OFFER_ACC')
)
SELECT (SELECT count(*) FROM vd WHERE EXISTS (SELECT 1 FROM ct WHERE ct.customer_id = vd.customer_id AND ct.d = vd.d))
           AS contact_followup_numerator,
       (SELECT count(*) FROM vd) AS product_view_days_denominator,
       'INFERRED' AS metric_certainty_level
"""

_FULFILMENT_CTE = """
o AS (SELECT upper(trim(order_number)) AS order_number, placed_ts FROM web_orders),
pay AS (
    SELECT upper(trim(order_ref)) AS order_number, min(to_timestamp(captured_epoch)) AS captured_ts
    FROM payment_captures GROUP BY 1
),
f AS (SELECT o.*, pay.captured_ts FROM o LEFT JOIN pay USING (order_number))"""

BOPIS_READINESS_SQL = f"""
WITH {_FULFILMENT_CTE}
SELECT CAST(round(avg((epoch_us(captured_ts) - epoch_us(placed_ts)) / 1e6 / 3600), 2) AS DECIMAL(18,2)) AS avg_readiness_hours,
       count(captured_ts) AS bopis_orders, 'CONFIRMED' AS metric_certainty_level
FROM f
"""

PAYMENT_FAILURE_SQL = f"""
WITH {_FULFILMENT_CTE}
SELECT count(*) FILTER (WHERE captured_ts IS NULL) AS failed_numerator, count(*) AS attempts_denominator,
       'CONFIRMED' AS metric_certainty_level
FROM f
"""

ON_TIME_DELIVERY_SQL = f"""
WITH f AS ({ORDER_FULFILMENT_SQL})
SELECT count(*) FILTER (WHERE total_lifecycle_hours <= 120) AS on_time_numerator,
       count(delivered_ts) AS delivered_denominator, 'CONFIRMED' AS metric_certainty_level
FROM f
"""

INVENTORY_ACCURACY_SQL = f"""
WITH s AS ({SILVER_STORE_SNAPSHOTS_SQL})
SELECT count(*) FILTER (WHERE anomaly_reason_code IS NULL) AS accurate_numerator, count(*) AS snapshot_denominator,
       'CONFIRMED' AS metric_certainty_level
FROM s
"""

RELISTING_RATE_SQL = f"""
WITH s AS ({SILVER_LISTINGS_SQL})
SELECT count(*) FILTER (WHERE relist_count > 0 OR list_contains(string_split(anomaly_reason_code, ','), 'LISTING_SOLD_THEN_RELISTED'))
           AS relisted_numerator,
       count(*) AS listing_denominator, 'CONFIRMED' AS metric_certainty_level
FROM s
"""

DUPLICATE_LISTING_INFLATION_SQL = f"""
WITH s AS ({SILVER_LISTINGS_SQL})
SELECT count(*) AS total_listings,
       count(*) - count(*) FILTER (WHERE list_has_any(string_split(anomaly_reason_code, ','),
                                   ['LISTING_SOLD_THEN_RELISTED', 'COORDINATED_FAKE_LISTING_RING'])) AS deduplicated_listings,
       'CONFIRMED' AS metric_certainty_level
FROM s
"""

VALIDATED_REPORT_RATE_SQL = f"""
WITH s AS ({SILVER_LISTINGS_SQL})
SELECT count(*) FILTER (WHERE list_contains(string_split(anomaly_reason_code, ','), 'COORDINATED_FAKE_LISTING_RING'))
           AS corroborated_numerator,
       count(*) FILTER (WHERE anomaly_flag) AS flagged_denominator, 'INFERRED' AS metric_certainty_level
FROM s
"""
