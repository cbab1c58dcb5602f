"""Figures worked out by hand on a few made-up rows: phases of KPIs, listing confidence, deliveries and risk bands."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import functions as F

from storeloom.functions.calendar import Phase
from storeloom.plans import kpis, marketplace
from storeloom.plans.gold import build_fact_delivery

NOON = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def _sales(spark):
    """One web line and one store line a day from 1 to 4 May: 10, 20, 30, 40 on the web, half of it in the store."""
    days = [(dt.date(2024, 5, d), Decimal(10 * d)) for d in range(1, 5)]
    web = spark.createDataFrame(days, "date_iso date, v decimal(18,2)").select(
        "date_iso", F.col("v").alias("line_subtotal_excl_tax"), F.col("v").alias("confirmed_revenue_excl_tax")
    )
    half = (F.col("line_subtotal_excl_tax") / 2).cast("decimal(18,2)")
    store = web.select("date_iso", half.alias("gross_amount"), half.alias("net_amount"))
    return SimpleNamespace(fact_ecommerce_order_line=lambda: web, fact_store_sale_line=lambda: store)


def test_kpis_follow_the_given_phases(spark):
    star = _sales(spark)
    phases = (Phase("BASELINE", dt.date(2024, 5, 1), dt.date(2024, 5, 2)), Phase("CAMPAIGN", dt.date(2024, 5, 3), dt.date(2024, 5, 3)))
    expected = {("EC", "BASELINE"): 30, ("EC", "CAMPAIGN"): 30, ("STORE", "BASELINE"): 15, ("STORE", "CAMPAIGN"): 15}
    assert {(r.channel, r.campaign_phase): r.gsv for r in kpis.kpi_gsv(star, phases).collect()} == expected
    assert {(r.channel, r.campaign_phase): r.ncr for r in kpis.kpi_ncr(star, phases).collect()} == expected
    assert {r.campaign_phase: r.confirmed_gmv for r in kpis.kpi_confirmed_gmv(star, phases).collect()} == {"BASELINE": 45, "CAMPAIGN": 45}
    lift = kpis.kpi_campaign_incremental_revenue(star, phases).first()
    assert (lift.campaign_ncr, lift.baseline_normalised_ncr, lift.incremental_revenue) == (30, 15, 15)


def test_listing_confidence_adds_up(spark):
    listings = spark.createDataFrame(
        [
            (1, 1, "Orrin desk lamp", "as new", "a" * 16, "ACTIVE", Decimal(5), "HOME", NOON),
            (2, 2, "lamp", " ", "b" * 16, "ACTIVE", None, "HOME", NOON),
            (3, 3, "boat", None, "b" * 16, "ACTIVE", Decimal(9), "HOME", NOON),
        ],
        "listing_id long, seller_id long, title string, description string, image_hash string, status_code string, "
        "asking_price decimal(18,2), category string, created_at timestamp",
    )
    catalogue = spark.createDataFrame([("SKU-1", "Orrin Desk Lamp")], "sku string, product_name string")
    got = {r.listing_id: float(r.listing_confidence) for r in marketplace.score_listing_confidence(listings, catalogue).collect()}
    # All five parts; not relisted and one word of three; not relisted and a price.
    assert got == {1: 1.0, 2: 0.25, 3: 0.3}


def test_deliveries_against_their_promise(spark):
    at = lambda days: NOON + dt.timedelta(days=days)
    rows = [("S1", "HOME_EXPRESS", at(0), at(1)), ("S2", "HOME_EXPRESS", at(0), at(2)), ("S3", "BY_DRONE", at(0), at(1)), ("S4", "HOME_EXPRESS", at(0), None)]
    deliveries = spark.createDataFrame(rows, "shipment_id string, delivery_method string, pickup_ts timestamp, delivered_ts timestamp").selectExpr(
        "*", "'E1' as order_number", "'c' as carrier_code", "'CONFIRMED' as metric_certainty_level"
    )
    got = {r.shipment_id: (r.delivery_days, r.sla_met) for r in build_fact_delivery(deliveries, {"HOME_EXPRESS": 1}).collect()}
    assert got == {"S1": (1, True), "S2": (2, False), "S3": (1, None), "S4": (None, None)}


def test_risk_bands_begin_at_their_edges(spark, monkeypatch):
    scores = [(1, "0.350000"), (2, "0.350001"), (3, "0.600000"), (4, "0.600001"), (5, None)]
    table = spark.createDataFrame(scores, "seller_id long, score string").select("seller_id", F.col("score").cast("decimal(9,6)").alias("trust_score"))
    monkeypatch.setattr(marketplace, "trust_of_sellers", lambda src: table)
    got = {r.risk_tier: r.seller_count for r in kpis.kpi_seller_risk_score_distribution(SimpleNamespace(src=None)).collect()}
    assert got == {"HIGH": 1, "MEDIUM": 2, "LOW": 2}
