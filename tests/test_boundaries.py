"""Boundary cases of the rules on small hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storeloom.operators.joins import time_window_join
from storeloom.plans import checks, marketplace
from storeloom.plans import silver as S
from storeloom.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_clock_drift_repair_bounds(spark):
    pickup = "2024-03-10T12:00:00Z"
    scans = spark.createDataFrame(
        [
            (1, "SH1", "EC1", "dhl", "PICKED_UP", pickup, "d"),
            (2, "SH1", "EC1", "dhl", "DELIVERED", "2024-03-10T12:00:00Z", "d"),  # equal: no drift
            (3, "SH2", "EC2", "dhl", "PICKED_UP", pickup, "d"),
            (4, "SH2", "EC2", "dhl", "DELIVERED", "2024-03-07T12:00:00Z", "d"),  # exactly 72 h early
            (5, "SH3", "EC3", "dhl", "PICKED_UP", pickup, "d"),
            (6, "SH3", "EC3", "dhl", "delivered ", "2024-03-07 11:59:59", "d"),  # 72 h + 1 s early, bare UTC
            (7, "SH4", "EC4", "dhl", "PICKED_UP", "2024-03-10T13:00:00+01:00", "d"),  # offset form
            (8, "SH4", "EC4", "dhl", "DELIVERED", "not a time", "d"),
        ],
        "scan_id long, shipment_id string, order_ref string, carrier_code string, event_type string, scan_time string, depot string",
    )
    orders = spark.createDataFrame(
        [("EC1", "HOME_STANDARD"), ("EC2", "HOME_STANDARD"), ("EC3", "HOME_STANDARD"), ("EC4", "BOPIS")],
        "order_number string, delivery_method string",
    )
    parsed = S.parse_scans(scans)
    assert parsed.where("scan_time_unparsed").count() == 1
    rows = {r.shipment_id: r for r in S.delivery_milestones(parsed, orders).collect()}
    assert rows["SH1"].metric_certainty_level == "CONFIRMED" and rows["SH1"].resolution_method is None
    assert rows["SH2"].resolution_method == "CORRECTED_DELIVERY_TS"
    assert rows["SH2"].delivered_ts == dt.datetime(2024, 3, 12, 0, 0, 0)
    assert rows["SH3"].resolution_method == "ESCALATED_MANUAL_REVIEW"
    assert rows["SH3"].metric_certainty_level == "UNRELIABLE"
    assert rows["SH4"].pickup_ts == dt.datetime(2024, 3, 10, 12, 0, 0)
    assert rows["SH4"].delivered_raw_ts is None and rows["SH4"].collection_unconfirmed is False
    drift = checks.uncorrected_drift(S.delivery_milestones(parsed, orders)).collect()[0]
    assert drift.uncorrected_violations == 0 and drift.passed


def test_time_window_join_is_inclusive_and_exact(spark):
    orders = spark.createDataFrame([(1, "O1", ts(2024, 8, 10, 12, 0, 0))], "customer_id long, order_number string, placed_ts timestamp")
    sessions = spark.createDataFrame(
        [
            (1, "at_start", ts(2024, 8, 10, 10, 0, 0)),
            (1, "too_early", ts(2024, 8, 10, 9, 59, 59)),
            (1, "after", ts(2024, 8, 10, 12, 0, 1)),
            (1, "at_order", ts(2024, 8, 10, 12, 0, 0)),
            (2, "other_customer", ts(2024, 8, 10, 11, 0, 0)),
        ],
        "customer_id long, session_id string, session_start timestamp",
    )
    got = {
        r.session_id
        for r in time_window_join(orders, sessions, ["customer_id"], "placed_ts", "session_start", 7200, 0).collect()
    }
    assert got == {"at_start", "at_order"}


def test_return_rules_fire_on_original_values(spark):
    rows = spark.createDataFrame(
        [
            (1, "EC1", "EC", "STORE", 1, "SKU-1", 1, "R", dt.date(2024, 1, 5), None, "PENDING", "OPENED", "NEW", 2,
             dt.date(2024, 1, 1), Decimal("10.00"), Decimal("4.00"), dt.date(2024, 2, 3)),
        ],
        SCHEMAS["return_cases"],
    )
    r = S.repair_returns(rows).collect()[0]
    assert r.anomaly_reason_code == (
        "OPEN_BOX_SOLD_AS_NEW,PARTIAL_REFUND_PERIOD_AMBIGUOUS,RETURNED_STOCK_COUNTED_BEFORE_INSPECTION"
    )
    assert r.restocked_qty == 0 and r.original_restocked_qty == 2
    assert r.restocked_as_condition == "OPEN_BOX"
    assert r.revenue_impact_return_period == Decimal("4.00") and r.is_boris_return
    again = S.repair_returns(S.repair_returns(rows).select(rows.columns)).collect()[0]
    assert again.restocked_qty == 0 and again.restocked_as_condition == "OPEN_BOX"


def test_long_ledgers_are_dealt_to_more_tasks(spark, monkeypatch):
    at = dt.datetime(2024, 3, 1)
    rows = [(i % 900, "STORE", 1, "SKU-1", "PICK", 2, None, at, at) for i in range(1000)]
    ledger = spark.createDataFrame(rows, SCHEMAS["stock_movements"])
    monkeypatch.setattr(S, "MOVEMENTS_PER_TASK", 25)
    out = S.classify_movements(ledger).withColumn("task", F.spark_partition_id()).cache()
    assert sorted(r.movement_id for r in out.collect()) == list(range(900))
    assert out.groupBy("task").count().agg(F.max("count")).first()[0] < 60


def test_long_tables_are_dealt_by_rows_whatever_the_shuffle_partitions(spark, monkeypatch):
    at = dt.datetime(2024, 3, 1)
    moves = [(i % 900, "STORE", 1, "SKU-1", "PICK", 2, None, at, at) for i in range(1000)]
    counts = [("STORE", 1, f"SKU-{i % 900}", at.date(), 3, 3, 3, False) for i in range(1000)]
    events = [(i % 900, 1, 1, "CHAT_START", None, at, at) for i in range(1000)]
    monkeypatch.setattr(S, "MOVEMENTS_PER_TASK", 25)
    monkeypatch.setattr(S, "ROWS_PER_TASK", 25)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        for table, rows, step in (
            ("stock_movements", moves, S.classify_movements),
            ("stock_snapshots", counts, S.clean_store_snapshots),
            ("listing_events", events, S.distinct_listing_events),
        ):
            out = step(spark.createDataFrame(rows, SCHEMAS[table]))
            sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == 900 and max(sizes) < 60, table
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_store_gap_fill_middle_and_end(spark):
    snaps = spark.createDataFrame(
        [
            ("STORE", 1, "A", dt.date(2024, 1, 1), 5, 5, None, None),
            ("STORE", 1, "A", dt.date(2024, 1, 4), -2, 3, None, None),
            ("STORE", 1, "A", dt.date(2024, 1, 4), -2, 3, None, None),  # repeated copy
            ("store ", 2, "B", dt.date(2024, 1, 6), 7, 7, None, None),
        ],
        "node_type string, node_id long, sku string, snapshot_date date, physical_qty long, sellable_qty long, atp_qty long, is_third_party boolean",
    )
    out = {(r.node_id, r.snapshot_date): r for r in S.clean_store_snapshots(snaps).collect()}
    assert len(out) == 6 + 1
    assert out[(1, dt.date(2024, 1, 2))].is_reconstructed and out[(1, dt.date(2024, 1, 2))].physical_qty == 5
    assert out[(1, dt.date(2024, 1, 4))].physical_qty == 0 and out[(1, dt.date(2024, 1, 4))].oversell_flag
    assert out[(1, dt.date(2024, 1, 5))].physical_qty == 0 and not out[(1, dt.date(2024, 1, 5))].oversell_flag
    assert out[(1, dt.date(2024, 1, 6))].anomaly_reason_code == "MISSING_INVENTORY_SNAPSHOT_DAY"
    assert not out[(2, dt.date(2024, 1, 6))].is_reconstructed


def test_trust_tiers_at_exact_edges(spark):
    names = list(marketplace.RISK_WEIGHTS)
    rows = []
    for sid, risk, flagged in [(1, "0.15", False), (2, "0.35", False), (3, "0.60", False),
                               (4, "0.80", False), (5, "0.0", True), (6, None, False)]:
        rows.append((sid, 1, *[Decimal(risk) if risk is not None else None] * len(names), flagged))
    schema = "seller_id long, listings long, " + ", ".join(f"{n} decimal(9,6)" for n in names) + ", flagged boolean"
    scored = {r.seller_id: r for r in marketplace.score_trust(spark.createDataFrame(rows, schema)).collect()}
    assert scored[1].trust_score == Decimal("0.850000") and scored[1].trust_tier == "VERIFIED_TRUSTED"
    assert scored[2].trust_tier == "STANDARD"
    assert scored[3].trust_tier == "UNDER_REVIEW"
    assert scored[4].trust_tier == "HIGH_RISK"
    assert scored[5].base_tier == "VERIFIED_TRUSTED" and scored[5].trust_tier == "UNDER_REVIEW"
    assert scored[6].trust_score is None and scored[6].trust_tier == "SUSPENDED"


def test_additive_check_tolerance(spark):
    lines = spark.createDataFrame(
        [
            (Decimal("10.00"), Decimal("1.00"), Decimal("9.01")),  # off by 0.01: passes
            (Decimal("10.00"), Decimal("1.00"), Decimal("9.02")),  # off by 0.02: fails
            (Decimal("10.00"), None, Decimal("3.00")),  # a NULL passes
        ],
        "gross_amount decimal(18,2), discount_amount decimal(18,2), net_amount decimal(18,2)",
    )
    r = checks.additive_breaks(lines).collect()[0]
    assert r.broken_rows == 1 and not r.passed


def test_grain_check_counts_groups_not_rows(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 1), (2, None), (2, None), (3, 1)], "a long, b long")
    r = checks.grain_duplicates("f", df, ["a", "b"]).collect()[0]
    assert r.dup_groups == 2


def test_certainty_segregation_fails_on_bad_rows(spark):
    good = spark.createDataFrame([("CONFIRMED", True)], "metric_certainty_level string, is_confirmed_transaction boolean")
    bad = spark.createDataFrame([("ESTIMATED", True)], "metric_certainty_level string, is_confirmed_transaction boolean")
    est = spark.createDataFrame([("CONFIRMED", False)], "metric_certainty_level string, is_confirmed_transaction boolean")
    out = {r.finance_view: r for r in checks.certainty_segregation({"a": good, "b": bad, "e": est}, "e").collect()}
    assert out["a"].passed and not out["b"].passed and not out["e"].passed


def test_listing_relist_and_ring(spark):
    listings = spark.createDataFrame(
        [
            (1, 10, "t", None, "AAA", "SOLD", Decimal("5"), "c", ts(2024, 1, 1)),
            (2, 10, "t", None, "aaa ", "ACTIVE", Decimal("5"), "c", ts(2024, 1, 2)),
            (3, 11, "t", None, "BBB", "ACTIVE", Decimal("5"), "c", ts(2024, 1, 1)),
            (4, 12, "t", None, "BBB", "EXPIRED", Decimal("5"), "c", ts(2024, 1, 1)),
            (5, 13, "t", None, None, "ACTIVE", None, "c", ts(2024, 1, 1)),
        ],
        "listing_id long, seller_id long, title string, description string, image_hash string, status_code string, asking_price decimal(18,2), category string, created_at timestamp",
    )
    out = {r.listing_id: r for r in S.flag_listings(listings).collect()}
    assert out[2].relist_count == 1 and out[2].relisted_from_listing_id == 1 and out[2].exclude_from_gmv
    assert out[3].anomaly_reason_code == "COORDINATED_FAKE_LISTING_RING" and out[3].ring_seller_count == 2
    assert out[5].ring_seller_count == 1 and not out[5].anomaly_flag


def test_estimated_gmv_band_example(spark):
    from storeloom.plans.kpis import ESTIMATE_BAND

    s = Decimal("100") * (Decimal("0.60") + Decimal("0.30") + Decimal("0.15") + Decimal("0.08"))
    lo, hi = (Decimal(x) for x in ESTIMATE_BAND)
    assert (s, (s * lo).quantize(Decimal("0.01")), (s * hi).quantize(Decimal("0.01"))) == (
        Decimal("113.00"), Decimal("73.45"), Decimal("152.55"))
    df = spark.createDataFrame(
        [(1, 1, None, c, None, ts(2024, 1, 1), ts(2024, 1, 1)) for c in ("SELLER_SOLD", "OFFER_ACC", "PHN_REVEAL", "CHAT_START", "VIEW")],
        "event_id long, listing_id long, actor_id long, event_type_code string, offer_amount decimal(18,2), event_ts timestamp, recorded_at timestamp",
    ).withColumn("event_id", F.monotonically_increasing_id())
    listings = spark.createDataFrame([(1, Decimal("100.00"))], "listing_id long, asking_price decimal(18,2)")
    total = S.value_listing_events(df, listings).agg(F.sum("estimated_gmv")).collect()[0][0]
    assert total == Decimal("113.00")


def test_after_sales_rules(spark):
    from storeloom.plans import aftersales as A

    reviews = spark.createDataFrame(
        [
            (1, "ec1", "product", "sku-1", 5, ts(2024, 3, 9, 23, 0, 0), True),  # the day before delivery
            (2, "EC1", "PRODUCT", "SKU-1", 3, ts(2024, 3, 10, 11, 59, 0), True),  # a minute before delivery
            (3, "EC2", "PRODUCT", "SKU-1", 4, ts(2024, 3, 1, 0, 0, 0), True),  # no delivery known
            (4, "EC1", "PRODUCT", "SKU-1", 3, ts(2024, 3, 10, 12, 0, 0), True),  # at delivery
            (5, "EC1", "ORDER", None, 5, ts(2024, 3, 9, 0, 0, 0), True),  # about the ordering, not the parcel
        ],
        "review_id long, order_number string, review_type string, sku string, stars int, submitted_at timestamp, is_verified_purchase boolean",
    )
    deliveries = spark.createDataFrame([("EC1", ts(2024, 3, 10, 12, 0, 0))], "order_number string, delivered_ts timestamp")
    checked = {r.review_id: r for r in A.unverify_early_reviews(reviews, deliveries).collect()}
    assert not checked[1].is_verified_purchase and checked[1].anomaly_reason_code == "REVIEW_BEFORE_DELIVERY"
    assert not checked[2].is_verified_purchase
    assert all(checked[i].is_verified_purchase for i in (3, 4, 5))
    score = A.verified_review_scores(A.unverify_early_reviews(reviews, deliveries)).collect()
    assert [(r.sku, r.star_sum, r.reviews) for r in score] == [("SKU-1", 7, 2)]

    cases = spark.createDataFrame(
        [
            (10, None, "web", "late", "INC-1", ts(2024, 1, 2), None, None, None, False),
            (11, 1, "phone", "late", "inc-1 ", ts(2024, 1, 1), None, None, None, True),
            (12, 1, "chat", "late", None, ts(2024, 1, 3), None, None, None, False),
        ],
        "case_id long, customer_id long, channel string, category string, incident_ref string, opened_at timestamp, "
        "closed_at timestamp, outcome string, fault_party string, is_duplicate_flag boolean",
    )
    canon = {r.case_id: r for r in A.canonical_cases(cases).collect()}
    assert canon[10].canonical_case_id == 11 and canon[10].is_duplicate
    assert canon[10].anomaly_reason_code == "DUPLICATE_COMPLAINT_CASE"
    assert canon[11].canonical_case_id == 11 and not canon[11].is_duplicate  # flagged at the source, yet the first
    assert canon[12].canonical_case_id == 12 and not canon[12].is_duplicate
    vol = A.complaint_counts(A.canonical_cases(cases)).collect()[0]
    assert (vol.cases, vol.incidents) == (3, 2)

    catalogue = spark.createDataFrame(
        [("SKU-1", "Acme Steel Kettle 1.7L", "Acme", "Kitchen")], "sku string, product_name string, brand string, category string"
    )
    listings = spark.createDataFrame(
        [
            (1, 9, "sku-1", "Kettle", "acme steel kettle, " + "barely used, works well, sold with its box " * 9),
            (2, 9, "SKU-1", "Mountain bike", None),
        ],
        "offer_id long, seller_id long, sku string, title string, description string",
    )
    out = {r.offer_id: r for r in A.flag_sku_conflicts(listings, catalogue).collect()}
    assert out[1].anomaly_reason_code is None
    assert out[2].anomaly_reason_code == "SKU_MAPPED_TO_DIFFERENT_PRODUCTS"
    assert out[2].canonical_product_name == "Acme Steel Kettle 1.7L"
