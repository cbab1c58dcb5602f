"""Matching rules against comparisons of all pairs, on small rows made for the tests."""

import datetime as dt
import random
from collections import Counter

from storeloom.operators.windows import nearest_in_group
from storeloom.plans import analysis, dimensions, identity, marketplace, reports
from storeloom.plans import silver as S
from storeloom.sources.tables import FEED_SCHEMAS

DAY = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def test_nearest_point_equals_all_pairs_for_a_dominant_group(spark):
    pick = random.Random(3)
    minutes = [(i, pick.choice("AAAAAAB"), pick.randrange(0, 6000)) for i in range(300)]
    orders = [(f"O{i}", pick.choice("AAAAAAB"), pick.randrange(0, 6000, 5)) for i in range(60)]
    at = lambda m: DAY + dt.timedelta(minutes=m)
    rows = spark.createDataFrame([(i, s, at(m)) for i, s, m in minutes] + [(900, None, at(1)), (901, "A", None)], "id int, sku string, t timestamp")
    points = spark.createDataFrame([(o, s, at(m)) for o, s, m in orders], "o string, sku string, placed timestamp")
    found = {r.id: r.o for r in nearest_in_group(rows, points, ["sku"], "t", "placed", "o", 3600).collect()}
    assert len(found) == 302 and found[900] is None and found[901] is None
    for i, sku, m in minutes:
        near = min(((abs(p - m), p, o) for o, s, p in orders if s == sku and abs(p - m) <= 60), default=(0, 0, None))
        assert found[i] == near[2]


def _shoppers(spark, rows):
    schema = (
        "record_id long, source_system string, full_name string, phone string, country_code string, customer_id long, "
        "email string, updated_at timestamp"
    )
    return spark.createDataFrame([(*r, None, DAY) for r in rows], schema)


def test_identity_merge_equals_all_pairs(spark):
    pick = random.Random(5)
    # Made-up people: few names and phones, so that groups of every kind arise.
    rows = [
        (1, "WEB", "Ann Lee", "07000000001", "FR", None),
        (2, "WEB", "Ann Lee", "07000000001", "GB", None),
        (3, "STORE", "Ann Lee", "07000000001", "GB", None),
    ] + [
        (i, pick.choice(["WEB", "STORE", "CLASSIFIEDS"]), pick.choice(["Bo Day", "Cy Fox"]), f"0700000001{pick.randrange(9)}",
         pick.choice(["GB", "FR", None]), pick.choice([None, i]))
        for i in range(10, 60)
    ]
    group = {r[0]: r[0] for r in rows}
    linked = set()
    for a in rows:
        for b in rows:
            score = 85 + 10 * (a[4] is not None and a[4] == b[4]) + 5 * (a[5] is not None and b[5] is not None)
            if a[0] < b[0] and a[1] != b[1] and a[2:4] == b[2:4] and score >= 90:
                linked |= {a[0], b[0]}
                low, high = sorted((group[a[0]], group[b[0]]))
                group = {k: low if v == high else v for k, v in group.items()}
    shoppers = _shoppers(spark, rows)
    got = {r.record_id: r.merged_id for r in identity.merge_records(shoppers, identity.merge_keys(shoppers)).collect()}
    assert got == {k: group[k] for k in linked}
    assert got[2] == got[3] == 2 and 1 not in got


def test_escalated_delivery_resolves_only_its_other_code(spark):
    scans = spark.createDataFrame(
        [
            (1, "S1", "E1", "c", "PICKED_UP", "2024-03-10T12:00:00Z", "d"),
            (2, "S1", "E1", "c", "DELIVERED", "2024-03-01T12:00:00Z", "d"),  # far too early to repair
        ],
        "scan_id long, shipment_id string, order_ref string, carrier_code string, event_type string, scan_time string, depot string",
    )
    orders = spark.createDataFrame([("E1", "BOPIS")], "order_number string, delivery_method string")
    counts = {r.reason_code: (r.flagged, r.resolved) for r in reports.code_counts({"d": S.delivery_milestones(S.parse_scans(scans), orders)}).collect()}
    assert counts == {"DELIVERED_BEFORE_SHIPPED": (1, 0), "BOPIS_PICKUP_CONFIRMATION_MISSING": (1, 1)}


def test_late_fulfilment_counts_from_the_accepted_offer(spark):
    listings = spark.createDataFrame(
        [(i, i, "t", None, None, "SOLD", None, "c", DAY) for i in (1, 2)],
        "listing_id long, seller_id long, title string, description string, image_hash string, status_code string, "
        "asking_price decimal(18,2), category string, created_at timestamp",
    )
    hour = lambda h: DAY + dt.timedelta(hours=h)
    # Seller 1 sells at once but the feed is slow; seller 2 takes four days.
    events = [(1, 1, "OFFER_ACC", 0, 0), (2, 1, "SELLER_SOLD", 2, 200), (3, 2, "OFFER_ACC", 0, 0), (4, 2, "SELLER_SOLD", 96, 96)]
    events = spark.createDataFrame(
        [(e, l, None, t, None, hour(a), hour(b)) for e, l, t, a, b in events],
        "event_id long, listing_id long, actor_id long, event_type_code string, offer_amount decimal(18,2), event_ts timestamp, recorded_at timestamp",
    )
    feeds = {t: spark.createDataFrame([], FEED_SCHEMAS[t]) for t in ("marketplace_offers", "support_cases")}
    orders = [
        # Seller 2 also ships one of two orders late; seller 3 has orders only, one of them complained about.
        (1, 2, "SHIPPED", hour(0), hour(1)),
        (2, 2, "SHIPPED", hour(0), hour(-1)),
        (3, 3, "returned", hour(0), hour(-1)),
        (4, 3, "CANCELLED", hour(0), None),
    ]
    orders = spark.createDataFrame(
        [(i, 1, s, 1, status, DAY, due, sent, None, None, None) for i, s, status, due, sent in orders],
        FEED_SCHEMAS["marketplace_orders"],
    )
    cases = spark.createDataFrame(
        [(i, None, "CHAT", "LATE", "mp-3 ", hour(i), None, None, None, False) for i in (1, 2)], FEED_SCHEMAS["support_cases"]
    )
    raw = marketplace.raw_seller_signals(listings, events, feeds["marketplace_offers"], orders, cases)
    raw = {r.seller_id: r for r in raw.collect()}
    assert {s: r.late_fulfilment_risk for s, r in raw.items()} == {1: 0.0, 2: 2 / 3, 3: 0.0}
    assert (raw[3].cancellation_risk, raw[3].return_risk, raw[3].complaint_risk) == (0.5, 1.0, 0.5)


def test_cohorts_match_brute_force(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/shoppers.parquet").select("record_id", "customer_id", "loyalty_card_number").collect()
    entity = {r.record_id: r.entity_id for r in identity.resolve_identities(spark, sf001).collect()}
    owner = {}
    for r in rows:
        if r.customer_id not in (None, 9999):
            owner["C", r.customer_id] = entity[r.record_id]
        if r.loyalty_card_number:
            owner["L", r.loyalty_card_number.strip().upper()] = entity[r.record_id]
    months = {}
    bought = [
        ("C", o.customer_id, o.placed_ts)
        for o in spark.read.parquet(f"{sf001}/web_orders.parquet").collect()
        if o.order_status.strip().upper() not in ("CANCELLED", "CANCELED")
    ] + [
        ("L", (t.loyalty_card_number or "").strip().upper(), t.txn_ts)
        for t in spark.read.parquet(f"{sf001}/till_transactions.parquet").collect()
        if t.status_code.strip().upper() == "COMPLETED"
    ]
    for kind, buyer, when in bought:
        if (kind, buyer) in owner:
            months.setdefault(owner[kind, buyer], set()).add(when.year * 12 + when.month - 1)
    want = Counter((min(m), k - min(m)) for m in months.values() for k in m)
    got = analysis.customer_cohort_retention(spark, sf001).collect()
    assert {(r.cohort_month.year * 12 + r.cohort_month.month - 1, r.months_later): r.buyers for r in got} == want
    assert all(r.cohort_size == r.buyers for r in got if r.months_later == 0)


def test_every_seller_has_a_type_and_a_risk(spark, sf001):
    sellers = dimensions.dim_seller(spark, sf001).collect()
    assert len({s.seller_id for s in sellers}) == len(sellers)
    assert {s.seller_type for s in sellers} == {"BUSINESS", "PRIVATE", "BOTH"}
    assert all(0 <= s.seller_risk_score <= 1 for s in sellers)


def test_impact_names_each_code_once(spark, sf001):
    rows = {r.reason_code: r for r in reports.anomaly_impact(spark, sf001).collect()}
    assert len(rows) == 12
    assert all(r.delta == r.claimed_value - r.corrected_value for r in rows.values())
    assert rows["NEGATIVE_ATP"].claimed_value < 0 == rows["NEGATIVE_ATP"].corrected_value
