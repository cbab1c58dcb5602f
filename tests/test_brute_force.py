"""Graph and identity queries against brute-force computations in plain Python."""

import hashlib

from storeloom.plans import identity, marketplace
from storeloom.plans.gold import Star


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for n, k in pairs:
        groups.setdefault(k, []).append(n)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_resolve_identities_brute_force(spark, odd):
    rows = Star(spark, odd).src.shoppers.toPandas()
    keys = []
    for r in rows.itertuples():
        if r.customer_id == r.customer_id and r.customer_id is not None:
            keys.append((r.record_id, f"C{int(r.customer_id)}"))
        if isinstance(r.loyalty_card_number, str) and r.loyalty_card_number.strip():
            keys.append((r.record_id, "L" + r.loyalty_card_number.strip().upper()))
        if isinstance(r.email_md5, str):
            keys.append((r.record_id, "E" + r.email_md5.strip().lower()))
        elif isinstance(r.email, str) and "".join(r.email.lower().split()):
            keys.append((r.record_id, "E" + hashlib.md5("".join(r.email.lower().split()).encode()).hexdigest()))
    comp = _components(keys, list(rows.record_id))
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    want = {(n, c, sizes[c]) for n, c in comp.items()}
    got = {tuple(r) for r in identity.resolve_identities(spark, odd).collect()}
    assert got == want


def test_seller_networks_brute_force(spark, odd):
    rows = Star(spark, odd).src.listings.toPandas()
    rows = rows[rows.image_hash.notna()].copy()
    rows["img"] = rows.image_hash.str.strip().str.lower()
    sellers_per_image = rows.groupby("img").seller_id.nunique()
    shared = set(sellers_per_image[sellers_per_image >= 2].index)
    linked = rows[rows.img.isin(shared)]
    comp = _components(list(zip(linked.seller_id, linked.img)), sorted(set(linked.seller_id)))
    members = {}
    for s, c in comp.items():
        members.setdefault(c, set()).add(s)
    want = set()
    for s, c in comp.items():
        listings = int(linked[linked.seller_id.isin(members[c])].shape[0])
        want.add((s, c, len(members[c]), listings))
    got = {tuple(r) for r in marketplace.seller_ring_components(spark, odd).collect()}
    assert got == want


def test_customer_master_brute_force(spark, odd):
    import re

    shoppers = Star(spark, odd).src.shoppers.toPandas()
    ent = {r.record_id: r.entity_id for r in identity.resolve_identities(spark, odd).collect()}
    shoppers["entity_id"] = shoppers.record_id.map(ent)

    def name(n):
        n = re.sub(r"\s+", " ", n.strip(" "))
        m = re.fullmatch(r"([^,]+),([^,]+)", n)
        if m:
            n = re.sub(r"\s+", " ", (m.group(2) + " " + m.group(1)).strip(" "))
        return n

    want = set()
    for eid, g in shoppers.groupby("entity_id"):
        g = g.sort_values(["updated_at", "record_id"])
        latest = g.iloc[-1]
        emails = g[g.email.notna()]
        phones = g[g.phone.notna()]
        email = re.sub(r"\s+", "", emails.iloc[-1].email.lower()) if len(emails) else None
        phone = None
        if len(phones):
            d = re.sub(r"[^0-9]", "", phones.iloc[-1].phone)
            phone = "+" + ("44" + d[1:] if d.startswith("0") else d)
        loyal = g[(g.source_system.str.strip().str.upper() == "LOYALTY") & g.loyalty_tier.notna()]
        tier = loyal.iloc[-1].loyalty_tier.strip().upper() if len(loyal) else None
        cid = g.customer_id.dropna()
        systems = ",".join(sorted(set(g.source_system.str.strip().str.upper())))
        want.add(
            (int(eid), int(cid.min()) if len(cid) else None, name(latest.full_name), email, phone, tier, systems, len(g))
        )
    got = {tuple(r) for r in identity.silver_customer_master(spark, odd).collect()}
    assert got == want


def test_customer_channel_summary_brute_force(spark, odd):
    from decimal import Decimal

    star = Star(spark, odd)
    shoppers = star.src.shoppers.toPandas()
    ent = {r.record_id: r.entity_id for r in identity.resolve_identities(spark, odd).collect()}
    shoppers["entity_id"] = shoppers.record_id.map(ent)
    web = star.fact_ecommerce_order_line().select("customer_id", "confirmed_revenue_excl_tax").toPandas()
    store = star.fact_store_sale_line().select("loyalty_card", "net_amount").toPandas()
    listings = star.src.listings.select("seller_id").toPandas()
    out = {}
    for eid, g in shoppers.groupby("entity_id"):
        custs = {int(c) for c in g.customer_id.dropna() if int(c) != 9999}
        cards = {c.strip().upper() for c in g.loyalty_card_number.dropna()}
        accts = {int(a) for a in g.account_id.dropna()}
        w = web[web.customer_id.isin(custs)]
        s = store[store.loyalty_card.isin(cards)]
        n = int(listings.seller_id.isin(accts).sum())
        if len(w) or len(s) or n:
            out[int(eid)] = (
                sum(w.confirmed_revenue_excl_tax.dropna(), Decimal("0.00")),
                sum(s.net_amount.dropna(), Decimal("0.00")),
                n,
            )
    got = {r.entity_id: (r.web_revenue, r.store_revenue, r.listings) for r in identity.customer_channel_summary(spark, odd).collect()}
    assert got == out


def test_approximate_queries_within_stated_error(spark, sf001):
    import math

    from pyspark.sql import functions as F

    from storeloom.functions.columns import hours_between
    from storeloom.plans import reports

    star = Star(spark, sf001)
    exact = {
        r.d: (r.n, r.hits)
        for r in star.src.page_events.groupBy(F.to_date("event_ts").alias("d"))
        .agg(F.countDistinct("visitor_id").alias("n"), F.count("*").alias("hits"))
        .collect()
    }
    for r in reports.approx_daily_visitors(spark, sf001).collect():
        n, hits = exact[r.visit_date]
        assert abs(r.approx_visitors - n) <= 0.05 * n and r.hits == hits

    values = {}
    d = star.silver_deliveries().where(F.col("pickup_ts").isNotNull() & F.col("delivered_ts").isNotNull())
    for r in d.select("carrier_code", hours_between("pickup_ts", "delivered_ts").alias("h")).collect():
        values.setdefault(r.carrier_code, []).append(r.h)
    for r in reports.approx_delivery_hours_quantiles(spark, sf001).collect():
        s = sorted(values[r.carrier_code])
        n = len(s)
        assert r.shipments == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if n < 100:
                assert got == s[max(1, math.ceil(q * n)) - 1]
            else:
                lo = s[max(1, math.ceil((q - 0.01) * n)) - 1]
                hi = s[min(n, math.ceil((q + 0.01) * n)) - 1]
                assert lo <= got <= hi
