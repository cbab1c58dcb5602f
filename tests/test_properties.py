"""Properties: operators against brute force, invariants of the model, and plan shape."""

import random

from pyspark.sql import functions as F

from storeloom.operators.components import connected_components
from storeloom.plans import identity, marts, reports, silver
from storeloom.plans.gold import Star


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in nodes}
    smallest = {}
    for n, c in comp.items():
        smallest[c] = min(smallest.get(c, n), n)
    return {n: smallest[comp[n]] for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(1, 301))
    edges = [(n, f"k{rng.randint(1, 220)}") for n in nodes for _ in range(rng.randint(0, 2))]
    # a long chain, so several propagation rounds are needed
    edges += [(i, f"chain{i}") for i in range(1, 40)] + [(i + 1, f"chain{i}") for i in range(1, 40)]
    rows = edges + [(n, None) for n in nodes]
    df = spark.createDataFrame(rows, "node long, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges, nodes)


def test_identity_resolution_does_not_depend_on_row_order(spark, sf001):
    shoppers = Star(spark, sf001).src.shoppers
    a = {tuple(r) for r in identity.resolve_identity_frame(shoppers).collect()}
    shuffled = shoppers.repartition(7, F.rand(3))
    b = {tuple(r) for r in identity.resolve_identity_frame(shuffled).collect()}
    assert a == b
    assert len(a) == shoppers.count()


def test_waterfall_adds_up(spark, odd):
    steps = {r.step_order: r.amount for r in reports.revenue_waterfall(spark, odd).collect()}
    assert steps[1] + steps[2] + steps[3] == steps[4]


def test_ncr_law_cancelled_lines(spark, sf001):
    star = Star(spark, sf001)
    gsv = {(r.channel, r.campaign_phase): r.gsv for r in marts.kpi_gsv(spark, sf001).collect()}
    ncr = {(r.channel, r.campaign_phase): r.ncr for r in marts.kpi_ncr(spark, sf001).collect()}
    lines = star.fact_ecommerce_order_line().withColumn("p", F.col("date_iso"))
    cancelled = lines.where(F.col("status") == "CANCELLED").agg(F.sum("line_subtotal_excl_tax")).collect()[0][0]
    ec = [k for k in gsv if k[0] == "EC"]
    assert sum(gsv[k] - ncr[k] for k in ec) == cancelled


def test_silver_keeps_every_row(spark, odd):
    star = Star(spark, odd)
    assert star.silver_web_orders().count() == star.src.web_orders.count()
    assert star.silver_till().count() == star.src.till_transactions.count()
    assert star.silver_payments().count() == star.src.payment_captures.count()
    assert star.silver_returns().count() == star.src.return_cases.count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in silver.clean_store_snapshots(Star(spark, sf001).src.stock_snapshots).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in silver.clean_store_snapshots(Star(spark, sf001).src.stock_snapshots).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_no_cartesian_product(spark, sf001):
    jobs = [
        marts.kpi_ncr,
        marts.kpi_browse_online_buy_in_store_rate,
        marts.kpi_on_time_delivery_rate,
        reports.anomaly_discovery_summary,
    ]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
        assert "CartesianProduct" not in plan, job.__name__


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = Star(spark, sf001).src.listings.where(F.col("seller_id") == 5).select("listing_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(seller_id), EqualTo(seller_id,5)]" in plan
    assert "ReadSchema: struct<listing_id:bigint,seller_id:bigint>" in plan



def test_bucketed_windows_equal_plain_windows(spark):
    import datetime as dt

    from pyspark.sql import Window

    from storeloom.operators.windows import earlier_matches, next_time_in_group

    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(2000):
        g = 0 if i % 3 == 0 else rng.randint(1, 40)  # group 0 holds a third of the rows
        t = base + dt.timedelta(seconds=rng.randint(0, 5 * 86400))
        rows.append((i, g if i % 97 else None, t, rng.random() < 0.3))
    df = spark.createDataFrame(rows, "id long, g long, ts timestamp, flag boolean")

    w = Window.partitionBy("g").orderBy("ts", "id")
    plain = df.withColumn("nxt", F.lead("ts").over(w))
    got = next_time_in_group(df, ["g"], "ts", "id", "nxt", bucket_seconds=3600)
    assert sorted(map(tuple, plain.where("g IS NOT NULL").select("id", "nxt").collect())) == sorted(
        map(tuple, got.where("g IS NOT NULL").select("id", "nxt").collect())
    )

    before = w.rowsBetween(Window.unboundedPreceding, -1)
    plain = df.select(
        "id",
        F.when(F.col("g").isNotNull(), F.count(F.when(F.col("flag"), 1)).over(before)).otherwise(0).cast("int").alias("n"),
        F.when(F.col("g").isNotNull(), F.last(F.when(F.col("flag"), F.col("id")), True).over(before)).alias("last"),
    )
    got = earlier_matches(df, ["g"], "ts", "id", "flag", "n", "last", bucket_seconds=3600).select("id", "n", "last")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, got.collect()))


def test_rebuild_keeps_rows_and_second_run_is_identical(spark):
    import os

    from storeloom.plans import rebuild
    from storeloom.session import warehouse_root
    from storeloom.sources.sinks import read_layer

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = rebuild.rebuild_affected(spark, root, corrected=("returns", "listings")).collect()
    assert {r.fact_name for r in first} == {"fact_return_line", "fact_classified_listing_snapshot"}
    assert all(r.delta == 0 for r in first)
    wh = warehouse_root(spark, root)
    snap1 = sorted(map(tuple, read_layer(spark, wh, "gold", "fact_return_line").collect()))
    rebuild.rebuild_affected(spark, root, corrected=("returns",)).collect()
    snap2 = sorted(map(tuple, read_layer(spark, wh, "gold", "fact_return_line").collect()))
    assert snap1 == snap2


def test_upsert_in_any_batches_equals_one_merge(spark, odd):
    from storeloom.plans.identity import merge_customer_records, natural_keys
    from storeloom.sources.sinks import run_folder

    recs = natural_keys(Star(spark, odd).src.shoppers)
    whole = sorted(map(tuple, merge_customer_records(recs, run_folder(spark, "customers")).collect()), key=str)
    parts, path = recs.randomSplit([0.5, 0.3, 0.2], seed=5), run_folder(spark, "customers")
    for batch in (parts[2], parts[0], parts[2], parts[1]):
        current = merge_customer_records(batch, path)
    assert sorted(map(tuple, current.collect()), key=str) == whole


def test_bronze_rerun_gives_same_copies(spark):
    import datetime as dt
    import os

    from storeloom.plans.bronze import ingest_bronze
    from storeloom.session import warehouse_root
    from storeloom.sources.sinks import read_layer
    from storeloom.sources.tables import read_table

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    wh = warehouse_root(spark, root)
    run = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    first = sorted(map(tuple, ingest_bronze(spark, root, wh, run_ts=run, tables=("listings",)).collect()))
    copy1 = sorted(map(tuple, read_layer(spark, wh, "bronze", "listings").collect()))
    second = sorted(map(tuple, ingest_bronze(spark, root, wh, run_ts=run, tables=("listings",)).collect()))
    copy2 = sorted(map(tuple, read_layer(spark, wh, "bronze", "listings").collect()))
    assert first == second and copy1 == copy2
    source = read_table(spark, root, "listings")
    assert sorted(map(tuple, read_layer(spark, wh, "bronze", "listings").select(source.columns).collect())) == sorted(
        map(tuple, source.collect())
    )
