"""Tables that are replaced in whole or merged into: readers see complete versions, untouched parts keep their files."""

import pytest
from pyspark.sql import functions as F

from storeloom.plans import refresh
from storeloom.plans.dimensions import merge_product_changes
from storeloom.plans.identity import merge_customer_records
from storeloom.sources.sinks import layer_exists, read_layer, run_folder, write_overwrite
from storeloom.sources.standing import part_folders, read_parts
from storeloom.sources.tables import Sources

CUSTOMER = "system string, source_key long, record_id long, full_name string, email string, phone string, loyalty_tier string, updated_at timestamp"
PRODUCT = "sku string, product_name string, category string, unit_cost decimal(18,2), list_price decimal(18,2), effective_at timestamp, delivery int"


def test_a_failed_write_leaves_the_old_table(spark):
    root = run_folder(spark, "warehouse")
    write_overwrite(spark.range(5), root, "gold", "numbers")
    broken = spark.range(1000).select(F.when(F.col("id") == 999, F.raise_error(F.lit("stopped halfway"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped halfway"):
        write_overwrite(broken, root, "gold", "numbers")
    assert read_layer(spark, root, "gold", "numbers").count() == 5
    with pytest.raises(Exception, match="stopped halfway"):
        write_overwrite(broken, root, "gold", "never")
    assert not layer_exists(spark, root, "gold", "never")
    reader = read_layer(spark, root, "gold", "numbers")
    write_overwrite(reader.where("id < 2"), root, "gold", "numbers")
    assert read_layer(spark, root, "gold", "numbers").count() == 2 and reader.count() == 5


def test_a_batch_touches_only_its_buckets(spark):
    path = run_folder(spark, "customers")
    day = lambda n: f"2024-01-{n:02d}"
    rows = lambda *r: spark.createDataFrame([(*x[:-1], None, None, None, x[-1]) for x in r], CUSTOMER.replace("timestamp", "string")).withColumn(
        "updated_at", F.to_timestamp("updated_at")
    )
    merge_customer_records(rows(*(("POS", k, k, f"name {k}", day(2)) for k in range(200))), path)
    before = part_folders(spark, path)
    assert len(before) > 10
    late = rows(("POS", 7, 1007, "older", day(1)), ("POS", 7, 2007, "newer", day(3)), ("POS", None, 3, "no key", day(3)))
    merged = {r.source_key: r for r in merge_customer_records(late, path).collect()}
    assert len(merged) == 200 and (merged[7].full_name, merged[7].versions, merged[7].record_id) == ("newer", 3, 2007)
    assert (merged[8].full_name, merged[8].versions) == ("name 8", 1)
    after = part_folders(spark, path)
    assert sum(before[p] != after[p] for p in before) == 1
    again = {r.source_key: r for r in merge_customer_records(late, path).collect()}
    assert again == merged


def test_late_product_changes_split_and_join_periods(spark):
    def change(day, price, delivery, sku="A"):
        return (sku, "lamp", "home", None, price, day, delivery)

    def batch(*rows):
        flat = spark.createDataFrame([(*r[:3], r[4], r[5], r[6]) for r in rows], "sku string, product_name string, category string, list_price double, effective_at string, delivery int")
        return flat.select(
            "sku", "product_name", "category", F.lit(None).cast("decimal(18,2)").alias("unit_cost"),
            F.col("list_price").cast("decimal(18,2)").alias("list_price"), F.to_timestamp("effective_at").alias("effective_at"), "delivery",
        )

    first = [change("2024-01-01", 10.0, 1), change("2024-03-01", 10.0, 1), change("2024-01-05", 5.0, 1, "B")]
    late, corrected = change("2024-02-01", 8.0, 2), change("2024-02-01", 10.0, 3)
    path = run_folder(spark, "products")
    periods = lambda df: [(r.sku, r.version, float(r.list_price), str(r.valid_from)[:10], str(r.valid_to)[:10], r.is_current) for r in df.orderBy("sku", "version").collect()]
    lamp_b = ("B", 1, 5.0, "2024-01-05", "None", True)
    assert periods(merge_product_changes(batch(*first), path)) == [("A", 1, 10.0, "2024-01-01", "None", True), lamp_b]
    split = [("A", 1, 10.0, "2024-01-01", "2024-02-01", False), ("A", 2, 8.0, "2024-02-01", "2024-03-01", False), ("A", 3, 10.0, "2024-03-01", "None", True), lamp_b]
    assert periods(merge_product_changes(batch(late), path)) == split
    joined = periods(merge_product_changes(batch(corrected), path))
    assert joined == [("A", 1, 10.0, "2024-01-01", "None", True), lamp_b]
    other = run_folder(spark, "products")
    for part in (corrected, first[1], late, first[2], first[0]):
        result = merge_product_changes(batch(part), other)
    assert periods(result) == joined


def test_refresh_rewrites_only_changed_months(spark, sf001):
    tables = {name: Sources(spark, sf001).table(name) for name in refresh.SOURCE_TIMES}
    folder = run_folder(spark, "facts")
    early = {n: t.where("recorded_at < timestamp '2024-08-01'") for n, t in tables.items()}
    refresh.refresh_facts(early, folder)
    before = {n: part_folders(spark, f"{folder}/{n}") for n in refresh.FACTS}
    rewritten = refresh.refresh_facts(tables, folder)
    after = {n: part_folders(spark, f"{folder}/{n}") for n in refresh.FACTS}
    for name, fact in refresh.FACTS.items():
        assert {m for m in after[name] if before[name].get(m) != after[name][m]} == rewritten[name]
        built = fact.build(tables[fact.source])
        month = F.date_format(fact.date, "yyyy-MM")
        kept = read_parts(spark, f"{folder}/{name}", built.schema)
        assert refresh.fingerprints(kept, month) == refresh.fingerprints(built, month)
        was = refresh.fingerprints(fact.build(early[fact.source]), month)
        now = refresh.fingerprints(built, month)
        assert {m for m in was.keys() | now.keys() if was.get(m) != now.get(m)} == rewritten[name]
    assert not any(refresh.refresh_facts(tables, folder).values())


def test_a_late_hit_can_empty_a_month(spark):
    """The session starts earlier than known, so its month moves."""
    columns = "event_id long, session_id string, visitor_id string, customer_id long, event_ts string, event_type_code string, sku string, page_url string, utm_source string, utm_campaign string, recorded_at string"
    hits = spark.createDataFrame(
        [(1, "s", "v", None, "2024-06-01 00:10:00", "PAGE_VIEW", None, "/a", None, None, "2024-06-01"),
         (2, "s", "v", None, "2024-05-31 23:55:00", "PAGE_VIEW", None, "/b", None, None, "2024-06-02")], columns
    ).withColumn("event_ts", F.to_timestamp("event_ts")).withColumn("recorded_at", F.to_timestamp("recorded_at"))
    folder = run_folder(spark, "facts")
    refresh.refresh_facts({"page_events": hits.where("event_id = 1")}, folder)
    assert refresh.refresh_facts({"page_events": hits}, folder)["fact_web_session"] == {"2024-05", "2024-06"}
    kept = read_parts(spark, f"{folder}/fact_web_session", refresh.build_fact_web_session(hits).schema)
    assert [str(r.session_start_ts) for r in kept.collect()] == ["2024-05-31 23:55:00"]
