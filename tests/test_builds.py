"""Builds that write whole layers: the star schema, the marts and the manifest check."""

import os
import threading

from storeloom.plans import bronze, marts, rebuild
from storeloom.plans.gold import Star
from storeloom.session import warehouse_root
from storeloom.sources.sinks import complete_versions, layer_folder, layer_path


def test_star_is_written_whole_and_in_few_files(spark, sf001):
    counts = {r.table_name: r.row_count for r in rebuild.gold_star_build(spark, sf001).collect()}
    assert set(counts) == set(rebuild.STAR_TABLES)
    assert counts["fact_payment"] == Star(spark, sf001).src.payment_captures.count()
    gold = layer_folder(spark, warehouse_root(spark, sf001), "gold", "fact_inventory_transaction").removeprefix("file:")
    files = [f for _, _, names in os.walk(gold) for f in names if f.endswith(".parquet")]
    assert len(files) <= 2 * 9  # nine months of a table that fits in one file each


def test_marts_of_two_folders_stand_side_by_side(spark, sf001, odd):
    views = [{r.view_name: r.row_count for r in marts.marts_publish(spark, root).collect()} for root in (sf001, odd)]
    assert len(views[0]) == 28 and not set(views[0]) & set(views[1])
    for published in views:
        name = next(v for v in published if v.endswith("vw_gsv"))
        assert spark.table(name).count() == published[name]


def test_manifest_check_fails_what_differs(spark, sf001):
    bronze.bronze_ingest(spark, sf001)
    rows = Star(spark, sf001).src.catalogue.count()
    manifest = spark.createDataFrame(
        [(" Catalogue", rows), ("listings", -1), ("no_such_table", 5)], "table_name string, expected_rows long"
    )
    found = {r.table_name: (r.present, r.validation_status) for r in bronze.manifest_check(spark, warehouse_root(spark, sf001), manifest).collect()}
    assert found == {" Catalogue": (True, "PASS"), "listings": (True, "FAIL"), "no_such_table": (False, "FAIL")}


def test_facts_are_rebuilt_side_by_side_and_written_once_each(spark, tmp_path, monkeypatch):
    facts = {
        "fact_return_line": spark.range(3).withColumnRenamed("id", "return_id"),
        "fact_classified_listing_event": spark.range(5).withColumnRenamed("id", "event_id"),
    }
    both, check = threading.Barrier(2, timeout=60), rebuild.assert_grain

    def check_together(*fact):
        both.wait()
        check(*fact)

    monkeypatch.setattr(rebuild, "gold_table", lambda star, name: facts[name])
    monkeypatch.setattr(rebuild, "assert_grain", check_together)
    rows = rebuild.rebuild_affected(spark, str(tmp_path), corrected=("returns", "listing_events")).collect()
    assert sorted(map(tuple, rows)) == [("fact_classified_listing_event", 5, 5, 0), ("fact_return_line", 3, 3, 0)]
    gold = layer_path(warehouse_root(spark, str(tmp_path)), "gold", "fact_return_line")
    assert len(complete_versions(spark, gold)) == 2  # the full build and the rebuild
