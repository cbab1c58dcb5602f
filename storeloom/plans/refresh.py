"""Facts kept by month and refreshed by what arrived: only months that changed are computed and written again.

A refresh first compares each source month with what the last refresh saw,
by row count and order-independent sums of row hashes.  It then computes
the facts of the months that arrivals can have changed, and replaces those
whose rows really differ from the stored ones.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.plans.gold import build_fact_inventory_transaction, build_fact_web_page_event, build_fact_web_session
from storeloom.plans.silver import classify_movements
from storeloom.session import use_utc
from storeloom.sources.sinks import complete_versions, new_version, run_folder, stored
from storeloom.sources.standing import read_parts, replace_parts
from storeloom.sources.tables import Sources

LEDGER_CUTOFF = "2024-08-01 00:00:00"


class MonthlyFact(NamedTuple):
    build: Callable[[DataFrame], DataFrame]
    date: str
    source: str


FACTS = {
    "fact_inventory_transaction": MonthlyFact(lambda rows: build_fact_inventory_transaction(classify_movements(rows)), "mdate", "stock_movements"),
    "fact_web_session": MonthlyFact(build_fact_web_session, "session_start_ts", "page_events"),
    "fact_web_page_event": MonthlyFact(build_fact_web_page_event, "date_iso", "page_events"),
}
#: When a source row happened, and the rows that facts look at together (none: each row by itself).
SOURCE_TIMES = {"stock_movements": ("movement_ts", None), "page_events": ("event_ts", "session_id")}


def _month(when: str) -> Column:
    return F.date_format(when, "yyyy-MM")


def fingerprints(rows: DataFrame, month: Column) -> dict[str, tuple]:
    """Number of rows and two sums of row hashes for each month; equal rows in any order give equal values."""
    columns = sorted(rows.columns)
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")).cast("string")
    found = rows.groupBy(month.alias("of_month")).agg(F.count("*"), total(0), total(1)).collect()
    return {row[0]: tuple(row)[1:] for row in found}


def _seen_before(spark: SparkSession, path: str) -> dict[str, tuple]:
    versions = complete_versions(spark, path)
    return {row[0]: tuple(row)[1:] for row in spark.read.parquet(versions[-1]).collect()} if versions else {}


def _touched(rows: DataFrame, source: str, changed: set[str]) -> tuple[DataFrame, set[str]]:
    """Source rows that facts of the touched months need, and these months.

    A session may reach over the end of a month.  Its facts change in all of
    its months, and each of them needs its other sessions in full.
    """
    when, together = SOURCE_TIMES[source]
    month = _month(when)
    if together is None:
        return rows.where(month.isin(*changed)), changed
    places = rows.select(together, month.alias("month")).distinct()
    reached = places.join(places.where(F.col("month").isin(*changed)).select(together).distinct(), together, "left_semi")
    months = {row[0] for row in reached.select("month").distinct().collect()}
    return rows.join(places.where(F.col("month").isin(*months)).select(together).distinct(), together, "left_semi"), months


def refresh_facts(sources: dict[str, DataFrame], folder: str) -> dict[str, set[str]]:
    """Bring the monthly facts below ``folder`` up to ``sources``; returns the months rewritten, by fact."""
    rewritten: dict[str, set[str]] = {name: set() for name in FACTS}
    for source, rows in sources.items():
        spark, seen_at = rows.sparkSession, f"{folder}/seen/{source}"
        now, before = fingerprints(rows, _month(SOURCE_TIMES[source][0])), _seen_before(spark, seen_at)
        changed = {month for month in now.keys() | before.keys() if now.get(month) != before.get(month)}
        if not changed:
            continue
        needed, months = _touched(rows, source, changed)
        for name, fact in FACTS.items():
            if fact.source != source:
                continue
            path, month = f"{folder}/{name}", _month(fact.date)
            fresh = stored(fact.build(needed).where(month.isin(*months)), run_folder(spark, f"fresh-{name}"))
            new, old = fingerprints(fresh, month), fingerprints(read_parts(spark, path, fresh.schema, months), month)
            differ = {m for m in months if new.get(m) != old.get(m)}
            if differ:
                replace_parts(fresh.where(month.isin(*differ)), path, month, emptied=differ - new.keys())
            rewritten[name] = differ
        state = spark.createDataFrame([(m, *v) for m, v in now.items()], "month string, n long, a string, b string")
        state.coalesce(1).write.parquet(new_version(spark, seen_at))
    return rewritten


def _row_counts(tables: dict[str, DataFrame], folder: str) -> dict[tuple[str, str], int]:
    counts = {}
    for name, fact in FACTS.items():
        rows = tables[fact.source]
        kept = read_parts(rows.sparkSession, f"{folder}/{name}", fact.build(rows).schema)
        counts |= {(name, month): n for month, n in kept.groupBy(_month(fact.date)).count().collect()}
    return counts


def refresh_changed_months(spark: SparkSession, root: str, cutoff: str = LEDGER_CUTOFF) -> DataFrame:
    """Build the facts from what was recorded before ``cutoff``, refresh them with the rest, and report by month."""
    use_utc(spark)
    src, folder = Sources(spark, root), run_folder(spark, "monthly-facts")
    tables = {name: src.table(name) for name in SOURCE_TIMES}
    refresh_facts({name: rows.where(F.col("recorded_at") < F.lit(cutoff).cast("timestamp")) for name, rows in tables.items()}, folder)
    before = _row_counts(tables, folder)
    rewritten = refresh_facts(tables, folder)
    after = _row_counts(tables, folder)
    report = [
        (name, datetime.strptime(month, "%Y-%m").date(), before.get((name, month), 0), after.get((name, month), 0), month in rewritten[name])
        for name, month in sorted(before.keys() | after.keys())
    ]
    return spark.createDataFrame(report, "fact_name string, month date, rows_before long, rows_after long, rewritten boolean")
