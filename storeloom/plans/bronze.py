"""Bronze layer: unchanged copies of the raw tables with lineage columns, and
the row-count manifest check that compares them with what the source sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.session import use_utc, warehouse_root
from storeloom.sources.sinks import layer_exists, read_layer, write_overwrite
from storeloom.sources.tables import SOURCE_TABLES, read_table


def with_lineage(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add the run timestamp and the file each row was read from."""
    return df.select(
        "*",
        F.lit(run_ts).cast("timestamp").alias("_ingest_timestamp"),
        F.col("_metadata.file_path").alias("_source_file"),
    )


def ingest_bronze(
    spark: SparkSession,
    source_root: str,
    warehouse: str,
    run_ts: dt.datetime | None = None,
    tables: tuple[str, ...] = SOURCE_TABLES,
) -> DataFrame:
    """Overwrite one bronze table per source table and return (table_name, row_count).

    The counts are read back from the written copies, so they describe
    exactly what landed in bronze.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    copies = {}
    for name in tables:
        copies[name] = write_overwrite(
            with_lineage(read_table(spark, source_root, name), run_ts), warehouse, "bronze", name
        )
    parts = [
        df.agg(F.count("*").alias("row_count")).select(F.lit(n.lower()).alias("table_name"), "row_count")
        for n, df in copies.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_manifest(spark: SparkSession, source_root: str, tables=SOURCE_TABLES) -> DataFrame:
    """The expected-count manifest: rows each source table holds."""
    parts = [
        read_table(spark, source_root, n).agg(F.count("*").alias("expected_rows")).select(
            F.lit(n).alias("table_name"), "expected_rows"
        )
        for n in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def manifest_check(spark: SparkSession, warehouse: str, manifest: DataFrame) -> DataFrame:
    """PASS or FAIL per manifest entry; a missing bronze table counts 0 rows and is not present."""
    names = [r["table_name"] for r in manifest.select("table_name").distinct().collect()]
    present = {}
    for n in names:
        key = n.strip().lower()
        if key not in present and layer_exists(spark, warehouse, "bronze", key):
            present[key] = read_layer(spark, warehouse, "bronze", key)
    if present:
        actual = None
        for key, df in present.items():
            part = df.agg(F.count("*").alias("actual_rows")).select(
                F.lit(key).alias("_key"), "actual_rows", F.lit(True).alias("present")
            )
            actual = part if actual is None else actual.unionByName(part)
    else:
        actual = spark.createDataFrame([], "_key string, actual_rows long, present boolean")
    m = manifest.withColumn("_key", F.lower(F.trim("table_name")))
    out = m.join(F.broadcast(actual), "_key", "left").select(
        "table_name",
        F.col("expected_rows").cast("long").alias("expected_rows"),
        F.coalesce("actual_rows", F.lit(0).cast("long")).alias("actual_rows"),
        F.coalesce("present", F.lit(False)).alias("present"),
    )
    out = out.withColumn(
        "validation_status",
        F.when(F.col("actual_rows") == F.col("expected_rows"), F.lit("PASS")).otherwise(F.lit("FAIL")),
    )
    return out.orderBy(F.when(F.col("validation_status") == "FAIL", 0).otherwise(1), "table_name")


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return ingest_bronze(spark, root, warehouse_root(spark, root))


def bronze_manifest_check(spark: SparkSession, root: str, manifest: DataFrame | None = None) -> DataFrame:
    """Check the bronze layer against a manifest (default: the source tables' own counts).

    The bronze layer is loaded first when it is missing, so the check always
    compares a complete load.
    """
    use_utc(spark)
    wh = warehouse_root(spark, root)
    if not all(layer_exists(spark, wh, "bronze", n) for n in SOURCE_TABLES):
        ingest_bronze(spark, root, wh).collect()
    return manifest_check(spark, wh, manifest if manifest is not None else source_manifest(spark, root))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables
# --------------------------------------------------------------------------

# Row count of every source table (what the bronze copies must hold).
BRONZE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_TABLES
)

# With the source counts as manifest, every table passes.
SOURCE_MANIFEST_CHECK_SQL = f"""
SELECT table_name, row_count AS expected_rows, row_count AS actual_rows, TRUE AS present, 'PASS' AS validation_status
FROM ({BRONZE_ROW_COUNTS_SQL})
"""
