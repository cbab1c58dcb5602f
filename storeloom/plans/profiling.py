"""Source profiling and relationship discovery.

The source systems enforce no foreign keys, so relationships are proposed
from column names and confirmed by value containment, and orphans are
counted for the relationships the model relies on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from storeloom.functions.columns import norm_code
from storeloom.session import shared_dir, use_utc
from storeloom.sources.sinks import run_folder, stored
from storeloom.sources.tables import FEED_SCHEMAS, SOURCE_TABLES, read_table


def _as_text(c: str, dtype) -> F.Column:
    """Text form of a value: ISO dates, UTC timestamps with microseconds, plain numbers."""
    if isinstance(dtype, TimestampType):
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    if isinstance(dtype, BooleanType):
        return F.when(F.col(c), F.lit("true")).when(~F.col(c), F.lit("false"))
    return F.col(c).cast("string")


def _is_scalar(dtype) -> bool:
    return not isinstance(dtype, (ArrayType, StructType, MapType))


def _short_form(text: Column) -> Column:
    """At most 16 bytes that tell texts apart: shorter ones as they are, longer ones by their digest of 16 bytes."""
    return F.when(F.octet_length(text) < 16, F.encode(text, "UTF-8")).otherwise(F.unhex(F.md5(text)))


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per top-level column: rows, nulls, exact distinct values, min and max as text.

    Counts, nulls and ranges come from one wide aggregate (min and max in the
    column's own type).  Distinct values are counted after unpivoting to
    (column, value) and deduplicating, which avoids one expanded copy of the
    table per column.  Long values are told apart by their digests, so what
    is shuffled does not grow with the length of texts.
    """
    fields = df.schema.fields
    scalars = [f for f in fields if _is_scalar(f.dataType)]
    wide = df.agg(
        F.count("*").alias("_rows"),
        *[F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"_n_{f.name}") for f in fields],
        *[F.min(f.name).alias(f"_lo_{f.name}") for f in scalars],
        *[F.max(f.name).alias(f"_hi_{f.name}") for f in scalars],
    )
    wide = wide.select(
        "_rows",
        *[f"_n_{f.name}" for f in fields],
        *[_as_text(f"_lo_{f.name}", f.dataType).alias(f"_lo_{f.name}") for f in scalars],
        *[_as_text(f"_hi_{f.name}", f.dataType).alias(f"_hi_{f.name}") for f in scalars],
    )
    scalar_names = {f.name for f in scalars}
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"_n_{f.name}").alias("nulls"),
                (F.col(f"_lo_{f.name}") if f.name in scalar_names else F.lit(None).cast("string")).alias("min_value"),
                (F.col(f"_hi_{f.name}") if f.name in scalar_names else F.lit(None).cast("string")).alias("max_value"),
                F.lit(f.name in scalar_names).alias("_scalar"),
            )
            for f in fields
        ]
    )
    base = wide.select(F.col("_rows").alias("rows"), F.explode(rows).alias("r")).select(
        F.lit(name).alias("table_name"), "r.column_name", "rows", "r.nulls", "r.min_value", "r.max_value", "r._scalar"
    )
    if scalars:
        values = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(f.name).alias("c"), F.col(f.name).cast("string").alias("v")) for f in scalars])
            ).alias("p")
        ).where("p.v is not null").select("p.c", _short_form(F.col("p.v")).alias("v"))
        distinct = values.distinct().groupBy(F.col("c").alias("column_name")).agg(
            F.count("*").alias("distinct_values")
        )
        base = base.join(F.broadcast(distinct), "column_name", "left")
    else:
        base = base.withColumn("distinct_values", F.lit(None).cast("long"))
    return base.select(
        "table_name",
        "column_name",
        "rows",
        "nulls",
        F.when(F.col("_scalar"), F.coalesce("distinct_values", F.lit(0).cast("long"))).alias("distinct_values"),
        "min_value",
        "max_value",
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [profile_table(n, df) for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_candidates(tables: dict[str, DataFrame]) -> list[tuple[str, str, str, str]]:
    """Ordered pairs (child table, column, parent table, column) with the same column name and type."""
    cols = [
        (t, f.name, f.dataType.simpleString())
        for t, df in tables.items()
        for f in df.schema.fields
        if _is_scalar(f.dataType)
    ]
    return [
        (ct, cc, pt, pc)
        for ct, cc, ctype in cols
        for pt, pc, ptype in cols
        if ct != pt and cc == pc and ctype == ptype
    ]


def discover_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Containment of child values in parent values for every same-name, same-type column pair.

    All candidate columns are unpivoted into one (table, column, value)
    table of distinct values with their multiplicity; the pairs are then a
    single equi-join on (column, value), so each value meets at most one
    row per table holding that column name.
    """
    cands = foreign_key_candidates(tables)
    involved = sorted({(t, c) for ct, cc, pt, pc in cands for t, c in ((ct, cc), (pt, pc))})
    spark = next(iter(tables.values())).sparkSession
    if not cands:
        return spark.createDataFrame(
            [], "child string, parent string, child_distinct long, matched_distinct long, containment double, parent_unique boolean, cardinality string"
        )
    parts = []
    for t, df in tables.items():
        cols = [c for tt, c in involved if tt == t]
        if not cols:
            continue
        parts.append(
            df.select(
                F.explode(
                    F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("v")) for c in cols])
                ).alias("p")
            ).select(F.lit(t).alias("tbl"), "p.col", "p.v")
        )
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    values = long.where(F.col("v").isNotNull()).groupBy("tbl", "col", "v").agg(F.count("*").alias("n")).checkpoint()
    stats = values.groupBy("tbl", "col").agg(
        F.count("*").alias("distinct_values"), (F.max("n") <= 1).alias("unique")
    )
    pairs = spark.createDataFrame(
        [(ct, cc, pt) for ct, cc, pt, _ in cands], "child_tbl string, col string, parent_tbl string"
    )
    c = values.select(F.col("tbl").alias("child_tbl"), "col", "v")
    p = values.select(F.col("tbl").alias("parent_tbl"), "col", "v")
    matched = (
        c.join(p, ["col", "v"])
        .groupBy("child_tbl", "col", "parent_tbl")
        .agg(F.count("*").alias("matched_distinct"))
    )
    cs = stats.select(F.col("tbl").alias("child_tbl"), "col", F.col("distinct_values").alias("child_distinct"))
    ps = stats.select(F.col("tbl").alias("parent_tbl"), "col", F.col("unique").alias("parent_unique"))
    out = (
        F.broadcast(pairs)
        .join(matched, ["child_tbl", "col", "parent_tbl"], "left")
        .join(cs, ["child_tbl", "col"], "left")
        .join(ps, ["parent_tbl", "col"], "left")
    )
    out = out.select(
        F.concat_ws(".", "child_tbl", "col").alias("child"),
        F.concat_ws(".", "parent_tbl", "col").alias("parent"),
        F.coalesce("child_distinct", F.lit(0).cast("long")).alias("child_distinct"),
        F.coalesce("matched_distinct", F.lit(0).cast("long")).alias("matched_distinct"),
        F.coalesce("parent_unique", F.lit(True)).alias("parent_unique"),
    )
    out = out.withColumn(
        "containment",
        F.when(F.col("child_distinct") > 0, F.col("matched_distinct") / F.col("child_distinct").cast("double")),
    ).withColumn(
        "cardinality",
        F.when(F.col("parent_unique"), F.lit("MANY_TO_ONE")).otherwise(F.lit("MANY_TO_MANY")),
    )
    return out.select(
        "child", "parent", "child_distinct", "matched_distinct", "containment", "parent_unique", "cardinality"
    ).orderBy(F.desc_nulls_last("containment"), "child", "parent")


def _text_values(name: str, df: DataFrame) -> DataFrame:
    """(column, value, first, last) of each distinct text: digests of the text and of two rows that hold it.

    ``first`` and ``last`` differ if rows that are not copies of each other
    share the text, so the column is no key.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    held = F.array(*(F.struct(F.lit(f"{name}.{c}").alias("column"), norm_code(c).alias("text")) for c in texts))
    rows = df.select(F.explode(held).alias("t"), F.struct(F.xxhash64(*df.columns), F.xxhash64(F.lit(1), *df.columns)).alias("row"))
    return rows.where(F.col("t.text") != "").groupBy("t.column", F.unhex(F.md5("t.text")).alias("value")).agg(
        F.min("row").alias("first"), F.max("row").alias("last")
    )


def renamed_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Text columns that hold values of another table's key under a different column name.

    Each distinct value is met once, with the list of all columns that hold
    it.  Only digests are shuffled, however long the texts are, and a list
    is never longer than the number of columns.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = [_text_values(n, df) for n, df in tables.items() if any(isinstance(f.dataType, StringType) for f in df.schema.fields)]
    values = stored(reduce(DataFrame.unionByName, parts), run_folder(spark, "text-values"))
    columns = values.groupBy("column").agg(F.count("*").alias("distinct"), F.every(F.col("first") == F.col("last")).alias("is_key"))
    holders = values.groupBy("value").agg(F.collect_set("column").alias("columns")).where(F.size("columns") > 1)
    shared = (
        holders.select(F.explode("columns").alias("child"), "columns").select("child", F.explode("columns").alias("parent"))
        .where(F.substring_index("child", ".", 1) != F.substring_index("parent", ".", 1))
        .where(F.substring_index("child", ".", -1) != F.substring_index("parent", ".", -1))
        .groupBy("child", "parent").agg(F.count("*").alias("matched_distinct"))
    )
    keys = columns.where("is_key").select(F.col("column").alias("parent"))
    children = columns.select(F.col("column").alias("child"), F.col("distinct").alias("child_distinct"))
    return shared.join(F.broadcast(keys), "parent").join(F.broadcast(children), "child").select(
        "child", "parent", "child_distinct", "matched_distinct",
        (F.col("matched_distinct") / F.col("child_distinct").cast("double")).alias("containment"),
    )


def discover_renamed_keys(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return renamed_keys({name: read_table(spark, root, name) for name in (*SOURCE_TABLES, *FEED_SCHEMAS)})


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    rels = [
        (
            "payment_captures.order_ref -> web_orders.order_number",
            t("payment_captures").select(norm_code("order_ref").alias("k")),
            t("web_orders").select(norm_code("order_number").alias("k")),
        ),
        (
            "courier_scans.order_ref -> web_orders.order_number",
            t("courier_scans").select(norm_code("order_ref").alias("k")),
            t("web_orders").select(norm_code("order_number").alias("k")),
        ),
        (
            "listing_events.listing_id -> listings.listing_id",
            t("listing_events").select(F.col("listing_id").alias("k")),
            t("listings").select(F.col("listing_id").alias("k")),
        ),
        (
            "listings.seller_id -> shoppers.account_id",
            t("listings").select(F.col("seller_id").alias("k")),
            t("shoppers").select(F.col("account_id").alias("k")),
        ),
        (
            "web_orders.customer_id -> shoppers.customer_id",
            t("web_orders").select(F.col("customer_id").alias("k")),
            t("shoppers").select(F.col("customer_id").alias("k")),
        ),
        (
            "stock_movements.sku -> catalogue.sku",
            t("stock_movements").select(norm_code("sku").alias("k")),
            t("catalogue").select(norm_code("sku").alias("k")),
        ),
        (
            "page_events.sku -> catalogue.sku",
            t("page_events").select(norm_code("sku").alias("k")),
            t("catalogue").select(norm_code("sku").alias("k")),
        ),
    ]
    parts = []
    for name, child, parent in rels:
        kids = child.where(F.col("k").isNotNull())
        keys = parent.where(F.col("k").isNotNull()).distinct().withColumn("_p", F.lit(True))
        joined = kids.join(keys, "k", "left")
        parts.append(
            joined.agg(
                F.count("*").alias("child_rows"),
                F.count(F.when(F.col("_p").isNull(), 1)).alias("orphan_rows"),
            ).select(F.lit(name).alias("relationship"), "child_rows", "orphan_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {n: read_table(spark, root, n) for n in SOURCE_TABLES}


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile_tables(_sources(spark, root))


def discover_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return discover_keys(_sources(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return orphan_counts(spark, root)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables
# --------------------------------------------------------------------------

ORPHAN_COUNTS_SQL = """
WITH rel(relationship, child, parent) AS (
    SELECT 'payment_captures.order_ref -> web_orders.order_number', upper(trim(p.order_ref)),
           (SELECT count(*) FROM web_orders w WHERE upper(trim(w.order_number)) = upper(trim(p.order_ref)))
    FROM payment_captures p WHERE p.order_ref IS NOT NULL
    UNION ALL
    SELECT 'courier_scans.order_ref -> web_orders.order_number', upper(trim(c.order_ref)),
           (SELECT count(*) FROM web_orders w WHERE upper(trim(w.order_number)) = upper(trim(c.order_ref)))
    FROM courier_scans c WHERE c.order_ref IS NOT NULL
    UNION ALL
    SELECT 'listing_events.listing_id -> listings.listing_id', CAST(e.listing_id AS VARCHAR),
           (SELECT count(*) FROM listings l WHERE l.listing_id = e.listing_id)
    FROM listing_events e WHERE e.listing_id IS NOT NULL
    UNION ALL
    SELECT 'listings.seller_id -> shoppers.account_id', CAST(l.seller_id AS VARCHAR),
           (SELECT count(*) FROM shoppers s WHERE s.account_id = l.seller_id)
    FROM listings l WHERE l.seller_id IS NOT NULL
    UNION ALL
    SELECT 'web_orders.customer_id -> shoppers.customer_id', CAST(w.customer_id AS VARCHAR),
           (SELECT count(*) FROM shoppers s WHERE s.customer_id = w.customer_id)
    FROM web_orders w WHERE w.customer_id IS NOT NULL
    UNION ALL
    SELECT 'stock_movements.sku -> catalogue.sku', upper(trim(m.sku)),
           (SELECT count(*) FROM catalogue c WHERE upper(trim(c.sku)) = upper(trim(m.sku)))
    FROM stock_movements m WHERE m.sku IS NOT NULL
    UNION ALL
    SELECT 'page_events.sku -> catalogue.sku', upper(trim(p.sku)),
           (SELECT count(*) FROM catalogue c WHERE upper(trim(c.sku)) = upper(trim(p.sku)))
    FROM page_events p WHERE p.sku IS NOT NULL
)
SELECT relationship, count(*) AS child_rows, count(*) FILTER (WHERE parent = 0) AS orphan_rows
FROM rel GROUP BY relationship
"""


def _profile_sql() -> str:
    from pyspark.sql.types import ArrayType as _Array, BooleanType as _Bool, DateType as _Date, TimestampType as _Ts

    from storeloom.sources.tables import SCHEMAS

    def text(expr: str, dtype) -> str:
        if isinstance(dtype, _Ts):
            return f"strftime(({expr}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
        if isinstance(dtype, _Date):
            return f"strftime({expr}, '%Y-%m-%d')"
        if isinstance(dtype, _Bool):
            return f"CASE WHEN {expr} THEN 'true' WHEN NOT {expr} THEN 'false' END"
        return f"CAST({expr} AS VARCHAR)"

    parts = []
    for t, schema in SCHEMAS.items():
        for f in schema.fields:
            if isinstance(f.dataType, _Array):
                parts.append(
                    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                    f"count(*) - count({f.name}) AS nulls, CAST(NULL AS BIGINT) AS distinct_values, "
                    f"CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value FROM {t}"
                )
            else:
                parts.append(
                    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                    f"count(*) - count({f.name}) AS nulls, count(DISTINCT {f.name}) AS distinct_values, "
                    f"{text(f'min({f.name})', f.dataType)} AS min_value, "
                    f"{text(f'max({f.name})', f.dataType)} AS max_value FROM {t}"
                )
    return "\nUNION ALL\n".join(parts)


# Column profile of every source table, generated from the declared schemas.
COLUMN_PROFILE_SQL = _profile_sql()


def _foreign_key_sql() -> str:
    from storeloom.sources.tables import SCHEMAS

    cols = [
        (t, f.name, f.dataType.simpleString())
        for t, schema in SCHEMAS.items()
        for f in schema.fields
        if _is_scalar(f.dataType)
    ]
    parts = []
    for ct, cc, ctype in cols:
        for pt, pc, ptype in cols:
            if ct == pt or cc != pc or ctype != ptype:
                continue
            parts.append(
                f"SELECT '{ct}.{cc}' AS child, '{pt}.{pc}' AS parent, "
                f"(SELECT count(DISTINCT {cc}) FROM {ct}) AS child_distinct, "
                f"(SELECT count(*) FROM (SELECT DISTINCT {cc} AS v FROM {ct} WHERE {cc} IS NOT NULL) "
                f"WHERE v IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)) AS matched_distinct, "
                f"(SELECT count({pc}) = count(DISTINCT {pc}) FROM {pt}) AS parent_unique"
            )
    body = "\nUNION ALL\n".join(parts)
    return f"""
SELECT child, parent, child_distinct, matched_distinct,
       CASE WHEN child_distinct > 0 THEN matched_distinct / child_distinct END AS containment, parent_unique,
       CASE WHEN parent_unique THEN 'MANY_TO_ONE' ELSE 'MANY_TO_MANY' END AS cardinality
FROM ({body})
ORDER BY containment DESC NULLS LAST, child, parent
"""


# Containment of every same-name, same-type column pair, generated from the declared schemas.
FOREIGN_KEY_CANDIDATES_SQL = _foreign_key_sql()


def _renamed_keys_sql() -> str:
    from storeloom.sources.tables import FEED_SCHEMAS, SCHEMAS

    parts = [
        f"SELECT '{t}.{f.name}' AS c, '{t}' AS t, '{f.name}' AS n, upper(trim({f.name})) AS v, count(*) AS rows "
        f"FROM (SELECT DISTINCT * FROM {t}) WHERE trim({f.name}) <> '' GROUP BY ALL"
        for t, schema in {**SCHEMAS, **FEED_SCHEMAS}.items()
        for f in schema.fields
        if isinstance(f.dataType, StringType)
    ]
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH v AS ({body}),
k AS (SELECT c FROM v GROUP BY c HAVING max(rows) = 1),
d AS (SELECT c, count(*) AS child_distinct FROM v GROUP BY c)
SELECT a.c AS child, b.c AS parent, any_value(d.child_distinct) AS child_distinct, count(*) AS matched_distinct,
       count(*) / any_value(d.child_distinct) AS containment
FROM v a JOIN v b ON a.v = b.v AND a.t <> b.t AND a.n <> b.n JOIN k ON k.c = b.c JOIN d ON d.c = a.c
GROUP BY a.c, b.c
"""


# Text columns that share values with another table's key of a different name, generated from the declared schemas.
RENAMED_KEYS_SQL = _renamed_keys_sql()
