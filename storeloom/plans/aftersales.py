"""After-sales rules: reviews written before delivery, verified review scores,
duplicate complaint cases, complaint volume, marketplace offers whose text
contradicts the catalogue product of their SKU, and the facts built on them.

Each function takes its input tables as DataFrames, so it runs on any
review, case or listing feed with the documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.functions.columns import codes_list, codes_text, date_key, hours_between, norm_code, sha256_hex
from storeloom.operators.similarity import token_set
from storeloom.plans import silver as S
from storeloom.session import use_utc
from storeloom.sources.tables import Sources

SKU_CONFLICT_MAX_OVERLAP = 0.2


def unverify_early_reviews(reviews: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Product reviews submitted before their order was delivered lose the verified-purchase flag.

    Reviews of the ordering itself (``review_type`` other than PRODUCT) may come before the parcel.
    ``reviews``: review_id, order_number, review_type, sku, stars, submitted_at, is_verified_purchase.
    ``deliveries``: order_number, delivered_ts (repaired delivery time).
    """
    delivered = (
        deliveries.where(F.col("order_number").isNotNull())
        .groupBy(norm_code("order_number").alias("order_number"))
        .agg(F.min("delivered_ts").alias("delivered_ts"))
    )
    r = reviews.withColumn("order_number", norm_code("order_number")).join(delivered, "order_number", "left")
    days = F.datediff(F.to_date("submitted_at"), F.to_date("delivered_ts"))
    product = norm_code("review_type") == "PRODUCT"
    early = F.coalesce(product & (F.col("submitted_at") < F.col("delivered_ts")), F.lit(False))
    return r.select(
        "review_id",
        "order_number",
        norm_code("review_type").alias("review_type"),
        norm_code("sku").alias("sku"),
        "stars",
        "submitted_at",
        "delivered_ts",
        days.alias("days_post_delivery"),
        F.col("is_verified_purchase").alias("original_is_verified_purchase"),
        F.when(early, F.lit(False)).otherwise(F.col("is_verified_purchase")).alias("is_verified_purchase"),
        F.when(early, F.lit("REVIEW_BEFORE_DELIVERY")).alias("anomaly_reason_code"),
        F.when(early, F.lit("SET_VERIFIED_PURCHASE_FALSE")).alias("resolution_method"),
    )


def verified_review_scores(checked_reviews: DataFrame) -> DataFrame:
    """Star sum and count per product over verified purchases only."""
    return (
        checked_reviews.where(F.col("is_verified_purchase") & F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.sum("stars").alias("star_sum"), F.count("*").alias("reviews"))
        .withColumn("product_key", F.sha2("sku", 256))
    )


def canonical_cases(cases: DataFrame) -> DataFrame:
    """Point every case of one incident to its canonical (earliest, then smallest id) case; keep every row.

    An incident is the order that ``incident_ref`` names, whoever reports it
    (guests carry no customer id).  The canonical case is a grouped
    ``min_by``, joined back, so a large incident is reduced map-side.  A
    canonical case is never a duplicate, whatever its source flagged.
    """
    key = ["_incident"]
    df = cases.withColumn("_incident", norm_code("incident_ref"))
    canon = (
        df.where(F.col("_incident").isNotNull())
        .groupBy(*key)
        .agg(F.min_by("case_id", F.struct("opened_at", "case_id")).alias("canonical_case_id"))
    )
    out = df.join(canon, key, "left").withColumn(
        "canonical_case_id", F.coalesce("canonical_case_id", "case_id")
    )
    dup = F.col("case_id") != F.col("canonical_case_id")
    return out.select(
        "case_id",
        "customer_id",
        norm_code("channel").alias("channel"),
        norm_code("category").alias("category"),
        "incident_ref",
        "opened_at",
        "closed_at",
        norm_code("outcome").alias("outcome"),
        norm_code("fault_party").alias("fault_party"),
        "canonical_case_id",
        dup.alias("is_duplicate"),
        F.when(dup, F.lit("DUPLICATE_COMPLAINT_CASE")).alias("anomaly_reason_code"),
        F.when(dup, F.lit("DEDUPED_CANONICAL_CASE")).alias("resolution_method"),
    )


def complaint_counts(canonical: DataFrame) -> DataFrame:
    """Cases and distinct incidents (canonical cases) per complaint category."""
    return canonical.groupBy("category").agg(
        F.count("*").alias("cases"), F.countDistinct("canonical_case_id").alias("incidents")
    )


def flag_sku_conflicts(
    offers: DataFrame, catalogue: DataFrame, max_overlap: float = SKU_CONFLICT_MAX_OVERLAP
) -> DataFrame:
    """Marketplace offers whose text names too little of the catalogue product of their SKU.

    ``word_overlap`` is the share of the product name's words found in the
    title and description; how much else the text says does not matter.  At
    or below ``max_overlap`` the text contradicts the SKU, and the
    catalogue's product name, brand and category are applied.
    """
    cat = catalogue.select(
        norm_code("sku").alias("sku"),
        F.trim("product_name").alias("canonical_product_name"),
        F.trim("brand").alias("canonical_brand"),
        F.trim("category").alias("canonical_category"),
    ).dropDuplicates(["sku"])
    name = token_set(F.col("canonical_product_name"))
    said = token_set(F.concat_ws(" ", "title", "description"))
    overlap = F.try_divide(F.size(F.array_intersect(name, said)).cast("double"), F.size(name).cast("double"))
    conflict = F.coalesce(F.col("word_overlap") <= max_overlap, F.lit(False))
    return (
        offers.withColumn("sku", norm_code("sku"))
        .join(cat, "sku", "left")
        .withColumn("word_overlap", F.when(F.col("canonical_product_name").isNotNull(), overlap))
        .withColumn("_codes", codes_list((conflict, "SKU_MAPPED_TO_DIFFERENT_PRODUCTS")))
        .select(
            "offer_id",
            "seller_id",
            "sku",
            "title",
            "word_overlap",
            "canonical_product_name",
            "canonical_brand",
            "canonical_category",
            codes_text(F.col("_codes")).alias("anomaly_reason_code"),
            F.when(F.size("_codes") > 0, F.lit("APPLIED_CANONICAL_PRODUCT")).alias("resolution_method"),
        )
    )


def build_fact_customer_review(checked_reviews: DataFrame) -> DataFrame:
    """One row per review, keyed to its product and day, with the repaired verified-purchase flag."""
    day = F.to_date("submitted_at")
    return checked_reviews.select(
        sha256_hex("review_id").alias("review_key"),
        "review_id",
        sha256_hex("sku").alias("product_key"),
        "order_number",
        "review_type",
        "stars",
        "is_verified_purchase",
        day.alias("date_iso"),
        date_key(day).alias("date_key"),
        "anomaly_reason_code",
        F.lit("CONFIRMED").alias("metric_certainty_level"),
    )


def build_fact_customer_complaint(canonical: DataFrame) -> DataFrame:
    """One row per support case, duplicates included, with its canonical case, outcome and party at fault."""
    day = F.to_date("opened_at")
    return canonical.select(
        sha256_hex("case_id").alias("case_key"),
        "case_id",
        "canonical_case_id",
        "is_duplicate",
        "channel",
        "category",
        "outcome",
        "fault_party",
        hours_between("opened_at", "closed_at").alias("hours_to_close"),
        day.alias("date_iso"),
        date_key(day).alias("date_key"),
        F.lit("CONFIRMED").alias("metric_certainty_level"),
    )


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def review_before_delivery(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    src = Sources(spark, root)
    return unverify_early_reviews(src.reviews, S.delivery_milestones(S.parse_scans(src.courier_scans), src.web_orders))


def verified_review_score(spark: SparkSession, root: str) -> DataFrame:
    return verified_review_scores(review_before_delivery(spark, root))


def duplicate_cases(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return canonical_cases(Sources(spark, root).support_cases)


def complaint_volume(spark: SparkSession, root: str) -> DataFrame:
    return complaint_counts(duplicate_cases(spark, root))


def sku_conflict(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    src = Sources(spark, root)
    return flag_sku_conflicts(src.marketplace_offers, src.catalogue)


def fact_customer_review(spark: SparkSession, root: str) -> DataFrame:
    return build_fact_customer_review(review_before_delivery(spark, root))


def fact_customer_complaint(spark: SparkSession, root: str) -> DataFrame:
    return build_fact_customer_complaint(duplicate_cases(spark, root))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables
# --------------------------------------------------------------------------

REVIEW_FACT_SQL = f"""
WITH d AS (
    SELECT order_number, min(delivered_ts) AS delivered_ts FROM ({S.SILVER_DELIVERIES_SQL})
    WHERE order_number IS NOT NULL GROUP BY 1
),
r AS (
    SELECT v.*, upper(trim(v.order_number)) AS onum, upper(trim(sku)) AS k, CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day,
           coalesce(upper(trim(review_type)) = 'PRODUCT' AND submitted_at < delivered_ts, FALSE) AS early
    FROM reviews v LEFT JOIN d ON d.order_number = upper(trim(v.order_number))
)
SELECT sha256(CAST(review_id AS VARCHAR)) AS review_key, review_id, sha256(k) AS product_key, onum AS order_number,
       upper(trim(review_type)) AS review_type, stars, CASE WHEN early THEN FALSE ELSE is_verified_purchase END AS is_verified_purchase,
       day AS date_iso, sha256(strftime(day, '%Y-%m-%d')) AS date_key, CASE WHEN early THEN 'REVIEW_BEFORE_DELIVERY' END AS anomaly_reason_code,
       'CONFIRMED' AS metric_certainty_level
FROM r
"""

COMPLAINT_FACT_SQL = """
WITH c AS (SELECT *, upper(trim(incident_ref)) AS i, CAST(opened_at AT TIME ZONE 'UTC' AS DATE) AS day FROM support_cases),
k AS (SELECT *, CASE WHEN i IS NULL THEN case_id ELSE first(case_id) OVER (PARTITION BY i ORDER BY opened_at, case_id) END AS canon FROM c)
SELECT sha256(CAST(case_id AS VARCHAR)) AS case_key, case_id, canon AS canonical_case_id, case_id <> canon AS is_duplicate,
       upper(trim(channel)) AS channel, upper(trim(category)) AS category, upper(trim(outcome)) AS outcome,
       upper(trim(fault_party)) AS fault_party, (epoch_us(closed_at) - epoch_us(opened_at)) / 1e6 / 3600 AS hours_to_close,
       day AS date_iso, sha256(strftime(day, '%Y-%m-%d')) AS date_key, 'CONFIRMED' AS metric_certainty_level
FROM k
"""

SKU_CONFLICTS_SQL = """
WITH o AS (
    SELECT offer_id, string_split_regex(lower(concat_ws(' ', title, description)), '[^\\p{L}\\p{N}]+') AS said,
           list_distinct(list_filter(string_split_regex(lower(product_name), '[^\\p{L}\\p{N}]+'), lambda t: t <> '')) AS name
    FROM marketplace_offers m JOIN (SELECT upper(trim(sku)) AS k, min(product_name) AS product_name FROM catalogue GROUP BY 1) c
      ON upper(trim(m.sku)) = c.k
)
SELECT offer_id FROM o WHERE len(list_intersect(name, said)) <= 0.2 * len(name)
"""
