"""Customer identity: contact normalisation, hashed-email links, identity resolution,
the golden customer master, per-system upserts and per-person channel spend.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.functions.columns import MONEY_TYPE, collapse_spaces, money, norm_code
from storeloom.operators.components import connected_components
from storeloom.plans.gold import Star
from storeloom.session import use_utc, warehouse_root
from storeloom.sources.sinks import layer_path, write_overwrite
from storeloom.sources.standing import merge_batch
from storeloom.sources.tables import Sources

DEFAULT_CALLING_CODE = "44"


# --------------------------------------------------------------------------
# Contact normalisation
# --------------------------------------------------------------------------


def email_norm(c: Column) -> Column:
    """Lower-case, all white space removed; NULL unless exactly one '@' with text on both sides."""
    e = F.regexp_replace(F.lower(c), r"\s+", "")
    return F.when(e.rlike(r"^[^@]+@[^@]+$"), e)


def email_hash(c: Column) -> Column:
    """Lower hex MD5 of the email lower-cased with white space removed; NULL for NULL or blank."""
    e = F.regexp_replace(F.lower(c), r"\s+", "")
    return F.when(e != "", F.md5(e))


def phone_e164(c: Column, calling_code: str = DEFAULT_CALLING_CODE) -> Column:
    """E.164 form: digits only, '00' prefix dropped, a single leading '0' replaced by the calling code."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    intl = F.when(digits.startswith("00"), F.substring(digits, 3, 1000)).when(
        digits.startswith("0"), F.concat(F.lit(calling_code), F.substring(digits, 2, 1000))
    ).otherwise(digits)
    return F.when(F.length(intl).between(8, 15), F.concat(F.lit("+"), intl))


def normalise_contact_columns(shoppers: DataFrame, calling_code: str = DEFAULT_CALLING_CODE) -> DataFrame:
    return shoppers.select(
        "record_id",
        email_norm(F.col("email")).alias("email_norm"),
        phone_e164(F.col("phone"), calling_code).alias("phone_e164"),
    )


# --------------------------------------------------------------------------
# Hashed identities and resolution
# --------------------------------------------------------------------------


def hashed_identity_links(shoppers: DataFrame) -> DataFrame:
    """(account_id, customer_id, matched_records) for classified accounts whose email hash matches a customer's."""
    accounts = shoppers.where(
        F.col("account_id").isNotNull() & F.col("email_md5").isNotNull()
    ).select("account_id", F.lower(F.trim("email_md5")).alias("h"))
    customers = shoppers.where(
        F.col("customer_id").isNotNull() & F.col("email").isNotNull()
    ).select("customer_id", email_hash(F.col("email")).alias("h"))
    return (
        accounts.join(customers, "h")
        .groupBy("account_id", "customer_id")
        .agg(F.count("*").alias("matched_records"))
    )


def identity_keys(shoppers: DataFrame) -> DataFrame:
    """(record_id, key) memberships: shared customer id, loyalty card or email hash link records."""
    h = F.when(
        F.col("email_md5").isNotNull(), F.lower(F.trim("email_md5"))
    ).otherwise(email_hash(F.col("email")))
    card = norm_code("loyalty_card_number")
    keyed = shoppers.select(
        "record_id",
        F.array(
            F.when(F.col("customer_id").isNotNull(), F.concat(F.lit("C:"), F.col("customer_id").cast("string"))),
            F.when(card.isNotNull() & (card != ""), F.concat(F.lit("L:"), card)),
            F.when(h.isNotNull() & (h != ""), F.concat(F.lit("E:"), h)),
        ).alias("keys"),
    )
    return keyed.select("record_id", F.explode_outer(F.array_compact("keys")).alias("key"))


def resolve_identity_frame(shoppers: DataFrame) -> DataFrame:
    """(record_id, entity_id, entity_size): entity = connected component, id = smallest record id."""
    comps = connected_components(identity_keys(shoppers), node="record_id", key="key")
    return comps.select(
        "record_id",
        F.col("component").alias("entity_id"),
        F.col("component_size").alias("entity_size"),
    )


def reorder_name(c: Column) -> Column:
    """'LAST, First' becomes 'First LAST'; white space trimmed and collapsed."""
    n = collapse_spaces(c)
    return collapse_spaces(
        F.when(
            n.rlike(r"^[^,]+,[^,]+$"),
            F.concat(F.regexp_extract(n, r"^[^,]+,(.+)$", 1), F.lit(" "), F.regexp_extract(n, r"^([^,]+),", 1)),
        ).otherwise(n)
    )


def build_customer_master(shoppers: DataFrame, entities: DataFrame) -> DataFrame:
    """One golden row per entity; surviving attributes come from the latest record holding them."""
    recs = shoppers.join(entities.select("record_id", "entity_id"), "record_id")
    latest = F.struct("updated_at", "record_id")
    email = F.regexp_replace(F.lower("email"), r"\s+", "")
    digits = F.regexp_replace("phone", r"[^0-9]", "")
    phone = F.when(digits.startswith("0"), F.concat(F.lit("44"), F.substring(digits, 2, 1000))).otherwise(digits)
    tier = norm_code("loyalty_tier")
    is_loyalty = norm_code("source_system") == "LOYALTY"
    agg = recs.groupBy("entity_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.max_by("full_name", latest).alias("_name"),
        F.max_by(email, F.when(F.col("email").isNotNull(), latest)).alias("email"),
        F.max_by(phone, F.when(F.col("phone").isNotNull(), latest)).alias("_phone"),
        F.max_by(tier, F.when(is_loyalty & F.col("loyalty_tier").isNotNull(), latest)).alias(
            "loyalty_tier"
        ),
        F.array_join(F.array_sort(F.collect_set(norm_code("source_system"))), ",").alias(
            "source_systems"
        ),
        F.count("*").alias("record_count"),
    )
    return agg.select(
        "entity_id",
        "customer_id",
        reorder_name(F.col("_name")).alias("full_name"),
        "email",
        F.when(F.col("_phone").isNotNull(), F.concat(F.lit("+"), F.col("_phone"))).alias("phone_e164"),
        "loyalty_tier",
        "source_systems",
        "record_count",
    )


# --------------------------------------------------------------------------
# Per-system upsert
# --------------------------------------------------------------------------


def natural_keys(shoppers: DataFrame) -> DataFrame:
    system = norm_code("source_system")
    return shoppers.withColumn("system", system).withColumn(
        "source_key",
        F.when(F.col("system") == "CLASSIFIEDS", F.col("account_id")).otherwise(F.col("customer_id")),
    )


RECORD_VALUES = ("full_name", "email", "phone", "loyalty_tier")
#: Every merged record with its key; the latest of each key holds the key's values and the number of its records.
CUSTOMER_RECORDS = (
    "system string, source_key long, record_id long, updated_at timestamp, "
    "full_name string, email string, phone string, loyalty_tier string, versions long"
)


def mark_current_records(records: DataFrame) -> DataFrame:
    """Each record once, by its latest delivery; only the latest record of a key keeps its values.

    Maxima and counts do not depend on order, so batches may come in any
    order, in any parts and more than once.
    """
    once = records.groupBy("system", "source_key", "record_id").agg(
        F.max_by(F.struct("updated_at", *RECORD_VALUES), "updated_at").alias("v")
    )
    once = once.select("system", "source_key", "record_id", "v.*")
    last = once.groupBy(F.col("system").alias("of_system"), F.col("source_key").alias("of_key")).agg(
        F.max(F.struct("updated_at", "record_id")).alias("last"), F.count("*").alias("versions")
    )
    same_key = F.col("system").eqNullSafe(F.col("of_system")) & (F.col("source_key") == F.col("of_key"))
    current = F.col("record_id") == F.col("last.record_id")
    return once.join(last, same_key).select(
        "system", "source_key", "record_id", "updated_at",
        *(F.when(current, F.col(c)).alias(c) for c in (*RECORD_VALUES, "versions")),
    )


def merge_customer_records(records: DataFrame, path: str) -> DataFrame:
    """Merge keyed records into the standing table at ``path``; returns the current state of every key it holds."""
    keyed = records.where(F.col("source_key").isNotNull()).withColumn("versions", F.lit(None))
    merged = merge_batch(keyed, path, ["system", "source_key"], CUSTOMER_RECORDS, mark_current_records)
    return merged.where(F.col("versions").isNotNull()).select(
        "system", "source_key", "record_id", *RECORD_VALUES, "updated_at", "versions"
    )


# --------------------------------------------------------------------------
# Identity merge of scored pairs
# --------------------------------------------------------------------------


#: Shared attributes and the confidence that two records with all of them in common are one person.
MERGE_EVIDENCE = (
    (("phone", "name"), "0.85"),
    (("phone", "name", "has_customer"), "0.90"),
    (("phone", "name", "country"), "0.95"),
    (("phone", "name", "country", "has_customer"), "1.00"),
)


def merge_keys(shoppers: DataFrame, threshold: str = "0.90") -> DataFrame:
    """(record_id, key) of records that agree, across source systems, with at least ``threshold`` confidence.

    Two records of different systems match when they share a key.  Within a
    key that two systems hold, every record has such a partner, so the links
    between all matching pairs are stated with one row per record and key.
    """
    recs = shoppers.select(
        "record_id",
        norm_code("source_system").alias("system"),
        phone_e164(F.col("phone")).alias("phone"),
        F.lower(reorder_name(F.col("full_name"))).alias("name"),
        norm_code("country_code").alias("country"),
        F.when(F.col("customer_id").isNotNull(), F.lit("customer")).alias("has_customer"),
    )
    keys = [
        F.when(
            reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in shared]),
            F.to_json(F.struct(F.lit(i).alias("evidence"), *shared)),
        )
        for i, (shared, confidence) in enumerate(MERGE_EVIDENCE)
        if Decimal(confidence) >= Decimal(threshold)
    ]
    held = recs.select("record_id", "system", F.explode(F.array_compact(F.array(*keys))).alias("key"))
    across = held.groupBy("key").agg(F.min("system").alias("a"), F.max("system").alias("b")).where("a < b")
    return held.join(across, "key", "left_semi").select("record_id", "key")


def merge_records(shoppers: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per merged record: its person, and the latest attributes known of that person."""
    comps = connected_components(keys, node="record_id", key="key")
    latest = F.struct("updated_at", "record_id")
    people = shoppers.join(comps, "record_id").groupBy("component").agg(
        F.count("*").alias("merged_records"),
        F.max_by("full_name", latest).alias("full_name"),
        F.max_by("email", F.when(F.col("email").isNotNull(), latest)).alias("email"),
        F.max_by("phone", F.when(F.col("phone").isNotNull(), latest)).alias("phone"),
    )
    return comps.join(people, "component").select(
        "record_id",
        F.col("component").alias("merged_id"),
        "merged_records",
        "full_name",
        "email",
        "phone",
        F.lit("MERGED").alias("b_classification"),
        F.lit("CROSS_CHANNEL_IDENTITY_AMBIGUOUS").alias("anomaly_reason_code"),
    )


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def normalise_contacts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return normalise_contact_columns(Sources(spark, root).shoppers)


def link_hashed_identities(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return hashed_identity_links(Sources(spark, root).shoppers)


def resolve_identities(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return resolve_identity_frame(Sources(spark, root).shoppers)


def silver_customer_master(spark: SparkSession, root: str) -> DataFrame:
    """Writes the record-to-entity map and the golden customer master."""
    use_utc(spark)
    src = Sources(spark, root)
    wh = warehouse_root(spark, root)
    entities = write_overwrite(resolve_identity_frame(src.shoppers), wh, "silver", "customer_entity_map")
    master = build_customer_master(src.shoppers, entities)
    return write_overwrite(master, wh, "silver", "customer_master")


def customer_record_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge keyed records into the standing current-state table; records without a key go to quarantine."""
    use_utc(spark)
    src = Sources(spark, root)
    wh = warehouse_root(spark, root)
    recs = natural_keys(src.shoppers)
    write_overwrite(
        recs.where(F.col("source_key").isNull()).withColumn(
            "quarantine_reason", F.lit("MISSING_NATURAL_KEY")
        ),
        wh,
        "quarantine",
        "customer_records_without_key",
    )
    return merge_customer_records(recs, layer_path(wh, "silver", "customer_records"))


def customer_channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed web and store spend and listings posted per resolved person."""
    star = Star(spark, root)
    shoppers = star.src.shoppers
    entities = resolve_identity_frame(shoppers)
    recs = shoppers.join(entities, "record_id")
    owned_customers = recs.where(
        F.col("customer_id").isNotNull() & (F.col("customer_id") != 9999)
    ).select("entity_id", "customer_id").distinct()
    owned_cards = recs.where(F.col("loyalty_card_number").isNotNull()).select(
        "entity_id", norm_code("loyalty_card_number").alias("loyalty_card")
    ).distinct()
    owned_accounts = recs.where(F.col("account_id").isNotNull()).select(
        "entity_id", F.col("account_id").alias("seller_id")
    ).distinct()
    web = (
        star.fact_ecommerce_order_line()
        .groupBy("customer_id")
        .agg(F.sum("confirmed_revenue_excl_tax").alias("v"))
        .join(owned_customers, "customer_id")
        .groupBy("entity_id")
        .agg(F.sum("v").alias("web_revenue"))
    )
    store = (
        star.fact_store_sale_line()
        .where(F.col("loyalty_card").isNotNull())
        .groupBy("loyalty_card")
        .agg(F.sum("net_amount").alias("v"))
        .join(owned_cards, "loyalty_card")
        .groupBy("entity_id")
        .agg(F.sum("v").alias("store_revenue"))
    )
    posted = (
        star.src.listings.groupBy("seller_id")
        .agg(F.count("*").alias("n"))
        .join(owned_accounts, "seller_id")
        .groupBy("entity_id")
        .agg(F.sum("n").alias("listings"))
    )
    zero = F.lit(0).cast(MONEY_TYPE)
    out = web.join(store, "entity_id", "full").join(posted, "entity_id", "full")
    return out.select(
        "entity_id",
        money(F.coalesce("web_revenue", zero)).alias("web_revenue"),
        money(F.coalesce("store_revenue", zero)).alias("store_revenue"),
        F.coalesce("listings", F.lit(0).cast("long")).alias("listings"),
    )


def identity_merge(spark: SparkSession, root: str, threshold: str = "0.90") -> DataFrame:
    use_utc(spark)
    shoppers = Sources(spark, root).shoppers
    return merge_records(shoppers, merge_keys(shoppers, threshold))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables
# --------------------------------------------------------------------------

HASHED_IDENTITY_LINKS_SQL = """
SELECT a.account_id, c.customer_id, count(*) AS matched_records
FROM (SELECT account_id, lower(trim(email_md5)) AS h FROM shoppers
      WHERE account_id IS NOT NULL AND email_md5 IS NOT NULL) a
JOIN (SELECT customer_id, md5(regexp_replace(lower(email), '\\s', '', 'g')) AS h FROM shoppers
      WHERE customer_id IS NOT NULL AND email IS NOT NULL) c USING (h)
GROUP BY a.account_id, c.customer_id
"""

NORMALISED_CONTACTS_SQL = """
WITH x AS (
    SELECT record_id, regexp_replace(lower(email), '\\s', '', 'g') AS e,
           regexp_replace(phone, '[^0-9]', '', 'g') AS d
    FROM shoppers
),
y AS (
    SELECT record_id, e,
           CASE WHEN d LIKE '00%' THEN substr(d, 3) WHEN d LIKE '0%' THEN '44' || substr(d, 2) ELSE d END AS d
    FROM x
)
SELECT record_id,
       CASE WHEN regexp_full_match(e, '[^@]+@[^@]+') THEN e END AS email_norm,
       CASE WHEN length(d) BETWEEN 8 AND 15 THEN '+' || d END AS phone_e164
FROM y
"""

CURRENT_CUSTOMER_RECORDS_SQL = """
WITH k AS (
    SELECT *, upper(trim(source_system)) AS system,
           CASE WHEN upper(trim(source_system)) = 'CLASSIFIEDS' THEN account_id ELSE customer_id END AS source_key
    FROM shoppers
),
g AS (
    SELECT system, source_key,
           arg_max({'record_id': record_id, 'full_name': full_name, 'email': email, 'phone': phone,
                    'loyalty_tier': loyalty_tier, 'updated_at': updated_at}, (updated_at, record_id)) AS v,
           count(*) AS versions
    FROM k WHERE source_key IS NOT NULL GROUP BY system, source_key
)
SELECT system, source_key, v.record_id, v.full_name, v.email, v.phone, v.loyalty_tier, v.updated_at, versions FROM g
"""
