"""Classifieds marketplace: fake-listing rings, bursts of one photo, seller networks, product matching,
seller risk signals, seller trust and listing confidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeloom.functions.columns import SCORE_TYPE, has_code, hours_between, norm_code
from storeloom.operators.components import connected_components
from storeloom.operators.similarity import best_edit_match, best_token_match
from storeloom.plans import silver as S
from storeloom.plans.aftersales import canonical_cases
from storeloom.session import use_utc
from storeloom.sources.tables import Sources

# Fuzzy title match thresholds (similarity at or above).
MATCHED_AT = 0.75
MANUAL_REVIEW_AT = 0.65

# Seller risk signal weights; trust = 1 - sum(weight x risk).
RISK_WEIGHTS = {
    "cancellation_risk": "0.20",
    "late_fulfilment_risk": "0.20",
    "complaint_risk": "0.15",
    "duplicate_listing_risk": "0.12",
    "report_risk": "0.10",
    "return_risk": "0.10",
    "moderation_risk": "0.08",
    "non_response_risk": "0.05",
}
# Trust tiers, best first: the first tier whose floor the score reaches.
TRUST_TIERS = (
    ("VERIFIED_TRUSTED", "0.85"),
    ("STANDARD", "0.65"),
    ("UNDER_REVIEW", "0.40"),
    ("HIGH_RISK", "0.20"),
)
LOWEST_TIER = "SUSPENDED"

# Listing confidence components and their weights.
CONFIDENCE_WEIGHTS = {
    "has_description": "0.15",
    "has_price": "0.15",
    "unique_image": "0.25",
    "not_relisted": "0.15",
    "catalogue_similarity": "0.30",
}

LATE_SALE_HOURS = 48
SELLER_SIDE_EVENTS = ("RENEWED", "PRICE_DROP", "OFFER_ACC", "SELLER_SOLD")
CONTACT_EVENTS = ("CHAT_START", "PHN_REVEAL", "OFFER_MADE", "OFFER_ACC")


# --------------------------------------------------------------------------
# Rings and seller networks
# --------------------------------------------------------------------------


def find_listing_rings(listings: DataFrame) -> DataFrame:
    """Photos posted by at least two different sellers, with size and creation spread."""
    rings = (
        listings.withColumn("image_hash", S.image_key())
        .where(F.col("image_hash").isNotNull())
        .groupBy("image_hash")
        .agg(
            F.countDistinct("seller_id").alias("seller_count"),
            F.count("*").alias("listing_count"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .where(F.col("seller_count") >= 2)
    )
    return rings.withColumn(
        "creation_span_hours", hours_between("first_created_at", "last_created_at")
    )


def seller_networks(listings: DataFrame) -> DataFrame:
    """Sellers connected through shared photos (transitively), in networks of two or more."""
    imaged = listings.withColumn("_image", S.image_key()).where(F.col("_image").isNotNull())
    shared = (
        imaged.groupBy("_image")
        .agg(F.countDistinct("seller_id").alias("_sellers"))
        .where(F.col("_sellers") >= 2)
        .select("_image")
    )
    links = imaged.join(shared, "_image", "left_semi")
    comps = connected_components(
        links.select("seller_id", F.col("_image").alias("key")), node="seller_id", key="key"
    )
    shared_listings = links.groupBy("seller_id").agg(F.count("*").alias("_n"))
    per_network = (
        comps.join(shared_listings, "seller_id")
        .groupBy("component")
        .agg(F.sum("_n").alias("network_listings"))
    )
    return comps.join(per_network, "component").select(
        "seller_id",
        F.col("component").alias("network_id"),
        F.col("component_size").alias("network_sellers"),
        "network_listings",
    )


def bursts_of_one_photo(listings: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Runs of listings with one photo, each created within ``gap_hours`` of the one before, by two sellers or more.

    Listings created within the same stretch of ``gap_hours`` always belong
    together.  So they are summed up by stretch first, and only one row per
    stretch is put in order: a photo posted very often stays spread.
    """
    gap, photo = gap_hours * 3_600_000_000, F.lower(F.trim("image_hash"))
    stretches = (
        listings.where(photo != "")
        .groupBy(photo.alias("image_hash"), F.floor(F.unix_micros("created_at") / gap).alias("stretch"))
        .agg(
            F.min("created_at").alias("first"), F.max("created_at").alias("last"),
            F.count("*").alias("n"), F.collect_set("seller_id").alias("sellers"),
        )
    )
    in_order = Window.partitionBy("image_hash").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = stretches.withColumn("starts", (F.coalesce(pause, F.lit(gap + 1)) > gap).cast("int"))
    bursts = numbered.withColumn("burst", F.sum("starts").over(in_order)).groupBy("image_hash", "burst").agg(
        F.min("first").alias("first_created_at"), F.max("last").alias("last_created_at"), F.sum("n").alias("listing_count"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("sellers")))).alias("seller_ids"),
    )
    span = (F.unix_micros("last_created_at") - F.unix_micros("first_created_at")) / F.lit(1e6) / 3600
    return bursts.where(F.size("seller_ids") > 1).select(
        "image_hash", "first_created_at", "last_created_at", span.alias("span_hours"), "listing_count", "seller_ids"
    )


def listing_bursts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return bursts_of_one_photo(Sources(spark, root).listings)


# --------------------------------------------------------------------------
# Product matching
# --------------------------------------------------------------------------


def match_listing_products(listings: DataFrame, catalogue: DataFrame) -> DataFrame:
    cat = catalogue.select(norm_code("sku").alias("sku"), "product_name")
    return best_token_match(listings, cat, "listing_id", "title", "sku", "product_name")


def classify_catalogue_match(listings: DataFrame, catalogue: DataFrame) -> DataFrame:
    cat = catalogue.select(norm_code("sku").alias("sku"), "product_name")
    best = best_edit_match(listings, cat, "listing_id", "title", "sku", "product_name")
    return best.withColumn(
        "match_status",
        F.when(F.col("similarity") >= MATCHED_AT, F.lit("MATCHED"))
        .when(F.col("similarity") >= MANUAL_REVIEW_AT, F.lit("MANUAL_REVIEW"))
        .otherwise(F.lit("UNMATCHED")),
    )


# --------------------------------------------------------------------------
# Seller risk and trust
# --------------------------------------------------------------------------


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), F.when(den > 0, den).cast("double")), F.lit(0.0))


def _seller_counts(df: DataFrame, **conditions: Column) -> DataFrame:
    """Rows per seller that meet each condition."""
    return df.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        *[F.count(F.when(c, 1)).alias(name) for name, c in conditions.items()]
    )


def _listing_counts(listings: DataFrame, listing_events: DataFrame) -> DataFrame:
    """Per private seller: listings, the trouble with them, and how offers and contacts ended.

    A sale is late when the seller declares it over ``LATE_SALE_HOURS`` after accepting an offer.
    """
    event = F.col("t")
    activity = (
        S.distinct_listing_events(listing_events)
        .withColumn("t", norm_code("event_type_code"))
        .groupBy("listing_id")
        .agg(
            F.min(F.when(event == "OFFER_ACC", F.col("event_ts"))).alias("accepted_at"),
            F.max(F.when(event == "SELLER_SOLD", F.col("event_ts"))).alias("sold_at"),
            F.max(event == "REPORTED").alias("reported"),
            F.max(event.isin(*CONTACT_EVENTS)).alias("contacted"),
            F.max(event.isin(*SELLER_SIDE_EVENTS)).alias("responded"),
        )
    )
    ring = has_code("anomaly_reason_code", "COORDINATED_FAKE_LISTING_RING")
    relisted = has_code("anomaly_reason_code", "LISTING_SOLD_THEN_RELISTED") | (F.col("relist_count") > 0)
    return _seller_counts(
        S.flag_listings(listings).join(activity, "listing_id", "left"),
        listings=F.lit(True),
        moderated=ring | (F.col("status") == "REMOVED"),
        ring_listings=ring,
        duplicates=relisted,
        reported=F.col("reported"),
        accepted=F.col("accepted_at").isNotNull(),
        fell_through=F.col("accepted_at").isNotNull() & (F.col("status") != "SOLD"),
        sold=F.col("sold_at") >= F.col("accepted_at"),
        sold_late=hours_between("accepted_at", "sold_at") > LATE_SALE_HOURS,
        contacted=F.col("contacted"),
        responded=F.col("contacted") & F.col("responded"),
    )


def _order_counts(orders: DataFrame, support_cases: DataFrame) -> DataFrame:
    """Per business seller: orders, how they ended, and complaints not put down to somebody else."""
    status = norm_code("status_code")
    fault = F.coalesce("fault_party", F.lit("SELLER"))
    complaints = canonical_cases(support_cases).where(~F.col("is_duplicate") & (fault == "SELLER")).select(
        F.regexp_extract(norm_code("incident_ref"), "^MP-([0-9]{1,18})$", 1).try_cast("long").alias("seller_order_id")
    )
    complained = complaints.join(orders.select("seller_order_id", "seller_id"), "seller_order_id")
    counts = _seller_counts(
        orders,
        orders=F.lit(True),
        cancelled=status == "CANCELLED",
        shipped=F.col("shipped_at").isNotNull(),
        shipped_late=F.col("shipped_at") > F.col("promised_ship_at"),
        delivered=status.isin("DELIVERED", "RETURNED"),
        returned=status == "RETURNED",
        asked=F.col("buyer_asked_at").isNotNull(),
        replied=F.col("buyer_asked_at").isNotNull() & F.col("seller_replied_at").isNotNull(),
    )
    return counts.unionByName(_seller_counts(complained, complaints=F.lit(True)), allowMissingColumns=True)


def raw_seller_signals(
    listings: DataFrame, listing_events: DataFrame, offers: DataFrame, orders: DataFrame, support_cases: DataFrame
) -> DataFrame:
    """Per seller, eight raw ratios of trouble over classified listings and marketplace orders together.

    Each feed is counted per seller before the counts meet, so a busy seller is a few rows by then.
    """
    counts = (
        _listing_counts(listings, listing_events)
        .unionByName(_order_counts(orders, support_cases), allowMissingColumns=True)
        .unionByName(_seller_counts(offers, offers=F.lit(True)), allowMissingColumns=True)
    )
    n = {c: F.col(c) for c in counts.columns}
    total = counts.groupBy("seller_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts.columns if c != "seller_id"]
    )
    requests = n["contacted"] + n["asked"]
    return total.select(
        "seller_id",
        "listings",
        "offers",
        "orders",
        _ratio(n["cancelled"] + n["fell_through"], n["orders"] + n["accepted"]).alias("cancellation_risk"),
        _ratio(n["shipped_late"] + n["sold_late"], n["shipped"] + n["sold"]).alias("late_fulfilment_risk"),
        _ratio(n["complaints"], n["orders"]).alias("complaint_risk"),
        _ratio(n["duplicates"], n["listings"]).alias("duplicate_listing_risk"),
        _ratio(n["reported"], n["listings"]).alias("report_risk"),
        _ratio(n["returned"], n["delivered"]).alias("return_risk"),
        _ratio(n["moderated"], n["listings"]).alias("moderation_risk"),
        _ratio(requests - n["responded"] - n["replied"], requests).alias("non_response_risk"),
        (n["ring_listings"] > 0).alias("flagged"),
    )


def normalise_signals(raw: DataFrame) -> DataFrame:
    """Min-max scale each signal across sellers to [0, 1] (0 when all sellers are equal).

    The bounds are one global aggregate row, cross-joined as a broadcast of
    exactly one row.
    """
    names = list(RISK_WEIGHTS)
    bounds = raw.agg(
        *[F.min(n).alias(f"_lo_{n}") for n in names], *[F.max(n).alias(f"_hi_{n}") for n in names]
    )
    j = raw.crossJoin(F.broadcast(bounds))
    scaled = [
        F.round(
            F.when(
                F.col(f"_hi_{n}") > F.col(f"_lo_{n}"),
                (F.col(n) - F.col(f"_lo_{n}")) / (F.col(f"_hi_{n}") - F.col(f"_lo_{n}")),
            ).otherwise(F.lit(0.0)),
            6,
        )
        .cast(SCORE_TYPE)
        .alias(n)
        for n in names
    ]
    return j.select("seller_id", "listings", "offers", "orders", *scaled, "flagged")


def seller_signals(src: Sources) -> DataFrame:
    return normalise_signals(
        raw_seller_signals(
            src.listings, src.listing_events, src.marketplace_offers, src.marketplace_orders, src.support_cases
        )
    )


def trust_tier(score: Column) -> Column:
    expr = None
    for name, floor in TRUST_TIERS:
        cond = score >= F.lit(floor).cast(SCORE_TYPE)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LOWEST_TIER))


def score_trust(signals: DataFrame) -> DataFrame:
    """Trust = 1 - sum(weight x risk) in decimals, tiered; flagged sellers escalate to review."""
    weighted = None
    for n, w in RISK_WEIGHTS.items():
        term = F.col(n) * F.lit(w).cast("decimal(3,2)")
        weighted = term if weighted is None else weighted + term
    trust = (F.lit(1).cast(SCORE_TYPE) - weighted).cast(SCORE_TYPE)
    base = trust_tier(F.col("trust_score"))
    better_than_review = F.col("base_tier").isin("VERIFIED_TRUSTED", "STANDARD")
    return (
        signals.withColumn("trust_score", trust)
        .withColumn("base_tier", base)
        .withColumn(
            "trust_tier",
            F.when(F.col("flagged") & better_than_review, F.lit("UNDER_REVIEW")).otherwise(
                F.col("base_tier")
            ),
        )
        .withColumn("escalated", F.col("flagged") & better_than_review)
        .withColumn("anomaly_reason_code", F.lit("SELLER_TRUST_SCORE_DESIGN_AMBIGUOUS"))
    )


def trust_of_sellers(src: Sources) -> DataFrame:
    return score_trust(seller_signals(src))


# --------------------------------------------------------------------------
# Listing confidence
# --------------------------------------------------------------------------


def score_listing_confidence(
    listings: DataFrame, catalogue: DataFrame, weights: dict[str, str] = CONFIDENCE_WEIGHTS
) -> DataFrame:
    """Weighted sum of five reliability components of each listing, in [0, 1]."""
    flagged = S.flag_listings(listings)
    sim = match_listing_products(listings, catalogue).select(
        "listing_id", F.col("score").alias("_sim")
    )
    df = flagged.join(sim, "listing_id", "left")
    comps = {
        "has_description": F.when(
            F.coalesce(F.length(F.trim("description")), F.lit(0)) > 0, 1.0
        ).otherwise(0.0),
        "has_price": F.when(F.col("asking_price").isNotNull(), 1.0).otherwise(0.0),
        "unique_image": F.when(F.col("ring_seller_count") >= 2, 0.0).otherwise(1.0),
        "not_relisted": F.when(F.col("relist_count") > 0, 0.0).otherwise(1.0),
        "catalogue_similarity": F.coalesce(F.col("_sim"), F.lit(0.0)),
    }
    total = None
    for name, w in weights.items():
        term = comps[name] * F.lit(float(w))
        total = term if total is None else total + term
    return df.select(
        "listing_id",
        "seller_id",
        *[comps[n].cast("double").alias(n) for n in weights],
        F.round(total, 6).cast(SCORE_TYPE).alias("listing_confidence"),
    )


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def _src(spark: SparkSession, root: str) -> Sources:
    use_utc(spark)
    return Sources(spark, root)


def listing_rings(spark: SparkSession, root: str) -> DataFrame:
    return find_listing_rings(_src(spark, root).listings)


def seller_ring_components(spark: SparkSession, root: str) -> DataFrame:
    return seller_networks(_src(spark, root).listings)


def match_products(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return match_listing_products(s.listings, s.catalogue)


def catalogue_match(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return classify_catalogue_match(s.listings, s.catalogue)


def seller_risk_signals(spark: SparkSession, root: str) -> DataFrame:
    return seller_signals(_src(spark, root)).drop("flagged")


def seller_trust(spark: SparkSession, root: str) -> DataFrame:
    return trust_of_sellers(_src(spark, root)).select(
        "seller_id", "trust_score", "base_tier", "trust_tier", "escalated", "anomaly_reason_code"
    )


def listing_confidence(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return score_listing_confidence(s.listings, s.catalogue)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables
# --------------------------------------------------------------------------

LISTING_RINGS_SQL = """
SELECT lower(trim(image_hash)) AS image_hash, count(DISTINCT seller_id) AS seller_count, count(*) AS listing_count,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 / 3600 AS creation_span_hours
FROM listings WHERE image_hash IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT seller_id) >= 2
"""

TOKEN_MATCH_SQL = """
WITH lt AS (
    SELECT listing_id, list_distinct(list_filter(regexp_split_to_array(lower(title), '[^\\p{L}\\p{N}]+'), lambda t: t <> '')) AS toks
    FROM listings WHERE title IS NOT NULL
),
ct AS (
    SELECT upper(trim(sku)) AS sku,
           list_distinct(list_filter(regexp_split_to_array(lower(product_name), '[^\\p{L}\\p{N}]+'), lambda t: t <> '')) AS toks
    FROM catalogue WHERE product_name IS NOT NULL
),
p AS (
    SELECT lt.listing_id, ct.sku, len(list_intersect(lt.toks, ct.toks)) AS k, len(lt.toks) AS a, len(ct.toks) AS b
    FROM lt, ct
),
s AS (
    SELECT listing_id, sku, k / (a + b - k) AS score,
           row_number() OVER (PARTITION BY listing_id ORDER BY k / (a + b - k) DESC, sku) AS rn
    FROM p WHERE k > 0
)
SELECT listing_id, sku, score FROM s WHERE rn = 1
"""

EDIT_MATCH_SQL = """
WITH lt AS (
    SELECT listing_id, regexp_replace(trim(lower(title)), '\\s+', ' ', 'g') AS a FROM listings WHERE title IS NOT NULL
),
ct AS (
    SELECT upper(trim(sku)) AS sku, regexp_replace(trim(lower(product_name)), '\\s+', ' ', 'g') AS b
    FROM catalogue WHERE product_name IS NOT NULL
),
p AS (
    SELECT listing_id, sku,
           CASE WHEN greatest(length(a), length(b)) = 0 THEN 1.0
                ELSE 1.0 - levenshtein(a, b) / greatest(length(a), length(b)) END AS similarity
    FROM lt, ct
),
s AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY similarity DESC, sku) AS rn FROM p)
SELECT listing_id, sku, similarity,
       CASE WHEN similarity >= 0.75 THEN 'MATCHED' WHEN similarity >= 0.65 THEN 'MANUAL_REVIEW' ELSE 'UNMATCHED' END
           AS match_status
FROM s WHERE rn = 1
"""

# Listings of one photo, each within 24 hours of the one before, posted by two sellers or more.
LISTING_BURSTS_SQL = """
WITH l AS (
    SELECT lower(trim(image_hash)) AS image_hash, created_at, seller_id, listing_id FROM listings WHERE trim(image_hash) <> ''
),
s AS (
    SELECT *, coalesce(epoch_us(created_at) - epoch_us(lag(created_at) OVER w) > 86400000000, TRUE) AS starts
    FROM l WINDOW w AS (PARTITION BY image_hash ORDER BY created_at, listing_id)
),
b AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY image_hash ORDER BY created_at, listing_id ROWS UNBOUNDED PRECEDING) AS burst FROM s
)
SELECT image_hash, min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 / 3600 AS span_hours,
       count(*) AS listing_count, list_sort(list(DISTINCT seller_id)) AS seller_ids
FROM b GROUP BY image_hash, burst HAVING count(DISTINCT seller_id) > 1
"""
