"""Personal data in texts, with DataFrame functions and Spark's own boosted trees only.

Generators with high recall propose candidate spans, which may overlap.
Strict formats (e-mail and IP addresses, payment cards, international phone
numbers) are taken as they are.  Looser candidates, such as phone numbers
without a country code or card numbers with a wrong digit, need more
evidence.  Gradient-boosted trees score all candidates by their format and
the words around them.  The trees learn from a bounded sample of candidates
whose strict checks serve as labels, and never see those checks.  Each kind and
outcome has its share of the sample, so a frequent one leaves room for the others.
For each kind, the threshold is the lowest score at which all candidates outside
the sample pass their checks often enough; a loose candidate above it is added.

Spans are (kind, start, end) in code points, end exclusive.  Null texts count as
empty.  If all candidates pass their strict checks, or none does, there is nothing
to learn from and no loose span is added.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeloom.sources.sinks import run_folder, stored

BASE_KINDS = ("email", "ip", "card", "phone")
#: What a loose candidate is called when it is added.
LOOSE_KINDS = ("maybe_ip", "maybe_card", "maybe_phone")
KINDS = (*BASE_KINDS, *LOOSE_KINDS)
#: A match starts where the last one ended or at the start of a run, which keeps long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![+0-9(]\x20?)\(?[0-9]{2,5}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
}
CONTEXT_LETTERS = 24
HINTS = {
    "phone": "(?i)phone|call|tel|mobile|fax",
    "card": "(?i)card|visa|credit|pay",
    "address": "(?i)mail|contact|host|server|address",
    "number": "(?i)version|order|invoice|isbn|serial",
}
FEATURES = (
    "kind_id", "letters", "digits", "groups", "longest_group", "plus", "brackets", "dots", "dashes", "spaces",
    "first_digit", "after_letter", "before_letter", *(f"hint_{h}" for h in HINTS),
)
#: Candidates that the trees are fitted on, about: one at least of each kind and outcome, and seven in ten at most, so
#: that the others can set the thresholds.
SAMPLE_ROWS = 20_000
MOST_SAMPLED = 0.7
PRECISION = 0.95
SCORE_LEVELS = 1000


def _matches(text: Column, kind: str) -> Column:
    """(gap, before, value, after) of each match: the code points since the last one, and the text around it."""
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    pieces = F.split(text, PATTERNS[kind], -1)
    rows = F.transform(
        F.arrays_zip(found.alias("value"), F.slice(pieces, 1, F.size(found)).alias("before"), F.slice(pieces, 2, F.size(found)).alias("after")),
        lambda m: F.struct(
            F.lit(kind).alias("kind"), F.char_length(m["before"]).alias("gap"), m["value"].alias("value"),
            F.right(m["before"], F.lit(CONTEXT_LETTERS)).alias("before"), F.left(m["after"], F.lit(CONTEXT_LETTERS)).alias("after"),
        ),
    )
    return F.when(text.rlike(PATTERNS[kind]), rows)


def _valid() -> Column:
    digits = F.regexp_replace("value", "[^0-9]", "")
    size = F.length(digits)
    parts = F.forall(F.split("value", r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(999)) <= 255)
    return (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", parts)
        .when(F.col("kind") == "card", size.between(12, 19) & F.call_function("luhn_check", digits))
        .when(F.col("kind") == "phone", size.between(9, 15))
        .otherwise(False)
    )


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, id, matches) for every row: the raw matches of all generators, without the text."""
    text = F.coalesce(text_col, F.lit(""))
    found = [F.coalesce(_matches(text, kind), F.array()) for kind in PATTERNS]
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.concat(*found).alias("matches")
    )


def _placed(found: DataFrame) -> DataFrame:
    """One row per candidate with its place, strict check and features."""
    upto = Window.partitionBy("row", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    size = F.char_length("value").cast("long")
    each = found.where(F.size("matches") > 0).select("row", F.posexplode("matches").alias("pos", "m")).select("row", "pos", "m.*")
    digits, count = F.regexp_replace("value", "[^0-9]", ""), lambda chars: F.length(F.regexp_replace("value", f"[^{chars}]", ""))
    groups = F.split(F.regexp_replace("value", "[^0-9]+", " "), " ")
    near = F.concat_ws(" ", "before", "after")
    features = {
        "kind_id": F.expr("case kind when 'email' then 0 when 'ip' then 1 when 'card' then 2 else 3 end"),
        "letters": size,
        "digits": F.length(digits),
        "groups": F.size(groups),
        "longest_group": F.array_max(F.transform(groups, F.length)),
        "plus": count("+"),
        "brackets": count("()"),
        "dots": count("."),
        "dashes": count("-"),
        "spaces": count(" "),
        "first_digit": F.coalesce(F.left(digits, F.lit(1)).try_cast("int"), F.lit(-1)),
        "after_letter": F.col("before").rlike(r"\p{L}$").cast("int"),
        "before_letter": F.col("after").rlike(r"^\p{L}").cast("int"),
        **{f"hint_{name}": near.rlike(pattern).cast("int") for name, pattern in HINTS.items()},
    }
    end = F.sum(F.col("gap") + size).over(upto)
    return each.select(
        "row", "kind", (end - size).alias("start"), end.alias("end"), _valid().alias("valid"),
        *(value.cast("double").alias(name) for name, value in features.items()),
    )


def _limits(levels: list) -> dict[int, int]:
    """The lowest score level of each kind from which on candidates pass their checks often enough."""
    limits, hits, n = {}, {}, {}
    for kind, level, passed, seen in sorted(levels, reverse=True):
        hits[kind], n[kind] = hits.get(kind, 0) + passed, n.get(kind, 0) + seen
        if level * 2 >= SCORE_LEVELS and hits[kind] >= PRECISION * n[kind]:
            limits[kind] = level
    return limits


def _loose(placed: DataFrame, folder: str, rows: int) -> DataFrame | None:
    """Candidates that fail the strict checks but look like those that pass; None if nothing can be learned."""
    known = F.col("kind").isin("ip", "card", "phone")
    drawn = F.pmod(F.xxhash64("row", "start", "kind"), F.lit(1 << 30)) / (1 << 30)
    sizes = placed.where(known).groupBy("kind", "valid").agg(F.count("*").alias("n"), F.min(drawn).alias("first")).collect()
    if len({own["valid"] for own in sizes}) < 2:
        return None
    share, first = F.lit(0.0), F.lit(-1.0)
    for own in sizes:
        same = (F.col("kind") == own["kind"]) & (F.col("valid") == own["valid"])
        share = F.when(same, min(MOST_SAMPLED, rows / len(sizes) / own["n"])).otherwise(share)
        first = F.when(same, own["first"]).otherwise(first)
    placed = placed.withColumn("share", share).withColumn("sampled", (drawn < F.col("share")) | (drawn == first))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    sample = stored(placed.where("sampled").withColumn("label", F.col("valid").cast("double")), f"{folder}/sample")
    trees = GBTClassifier(labelCol="label", maxIter=12, maxDepth=4, seed=7).fit(vectors.transform(sample))
    level = F.floor(vector_to_array("probability")[1] * SCORE_LEVELS).alias("level")
    scored = stored(
        trees.transform(vectors.transform(placed.where("kind != 'email' and not sampled or not valid"))).select(
            "row", "kind", "start", "end", "valid", "kind_id", "share", "sampled", level
        ),
        f"{folder}/scored",
    )
    weight = 1 / (1 - F.col("share"))
    levels = scored.where(known & ~F.col("sampled")).groupBy("kind_id", "level").agg(
        F.sum(F.when(F.col("valid"), weight).otherwise(0.0)), F.sum(weight)
    )
    enough = F.lit(False)
    for kind_id, limit in _limits(levels.collect()).items():
        enough = enough | ((F.col("kind_id") == kind_id) & (F.col("level") >= limit))
    name = F.concat(F.lit("maybe_"), F.regexp_replace("kind", "local_", ""))
    return scored.where("not valid").where(enough).select("row", name.alias("kind"), "start", "end")


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """(id, ``spans``) for each row: an array of (kind, start, end), by start and then by the order of :data:`KINDS`."""
    folder = run_folder(docs.sparkSession, "personal-data")
    found = stored(candidates(docs, id_col, text_col), f"{folder}/matches")
    placed = stored(_placed(found), f"{folder}/candidates")
    spans = placed.where("valid").select("row", "kind", "start", "end")
    if (loose := _loose(placed, folder, sample_rows)) is not None:
        spans = spans.unionAll(loose)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("s"))
    plain = F.transform("s", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")
    return found.select("row", "id").join(listed, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce(plain, none).alias("spans")
    )
