"""Secrets in texts: fixed formats, and passwords by the guesses that they would cost.

Three formats are certain enough by themselves: values assigned to a
credential's name, access key ids and long hexadecimal strings.  Beyond
them, any value in a credential context is priced: dynamic programming splits
it into the cheapest series of words, dates, repeats, keyboard walks and
brute-force characters.  Values that cost at least ``10 ** least_cost``
guesses become ``guess`` spans; "letmein2024" is too cheap to be a secret.

A word costs its rank: among frequent parts of passwords, or among all words of
the corpus by the number of texts that hold them.  Values assigned to a
credential do not count as text, so a secret never makes itself a word.

Spans are (kind, start, end) in code points, end exclusive, and may overlap.
Null texts count as empty.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from math import log10

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.llm.storage import if_small
from storeloom.sources.sinks import run_folder, stored

KINDS = ("assign", "access", "hex", "guess")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
#: Wider than ASSIGNED: other names, also at the end of longer ones, "is" or a scheme instead of a sign, and any
#: characters up to a space or quote.
CONTEXT = re.compile(
    r"""(?:passphrase|password|passwd|pwd|(?<![A-Za-z0-9])pin|secret|credentials?|(?:private|access|auth|secret|api)[_-]?key|token"""
    r"""|(?P<scheme>bearer))\b["']?(?:\x20{0,3}(?::=|[:=])|(?P<prose>\x20is\b)|(?(scheme)\x20|(?!)))\x20{0,3}["']?(?:bearer\x20{1,3})?"""
    r"""(?P<value>[^\s"'<>]{6,})""",
    re.ASCII | re.IGNORECASE,
)
LEAST_COST = 10.0

#: Frequent parts of passwords, the most frequent first: the rank is the number of guesses.
COMMON_WORDS = (
    "password 123456 qwerty admin welcome letmein monkey dragon master login hello secret love summer winter spring "
    "autumn sunshine princess football baseball shadow superman batman test guest root user pass access flower money "
    "freedom ninja mustang jordan hunter tiger soccer killer pepper ginger cookie cheese banana orange computer internet "
    "service server system office change default example sample company january february march april june july august "
    "september october november december monday friday sunday"
).split()
RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 2)}
WORD = re.compile(r"\b[^\W\d_]{3,}\b")
LETTERS = re.compile(r"[^\W\d_]{3,}")
#: Parts of values are looked up by at most so many letters; longer words are found by their first ones.
PIECE_LETTERS = 32
#: Parts of values that a task holds before it passes them on.
HELD_PIECES = 200_000
#: Words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
#: Frequencies are told apart by an eighth of a power of two.
LEVELS = 8
PLAIN_LETTERS = str.maketrans("4301$5@7", "aeolssat")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?")
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
NEXT_TO = {a + b for row in KEY_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}


def _brute_force(char: str) -> float:
    return log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


def _forms(value: str) -> tuple[str, str]:
    """The value in lower case, as it is and with letters for look-alike signs; both keep its length."""
    lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in value)
    return lower, lower.translate(PLAIN_LETTERS)


def pieces(value: str) -> Iterator[str]:
    """All parts of a value that could be words, or the first letters of longer ones; some come more than once."""
    for run in {m[0] for form in _forms(value) for m in LETTERS.finditer(form)}:
        for i in range(len(run) - 2):
            yield from (run[i:end] for end in range(i + 3, min(i + PIECE_LETTERS, len(run)) + 1))


def least_with_words(value: str, longest: int) -> float:
    """What :func:`guess_cost` cannot fall below, whatever words of up to ``longest`` letters are known.

    Only a word or a date goes on where neighbouring characters neither repeat nor lie side by side on the
    keyboard, so the number of such places gives the fewest segments.
    """
    lower = _forms(value)[0]
    places = sum(a != b and a + b not in NEXT_TO for a, b in zip(lower, lower[1:]))
    return log10(2) * (places + 1) / max(longest, *map(len, RANKS), len("2000-12-31"))


def guess_cost(value: str, words: Mapping[str, float] | None = None) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of ``value`` needs; ``words`` adds ranks."""
    lower, plain = _forms(value)
    ranks = RANKS if not words else {**words, **{w: min(r, words.get(w, r)) for w, r in RANKS.items()}}
    sizes = sorted({len(word) for word in ranks})
    cost = [0.0] + [float("inf")] * len(value)
    repeat = walk = 0
    for i, char in enumerate(value):
        cost[i + 1] = min(cost[i + 1], cost[i] + _brute_force(char))
        if i and lower[i] != lower[i - 1]:
            repeat = i
        if i and lower[i - 1 : i + 1] not in NEXT_TO:
            walk = i
        if i - repeat >= 2:
            cost[i + 1] = min(cost[i + 1], cost[repeat] + _brute_force(char) + log10(i - repeat + 1))
        if i - walk >= 2:
            cost[i + 1] = min(cost[i + 1], cost[walk] + log10(len(NEXT_TO)) + log10(i - walk + 1))
        for size in sizes:
            if size > len(value) - i:
                break
            for text, extra in ((lower, 0.0), (plain, 0.5)):
                if rank := ranks.get(text[i : i + size]):
                    capitals = 0.3 if value[i : i + size] != lower[i : i + size] else 0.0
                    cost[i + size] = min(cost[i + size], cost[i] + log10(rank) + extra + capitals)
        if date := DATE.match(value, i):
            days = {4: 1, 6: 12, 7: 12}.get(len(date[0]), 366)
            cost[date.end()] = min(cost[date.end()], cost[i] + log10(100 * days))
    return cost[-1]


def _formats(text: str) -> list[tuple[str, int, int]]:
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    return found + [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]


def find_secrets(text: str | None, least_cost: float = LEAST_COST) -> list[tuple[str, int, int]]:
    """Spans of one text, by start and then by the order of :data:`KINDS`; only parts of passwords count as words."""
    text = text or ""
    found = _formats(text)
    found += [("guess", *m.span("value")) for m in CONTEXT.finditer(text) if guess_cost(m["value"]) >= least_cost]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _scan(rows: DataFrame, least_cost: float) -> DataFrame:
    """A row for each text with its spans and doubtful ``values``, and rows (word, texts) that count words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()

        def counted() -> pd.DataFrame:
            columns = {"id": None, "spans": None, "values": None, "word": list(counts), "texts": list(counts.values())}
            counts.clear()
            return pd.DataFrame(columns, dtype="object").astype({"id": "Int64", "texts": "Int64"})

        for batch in batches:
            spans, values = [], []
            for text in batch["text"]:
                text = text or ""
                found, rest, at = [], [], 0
                for m in CONTEXT.finditer(text):
                    a, b = m.span("value")
                    if not m["prose"] and not m["scheme"]:
                        rest.append(text[at:a])
                        at = b
                    if guess_cost(m["value"]) >= least_cost:
                        found.append({"value": m["value"], "start": a, "end": b})
                counts.update(set(WORD.findall(" ".join([*rest, text[at:]]).lower())))
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in _formats(text)])
                values.append(found)
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
            columns = {"id": batch["id"].astype("Int64"), "spans": spans, "values": values, "word": None, "texts": None}
            yield pd.DataFrame(columns, dtype="object").astype({"id": "Int64", "texts": "Int64"})
        yield counted()

    schema = (
        "id long, spans array<struct<kind: string, start: long, end: long>>, "
        "values array<struct<value: string, start: long, end: long>>, word string, texts long"
    )
    return rows.mapInPandas(run, schema)


def _secret_values(found: DataFrame, least_cost: float, folder: str) -> DataFrame:
    """The distinct doubtful values that stay expensive with all words of the corpus."""
    level = F.floor(F.log2(F.sum("texts")) * LEVELS).alias("level")
    words = stored(found.where("word is not null").groupBy("word").agg(level), f"{folder}/words")
    ranks, rank, longest = {}, 1, 0
    levels = words.groupBy("level").agg(F.count("*"), F.max(F.char_length("word")))
    for step, n, letters in sorted(levels.collect(), reverse=True):
        rank, longest = rank + n, max(longest, letters)
        ranks[step] = rank
    values = found.select(F.explode("values.value").alias("value")).distinct()
    values = stored(values.withColumn("number", F.monotonically_increasing_id()), f"{folder}/values")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = set()

        def rows() -> pd.DataFrame:
            found = pd.DataFrame(list(held), columns=["start", "number"], dtype="object").astype({"number": "int64"})
            held.clear()
            return found

        for batch in batches:
            for number, value in zip(batch["number"], batch["value"]):
                if least_with_words(value, longest) >= least_cost:
                    continue
                for piece in pieces(value):
                    held.add((piece, number))
                    if len(held) >= HELD_PIECES:
                        yield rows()
        yield rows()

    def price(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = ({p["word"]: ranks[p["level"]] for p in own} if own is not None else None for own in batch["known"])
            dear = [guess_cost(value, own) >= least_cost for value, own in zip(batch["value"], known)]
            yield batch.loc[dear, ["value"]].astype("object")

    parts = stored(values.mapInPandas(split, "start string, number long"), f"{folder}/pieces")
    starts = words.withColumn("start", F.left("word", F.lit(PIECE_LETTERS)))
    found_words = starts.join(if_small(parts, 4 * PIECE_LETTERS + 32), "start")
    known = found_words.groupBy("number").agg(F.collect_set(F.struct("word", "level")).alias("known"))
    return stored(values.join(known, "number", "left").select("value", "known").mapInPandas(price, "value string"), f"{folder}/secret")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_cost: float = LEAST_COST) -> DataFrame:
    """(id, ``spans``) for each row: an array of (kind, start, end), by start and then by the order of :data:`KINDS`."""
    folder = run_folder(docs.sparkSession, "secrets")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = stored(_scan(rows, least_cost).withColumn("row", F.monotonically_increasing_id()), f"{folder}/found")
    secret = _secret_values(found, least_cost, folder)
    longest = secret.agg(F.max(F.octet_length("value"))).first()[0] or 0
    guess = F.struct(F.lit("guess").alias("kind"), F.col("v.start").alias("start"), F.col("v.end").alias("end"))
    doubtful = found.where("size(values) > 0").select("row", F.explode("values").alias("v"))
    guesses = doubtful.join(if_small(secret, longest + 32), F.col("v.value") == F.col("value")).groupBy("row").agg(
        F.collect_list(guess).alias("guesses")
    )
    texts = found.where("word is null").select("row", "id", "spans")
    guesses = stored(guesses, f"{folder}/guesses")
    most = guesses.agg(F.max(F.size("guesses"))).first()[0] or 0
    both = F.concat("spans", F.coalesce("guesses", F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ordered = F.array_sort(F.transform(both, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    plain = F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return texts.join(if_small(guesses, 64 * most + 32), "row", "left").select(F.col("id").alias(id_col), plain.alias("spans"))
