"""Column expressions shared by every layer.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
SCORE_TYPE = "decimal(9,6)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: str | Column) -> Column:
    """Codes and identifiers compare trimmed and upper-cased."""
    return F.upper(F.trim(col_(c)))


def collapse_spaces(c: str | Column) -> Column:
    """Trim and collapse inner white space to one space."""
    return F.regexp_replace(F.trim(col_(c)), r"\s+", " ")


def blank_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(F.trim(c) != "", c)


def sha256_hex(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the text form; NULL stays NULL."""
    return F.sha2(col_(c).cast("string"), 256)


def date_key(c: str | Column) -> Column:
    """Surrogate key of a calendar date: SHA-256 of its ISO form 'YYYY-MM-DD'."""
    return F.sha2(F.date_format(col_(c), "yyyy-MM-dd"), 256)


def money(c: str | Column) -> Column:
    """Round half-up to cents and keep the warehouse money type."""
    return F.round(col_(c), 2).cast(MONEY_TYPE)


def codes_list(*fired: tuple[Column, str]) -> Column:
    """Sorted array of the reason codes whose condition is true (NULL counts as false)."""
    arr = F.array(*[F.when(cond, F.lit(code)) for cond, code in fired])
    return F.array_sort(F.array_distinct(F.array_compact(arr)))


def codes_text(codes: Column) -> Column:
    """Comma-joined codes, NULL when none fired."""
    return F.when(F.size(codes) > 0, F.array_join(codes, ","))


def has_code(code_text: str | Column, code: str) -> Column:
    """Exact membership of ``code`` in a comma-joined code list (never a substring match)."""
    return F.coalesce(
        F.array_contains(F.split(col_(code_text), ","), F.lit(code)), F.lit(False)
    )


def hours_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in seconds / 3600 as a double; NULL when either is NULL."""
    micros = F.unix_micros(col_(end)) - F.unix_micros(col_(start))
    return micros / F.lit(1_000_000.0) / F.lit(3600.0)


def whole_seconds(start: str | Column, end: str | Column) -> Column:
    """(end - start) in whole seconds, rounded down."""
    micros = F.unix_micros(col_(end)) - F.unix_micros(col_(start))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def in_list(c: str | Column, values: Iterable[str]) -> Column:
    return col_(c).isin(list(values))


def any_true(c: Column) -> Column:
    """Aggregate: true when the condition holds on some row (NULL counts as false)."""
    return F.coalesce(F.max(F.coalesce(c, F.lit(False))), F.lit(False))
