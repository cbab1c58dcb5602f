"""Dates written as text in layouts that nobody declared: each column shows by its own texts how to read it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Layouts that can be read in one way only.
PLAIN_LAYOUTS = {
    r"^\d{4}-\d{2}-\d{2}$": "yyyy-MM-dd",
    r"^\d{8}$": "yyyyMMdd",
    r"^\d{2} [A-Za-z]{3} \d{4}$": "dd MMM yyyy",
}
#: Two numbers and a year, whose order only the column can tell.
NUMBERS = r"^\d{2}([/.])\d{2}\1\d{4}$"


def _date(text: Column, layout: str) -> Column:
    return F.try_to_timestamp(text, F.lit(layout)).cast("date")


def standardise_date_texts(rows: DataFrame, column: str = "source_column", text: str = "date_text") -> DataFrame:
    """Add ``date_iso`` and ``status`` (PARSED, AMBIGUOUS or UNKNOWN) to every row.

    Day first or month first holds for all texts of a ``column``: the order
    in which all of them are dates.  Texts that are a date in neither order
    are UNKNOWN and have no say.  If both orders or none fit, a text is
    AMBIGUOUS unless it is the same date either way.
    """
    trimmed = F.trim(text)
    plain = F.coalesce(*(F.when(trimmed.rlike(pattern), _date(trimmed, layout)) for pattern, layout in PLAIN_LAYOUTS.items()))
    numbers = F.when(trimmed.rlike(NUMBERS), F.translate(trimmed, ".", "/"))
    read = rows.withColumns({"_plain": plain, "_day": _date(numbers, "dd/MM/yyyy"), "_month": _date(numbers, "MM/dd/yyyy")})
    is_date = F.coalesce("_day", "_month").isNotNull()
    fits = lambda order: F.coalesce(F.every(F.when(is_date, F.col(order).isNotNull())), F.lit(False))
    orders = read.groupBy(F.col(column).alias("_column")).agg(fits("_day").alias("_by_day"), fits("_month").alias("_by_month"))
    known = read.join(orders, F.col(column).eqNullSafe(F.col("_column")))
    only_day, only_month = F.expr("_by_day and not _by_month"), F.expr("_by_month and not _by_day")
    either = F.when(F.col("_day") == F.col("_month"), F.col("_day"))
    date_iso = F.coalesce("_plain", F.when(only_day, F.col("_day")).when(only_month, F.col("_month")).otherwise(either))
    status = F.when(date_iso.isNotNull(), "PARSED").when(is_date, "AMBIGUOUS").otherwise("UNKNOWN")
    return known.select(*rows.columns, date_iso.alias("date_iso"), status.alias("status"))
