"""Trading calendar: the date range of the model and its campaign phases.

The phases are a parameter; the defaults describe the 2024 season with a
baseline period, a one-week ramp-up, the August campaign and the period
after it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeloom.functions.columns import col_


@dataclass(frozen=True)
class Phase:
    name: str
    start: dt.date
    end: dt.date  # inclusive

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


# Campaign phases of the 2024 trading season (inclusive date ranges).
DEFAULT_PHASES: tuple[Phase, ...] = (
    Phase("BASELINE", dt.date(2024, 1, 1), dt.date(2024, 7, 31)),
    Phase("RAMP", dt.date(2024, 8, 1), dt.date(2024, 8, 7)),
    Phase("CAMPAIGN", dt.date(2024, 8, 8), dt.date(2024, 8, 28)),
    Phase("POST", dt.date(2024, 8, 29), dt.date(2024, 9, 14)),
)

CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2024, 9, 14)


def phase_of(date: str | Column, phases: tuple[Phase, ...] = DEFAULT_PHASES) -> Column:
    """Campaign phase of a date; NULL outside every phase (not in the date dimension)."""
    d = col_(date)
    expr = None
    for p in phases:
        cond = d.between(F.lit(p.start), F.lit(p.end))
        expr = F.when(cond, F.lit(p.name)) if expr is None else expr.when(cond, F.lit(p.name))
    return expr


def phase(name: str, phases: tuple[Phase, ...] = DEFAULT_PHASES) -> Phase:
    for p in phases:
        if p.name == name:
            return p
    raise KeyError(name)
