"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (negative when reversed)."""
    return F.timestamp_diff("MICROSECOND", col(earlier), col(later)) / F.lit(MICROS_PER_HOUR)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    return hours_between(later, earlier) / F.lit(24.0)


def plus_hours(ts: str | Column, hours: float) -> Column:
    """``ts`` shifted by a number of hours, as a day-time interval."""
    seconds = F.lit(f"{hours * 3600.0:.6f}").cast("decimal(18,6)")
    return col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def plus_days(ts: str | Column, days: float) -> Column:
    return plus_hours(ts, days * 24.0)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so aggregates treat it as missing rather than as the largest value."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_missing(c: str | Column, is_double: bool) -> Column:
    c = col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round halves away from zero, as SQL ``round(numeric)`` does."""
    return F.round(col(c), places)


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round halves to even, as R's ``round`` does."""
    return F.bround(col(c), places)


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0; a NULL condition counts as false."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def any_flag(cond: Column) -> Column:
    """Aggregate: 1 if the condition holds on any row, else 0."""
    return F.max(flag(cond))


def contains_any(text: str | Column, terms: Iterable[str], ignore_case: bool = True) -> Column:
    """True when ``text`` contains one of ``terms`` as a plain substring.

    The terms are escaped into one alternation, so a single regular-expression
    pass tests all of them.
    """
    t = col(text)
    if ignore_case:
        t = F.lower(t)
        terms = [s.lower() for s in terms]
    pattern = "|".join(re.escape(s) for s in terms)
    return t.rlike(pattern)


def equals_exactly(c: str | Column, value: str) -> Column:
    """Exact text match: case and spaces matter (a wildcard-free ``LIKE``)."""
    return col(c) == F.lit(value)


def non_empty(c: str | Column) -> Column:
    """Not NULL and not the empty string; a blank of spaces counts as non-empty."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))
