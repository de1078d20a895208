"""Display cells for printed tables and forest plots, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def estimate_interval(est: Column, low: Column, high: Column, places: int = 2) -> Column:
    """``"2.25 [0.99-5.09]"``; NULL when the estimate is missing."""
    fmt = f"%.{places}f [%.{places}f-%.{places}f]"
    return F.when(est.isNotNull() & low.isNotNull() & high.isNotNull(),
                  F.format_string(fmt, est, low, high)) \
        .when(est.isNotNull(), F.format_string(f"%.{places}f", est))


def count_percent(n: Column, pct: Column, places: int = 1) -> Column:
    """``"20 (10.0)"``; NULL when the count is missing."""
    return F.when(n.isNotNull(), F.format_string(f"%d (%.{places}f)", n.cast("long"), pct))


def median_quartiles(median: Column, q1: Column, q3: Column, places: int = 2) -> Column:
    """``"5.00 [3.00, 8.00]"`` for a numeric row of a baseline table."""
    fmt = f"%.{places}f [%.{places}f, %.{places}f]"
    return F.when(median.isNotNull(), F.format_string(fmt, median, q1, q3))
