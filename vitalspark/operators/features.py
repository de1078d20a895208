"""Per-key feature aggregates: pivots, counts, extremes, episode totals, code flags.

Each operator aggregates before it joins, so the spine never fans out and
Spark can combine partial aggregates map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.columns import contains_any, flag, nan_to_null, non_empty


def pivot_measurements(events: DataFrame, keys: Sequence[str], item_col: str,
                       numeric_items: Mapping[int, str], text_items: Mapping[int, str],
                       numeric_value: str = "valuenum", text_value: str = "value",
                       item_range: tuple[int, int] | None = None,
                       order: Sequence[str] | None = None) -> DataFrame:
    """Long to wide: one row per ``keys`` with the maximum of each item.

    Numeric items take the maximum of ``numeric_value`` with NaN treated as
    missing; text items the maximum of ``text_value`` in binary order.
    Repeated and corrected rows of an item therefore resolve to the largest
    value. The item filter, ``item_range`` or else the listed items, reaches
    the Parquet scan as a pushed filter.
    """
    item = F.col(item_col)
    rows = events.where(item.between(*item_range) if item_range else item.isin([*text_items, *numeric_items]))
    num = nan_to_null(numeric_value)
    aggs: dict[str, Column] = {}
    for item, name in text_items.items():
        aggs[name] = F.max(F.when(F.col(item_col) == item, F.col(text_value))).alias(name)
    for item, name in numeric_items.items():
        aggs[name] = F.max(F.when(F.col(item_col) == item, num)).alias(name)
    names = list(order) if order else list(aggs)
    return rows.groupBy(*keys).agg(*[aggs[n] for n in names])


def count_events(events: DataFrame, key: str, out: str = "n") -> DataFrame:
    """Rows per key. Keys without rows are absent, so a later left join leaves them NULL."""
    return events.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def window_extremes(joined: DataFrame, key: str, aggs: Mapping[str, Column]) -> DataFrame:
    """Extremes over rows already cut to a window (see ``temporal.window_join``)."""
    return joined.groupBy(key).agg(*[c.alias(n) for n, c in aggs.items()])


def series_summary(rows: DataFrame, key: str, time: str, value: str, until: Column,
                   places: int = 2, prefix: str = "") -> DataFrame:
    """First value, and mean, min and max up to ``until`` (mean rounded) and over the whole series.

    ``until`` is a condition on each row (for example time <= admission + 1
    day, with no lower bound). Rounding is half away from zero.
    """
    r = rows.where(F.col(value).isNotNull())
    in_win = F.coalesce(until, F.lit(False))
    v = F.col(value)
    return r.groupBy(key).agg(
        F.min_by(v, F.col(time)).alias(f"first_{prefix}"),
        F.round(F.avg(F.when(in_win, v)), places).alias(f"avg_24_{prefix}"),
        F.min(F.when(in_win, v)).alias(f"min_24_{prefix}"),
        F.max(F.when(in_win, v)).alias(f"max_24_{prefix}"),
        F.round(F.avg(v), places).alias(f"avg_whole_{prefix}"),
        F.min(v).alias(f"min_whole_{prefix}"),
        F.max(v).alias(f"max_whole_{prefix}"))


def episode_onset_flag(spine: DataFrame, episodes: DataFrame, key: str, start: str,
                       condition: Column, out: str) -> DataFrame:
    """1 if any episode of the key satisfies ``condition`` (built on spine and episode columns), else 0."""
    j = spine.join(episodes, on=key, how="left")
    return j.groupBy(key).agg(F.max(flag(condition)).alias(out))


def episode_totals(episodes: DataFrame, key: str, duration: str, rate: str | None = None,
                   number: str | None = None, first_number: int = 1,
                   prefix: str = "") -> DataFrame:
    """Total duration, peak rate and the duration of episode number ``first_number``."""
    aggs = [F.sum(duration).alias(f"{prefix}duration")]
    if rate:
        aggs.append(F.max(rate).alias(f"{prefix}max_rate"))
    if number:
        aggs.append(F.max(F.when(F.col(number) == first_number, F.col(duration)))
                    .alias(f"{prefix}first_duration"))
    return episodes.groupBy(key).agg(*aggs)


def code_flags(facts: DataFrame, key: str, code: str, code_sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """One 0/1 flag per named code set: 1 if any row of the key carries an exact code of the set."""
    aggs = [F.max(flag(F.col(code).isin(list(codes)))).alias(name)
            for name, codes in code_sets.items()]
    return facts.groupBy(key).agg(*aggs)


def first_evidence(joined: DataFrame, key: str, marker: str, times: Sequence[str],
                   label: str, prefix: str = "culture") -> DataFrame:
    """Over rows already joined to a window: any row, earliest time, any non-empty label.

    ``marker`` is a column that is NULL when the left join found nothing.
    """
    return joined.groupBy(key).agg(
        F.max(flag(F.col(marker).isNotNull())).alias(prefix),
        F.min(F.coalesce(*[F.col(t) for t in times])).alias(f"{prefix}_time"),
        F.max(flag(non_empty(label))).alias(f"{prefix}_positive"))


def keyword_flag(events: DataFrame, key: str, text: str, terms: Sequence[str], time: str,
                 out: str = "match", time_out: str = "first_time",
                 matching_only: bool = False) -> DataFrame:
    """Any text containing one of ``terms`` (ignoring case), and the earliest time.

    The earliest time is over every row of the key, or only over matching
    rows when ``matching_only`` is set.
    """
    hit = contains_any(text, terms)
    earliest = F.min(F.when(hit, F.col(time))) if matching_only else F.min(time)
    return events.groupBy(key).agg(F.max(flag(hit)).alias(out), earliest.alias(time_out))
