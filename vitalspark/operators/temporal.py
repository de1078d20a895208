"""Interval joins and time-ordered operators anchored on each stay.

Every window here is anchored on a row of the spine (a stay's admission
time), so they are equi-joins on the stay or subject key with a range
residual, never a global time window. Windows are partitioned by the stay key
and, where the rows they see can grow without bound, cut to a bounded
slice first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.columns import hours_between, plus_hours, round_half_even


def window_join(spine: DataFrame, events: DataFrame, key: str | list[str], spine_time: str,
                event_time: str, before_hours: float, after_hours: float,
                how: str = "left") -> DataFrame:
    """Join events whose time lies in [t - before, t + after] of the spine row, ends closed.

    Time is cut into spans as long as the window. An event lies in one span, a
    window in two at most, and rows only meet within a span of their key, so a
    key with a long history neither forms one large group nor compares all its
    events with all its spine rows. ``how`` is "inner", or "left" to keep
    spine rows without events.
    """
    keys = [key] if isinstance(key, str) else list(key)
    hours = max(before_hours + after_hours, 1.0)
    span = lambda time: F.floor(hours_between(time, F.expr("timestamp_ntz '2000-01-01 00:00:00'")) / hours)
    low, high = plus_hours(spine_time, -before_hours), plus_hours(spine_time, after_hours)
    s = spine.withColumns({"_low": low, "_high": high}).withColumn(
        "_span", F.explode(F.sequence(span("_low"), span("_high")))).alias("_s")
    e = events.withColumn("_span", span(event_time)).alias("_e")
    cond = [F.col(f"_s.{k}") == F.col(f"_e.{k}") for k in [*keys, "_span"]]
    cond.append(F.col(f"_e.{event_time}").between(F.col("_s._low"), F.col("_s._high")))
    cols = [F.col(f"_s.{c}") for c in spine.columns] + \
           [F.col(f"_e.{c}") for c in events.columns if c not in keys and c not in spine.columns]
    pairs = s.join(e, cond, "inner").select(cols)
    if how == "inner":
        return pairs
    # Whether a spine row has events depends on its keys and time alone.
    alone = spine.join(pairs.select(*keys, spine_time).distinct(), [*keys, spine_time], "left_anti")
    return pairs.unionByName(alone.select(*spine.columns), allowMissingColumns=True)


def window_join_any(spine: DataFrame, events: DataFrame, key: str, spine_time: str,
                    event_times: list[str], before_hours: float, after_hours: float,
                    how: str = "left") -> DataFrame:
    """Join events where any of several timestamps lies in the closed window around the spine time."""
    s, e = spine.alias("_s"), events.alias("_e")
    t0 = F.col(f"_s.{spine_time}")
    lo, hi = plus_hours(t0, -before_hours), plus_hours(t0, after_hours)
    in_window = None
    for t in event_times:
        c = F.col(f"_e.{t}").between(lo, hi)
        in_window = c if in_window is None else (in_window | c)
    cond = (F.col(f"_s.{key}") == F.col(f"_e.{key}")) & in_window
    cols = [F.col(f"_s.{c}") for c in spine.columns] + \
           [F.col(f"_e.{c}") for c in events.columns if c != key and c not in spine.columns]
    return s.join(e, cond, how).select(cols)


def join_by_day(spine: DataFrame, events: DataFrame, key: str, start: str, end: str, event_time: str) -> DataFrame:
    """Pair spine rows with the events of their key from the day of ``start`` to the day of ``end``.

    Whole days count, both included; narrow the pairs down for exact times.
    Rows without an end, or with one on an earlier day, meet nothing. A spine
    row is dealt out over its days and an event lies on one, so a key with a
    long history spreads over many groups. Beside the key, the two sides must
    have no column name in common.
    """
    first, last = F.to_date(start), F.to_date(end)
    days = spine.where(last >= first).withColumn("_day", F.explode(F.sequence(first, last)))
    return days.join(events.withColumn("_day", F.to_date(event_time)), [key, "_day"]).drop("_day")


def number_in_order(rows: DataFrame, key: str, time: str, ties: list[str], out: str = "position") -> DataFrame:
    """Number the rows of each key from 1 by time, then by the columns ``ties``.

    Only the rows of one day are sorted together; the days before count as
    totals. So a key may hold any number of rows. ``rows`` is read twice:
    store it first if it is costly.
    """
    dated = rows.withColumn("_day", F.to_date(time))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = dated.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_n")).select(
        key, "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(key, "_day").orderBy(time, *ties))
    return dated.withColumn("_within", within).join(before, [key, "_day"]).select(
        *rows.columns, (F.col("_before") + F.col("_within")).alias(out))


def first_observation(events: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Rows at each key's earliest time with a non-NULL value; ties at that time are all kept.

    Computed as a grouped minimum joined back, so no window has to hold a
    whole key's history in one task.
    """
    present = events.where(F.col(value).isNotNull())
    first = present.groupBy(key).agg(F.min(time).alias("_first"))
    return (present.join(first, on=key, how="inner")
            .where(F.col(time) == F.col("_first")).drop("_first"))


def time_weighted_average(readings: DataFrame, spine: DataFrame, key: str, spine_time: str,
                          time: str, value: str, horizon_hours: float = 24.0,
                          tail: str = "drop", out: str = "twavg", count_out: str = "n_readings",
                          places: int = 2) -> DataFrame:
    """Time-weighted mean of readings over the first ``horizon_hours`` of each spine row.

    ``readings`` holds (key, time, value) rows; those with a NULL value or a
    time before the spine time are ignored. With H = spine time + horizon and
    the kept readings t1 < t2 < ...:

    * the first reading weighs t1 - spine time, even when t1 is past H;
    * a later reading weighs t(i) - t(i-1) when t(i) < H, otherwise 0;
    * ``tail="close"`` instead lets the first reading at or past H weigh
      H - t(i-1), closing the window at H.

    The result is sum(w * v) / sum(w) rounded to ``places`` with halves to
    even, NULL without readings or with zero total weight. One row per spine
    row with ``count_out`` readings.

    Only readings before H need ordering, so the window sees at most one
    horizon of readings per stay; everything past H reduces to a few grouped
    aggregates (first reading, last reading before H, first reading at or
    after H), which Spark combines map-side.
    """
    if tail not in ("drop", "close"):
        raise ValueError("tail must be 'drop' or 'close'")
    anchors = spine.select(key, F.col(spine_time).alias("_t0"),
                           plus_hours(spine_time, horizon_hours).alias("_h"))
    r = (readings.where(F.col(value).isNotNull())
         .select(key, F.col(time).alias("_t"), F.col(value).cast("double").alias("_v"))
         .join(anchors, on=key, how="inner")
         .where(F.col("_t") >= F.col("_t0")))

    before = r.where(F.col("_t") < F.col("_h"))
    w = Window.partitionBy(key).orderBy("_t")
    prev = F.lag("_t").over(w)
    weighted = before.withColumn(
        "_w", hours_between("_t", F.coalesce(prev, F.col("_t0"))))
    inside = weighted.groupBy(key).agg(
        F.sum(F.col("_w") * F.col("_v")).alias("_num_in"),
        F.sum("_w").alias("_den_in"),
        F.max("_t").alias("_last_in"))

    summary = r.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_t").alias("_t1"),
        F.min_by("_v", "_t").alias("_v1"),
        F.min(F.when(F.col("_t") >= F.col("_h"), F.col("_t"))).alias("_t_after"),
        F.min_by(F.when(F.col("_t") >= F.col("_h"), F.col("_v")),
                 F.when(F.col("_t") >= F.col("_h"), F.col("_t"))).alias("_v_after"),
        F.first("_t0").alias("_t0"), F.first("_h").alias("_h"))

    j = summary.join(inside, on=key, how="left")
    no_inside = F.col("_den_in").isNull()
    first_w = hours_between("_t1", "_t0")
    num = F.when(no_inside, first_w * F.col("_v1")).otherwise(F.col("_num_in"))
    den = F.when(no_inside, first_w).otherwise(F.col("_den_in"))
    if tail == "close":
        close_w = hours_between("_h", "_last_in")
        closing = (~no_inside) & F.col("_t_after").isNotNull()
        num = num + F.when(closing, close_w * F.col("_v_after")).otherwise(F.lit(0.0))
        den = den + F.when(closing, close_w).otherwise(F.lit(0.0))
    avg = F.when(den > 0, num / den)
    per_key = j.select(key, F.col("_n").alias(count_out), round_half_even(avg, places).alias(out))
    return (spine.select(key).join(per_key, on=key, how="left")
            .select(key, F.coalesce(F.col(count_out), F.lit(0)).cast("bigint").alias(count_out),
                    F.col(out)))


def paired_events(first: DataFrame, second: DataFrame, key: str, first_time: str,
                  second_time: str, after_hours: float, before_hours: float,
                  out: str = "paired") -> DataFrame:
    """1 when the second event follows the first within (t, t + after] or precedes it within [t - before, t).

    Both inputs are per-key aggregates (one time per key); equal times and
    missing times give 0.
    """
    j = first.join(second, on=key, how="full")
    a, b = F.col(first_time), F.col(second_time)
    cond = ((b > a) & (b <= plus_hours(a, after_hours))) | \
           ((b < a) & (a <= plus_hours(b, before_hours)))
    return j.withColumn(out, F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0))


def onset_within(spine_time: Column, end_time: Column, event_time: Column,
                 hours: float) -> Column:
    """Condition: the event starts in [spine time, spine time + hours] and not after the end time."""
    return event_time.between(spine_time, plus_hours(spine_time, hours)) & (event_time <= end_time)


# Stands for the end of an interval that is still open.
STILL_OPEN = "9999-12-31 00:00:00"


def _merged(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """One pass of ``merge_intervals`` over rows (key columns, start, end, labels) grouped by ``keys``."""
    ordered = Window.partitionBy(*keys).orderBy("start")
    latest = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= latest, 0).otherwise(1)
    numbered = intervals.withColumn("_opens", opens).withColumn(
        "period", F.sum("_opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "period").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.array_distinct(F.flatten(F.collect_set("labels"))).alias("labels"))


def merge_intervals(rows: DataFrame, key: str, start: str, end: str, label: str) -> DataFrame:
    """Join the intervals of each key that overlap or touch, directly or through others.

    Gives (key, period, start, end, labels): periods count from 1 in time
    order, ``labels`` holds the different labels in the period. An end before
    the start counts as the start; a NULL end is still open, so its period
    takes in all later intervals and has a NULL end. Intervals are merged
    within each day of their start first, so the ordered pass over a whole
    key sees a few periods a day, however many intervals it has.
    """
    still_open = F.lit(STILL_OPEN).cast("timestamp_ntz")
    intervals = rows.select(
        F.col(key), F.col(start).alias("start"),
        F.greatest(F.col(start), F.coalesce(F.col(end), still_open)).alias("end"),
        F.array(F.col(label)).alias("labels"))
    daily = _merged(intervals.withColumn("_day", F.to_date("start")), [key, "_day"]).drop("_day", "period")
    return _merged(daily, [key]).select(
        key, "period", "start", F.nullif("end", still_open).alias("end"), "labels")
