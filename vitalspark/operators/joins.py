"""Key joins between the spine and feature, fact and dictionary tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.columns import plus_hours


def assemble_features(spine: DataFrame, tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Left equi-join each feature table to the spine on one key.

    Every table must be unique on the key (they are per-key aggregates), so
    the spine keeps its row count; all joins share the key, so one hash
    partitioning of the spine serves the whole chain.
    """
    out = spine
    for t in tables:
        extra = [c for c in t.columns if c != key and c in out.columns]
        if extra:
            raise ValueError(f"column clash on {extra}")
        out = out.join(t, on=key, how="left")
    return out


def inherit_attributes(stays: DataFrame, parent: DataFrame, key: str,
                       how: str = "inner") -> DataFrame:
    """Carry subject or admission facts down to each stay."""
    return stays.join(parent, on=key, how=how)


def attach_measurements(stays: DataFrame, panels: DataFrame, key: str = "subject_id",
                        bounded: bool = False, stay_start: str = "intime",
                        stay_end: str = "outtime", time: str = "charttime",
                        before_hours: float = 6.0) -> DataFrame:
    """Pair measurement panels with stays of the same subject.

    Unbounded, each panel goes to every stay of its subject, whatever its
    time. ``bounded=True`` keeps only panels drawn in [start - before, end]
    of the stay (an open stay has no upper bound).
    """
    p, s = panels.alias("_p"), stays.alias("_s")
    cond: Column = F.col(f"_p.{key}") == F.col(f"_s.{key}")
    if bounded:
        t = F.col(f"_p.{time}")
        cond = cond & (t >= plus_hours(F.col(f"_s.{stay_start}"), -before_hours)) & \
            (F.col(f"_s.{stay_end}").isNull() | (t <= F.col(f"_s.{stay_end}")))
    cols = [F.col(f"_p.{key}")] + [F.col(f"_s.{c}") for c in stays.columns if c != key] + \
           [F.col(f"_p.{c}") for c in panels.columns if c != key]
    return p.join(s, cond, "inner").select(cols)


def filtered_left_join(spine: DataFrame, events: DataFrame, key: str, pred: Column) -> DataFrame:
    """Left join to the events that pass ``pred``; stays without any keep NULLs."""
    return spine.join(events.where(pred), on=key, how="left")


def restrict_to_cohort(events: DataFrame, cohort: DataFrame, key: str,
                       carry: Sequence[str] = ()) -> DataFrame:
    """Events of cohort members only; carried cohort columns make it an inner join."""
    if not carry:
        return events.join(cohort.select(key).distinct(), on=key, how="left_semi")
    return events.join(cohort.select(key, *carry), on=key, how="inner")


def exclude_ids(cohort: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is in ``ids``; unknown ids do nothing."""
    return cohort.join(ids.select(key), on=key, how="left_anti")


def lookup_codes(facts: DataFrame, dictionary: DataFrame, key: str,
                 cols: Sequence[str]) -> DataFrame:
    """Add dictionary columns by exact code; unknown and NULL codes are kept with NULL titles."""
    d = dictionary.select(key, *cols).dropDuplicates([key])
    return facts.join(d, on=key, how="left")
