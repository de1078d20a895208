"""Running sums over an ordered key without a single-task window.

A window ordered over a whole table (or over one large group) runs in one
task. ``running_sums`` instead cuts the order key into range buckets from
approximate quantiles, sums each bucket, turns the bucket totals (a small
table: groups x buckets) into offsets, and finishes with windows that are
partitioned by bucket. Work per task is about rows / buckets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_count(rows: int) -> int:
    """Buckets for so many ordered rows: their number and size both grow with the square root."""
    return max(1, math.isqrt(rows) // 70)


def bucket_column(df: DataFrame, groups: Sequence[str], order: str,
                  buckets: int = 64) -> Column:
    """Range-bucket id of ``order`` per group, from approximate quantiles.

    Bounds are buckets - 1 numbers per group, and the groups are declared
    strata, so they come to the driver and return as literals. Equal order
    values always share a bucket.
    """
    groups = list(groups)
    probs = [i / buckets for i in range(1, buckets)]
    q = F.percentile_approx(order, probs, 10_000).alias("_bounds")
    rows = (df.groupBy(*groups).agg(q) if groups else df.agg(q)).collect()
    bucket_of = None
    for r in rows:
        cut = F.array(*[F.lit(x) for x in sorted(set(r["_bounds"] or []))]) \
            if r["_bounds"] else F.array().cast("array<double>")
        n_below = F.size(F.filter(cut.cast("array<double>"),
                                  lambda x: x < F.col(order).cast("double")))
        if not groups:
            bucket_of = n_below
            break
        match = F.lit(True)
        for g in groups:
            match = match & F.col(g).eqNullSafe(F.lit(r[g]))
        bucket_of = F.when(match, n_below) if bucket_of is None else bucket_of.when(match, n_below)
    return bucket_of if bucket_of is not None else F.lit(0)


def running_sums(df: DataFrame, groups: Sequence[str], order: str, values: Sequence[str],
                 buckets: int | None = None, suffix_cum: str = "_cum",
                 suffix_from: str = "_from", bucket: str | None = None) -> DataFrame:
    """Add, per row, the sum of each value over rows of its group with order <= this row
    (``<value>_cum``) and with order >= this row (``<value>_from``).

    ``df`` must be unique on (groups, order): aggregate to distinct order
    values first. ``groups`` may be empty. ``bucket`` names a column that
    already holds ``bucket_column`` ids, which saves the quantile pass when
    the same order values are summed repeatedly.
    """
    groups = list(groups)
    if bucket is None:
        # One set of bounds for all groups: any order-preserving cut is exact,
        # and it keeps the bucket expression small however many groups exist.
        b = df.withColumn("_bucket", bucket_column(df, [], order, buckets or bucket_count(df.count())))
    else:
        b = df.withColumn("_bucket", F.col(bucket))
    totals = b.groupBy(*groups, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    wb = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    wg = Window.partitionBy(*groups)
    offsets = totals.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_t_{v}").over(wb), F.lit(0)).alias(f"_o_{v}") for v in values],
        *[F.sum(f"_t_{v}").over(wg).alias(f"_g_{v}") for v in values])
    j = b.join(offsets, on=[*groups, "_bucket"], how="inner")
    wr = Window.partitionBy(*groups, "_bucket").orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, 0)
    cols = {}
    for v in values:
        cum = F.col(f"_o_{v}") + F.sum(v).over(wr)
        cols[f"{v}{suffix_cum}"] = cum
        cols[f"{v}{suffix_from}"] = F.col(f"_g_{v}") - cum + F.col(v)
    out = j.withColumns(cols)
    return out.drop("_bucket", *[f"_o_{v}" for v in values], *[f"_g_{v}" for v in values])


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def quartile_sums(value: str, counts: Sequence[str]) -> list[Column]:
    """Aggregates that ``quartile_rows`` turns into rows, over distinct values with their running counts.

    A quartile, interpolated linearly at (n - 1) p, lies between the first
    values whose running counts reach its two ranks, so no task holds a whole
    column.
    """
    aggs = []
    for c in counts:
        seen = F.col(f"{c}_cum")
        n = seen + F.col(f"{c}_from") - F.col(c)
        for name, p in QUARTILES.items():
            at = (n - 1) * p
            low, high = (F.min(F.when((n > 0) & (seen > rank), F.col(value))) for rank in (F.floor(at), F.ceil(at)))
            aggs.append((low + (high - low) * F.max(at - F.floor(at))).alias(f"{name}_{c}"))
    return aggs


def quartile_rows(counts: Mapping[str, str], label: str = "stratum") -> Column:
    """One row (label, q1, median, q3) for each label; ``counts`` maps it to its count column."""
    return F.inline(F.array(*[
        F.struct(F.lit(name).alias(label), *[F.col(f"{q}_{c}").alias(q) for q in QUARTILES])
        for name, c in counts.items()]))


def quartiles(ranked: DataFrame, group: str, value: str, counts: Mapping[str, str],
              label: str = "stratum") -> DataFrame:
    """Quartiles per group from the rows of ``running_sums``: (group, label, q1, median, q3)."""
    sums = ranked.groupBy(group).agg(*quartile_sums(value, list(counts.values())))
    return sums.select(group, quartile_rows(counts, label))
