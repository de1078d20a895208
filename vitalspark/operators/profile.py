"""Column profiles of a frame: distributions, levels, missing values, bins, correlations.

Every profile melts the chosen columns into (variable, value) rows and
aggregates per variable, so one scan serves all columns and the work is
spread by variable rather than collected column by column on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.columns import nan_to_null
from vitalspark.operators.reshape import melt
from vitalspark.operators.windows import QUARTILES, quartiles, running_sums

PROFILE_SCHEMA = ("variable string, n_missing bigint, min double, q1 double, median double, "
                  "mean double, q3 double, max double")


def _long_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    m = melt(df, [], cols, cast="double")
    return m.withColumn("value", nan_to_null("value"))


def numeric_profile(df: DataFrame, cols: Sequence[str], exact: bool = True,
                    accuracy: int = 10_000) -> DataFrame:
    """Per column: missing count (NULL or NaN), min, quartiles, mean and max.

    ``exact=True`` interpolates linearly at (n - 1) p, from running counts over
    the distinct values; ``exact=False`` uses mergeable quantile sketches
    whose rank error is at most n / accuracy, returning actual values of the
    column.
    """
    long = _long_numeric(df, cols)
    v = F.col("value")
    sketch = [] if exact else [F.percentile_approx(v, list(QUARTILES.values()), accuracy).alias("_q")]
    out = long.groupBy("variable").agg(
        F.count_if(v.isNull()).cast("bigint").alias("n_missing"), F.min(v).alias("min"),
        F.avg(v).alias("mean"), F.max(v).alias("max"), *sketch)
    if exact:
        counts = long.where(v.isNotNull()).groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
        ranked = running_sums(counts, ["variable"], "value", ["n"])
        out = out.join(quartiles(ranked, "variable", "value", {"all": "n"}), "variable", "left")
    else:
        out = out.withColumns({q: F.col("_q")[i].cast("double") for i, q in enumerate(QUARTILES)})
    return out.select("variable", "n_missing", "min", "q1", "median", "mean", "q3", "max")


def categorical_profile(df: DataFrame, cols: Sequence[str], places: int = 2) -> DataFrame:
    """Count and share of every level of every column; NULL is a level of its own."""
    long = melt(df, [], cols, value="level", cast="string")
    counts = long.groupBy("variable", "level").agg(F.count(F.lit(1)).alias("n"))
    rows = df.count()
    return counts.select("variable", "level", F.col("n").cast("bigint"),
                         F.round(100.0 * F.col("n") / F.lit(rows), places).alias("pct"))


def missingness(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """Missing values (NULL, or NaN in doubles) per column, ranked largest first, ties by name."""
    types = dict(df.dtypes)
    aggs = []
    for c in df.columns:
        miss = F.col(c).isNull()
        if types[c] in ("double", "float"):
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.count_if(miss).alias(c))
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    long = counts.unpivot(["__rows"], list(df.columns), "variable", "n_missing")
    if only_missing:
        long = long.where(F.col("n_missing") > 0)
    # One row per column of the frame: a handful of rows in one window.
    order = Window.orderBy(F.col("n_missing").desc(), F.col("variable").asc())
    ranked = long.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "variable", F.col("n_missing").cast("bigint"),
                        (100.0 * F.col("n_missing") / F.col("__rows")).alias("pct"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30, by: str | None = None) -> DataFrame:
    """Equal-width bin counts from each variable's min to max; every bin is present.

    Bin i covers [lo, hi); the last also holds the maximum; when min = max
    every value falls in bin 1. With ``by``, edges are shared across the
    groups and counts are split by group.
    """
    ids = [by] if by else []
    long = melt(df, ids, cols, cast="double").withColumn("value", nan_to_null("value")) \
        .where(F.col("value").isNotNull())
    edges = long.groupBy("variable").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    width = (F.col("_max") - F.col("_min")) / F.lit(float(bins))
    raw = F.floor((F.col("value") - F.col("_min")) / width).cast("int") + 1
    binned = long.join(edges, "variable", "inner").withColumn(
        "bin", F.when(F.col("_max") == F.col("_min"), F.lit(1))
        .otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins))))
    counts = binned.groupBy("variable", *ids, "bin").agg(F.count(F.lit(1)).alias("n"))
    # The full grid is variables x groups x bins: sized by the spec, not the data.
    if by:
        grid_groups = long.select("variable", by).distinct()
    else:
        grid_groups = long.select("variable").distinct()
    grid = (grid_groups.join(edges, "variable", "inner")
            .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))))
    w = (F.col("_max") - F.col("_min")) / F.lit(float(bins))
    out = (grid.join(counts, ["variable", *ids, "bin"], "left")
           .select("variable", *ids, F.col("bin").cast("int"),
                   (F.col("_min") + (F.col("bin") - 1) * w).alias("lo"),
                   F.when(F.col("bin") == bins, F.col("_max"))
                   .otherwise(F.col("_min") + F.col("bin") * w).alias("hi"),
                   F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
    return out


def binned_event_rate(df: DataFrame, x: str, outcome: str, width: float = 10.0) -> DataFrame:
    """Event share per right-closed bin (width(k-1), width k]; the value 0 goes to bin 1."""
    r = df.where(F.col(x).isNotNull() & ~F.isnan(F.col(x)))
    k = F.ceil(F.col(x) / F.lit(width)).cast("int")
    r = r.withColumn("bin", F.when(F.col(x) == 0, F.lit(1)).otherwise(k))
    return (r.groupBy("bin").agg(F.count(F.lit(1)).alias("n"),
                                 F.count_if(F.col(outcome) == 1).alias("deaths"))
            .select(F.col("bin").cast("int"), ((F.col("bin") - 1) * width).cast("double").alias("lo"),
                    (F.col("bin") * width).cast("double").alias("hi"),
                    F.col("n").cast("bigint"), F.col("deaths").cast("bigint"),
                    (F.col("deaths") / F.col("n")).alias("rate")))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlations of every ordered pair over complete rows, in one aggregate.

    1 on the diagonal, symmetric, NULL when either column has zero variance.
    """
    cols = list(cols)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    r = df.where(cond).select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.var_samp(c).alias(f"_v{i}") for i, c in enumerate(cols)]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    # Built from covariance and variances with try_divide: ANSI mode rejects
    # the zero division that a constant column would cause inside corr().
    aggs += [F.try_divide(F.covar_samp(cols[i], cols[j]),
                          F.sqrt(F.var_samp(cols[i]) * F.var_samp(cols[j]))).alias(f"_r{i}_{j}")
             for i, j in pairs]
    s = r.agg(*aggs)
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            ok = (F.col(f"_v{i}") > 0) & (F.col(f"_v{j}") > 0)
            if i == j:
                val = F.lit(1.0)
            else:
                lo, hi = min(i, j), max(i, j)
                val = F.col(f"_r{lo}_{hi}")
            structs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                    F.when(ok, val).cast("double").alias("r")))
    return (s.select(F.col("_n"), F.explode(F.array(*structs)).alias("x"))
            .select("x.a", "x.b", "x.r", F.col("_n").cast("bigint").alias("n")))
