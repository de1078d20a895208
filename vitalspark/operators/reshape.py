"""Counting, reshaping and ordering: funnels, crosstabs, melt, widen, shares, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def attrition(df: DataFrame, criteria: Sequence[tuple[str, Column]],
              arms: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """Rows left after each cumulative criterion, in one pass over ``df``.

    Step 0 counts every row; step i counts rows meeting criteria 1..i (a
    NULL criterion fails). ``excluded`` is the drop from the previous step.
    Arm steps follow, each counting the rows of the last step in one arm,
    with NULL ``excluded``.
    """
    conds = []
    acc = F.lit(True)
    for _, c in criteria:
        acc = acc & F.coalesce(c, F.lit(False))
        conds.append(acc)
    aggs = [F.count(F.lit(1)).alias("s0")]
    aggs += [F.count_if(c).alias(f"s{i + 1}") for i, c in enumerate(conds)]
    aggs += [F.count_if(acc & F.coalesce(a, F.lit(False))).alias(f"a{i}")
             for i, (_, a) in enumerate(arms)]
    counts = df.agg(*aggs)
    names = ["all"] + [n for n, _ in criteria]
    rows = [F.struct(F.lit(i).alias("step"), F.lit(n).alias("criterion"),
                     F.col(f"s{i}").alias("remaining"),
                     (F.col(f"s{i - 1}") - F.col(f"s{i}") if i > 0 else F.lit(None).cast("bigint"))
                     .alias("excluded"))
            for i, n in enumerate(names)]
    k = len(names)
    rows += [F.struct(F.lit(k + i).alias("step"), F.lit(n).alias("criterion"),
                      F.col(f"a{i}").alias("remaining"), F.lit(None).cast("bigint").alias("excluded"))
             for i, (n, _) in enumerate(arms)]
    return (counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
            .select(F.col("step").cast("int"), "criterion",
                    F.col("remaining").cast("bigint"), F.col("excluded").cast("bigint")))


def crosstab(df: DataFrame, rows: str, cols: str, row_levels: Sequence | None = None,
             col_levels: Sequence | None = None) -> DataFrame:
    """Counts per (row level, column level) with NULLs left out; declared levels absent from the data get 0."""
    counts = (df.where(F.col(rows).isNotNull() & F.col(cols).isNotNull())
              .groupBy(rows, cols).agg(F.count(F.lit(1)).alias("n")))
    if row_levels is None or col_levels is None:
        return counts
    spark = df.sparkSession
    grid = spark.createDataFrame([(r, c) for r in row_levels for c in col_levels],
                                 T.StructType([T.StructField(rows, df.schema[rows].dataType),
                                               T.StructField(cols, df.schema[cols].dataType)]))
    return (grid.join(counts, on=[rows, cols], how="left")
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")))


def melt(df: DataFrame, ids: Sequence[str], cols: Sequence[str], var: str = "variable",
         value: str = "value", cast: str | None = "double") -> DataFrame:
    """Wide to long; the value columns are cast to one common type first."""
    src = df.select(*ids, *[(F.col(c).cast(cast) if cast else F.col(c)).alias(c) for c in cols])
    return src.unpivot(list(ids), list(cols), var, value)


def widen(df: DataFrame, keys: Sequence[str], names: str, values: str,
          levels: Sequence | None = None) -> DataFrame:
    """Long to wide; absent cells are NULL. Declared levels avoid an extra pass."""
    g = df.groupBy(*keys)
    g = g.pivot(names, list(levels)) if levels is not None else g.pivot(names)
    return g.agg(F.max(values))


def share_within_group(counts: DataFrame, group: str | Sequence[str], n: str = "n",
                       out: str = "pct", places: int = 2) -> DataFrame:
    """Each count as a percentage of its group total.

    The group totals come from a grouped aggregate joined back, so no window
    has to gather a whole group in one task.
    """
    keys = [group] if isinstance(group, str) else list(group)
    totals = counts.groupBy(*keys).agg(F.sum(n).alias("_total"))
    return (counts.join(totals, on=keys, how="inner")
            .withColumn(out, F.round(100.0 * F.col(n) / F.col("_total"), places))
            .drop("_total"))


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    return df.orderBy(*keys)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, numbered 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own best k and only those reach the final merge. The rank is then added
    over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def stack_results(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
