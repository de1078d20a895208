"""Local quadratic smoothing (LOESS) of one variable on another.

The curve is fitted at a fixed number of grid values. How far each of them
reaches comes from running counts over the ordered values, so no row meets
the grid to be ranked. The weighted moments of each neighbourhood are then
summed inside the tasks and combined on the executors; a few numbers for each
grid value reach the driver.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.distributions import Z975
from vitalspark.operators.windows import bucket_count, running_sums

# Task functions of this module travel with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CURVE_SCHEMA = "point int, x double, fit double, ci_low double, ci_high double"
SINGULAR = 1e12  # condition number from which a neighbourhood determines no quadratic


def reaches(xs: DataFrame, grid: np.ndarray, rows: int, nearest: int) -> np.ndarray:
    """Distance from each grid value to its ``nearest``-th nearest value of the column ``x``, repeats counted.

    The nearest values always lie side by side in order. So each value a is
    paired with the value b that stands ``nearest - 1`` places after it, and
    the distance is the smallest max(grid - a, b - grid). As a and b rise
    together, only the last pair centred below a grid value and the first one
    centred above it matter.
    """
    ranked = running_sums(xs.groupBy("x").agg(F.count(F.lit(1)).alias("n")), [], "x", ["n"])
    nothing = F.lit(None).cast("double")
    places = ranked.select(F.col("n_cum").alias("place"), F.col("x").alias("b"), nothing.alias("a")).unionByName(
        ranked.select((F.col("n_cum") - F.col("n") + nearest).alias("place"), nothing.alias("b"), F.col("x").alias("a"))
        .where(F.col("place") <= rows))
    # The value at a place is the next one in order, found within ranges of places or at the start of a later range.
    places = places.withColumn("part", F.floor((F.col("place") - 1) * bucket_count(rows) / rows))
    ahead = lambda w: w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    later = places.groupBy("part").agg(F.min("b").alias("least")).select(
        "part", F.min("least").over(Window.orderBy("part").rowsBetween(1, Window.unboundedFollowing)).alias("later"))
    within = F.min("b").over(ahead(Window.partitionBy("part").orderBy("place", F.col("b").asc_nulls_first())))
    pairs = places.withColumn("next", within).where("a is not null").join(later, "part").select(
        "a", F.coalesce("next", "later").alias("b"))
    below = F.size(F.filter(F.array(*[F.lit(2 * float(g)) for g in grid]), lambda g: g < F.col("a") + F.col("b")))
    low, high = np.full(len(grid) + 1, -np.inf), np.full(len(grid) + 1, np.inf)
    for r in pairs.groupBy(below.alias("below")).agg(F.max("a").alias("a"), F.min("b").alias("b")).collect():
        low[r["below"]], high[r["below"]] = r["a"], r["b"]
    before = np.maximum.accumulate(low)[:-1]
    after = np.minimum.accumulate(high[::-1])[::-1][1:]
    return np.minimum(grid - before, after - grid)


def _summed(df: DataFrame, sums: Callable[[np.ndarray, np.ndarray], np.ndarray], groups: int, width: int) -> np.ndarray:
    """Sums of a (groups, width) array over all rows (x, y), added up on the executors."""
    names = [f"s{i}" for i in range(width)]

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((groups, width))
        for batch in batches:
            total += sums(batch["x"].to_numpy(float), batch["y"].to_numpy(float))
        yield pd.DataFrame(total, columns=names).assign(g=np.arange(groups))

    parts = df.select("x", "y").mapInPandas(part, ", ".join([f"{n} double" for n in names] + ["g long"]))
    out = np.zeros((groups, width))
    for r in parts.groupBy("g").agg(*[F.sum(n).alias(n) for n in names]).collect():
        out[r["g"]] = [r[n] for n in names]
    return out


def _moments(x: np.ndarray, y: np.ndarray, grid: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Per grid value: sums of w u^0..4, w^2 u^0..4 and w y u^0..2, with u = (x - grid) / reach and tricube w."""
    out = np.empty((len(grid), 13))
    for i, (at, h) in enumerate(zip(grid, reach)):
        u = (x - at) / h
        near = np.abs(u) < 1
        u, v = u[near], y[near]
        w = (1 - np.abs(u) ** 3) ** 3
        powers = np.vander(u, 5, increasing=True)
        out[i] = np.concatenate((w @ powers, w ** 2 @ powers, (w * v) @ powers[:, :3]))
    return out


def local_fits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit, own weight and sum of squared weights of each neighbourhood; NaN where it determines none."""
    out = np.full((len(sums), 3), np.nan)
    shape = np.add.outer(np.arange(3), np.arange(3))
    for i, s in enumerate(sums):
        m = s[:5][shape]
        if np.all(np.isfinite(m)) and m[0, 0] > 0 and np.linalg.cond(m) < SINGULAR:
            first = np.linalg.inv(m)[0]
            out[i] = first @ s[10:], first[0], first @ s[5:10][shape] @ first
    return out[:, 0], out[:, 1], out[:, 2]


def loess_curve(df: DataFrame, x: str, y: str, span: float = 0.75, points: int = 80) -> DataFrame:
    """Smoothed ``y`` at equally spaced values of ``x`` with a 95% band: (point, x, fit, ci_low, ci_high).

    Each fit is a quadratic with tricube weights over the nearest ``span`` of
    the rows. Rows without ``x`` are left out. What the data do not determine
    is NULL: everything without rows, the fits if a ``y`` is missing, and
    those whose neighbourhood has fewer than three different values.
    """
    spark = df.sparkSession
    rows = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & ~F.isnan("x"))
    n, low, high = rows.agg(F.count(F.lit(1)), F.min("x"), F.max("x")).first()
    if not n:
        return spark.createDataFrame([(i + 1, None, None, None, None) for i in range(points)], CURVE_SCHEMA)
    grid = np.linspace(low, high, points)
    nearest = math.floor(span * n)
    fit = own = spread = np.full(points, np.nan)
    if nearest and high > low:
        reach = reaches(rows.select("x"), grid, n, nearest)
        reach[reach <= 0] = np.nan  # so many equal values leave no neighbourhood
        fit, own, spread = local_fits(_summed(rows, lambda a, b: _moments(a, b, grid, reach), points, 13))
    error = math.nan
    if not np.isnan(fit).all():
        residual, used = _summed(rows, lambda a, b: np.array([[
            np.sum((b - np.interp(a, grid, fit)) ** 2), np.sum(np.interp(a, grid, own))]]), 1, 2)[0]
        error = math.sqrt(residual / (n - used)) if n > used else math.nan
    half = Z975 * error * np.sqrt(spread)
    value = lambda v: None if math.isnan(v) else float(v)
    return spark.createDataFrame(
        [(i + 1, float(grid[i]), value(fit[i]), value(fit[i] - half[i]), value(fit[i] + half[i]))
         for i in range(points)], CURVE_SCHEMA)
