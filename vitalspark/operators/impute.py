"""Multiple imputation: several completed copies of a table, each from its own draw of the joint distribution.

The rows are read twice. The first pass adds up, for every bootstrap sample
and every pattern of missing variables, the sums of products of what is
present; an expectation-maximisation fit of the joint normal distribution
needs nothing else and runs on these totals. Their size depends on the
number of patterns, not of rows. The second pass draws the missing values of
each row from their distribution given the present ones.

All random numbers are functions of a row's key, so a task that runs again
after a loss gives the same values.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.distributions import f_sf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_STEPS = 1000
TOLERANCE = 1e-7
RIDGE = 1e-6  # added to each variance (in squared standard deviations), so that collinear variables can be solved
# Up to 15 repeats of a row in a bootstrap sample: chances of a Poisson count with mean 1.
REPEATS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)])


def _uniform(keys: np.ndarray, stream: int) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit row keys; each stream gives independent ones."""
    with np.errstate(over="ignore"):
        z = keys.astype(np.uint64) + np.uint64((stream + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2.0 ** 53 + 2.0 ** -54


def _normal(keys: np.ndarray, stream: int) -> np.ndarray:
    """Standard normal numbers from row keys."""
    return np.sqrt(-2 * np.log(_uniform(keys, 2 * stream))) * np.cos(2 * np.pi * _uniform(keys, 2 * stream + 1))


def _patterns(x: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """(pattern, which variables are present, which rows) of a block with NaN for missing values."""
    present = ~np.isnan(x)
    for seen in np.unique(present, axis=0):
        yield "".join("1" if s else "0" for s in seen), seen, (present == seen).all(axis=1)


@dataclass
class JointNormal:
    """Mean and covariance of the variables, in standardised units."""

    mean: np.ndarray
    cov: np.ndarray

    def given(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the present variables say: a map from (1, present) to (1, all), and the covariance that is left."""
        q = len(self.mean)
        o, m = np.flatnonzero(seen), np.flatnonzero(~seen)
        to_all = np.zeros((q + 1, len(o) + 1))
        to_all[0, 0] = 1.0
        to_all[o + 1, np.arange(len(o)) + 1] = 1.0
        slopes = np.linalg.solve(self.cov[np.ix_(o, o)], self.cov[np.ix_(o, m)]).T if len(o) else np.zeros((len(m), 0))
        to_all[m + 1, 0] = self.mean[m] - slopes @ self.mean[o]
        to_all[np.ix_(m + 1, np.arange(len(o)) + 1)] = slopes
        left = np.zeros((q, q))
        left[np.ix_(m, m)] = self.cov[np.ix_(m, m)] - slopes @ self.cov[np.ix_(o, m)]
        return to_all, left


def fit_joint_normal(totals: dict[str, np.ndarray], q: int) -> JointNormal | None:
    """Expectation-maximisation fit from the sums of products of (1, present variables) of each pattern.

    None if there are no rows or no fit is reached.
    """
    n = sum(t[0, 0] for t in totals.values())
    if n <= 0:
        return None
    fit = JointNormal(np.zeros(q), np.eye(q))
    for _ in range(MAX_STEPS):
        total = np.zeros((q + 1, q + 1))
        for pattern, sums in totals.items():
            to_all, left = fit.given(np.array([c == "1" for c in pattern]))
            total += to_all @ sums @ to_all.T
            total[1:, 1:] += sums[0, 0] * left
        mean = total[0, 1:] / n
        new = JointNormal(mean, total[1:, 1:] / n - np.outer(mean, mean) + RIDGE * np.eye(q))
        moved = max(np.abs(new.mean - fit.mean).max(), np.abs(new.cov - fit.cov).max())
        fit = new
        if moved < TOLERANCE:
            return fit
    return None


def _scaled(pdf: pd.DataFrame, variables: Sequence[str], skewed: set[str], centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    x = pdf[list(variables)].to_numpy(dtype=float)
    for i, v in enumerate(variables):
        if v in skewed:
            x[:, i] = np.log1p(x[:, i])
    return (x - centre) / spread


def impute(df: DataFrame, key: str, variables: Sequence[str], copies: int = 20, skewed: Sequence[str] = ()) -> DataFrame:
    """``copies`` completed versions of ``df``, told apart by the column ``copy`` from 1.

    Missing values (NULL or NaN) of the numeric ``variables`` are drawn from
    a joint normal distribution given the row's present ones; each copy fits
    it to its own bootstrap sample, so that the copies differ as much as the
    data leave open. Variables in ``skewed`` must not be negative; they are
    treated on a log scale. Drawn 0/1 flags are not rounded, which keeps
    estimates from shifting. Columns outside ``variables`` stay as they are.
    A variable without any value stays missing in all copies, as does all
    else when no distribution fits. ``key`` tells the rows apart.
    """
    wide = set(skewed)
    value = lambda v: F.when(~F.isnan(F.col(v).cast("double")), F.col(v).cast("double"))
    scale = lambda v: F.log1p(value(v)) if v in wide else value(v)
    sizes = df.agg(*[f(scale(v)) for v in variables for f in (F.avg, F.stddev_pop)]).first()
    used = [(v, sizes[2 * i], sizes[2 * i + 1] or 1.0) for i, v in enumerate(variables) if sizes[2 * i] is not None]
    names = [u[0] for u in used]
    centre, spread = np.array([u[1] for u in used]), np.array([u[2] for u in used])
    rows = df.withColumns({v: value(v) for v in variables}).withColumn("_key", F.xxhash64(key))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[int, str], np.ndarray] = {}
        for pdf in batches:
            x, keys = _scaled(pdf, names, wide, centre, spread), pdf["_key"].to_numpy()
            for pattern, seen, at in _patterns(x):
                block = np.column_stack([np.ones(at.sum()), x[at][:, seen]])
                for c in range(1, copies + 1):
                    repeats = np.searchsorted(REPEATS, _uniform(keys[at], -c))
                    part = (block * repeats[:, None]).T @ block
                    found[c, pattern] = found.get((c, pattern), 0.0) + part
        for (c, pattern), part in found.items():
            yield pd.DataFrame({"copy": c, "pattern": pattern, "i": np.arange(part.size), "v": part.ravel()})

    totals: dict[int, dict[str, np.ndarray]] = {c: {} for c in range(1, copies + 1)}
    if names:
        added = rows.select("_key", *names).mapInPandas(sums, "copy int, pattern string, i int, v double") \
            .groupBy("copy", "pattern", "i").agg(F.sum("v").alias("v")) \
            .groupBy("copy", "pattern").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "v"))), lambda s: s["v"]))
        for c, pattern, values in added.collect():
            side = pattern.count("1") + 1
            totals[c][pattern] = np.array(values).reshape(side, side)
    fits = {c: fit_joint_normal(t, len(names)) for c, t in totals.items()}

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x, keys = _scaled(pdf, names, wide, centre, spread), pdf["_key"].to_numpy()
            for c, fit in fits.items():
                full = x.copy()
                for _, seen, at in _patterns(x):
                    if seen.all() or fit is None:
                        continue
                    to_all, left = fit.given(seen)
                    m = np.flatnonzero(~seen)
                    size, axes = np.linalg.eigh(left[np.ix_(m, m)])
                    noise = np.column_stack([_normal(keys[at], c * len(names) + j) for j in range(len(m))])
                    known = np.column_stack([np.ones(at.sum()), x[at][:, seen]])
                    full[np.ix_(at, m)] = known @ to_all[m + 1].T + noise @ (axes * np.sqrt(np.maximum(size, 0))).T
                full = full * spread + centre
                out = pdf.assign(copy=np.int32(c))
                for i, v in enumerate(names):
                    drawn = np.maximum(np.expm1(full[:, i]), 0.0) if v in wide else full[:, i]
                    out[v] = np.where(np.isnan(x[:, i]), drawn, pdf[v].to_numpy(dtype=float))
                yield out.drop(columns="_key")

    shape = rows.drop("_key").withColumn("copy", F.lit(1)).schema
    return rows.mapInPandas(complete, shape)


def pool(estimates: Sequence[float], errors: Sequence[float], complete_df: float) -> dict[str, float | None]:
    """One estimate from those of several completed copies, by Rubin's rules.

    Gives estimate, std_error, df (adjusted for small samples of
    ``complete_df`` degrees of freedom), ci_low, ci_high, p_value and
    missing_share, the part of the variance that is due to missing values.
    """
    b, m = np.asarray(estimates, float), len(estimates)
    within, between = float(np.mean(np.square(errors))), float(np.var(b, ddof=1)) * (1 + 1 / m)
    total, centre = within + between, float(b.mean())
    share = between / total
    observed = (complete_df + 1) / (complete_df + 3) * complete_df * (1 - share)
    df = 1 / (share ** 2 / (m - 1) + 1 / observed)
    error = math.sqrt(total)
    reach = t_quantile(df) * error
    return {"estimate": centre, "std_error": error, "df": df, "ci_low": centre - reach, "ci_high": centre + reach,
            "p_value": f_sf(centre ** 2 / total, 1, df), "missing_share": share}


def t_quantile(df: float, outside: float = 0.05) -> float:
    """The distance from 0 beyond which a t statistic lies with the chance ``outside``, on both sides together."""
    low, high = 0.0, 1.0
    while f_sf(high ** 2, 1, df) > outside:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if f_sf(middle ** 2, 1, df) > outside else (low, middle)
    return (low + high) / 2
