"""Tail probabilities of test statistics.

Spark SQL has no normal, chi-square or F distribution functions. These are
applied to already aggregated rows only (one row per test), as vectorised
pandas UDFs, so no per-row Python ever touches the event tables.

The incomplete gamma and beta functions follow the series and continued
fractions of the Digital Library of Mathematical Functions (8.7.1, 8.9.2 and
8.17.22); a fraction is evaluated from its tail, with more terms until its
value settles.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The UDFs below carry this module's code to the executors, so workers need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TERMS = 2**20


def normal_two_sided(z: float | None) -> float | None:
    """Two-sided p of a standard normal statistic."""
    if z is None or not math.isfinite(z):
        return None if z is None or math.isnan(z) else 0.0
    return math.erfc(abs(z) / math.sqrt(2.0))


def _fraction(numerator: Callable[[int], float], denominator: Callable[[int], float]) -> float:
    """denominator(0) + numerator(1) / (denominator(1) + numerator(2) / (denominator(2) + ...))."""
    terms, last = 32, math.nan
    while True:
        value = denominator(terms)
        for k in range(terms, 0, -1):
            value = denominator(k - 1) + numerator(k) / value
        if terms >= MAX_TERMS or abs(value - last) <= 1e-14 * abs(value):
            return value
        terms, last = 2 * terms, value


def _lower_gamma_share(a: float, x: float) -> float:
    """P(a, x) by its power series: the terms are x^k / Gamma(a + k + 1)."""
    terms, total, k = 1.0, 1.0, 0
    while terms > 1e-17 * total:
        k += 1
        terms *= x / (a + k)
        total += terms
    return total * math.exp(a * math.log(x) - x - math.lgamma(a + 1))


def _upper_gamma_share(a: float, x: float) -> float:
    """Q(a, x) by its continued fraction with numerators 1 - a, 1, 2 - a, 2, ..."""
    fraction = _fraction(lambda k: k / 2 if k % 2 == 0 else (k + 1) / 2 - a, lambda k: 1.0 if k % 2 else x)
    return math.exp(a * math.log(x) - x - math.lgamma(a)) / fraction


def gamma_upper_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a)."""
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        return 1.0 - _lower_gamma_share(a, x)
    return _upper_gamma_share(a, x)


def chi_square_sf(x: float | None, df: float | None) -> float | None:
    """Upper tail of a chi-square statistic with ``df`` degrees of freedom."""
    if x is None or df is None or df <= 0 or math.isnan(x):
        return None
    if math.isinf(x):
        return 0.0
    return gamma_upper_regularized(df / 2.0, max(x, 0.0) / 2.0)


def beta_regularized(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):  # the fraction settles fast on the other side
        return 1 - beta_regularized(b, a, 1 - x)

    def numerator(k: int) -> float:
        m = k // 2
        if k % 2:
            return -(a + m) * (a + b + m) * x / ((a + k - 1) * (a + k))
        return m * (b - m) * x / ((a + k - 1) * (a + k))

    log_power = a * math.log(x) + b * math.log1p(-x)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(log_power - log_beta) / (a * _fraction(numerator, lambda k: 1.0))


def f_sf(f: float | None, df1: float | None, df2: float | None) -> float | None:
    """Upper tail of an F statistic."""
    if f is None or df1 is None or df2 is None or df1 <= 0 or df2 <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    x = df2 / (df2 + df1 * f)
    return beta_regularized(df2 / 2.0, df1 / 2.0, x)


def _clean(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except TypeError:
        pass
    return float(v)


@F.pandas_udf(T.DoubleType())
def _normal_p_udf(z: pd.Series) -> pd.Series:
    return pd.Series([normal_two_sided(_clean(v)) for v in z], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _chi2_p_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([chi_square_sf(_clean(a), _clean(b)) for a, b in zip(x, df)],
                     dtype="float64")


@F.pandas_udf(T.DoubleType())
def _f_p_udf(f: pd.Series, df1: pd.Series, df2: pd.Series) -> pd.Series:
    return pd.Series([f_sf(_clean(a), _clean(b), _clean(c)) for a, b, c in zip(f, df1, df2)],
                     dtype="float64")


def normal_p(z: Column) -> Column:
    """Column: two-sided normal p of ``z`` (apply to aggregated rows only)."""
    return _normal_p_udf(z.cast("double"))


def chi_square_p(x: Column, df: Column) -> Column:
    """Column: chi-square upper tail (apply to aggregated rows only)."""
    return _chi2_p_udf(x.cast("double"), df.cast("double"))


def f_p(f: Column, df1: Column, df2: Column) -> Column:
    """Column: F upper tail (apply to aggregated rows only)."""
    return _f_p_udf(f.cast("double"), df1.cast("double"), df2.cast("double"))

Z975 = 1.959963984540054
