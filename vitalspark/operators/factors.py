"""Logistic regression with categorical terms, each variable tested as a whole."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.distributions import Z975, chi_square_sf
from vitalspark.operators import models
from vitalspark.operators.derive import complete_cases, level_flags
from vitalspark.operators.reshape import melt

SCHEMA = ("variable string, level string, n bigint, events bigint, estimate double, std_error double, "
          "odds_ratio double, ci_low double, ci_high double, df int, lr_test double, p_value double")


def factor_model(df: DataFrame, response: str, numeric: Sequence[str], factors: Sequence[str]) -> DataFrame:
    """Logistic fit of a 0/1 response: one row per numeric variable and per level of each factor.

    Complete rows only. A factor enters by its levels in these rows, compared
    exactly; the first in binary order is the baseline, with estimate 0 and no
    error. ``lr_test`` is twice the log-likelihood that is lost without the
    whole variable on the same rows. Estimates and tests are NULL if the fit
    has no unique finite maximum. Levels become model terms, so factors are
    meant to have few.
    """
    rows = complete_cases(df, [response, *numeric, *factors])
    y = F.col(response).cast("int")
    long = melt(rows.withColumn("_event", y), ["_event"], factors, value="level", cast="string") if factors else None
    counted = [] if long is None else long.groupBy("variable", "level").agg(F.count("*"), F.sum("_event")).collect()
    levels = {v: sorted((r for r in counted if r["variable"] == v), key=lambda r: r["level"].encode()) for v in factors}
    n, events = rows.agg(F.count("*"), F.coalesce(F.sum(y), F.lit(0))).first()

    terms, columns, places = [], [], {}
    for v in numeric:
        places[v] = [len(terms) + 1]
        terms.append((v, None))
        columns.append(F.col(v))
    for v in factors:
        flags = level_flags(v, [r["level"] for r in levels[v][1:]])
        places[v] = [*range(len(terms) + 1, len(terms) + 1 + len(flags))]
        terms += [(v, level) for level in flags]
        columns += flags.values()
    names = [f"{v}={level}" if level is not None else v for v, level in terms]
    fit = models.fit_logistic(models.long_design(rows, [(response, F.col(response), columns)]), names).get(response)
    ok = fit is not None and fit.ok
    without = models.likelihood_without(fit, {v: p for v, p in places.items() if p}) if ok else {}
    wald = {term: row for term, row in zip(terms, models.wald_rows(fit)[1:])} if ok else {}

    out = []
    for v in [*numeric, *factors]:
        size = len(places[v])
        test = None if not ok else 0.0 if not size else None if without[v] is None else max(0.0, 2 * (fit.loglik - without[v]))
        p_value = None if test is None or not size else chi_square_sf(test, size)
        shown = [(None, n, events)] if v in numeric else [tuple(r)[1:] for r in levels[v]]
        for level, count, hits in shown:
            b = s = None
            if ok:
                row = wald.get((v, level))
                b, s = (row["estimate"], row["std_error"]) if row else (0.0, None)
            limits = [None if s is None else _exp(b + side * Z975 * s) for side in (-1, 1)]
            out.append((v, level, count, hits, b, s, None if b is None else _exp(b), *limits, size, test, p_value))
    return df.sparkSession.createDataFrame(out, SCHEMA)


def _exp(x: float) -> float | None:
    """exp(x), or None beyond the range of a double."""
    return math.exp(x) if x < 709 else None
