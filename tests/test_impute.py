"""Multiple imputation against direct numpy computations on made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalspark.functions.distributions import f_sf
from vitalspark.operators import impute
from vitalspark.plans.analysis import imputed_effects


def _frame(spark, columns):
    names = list(columns)
    rows = [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r)
            for r in zip(*[np.asarray(c).tolist() for c in columns.values()])]
    return spark.createDataFrame(rows, ", ".join(f"{n} {'long' if n == 'id' else 'double'}" for n in names))


def test_joint_fit_finds_the_maximum_for_a_monotone_pattern():
    # With y missing for some x, the best fit is known: all of x, and the line of y on x where both are present.
    rng = np.random.default_rng(1)
    x = rng.normal(size=400)
    y = 0.5 + 0.8 * x + rng.normal(scale=0.3, size=400)
    both = x < 0.4
    block = np.column_stack([np.ones(400), x, y])
    totals = {"11": block[both].T @ block[both], "10": block[~both][:, :2].T @ block[~both][:, :2]}
    fit = impute.fit_joint_normal(totals, 2)
    slope, level = np.polyfit(x[both], y[both], 1)
    assert fit.mean[0] == pytest.approx(x.mean(), abs=1e-5)
    assert fit.mean[1] == pytest.approx(level + slope * x.mean(), abs=1e-4)
    assert fit.cov[0, 1] / fit.cov[0, 0] == pytest.approx(slope, abs=1e-4)


def test_copies_keep_what_is_present_and_restore_the_mean(spark):
    rng = np.random.default_rng(2)
    n = 4000
    x = rng.normal(size=n)
    y = np.exp(0.5 * x + rng.normal(scale=0.2, size=n))
    hidden = np.where(x + rng.normal(size=n) > 0.5, np.nan, y)  # larger values are missing more often
    df = _frame(spark, {"id": np.arange(n), "x": x, "y": hidden, "none": np.full(n, np.nan)})
    df = df.withColumn("note", F.lit("kept"))
    out = impute.impute(df, "id", ["x", "y", "none"], copies=5, skewed=["y"])
    got = out.toPandas()
    assert len(got) == 5 * n and set(got["copy"]) == {1, 2, 3, 4, 5} and set(got["note"]) == {"kept"}
    assert got["none"].isna().all() and not got["y"].isna().any() and (got["y"] >= 0).all()
    wide = got.pivot(index="id", columns="copy", values="y")
    present = ~np.isnan(hidden)
    assert np.array_equal(wide[1].to_numpy()[present], y[present])
    assert (wide[1] != wide[2]).sum() == (~present).sum()
    assert abs(y[present].mean() - y.mean()) > 0.1
    assert wide.to_numpy().mean() == pytest.approx(y.mean(), abs=0.05)
    again = impute.impute(df.repartition(3), "id", ["x", "y", "none"], copies=5, skewed=["y"]).toPandas()
    assert np.allclose(again.pivot(index="id", columns="copy", values="y"), wide, rtol=1e-5)


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, x double")
    assert impute.impute(df, "id", ["x"], copies=2).count() == 0


def test_pooled_limits():
    got = impute.pool([0.4, 0.6, 0.5], [0.2, 0.2, 0.2], 1000)
    between = np.var([0.4, 0.6, 0.5], ddof=1) * 4 / 3
    assert got["estimate"] == pytest.approx(0.5)
    assert got["std_error"] == pytest.approx(math.sqrt(0.04 + between))
    assert got["missing_share"] == pytest.approx(between / (0.04 + between))
    assert f_sf(((got["ci_high"] - 0.5) / got["std_error"]) ** 2, 1, got["df"]) == pytest.approx(0.05, abs=1e-9)
    assert impute.t_quantile(10) == pytest.approx(2.228139, abs=1e-5)
    assert impute.pool([0.5] * 3, [0.2] * 3, 10_000)["ci_high"] == pytest.approx(0.5 + 1.96 * 0.2, abs=1e-3)


def test_effect_with_missing_covariates(spark):
    # Treated rows are sicker; among them severity is often missing, so complete rows are few.
    rng = np.random.default_rng(3)
    n = 6000
    severity = rng.normal(size=n)
    treated = (rng.random(n) < 1 / (1 + np.exp(-severity))).astype(float)
    died = (rng.random(n) < 1 / (1 + np.exp(1 - 0.7 * treated - severity))).astype(float)
    proxy = severity + rng.normal(scale=0.5, size=n)
    shown = np.where(rng.random(n) < 0.2 + 0.3 * treated, np.nan, severity)
    df = _frame(spark, {"id": np.arange(n), "died": died, "treated": treated, "severity": shown, "proxy": proxy})
    row = imputed_effects(df, ["died"], "treated", ["severity"], ["proxy"], key="id").first()
    assert row["n_stays"] == n and row["n_complete"] == int((~np.isnan(shown)).sum())
    assert math.log(row["odds_ratio"]) == pytest.approx(0.7, abs=0.2)
    assert row["ci_low"] < math.exp(0.7) < row["ci_high"] and 0 < row["missing_share"] < 0.6


def test_rows_that_stay_incomplete_give_no_pooled_effect(spark):
    i = np.arange(200)
    df = _frame(spark, {"id": i, "died": (i % 3 == 0) * 1.0, "treated": i % 2 * 1.0, "severity": np.full(200, np.nan)})
    row = imputed_effects(df, ["died"], "treated", ["severity"], key="id").first()
    assert (row["odds_ratio"], row["n_stays"], row["n_complete"]) == (None, 200, 0)
