"""Fits against independent numpy computations on seeded data with planted effects."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalspark.operators import compare, models, smooth, survival


def _logit_numpy(x, y):
    xd = np.column_stack([np.ones(len(y)), x])
    b = np.zeros(xd.shape[1])
    for _ in range(100):
        mu = 1 / (1 + np.exp(-xd @ b))
        g = xd.T @ (y - mu)
        h = (xd * (mu * (1 - mu))[:, None]).T @ xd
        step = np.linalg.solve(h, g)
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    mu = 1 / (1 + np.exp(-xd @ b))
    h = (xd * (mu * (1 - mu))[:, None]).T @ xd
    ll = float(np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu)))
    return b, np.linalg.inv(h), ll


def _loglik(xd, y, b):
    eta = xd @ b
    return float(np.sum(y * eta - np.logaddexp(0, eta)))


def _profile_numpy(x, y, j, side, ll_max, bhat, se):
    # Centring the terms leaves every slope's profile unchanged; only the
    # intercept moves, by the slopes times the means.
    means = x.mean(axis=0)
    xd = np.column_stack([np.ones(len(y)), x - means])
    bhat = bhat.copy()
    bhat[0] = bhat[0] + float(bhat[1:] @ means)

    keep = [k for k in range(xd.shape[1]) if k != j]
    warm = {"b": bhat[keep].copy()}

    def prof(c):
        b = warm["b"].copy()
        for _ in range(200):
            eta = xd[:, keep] @ b + xd[:, j] * c
            mu = 1 / (1 + np.exp(-eta))
            g = xd[:, keep].T @ (y - mu)
            h = (xd[:, keep] * (mu * (1 - mu))[:, None]).T @ xd[:, keep]
            step = np.linalg.lstsq(h, g, rcond=None)[0]
            full = np.zeros(xd.shape[1])
            full[keep], full[j] = b, c
            base = _loglik(xd, y, full)
            t = 1.0
            while t > 1e-8:
                full[keep] = b + t * step
                if _loglik(xd, y, full) >= base - 1e-12:
                    break
                t /= 2
            b = b + t * step
            if np.max(np.abs(t * step)) < 1e-12:
                break
        warm["b"] = b
        full = np.zeros(xd.shape[1])
        full[keep] = b
        full[j] = c
        return _loglik(xd, y, full)

    target = ll_max - models.CHI2_95 / 2
    lo, hi = bhat[j], bhat[j] + side * 6 * se
    for _ in range(200):
        mid = (lo + hi) / 2
        if prof(mid) > target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


@pytest.fixture(scope="module")
def seeded(spark):
    rng = np.random.default_rng(7)
    n = 400
    x1 = rng.normal(7.3, 0.1, n)  # nearly constant, like pH
    x2 = rng.integers(0, 2, n).astype(float)
    x3 = rng.normal(0, 2, n)
    eta = -40 + 5.5 * x1 + 0.8 * x2 - 0.3 * x3
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float)
    rows = [(float(a), float(b), float(c), float(d)) for a, b, c, d in zip(x1, x2, x3, y)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double")
    return df, np.column_stack([x1, x2, x3]), y


def test_logistic_matches_numpy(seeded):
    df, x, y = seeded
    design = models.long_design(df, [("m", F.col("y"), [F.col("x1"), F.col("x2"), F.col("x3")])])
    fit = models.fit_logistic(design, ["x1", "x2", "x3"])["m"]
    b, cov, ll = _logit_numpy(x, y)
    assert fit.ok
    assert np.allclose(fit.beta, b, rtol=1e-6, atol=1e-6)
    assert np.allclose(fit.se(), np.sqrt(np.diag(cov)), rtol=1e-6)
    assert math.isclose(fit.loglik, ll, rel_tol=1e-9)


def test_profile_limits_match_numpy(seeded):
    df, x, y = seeded
    design = models.long_design(df, [("m", F.col("y"), [F.col("x1"), F.col("x2"), F.col("x3")])])
    fits = models.fit_logistic(design, ["x1", "x2", "x3"])
    limits = models.profile_limits(fits, ["x1", "x2", "x3"], which=[1, 2, 3])
    b, cov, ll = _logit_numpy(x, y)
    for j in (1, 2, 3):
        lo, hi = limits[("m", j)]
        se = math.sqrt(cov[j, j])
        assert math.isclose(lo, _profile_numpy(x, y, j, -1, ll, b, se), rel_tol=1e-5, abs_tol=1e-6)
        assert math.isclose(hi, _profile_numpy(x, y, j, 1, ll, b, se), rel_tol=1e-5, abs_tol=1e-6)


def test_bracketed_limits(seeded, spark):
    df, *_ = seeded
    terms, root = ["x1", "x2", "x3"], math.sqrt(models.CHI2_95)
    fits = models.fit_logistic(models.long_design(df, [("m", F.col("y"), [F.col(t) for t in terms])]), terms)
    by_newton = models.profile_limits(fits, terms, which=[1, 2, 3])
    searches = dict(enumerate(("m", j, side) for j in (1, 2, 3) for side in (-1, 1)))
    design, sd = fits["m"].extra["design"], fits["m"].extra["scale"][1]
    found = models._bracketed_limits(design, 3, fits, searches, root, True)
    for n, (_, j, side) in searches.items():
        assert found[n] / sd[j - 1] == pytest.approx(by_newton["m", j][side > 0], rel=1e-5)
    assert set(models._bracketed_limits(design, 3, fits, searches, root, True, max_iter=2).values()) == {None}

    # All events lie above all others: further out the likelihood only grows.
    apart = spark.createDataFrame([("m", float(i > 9), (i - 9.5) / 6) for i in range(20)], "_g string, _y double, z0 double")
    fit = models.Fit("m", ["(intercept)", "x"], loglik=-3.0, converged=True)
    fit.extra.update(beta_z=np.array([0.0, 2.0]), cov_z=np.eye(2))
    assert models._bracketed_limits(apart, 1, {"m": fit}, {0: ("m", 1, 1)}, root, True) == {0: math.inf}


def test_logistic_on_one_binary_term_equals_odds_ratio(spark):
    rows = [(1.0, 1.0)] * 20 + [(1.0, 0.0)] * 80 + [(0.0, 1.0)] * 10 + [(0.0, 0.0)] * 90
    df = spark.createDataFrame(rows, "x double, y double")
    fit = models.fit_logistic(models.long_design(df, [("m", F.col("y"), [F.col("x")])]), ["x"])["m"]
    assert math.isclose(math.exp(fit.beta[1]), 2.25, rel_tol=1e-9)
    assert math.isclose(fit.se()[1], math.sqrt(1 / 20 + 1 / 80 + 1 / 10 + 1 / 90), rel_tol=1e-8)


def test_separation_gives_no_estimates(spark):
    rows = [(float(i), 1.0 if i > 5 else 0.0) for i in range(12)]
    df = spark.createDataFrame(rows, "x double, y double")
    fit = models.fit_logistic(models.long_design(df, [("m", F.col("y"), [F.col("x")])]), ["x"])["m"]
    assert not fit.ok and fit.beta is None


def _efron_numpy(t, d, x, b):
    eta = x @ b
    r = np.exp(eta)
    ll = 0.0
    for tt in np.unique(t[d == 1]):
        ev = (t == tt) & (d == 1)
        risk = t >= tt
        k = ev.sum()
        ll += eta[ev].sum()
        for l in range(k):
            ll -= math.log(r[risk].sum() - l / k * r[ev].sum())
    return ll


def test_one_empty_cell_gives_no_estimates(spark):
    rows = [(1.0, 0)] * 25 + [(0.0, 1)] * 30 + [(0.0, 0)] * 70
    df = spark.createDataFrame(rows, "x double, y int")
    fit = models.fit_logistic(models.long_design(df, [("m", F.col("y"), [F.col("x")])]), ["x"])["m"]
    assert not fit.converged and fit.beta is None


def test_cox_matches_numpy_efron(spark):
    rng = np.random.default_rng(11)
    n = 150
    x = rng.normal(size=(n, 2))
    t = np.ceil(rng.exponential(1 / np.exp(0.7 * x[:, 0] - 0.4 * x[:, 1])) * 5) / 5  # heavy ties
    d = (rng.random(n) < 0.7).astype(int)
    df = spark.createDataFrame([(float(a), int(b), float(c), float(e)) for a, b, c, e in zip(t, d, x[:, 0], x[:, 1])],
                               "t double, d int, x1 double, x2 double")
    fit = survival.cox_regression(df, "t", "d", ["x1", "x2"])
    assert fit.ok
    ll_hat = _efron_numpy(t, d, x, fit.beta)
    assert math.isclose(fit.loglik, ll_hat, rel_tol=1e-8)
    eps = 1e-4
    for k in range(2):
        for sgn in (-1, 1):
            b = fit.beta.copy()
            b[k] += sgn * eps
            assert _efron_numpy(t, d, x, b) <= ll_hat + 1e-9
    assert math.isclose(fit.extra["lr_test"], 2 * (ll_hat - _efron_numpy(t, d, x, np.zeros(2))), rel_tol=1e-6)


def test_concordance_matches_pairs(spark):
    rng = np.random.default_rng(5)
    n = 120
    t = rng.integers(1, 15, n).astype(float)
    d = rng.integers(0, 2, n)
    s = rng.integers(0, 10, n).astype(float)
    conc = disc = tied = 0
    for i in range(n):
        for j in range(n):
            if d[i] != 1:
                continue
            if t[i] < t[j] or (t[i] == t[j] and d[j] == 0):
                if s[i] > s[j]:
                    conc += 1
                elif s[i] < s[j]:
                    disc += 1
                else:
                    tied += 1
    df = spark.createDataFrame([(float(a), int(b), float(c)) for a, b, c in zip(t, d, s)],
                               "t double, d int, s double")
    r = survival.concordance(df, "t", "d", "s").first()
    assert (r["concordant"], r["discordant"], r["tied_score"]) == (conc, disc, tied)
    assert math.isclose(r["concordance"], (conc + tied / 2) / (conc + disc + tied))


def test_truncated_negbin_recovers_planted_effects(spark):
    rng = np.random.default_rng(3)
    n = 3000
    x = rng.normal(size=n)
    mu = np.exp(1.5 + 0.4 * x)
    k = 2.0
    ys, xs = [], []
    while len(ys) < n:
        lam = rng.gamma(k, mu / k)
        y = rng.poisson(lam)
        keep = y >= 1
        ys += list(y[keep])
        xs += list(x[keep])
    rows = [(float(a), float(b)) for a, b in zip(ys[:n], xs[:n])]
    df = spark.createDataFrame(rows, "y double, x double")
    fit = models.fit_truncated_negbin(models.long_design(df, [("m", F.col("y"), [F.col("x")])]), ["x"])["m"]
    assert fit.ok
    b0, b1, logk = fit.beta
    se = fit.se()
    assert abs(b1 - 0.4) < 4 * se[1]
    assert abs(b0 - 1.5) < 4 * se[0]
    assert abs(logk - math.log(k)) < 4 * se[2]


def _loess_numpy(x, y, points=80, span=0.75):
    grid = np.linspace(x.min(), x.max(), points)
    fits = []
    for g in grid:
        d = np.abs(x - g)
        h = np.sort(d)[int(span * len(x)) - 1]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0)
        terms = np.column_stack([np.ones(len(x)), x - g, (x - g) ** 2])
        inverse = np.linalg.inv(terms.T @ (terms * w[:, None]))
        c = (inverse @ (terms * w[:, None]).T)[0]
        fits.append((c @ y, inverse[0, 0], np.sqrt(c @ c)))
    fit, own, spread = np.array(fits).T
    s = np.sqrt(np.sum((y - np.interp(x, grid, fit)) ** 2) / (len(x) - np.interp(x, grid, own).sum()))
    return grid, fit, 1.959964 * s * spread


@pytest.mark.parametrize("rows,places", [(40, 3), (3000, 3), (3000, 0)])
def test_loess_curve_matches_direct_fits(spark, rows, places):
    rng = np.random.default_rng(rows)
    x = np.round(rng.gamma(3, 40, rows), places)  # without decimals many values repeat
    y = np.sin(x / 60) + rng.normal(0, 0.2, rows)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = np.array([tuple(r) for r in smooth.loess_curve(df, "x", "y").orderBy("point").collect()])
    grid, fit, half = _loess_numpy(x, y)
    assert np.allclose(got[:, 1], grid)
    assert np.allclose(got[:, 2], fit, atol=1e-7)
    assert np.allclose(got[:, 3:], np.column_stack([fit - half, fit + half]), atol=1e-6)


def test_loess_curve_of_a_line_and_without_a_shape(spark):
    line = spark.createDataFrame([(float(i), 2.0 * i + 1) for i in range(30)], "x double, y double")
    for _, x, fit, low, high in smooth.loess_curve(line, "x", "y").collect():
        assert fit == pytest.approx(2 * x + 1) and high - low < 1e-6
    for rows in ([], [(1.0, 2.0)] * 5, [(1.0, None), (2.0, 1.0), (3.0, 1.0), (4.0, 1.0), (5.0, 2.0)]):
        curve = smooth.loess_curve(spark.createDataFrame(rows, "x double, y double"), "x", "y").collect()
        assert len(curve) == 80 and all(r["ci_low"] is None for r in curve)


def test_weighted_risks_and_balance(spark):
    rows = [(1, 2.0, 1, 5.0), (1, 1.0, 0, 7.0), (0, 1.0, 0, 1.0), (0, 3.0, 1, 3.0), (0, 4.0, 0, 2.0)]
    df = spark.createDataFrame(rows, "arm int, w double, died int, score double")
    r = compare.weighted_risks(df, "arm", "w", ["died"]).first()
    a, b = 2 / 3, 3 / 8
    error = math.sqrt((4 * (1 - a) ** 2 + a ** 2) / 9 + (b ** 2 + 9 * (1 - b) ** 2 + 16 * b ** 2) / 64)
    assert [r["n_used"], r["risk_treated"], r["risk_control"], r["std_error"], r["ess_treated"], r["ess_control"]] == \
        pytest.approx([5, a, b, error, 9 / 5, 64 / 26])
    smd = compare.covariate_balance(df, "arm", "w", ["score"]).first()
    scale = math.sqrt((2 + 1) / 2)
    assert (smd["smd_before"], smd["smd_after"]) == pytest.approx((4 / scale, (17 / 3 - 18 / 8) / scale))
    one_arm = compare.weighted_risks(df.where("arm = 1"), "arm", "w", ["died"]).first()
    assert (one_arm["n_used"], one_arm["risk_treated"], one_arm["std_error"]) == (2, None, None)


@pytest.mark.parametrize("days", [1, 3, 400])
def test_cox_sums_with_times_that_span_partitions(spark, days):
    draw = np.random.default_rng(days)
    rows = [(float(draw.integers(days)), int(draw.random() < 0.4), *draw.normal(size=2).tolist()) for _ in range(300)]
    z = spark.createDataFrame(rows, "time double, _y int, z0 double, z1 double")
    z = (z.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(7, "time", "row")
         .sortWithinPartitions(F.desc("time")).drop("row"))
    beta, h = np.array([0.4, -0.3]), 1e-4
    ll, grad, info = survival._cox_sums(z, 2, beta)
    t, d, *x = map(np.array, zip(*rows))
    at = lambda *move: _efron_numpy(t, d, np.column_stack(x), beta + np.array(move))
    assert ll == pytest.approx(at(0, 0))
    assert grad == pytest.approx([(at(h, 0) - at(-h, 0)) / (2 * h), (at(0, h) - at(0, -h)) / (2 * h)], abs=1e-4)
    assert info[0, 1] == pytest.approx((at(h, -h) + at(-h, h) - at(h, h) - at(-h, -h)) / (4 * h * h), abs=1e-3)
    assert info[0, 0] == pytest.approx((2 * ll - at(h, 0) - at(-h, 0)) / (h * h), abs=1e-3)


def test_cox_without_events_in_one_arm_has_no_estimates(spark):
    rows = [(float(i % 17 + 1), int(i % 3 == 0 and i % 2 == 0), i % 2, i * 7 % 11) for i in range(200)]
    fit = survival.cox_regression(spark.createDataFrame(rows, "t double, d int, arm int, x int"), "t", "d", ["arm", "x"])
    assert not fit.ok and fit.n == 200 and fit.beta is None
    assert all(r["estimate"] is None for r in survival.cox_rows(fit))


def test_cox_steps_shuffle_nothing(spark, monkeypatch):
    plans = []
    own = survival._cox_sums

    def seen(z, p, beta):
        plans.append(z.mapInPandas(lambda batches: batches, z.schema)._jdf.queryExecution().executedPlan().toString())
        return own(z, p, beta)

    monkeypatch.setattr(survival, "_cox_sums", seen)
    rows = [(float(i % 17 + 1), int(i % 3 == 0), i % 2) for i in range(100)]
    assert survival.cox_regression(spark.createDataFrame(rows, "t double, d int, arm int"), "t", "d", ["arm"]).ok
    assert len(plans) > 2 and all("InMemoryTableScan" in p and "Exchange" not in p.split("InMemoryRelation")[0] for p in plans)
