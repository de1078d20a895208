"""Models with categorical terms against direct numpy fits."""

import math

import numpy as np
import pytest

from tests.test_models import _logit_numpy
from vitalspark.operators.factors import factor_model

SCHEMA = "y int, x double, unit string, sex string"


def test_levels_and_joint_tests_match_numpy(spark):
    draw = np.random.default_rng(6)
    unit, sex, x = draw.choice(["b", "a", "É"], 600), draw.choice(["m", "f"], 600), draw.normal(size=600)
    y = (draw.random(600) < 1 / (1 + np.exp(0.5 - x + (unit == "b") * 0.8))).astype(int)
    rows = [*zip(y.tolist(), x.tolist(), unit.tolist(), sex.tolist()), (1, None, "a", "m"), (1, 0.5, None, "m"), (None, 0.5, "c", "m")]
    found = {(r.variable, r.level): r for r in factor_model(spark.createDataFrame(rows, SCHEMA), "y", ["x"], ["unit", "sex"]).collect()}
    full = np.column_stack([x, unit == "b", unit == "É", sex == "m"]).astype(float)
    beta, cov, ll = _logit_numpy(full, y)
    assert set(found) == {("x", None), ("unit", "a"), ("unit", "b"), ("unit", "É"), ("sex", "f"), ("sex", "m")}
    for i, key in enumerate([("x", None), ("unit", "b"), ("unit", "É"), ("sex", "m")], 1):
        assert found[key].estimate == pytest.approx(beta[i], abs=1e-6)
        assert found[key].std_error == pytest.approx(math.sqrt(cov[i, i]), rel=1e-5)
    base = found["unit", "a"]
    assert (base.estimate, base.odds_ratio, base.std_error, base.ci_low) == (0, 1, None, None)
    assert (base.n, base.events) == ((unit == "a").sum(), y[unit == "a"].sum())
    for name, kept in (("x", [1, 2, 3]), ("unit", [0, 3]), ("sex", [0, 1, 2])):
        row = next(r for (v, _), r in found.items() if v == name)
        assert row.df == 4 - len(kept)
        assert row.lr_test == pytest.approx(2 * (ll - _logit_numpy(full[:, kept], y)[2]), abs=1e-5)


def test_one_level_has_nothing_to_test_and_a_level_without_events_has_no_fit(spark):
    rows = [(i % 3 == 0, i * 7 % 10 / 1.0, "a", "mf"[i % 2]) for i in range(60)]
    table = lambda more: spark.createDataFrame([(int(y), x, u, s) for y, x, u, s in rows + more], SCHEMA)
    one = {r.variable: r for r in factor_model(table([]), "y", ["x"], ["unit"]).collect()}
    assert (one["unit"].df, one["unit"].lr_test, one["unit"].p_value, one["unit"].estimate) == (0, 0, None, 0)
    assert one["x"].p_value is not None
    apart = factor_model(table([(0, 1.0 * i, "b", "m") for i in range(9)]), "y", ["x"], ["unit"]).collect()
    assert [(r.n, r.events, r.df) for r in apart] == [(69, 20, 1), (60, 20, 1), (9, 0, 1)]
    assert all(r[4:9] == (None,) * 5 and r.lr_test is None and r.p_value is None for r in apart)
    assert factor_model(table([]).limit(0), "y", ["x"], ["unit"]).count() == 1
