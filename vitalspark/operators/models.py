"""Regression fits by Newton's method, one Spark aggregate per iteration.

The rows never leave the executors. Each iteration evaluates, for every
model in a batch, the log-likelihood, its gradient and its information
matrix as grouped sums; only those O(p^2) numbers reach the driver, which
solves the p x p Newton system. Batching matters: the three mortality
outcomes, the cutoff sweep and all 2p profile-limit searches each advance in
one shared scan.

Terms are standardised before fitting (pH is nearly collinear with the
intercept); estimates and covariances are mapped back exactly.

Design frames are long: ``_g`` names the model, ``_y`` is the response and
``x0 .. x{p-1}`` hold that model's terms, so models with different
predictors still share one aggregate.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.distributions import Z975, chi_square_sf, normal_two_sided

# Task functions of this module travel with their code, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHI2_95 = 3.841458820694124  # 0.95 quantile of chi-square with 1 df
MAX_ITER = 50
SEPARATION_ETA = 30.0
SMALL_STEP = 1e-4  # the largest last step of a converged fit, in standard deviations
FLAT_STEPS = 3     # larger steps on a flat likelihood before the data count as separated


@dataclass
class Fit:
    """A fitted model: estimates on the original scale and their covariance."""

    group: str
    terms: list[str]
    beta: np.ndarray | None = None
    cov: np.ndarray | None = None
    loglik: float | None = None
    n: int = 0
    converged: bool = False
    note: str = ""
    extra: dict = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return self.converged and self.beta is not None

    def se(self) -> np.ndarray | None:
        return None if self.cov is None else np.sqrt(np.maximum(np.diag(self.cov), 0.0))


def long_design(df: DataFrame, groups: Sequence[tuple[str, Column, Sequence[Column]]],
                extra: Sequence[str] = ()) -> DataFrame:
    """Stack one (response, terms) design per model into a long frame.

    ``groups`` holds (name, response, terms); rows with a missing response
    or term (NULL or NaN) are dropped per model.
    """
    parts = []
    for name, y, xs in groups:
        cols = [F.lit(name).alias("_g"), y.cast("double").alias("_y")] + \
               [x.cast("double").alias(f"x{i}") for i, x in enumerate(xs)] + [F.col(e) for e in extra]
        part = df.select(*cols)
        cond = F.col("_y").isNotNull() & ~F.isnan("_y")
        for i in range(len(xs)):
            cond = cond & F.col(f"x{i}").isNotNull() & ~F.isnan(f"x{i}")
        parts.append(part.where(cond))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _scales(design: DataFrame, p: int) -> dict[str, tuple[int, np.ndarray, np.ndarray, float]]:
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("_y").alias("ybar")]
    aggs += [F.avg(f"x{i}").alias(f"m{i}") for i in range(p)]
    aggs += [F.stddev_pop(f"x{i}").alias(f"s{i}") for i in range(p)]
    out = {}
    for r in design.groupBy("_g").agg(*aggs).collect():
        m = np.array([r[f"m{i}"] or 0.0 for i in range(p)])
        s = np.array([r[f"s{i}"] or 0.0 for i in range(p)])
        out[r["_g"]] = (int(r["n"]), m, s, float(r["ybar"] or 0.0))
    return out


def _standardize(design: DataFrame, p: int, scales: dict) -> DataFrame:
    """z = (x - mean) / sd per model, a constant column kept as 0."""
    numbers = {g: [*m.tolist(), *np.where(s > 0, s, 1.0).tolist()] for g, (_, m, s, _) in scales.items()}
    table = F.create_map(*[F.lit(v) for entry in numbers.items() for v in entry]).cast("map<string,array<double>>")
    own = table[F.col("_g")]  # a lookup stays short for any number of models
    cols = [F.col("_g"), F.col("_y"), *[((F.col(f"x{i}") - own[i]) / own[p + i]).alias(f"z{i}") for i in range(p)]]
    rest = [c for c in design.columns if c not in {"_g", "_y", *[f"x{i}" for i in range(p)]}]
    return design.select(*cols, *rest)


def _to_original(beta_z: np.ndarray, cov_z: np.ndarray | None, m: np.ndarray, s: np.ndarray,
                 intercept: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Map estimates on standardised terms back to the original terms (exact, linear)."""
    k = len(m)
    sd = np.where(s > 0, s, 1.0)
    if intercept:
        a = np.zeros((k + 1, k + 1))
        a[0, 0] = 1.0
        a[0, 1:] = -m / sd
        a[1:, 1:] = np.diag(1.0 / sd)
    else:
        a = np.diag(1.0 / sd)
    beta = a @ beta_z
    cov = None if cov_z is None else a @ cov_z @ a.T
    return beta, cov


def _sym_index(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def _eta_expr(sid_betas: dict[int, np.ndarray], p: int, intercept: bool) -> Column:
    expr = None
    for sid, b in sid_betas.items():
        lin = F.lit(float(b[0])) if intercept else F.lit(0.0)
        off = 1 if intercept else 0
        for i in range(p):
            lin = lin + F.lit(float(b[off + i])) * F.col(f"z{i}")
        expr = F.when(F.col("_sid") == sid, lin) if expr is None else expr.when(F.col("_sid") == sid, lin)
    return expr


def _explode_sids(z: DataFrame, sid_group: dict[int, str]) -> DataFrame:
    by_group: dict[str, list[int]] = {}
    for sid, g in sid_group.items():
        by_group.setdefault(g, []).append(sid)
    arr = None
    for g, sids in by_group.items():
        lits = F.array(*[F.lit(s) for s in sids])
        arr = F.when(F.col("_g") == g, lits) if arr is None else arr.when(F.col("_g") == g, lits)
    return z.withColumn("_sid", F.explode(arr))


def _totals(rows: DataFrame, partial: Callable) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per model: sums and maxima over all tasks of the numbers that ``partial`` yields as (g, i, v).

    The executors add them up, so what reaches the driver depends on the
    models alone and not on the number of partitions.
    """
    parts = rows.mapInPandas(partial, "g string, i int, v double").groupBy("g", "i").agg(F.sum("v"), F.max("v"))
    found: dict[str, list] = {}
    for g, i, total, top in parts.collect():
        found.setdefault(g, []).append((i, total, top))
    return {g: tuple(np.array(sorted(v), float).T[1:]) for g, v in found.items()}


def _logit_sums(z: DataFrame, p: int, sid_betas: dict[int, np.ndarray], sid_group: dict[int, str],
                intercept: bool = True) -> dict[int, tuple[float, np.ndarray, np.ndarray, float]]:
    """For each search id: log-likelihood, gradient, information and max |eta|.

    One pass over the partitions: each task turns its Arrow batches into
    numpy blocks and returns partial sums per search id.
    """
    cols = ["_g", "_y"] + [f"z{i}" for i in range(p)]
    groups = {int(k): v for k, v in sid_group.items()}
    betas = {int(k): np.asarray(v, float) for k, v in sid_betas.items()}

    def part(batches):
        import numpy as np
        import pandas as pd
        acc = {}
        for pdf in batches:
            x = pdf[cols[2:]].to_numpy(dtype=float)
            if intercept:
                x = np.column_stack([np.ones(len(pdf)), x])
            y = pdf["_y"].to_numpy(dtype=float)
            g = pdf["_g"].to_numpy()
            for sid, b in betas.items():
                m = g == groups[sid]
                if not m.any():
                    continue
                xs, ys = x[m], y[m]
                eta = xs @ b
                mu = 1.0 / (1.0 + np.exp(-eta))
                ll = float(np.sum(ys * eta - np.logaddexp(0.0, eta)))
                grad = xs.T @ (ys - mu)
                info = (xs * (mu * (1.0 - mu))[:, None]).T @ xs
                prev = acc.get(sid)
                top = float(np.max(np.abs(eta)))
                if prev is None:
                    acc[sid] = [ll, grad, info, top]
                else:
                    prev[0] += ll
                    prev[1] = prev[1] + grad
                    prev[2] = prev[2] + info
                    prev[3] = max(prev[3], top)
        for sid, (ll, grad, info, top) in acc.items():
            values = np.concatenate(([ll], grad, info.ravel(), [top]))
            yield pd.DataFrame({"g": str(sid), "i": np.arange(len(values)), "v": values})

    q = p + (1 if intercept else 0)
    return {int(sid): (float(s[0]), s[1:q + 1], s[q + 1:-1].reshape(q, q), float(top[-1]))
            for sid, (s, top) in _totals(z.select(*cols), part).items()}


def _solve(h: np.ndarray, g: np.ndarray) -> np.ndarray | None:
    try:
        if not np.all(np.isfinite(h)) or np.linalg.cond(h) > 1e12:
            return None
        return np.linalg.solve(h, g)
    except np.linalg.LinAlgError:
        return None


def fit_logistic(design: DataFrame, terms: Sequence[str], intercept: bool = True,
                 max_iter: int = MAX_ITER, tol: float = 1e-10) -> dict[str, Fit]:
    """Unpenalised maximum-likelihood logistic fits, one per model of a long design.

    Step halving guards against a falling likelihood. A fit that does not
    converge, has a singular information matrix, or separates (fitted
    probabilities numerically 0 or 1) is returned with ``converged=False``
    and no estimates.
    """
    p = len(terms)
    names = (["(intercept)"] if intercept else []) + list(terms)
    scales = _scales(design, p)
    z = _standardize(design, p, scales).persist()
    groups = sorted(scales)
    sid_group = {i: g for i, g in enumerate(groups)}
    q = p + (1 if intercept else 0)
    beta = {}
    for i, g in sid_group.items():
        b = np.zeros(q)
        ybar = scales[g][3]
        if intercept and 0 < ybar < 1:
            b[0] = math.log(ybar / (1 - ybar))
        beta[i] = b
    prev = {i: None for i in sid_group}
    prev_ll = {i: -math.inf for i in sid_group}
    done: dict[int, tuple] = {}
    halvings = {i: 0 for i in sid_group}
    flat = {i: 0 for i in sid_group}
    for _ in range(max_iter * 2):
        active = {i: beta[i] for i in sid_group if i not in done}
        if not active:
            break
        stats = _logit_sums(z, p, active, {i: sid_group[i] for i in active}, intercept)
        for i, (ll, g, h, maxeta) in stats.items():
            if prev[i] is not None and ll < prev_ll[i] - 1e-9 * (abs(prev_ll[i]) + 1):
                halvings[i] += 1
                if halvings[i] > 30:
                    done[i] = ("stalled", None, None, ll, maxeta)
                    continue
                beta[i] = (beta[i] + prev[i]) / 2.0
                continue
            halvings[i] = 0
            step = _solve(h, g)
            if step is None:
                done[i] = ("singular", None, None, ll, maxeta)
                continue
            if prev[i] is not None and abs(ll - prev_ll[i]) < tol * (abs(ll) + 0.1):
                if np.max(np.abs(step)) < SMALL_STEP:
                    done[i] = ("ok", beta[i].copy(), h, ll, maxeta)
                    continue
                # With separated data the likelihood is flat while an estimate runs away.
                flat[i] += 1
                if flat[i] > FLAT_STEPS:
                    done[i] = ("separation", None, None, ll, maxeta)
                    continue
            prev[i], prev_ll[i] = beta[i].copy(), ll
            beta[i] = beta[i] + step
    fits = {}
    for i, g in sid_group.items():
        n, m, s, _ = scales[g]
        fit = Fit(group=g, terms=names, n=n)
        if i not in done:
            fit.note = "no convergence"
        else:
            status, b, h, ll, maxeta = done[i]
            fit.loglik = ll
            if status != "ok":
                fit.note = status
            elif maxeta > SEPARATION_ETA:
                fit.note = "separation"
            elif np.any(s <= 0):
                fit.note = "constant term"
            else:
                try:
                    cov_z = np.linalg.inv(h)
                except np.linalg.LinAlgError:
                    cov_z = None
                if cov_z is None or not np.all(np.isfinite(cov_z)):
                    fit.note = "singular"
                else:
                    fit.beta, fit.cov = _to_original(b, cov_z, m, s, intercept)
                    fit.converged = True
                    fit.extra["beta_z"] = b
                    fit.extra["cov_z"] = cov_z
                    fit.extra["scale"] = (m, s)
        fit.extra["design"] = z
        fits[g] = fit
    return fits


def profile_limits(fits: dict, terms: Sequence[str], which: Sequence[int] | None = None,
                   level_chi2: float = CHI2_95, intercept: bool = True, max_iter: int = 40,
                   tol: float = 1e-8) -> dict[tuple[str, int], tuple[float | None, float | None]]:
    """Profile-likelihood limits for logistic coefficients.

    For each coefficient j, solves ll(beta) = ll_max - chi2 / 2 together with
    d ll / d beta_k = 0 for every other k (the other coefficients refitted),
    once on each side, by Newton's method on that p-dimensional system.
    All searches of all models advance in one aggregate per step. Those that
    Newton's method leaves open go on between brackets. A limit that does not
    exist (the likelihood never falls that far) is infinite; one that was not
    found is None.
    """
    designs = [f.extra["design"] for f in fits.values() if "design" in f.extra]
    if not designs:
        return {}
    z = designs[0]
    p = len(terms)
    q = p + (1 if intercept else 0)
    cols = list(which) if which is not None else list(range(q))
    searches: dict[int, tuple[str, int, int]] = {}
    state: dict[int, np.ndarray] = {}
    target: dict[int, float] = {}
    sid = 0
    for g, fit in fits.items():
        if not fit.ok:
            continue
        bz, cz = fit.extra["beta_z"], fit.extra["cov_z"]
        for j in cols:
            for d in (-1, 1):
                searches[sid] = (g, j, d)
                step = d * math.sqrt(level_chi2) * cz[:, j] / math.sqrt(cz[j, j])
                state[sid] = bz + step
                target[sid] = fit.loglik - level_chi2 / 2.0
                sid += 1
    result: dict[int, float | None] = {}
    for _ in range(max_iter):
        active = {s: state[s] for s in searches if s not in result}
        if not active:
            break
        stats = _logit_sums(z, p, active, {s: searches[s][0] for s in active}, intercept)
        for s, (ll, g, h, _) in stats.items():
            _, j, d = searches[s]
            others = [k for k in range(q) if k != j]
            fvec = np.concatenate([[ll - target[s]], g[others]])
            if abs(fvec[0]) < tol * (abs(target[s]) + 1) and np.max(np.abs(fvec[1:]), initial=0) < 1e-6:
                result[s] = float(state[s][j])
                continue
            jac = np.vstack([g[None, :], -h[others, :]])
            try:
                delta = np.linalg.solve(jac, -fvec)
            except np.linalg.LinAlgError:
                result[s] = None
                continue
            fit_bz = fits[searches[s][0]].extra["beta_z"]
            new = state[s] + delta
            # Stay on the requested side of the estimate: halve the distance instead.
            if (new[j] - fit_bz[j]) * d <= 0:
                new = state[s].copy()
                new[j] = fit_bz[j] + 0.5 * (state[s][j] - fit_bz[j])
            if not np.all(np.isfinite(new)) or abs(new[j]) > 1e3:
                result[s] = None
                continue
            state[s] = new
    left = {s: x for s, x in searches.items() if result.get(s) is None}
    result |= _bracketed_limits(z, p, fits, left, math.sqrt(level_chi2), intercept)
    out: dict[tuple[str, int], list] = {}
    for s, (g, j, d) in searches.items():
        v = result.get(s)
        m, sd = fits[g].extra["scale"]
        if v is not None and intercept and j == 0:
            v = None  # the intercept's limit is not invariant to centring; not reported
        elif v is not None:
            k = j - (1 if intercept else 0)
            v = v / (sd[k] if sd[k] > 0 else 1.0)
        pair = out.setdefault((g, j), [None, None])
        pair[0 if d < 0 else 1] = v
    return {k: (v[0], v[1]) for k, v in out.items()}


FARTHEST = 60.0  # standard deviations of a term over which its effect can't grow any more


def _bracketed_limits(z: DataFrame, p: int, fits: dict[str, Fit], searches: dict[int, tuple[str, int, int]],
                      root: float, intercept: bool, max_iter: int = 150) -> dict[int, float | None]:
    """Limits of (model, term, side) searches, where the signed root deviance reaches ``root``.

    Each search holds its term at a value until the other coefficients are
    refitted, then widens or narrows its bracket. The root deviance is nearly
    linear in the value, so a bracket closes in a few steps.
    """
    at, low, high, found, last = {}, {}, {}, {}, {}
    for s, (g, j, side) in searches.items():
        b, c = fits[g].extra["beta_z"], fits[g].extra["cov_z"]
        low[s] = 0.0, 0.0  # distance from the estimate and root deviance there
        at[s] = b + side * root * c[:, j] / math.sqrt(c[j, j])
    for _ in range(max_iter):
        active = {s: b for s, b in at.items() if s not in found}
        if not active:
            break
        for s, (ll, grad, h, _) in _logit_sums(z, p, active, {s: searches[s][0] for s in active}, intercept).items():
            g, j, side = searches[s]
            others = np.delete(np.arange(len(at[s])), j)
            if s in last and not ll >= last[s][0] - 1e-9 * (abs(ll) + 1):
                at[s] = (at[s] + last[s][1]) / 2.0
                continue
            step = _solve(h[np.ix_(others, others)], grad[others])
            far = abs(at[s][j] - fits[g].extra["beta_z"][j])
            if step is None:
                # The others fit no better: the likelihood has become flat on its way out.
                found[s] = side * math.inf if far > 1 and fits[g].loglik - ll < root**2 / 2 else None
                continue
            if np.max(np.abs(step), initial=0) > 1e-7:
                last[s] = ll, at[s]
                at[s] = at[s].copy()
                at[s][others] += step
                continue
            last.pop(s, None)
            deviance = math.sqrt(max(0.0, 2 * (fits[g].loglik - ll)))
            if abs(deviance - root) < 1e-8:
                found[s] = float(at[s][j])
                continue
            (low if deviance < root else high)[s] = far, deviance
            if s not in high:
                if far > FARTHEST:
                    found[s] = side * math.inf
                    continue
                new = 2 * far
            else:
                (a, ra), (b, rb) = low[s], high[s]
                share = min(max((root - ra) / (rb - ra), 0.02), 0.98)
                new = a + (b - a) * share
                if b - a < 1e-10 * (1 + b):
                    found[s] = float(at[s][j])
                    continue
            at[s] = at[s].copy()
            at[s][j] = fits[g].extra["beta_z"][j] + side * new
    return {s: found.get(s) for s in searches}


def likelihood_without(fit: Fit, left_out: Mapping[str, Sequence[int]], max_iter: int = MAX_ITER,
                       tol: float = 1e-10) -> dict[str, float | None]:
    """Highest log-likelihood of a logistic fit's model without each set of its terms, on the same rows.

    Terms are counted as in ``fit.terms``. All searches share one scan for
    each Newton step. None if a search does not end.
    """
    z, p = fit.extra["design"], len(fit.terms) - 1
    names = dict(enumerate(left_out))
    free = {i: [k for k in range(p + 1) if k not in left_out[name]] for i, name in names.items()}
    beta = {i: np.where(np.isin(np.arange(p + 1), free[i]), fit.extra["beta_z"], 0.0) for i in names}
    best: dict[int, tuple[float, np.ndarray]] = {}
    found: dict[str, float | None] = {}
    for _ in range(max_iter * 2):
        active = {i: b for i, b in beta.items() if names[i] not in found}
        if not active:
            break
        for i, (ll, g, h, _) in _logit_sums(z, p, active, dict.fromkeys(active, fit.group)).items():
            if i in best and ll < best[i][0] - 1e-9 * (abs(ll) + 1):
                beta[i] = (beta[i] + best[i][1]) / 2.0
                continue
            if i in best and abs(ll - best[i][0]) < tol * (abs(ll) + 0.1):
                found[names[i]] = ll
                continue
            best[i] = ll, beta[i]
            step = _solve(h[np.ix_(free[i], free[i])], g[free[i]])
            if step is None:
                found[names[i]] = None
                continue
            beta[i] = beta[i].copy()
            beta[i][free[i]] += step
    return {name: found.get(name) for name in left_out}


def wald_rows(fit: Fit) -> list[dict]:
    """Per term: estimate, SE, z and two-sided normal p (all None when the fit failed)."""
    rows = []
    se = fit.se()
    for i, t in enumerate(fit.terms):
        if fit.ok:
            b, s = float(fit.beta[i]), float(se[i])
            zval = b / s if s > 0 else None
            rows.append({"term": t, "estimate": b, "std_error": s, "z": zval,
                         "p_value": normal_two_sided(zval) if zval is not None else None})
        else:
            rows.append({"term": t, "estimate": None, "std_error": None, "z": None, "p_value": None})
    return rows


# -- zero-truncated negative binomial ---------------------------------------------------

def _nb_block(y: np.ndarray, x: np.ndarray, theta: np.ndarray) -> tuple[float, np.ndarray]:
    """Log-likelihood and gradient of a zero-truncated NB over one block of rows.

    The gamma terms are finite sums over the integer counts, read from
    running sums up to the largest count of the block.
    """
    b, a = theta[:-1], theta[-1]
    k = float(np.exp(a))
    eta = x @ b
    mu = np.exp(eta)
    yi = y.astype(np.int64)
    top = int(yi.max()) if len(yi) else 0
    steps = np.arange(top, dtype=float)
    gam = np.concatenate([[0.0], np.cumsum(np.log(k + steps))])[yi]
    dgam = np.concatenate([[0.0], np.cumsum(1.0 / (k + steps))])[yi]
    lfact = np.concatenate([[0.0], np.cumsum(np.log(steps + 1.0))])[yi]
    log_km = np.log(k + mu)
    log_p0 = k * (np.log(k) - log_km)
    not_p0 = -np.expm1(log_p0)
    with np.errstate(divide="ignore", invalid="ignore"):
        odds0 = np.exp(log_p0) / not_p0
        ll = float(np.sum(gam - lfact + log_p0 + y * (eta - log_km) - np.log(not_p0)))
    d_eta = y - (k + y) * mu / (k + mu) - odds0 * k * mu / (k + mu)
    dlogp0 = np.log(k) + 1.0 - log_km - k / (k + mu)
    d_k = dgam + np.log(k) + 1.0 - log_km - (k + y) / (k + mu) + odds0 * dlogp0
    grad = np.concatenate([x.T @ d_eta, [float(np.sum(k * d_k))]])
    return ll, grad


def _nb_sums(z: DataFrame, p: int, thetas: dict[str, np.ndarray], h: float):
    """Per model: log-likelihood, gradient and finite-difference Hessian at its theta.

    One pass over the partitions; each task evaluates its rows at the point
    and at the 2P perturbed points and returns partial sums.
    """
    cols = ["_g", "_y"] + [f"z{i}" for i in range(p)]
    points = {g: np.asarray(t, float) for g, t in thetas.items()}
    block = _nb_block

    def part(batches):
        import numpy as np
        import pandas as pd
        acc = {}
        for pdf in batches:
            x = np.column_stack([np.ones(len(pdf)), pdf[cols[2:]].to_numpy(dtype=float)])
            y = pdf["_y"].to_numpy(dtype=float)
            g = pdf["_g"].to_numpy()
            for name, t in points.items():
                m = g == name
                if not m.any():
                    continue
                xs, ys = x[m], y[m]
                ll, grad = block(ys, xs, t)
                n = len(t)
                hess = np.zeros((n, n))
                for i in range(n):
                    e = np.zeros(n)
                    e[i] = h
                    hess[:, i] = (block(ys, xs, t + e)[1] - block(ys, xs, t - e)[1]) / (2 * h)
                prev = acc.get(name)
                if prev is None:
                    acc[name] = [ll, grad, hess]
                else:
                    prev[0] += ll
                    prev[1] = prev[1] + grad
                    prev[2] = prev[2] + hess
        for name, (ll, grad, hess) in acc.items():
            values = np.concatenate(([ll], grad, hess.ravel()))
            yield pd.DataFrame({"g": name, "i": np.arange(len(values)), "v": values})

    n = p + 2
    return {name: (float(s[0]) if math.isfinite(s[0]) else -math.inf, s[1:n + 1], s[n + 1:].reshape(n, n))
            for name, (s, _) in _totals(z.select(*cols), part).items()}


def _ascent_step(hess: np.ndarray, grad: np.ndarray) -> np.ndarray | None:
    """Newton step on -hess made positive definite (eigenvalues floored), so it always climbs."""
    if not np.all(np.isfinite(hess)) or not np.all(np.isfinite(grad)):
        return None
    w, v = np.linalg.eigh(-hess)
    top = np.max(np.abs(w))
    if top == 0:
        return None
    w = np.maximum(np.abs(w), 1e-8 * top)
    return v @ ((v.T @ grad) / w)


def fit_truncated_negbin(design: DataFrame, terms: Sequence[str], max_iter: int = MAX_ITER,
                         tol: float = 1e-10, h: float = 1e-5) -> dict[str, Fit]:
    """Zero-truncated negative binomial with log link and one dispersion per model.

    The response must be a whole number >= 1. The gamma terms of the
    likelihood are finite sums over the count, so no special function is
    needed. The gradient is analytic; the Hessian is the central difference
    of the gradient, all 2P + 1 evaluation points of all models in one
    aggregate. Estimates end with ``log_size`` (log k).
    """
    p = len(terms)
    names = ["(intercept)", *terms, "log_size"]
    scales = _scales(design, p)
    z = _standardize(design, p, scales).persist()
    stats0 = {r["_g"]: (r["m"], r["v"]) for r in
              design.groupBy("_g").agg(F.avg("_y").alias("m"), F.var_samp("_y").alias("v")).collect()}
    groups = sorted(scales)
    P = p + 2
    theta = {}
    for g in groups:
        m, v = stats0[g]
        v = v or 0.0
        k0 = m * m / (v - m) if v > m else 10.0
        t = np.zeros(P)
        t[0] = math.log(max(m - 0.5, 0.5))
        t[-1] = math.log(min(max(k0, 0.05), 1e3))
        theta[g] = t
    # Per model: the last accepted point, its Newton direction and the trial step length.
    acc: dict[str, tuple | None] = {g: None for g in groups}
    direction: dict[str, np.ndarray] = {}
    step_len = {g: 1.0 for g in groups}
    done: dict[str, tuple] = {}
    for _ in range(max_iter * 4):
        active = [g for g in groups if g not in done]
        if not active:
            break
        res = _nb_sums(z, p, {g: theta[g] for g in active}, h)
        for g in active:
            ll, grad, hess = res.get(g, (-math.inf, np.full(P, np.nan), np.full((P, P), np.nan)))
            hess = (hess + hess.T) / 2.0
            base = acc[g]
            if base is not None and not (math.isfinite(ll) and ll >= base[1] - 1e-9 * (abs(base[1]) + 1)):
                step_len[g] /= 2.0
                if step_len[g] < 1e-10:
                    done[g] = ("stalled", None, None, base[1])
                else:
                    theta[g] = base[0] + step_len[g] * direction[g]
                continue
            if base is None and not math.isfinite(ll):
                done[g] = ("bad start", None, None, ll)
                continue
            if base is not None and abs(ll - base[1]) < tol * (abs(ll) + 0.1):
                done[g] = ("ok", theta[g].copy(), hess, ll)
                continue
            acc[g] = (theta[g].copy(), ll)
            step = _ascent_step(hess, grad)
            if step is None:
                done[g] = ("singular", None, None, ll)
                continue
            direction[g] = np.clip(step, -5.0, 5.0)
            step_len[g] = 1.0
            theta[g] = theta[g] + direction[g]
    fits = {}
    for g in groups:
        n, m, s, _ = scales[g]
        fit = Fit(group=g, terms=names, n=n)
        st = done.get(g)
        if st is None or st[0] != "ok" or np.any(s <= 0):
            fit.note = "no convergence" if st is None else st[0]
        else:
            _, t, hess, ll = st
            try:
                cov_full = np.linalg.inv(-hess)
            except np.linalg.LinAlgError:
                cov_full = None
            if cov_full is None or not np.all(np.isfinite(cov_full)) or np.any(np.diag(cov_full) < 0):
                fit.note = "singular"
            else:
                b, cov_b = _to_original(t[:-1], cov_full[:-1, :-1], m, s, True)
                a = np.zeros((P, P))
                sd = np.where(s > 0, s, 1.0)
                a[0, 0] = 1.0
                a[0, 1:p + 1] = -m / sd
                a[1:p + 1, 1:p + 1] = np.diag(1.0 / sd)
                a[-1, -1] = 1.0
                fit.beta = np.concatenate([b, [t[-1]]])
                fit.cov = a @ cov_full @ a.T
                fit.loglik = ll
                fit.converged = True
        fits[g] = fit
    return fits


def ratio_rows(fit: Fit) -> list[dict]:
    """Per term: estimate, SE, exp(estimate), Wald 95% limits and p."""
    rows = []
    se = fit.se()
    for i, t in enumerate(fit.terms):
        if not fit.ok:
            rows.append({"term": t, "estimate": None, "std_error": None, "ratio": None,
                         "ci_low": None, "ci_high": None, "p_value": None})
            continue
        b, s = float(fit.beta[i]), float(se[i])
        rows.append({"term": t, "estimate": b, "std_error": s, "ratio": math.exp(b),
                     "ci_low": math.exp(b - Z975 * s), "ci_high": math.exp(b + Z975 * s),
                     "p_value": normal_two_sided(b / s) if s > 0 else None})
    return rows


def lr_p(stat: float | None, df: int) -> float | None:
    return chi_square_sf(stat, df) if stat is not None else None
