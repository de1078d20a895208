"""Survival analysis: Kaplan-Meier, risk tables, log-rank, Cox regression, concordance.

Risk sets are running sums over distinct times (``windows.running_sums``),
so no step sorts all rows in one task. Cox
iterations read rows that lie sorted by time and return only O(p^2) sums of
each partition to the driver.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.distributions import Z975, chi_square_p, normal_two_sided
from vitalspark.operators.models import FLAT_STEPS, SMALL_STEP, Fit, _scales, _solve, _standardize, _to_original
from vitalspark.operators.windows import running_sums

# Task functions of this module travel with their code, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _times(df: DataFrame, time: str, event: str, strata: str | None) -> DataFrame:
    keep = df.where(F.col(time).isNotNull() & ~F.isnan(F.col(time)))
    cols = [F.col(time).cast("double").alias("time"),
            F.coalesce(F.col(event), F.lit(0)).cast("int").alias("event")]
    if strata:
        cols.insert(0, F.col(strata).cast("string").alias("stratum"))
    return keep.select(*cols)


def kaplan_meier(df: DataFrame, time: str, event: str, strata: str | None = None) -> DataFrame:
    """Product-limit survival per stratum and distinct time, with Greenwood errors.

    Survival is exp(running sum of log(1 - d/n)), set to exactly 0 from the
    first time all at risk die. Log-scale 95% limits are capped at 1 and
    NULL once survival is 0.
    """
    t = _times(df, time, event, strata)
    g = ["stratum"] if strata else []
    counts = t.groupBy(*g, "time").agg(
        F.count(F.lit(1)).alias("n_at"), F.sum("event").alias("n_event"))
    runs = running_sums(counts, g, "time", ["n_at"])
    runs = runs.withColumn("n_risk", F.col("n_at_from"))
    d, n = F.col("n_event").cast("double"), F.col("n_risk").cast("double")
    terms = runs.withColumns({
        "_log": F.when(d < n, F.log1p(-d / n)).otherwise(F.lit(0.0)),
        "_zero": F.when((d >= n) & (d > 0), 1).otherwise(0),
        "_gw": F.when(d < n, d / (n * (n - d))).otherwise(F.lit(0.0)),
    })
    cum = running_sums(terms.select(*g, "time", "n_risk", "n_event", "n_at", "_log", "_zero", "_gw"),
                       g, "time", ["_log", "_zero", "_gw"])
    s = F.when(F.col("_zero_cum") > 0, F.lit(0.0)).otherwise(F.exp(F.col("_log_cum")))
    out = cum.withColumn("survival", s)
    se = F.when(F.col("survival") > 0, F.col("survival") * F.sqrt(F.col("_gw_cum")))
    out = out.withColumn("std_err", se)
    rel = F.sqrt(F.col("_gw_cum"))
    out = out.select(
        *([F.col("stratum")] if strata else []), "time",
        F.col("n_risk").cast("bigint"), F.col("n_event").cast("bigint"),
        (F.col("n_at") - F.col("n_event")).cast("bigint").alias("n_censor"),
        "survival", "std_err",
        F.when(F.col("survival") > 0, F.col("survival") * F.exp(-Z975 * rel)).alias("ci_low"),
        F.when(F.col("survival") > 0, F.least(F.lit(1.0), F.col("survival") * F.exp(Z975 * rel)))
        .alias("ci_high"))
    return out


def risk_table(df: DataFrame, time: str, strata: str, step: float = 10.0,
               levels: Sequence[str] | None = None) -> DataFrame:
    """Rows with time >= each tick 0, step, 2 step, ... up to the largest tick not above the maximum time.

    Rows are counted once per tick index floor(time / step), then summed
    from the top, so no row is repeated per tick.
    """
    t = df.where(F.col(time).isNotNull() & ~F.isnan(F.col(time))) \
        .select(F.col(strata).cast("string").alias("stratum"), F.col(time).cast("double").alias("time"))
    top = t.agg(F.max("time")).first()[0]
    if top is None:
        return t.sparkSession.createDataFrame([], "stratum string, tick int, n_risk bigint")
    k_max = int(math.floor(top / step))
    strata_levels = levels or [r[0] for r in t.select("stratum").distinct().collect()]
    counts = t.where(F.col("time") >= 0).groupBy(
        "stratum", F.least(F.floor(F.col("time") / step), F.lit(k_max)).cast("int").alias("k")) \
        .agg(F.count(F.lit(1)).alias("c"))
    grid = (t.sparkSession.range(0, k_max + 1).select(F.col("id").cast("int").alias("k"))
            .withColumn("stratum", F.explode(F.array(*[F.lit(s) for s in strata_levels]))))
    full = grid.join(counts, ["stratum", "k"], "left").fillna({"c": 0})
    runs = running_sums(full, ["stratum"], "k", ["c"])
    return runs.select("stratum", (F.col("k") * int(step)).cast("int").alias("tick"),
                       F.col("c_from").cast("bigint").alias("n_risk"))


def log_rank(df: DataFrame, time: str, event: str, strata: str, levels: Sequence[str],
             focus: str) -> DataFrame:
    """Two-group log-rank test: observed and expected events per group, the
    hypergeometric variance, and chi-square (for ``focus``) with its p."""
    t = _times(df, time, event, strata).where(F.col("stratum").isin(list(levels)))
    times = t.select("time").distinct()
    grid = times.withColumn("stratum", F.explode(F.array(*[F.lit(s) for s in levels])))
    counts = t.groupBy("stratum", "time").agg(F.count(F.lit(1)).alias("c"), F.sum("event").alias("d"))
    full = grid.join(counts, ["stratum", "time"], "left").fillna({"c": 0, "d": 0})
    runs = running_sums(full, ["stratum"], "time", ["c"]).select(
        "stratum", "time", "d", F.col("c_from").alias("n"))
    a, b = levels[0], levels[1]
    per_time = runs.groupBy("time").agg(
        *[F.max(F.when(F.col("stratum") == s, F.col(c))).alias(f"{c}_{i}")
          for i, s in enumerate((a, b)) for c in ("d", "n")])
    dt = F.col("d_0") + F.col("d_1")
    nt = (F.col("n_0") + F.col("n_1")).cast("double")
    v = F.when(nt > 1, dt * (nt - dt) * F.col("n_0") * F.col("n_1") / (nt * nt * (nt - 1))) \
        .otherwise(F.lit(0.0))
    sums = per_time.where(dt > 0).agg(
        F.sum("d_0").alias("o_0"), F.sum("d_1").alias("o_1"),
        F.sum(F.col("n_0") * dt / nt).alias("e_0"), F.sum(F.col("n_1") * dt / nt).alias("e_1"),
        F.sum(v).alias("var"))
    rows = sums.select(F.explode(F.array(
        F.struct(F.lit(a).alias("stratum"), F.col("o_0").alias("observed"), F.col("e_0").alias("expected")),
        F.struct(F.lit(b).alias("stratum"), F.col("o_1").alias("observed"), F.col("e_1").alias("expected")),
    )).alias("r"), "var", "o_0", "o_1", "e_0", "e_1")
    idx = 0 if focus == a else 1
    o, e = F.col(f"o_{idx}"), F.col(f"e_{idx}")
    chi = F.when(F.col("var") > 0, (o - e) * (o - e) / F.col("var"))
    out = rows.select("r.stratum", F.coalesce(F.col("r.observed"), F.lit(0)).cast("bigint").alias("observed"),
                      F.coalesce(F.col("r.expected"), F.lit(0.0)).alias("expected"),
                      F.col("var").alias("variance"), chi.alias("chi_square"))
    return out.withColumn("p_value", chi_square_p(F.col("chi_square"), F.lit(1)))


def _time_sums(pdf, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct times of sorted rows and the sums that Efron's likelihood needs of each.

    With r = exp(x'b) the columns are r, r x and r x x' (upper half) over all
    rows, the number of events, the same three over events, and x'b and x over
    events.
    """
    p = len(beta)
    x = pdf[[f"z{i}" for i in range(p)]].to_numpy(dtype=float)
    time, event = pdf["time"].to_numpy(dtype=float), (pdf["_y"].to_numpy(dtype=float) == 1)[:, None]
    eta = x @ beta
    rx = np.exp(eta)[:, None] * x
    i, j = np.triu_indices(p)
    risk = np.column_stack([np.exp(eta), rx, rx[:, i] * x[:, j]])
    rows = np.column_stack([risk, event, risk * event, eta[:, None] * event, x * event])
    starts = np.flatnonzero(np.append(True, time[1:] != time[:-1]))
    return time[starts], np.add.reduceat(rows, starts, axis=0)


def _sorted_sums(batches, beta: np.ndarray):
    """``_time_sums`` of one sorted partition as (edge, times, sums), each time whole.

    Its first and last time are edges: the partitions beside it may hold them too.
    """
    held, begun = None, False
    for pdf in batches:
        if pdf.empty:
            continue
        times, sums = _time_sums(pdf, beta)
        if held is not None and held[0][0] == times[0]:
            sums[0] += held[1][0]
        elif held is not None:
            times, sums = np.append(held[0], times), np.concatenate([held[1], sums])
        held, times, sums = (times[-1:], sums[-1:]), times[:-1], sums[:-1]
        if len(times) and not begun:
            begun = True
            yield True, times[:1], sums[:1]
            times, sums = times[1:], sums[1:]
        if len(times):
            yield False, times, sums
    if held is not None:
        yield True, *held


def _efron(later: np.ndarray, sums: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood, score and information of neighbouring times, latest first, as one vector.

    ``later`` holds the risk sums of all later times. Also gives them with the
    present times added. For d tied events the sums over j = 0..d-1 reduce to
    a few scalar sums, so a heavy tie costs O(d) numbers, not O(d p^2).
    """
    k = 1 + p + p * (p + 1) // 2
    run = later + np.cumsum(sums[:, :k], axis=0)
    tied = np.rint(sums[:, k]).astype(np.int64)
    i, j = np.triu_indices(p)
    ll, grad = sums[:, 2 * k + 1].sum(), sums[:, 2 * k + 2:].sum(axis=0)
    single = run[tied == 1]
    mean = single[:, 1:1 + p] / single[:, :1]
    ll -= np.log(single[:, 0]).sum()
    grad -= mean.sum(axis=0)
    info = (single[:, 1 + p:] / single[:, :1]).sum(axis=0) - (mean.T @ mean)[i, j]
    for at in np.flatnonzero(tied > 1):
        r, q = run[at], sums[at, k + 1:2 * k + 1]
        share = np.arange(tied[at]) / tied[at]
        left = r[0] - share * q[0]
        ll -= np.log(left).sum()
        grad -= r[1:1 + p] * (1 / left).sum() - q[1:1 + p] * (share / left).sum()
        rr, rq, qq = (np.outer(a, b) for a, b in ((r[1:1 + p],) * 2, (r[1:1 + p], q[1:1 + p]), (q[1:1 + p],) * 2))
        info += (r[1 + p:] * (1 / left).sum() - q[1 + p:] * (share / left).sum() - (
            rr * (1 / left**2).sum() - (rq + rq.T) * (share / left**2).sum() + qq * (share**2 / left**2).sum())[i, j])
    return np.concatenate([[ll], grad, info]), run[-1]


def _cox_sums(z: DataFrame, p: int, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Efron partial log-likelihood, score and information at ``beta``.

    ``z`` is dealt and sorted by time, so nothing is shuffled. The first pass
    gives the totals of each partition and the sums of its edge times; from
    them the driver knows what each partition's risk sets hold of later times,
    and finishes the edge times. The second pass finishes all times between.
    """
    def totals(batches):
        import pandas as pd
        inner = None
        for edge, times, sums in _sorted_sums(batches, beta):
            if edge:
                yield pd.DataFrame({"time": times, "edge": True, "sums": sums.tolist()})
            else:
                inner = (times[0], sums.sum(axis=0)) if inner is None else (inner[0], inner[1] + sums.sum(axis=0))
        if inner is not None:
            yield pd.DataFrame({"time": [inner[0]], "edge": False, "sums": [inner[1].tolist()]})

    places: dict[tuple[float, bool], np.ndarray] = {}
    for time, edge, sums in z.mapInPandas(totals, "time double, edge boolean, sums array<double>").collect():
        places[time, edge] = places.get((time, edge), 0) + np.array(sums)
    k = 1 + p + p * (p + 1) // 2
    total, later, offsets = np.zeros(k), np.zeros(k), {}
    for (time, edge), sums in sorted(places.items(), reverse=True):
        if edge:
            part, later = _efron(later, sums[None], p)
            total += part
        else:
            offsets[time] = later
            later = later + sums[:k]

    def between(batches):
        import pandas as pd
        risk, found = None, np.zeros(k)
        for edge, times, sums in _sorted_sums(batches, beta):
            if not edge:
                part, risk = _efron(offsets[times[0]] if risk is None else risk, sums, p)
                found += part
        yield pd.DataFrame({"sums": [found.tolist()]})

    if offsets:
        for row in z.mapInPandas(between, "sums array<double>").collect():
            total += np.array(row["sums"])
    info = np.zeros((p, p))
    info[np.triu_indices(p)] = total[1 + p:]
    return float(total[0]), total[1:1 + p], info + np.triu(info, 1).T


def cox_regression(df: DataFrame, time: str, event: str, terms: Sequence[str],
                   max_iter: int = 30, tol: float = 1e-10) -> Fit:
    """Cox proportional hazards with Efron's handling of tied event times.

    Complete rows only. The rows are dealt and sorted by time once; a row
    number keeps many rows of one time from meeting in one task. Each Newton
    step then reads them in place. The fit carries the likelihood-ratio, Wald
    and score statistics in ``extra``. Without a unique finite maximum, as
    when one arm has no events, it has no estimates.
    """
    p = len(terms)
    cond = F.col(time).isNotNull() & ~F.isnan(F.col(time)) & F.col(event).isNotNull()
    for c in terms:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    design = df.where(cond).select(
        F.lit("cox").alias("_g"), F.col(event).cast("double").alias("_y"),
        *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(terms)],
        F.col(time).cast("double").alias("time"))
    scales = _scales(design, p)
    fit = Fit(group="cox", terms=list(terms))
    if "cox" not in scales:
        fit.note = "no rows"
        return fit
    n, m, s, ybar = scales["cox"]
    fit.n = n
    fit.extra["n_event"] = int(round(ybar * n))
    if np.any(s <= 0):
        fit.note = "constant term"
        return fit
    z = (_standardize(design, p, scales).withColumn("_row", F.monotonically_increasing_id())
         .repartitionByRange("time", "_row").sortWithinPartitions(F.desc("time")).drop("_row", "_g").persist())
    try:
        _fit_cox(fit, z, p, max_iter, tol)
    finally:
        z.unpersist()
    if fit.converged:
        fit.beta, fit.cov = _to_original(fit.beta, fit.cov, m, s, intercept=False)
    return fit


def _fit_cox(fit: Fit, z: DataFrame, p: int, max_iter: int, tol: float) -> None:
    """Newton's method from zero, steps halved while the likelihood falls; fills in ``fit`` on standardised terms."""
    beta = np.zeros(p)
    ll, g, info = _cox_sums(z, p, beta)
    ll0, step, flat = ll, _solve(info, g), 0
    score = None if step is None else float(g @ step)
    for _ in range(max_iter * 2):
        if step is None:
            fit.note = "singular"
            return
        before, ll_before = beta, ll
        beta = beta + step
        ll, g, info = _cox_sums(z, p, beta)
        for _ in range(30):
            if math.isfinite(ll) and ll >= ll_before - 1e-9 * (abs(ll_before) + 1):
                break
            beta = (beta + before) / 2.0
            ll, g, info = _cox_sums(z, p, beta)
        fit.loglik = ll
        step = _solve(info, g)
        if abs(ll - ll_before) < tol * (abs(ll) + 0.1):
            if step is not None and np.max(np.abs(step)) < SMALL_STEP:
                fit.beta, fit.cov, fit.converged = beta, np.linalg.inv(info), True
                fit.extra.update(lr_test=2.0 * (ll - ll0), wald_test=float(beta @ info @ beta), score_test=score, df=p)
                return
            # With separated data the likelihood is flat while an estimate runs away.
            flat += 1
            if flat > FLAT_STEPS:
                fit.note = "separation"
                return
    fit.note = "no convergence"


def cox_rows(fit: Fit) -> list[dict]:
    rows = []
    se = fit.se()
    for i, t in enumerate(fit.terms):
        row = {"term": t, "estimate": None, "std_error": None, "hazard_ratio": None,
               "ci_low": None, "ci_high": None, "p_value": None}
        if fit.ok:
            b, s = float(fit.beta[i]), float(se[i])
            row.update(estimate=b, std_error=s, hazard_ratio=math.exp(b),
                       ci_low=math.exp(b - Z975 * s), ci_high=math.exp(b + Z975 * s),
                       p_value=normal_two_sided(b / s) if s > 0 else None)
        rows.append(row)
    return rows


def concordance(df: DataFrame, time: str, event: str, score: Column | str) -> DataFrame:
    """Harrell's C: among comparable pairs, the share where the shorter time has the higher score.

    A pair is comparable when one row's time is shorter and that row is an
    event; at equal times only an event against a non-event counts (the
    event as shorter). Tied scores count one half.

    Counting is exact and never forms pairs. Scores are replaced by their
    dense rank; each row is copied to one node per level of a binary
    decomposition of the rank range (about log2 of the distinct scores);
    each event asks, for the O(log) nodes that tile "ranks below mine", how
    many rows of the node are later than it. Those answers are running sums
    over time within each node.
    """
    sc = F.col(score) if isinstance(score, str) else score
    base = (df.where(F.col(time).isNotNull() & sc.isNotNull())
            .select(F.col(time).cast("double").alias("t"),
                    F.coalesce(F.col(event), F.lit(0)).cast("int").alias("d"),
                    sc.cast("double").alias("s")))
    distinct_scores = base.groupBy("s").agg(F.lit(1).alias("one"))
    ranks = running_sums(distinct_scores, [], "s", ["one"]).select(
        "s", (F.col("one_cum") - 1).cast("long").alias("rank"))
    n_ranks = ranks.agg(F.max("rank")).first()[0]
    if n_ranks is None:
        return df.sparkSession.createDataFrame(
            [(None, 0, 0, 0, 0)],
            "concordance double, concordant bigint, discordant bigint, tied_score bigint, comparable bigint")
    levels = max(1, int(n_ranks).bit_length())
    rows = base.join(ranks, "s", "inner").select("t", "d", "rank")
    # Every row lands in node (level, rank >> level) of each level; level -1 is the whole set.
    level_ids = F.array(*[F.lit(x) for x in range(-1, levels + 1)])
    data = rows.withColumn("lvl", F.explode(level_ids)).withColumn(
        "node", F.when(F.col("lvl") < 0, F.lit(0)).otherwise(F.expr("shiftright(rank, lvl)")))
    data_counts = data.groupBy("lvl", "node", "t").agg(
        F.count(F.lit(1)).alias("c"), F.sum("d").alias("c_event"))
    # Each event's queries: below (nodes tiling ranks < mine), same (my rank), all.
    events = rows.where(F.col("d") == 1).withColumn("qid", F.monotonically_increasing_id())
    below = (events.withColumn("lvl", F.explode(F.array(*[F.lit(x) for x in range(0, levels + 1)])))
             .where(F.expr("shiftright(rank, lvl) & 1") == 1)
             .withColumn("node", F.expr("shiftright(rank, lvl) - 1"))
             .withColumn("kind", F.lit("below")))
    same = events.withColumn("lvl", F.lit(0)).withColumn("node", F.col("rank")).withColumn("kind", F.lit("same"))
    total = events.withColumn("lvl", F.lit(-1)).withColumn("node", F.lit(0).cast("long")) \
        .withColumn("kind", F.lit("all"))
    queries = below.unionByName(same).unionByName(total)
    keys = queries.select("lvl", "node", "t").distinct().withColumn("c", F.lit(0)).withColumn("c_event", F.lit(0))
    table = (data_counts.unionByName(keys.select("lvl", "node", "t", F.col("c").cast("long"),
                                                 F.col("c_event").cast("long")))
             .groupBy("lvl", "node", "t").agg(F.sum("c").alias("c"), F.sum("c_event").alias("c_event")))
    runs = running_sums(table, ["lvl", "node"], "t", ["c", "c_event"])
    # Comparable partners of an event at t: rows later than t, plus non-events at t.
    later = F.col("c_from") - F.col("c") + (F.col("c") - F.col("c_event"))
    answers = queries.join(runs.select("lvl", "node", "t", later.alias("k")), ["lvl", "node", "t"], "left")
    per_kind = answers.groupBy("kind").agg(F.sum(F.coalesce(F.col("k"), F.lit(0))).alias("k"))
    got = {r["kind"]: int(r["k"] or 0) for r in per_kind.collect()}
    comparable = got.get("all", 0)
    concordant = got.get("below", 0)
    tied = got.get("same", 0)
    discordant = comparable - concordant - tied
    c = (concordant + tied / 2.0) / comparable if comparable > 0 else None
    return df.sparkSession.createDataFrame(
        [(c, concordant, discordant, tied, comparable)],
        "concordance double, concordant bigint, discordant bigint, tied_score bigint, comparable bigint")
