"""Group comparisons: baseline tables, rank, chi-square and F tests, standardized
differences and 2x2 odds ratios.

The frame is melted once into (variable, stratum, value) rows; every
statistic is a grouped aggregate over those rows, and only one row per
variable (or per variable and level) is ever produced. Tail probabilities
are applied to those aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.columns import nan_to_null
from vitalspark.functions.distributions import Z975, chi_square_p, f_p, normal_p
from vitalspark.operators.reshape import melt
from vitalspark.operators.windows import QUARTILES, quartile_rows, quartile_sums, running_sums

TABLE_COLUMNS = ["variable", "level", "stratum", "n", "mean", "sd", "median", "q1", "q3",
                 "count", "pct", "test", "p_value"]


def _strata(df: DataFrame, strata: str, levels: Sequence[str]) -> DataFrame:
    return df.withColumn("stratum", F.col(strata).cast("string")) \
        .where(F.col("stratum").isin(list(levels)))


def _long_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return melt(df, ["stratum"], cols, cast="double") \
        .withColumn("value", nan_to_null("value")).where(F.col("value").isNotNull())


def ranked_values(long: DataFrame, strata: Sequence[str]) -> DataFrame:
    """The distinct values of each variable with running counts over all rows (n) and each stratum (n0, n1, ...)."""
    counts = long.groupBy("variable", "value").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("stratum") == s).alias(f"n{i}") for i, s in enumerate(strata)])
    return running_sums(counts, ["variable"], "value", ["n", *[f"n{i}" for i in range(len(strata))]])


def rank_test(ranked: DataFrame, strata: int, also: Sequence[Column] = ()) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H per variable over the rows of ``ranked_values``.

    Mid-ranks come from the running counts, so no task ever sorts a whole
    column. Strata without values do not count. ``also`` names further
    aggregates to take in the same pass.
    """
    n, midrank = F.col("n"), F.col("n_cum") - (F.col("n") - 1) / 2.0
    sums = ranked.groupBy("variable").agg(
        F.sum(F.pow(n, 3) - n).alias("tie"), F.sum("n").cast("double").alias("N"),
        *[F.sum(f"n{i}").alias(f"size{i}") for i in range(strata)],
        *[F.sum(F.col(f"n{i}") * midrank).alias(f"ranks{i}") for i in range(strata)], *also)
    rr, k = F.lit(0.0), F.lit(0)
    for i in range(strata):
        held = F.col(f"size{i}") > 0
        rr = rr + F.when(held, F.col(f"ranks{i}") ** 2 / F.col(f"size{i}")).otherwise(0.0)
        k = k + held.cast("int")
    n = F.col("N")
    h0 = 12.0 / (n * (n + 1)) * rr - 3.0 * (n + 1)
    corr = F.when(n > 1, 1.0 - F.col("tie") / (n * n * n - n))
    out = sums.withColumns({"statistic": F.when((k >= 2) & (corr > 0), h0 / corr), "df": k - 1})
    return out.withColumn("p_value", chi_square_p(F.col("statistic"), F.col("df")))


def kruskal_wallis(long: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Tie-corrected Kruskal-Wallis test per variable over (variable, stratum, value) rows."""
    return rank_test(ranked_values(long, strata), len(strata))


def one_way_anova(long: DataFrame) -> DataFrame:
    """Equal-variance F test per variable over (variable, stratum, value) rows."""
    g = long.groupBy("variable", "stratum").agg(
        F.count(F.lit(1)).alias("n_s"), F.avg("value").alias("m_s"),
        F.coalesce(F.var_samp("value"), F.lit(0.0)).alias("v_s"))
    tot = long.groupBy("variable").agg(F.avg("value").alias("m"), F.count(F.lit(1)).alias("N"))
    j = g.join(tot, "variable", "inner")
    s = j.groupBy("variable").agg(
        F.sum(F.col("n_s") * F.pow(F.col("m_s") - F.col("m"), 2)).alias("ssb"),
        F.sum((F.col("n_s") - 1) * F.col("v_s")).alias("ssw"),
        F.count(F.lit(1)).alias("k"), F.first("N").alias("N"))
    df1, df2 = F.col("k") - 1, F.col("N") - F.col("k")
    fstat = F.when((df1 > 0) & (df2 > 0) & (F.col("ssw") > 0),
                   (F.col("ssb") / df1) / (F.col("ssw") / df2))
    out = s.select("variable", fstat.alias("statistic"), df1.alias("df1"), df2.alias("df2"))
    return out.withColumn("p_value", f_p(F.col("statistic"), F.col("df1"), F.col("df2")))


def chi_square(cells: DataFrame, yates_2x2: bool = True) -> DataFrame:
    """Pearson chi-square per variable from zero-completed (variable, level, stratum, count) cells.

    Yates' continuity correction applies to 2x2 tables. NULL when the table
    has fewer than two levels or strata with data.
    """
    c = cells.where(F.col("count").isNotNull())
    rows = c.groupBy("variable", "level").agg(F.sum("count").alias("r"))
    cols = c.groupBy("variable", "stratum").agg(F.sum("count").alias("cc"))
    tot = c.groupBy("variable").agg(F.sum("count").alias("N"))
    rows = rows.where(F.col("r") > 0)
    cols = cols.where(F.col("cc") > 0)
    dims = (rows.groupBy("variable").agg(F.count(F.lit(1)).alias("nr"))
            .join(cols.groupBy("variable").agg(F.count(F.lit(1)).alias("nc")), "variable"))
    j = (c.join(rows, ["variable", "level"], "inner").join(cols, ["variable", "stratum"], "inner")
         .join(tot, "variable", "inner").join(dims, "variable", "inner"))
    e = F.col("r") * F.col("cc") / F.col("N")
    dev = F.abs(F.col("count") - e)
    yates = F.when((F.col("nr") == 2) & (F.col("nc") == 2) & F.lit(yates_2x2), F.least(F.lit(0.5), dev)) \
        .otherwise(F.lit(0.0))
    s = j.groupBy("variable").agg(
        F.sum(F.pow(dev - yates, 2) / e).alias("x2"),
        F.first("nr").alias("nr"), F.first("nc").alias("nc"))
    dfree = (F.col("nr") - 1) * (F.col("nc") - 1)
    stat = F.when(dfree > 0, F.col("x2"))
    out = s.select("variable", stat.alias("statistic"), dfree.alias("df"))
    return out.withColumn("p_value", chi_square_p(F.col("statistic"), F.col("df")))


def standardized_difference(df: DataFrame, group: str, treated: str, control: str,
                            numeric: Sequence[str], flags: Sequence[str],
                            categorical: Sequence[str] = ()) -> DataFrame:
    """Distance between the arms for each variable, in standard deviations.

    Numeric: abs(m1 - m0) / sqrt((v1 + v0) / 2), with v = p(1 - p) for 0/1
    flags. Categorical: the distance between the two vectors of level shares,
    see ``share_distance``. Missing values are dropped per variable; NULL when
    the denominator is 0.
    """
    d = df.withColumn("stratum", F.col(group).cast("string")) \
        .where(F.col("stratum").isin(treated, control))
    if not numeric and not flags:
        return share_distance(d, treated, control, categorical)
    long = _long_numeric(d, [*numeric, *flags])
    flag_list = F.array(*[F.lit(c) for c in flags]) if flags else F.array().cast("array<string>")
    g = long.groupBy("variable", "stratum").agg(
        F.avg("value").alias("m"), F.var_samp("value").alias("v"))
    g = g.withColumn("v", F.when(F.array_contains(flag_list, F.col("variable")),
                                 F.col("m") * (1 - F.col("m"))).otherwise(F.col("v")))
    s = g.groupBy("variable").agg(
        F.max(F.when(F.col("stratum") == treated, F.col("m"))).alias("m1"),
        F.max(F.when(F.col("stratum") == control, F.col("m"))).alias("m0"),
        F.max(F.when(F.col("stratum") == treated, F.col("v"))).alias("v1"),
        F.max(F.when(F.col("stratum") == control, F.col("v"))).alias("v0"))
    den = F.sqrt((F.col("v1") + F.col("v0")) / 2.0)
    out = s.select("variable", F.when(den > 0, F.abs(F.col("m1") - F.col("m0")) / den).alias("smd"))
    return out.unionByName(share_distance(d, treated, control, categorical)) if categorical else out


def share_distance(d: DataFrame, treated: str, control: str, categorical: Sequence[str]) -> DataFrame:
    """Mahalanobis distance between the level shares of two strata, one row (variable, smd) per variable.

    With one level left out, the mean covariance matrix of the shares p and q
    is a diagonal of their means less half of pp' + qq'. Its inverse follows
    from sums over the levels and a 2 x 2 determinant, so levels of any number
    stay on the executors. NULL where the matrix has no inverse: with one
    level only, or when the arms have no level in common.
    """
    long = melt(d, ["stratum"], categorical, value="level", cast="string").where(F.col("level").isNotNull())
    counts = long.groupBy("variable", "level").agg(
        *[F.count_if(F.col("stratum") == arm).alias(n) for n, arm in (("n1", treated), ("n0", control))])
    all_levels = Window.partitionBy("variable")
    share = lambda n: F.try_divide(F.col(n), F.sum(n).over(all_levels))
    shares = counts.select("variable", "level", share("n1").alias("p"), share("n0").alias("q")) \
        .withColumn("mid", (F.col("p") + F.col("q")) / 2)
    # Which level is left out changes nothing; the largest keeps the sums well-conditioned.
    others = shares.withColumn("place", F.row_number().over(all_levels.orderBy(F.desc("mid"), "level"))) \
        .withColumn("gap", F.when(F.col("place") > 1, F.col("p") - F.col("q")))
    over = lambda a, b: F.sum(F.when(F.col("place") > 1, F.col(a) * F.col(b) / F.col("mid")))
    s = others.groupBy("variable").agg(
        (2 - over("p", "p")).alias("a"), over("p", "q").alias("b"), (2 - over("q", "q")).alias("c"),
        over("gap", "p").alias("u"), over("gap", "q").alias("v"), over("gap", "gap").alias("w"))
    det = F.expr("a * c - b * b")
    squared = F.expr("w + (c * u * u + 2 * b * u * v + a * v * v) / (a * c - b * b)")
    return s.select("variable", F.when(det > 1e-12, F.sqrt(F.greatest(squared, F.lit(0.0)))).alias("smd"))


def table_one(df: DataFrame, strata: str, levels: Sequence[str], numeric: Sequence[str] = (),
              categorical: Sequence[str] = (), flags: Sequence[str] = (),
              anova: Sequence[str] = (), overall: bool = True) -> DataFrame:
    """Per stratum (and overall): n, mean (SD), median [Q1, Q3] for numeric variables, with
    a Kruskal-Wallis p; n and % per level for categorical variables, with a chi-square p.

    0/1 flags show only level '1'. ``anova`` variables show mean and SD with
    an F-test p. Tests compare the strata (never the overall column).
    Quartiles interpolate linearly at (n - 1) p.
    """
    levels = [str(x) for x in levels]
    d = _strata(df, strata, levels)
    parts: list[DataFrame] = []

    def numeric_rows(cols: Sequence[str], test: str) -> DataFrame | None:
        if not cols:
            return None
        long = _long_numeric(d, cols)
        agg = (long.rollup("variable", "stratum")
               .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                    F.stddev_samp("value").alias("sd"))
               .where(F.col("variable").isNotNull()))
        agg = agg.withColumn("stratum", F.coalesce(F.col("stratum"), F.lit("overall")))
        shown = levels + (["overall"] if overall else [])
        grid = d.sparkSession.createDataFrame([(c, s) for c in cols for s in shown],
                                              "variable string, stratum string")
        agg = grid.join(agg, ["variable", "stratum"], "left").fillna(0, ["n"])
        if test == "kruskal":
            counts = {s: f"n{i}" for i, s in enumerate(levels)} | {"overall": "n"}
            tests = rank_test(ranked_values(long, levels), len(levels), quartile_sums("value", list(counts.values())))
            out = agg.join(tests.select("variable", "p_value", quartile_rows(counts)), ["variable", "stratum"], "left")
        else:
            tests = one_way_anova(long).select("variable", "p_value")
            out = agg.join(tests, "variable", "left").withColumns({q: F.lit(None).cast("double") for q in QUARTILES})
        return out.select(
            "variable", F.lit(None).cast("string").alias("level"), "stratum",
            F.col("n").cast("bigint"), "mean", "sd", "median", "q1", "q3",
            F.lit(None).cast("bigint").alias("count"), F.lit(None).cast("double").alias("pct"),
            F.lit(test).alias("test"), "p_value")

    plain = [c for c in numeric if c not in anova]
    for part in (numeric_rows(plain, "kruskal"), numeric_rows(list(anova), "anova")):
        if part is not None:
            parts.append(part)

    cats = [*categorical, *flags]
    if cats:
        long = melt(d, ["stratum"], cats, value="level", cast="string") \
            .where(F.col("level").isNotNull())
        counts = long.groupBy("variable", "level", "stratum").agg(F.count(F.lit(1)).alias("count"))
        seen_levels = long.select("variable", "level").distinct()
        # Levels observed x declared strata: sized by the variable spec, not by the rows.
        grid = seen_levels.withColumn("stratum", F.explode(F.array(*[F.lit(s) for s in levels])))
        cells = (grid.join(counts, ["variable", "level", "stratum"], "left")
                 .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")))
        tests = chi_square(cells)
        n_s = long.groupBy("variable", "stratum").agg(F.count(F.lit(1)).alias("n"))
        rows = cells
        if overall:
            tot = cells.groupBy("variable", "level").agg(F.sum("count").alias("count")) \
                .withColumn("stratum", F.lit("overall"))
            rows = rows.unionByName(tot.select("variable", "level", "stratum",
                                               F.col("count").cast("bigint")))
            n_s = n_s.unionByName(long.groupBy("variable").agg(F.count(F.lit(1)).alias("n"))
                                  .withColumn("stratum", F.lit("overall"))
                                  .select("variable", "stratum", "n"))
        flag_list = F.array(*[F.lit(c) for c in flags]) if flags else F.array().cast("array<string>")
        rows = rows.where(~F.array_contains(flag_list, F.col("variable")) | (F.col("level") == "1"))
        if flags:
            # A flag that never equals 1 still shows its level '1' with count 0.
            shown = levels + (["overall"] if overall else [])
            flag_grid = (d.sparkSession.createDataFrame([(f,) for f in flags], "variable string")
                         .withColumn("level", F.lit("1"))
                         .withColumn("stratum", F.explode(F.array(*[F.lit(s) for s in shown]))))
            rows = (flag_grid.join(rows, ["variable", "level", "stratum"], "left")
                    .unionByName(rows.where(~F.array_contains(flag_list, F.col("variable"))))
                    .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")))
        out = (rows.join(n_s, ["variable", "stratum"], "left")
               .join(tests.select("variable", "p_value"), "variable", "left"))
        n = F.coalesce(F.col("n"), F.lit(0))
        nulld = F.lit(None).cast("double")
        parts.append(out.select(
            "variable", "level", "stratum", n.cast("bigint").alias("n"),
            nulld.alias("mean"), nulld.alias("sd"), nulld.alias("median"), nulld.alias("q1"),
            nulld.alias("q3"), "count",
            F.when(n > 0, 100.0 * F.col("count") / n).alias("pct"),
            F.lit("chisq").alias("test"), "p_value"))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*TABLE_COLUMNS)


def odds_ratios(df: DataFrame, group: str | None, exposure: Column, event: Column) -> DataFrame:
    """2x2 odds ratio per group: a exposed events, b exposed non-events, c and d unexposed.

    Wald limits exp(ln OR -/+ 1.959964 s) with s = sqrt(1/a + 1/b + 1/c + 1/d)
    and a two-sided normal p. Any zero cell gives NULL ratio, limits and p.
    Rows with a NULL exposure or event are left out.
    """
    keep = df.where(exposure.isNotNull() & event.isNotNull())
    aggs = [F.count_if((exposure == 1) & (event == 1)).alias("a"),
            F.count_if((exposure == 1) & (event == 0)).alias("b"),
            F.count_if((exposure == 0) & (event == 1)).alias("c"),
            F.count_if((exposure == 0) & (event == 0)).alias("d")]
    s = keep.groupBy(group).agg(*aggs) if group else keep.agg(*aggs)
    return add_odds_ratio(s)


def add_odds_ratio(s: DataFrame) -> DataFrame:
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    ok = (a > 0) & (b > 0) & (c > 0) & (d > 0)
    lor = F.log(a * d / (b * c))
    se = F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    s = s.withColumns({
        "odds_ratio": F.when(ok, a * d / (b * c)),
        "ci_low": F.when(ok, F.exp(lor - Z975 * se)),
        "ci_high": F.when(ok, F.exp(lor + Z975 * se)),
        "_z": F.when(ok, lor / se)})
    return s.withColumn("p_value", normal_p(F.col("_z"))).drop("_z") \
        .withColumns({x: F.col(x).cast("bigint") for x in "abcd"})


def weighted_risks(df: DataFrame, arm: str, weight: str, outcomes: Sequence[str]) -> DataFrame:
    """Per 0/1 outcome: the weighted risk in arm 1 (treated) and arm 0 (control) and their difference.

    The standard error treats the weights as given: the root of the sum over
    both arms of sum(w^2 (y - risk)^2) / (sum w)^2. ``ess`` is the size of an
    unweighted arm that would be as precise. An empty arm or a NULL weight
    leaves all but the number of rows NULL. Every outcome has a row.
    """
    long = df.select(arm, weight, *outcomes).unpivot([arm, weight], list(outcomes), "outcome", "y")
    w, y = F.col(weight), F.col("y")
    sums = long.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n_used"), F.count_if(w.isNull()).alias("unweighted"),
        *[F.sum(F.when(F.col(arm) == side, value)).alias(f"{name}{side}") for side in (0, 1)
          for name, value in (("w", w), ("wy", w * y), ("ww", w * w), ("wwy", w * w * y))])
    s = df.sparkSession.createDataFrame([(o,) for o in outcomes], "outcome string").join(sums, "outcome", "left")
    c = F.col
    for side in (0, 1):
        s = s.withColumn(f"r{side}", c(f"wy{side}") / c(f"w{side}")).withColumn(f"v{side}", (
            c(f"wwy{side}") * (1 - c(f"r{side}")) ** 2 + (c(f"ww{side}") - c(f"wwy{side}")) * c(f"r{side}") ** 2)
            / c(f"w{side}") ** 2)
    known = (c("unweighted") == 0) & c("r1").isNotNull() & c("r0").isNotNull()
    difference, error = c("r1") - c("r0"), F.sqrt(c("v1") + c("v0"))
    values = {"risk_treated": c("r1"), "risk_control": c("r0"), "risk_difference": difference, "std_error": error,
              "ci_low": difference - Z975 * error, "ci_high": difference + Z975 * error,
              "ess_treated": c("w1") ** 2 / c("ww1"), "ess_control": c("w0") ** 2 / c("ww0")}
    return s.select("outcome", F.coalesce("n_used", F.lit(0)).cast("bigint").alias("n_used"),
                    *[F.when(known, v).alias(name) for name, v in values.items()])


def covariate_balance(df: DataFrame, arm: str, weight: str, covariates: Sequence[str]) -> DataFrame:
    """Standardized difference of each covariate between arm 1 and arm 0, before and after weighting.

    Both divide by the unweighted root((v1 + v0) / 2), so that they can be
    compared; NULL where that is 0.
    """
    long = melt(df, [arm, weight], covariates).withColumn("value", nan_to_null("value"))
    side = lambda s, value: F.when(F.col(arm) == s, value)
    v, w = F.col("value"), F.col(weight)
    mean = lambda s: F.avg(side(s, v))
    weighted = lambda s: F.sum(side(s, w * v)) / F.sum(side(s, F.when(v.isNotNull(), w)))
    scale = F.sqrt((F.var_samp(side(1, v)) + F.var_samp(side(0, v))) / 2)
    return long.groupBy("variable").agg(
        F.when(scale > 0, F.abs(mean(1) - mean(0)) / scale).alias("smd_before"),
        F.when(scale > 0, F.abs(weighted(1) - weighted(0)) / scale).alias("smd_after"))
