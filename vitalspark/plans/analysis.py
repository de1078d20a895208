"""Analysis jobs over the study's analysis frame: profiles, baseline tables,
odds ratios, regression and survival.

The analysis frame (one row per normoxic or hyperoxic shock stay) is written
once per job to the shared folder and read back, so iterative fits scan a
small stored table instead of re-running the whole selection pipeline on
every Newton step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators import compare, derive, factors, impute, joins, models, profile, smooth, survival
from vitalspark.plans import constants as K
from vitalspark.plans.study import Study, columns_of_kind, staged_study
from vitalspark.session import work_folder
from vitalspark.sources.files import materialize, write_csv
from vitalspark.sources.tables import FIRST_DAY_LABS, SOURCE_FLAGS

MODEL_TERMS = [K.EXPOSURE_TERM, *K.COVARIATES]


def analysis_frame(spark: SparkSession, base: str) -> DataFrame:
    """The stored analysis frame of one job run, or of the run that several jobs share."""
    return staged_study(spark, base, "analysis_frame").stored_frame


# -- profiles -------------------------------------------------------------------------

def numeric_profile(spark: SparkSession, base: str) -> DataFrame:
    """Min, quartiles (linear interpolation), mean, max and missing count of every numeric variable."""
    f = analysis_frame(spark, base)
    return profile.numeric_profile(f, columns_of_kind("numeric"), exact=True)


def approx_numeric_profile(spark: SparkSession, base: str) -> DataFrame:
    """The numeric profile with sketch quartiles, for frames too large for exact quantiles."""
    f = analysis_frame(spark, base)
    return profile.numeric_profile(f, columns_of_kind("numeric"), exact=False)


def categorical_profile(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of every level (missing included) of every categorical variable and flag."""
    f = analysis_frame(spark, base)
    return profile.categorical_profile(f, columns_of_kind("category", "flag"))


def missingness_report(spark: SparkSession, base: str) -> DataFrame:
    """Missing-value count and share of every column with any missing value, largest first."""
    return profile.missingness(analysis_frame(spark, base))


def variable_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Thirty equal-width bin counts per numeric variable."""
    return profile.histogram(analysis_frame(spark, base), columns_of_kind("numeric"), bins=30)


def exposure_histogram_by_arm(spark: SparkSession, base: str) -> DataFrame:
    """Seventy-five equal-width bins of the exposure, edges shared, counts split by arm."""
    e = staged_study(spark, base, "exposure_histogram_by_arm").exposure_cohort
    h = profile.histogram(e, ["twavg_po2"], bins=75, by="hypero2")
    # Every bin of every study arm is present, also for an arm with no stays.
    grid = h.select("bin", "lo", "hi").distinct() \
        .withColumn("hypero2", F.explode(F.array(*[F.lit(a) for a in K.STUDY_ARMS])))
    out = grid.join(h.select("hypero2", "bin", "n"), ["hypero2", "bin"], "left")
    return out.select("hypero2", "bin", "lo", "hi",
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def binned_event_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of deaths in the unit per exposure bin of width ten."""
    return profile.binned_event_rate(analysis_frame(spark, base), "twavg_po2", "death_icu", 10.0)


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations of exposure, the nine covariates and unit death, complete rows."""
    cols = ["twavg_po2", *K.COVARIATES, "death_icu"]
    return profile.correlation_matrix(analysis_frame(spark, base), cols)


# -- arm comparisons --------------------------------------------------------------------

def arm_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    """Stays, unit deaths and death rate per exposure arm."""
    f = analysis_frame(spark, base)
    return (f.groupBy("hypero2").agg(F.count(F.lit(1)).alias("stays"),
                                    F.count_if(F.col("death_icu") == 1).alias("events"))
            .select("hypero2", F.col("stays").cast("bigint"), F.col("events").cast("bigint"),
                    (F.col("events") / F.col("stays")).alias("event_rate")))


CROSSTAB_FLAGS = ["death_icu", "death_hosp", "death_thirtydays", "noso_vap", "noso_urinary",
                  "noso_cvc", "noso_cvc_other"]


def arm_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Counts of arm x value for each outcome and hospital-acquired infection flag, zeros included."""
    f = analysis_frame(spark, base)
    long = f.select("hypero2", *CROSSTAB_FLAGS).unpivot(["hypero2"], CROSSTAB_FLAGS, "variable", "value") \
        .where(F.col("value").isNotNull() & F.col("hypero2").isNotNull())
    counts = long.groupBy("variable", "hypero2", "value").agg(F.count(F.lit(1)).alias("n"))
    grid = (spark.createDataFrame([(v,) for v in CROSSTAB_FLAGS], "variable string")
            .withColumn("hypero2", F.explode(F.array(*[F.lit(a) for a in K.STUDY_ARMS])))
            .withColumn("value", F.explode(F.array(F.lit(0), F.lit(1)))))
    extra = counts.join(grid, ["variable", "hypero2", "value"], "left_anti")
    full = grid.join(counts, ["variable", "hypero2", "value"], "left").unionByName(extra)
    return full.select("variable", "hypero2", F.col("value").cast("int"),
                       F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def crude_odds_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Crude odds ratio of each mortality outcome for hyperoxia against normoxia."""
    f = analysis_frame(spark, base)
    long = f.select("hypero2_bin", *K.MORTALITY_OUTCOMES).unpivot(
        ["hypero2_bin"], K.MORTALITY_OUTCOMES, "outcome", "event")
    out = compare.odds_ratios(long, "outcome", F.col("hypero2_bin"), F.col("event"))
    return out.select("outcome", "a", "b", "c", "d", "odds_ratio", "ci_low", "ci_high", "p_value")


def cutoff_sweep_crude(spark: SparkSession, base: str) -> DataFrame:
    """Crude odds ratio of unit death for exposure above each cutoff, rounded to 3 places."""
    f = analysis_frame(spark, base)
    rows = f.select("twavg_po2", "death_icu").withColumn(
        "cutoff", F.explode(F.array(*[F.lit(c) for c in K.PO2_CUTOFFS])))
    exposed = F.when(F.col("twavg_po2").isNotNull(), (F.col("twavg_po2") > F.col("cutoff")).cast("int"))
    out = compare.odds_ratios(rows, "cutoff", exposed, F.col("death_icu"))
    return out.select(F.col("cutoff").cast("int"), "a", "b", "c", "d",
                      *[F.round(c, 3).alias(c) for c in ("odds_ratio", "ci_low", "ci_high", "p_value")])


def standardized_differences(spark: SparkSession, base: str) -> DataFrame:
    """Distance between the arms for every baseline and outcome variable, in standard deviations."""
    f = analysis_frame(spark, base)
    numeric = ["age", "bmi", "sapsii", "sofa", *OUTCOME_NUMERIC]
    flags = [*K.COMORBIDITY_OUTPUT, *OUTCOME_FLAGS]
    return compare.standardized_difference(f, "hypero2", "hyper", "normo", numeric, flags, DEMOGRAPHIC_CATEGORICAL)


# -- baseline tables ----------------------------------------------------------------------

DEMOGRAPHIC_NUMERIC = ["age", "bmi", "sapsii", "sofa"]
DEMOGRAPHIC_CATEGORICAL = ["gender", "first_careunit", "admission_group"]
BIOLOGY_NUMERIC = ["first_po2", "avg_24_po2", "min_24_po2", "max_24_po2", "twavg_po2",
                   "lactate_max_firstday", "ph_min_firstday", "pco2_max_firstday", *FIRST_DAY_LABS]
SURVIVOR_NUMERIC = [*DEMOGRAPHIC_NUMERIC, "twavg_po2", "lactate_max_firstday", "ph_min_firstday",
                    "bicarbonate_min", "bilirubin_max", "creatinine_max", "albumin_min",
                    "platelet_min", "ptt_min"]
VASOPRESSOR_NUMERIC = ["norepinephrine_max_dose", "norepinephrine_duration"]
OUTCOME_NUMERIC = ["los_icu", "los_hospital", *VASOPRESSOR_NUMERIC]
OUTCOME_FLAGS = ["death_icu", "death_hosp", "death_thirtydays", "noso_vap", "noso_urinary",
                 "noso_cvc_other"]


def table_one_demographics(spark: SparkSession, base: str) -> DataFrame:
    """Baseline demographics by exposure arm and overall."""
    return compare.table_one(analysis_frame(spark, base), "hypero2", K.STUDY_ARMS,
                             numeric=DEMOGRAPHIC_NUMERIC, categorical=DEMOGRAPHIC_CATEGORICAL,
                             flags=K.COMORBIDITY_OUTPUT)


def table_one_sources(spark: SparkSession, base: str) -> DataFrame:
    """Infection sources by exposure arm and overall."""
    return compare.table_one(analysis_frame(spark, base), "hypero2", K.STUDY_ARMS, flags=SOURCE_FLAGS)


def table_one_biology(spark: SparkSession, base: str) -> DataFrame:
    """pO2 summaries and first-day laboratory values by exposure arm and overall."""
    return compare.table_one(analysis_frame(spark, base), "hypero2", K.STUDY_ARMS,
                             numeric=BIOLOGY_NUMERIC)


def table_one_survivors(spark: SparkSession, base: str) -> DataFrame:
    """Unit survivors against deaths in the unit, and overall."""
    return compare.table_one(analysis_frame(spark, base), "death_icu", ["0", "1"],
                             numeric=[*SURVIVOR_NUMERIC, *VASOPRESSOR_NUMERIC],
                             anova=VASOPRESSOR_NUMERIC,
                             categorical=[*DEMOGRAPHIC_CATEGORICAL, "hypero2"],
                             flags=[*K.COMORBIDITY_OUTPUT, *SOURCE_FLAGS])


def table_one_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes by exposure arm with the standardized difference of each variable."""
    f = analysis_frame(spark, base)
    t = compare.table_one(f, "hypero2", K.STUDY_ARMS, numeric=OUTCOME_NUMERIC,
                          flags=OUTCOME_FLAGS, overall=False)
    smd = compare.standardized_difference(f, "hypero2", "hyper", "normo", OUTCOME_NUMERIC, OUTCOME_FLAGS)
    return t.join(smd, "variable", "left").select(*compare.TABLE_COLUMNS, "smd")


# -- regression ---------------------------------------------------------------------------

def _mortality_design(f: DataFrame) -> DataFrame:
    return models.long_design(f, [(o, F.col(o), [F.col(t) for t in MODEL_TERMS])
                                  for o in K.MORTALITY_OUTCOMES])


def adjusted_mortality_logit(spark: SparkSession, base: str) -> DataFrame:
    """Adjusted logistic regression of each mortality outcome on hyperoxia and nine covariates."""
    fits = models.fit_logistic(_mortality_design(analysis_frame(spark, base)), MODEL_TERMS)
    rows = []
    k = len(MODEL_TERMS) + 1
    for o in K.MORTALITY_OUTCOMES:
        fit = fits.get(o) or models.Fit(group=o, terms=["(intercept)", *MODEL_TERMS])
        dev = -2.0 * fit.loglik if fit.ok else None
        for r in models.wald_rows(fit):
            rows.append((o, r["term"], r["estimate"], r["std_error"], r["z"], r["p_value"], fit.n,
                         dev, dev + 2 * k if dev is not None else None))
    return spark.createDataFrame(rows, "outcome string, term string, estimate double, std_error double, "
                                       "z double, p_value double, n_used bigint, deviance double, aic double")


def adjusted_odds_table(spark: SparkSession, base: str) -> DataFrame:
    """Odds ratios with profile-likelihood 95% limits for the adjusted mortality models."""
    fits = models.fit_logistic(_mortality_design(analysis_frame(spark, base)), MODEL_TERMS)
    limits = models.profile_limits(fits, MODEL_TERMS, which=range(1, len(MODEL_TERMS) + 1))
    rows = []
    for o in K.MORTALITY_OUTCOMES:
        fit = fits.get(o) or models.Fit(group=o, terms=["(intercept)", *MODEL_TERMS])
        for j, r in enumerate(models.wald_rows(fit)):
            if j == 0:
                continue
            lo, hi = limits.get((o, j), (None, None))
            est = r["estimate"]
            rows.append((o, r["term"], _exp(est), _exp(lo), _exp(hi), r["p_value"]))
    return spark.createDataFrame(rows, "outcome string, term string, odds_ratio double, ci_low double, "
                                       "ci_high double, p_value double")


def _exp(v):
    """exp of an estimate or limit; NULL beyond the double range (a limit that does not exist)."""
    if v is None or not math.isfinite(v) or v > 709.0:
        return None
    return math.exp(v)


def _complete(f: DataFrame, terms: list[str]) -> DataFrame:
    """The rows in which no term is missing."""
    for t in terms:
        f = f.where(F.col(t).isNotNull() & ~F.isnan(F.col(t).cast("double")))
    return f


def _fitted(f: DataFrame, response: str, terms: list[str]) -> Column:
    """Fitted probability of a 0/1 response from a logistic fit; NULL if that fails."""
    fit = models.fit_logistic(models.long_design(f, [(response, F.col(response), [F.col(t) for t in terms])]),
                              terms).get(response)
    if fit is None or not fit.ok:
        return F.lit(None).cast("double")
    eta = F.lit(float(fit.beta[0]))
    for i, t in enumerate(terms):
        eta = eta + F.lit(float(fit.beta[i + 1])) * F.col(t).cast("double")
    return 1.0 / (1.0 + F.exp(-eta))


def predicted_risk(spark: SparkSession, base: str) -> DataFrame:
    """Fitted probability of death in the unit for every complete stay."""
    f = _complete(analysis_frame(spark, base), MODEL_TERMS)
    return f.select("icustay_id", "twavg_po2", "hypero2", _fitted(f, "death_icu", MODEL_TERMS).alias("risk"))


def loess_risk_curve(spark: SparkSession, base: str) -> DataFrame:
    """Smoothed fitted risk of unit death against the time-weighted pO2, with a 95% band."""
    curve = smooth.loess_curve(predicted_risk(spark, base), "twavg_po2", "risk")
    return curve.withColumnRenamed("x", "twavg_po2")


def _weighted_arms(f: DataFrame) -> DataFrame:
    """Complete stays with ``w``, one over the fitted chance of the arm that the stay is in."""
    rows = _complete(f, MODEL_TERMS)
    chance = _fitted(rows, K.EXPOSURE_TERM, K.COVARIATES)
    return rows.withColumn("w", F.when(F.col(K.EXPOSURE_TERM) == 1, 1 / chance).otherwise(1 / (1 - chance)))


def exposure_balance(spark: SparkSession, base: str) -> DataFrame:
    """Standardized difference of each covariate between the arms, before and after weighting."""
    return compare.covariate_balance(_weighted_arms(analysis_frame(spark, base)), K.EXPOSURE_TERM, "w", K.COVARIATES)


def weighted_exposure_effect(spark: SparkSession, base: str) -> DataFrame:
    """Risk difference of each mortality outcome between arms that weights have balanced.

    The balance of the covariates is written beside it as a CSV file.
    """
    rows = _weighted_arms(analysis_frame(spark, base))
    write_csv(compare.covariate_balance(rows, K.EXPOSURE_TERM, "w", K.COVARIATES),
              f"{work_folder(spark, 'weighted_exposure_effect')}/balance_csv")
    risks = compare.weighted_risks(rows, K.EXPOSURE_TERM, "w", K.MORTALITY_OUTCOMES)
    return risks.withColumnsRenamed({"risk_treated": "risk_hyper", "risk_control": "risk_normo",
                                     "ess_treated": "ess_hyper", "ess_control": "ess_normo"})


IMPUTED_COPIES = 20
SKEWED_COVARIATES = ["lactate_max_firstday", "bilirubin_max", "creatinine_max"]
SEVERITY = ["age", "sapsii"]  # known of nearly every stay, and telling about its missing results


def imputed_effects(frame: DataFrame, outcomes: list[str], exposure: str, covariates: list[str],
                    helpers: list[str] = (), skewed: list[str] = (), key: str = "icustay_id") -> DataFrame:
    """Adjusted odds ratio of the exposure on each outcome, with missing covariates imputed several times.

    One row per outcome: the pooled odds ratio with 95% limits and p, the
    share of its variance that is due to missing values, and beside it the
    odds ratio from complete rows alone. Rows without an outcome or the
    exposure take no part. ``helpers`` only help to impute. An estimate is
    NULL if any of its models has no unique finite maximum, or if there are
    too few rows to impute from, so that some stay incomplete.
    """
    terms = [exposure, *covariates]
    rows = derive.complete_cases(frame, [*outcomes, exposure]).select(key, *outcomes, *terms, *helpers)
    copies = impute.impute(rows, key, [*outcomes, *terms, *helpers], IMPUTED_COPIES, skewed)
    models_of = lambda df: models.long_design(
        df, [(o, F.col(o), [F.col(t) for t in terms]) for o in outcomes], extra=["copy"]).select(
        F.concat_ws(":", "_g", "copy").alias("_g"), "_y", *[f"x{i}" for i in range(len(terms))])
    fits = models.fit_logistic(materialize(
        models_of(copies).unionByName(models_of(rows.withColumn("copy", F.lit(0)))),
        work_folder(frame.sparkSession, "imputed_effects")), terms)
    none, n_rows = models.Fit("", terms), rows.count()
    if fits:
        next(iter(fits.values())).extra["design"].unpersist()
    out = []
    for o in outcomes:
        complete, *completed = [fits.get(f"{o}:{c}", none) for c in range(IMPUTED_COPIES + 1)]
        pooled = {}
        if all(f.ok and f.n == n_rows for f in completed):
            pooled = impute.pool([f.beta[1] for f in completed], [f.se()[1] for f in completed],
                                 n_rows - len(terms) - 1)
        out.append((o, *[_exp(pooled.get(v)) for v in ("estimate", "ci_low", "ci_high")], pooled.get("p_value"),
                    pooled.get("missing_share"), n_rows, complete.n,
                    _exp(float(complete.beta[1])) if complete.ok else None))
    return frame.sparkSession.createDataFrame(
        out, "outcome string, odds_ratio double, ci_low double, ci_high double, p_value double, missing_share double, "
             "n_stays bigint, n_complete bigint, complete_odds_ratio double")


def imputed_mortality_effects(spark: SparkSession, base: str) -> DataFrame:
    """Adjusted effect of hyperoxia on each mortality outcome that keeps the stays with missing covariates."""
    return imputed_effects(analysis_frame(spark, base), K.MORTALITY_OUTCOMES, K.EXPOSURE_TERM, K.COVARIATES,
                           SEVERITY, SKEWED_COVARIATES)


UNIVARIATE_PREDICTORS = ["death_icu", "death_hosp", "death_thirtydays", "los_icu", "los_hospital"]


def univariate_odds(spark: SparkSession, base: str) -> DataFrame:
    """Single-predictor logistic fits of the exposure flag, with profile limits."""
    f = analysis_frame(spark, base)
    design = models.long_design(f, [(p, F.col("hypero2_bin"), [F.col(p)]) for p in UNIVARIATE_PREDICTORS])
    fits = models.fit_logistic(design, ["x"])
    limits = models.profile_limits(fits, ["x"], which=[1])
    rows = []
    for p in UNIVARIATE_PREDICTORS:
        fit = fits.get(p) or models.Fit(group=p, terms=["(intercept)", "x"])
        r = models.wald_rows(fit)[1]
        lo, hi = limits.get((p, 1), (None, None))
        rows.append((p, r["estimate"], r["std_error"], _exp(r["estimate"]), _exp(lo), _exp(hi),
                     r["p_value"]))
    return spark.createDataFrame(rows, "predictor string, estimate double, std_error double, "
                                       "odds_ratio double, ci_low double, ci_high double, p_value double")


def cutoff_sweep_adjusted(spark: SparkSession, base: str) -> DataFrame:
    """Adjusted odds ratio of unit death for exposure above each cutoff, model refitted per cutoff."""
    f = analysis_frame(spark, base)
    cond = F.col("twavg_po2").isNotNull()
    groups = [(str(c), F.col("death_icu"),
               [F.when(cond, (F.col("twavg_po2") > c).cast("int")), *[F.col(t) for t in K.COVARIATES]])
              for c in K.PO2_CUTOFFS]
    design = models.long_design(f, groups)
    fits = models.fit_logistic(design, MODEL_TERMS)
    limits = models.profile_limits(fits, MODEL_TERMS, which=[1])
    rows = []
    for c in K.PO2_CUTOFFS:
        fit = fits.get(str(c)) or models.Fit(group=str(c), terms=["(intercept)", *MODEL_TERMS])
        r = models.wald_rows(fit)[1]
        lo, hi = limits.get((str(c), 1), (None, None))
        vals = [_exp(r["estimate"]), _exp(lo), _exp(hi), r["p_value"]]
        rows.append((c, *[None if v is None else round(v, 3) for v in vals]))
    return spark.createDataFrame(rows, "cutoff int, odds_ratio double, ci_low double, ci_high double, "
                                       "p_value double")


LOS_RESPONSES = ["los_icu", "los_hospital"]


def los_truncated_negbin(spark: SparkSession, base: str) -> DataFrame:
    """Zero-truncated negative binomial of whole days in unit and in hospital."""
    f = analysis_frame(spark, base)
    groups = []
    for r in LOS_RESPONSES:
        y = F.floor(F.col(r))
        groups.append((r, F.when(y >= 1, y), [F.col(t) for t in MODEL_TERMS]))
    design = models.long_design(f, groups)
    fits = models.fit_truncated_negbin(design, MODEL_TERMS)
    rows = []
    for r in LOS_RESPONSES:
        fit = fits.get(r) or models.Fit(group=r, terms=["(intercept)", *MODEL_TERMS, "log_size"])
        for x in models.ratio_rows(fit):
            rows.append((r, x["term"], x["estimate"], x["std_error"], x["ratio"], x["ci_low"],
                         x["ci_high"], x["p_value"]))
    return spark.createDataFrame(rows, "response string, term string, estimate double, std_error double, "
                                       "rate_ratio double, ci_low double, ci_high double, p_value double")


CASE_MIX_NUMERIC = ["age", "sapsii", "sofa", "comorbidity_liver", "comorbidity_cancer"]


def hospital_mortality_case_mix(spark: SparkSession, base: str) -> DataFrame:
    """What goes with death in hospital over the first stays of all adults, each factor tested as a whole."""
    s = Study(spark, base)
    people = s.t.patients.select("subject_id", "gender")
    types = s.t.admissions.select("hadm_id", "admission_type")
    stays = (s.stays.where((F.col("age") >= K.MIN_AGE) & (F.col("icustay_seq") == 1))
             .join(people, "subject_id", "left").join(types, "hadm_id", "left"))
    stays = derive.recode_levels(stays, "admission_type", K.ADMISSION_GROUPS, out="admission_group")
    stays = derive.replace_sentinel(stays, "age", K.MASKED_AGE_ABOVE, K.MASKED_AGE_VALUE)
    rows = joins.assemble_features(stays.select("icustay_id", "age", *DEMOGRAPHIC_CATEGORICAL), [
        s.outcomes.select("icustay_id", "death_hosp"), s.t.stay_scores.select("icustay_id", "sapsii", "sofa"),
        s.comorbidities.select("icustay_id", "comorbidity_liver", "comorbidity_cancer")], "icustay_id")
    stored = materialize(rows, work_folder(spark, "hospital_mortality_case_mix"))
    return factors.factor_model(stored, "death_hosp", CASE_MIX_NUMERIC, DEMOGRAPHIC_CATEGORICAL)


# -- survival -------------------------------------------------------------------------------

def kaplan_meier_icu(spark: SparkSession, base: str) -> DataFrame:
    """Kaplan-Meier survival in the unit by arm, discharge censoring."""
    km = survival.kaplan_meier(analysis_frame(spark, base), "los_icu", "death_icu", "hypero2")
    return km.withColumnRenamed("stratum", "hypero2")


def risk_table_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Stays still at risk in each arm at day ticks 0, 10, 20, ..."""
    rt = survival.risk_table(analysis_frame(spark, base), "los_icu", "hypero2", 10.0, K.STUDY_ARMS)
    return rt.withColumnRenamed("stratum", "hypero2")


def log_rank_icu(spark: SparkSession, base: str) -> DataFrame:
    """Log-rank test of unit survival between the two arms."""
    lr = survival.log_rank(analysis_frame(spark, base), "los_icu", "death_icu", "hypero2",
                           K.STUDY_ARMS, focus="hyper")
    return lr.withColumnRenamed("stratum", "hypero2")


def _cox(f: DataFrame) -> models.Fit:
    return survival.cox_regression(f, "los_icu", "death_icu", MODEL_TERMS)


def cox_icu_death(spark: SparkSession, base: str) -> DataFrame:
    """Cox model of unit death on hyperoxia and nine covariates, Efron ties."""
    fit = _cox(analysis_frame(spark, base))
    ex = fit.extra
    rows = []
    for r in survival.cox_rows(fit):
        rows.append((r["term"], r["estimate"], r["std_error"], r["hazard_ratio"], r["ci_low"],
                     r["ci_high"], r["p_value"], fit.n, ex.get("n_event", 0),
                     ex.get("lr_test") if fit.ok else None, ex.get("wald_test") if fit.ok else None,
                     ex.get("score_test") if fit.ok else None))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, hazard_ratio double, "
                                       "ci_low double, ci_high double, p_value double, n_used bigint, "
                                       "n_event bigint, lr_test double, wald_test double, score_test double")


def cox_concordance(spark: SparkSession, base: str) -> DataFrame:
    """Harrell's concordance of the Cox linear predictor with observed unit survival."""
    f = analysis_frame(spark, base)
    fit = _cox(f)
    rows = _complete(f, ["los_icu", *MODEL_TERMS])
    if not fit.ok:
        score = F.lit(None).cast("double")
    else:
        score = F.lit(0.0)
        for i, t in enumerate(MODEL_TERMS):
            score = score + F.lit(float(fit.beta[i])) * F.col(t).cast("double")
    return survival.concordance(rows.withColumn("_score", score), "los_icu", "death_icu", "_score")
