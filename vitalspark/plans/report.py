"""The whole study in one run: every stage, cohort file and result table, and the reported results."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.plans import analysis, selection
from vitalspark.plans import constants as K
from vitalspark.plans.study import Study, shared_run, staged_study
from vitalspark.sources.files import materialize, snapshot, write_csv

TABLES = [
    selection.attrition_funnel,
    analysis.table_one_demographics, analysis.table_one_sources, analysis.table_one_biology,
    analysis.table_one_survivors, analysis.table_one_outcomes,
    analysis.crude_odds_ratios, analysis.adjusted_odds_table, analysis.los_truncated_negbin,
    analysis.cox_icu_death, analysis.kaplan_meier_icu, analysis.risk_table_ticks, analysis.log_rank_icu,
]


def _write_stages(s: Study) -> None:
    """Stage tables, cohort files and both analysis frames, beside the stages that ``s`` keeps itself.

    The lab results are pivoted once: all later steps read the stored panels.
    """
    s.store_panels()
    for name in ("stay_features", "sepsis_gas_panels", "septic_cohort"):
        materialize(getattr(s, name), f"{s.stage_root}/{name}")
    write_csv(s.septic_cohort, f"{s.stage_root}/cohort_sepsis_csv", na="")
    write_csv(s.shock_cohort, f"{s.stage_root}/cohort_shock_csv")
    levels = {"admission_group": ["Elective", "Emergency/Urgent"]}
    snapshot(s.frame_of(s.exposure_all_arms), levels | {"hypero2": K.ARM_LEVELS}, f"{s.stage_root}/frame_all_arms")
    snapshot(s.stored_frame, levels | {"hypero2": K.STUDY_ARMS}, f"{s.stage_root}/frame_study_arms")


def _stays_used(frame: DataFrame) -> DataFrame:
    """Rows (item, used): the stays that enter the models of each response."""
    present = reduce(Column.__and__, [F.col(t).isNotNull() for t in analysis.MODEL_TERMS])
    enters = {o: F.col(o).isNotNull() for o in K.MORTALITY_OUTCOMES} | {r: F.col(r) >= 1 for r in analysis.LOS_RESPONSES}
    counts = frame.agg(*[F.count_if(present & rule).alias(name) for name, rule in enters.items()])
    return counts.unpivot([], list(enters), "item", "used")


def study_run(spark: SparkSession, base: str) -> DataFrame:
    """The study's reported results, one row each (section, item), from one cohort built once.

    Everything on the way stays behind in one folder of the run: the stage
    tables, the cohort files, the analysis frames and under ``results`` each
    result table under its job's name. A result that does not exist is NULL.
    """
    with shared_run():
        s = staged_study(spark, base, "study_run")
        _write_stages(s)
        tables = {job.__name__: materialize(job(spark, base), f"{s.stage_root}/results/{job.__name__}") for job in TABLES}
        used = _stays_used(s.stored_frame)
        in_arms = s.stored_frame.where("los_icu is not null").count()
    null = F.lit(None).cast("double")

    def rows(section: str, job: Callable, item: Column, n: Column, *values: Column, where: str = "true") -> DataFrame:
        names = ["estimate", "ci_low", "ci_high", "p_value"]
        return tables[job.__name__].where(where).select(
            F.lit(section).alias("section"), item.cast("string").alias("item"), n.cast("bigint").alias("n"),
            *[v.alias(name) for v, name in zip(values, names)])

    limits = [F.col("ci_low"), F.col("ci_high"), F.col("p_value")]
    exposure = f"term = '{K.EXPOSURE_TERM}'"
    counted = lambda df: df.drop("n").join(used, "item").withColumnRenamed("used", "n")
    return reduce(DataFrame.unionByName, [
        rows("flowchart", selection.attrition_funnel, F.col("step"), F.col("remaining"), null, null, null, null),
        rows("crude", analysis.crude_odds_ratios, F.col("outcome"), F.expr("a + b + c + d"), F.col("odds_ratio"), *limits),
        counted(rows("adjusted", analysis.adjusted_odds_table, F.col("outcome"), null, F.col("odds_ratio"), *limits, where=exposure)),
        counted(rows("stay", analysis.los_truncated_negbin, F.col("response"), null, F.col("rate_ratio"), *limits, where=exposure)),
        rows("survival", analysis.cox_icu_death, F.lit("hazard_ratio"), F.col("n_used"), F.col("hazard_ratio"), *limits, where=exposure),
        rows("survival", analysis.log_rank_icu, F.lit("log_rank"), F.lit(in_arms), F.col("chi_square"), null, null,
             F.col("p_value"), where="hypero2 = 'hyper'"),
    ])
