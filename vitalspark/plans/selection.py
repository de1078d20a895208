"""Cohort-selection jobs: stage tables, per-stay features, flags, cohort files, funnel.

Each job takes a session and the folder holding the tables and returns a
DataFrame. Jobs that produce a stage table or a file write it under the
session's shared folder (``spark.checkpoint.dir``) and return the stored
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import hours_between
from vitalspark.operators import reshape, temporal
from vitalspark.plans import constants as K
from vitalspark.plans.study import Study, eligibility_criteria, staged_study
from vitalspark.session import shared_root, work_folder
from vitalspark.sources.files import materialize, publish, read_csv, snapshot, write_csv
from vitalspark.sources.tables import SOURCE_FLAGS, Tables


def arterial_gas_panels(spark: SparkSession, base: str) -> DataFrame:
    """Wide arterial gas panels, each paired with every unit stay of its subject; written as a stage table."""
    return materialize(Study(spark, base).arterial_gas_panels, work_folder(spark, "arterial_gas_panels"))


def bounded_gas_panels(spark: SparkSession, base: str) -> DataFrame:
    """Arterial panels paired only with the stays they were drawn in ([intime - 6 h, outtime])."""
    return Study(spark, base).bounded_gas_panels


def first_day_gas_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Per stay: arterial panel count and first-day lactate and pCO2 maxima and pH minimum."""
    return Study(spark, base).gas_extremes


def suspected_infection(spark: SparkSession, base: str) -> DataFrame:
    """Per stay: culture near admission, order timing and the suspected-infection flag; written as a stage table."""
    s = staged_study(spark, base, "suspected_infection")
    return s.infection


def suspected_infection_matching(spark: SparkSession, base: str) -> DataFrame:
    """Suspected infection timed on anti-infective orders only."""
    return Study(spark, base).suspected_infection(matching_only=True)


def vasopressor_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per stay: first-day vasopressor onset, norepinephrine hours and peak rate, first ventilation length."""
    return Study(spark, base).vasopressors


def vasopressor_periods(spark: SparkSession, base: str) -> DataFrame:
    """Per stay: continuous periods of vasopressor support, whatever the drug."""
    infusions = Tables(spark, base).therapy_episodes.where(F.col("therapy") != "ventilation")
    periods = temporal.merge_intervals(infusions, "icustay_id", "starttime", "endtime", "therapy")
    return periods.select(
        "icustay_id", F.col("period").cast("int").alias("period_num"), F.col("start").alias("starttime"),
        F.col("end").alias("endtime"), hours_between("end", "start").alias("duration_hours"),
        F.size("labels").alias("n_drugs"))


def nosocomial_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per stay: four hospital-acquired infection flags from the admission's codes."""
    return Study(spark, base).nosocomial


def comorbidity_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per stay: eight comorbidity groups from the admission's seventeen flags."""
    return Study(spark, base).comorbidities


def stay_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per stay: death in unit, in hospital and within 30 days, and first-day body-mass index."""
    return Study(spark, base).outcomes


def cohort_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per stay: eligibility, infection, sepsis and septic-shock flags."""
    return Study(spark, base).cohort_flags


def stay_features(spark: SparkSession, base: str) -> DataFrame:
    """Every unit stay with its patient, admission, scores, features, outcomes and selection flags.

    The table to start another cohort from: nothing is filtered out.
    """
    return staged_study(spark, base, "stay_features").stay_features


def sepsis_gas_panels(spark: SparkSession, base: str) -> DataFrame:
    """Arterial panels of eligible septic stays with the stay's shock flag; written as a stage table."""
    s = staged_study(spark, base, "sepsis_gas_panels")
    return materialize(s.sepsis_gas_panels, f"{s.stage_root}/sepsis_gas_panels")


def first_po2_ties(spark: SparkSession, base: str) -> DataFrame:
    """Earliest non-missing pO2 of each eligible septic stay, every panel tied at that time kept."""
    p = staged_study(spark, base, "first_po2_ties").sepsis_po2
    return temporal.first_observation(p, "icustay_id", "charttime", "po2") \
        .select("icustay_id", "charttime", "po2")


def po2_series_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per eligible septic stay: first pO2 and first-day and whole-series mean, min and max."""
    return staged_study(spark, base, "po2_series_summary").po2_summary


def exclusion_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct subject ids parsed from the raw chart-review exclusion lines."""
    return Study(spark, base).excluded_ids


def shock_cohort_export(spark: SparkSession, base: str) -> DataFrame:
    """Septic-shock stays of eligible patients minus excluded subjects; both cohort files are written."""
    s = staged_study(spark, base, "shock_cohort_export")
    out = work_folder(spark, "shock_cohort_export")
    write_csv(s.septic_cohort, f"{out}/cohort_sepsis_csv", na="")
    write_csv(s.shock_cohort, f"{out}/cohort_shock_csv", na="NA")
    return read_csv(spark, f"{out}/cohort_shock_csv", s.shock_cohort.schema)[0]


def source_label_template(spark: SparkSession, base: str) -> DataFrame:
    """Annotation sheet: one row per septic-shock stay with nine empty source columns, by subject.

    It becomes the current version of the published table ``infectious_sources``.
    """
    s = staged_study(spark, base, "source_label_template")
    shock = s.septic_cohort.where(F.col("flag_shock") == 1)
    sheet = shock.select("subject_id", "icustay_id", "hadm_id",
                         *[F.lit(None).cast("int").alias(c) for c in SOURCE_FLAGS])
    stored = publish(sheet.orderBy("subject_id", "icustay_id"), f"{shared_root(spark)}/vitalspark/infectious_sources")
    return stored.orderBy("subject_id", "icustay_id")


def twa_po2_all_stays(spark: SparkSession, base: str) -> DataFrame:
    """Time-weighted first-day arterial pO2 of every stay (the window is not closed at 24 h)."""
    return staged_study(spark, base, "twa_po2_all_stays").twa_po2(tail="drop")


def twa_po2_closed_window(spark: SparkSession, base: str) -> DataFrame:
    """Time-weighted first-day pO2 with the window closed at 24 h by the next reading."""
    return staged_study(spark, base, "twa_po2_closed_window").twa_po2(tail="close")


def exposure_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Shock cohort with exposure, arm and admission group; normoxic and hyperoxic stays kept.

    The typed frame is saved twice, with all arms and without the hypoxic
    arm, with ordered levels (baseline ``normo``) stored beside the data.
    """
    s = staged_study(spark, base, "exposure_cohort")
    out = work_folder(spark, "exposure_cohort")
    levels = {"hypero2": K.ARM_LEVELS, "admission_group": ["Elective", "Emergency/Urgent"]}
    snapshot(s.exposure_all_arms, levels, f"{out}/exposure_all_arms")
    kept = snapshot(s.exposure_cohort, {**levels, "hypero2": K.STUDY_ARMS}, f"{out}/exposure_cohort")
    return kept


def attrition_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Stays left after each cumulative selection criterion, then the two arm sizes."""
    s = staged_study(spark, base, "attrition_funnel")
    arms = s.exposure_all_arms.select("icustay_id", "hypero2")
    excluded = s.excluded_ids.withColumn("_excluded", F.lit(True))
    f = (s.staged_flags.join(arms, "icustay_id", "left")
         .join(excluded, "subject_id", "left"))
    criteria = eligibility_criteria() + [
        ("sepsis", F.col("flag_sepsis") == 1),
        ("septic shock", F.col("flag_shock") == 1),
        ("not excluded on review", F.col("_excluded").isNull()),
        ("arm normo or hyper", F.col("hypero2").isin(K.STUDY_ARMS)),
    ]
    arm_steps = [("normo", F.col("hypero2") == "normo"), ("hyper", F.col("hypero2") == "hyper")]
    return reshape.attrition(f, criteria, arm_steps)
