"""The hyperoxia study as a chain of Spark stages.

``Study(spark, base)`` reads the tables of one folder and exposes each stage
as a lazily built DataFrame: arterial panels, suspected infection, per-stay
features, cohort flags, septic panels, the shock cohort, the exposure and the
analysis frame. Stages that many later steps read can be written to a stage
folder (``stage_root``) and read back, which cuts the lineage so a lost
executor re-reads files instead of recomputing the pivot of every lab result.

All joins are on the stay, admission or subject key; every per-stay feature
is aggregated before it meets the spine, so the spine never fans out.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import flag, plus_days, plus_hours
from vitalspark.operators import derive, features, joins, temporal
from vitalspark.plans import constants as K
from vitalspark.session import work_folder
from vitalspark.sources.files import materialize, parse_id_lines
from vitalspark.sources.tables import COMORBIDITY_FLAGS, FIRST_DAY_LABS, SOURCE_FLAGS, Tables

PANEL_KEY = ["subject_id", "charttime"]


# What selection, exposure and summaries read of a panel, beside its specimen.
CORE_COLUMNS = ["lactate", "pco2", "ph", "po2"]


def core_panels(labevents: DataFrame) -> DataFrame:
    """Panels per (subject, sample time) with the specimen and the few values that the study reads."""
    wanted = ["specimen", *CORE_COLUMNS]
    return features.pivot_measurements(
        labevents, PANEL_KEY, "itemid", {i: c for i, c in K.GAS_NUMERIC_ITEMS.items() if c in wanted},
        {i: c for i, c in K.GAS_TEXT_ITEMS.items() if c in wanted}, order=wanted)


def gas_panels(labevents: DataFrame) -> DataFrame:
    """Wide blood-gas panels per (subject, sample time), any specimen."""
    return features.pivot_measurements(
        labevents, PANEL_KEY, "itemid", K.GAS_NUMERIC_ITEMS, K.GAS_TEXT_ITEMS,
        item_range=K.GAS_ITEM_RANGE, order=K.PANEL_COLUMNS)


def arterial_panels(panels: DataFrame, stays: DataFrame, bounded: bool = False) -> DataFrame:
    """Arterial panels paired with every stay of the subject (or only the stay they fall in)."""
    art = panels.where(F.col("specimen") == F.lit(K.ARTERIAL_SPECIMEN))
    cols = ["subject_id", "icustay_id"] + (["intime", "outtime"] if bounded else [])
    paired = joins.attach_measurements(
        stays.select(*cols), art, key="subject_id", bounded=bounded,
        before_hours=K.GAS_WINDOW_BEFORE_HOURS)
    return paired.select("subject_id", "icustay_id", "charttime", *[c for c in panels.columns if c not in PANEL_KEY])


def suspected_infection(stays: DataFrame, micro: DataFrame, orders: DataFrame,
                        matching_only: bool = False) -> DataFrame:
    """Per stay: a culture near admission and an order timed close to it.

    Cultures of the admission count when their time or date lies within a
    day of unit admission. The order time is the earliest qualifying order
    of the stay, of any drug, or only of anti-infective drugs with
    ``matching_only``.
    """
    spine = stays.select("icustay_id", "hadm_id", "intime")
    cult = temporal.window_join_any(
        spine, micro.select("hadm_id", "row_id", "charttime", "chartdate", "org_name"),
        key="hadm_id", spine_time="intime", event_times=["charttime", "chartdate"],
        before_hours=K.CULTURE_WINDOW_HOURS, after_hours=K.CULTURE_WINDOW_HOURS, how="inner")
    cultures = features.first_evidence(cult, "icustay_id", "row_id",
                                       ["charttime", "chartdate"], "org_name")
    qualifying = orders.where(F.col("drug_type").isin(K.ORDER_TYPES)
                              & F.col("route").isin(K.ORDER_ROUTES))
    atb = features.keyword_flag(qualifying, "icustay_id", "drug", K.ANTI_INFECTIVE_TERMS,
                                "startdate", out="atb_match", time_out="atb_time",
                                matching_only=matching_only)
    j = (stays.select("icustay_id").join(cultures, "icustay_id", "left")
         .join(atb.select("icustay_id", "atb_time"), "icustay_id", "left"))
    ct, at = F.col("culture_time"), F.col("atb_time")
    ontime = ((at > ct) & (at <= plus_hours(ct, K.ORDER_AFTER_CULTURE_HOURS))) | \
             ((at < ct) & (ct <= plus_hours(at, K.ORDER_BEFORE_CULTURE_HOURS)))
    culture = F.coalesce(F.col("culture"), F.lit(0))
    return j.select(
        "icustay_id",
        culture.cast("int").alias("culture"),
        F.col("culture_time"),
        F.coalesce(F.col("culture_positive"), F.lit(0)).cast("int").alias("culture_positive"),
        flag(ontime).alias("atb_ontime"),
        flag((culture == 1) & ontime).alias("infection"))


def first_day_gas_extremes(stays: DataFrame, panels: DataFrame) -> DataFrame:
    """Per stay: panel count (any time) and first-day lactate, pCO2 and pH extremes."""
    p = panels.select("icustay_id", "charttime", "lactate", "pco2", "ph").join(
        stays.select("icustay_id", "intime"), "icustay_id", "inner")
    t, t0 = F.col("charttime"), F.col("intime")
    first_day = t.between(plus_hours(t0, -K.GAS_WINDOW_BEFORE_HOURS), plus_hours(t0, K.FIRST_DAY_HOURS))
    agg = p.groupBy("icustay_id").agg(
        F.count(F.lit(1)).alias("abg_count"),
        F.max(F.when(first_day, F.col("lactate"))).alias("lactate_max_firstday"),
        F.max(F.when(first_day, F.col("pco2"))).alias("pco2_max_firstday"),
        F.min(F.when(first_day, F.col("ph"))).alias("ph_min_firstday"))
    return stays.select("icustay_id").join(agg, "icustay_id", "left")


def vasopressor_summary(stays: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per stay: first-day vasopressor start, norepinephrine hours and peak rate, first ventilation length."""
    e = episodes.select("icustay_id", "therapy", "episode_num", "starttime", "duration_hours", "rate")
    s = stays.select("icustay_id", "intime", "outtime")
    is_vaso = F.col("therapy") != F.lit("ventilation")
    onset = temporal.onset_within(F.col("intime"), F.col("outtime"), F.col("starttime"),
                                  K.FIRST_DAY_HOURS)
    per_stay = e.join(s, "icustay_id", "inner").groupBy("icustay_id").agg(
        F.max(flag(is_vaso & onset)).alias("vaso_firstday"),
        F.sum(F.when(F.col("therapy") == "norepinephrine", F.col("duration_hours")))
        .alias("norepinephrine_duration"),
        F.max(F.when(F.col("therapy") == "norepinephrine", F.col("rate")))
        .alias("norepinephrine_max_dose"),
        F.max(F.when((F.col("therapy") == "ventilation") & (F.col("episode_num") == 1),
                     F.col("duration_hours"))).alias("vent_first_duration"))
    out = s.select("icustay_id").join(per_stay, "icustay_id", "left")
    return out.select(
        "icustay_id",
        F.coalesce(F.col("vaso_firstday"), F.lit(0)).cast("int").alias("vaso_firstday"),
        F.coalesce(F.col("norepinephrine_duration"), F.lit(0.0)).alias("norepinephrine_duration"),
        F.coalesce(F.col("norepinephrine_max_dose"), F.lit(0.0)).alias("norepinephrine_max_dose"),
        F.col("vent_first_duration"))


def nosocomial_flags(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Per stay: hospital-acquired infection flags from its admission's codes; NULL without codes."""
    per_adm = features.code_flags(diagnoses, "hadm_id", "icd9_code", K.HOSPITAL_ACQUIRED_CODES)
    out = stays.select("icustay_id", "hadm_id").join(per_adm, "hadm_id", "left")
    return out.select("icustay_id", *[F.col(c).cast("int") for c in K.HOSPITAL_ACQUIRED_CODES])


def comorbidity_groups(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Per stay: eight comorbidity groups from the admission's seventeen flags."""
    j = stays.select("icustay_id", "hadm_id").join(
        admissions.select("hadm_id", *COMORBIDITY_FLAGS), "hadm_id", "left")
    r = derive.rollup_flags(j, K.COMORBIDITY_GROUPS, K.COMORBIDITY_PASSTHROUGH,
                            all_null_source=COMORBIDITY_FLAGS)
    return r.select("icustay_id", *K.COMORBIDITY_OUTPUT)


def stay_outcomes(stays: DataFrame, patients: DataFrame, admissions: DataFrame,
                  scores: DataFrame) -> DataFrame:
    """Per stay: deaths in unit, in hospital and within 30 days of admission, and body-mass index."""
    j = (stays.select("icustay_id", "subject_id", "hadm_id", "outtime")
         .join(patients.select("subject_id", "dod"), "subject_id", "left")
         .join(admissions.select("hadm_id", "admittime", "dischtime"), "hadm_id", "left")
         .join(scores.select("icustay_id", "weight", "height"), "icustay_id", "left"))
    j = derive.outcome_flags(j, "dod", {
        "death_icu": F.col("outtime"),
        "death_hosp": F.col("dischtime"),
        "death_thirtydays": plus_days("admittime", 30),
    })
    j = derive.body_mass_index(j, "weight", "height", out="bmi_firstday",
                               kg_out="weight_firstday", cm_out="height_firstday")
    return j.select("icustay_id", "death_icu", "death_hosp", "death_thirtydays",
                    "height_firstday", "weight_firstday", "bmi_firstday")


def eligibility_criteria() -> list[tuple[str, object]]:
    """The six eligibility criteria, in funnel order, over the per-stay feature columns."""
    return [
        ("age >= 18", F.col("age") >= K.MIN_AGE),
        ("first stay", F.col("icustay_seq") == 1),
        ("stay of at least one day", F.col("los_icu") >= K.MIN_LOS_DAYS),
        ("unit not CSRU, CCU or TSICU", ~F.col("first_careunit").isin(K.EXCLUDED_UNITS)),
        ("at least one arterial panel", F.col("abg_count") >= 1),
        ("first ventilation >= 24 h", F.col("vent_first_duration") >= K.MIN_FIRST_VENT_HOURS),
    ]


def exposure_arm(twavg: str = "twavg_po2", out: str = "hypero2"):
    return lambda df: derive.bin_exposure(df, twavg, K.ARM_BREAKS, K.ARM_LABELS, out)


class Study:
    """Lazily built stages of the study over the tables of one folder."""

    def __init__(self, spark: SparkSession, base: str, stage_root: str | None = None):
        self.spark = spark
        self.base = base
        self.t = Tables(spark, base)
        self.stage_root = stage_root

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        if self.stage_root is None:
            return df
        return materialize(df, f"{self.stage_root}/{name}")

    # -- panels -------------------------------------------------------------
    @cached_property
    def stays(self) -> DataFrame:
        return self.t.icustays

    @cached_property
    def panels(self) -> DataFrame:
        """All gas panels of every subject, any specimen."""
        return gas_panels(self.t.labevents)

    @cached_property
    def arterial_gas_panels(self) -> DataFrame:
        return arterial_panels(self.panels, self.stays)

    @cached_property
    def core_gas_panels(self) -> DataFrame:
        """The arterial panels with the core values only; all later steps start from them."""
        return self._stage(arterial_panels(core_panels(self.t.labevents), self.stays), "core_gas_panels")

    def store_panels(self) -> None:
        """Write the wide arterial panels as a stage and take the core values from there, not from a second pivot."""
        self.arterial_gas_panels = self._stage(self.arterial_gas_panels, "arterial_gas_panels")
        self.core_gas_panels = self._stage(self.arterial_gas_panels.select(
            "subject_id", "icustay_id", "charttime", "specimen", *CORE_COLUMNS), "core_gas_panels")

    @cached_property
    def bounded_gas_panels(self) -> DataFrame:
        return arterial_panels(self.panels, self.stays, bounded=True)

    # -- per-stay features ----------------------------------------------------
    def suspected_infection(self, matching_only: bool = False) -> DataFrame:
        return suspected_infection(self.stays, self.t.microbiologyevents,
                                   self.t.prescriptions, matching_only)

    @cached_property
    def infection(self) -> DataFrame:
        return self._stage(self.suspected_infection(), "suspected_infection")

    @cached_property
    def gas_extremes(self) -> DataFrame:
        return first_day_gas_extremes(self.stays, self.core_gas_panels)

    @cached_property
    def vasopressors(self) -> DataFrame:
        return vasopressor_summary(self.stays, self.t.therapy_episodes)

    @cached_property
    def nosocomial(self) -> DataFrame:
        return nosocomial_flags(self.stays, self.t.diagnoses_icd)

    @cached_property
    def comorbidities(self) -> DataFrame:
        return comorbidity_groups(self.stays, self.t.admissions)

    @cached_property
    def outcomes(self) -> DataFrame:
        return stay_outcomes(self.stays, self.t.patients, self.t.admissions, self.t.stay_scores)

    @cached_property
    def selection_features(self) -> DataFrame:
        """The per-stay columns that the selection criteria read."""
        s = self.stays.select("icustay_id", "subject_id", "hadm_id", "intime", "age",
                              "icustay_seq", "los_icu", "first_careunit")
        return joins.assemble_features(s, [
            self.infection.select("icustay_id", F.col("infection").alias("flag_infection")),
            self.gas_extremes.select("icustay_id", "abg_count", "lactate_max_firstday"),
            self.vasopressors.select("icustay_id", "vaso_firstday", "vent_first_duration"),
            self.t.stay_scores.select("icustay_id", "sofa"),
        ], "icustay_id")

    @cached_property
    def flags(self) -> DataFrame:
        """Per stay: eligibility, infection, sepsis and shock flags."""
        f = derive.eligibility_flag(self.selection_features,
                                    [c for _, c in eligibility_criteria()])
        f = derive.phenotype_flags(f, {
            "flag_sepsis": (F.col("flag_infection") == 1) & (F.col("sofa") >= K.MIN_SOFA),
        })
        f = derive.phenotype_flags(f, {
            "flag_shock": (F.col("flag_sepsis") == 1)
            & (F.col("lactate_max_firstday") >= K.MIN_LACTATE) & (F.col("vaso_firstday") == 1),
        })
        return f

    @cached_property
    def staged_flags(self) -> DataFrame:
        """The flags as a stored stage: every later selection step starts from it."""
        return self._stage(self.flags, "cohort_flags")

    @cached_property
    def cohort_flags(self) -> DataFrame:
        return self.flags.select("icustay_id", F.col("flag_include").cast("int"),
                                 F.col("flag_infection").cast("int"),
                                 F.col("flag_sepsis").cast("int"), F.col("flag_shock").cast("int"))

    @cached_property
    def stay_features(self) -> DataFrame:
        """Every unit stay with all its facts, features and selection flags."""
        people = self.t.patients.select("subject_id", "gender", "dob", "dod", "expire_flag")
        types = self.t.admissions.select("hadm_id", "admission_type")
        spine = self.stays.join(people, "subject_id", "left").join(types, "hadm_id", "left")
        return joins.assemble_features(spine, [
            self.infection.drop("infection"), self.gas_extremes, self.vasopressors, self.outcomes,
            self.t.stay_scores.drop("weight", "height"), self.comorbidities, self.nosocomial,
            self.staged_flags.select("icustay_id", *[F.col(f"flag_{c}").cast("int") for c in (
                "include", "infection", "sepsis", "shock")]),
        ], "icustay_id")

    # -- selection ------------------------------------------------------------
    @cached_property
    def septic_stays(self) -> DataFrame:
        """Eligible septic stays with their shock flag."""
        return self.staged_flags.where((F.col("flag_include") == 1) & (F.col("flag_sepsis") == 1)) \
            .select("icustay_id", "flag_shock")

    @cached_property
    def sepsis_gas_panels(self) -> DataFrame:
        p = self.arterial_gas_panels.join(self.septic_stays, "icustay_id", "inner")
        return p.select("subject_id", "icustay_id", "charttime", *K.PANEL_COLUMNS, "flag_shock")

    @cached_property
    def sepsis_po2(self) -> DataFrame:
        """The pO2 readings of the eligible septic stays."""
        return self.po2_readings().join(self.septic_stays, "icustay_id", "left_semi")

    @cached_property
    def excluded_ids(self) -> DataFrame:
        return parse_id_lines(self.t.review_exclusions)

    @cached_property
    def septic_cohort(self) -> DataFrame:
        """Eligible septic stays with their stay columns (the septic cohort export)."""
        return (self.stays.select("icustay_id", "subject_id", "hadm_id", "intime")
                .join(self.septic_stays, "icustay_id", "inner"))

    @cached_property
    def shock_cohort(self) -> DataFrame:
        shock = self.septic_cohort.where(F.col("flag_shock") == 1).drop("flag_shock")
        return joins.exclude_ids(shock, self.excluded_ids, "subject_id") \
            .select("icustay_id", "subject_id", "hadm_id", "intime")

    # -- exposure -------------------------------------------------------------
    def po2_readings(self) -> DataFrame:
        return self.core_gas_panels.select("icustay_id", "charttime", "po2")

    def twa_po2(self, stays: DataFrame | None = None, tail: str = "drop") -> DataFrame:
        spine = (stays if stays is not None else self.stays).select("icustay_id", "intime")
        return temporal.time_weighted_average(
            self.po2_readings(), spine, "icustay_id", "intime", "charttime", "po2",
            horizon_hours=K.FIRST_DAY_HOURS, tail=tail, out="twavg_po2")

    @cached_property
    def exposure_all_arms(self) -> DataFrame:
        """Shock cohort with the exposure, its arm (all arms) and the admission group."""
        c = self.shock_cohort
        twa = self.twa_po2(c)
        e = c.join(twa.select("icustay_id", "twavg_po2"), "icustay_id", "left")
        e = exposure_arm()(e)
        e = e.withColumn("hypero2_bin", F.when(F.col("hypero2") == "hyper", 1)
                         .when(F.col("hypero2") == "normo", 0).cast("int"))
        adm = self.t.admissions.select("hadm_id", "admission_type")
        e = e.join(adm, "hadm_id", "left")
        e = derive.recode_levels(e, "admission_type", K.ADMISSION_GROUPS, out="admission_group")
        return self._stage(e.select("icustay_id", "subject_id", "twavg_po2", "hypero2", "hypero2_bin",
                                    "admission_group"), "exposure_all_arms")

    @cached_property
    def exposure_cohort(self) -> DataFrame:
        return self.exposure_all_arms.where(F.col("hypero2").isin(K.STUDY_ARMS))

    # -- analysis frame -------------------------------------------------------
    @cached_property
    def po2_summary(self) -> DataFrame:
        p = self.sepsis_po2.join(
            self.stays.select("icustay_id", "intime"), "icustay_id", "inner")
        s = features.series_summary(p, "icustay_id", "charttime", "po2",
                                    until=F.col("charttime") <= plus_hours("intime", K.FIRST_DAY_HOURS),
                                    prefix="po2")
        return s.select("icustay_id", F.col("first_po2"), F.col("avg_24_po2"),
                        F.col("min_24_po2"), F.col("max_24_po2"), F.col("avg_whole_po2"),
                        F.col("min_whole_po2"), F.col("max_whole_po2"))

    @cached_property
    def source_labels(self) -> DataFrame:
        """Hand-entered sources, one row per stay (identical repeats count once)."""
        return self.t.source_labels.groupBy("icustay_id").agg(
            *[F.max(c).alias(c) for c in SOURCE_FLAGS])

    @cached_property
    def analysis_frame(self) -> DataFrame:
        """One row per exposure-cohort stay with every study variable."""
        return self.frame_of(self.exposure_cohort)

    @cached_property
    def stored_frame(self) -> DataFrame:
        """The analysis frame as a stored stage, for jobs that read it many times."""
        return self._stage(self.analysis_frame, "analysis_frame")

    def frame_of(self, e: DataFrame) -> DataFrame:
        """Every study variable of the stays of ``e``, which has their exposure and arm."""
        stays = self.stays.select("icustay_id", "hadm_id", "first_careunit",
                                  "first_wardid", "intime", "outtime", "los_icu", "los_hospital", "age",
                                  "icustay_seq")
        pat = self.t.patients.select("subject_id", "gender", "dob", "dod", "expire_flag")
        scores = self.t.stay_scores.select("icustay_id", "sofa", "sapsii", "apsiii", "rrt",
                                           *FIRST_DAY_LABS)
        frame = joins.assemble_features(e.join(pat, "subject_id", "left"), [
            stays,
            self.po2_summary,
            self.vasopressors,
            self.outcomes,
            self.gas_extremes,
            scores,
            self.comorbidities,
            self.nosocomial,
            self.source_labels,
        ], "icustay_id")
        frame = frame.join(self.septic_stays, "icustay_id", "left")
        frame = derive.replace_sentinel(frame, "age", K.MASKED_AGE_ABOVE, K.MASKED_AGE_VALUE)
        return frame.withColumnRenamed("bmi_firstday", "bmi").select(*ANALYSIS_COLUMNS)


_shared: ContextVar[dict[str, Study] | None] = ContextVar("shared_studies", default=None)


@contextmanager
def shared_run() -> Iterator[None]:
    """Inside the block all jobs over the same tables share one study, so each stage is built and written once."""
    token = _shared.set({})
    try:
        yield
    finally:
        _shared.reset(token)


def staged_study(spark: SparkSession, base: str, job: str) -> Study:
    """A study that writes its stages to a fresh folder of this job run, or the one of the ``shared_run``."""
    fresh = lambda: Study(spark, base, stage_root=work_folder(spark, job))
    shared = _shared.get()
    if shared is None:
        return fresh()
    if base not in shared:
        shared[base] = fresh()
    return shared[base]


# Column order and kinds of the analysis frame.
ANALYSIS_KINDS: dict[str, str] = {
    "icustay_id": "id", "subject_id": "id", "hadm_id": "id",
    "first_po2": "numeric", "avg_24_po2": "numeric", "min_24_po2": "numeric",
    "max_24_po2": "numeric", "avg_whole_po2": "numeric", "min_whole_po2": "numeric",
    "max_whole_po2": "numeric",
    "first_careunit": "category", "first_wardid": "numeric", "admission_group": "category",
    "intime": "time", "outtime": "time", "los_icu": "numeric", "los_hospital": "numeric",
    "vent_first_duration": "numeric", "vaso_firstday": "flag",
    "norepinephrine_duration": "numeric", "norepinephrine_max_dose": "numeric",
    "age": "numeric", "gender": "category", "dob": "time", "dod": "time", "expire_flag": "flag", "height_firstday": "numeric",
    "weight_firstday": "numeric", "bmi": "numeric", "icustay_seq": "numeric",
    "abg_count": "numeric", "lactate_max_firstday": "numeric", "pco2_max_firstday": "numeric",
    "ph_min_firstday": "numeric",
    **{c: "numeric" for c in FIRST_DAY_LABS},
    "rrt": "flag", **{c: "flag" for c in K.COMORBIDITY_OUTPUT},
    "sofa": "numeric", "sapsii": "numeric", "apsiii": "numeric",
    **{c: "flag" for c in K.HOSPITAL_ACQUIRED_CODES},
    **{c: "flag" for c in SOURCE_FLAGS},
    "death_thirtydays": "flag", "death_icu": "flag", "death_hosp": "flag", "flag_shock": "flag",
    "twavg_po2": "numeric", "hypero2": "category", "hypero2_bin": "flag",
}
ANALYSIS_COLUMNS = list(ANALYSIS_KINDS)


def columns_of_kind(*kinds: str) -> list[str]:
    return [c for c, k in ANALYSIS_KINDS.items() if k in kinds]
