"""Jobs on the course of each stay: its state hour by hour, its timeline, the delay of
effective antibiotics, and the hazard of death at the current oxygen level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.functions.columns import flag, hours_between, nan_to_null, non_empty, plus_hours
from vitalspark.operators import derive, models, temporal
from vitalspark.plans import constants as K
from vitalspark.plans.labs import latest_versions
from vitalspark.plans.study import CORE_COLUMNS, core_panels, staged_study
from vitalspark.session import work_folder
from vitalspark.sources.files import materialize, write_csv
from vitalspark.sources.tables import Tables


def _later(time: str, hours: str) -> Column:
    """A time plus a whole number of hours that a column holds."""
    return F.col(time) + F.make_dt_interval(F.lit(0), F.col(hours))


def hourly_states(stays: DataFrame, labevents: DataFrame, episodes: DataFrame, patients: DataFrame,
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row per stay and hour from admission until discharge: latest gases, running therapies, death.

    A gas value stands until the next one of its kind; samples from six hours
    before admission count. Only the hours in which a stay's state changes are
    shuffled and ordered; each is repeated until the next change at the very
    end, so memory follows the recorded events, not the length of the stays.
    ``keep`` names columns of ``stays`` that every hour carries along. Stays
    without an end have no rows.
    """
    spine = stays.where(F.col("outtime") > F.col("intime")).select(
        "icustay_id", "subject_id", "intime", "outtime",
        F.ceil(hours_between("outtime", "intime")).cast("int").alias("n_hours"), *keep)

    arterial = core_panels(labevents).where(F.col("specimen") == K.ARTERIAL_SPECIMEN).drop("specimen")
    opened = spine.select("icustay_id", "subject_id", "intime", "n_hours",
                          plus_hours("intime", -K.GAS_WINDOW_BEFORE_HOURS).alias("opens"),
                          _later("intime", "n_hours").alias("closes"))
    gases = (temporal.join_by_day(opened, arterial, "subject_id", "opens", "closes", "charttime")
             .where((F.col("charttime") >= F.col("opens")) & (F.col("charttime") < F.col("closes")))
             .select("icustay_id", F.greatest(F.floor(hours_between("charttime", "intime")), F.lit(0)).cast("int").alias("hour"),
                     "charttime", *CORE_COLUMNS))

    first = F.greatest(F.floor(hours_between("starttime", "intime")), F.lit(0))
    last = F.least(F.ceil(hours_between("endtime", "intime")), F.col("n_hours")) - 1  # least skips a missing end
    running = (episodes.join(spine.select("icustay_id", "intime", "n_hours"), "icustay_id")
               .withColumns({"first": first.cast("int"), "last": last.cast("int")}).where("first <= last"))
    # A therapy counts from its first hour on and no longer after its last; a rate is known hour by hour.
    switched = running.select("icustay_id", "n_hours", "therapy", F.explode(F.array(
        F.struct(F.col("first").alias("hour"), F.lit(1).alias("step")),
        F.struct((F.col("last") + 1).alias("hour"), F.lit(-1).alias("step")))).alias("at")).where("at.hour < n_hours").select(
        "icustay_id", "at.hour", F.when(F.col("therapy") == "ventilation", F.col("at.step")).alias("ventilations"),
        F.when(F.col("therapy") != "ventilation", F.col("at.step")).alias("vasopressors"))
    rates = running.where((F.col("therapy") == "norepinephrine") & nan_to_null("rate").isNotNull()).select(
        "icustay_id", F.explode(F.sequence("first", "last")).alias("hour"), "rate")

    changes = spine.select("icustay_id", F.lit(0).alias("hour"))
    for facts in (gases, switched, rates):
        changes = changes.unionByName(facts, allowMissingColumns=True)
    measured = {c: F.when(F.col(c).isNotNull(), F.col("charttime")) for c in CORE_COLUMNS}
    per_change = changes.repartition("icustay_id").groupBy("icustay_id", "hour").agg(
        *[F.max_by(c, time).alias(c) for c, time in measured.items()], F.max(measured["po2"]).alias("po2_time"),
        F.sum("ventilations").alias("ventilations"), F.sum("vasopressors").alias("vasopressors"),
        F.coalesce(F.max("rate"), F.lit(0.0)).alias("norepinephrine_rate"))
    by_hour = Window.partitionBy("icustay_id").orderBy("hour")
    state = per_change.select(
        "icustay_id", "hour", F.lead("hour").over(by_hour).alias("next"), "norepinephrine_rate",
        *[F.last(c, ignorenulls=True).over(by_hour).alias(c) for c in [*CORE_COLUMNS, "po2_time"]],
        flag(F.sum("ventilations").over(by_hour) > 0).alias("ventilated"),
        flag(F.sum("vasopressors").over(by_hour) > 0).alias("vasopressor"))

    ends = spine.join(patients.select("subject_id", "dod"), "subject_id", "left").select(
        "icustay_id", "intime", "n_hours", F.when(F.col("dod") <= F.col("outtime"), F.col("n_hours") - 1).alias("last_hour"), *keep)
    until = F.coalesce("next", "n_hours") - 1
    hours = state.join(ends, "icustay_id").withColumn("hour", F.explode(F.sequence(F.col("hour"), until)))
    return hours.withColumn("hour_start", _later("intime", "hour")).select(
        "icustay_id", "hour", "hour_start", "po2",
        hours_between(plus_hours("hour_start", 1), "po2_time").alias("po2_age"), "pco2", "ph", "lactate",
        "ventilated", "vasopressor", "norepinephrine_rate", flag(F.col("hour") == F.col("last_hour")).alias("died"), *keep)


def hourly_stay_grid(spark: SparkSession, base: str) -> DataFrame:
    """State of every unit stay hour by hour, the table behind time-varying analyses."""
    t = Tables(spark, base)
    return hourly_states(t.icustays, t.labevents, t.therapy_episodes, t.patients)


HAZARD_TERMS = ["hypo", "hyper", "ph", "lactate", "ventilated", "vasopressor", "sofa", "age", "day"]


def hazard_model(hours: DataFrame) -> DataFrame:
    """Logistic model of death within the hour on the current state; pO2 in the middle arm is the baseline.

    ``hours`` are hourly states with the stay's ``age`` and ``sofa``; those
    with a missing term are left out. One row per term with the numbers of
    hours, stays and deaths used. Estimates are NULL without a unique finite
    maximum.
    """
    _, low, high, _ = K.ARM_BREAKS
    po2 = F.col("po2")
    design = derive.complete_cases(hours, ["po2", "ph", "lactate", "sofa", "age"]).select(
        "icustay_id", "died", flag(po2 <= low).alias("hypo"), flag(po2 > high).alias("hyper"), "ph", "lactate",
        "ventilated", "vasopressor", "sofa", "age", (F.col("hour") / 24).alias("day"))
    stored = materialize(design, work_folder(hours.sparkSession, "hazard_model"))
    counts = stored.groupBy("icustay_id").agg(F.count("*").alias("n"), F.sum("died").alias("died")).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum("died"), F.lit(0))).first()
    rows = models.long_design(stored, [("died", F.col("died"), [F.col(c) for c in HAZARD_TERMS])])
    fit = models.fit_logistic(rows, HAZARD_TERMS).get("died") or models.Fit("died", ["(intercept)", *HAZARD_TERMS])
    if "design" in fit.extra:
        fit.extra["design"].unpersist()
    values = ["term", "estimate", "std_error", "ratio", "ci_low", "ci_high", "p_value"]
    return hours.sparkSession.createDataFrame(
        [(*[r[v] for v in values], *counts) for r in models.ratio_rows(fit)],
        "term string, estimate double, std_error double, odds_ratio double, ci_low double, ci_high double, "
        "p_value double, n_hours bigint, n_stays bigint, n_deaths bigint")


def hourly_po2_hazard(spark: SparkSession, base: str) -> DataFrame:
    """Whether the current oxygen level goes with death in the unit, over every hour of all adult stays."""
    t = Tables(spark, base)
    adults = derive.replace_sentinel(t.icustays.where(F.col("age") >= K.MIN_AGE), "age", K.MASKED_AGE_ABOVE, K.MASKED_AGE_VALUE)
    # Age and score join the stays, which are few, and not their hours.
    scored = adults.join(t.stay_scores.select("icustay_id", "sofa"), "icustay_id")
    return hazard_model(hourly_states(scored, t.labevents, t.therapy_episodes, t.patients, keep=["age", "sofa"]))


def subject_events(t: Tables) -> DataFrame:
    """Lab results, cultures, orders and deaths of every subject in one form; ``date_only`` marks mere dates."""
    def events(rows: DataFrame, source: str, record: str, time: Column, item: Column, value: Column, date_only: Column) -> DataFrame:
        return rows.select("subject_id", time.alias("event_time"), date_only.cast("int").alias("date_only"),
                           F.lit(source).alias("source"), F.col(record).alias("record_id"),
                           item.cast("string").alias("item"), value.cast("string").alias("value"))

    c, yes, no = F.col, F.lit(1), F.lit(0)
    return (events(latest_versions(t.labevents), "lab", "row_id", c("charttime"), c("itemid"), c("value"), no)
            .unionByName(events(t.microbiologyevents, "culture", "row_id", F.coalesce("charttime", "chartdate"),
                                c("spec_type_desc"), c("org_name"), flag(c("charttime").isNull())))
            .unionByName(events(t.prescriptions, "order", "row_id", c("startdate"), c("drug"), c("route"), yes))
            .unionByName(events(t.patients.where(c("dod").isNotNull()), "death", "subject_id", c("dod"),
                                F.lit(None), F.lit(None), yes)))


def timelines(t: Tables) -> DataFrame:
    """Every event of every stay, not yet numbered.

    Events of a subject belong to all stays that they fall in, mere dates by
    day; therapies belong to the stay that they name.
    """
    stays = t.icustays.select("icustay_id", "subject_id", "intime", "outtime")
    events = subject_events(t)
    closed = temporal.join_by_day(stays, events, "subject_id", "intime", "outtime", "event_time").where(
        (F.col("date_only") == 1) | F.col("event_time").between(F.col("intime"), F.col("outtime")))
    still_open = stays.where(F.col("outtime").isNull()).join(events, "subject_id").where(
        F.col("event_time") >= F.when(F.col("date_only") == 1, F.date_trunc("day", "intime").cast("timestamp_ntz"))
        .otherwise(F.col("intime")))
    names = ["icustay_id", "event_time", "date_only", "source", "record_id", "item", "value"]
    episodes = t.therapy_episodes.join(stays.select("icustay_id"), "icustay_id", "left_semi")
    therapies = [episodes.where(F.col(time).isNotNull()).select(
        "icustay_id", F.col(time).alias("event_time"), F.lit(0).alias("date_only"), F.lit(source).alias("source"),
        F.col("episode_id").alias("record_id"), F.col("therapy").alias("item"), F.lit(None).cast("string").alias("value"))
        for source, time in (("therapy_start", "starttime"), ("therapy_end", "endtime"))]
    return closed.select(names).unionByName(still_open.select(names)).unionByName(therapies[0]).unionByName(therapies[1])


def stay_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Everything recorded during each unit stay in order of time.

    The timelines of the septic-shock stays, which reviewers label by hand,
    are also written as CSV beside the stored events.
    """
    s = staged_study(spark, base, "stay_timeline")
    stored = materialize(timelines(s.t), f"{s.stage_root}/stay_events")
    numbered = temporal.number_in_order(stored, "icustay_id", "event_time", ["source", "record_id"]).select(
        "icustay_id", "position", "event_time", "date_only", "source", "record_id", "item", "value")
    reviewed = s.septic_stays.where(F.col("flag_shock") == 1).select("icustay_id")
    write_csv(numbered.join(reviewed, "icustay_id", "left_semi").repartition("icustay_id")
              .sortWithinPartitions("icustay_id", "position"), f"{s.stage_root}/review_timelines_csv", na="")
    return numbered


ISOLATE = ["hadm_id", "chartdate", "spec_type_desc", "org_name"]


def antibiotic_delay(micro: DataFrame, orders: DataFrame) -> DataFrame:
    """Per isolate: tested antibiotics that it is susceptible to, and the days until one of them was ordered.

    An antibiotic counts if some test says so and none says otherwise. An
    order covers it when its drug contains the tested name up to a slash, in
    any case. An order that runs already at the culture's date gives 0 days;
    without any such order date and delay are NULL.
    """
    says = lambda *codes: F.max(flag(F.col("interpretation").isin(*codes)))
    tested = (micro.where(non_empty("org_name")).groupBy(*ISOLATE, "ab_name")
              .agg(says("S").alias("works"), says("R", "I").alias("fails"))
              .withColumn("susceptible", flag(F.col("ab_name").isNotNull() & (F.col("works") == 1) & (F.col("fails") == 0)))
              .withColumn("name", F.lower(F.trim(F.substring_index("ab_name", "/", 1)))))
    given = (orders.where(F.col("drug_type").isin(K.ORDER_TYPES) & F.col("route").isin(K.ORDER_ROUTES))
             .groupBy("hadm_id", F.lower("drug").alias("drug"), "enddate").agg(F.min("startdate").alias("startdate")))
    t, o = tested.alias("t"), given.alias("o")
    covers = ((F.col("t.hadm_id") == F.col("o.hadm_id")) & (F.col("t.susceptible") == 1) & (F.col("t.name") != "")
              & F.contains(F.col("o.drug"), F.col("t.name"))
              & (F.col("o.enddate").isNull() | (F.col("o.enddate") >= F.col("t.chartdate"))))
    per_drug = t.join(o, covers, "left").groupBy(*[F.col(f"t.{c}").alias(c) for c in [*ISOLATE, "ab_name", "susceptible"]]) \
        .agg(F.min("o.startdate").alias("startdate"))
    return per_drug.groupBy(*ISOLATE).agg(
        F.sum("susceptible").alias("n_susceptible"), F.min("startdate").alias("effective_date")).withColumn(
        "delay_days", F.when(F.col("effective_date").isNotNull(),
                             F.greatest(F.date_diff("effective_date", "chartdate"), F.lit(0))))


def effective_antibiotic_delay(spark: SparkSession, base: str) -> DataFrame:
    """Days from each positive culture to the first order of an antibiotic that its organism is susceptible to."""
    t = Tables(spark, base)
    return antibiotic_delay(t.microbiologyevents, t.prescriptions)
