"""The course of made-up stays, on small tables built here, and the hazard model against a direct fit."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_models import _logit_numpy
from vitalspark.operators import temporal
from vitalspark.plans import courses
from vitalspark.sources.tables import SCHEMAS

T0 = dt.datetime(2150, 1, 1, 10, 30)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def table(spark, name, *rows):
    return spark.createDataFrame([tuple(r.get(f) for f in SCHEMAS[name].names) for r in rows], SCHEMAS[name])


def sample(time, **values):
    items = {"po2": 50821, "lactate": 50813}
    found = [dict(subject_id=1, itemid=50800, charttime=at(time), value="ART")]
    return found + [dict(subject_id=1, itemid=items[k], charttime=at(time), valuenum=float(v)) for k, v in values.items()]


def test_hourly_states(spark):
    stays = table(spark, "icustays", dict(icustay_id=7, subject_id=1, intime=T0, outtime=at(3.5)),
                  dict(icustay_id=8, subject_id=1, intime=at(500)), dict(icustay_id=9, subject_id=2, intime=T0, outtime=T0))
    labs = table(spark, "labevents", *sample(-7, po2=50), *sample(-6, po2=60), *sample(1, lactate=3), *sample(2.999, po2=90),
                 *sample(3.75, po2=95), *sample(4, po2=99))
    episodes = table(spark, "therapy_episodes",
                     dict(icustay_id=7, therapy="ventilation", starttime=at(-2), endtime=at(1)),
                     dict(icustay_id=7, therapy="norepinephrine", starttime=at(2.5), rate=0.2),
                     dict(icustay_id=7, therapy="norepinephrine", starttime=at(3), endtime=at(3.1), rate=float("nan")))
    people = table(spark, "patients", dict(subject_id=1, dod=dt.datetime(2150, 1, 1)))
    got = [tuple(r) for r in courses.hourly_states(stays, labs, episodes, people).orderBy("hour").collect()]
    ages = [round(r[4], 3) for r in got]
    assert [r[:4] for r in got] == [(7, 0, at(0), 60.0), (7, 1, at(1), 60.0), (7, 2, at(2), 90.0), (7, 3, at(3), 95.0)]
    assert ages == [7.0, 8.0, 0.001, 0.25]
    assert [r[7] for r in got] == [None, 3.0, 3.0, 3.0]
    assert [r[8:] for r in got] == [(1, 0, 0.0, 0), (0, 0, 0.0, 0), (0, 1, 0.2, 0), (0, 1, 0.2, 1)]


def test_hours_are_filled_in_after_ordering_the_changes(spark):
    stays = table(spark, "icustays", dict(icustay_id=7, subject_id=1, intime=T0, outtime=at(5000)))
    episodes = table(spark, "therapy_episodes",
                     dict(icustay_id=7, therapy="dopamine", starttime=at(10), endtime=at(20)),
                     dict(icustay_id=7, therapy="vasopressin", starttime=at(15.5), endtime=at(4000)),
                     dict(icustay_id=7, therapy="ventilation", starttime=at(4999)))
    hours = courses.hourly_states(stays, table(spark, "labevents", *sample(100, po2=80)), episodes, table(spark, "patients"))
    plan = hours._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(sequence(hour") < plan.index("Window")  # nearer to the result
    rows = hours.orderBy("hour").collect()
    assert [r["hour"] for r in rows] == list(range(5000))
    assert [r["hour"] for r in rows if r["vasopressor"]] == list(range(10, 4000))
    assert [r["hour"] for r in rows if r["ventilated"]] == [4999]
    assert [r["hour"] for r in rows if r["po2"] is None] == list(range(100))


def test_numbers_run_on_over_days(spark):
    rows = [(k, at(random.Random(i).randrange(200)), i) for i in range(300) for k in (1, 2)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, i long")
    got = temporal.number_in_order(df, "k", "t", ["i"]).collect()
    for k in (1, 2):
        expected = sorted((t, i) for key, t, i in rows if key == k)
        assert [(r["t"], r["i"]) for r in sorted((r for r in got if r["k"] == k), key=lambda r: r["position"])] == expected
    assert {r["position"] for r in got} == set(range(1, 301))


def test_antibiotic_delay(spark):
    day = lambda d: dt.datetime(2150, 1, d)
    isolate = dict(hadm_id=1, chartdate=day(5), spec_type_desc="BLOOD", org_name="E. COLI")
    cultures = table(
        spark, "microbiologyevents",
        dict(isolate, ab_name="TRIMETHOPRIM/SULFA", interpretation="S"), dict(isolate, ab_name="CEFEPIME", interpretation="S"),
        dict(isolate, ab_name="CEFEPIME", interpretation="R"), dict(isolate, ab_name=" /X", interpretation="S"),
        dict(isolate, org_name="YEAST"), dict(isolate, org_name=""), dict(isolate, org_name=None),
        dict(isolate, org_name="STAPH", ab_name="OXACILLIN", interpretation="S"))
    order = dict(hadm_id=1, drug_type="MAIN", route="IV")
    orders = table(
        spark, "prescriptions", dict(order, drug="Magnesium Sulfate", startdate=day(5)),
        dict(order, drug="Cefepime", startdate=day(5)), dict(order, drug="Sulfameth/Trimethoprim DS", startdate=day(1), enddate=day(4)),
        dict(order, drug="Sulfameth/Trimethoprim DS", startdate=day(8)), dict(order, drug="oxacillin", startdate=day(2), enddate=day(5)),
        dict(order, drug="Sulfameth/Trimethoprim DS", startdate=day(6), route="NG"))
    got = {r["org_name"]: tuple(r)[4:] for r in courses.antibiotic_delay(cultures, orders).collect()}
    assert got == {"E. COLI": (2, day(8), 3), "YEAST": (0, None, None), "STAPH": (1, day(2), 0)}


def _hours(spark, deaths):
    rng = np.random.default_rng(4)
    n = 5000
    po2, ph, lactate = rng.uniform(50, 200, n), rng.normal(7.35, 0.08, n), rng.gamma(2, 1.5, n)
    flags = rng.integers(0, 2, (2, n))
    sofa, age, hour = rng.integers(2, 15, n), rng.uniform(18, 89, n), rng.integers(0, 200, n)
    chance = 1 / (1 + np.exp(4 - 0.8 * (po2 <= 70) - 0.3 * lactate))
    died = (rng.random(n) < chance).astype(int) * deaths
    columns = [np.arange(n) // 10, hour, po2, ph, lactate, *flags, sofa, age, died]
    rows = [tuple(x.item() for x in r) for r in zip(*columns)] + [(-1, 0, None, 7.4, 1.0, 0, 0, 5, 40.0, 1)]
    df = spark.createDataFrame(rows, "icustay_id long, hour int, po2 double, ph double, lactate double, ventilated int, "
                                     "vasopressor int, sofa int, age double, died int")
    return df, np.column_stack([po2 <= 70, po2 > 120, ph, lactate, *flags, sofa, age, hour / 24]).astype(float), died


def test_hazard_model_is_the_direct_fit(spark):
    df, x, died = _hours(spark, 1)
    got = courses.hazard_model(df).collect()
    beta, cov, _ = _logit_numpy(x, died)
    assert [r["term"] for r in got] == ["(intercept)", *courses.HAZARD_TERMS]
    assert [r["estimate"] for r in got] == pytest.approx(list(beta), rel=1e-4, abs=1e-6)
    assert [r["std_error"] for r in got] == pytest.approx(list(np.sqrt(np.diag(cov))), rel=1e-4)
    assert {tuple(r)[-3:] for r in got} == {(5000, 500, int(died.sum()))}


@pytest.mark.parametrize("empty", [False, True])
def test_hazard_without_deaths_has_no_estimates(spark, empty):
    df, _, _ = _hours(spark, 0)
    got = courses.hazard_model(df.where(F.lit(not empty))).collect()
    assert len(got) == 10 and all(r["estimate"] is None and r["odds_ratio"] is None for r in got)
    assert {tuple(r)[-3:] for r in got} == {(0, 0, 0) if empty else (5000, 500, 0)}
