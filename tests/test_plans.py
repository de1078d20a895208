"""Plan checks: pushed-down scans, no row-at-a-time Python, no unpartitioned window on raw rows."""

import re

import pytest

from vitalspark.plans.study import Study


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def study(spark, sf001):
    return Study(spark, sf001)


@pytest.mark.parametrize("stage", ["arterial_gas_panels", "infection", "cohort_flags", "analysis_frame"])
def test_no_row_python_udf(study, stage):
    plan = plan_of(getattr(study, stage))
    assert "BatchEvalPython" not in plan


def test_lab_scan_is_pruned_and_filtered(study):
    plan = plan_of(study.arterial_gas_panels)
    scan = [line for line in plan.splitlines() if "labevents" in line]
    assert scan, plan
    assert any("itemid" in line and "GreaterThanOrEqual" in line for line in scan)
    assert all("storetime" not in line for line in scan)


def test_windows_are_partitioned(study):
    plan = plan_of(study.twa_po2(tail="drop"))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows, plan
    assert all("icustay_id" in spec for spec in windows), windows


def test_later_steps_pivot_only_the_items_they_read(study):
    plan = plan_of(study.exposure_cohort)
    scans = [line for line in plan.splitlines() if "FileScan" in line and "labevents" in line]
    assert scans and all("In(itemid, [50800,50813,50818,50820,50821])" in line for line in scans), scans


def test_every_stay_has_one_feature_row(study):
    features = study.stay_features
    assert len(set(features.columns)) == len(features.columns)
    assert features.count() == features.select("icustay_id").distinct().count() == study.stays.count()


def test_flag_table_copies_no_table_of_stays(spark, tmp_path):
    from vitalspark.sources.tables import SCHEMAS
    from vitalspark.streaming.flag_table import flags_for

    for name in ("icustays", "stay_scores", "therapy_episodes", "labevents", "microbiologyevents", "prescriptions"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    plan = flags_for(spark, str(tmp_path))._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_core_values_come_from_stored_panels(spark, sf0001, tmp_path):
    from vitalspark.plans.study import Study

    stored, direct = Study(spark, sf0001, str(tmp_path)), Study(spark, sf0001).core_gas_panels
    stored.store_panels()
    assert all("/arterial_gas_panels/" in f for f in stored.arterial_gas_panels.inputFiles())
    assert stored.core_gas_panels.columns == direct.columns
    assert sorted(map(repr, stored.core_gas_panels.collect())) == sorted(map(repr, direct.collect())) != []
