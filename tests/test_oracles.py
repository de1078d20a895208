"""Each job that plain SQL can state agrees with an independent DuckDB query."""

import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root
from vitalspark.plans import courses, diagnoses, labs, selection
from vitalspark.plans.oracles import ORACLE_SQL

JOBS = {
    "arterial_gas_panels": selection.arterial_gas_panels,
    "bounded_gas_panels": selection.bounded_gas_panels,
    "first_day_gas_extremes": selection.first_day_gas_extremes,
    "suspected_infection": selection.suspected_infection,
    "suspected_infection_matching": selection.suspected_infection_matching,
    "vasopressor_summary": selection.vasopressor_summary,
    "nosocomial_flags": selection.nosocomial_flags,
    "comorbidity_groups": selection.comorbidity_groups,
    "stay_outcomes": selection.stay_outcomes,
    "cohort_flags": selection.cohort_flags,
    "sepsis_gas_panels": selection.sepsis_gas_panels,
    "exclusion_ids": selection.exclusion_ids,
    "shock_cohort_export": selection.shock_cohort_export,
    "source_label_template": selection.source_label_template,
    "po2_series_summary": selection.po2_series_summary,
    "first_po2_ties": selection.first_po2_ties,
    "twa_po2_all_stays": selection.twa_po2_all_stays,
    "twa_po2_closed_window": selection.twa_po2_closed_window,
    "diagnoses_with_titles": diagnoses.diagnoses_with_titles,
    "corrected_lab_results": labs.corrected_lab_results,
    "first_day_labs": labs.first_day_labs,
    "vasopressor_periods": selection.vasopressor_periods,
    "hourly_stay_grid": courses.hourly_stay_grid,
    "stay_timeline": courses.stay_timeline,
    "effective_antibiotic_delay": courses.effective_antibiotic_delay,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    expected = duck(base, ORACLE_SQL[name])
    assert_same(JOBS[name](spark, base), expected)
