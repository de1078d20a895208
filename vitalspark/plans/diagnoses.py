"""Diagnosis-code jobs: titles, most frequent codes of the cohort, code reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.operators import joins, reshape
from vitalspark.plans.study import Study, staged_study

TOP_CODES = 20


def diagnoses_with_titles(spark: SparkSession, base: str) -> DataFrame:
    """Every coded diagnosis with its short title; unknown and NULL codes keep a NULL title."""
    s = Study(spark, base)
    d = s.t.diagnoses_icd.select("row_id", "subject_id", "hadm_id", "seq_num", "icd9_code")
    return joins.lookup_codes(d, s.t.d_icd_diagnoses, "icd9_code", ["short_title"]) \
        .select("row_id", "subject_id", "hadm_id", "seq_num", "icd9_code", "short_title")


def _cohort_diagnoses(s: Study) -> tuple[DataFrame, int]:
    cohort = s.exposure_cohort.select("icustay_id", "subject_id")
    subjects = cohort.select("subject_id").distinct()
    dx = joins.restrict_to_cohort(s.t.diagnoses_icd, subjects, "subject_id")
    return dx, cohort.count()


def top_cohort_diagnoses(spark: SparkSession, base: str, k: int = TOP_CODES) -> DataFrame:
    """The ``k`` codes with most diagnosis rows among the cohort's subjects (all admissions).

    Every row counts, repeats included; a NULL code is a group of its own.
    Ties break by code ascending with NULL last; the share is of the cohort
    size.
    """
    s = staged_study(spark, base, "top_cohort_diagnoses")
    dx, n_cohort = _cohort_diagnoses(s)
    counts = dx.groupBy("icd9_code").agg(F.count(F.lit(1)).alias("n"))
    top = reshape.top_k(counts, [F.col("n").desc(), F.col("icd9_code").asc_nulls_last()], k)
    titled = joins.lookup_codes(top, s.t.d_icd_diagnoses, "icd9_code", ["short_title"])
    return (titled.select("rank", "icd9_code", "short_title", F.col("n").cast("bigint"),
                          F.round(100.0 * F.col("n") / F.lit(n_cohort), 1).alias("pct"))
            .orderBy("rank"))


def cohort_code_reach(spark: SparkSession, base: str) -> DataFrame:
    """Every code of the cohort's subjects ranked by the number of distinct subjects carrying it."""
    s = staged_study(spark, base, "cohort_code_reach")
    dx, n_cohort = _cohort_diagnoses(s)
    counts = (dx.where(F.col("icd9_code").isNotNull())
              .select("icd9_code", "subject_id").distinct()
              .groupBy("icd9_code").agg(F.count(F.lit(1)).alias("n")))
    # One row per distinct code: bounded by the code dictionary, not by the
    # number of diagnoses, so a single ordered window over it stays small.
    order = Window.orderBy(F.col("n").desc(), F.col("icd9_code").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    titled = joins.lookup_codes(ranked, s.t.d_icd_diagnoses, "icd9_code", ["short_title"])
    return titled.select("rank", "icd9_code", "short_title", F.col("n").cast("bigint"),
                         F.round(100.0 * F.col("n") / F.lit(n_cohort), 1).alias("pct"))
