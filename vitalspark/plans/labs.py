"""Lab-result jobs: ingest into the results table and per-item distribution checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import nan_to_null
from vitalspark.operators import temporal
from vitalspark.plans import constants as K
from vitalspark.session import work_folder
from vitalspark.sources.ingest import ingest_lab_results
from vitalspark.sources.tables import table_path, load_table

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def labevents_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Clean, deduplicated lab results written partitioned by item, bad rows quarantined."""
    out = work_folder(spark, "labevents_ingest")
    return ingest_lab_results(spark, table_path(base, "labevents"), f"{out}/labevents",
                              f"{out}/labevents_quarantine")


def item_quantiles(labs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per item: count, exact min and max, approximate quartiles of numeric results.

    Exact repeats (same ``row_id``) count once. The quartiles come from
    mergeable sketches, so each task summarises its own rows and a hot item
    never gathers in one place.
    """
    v = F.col("valuenum")
    rows = (labs.where(v.isNotNull() & ~F.isnan(v))
            .select("row_id", "itemid", "valuenum").dropDuplicates(["row_id"]))
    q = F.percentile_approx("valuenum", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("n"), F.min("valuenum").alias("min"), q.alias("_q"),
        F.max("valuenum").alias("max"))
        .select("itemid", "n", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("q3"), "max"))


def lab_item_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of numeric results for every lab item."""
    return item_quantiles(load_table(spark, base, "labevents"))


RESULT_KEY = ["subject_id", "itemid", "charttime"]


def latest_versions(labs: DataFrame) -> DataFrame:
    """One row per result (subject, item, sample time): the version that was filed last.

    Rows with the same ``row_id`` are copies and count once. The last version
    stands even if it is empty; nothing is filled in from earlier ones. Rows
    are dealt out by result once, which serves both the removal of copies and
    the choice of the version.
    """
    versions = (labs.withColumn("valuenum", nan_to_null("valuenum"))
                .repartition(*RESULT_KEY).dropDuplicates([*RESULT_KEY, "row_id"]))
    last = F.max(F.struct("storetime", "row_id", "hadm_id", "value", "valuenum", "valueuom"))
    first = F.min(F.struct("storetime", "row_id", "valuenum"))
    kept = versions.groupBy(*RESULT_KEY).agg(
        last.alias("last"), first.alias("first"), F.count(F.lit(1)).alias("n_versions"))
    return kept.select(*RESULT_KEY, *[f"last.{c}" for c in (
        "row_id", "hadm_id", "storetime", "value", "valuenum", "valueuom")],
        "n_versions", F.col("first.valuenum").alias("first_valuenum"))


def corrected_lab_results(spark: SparkSession, base: str) -> DataFrame:
    """The valid version of every laboratory result; later corrections replace earlier ones."""
    return latest_versions(load_table(spark, base, "labevents"))


def first_day_extremes(stays: DataFrame, labs: DataFrame) -> DataFrame:
    """Per stay: the extreme of each laboratory value from six hours before to a day after admission.

    Only positive numbers count. The item filter and the columns reach the
    scan, and repeated rows change nothing.
    """
    items = sorted({i for ids in K.FIRST_DAY_LAB_ITEMS.values() for i in ids})
    v = F.col("valuenum")
    results = (labs.where(F.col("itemid").isin(items) & (v > 0) & ~F.isnan(v))
               .select("subject_id", "itemid", "charttime", "valuenum"))
    near = temporal.window_join(
        stays.select("icustay_id", "subject_id", "intime"), results, "subject_id", "intime", "charttime",
        K.GAS_WINDOW_BEFORE_HOURS, K.FIRST_DAY_HOURS, how="inner")
    aggs = []
    for name, ids in K.FIRST_DAY_LAB_ITEMS.items():
        extreme = F.min if name.endswith("_min") else F.max
        aggs.append(extreme(F.when(F.col("itemid").isin(ids), v)).alias(name))
    return stays.select("icustay_id").join(near.groupBy("icustay_id").agg(*aggs), "icustay_id", "left")


def first_day_labs(spark: SparkSession, base: str) -> DataFrame:
    """First-day laboratory extremes of every unit stay, from the raw results."""
    return first_day_extremes(load_table(spark, base, "icustays"), load_table(spark, base, "labevents"))
