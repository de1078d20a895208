"""Effects, counts and p-values of the study as text for forest plots and printed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.plans import analysis, diagnoses
from vitalspark.plans.study import shared_run

# Readable names of the model terms, in the order of the models.
TERM_LABELS = dict(zip(analysis.MODEL_TERMS, [
    "Hyperoxemia", "SOFA score", "Hepatic comorbidity", "Cancer", "Serum lactate", "pH", "Bicarbonate",
    "Bilirubin", "Creatinine", "Other/unknown infection source"]))

# Each effect table with its columns for item and level, its ratio and the decimals to print.
EFFECTS = [
    (analysis.crude_odds_ratios, "outcome", None, "odds_ratio", 2),
    (analysis.adjusted_odds_table, "outcome", "term", "odds_ratio", 2),
    (analysis.univariate_odds, "predictor", None, "odds_ratio", 2),
    (analysis.los_truncated_negbin, "response", "term", "rate_ratio", 2),
    (analysis.cox_icu_death, "term", None, "hazard_ratio", 2),
    (analysis.cutoff_sweep_crude, "cutoff", None, "odds_ratio", 3),
    (analysis.cutoff_sweep_adjusted, "cutoff", None, "odds_ratio", 3),
]
TABLES = [analysis.table_one_demographics, analysis.table_one_sources, analysis.table_one_biology,
          analysis.table_one_survivors, analysis.table_one_outcomes]


def cell(template: str, places: int, first: Column, *others: Column) -> Column:
    """Numbers put into a template; a missing first number gives NULL, other missing ones print NA."""
    text = lambda c: F.coalesce(F.when(c.isNotNull() & ~F.isnan(c), F.format_string(f"%.{places}f", c)), F.lit("NA"))
    shown = [text(c.cast("double")) for c in (first, *others)]
    return F.when(first.isNotNull() & ~F.isnan(first.cast("double")), F.format_string(template, *shown))


def _rows(df: DataFrame, source: str, item: str, level: str | None, stratum: str | None, text: Column,
          p: Column, title: Column | None = None) -> DataFrame:
    key = lambda c: F.col(c).cast("string") if c else F.lit(None).cast("string")
    named = F.create_map(*[F.lit(x) for pair in TERM_LABELS.items() for x in pair])
    last = F.coalesce(key(level), key(item))
    p_text = F.when(p < 0.001, "<0.001").otherwise(cell("%s", 3, p))
    return df.select(F.lit(source).alias("source"), key(item).alias("item"), key(level).alias("level"),
                     key(stratum).alias("stratum"),
                     (title if title is not None else F.coalesce(named[last], last)).alias("label"),
                     text.alias("cell"), p_text.alias("p_text"))


def effect_table_formatted(spark: SparkSession, base: str) -> DataFrame:
    """One row per row of the effect tables, the baseline tables and the most common diagnoses."""
    with shared_run():
        return _effect_table(spark, base)


def _effect_table(spark: SparkSession, base: str) -> DataFrame:
    parts = []
    for job, item, level, ratio, places in EFFECTS:
        text = cell("%s [%s-%s]", places, F.col(ratio), F.col("ci_low"), F.col("ci_high"))
        parts.append(_rows(job(spark, base), job.__name__, item, level, None, text, F.col("p_value")))
    count = F.col("count").cast("string")
    for job in TABLES:
        counted = F.when(F.col("count").isNotNull(), F.concat(
            count, F.coalesce(cell(" (%s)", 1, F.col("pct")), F.lit(" (NA)"))))
        text = (F.when(F.col("test") == "chisq", counted)
                .when(F.col("test") == "anova", cell("%s (%s)", 2, F.col("mean"), F.col("sd")))
                .otherwise(cell("%s [%s, %s]", 2, F.col("median"), F.col("q1"), F.col("q3"))))
        parts.append(_rows(job(spark, base), job.__name__, "variable", "level", "stratum", text, F.col("p_value")))
    top = diagnoses.top_cohort_diagnoses(spark, base)
    text = F.concat(F.col("n").cast("string"), cell(" (%s)", 1, F.col("pct")))
    parts.append(_rows(top, "top_cohort_diagnoses", "icd9_code", None, None, text,
                       F.lit(None).cast("double"), F.col("short_title")))
    return reduce(DataFrame.unionByName, parts)
