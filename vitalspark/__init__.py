"""Cohort and outcome analytics for intensive-care event tables, on Spark.

The package turns long event tables (lab results, cultures, prescriptions,
therapy episodes) into one row per unit stay, selects a cohort with an
auditable attrition funnel, computes a time-weighted exposure, and relates it
to outcomes through profiles, baseline tables, odds ratios, regression and
survival analysis.

Layout:

* ``sources``   typed readers and writers: tables, CSV, id lists, stage tables.
* ``functions`` column-level helpers: text matching, time arithmetic,
  rounding, tail probabilities of test statistics.
* ``operators`` generic ``DataFrame -> DataFrame`` operators: interval joins,
  pivots, windows, profiles, group comparisons, regression, survival.
* ``plans``     the study: clinical constants and one function per result.
* ``streaming`` incremental versions of stage tables, kept by upserts.
"""

__all__ = ["session"]
