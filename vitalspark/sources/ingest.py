"""Ingest of raw lab-result files into a clean, partitioned results table.

The raw files are read under the fixed schema. Rows missing a required
field go to a quarantine table with the reason; the rest are kept once per
``row_id`` (exact repeats collapse), NaN numeric values become NULL and the
text value is kept as filed. The table is partitioned by ``itemid`` so that
readers of one item family (for example the blood gases) prune every other
partition.

Resuming is idempotent: rows whose ``row_id`` is already in the table are
skipped, so a run that stopped after committing part of the input and is
started again adds only what is missing. Spark's job commit makes each
append all-or-nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.functions.columns import nan_to_null
from vitalspark.sources.tables import SCHEMAS

LAB_COLUMNS = [f.name for f in SCHEMAS["labevents"].fields]
REQUIRED = ["row_id", "subject_id", "itemid", "charttime"]


def _exists(spark: SparkSession, path: str) -> bool:
    """True once a run has committed rows to the folder, wherever it is stored."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and any(
        s.getPath().getName().startswith(("itemid=", "part-")) for s in fs.listStatus(hpath))


def read_raw(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Read raw result files under the fixed schema.

    CSV and JSON inputs keep unparsable lines in ``_corrupt`` so they can be
    quarantined; Parquet files must match the schema's column types.
    """
    schema: T.StructType = SCHEMAS["labevents"]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(source).withColumn("_corrupt", F.lit(None).cast("string"))
    with_corrupt = T.StructType(schema.fields + [T.StructField("_corrupt", T.StringType())])
    reader = (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", "_corrupt"))
    if fmt == "csv":
        return reader.option("header", True).csv(source)
    return reader.json(source)


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with a reason)."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in REQUIRED]
    reason = F.coalesce(F.when(F.col("_corrupt").isNotNull(), F.lit("unparsable")), *missing)
    tagged = raw.withColumn("_reason", reason)
    bad = tagged.where(F.col("_reason").isNotNull())
    good = tagged.where(F.col("_reason").isNull()).drop("_reason", "_corrupt")
    return good, bad


def clean(good: DataFrame) -> DataFrame:
    """One row per ``row_id`` with NaN numeric values as NULL."""
    return (good.dropDuplicates(["row_id"])
            .withColumn("valuenum", nan_to_null("valuenum"))
            .select(*LAB_COLUMNS))


def ingest_lab_results(spark: SparkSession, source: str, table: str, quarantine: str,
                       fmt: str = "parquet") -> DataFrame:
    """Append the new rows of ``source`` to ``table`` and return the whole table."""
    good, bad = split_valid(read_raw(spark, source, fmt))
    rows = clean(good)
    if _exists(spark, table):
        done = spark.read.parquet(table).select("row_id")
        rows = rows.join(done, "row_id", "left_anti")
    # A rebalance gives a common item several tasks and files, a repartition by key only one.
    (rows.hint("rebalance", "itemid").write.mode("append").partitionBy("itemid").parquet(table))
    refused = bad.select(*LAB_COLUMNS, F.col("_reason").alias("reason"), F.col("_corrupt").alias("raw"))
    if _exists(spark, quarantine):
        refused = refused.subtract(spark.read.schema(refused.schema).parquet(quarantine))
    refused.write.mode("append").parquet(quarantine)
    return read_results(spark, table)


def read_results(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*[F.col(f.name).cast(f.dataType)
                                              for f in SCHEMAS["labevents"].fields])
