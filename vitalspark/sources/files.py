"""File readers and writers: headed CSV, id lists, stage tables, snapshots."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType, na: str = "NA") -> tuple[DataFrame, DataFrame]:
    """Read headed CSV files under a schema: (rows, unreadable rows).

    Columns are found by the names in the header, so their order and further
    columns, such as the row names that some tools write first, don't matter;
    a column that the files lack is NULL. Empty values and ``na`` are missing. A row with a value that its type can't hold goes to
    the second table, as text with its column names.
    """
    text = spark.read.option("header", True).option("nullValue", na).csv(path)
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    found = {f.name: F.nullif(quoted(f.name), F.lit("")) if f.name in text.columns else F.lit(None).cast("string")
             for f in schema.fields}
    typed = {f.name: found[f.name].try_cast(f.dataType) for f in schema.fields}
    broken = F.exists(F.array(F.lit(False), *[found[n].isNotNull() & typed[n].isNull() for n in found]), lambda x: x)
    return text.where(~broken).select(*[value.alias(name) for name, value in typed.items()]), text.where(broken)


def write_csv(df: DataFrame, path: str, na: str = "NA") -> str:
    """Write a headed CSV folder, missing values as ``na``, replacing an earlier one."""
    (df.write.mode("overwrite").option("header", True).option("nullValue", na)
     .option("emptyValue", "").csv(path))
    return path


def parse_id_lines(lines: DataFrame, column: str = "line", name: str = "subject_id") -> DataFrame:
    """Turn raw text lines into distinct integer ids.

    Each line is trimmed of spaces, tabs and carriage returns at both ends; a
    line that is then a whole decimal integer gives one id, anything else
    (blank lines, a header, junk) gives nothing.
    """
    text = F.regexp_replace(F.col(column), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    ids = (lines.select(text.alias("_t"))
           .where(F.col("_t").rlike(r"^[0-9]+$"))
           .select(F.expr("try_cast(_t as bigint)").alias(name))
           .where(F.col(name).isNotNull()))
    return ids.distinct()


def read_id_list(spark: SparkSession, path: str, name: str = "subject_id") -> DataFrame:
    """Read a text file of one id per line into distinct ids."""
    return parse_id_lines(spark.read.text(path).withColumnRenamed("value", "line"), name=name)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a stage result as Parquet, replacing any earlier one, and read it back.

    Reading back cuts the lineage: later stages start from the stored table,
    so a lost executor re-reads files instead of recomputing the stage.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(df: DataFrame, table: str) -> DataFrame:
    """Make ``df`` the current version of the table in folder ``table`` and read it back.

    Every version lies in a folder of its own, and a small list names them in
    order. Readers of ``published`` go on with the version they began with and
    see the new one once it is complete; no earlier version is deleted.
    """
    spark = df.sparkSession
    path = f"{table}/versions/{uuid.uuid4().hex}"
    df.write.parquet(path)
    spark.range(1).select(F.current_timestamp().alias("at"), F.lit(path).alias("path")) \
        .write.mode("append").parquet(f"{table}/history")
    return published(spark, table)


def published(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of a table that ``publish`` wrote."""
    latest = spark.read.schema("at timestamp, path string").parquet(f"{table}/history").agg(
        F.max(F.struct("at", "path"))).first()[0]
    return spark.read.parquet(latest["path"])


_LEVELS_KEY = "levels"


def snapshot(df: DataFrame, levels: dict[str, list[str]], path: str) -> DataFrame:
    """Save a typed frame with the ordered levels of its categorical columns.

    Levels travel as column metadata inside the Parquet schema; the first
    level of each list is the baseline.
    """
    cols: list[Column] = []
    for name in df.columns:
        if name in levels:
            meta = {_LEVELS_KEY: list(levels[name])}
            cols.append(F.col(name).alias(name, metadata=meta))
        else:
            cols.append(F.col(name))
    out = df.select(cols)
    out.write.mode("overwrite").parquet(path)
    return load_snapshot(df.sparkSession, path)


def load_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def snapshot_levels(df: DataFrame) -> dict[str, list[str]]:
    """The ordered levels stored with a snapshot, per column."""
    out = {}
    for field in df.schema.fields:
        meta = field.metadata or {}
        if _LEVELS_KEY in meta:
            out[field.name] = list(meta[_LEVELS_KEY])
    return out


def levels_json(levels: dict[str, list[str]]) -> str:
    return json.dumps(levels, sort_keys=True)
