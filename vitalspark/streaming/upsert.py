"""Keyed upserts into a Parquet table, one touched bucket at a time.

A keyed table is stored as Parquet partitioned by ``_bucket = pmod(xxhash64(key), n)``.
An upsert reads only the buckets its updates fall in (partition pruning),
merges them with the updates, writes the merged buckets to a staging folder,
and then replaces exactly those buckets with dynamic partition overwrite.
Untouched buckets are never read or rewritten.

Merges are either replacement (the update row wins) or column-wise
``max``/``min``. Both are idempotent: applying the same batch twice gives
the same table, which is what lets a restarted stream replay its last batch
safely.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"
DELETED = "_deleted"
DEFAULT_BUCKETS = 16


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True once the table folder holds at least one bucket."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(st.getPath().getName().startswith(f"{BUCKET}=") for st in fs.listStatus(hpath))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The live rows of a keyed table (deleted keys are kept as marked rows and left out here)."""
    return spark.read.parquet(path).where(~F.col(DELETED)).drop(BUCKET, DELETED)


def create_table(df: DataFrame, path: str, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> None:
    """Write a keyed table from scratch, replacing any earlier one."""
    (df.withColumn(DELETED, F.lit(False)).withColumn(BUCKET, bucket_of(keys, buckets))
     .hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(BUCKET).parquet(path))


def upsert(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
           combine: Mapping[str, str] | None = None, deletes: DataFrame | None = None,
           buckets: int = DEFAULT_BUCKETS, staging_root: str | None = None) -> int:
    """Merge ``updates`` (and remove ``deletes`` keys) into the keyed table at ``path``.

    ``updates`` must hold one row per key.

    ``combine`` maps a column to ``"max"`` or ``"min"``; columns not named
    take the update's value when the key is updated. Returns the number of
    buckets rewritten.
    """
    keys = list(keys)
    combine = dict(combine or {})
    up = updates.withColumn(BUCKET, bucket_of(keys, buckets))
    touched = up.select(BUCKET)
    if deletes is not None:
        dels = deletes.select(*keys).withColumn(BUCKET, bucket_of(keys, buckets))
        touched = touched.unionByName(dels.select(BUCKET))
    # At most ``buckets`` numbers.
    changed = sorted(r[0] for r in touched.distinct().collect())
    if not changed:
        return 0
    if not table_exists(spark, path):
        create_table(updates, path, keys, buckets)
        return len(changed)
    current = spark.read.parquet(path).where(F.col(BUCKET).isin(changed))
    value_cols = [c for c in updates.columns if c not in keys]
    # Each side's values under their own names, so no column is resolved
    # through a join alias.
    cur = current.select(*keys, BUCKET, F.col(DELETED).alias("_c_deleted"),
                         *[F.col(c).alias(f"_c_{c}") for c in value_cols])
    new = up.select(*keys, BUCKET, F.lit(True).alias("_in_update"),
                    *[F.col(c).alias(f"_u_{c}") for c in value_cols])
    j = cur.join(new, on=keys + [BUCKET], how="full")
    updated = F.col("_in_update").isNotNull()
    cols = [F.col(k) for k in keys]
    for c in value_cols:
        uc, cc = F.col(f"_u_{c}"), F.col(f"_c_{c}")
        stored = F.when(~(F.col("_c_deleted") & updated), cc)  # a deleted key that returns starts anew
        if combine.get(c) == "max":
            cols.append(F.greatest(uc, stored).alias(c))
        elif combine.get(c) == "min":
            cols.append(F.least(uc, stored).alias(c))
        else:
            cols.append(F.when(updated, uc).otherwise(cc).alias(c))
    deleted = F.when(updated, F.lit(False)).otherwise(F.coalesce(F.col("_c_deleted"), F.lit(False)))
    merged = j.select(*cols, deleted.alias(DELETED), F.col(BUCKET))
    if deletes is not None:
        # Deleted keys stay as marked rows, so a bucket never becomes empty and
        # its rewrite always replaces the old files.
        gone = deletes.select(*keys).distinct().withColumn("_gone", F.lit(True))
        merged = merged.join(gone, on=keys, how="left").withColumn(
            DELETED, F.col(DELETED) | F.coalesce(F.col("_gone"), F.lit(False))).drop("_gone")
    staging = f"{staging_root or path + '_staging'}/{uuid.uuid4().hex}"
    # Large buckets are written by several tasks each.
    merged.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(staging)
    staged = spark.read.parquet(staging)
    (staged.select(*updates.columns, DELETED, BUCKET).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path))
    _remove(spark, staging)
    return len(changed)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this upsert wrote itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
