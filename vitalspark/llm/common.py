"""Helpers shared by the corpus operators: stage tables, row numbers, Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.session import shared_root, work_folder

# Texts handled at once inside a task, in bytes; it bounds the memory of a Python worker.
SLICE_BYTES = 2_000_000


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


_recorders: list[list[str]] = []


@contextmanager
def recorded(folders: list[str]) -> Iterator[None]:
    """Note the folders of all stage tables that are written inside the block."""
    _recorders.append(folders)
    try:
        yield
    finally:
        _recorders.pop()


def remove_stages(spark: SparkSession, folders: list[str]) -> None:
    """Delete stage tables noted by ``recorded``, once nothing reads them any more, and forget them."""
    while folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = work_folder(spark, name)
    for folders in _recorders:
        folders.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``checkpoint()`` in the shared folder, for small tables inside loops."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """The rows with a stable unique ``row``, their columns kept together in ``doc``.

    The table is written first, so the numbers stay the same however often it
    is read, and no column name of the input can clash with later ones.
    """
    return staged(docs.select(F.monotonically_increasing_id().alias("row"),
                              F.struct("*").alias("doc")), name)


def keep_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The original columns of those numbered rows whose ``row`` is in ``kept``."""
    return rows.join(kept.select("row"), "row", "left_semi").select("doc.*")


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes (one row at least)."""
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def texts_of(batch: pa.RecordBatch, text: str) -> list[str]:
    return batch.column(text).fill_null("").to_pylist()
