"""From raw documents to packed training sequences.

Each stage is a function of (session, documents, table folder). Its result is
written as Parquet and read again as the documents of the next one, so the
stage tables that it worked with are removed when the next stage begins.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import exact, line_rules, packing, secret_scan, simhash
from vitalspark.llm.common import documents, recorded, remove_stages, staged
from vitalspark.llm.jobs import tokenizer_file


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_used: list[str] = []  # stage tables of the latest stage


def _tidy(stage: Stage) -> Stage:
    """Remove the stage tables of the stage before, and note those of this one."""
    @wraps(stage)
    def call(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_stages(spark, _used)
        with recorded(_used):
            return stage(spark, docs, sf_dir)
    return call


def _counted(docs: DataFrame) -> DataFrame:
    """Documents whose text has changed, with their length counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@_tidy
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject poor documents and take lines out that many documents of a host share."""
    return _counted(line_rules.apply_quality_rules(docs))


@_tidy
def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents with the same text."""
    return exact.drop_exact_duplicates(docs)


@_tidy
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


@_tidy
def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return _counted(secret_scan.redact_secrets(docs))


@_tidy
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("secret scans", secret_scans),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
