"""One function of (session, table folder) per corpus result over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import (
    cotraining, exact, filter_audit, license_scan, line_rules, main_text, packing, passages, secret_scan, sharding, simhash, word_bpe)
from vitalspark.llm.common import documents

SHARDS = [f"shard-{i:03d}" for i in range(256)]


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """The shard of every document, from the permutation-filled lookup table."""
    return sharding.place(documents(spark, base), SHARDS).withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word and line counts of every document and the verdict of the quality rules."""
    return line_rules.quality_rules(documents(spark, base)).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "left_share")


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document the copy of its text that stays."""
    return exact.exact_duplicates(documents(spark, base)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(documents(spark, base)).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"].isin(secret_scan.BASE_KINDS))
    return secret_scan.find_secrets(documents(spark, base)).select(
        F.col("id").alias("doc_id"), *[count(k) for k in secret_scan.BASE_KINDS],
        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    names = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*lists))), ",")
    score = F.greatest(F.array_max("detections.confidence"), F.when(F.size("phrases") > 0, 0.9))
    return license_scan.find_licenses(documents(spark, base)).select(
        F.col("id").alias("doc_id"), "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        names(F.col("phrases.label")).alias("base_labels"),
        names(F.col("phrases.label"), F.col("detections.label")).alias("labels"),
        F.coalesce(score, F.lit(0.0)).alias("score"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page, from a model trained on pages of many layouts."""
    model = main_text.train(main_text.labelled_pages(spark))
    return main_text.main_texts(spark.read.parquet(f"{base}/pages.parquet"), model).select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five document filters remove in every order that they could run in, by language."""
    return filter_audit.audit_filters(documents(spark, base), spark.read.parquet(f"{base}/labels.parquet"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's word-level token ids and of the text they decode to."""
    coded = word_bpe.encode_decode(documents(spark, base), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack(documents(spark, base), tokenizer_file("byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """The documents that share passages of 50 words or more with others, and where."""
    found = passages.shared_passages(documents(spark, base))
    span = F.concat_ws(":", F.col("start").cast("string"), F.col("end").cast("string"))
    return found.groupBy(F.col("id").alias("doc_id")).agg(
        F.count("*").alias("n_passages"), F.sum(F.col("end") - F.col("start")).alias("repeated_words"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", span.alias("span")))),
                                 lambda s: s["span"]), ",").alias("passages"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """The chance that each document is of good quality, learnt from the ``labels`` table."""
    labels = spark.read.parquet(f"{base}/labels.parquet")
    return cotraining.score_quality(documents(spark, base), labels).withColumnRenamed("id", "doc_id").withColumn(
        "kept", F.coalesce(F.col("score") >= 0.5, F.lit(True)))
