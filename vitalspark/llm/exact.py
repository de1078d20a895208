"""Exact deduplication by digest, with every group confirmed on its full content.

Each task first combines its own copies. Digests that hold more than a
thousandth of all rows are salted, so their remaining partial groups meet in
many tasks; the winners of the salts are combined last. Rows are grouped by
digest and text at each of these steps, so equal digests of different texts
never merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import keep_rows, numbered, staged

SALTS = 64
HOT_SHARE = 1000  # a digest is hot above one row in so many; fewer than this many digests can be


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _groups(rows: DataFrame) -> DataFrame:
    """One row per distinct content: digest, text, keep_id, keep_row, group_size."""
    counts = rows.groupBy("digest").agg(F.count("*").alias("n"))
    total = rows.agg(F.count("*").alias("total"))
    hot = (counts.join(F.broadcast(total), F.col("n") * HOT_SHARE > F.col("total"))
           .select("digest", F.lit(SALTS).alias("salts")))
    salted = rows.join(F.broadcast(hot), "digest", "left").withColumn(
        "salt", F.pmod(F.col("row"), F.col("salts")))
    order = F.coalesce(F.col("id"), F.lit(-2**63))
    local = salted.groupBy("digest", "salt", "text").agg(
        F.max("id").alias("keep_id"), F.max(order).alias("top"),
        F.max_by("row", order).alias("keep_row"), F.count("*").alias("group_size"))
    winners = local.where("salt is not null").groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.max_by("keep_row", "top").alias("keep_row"),
        F.sum("group_size").alias("group_size"))
    columns = ["digest", "text", "keep_id", "keep_row", "group_size"]
    return local.where("salt is null").select(columns).unionByName(winners.select(columns))


def _assigned(rows: DataFrame) -> DataFrame:
    groups = _groups(rows)
    narrow = staged(groups.drop("text"), "exact_groups")
    clashing = narrow.groupBy("digest").count().where("count > 1").select("digest")
    members = rows.select("row", "id", "digest")
    joined = members.join(narrow.where("group_size > 1"), "digest", "left")
    if not clashing.isEmpty():
        # Some digest stands for several texts: its rows find their group by the text itself.
        apart = rows.join(clashing, "digest", "left_semi").join(
            groups, ["digest", "text"]).select(joined.columns)
        joined = joined.join(clashing, "digest", "left_anti").unionByName(apart)
    return joined.select(
        "row", "id", "digest",
        F.when(F.col("keep_row").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_row", "row") == F.col("row")).alias("kept"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = _sha256) -> DataFrame:
    """One row per input row: id, digest, keep_id, group_size, kept.

    Texts are equal when identical; a null text is an empty one. Of equal
    texts the row with the largest id stays; a null id ranks lowest, and of
    repeated rows with one id exactly one stays. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"),
                              F.col(id_col).cast("long").alias("id"), text.alias("text"),
                              digest(text).alias("digest")), "exact_rows")
    return _assigned(rows).drop("row")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input's rows and columns without the copies that ``exact_duplicates`` drops."""
    rows = numbered(docs, "exact_docs")
    text = F.coalesce(F.col(f"doc.{text_col}"), F.lit(""))
    flat = rows.select("row", F.col(f"doc.{id_col}").cast("long").alias("id"), text.alias("text"),
                       _sha256(text).alias("digest"))
    return keep_rows(rows, _assigned(flat).where("kept"))
