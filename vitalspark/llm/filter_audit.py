"""How document filters interact: what each one removes in every order that they could run in.

Documents are first counted by the set of filters they fail (a mask), so the
orders are only ever folded over these few cells, not over documents. Every
cell walks through all orders, held in one small array, and gives a weighted
row of counts for each step of each order; these are added up by place.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.line_rules import SPACE

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, dict[str, Column]]:
    """Conditions that a text fails by filter name: A short, B repetitive, C in capitals, D with symbols.

    They stand over the returned table, where each text has been split and searched once.
    """
    text = F.col(text_col)
    read = docs.withColumns({
        "words": F.array_remove(F.split(text, SPACE), ""),
        "marks": F.regexp_replace(text, r"[^A-Z#$%&*|]+", "")})
    capitals = F.length(F.regexp_replace("marks", "[^A-Z]+", "")).cast("long")
    return read, {
        "A": F.size("words") < 200,
        "B": F.size(F.array_distinct("words")).cast("long") * 100 < F.size("words").cast("long") * 50,
        "C": capitals * 100 > F.length(text).cast("long") * 3,
        "D": F.col("marks").rlike(r"[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """Number ``n`` of documents for each part, ``mask`` of failed filters A to E, and label (good, toxic).

    Bit i of the mask stands for the i-th filter. E fails a text that a
    smaller id holds too, in any part; a null id counts as the largest, and
    rows that repeat an id fail together or not at all. Copies are counted
    before they meet, so a text that fills much of the table is no hot key.
    """
    texts, failed = text_failures(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.coalesce(text_col, F.lit("")).alias("text")))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failed.values())), F.lit(0))
    rows = texts.select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask"))
    is_one = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(name)
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(is_one("quality"), is_one("toxic"))
    kind = ["part", "mask", "good", "toxic"]
    marked = rows.join(marks, "id", "left").select(
        "id", "digest", "part", "mask", F.coalesce("quality", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"))
    copies = (marked.groupBy("id", "digest", *kind).agg(F.count("*").alias("n"))
              .groupBy("digest", *kind).agg(
                  F.sum("n").alias("n"),
                  F.min(F.struct(F.col("id").isNull().alias("last"), "id", "n")).alias("first")))
    first = F.struct("first.last", "first.id")
    passed = F.when(first == F.min(first).over(Window.partitionBy("digest")), F.col("first.n")).otherwise(F.lit(0))
    repeated = 1 << 4
    cells = copies.withColumn("passed", passed).select(*kind, F.explode(F.array(
        F.struct(F.lit(0).alias("copy"), F.col("passed").alias("n")),
        F.struct(F.lit(repeated).alias("copy"), (F.col("n") - F.col("passed")).alias("n")))).alias("cell"))
    return (cells.where("cell.n > 0")
            .groupBy("part", (F.col("mask") + F.col("cell.copy")).alias("mask"), "good", "toxic")
            .agg(F.sum("cell.n").alias("n")))


def _walk(order: Column) -> Column:
    """One weighted row of ``COUNTS`` for each step of an order, for the cell at hand."""
    row = lambda *values: F.struct(*[v.cast("long").alias(name) for name, v in zip(COUNTS, values)])
    weight = lambda condition: F.when(condition, F.col("n")).otherwise(0)
    none = F.array().cast("array<struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">>")

    def step(state: Column, bit: Column) -> Column:
        gone, fails = state["gone"], F.col("mask").bitwiseAND(bit) != 0
        removed = ~gone & fails
        return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(row(
            weight(~gone & ~fails), weight(removed), weight(gone & fails), weight(F.col("mask") == bit),
            weight(removed & F.col("good")), weight(removed & F.col("toxic"))))).alias("steps"))

    return F.aggregate(order, F.struct(F.lit(False).alias("gone"), none.alias("steps")), step, lambda s: s["steps"])


def audit_orders(cells: DataFrame, names: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``cells`` has part, mask, good, toxic and n, as ``failure_cells`` gives
    them. ``shapley`` is a filter's removals over all orders; ``unique_fails``
    counts documents that only this filter fails. No cells give no rows. The
    number of orders is the factorial of that of the filters, so keep them few.
    """
    orders = list(permutations(range(len(names))))
    bits = F.array(*[F.array(*[F.lit(1 << i) for i in order]) for order in orders])
    spelled = F.array(*[F.lit("".join(names[i] for i in order)) for order in orders])
    walked = cells.select("part", F.posexplode(F.flatten(F.transform(bits, _walk))).alias("at", "counts"))
    merged = walked.groupBy("part", "at").agg(*[F.sum(f"counts.{c}").alias(c) for c in COUNTS])
    named = merged.select(
        "part", F.get(spelled, (F.col("at") / len(names)).cast("int")).alias("filter_order"),
        (F.col("at") % len(names) + 1).cast("int").alias("step"), *COUNTS)
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return named.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_orders`` of the five document filters. Null texts are empty, null parts are the empty string."""
    return audit_orders(failure_cells(docs, labels))
