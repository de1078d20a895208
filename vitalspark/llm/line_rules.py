"""Quality rules on word statistics and on lines that many documents of a host share.

Lines are normalised and hashed, and for each host the distinct documents
that hold a line are counted. Exact copies count once, and a group of near
copies counts as a few documents at most, however large it is; otherwise its
own text would pass for boilerplate. A line above the host's limit is
boilerplate and is removed; a document that loses most of its characters this
way is rejected, as are very short and very repetitive ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import numbered, staged

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
LINE_SHARE = 0.1  # a line in more than this share of a host's distinct documents is boilerplate
LINE_FLOOR = 20   # ... if so many distinct documents hold it at least
MIN_LEFT = 0.3    # a document keeps this share of its characters or is rejected
BANDS = 8         # parts of a text's word triples; near copies agree on one at least (a power of two below LINE_FLOOR)
BAND_SIZES = 5, 16  # triples that a part needs to count, and those that it is compared by


def line_key(line: Column) -> Column:
    """Hash of a line without its case, digits and spacing."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]+", "0"), SPACE, " ")))


def _bands(grams: str) -> Column:
    """One hash for each part of the word triples, of its smallest ones.

    An edit changes the few parts that its triples fall in. Texts that share
    only some lines differ in every part.
    """
    least, most = BAND_SIZES
    parts = F.transform(F.array(*map(F.lit, range(BANDS))), lambda i: F.slice(F.sort_array(F.array_distinct(
        F.filter(grams, lambda h: h.bitwiseAND(F.lit(BANDS - 1)) == i))), 1, most))
    return F.transform(F.filter(parts, lambda part: F.size(part) >= least), lambda part: F.xxhash64(part))


def _measured(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Counts within each text, and its distinct lines as (key, chars)."""
    words = (docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .withColumn("words", F.array_remove(F.split("text", SPACE), ""))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))))
    grams = words.withColumn("n_words", F.size("words")).withColumn(
        "grams", F.when(F.col("n_words") >= 3, F.transform(
            F.sequence(F.lit(0), F.col("n_words") - 3),
            lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))))
    # Windows of equal hash lie side by side once sorted; only texts with a repeat are sorted.
    ordered = grams.withColumn("sorted", F.when(
        F.size(F.array_distinct("grams")) < F.size("grams"),
        F.sort_array(F.transform("grams", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    at = lambda i: F.get("sorted", i)["h"]
    repeated = ordered.withColumn("starts", F.sort_array(F.transform(
        F.filter("sorted", lambda x, i: x["h"].eqNullSafe(at(i - 1)) | x["h"].eqNullSafe(at(i + 1))),
        lambda x: x["i"])))
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, x: F.struct((s["n"] + F.least(F.lit(3), x - s["last"])).alias("n"), x.alias("last")),
        lambda s: s["n"])
    return repeated.select(
        "row", "id", "host", F.col("n_words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.xxhash64("text").alias("content"), _bands("grams").alias("bands"),
        F.transform("lines", lambda x: F.struct(line_key(x).alias("key"), F.length(x).alias("chars"))).alias("lines"))


def near_copies_as_one(measured: DataFrame) -> DataFrame:
    """The rows with ``content`` replaced by the smallest one that shares a band on the same host.

    All members of a group that agree with its common text on some band get
    one of at most ``BANDS`` values.
    """
    bands = measured.select("row", "host", "content", F.explode("bands").alias("band"))
    # Written first, so that the join deals both sides anew and can split a common band.
    shared = staged(bands.groupBy("host", "band").agg(F.min("content").alias("first"), F.max("content").alias("last"))
                    .where("first != last").select("host", "band", "first"), "line_rules_bands")
    first = staged(bands.join(shared, ["host", "band"]).groupBy("row").agg(F.min("first").alias("first")),
                   "line_rules_copies")
    return (measured.join(first, "row", "left").withColumn("content", F.coalesce("first", "content"))
            .drop("first", "bands"))


def boilerplate(measured: DataFrame, share: float, floor: int) -> DataFrame:
    """(host, key) of the lines in more distinct documents of a host than its limit allows."""
    lines = measured.select("host", "content", F.explode(F.array_distinct("lines.key")).alias("key"))
    held = lines.groupBy("host", "key").agg(F.count_distinct("content").alias("n"))
    hosts = measured.groupBy("host").agg(F.count_distinct("content").alias("docs"))
    return (held.where(F.col("n") >= floor).join(hosts, "host")
            .where(F.col("n") > share * F.col("docs")).select("host", "key"))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  share: float = LINE_SHARE, floor: int = LINE_FLOOR, min_left: float = MIN_LEFT) -> DataFrame:
    """One row per input row: the counts, base_failed, removed_lines (keys), left_share and kept.

    A null text is an empty one, a null host is one host of its own. An empty
    table gives no rows. ``removed_lines`` holds the ``line_key`` of every line
    to take out of the text.
    """
    measured = staged(_measured(docs, id_col, text_col, host_col), "line_rules")
    lines = measured.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.*")
    removed = (lines.join(boilerplate(near_copies_as_one(measured), share, floor), ["host", "key"])
               .groupBy("row").agg(F.sum("chars").alias("gone"), F.collect_set("key").alias("removed_lines")))
    chars = F.aggregate("lines", F.lit(0), lambda s, x: s + x["chars"])
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.when(chars > 0, 1 - F.coalesce("gone", F.lit(0)) / chars).otherwise(F.lit(0.0))
    return (measured.join(removed, "row", "left")
            .withColumn("base_failed", base_failed).withColumn("left_share", left)
            .withColumn("kept", ~F.col("base_failed") & (F.col("left_share") >= min_left))
            .drop("row", "host", "content", "bands", "lines", "gone"))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        host_col: str = "source") -> DataFrame:
    """The input's columns without rejected rows and without the boilerplate lines of the others."""
    rows = numbered(docs, "line_rules_docs")
    flat = rows.select("row", F.col(f"doc.{text_col}").alias("text"), F.col(f"doc.{host_col}").alias("host"))
    verdict = quality_rules(flat, "row", "text", "host").where("kept").select(
        F.col("id").alias("row"), "removed_lines")
    text = F.col(f"doc.{text_col}")
    clean = F.when(F.col("removed_lines").isNull(), text).otherwise(F.array_join(F.filter(
        F.split(text, "\n"), lambda x: ~F.array_contains("removed_lines", line_key(x))), "\n"))
    return rows.join(verdict, "row").withColumn("doc", F.col("doc").withField(text_col, clean)).select("doc.*")
