"""Hard negatives for embedding training: rows of another label that score close below a positive.

Each positive of an anchor allows negatives up to a share of its own score.
These upper limits cut the scores into disjoint slots, so a negative belongs
to one slot however many positives would take it. Tasks keep the best few of
each slot, and merging the slots from the lowest one upwards gives the best
few below every limit.

Anchors meet all rows in blocks: rows are dealt into blocks of bounded size,
the smaller blocks of anchors go to each of them, and only the best of each
pair of blocks leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.common import staged

STEPS = 256             # a component counts in whole steps of 1/STEPS
ROWS = 16_384           # rows in a block
ANCHORS = 4_096         # anchors in a block
CELLS = 2_000_000       # scores held at once
_LARGEST = 2**31 - 1


def _usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, anchors: Column) -> DataFrame:
    """Rows (id, label, anchor, vector) with whole components, one for each id."""
    whole = F.transform("vector", lambda x: F.greatest(F.lit(-_LARGEST), F.least(
        F.lit(_LARGEST), F.floor(x.cast("double") * STEPS))).cast("int"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col(vector_col).alias("vector"))
    return (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
            .groupBy("id").agg(F.min(F.struct("label", "anchor", whole.alias("vector"))).alias("row"))
            .select("id", "row.*"))


def _blocks(rows: DataFrame, count: int, name: str, *columns: str) -> DataFrame:
    """Deal rows into ``count`` blocks (block, name), each an array of rows in order of their id."""
    return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("id", "label", "vector", *columns))).alias(name))


def _matrix(lists: pa.Array, width: int, dtype: type, fill: float = 0) -> np.ndarray:
    """Lists as rows of a matrix, short ones filled up."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.full((len(lists), width), fill, dtype)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (line, column) of the k highest scores of each line, ties by the earlier column; -inf never counts."""
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    line, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((column, -scores[line, column], line))
    line, column = line[order], column[order]
    kept = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[kept], column[kept]


Pick = Callable[[np.ndarray, np.ndarray, pa.StructArray], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def _scored(rows: DataFrame, anchors: DataFrame, pick: Pick) -> DataFrame:
    """Rows (anchor_id, slot, id, score) that ``pick`` chooses from each pair of a row block and an anchor block.

    ``pick`` gets scores with a line for each anchor, whether the labels agree
    and the anchors, and yields (slot, lines, columns).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                mates, asked = (batch.column(c).slice(i, 1).flatten() for c in ("rows", "anchors"))
                sides = [part.field("vector") for part in (mates, asked)]
                width = max(max(np.diff(s.offsets.to_numpy()), default=0) for s in sides)
                a, b = (_matrix(s, width, np.float64) for s in sides)
                longest = np.sqrt((a**2).sum(axis=1).max() * (b**2).sum(axis=1).max())
                if longest < 2**24:  # sums stay exact in single precision
                    a, b = a.astype(np.float32), b.astype(np.float32)
                ids, labels = (mates.field(c).to_numpy() for c in ("id", "label"))
                anchor_ids, anchor_labels = (asked.field(c).to_numpy() for c in ("id", "label"))
                step = max(1, CELLS // len(ids))
                for at in range(0, len(b), step):
                    scores = b[at:at + step] @ a.T
                    scores[anchor_ids[at:at + step, None] == ids] = -np.inf
                    alike = anchor_labels[at:at + step, None] == labels
                    for slot, line, column in pick(scores, alike, asked.slice(at, step)):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(anchor_ids[at + line]), pa.array(np.full(len(line), slot, np.int32)),
                             pa.array(ids[column]), pa.array(scores[line, column].astype(np.int64))],
                            ["anchor_id", "slot", "id", "score"])

    return rows.join(anchors, "block").select("rows", "anchors").mapInArrow(
        run, "anchor_id long, slot int, id long, score long")


def _best(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The k best rows of each key over all blocks, with their rank from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _merged(slots: int, k: int) -> Column:
    """For each slot, from the lowest limit to the highest, the k best of ``found`` in it and all lower ones."""
    none = F.array().cast("array<struct<below:bigint,id:bigint,slot:int>>")

    def add(state: Column, slot: Column) -> Column:
        best = F.slice(F.array_sort(F.concat(state["best"], F.filter("found", lambda x: x["slot"] == slot))), 1, k)
        return F.struct(best.alias("best"), F.concat(state["all"], F.array(best)).alias("all"))

    start = F.struct(none.alias("best"), F.array().cast("array<array<struct<below:bigint,id:bigint,slot:int>>>").alias("all"))
    return F.aggregate(F.sequence(F.lit(slots), F.lit(1), F.lit(-1)), start, add, lambda s: s["all"])


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "id", vector_col: str = "vector",
                        label_col: str = "label", positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` says which rows to find negatives for. The score of two rows
    is the inner product of their vectors in whole steps of 1/256. An
    anchor's positives are its best other rows of the same label; for each of
    them the best rows of other labels follow whose score is ``low`` to
    ``high`` percent of the positive's. Ties go to the smaller id.

    Rows without id, label or vector, or with a null or infinite component,
    take no part. Of rows with the same id the one with the smallest label and
    vector counts. Shorter vectors are filled up with zeros. Scores are exact
    up to 2**53.
    """
    rows = staged(_usable(vectors, id_col, vector_col, label_col, anchors), "negative_rows")
    asked = rows.where("anchor").drop("anchor")
    n, n_asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    parts = max(-(-n // ROWS), rows.sparkSession.sparkContext.defaultParallelism)
    blocks = staged(_blocks(rows, parts, "rows"), "negative_blocks")

    def dealt(part: DataFrame, *columns: str) -> DataFrame:
        """The anchors in blocks, each of them for every block of rows."""
        packed = _blocks(part, max(1, -(-n_asked // ANCHORS)), "anchors", *columns)
        return packed.select("anchors", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("block"))

    def same(scores: np.ndarray, alike: np.ndarray, _: pa.StructArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        yield 0, *highest(np.where(alike, scores, -np.inf), positives)

    near = staged(_best(_scored(blocks, dealt(asked), same), positives, "anchor_id").select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "rank",
        F.floor(F.col("score") * high / 100).alias("upper"), F.ceil(F.col("score") * low / 100).alias("lower")),
        "negative_positives")
    limits = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list("upper"), asc=False).alias("uppers"), F.min("lower").alias("least"))

    def slotted(scores: np.ndarray, alike: np.ndarray, part: pa.StructArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        uppers = _matrix(part.field("uppers"), positives + 1, np.float64, -np.inf)
        open_ = np.where(alike | (scores < part.field("least").to_numpy()[:, None]), -np.inf, scores)
        for slot in range(positives):
            inside = (open_ <= uppers[:, slot, None]) & (open_ > uppers[:, slot + 1, None])
            yield slot + 1, *highest(np.where(inside, open_, -np.inf), negatives)

    found = _best(_scored(blocks, dealt(asked.join(limits, "id"), "uppers", "least"), slotted),
                  negatives, "anchor_id", "slot")
    merged = found.groupBy("anchor_id").agg(F.collect_list(F.struct(
        (-F.col("score")).alias("below"), "id", "slot")).alias("found")).select(
        "anchor_id", _merged(positives, negatives).alias("merged"))
    taken = F.get("merged", F.lit(positives) - F.col("rank"))
    return (near.join(merged, "anchor_id")
            .select("anchor_id", "positive_id", "positive_score", "lower", "upper", F.posexplode(taken).alias("at", "negative"))
            .withColumn("negative_score", -F.col("negative.below"))
            .where(F.col("negative_score").between(F.col("lower"), F.col("upper")))
            .select("anchor_id", "positive_id", (F.col("at") + 1).cast("int").alias("rank"),
                    F.col("negative.id").alias("negative_id"), "positive_score", "negative_score"))
