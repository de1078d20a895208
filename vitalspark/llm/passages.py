"""Passages that several documents share, found with a sparse suffix array.

Equal texts are one text here: they share all of it, and one of them stands
for them when others are compared. Only suffixes that start at
content-selected places (minimisers of word n-grams) are kept; any passage of
``MIN_WORDS`` words holds one, at the same place in each text. Places whose
n-gram occurs in one text only are dropped, the others carry the words after
and before them. The suffixes are sorted as a whole by range partitions, each
is compared with its neighbour from another text, and the match is extended to
both sides. Rows at the edges of a partition are compared once more with those
across the edge.

Two places with a common n-gram are neighbours once sorted. Where three or
more hold it, others may sort between two that share a longer passage, so the
windows of ``MIN_WORDS`` words around those places are hashed too, and the
windows that occur in several texts are added.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.common import recorded, remove_stages, slices, staged, texts_of
from vitalspark.llm.simhash import _FOLD

MIN_WORDS = 50
GRAM = 16                      # words that a minimiser hashes
WINDOW = MIN_WORDS - GRAM + 1  # neighbouring n-grams of which one at least is kept
KNOWN = 300_000                # word hashes a task remembers before it starts anew
_FACTORS = np.random.default_rng(11).integers(0, 2**63, GRAM, dtype=np.uint64) * 2 + 1
_WINDOW_FACTORS = np.random.default_rng(12).integers(0, 2**63, MIN_WORDS, dtype=np.uint64) * 2 + 1


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


def _runs(hashed: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Hashes of all runs of as many words as there are factors."""
    n = len(hashed) - len(factors) + 1
    runs = np.zeros(n, np.uint64)
    for i, factor in enumerate(factors):
        runs += hashed[i:i + n] * factor
    return runs ^ (runs >> np.uint64(32))


def windows_around(words: list[bytes], places: list[int], hashes: dict[bytes, int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the sorted places the start of its first window and the hashes of its windows, each window once."""
    runs = _runs(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), _WINDOW_FACTORS).view(np.int64)
    done = 0
    for place in places:
        # A place also stands for equal ones up to half a window after it.
        first, done = max(done, place - WINDOW + 1), max(done, min(len(runs), place + WINDOW // 2 + 1))
        yield first, runs[first:done]


def anchors(words: list[bytes], hashes: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and n-gram hashes of the kept suffixes of one text, and how many places each stands for."""
    if len(words) < MIN_WORDS:
        return (np.empty(0, np.int64),) * 3
    hashed = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    grams = _runs(hashed, _FACTORS)
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    # Where words repeat over and over many places tie; one in half a window is enough.
    half = at // (WINDOW // 2)
    kept = np.append(True, (grams[at[1:]] != grams[at[:-1]]) | (half[1:] != half[:-1]))
    return at[kept], grams[at[kept]].view(np.int64), np.diff(np.append(np.flatnonzero(kept), len(at)))


def context(words: list[bytes], at: int) -> tuple[bytes, bytes]:
    """The words from a place on, and those before it in reverse letters; each word ends with a space."""
    before = b"".join(b" " + w for w in words[max(0, at - WINDOW + 1):at])
    return b"".join(w + b" " for w in words[at:at + MIN_WORDS]), before[::-1]


def _common(a: bytes, b: bytes) -> int:
    """Whole words that two contexts have in common from their start."""
    if a == b:
        return a.count(b" ")
    n = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return a.count(b" ", 0, int(differ.argmax()) if differ.any() else n)


Suffix = tuple[bytes, bytes, int, int]  # after, before, doc, place


def neighbours(rows: Iterable[Suffix]) -> Iterator[tuple[int, int, int] | Suffix]:
    """Compare sorted suffixes of different texts that stand next to each other.

    Yields (doc, start, end) for both sides of each match, and as they are
    the suffixes at either edge, which may have neighbours beyond it.
    """
    def match(a: Suffix, b: Suffix) -> Iterator[tuple[int, int, int]]:
        right = _common(a[0], b[0])
        if right >= GRAM:
            left = _common(a[1], b[1])
            if left + right >= MIN_WORDS:
                for s in (a, b):
                    yield s[2], s[3] - left, s[3] + right

    block: list[Suffix] = []  # the latest suffixes, all of one document
    other = None              # the last one of another document before them
    for row in rows:
        if block and row[2] != block[-1][2]:
            for mate in block:
                yield from match(mate, row)
                if other is None:
                    yield mate
            if other is None:
                yield row
            other, block = block[-1], [row]
        else:
            if other is not None:
                yield from match(other, row)
            if block and _common(block[-1][0], row[0]) < GRAM:
                # What sorts after this row has too little in common with those before it.
                if other is None:
                    yield from block
                block = []
            block.append(row)
    yield from block
    if other is not None:
        yield other


_SUFFIX = "after binary, before binary, doc long, place long"
_FOUND = f"{_SUFFIX}, start long, end long"


def _compare(suffixes: DataFrame) -> DataFrame:
    """Run ``neighbours`` over each sorted partition; edge suffixes have no start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        names = ["after", "before", "doc", "place", "start", "end"]
        types = [pa.binary(), pa.binary(), *[pa.int64()] * 4]
        out = []

        def batch_of() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        for found in neighbours(rows):
            out.append((*found, None, None) if len(found) == 4 else (None, None, found[0], None, *found[1:]))
            if len(out) == 5_000:
                yield batch_of()
                out = []
        if out:
            yield batch_of()

    return suffixes.mapInArrow(run, _FOUND)


def _distinct_texts(texts: DataFrame) -> DataFrame:
    """One row for each text of ``MIN_WORDS`` or more: its number of words, whether several ids have it, its places."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        place = pa.list_(pa.struct([("at", pa.int64()), ("gram", pa.int64()), ("stands_for", pa.int64())]))
        for batch in batches:
            for part in slices(batch, "text"):
                if len(hashes) > KNOWN:
                    hashes.clear()
                sizes, found = [], []
                for text in texts_of(part, "text"):
                    words = words_of(text)
                    sizes.append(len(words))
                    found.append(anchors(words, hashes))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                ends = np.cumsum([0, *(len(f[0]) for f in found)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("doc"), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                         columns, ["at", "gram", "stands_for"])).cast(place)], ["id", "doc", "words", "places"])

    read = texts.mapInArrow(places, "id long, doc long, words long, places array<struct<at:long,gram:long,stands_for:long>>")
    whose = F.xxhash64("id")
    return read.where(F.col("words") >= MIN_WORDS).groupBy("doc").agg(
        F.any_value("words").alias("words"), (F.min(whose) != F.max(whose)).alias("copied"), F.any_value("places").alias("places"))


def _suffixes(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """The suffixes at places whose n-gram several texts hold, with window hashes where it is frequent."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        for batch in batches:
            for part in slices(batch, "text", 500_000):
                if len(hashes) > KNOWN:
                    hashes.clear()
                out = []
                for doc, text, at, frequent in zip(*(part.column(c).to_pylist() for c in ("doc", "text", "places", "frequent"))):
                    words = words_of(text)
                    frequent.sort()
                    windows = dict(zip(frequent, windows_around(words, frequent, hashes))) if frequent else {}
                    out += [(*context(words, p), doc, p, *windows.get(p, (None, None))) for p in at]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                                 ["after", "before", "doc", "place", "first", "windows"])

    places = distinct.select("doc", "copied", F.inline("places"))
    # Written first, so that the join below deals both sides anew and can split a common n-gram.
    repeated = staged(places.groupBy("gram").agg(
        F.min("doc").alias("a"), F.max("doc").alias("b"), F.min("copied").alias("settled"), F.sum("stands_for").alias("n"))
        .where("a != b and not settled").select("gram", (F.col("n") > 2).alias("frequent")), "passage_grams")
    live = places.join(repeated, "gram").groupBy("doc").agg(
        F.collect_set("at").alias("places"), F.collect_set(F.when(F.col("frequent"), F.col("at"))).alias("frequent"))
    once = texts.groupBy("doc").agg(F.any_value("text").alias("text"))
    return once.join(live, "doc").mapInArrow(
        contexts, "after binary, before binary, doc long, place long, first long, windows array<long>")


def _repeated_windows(suffixes: DataFrame) -> DataFrame:
    """Rows (doc, start, end) of hashed windows that several texts hold."""
    windows = suffixes.select("doc", "first", F.posexplode("windows").alias("i", "window")).select(
        "window", "doc", (F.col("first") + F.col("i")).alias("start"))
    common = staged(windows.groupBy("window").agg(F.min("doc").alias("a"), F.max("doc").alias("b"))
                    .where("a != b").select("window"), "passage_windows")
    return windows.join(common, "window", "left_semi").select("doc", "start", (F.col("start") + MIN_WORDS).alias("end"))


def _joined(spans: DataFrame) -> DataFrame:
    """Spans (doc, start, end) with those that touch or overlap made one."""
    earlier = Window.partitionBy("doc").orderBy("start", "end")
    before = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("new", F.when(F.col("start") <= before, 0).otherwise(1))
            .withColumn("passage", F.sum("new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select("doc", "start", "end"))


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, start, end): stretches of words that another document holds too, ``MIN_WORDS`` long or more.

    Words count from 0 and ends are exclusive; case and spacing do not matter.
    Stretches that touch or overlap are one. Documents without any give no
    rows, so null, short and empty texts never do. Rows with the same id and
    text are one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.select("id", F.xxhash64("text").alias("doc"), "text")
    used: list[str] = []
    with recorded(used):
        distinct = staged(_distinct_texts(texts), "passage_texts")
        suffixes = staged(_suffixes(texts, distinct), "passage_suffixes")
        rows, order = suffixes.select("after", "before", "doc", "place"), ["after", "before", "doc", "place"]
        found = staged(_compare(rows.repartitionByRange(*order).sortWithinPartitions(*order)), "passage_matches")
        # A few suffixes for each partition, however many there are in all.
        edges = _compare(found.where("start is null").select(*order).repartition(1).sortWithinPartitions(*order))
        spans = found.unionByName(edges).where("start is not null").select("doc", "start", "end").distinct()
        copied = distinct.where("copied").select("doc", F.lit(0).cast("long").alias("start"), F.col("words").alias("end"))
        single = _joined(spans.unionByName(_repeated_windows(suffixes)).join(copied, "doc", "left_anti"))
        result = single.unionByName(copied)
    passages = staged(result, "passages")
    remove_stages(docs.sparkSession, used)
    return texts.select("id", "doc").distinct().join(passages, "doc").select("id", "start", "end")
