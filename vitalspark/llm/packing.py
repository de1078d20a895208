"""Packing of tokenised documents into training sequences by shortest-pack-first.

Documents are cut into full sequences and a rest, so only the numbers of
pieces of each length matter, a histogram whose size is the sequence length.
Lengths are placed longest first, each into the emptiest packs that have room;
equal packs are counted as one pattern. The patterns then join back to the
pieces by their rank among the pieces of one length. Ranks come from running
counts inside each task and offsets between tasks, without a global order.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.common import slices, staged, texts_of
from vitalspark.llm.word_bpe import byte_letters

SEQUENCE = 1024
END = 0  # closes each document
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")


@lru_cache(maxsize=1)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level vocabulary file as an encoding; its ids are in merge order."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    value = {c: b for b, c in enumerate(byte_letters())}
    ranks = {bytes(value[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text, special tokens included.

    The pattern can't match very long white space. It would take all of it up
    to a special token or the end of the text, else all but the last character.
    """
    ids, at = [], 0
    for space in LONG_SPACE.finditer(text):
        start, end = space.span()
        if end < len(text) and not text.startswith(tuple(encoding.special_tokens_set), end):
            end -= 1
        ids += encoding.encode(text[at:start], allowed_special="all")
        ids += encoding._encode_single_piece(text[start:end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all") if at else encoding.encode_to_numpy(text, allowed_special="all")


def pieces(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, size: int) -> DataFrame:
    """The pieces of every document with their rank among equal lengths of the same task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task = byte_encoding(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc, text in zip(part.column("id").to_pylist(), texts_of(part, "text")):
                    ids = np.append(encode(encoding, text), END).astype("<u4")
                    for start in range(0, len(ids), size):
                        piece = ids[start:start + size]
                        rank = seen[len(piece)]
                        seen[len(piece)] += 1
                        rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), task, rank))
                columns = zip(*rows)
                names = ["id", "start", "length", "ids_crc32", "doc_tokens", "task", "rank"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, start long, length long, ids_crc32 long, doc_tokens long, task long, rank long")


def pack_histogram(counts: dict[int, int], size: int = SEQUENCE) -> Counter[tuple[int, ...]]:
    """How often each pattern (lengths that share a sequence) is used to place all pieces."""
    room: dict[int, Counter[tuple[int, ...]]] = defaultdict(Counter)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            most = max((r for r, packs in room.items() if packs), default=0)
            if most < length:
                room[size - length][(length,)] += left
                break
            pattern, n = next(iter(room[most].items()))
            used = min(n, left)
            left -= used
            room[most][pattern] -= used
            if used == n:
                del room[most][pattern]
            room[most - length][(*pattern, length)] += used
    return sum(room.values(), Counter())


def slot_rows(patterns: Counter[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Rows (length, first, last, each, sequence, offset): which ranks of a length a pattern takes.

    Ranks first to last (exclusive) go to the sequences from ``sequence`` on,
    ``each`` to a sequence, side by side from ``offset``.
    """
    rows, sequence, taken = [], 0, Counter()
    for pattern, n in patterns.items():
        offset = 0
        for length, each in Counter(pattern).items():
            rows.append((length, taken[length], taken[length] + n * each, each, sequence, offset))
            taken[length] += n * each
            offset += length * each
        sequence += n
    return rows


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         size: int = SEQUENCE) -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    ``tokenizer`` is the path of the vocabulary file on every machine. Every
    document ends with id 0, so a null or empty text is one piece of length 1.
    An empty table gives no rows.
    """
    cut = staged(pieces(docs, tokenizer, id_col, text_col, size), "packing")
    held = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = held.withColumn("before", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    counts = {r.length: r.n for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        slot_rows(pack_histogram(counts, size)),
        "length long, first long, last long, each long, sequence long, slot_offset long")
    ranked = cut.join(before.drop("n"), ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    place = F.col("rank") - F.col("first")
    # The slots follow from at most `size` different lengths, however many pieces there are.
    return (ranked.join(F.broadcast(slots), "length")
            .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
            .select("id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
                    (F.col("slot_offset") + place % F.col("each") * F.col("length")).alias("offset")))
