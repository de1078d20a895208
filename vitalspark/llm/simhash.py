"""SimHash near-deduplication with pivot distance tables.

Fingerprints link when few bits differ. Six blocks of bits split a
fingerprint; with at most four differing bits two fingerprints agree on two
blocks or more, so only those that share one of the 15 block pairs are
compared. Inside such a bin the Hamming distances to a set of reference
fingerprints (pivots) are computed first. Distances obey the triangle
inequality, so a pair whose distances to any pivot differ by more than the
limit is discarded; only survivors are compared bit by bit. A bin returns
links that connect its members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import checkpointed, numbered, keep_rows, slices, staged, texts_of

SHINGLE = 4
MAX_BITS = 4
BLOCKS = 6
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
SPACES = bytes(range(0x09, 0x0E)) + b" "
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + SPACES, b"abcdefghijklmnopqrstuvwxyz" + b" " * 6)
SHORT_BIN = 16  # bins up to this size are compared by shifts over the whole batch


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of a text as an unsigned 64-bit number; 0 without words."""
    words = text.encode().translate(_FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts.tolist(), last.tolist())),
                         np.uint64, len(last))
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[part:part + 65_536, None].view(np.uint8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """One row per input row: id and fingerprint (the 64 bits as a signed long)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                prints = np.array([fingerprint(t, shingle) for t in texts_of(part, "text")], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(prints.view(np.int64))],
                                                 ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, fingerprint long")


def block_masks(max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> list[int]:
    """Masks of the block sets on which two fingerprints within ``max_bits`` must agree once."""
    if not max_bits < blocks <= 64:
        raise ValueError("there must be more blocks than differing bits")
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _near(prints: np.ndarray, tables: np.ndarray, a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs of positions (a, b) are within the limit: pivots first, then the bits."""
    alive = np.arange(len(a))
    for pivot in tables:
        alive = alive[np.abs(pivot[a[alive]] - pivot[b[alive]]) <= max_bits]
    return alive[np.bitwise_count(prints[a[alive]] ^ prints[b[alive]]) <= max_bits]


def bin_links(bins: np.ndarray, prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked pairs that connect all fingerprints within the limit of each sorted bin."""
    tables = np.bitwise_count(prints[None, :] ^ PIVOTS[:, None]).astype(np.int8)
    starts = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
    sizes = np.diff(np.append(starts, len(bins)))
    left, right = [], []
    size_of = np.repeat(sizes, sizes)
    for shift in range(1, SHORT_BIN):
        at = np.flatnonzero((bins[shift:] == bins[:-shift]) & (size_of[shift:] <= SHORT_BIN))
        if not len(at):
            break
        found = at[_near(prints, tables, at, at + shift, max_bits)]
        left.append(found)
        right.append(found + shift)
    for start, size in zip(starts[sizes > SHORT_BIN], sizes[sizes > SHORT_BIN]):
        # Walk outwards from one member at a time; each is reached, and linked, once.
        waiting = np.arange(start, start + size)
        while len(waiting):
            frontier, waiting = [waiting[0]], waiting[1:]
            while frontier and len(waiting):
                one = frontier.pop()
                near = _near(prints, tables, np.full(len(waiting), one), waiting, max_bits)
                if len(near):
                    reached = waiting[near]
                    left.append(np.full(len(reached), one))
                    right.append(reached)
                    frontier.extend(reached.tolist())
                    waiting = np.delete(waiting, near)
    join = lambda x: np.concatenate(x) if x else np.empty(0, np.int64)
    return join(left), join(right)


def links(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect everything within ``max_bits``."""
    masks = F.array(*[F.lit(_signed(m)) for m in block_masks(max_bits, blocks)])
    keyed = distinct.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        "fingerprint", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("bits"))).alias("bin"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_bins, held_prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def linked(bins: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            a, b = bin_links(bins, prints, max_bits)
            ends = prints.view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ends[a]), pa.array(ends[b])], ["a", "b"])

        for batch in batches:
            held_bins = np.concatenate((held_bins, batch.column("bin").to_numpy()))
            held_prints = np.concatenate((held_prints, batch.column("fingerprint").to_numpy().view(np.uint64)))
            whole = int(np.searchsorted(held_bins, held_bins[-1])) if len(held_bins) else 0
            if whole:  # the last bin may go on in the next batch
                yield linked(held_bins[:whole], held_prints[:whole])
                held_bins, held_prints = held_bins[whole:], held_prints[whole:]
        if len(held_bins):
            yield linked(held_bins, held_prints)

    return (keyed.repartition("bin").sortWithinPartitions("bin", "fingerprint")
            .mapInArrow(run, "a long, b long").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an edge table (a, b); the root is the smallest node reachable.

    Large-star and small-star steps alternate: each ties the neighbours of a
    node to the smallest of them, until every node hangs on its root.
    """
    def star(pairs: DataFrame, larger_only: bool) -> DataFrame:
        both = pairs if not larger_only else pairs.unionByName(
            pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        tied = both.join(least, "a")
        if larger_only:  # a's larger neighbours go to the least
            out = tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:            # a and its smaller neighbours go to the least
            out = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                least.select("a", F.col("m").alias("b")))
        return out.where("a != b").distinct()

    state = lambda d: d.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    now = checkpointed(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct())
    before, after = None, state(now)
    while before != after:
        now = checkpointed(star(star(now, True), False))
        before, after = after, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: id, fingerprint and component_id, the smallest id reachable over links.

    A null text is an empty one; texts without words have fingerprint 0 and
    link like any other. Null ids are never a component's id unless all of
    its ids are null. An empty table gives no rows.
    """
    rows = staged(fingerprints(docs, id_col, text_col, shingle), "simhash")
    smallest = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    found = components(links(smallest.select("fingerprint"), max_bits))
    rooted = smallest.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    # Written first, so that the join deals both sides anew and can split a large group.
    groups = staged(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "simhash_groups")
    classes = rooted.join(groups, "root").select("fingerprint", "component_id")
    return rows.join(classes, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The input's columns with one row of each component: its first one in the table."""
    rows = numbered(docs, "simhash_docs")
    flat = rows.select("row", F.col(f"doc.{text_col}").alias("text"))
    first = near_duplicates(flat, "row", "text", shingle, max_bits).where("id = component_id")
    return keep_rows(rows, first.select(F.col("id").alias("row")))
