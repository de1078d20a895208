"""Placement of documents on shards by a permutation-filled lookup table.

Every shard walks the slots of a prime-sized table in its own order, and the
shards take turns claiming the next free slot of theirs. The table has a fixed
size whatever the corpus holds, so it is broadcast, and each document finds
its shard with one lookup. Shards get almost equal numbers of slots, and when
one is added or removed most slots keep their shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # prime, so every step length visits all slots


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The position in ``shards`` of the owner of each slot."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need distinct names, one at least")
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be prime")
    walks = []
    for name in shards:
        seed = hashlib.sha256(name.encode()).digest()
        walks.append([int.from_bytes(seed[:8], "big") % size,
                      int.from_bytes(seed[8:16], "big") % (size - 1) + 1])
    owner, free = [-1] * size, size
    while free:
        for shard, walk in enumerate(walks):
            while owner[walk[0]] >= 0:
                walk[0] = (walk[0] + walk[1]) % size
            owner[walk[0]] = shard
            free -= 1
            if not free:
                break
    return owner


def slot_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    owner = lookup_table(shards, size)
    return spark.createDataFrame([(slot, shard, shards[shard]) for slot, shard in enumerate(owner)],
                                 "slot long, shard int, shard_name string")


def place(docs: DataFrame, shards: list[str], id_col: str = "doc_id",
          size: int = TABLE_SIZE) -> DataFrame:
    """One row per input row: id, slot, shard (position in ``shards``) and shard_name.

    Rows with equal ids, null ones too, go to one shard. An empty table gives no rows.
    """
    keys = docs.select(F.col(id_col).alias("id"), F.pmod(F.xxhash64(id_col), F.lit(size)).alias("slot"))
    return keys.join(F.broadcast(slot_table(docs.sparkSession, shards, size)), "slot").select(
        "id", "slot", "shard", "shard_name")
