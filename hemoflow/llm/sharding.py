"""Placement of documents on shards by a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns, each claiming its next free slot, until the table is
full, so each holds an equal share of slots (or a share in proportion to its
weight).  A document's key hashes to a slot and the slot names the shard.
Adding or removing a shard moves little more than that shard's own share.

The table is as large as ``slots``, whatever the data, and is broadcast; the
documents are neither shuffled nor sorted to be placed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime well above the number of shards; shares differ by at most one slot.
SLOTS = 65537


def lookup_table(shards: list[str], slots: int = SLOTS,
                 weights: dict[str, int] | None = None) -> list[int]:
    """The index of the shard that owns each slot.  ``slots`` must be prime; a
    shard of weight w (default 1) takes w slots a turn."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("name between 1 and `slots` different shards")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    turns = [(weights or {}).get(s, 1) for s in shards]
    if min(turns) < 0 or not any(turns):
        raise ValueError("weights must not be negative, and one must be positive")
    position, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        position.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner, left = [-1] * slots, slots
    while True:
        for shard, claims in enumerate(turns):
            for _ in range(claims):
                while owner[position[shard]] >= 0:
                    position[shard] = (position[shard] + step[shard]) % slots
                owner[position[shard]] = shard
                left -= 1
                if not left:
                    return owner


def assign_shards(docs: DataFrame, shards: list[str], key: str = "doc_id",
                  slots: int = SLOTS, weights: dict[str, int] | None = None) -> DataFrame:
    """``docs`` with the column ``shard`` (replaced if there is one).

    Rows with equal keys go to one shard.  Rows whose key is null are spread
    by their text, and a row without either goes to the slot of the empty key.
    """
    owners = ",".join(map(str, lookup_table(shards, slots, weights)))
    names = F.array(*map(F.lit, shards))
    table = (docs.sparkSession.range(1)
             .select(F.posexplode(F.split(F.lit(owners), ",")).alias("_slot", "_owner"))
             .select("_slot", names[F.col("_owner").cast("int")].alias("_shard")))
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "shard"]
    slot = F.pmod(F.xxhash64(F.coalesce(F.col(key).cast("string"), F.col("text"))), F.lit(slots))
    return (docs.select(F.struct(*rest).alias("_doc"), slot.cast("int").alias("_slot"))
            .join(F.broadcast(table), "_slot")
            .select("_doc.*", F.col("_shard").alias("shard")))


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write placed documents as one Parquet folder per shard, each of about
    ``files_per_shard`` files, which spreads a shard over as many tasks."""
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in placed.columns]), F.lit(files_per_shard))
    placed.repartition("shard", part).write.partitionBy("shard").parquet(path)
