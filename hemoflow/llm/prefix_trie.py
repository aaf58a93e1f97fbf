"""The trie of conversation prefixes, with totals of every subtree.

A node is a distinct sequence of first turns.  Conversations that begin alike
share nodes, which is what a cache of prompt prefixes saves.

Totals go from children to parents by time-forward processing.  Nodes are sorted
in reverse level order, so a node comes after its children; each node sends its
totals to its parent through a priority queue in the order in which nodes are
read.  A task keeps only the queue, and Spark sorts on disk what exceeds memory.
The trie is cut into shards: subtrees of a limited number of conversations, all
processed at once.  The few nodes above them then take the totals of the shards'
roots, summed for each parent beforehand, and pass them on in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.llm.text import broadcast_within
from hemoflow.session import work_dir

#: Conversations in a shard, at most; also bounds the queue of a task.
SHARD_CONVERSATIONS = 1_000
#: Conversation ids are joined to texts for so many consecutive ids at a time.
ID_RANGE = 4_096
NODE = ["depth", "a", "b"]
_TOTALS = "depth int, a long, b long, n_children long, n_leaves long, saved_tokens long"


def _pass_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Totals of nodes that come shard by shard, deepest first, then by key."""
    queue, shard = [], None
    for batch in batches:
        out = []
        for *own, depth, a, b, up_a, up_b, children, leaves, saved in zip(*[batch[c].tolist() for c in (
                "shard_a", "shard_b", *NODE, "up_a", "up_b", "n_children", "n_leaves", "saved_tokens")]):
            if own != shard:
                queue, shard = [], own
            while queue and queue[0][:3] == (-depth, a, b):
                *_, more_leaves, more_saved = heappop(queue)
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves or 1
            out.append((depth, a, b, children, leaves, saved))
            heappush(queue, (1 - depth, up_a, up_b, leaves, saved))
        yield pd.DataFrame(out, columns=[*NODE, "n_children", "n_leaves", "saved_tokens"])


def _digest_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, whose parts come in order."""
    node, digest = None, None
    for batch in batches:
        out = []
        for *key, ids in zip(*[batch[c].tolist() for c in (*NODE, "ids")]):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                out.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(out, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: the conversation's prefix that ends with it, as a depth and
    a 128-bit key, the key of the prefix before, and the turn's length in bytes.

    A key combines hashes of turns with their places, so it needs no text of earlier
    turns.  last tells whether the conversation ends there."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", said[0].alias("role"), F.octet_length(said[1]).cast("long").alias("bytes"),
        *[F.xxhash64(F.lit(seed), *said).alias(h) for h, seed in (("h", 1), ("k", 2))])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "h", "k")
    placed = turns.select("conv_id", "bytes", "h", "k", F.row_number().over(order).alias("depth"),
                          F.lead("h").over(order).isNull().alias("last"))
    placed = placed.withColumns({c: F.xxhash64("depth", c) for c in ("h", "k")})
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = placed.withColumns({"a": F.bit_xor("h").over(so_far), "b": F.bit_xor("k").over(so_far)})
    return keyed.select("conv_id", *NODE, F.col("a").bitwiseXOR(F.col("h")).alias("up_a"),
                        F.col("b").bitwiseXOR(F.col("k")).alias("up_b"), "bytes", "last")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    conv_id: the smallest conversation that begins with the node's turns; depth:
    their number, 0 for the root; parent_conv_id: conv_id of the parent (root: null);
    n_convs: conversations that begin with them; n_children; n_leaves: childless
    nodes in the subtree; saved_tokens: over the subtree, the bytes of each node's
    last text times the conversations beyond the first; ends_sha256: SHA-256 of the
    comma-joined ascending ids of the conversations that end there.

    ``conversations`` (conv_id) adds those without turns, which end at the root.
    Null turns come first, equal ones by role and a hash of the text; null roles and
    texts are empty.  Rows without a conv_id are in no conversation.  Without any
    conversation there is no node."""
    work_dir(turns.sparkSession)
    paths = _prefixes(turns).checkpoint()
    everyone = paths.where("depth = 1").select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.where("conv_id is not null").select("conv_id")).distinct()
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")

    # Prefixes of more conversations than a shard may hold are above the shards.
    above = (paths.groupBy(*NODE).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > shard_conversations)
             .select(*NODE, F.lit(True).alias("above")).checkpoint())
    marked = paths.join(broadcast_within(above, 100_000), NODE, "left")
    whole = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    top = F.min(F.when(F.col("above").isNull(), F.struct(*NODE))).over(whole)
    nodes = marked.withColumn("top", top).groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("bytes").alias("bytes"),
        *[F.max(c).alias(c) for c in ("up_a", "up_b")], F.max("top.depth").alias("top"),
        F.max("top.a").alias("shard_a"), F.max("top.b").alias("shard_b"))
    nodes = (nodes.withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("bytes"))
             .unionByName(root.select(F.lit(0).alias("depth"), zero.alias("a"), zero.alias("b"), "conv_id",
                                      "n_convs", none.alias("up_a"), none.alias("up_b"), zero.alias("saved_tokens")),
                          allowMissingColumns=True).checkpoint())

    start = nodes.select("top", "shard_a", "shard_b", *NODE, "up_a", "up_b", "saved_tokens",
                         zero.alias("n_children"), zero.alias("n_leaves"))
    down = [F.col("depth").desc(), "a", "b"]
    shard = ["shard_a", "shard_b"]
    below = (start.where("top is not null").repartition(*shard).sortWithinPartitions(*shard, *down)
             .mapInPandas(_pass_up, _TOTALS).checkpoint())
    roots = nodes.where("top = depth").select(*NODE, "up_a", "up_b")
    sent = (below.join(roots, NODE).groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"),
                                            F.col("up_b").alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")))
    add = lambda total, more: (F.col(total) + F.coalesce(more, F.lit(0))).alias(total)
    higher = (start.where("top is null").join(sent, NODE, "left")
              .select(*[F.coalesce(c, zero).alias(c) for c in (*shard, "up_a", "up_b")], *NODE,
                      add("n_children", "n"), add("n_leaves", "leaves"), add("saved_tokens", "saved"))
              .coalesce(1).sortWithinPartitions(*down).mapInPandas(_pass_up, _TOTALS))

    ends = paths.where("last").select("conv_id", *NODE)
    if conversations is not None:
        ends = ends.unionByName(everyone.join(ends, "conv_id", "left_anti").select(
            "conv_id", F.lit(0).alias("depth"), zero.alias("a"), zero.alias("b")))
    digests = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("part"))
               .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
               .repartition(*NODE).sortWithinPartitions(*NODE, "part")
               .mapInPandas(_digest_ids, "depth int, a long, b long, ends_sha256 string"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.select(*NODE, "up_a", "up_b", "conv_id", "n_convs")
            .join(parents, ["depth", "up_a", "up_b"], "left")
            .join(below.unionByName(higher), NODE).join(digests, NODE, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
