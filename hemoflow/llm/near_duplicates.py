"""Similarity join of documents on word shingles by MinHash label prefixes.

Two documents are linked if the Jaccard similarity of their sets of five-word
shingles is at least 0.8.

1. Documents with equal text become one text with a list of copies.
2. Each text has a MinHash label in every tree.  In a tree, texts are matched
   by a prefix of their labels.  A long prefix makes few false matches but misses
   true ones, so all trees use the longest one by which they are expected to match
   the target share of the pairs at the threshold.
3. Matched texts form candidate groups (stars around a group's smallest text,
   never all pairs).
4. Inside each group the pairs of texts are verified exactly.  Large groups are
   cut into blocks of texts that match the same text, so no task holds a group
   whole.  Two blocks are compared if any of their texts match; so a long chain of
   texts, each like the next only, costs in proportion to its length.  A task
   returns a row for each text: how many links it has and which component of
   linked texts it is in.  Components that span blocks are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.llm.text import SHINGLE_WORDS, shingle_hashes
from hemoflow.operators.graph import connected_components
from hemoflow.session import work_dir

THRESHOLD = 0.8
#: Share of the pairs at the threshold that the forest must match.
RECALL = 0.9999
TREES = 40
LABEL_LENGTH = 12
#: Characters of text in a block, about; a longer text is a block of its own.
BLOCK_CHARS = 2_000_000
#: Texts in a block, about; verifying two blocks takes matrices of texts by texts.
BLOCK_TEXTS = 2_000


def prefix_length(threshold: float = THRESHOLD, recall: float = RECALL, trees: int = TREES,
                  label_length: int = LABEL_LENGTH) -> int:
    """The longest label prefix by which pairs at the threshold are matched in
    at least one tree with probability ``recall``."""
    length = label_length
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def tree_prefixes(text: str | None, length: int, trees: int = TREES,
                  width: int = SHINGLE_WORDS) -> np.ndarray | None:
    """A hash of the text's label prefix in each tree; None without words."""
    shingles = np.unique(shingle_hashes(text, width))
    if not len(shingles):
        return None
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 2**63, trees * length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    lowest = np.min([(shingles[k:k + 1024, None] * factors).min(0)
                     for k in range(0, len(shingles), 1024)], axis=0).reshape(trees, length)
    out = np.arange(trees, dtype=np.uint64)
    for column in lowest.T:
        out = (out ^ column) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def linked_pairs(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray,
                 threshold: float) -> np.ndarray:
    """Matrix that tells which of the shingle sets at ``first`` have at least the
    given Jaccard similarity with which at ``second``."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1
    keep = shared[shingle]
    owner, column = owner[keep], (np.cumsum(shared) - 1)[shingle[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, chunk = np.zeros((len(first), len(second)), np.float32), 2048
    for start in range(0, int(shared.sum()), chunk):
        a, b = np.searchsorted(column, [start, start + chunk])
        has = np.zeros((len(sets), min(chunk, int(shared.sum()) - start)), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has[first] @ has[second].T
    union = sizes[first][:, None] + sizes[second][None, :] - common
    return common >= threshold * union - 1e-4


def _components(linked: np.ndarray) -> np.ndarray:
    """The smallest index that each row of a symmetric matrix is linked to,
    directly or through others."""
    label = np.arange(len(linked))
    while True:
        lowest = np.where(linked, label[None, :], len(label)).min(1, initial=len(label))
        new = np.minimum(label, lowest)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _verify(threshold: float, width: int):
    def apply(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("text_id").sort_values("text_id")
        sets = [np.unique(shingle_hashes(t, width)) for t in rows["text"]]
        ids, block = rows["text_id"].to_numpy(), rows["block"].to_numpy()
        linked = np.zeros((len(ids), len(ids)), bool)
        first, second = np.flatnonzero(block == key[1]), np.flatnonzero(block == key[2])
        if len(first) and len(second):
            found = linked_pairs(sets, first, second, threshold)
            linked[np.ix_(first, second)] = found
            linked[np.ix_(second, first)] = found.T
        np.fill_diagonal(linked, False)
        return pd.DataFrame({"text_id": ids, "links": linked.sum(1), "hub": ids[_components(linked)]})
    return apply


def meeting_blocks(sized: DataFrame, prefix: DataFrame, edges: DataFrame, block_chars: int = BLOCK_CHARS,
                   block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """(text_id, component, block, first, second): the blocks of texts that must be
    compared, and a row for each text in them.  ``sized`` has text_id, component and
    chars; ``prefix`` has the label prefixes of each src; ``edges`` lead from a text to
    the smallest ones that it matches."""
    load = F.greatest(F.sum("chars") / F.lit(block_chars), F.count(F.lit(1)) / F.lit(block_texts))
    large = (sized.groupBy("component").agg(F.ceil(load).alias("blocks"))
             .where("blocks > 1"))
    split = sized.join(large, "component")
    nearest = edges.groupBy(F.col("src").alias("text_id")).agg(F.min("dst").alias("anchor"))
    split = split.join(nearest, "text_id", "left").withColumn("anchor", F.least("anchor", "text_id"))
    # texts around a busy anchor fill blocks of their own, the others share blocks
    busy = split.groupBy("anchor").agg(load.alias("load")).where("load > 0.25")
    part = F.pmod(F.xxhash64("text_id"), F.ceil("load"))
    block = F.when(F.col("load").isNull(), F.pmod(F.xxhash64("anchor"), F.col("blocks"))
                   ).otherwise(F.xxhash64("anchor", part))
    split = split.join(busy, "anchor", "left").select("text_id", "component", block.alias("block")).checkpoint()

    shared = (prefix.join(split, F.col("src") == F.col("text_id"))
              .select("component", "prefix", "block").distinct())
    met = (shared.join(shared.withColumnRenamed("block", "other"), ["component", "prefix"])
           .select("component", "block", "other").distinct())
    own = split.select("component", "block", F.col("block").alias("other")).distinct()
    placed = split.join(met.union(own).distinct(), ["component", "block"])
    whole = (sized.join(large, "component", "left_anti")
             .select("component", F.lit(0).cast("long").alias("block"), "text_id",
                     F.lit(0).cast("long").alias("other")))
    return placed.select("component", "block", "text_id", "other").unionByName(whole).select(
        "text_id", "component", "block", F.least("block", "other").alias("first"),
        F.greatest("block", "other").alias("second"))


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL,
                      width: int = SHINGLE_WORDS, block_chars: int = BLOCK_CHARS,
                      block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """One row per document: doc_id, text_id (the smallest doc_id with an equal
    text), class_id (the smallest doc_id that it is linked to, directly or
    through others), copies (rows with this text, its own included) and
    n_links (different texts that it is linked to).

    Null and blank texts are like nothing else: each document is its own class.
    A doc_id stands for one text; rows that repeat it give one row.
    """
    work_dir(docs.sparkSession)
    length = prefix_length(threshold, recall)

    @F.pandas_udf("array<long>")
    def prefixes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([tree_prefixes(t, length, width=width) for t in texts], dtype=object)

    texts = docs.select("doc_id", "text")
    rows = texts.select("doc_id", F.length("text").alias("chars"),
                        F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"),
                        prefixes("text").alias("prefixes")).checkpoint()
    worded = rows.where("prefixes is not null")
    distinct = (worded.groupBy("digest")
                .agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies")))
    members = (worded.select("doc_id", "digest").join(distinct, "digest")
               .select("doc_id", "text_id", "copies").dropDuplicates(["doc_id"]).checkpoint())
    one = (rows.join(members.where("doc_id = text_id").select("doc_id"), "doc_id", "left_semi")
           .dropDuplicates(["doc_id"]))
    prefix = one.select(F.col("doc_id").alias("src"), F.explode("prefixes").alias("prefix"))
    hubs = (prefix.groupBy("prefix").agg(F.min("src").alias("dst"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("prefix", "dst"))
    edges = prefix.join(hubs, "prefix").where("src <> dst").select("src", "dst")
    groups = connected_components(edges).withColumnRenamed("node", "text_id")

    sized = groups.join(one.select(F.col("doc_id").alias("text_id"), "chars"), "text_id").checkpoint()
    placed = meeting_blocks(sized, prefix, edges, block_chars, block_texts)
    found = (placed.join(texts.withColumnRenamed("doc_id", "text_id"), "text_id")
             .groupBy("component", "first", "second")
             .applyInPandas(_verify(threshold, width), "text_id long, links long, hub long")
             .checkpoint())
    links = found.groupBy("text_id").agg(F.sum("links").alias("n_links"))
    classes = connected_components(found.select(F.col("text_id").alias("src"), F.col("hub").alias("dst")))
    joined = (members.join(links, "text_id", "left")
              .join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
              .select("doc_id", "text_id", F.coalesce("component", "text_id").alias("class_id"),
                      "copies", F.coalesce("n_links", F.lit(0)).alias("n_links")))
    blank = rows.where("prefixes is null").select("doc_id").distinct()
    return joined.unionByName(blank.select(
        "doc_id", F.col("doc_id").alias("text_id"), F.col("doc_id").alias("class_id"),
        F.lit(1).cast("long").alias("copies"), F.lit(0).cast("long").alias("n_links")))


def without_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, of one document of each class: the one
    with the smallest doc_id.  Documents without words all stay."""
    found = similar_documents(docs, threshold)
    rest = found.where("doc_id <> class_id").select("doc_id")
    return docs.join(rest, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
