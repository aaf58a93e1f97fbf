"""Links between near-equal embeddings by counting collisions of projections.

1. Equal vectors of a label become one vector with a number of copies.
2. A vector is projected on many random lines.  Two vectors at the threshold are
   close on nearly all lines, others on few.  A line counts for a pair if one
   vector lies in a window around the other.  Pairs that collide on as many lines
   as all but a tiny share of the pairs at the threshold do are candidates.
3. To count only where it can matter, every vector is put into one cell of each
   of several tables, named by the lines on which it lies furthest out.  A cell is
   sorted along one line, and only pairs within that line's window are counted.
4. Groups of candidates are verified: the cosine of every pair in double
   precision.  Large cells and groups are cut into blocks, and every two blocks are
   a task's work; tasks return a row for each vector, never pairs.
"""

from __future__ import annotations

import hashlib
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.llm.groups import hubs, in_blocks, map_groups
from hemoflow.operators.graph import connected_components
from hemoflow.session import work_dir

THRESHOLD = 0.98
#: The share of pairs at the threshold that pass the count.
RECALL = 0.9999
LINES = 32
TABLES = 10
#: Lines among which a table looks for the furthest, twice.
CELL_LINES = 64
#: Half of a window's width, in standard deviations of how far apart pairs at the
#: threshold lie on a line.
WINDOW = 2.0
#: Positions on a line are kept in steps of this size.
STEP = 0.04
BLOCK_VECTORS = 2_000
PAIRS_AT_ONCE = 500_000


def window_steps(threshold: float) -> int:
    """Half of the window's width in steps, one more for what rounding loses."""
    return int(WINDOW * sqrt(2 - 2 * threshold) / STEP) + 1


def needed_collisions(recall: float = RECALL, lines: int = LINES) -> int:
    """The largest count that a pair at the threshold reaches with probability ``recall``."""
    hit = erf(WINDOW / sqrt(2))
    reached = 0.0
    for count in range(lines, 0, -1):
        reached += comb(lines, count) * hit**count * (1 - hit) ** (lines - count)
        if reached >= recall:
            return count
    return 0


def unit(vector) -> np.ndarray | None:
    """The vector at length 1 in double precision; None for a null, empty or zero
    vector or one with null or non-finite components."""
    if vector is None or not len(vector):
        return None
    values = np.asarray(vector, dtype=float)
    largest = np.abs(values).max()
    if not np.isfinite(largest) or not largest:
        return None
    values = values / largest
    return values / np.sqrt(values @ values)


PROJECTED = "digest binary, places binary, cells array<int>"


def project(vectors: pd.Series) -> pd.DataFrame:
    """A digest of the unit vector, its places on the lines and its cell in each table."""
    units = [unit(v) for v in vectors]
    out = pd.DataFrame({"digest": None, "places": None, "cells": None}, index=range(len(units)), dtype=object)
    for size in {len(u) for u in units if u is not None}:
        at = [k for k, u in enumerate(units) if u is not None and len(u) == size]
        rows, rng = np.stack([units[k] for k in at]), np.random.default_rng(size)
        places = np.clip(np.rint(rows @ rng.standard_normal((size, LINES)) / STEP), -127, 127).astype(np.int8)
        far = (rows @ rng.standard_normal((size, TABLES * 2 * CELL_LINES))).reshape(-1, TABLES, 2, CELL_LINES)
        line = np.abs(far).argmax(-1)
        side = np.take_along_axis(far, line[..., None], -1)[..., 0] > 0
        half = line * 2 + side
        cells = (half[..., 0] * 2 * CELL_LINES + half[..., 1]).astype(np.int32)
        for k, row, place, cell in zip(at, rows, places, cells):
            out.iat[k, 0] = hashlib.blake2b(row.tobytes(), digest_size=16).digest()
            out.iat[k, 1], out.iat[k, 2] = place.tobytes(), cell
    return out


def _count_collisions(threshold: float, recall: float):
    window, needed = window_steps(threshold), needed_collisions(recall)

    def work(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        places = np.frombuffer(b"".join(rows["places"]), np.int8).reshape(len(rows), LINES).astype(np.int16)
        cell = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        # sorted along one line; a table uses its own
        own = places[np.arange(len(rows)), rows["table"].to_numpy() % LINES]
        value = cell * 1000 + own
        order = np.argsort(value, kind="stable")
        value, places = value[order], places[order]
        partners = np.searchsorted(value, value + window, "right") - np.arange(len(value)) - 1
        ends = np.cumsum(partners)
        first, second, start = [], [], 0
        while start < len(value):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + PAIRS_AT_ONCE)))
            count = partners[start:stop]
            a = np.repeat(np.arange(start, start + len(count)), count)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
            close = (np.abs(places[a] - places[b]) <= window).sum(1) >= needed
            first.append(a[close])
            second.append(b[close])
            start = stop
        hub = hubs(len(value), np.concatenate(first), np.concatenate(second))
        ids = rows["rep"].to_numpy()[order]
        linked = hub != np.arange(len(hub))
        return pd.DataFrame({"src": ids[linked], "dst": ids[hub[linked]]})
    return work


def _verify(threshold: float):
    def work(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        ids, copies = rows["rep"].to_numpy(), rows["copies"].to_numpy()
        block, one, two = (rows[c].to_numpy() for c in ("block", "first", "second"))
        units = [unit(v) for v in rows["embedding"]]
        links, hub = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for start, stop in zip(starts, starts[1:]):
            a = start + np.flatnonzero(block[start:stop] == one[start])
            b = start + np.flatnonzero(block[start:stop] == two[start])
            if not len(a) or not len(b):
                continue
            linked = np.stack([units[k] for k in a]) @ np.stack([units[k] for k in b]).T >= threshold
            if one[start] == two[start]:
                np.fill_diagonal(linked, False)
            else:
                links[b] += copies[a] @ linked
            links[a] += linked @ copies[b]
            i, j = np.nonzero(linked)
            hub[start:stop] = start + hubs(stop - start, a[i] - start, b[j] - start)
        return pd.DataFrame({"rep": ids, "links": links, "hub": ids[hub]})
    return work


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL,
                 block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """One row per vec_id of ``vectors`` (vec_id, embedding, label): n_links, the
    other vectors of the same label whose cosine with it is ``threshold`` or more;
    component_id, the smallest vec_id that it is linked to, directly or through
    others, or its own; kept, whether that is its own.

    Vectors without a label, and null, empty and zero ones or with null or
    non-finite components, have no links, nor have vectors of different lengths.
    Rows that repeat a vec_id count as one vector."""
    work_dir(vectors.sparkSession)
    projected = F.pandas_udf(project, PROJECTED)("embedding")
    rows = (vectors.select("vec_id", "label", F.size("embedding").alias("dims"), projected.alias("p"))
            .select("vec_id", "label", "dims", "p.*").dropDuplicates(["vec_id"]).checkpoint())
    same = ["label", "dims", "digest"]
    sound = rows.where("label is not null and digest is not null")
    equal = sound.groupBy(*same).agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    members = sound.select("vec_id", *same).join(equal, same).select("vec_id", "rep", "copies").checkpoint()
    reps = members.where("vec_id = rep").select("rep", "copies")

    cell = ["label", "dims", "table", "cell"]
    cells = (sound.join(reps.select(F.col("rep").alias("vec_id")), "vec_id", "left_semi")
             .select(F.col("vec_id").alias("rep"), "label", "dims", "places",
                     F.posexplode("cells").alias("table", "cell")))
    candidates = map_groups(in_blocks(cells, cell, "rep", block_vectors), [*cell, "first", "second"],
                            _count_collisions(threshold, recall), "src long, dst long")
    groups = connected_components(candidates).select(F.col("node").alias("rep"), F.col("component").alias("group"))
    embedded = (groups.join(reps, "rep")
                .join(vectors.select(F.col("vec_id").alias("rep"), "embedding").dropDuplicates(["rep"]), "rep"))
    found = map_groups(in_blocks(embedded, ["group"], "rep", block_vectors), ["group", "first", "second"],
                       _verify(threshold), "rep long, links long, hub long").checkpoint()
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("rep").alias("src"), F.col("hub").alias("dst")))
    own = F.col("vec_id")
    return (rows.select("vec_id").join(members, "vec_id", "left").join(links, "rep", "left")
            .join(components.withColumnRenamed("node", "rep"), "rep", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    F.coalesce("component", "rep", own).alias("component_id"))
            .withColumn("kept", F.col("component_id") == own))
