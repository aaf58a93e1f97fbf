"""Connected components and the two clustering jobs built on them.

``connected_components`` alternates two steps on the edges: every node hangs
its larger neighbours on its smallest neighbour, then its smaller neighbours
and itself on the smallest of them.  Both keep components whole, and the edges
end as stars around each component's smallest node.  Rounds grow with the
logarithm of the longest chain, not with its length, and there is no limit on
them.  Each round is two joins and two aggregates; the edges are checkpointed
to the shared checkpoint folder every round, so lineage stays short and a lost
executor only costs the current round.

Groups of equal keys are linked as stars (every member to the group's
smallest member), never as all pairs, so the edge count is linear even when
one key holds a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.functions.expressions import trim_lower
from hemoflow.operators.lookups import catalog_aliases
from hemoflow.session import work_dir
from hemoflow.sources.tables import Tables


def star_edges(df: DataFrame, node: str, key: str) -> DataFrame:
    """Edges linking each row's ``node`` to the smallest node sharing its
    non-NULL ``key``."""
    keyed = df.where(F.col(key).isNotNull()).select(node, key)
    hubs = keyed.groupBy(key).agg(F.min(node).alias("_hub"))
    return (keyed.join(hubs, key)
            .where(F.col(node) != F.col("_hub"))
            .select(F.col(node).alias("src"), F.col("_hub").alias("dst")))


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns src, dst) and
    of ``nodes`` (column node); the component is its smallest node.

    Node values may be of any orderable type, structs included.
    """
    work_dir(edges.sparkSession)

    def settle(links: DataFrame) -> tuple[DataFrame, tuple]:
        links = links.where(F.col("src") != F.col("dst")).distinct().checkpoint()
        digest = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        return links, tuple(digest)

    links, state = settle(edges.select(F.greatest("src", "dst").alias("src"),
                                       F.least("src", "dst").alias("dst")))
    while True:
        # every larger neighbour of a node moves to the node's smallest neighbour
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        hubs = both.groupBy("src").agg(F.min("dst").alias("_hub"))
        hubs = hubs.select("src", F.least("src", "_hub").alias("_hub"))
        links = (both.where(F.col("dst") > F.col("src")).join(hubs, "src")
                 .select(F.col("dst").alias("src"), F.col("_hub").alias("dst")).distinct())
        # every node and its smaller neighbours move to the smallest of them
        hubs = links.groupBy("src").agg(F.min("dst").alias("_hub"))
        moved = (links.join(hubs, "src")
                 .select(F.explode(F.array(F.struct(F.col("dst").alias("src"), F.col("_hub").alias("dst")),
                                           F.struct(F.col("src").alias("src"), F.col("_hub").alias("dst"))))
                         .alias("e")).select("e.*"))
        links, now = settle(moved)
        if now == state:
            break
        state = now
    labels = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    rest = links.select(F.col("dst").alias("node"))
    if nodes is not None:
        rest = rest.unionByName(nodes.select("node"))
    alone = rest.distinct().join(labels, "node", "left_anti")
    return labels.unionByName(alone.select("node", F.col("node").alias("component")))


def duplicate_user_clusters(t: Tables) -> DataFrame:
    """Accounts that probably belong to one person, grouped transitively:
    equal normalised email, or equal normalised first and last name with the
    same birth date (all set).  Soft-deleted accounts count."""
    users = t.users.select(
        "user_id", trim_lower("email").alias("_email"),
        F.when(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
               & F.col("date_of_birth").isNotNull(),
               F.struct(trim_lower("first_name").alias("f"), trim_lower("last_name").alias("l"),
                        F.col("date_of_birth").alias("d"))).alias("_person"))
    edges = star_edges(users, "user_id", "_email").unionByName(
        star_edges(users, "user_id", "_person"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("user_id"), F.col("component").alias("cluster_id"),
                    "cluster_size")
            .where(F.col("cluster_size") >= 2))


def raw_name_clusters(t: Tables) -> DataFrame:
    """Connected groups of lab wordings and catalog types, linked by
    mappings (raw name to type) and aliases (alias to type)."""
    def type_node(c):
        return F.struct(F.lit(0).alias("k"), F.col(c).alias("i"), F.lit("").alias("s"))

    def name_node(c):
        return F.struct(F.lit(1).alias("k"), F.lit(0).cast("bigint").alias("i"),
                        F.col(c).alias("s"))

    mapped = t.biomarker_mappings.select("raw_name", "biomarker_type_id")
    links = (mapped.select(name_node("raw_name").alias("src"),
                           type_node("biomarker_type_id").alias("dst"))
             .unionByName(catalog_aliases(t).select(name_node("alias").alias("src"),
                                                    type_node("biomarker_type_id").alias("dst"))))
    type_nodes = (t.biomarker_types.select("biomarker_type_id")
                  .unionByName(mapped.select("biomarker_type_id"))
                  .select(type_node("biomarker_type_id").alias("node")))
    comp = connected_components(links, type_nodes)
    per = (comp.groupBy("component")
           .agg(F.count(F.when(F.col("node.k") == 0, True)).alias("cluster_types"),
                F.count(F.when(F.col("node.k") == 1, True)).alias("cluster_names")))
    return (comp.where(F.col("node.k") == 1).join(per, "component")
            .select(F.col("node.s").alias("name"), F.col("component.i").alias("cluster_id"),
                    "cluster_types", "cluster_names"))
