"""Connected components of large graphs in a logarithmic number of rounds.

``link_components`` works on plain links. Each round is a large-star step (every
node ties its larger neighbours to the smallest node it knows) and a small-star
step (every node ties its smaller neighbours to the smallest of them), so a chain
of n nodes shrinks to a star in about log n rounds instead of n. All steps are
min-aggregates, which combine map-side, and equi-joins, which adaptive execution
splits where one node has very many links. Each round is checkpointed to the
shared folder, so the plan stays short and a lost executor costs one round.

``bipartite_components`` links nodes that share a hub (products named by one CVE,
CVEs sharing a match criterion). A hub is replaced by links from its nodes to the
smallest of them, so a hub with many thousands of nodes costs as many links, never
all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
    return tuple(row)


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; a component is its smallest node.

    Links are undirected and may repeat; links with a null end are ignored. A node
    that only links to itself is returned as its own component.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links = cut_lineage(ends.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                        .distinct())
    alone = links.where("hi = lo").select(F.col("hi").alias("node"))
    links = links.where("hi > lo")
    state = _state(links)
    while state[0]:
        both = links.select(F.col("hi").alias("x"), F.col("lo").alias("y")).unionAll(
            links.select(F.col("lo").alias("x"), F.col("hi").alias("y")))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        large = (both.where("y > x").join(least, "x")
                 .select(F.col("y").alias("hi"), F.col("m").alias("lo")).distinct())
        root = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(root, "hi").where("lo > m")
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .unionAll(root.select("hi", F.col("m").alias("lo"))).distinct())
        links = cut_lineage(small)
        before, state = state, _state(links)
        if state == before:
            break
    members = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = members.select("component").unionAll(alone).distinct()
    roots = roots.join(members, roots["component"] == members["node"], "left_anti")
    return members.unionAll(roots.select(F.col("component").alias("node"), "component"))


def bipartite_components(edges: DataFrame, node: str = "node", hub: str = "hub") -> DataFrame:
    """Component label (smallest node id) and size for every node of ``edges``.

    ``edges`` holds (node, hub) rows; duplicates are allowed. Node ids must be
    orderable; the component is named by its smallest node id.
    """
    e = (edges.select(F.col(node).alias("node"), F.col(hub).alias("hub"))
         .where(F.col("node").isNotNull() & F.col("hub").isNotNull()))
    first = e.groupBy("hub").agg(F.min("node").alias("first"))
    labels = link_components(e.join(first, "hub"), "node", "first")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")
