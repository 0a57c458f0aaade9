"""Connected components of an undirected graph held as an edge table.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014): every round is a few aggregations and joins over the
edge table, the number of rounds grows with log n, and no node's neighbourhood is ever
gathered into one task. The edge table is checkpointed to the shared checkpoint folder
every round, so lineage stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    both = _undirected(edges)
    m = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (both.where(F.col("dst") > F.col("src")).join(m, on="src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every smaller-or-equal neighbour of u (and u) to the smallest of them."""
    # Orient every edge from its larger to its smaller end.
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")) \
        .where(F.col("src") != F.col("dst")).distinct()
    m = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = oriented.join(m, on="src").where(F.col("dst") != F.col("m")) \
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    hubs = m.select("src", F.col("m").alias("dst"))
    return spokes.unionByName(hubs).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes``: column ``node``; ``edges``: columns ``src``, ``dst`` of the same type.
    Returns ``node, component``. Nodes without edges are their own component.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst")).checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        # Converged when the edges form stars around the smallest node of each component:
        # no node is both a larger and a smaller end, and each larger end has one partner.
        oriented = current.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        chained = oriented.join(oriented.select(F.col("hi").alias("lo")).distinct(), on="lo", how="left_semi")
        forked = oriented.groupBy("hi").agg(F.count_distinct("lo").alias("n")).where(F.col("n") > 1)
        if chained.isEmpty() and forked.isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    oriented = current.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("component"))
    labelled = oriented.groupBy("node").agg(F.min("component").alias("component"))
    return (nodes.select("node").distinct().join(labelled, on="node", how="left")
            .select("node", F.coalesce("component", "node").alias("component")))
