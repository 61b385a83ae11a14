"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is a
few aggregations and joins over the edge list; after O(log^2 n) rounds every
node points straight at the smallest node of its component. Nothing is
collected: the only value returned to the driver program per round is a count
of changed edges, used to stop.

The edge list is checkpointed (to the session's checkpoint folder) after every
round so the lineage -- and the recovery cost after a lost executor -- stays
one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.materialize import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    nbrs = _both_ways(edges)
    smallest = nbrs.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    return (
        nbrs.join(smallest, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = _both_ways(edges).where(F.col("dst") < F.col("src"))
    smallest = down.groupBy("src").agg(F.min("dst").alias("m"))
    linked = down.join(smallest, "src")
    return (
        linked.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .unionByName(linked.select("src", F.col("m").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has ``src`` and ``dst`` of one comparable type; self-loops and
    repeats are allowed. Returns ``node, component``.
    """
    current = materialize(
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    size = current.count()
    for _ in range(max_rounds):
        nxt = materialize(_small_star(_large_star(current)))
        # Both edge sets are distinct: equal sizes and no new edge means no change.
        next_size = nxt.count()
        unchanged = next_size == size and nxt.exceptAll(current).isEmpty()
        current, size = nxt, next_size
        if unchanged:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Converged edges form stars: every non-root node points at its root.
    roots = current.groupBy("src").agg(F.min("dst").alias("component"))
    return nodes.join(roots, F.col("node") == F.col("src"), "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
