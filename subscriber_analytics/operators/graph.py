"""Connected components of a large undirected graph with DataFrame operations.

The alternating large-star / small-star rounds of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014), converge in a logarithmic number of rounds and
never emit all pairs of a component. Each round is a few aggregations and joins keyed
on node ids; the edge set is checkpointed between rounds to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _normalise(edges: DataFrame) -> DataFrame:
    """Edges as (hi, lo) with hi > lo, each once."""
    return (
        edges.select(F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo"))
        .filter(F.col("hi") != F.col("lo"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    # Link every neighbour above a node to the smallest node of its closed neighbourhood.
    adj = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    low = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _normalise(
        adj.filter(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    )


def _small_star(e: DataFrame) -> DataFrame:
    # Link a node and its lower neighbours to the smallest of them.
    low = e.groupBy("hi").agg(F.min("lo").alias("m"))
    spokes = e.join(low, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    own = low.select("hi", F.col("m").alias("lo"))
    return _normalise(spokes.unionByName(own))


def _is_star_forest(e: DataFrame) -> bool:
    # Converged when every node has at most one lower neighbour and no centre has one.
    several = e.groupBy("hi").count().filter(F.col("count") > 1)
    chained = e.select(F.col("lo").alias("hi")).join(e.select("hi"), "hi", "left_semi")
    return several.isEmpty() and chained.isEmpty()


def connected_components(edges: DataFrame, a: str, b: str, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node on an edge; component is the smallest node id.

    ``edges`` holds undirected edges in columns ``a`` and ``b``; self-loops are ignored.
    Raises if the rounds do not converge, rather than returning a partial grouping.
    """
    e = _normalise(edges.select(F.col(a).alias("hi"), F.col(b).alias("lo"))).checkpoint(eager=True)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        if _is_star_forest(e):
            leaves = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            centres = e.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
            return leaves.unionByName(centres).distinct()
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
