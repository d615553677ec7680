"""Connected components of an undirected graph held as an edge DataFrame.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) turns every component into a star
around its smallest node in a logarithmic number of rounds.  Each round is a
few aggregations and joins over the edges; the edges are written to the
cluster's shared checkpoint folder after every round, which cuts the lineage
and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.session import written


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Edges as distinct (lo, hi) pairs with lo < hi; self-loops dropped."""
    return (edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
                 .filter(F.col("lo") < F.col("hi"))
                 .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node of its neighbourhood."""
    both = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    # written first, so that Spark can split the neighbours of a node that has very many
    emitted = both.filter(F.col("v") > F.col("u")).join(written(smallest, "smallest"), "u")
    return _canonical(emitted, "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    neighbours = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).join(smallest, "u")
    emitted = neighbours.select("v", "m").unionByName(smallest.select(F.col("u").alias("v"), "m"))
    return _canonical(emitted, "v", "m")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b",
                         max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node on an edge; the component is its smallest node."""
    current, seen = _canonical(edges, a, b), None
    for _ in range(max_rounds):
        current = written(current, "components")
        # equal counts and equal sums of hashes: the round changed nothing
        state = current.agg(F.count("*"), F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, current = state, _small_star(_large_star(current))
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    members = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return members.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
