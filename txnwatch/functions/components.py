"""Connected components of a large graph by star contraction.

Every round hangs the neighbours of each node under its smallest neighbour, first the larger
ones and then the smaller ones.  The edges shrink to one star per component within a number of
rounds that grows with the logarithm of the graph.  A node's minimum is a partial aggregate, so
a node with very many neighbours does not gather them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored_once


def _hung(edges: DataFrame) -> DataFrame:
    """Edges (node, other) with ``top``: the smallest of the node and its listed neighbours."""
    tops = edges.groupBy("node").agg(F.min("other").alias("top"))
    return edges.join(tops, "node").select("node", "other", F.least("node", "top").alias("top"))


def _edges(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).filter("node != other").distinct()


def connected_components(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node in a pair of different nodes; ``component`` is the
    smallest node reachable.  Pairs with a null end are left out; repeated pairs do no harm."""
    edges = stored_once(_edges(pairs, a, b))
    seen = None
    while True:
        both = edges.unionAll(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _hung(both).filter("other > node").select(F.col("other").alias("a"), F.col("top").alias("b"))
        small = _hung(_edges(large, "a", "b"))
        stars = small.select(F.col("other").alias("a"), F.col("top").alias("b")).unionAll(small.select("node", "top"))
        edges = stored_once(_edges(stars, "a", "b"))
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen:
            return edges.select("node", F.col("other").alias("component"))
        seen = state
