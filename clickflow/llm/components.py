"""Connected components: of small graphs in one task, and of those too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import saved


def join_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a`` and ``b``; every parent is its set's smallest position."""
    while len(a):
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low != high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(parent, high, low)
        while (above := parent[parent]).tobytes() != parent.tobytes():
            parent[:] = above


def _to_least(links: DataFrame, keep_self: bool) -> DataFrame:
    """Links (a, b): point every b, and a itself if asked, at the least neighbour of a."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if keep_self:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node that is not itself the smallest of its component.

    ``links`` has two columns of the same ordered type.  Rounds of two star operations
    shorten all paths: each node hands its larger neighbours to its smallest one, then its
    smaller ones.  The number of rounds grows with the logarithm of the graph's size, and a
    node with very many links is split by Spark's skew handling, as only joins see them.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges, before = saved(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both, keep_self=False).where("a > b")
        small = _to_least(large.distinct(), keep_self=True).where("a > b")
        edges = saved(small.distinct(), "links")
