"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.common import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for every
    node on an edge (columns ``a`` and ``b``, of one orderable type).

    A distributed union-find: each round points every node to the smallest
    node among itself and its neighbours and merges the two, so only edges
    between merged nodes are left.  Stars, however large, take one round.
    Self-loops, repeated edges and either direction are fine; NULLs are not.
    """
    edges = checkpointed(edges.select("a", "b").distinct())
    labels = None
    while True:
        parents = checkpointed(
            edges.union(edges.select("b", "a")).groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("least"))
            .select("node", F.least("node", "least").alias("parent")))
        if labels is None:
            labels = parents.select("node", F.col("parent").alias("component"))
        else:
            step = parents.select(F.col("node").alias("component"), "parent")
            labels = checkpointed(labels.join(step, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")))
        edges = checkpointed(
            edges.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
            .join(parents.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
            .filter("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct())
        if edges.isEmpty():
            return labels
