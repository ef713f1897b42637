"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita.llm.storage import stored


def _contract(edges: DataFrame, step: int) -> DataFrame:
    """Each node with the neighbour, itself included, that comes first in a random order."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
    order = F.struct(F.xxhash64("other", F.lit(step)).alias("order"), F.col("other").alias("node"))
    own = F.struct(F.xxhash64("node", F.lit(step)).alias("order"), F.col("node").alias("node"))
    return both.groupBy("node").agg(F.min(order).alias("first")).select("node", F.least("first", own)["node"].alias("into"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for each node of ``links`` (``a``, ``b``).

    Each node joins a neighbour, and only the links between the nodes joined remain; every such
    step removes about half of the nodes, whatever the graph's shape, until no link is left.
    Each node is then followed through the steps to the one that its component came down to.
    """
    edges = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                   "component-links")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        steps.append(stored(_contract(edges, len(steps)), "component-steps"))
        ends = [steps[-1].select(F.col("node").alias(c), F.col("into").alias(into)) for c, into in ("ax", "by")]
        edges = stored(edges.join(ends[0], "a").join(ends[1], "b").where("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "component-links")
    labels = steps.pop() if steps else edges.select(F.col("a").alias("node"), F.col("b").alias("into"))
    for step in reversed(steps):  # from the last links back to the first
        last = labels.select(F.col("node").alias("into"), F.col("into").alias("label"))
        labels = step.join(last, "into", "left").select("node", F.coalesce("label", "into").alias("into"))
    labels = stored(labels, "component-labels")
    smallest = labels.groupBy("into").agg(F.min("node").alias("component"))
    return labels.join(smallest, "into").select("node", "component")
