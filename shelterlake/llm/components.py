"""Connected components of a graph given as an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterlake.llm.storage import pinned

# A graph of at most so many edges is handled without shuffles, in one task.
SMALL_GRAPH = 100_000


def _ranked(node: Column) -> Column:
    return F.struct(F.xxhash64(node).alias("h"), node.alias("id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    In each round every node points to the first node in reach of one edge
    (itself included), found with a map-side combined minimum, so a hub with
    very many edges costs no more than its edges. The graph is then rewritten
    on the nodes pointed to and shrinks until no edge is left. Nodes are
    ordered by their hash, which keeps long chains from contracting one node
    at a time. Self loops are allowed and keep a node that has no other edge;
    an empty edge table gives an empty result.
    """
    links = pinned(edges.select("a", "b").where("a is not null and b is not null").distinct())
    if links.count() <= SMALL_GRAPH:
        links = links.coalesce(1)
    labels = pinned(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node")))
    links = links.where("a <> b")
    while not links.isEmpty():
        ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        both = links.select(F.explode(ways).alias("way")).select("way.*")
        nearest = both.groupBy("a").agg(F.min(_ranked(F.col("b"))).alias("m"))
        nearest = pinned(nearest.select(F.col("a").alias("from"), F.least(F.col("m"), _ranked(F.col("a"))).getField("id").alias("to")))
        labels = pinned(
            labels.join(nearest, labels["at"] == nearest["from"], "left").select("node", F.coalesce("to", "at").alias("at"))
        )
        for end in ("a", "b"):
            links = links.join(nearest, links[end] == nearest["from"]).drop(end, "from").withColumnRenamed("to", end)
        links = pinned(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")
