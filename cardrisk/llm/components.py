"""Connected components of a distributed edge table.

Each round replaces edges by edges to the smallest known neighbour (alternating large
and small stars), so chains shrink geometrically and every component ends as a star
around its smallest node. Only joins and combinable aggregates run; a node with very many
neighbours is reduced before its shuffle and its join is one that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.storage import stored


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (only the larger ones, if so) to its smallest neighbour."""
    hubs = edges.groupBy("u").agg(F.min("v").alias("hub")).withColumn("hub", F.least("u", "hub"))
    linked = edges.join(hubs, "u")
    if larger_only:
        linked = linked.where(F.col("v") > F.col("u"))
    return linked.select(F.greatest("v", "hub").alias("u"), F.least("v", "hub").alias("v"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Columns node and component (the smallest node reachable) of every node that has an edge.

    Nodes may have any type that can be ordered. Edges with a null end are ignored;
    repeated edges and loops are allowed.
    """
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    pairs = stored(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    loops = pairs.where("u = v")
    current = pairs.where("u != v")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            break
        seen = state
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both, larger_only=True).where("u != v").distinct()
        small = _star(large, larger_only=False).unionByName(
            large.groupBy("u").agg(F.min("v").alias("v")))
        current = stored(small.where("u != v").distinct(), "edges")
    ends = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    alone = loops.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return ends.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
