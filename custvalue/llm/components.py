"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custvalue.sources.storage import materialize


def _with_smallest(edges: DataFrame) -> DataFrame:
    """``(node, other, least)``: every edge with the smallest neighbour of its node."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has an edge; a component is named by its
    smallest node.

    Large-star and small-star steps alternate until every edge points to its component's
    smallest node, which takes about the logarithm of the longest path. Each step is a
    grouped minimum and a join, so a node with very many edges is spread over tasks. Each
    round's edges are written to the shared folder, which also cuts the lineage.
    """
    links = edges.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node != other").distinct()
    before = None
    while True:
        both = links.union(links.select("other", "node"))
        # every larger neighbour moves to the smallest neighbour
        large = (_with_smallest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct())
        down = large.where("node > other")
        small = _with_smallest(down)
        links = materialize(small.select(F.explode(F.array("other", "node")).alias("node"), F.col("least").alias("other"))
                            .where("node != other").distinct(), "component-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return (links.select("node", F.col("other").alias("component"))
                    .union(links.select("other", "other").distinct()))
        before = now
