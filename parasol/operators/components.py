"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parasol.session import saved


def _to_lowest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the lowest of u and all v that u has edges to."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(lowest, "u").select("u", "v", F.least("u", "low").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges`` (a long, b long): rows (node, root), root the smallest node.

    Alternates two star contractions until nothing changes: every node hands
    its larger neighbours, then its smaller ones, to the smallest node it
    knows. Rounds grow with the logarithm of the graph, minima are combined
    before each shuffle, and each round is a written table. Edges that are
    NULL or join a node to itself are ignored; no edges give no rows.
    """
    now = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                "edges")
    mark = None
    while True:
        total = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if total == mark or not total[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                now.select("v", "v").distinct()).distinct()
        mark = total
        both = now.union(now.select("v", "u"))
        large = _to_lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _to_lowest(large)
        now = saved(small.select("u", F.col("low").alias("v"))
                    .union(small.where("v <> low").select("v", "low")).distinct(), "edges")
