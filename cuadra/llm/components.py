"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links(a, b); a component is named by its least node.

    Each round hangs the larger neighbours of every node on its least neighbour, then the smaller
    ones, until only stars are left. Rounds grow with the logarithm of a component's size.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).where("node <> component")
    state = None
    while True:
        ends = edges.unionAll(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = ends.groupBy("node").agg(F.min("component").alias("least"))
        large = ends.join(least, "node").where("component > node").select(F.col("component").alias("node"), F.least("node", "least").alias("component")).distinct()
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").select(F.when(F.col("component") == F.col("least"), F.col("node")).otherwise(F.col("component")).alias("node"), F.col("least").alias("component")).distinct()
        edges = stored(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("component").alias("node")).distinct()
            return edges.unionAll(roots.select("node", F.col("node").alias("component")))
        state = now
