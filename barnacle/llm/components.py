"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barnacle.llm.columns import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: the smallest node reachable from each node that has a link.

    ``links`` has columns ``a`` and ``b``; null ends and links to itself count
    for nothing.  Every round hangs the neighbours of each node below the
    smallest of them, first those above the node, then those below it, until
    each component is a star.  Rounds grow with the logarithm of the longest
    path, tables never beyond the number of links, and each round is stored.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high > low").distinct()
    edges, before = materialize(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("root")).select("high", F.least("high", "root").alias("root"))
        up = both.join(smallest, "high").filter("low > high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
        smallest = up.groupBy("high").agg(F.min("low").alias("root"))
        down = up.join(smallest, "high").select(F.explode(F.array(F.struct("high", "root"), F.struct(F.col("low").alias("high"), "root"))).alias("x"))
        edges = materialize(down.select("x.high", F.col("x.root").alias("low")).filter("high > low").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        before = state
