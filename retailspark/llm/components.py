"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: node, component.

    ``links`` has two id columns, a and b.  Nodes without links don't occur.
    Each round ties every node's larger neighbours to its smallest one, then
    every node's smaller neighbours to their smallest.  The graph turns into one
    star per component in a number of rounds that grows with the logarithm of
    its size.  Each round is stored, and only two numbers reach the driver.
    """
    down = lambda df: df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(down(links.toDF("a", "b")), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        larger = down(both.where("b > a").join(smallest, "a").select("b", "root").toDF("a", "b"))
        root = larger.groupBy("a").agg(F.min("b").alias("root"))
        tied = larger.join(root, "a")
        edges = stored(down(tied.select("b", "root").union(tied.select("a", "root")).toDF("a", "b")), "links")
