"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: integers); the component
    is the smallest node that can be reached.

    Alternating large-star and small-star steps: each node points its larger, then
    its smaller neighbours to the smallest one it sees. The number of rounds grows
    with the logarithm of the graph; no node's neighbours are ever gathered.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("to"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        least = edges.groupBy("a").agg(F.min("b").alias("to"))
        turned = edges.join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).where("a <> b")
        edges = stored(turned.union(least).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    # Every edge now leads from a node to the smallest node of its component.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
