"""Connected components of a graph too large for one machine, by large-star and small-star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.rows import cut


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the least node among them and itself: the neighbours above
    the node (large star), or those below it and the node itself (small star)."""
    flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = edges.unionByName(flipped) if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    if larger:
        linked = near.filter("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                              F.col("least").alias("b"))
    else:
        linked = near.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        linked = linked.unionByName(least.select("a", F.col("least").alias("b")))
    return linked.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b: long). The component is its least node.

    Each round is written to the checkpoint folder; the number of rounds grows with the logarithm
    of the longest chain. Edges from a node to itself are ignored.
    """
    stars, before = cut(edges.filter("a != b").distinct()), None
    while True:
        # Order-free digest of the edge set: equal in two rounds only when nothing changed.
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        stars = cut(_star(_star(stars, larger=True), larger=False))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
