"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from analogcast.llm.common import saved


def _stars(edges: DataFrame, up: bool) -> DataFrame:
    """Link the neighbours of every node to the least node around it.

    ``up`` moves only neighbours above the node, otherwise those below it and
    the node itself. The least neighbour is an aggregate, so a node of any
    degree is folded before the shuffle; the joins leave skew to Spark.
    """
    if up:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        linked = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        linked = (down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .union(least.select("a", F.col("m").alias("b"))))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(a, b)`` links between long ids in; ``(node, root)`` out, root the least id reachable.

    Every node of a link is returned once; the root itself too. The number of
    passes grows with the logarithm of the longest chain, and each ends in a
    saved table, so a lost executor costs one pass at most.
    """
    edges = saved(edges.where("a <> b").distinct(), "links")
    before = None
    while True:
        edges = saved(_stars(_stars(edges, up=True), up=False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(roots.select(F.col("b").alias("node"), F.col("b").alias("root"))))
