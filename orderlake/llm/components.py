"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest node they can see.

    The large step moves a node's larger neighbours to its smallest one, the small
    step its smaller ones and the node itself. Both keep what is connected.
    """
    ways = edges.union(edges.select("b", "a")) if large else edges
    lowest = ways.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    seen = ways.join(lowest, "a")
    moved = seen.where("b > a").select("b", "low") if large else \
        seen.select("b", "low").union(lowest.select("a", "low"))
    return moved.toDF("a", "b").where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the component's smallest node.

    Alternates the two star steps until every node links straight to its root,
    which takes a number of rounds logarithmic in the size of the largest
    component. Each round is saved, so lineage stays short.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "root")
        state = now
        edges = saved(_star(_star(edges, True), False))
