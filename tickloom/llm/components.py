"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.joins import JoinSide
from tickloom.runtime import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has columns ``node`` and ``other``. Root nodes are omitted from the result. Each
    iteration links every node to its smallest neighbour and rewires every edge to those parents,
    halving path lengths, until every component is a star.
    """
    edges = edges.where("node != other").select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    while True:
        parents = JoinSide.of(edges.groupBy("node").agg(F.min("other").alias("parent")))
        joined = parents.join(edges, ["node"])
        joined = joined.selectExpr("node AS child", "parent AS ours", "other AS node")
        joined = parents.join(joined, ["node"], "left")
        other_parent = F.coalesce("parent", "node")
        low = F.least("ours", other_parent).alias("low")
        high = F.greatest("ours", other_parent).alias("high")
        rewired = checkpoint(joined.select("child", low, high).distinct())
        if not rewired.where("low != high").count():
            return rewired.selectExpr("child AS node", "low AS root")
        edges = rewired.selectExpr(
            "explode(array(child, high)) AS node", "low AS other"
        )
        edges = edges.where("node != other")
