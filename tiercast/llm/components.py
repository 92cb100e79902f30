"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from tiercast.runtime import Materializer


def connected_components(raw_edges: DataFrame, store: Materializer) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``raw_edges`` has two columns of integer node ids. Each iteration makes a node's smallest
    neighbour its parent, connects the node to its grandparent, and moves its other edges to the
    parents (based on Liu and Tarjan, 2019). Path lengths halve until every component is a star.
    """
    edges = store(
        _canonicalize_edges(raw_edges.toDF("a", "b").withColumn("moved", lit(True)))
    )
    while not edges.filter("moved").isEmpty():
        parents = store(edges.groupBy("high").agg(F.min("low").alias("parent")))
        joined = edges.join(parents, "high").join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        updated_edges = joined.selectExpr(
            "if(low = parent, high, parent) AS a",
            "coalesce(low_parent, low) AS b",
            "low <> parent OR low_parent IS NOT NULL AS moved",
        )
        edges = store(_canonicalize_edges(updated_edges))
    return edges.selectExpr("high AS node", "low AS root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [greatest("a", "b").alias("high"), least("a", "b").alias("low")]
    return edges.filter("a <> b").groupBy(*endpoints).agg(F.max("moved").alias("moved"))
