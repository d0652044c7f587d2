"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.session import checkpoint


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (else the smaller) neighbours of each node to its smallest neighbour or itself."""
    near = _both_ways(edges) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = near.join(least, "a")
    if larger:
        linked = linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return linked.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, whole numbers); the component is its smallest node.

    Neighbours are hooked to ever smaller nodes until each component is a star around its
    smallest one. No node's neighbours are ever gathered in one place.
    """
    edges = checkpoint(edges.filter("a <> b").select("a", "b").distinct())
    mark = None
    while True:
        edges = checkpoint(_hook(_hook(edges, larger=True), larger=False))
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark:
            break
        mark = new
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
