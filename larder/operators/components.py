"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.files import checkpointed


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    """Every node with the smallest of itself and its neighbours; ``links`` holds both directions."""
    return links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))


def connected_components(links: DataFrame, fixed: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """``node, component`` for each node of ``links`` (columns ``a, b``): the smallest node it is connected to.

    Alternates two steps that replace links by links to smaller nodes until
    every node points at its component's smallest one. The number of steps
    grows with the logarithm of the number of nodes; no step holds a component
    or a node's neighbours in one task. ``fixed`` saves the links after each.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Larger neighbours go to the smallest node around.
        links = both.join(_smallest_neighbours(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Then the node itself and its smaller neighbours do.
        links = links.where("u <> v").distinct()
        lowest = links.groupBy("u").agg(F.min("v").alias("m"))
        down = links.join(lowest, "u")
        links = down.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            lowest.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
        links = fixed(links)
        new = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
