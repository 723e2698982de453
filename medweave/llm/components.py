"""Connected components of a link table, with stars that shrink in every step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.llm.files import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    near = _both_ways(links)
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them; links point to the smaller node."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame, a: str, b: str, steps: int | None = None) -> DataFrame:
    """(node, component) for every node of a link that isn't its component's smallest node.

    Links may repeat, point either way and join a node to itself. The number
    of steps grows with the logarithm of the links, and only their count and
    a checksum come to the driver. With ``steps``, it stops after so many:
    nodes of one component are then connected, but a group may still be in
    several components.
    """
    way = [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]
    stars = saved(links.where(F.col(a) != F.col(b)).select(*way).distinct(), "links")
    for _ in range(steps or 0):
        stars = saved(_small_star(_large_star(stars).distinct()).distinct(), "links")
    if steps is not None:
        return stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        stars = saved(_small_star(_large_star(stars).distinct()).distinct(), "links")
