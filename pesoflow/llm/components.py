"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.shared import stored

#: Parts that the links of one node are split into.
SLOTS = 64


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    links has two columns of numbers, a and b. Returns node and component for all nodes
    with a link to another one. In turn, every node hands its smallest neighbour to its
    larger and to its smaller neighbours, until each component is a star around its
    smallest node; the rounds grow with the logarithm of the longest path. The links of a
    node with many of them are split over tasks. Each round is written to the shared folder.
    """
    star = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    star, before = stored(star, "links"), None
    while (now := _state(star)) != before:
        before = now
        both = star.union(star.select("root", "node"))
        larger = _with_least(both).where("root > node").select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()
        moved = _with_least(larger).where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        least = larger.groupBy("node").agg(F.min("root").alias("root"))
        star = stored(moved.union(least).distinct(), "links")
    return star.select("node", F.col("root").alias("component")).union(star.select("root", "root").distinct())


def _with_least(links: DataFrame) -> DataFrame:
    """Add each node's smallest neighbour to its links.

    The links of a node are dealt over several slots, and its least neighbour goes to the
    slots in use, so that no task gets all links of the centre of a star.
    """
    dealt = links.withColumn("slot", F.pmod(F.xxhash64("root"), F.lit(SLOTS)))
    least = dealt.groupBy("node", "slot").agg(F.min("root").alias("least")).groupBy("node")
    least = least.agg(F.min("least").alias("least"), F.collect_set("slot").alias("slots"))
    return dealt.join(least.select("node", "least", F.explode("slots").alias("slot")), ["node", "slot"]).drop("slot")


def _state(star: DataFrame) -> tuple:
    return tuple(star.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
