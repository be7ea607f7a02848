"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest reachable node of every node that reaches a smaller one.

    ``links`` has the columns ``a`` and ``b``, of any type that has an order; direction, repetition
    and links of a node to itself do not matter. Each round hangs every node below the smallest node next to
    it, first towards larger neighbours and then towards smaller ones, until
    all links point straight at the smallest node of their component. Only a
    checksum of the links passes through the driver.
    """
    stars = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    )
    state = checksum(stars)
    while True:
        both = stars.union(stars.select("component", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("low"))
        upper = (
            both.join(lowest, "node")
            .where("component > node")
            .select(F.col("component").alias("node"), F.col("low").alias("component"))
            .distinct()
        )
        lowest = upper.groupBy("node").agg(F.min("component").alias("low"))
        lower = (
            upper.join(lowest, "node")
            .select(F.col("component").alias("node"), F.col("low").alias("component"))
            .union(lowest)
            .where("node <> component")
            .distinct()
        )
        stars = cut_lineage(lower)
        before, state = state, checksum(stars)
        if state == before:
            return stars


def checksum(links: DataFrame) -> tuple:
    """Number of links and the exclusive or of their hashes."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())
