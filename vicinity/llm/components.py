"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch


def _towards_minimum(links: DataFrame) -> DataFrame:
    """Link every node's neighbours in ``v``, and the node ``u`` itself, to the smallest of them all."""
    least = links.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return links.join(least, "u")


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node but the roots.

    ``links`` has columns ``a`` and ``b`` of type long. Two steps alternate until
    nothing changes: each node hands its larger neighbours to its smallest one,
    then its smaller neighbours. Long chains shrink by about half a round, and a
    node with very many links never meets all of them in one place: minima are
    aggregated before the shuffle, and large join partitions are split.
    """
    edges = scratch.keep(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links-0")
    signature = [F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))]
    seen, turn = edges.agg(*signature).first(), 0
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        small = _towards_minimum(large.where("u != v").distinct())
        small = small.select(F.col("v").alias("u"), F.col("least").alias("v")).union(small.select("u", F.col("least").alias("v")))
        turn += 1
        edges = scratch.keep(small.where("u != v").distinct(), f"links-{turn}")
        scratch.drop(f"links-{turn - 1}")
        state = edges.agg(*signature).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
