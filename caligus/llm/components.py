"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caligus.session import cut_lineage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to its smallest neighbour."""
    near = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = near.join(least, "a")
    if large:
        joined = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select("a", F.col("least").alias("b"))
        joined = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
    return joined.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for each node of ``edges`` (long columns a, b).

    The component is the smallest node that can be reached. Alternating large and small stars
    turns each component into one star after a few passes; a pass only joins and groups, and is
    written to the shared folder, so that a lost executor costs at most one pass. Self-links and
    repeated or null links are ignored.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = cut_lineage(links.where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        links = cut_lineage(_star(_star(links, large=True), large=False), "links")
