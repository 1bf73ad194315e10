"""Connected components of graphs of any size, with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each ``u`` to the smallest node among them and ``u``."""
    least = edges.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("_m"))
    linked = edges.join(least, "u")
    if larger_only:
        linked = linked.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("_m").alias("v"))
    else:
        linked = linked.select(F.col("v").alias("u"), F.col("_m").alias("v")).unionByName(
            least.select("u", F.col("_m").alias("v")))
    return linked.filter(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; the result
    has ``node`` and ``label`` for every node with a link to another one.
    Alternating large-star and small-star steps turn each component into a star
    around its smallest node, so long chains need few rounds. Each round is
    checkpointed in the session's checkpoint folder.
    """
    stars = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).filter(F.col("u") != F.col("v"))
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both, True)
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        stars = _star(down, False).checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct())
        before = now
