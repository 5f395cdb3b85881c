"""Connected components of an undirected graph held as DataFrames.

Star contraction: each round points every vertex and its larger neighbours at
the smallest vertex of the neighbourhood, first looking up (large star), then
down (small star).  Long chains halve again and again, so the number of rounds
grows with the logarithm of a component's length, and the loop ends when a
round changes nothing.  Links are checkpointed each round to the session's
checkpoint folder, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Point the larger neighbours of each vertex at the smallest vertex around it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return both.join(around, "high").where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point each vertex and its smaller neighbours at the smallest of them."""
    below = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(below, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(below.select("high", F.col("least").alias("low"))).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """For every vertex of ``edges`` (``src``, ``dst``) but the smallest of its component: ``id, component``."""
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        # Equal counts and equal sums of row hashes: the round changed no link.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
        seen = state
        links = _small_star(_large_star(links)).checkpoint()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex (column ``id``) with the smallest id in its component.

    ``edges`` has columns ``src`` and ``dst``; links are used in both directions.
    Returns ``id, component``.
    """
    stars = component_stars(edges)
    return vertices.select("id").distinct().join(stars, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
