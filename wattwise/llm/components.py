"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Needs u > v."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    others = edges.join(low, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return others.union(low).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every linked node, as (node, component).

    `edges` has two columns of one orderable type. A component is named by its smallest
    node. Nodes without an edge to another node, and nulls, are left out. Star
    contraction alternates between larger and smaller neighbours until each node hangs
    on its component's smallest node; each round is stored in the shared folder. The
    driver sees only a count and a checksum of the edges.
    """
    pairs = edges.toDF("a", "b").dropna()
    current = stored(
        pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct(), "edges")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select("v", "v").distinct())
        seen = state
        current = stored(_small_star(_large_star(current)), "edges")
