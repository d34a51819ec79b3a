"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``low``, the smallest of u and its neighbours."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(lowest.select("u", F.least("u", "low").alias("low")), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    linked = _with_smallest(down)
    return (
        linked.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        .where("u != v")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (u, v: bigint) to the smallest node it can
    reach: (node, component).  Nodes that are their own component's smallest
    are left out, and so are loops.

    Alternates large-star and small-star steps, which need a number of passes
    logarithmic in the longest chain; no step gathers a node's neighbours.
    """
    edges = staged(edges.select(F.col("u").cast("bigint"), F.col("v").cast("bigint")).where("u != v"), "components")
    seen = None
    while True:
        edges = staged(_small_star(_large_star(edges)), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
