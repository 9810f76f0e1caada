"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the component size, and the number of edges never increases.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.combine import join_aggregate
from tillroll.sources.scratch import materialize, materialized


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two node columns; direction, duplicates and nulls are ignored. Each iteration's
    result is materialized, then deleted as soon as the next iteration completes.
    """
    src, dst = edges.columns
    oriented_edges = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    with ExitStack() as stack:
        edges = stack.enter_context(materialized(oriented_edges.distinct()))
        while not _is_star_forest(edges):
            with stack.pop_all():
                edges = stack.enter_context(
                    materialized(_small_star(_large_star(edges)))
                )
        return materialize(
            edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return nodes.filter("is_high = 1 AND n > 1").count() == 0


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    return join_aggregate(
        edges, _find_min_neighbours(edges, "low"), "low", "left"
    ).select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") != F.col("lowest"), F.col("low")).otherwise(
        F.col("high")
    )
    return (
        join_aggregate(edges, _find_min_neighbours(edges, "high"), "high")
        .select(high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )
