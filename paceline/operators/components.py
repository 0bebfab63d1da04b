"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a path of n nodes takes about log n iterations. Each step aggregates a minimum per
node and joins it back, so no node's adjacency list is ever collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.operators.joins import lookup
from paceline.sources.scratch import Scratch, hold


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest reachable node."""
    with Scratch(edges.sparkSession) as scratch:
        current_edges = scratch.hold(
            edges.select(
                F.greatest(src_col, dst_col).alias("high"),
                F.least(src_col, dst_col).alias("low"),
            )
            .filter("high > low")
            .distinct()
        )
        while not _has_converged(current_edges):
            current_edges = scratch.hold(
                _small_star(scratch.hold(_large_star(current_edges)))
            )
        components_df = current_edges.selectExpr(
            "explode(array(high, low)) AS node", "low AS component"
        )
        return hold(components_df.distinct())


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours_df, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        lookup(edges, _min_neighbours(edges), "high", "inner")
        .selectExpr("IF(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or("points_down").alias("points_down")
    )
    return degrees_df.filter("points_down AND links > 1").isEmpty()
