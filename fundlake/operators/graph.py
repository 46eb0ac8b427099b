"""Reachability in graphs given as tables of ``(source, target)`` edges.

Both algorithms need a number of iterations that is logarithmic in the length of the longest
path, and persist the latest iteration as a table in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from fundlake.operators.joins import salted_join, splittable
from fundlake.session import iterate, estimate_task_count


def compute_shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return each ``(source, target)`` reachable in one or more hops, with the fewest as ``depth``.

    If all shortest paths of up to n edges are known, each longer one of up to 2n edges is a path of
    exactly n edges followed by a known path. Each iteration therefore doubles the maximum depth.
    """

    def extend_paths(paths: DataFrame, iteration: int) -> DataFrame | None:
        max_depth = 1 << iteration
        frontier = paths.where(col("depth") == max_depth).select(
            "source", col("target").alias("via")
        )
        if frontier.isEmpty():
            return None
        joined_df = salted_join(
            frontier, paths.withColumnRenamed("source", "via"), "via", "source"
        )
        new_paths = joined_df.select(
            "source", "target", (col("depth") + max_depth).alias("depth")
        )
        return (
            paths.union(new_paths)
            .groupBy("source", "target")
            .agg(F.min("depth").alias("depth"))
        )

    distinct_edges = splittable(edges.select("source", "target")).distinct()
    return iterate(distinct_edges.withColumn("depth", lit(1)), extend_paths)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for non-isolated nodes. A component's id is its minimum node.

    Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): large-star and
    small-star steps rewire edges to lower neighbours until each component is a star. The number
    of edges never grows, and neighbourhoods are only aggregated and joined, never collected.
    """

    def rewire_edges(star_edges: DataFrame, _iteration: int) -> DataFrame | None:
        if _is_star_forest(star_edges):
            return None
        num_tasks = estimate_task_count(star_edges.sparkSession, star_edges.count())
        return _apply_small_star(_apply_large_star(star_edges)).coalesce(num_tasks)

    oriented_edges = edges.select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    star_edges = iterate(oriented_edges.where("high <> low"), rewire_edges)
    roots = star_edges.select("low").distinct().select("low", "low")
    return star_edges.toDF("node", "component").union(roots)


def _get_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return splittable(
        edges.groupBy(col("high").alias(node_column)).agg(F.min("low").alias("lowest"))
    )


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of that node and its neighbours."""
    return edges.join(_get_min_neighbours(edges, "low"), "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    rewired_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges.join(_get_min_neighbours(edges, "high"), "high")
        .select(rewired_node.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with an edge to a lower node has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    node_stats = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return node_stats.where("points = 1 AND edges > 1").isEmpty()
