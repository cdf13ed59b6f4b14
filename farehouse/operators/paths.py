"""Weighted shortest paths between the endpoints of every edge, across many independent graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from farehouse.operators.joins import lookup
from farehouse.operators.reuse import materialise
from farehouse.operators.skew import get_shuffle_partitions


def shortest_paths(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Add ``best_cost`` and ``best_path`` to distinct edges ``(*graph_keys, source, target, cost)``.

    Nodes must be strings, costs positive and all values non-null. Paths can be any length but stay within
    their graph. ``best_path`` joins the nodes of the lowest-cost path with ``>``; ties are broken by
    fewest edges, then by code point order.

    Each iteration extends the paths that improved in the previous one by one edge, until none improves.
    """
    edges = materialise(edges)
    path_keys = [*graph_keys, "source", "target"]
    next_edges = edges.select(*graph_keys, col("source").alias("via"), "target", "cost")
    # Pruning bound: a path that costs as much as its source's most expensive edge cannot beat any direct edge.
    cost_bounds = edges.groupBy(*graph_keys, "source").agg(
        F.max("cost").alias("budget")
    )
    best_paths = lookup(
        edges, cost_bounds, [*graph_keys, "source"], "inner"
    ).selectExpr(
        *path_keys,
        "cost AS best_cost",
        "true AS is_new",
        "source || '>' || target AS best_path",
        "budget",
    )
    while not (best_paths := materialise(best_paths)).filter("is_new").isEmpty():
        # Partition by source so that the many candidate paths are partially aggregated before the shuffle.
        frontier = best_paths.filter("is_new").withColumnRenamed("target", "via")
        frontier_by_source = frontier.repartition(
            get_shuffle_partitions(edges), *graph_keys, "source"
        )
        extended_paths = (
            lookup(
                frontier_by_source,
                next_edges,
                [*graph_keys, "via"],
                "inner",
                sampled=frontier,
            )
            .filter("best_cost + cost < budget AND source != target")
            .selectExpr(
                *path_keys,
                "best_cost + cost",
                "is_new",
                "best_path || '>' || target",
                "budget",
            )
        )
        min_cost_path = F.min(
            struct("best_cost", "is_new", "best_path", "budget")
        ).alias("won")
        candidates = best_paths.withColumn("is_new", lit(False)).union(extended_paths)
        best_paths = (
            candidates.groupBy(*path_keys)
            .agg(min_cost_path)
            .select(*path_keys, "won.*")
        )
    return edges.join(best_paths.drop("is_new", "budget"), path_keys)
