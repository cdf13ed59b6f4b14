"""Connected components by iterative graph contraction.

Each pass partitions the edges evenly across tasks, merges the connected nodes within each task, and
rewrites the edges between the merged nodes. Representatives are chosen by a hash priority that is
reseeded in each pass, so even a long chain shrinks by a constant factor and the number of passes is
logarithmic (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
Contractions", 2018). A node's edges never need to be shuffled to a single task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, pmod, xxhash64

from farehouse.operators.joins import lookup
from farehouse.operators.reuse import materialise

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the edges ``(a, b)``, which must be non-null.

    Each component is labelled with an arbitrary one of its nodes.
    """
    pass_labels: list[DataFrame] = []
    remaining_edges = materialise(edges.select("a", "b").distinct())
    while num_edges := remaining_edges.count():
        num_tasks = math.ceil(num_edges / edges_per_task)
        pass_labels.append(
            materialise(
                _merge_locally(remaining_edges, num_tasks, seed=len(pass_labels))
            )
        )
        if num_tasks == 1:
            break
        remaining_edges = materialise(_contract_edges(remaining_edges, pass_labels[-1]))
    labels = (
        pass_labels.pop() if pass_labels else remaining_edges.toDF("node", "component")
    )
    for previous_labels in reversed(pass_labels):
        resolved_df = lookup(
            previous_labels, labels.toDF("component", "final"), ["component"]
        )
        labels = resolved_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _merge_locally(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    def hash_columns(*columns: str) -> Column:
        return xxhash64(*columns, lit(seed))

    node_type = edges.schema["a"].dataType.simpleString()
    local_labels = (
        edges.withColumns(
            {"a_priority": hash_columns("a"), "b_priority": hash_columns("b")}
        )
        .groupBy(pmod(hash_columns("a", "b"), lit(num_tasks)))
        .applyInPandas(_union_find, f"node {node_type}, component {node_type}")
    )
    return local_labels.groupBy("node").agg(
        min_by("component", hash_columns("component")).alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            lookup(edges, labels.toDF(endpoint, "into"), [endpoint], "inner")
            .drop(endpoint)
            .withColumnRenamed("into", endpoint)
        )
    return (
        edges.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _union_find(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the lowest-priority node in its component, considering only the given edges."""
    endpoints = np.concatenate([edges["a"], edges["b"]])
    priorities = np.concatenate([edges["a_priority"], edges["b_priority"]])
    nodes = pd.Index(endpoints[np.argsort(priorities)]).unique()
    a, b = nodes.get_indexer(endpoints).reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "component": nodes[root]})
