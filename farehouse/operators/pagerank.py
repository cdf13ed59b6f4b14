"""Weighted PageRank using join-based power iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit

from farehouse.errors import FarehouseError
from farehouse.operators.joins import lookup, union_by_name
from farehouse.operators.reuse import is_small, materialise

STEPS_PER_CHECK = 6


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_steps: int = 600,
) -> DataFrame:
    """Compute ``node``, ``weight_out``, ``weight_in`` and ``score`` from distinct edges ``(source, target, weight)``.

    Scores sum to 1. Dangling nodes (no outgoing edges) distribute their score evenly over all nodes.
    Iteration stops when the L1 change in one step is below ``tolerance``. Scores are materialised
    every few steps, which truncates the lineage and measures convergence in the same pass.
    """
    edges = materialise(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0 * weight, target, 0 * weight, weight) AS (node, out, into)"
    )
    nodes = materialise(
        endpoints.groupBy("node").agg(
            F.sum("out").alias("weight_out"), F.sum("into").alias("weight_in")
        )
    )
    num_nodes, num_dangling = nodes.agg(
        count("*"), count_if(col("weight_out") == 0)
    ).first()
    if not num_nodes:
        return nodes.withColumn("score", lit(0.0))
    transitions = materialise(_build_transitions(edges, nodes))
    # Scores are no larger than the materialised nodes. Broadcast them to avoid shuffling a large edge table every step.
    broadcast_scores = is_small(nodes) and not is_small(transitions)

    def compute_teleport(total_score: float, dangling_score: float) -> float:
        """Return the score each node receives from teleportation, including its share of ``dangling_score``."""
        return ((1 - damping) * total_score + damping * dangling_score) / num_nodes

    scores = nodes.select("node", lit(1 / num_nodes).alias("score"))
    teleport = compute_teleport(1, num_dangling / num_nodes)
    for _ in range(0, max_steps, STEPS_PER_CHECK):
        for _ in range(STEPS_PER_CHECK):
            scores = _update_scores(
                transitions,
                broadcast(scores) if broadcast_scores else scores,
                damping,
                teleport,
            )
        observation = Observation()
        metric_exprs = (
            "sum(score)",
            "sum(if(is_dead_end, score, 0))",
            "sum(abs(score - previous))",
        )
        scores = materialise(scores.observe(observation, *map(expr, metric_exprs)))
        total_score, dangling_score, l1_delta = observation.get.values()
        teleport, prev_teleport = (
            compute_teleport(total_score, dangling_score),
            teleport,
        )
        if (
            l1_delta + num_nodes * abs(teleport - prev_teleport)
            < tolerance * total_score
        ):
            return nodes.join(
                scores.select("node", (col("score") / total_score).alias("score")),
                "node",
            )
    raise FarehouseError(f"PageRank did not converge within {max_steps} steps")


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability (``chance``) from ``node`` to ``target``.

    Each node also gets a zero-probability self-loop, which keeps the node in every step's output and
    carries its previous score.
    """
    weighted_edges = lookup(
        edges, nodes.withColumnRenamed("node", "source"), ["source"], "inner"
    )
    transitions = weighted_edges.selectExpr(
        "source AS node", "target", "weight / weight_out AS chance"
    )
    return union_by_name(
        [
            transitions,
            nodes.selectExpr(
                "node",
                "node AS target",
                "0d AS chance",
                "weight_out = 0 AS is_dead_end",
            ),
        ]
    )


def _update_scores(
    transitions: DataFrame, scores: DataFrame, damping: float, teleport: float
) -> DataFrame:
    return (
        transitions.join(scores.select("node", "score"), "node")
        .groupBy(col("target").alias("node"))
        .agg(
            expr(f"{teleport!r}d + {damping!r}d * sum(score * chance) AS score"),
            expr("max(nvl2(is_dead_end, score, NULL)) AS previous"),
            expr("max(is_dead_end) AS is_dead_end"),
        )
    )
