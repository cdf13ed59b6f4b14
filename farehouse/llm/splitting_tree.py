"""Randomly assign blocks from multiple sources to shards, emulating a global shuffle without running one.

The root of a binary tree holds the exact block count of each source. Each node allocates a multivariate
hypergeometric sample of its blocks to its left child and the remainder to its right child. The leaves
are the shards. Each node is a single row of counts, so blocks are enumerated only at the leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from farehouse.llm.text import evaluate_once
from farehouse.operators.skew import get_shuffle_partitions

LEVELS_PER_STAGE = 6

# A prime larger than any block count, so multiplying by it modulo that count permutes the block indices.
_STRIDE = 2**61 - 1
_ALLOCATIONS_TYPE = "array<struct<rank: int, quota: long, first: long, count: long>>"


def assign_blocks_to_shards(
    quotas_df: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each ``block`` (0 to ``quota`` - 1) of each source ``rank`` in ``quotas_df``.

    Every block is assigned exactly once, and block counts differ by at most one between shards.
    """
    root_allocation = struct(
        "rank", "quota", lit(0).alias("first"), col("quota").alias("count")
    )
    nodes_df = quotas_df.filter("quota > 0").agg(
        lit(0).alias("shard"),
        lit(num_shards).alias("width"),
        sort_array(collect_list(root_allocation))
        .cast(_ALLOCATIONS_TYPE)
        .alias("shares"),
    )
    children = _split_node(seed)
    num_partitions = min(num_shards, get_shuffle_partitions(quotas_df))
    for levels_left in reversed(range((num_shards - 1).bit_length())):
        nodes_df = nodes_df.select(inline(children))
        if levels_left % LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition(num_partitions, "shard")
    draws_df = nodes_df.select("shard", inline("shares"))
    draws_df = draws_df.withColumn(
        "draw", explode(expr("sequence(first, first + count - 1)"))
    )
    permuted = col("draw").cast("decimal(18)") * _STRIDE + xxhash64(lit(seed), "rank")
    return draws_df.select(
        "rank", pmod(permuted, col("quota")).cast("long").alias("block"), "shard"
    )


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of ``successes`` appear in ``draws`` draws without replacement from ``total`` items.

    The result is deterministic given the long ``seed``. Uses the Gumbel-max trick: a single pass adds Gumbel
    noise to each outcome's log-probability and takes the argmax. Only tails with probability below 1e-21
    by Hoeffding's bound are skipped.
    """
    mean = successes.cast("double") * draws / total
    max_deviation = 5 * sqrt(least(successes, draws))
    lower_bound = greatest(
        lit(0), draws - (total - successes), floor(mean - max_deviation)
    )
    upper_bound = least(successes, draws, ceil(mean + max_deviation))

    def make_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(acc: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        score = acc["log_weight"] - ln(-ln(uniform))
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (total - successes - draws + outcome + 1)
        )
        return make_state(
            acc["log_weight"] + ln(pmf_ratio),
            greatest(acc["best"], make_candidate(score, outcome)),
        )

    initial_state = make_state(
        lit(0.0), make_candidate(lit(float("-inf")), lower_bound)
    )
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_state)[
        "best"
    ]["outcome"]


def _split_node(seed: int) -> Column:
    """Return the children of a node spanning ``width`` shards from ``shard``. A leaf is passed through unchanged."""
    shard = col("shard")
    width = col("width")
    allocations = col("shares")
    left_width = shiftright(width, 1)

    def make_state(
        remaining_blocks: Column, remaining_draws: Column, left_counts: Column
    ) -> Column:
        return struct(
            remaining_blocks.alias("total"),
            remaining_draws.alias("wanted"),
            left_counts.alias("taken"),
        )

    def sample_source(acc: Column, allocation: Column) -> Column:
        source_seed = xxhash64(lit(seed), shard, width, allocation["rank"])
        return evaluate_once(
            sample_hypergeometric(
                acc["total"], allocation["count"], acc["wanted"], source_seed
            ),
            lambda n: make_state(
                acc["total"] - allocation["count"],
                acc["wanted"] - n,
                array_append(acc["taken"], n),
            ),
        )

    def make_node(
        first_shard: Column, num_shards: Column, node_allocations: Column
    ) -> Column:
        non_empty = F.filter(
            node_allocations, lambda allocation: allocation["count"] > 0
        )
        return struct(
            first_shard.alias("shard"),
            num_shards.alias("width"),
            non_empty.alias("shares"),
        )

    def get_remainder(allocation: Column, n: Column) -> Column:
        return allocation.withField("first", allocation["first"] + n).withField(
            "count", allocation["count"] - n
        )

    def make_children(left_counts: Column) -> Column:
        left = zip_with(
            allocations,
            left_counts,
            lambda allocation, n: allocation.withField("count", n),
        )
        return array(
            make_node(shard, left_width, left),
            make_node(
                shard + left_width,
                width - left_width,
                zip_with(allocations, left_counts, get_remainder),
            ),
        )

    total = aggregate(
        allocations["count"], lit(0).cast("long"), lambda acc, count: acc + count
    )
    initial_state = make_state(
        total,
        call_function("div", total * left_width, width),
        array().cast("array<long>"),
    )
    children = evaluate_once(
        aggregate(allocations, initial_state, sample_source)["taken"], make_children
    )
    return when(width > 1, children).otherwise(
        array(make_node(shard, width, allocations))
    )
