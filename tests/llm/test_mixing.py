"""Check mix targets against iterative redistribution and the splitting tree against the hypergeometric distribution."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from farehouse.llm import mixing, queries
from farehouse.llm.mixing import MixConfig
from farehouse.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tests.llm.support import (
    delivered,
    documents,
    lose_shuffle_files,
    make_edge_case_rows,
    split_words,
)
from tests.support import assert_same, data_folder, records, table, to_sorted_tuples


def planned(docs, config: MixConfig = MixConfig()) -> mixing.MixPlan:
    return mixing.plan_mix(docs, mixing.cyclic_weights(5, 2, 1), config)


def expected_mix_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped: dict = {}
    while True:
        remaining, uncapped_weights = sum(sizes.values()) - sum(capped.values()), {
            name: weights[name] for name in weights.keys() - capped
        }
        targets = {
            name: remaining * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name, target in targets.items()
            if target > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_on_target(report: list[dict], rows: list[tuple]) -> None:
    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for row in report:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    assert Counter((row["doc_id"], row["size"]) for row in report) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    targets = expected_mix_targets(sizes)
    for row in report:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] in [copies * row["size"] for copies in range(4)]
    assert all(
        abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2 + 1
        for source, target in targets.items()
    )


def make_variable_length_rows() -> list[tuple]:
    rng = random.Random(3)
    sources = ["big"] * 500 + ["Big"] * 30 + ["\xe9"] * 200 + ["z"] * 150 + [None] * 20
    return [
        (doc_id, "word " * rng.randrange(1, 60), source)
        for doc_id, source in enumerate(sources)
    ]


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(*params: int) -> list[int]:
        sample_col = sample_hypergeometric(
            *(lit(param).cast("long") for param in params), col("id")
        )
        return [value for (value,) in spark.range(3000).select(sample_col).collect()]

    observed = Counter(draw_samples(20, 7, 16))
    for outcome in range(8):
        probability = (
            math.comb(7, outcome) * math.comb(13, 16 - outcome) / math.comb(20, 16)
        )
        assert observed[outcome] / 3000 == pytest.approx(
            probability, abs=0.03 * bool(probability)
        )
    samples = draw_samples(10**9, 4 * 10**8, 10**4)
    assert (statistics.mean(samples), statistics.stdev(samples)) == pytest.approx(
        (4000, math.sqrt(2400)), abs=3
    )


@pytest.mark.parametrize("shards", [1, 100])
def test_assigns_each_block_once_to_balanced_shards(spark, shards):
    quotas = [(0, 3000), (1, 0), (2, 6990), (3, 13)]
    assignments = to_sorted_tuples(
        assign_blocks_to_shards(
            table(spark, "rank INT, quota BIGINT", quotas), shards, seed=1
        )
    )
    assert sorted(row[:2] for row in assignments) == [
        (rank, block) for rank, quota in quotas for block in range(quota)
    ]
    sizes = Counter(shard for *_, shard in assignments)
    assert (
        sorted(sizes) == list(range(shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    first_source_counts = Counter(
        shard for rank, _, shard in assignments if rank == 0
    ).values()
    assert statistics.pvariance(first_source_counts) == pytest.approx(
        10_000 / shards * 0.3 * 0.7 * (1 - 1 / shards), rel=0.4
    )


def test_mix_meets_targets_and_interleaves_sources_regardless_of_row_order(
    spark, at_scale
):
    rows = make_variable_length_rows()
    config = MixConfig(block_words=100, shard_words=2500)
    mix = planned(documents(spark, rows), config)
    report = records(mix.report())
    assert_on_target(report, rows)
    assert_same(
        planned(documents(spark, rows[::-1]).repartition(3), config).report(),
        mix.report(),
    )

    sharded_df = mix.documents().select(
        "doc_id", "source", spark_partition_id().alias("shard")
    )
    mixed_rows = records(sharded_df)
    lose_shuffle_files(spark)
    assert records(sharded_df) == mixed_rows
    reported_assignments = Counter(
        (row["doc_id"], shard) for row in report for shard in row["shards"]
    )
    assert (
        Counter((row["doc_id"], row["shard"]) for row in mixed_rows)
        == reported_assignments
    )
    source_changes = sum(
        prev["source"] != curr["source"]
        for prev, curr in zip(mixed_rows, mixed_rows[1:])
    )
    assert (
        len({row["shard"] for row in mixed_rows}) == mix.shards > 8
        and source_changes > len(mixed_rows) / 2
    )


def test_mix_counts_edge_case_rows_and_preserves_input_columns(spark):
    rows = [*make_edge_case_rows(), (40, "", "wordless")]
    docs = documents(spark, rows)
    mix = planned(docs)
    assert_on_target(records(mix.report()), rows)
    mixed_rows = records(mix.documents())
    assert list(mixed_rows[0]) == docs.columns
    assert sum(len(split_words(row["text"])) for row in mixed_rows) == sum(
        row["taken"] for row in records(mix.report())
    )


def test_sources_can_be_weighted_by_name_or_excluded(spark):
    mix = mixing.plan_mix(
        documents(spark, make_variable_length_rows()),
        mixing.weights_by_source({"z": 3, None: 1}),
        MixConfig(share=0.1),
    )
    sampled_words = dict(to_sorted_tuples(mix.report().groupBy("source").sum("taken")))
    assert sampled_words["big"] == 0 and sampled_words["z"] == pytest.approx(
        3 * sampled_words[None], rel=0.05
    )


def test_empty_input_returns_empty_mix(spark):
    mix = planned(documents(spark, []))
    assert mix.report().count() == mix.documents().count() == 0


def test_query_meets_source_targets(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"]) for row in delivered("documents")
    ]
    assert_on_target(records(queries.source_mix(spark, data_folder("sf0.01"))), rows)
