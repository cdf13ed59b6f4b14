"""Check the shared DataFrame helpers against plain Python reference results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from farehouse.llm import bloom
from farehouse.llm.tables import (
    sample_by_hash,
    fetch_by_key,
    compute_group_sizes,
    salted_join,
    row_key,
    with_running_total,
)
from farehouse.operators.reuse import materialise
from tests.llm.support import get_physical_plan
from tests.support import to_sorted_tuples


def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(
    spark, at_scale, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id) AS group")
    joined_df = salted_join(
        df,
        compute_group_sizes(df, "group").filter("members > 1"),
        "group",
        "id",
        "left",
    )
    actual = to_sorted_tuples(joined_df.select("id", "members", spark_partition_id()))
    assert sorted(row[:2] for row in actual) == [
        (id, None if id % 3 else 3000) for id in range(9000)
    ]
    assert (
        max(
            Counter(
                partition_id for _, group_size, partition_id in actual if group_size
            ).values()
        )
        < 1000
    )


def test_fetch_by_key_shuffles_each_side_once_and_deduplicates_rows(spark, at_scale):
    docs = spark.range(900).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "string(doc_id) AS text"
    )
    texts_df = docs.select(row_key().alias("key"), "text")
    fetched_df = fetch_by_key(
        materialise(
            texts_df.filter("text IS NULL OR text = '7'").select("key").distinct()
        ),
        texts_df,
    )
    assert get_physical_plan(fetched_df).count("Exchange") == 2
    assert Counter(to_sorted_tuples(fetched_df.select("key.doc_id", "text"))) == {
        (None, None): 1,
        (7, "7"): 1,
    }


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(500).selectExpr(
        "id", "int(id % 5 = 0) AS group", "id % 7 AS value"
    )
    totals, expected = Counter(), []
    for id in range(500):
        expected.append((id, totals[id % 5 == 0]))
        totals[id % 5 == 0] += id % 7
    assert (
        sorted(
            to_sorted_tuples(
                with_running_total(df, "group", ["id"], "value").select("id", "before")
            )
        )
        == expected
    )


def test_hash_sample_respects_limit_and_is_independent_of_partitioning(spark):
    first, second = (
        to_sorted_tuples(
            sample_by_hash(spark.range(0, 9000, 1, num_partitions).toDF("doc_id"), 70)
        )
        for num_partitions in (1, 5)
    )
    assert first == second and len(first) == 70


@pytest.mark.parametrize(
    ("bits", "most_passing"), [(10_000, 200), (200, 4000), (10, 5000)]
)
def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives_given_enough_bits(
    spark, monkeypatch, bits, most_passing
):
    monkeypatch.setattr(bloom, "SCREEN_BITS", bits)
    df = spark.range(5000).toDF("key")
    matched_keys = {
        row.key
        for row in df.filter(
            bloom.build_bloom_prefilter(df.filter("key % 50 = 0"))
        ).collect()
    }
    assert set(range(0, 5000, 50)) <= matched_keys and len(matched_keys) <= most_passing
