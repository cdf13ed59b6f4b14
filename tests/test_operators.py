"""Test the DataFrame operators against brute-force results, with and without skew handling."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from farehouse.operators.checks import NoRowsWhere, UniqueKey, run_checks
from farehouse.operators.joins import skew_join, lookup, semi_join, anti_join
from farehouse.operators.merge import (
    AmbiguousMerge,
    MergeCounts,
    build_change_feed,
    upsert,
)
from farehouse.operators.quantiles import exact_quantiles
from farehouse.operators.sequences import (
    along,
    first_after,
    last_before,
    sum_after,
    sum_before,
)
from farehouse.operators.skew import hot_key_predicate
from farehouse.operators.versions import flag_newest, newest
from tests.support import assert_same, table, to_sorted_tuples


def make_skewed_rows(count: int = 600) -> list[tuple]:
    """Generate (key, position, value) rows where the null and "hot" keys each cover about a third of the rows."""
    rng = random.Random(7)
    keys = [rng.choice([None, "hot", f"k{rng.randrange(60)}"]) for _ in range(count)]
    values = [rng.randrange(9) if rng.random() < 0.15 else None for _ in range(count)]
    return list(zip(keys, rng.sample(range(count), count), values))


@pytest.fixture
def skewed(spark):
    return table(spark, "key STRING, position BIGINT, value BIGINT", make_skewed_rows())


def largest_share(df) -> float:
    partition_sizes = [
        count
        for _, count in df.groupBy(spark_partition_id())
        .agg(F.count(F.hash(*df.columns) % 2))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_along_matches_brute_force_window_aggregates(skewed, either_size):
    rows_by_key = defaultdict(list)
    for row in sorted(make_skewed_rows(), key=lambda row: row[1]):
        rows_by_key[row[0]].append(row)
    expected_rows = []
    for rows in rows_by_key.values():
        for index, row in enumerate(rows):
            before, after = (
                [value for *_, value in frame if value is not None]
                for frame in (rows[:index], rows[index + 1 :])
            )
            expected_rows.append(
                (
                    *row,
                    sum(before),
                    sum(after),
                    before[-1] if before else None,
                    after[0] if after else None,
                )
            )
    aggregates = {
        agg.__name__: agg("value")
        for agg in (sum_before, sum_after, last_before, first_after)
    }
    assert Counter(
        to_sorted_tuples(along(skewed, ["key"], ["position"], **aggregates))
    ) == Counter(expected_rows)


def test_exact_quantiles_match_nearest_rank_percentiles(skewed, either_size):
    values_by_key = defaultdict(list)
    for key, _, value in make_skewed_rows():
        values_by_key[key].append(value)
    percentiles = {"low": 1, "median": 50, "high": 90, "top": 100}
    expected_rows = []
    for key, values in values_by_key.items():
        non_null = sorted(value for value in values if value is not None)
        quantiles = [
            non_null[math.ceil(len(non_null) * p / 100) - 1] if non_null else None
            for p in percentiles.values()
        ]
        expected_rows.append((key, len(values), *quantiles))
    actual_df = exact_quantiles(
        skewed, ["key"], "value", percentiles, {"rows": F.count("*")}
    )
    assert Counter(to_sorted_tuples(actual_df)) == Counter(expected_rows)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, skewed, at_scale, how):
    labels_df = table(
        spark,
        "key STRING, label STRING",
        [("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "d")],
    )
    assert_same(
        lookup(skewed, labels_df, ["key"], how), skewed.join(labels_df, "key", how)
    )


def test_flag_newest_marks_latest_row_per_key(skewed, either_size):
    duplicated_df = skewed.union(skewed)
    order_by = ["value", "position"]
    flagged_df = flag_newest(duplicated_df, ["key"], order_by)
    assert_same(flagged_df.drop("is_newest"), duplicated_df)
    assert_same(
        flagged_df.filter("is_newest").drop("is_newest"),
        newest(duplicated_df, ["key"], order_by),
    )


def test_hot_key_predicate_matches_only_skewed_keys(skewed, at_scale):
    assert to_sorted_tuples(
        skewed.filter(hot_key_predicate(skewed, ["key"])).select("key").distinct()
    ) == [("hot",), (None,)]
    assert hot_key_predicate(skewed, ["position"]) is None


@pytest.mark.parametrize("operator", ["along", "flag_newest", "lookup"])
def test_operators_distribute_hot_key_across_partitions(spark, settings, operator):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    df = spark.range(0, 90_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id", "1 AS one"
    )
    result_df = {
        "along": lambda: along(df, ["key"], ["id"], place=sum_before("one")),
        "flag_newest": lambda: flag_newest(df.drop("id"), ["key"], ["one"]),
        "lookup": lambda: lookup(df.drop("id"), df.groupBy("key").count(), ["key"]),
    }[operator]()
    assert largest_share(df.repartition("key")) > 1 / 3
    assert largest_share(result_df) < 0.12


def test_skew_handling_is_deterministic_after_shuffle_file_loss(
    spark, skewed, at_scale
):
    windowed_df = along(
        flag_newest(skewed, ["key"], ["position"]),
        ["key"],
        ["position"],
        seen=sum_before("value"),
    )
    result_df = lookup(windowed_df, skewed.groupBy("key").count(), ["key"])
    before = result_df.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same(result_df, before)


def test_weighted_quantiles_match_quantiles_of_unaggregated_rows(spark, either_size):
    df = table(spark, "key STRING, position BIGINT, value BIGINT", make_skewed_rows())
    percentiles = {"low": 10, "high": 75}
    weighted_df = exact_quantiles(
        df.groupBy("key", "value").count(),
        ["key"],
        "value",
        percentiles,
        weight="count",
    )
    assert_same(weighted_df, exact_quantiles(df, ["key"], "value", percentiles))


def test_semi_and_anti_joins_are_null_safe(spark):
    df = table(spark, "key STRING", [("a",), ("b",), (None,)])
    keys_df = table(spark, "key STRING", [("a",), (None,), (None,)])
    assert to_sorted_tuples(semi_join(df, keys_df)) == [("a",), (None,)]
    assert to_sorted_tuples(anti_join(df, keys_df)) == [("b",)]


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark, either_size):
    target = table(
        spark,
        "key STRING, value BIGINT",
        [("kept", 1), ("known", 2), ("known", 3), (None, 4)],
    )
    batch = table(
        spark,
        "key STRING, value BIGINT",
        [("known", None), ("new", 5), ("new", 6), (None, 7)],
    )
    result = upsert(target, batch, "key")
    assert result.counts == MergeCounts(
        batch_rows=4, ambiguous_keys=0, inserted_rows=3, updated_rows=2, kept_rows=2
    )
    assert Counter(to_sorted_tuples(result.applied_to(target))) == Counter(
        [
            ("kept", 1),
            ("known", None),
            ("known", None),
            ("new", 5),
            ("new", 6),
            (None, 4),
            (None, 7),
        ]
    )


def test_upsert_rejects_multiple_batch_rows_matching_one_target_row(spark):
    target = table(spark, "key STRING", [("a",), ("b",)])
    batch = table(spark, "key STRING", [("a",), ("a",), ("c",)])
    with pytest.raises(AmbiguousMerge) as exc_info:
        upsert(target, batch, "key")
    assert exc_info.value.counts == MergeCounts(
        batch_rows=3, ambiguous_keys=1, inserted_rows=0, updated_rows=0, kept_rows=2
    )


def test_change_feed_reports_change_type_and_changed_columns(spark):
    schema = "key STRING, b BIGINT, a BIGINT"
    old_df = table(
        spark,
        schema,
        [("same", None, 1), ("gone", 1, 1), ("doubled", 1, 1), (None, 1, 1)],
    )
    new_df = table(
        spark,
        schema,
        [
            ("same", None, 1),
            ("added", 1, 1),
            ("doubled", 1, 1),
            ("doubled", 1, 1),
            (None, None, 2),
        ],
    )
    assert to_sorted_tuples(build_change_feed(old_df, new_df, "key")) == [
        ("added", "insert", 0, 1, None),
        ("doubled", "update", 1, 2, None),
        ("gone", "delete", 1, 0, None),
        (None, "update", 1, 1, "a,b"),
    ]


def test_check_errors_do_not_affect_other_checks(spark):
    df = table(spark, "key STRING", [("a",), ("a",), ("a",), (None,), (None,), ("b",)])
    checks = [
        NoRowsWhere("sound", "", "key = 'z'"),
        NoRowsWhere("unknown column", "", "price < 0"),
        NoRowsWhere("breaks on a row", "", "int(key) < 0"),
        UniqueKey("repeats", "", "key"),
    ]
    results = run_checks(lambda: df, checks)
    assert [
        (result.status, result.metric_value, bool(result.error)) for result in results
    ] == [
        ("pass", 0, False),
        ("fail", None, True),
        ("fail", None, True),
        ("fail", 2, False),
    ]


def test_skew_join_distributes_hot_keys_from_either_side_across_partitions(
    spark, at_scale, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    left = spark.range(0, 900, 1, 12).selectExpr(
        "if(id % 3 = 0, -1, if(id = 1, -2, id)) AS key", "id AS a"
    )
    right = spark.range(0, 900, 1, 12).selectExpr(
        "if(id % 3 = 0, -2, if(id = 1, -1, id)) AS key", "id AS b"
    )
    joined = (
        skew_join(left, right, ["key"])
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert_same(joined.drop_columns("task"), left.join(right, "key"))
    for hot_key in (-1, -2):
        assert (
            len(
                {
                    partition_id
                    for key, *_, partition_id in to_sorted_tuples(joined)
                    if key == hot_key
                }
            )
            > 3
        )
