"""Test sketch-based estimates against exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from farehouse.analytics import queries, sketches
from farehouse.analytics.selections import FARE_GROUP_KEY
from tests.support import expected, records, to_sorted_tuples

FROM_SIGNED_IN = "FROM result WHERE user_id IS NOT NULL AND created_at IS NOT NULL"


def test_active_user_estimates_are_within_eight_percent(spark, folder):
    daily_users = defaultdict(set)
    for row in records(expected(folder, "search_clean", FROM_SIGNED_IN)):
        daily_users[row["market"], row["created_at"].date()].add(row["user_id"])
    actual = to_sorted_tuples(queries.approx_unique_searchers(spark, folder))
    assert Counter(row[:2] for row in actual) == Counter(daily_users.keys())
    for market, day, *estimates in actual:
        for window_days, estimate in zip((1, 7, 28), estimates, strict=True):
            exact = set().union(
                *(
                    daily_users.get((market, day - timedelta(lag)), ())
                    for lag in range(window_days)
                )
            )
            assert estimate == pytest.approx(len(exact), rel=0.08)


def test_audience_overlap_is_within_eight_percent(spark, folder):
    audiences = defaultdict(lambda: defaultdict(set))
    for row in records(
        expected(
            folder, "search_clean", f"{FROM_SIGNED_IN} AND environment IS NOT NULL"
        )
    ):
        audiences[row["created_at"].date().replace(day=1)][row["environment"]].add(
            row["user_id"]
        )
    actual = to_sorted_tuples(queries.approx_audience_overlap(spark, folder))
    assert sorted(row[:3] for row in actual) == [
        (month, *pair)
        for month in sorted(audiences)
        for pair in combinations(sorted(audiences[month]), 2)
    ]
    for month, a, b, union_size, intersection_size in actual:
        exact = len(audiences[month][a] | audiences[month][b]), len(
            audiences[month][a] & audiences[month][b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.08 * exact[0]
        )


def test_audience_overlap_distributes_single_month_across_partitions(spark, at_scale):
    searches = spark.range(60).selectExpr(
        "'u' AS user_id", "string(id) AS environment", "timestamp(id) created_at"
    )
    partition_ids = to_sorted_tuples(
        sketches.estimate_audience_overlap(searches).selectExpr("spark_partition_id()")
    )
    assert len(partition_ids) == 60 * 59 // 2 and len(set(partition_ids)) > 2


def test_user_estimates_stay_accurate_beyond_sketch_capacity(spark):
    searches = spark.range(400_000).selectExpr(
        "string(id % 300000) AS user_id",
        "'XA' AS market",
        "if(id < 200000, 'ios', 'web') AS environment",
        "timestamp_seconds(id div 200000 * 86400) AS created_at",
    )
    assert to_sorted_tuples(sketches.active_users(searches))[1][2:] == pytest.approx(
        (200_000, 300_000, 300_000), rel=0.04
    )
    assert to_sorted_tuples(sketches.estimate_audience_overlap(searches))[0][
        3:
    ] == pytest.approx((300_000, 100_000), abs=12_000)


def test_fare_quantiles_are_observed_fares_within_one_percent_rank_error(spark, folder):
    fares_sql = f"SELECT {', '.join(FARE_GROUP_KEY)}, list(cheapest_price) FROM result GROUP BY ALL"
    fares = {
        row[:4]: row[4]
        for row in to_sorted_tuples(expected(folder, "fare_quotes", fares_sql))
    }
    actual = to_sorted_tuples(queries.approx_fare_quantiles(spark, folder))
    assert sorted(row[:5] for row in actual) == sorted(
        (*group, len(prices)) for group, prices in fares.items()
    )
    for row in actual:
        prices = fares[row[:4]]
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[5:], strict=True):
            assert estimate in prices
            assert sum(price < estimate for price in prices) <= (quantile + 0.01) * len(
                prices
            )
            assert sum(price <= estimate for price in prices) >= (
                quantile - 0.01
            ) * len(prices)


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, folder):
    rows = records(expected(folder, "search_typed"))
    counts = Counter(
        (column, row[column]) for row in rows for column in queries.SKEW_PRONE_COLUMNS
    )
    actual = {
        (column, value): estimate
        for column, value, estimate in to_sorted_tuples(
            queries.approx_heavy_keys(spark, folder)
        )
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * len(rows)
    } <= actual.keys()
    for key, estimate in actual.items():
        assert counts[key] >= 0.005 * len(rows) >= abs(estimate - counts[key])


def test_heavy_hitters_stay_accurate_beyond_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN 'too rare' "
        "WHEN id % 10 != 2 THEN string(id) END AS key"
    )
    actual = {
        value: estimate
        for _, value, estimate in to_sorted_tuples(
            sketches.find_heavy_hitters(df, ["key"])
        )
    }
    assert actual == pytest.approx({"one percent": 3000, None: 30_000}, abs=300)
