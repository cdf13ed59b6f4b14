"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_date,
    unix_date,
    xxhash64,
)

from farehouse.analytics.selections import (
    FARE_GROUP_KEY,
    filter_signed_in_searches,
    quotes,
)
from farehouse.functions.temporal import month_start
from farehouse.operators.skew import get_shuffle_partitions

# Distinct-count sketches use 2**14 entries, giving a standard error of 0.8%.
SKETCH_BITS = 14
MONTH_SALT_BUCKETS = 64
# Quantile estimates have a rank error of at most 0.1%.
QUANTILE_ACCURACY = 1000
# Frequent-item counts have an error below 0.1% of the total row count.
MAX_ITEMS_TRACKED = 2000


def _user() -> Column:
    """Hash ``user_id`` for use in sketches, which skip empty strings even though they are valid ids here."""
    return xxhash64("user_id")


def active_users(
    searches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate active users per market and day over each trailing window in ``window_days``, including that day.

    One HyperLogLog sketch is built per market and day; longer windows merge the daily sketches.
    """
    daily_sketches = (
        filter_signed_in_searches(searches)
        .groupBy("market", to_date("created_at").alias("search_date"))
        .agg(hll_sketch_agg(_user(), SKETCH_BITS).alias("users"))
        .withColumn("day_number", unix_date("search_date"))
    )
    market_window = Window.partitionBy("market").orderBy("day_number")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg("users").over(market_window.rangeBetween(1 - num_days, 0))
        ).alias(f"users_{num_days}d")
        for num_days in window_days
    ]
    return daily_sketches.select("market", "search_date", *estimates)


def estimate_audience_overlap(searches: DataFrame) -> DataFrame:
    """Estimate the monthly user counts in the union and intersection of each pair of channels.

    The self-join uses one theta sketch per month and channel, so its size matches the report's. The left
    side is salted to spread each month across tasks, as unexpected client names can create thousands of channels.
    """
    channel_sketches = (
        filter_signed_in_searches(searches)
        .filter("environment IS NOT NULL")
        .groupBy(month_start("created_at").alias("search_month"), "environment")
        .agg(theta_sketch_agg(_user(), SKETCH_BITS))
    )
    left, right = (
        channel_sketches.toDF("search_month", f"environment_{side}", side)
        for side in "ab"
    )
    num_salt_buckets = min(get_shuffle_partitions(searches), MONTH_SALT_BUCKETS)
    left = left.withColumn(
        "slice", pmod(F.hash("environment_a"), lit(num_salt_buckets))
    )
    right = right.withColumn(
        "slice", explode(sequence(lit(0), lit(num_salt_buckets - 1)))
    )
    return (
        left.repartition(get_shuffle_partitions(searches), "search_month", "slice")
        .join(right.hint("merge"), ["search_month", "slice"])
        .filter("environment_a < environment_b")
        .select(
            "search_month",
            "environment_a",
            "environment_b",
            theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS)).alias(
                "users_either"
            ),
            theta_sketch_estimate(theta_intersection("a", "b")).alias("users_both"),
        )
    )


def estimate_fare_quantiles(
    searches: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Estimate fare percentiles per route, direction and currency. Each estimate is an observed fare."""
    prices = percentile_approx(
        "cheapest_price",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    estimates = [
        prices[index].alias(f"p{percentile}_price")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        quotes(searches)
        .groupBy(*FARE_GROUP_KEY)
        .agg(count("*").alias("quotes"), *estimates)
    )


def find_heavy_hitters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find string column values, including null, that occur in roughly 1% or more of all rows.

    The threshold is an estimated frequency of 0.75%, so every value above 1% is returned and none
    below 0.5%. Each task builds one frequent-items sketch per column, so no input rows are shuffled.
    The sketches are merged in two stages so that no single task receives them all.
    """
    unpivoted = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    partial_sketches = unpivoted.groupBy(
        "column_name", (spark_partition_id() % 256).alias("branch")
    ).agg(
        expr(f"approx_top_k_accumulate(value, {MAX_ITEMS_TRACKED}) AS sketch"),
        count("*").alias("rows"),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        expr(f"approx_top_k_combine(sketch, {MAX_ITEMS_TRACKED}) AS sketch"),
        F.sum("rows").alias("rows"),
    )
    top_values = merged_sketches.selectExpr(
        "column_name",
        "rows",
        "inline(approx_top_k_estimate(sketch, 200)) AS (key_value, estimated_rows)",
    )
    return top_values.filter("estimated_rows >= 0.0075 * rows").drop("rows")
