"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from farehouse.operators.sequences import along, sum_after, sum_before


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    extra_aggs: Mapping[str, Column] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return, per key and percentile (0-100), the smallest value whose cumulative share reaches that percentile.

    Null values are ignored, and a key with only nulls gets null. ``extra_aggs`` are counts or sums
    over all rows of the key, computed here to avoid a second pass and a join. For pre-aggregated
    input, the ``weight`` column gives the number of values each row represents.

    Spark's built-in exact percentile holds all values of a group in one task's memory. This function
    counts each distinct value first and then ranks the values with a distributed running total.
    """
    extra_aggs = extra_aggs or {}
    frequency = (
        count(value_col)
        if weight is None
        else F.sum(when(isnotnull(value_col), col(weight)).otherwise(0))
    )
    value_counts = df.groupBy(*keys, value_col).agg(
        frequency.alias("_rows"), *[agg.alias(name) for name, agg in extra_aggs.items()]
    )
    running_totals = along(
        value_counts,
        keys,
        [value_col],
        _below=sum_before("_rows"),
        _above=sum_after("_rows"),
    )
    cumulative_count = col("_below") + col("_rows")
    total_count = cumulative_count + col("_above")
    quantiles = [
        F.min(
            when(cumulative_count * 100 >= total_count * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return running_totals.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in extra_aggs], *quantiles
    )
