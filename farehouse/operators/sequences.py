"""Skew-tolerant window functions over the preceding or following rows of each key.

A standard window sorts all rows of a key in one task, which a hot key such as a reseller account with
a third of all searches would overload. :func:`along` returns the same results without that bottleneck.
Row numbers, running totals, lag and lead, as-of joins, range counts and sessions are all built on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from farehouse.operators.reuse import materialise, materialise_if_needed
from farehouse.operators.skew import hot_key_predicate, get_shuffle_partitions


@dataclass(frozen=True)
class WindowLookup:
    """The sum or nearest non-null value of ``column`` over the rows strictly before or after the current row."""

    column: str
    ahead: bool
    summed: bool

    def over(self, column: str, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        """Build the window expression partitioned by ``keys``; null if the frame has no non-null values."""
        # Look ahead by reversing the sort order, because Spark recomputes unbounded-following frames for every row.
        direction = desc if self.ahead else asc
        window = (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (F.sum(column) if self.summed else last(column, ignorenulls=True)).over(
            window
        )

    def of_slice(self, order_by: Sequence[str]) -> Column:
        """Build the partial aggregate that summarises one range partition for the others."""
        if self.summed:
            return F.sum(self.column)
        sort_key = when(col(self.column).isNotNull(), struct(*order_by))
        return (min_by if self.ahead else max_by)(self.column, sort_key)

    def combined(self, *partials: Column) -> Column:
        """Combine partial results, which must be ordered nearest first."""
        if self.summed:
            return sum(coalesce(partial, lit(0)) for partial in partials)
        return coalesce(*partials)


def sum_before(column: str) -> WindowLookup:
    """Sum ``column`` over the preceding rows; 0 if there are none."""
    return WindowLookup(column, ahead=False, summed=True)


def sum_after(column: str) -> WindowLookup:
    """Sum ``column`` over the following rows; 0 if there are none."""
    return WindowLookup(column, ahead=True, summed=True)


def last_before(column: str) -> WindowLookup:
    """Look up the last non-null value of ``column`` in the preceding rows."""
    return WindowLookup(column, ahead=False, summed=False)


def first_after(column: str) -> WindowLookup:
    """Look up the first non-null value of ``column`` in the following rows."""
    return WindowLookup(column, ahead=True, summed=False)


def along(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **lookups: WindowLookup,
) -> DataFrame:
    """Add one column per window lookup. ``order_by`` sorts ascending, nulls first, and must be unique within a key."""
    rows = materialise_if_needed(rows)
    window_cols = {
        name: lookup.combined(lookup.over(lookup.column, keys, order_by))
        for name, lookup in lookups.items()
    }
    is_hot = hot_key_predicate(rows, keys)
    if is_hot is None:
        return rows.withColumns(window_cols)
    return (
        rows.filter(~is_hot)
        .withColumns(window_cols)
        .unionByName(
            _lookup_by_range_partition(rows.filter(is_hot), keys, order_by, lookups)
        )
    )


def _lookup_by_range_partition(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookups: dict[str, WindowLookup],
) -> DataFrame:
    """Split hot keys into equal-sized range partitions and combine local windows with per-partition aggregates."""
    # Range boundaries are sampled, so materialise the partition assignment before two plans depend on it.
    range_partitioned = df.repartitionByRange(
        4 * get_shuffle_partitions(df), *keys, *order_by
    )
    with_partition_id = materialise(
        range_partitioned.withColumn("_slice", spark_partition_id())
    ).withColumn("_key", struct(*keys))
    partition_aggs = with_partition_id.groupBy("_key", "_slice").agg(
        *[lookup.of_slice(order_by).alias(name) for name, lookup in lookups.items()]
    )
    cross_partition_aggs = partition_aggs.select(
        "_key",
        "_slice",
        *[
            lookup.over(name, ["_key"], ["_slice"]).alias(f"_far_{name}")
            for name, lookup in lookups.items()
        ],
    )
    result_cols = [
        lookup.combined(
            lookup.over(lookup.column, [*keys, "_slice"], order_by), col(f"_far_{name}")
        ).alias(name)
        for name, lookup in lookups.items()
    ]
    # Fix the partition count: similar rows compress so well that AQE would coalesce the ranges again.
    repartitioned = with_partition_id.repartition(
        get_shuffle_partitions(df), *keys, "_slice"
    )
    # The broadcast has at most one row per range plus one per hot key; the shuffle partition count bounds both.
    return repartitioned.join(
        broadcast(cross_partition_aggs), ["_key", "_slice"]
    ).select(*df.columns, *result_cols)
