"""Deduplicate and rank record versions by key.

``order_by`` lists the ranking columns, sorted descending: nulls come last, NaN is greater than any number and
strings compare by code point. It should cover every column that can differ between versions, so that
the result never depends on input order. Null keys are grouped together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnull,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from farehouse.operators.reuse import materialise_if_needed
from farehouse.operators.sequences import along, sum_after
from farehouse.operators.skew import hot_key_predicate, get_shuffle_partitions


def newest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate to the latest version of each key.

    This is an aggregation, so each task shuffles at most one row per key.
    """
    payload_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    version_structs = df.select(
        *keys, struct(*order_by, *payload_cols).alias("version")
    )
    latest = version_structs.groupBy(*keys).agg(F.max("version").alias("version"))
    return latest.select(
        *[name if name in keys else f"version.{name}" for name in df.columns]
    )


def flag_newest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``is_newest``, which is true for exactly one row per key, even among exact duplicates.

    Non-skewed keys need one shuffle. Hot keys are salted and ranked within each salt bucket first, so
    only the latest row of each bucket is compared in a single task. The salt includes the input
    partition ID, so that even exact duplicates are spread across buckets.
    """

    def is_latest(*salt_cols: str) -> Column:
        newest_first = [desc_nulls_last(name) for name in order_by]
        return (
            row_number().over(
                Window.partitionBy(*keys, *salt_cols).orderBy(*newest_first)
            )
            == 1
        )

    def flag_latest_per_bucket(salted_df: DataFrame) -> DataFrame:
        # Fix the partition count: similar rows compress so well that AQE would coalesce the salt buckets again.
        return salted_df.repartition(
            get_shuffle_partitions(df), *keys, "_heat"
        ).withColumn("is_newest", is_latest("_heat"))

    df = materialise_if_needed(df)
    is_hot = hot_key_predicate(df, keys)
    if is_hot is None:
        return df.withColumn("is_newest", is_latest())
    salt = pmod(
        xxhash64(spark_partition_id(), order_by[0]), lit(8 * get_shuffle_partitions(df))
    )
    flagged_buckets = flag_latest_per_bucket(
        df.filter(is_hot).withColumn("_heat", salt)
    )
    rebucketed = flagged_buckets.withColumn(
        "_heat", when(~col("is_newest"), col("_heat"))
    )
    hot_df = (
        flag_latest_per_bucket(rebucketed)
        .withColumn("is_newest", col("is_newest") & isnull("_heat"))
        .drop("_heat")
    )
    return df.filter(~is_hot).withColumn("is_newest", is_latest()).unionByName(hot_df)


def rank_versions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``version_rank``, which numbers the rows of each key from 1, latest first."""
    # Using the input partition ID as the final tiebreaker lets even a huge group of exact duplicates be range-partitioned.
    tagged = df.withColumns({"_one": lit(1), "_part": spark_partition_id()})
    with_newer_count = along(
        tagged, keys, [*order_by, "_part"], _newer=sum_after("_one")
    )
    return with_newer_count.select(
        *df.columns, (col("_newer") + 1).alias("version_rank")
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each key in the given sort order, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a large group is never sent whole to one task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )
