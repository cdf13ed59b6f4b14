"""Skew-aware joins for when both sides can be large."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from farehouse.operators.reuse import input_size, is_small, materialise_if_needed
from farehouse.operators.skew import hot_key_predicate, get_shuffle_partitions


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    ``how`` is left, inner, left_semi or left_anti. Join keys must have the same types on both sides,
    and null keys never match. Hot keys are salted across many tasks, and their lookup rows are
    replicated for each salt. Adaptive query execution (AQE) is not enough here: it splits skewed
    partitions only when neither side comes directly from an aggregation.

    The salt is derived from the input partition id, so it distributes even identical rows and is stable
    across task retries. If given, ``sampled`` is the source scan of ``df`` and is used to detect hot keys,
    which avoids materialising ``df`` when there are none.
    """
    if sampled is None:
        sampled = df = materialise_if_needed(df)
    is_hot = hot_key_predicate(sampled, join_keys)
    if is_hot is None:
        return df.join(lookup_df, list(join_keys), how)
    df = materialise_if_needed(df)
    if input_size(lookup_df) > input_size(df):
        # This semi join has no skew and preserves the lookup table's partitioning; only its result is salted.
        lookup_df = lookup_df.join(
            df.select(*join_keys).distinct(), list(join_keys), "left_semi"
        )
    num_salts = 4 * get_shuffle_partitions(df)
    salted_df = df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def skew_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Inner join two tables that may each have hot keys, salting the skewed side. Both should be cheap to scan."""
    is_hot = hot_key_predicate(right, join_keys)
    if is_hot is None:
        return lookup(left, right, join_keys, "inner")
    non_hot_df = lookup(left.filter(~is_hot), right.filter(~is_hot), join_keys, "inner")
    return non_hot_df.unionByName(
        lookup(
            right.filter(is_hot), left.filter(is_hot), join_keys, "inner", sampled=right
        )
    )


def broadcast_only_if_small(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent broadcasting ``df``, unless its source tables are small in total.

    Spark assumes each column takes an equal share of the file size. ID columns take far more, so its own
    estimate would allow millions of rows to be broadcast.
    """
    return df if is_small(df) else df.hint("merge")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys_df`` on all its columns, using null-safe equality.

    Keys from a small table are broadcast. Otherwise both sides are shuffled, so AQE can split skewed partitions.
    """
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys_df``, the complement of :func:`semi_join`."""
    return _filter_by_keys(df, keys_df, "left_anti")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    renamed_keys_df = broadcast_only_if_small(
        keys_df.toDF(*[f"_key_{name}" for name in keys_df.columns])
    )
    return df.join(
        renamed_keys_df,
        [col(name).eqNullSafe(col(f"_key_{name}")) for name in keys_df.columns],
        how,
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
