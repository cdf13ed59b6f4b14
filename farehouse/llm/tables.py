"""Skew-safe DataFrame helpers shared by several operators. None sends all rows of a hot key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from farehouse.llm.bloom import build_bloom_prefilter
from farehouse.operators.reuse import materialise
from farehouse.operators.skew import get_shuffle_partitions

ROWS_PER_SALT = 128
MAX_SALTS = 1 << 16
MAX_SALTED_GROUPS = 10_000

KEY_TYPE = "struct<doc_id: long, content: long>"


def row_key(*extra_cols: Column) -> Column:
    """Build a document key from ``doc_id`` and a hash of ``text`` and ``extra_cols``.

    The struct makes joins null-safe on the id, and the hash distinguishes different documents that
    share an id. The fields are nullable to match the materialised schema: otherwise a join would
    cast the key and reshuffle rows that are already partitioned by it.
    """
    content_hash = xxhash64(col("text").cast("string"), *extra_cols)
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    ).cast(KEY_TYPE)


def to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Return ``key`` and the original ``row`` as a struct, so temporary columns cannot clash with the caller's."""
    return docs.select(key.alias("key"), struct("*").alias("row"))


def fetch_by_key(keys: DataFrame, df: DataFrame) -> DataFrame:
    """Join each of the materialised ``keys`` to one row of ``df`` with the same ``key``.

    Duplicates are combined map-side and the join reuses that shuffle, so ``df`` is shuffled only once.
    """
    return (
        df.filter(build_bloom_prefilter(keys)).dropDuplicates(["key"]).join(keys, "key")
    )


def drop_rows_by_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the materialised ``keys`` from :func:`to_keyed_rows` output, keeping one row per key marked ``keep_one``."""
    if keys.isEmpty():
        return df
    is_candidate = build_bloom_prefilter(keys)
    candidates = df.filter(is_candidate)
    unmatched = df.filter(~is_candidate).union(
        candidates.join(keys.select("key"), "key", "left_anti")
    )
    duplicate_keys = keys.filter("keep_one").select("key")
    if duplicate_keys.isEmpty():
        return unmatched
    canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return unmatched.unionByName(
        candidates.join(duplicate_keys, "key", "left_semi")
        .groupBy("key")
        .agg(canonical_row)
    )


def kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``keep_flags``, which has each row's :func:`row_key` as ``key`` and a boolean ``kept``.

    Only keys with a dropped row take part in the join, so most texts are never shuffled.
    """
    affected = (
        keep_flags.groupBy("key")
        .agg(bool_or("kept").alias("keep_one"), bool_and("kept").alias("untouched"))
        .filter("NOT untouched")
    )
    return drop_rows_by_key(
        to_keyed_rows(docs, row_key()), materialise(affected.drop("untouched"))
    ).select("row.*")


def compute_group_sizes(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return one row per ``key`` with its row count as ``members``, plus any ``extra_aggs``."""
    return df.groupBy(key).agg(count("*").alias("members"), *extra_aggs)


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to materialised ``groups`` on ``key``, salting on ``salt_by`` in proportion to each key's row count.

    The group sizes of ``df`` (see :func:`compute_group_sizes`) are read from ``groups`` unless ``sizes``
    is given. Only the :data:`MAX_SALTED_GROUPS` largest groups are salted. That limit bounds the broadcast
    size, and its reciprocal bounds the fraction of rows that any other key can have.
    """
    salt_counts = broadcast(
        (groups if sizes is None else sizes)
        .filter(col("members") > ROWS_PER_SALT)
        .select(
            key,
            least(ceil(col("members") / ROWS_PER_SALT), lit(MAX_SALTS)).alias("salts"),
        )
        .orderBy(desc("salts"), key)
        .limit(MAX_SALTED_GROUPS)
    )
    n_salts = coalesce("salts", lit(1))
    salted = df.join(salt_counts, key, "left").withColumn(
        "salt", pmod(xxhash64(salt_by), n_salts)
    )
    replicated = groups.join(salt_counts, key, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [key, "salt"], how)
        .drop("salt")
    )


def with_running_total(
    df: DataFrame, group_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``before``, the exclusive running total of ``value_col`` within each non-null ``group_col``.

    Rows are range-partitioned evenly, so each partition needs only the totals of the preceding ones.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df), group_col, *order_cols
    )
    partitioned = materialise(partitioned.withColumn("range", spark_partition_id()))
    preceding_total = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("range")
    ) - col("total")
    offsets = partitioned.groupBy(group_col, "range").agg(
        F.sum(value_col).alias("total")
    )
    offsets = offsets.select(group_col, "range", preceding_total.alias("before"))
    window = (
        Window.partitionBy(group_col, "range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = partitioned.join(offsets, [group_col, "range"])
    return joined.withColumn(
        "before", col("before") + F.sum(value_col).over(window) - col(value_col)
    ).drop("range")


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Materialise up to ``limit`` rows with the lowest ``doc_id`` hashes. The limit makes them safe to broadcast."""
    row_count = df.count()
    if row_count > limit:
        scaled_hash = xxhash64("doc_id") / 2.0**64 + 0.5
        df = (
            df.filter(scaled_hash <= (1.1 * limit + 1000) / row_count)
            .orderBy(scaled_hash, *df.columns)
            .limit(limit)
        )
    return materialise(df)
