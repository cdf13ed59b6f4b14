"""Detect hot keys that would overload a single shuffle task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, xxhash64

from farehouse.operators.reuse import is_small

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions for this session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a non-nullable predicate matching rows with hot keys, or ``None`` if no key is hot.

    A key is hot if it has more than half the rows of an average shuffle partition in a sample of the
    key columns. This caps the number of hot keys at twice the partition count, regardless of table size.
    The predicate only routes rows: operators return the same result for any set of hot keys.
    """
    if is_small(rows):
        return None
    max_hot_keys = 2 * get_shuffle_partitions(rows)
    key_hash = xxhash64(*[col(key).cast("string") for key in keys])
    top_keys = (
        rows.select(key_hash.alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .agg(F.count("*").alias("sampled"))
        .filter(col("sampled") >= MIN_SAMPLED_ROWS)
        .orderBy(desc("sampled"), asc_nulls_first("key"))
        .limit(max_hot_keys + 1)
    )
    sample_counts = dict(top_keys.collect())
    sample_size = sample_counts.pop(None, 0)
    hot_hashes = [
        key
        for key, count in sample_counts.items()
        if count * max_hot_keys > sample_size
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None
