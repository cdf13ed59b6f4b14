"""Upsert one table into another and diff two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    struct,
    when,
    zeroifnull,
)

from farehouse.errors import FarehouseError
from farehouse.functions.text import concat_matching_names
from farehouse.operators.joins import lookup, anti_join


@dataclass(frozen=True)
class MergeCounts:
    """Row and key counts that summarise the effect of an upsert on its target."""

    batch_rows: int
    ambiguous_keys: int
    inserted_rows: int
    updated_rows: int
    kept_rows: int


class AmbiguousMerge(FarehouseError):
    """Raised to reject the whole merge when multiple batch rows match one target row."""

    def __init__(self, counts: MergeCounts):
        self.counts = counts
        super().__init__(
            f"merge refused: {counts.ambiguous_keys} stored keys match more than one batch row"
        )


@dataclass(frozen=True)
class Upsert:
    """An upsert change set: delete the target rows matching ``keys``, stored in ``places``, and insert ``rows``."""

    keys: DataFrame
    rows: DataFrame
    counts: MergeCounts
    places: Sequence[str]

    def applied_to(self, target: DataFrame) -> DataFrame:
        """Return the target with this change set applied."""
        return anti_join(target, self.keys).unionByName(self.rows)


def upsert(
    target: DataFrame, batch: DataFrame, key: str, place: str | None = None
) -> Upsert:
    """Compute a SQL ``MERGE`` with update and insert clauses, for formats without native support.

    Every matched target row is overwritten by the batch row, even with nulls or older values. Unmatched
    batch rows are inserted, including duplicates, and unmatched target rows are kept. Null keys never match.
    Only the key and ``place``, the column holding a row's storage location, are read from the target; the
    batch is read several times. Raises :class:`AmbiguousMerge` before any change is made.
    """
    target_keys = target.select(
        key,
        lit(True).alias("stored"),
        (col(place) if place else lit("")).alias("place"),
    )
    all_keys = target_keys.union(batch.select(key, lit(False), lit(None)))
    key_counts = all_keys.groupBy(key).agg(
        expr("count_if(stored) AS old"),
        expr("count_if(NOT stored) AS new"),
        expr("collect_set(place) AS at"),
    )
    target_count = col("old")
    batch_count = col("new")
    is_matched = col(key).isNotNull() & (target_count > 0) & (batch_count > 0)
    is_first_location = zeroifnull("number") == 0
    *totals, locations = (
        key_counts.select(
            "*", posexplode_outer(when(is_matched, col("at"))).alias("number", "place")
        )
        .agg(
            F.sum(when(is_first_location, target_count)),
            F.sum(when(is_first_location, batch_count)),
            count_if(is_first_location & is_matched & (batch_count > 1)),
            F.sum(when(~is_matched, batch_count)),
            F.sum(when(is_first_location & is_matched, target_count)),
            collect_set("place"),
        )
        .first()
    )
    target_rows, batch_rows, ambiguous_keys, inserted_rows, updated_rows = (
        total or 0 for total in totals
    )
    if ambiguous_keys:
        raise AmbiguousMerge(MergeCounts(batch_rows, ambiguous_keys, 0, 0, target_rows))
    upsert_df = batch
    if updated_rows > batch_rows - inserted_rows:
        # A matched key has duplicates in the target, so replicate the batch row once per target row.
        copy_indices = sequence(lit(1), greatest(target_count, lit(1)))
        upsert_df = lookup(batch, key_counts.select(key, "old"), [key]).withColumn(
            "_copy", explode(copy_indices)
        )
    counts = MergeCounts(
        batch_rows, 0, inserted_rows, updated_rows, target_rows - updated_rows
    )
    return Upsert(
        batch.select(key).dropna(), upsert_df.select(*batch.columns), counts, locations
    )


def find_changed_keys(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` whose values or row counts differ between two snapshots. Nulls compare as equal."""
    signed = old_df.withColumn("_sign", lit(-1)).unionByName(
        new_df.withColumn("_sign", lit(1))
    )
    net_counts = signed.groupBy(*old_df.columns).agg(F.sum("_sign").alias("_balance"))
    return net_counts.filter("_balance != 0").select(*keys).distinct()


def build_change_feed(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key whose values or row counts differ between two snapshots.

    ``change_type`` is insert, delete or update. If the key has exactly one row in each snapshot,
    ``changed_columns`` lists the columns that differ. Comparisons are null-safe, including on the key.
    """
    value_cols = sorted(name for name in old_df.columns if name != key)

    def tag_snapshot(df: DataFrame, is_old: bool) -> DataFrame:
        return df.select(key, *value_cols, lit(is_old).alias("_is_old"))

    row_counts = (
        tag_snapshot(old_df, True)
        .unionByName(tag_snapshot(new_df, False))
        .groupBy(key, *value_cols)
        .agg(
            count_if("_is_old").alias("old_rows"),
            count_if(~col("_is_old")).alias("new_rows"),
        )
    )
    old_count = col("old_rows")
    new_count = col("new_rows")
    counts_differ = old_count != new_count
    key_diffs = row_counts.groupBy(key).agg(
        bool_or(counts_differ).alias("differs"),
        F.max(when(counts_differ & (old_count > 0), struct(*value_cols))).alias(
            "before"
        ),
        F.max(when(counts_differ & (new_count > 0), struct(*value_cols))).alias(
            "after"
        ),
        F.sum(old_count).alias("old_rows"),
        F.sum(new_count).alias("new_rows"),
    )
    changed_cols = concat_matching_names(
        {
            name: expr(f"before.`{name}` IS DISTINCT FROM after.`{name}`")
            for name in value_cols
        }
    )
    return key_diffs.filter("differs").select(
        key,
        when(old_count == 0, "insert")
        .when(new_count == 0, "delete")
        .otherwise("update")
        .alias("change_type"),
        old_count,
        new_count,
        when((old_count == 1) & (new_count == 1), changed_cols).alias(
            "changed_columns"
        ),
    )
