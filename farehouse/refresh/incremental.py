"""Incrementally update staging and the mart, with the same result as a full rebuild.

A plain upsert is last-write-wins, so a replayed old version overwrites a newer one and a withdrawn
booking is never deleted. This module stores the latest version of every key, even if invalid, and
replaces it only with a higher-ranked row. Updates are idempotent, so an interrupted batch can be reapplied.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, lit, struct, when, xxhash64

from farehouse.operators.joins import (
    lookup,
    broadcast_only_if_small,
    union_by_name,
    semi_join,
)
from farehouse.operators.places import PLACE, RowPositionBitmap, with_row_position
from farehouse.operators.reuse import materialise, scratch_scope
from farehouse.plans import mart
from farehouse.plans.facts import BOOKINGS, REASON, SEARCHES, Fact, filter_valid
from farehouse.plans.staging import Staging
from farehouse.session import run_concurrently
from farehouse.sources.tables import TimePartitionSpec, Table, write_split


class LatestVersions:
    """Stores the latest version of each fact key: in ``<fact>_clean`` if valid, otherwise in ``<fact>_withdrawn``."""

    def __init__(
        self, spark: SparkSession, folder: str, fact: Fact, grain: str = "day"
    ):
        self.fact = fact
        self.clean = Table(
            spark, f"{folder}/{fact.name}_clean", TimePartitionSpec("created_at", grain)
        )
        self.withdrawn = Table(
            spark,
            f"{folder}/{fact.name}_withdrawn",
            TimePartitionSpec("created_at", grain),
        )

    @scratch_scope()
    def absorb(self, typed_df: DataFrame) -> None:
        """Merge typed rows, keeping the latest version per key. Only files with superseded rows are rewritten.

        ``typed_df`` is read once. Full stored rows are shuffled only for keys in the incoming batch.
        """
        tables = self.clean, self.withdrawn
        self.clean.create_if_absent(filter_valid(typed_df).schema)
        self.withdrawn.create_if_absent(typed_df.schema)
        incoming_df = self.fact.newest(typed_df)
        retained_dfs = []
        files = set()
        if any(table.locations() for table in tables):
            incoming_df = with_row_position(
                materialise(incoming_df, reader=self.clean.spark)
            )
            if superseded := self._losers(incoming_df):
                files = superseded.files()
                incoming_df = superseded.omit(incoming_df)
                retained_dfs = [superseded.omit(self._stored(files)).drop(*PLACE)]
        merged_df = union_by_name(
            [*retained_dfs, self.clean.clustered(incoming_df.drop(*PLACE))]
        )
        for table, pending_write in zip(
            tables, write_split(merged_df, self.clean, REASON)
        ):
            table.replace_files(table.own_files(files), pending_write)

    def _losers(self, incoming_df: DataFrame) -> RowPositionBitmap | None:
        """Return the positions of superseded stored and incoming rows, or ``None`` if no incoming key is stored.

        Ties resolve to the stored version. A key can be stored twice if an earlier update was
        interrupted between the two table commits.
        """
        candidates = self._rivals(incoming_df)
        if not (files := candidates.files()):
            return None
        tagged_dfs = self._stored(files).withColumn(
            "is_stored", lit(True)
        ), incoming_df.withColumn("is_stored", lit(False))
        candidates_df = candidates.pick(union_by_name(tagged_dfs)).withColumn(
            "place", struct(*PLACE)
        )
        latest_version = F.max(
            struct(*self.fact.order(incoming_df.drop(*PLACE)), "is_stored", "place")
        ).alias("best")
        versions_by_key = candidates_df.groupBy(self.fact.key).agg(
            latest_version, collect_list("place").alias("places")
        )
        return RowPositionBitmap.of(
            versions_by_key.selectExpr("inline(array_remove(places, best.place))")
        )

    def _rivals(self, incoming_df: DataFrame) -> RowPositionBitmap:
        """Return the positions of stored and incoming rows with matching key hashes.

        Hash collisions are harmless because candidates are later grouped by the actual key.
        """

        def hash_keys(df: DataFrame, side: str) -> DataFrame:
            return df.select(
                xxhash64(self.fact.key).alias("key"), struct(*PLACE).alias(side)
            )

        matched_df = hash_keys(self._stored(), "stored").join(
            broadcast_only_if_small(hash_keys(incoming_df, "arrived")), "key"
        )
        return RowPositionBitmap.of(
            matched_df.selectExpr("inline(array(stored, arrived))")
        )

    def _stored(self, files: set[str] | None = None) -> DataFrame:
        tables = self.clean, self.withdrawn
        return union_by_name(
            table.read_placed(None if files is None else table.own_files(files))
            for table in tables
        )


class IncrementalMart:
    """Staging and mart tables under ``root``, partitioned by ``grain``. Updates rewrite only the affected files."""

    def __init__(self, spark: SparkSession, root: str, grain: str = "day"):
        self.spark = spark
        self.bookings = LatestVersions(spark, f"{root}/staging", BOOKINGS, grain)
        self.searches = LatestVersions(spark, f"{root}/staging", SEARCHES, grain)
        self.providers = Table(spark, f"{root}/staging/provider_clean")
        self.airports = Table(spark, f"{root}/staging/airport_reference_clean")
        self.mart = Table(
            spark,
            f"{root}/mart/booking_enriched",
            TimePartitionSpec("booking_created_at", grain),
        )

    def load(self, staging: Staging) -> None:
        """Ingest a full delivery and rebuild the mart. Use for the initial load or a full refresh."""
        writes = [
            partial(self.bookings.absorb, staging.typed(BOOKINGS)),
            partial(self.searches.absorb, staging.typed(SEARCHES)),
            partial(self.providers.replace, staging.providers),
            partial(self.airports.replace, staging.airports),
        ]
        run_concurrently(self.spark, writes)
        self.mart.replace(
            self._enriched(self.bookings.clean.read(), self.searches.clean.read())
        )

    @scratch_scope()
    def apply(self, bookings: DataFrame, searches: DataFrame | None = None) -> None:
        """Apply an incremental batch of typed rows. The mart is updated last, atomically.

        A booking is re-enriched only if it or its search is in the batch.
        """
        updates = [(self.bookings, bookings), (self.searches, searches)]
        run_concurrently(
            self.spark,
            [partial(target.absorb, df) for target, df in updates if df is not None],
        )
        affected_ids = bookings.select(mart.KEY)
        if searches is not None:
            request_ids = searches.select("request_id").dropna().distinct()
            affected_ids = (
                semi_join(self.bookings.clean.read(), request_ids)
                .select(mart.KEY)
                .union(affected_ids)
            )
        keys = materialise(affected_ids.distinct())
        current_bookings = materialise(self.bookings.clean.read_keys(keys))
        matching_searches = self.searches.clean.read_keys(
            current_bookings.select("request_id").distinct()
        )
        self.mart.sync_keys(keys, self._enriched(current_bookings, matching_searches))

    def _enriched(self, bookings: DataFrame, searches: DataFrame) -> DataFrame:
        return mart.enrich(
            bookings, searches, self.providers.read(), self.airports.read()
        )


def filter_affected_staging(current: Staging, incoming: Staging) -> Staging:
    """Filter ``current`` to the bookings that ``incoming`` can affect and the searches they may join to.

    A booking can change only if it or its search is in ``incoming``. For those bookings, the subset yields
    the same mart rows as the full data, with or without ``incoming``, so comparisons need only the subset.
    """
    current_bookings = current.typed(BOOKINGS)
    incoming_bookings = incoming.typed(BOOKINGS)
    incoming_request_ids = incoming.typed(SEARCHES).select("request_id").distinct()
    affected_by_search = lookup(
        current_bookings.select(mart.KEY, "request_id"),
        incoming_request_ids,
        ["request_id"],
        "left_semi",
    )
    affected_ids = (
        affected_by_search.select(mart.KEY)
        .union(incoming_bookings.select(mart.KEY))
        .distinct()
    )
    bookings = materialise(semi_join(BOOKINGS.newest(current_bookings), affected_ids))
    request_ids = bookings.select("request_id").union(
        incoming_bookings.select("request_id")
    )
    searches = SEARCHES.newest(current.typed(SEARCHES))
    return current.with_facts(
        bookings,
        materialise(searches.join(request_ids.distinct(), "request_id", "left_semi")),
    )


def find_stale_rows(merged_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return the bookings that are stale in an upserted mart compared with a full rebuild.

    ``problem`` is the first matching category of ``withdrawn``, ``older_version`` and ``search_missing``.
    """

    def aggregate_by_booking(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(mart.KEY).agg(
            count("*").alias(f"{prefix}_rows"),
            F.max("booking_updated_at").alias(f"{prefix}_updated_at"),
            F.max("search_created_at").alias(f"{prefix}_searched_at"),
        )

    problem = (
        when(expr("right_rows IS NULL"), "withdrawn")
        .when(
            expr(
                "coalesce(merged_updated_at < right_updated_at, right_updated_at IS NOT NULL)"
            ),
            "older_version",
        )
        .when(
            expr("merged_searched_at IS NULL AND right_searched_at IS NOT NULL"),
            "search_missing",
        )
    )
    return (
        aggregate_by_booking(merged_df.dropna(subset=mart.KEY), "merged")
        .join(aggregate_by_booking(rebuilt_df, "right"), mart.KEY, "left")
        .select(
            mart.KEY, problem.alias("problem"), "merged_updated_at", "right_updated_at"
        )
        .filter("problem IS NOT NULL")
    )
