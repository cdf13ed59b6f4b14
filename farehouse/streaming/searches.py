"""Streaming jobs that process searches."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_trunc,
    expr,
    lit,
    to_date,
    unix_seconds,
    when,
    window,
)

from farehouse.analytics.selections import FARE_GROUP_KEY
from farehouse.functions.numeric import is_valid_price
from farehouse.operators.joins import union_by_name, semi_join
from farehouse.plans.facts import REASON, SEARCHES, filter_valid
from farehouse.refresh.incremental import LatestVersions
from farehouse.sources.delivery import SEARCH_SCHEMA
from farehouse.sources.tables import Table, write_split
from farehouse.streaming.base import StreamJob


class _SearchJob(StreamJob):
    schemas = (SEARCH_SCHEMA,)

    def stream(self, searches_df: DataFrame) -> DataFrame:
        return SEARCHES.typed(searches_df)


class SearchQuarantine(_SearchJob):
    """Routes valid rows to ``accepted`` and invalid rows to ``quarantine``, exactly once."""

    reads_batch_once = True

    @cached_property
    def accepted(self) -> Table:
        """Valid rows, including duplicates."""
        return self._table("accepted", "created_at")

    @cached_property
    def quarantine(self) -> Table:
        """Invalid rows with their rejection reason."""
        return self._table("quarantine", "created_at")

    def absorb(self, batch_df: DataFrame, write_id: str) -> None:
        tables = self.accepted, self.quarantine
        for table, staged in zip(tables, write_split(batch_df, self.accepted, REASON)):
            table.append(staged, write_id)

    def result(self) -> DataFrame:
        """Return row counts by target table, day and rejection reason."""
        tables = {"accepted": self.accepted, "quarantine": self.quarantine}
        df = union_by_name(
            table.read().withColumn("target_table", lit(name))
            for name, table in tables.items()
        )
        grouped = df.groupBy(
            "target_table", to_date("created_at").alias("created_date"), REASON
        )
        return grouped.agg(count("*").alias("row_count"))


class LatestSearches(_SearchJob):
    """Incrementally updates the clean search table to match a full rebuild, regardless of arrival order."""

    reads_batch_once = True

    @cached_property
    def versions(self) -> LatestVersions:
        """The clean searches, plus invalid latest versions that act as tombstones for older ones."""
        return LatestVersions(self.spark, self.root, SEARCHES, self.grain)

    def absorb(self, batch_df: DataFrame, write_id: str) -> None:
        self.versions.absorb(batch_df)

    def result(self) -> DataFrame:
        return self.versions.clean.read()


class QualityMonitor(_SearchJob):
    """Tracks the invalid search rate per channel over a 24-hour window sliding every 6 hours, with an alert flag."""

    is_stateful = True
    alert_from_rows = 10
    alert_from_share = 0.25

    @cached_property
    def figures(self) -> Table:
        """Quality metrics, one row per window and channel."""
        return self._table("search_quality", "period_start")

    def stream(self, searches_df: DataFrame) -> DataFrame:
        by_window = (
            super()
            .stream(searches_df)
            .groupBy(window("created_at", "24 hours", "6 hours"), "environment")
        )
        counts_df = by_window.agg(
            count("*").alias("row_count"), count(REASON).alias("invalid_rows")
        )
        row_count = col("row_count")
        invalid_count = col("invalid_rows")
        return counts_df.select(
            col("window.start").alias("period_start"),
            "environment",
            row_count,
            invalid_count,
            (invalid_count / row_count).alias("invalid_share"),
            (
                (row_count >= self.alert_from_rows)
                & (invalid_count >= self.alert_from_share * row_count)
            ).alias("alert"),
        )

    def absorb(self, batch_df: DataFrame, write_id: str) -> None:
        self.figures.replace_keys(
            batch_df.select("period_start", "environment"), batch_df
        )

    def result(self) -> DataFrame:
        return self.figures.read()


class RouteDemand(_SearchJob):
    """Tracks the distinct request count and lowest fare per route and hour, without double-counting retries."""

    @cached_property
    def requests(self) -> Table:
        """The requests received for each route and hour."""
        return self._table("route_requests", "hour_start")

    @cached_property
    def figures(self) -> Table:
        """Demand metrics, one row per hour, route, direction and currency."""
        return self._table("route_demand", "hour_start")

    def stream(self, searches_df: DataFrame) -> DataFrame:
        valid_df = filter_valid(super().stream(searches_df)).filter(
            "request_id IS NOT NULL AND created_at IS NOT NULL"
        )
        price = when(is_valid_price("cheapest_price"), col("cheapest_price"))
        return valid_df.select(
            date_trunc("hour", "created_at").alias("hour_start"),
            *FARE_GROUP_KEY,
            "request_id",
            price.alias("price"),
        )

    def absorb(self, batch_df: DataFrame, write_id: str) -> None:
        self.requests.append(batch_df, write_id)
        keys_df = batch_df.select("hour_start", *FARE_GROUP_KEY).distinct()
        # The time range bounds the collect. Filtering on literal hours enables Parquet predicate pushdown.
        hours = dict(
            batch_df.select(unix_seconds("hour_start"), self.requests.periods.label())
            .distinct()
            .collect()
        )
        affected_partitions = set(hours.values())
        hour_filter = expr(
            f"hour_start IN ({', '.join(f'timestamp_seconds({hour})' for hour in hours) or 'NULL'})"
        )
        metrics_df = (
            semi_join(
                self.requests.read(affected_partitions).filter(hour_filter), keys_df
            )
            .groupBy(*keys_df.columns)
            .agg(
                count_distinct("request_id").alias("requests"),
                F.min("price").alias("lowest_price"),
            )
        )
        self.figures.sync_keys(keys_df, metrics_df, affected_partitions)

    def result(self) -> DataFrame:
        return self.figures.read()
