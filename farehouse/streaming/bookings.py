"""Streaming jobs that process bookings."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, explode, lit, sequence, to_date

from farehouse.functions.temporal import add_duration
from farehouse.operators.joins import skew_join, union_by_name, semi_join
from farehouse.operators.reuse import materialise
from farehouse.plans.facts import BOOKINGS, REASON, SEARCHES, filter_valid
from farehouse.plans.staging import Staging
from farehouse.refresh.incremental import IncrementalMart
from farehouse.session import run_concurrently, create_summary_df
from farehouse.sources.delivery import BOOKING_SCHEMA, SEARCH_SCHEMA
from farehouse.sources.tables import Table
from farehouse.streaming.base import StreamJob


class BookingMart(StreamJob):
    """Incrementally updates the mart to match a full rebuild from all booking versions. Call :meth:`prepare` once first."""

    schemas = (BOOKING_SCHEMA,)

    @cached_property
    def live(self) -> IncrementalMart:
        """The incrementally maintained staging and mart tables."""
        return IncrementalMart(self.spark, self.root, self.grain)

    @cached_property
    def quarantine(self) -> Table:
        """All invalid booking rows with their rejection reason."""
        return self._table("staging/booking_quarantine", "created_at")

    def prepare(
        self, searches_df: DataFrame, providers_df: DataFrame, airports_df: DataFrame
    ) -> None:
        """Load the static raw tables into staging, and create the mart if it does not exist."""
        empty_df = create_summary_df(self.spark, [], BOOKING_SCHEMA)
        raw = {
            "search": searches_df,
            "provider": providers_df,
            "airport_reference": airports_df,
            "booking": empty_df,
        }
        self.live.load(Staging.from_raw(raw.get))

    def stream(self, bookings_df: DataFrame) -> DataFrame:
        return BOOKINGS.typed(bookings_df)

    def absorb(self, batch_df: DataFrame, write_id: str) -> None:
        invalid_df = batch_df.filter(col(REASON).isNotNull())
        run_concurrently(
            self.spark,
            [
                partial(self.quarantine.append, invalid_df, write_id),
                partial(self.live.apply, batch_df),
            ],
        )

    def result(self) -> DataFrame:
        return self.live.mart.read()


class Conversions(StreamJob):
    """Joins searches to bookings made within ``reach`` after them, appending each match once in any arrival order.

    A stream-stream join would need unbounded state on both sides to catch every late match. Instead,
    events are stored in a time-partitioned table, and each batch reads the partitions within ``reach`` of it.
    """

    schemas = (SEARCH_SCHEMA, BOOKING_SCHEMA)
    reach = timedelta(hours=24)

    @cached_property
    def events(self) -> Table:
        """Deduplicated search and booking events. Searches have a null ``booking_id``."""
        return self._table("conversion_events", "created_at")

    @cached_property
    def matches(self) -> Table:
        """One row per booking, request, search time and booking time."""
        return self._table("conversions", "booked_at")

    def stream(self, searches_df: DataFrame, bookings_df: DataFrame) -> DataFrame:
        event_cols = ["request_id", "created_at"]
        search_events_df = filter_valid(SEARCHES.typed(searches_df)).select(*event_cols)
        booking_events_df = filter_valid(BOOKINGS.typed(bookings_df)).select(
            *event_cols, "booking_id"
        )
        return union_by_name([search_events_df.dropna(), booking_events_df.dropna()])

    def absorb(self, batch_df: DataFrame, write_id: str) -> None:
        self.events.create_if_absent(batch_df.schema)
        partitions = self.events.periods.between(
            batch_df,
            add_duration("created_at", -self.reach),
            add_duration("created_at", self.reach),
        )
        existing_df = semi_join(
            self.events.read(partitions), batch_df.select("request_id").distinct()
        )
        combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
            batch_df.withColumn("is_new", lit(True))
        )
        events_df = materialise(
            combined_df.groupBy(*batch_df.columns).agg(
                bool_and("is_new").alias("is_new")
            )
        )
        # Commit matches first: once the events are committed, a retried batch finds no new events.
        self.matches.append(self._new_matches(events_df), write_id)
        self.events.append(events_df.filter("is_new").drop("is_new"), write_id)

    def result(self) -> DataFrame:
        return self.matches.read()

    def _new_matches(self, events_df: DataFrame) -> DataFrame:
        """Return new matches by joining all searches to new bookings, and new searches to existing bookings.

        Including the day in the join key stops a hot request ID from pairing rows that are far apart in time.
        """
        window_end = add_duration("searched_at", self.reach)
        booking_flags_expr = (
            "explode(if(is_new, array(true, false), array(true))) AS is_new"
        )
        searches_df = (
            events_df.filter("booking_id IS NULL")
            .selectExpr("request_id", "created_at AS searched_at", booking_flags_expr)
            .withColumn(
                "day", explode(sequence(to_date("searched_at"), to_date(window_end)))
            )
        )
        bookings_df = events_df.filter("booking_id IS NOT NULL").withColumn(
            "day", to_date("created_at")
        )
        return (
            skew_join(bookings_df, searches_df, ["request_id", "day", "is_new"])
            .filter(col("created_at").between(col("searched_at"), window_end))
            .selectExpr(
                "booking_id", "request_id", "searched_at", "created_at AS booked_at"
            )
        )
