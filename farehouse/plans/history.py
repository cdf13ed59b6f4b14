"""Booking version history, status transitions and point-in-time mart snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_distinct, lit, struct

from farehouse.functions.temporal import seconds_between
from farehouse.operators.sequences import along, first_after, sum_before
from farehouse.operators.versions import newest
from farehouse.plans.facts import BOOKINGS, REASON, SEARCHES
from farehouse.plans.staging import Staging

_STATE_COLUMNS = ("status_code", "departure_date", "currency", "total", REASON)


def _versions(typed_bookings: DataFrame) -> DataFrame:
    """Deduplicate to one row per booking and ``updated_at`` (renamed to ``valid_from``), including invalid rows."""
    keys = ["booking_id", "updated_at"]
    order_by = [name for name in BOOKINGS.order(typed_bookings) if name not in keys]
    return newest(typed_bookings.dropna(subset=keys), keys, order_by).withColumnRenamed(
        "updated_at", "valid_from"
    )


def version_history(typed_bookings: DataFrame) -> DataFrame:
    """Build each booking's SCD Type 2 history, numbered from 1, with contiguous, non-overlapping validity periods."""
    versions = _versions(typed_bookings).select(
        "booking_id", "valid_from", *_STATE_COLUMNS, lit(1).alias("one")
    )
    history = along(
        versions,
        ["booking_id"],
        ["valid_from"],
        earlier=sum_before("one"),
        valid_to=first_after("valid_from"),
    )
    return history.select(
        "booking_id",
        (col("earlier") + 1).alias("version_number"),
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        *_STATE_COLUMNS,
    )


def status_transitions(typed_bookings: DataFrame) -> DataFrame:
    """Compute the frequency and mean duration of status transitions between consecutive booking versions."""
    states = _versions(typed_bookings).select(
        "booking_id", "valid_from", struct("valid_from", "status_code").alias("state")
    )
    transitions = along(
        states, ["booking_id"], ["valid_from"], next=first_after("state")
    ).filter("next IS NOT NULL")
    status_cols = col("state.status_code").alias("from_status"), col(
        "next.status_code"
    ).alias("to_status")
    transition_stats = transitions.groupBy(*status_cols).agg(
        count("*").alias("transitions"),
        count_distinct("booking_id").alias("bookings"),
        avg(seconds_between("valid_from", "next.valid_from")).alias("mean_seconds"),
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_status")
    )
    return transition_stats.select(
        "from_status",
        "to_status",
        "transitions",
        "bookings",
        share.alias("share"),
        "mean_seconds",
    )


def mart_as_of(staging: Staging, as_of: datetime) -> DataFrame:
    """Build a point-in-time mart from the fact rows timestamped strictly before ``as_of``.

    Versions are ranked after applying the cutoff, so a booking that was later updated or became
    invalid appears in its earlier state. Rows without a timestamp are excluded.
    """
    bookings = staging.typed(BOOKINGS).filter(
        coalesce("updated_at", "created_at") < as_of
    )
    searches = staging.typed(SEARCHES).filter(col("created_at") < as_of)
    return staging.with_facts(bookings, searches).mart
