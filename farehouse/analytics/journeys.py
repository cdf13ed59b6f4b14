"""Customer journey reports that match searches to bookings over time.

A range join would pair every search of a high-volume account with every one of its bookings.
Instead, both are unioned into one timeline, where ``phase`` breaks timestamp ties, and each row is
matched against preceding or following rows. The cost is that of a single sort.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct, when

from farehouse.analytics.selections import (
    ROUTE_KEY,
    filter_signed_in_searches,
    filter_valid_routes,
    with_user_id,
)
from farehouse.functions.temporal import seconds_between, add_duration
from farehouse.operators.joins import lookup, union_by_name
from farehouse.operators.reuse import materialise_if_needed
from farehouse.operators.sequences import along, first_after, last_before, sum_before

ITINERARY_KEY = (*ROUTE_KEY, "departure_date", "return_date")


def _prepare_user_searches(searches: DataFrame, *extra_cols: str) -> DataFrame:
    """Select signed-in searches, materialised if needed for reuse in the timeline and the booking-to-user lookup."""
    return materialise_if_needed(
        searches.filter("user_id IS NOT NULL").select(
            "request_id", "user_id", "created_at", *extra_cols
        )
    )


def match_orphan_bookings(
    searches: DataFrame, bookings: DataFrame, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Match each booking that has no cleaned search to the latest search for its itinerary within ``lookback``."""
    searches = materialise_if_needed(
        searches.select("request_id", "user_id", "created_at", *ITINERARY_KEY).dropna(
            subset="request_id"
        )
    )
    booking_itineraries = bookings.select(
        "booking_id", "request_id", "created_at", *ITINERARY_KEY
    )
    orphans = lookup(
        booking_itineraries, searches.select("request_id"), ["request_id"], "left_anti"
    ).selectExpr(*ITINERARY_KEY, "created_at", "1 AS phase", "booking_id AS id")
    candidates = searches.dropna(
        subset=[*ROUTE_KEY, "departure_date", "created_at"]
    ).selectExpr(
        *ITINERARY_KEY,
        "created_at",
        "0 AS phase",
        "request_id AS id",
        "struct(request_id, user_id, created_at) AS search",
    )
    order_cols = ["created_at", "phase", "id"]
    timeline = along(
        union_by_name([candidates, orphans]),
        ITINERARY_KEY,
        order_cols,
        latest=last_before("search"),
    )
    matched_search = when(
        add_duration("latest.created_at", lookback) >= col("created_at"), col("latest")
    )
    return timeline.filter("phase = 1").select(
        col("id").alias("booking_id"),
        matched_search["request_id"].alias("proposed_request_id"),
        matched_search["user_id"].alias("proposed_user_id"),
        matched_search["created_at"].alias("searched_at"),
    )


def attribute_bookings(
    searches: DataFrame, bookings: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return the user's search count and first- and last-touch channels within ``lookback`` of each signed-in booking.

    Each booking emits a boundary event at both ends of its attribution window. Its touch count is the
    difference between the cumulative search counts at the two boundaries.
    """
    searches = _prepare_user_searches(searches, "environment")
    timestamped_bookings = bookings.filter("created_at IS NOT NULL").select(
        "booking_id", "request_id", "created_at"
    )
    user_bookings = with_user_id(timestamped_bookings, searches)
    boundary_events = user_bookings.withColumn(
        "since", add_duration("created_at", -lookback)
    ).selectExpr(
        "user_id",
        "booking_id AS id",
        "stack(2, since, -1, created_at, 1) AS (at, phase)",
    )
    touchpoints = filter_signed_in_searches(searches).selectExpr(
        "user_id",
        "request_id AS id",
        "created_at AS at",
        "0 AS phase",
        "1 AS one",
        "struct(created_at, environment) AS touch",
    )
    timeline = along(
        union_by_name([touchpoints, boundary_events]),
        ["user_id"],
        ["at", "phase", "id"],
        seen=sum_before("one"),
        previous=last_before("touch"),
        next=first_after("touch"),
    )
    attribution_windows = (
        timeline.filter("phase != 0")
        .groupBy(col("id").alias("booking_id"), "user_id")
        .agg(
            expr("sum(phase * seen) AS touches"),
            expr("min_by(next, phase) AS first"),
            expr("max_by(previous, phase) AS last"),
        )
    )
    return attribution_windows.selectExpr(
        "booking_id",
        "user_id",
        "touches",
        "if(touches > 0, first.created_at, NULL) AS first_touch_at",
        "if(touches > 0, first.environment, NULL) AS first_environment",
        "if(touches > 0, last.environment, NULL) AS last_environment",
    )


def find_abandoned_trips(
    searches: DataFrame,
    bookings: DataFrame,
    grace_period: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return trips that a user searched for but did not book.

    Any booking of the route by that user counts, from the first search until ``grace_period`` after the last.
    """
    user_route_key = ["user_id", *ROUTE_KEY]
    searches = _prepare_user_searches(searches, *ROUTE_KEY, "departure_date")
    searched_trips = (
        filter_valid_routes(filter_signed_in_searches(searches))
        .groupBy(*user_route_key, "departure_date")
        .agg(
            count("*").alias("searches"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    timestamped_bookings = bookings.filter("created_at IS NOT NULL").selectExpr(
        "booking_id", "request_id", *ROUTE_KEY, "created_at AS booked_at"
    )
    events = [
        searched_trips.selectExpr("*", "first_at AS at", "0 AS phase"),
        with_user_id(timestamped_bookings, searches)
        .drop("request_id")
        .selectExpr("*", "booked_at AS at", "1 AS phase"),
    ]
    order_cols = ["at", "phase", "departure_date", "booking_id"]
    timeline = along(
        union_by_name(events),
        user_route_key,
        order_cols,
        next_booking=first_after("booked_at"),
    )
    is_abandoned = isnull("next_booking") | (
        col("next_booking") > add_duration("last_at", grace_period)
    )
    return (
        timeline.filter("phase = 0")
        .filter(is_abandoned)
        .select(*searched_trips.columns)
    )


def find_double_bookings(
    searches: DataFrame, bookings: DataFrame, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return bookings made within ``lookback`` of the same user's previous booking of the same itinerary."""
    valid_bookings = bookings.dropna(subset=["booking_id", "created_at", *ROUTE_KEY])
    user_bookings = with_user_id(
        valid_bookings.select("booking_id", "request_id", "created_at", *ITINERARY_KEY),
        searches,
    )
    timeline = along(
        user_bookings.withColumn("booking", struct("booking_id", "created_at")),
        ["user_id", *ITINERARY_KEY],
        ["created_at", "booking_id"],
        previous=last_before("booking"),
    )
    return timeline.filter(
        add_duration("previous.created_at", lookback) >= col("created_at")
    ).select(
        "booking_id",
        col("previous.booking_id").alias("previous_booking_id"),
        "user_id",
        seconds_between("previous.created_at", "created_at").alias("gap_seconds"),
    )
