"""Filters and joins on cleaned searches and bookings, shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, isnotnull, zeroifnull

from farehouse.functions.numeric import is_valid_price
from farehouse.operators.joins import lookup

ROUTE_KEY = ("origin", "destination")
# Fares are comparable only within the same route, direction and currency.
FARE_GROUP_KEY = (*ROUTE_KEY, "direction_type_expected", "price_currency")


def filter_valid_routes(df: DataFrame) -> DataFrame:
    """Keep rows whose origin and destination are neither null nor empty."""
    return df.filter("origin != '' AND destination != ''")


def filter_signed_in_searches(searches: DataFrame) -> DataFrame:
    """Keep searches with a non-null user id and timestamp."""
    return searches.filter("user_id IS NOT NULL AND created_at IS NOT NULL")


def quotes(searches: DataFrame) -> DataFrame:
    """Return searches with a valid route and fare, and a non-null currency and timestamp."""
    priced_searches = filter_valid_routes(searches).filter(
        is_valid_price("cheapest_price")
    )
    return priced_searches.filter(
        "price_currency IS NOT NULL AND created_at IS NOT NULL"
    )


def lead_days() -> Column:
    """Return the number of days from the search date to the requested departure date."""
    return expr("datediff(departure_date, to_date(created_at))")


def with_booking_counts(searches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add a ``bookings`` count and a ``booked`` flag to each search.

    Bookings are aggregated first, so both sides of the join have one row per request.
    """
    booking_counts = bookings.groupBy("request_id").agg(count("*").alias("bookings"))
    joined = searches.join(booking_counts, "request_id", "left")
    return joined.withColumns(
        {"booked": isnotnull("bookings"), "bookings": zeroifnull("bookings")}
    )


def with_user_id(bookings: DataFrame, searches: DataFrame) -> DataFrame:
    """Add the ``user_id`` from each booking's search, dropping bookings without a signed-in search."""
    request_users = searches.filter("user_id IS NOT NULL").select(
        "request_id", "user_id"
    )
    return lookup(bookings, request_users, ["request_id"], "inner")
