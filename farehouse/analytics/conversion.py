"""Search-to-booking conversion rates, time to book and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    struct,
    to_date,
    when,
)

from farehouse.analytics.selections import (
    ROUTE_KEY,
    filter_signed_in_searches,
    lead_days,
    quotes,
    with_booking_counts,
)
from farehouse.functions.temporal import seconds_between, week_start
from farehouse.operators.joins import lookup
from farehouse.operators.quantiles import exact_quantiles


def compute_route_conversion(searches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute look-to-book conversion and the number of zero-result searches per route and direction."""
    return (
        with_booking_counts(searches, bookings)
        .groupBy(*ROUTE_KEY, "direction_type_expected")
        .agg(
            count("*").alias("searches"),
            count_if(col("flight_count") == 0).alias("empty_searches"),
            count_if("booked").alias("booked_searches"),
            F.sum("bookings").alias("bookings"),
        )
        .withColumn("conversion", expr("booked_searches / searches"))
    )


def compute_daily_funnel(searches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Count sessions that searched, saw flights and booked, by the date, market and channel of their first search."""
    sort_key = struct(
        "created_at",
        isnull("request_id").alias("lacks_id"),
        "request_id",
        "market",
        "environment",
    )
    sessions = (
        with_booking_counts(
            searches.filter("session_id IS NOT NULL AND created_at IS NOT NULL"),
            bookings,
        )
        .groupBy("session_id")
        .agg(
            F.min(sort_key).alias("first"),
            count("*").alias("searches"),
            bool_or(col("flight_count") > 0).alias("saw_flights"),
            bool_or("booked").alias("booked"),
        )
    )
    return (
        sessions.groupBy(
            to_date("first.created_at").alias("session_date"),
            "first.market",
            "first.environment",
        )
        .agg(
            count("*").alias("sessions"),
            F.sum("searches").alias("searches"),
            count_if("saw_flights").alias("sessions_with_flights"),
            count_if("booked").alias("booked_sessions"),
        )
        .withColumn("conversion", expr("booked_sessions / sessions"))
    )


def compute_lead_time_conversion(searches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute the median fare and conversion rate by lead time, in whole weeks before departure."""
    advance_quotes = (
        quotes(searches)
        .filter(lead_days() >= 0)
        .withColumn("lead_weeks", floor(lead_days() / 7))
    )
    group_cols = ["price_currency", "direction_type_expected", "lead_weeks"]
    aggregations = {"quotes": count("*"), "booked_quotes": count_if("booked")}
    lead_time_stats = exact_quantiles(
        with_booking_counts(advance_quotes, bookings),
        group_cols,
        "cheapest_price",
        {"median_price": 50},
        aggregations,
    )
    return lead_time_stats.selectExpr(
        *group_cols,
        *aggregations,
        "booked_quotes / quotes AS conversion",
        "median_price",
    )


def compute_time_to_book(searches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Summarise search-to-booking time per channel. Negative durations are counted but excluded from timing metrics."""
    search_times = searches.selectExpr(
        "request_id", "environment", "created_at AS searched_at"
    )
    matched_bookings = lookup(
        bookings.select("request_id", "created_at"),
        search_times,
        ["request_id"],
        "inner",
    )
    seconds_to_book = seconds_between("searched_at", "created_at")
    durations = matched_bookings.filter(seconds_to_book.isNotNull()).select(
        "environment", when(seconds_to_book >= 0, seconds_to_book).alias("wait")
    )
    aggregations = {
        "bookings": count("*"),
        "negative_waits": count_if(isnull("wait")),
        "within_hour": count_if(col("wait") <= 3600),
    }
    return exact_quantiles(
        durations,
        ["environment"],
        "wait",
        {"median_seconds": 50, "p90_seconds": 90},
        aggregations,
    )


def compute_cohort_retention(searches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute weekly active users, booking users and retention for cohorts defined by week of first search."""
    active_weeks = (
        with_booking_counts(filter_signed_in_searches(searches), bookings)
        .groupBy("user_id", week_start("created_at").alias("week"))
        .agg(bool_or("booked").alias("booked"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weekly_counts = active_weeks.groupBy(
        "cohort_week", expr("datediff(week, cohort_week) div 7 AS week_number")
    ).agg(count("*").alias("active_users"), count_if("booked").alias("booking_users"))
    # Every user is active in their first week, so the maximum weekly count is the cohort size.
    with_cohort_size = weekly_counts.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.selectExpr(
        "cohort_week",
        "week_number",
        "cohort_users",
        "active_users",
        "booking_users",
        "active_users / cohort_users AS retention",
    )
