"""Sales reports by market, route and provider. Bookings are included regardless of status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    grouping_id,
    lit,
    rank,
)

from farehouse.analytics.selections import ROUTE_KEY, filter_valid_routes
from farehouse.functions.numeric import finite_or_null, is_valid_price
from farehouse.functions.temporal import month_start
from farehouse.operators.joins import lookup
from farehouse.operators.quantiles import exact_quantiles


def compute_revenue_rollup(searches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Aggregate booking revenue by currency, month, market and provider, with a subtotal at each ``group_level``.

    There is no grand total because no exchange rates are available.
    """
    rollup_cols = ["currency", "booking_month", "market", "provider_id"]
    amounts = bookings.select(
        "request_id",
        "currency",
        "provider_id",
        month_start("created_at").alias("booking_month"),
        finite_or_null("total").alias("amount"),
    )
    totals = (
        lookup(amounts, searches.select("request_id", "market"), ["request_id"])
        .groupingSets(
            [rollup_cols[:depth] for depth in range(1, len(rollup_cols) + 1)],
            *rollup_cols,
        )
        .agg(
            (len(rollup_cols) - bit_count(grouping_id()))
            .cast("bigint")
            .alias("group_level"),
            count("*").alias("bookings"),
            F.sum("amount").alias("revenue"),
            avg("amount").alias("mean_total"),
        )
    )
    return totals.select(
        "group_level", *rollup_cols, "bookings", "revenue", "mean_total"
    )


def compute_provider_route_share(
    bookings: DataFrame, providers: DataFrame
) -> DataFrame:
    """Compute each provider's booking share and rank per route, with its state (active, inactive or unknown)."""
    grouped_bookings = (
        filter_valid_routes(bookings)
        .filter("provider_id IS NOT NULL")
        .groupBy(*ROUTE_KEY, "provider_id")
    )
    provider_states = providers.groupBy("provider_id").agg(
        expr("if(bool_or(is_active = 1), 'active', 'inactive') AS state")
    )
    route_window = Window.partitionBy(*ROUTE_KEY)
    return (
        grouped_bookings.agg(count("*").alias("bookings"))
        .join(provider_states, "provider_id", "left")
        .select(
            *ROUTE_KEY,
            "provider_id",
            "bookings",
            (col("bookings") / F.sum("bookings").over(route_window)).alias("share"),
            rank()
            .over(route_window.orderBy(desc("bookings")))
            .cast("bigint")
            .alias("provider_rank"),
            coalesce("state", lit("unknown")).alias("provider_state"),
        )
    )


def compute_price_gap(searches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Summarise the ratio of the price paid per seat to the search's cheapest quoted fare, per provider.

    Infants do not occupy a seat. Only bookings in the same currency as the quote are compared.
    """
    seats_expr = (
        "zeroifnull(double(passenger_adult)) + zeroifnull(passenger_child) AS seats"
    )
    quoted_fares = searches.filter(is_valid_price("cheapest_price")).selectExpr(
        "request_id", "price_currency", "cheapest_price", seats_expr
    )
    booking_totals = bookings.filter(is_valid_price("total")).select(
        "request_id", "provider_id", "currency", "total"
    )
    ratios = (
        lookup(booking_totals, quoted_fares, ["request_id"], "inner")
        .filter("currency = price_currency AND seats > 0")
        .selectExpr("provider_id", "total / (seats * cheapest_price) AS ratio")
    )
    percentiles = {"median_ratio": 50, "p90_ratio": 90}
    ratio_stats = exact_quantiles(
        ratios,
        ["provider_id"],
        "ratio",
        percentiles,
        {"bookings": count("*"), "sum": F.sum("ratio")},
    )
    return ratio_stats.selectExpr(
        "provider_id", "bookings", "sum / bookings AS mean_ratio", *percentiles
    )


def compute_country_flows(mart: DataFrame) -> DataFrame:
    """Count trips and passengers per country pair and departure month, deduplicating bookings repeated in the mart."""
    group_cols = ["departure_month", "origin_country_code", "destination_country_code"]
    passenger_count = sum(
        greatest(f"passenger_{passenger_type}", lit(0)).cast("decimal(20)")
        for passenger_type in ("adult", "child", "infant")
    )
    trips = mart.withColumn("departure_month", month_start("departure_date")).select(
        *group_cols, "booking_id", "direction_type", passenger_count.alias("party")
    )
    return (
        trips.distinct()
        .groupBy(*group_cols)
        .agg(
            count("*").alias("bookings"),
            count_if(col("direction_type") == "roundtrip").alias("roundtrips"),
            F.sum("party").try_cast("bigint").alias("passengers"),
        )
    )
