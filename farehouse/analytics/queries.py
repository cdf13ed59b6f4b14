"""Entry points that run business reports on the delivery in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics import (
    accounts,
    conversion,
    demand,
    fares,
    journeys,
    sales,
    sketches,
)
from farehouse.plans.facts import SEARCHES
from farehouse.plans.staging import Staging

SKEW_PRONE_COLUMNS = ("user_id", "session_id", "request_id", "origin", "destination")


def route_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute look-to-book conversion per route and direction."""
    staging = Staging.from_folder(spark, data_dir)
    return conversion.compute_route_conversion(staging.searches, staging.bookings)


def market_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session funnel (search, results, booking) per day, market and channel."""
    staging = Staging.from_folder(spark, data_dir)
    return conversion.compute_daily_funnel(staging.searches, staging.bookings)


def advance_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median fare and conversion rate by weeks before departure."""
    staging = Staging.from_folder(spark, data_dir)
    return conversion.compute_lead_time_conversion(staging.searches, staging.bookings)


def time_to_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise search-to-booking time per channel."""
    staging = Staging.from_folder(spark, data_dir)
    return conversion.compute_time_to_book(staging.searches, staging.bookings)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each weekly cohort who return to search and to book."""
    staging = Staging.from_folder(spark, data_dir)
    return conversion.compute_cohort_retention(staging.searches, staging.bookings)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booking revenue by currency, month, market and provider, with subtotals."""
    staging = Staging.from_folder(spark, data_dir)
    return sales.compute_revenue_rollup(staging.searches, staging.bookings)


def provider_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the providers on each route by booking count."""
    staging = Staging.from_folder(spark, data_dir)
    return sales.compute_provider_route_share(staging.bookings, staging.providers)


def price_gap_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price paid per seat with the cheapest quoted fare, per provider."""
    staging = Staging.from_folder(spark, data_dir)
    return sales.compute_price_gap(staging.searches, staging.bookings)


def country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booked trips and passengers per country pair and departure month."""
    return sales.compute_country_flows(Staging.from_folder(spark, data_dir).mart)


def fare_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the low-fare calendar for every route."""
    return fares.build_fare_calendar(Staging.from_folder(spark, data_dir).searches)


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fares that pass cleaning but are outliers relative to their route's median."""
    return fares.find_fare_outliers(Staging.from_folder(spark, data_dir).searches)


def cheapest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's direct fare with the cheapest combination of one-way tickets."""
    return fares.find_cheapest_connections(
        Staging.from_folder(spark, data_dir).searches
    )


def top_routes_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's top ten routes by session count."""
    return demand.get_top_routes(Staging.from_folder(spark, data_dir).searches)


def route_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily searches per route with the mean of the preceding four weeks."""
    return demand.compute_route_trend(Staging.from_folder(spark, data_dir).searches)


def local_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and booked searches by local weekday and hour at the origin airport."""
    staging = Staging.from_folder(spark, data_dir)
    return demand.compute_local_hour_demand(
        staging.searches, staging.bookings, staging.airports
    )


def destination_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar destinations for each destination, based on session co-occurrence."""
    return demand.compute_destination_affinity(
        Staging.from_folder(spark, data_dir).searches
    )


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by PageRank in the graph of searched routes."""
    return demand.compute_airport_pagerank(
        Staging.from_folder(spark, data_dir).searches
    )


def booking_search_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the likely originating search for each booking that has none in the mart."""
    staging = Staging.from_folder(spark, data_dir)
    return journeys.match_orphan_bookings(staging.searches, staging.bookings)


def booking_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each booking to its first- and last-touch channels using a seven-day lookback."""
    staging = Staging.from_folder(spark, data_dir)
    return journeys.attribute_bookings(staging.searches, staging.bookings)


def abandoned_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that signed-in users searched for but did not book."""
    staging = Staging.from_folder(spark, data_dir)
    return journeys.find_abandoned_trips(staging.searches, staging.bookings)


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that the same user booked again under a different booking id within 24 hours."""
    staging = Staging.from_folder(spark, data_dir)
    return journeys.find_double_bookings(staging.searches, staging.bookings)


def search_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's peak search count in a ten-minute sliding window."""
    return accounts.detect_search_bursts(Staging.from_folder(spark, data_dir).searches)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into households and agencies based on shared sessions."""
    return accounts.find_identity_clusters(
        Staging.from_folder(spark, data_dir).searches
    )


def approx_unique_searchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1-, 7- and 28-day active users per market."""
    return sketches.active_users(Staging.from_folder(spark, data_dir).searches)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly user overlap for each pair of channels."""
    return sketches.estimate_audience_overlap(
        Staging.from_folder(spark, data_dir).searches
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile fares for every route."""
    return sketches.estimate_fare_quantiles(
        Staging.from_folder(spark, data_dir).searches
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among the accounts, sessions, request ids and airports in the raw searches."""
    return sketches.find_heavy_hitters(
        Staging.from_folder(spark, data_dir).typed(SEARCHES), SKEW_PRONE_COLUMNS
    )
