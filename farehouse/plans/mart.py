"""The booking mart: every clean booking enriched with its search, provider, origin and destination.

All joins are left equi-joins, so unmatched bookings are kept. The provider and airport joins have
no hint: Spark broadcasts the dimension tables while they are within the broadcast threshold,
and falls back to a shuffle join with skew handling if they exceed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farehouse.operators.joins import lookup

KEY = "booking_id"

# Mart columns, in output order.
COLUMNS = """
    booking_id request_id provider_id provider_name provider_slug provider_is_active
    origin_airport_code origin_city origin_country_code origin_timezone
    destination_airport_code destination_city destination_country_code destination_timezone
    departure_date return_date direction_type direction_type_from_flag currency total
    market locale environment session_id user_id selected_currency
    search_price_currency search_cheapest_price search_flight_count
    passenger_adult passenger_child passenger_infant
    booking_created_at booking_updated_at search_created_at
""".split()

_SEARCH_CONTEXT = (
    "market",
    "locale",
    "environment",
    "session_id",
    "user_id",
    "selected_currency",
)
_SEARCH_PARTY = ("passenger_adult", "passenger_child", "passenger_infant")
_SEARCH_RESULT = ("price_currency", "cheapest_price", "flight_count", "created_at")


def join_search(
    bookings: DataFrame, searches: DataFrame, versions: DataFrame | None = None
) -> DataFrame:
    """Join each booking to its search. If ``bookings`` is not materialised, pass its source ``versions`` for sampling."""
    search_details = searches.select(
        "request_id",
        *_SEARCH_CONTEXT,
        *_SEARCH_PARTY,
        *[col(name).alias(f"search_{name}") for name in _SEARCH_RESULT],
    )
    return lookup(bookings, search_details, ["request_id"], sampled=versions)


def join_provider(bookings: DataFrame, providers: DataFrame) -> DataFrame:
    """Join the provider dimension, including inactive providers."""
    return bookings.join(
        providers.withColumnRenamed("is_active", "provider_is_active"),
        "provider_id",
        "left",
    )


def join_airport(bookings: DataFrame, airports: DataFrame, role: str) -> DataFrame:
    """Join the airport dimension on column ``role`` (origin or destination), prefixing its columns with that role."""
    join_key = f"{role}_airport_code"
    prefixed_airports = airports.toDF(*[f"{role}_{name}" for name in airports.columns])
    return bookings.withColumnRenamed(role, join_key).join(
        prefixed_airports, join_key, "left"
    )


def join_dimensions(
    bookings: DataFrame, providers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Join the provider, origin and destination. A duplicate provider ID or airport code fans out a booking."""
    return (
        join_provider(bookings, providers)
        .transform(join_airport, airports, "origin")
        .transform(join_airport, airports, "destination")
    )


def enrich(
    bookings: DataFrame,
    searches: DataFrame,
    providers: DataFrame,
    airports: DataFrame,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Build the mart from the four clean tables. See :func:`join_search` for ``versions``."""
    renamed_bookings = bookings.withColumnsRenamed(
        {"created_at": "booking_created_at", "updated_at": "booking_updated_at"}
    )
    return join_dimensions(
        join_search(renamed_bookings, searches, versions), providers, airports
    ).select(*COLUMNS)


def rejoin_dimensions(
    mart_df: DataFrame, providers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Rejoin mart rows to new dimension tables, first deduplicating any fan-out from the old ones."""
    airport_cols = [
        f"{role}_{name}"
        for role in ("origin", "destination")
        for name in ("city", "country_code", "timezone")
    ]
    bookings = mart_df.drop(
        "provider_name", "provider_slug", "provider_is_active", *airport_cols
    ).distinct()
    bookings = bookings.withColumnsRenamed(
        {"origin_airport_code": "origin", "destination_airport_code": "destination"}
    )
    return join_dimensions(bookings, providers, airports).select(*COLUMNS)
