"""Referential integrity checks from bookings to searches, providers and airports, which the mart does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    split,
    struct,
    when,
    zeroifnull,
)

from farehouse.functions.text import concat_matching_names
from farehouse.operators.joins import lookup
from farehouse.plans.facts import REASON


def with_match_counts(
    bookings: DataFrame, providers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Add the number of dimension rows matching each booking's provider, origin and destination."""
    lookups = (
        ("provider_matches", "provider_id", providers.select("provider_id")),
        ("origin_matches", "origin", airports.select("airport_code")),
        ("destination_matches", "destination", airports.select("airport_code")),
    )
    for count_column, join_key, dimension_keys in lookups:
        match_counts = (
            dimension_keys.toDF(join_key)
            .groupBy(join_key)
            .agg(count("*").alias(count_column))
        )
        bookings = bookings.join(match_counts, join_key, "left").withColumn(
            count_column, zeroifnull(count_column)
        )
    return bookings


def link_integrity(
    bookings: DataFrame,
    latest_searches: DataFrame,
    next_delivery_searches: DataFrame,
    providers: DataFrame,
    airports: DataFrame,
) -> DataFrame:
    """Report each clean booking's dimension match counts and, if its search is absent from the mart, the reason.

    ``search_link`` is no_id, clean, rejected (the latest version is invalid), late (found only
    in ``next_delivery_searches``) or missing.
    """
    delivered_searches = latest_searches.select(
        "request_id",
        when(col(REASON).isNull(), "clean").otherwise("rejected").alias("state"),
    )
    search_states = delivered_searches.join(
        next_delivery_searches.select("request_id").distinct(), "request_id", "full"
    ).fillna("late", "state")
    joined_df = lookup(
        bookings.select(
            "booking_id", "request_id", "provider_id", "origin", "destination"
        ),
        search_states,
        ["request_id"],
    )
    link_status = when(col("request_id").isNull(), "no_id").otherwise(
        coalesce("state", lit("missing"))
    )
    return with_match_counts(joined_df, providers, airports).select(
        "booking_id",
        "request_id",
        link_status.alias("search_link"),
        "provider_matches",
        "origin_matches",
        "destination_matches",
    )


def search_mismatches(bookings: DataFrame, searches: DataFrame) -> DataFrame:
    """Return bookings that are inconsistent with their referenced search. A null on either side is not a mismatch."""
    itinerary_columns = ("origin", "destination", "departure_date", "return_date")
    booking_details = bookings.select(
        "booking_id", "request_id", *itinerary_columns, "currency", "created_at"
    )
    search_details = searches.select(
        "request_id",
        struct(
            *itinerary_columns, col("selected_currency").alias("currency"), "created_at"
        ).alias("search"),
    )
    mismatch_conditions = {
        name: col(name) != col(f"search.{name}")
        for name in (*itinerary_columns, "currency")
    }
    mismatch_conditions["booked_before_search"] = col("created_at") < col(
        "search.created_at"
    )
    return (
        lookup(booking_details, search_details, ["request_id"], "inner")
        .select(
            "booking_id",
            "request_id",
            concat_matching_names(mismatch_conditions).alias("faults"),
        )
        .filter("faults != ''")
        .withColumn("fault_count", size(split("faults", ",")).cast("bigint"))
    )


def find_orphan_keys(
    searches: DataFrame, bookings: DataFrame, providers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return orphan airport codes and provider ids in clean rows, with reference counts and first and last seen times."""

    def unpivot_keys(df: DataFrame, is_booking: bool, *key_exprs: str) -> DataFrame:
        stack_expr = (
            f"stack({len(key_exprs)}, {', '.join(key_exprs)}) AS (kind, key_value)"
        )
        return df.selectExpr(stack_expr, "created_at", f"{is_booking} AS is_booking")

    airport_exprs = ("'airport', origin", "'airport', destination")
    referenced_keys = (
        unpivot_keys(searches, False, *airport_exprs)
        .union(
            unpivot_keys(
                bookings, True, *airport_exprs, "'provider', string(provider_id)"
            )
        )
        .filter("key_value IS NOT NULL")
        .groupBy("kind", "key_value")
        .agg(
            count_if(~col("is_booking")).alias("searches"),
            count_if("is_booking").alias("bookings"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    dimension_keys = airports.selectExpr(
        "'airport' AS kind", "airport_code AS key_value"
    ).union(providers.selectExpr("'provider'", "string(provider_id)"))
    return referenced_keys.join(dimension_keys, ["kind", "key_value"], "left_anti")
