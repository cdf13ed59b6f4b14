"""Search demand reports by route, airport and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    from_utc_timestamp,
    hour,
    to_date,
    unix_date,
    zeroifnull,
)

from farehouse.analytics.selections import (
    ROUTE_KEY,
    filter_valid_routes,
    with_booking_counts,
)
from farehouse.operators.cooccurrence import top_similar_items
from farehouse.operators.pagerank import pagerank
from farehouse.operators.versions import top_n_per_key

BASELINE_DAYS = 28


def get_top_routes(searches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each market's top routes, ranked by distinct sessions so repeated searches do not inflate demand."""
    route_counts = (
        filter_valid_routes(searches)
        .filter("market != ''")
        .groupBy("market", *ROUTE_KEY)
        .agg(
            count_distinct("session_id").alias("sessions"), count("*").alias("searches")
        )
    )
    ranked = top_n_per_key(
        route_counts,
        ["market"],
        [desc("sessions"), desc("searches"), *ROUTE_KEY],
        top_n,
        "route_rank",
    )
    return ranked.select("market", "route_rank", *ROUTE_KEY, "sessions", "searches")


def compute_route_trend(
    searches: DataFrame, min_searches: int = 5, min_spike_ratio: int = 3
) -> DataFrame:
    """Compare daily searches per route with the mean of the preceding four weeks and flag spikes."""
    daily_counts = (
        filter_valid_routes(searches)
        .filter("created_at IS NOT NULL")
        .groupBy(*ROUTE_KEY, to_date("created_at").alias("search_date"))
        .agg(count("*").alias("searches"))
    )
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("day_number")
    trailing_sum = zeroifnull(
        F.sum("searches").over(route_window.rangeBetween(-BASELINE_DAYS, -1))
    )
    rolling_counts = daily_counts.withColumn(
        "day_number", unix_date("search_date")
    ).withColumns(
        {
            "searches_7d": F.sum("searches").over(route_window.rangeBetween(-6, 0)),
            "earlier": trailing_sum,
        }
    )
    current_count = col("searches")
    baseline_total = col("earlier")
    is_spike = (current_count >= min_searches) & (
        current_count * BASELINE_DAYS >= min_spike_ratio * baseline_total
    )
    return rolling_counts.select(
        *daily_counts.columns,
        "searches_7d",
        (baseline_total / BASELINE_DAYS).alias("baseline"),
        is_spike.alias("is_spike"),
    )


def compute_local_hour_demand(
    searches: DataFrame, bookings: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count searches and booked searches by local weekday and hour at the origin (null if its time zone is unknown)."""
    with_timezone = with_booking_counts(
        searches.filter("created_at IS NOT NULL"), bookings
    ).join(_get_airport_timezones(airports), "origin", "left")
    local_time = from_utc_timestamp("created_at", col("zone"))
    weekday = (F.weekday(local_time) + 1).cast("bigint").alias("local_weekday")
    hourly_groups = with_timezone.groupBy(
        weekday, hour(local_time).cast("bigint").alias("local_hour")
    )
    return hourly_groups.agg(
        count("*").alias("searches"), count_if("booked").alias("booked_searches")
    )


def _get_airport_timezones(airports: DataFrame) -> DataFrame:
    """Return one valid time zone per airport code. Zone ids are validated first because Spark fails on unknown ones."""
    # Java also accepts offsets, abbreviations and its own SystemV names, none of which are IANA regions.
    region_zones = airports.filter(
        "timezone = 'UTC' OR (timezone LIKE '%/%' AND timezone NOT LIKE 'SystemV/%')"
    )
    valid_zones = region_zones.filter(
        "try_reflect('java.time.ZoneId', 'of', timezone) IS NOT NULL"
    )
    return valid_zones.groupBy(col("airport_code").alias("origin")).agg(
        F.min("timezone").alias("zone")
    )


def compute_destination_affinity(searches: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most similar destinations for each destination, based on session co-occurrence."""
    valid_searches = searches.filter("session_id IS NOT NULL AND destination != ''")
    similar_destinations = top_similar_items(
        valid_searches.selectExpr("session_id AS basket", "destination AS item"), top_n
    )
    return similar_destinations.toDF(
        "destination",
        "affinity_rank",
        "other_destination",
        "shared_sessions",
        "similarity",
    )


def compute_airport_pagerank(searches: DataFrame) -> DataFrame:
    """Compute each airport's PageRank in the route graph, with edges weighted by search count."""
    edges = (
        filter_valid_routes(searches)
        .groupBy(*ROUTE_KEY)
        .count()
        .toDF("source", "target", "weight")
    )
    return pagerank(edges).toDF("airport_code", "searches_out", "searches_in", "score")
