"""Reports on fares quoted in search results. Currencies are never mixed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from farehouse.analytics.selections import FARE_GROUP_KEY, ROUTE_KEY, quotes
from farehouse.functions.temporal import month_start
from farehouse.operators.joins import lookup
from farehouse.operators.paths import shortest_paths
from farehouse.operators.quantiles import exact_quantiles
from farehouse.operators.reuse import materialise_if_needed


def build_fare_calendar(searches: DataFrame) -> DataFrame:
    """Return the lowest, highest and latest fare per route and departure date. Timestamp ties use the lowest fare."""
    latest_then_lowest = struct("created_at", -col("cheapest_price"))
    return (
        quotes(searches)
        .groupBy(
            *ROUTE_KEY, "departure_date", "direction_type_expected", "price_currency"
        )
        .agg(
            count("*").alias("quotes"),
            F.min("cheapest_price").alias("lowest_price"),
            F.max("cheapest_price").alias("highest_price"),
            max_by("cheapest_price", latest_then_lowest).alias("latest_price"),
            F.max("created_at").alias("latest_at"),
        )
    )


def find_fare_outliers(
    searches: DataFrame, factor: float = 4, min_quotes: int = 5
) -> DataFrame:
    """Return fares more than ``factor`` times above or below the median for their route, direction and currency."""
    fares = materialise_if_needed(
        quotes(searches).select("request_id", *FARE_GROUP_KEY, "cheapest_price")
    )
    group_stats = exact_quantiles(
        fares,
        FARE_GROUP_KEY,
        "cheapest_price",
        {"median_price": 50},
        {"group_quotes": count("*")},
    )
    price = col("cheapest_price")
    median = col("median_price")
    outlier_side = when(price > factor * median, "high").when(
        median > factor * price, "low"
    )
    return (
        lookup(
            fares,
            group_stats.filter(col("group_quotes") >= min_quotes),
            FARE_GROUP_KEY,
            "inner",
        )
        .select(
            *fares.columns, "median_price", "group_quotes", outlier_side.alias("side")
        )
        .filter("side IS NOT NULL")
    )


def find_cheapest_connections(searches: DataFrame) -> DataFrame:
    """Compare each route's monthly median one-way fare with the cheapest path, using those medians as edge costs."""
    graph_keys = ["price_currency", "departure_month"]
    one_way_quotes = quotes(searches).filter("direction_type_expected = 'oneway'")
    monthly_quotes = one_way_quotes.withColumn(
        "departure_month", month_start("departure_date")
    )
    edges = exact_quantiles(
        monthly_quotes, [*graph_keys, *ROUTE_KEY], "cheapest_price", {"cost": 50}
    )
    paths = shortest_paths(
        edges.toDF(*graph_keys, "source", "target", "cost"), graph_keys
    )
    return paths.toDF(
        *graph_keys, *ROUTE_KEY, "direct_price", "best_price", "best_path"
    )
