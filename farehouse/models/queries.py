"""Run the models on the dataset in a folder. Predictive models train before a cutoff and predict from it onwards."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farehouse.analytics.selections import (
    filter_signed_in_searches,
    quotes,
    with_booking_counts,
)
from farehouse.models import fares, forecast, propensity, recommendations, segments
from farehouse.operators.reuse import materialise
from farehouse.plans.staging import Staging

CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)
FORECAST_START = date(2026, 4, 17)


def _stored(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return materialise(df.select(*dict.fromkeys(columns)))


def booking_propensity(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the booking probability and actual outcome of each search at or after ``cutoff``."""
    staging = Staging.from_folder(spark, folder)
    labelled_df = with_booking_counts(
        staging.searches.dropna(subset=["request_id", "created_at"]), staging.bookings
    )
    input_df = _stored(labelled_df, ["request_id", "booked", *propensity.INPUTS])
    model = propensity.BookingModel.fit(input_df.filter(col("created_at") < cutoff))
    return model.score(input_df.filter(col("created_at") >= cutoff)).select(
        "request_id", "booked", "probability"
    )


def fare_estimate(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the estimated and actual fare of each quote at or after ``cutoff``."""
    quotes_df = quotes(Staging.from_folder(spark, folder).searches).filter(
        "request_id IS NOT NULL"
    )
    input_df = _stored(
        quotes_df, ["request_id", "cheapest_price", *fares.INPUT_COLUMNS]
    )
    model = fares.FareModel.fit(input_df.filter(col("created_at") < cutoff))
    predictions = model.estimate(input_df.filter(col("created_at") >= cutoff))
    return predictions.select(
        "request_id", "price_currency", "cheapest_price", "estimated_price"
    )


def price_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price elasticity of bookings per market, controlling for other factors."""
    staging = Staging.from_folder(spark, folder)
    labelled_df = with_booking_counts(quotes(staging.searches), staging.bookings)
    return propensity.estimate_price_elasticity(
        _stored(
            labelled_df,
            [
                "market",
                "booked",
                "cheapest_price",
                *fares.INPUT_COLUMNS,
                *propensity.INPUTS,
            ],
        )
    )


def demand_forecast(
    spark: SparkSession, folder: str, start: date = FORECAST_START
) -> DataFrame:
    """Return two weeks of forecast and actual daily searches for each origin airport."""
    return forecast.forecast_demand(Staging.from_folder(spark, folder).searches, start)


def traveller_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into four segments by round trips, companions, children and short notice."""
    return segments.segment_travellers(Staging.from_folder(spark, folder).searches)


def destination_recommendations(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend five new destinations per user, based on what similar users searched."""
    searches = filter_signed_in_searches(Staging.from_folder(spark, folder).searches)
    return recommendations.recommend_destinations(
        searches.filter((col("destination") != "") & (col("created_at") < cutoff))
    )
