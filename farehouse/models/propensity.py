"""Booking propensity and price elasticity models."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    exp,
    expm1,
    expr,
    isnotnull,
    lit,
    log,
    map_from_arrays,
    sqrt,
    when,
)

from farehouse.analytics.selections import FARE_GROUP_KEY
from farehouse.functions.numeric import clamp
from farehouse.models.fares import FareModel
from farehouse.models.features import lead_band
from farehouse.operators.reuse import materialise
from farehouse.session import run_concurrently

INPUTS = (
    "environment",
    "user_id",
    "direction_type_expected",
    "passenger_adult",
    "passenger_child",
    "flight_count",
    "departure_date",
    "created_at",
)
# Minimum share of searches in which a feature must occur to get a weight. This bounds the model size.
MIN_FEATURE_SHARE = 0.001
# A fare this many times above or below its estimate is as likely to be a logging error as a real price.
OUTLIER_FACTOR = 4


def _build_features() -> list[Column]:
    """Build the categorical features of a search as strings such as ``adults=2``. Null is its own category."""
    features = {
        "channel": expr("lower(trim(environment))"),
        "signed_in": isnotnull("user_id"),
        "direction": col("direction_type_expected"),
        "adults": clamp(col("passenger_adult"), 0, 4),
        "children": expr("passenger_child > 0"),
        "found_flights": expr("flight_count > 0"),
        "lead_band": lead_band(),
    }
    return [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in features.items()
    ]


@dataclass(frozen=True)
class BookingModel:
    """A logistic regression on channel, passengers, search result and lead time.

    ``weights`` maps each feature to its log-odds contribution; rare or unseen features contribute 0.
    Searches with identical features are aggregated into weighted rows before fitting, so only the
    aggregation scans the full table and the cost per iteration does not grow with it.
    """

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, searches: DataFrame) -> BookingModel:
        """Fit on searches with a boolean ``booked`` label. The model is intercept-only unless both classes occur."""
        feature_cols = [
            feature.alias(f"trait_{index}")
            for index, feature in enumerate(_build_features())
        ]
        train_df = materialise(
            searches.groupBy(*feature_cols, expr("double(booked) AS label")).count()
        )
        train_df = train_df.select(
            array(*train_df.columns[: len(feature_cols)]).alias("traits"),
            "label",
            "count",
        )
        booked_count, total_count = train_df.selectExpr(
            "zeroifnull(sum(label * count))", "zeroifnull(sum(count))"
        ).first()
        if booked_count in (0, total_count):
            return cls(
                math.log((booked_count + 0.5) / (total_count - booked_count + 0.5)), {}
            )
        feature_counts = (
            train_df.selectExpr("explode(traits) AS trait", "count")
            .groupBy("trait")
            .sum("count")
        )
        frequent_features = feature_counts.filter(
            col("sum(count)") >= MIN_FEATURE_SHARE * total_count
        )
        vocabulary = sorted(row.trait for row in frequent_features.collect())
        encoder = CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="traits", outputCol="features"
        )
        # Regularisation weakens as the training set grows.
        model = LogisticRegression(
            weightCol="count", regParam=10 / total_count, tol=1e-4
        ).fit(encoder.transform(train_df))
        return cls(
            model.intercept,
            dict(zip(vocabulary, model.coefficients.toArray().tolist())),
        )

    def score(self, searches: DataFrame) -> DataFrame:
        """Add the ``probability`` that each search is booked."""
        log_odds = lit(self.intercept)
        if self.weights:
            weights = map_from_arrays(
                lit(list(self.weights)), lit(list(self.weights.values()))
            )
            log_odds += sum(
                coalesce(weights[feature], lit(0.0)) for feature in _build_features()
            )
        return searches.withColumn("probability", 1 / (1 + exp(-log_odds)))


def estimate_price_elasticity(quotes: DataFrame) -> DataFrame:
    """Estimate the elasticity of booking probability with respect to the quoted fare, per market.

    Takes stored or materialised quotes with a boolean ``booked``. Lead time is a confounder: higher
    fares appear to convert better because late searches are both more expensive and more urgent. To
    control for this, each fare is compared with the estimate for its timing, each booking with its
    price-independent propensity, and quotes are stratified by route, direction and currency.
    The estimate is the first Newton step of that conditional Poisson model (Peto's method).

    No quote is dropped, but its weight decreases smoothly with its distance from the
    estimated fare; ``doubtful_quotes`` counts the quotes with a weight below 0.5.

    ``change_at_10_percent`` is the relative change in bookings for a 10% fare increase. All
    estimates are null for a market in which no booked quote has a comparable quote.
    """
    fit_tasks = [partial(FareModel.fit, quotes), partial(BookingModel.fit, quotes)]
    fare_model, booking_model = run_concurrently(quotes.sparkSession, fit_tasks)
    log_price_ratio = log("cheapest_price") - log("estimated_price")
    scored_df = fare_model.estimate(booking_model.score(quotes)).withColumn(
        "premium", log_price_ratio
    )
    weighted_df = scored_df.withColumn(
        "trust", 1 / (1 + F.pow(col("premium") / math.log(OUTLIER_FACTOR), 8))
    )
    strata = weighted_df.groupBy("market", *FARE_GROUP_KEY).agg(
        expr("count(*) AS quotes"),
        expr("count_if(booked) AS booked_quotes"),
        expr("count_if(trust < 0.5) AS doubtful_quotes"),
        expr("sum(if(booked, trust, 0)) AS booked"),
        expr("sum(if(booked, trust * premium, 0)) AS paid"),
        expr(
            "try_divide(sum(trust * probability * premium), sum(trust * probability)) AS mean"
        ),
        expr(
            "try_divide(sum(trust * probability * premium * premium), sum(trust * probability)) AS mean_square"
        ),
    )
    count_cols = ["quotes", "booked_quotes", "doubtful_quotes"]
    market_stats = strata.groupBy("market").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        expr("sum(paid - booked * mean) AS excess"),
        expr("sum(booked * (mean_square - mean * mean)) AS information"),
    )
    fisher_information = when(col("information") > 1e-9, col("information"))
    elasticity = col("excess") / fisher_information
    standard_error = 1 / sqrt(fisher_information)
    return market_stats.select(
        "market",
        *count_cols,
        elasticity.alias("elasticity"),
        standard_error.alias("standard_error"),
        expm1(elasticity * math.log(1.1)).alias("change_at_10_percent"),
        (F.abs(elasticity) > 1.96 * standard_error).alias("is_significant"),
    )
