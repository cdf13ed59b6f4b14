"""Segment users by search behaviour."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    expr,
    lit,
)

from farehouse.analytics.selections import filter_signed_in_searches, lead_days
from farehouse.operators.reuse import materialise
from farehouse.session import run_concurrently

SHORT_NOTICE_DAYS = 14


def compute_user_features(searches: DataFrame) -> DataFrame:
    """Compute each user's share of searches for round trips, with companions, with children and at short notice."""
    conditions = {
        "roundtrip_share": col("direction_type_expected") == "roundtrip",
        "companion_share": col("passenger_adult") > 1,
        "child_share": col("passenger_child") > 0,
        "short_notice_share": lead_days() <= SHORT_NOTICE_DAYS,
    }
    shares = [
        (count_if(condition) / count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    return filter_signed_in_searches(searches).groupBy("user_id").agg(*shares)


def segment_travellers(
    searches: DataFrame, num_segments: int = 4, num_restarts: int = 4
) -> DataFrame:
    """Return each user's features and ``segment``, using the lowest-cost of several k-means runs.

    Users with identical features are clustered as one weighted point. Segments are numbered in
    centroid sort order, which keeps the labels largely stable across runs.
    """
    user_features = materialise(compute_user_features(searches))
    if user_features.isEmpty():
        return user_features.withColumn("segment", lit(0).cast("bigint"))
    feature_cols = user_features.columns[1:]
    points = materialise(user_features.groupBy(*feature_cols).count()).withColumn(
        "features", array_to_vector(array(*feature_cols))
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, weightCol="count", maxIter=100, tol=1e-3)
        for seed in range(num_restarts)
    ]
    models = run_concurrently(
        user_features.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    distances = array(
        *[
            expr(
                " + ".join(
                    f"pow({column} - {value!r}d, 2)"
                    for column, value in zip(feature_cols, centroid)
                )
            )
            for centroid in sorted(
                centroid.tolist() for centroid in best_model.clusterCenters()
            )
        ]
    )
    return user_features.withColumn(
        "segment", array_position(distances, array_min(distances)) - 1
    )
