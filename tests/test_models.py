"""Test the models on held-out data and on synthetic data with known ground truth."""

from __future__ import annotations

import math
from datetime import date, timedelta, timezone

import numpy as np
import pandas as pd
import pytest

from farehouse.models import forecast, propensity, queries, recommendations
from farehouse.operators.reuse import materialise
from tests.rows import DAY, at, booking, search, write_folder
from tests.support import assert_same, data_folder, expected, table, to_sorted_tuples

CUTOFF = "2026-04-01"
FROM_AFTER_CUTOFF = (
    f"FROM result WHERE request_id IS NOT NULL AND created_at >= '{CUTOFF}'"
)


@pytest.fixture(scope="module")
def large_folder() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="module")
def searches(large_folder) -> pd.DataFrame:
    return expected(
        large_folder, "search_clean", "FROM result WHERE created_at IS NOT NULL"
    ).to_pandas()


def test_booking_propensity_meets_auc_and_calibration_thresholds(spark, large_folder):
    scored = queries.booking_propensity(spark, large_folder).toArrow().to_pandas()
    positives = scored.booked.sum()
    negatives = (~scored.booked).sum()
    u_statistic = (
        scored.probability.rank()[scored.booked].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.75
    assert scored.probability.mean() == pytest.approx(scored.booked.mean(), rel=0.1)


def test_booking_propensity_scores_and_labels_every_holdout_search(spark, folder):
    scored = queries.booking_propensity(spark, folder).toArrow()
    holdout_sql = f"SELECT request_id, times_booked > 0 AS booked {FROM_AFTER_CUTOFF}"
    assert_same(
        scored.drop_columns("probability"),
        expected(folder, "search_outcomes", holdout_sql),
    )
    assert all(0 < probability < 1 for probability in scored["probability"].to_pylist())


def test_fare_estimate_outperforms_median_baseline(spark, large_folder):
    quotes = expected(
        large_folder, "fare_quotes", "FROM result WHERE request_id IS NOT NULL"
    ).to_pandas()
    group_keys = ["price_currency", "direction_type_expected"]
    medians = (
        quotes[quotes.created_at < CUTOFF]
        .groupby(group_keys)
        .cheapest_price.median()
        .rename("baseline")
    )
    estimates = (
        queries.fare_estimate(spark, large_folder)
        .select("request_id", "estimated_price")
        .toArrow()
        .to_pandas()
    )
    holdout = quotes.merge(estimates).join(medians, on=group_keys)
    error, baseline_error = (
        (holdout[name] / holdout.cheapest_price - 1).abs().median()
        for name in ("estimated_price", "baseline")
    )
    assert error <= 0.5 * baseline_error


def test_fare_estimate_is_positive_and_finite_for_every_holdout_quote(spark, folder):
    estimates = queries.fare_estimate(spark, folder).toArrow()
    holdout_sql = (
        f"SELECT request_id, price_currency, cheapest_price {FROM_AFTER_CUTOFF}"
    )
    assert_same(
        estimates.drop_columns("estimated_price"),
        expected(folder, "fare_quotes", holdout_sql),
    )
    assert all(
        0 < price < math.inf for price in estimates["estimated_price"].to_pylist()
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_folder, searches):
    start = date(2026, 4, 17)
    valid_searches = searches[searches.origin.fillna("") != ""]
    counts = (
        valid_searches.groupby(["origin", valid_searches.created_at.dt.date])
        .size()
        .to_dict()
    )
    rows = to_sorted_tuples(queries.demand_forecast(spark, large_folder))
    origins = sorted({origin for origin, day in counts if day < start})
    days = [start + timedelta(offset) for offset in range(14)]
    assert sorted(row[:3] for row in rows) == [
        (origin, day, counts.get((origin, day), 0))
        for origin in origins
        for day in days
    ]
    last_week = {
        day: start - timedelta(7 - offset % 7) for offset, day in enumerate(days)
    }
    squared_error = sum((actual - predicted) ** 2 for _, _, actual, predicted in rows)
    assert squared_error <= 0.8 * sum(
        (actual - counts.get((origin, last_week[day]), 0)) ** 2
        for origin, day, actual, _ in rows
    )
    assert min(predicted for *_, predicted in rows) >= 0


def test_forecast_learns_zero_demand_weekday_despite_outlier_timestamps(spark):
    rng = np.random.default_rng(3)
    start = date(2026, 4, 17)
    days = [start + timedelta(offset) for offset in range(-105, 14)]
    counts = {
        (origin, day): 0 if day.weekday() == 6 else int(rng.poisson(mean))
        for origin, mean in [("AAA", 500), ("BBB", 200), ("CCC", 60), ("DDD", 5)]
        for day in days
    }
    daily_counts = [(*key, count) for key, count in counts.items()] + [
        ("AAA", date(1970, 1, 1), 3000)
    ]
    searches_df = table(
        spark, "origin STRING, day DATE, searches INT", daily_counts
    ).selectExpr(
        "origin", "explode(array_repeat(timestamp(day), searches)) AS created_at"
    )
    rows = to_sorted_tuples(forecast.forecast_demand(searches_df, start))
    assert {predicted for _, day, _, predicted in rows if day.weekday() == 6} == {0}
    last_week = {day: start - timedelta(7 - (day - start).days % 7) for day in days}
    baseline_error = sum(
        (actual - counts[origin, last_week[day]]) ** 2
        for origin, day, actual, _ in rows
    )
    assert (
        sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
        <= 0.9 * baseline_error
    )


def test_price_sensitivity_counts_every_quote(spark, folder):
    counts = queries.price_sensitivity(spark, folder).select("market", "quotes")
    assert_same(
        counts,
        expected(
            folder,
            "fare_quotes",
            "SELECT market, count(*) AS quotes FROM result GROUP BY ALL",
        ),
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_form_compact_clusters(spark, size):
    users = queries.traveller_segments(spark, data_folder(size)).toArrow().to_pandas()
    features = users.filter(like="_share")
    centroids = features.groupby(users.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(users)), users.segment]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert (
        assigned_distances.sum()
        <= 0.5 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_segments_treat_null_features_as_false_and_separate_four_distinct_users(
    spark, tmp_path
):
    rows = [
        search("1", user_id="a", passenger_types=None),
        search("2", user_id="b", passenger_types={"adult": 2, "child": 1}),
        search("3", user_id="b", passenger_types={"adult": 2}),
        search("4", user_id="c", departure_date="2026-03-11"),
        search(
            "5",
            user_id="d",
            departure_date="2026-03-12",
            return_date="2026-04-01",
            direction_type="roundtrip",
        ),
    ]
    users = to_sorted_tuples(
        queries.traveller_segments(spark, write_folder(tmp_path, flight_searches=rows))
    )
    assert [user[:5] for user in users] == [
        ("a", 0, 0, 0, 0),
        ("b", 0, 1, 0.5, 0),
        ("c", 0, 0, 0, 1),
        ("d", 1, 0, 0, 0),
    ]
    assert {user[5] for user in users} == {0, 1, 2, 3}


def test_recommendations_are_unseen_and_outperform_popularity_baseline(
    spark, large_folder, searches
):
    valid = searches[searches.user_id.notna() & (searches.destination.fillna("") != "")]
    train, holdout = (
        split.groupby("user_id").destination.agg(set)
        for _, split in valid.groupby(valid.created_at >= CUTOFF)
    )
    popular = list(
        train.explode()
        .value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = {
        user: [code for code in popular if code not in seen][:5]
        for user, seen in train.items()
    }
    actual = to_sorted_tuples(queries.destination_recommendations(spark, large_folder))
    assert sorted(row[:2] for row in actual) == [
        (user, rank + 1)
        for user, codes in baseline.items()
        for rank in range(len(codes))
    ]
    assert len(
        {(user, code) for user, _, code in actual if code not in train[user]}
    ) == len(actual)
    hits = sum(code in holdout.get(user, ()) for user, _, code in actual)
    assert hits >= 1.25 * sum(
        code in holdout.get(user, ())
        for user, codes in baseline.items()
        for code in codes
    )


def test_recommendations_fall_back_to_popular_destinations(spark, either_size):
    history = [("all", code) for code in "ABC"] + [
        ("one", "A"),
        ("two", "A"),
        ("two", "B"),
        ("apart", "Z"),
    ]
    actual = recommendations.recommend_destinations(
        table(spark, "user_id STRING, destination STRING", history)
    ).toArrow()
    rankings = [
        "".join(
            code for user_id, _, code in to_sorted_tuples(actual) if user_id == user
        )
        for user in ("all", "one", "apart")
    ]
    assert rankings == ["Z", "BCZ", "ABC"]


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (queries.booking_propensity, "booked"),
        (queries.fare_estimate, "cheapest_price"),
        (queries.demand_forecast, "actual_searches"),
        (queries.destination_recommendations, "nothing"),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, tmp_path, query, outcome
):
    train = [
        search(
            f"R{n}",
            -(n + 1) * DAY,
            50.0 + n,
            user_id=f"U{n % 4}",
            destination=f"D{n % 7}",
        )
        for n in range(12)
    ]
    cutoff = (
        at(0).date()
        if query is queries.demand_forecast
        else at(0).replace(tzinfo=timezone.utc)
    )

    def predict(name: str, holdout_searches: list, holdout_bookings: list):
        folder = write_folder(
            tmp_path / name,
            flight_searches=train + holdout_searches,
            flight_bookings=[booking(), *holdout_bookings],
        )
        return query(spark, folder, cutoff).drop(outcome).toArrow()

    baseline = predict("quiet", [search("later", 0, 10.0)], [])
    perturbed = predict(
        "busy",
        [search("later", 0, 9000.0), search(None, DAY, destination="NEW")],
        [booking("B2", request_id="later")],
    )
    assert baseline.num_rows
    assert_same(perturbed, baseline)


def test_price_elasticity_recovers_true_effect_despite_lead_time_confounding(spark):
    rng, count = np.random.default_rng(2), 120_000
    is_late = rng.random(count) < 0.4
    route = rng.integers(20, size=count)
    is_elastic = rng.random(count) < 0.5
    log_premium = rng.normal(0, 0.15, count)
    booking_rate = (
        np.where(is_late, 0.25, 0.05)
        * (1 + route / 20)
        * np.exp(np.where(is_elastic, -1.5, 0) * log_premium)
    )
    quotes = pd.DataFrame(
        {
            "market": np.where(is_elastic, "thrifty", "carefree"),
            "destination": route.astype(str),
            "lead": np.where(is_late, 1, 60),
            "cheapest_price": 100 * np.exp(0.6 * is_late + route / 10 + log_premium),
            "booked": rng.random(count) < booking_rate,
        }
    )
    assert quotes.cheapest_price.corr(quotes.booked) > 0
    quotes_df = spark.createDataFrame(quotes).selectExpr(
        "*",
        *[
            f"'same' AS {name}"
            for name in ("origin", "direction_type_expected", "price_currency")
        ],
        *[f"'same' AS {name}" for name in ("environment", "user_id")],
        *[
            f"1 AS {name}"
            for name in ("passenger_adult", "passenger_child", "flight_count")
        ],
        "timestamp'2026-01-01' AS created_at",
        "date'2026-01-01' + int(lead) AS departure_date",
    )
    elasticity_df = propensity.estimate_price_elasticity(materialise(quotes_df))
    assert dict(
        to_sorted_tuples(elasticity_df.select("market", "elasticity"))
    ) == pytest.approx({"thrifty": -1.5, "carefree": 0}, abs=0.2)
    assert dict(to_sorted_tuples(elasticity_df.select("market", "is_significant"))) == {
        "thrifty": True,
        "carefree": False,
    }
