"""Forecast daily search volume per origin airport."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    get,
    lit,
    pmod,
    posexplode,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from farehouse.operators.reuse import materialise

HALF_LIFE_DAYS = 56
# The training window skips this share of the earliest searches, so that old outlier timestamps do not extend it.
OUTLIER_SHARE = 0.02
# At this many searches on a weekday, an airport's own weekly seasonality has the same weight as the network's.
SEASONALITY_PRIOR_SEARCHES = 300


def forecast_demand(
    searches: DataFrame, start: date, horizon_days: int = 14
) -> DataFrame:
    """Return forecast and actual searches per origin for ``horizon_days`` days from ``start``.

    The model is trained on data before ``start``, and days without searches count as 0. Most airports
    have too few searches to estimate trend or weekly seasonality, so both are fitted on the whole network.
    The network forecast is allocated by each airport's recent share, which may vary by weekday for busy airports.
    """
    valid_searches = searches.filter("created_at IS NOT NULL AND origin != ''")
    day_offset = datediff(to_date("created_at"), lit(start)).alias("day")
    daily_counts = materialise(
        valid_searches.groupBy("origin", day_offset).agg(count("*").alias("searches"))
    )
    history = daily_counts.filter("day < 0")
    # Collects only one row per calendar day.
    observed_days, totals = (
        np.array(sorted(history.groupBy("day").sum("searches").collect()), dtype=int)
        .reshape(-1, 2)
        .T
    )
    network_by_weekday = np.bincount(
        observed_days % 7, _recency_weights(observed_days) * totals, 7
    ).astype(float)

    weighted_searches = col("searches") * F.pow(0.5, -col("day") / HALF_LIFE_DAYS)
    weekday = pmod("day", lit(7))
    origin_by_weekday = array(
        *(
            F.sum(when(weekday == index, weighted_searches).otherwise(0))
            for index in range(7)
        )
    )
    baseline_share = zeroifnull(
        try_divide(F.sum(weighted_searches), lit(network_by_weekday.sum()))
    )
    network_total = get(lit(network_by_weekday.tolist()), weekday)
    weight = (
        col("usual_share")
        * network_total
        / (col("usual_share") * network_total + SEASONALITY_PRIOR_SEARCHES)
    )
    share = weight * zeroifnull(try_divide(get("own", weekday), network_total)) + (
        1 - weight
    ) * col("usual_share")
    return (
        history.groupBy("origin")
        .agg(origin_by_weekday.alias("own"), baseline_share.alias("usual_share"))
        .select(
            "*",
            posexplode(
                lit(
                    _forecast_network_totals(
                        observed_days, totals, horizon_days
                    ).tolist()
                )
            ).alias("day", "total"),
        )
        .join(daily_counts, ["origin", "day"], "left")
        .select(
            "origin",
            date_add(lit(start), "day").alias("forecast_date"),
            zeroifnull("searches").alias("actual_searches"),
            (col("total") * share).alias("forecast_searches"),
        )
    )


def _recency_weights(day_offsets: np.ndarray) -> np.ndarray:
    return 0.5 ** (-day_offsets / HALF_LIFE_DAYS)


def _forecast_network_totals(
    observed_days: np.ndarray, totals: np.ndarray, horizon_days: int
) -> np.ndarray:
    """Forecast daily totals by Poisson regression on time and weekday. A weekday with no searches gets a factor of 0."""
    cumulative_weight = np.cumsum(_recency_weights(observed_days) * totals)
    if not cumulative_weight.any():
        return np.zeros(horizon_days)
    train_days = np.arange(
        min(
            observed_days[
                np.searchsorted(
                    cumulative_weight, OUTLIER_SHARE * cumulative_weight[-1]
                )
            ],
            -7,
        ),
        0,
    )
    counts = np.zeros(len(train_days))
    counts[observed_days[observed_days >= train_days[0]]] = totals[
        observed_days >= train_days[0]
    ]
    weights = _recency_weights(train_days)
    forecast_days = np.arange(horizon_days)
    centre = np.average(train_days, weights=weights)
    time = (train_days - centre) / HALF_LIFE_DAYS
    slope = 0.0
    # L2 regularisation avoids fitting a spurious trend to only a few weeks of data.
    penalty = 0.3 * np.average(counts, weights=weights)
    for _ in range(20):
        exposure = weights * np.exp(slope * time)
        weekday_factors = np.bincount(train_days % 7, weights * counts) / np.bincount(
            train_days % 7, exposure
        )
        fitted = weekday_factors[train_days % 7] * exposure
        step = (time @ (weights * counts - fitted) - penalty * slope) / (
            time**2 @ fitted + penalty
        )
        slope = np.clip(slope + step, -0.5, 0.5)
    # Extrapolate the trend at most two half-lives beyond the weighted centre of the training window.
    return weekday_factors[forecast_days % 7] * np.exp(
        slope * np.minimum((forecast_days - centre) / HALF_LIFE_DAYS, 2)
    )
