"""Estimate the cheapest fare for an itinerary when no live price is available."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    weekday,
    zeroifnull,
)

from farehouse.functions.numeric import clamp
from farehouse.models.features import lead_band
from farehouse.operators.reuse import materialise

INPUT_COLUMNS = (
    "origin",
    "destination",
    "departure_date",
    "direction_type_expected",
    "price_currency",
    "created_at",
)


class Factor(NamedTuple):
    """A categorical factor with one effect per value. An effect based on ``half_belief`` quotes is shrunk by half."""

    name: str
    columns: tuple[str, ...]
    half_belief: float


_CURRENCY_DIRECTION = Factor(
    "_unit", ("price_currency", "direction_type_expected"), 0.0
)
_TIMING = Factor("_timing", ("_lead_band", "_weekday"), 2.0)
_AIRPORT_PAIR = Factor("_airport_pair", ("_one_end", "_other_end"), 0.1)
# The factor to update and the residual clipping threshold for each pass. Currencies and routes are
# correlated, so both are updated twice to separate their effects.
_PASSES = (
    (_CURRENCY_DIRECTION, 10.0),
    (_AIRPORT_PAIR, 1.5),
    (_TIMING, 1.0),
    (_CURRENCY_DIRECTION, 0.5),
    (_AIRPORT_PAIR, 0.5),
)


@dataclass(frozen=True)
class FareModel:
    """Additive model of log fare: an intercept plus effects for currency and direction, timing, and airport pair.

    Each backfitting pass updates the effects of one factor by the mean residual. Residuals are
    clipped as in Huber's estimator, so fares that are off by a factor of 100 have little
    influence. Values not seen in training get a zero effect.
    """

    level: float
    effects: dict[Factor, DataFrame]

    @classmethod
    def fit(cls, quotes: DataFrame) -> FareModel:
        """Fit the model on quotes. They are scanned several times, so pass a stored or materialised table."""
        model = cls(quotes.agg(avg(log("cheapest_price"))).first()[0] or 0.0, {})
        for factor, clip_threshold in _PASSES:
            current_effect = (
                zeroifnull(F.max(factor.name)) if factor in model.effects else lit(0.0)
            )
            mean_residual = avg(
                clamp(
                    log("cheapest_price") - col("_explained"),
                    -clip_threshold,
                    clip_threshold,
                )
            )
            shrinkage_weight = count("*") / (count("*") + factor.half_belief)
            effect = (shrinkage_weight * (current_effect + mean_residual)).alias(
                factor.name
            )
            effect_df = materialise(
                model._explain(quotes).groupBy(*factor.columns).agg(effect)
            )
            model = cls(model.level, model.effects | {factor: effect_df})
        return model

    def estimate(self, itineraries: DataFrame) -> DataFrame:
        """Add a finite, positive ``estimated_price`` in each row's ``price_currency``."""
        price = exp(clamp(col("_explained"), -700, 700))
        return self._explain(itineraries).select(
            *itineraries.columns, price.alias("estimated_price")
        )

    def _explain(self, itineraries: DataFrame) -> DataFrame:
        """Add the predicted log fare as ``_explained``.

        The effect tables are materialised, so Spark broadcasts them if small enough and otherwise splits skewed joins.
        """
        df = _with_factors(itineraries)
        for factor, effect_df in self.effects.items():
            df = df.join(effect_df, list(factor.columns), "left")
        return df.withColumn(
            "_explained",
            sum((zeroifnull(name) for name, *_ in self.effects), lit(self.level)),
        )


def _with_factors(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_lead_band": lead_band(),
            "_weekday": weekday("departure_date"),
            "_one_end": least("origin", "destination"),
            "_other_end": greatest("origin", "destination"),
        }
    )
