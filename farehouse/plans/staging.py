"""Staging and mart tables, derived lazily from a set of raw tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans import mart
from farehouse.plans.dimensions import clean_airports, clean_providers
from farehouse.plans.facts import BOOKINGS, SEARCHES, Fact
from farehouse.sources.delivery import Delivery

RawReader = Callable[[str], DataFrame]

_DATASET_CONVERTERS = {
    "booking": BOOKINGS.typed,
    "search": SEARCHES.typed,
    "provider": clean_providers,
    "airport_reference": clean_airports,
}


@dataclass(frozen=True)
class Staging:
    """Lazily built staging and mart tables. ``source`` maps a dataset name to its typed DataFrame."""

    source: Callable[[str], DataFrame]

    @classmethod
    def from_raw(cls, read_raw: RawReader) -> Staging:
        """Build staging from raw datasets, reading each on first access."""
        return cls(
            cache(lambda dataset: _DATASET_CONVERTERS[dataset](read_raw(dataset)))
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Staging:
        """Build staging from the first delivery in a data folder."""
        return cls.from_raw(Delivery.first(spark, folder).read)

    @classmethod
    def following(cls, spark: SparkSession, folder: str) -> Staging:
        """Build staging from only the next delivery in a data folder."""
        return cls.from_raw(Delivery.following(spark, folder).read)

    def with_facts(self, bookings: DataFrame, searches: DataFrame) -> Staging:
        """Return a copy with the given typed bookings and searches and the same dimensions."""
        facts = {BOOKINGS.name: bookings, SEARCHES.name: searches}
        return Staging(
            lambda dataset: facts[dataset] if dataset in facts else self.source(dataset)
        )

    def plus(self, incoming: Staging) -> Staging:
        """Union the facts of both deliveries, using the dimensions from ``incoming``."""
        return incoming.with_facts(
            *[
                self.typed(fact).unionByName(incoming.typed(fact))
                for fact in (BOOKINGS, SEARCHES)
            ]
        )

    def typed(self, fact: Fact) -> DataFrame:
        """Return all rows of a fact, cast to staging types and tagged with their first failed rule."""
        return self.source(fact.name)

    def judged(self, fact: Fact) -> DataFrame:
        """Return all rows of a fact with their ``reject_reason``."""
        return fact.judged(self.typed(fact))

    @cached_property
    def bookings(self) -> DataFrame:
        """The clean bookings."""
        return BOOKINGS.clean(self.typed(BOOKINGS))

    @cached_property
    def searches(self) -> DataFrame:
        """The clean searches."""
        return SEARCHES.clean(self.typed(SEARCHES))

    @property
    def providers(self) -> DataFrame:
        """The provider dimension."""
        return self.source("provider")

    @property
    def airports(self) -> DataFrame:
        """The airport dimension."""
        return self.source("airport_reference")

    @cached_property
    def mart(self) -> DataFrame:
        """The enriched bookings."""
        return mart.enrich(
            self.bookings,
            self.searches,
            self.providers,
            self.airports,
            self.typed(BOOKINGS),
        )
