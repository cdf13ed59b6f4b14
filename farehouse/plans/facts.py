"""Type casting, validation and deduplication for the booking and search fact tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, isnotnull, lit, when
from pyspark.sql.types import StructType

from farehouse.operators import versions
from farehouse.operators.rules import Rule, first_violation
from farehouse.plans.raw_columns import RawColumns

REASON = "quality_reason"
REJECT_REASON = "reject_reason"
REJECTED_AT = "rejected_at_utc"
SUPERSEDED = "duplicate_not_latest"


@dataclass(frozen=True)
class Fact:
    """A fact table whose source contains multiple versions per key.

    Versions are ranked by ``recency``, with all other columns as tiebreakers, so input order never matters.
    Invalid versions are ranked too: if the latest is invalid, the key is excluded from the
    clean table, because falling back to an older version would present stale data as current.
    """

    name: str
    key: str
    recency: tuple[str, ...]
    convert: Callable[[RawColumns], dict[str, Column]]
    rules: tuple[Rule, ...]

    @cached_property
    def reason(self) -> Column:
        """The reason code of the first rule a typed row violates, or null if it is valid."""
        return first_violation(self.rules)

    def typed(self, raw: DataFrame) -> DataFrame:
        """Cast raw rows to the staging schema and add the first violated rule as ``quality_reason``."""
        return self.labelled(raw.select(*_build_cast_columns(self, raw.schema)))

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add ``quality_reason`` to rows that already have the staging schema."""
        return df.withColumn(REASON, self.reason)

    def order(self, typed_df: DataFrame) -> list[str]:
        """Return the columns used to rank versions, in order of precedence."""
        return [
            *self.recency,
            *[
                name
                for name in typed_df.columns
                if name not in (self.key, REASON, *self.recency)
            ],
        ]

    def newest(self, typed_df: DataFrame) -> DataFrame:
        """Return the latest version of each key, whether valid or not."""
        return self.labelled(
            versions.newest(typed_df.drop(REASON), [self.key], self.order(typed_df))
        )

    def clean(self, typed_df: DataFrame) -> DataFrame:
        """Return the latest version of each key, dropping keys whose latest version is invalid."""
        return filter_valid(self.newest(typed_df))

    def ranked(self, typed_df: DataFrame) -> DataFrame:
        """Add each typed row's ``version_rank`` within its key."""
        return versions.rank_versions(typed_df, [self.key], self.order(typed_df))

    def judged(self, typed_df: DataFrame) -> DataFrame:
        """Label each typed row with its ``reject_reason``, which is null for clean rows."""
        flagged = versions.flag_newest(
            typed_df.drop(REASON), [self.key], self.order(typed_df)
        )
        reject_reason = when(col("is_newest"), self.reason).otherwise(SUPERSEDED)
        return flagged.withColumn(REJECT_REASON, reject_reason).drop("is_newest")


@cache
def _build_cast_columns(fact: Fact, raw_schema: StructType) -> list[Column]:
    """Build the staging cast expressions. Cached because this takes about a thousand JVM calls."""
    return [
        expr.alias(name) for name, expr in fact.convert(RawColumns(raw_schema)).items()
    ]


def filter_valid(typed_df: DataFrame) -> DataFrame:
    """Keep the typed rows that pass every rule and drop ``quality_reason``."""
    return typed_df.filter(col(REASON).isNull()).drop(REASON)


def with_rejected_at(
    validated_df: DataFrame, rejected_at: datetime | None = None
) -> DataFrame:
    """Add ``rejected_at_utc``: ``rejected_at`` (default: the current timestamp) for rejected rows, otherwise null."""
    timestamp = current_timestamp() if rejected_at is None else lit(rejected_at)
    return validated_df.withColumn(
        REJECTED_AT, when(isnotnull(REJECT_REASON), timestamp)
    )


def rejected(validated_df: DataFrame, rejected_at: datetime | None = None) -> DataFrame:
    """Build the reject table from the rows with a ``reject_reason``, adding the rejection timestamp."""
    return with_rejected_at(validated_df, rejected_at).filter(isnotnull(REJECT_REASON))


def direction_from_return(raw: RawColumns) -> Column:
    """Classify a trip as a round trip if it has any return date, even an unparseable one."""
    return when(raw.is_filled("return_date"), "roundtrip").otherwise("oneway")


def direction_from_flag(raw: RawColumns) -> Column:
    """Classify a trip as one-way only if ``is_one_way`` is exactly 1."""
    return when(raw.integer("is_one_way") == 1, "oneway").otherwise("roundtrip")


def _invalid_currency_condition(column: str) -> str:
    return rf"{column} NOT RLIKE r'\A[A-Z]{{3}}\z'"


def _booking_columns(raw: RawColumns) -> dict[str, Column]:
    return {
        "booking_id": raw.text("id"),
        "request_id": raw.text("request_id"),
        "provider_id": raw.integer("provider_id"),
        "origin": raw.code("origin"),
        "destination": raw.code("destination"),
        "departure_date": raw.date("departure_date"),
        "return_date": raw.date("return_date"),
        "direction_type": direction_from_return(raw),
        "direction_type_from_flag": direction_from_flag(raw),
        "currency": raw.code("currency"),
        "total": raw.amount("total"),
        "created_at": raw.instant("created_at"),
        "updated_at": raw.instant("updated_at"),
        "is_one_way": raw.integer("is_one_way"),
        "status_code": raw.integer("status_code"),
    }


def _search_columns(raw: RawColumns) -> dict[str, Column]:
    return {
        "environment": raw.text("environment"),
        "origin": raw.code("origin"),
        "destination": raw.code("destination"),
        "departure_date": raw.date("departure_date"),
        "return_date": raw.date("return_date"),
        "direction_type": raw.label("direction_type"),
        "direction_type_expected": direction_from_return(raw),
        "locale": raw.text("locale"),
        "market": raw.code("market"),
        "selected_currency": raw.code("selected_currency"),
        "request_id": raw.text("request_id"),
        "session_id": raw.text("session_id"),
        "user_id": raw.text("user_id"),
        "created_at": raw.instant("created_at"),
        "passenger_adult": raw.integer("passenger_types.adult"),
        "passenger_child": raw.integer("passenger_types.child"),
        "passenger_infant": raw.integer("passenger_types.infant"),
        "cheapest_price": raw.amount("price_detay.cheapest_price"),
        "flight_count": raw.integer("price_detay.flight_count"),
        "price_currency": raw.code("price_detay.currency"),
    }


# Each fact's rules are listed in priority order. The reason codes are user-facing.
BOOKINGS = Fact(
    name="booking",
    key="booking_id",
    recency=("updated_at", "created_at"),
    convert=_booking_columns,
    rules=(
        Rule("origin_equals_destination", "origin = destination"),
        Rule("invalid_currency", _invalid_currency_condition("currency")),
        Rule("negative_total", "total < 0"),
        Rule("direction_flag_mismatch", "direction_type != direction_type_from_flag"),
        Rule("invalid_departure_date", "departure_date IS NULL"),
    ),
)
SEARCHES = Fact(
    name="search",
    key="request_id",
    recency=("created_at", "session_id"),
    convert=_search_columns,
    rules=(
        Rule("origin_equals_destination", "origin = destination"),
        Rule(
            "direction_return_date_mismatch",
            "direction_type != direction_type_expected",
        ),
        Rule(
            "invalid_selected_currency",
            _invalid_currency_condition("selected_currency"),
        ),
        Rule("invalid_price_currency", _invalid_currency_condition("price_currency")),
        Rule("negative_cheapest_price", "cheapest_price < 0"),
        Rule("invalid_departure_date", "departure_date IS NULL"),
    ),
)
FACTS = (BOOKINGS, SEARCHES)
