"""The eleven mandatory data quality checks for the staging and mart tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from farehouse.operators.checks import (
    FAIL,
    PASS,
    PENDING,
    Check,
    CheckResult,
    NoRowsWhere,
    UniqueKey,
    compute_check_metrics,
)
from farehouse.plans import mart
from farehouse.plans.facts import BOOKINGS, SEARCHES, Fact


def _shared_checks(fact: Fact) -> tuple[Check, ...]:
    return (
        NoRowsWhere(
            f"{fact.name}_origin_destination_not_equal",
            f"A {fact.name} has to lead to another airport than it starts from.",
            "origin = destination",
        ),
        # Stricter than cleaning, which treats a row with an unparseable return date as a round trip.
        NoRowsWhere(
            f"{fact.name}_direction_consistency",
            f"A {fact.name} is a round trip exactly if it has a return date.",
            "direction_type != nvl2(return_date, 'roundtrip', 'oneway')",
        ),
        NoRowsWhere(
            f"{fact.name}_created_at_timestamp_compatibility",
            f"Every {fact.name} needs a creation time.",
            "created_at IS NULL",
        ),
        UniqueKey(
            f"{fact.name}_clean_duplicate_grain_zero",
            f"No {fact.key} may occur twice.",
            fact.key,
        ),
    )


CHECKS: dict[str, tuple[Check, ...]] = {
    "booking_clean": (
        *_shared_checks(BOOKINGS),
        NoRowsWhere(
            "booking_negative_total_absent", "No total may be below zero.", "total < 0"
        ),
    ),
    "search_clean": (
        *_shared_checks(SEARCHES),
        NoRowsWhere(
            "search_negative_price_absent",
            "No fare may be below zero.",
            "cheapest_price < 0",
        ),
    ),
    "booking_enriched": (
        UniqueKey(
            "mart_booking_enriched_duplicate_grain_zero",
            "The mart may hold no booking twice.",
            mart.KEY,
        ),
    ),
}


def verdict(results: Iterable[CheckResult], strict: bool) -> str:
    """Return PASS if every check passes, otherwise FAIL. Pending checks are accepted unless ``strict`` is set."""
    accepted_statuses = {PASS} if strict else {PASS, PENDING}
    return PASS if {result.status for result in results} <= accepted_statuses else FAIL


def before_cleaning(fact: Fact, typed_df: DataFrame) -> DataFrame:
    """Run a fact's clean-table checks on all its typed rows to measure source data quality."""
    return _build_check_results(
        fact, compute_check_metrics(typed_df, CHECKS[f"{fact.name}_clean"])
    )


def after_cleaning(fact: Fact, typed_df: DataFrame) -> DataFrame:
    """Run a fact's row-level checks on its cleaned rows. Key checks are skipped because cleaning deduplicates."""
    checks = [
        check
        for check in CHECKS[f"{fact.name}_clean"]
        if isinstance(check, NoRowsWhere)
    ]
    return _build_check_results(
        fact, compute_check_metrics(fact.clean(typed_df), checks)
    )


def _build_check_results(fact: Fact, metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "name",
        lit(fact.name).alias("dataset"),
        "metric_value",
        "row_count",
        when(col("metric_value") == 0, PASS).otherwise(FAIL).alias("status"),
    )
