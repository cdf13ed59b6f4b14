"""Data quality reports for the deliveries in a data folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farehouse.operators.checks import find_duplicate_keys
from farehouse.operators.joins import union_by_name
from farehouse.plans import mart
from farehouse.plans.facts import BOOKINGS, FACTS, REASON, SEARCHES, Fact, filter_valid
from farehouse.plans.staging import Staging
from farehouse.quality import links, mandatory, profiling, rejects, suggestions
from farehouse.session import run_concurrently
from farehouse.sources.delivery import DATASETS, Delivery

# Maps each amount column to its currency column.
AMOUNT_CURRENCY_COLUMNS = {"total": "currency", "cheapest_price": "price_currency"}
# Excluded from value-set rules: ids can look categorical in a small delivery, but new ones are expected in the next.
OPAQUE_IDS = ("booking_id", "request_id", "session_id", "user_id")

# Columns whose value distribution should be stable across deliveries.
DRIFT_COLUMNS = {
    "search": (
        "environment",
        "market",
        "origin",
        "destination",
        "selected_currency",
        REASON,
    ),
    "booking": (
        "provider_id",
        "origin",
        "destination",
        "currency",
        "status_code",
        REASON,
    ),
}


def _union_fact_reports(
    build_report: Callable[[Fact, DataFrame], DataFrame],
    spark: SparkSession,
    folder: str,
) -> DataFrame:
    staging = Staging.from_folder(spark, folder)
    return union_by_name(build_report(fact, staging.typed(fact)) for fact in FACTS)


def _union_with_label(
    label_column: str, dfs_by_label: dict[str, DataFrame]
) -> DataFrame:
    return union_by_name(
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )


def dq_raw_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Run the mandatory checks on the delivery before cleaning."""
    return _union_fact_reports(mandatory.before_cleaning, spark, folder)


def dq_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the mandatory row-level checks on the clean tables without writing anything."""
    return _union_fact_reports(mandatory.after_cleaning, spark, folder)


def dq_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys that violate the grain of the fact, dimension and mart tables."""
    staging = Staging.from_folder(spark, folder)
    # Skip the search join: a booking has at most one search, so it neither adds rows nor distinguishes duplicates.
    mart_df = mart.join_dimensions(
        staging.bookings, staging.providers, staging.airports
    )
    duplicates = {
        "booking_typed": find_duplicate_keys(
            staging.typed(BOOKINGS).drop(REASON), BOOKINGS.key
        ),
        "search_typed": find_duplicate_keys(
            staging.typed(SEARCHES).drop(REASON), SEARCHES.key
        ),
        "provider_clean": find_duplicate_keys(staging.providers, "provider_id"),
        "airport_reference_clean": find_duplicate_keys(
            staging.airports, "airport_code"
        ),
        "booking_enriched": find_duplicate_keys(mart_df, BOOKINGS.key),
    }
    return _union_with_label("table_name", duplicates)


def reject_reason_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count booking and search rows by day and outcome (clean or the reject reason)."""
    return _union_fact_reports(rejects.daily_outcomes, spark, folder)


def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by the full set of rules they violate, not just the first."""
    return _union_fact_reports(rejects.rule_overlap, spark, folder)


def lost_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find bookings and searches dropped because an invalid version supersedes a valid one."""
    return _union_fact_reports(rejects.lost_keys, spark, folder)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile booking row counts and amounts from source to mart, per currency."""
    staging = Staging.from_folder(spark, folder)
    return rejects.reconcile_bookings(
        staging.typed(BOOKINGS), staging.providers, staging.airports
    )


def reject_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days, channels and markets where a search reject reason spikes above its baseline rate."""
    return rejects.hotspots(Staging.from_folder(spark, folder).typed(SEARCHES))


def booking_link_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Report referential integrity from each booking to its search, provider and airports."""
    staging = Staging.from_folder(spark, folder)
    latest_searches = SEARCHES.newest(staging.typed(SEARCHES))
    next_delivery_searches = Staging.following(spark, folder).typed(SEARCHES)
    return links.link_integrity(
        staging.bookings,
        latest_searches,
        next_delivery_searches,
        staging.providers,
        staging.airports,
    )


def booking_search_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Find bookings that are inconsistent with their referenced search."""
    staging = Staging.from_folder(spark, folder)
    return links.search_mismatches(staging.bookings, staging.searches)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, blanks, cardinality, skew and length for every source column."""
    delivery = Delivery.first(spark, folder)
    profiles = {
        dataset.table_name: profiling.profile_columns(delivery.read(dataset.name))
        for dataset in DATASETS
    }
    return _union_with_label("table_name", profiles)


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution drift between the first delivery and the next."""
    baseline = Staging.from_folder(spark, folder)
    incoming = Staging.following(spark, folder)
    drift_reports = {
        fact.name: profiling.drift(
            baseline.typed(fact), incoming.typed(fact), DRIFT_COLUMNS[fact.name]
        )
        for fact in FACTS
    }
    return _union_with_label("dataset", drift_reports)


def redelivered_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the next delivery's new, updated and replayed keys by creation date."""
    baseline = Staging.from_folder(spark, folder)
    incoming = Staging.following(spark, folder)
    counts = {
        fact.name: profiling.redelivered_keys(
            fact, baseline.typed(fact), incoming.typed(fact)
        )
        for fact in FACTS
    }
    return _union_with_label("dataset", counts)


def unlisted_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List referenced airport codes and provider ids missing from the dimensions, for reference data maintainers."""
    staging = Staging.from_folder(spark, folder)
    return links.find_orphan_keys(
        staging.searches, staging.bookings, staging.providers, staging.airports
    )


def dq_rule_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next delivery's violations of rules learned from the first, with the rule and observed value."""
    violations = {
        fact.name: rules.violations(df, fact.key)
        for fact, df, rules in _prepare_rule_evaluation(spark, folder)
    }
    return _union_with_label("dataset", violations)


def dq_rule_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count the next delivery's checked and violating rows for each rule learned from the first."""
    return _union_with_label(
        "dataset",
        {
            fact.name: rules.scorecard(df)
            for fact, df, rules in _prepare_rule_evaluation(spark, folder)
        },
    )


def _prepare_rule_evaluation(
    spark: SparkSession, folder: str
) -> list[tuple[Fact, DataFrame, suggestions.LearnedRules]]:
    """Return each fact with all its rows in the next delivery and the rules learned from valid rows in the first."""
    baseline = Staging.from_folder(spark, folder)
    incoming = Staging.following(spark, folder)
    tasks = [
        partial(
            suggestions.learn,
            filter_valid(baseline.typed(fact)),
            AMOUNT_CURRENCY_COLUMNS,
            OPAQUE_IDS,
        )
        for fact in FACTS
    ]
    learned_rules = run_concurrently(spark, tasks)
    return [
        (fact, incoming.typed(fact), rules) for fact, rules in zip(FACTS, learned_rules)
    ]
