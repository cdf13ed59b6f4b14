"""Staging and mart queries for the delivery in a data folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans import history
from farehouse.plans.facts import BOOKINGS, SEARCHES, rejected
from farehouse.plans.staging import Staging

REPORT_AS_OF = datetime(2026, 3, 1, tzinfo=timezone.utc)


def provider_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the provider dimension with staging column names and types."""
    return Staging.from_folder(spark, folder).providers


def airport_reference_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the airport dimension with normalised airport and country codes."""
    return Staging.from_folder(spark, folder).airports


def booking_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw booking rows, cast to staging types and tagged with their first failed rule."""
    return Staging.from_folder(spark, folder).typed(BOOKINGS)


def booking_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed booking rows with their version rank per booking, for debugging deduplication."""
    return BOOKINGS.ranked(booking_typed(spark, folder))


def booking_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each booking, if that version is valid."""
    return Staging.from_folder(spark, folder).bookings


def booking_reject(
    spark: SparkSession, folder: str, rejected_at: datetime | None = None
) -> DataFrame:
    """Return superseded and invalid booking rows with their reject reason."""
    return rejected(Staging.from_folder(spark, folder).judged(BOOKINGS), rejected_at)


def search_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw search rows, flattened, cast to staging types and tagged with their first failed rule."""
    return Staging.from_folder(spark, folder).typed(SEARCHES)


def search_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed search rows with their version rank per request, for debugging deduplication."""
    return SEARCHES.ranked(search_typed(spark, folder))


def search_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each search request, if that version is valid."""
    return Staging.from_folder(spark, folder).searches


def search_reject(
    spark: SparkSession, folder: str, rejected_at: datetime | None = None
) -> DataFrame:
    """Return superseded and invalid search rows with their reject reason."""
    return rejected(Staging.from_folder(spark, folder).judged(SEARCHES), rejected_at)


def booking_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booking mart: clean bookings enriched with their search, provider and airports."""
    return Staging.from_folder(spark, folder).mart


def booking_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each booking's numbered versions with their validity intervals."""
    return history.version_history(booking_typed(spark, folder))


def booking_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise booking status transitions by frequency and elapsed time."""
    return history.status_transitions(booking_typed(spark, folder))


def mart_as_of(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of the mart, for reproducing an earlier report."""
    return history.mart_as_of(Staging.from_folder(spark, folder), as_of)
