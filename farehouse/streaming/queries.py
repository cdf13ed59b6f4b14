"""Entry points that replay a data directory's tables through a streaming job and return its final result.

If ``root`` is omitted, output goes to a scratch directory that exists for the lifetime of the application.
"""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.delivery import Delivery, read_table
from farehouse.sources.files import scratch_folder
from farehouse.streaming.base import StreamJob
from farehouse.streaming.bookings import BookingMart, Conversions
from farehouse.streaming.replay import replay
from farehouse.streaming.reports import RunAudit
from farehouse.streaming.searches import (
    LatestSearches,
    QualityMonitor,
    RouteDemand,
    SearchQuarantine,
)
from farehouse.streaming.visits import UserVisits

Job = TypeVar("Job", bound=StreamJob)


def _create_job(job_cls: type[Job], spark: SparkSession, root: str | None) -> Job:
    """Create a job with monthly partitions, since each replayed batch spans weeks."""
    return job_cls(spark, root or scratch_folder(spark, "stream"), grain="month")


def stream_search_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split incoming searches into accepted and quarantined rows, and return their counts."""
    return replay(
        _create_job(SearchQuarantine, spark, root),
        Delivery.first(spark, data_dir).read("search"),
    )


def stream_search_latest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the clean search table as retries, duplicates and late rows arrive."""
    return replay(
        _create_job(LatestSearches, spark, root),
        Delivery.first(spark, data_dir).read("search"),
    )


def stream_route_demand(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the request count and lowest fare per route and hour."""
    return replay(
        _create_job(RouteDemand, spark, root),
        Delivery.first(spark, data_dir).read("search"),
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the invalid search rate per channel over a 24-hour sliding window, with alerts."""
    return replay(
        _create_job(QualityMonitor, spark, root),
        Delivery.first(spark, data_dir).read("search"),
    )


def stream_user_visits(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionise each user's searches across devices into visits, using a 30-minute inactivity gap."""
    return replay(
        _create_job(UserVisits, spark, root),
        Delivery.first(spark, data_dir).read("search"),
    )


def stream_mart_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert a stream of booking versions into the booking mart."""
    job = _create_job(BookingMart, spark, root)
    delivery = Delivery.first(spark, data_dir)
    job.prepare(
        delivery.read("search"),
        delivery.read("provider"),
        delivery.read("airport_reference"),
    )
    return replay(job, delivery.read("booking"))


def stream_search_booking_match(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Match bookings to searches made in the preceding 24 hours."""
    delivery = Delivery.first(spark, data_dir)
    return replay(
        _create_job(Conversions, spark, root),
        delivery.read("search"),
        delivery.read("booking"),
    )


def stream_run_audit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update each run's audit verdict as its reports arrive."""
    return replay(
        _create_job(RunAudit, spark, root), read_table(spark, data_dir, "run_reports")
    )
