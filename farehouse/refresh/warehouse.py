"""Storage layout for warehouse tables and reports, and the context of a refresh run."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from farehouse.errors import MissingInputError
from farehouse.sources.buckets import BucketSpec
from farehouse.sources.delivery import DATASETS, Delivery
from farehouse.sources.run_log import REQUEST, RESTART, RunLog, read_log
from farehouse.sources.tables import TimePartitionSpec, Table

Summary = dict[str, Any]

STAGING_TABLES = (
    "provider_clean",
    "airport_reference_clean",
    "booking_clean",
    "booking_reject",
    "search_clean",
    "search_reject",
)
MART = "booking_enriched"
MART_MODES = ("replace", "upsert")


@dataclass(frozen=True)
class Warehouse:
    """The warehouse layers stored under one root directory or URI.

    The mart is partitioned by booking time at ``mart_grain`` granularity. If ``search_buckets`` is set,
    ``search_clean`` is bucketed by ``request_id`` into that many buckets, so the mart, quality gate and
    reports avoid another shuffle on that key. Set it to the number of shuffle partitions.
    """

    spark: SparkSession
    root: str
    mart_grain: str = "month"
    search_buckets: int | None = None

    def landing(self, run_id: str, dataset: str) -> Table:
        """Return a run's landing snapshot of a dataset. This is the only layer that retains history."""
        return Table(self.spark, f"{self.root}/landing/{run_id}/{dataset}")

    def raw(self, dataset: str) -> Table:
        """Return the raw table holding the latest load of a dataset."""
        return Table(self.spark, f"{self.root}/raw/{dataset}")

    def table(self, name: str) -> Table:
        """Return a staging or mart table by name."""
        if name == MART:
            return Table(
                self.spark,
                f"{self.root}/mart/{MART}",
                TimePartitionSpec("booking_created_at", self.mart_grain),
            )
        is_bucketed = name == "search_clean" and self.search_buckets is not None
        bucket_spec = (
            BucketSpec("request_id", self.search_buckets) if is_bucketed else None
        )
        return Table(self.spark, f"{self.root}/staging/{name}", bucket_spec)

    def current_tables(self) -> list[tuple[str, str, Table]]:
        """Return ``(layer, name, table)`` for the four raw tables, the six staging tables and the mart."""
        return [
            *(("raw", dataset.name, self.raw(dataset.name)) for dataset in DATASETS),
            *(("staging", name, self.table(name)) for name in STAGING_TABLES),
            ("mart", MART, self.table(MART)),
        ]

    def log(self, run_id: str) -> RunLog:
        """Return the report log for a run."""
        return RunLog(self.spark, f"{self.root}/reports", run_id)

    def run_reports(self) -> DataFrame:
        """Read the reports of all runs into the DataFrame used by :mod:`farehouse.audit`."""
        return read_log(self.spark, f"{self.root}/reports")

    def create_views(self) -> None:
        """Register the current staging tables, the mart and ``run_reports`` as temporary views."""
        for name in (*STAGING_TABLES, MART):
            self.table(name).read().createOrReplaceTempView(name)
        self.run_reports().createOrReplaceTempView("run_reports")


@dataclass(frozen=True)
class Run:
    """A single warehouse refresh from one delivery.

    With ``strict=False``, the data quality rules remain pending. ``mart_mode`` is ``replace`` or
    ``upsert``. These options are logged so that another process can resume the run from its id alone.
    """

    warehouse: Warehouse
    run_id: str
    delivery: Delivery
    strict: bool = True
    mart_mode: str = "replace"
    attempt: int = 1

    @classmethod
    def begin(
        cls,
        warehouse: Warehouse,
        run_id: str,
        delivery: Delivery,
        strict: bool = True,
        mart_mode: str = "replace",
    ) -> Run:
        """Start a run. Reusing a run id invalidates its previously completed steps."""
        if mart_mode not in MART_MODES:
            raise ValueError(
                f"mart_mode must be one of {MART_MODES}, not {mart_mode!r}"
            )
        run = cls(warehouse, run_id, delivery, strict, mart_mode)
        layout = {
            "mart_grain": warehouse.mart_grain,
            "search_buckets": warehouse.search_buckets,
        }
        run.report(
            REQUEST,
            sources=delivery.paths,
            strict=strict,
            mart_mode=mart_mode,
            layout=layout,
        )
        return run

    @classmethod
    def reopen(cls, spark: SparkSession, root: str, run_id: str) -> Run:
        """Restore an existing run from its log, at its current attempt."""
        log = Warehouse(spark, root).log(run_id)
        request = log.latest(REQUEST)
        if request is None:
            raise MissingInputError(f"no run {run_id} was begun under {root}")
        positions = log.positions()
        attempt_report = (
            log.latest(RESTART)
            if positions.get(RESTART, 0) > positions[REQUEST]
            else request
        )
        warehouse = Warehouse(spark, root, **request["layout"])
        delivery = Delivery(spark, request["sources"])
        return cls(
            warehouse,
            run_id,
            delivery,
            request["strict"],
            request["mart_mode"],
            attempt_report["attempt"],
        )

    def next_attempt(self) -> Run:
        """Log a restart and return a copy of the run with its attempt number incremented."""
        run = replace(self, attempt=self.attempt + 1)
        run.report(RESTART)
        return run

    @property
    def spark(self) -> SparkSession:
        """The warehouse's Spark session."""
        return self.warehouse.spark

    @property
    def log(self) -> RunLog:
        """The report log for this run."""
        return self.warehouse.log(self.run_id)

    def report(self, artifact: str, /, **body: Any) -> None:
        """Log a report tagged with the run id and attempt number."""
        self.log.append(
            artifact,
            {"run_id": self.run_id, "attempt": self.attempt, **body},
            self.strict,
        )

    def conclude(self, artifact: str, summary: Summary, **body: Any) -> Summary:
        """Log a step's final report and return ``summary``, which the report stores for later attempts."""
        self.report(artifact, summary=summary, **body)
        return summary
