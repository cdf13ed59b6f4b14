"""Refresh queries that process the deliveries in a data folder and return the resulting data or report.

Functions that write tables accept a ``root``, which defaults to a scratch folder that lasts for the
lifetime of the application. Quality gate failures and rejected merges are reported in the returned rows;
use :func:`farehouse.refresh.job.refresh` to have them raised instead.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farehouse.errors import QualityGateError, FarehouseError
from farehouse.operators.merge import AmbiguousMerge, build_change_feed, upsert
from farehouse.operators.reuse import materialise
from farehouse.plans import mart
from farehouse.plans.dimensions import clean_airports, clean_providers
from farehouse.plans.facts import BOOKINGS, SEARCHES
from farehouse.plans.staging import Staging
from farehouse.refresh import (
    erasure,
    incremental,
    inventory,
    job,
    layers,
    lists,
    publishing,
    steps,
)
from farehouse.refresh.warehouse import MART, Run, Warehouse
from farehouse.session import run_concurrently, create_summary_df
from farehouse.sources.delivery import Delivery, read_table
from farehouse.sources.files import scratch_folder
from farehouse.sources.run_log import LOAD, MANIFEST, PROFILE, QUALITY, TRANSFORM

FIRST_RUN = "20260501T000000Z"
SECOND_RUN = "20260515T000000Z"
RETENTION_CUTOFF = datetime(2026, 3, 1, tzinfo=timezone.utc)

_DESCRIPTION_SCHEMA = "dataset STRING, domain STRING, row_count BIGINT, column_count BIGINT, column_names STRING"


def source_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's source files with their dataset and domain, including missing required files."""
    return inventory.inventory(read_table(spark, folder, "source_listing"))


def source_profile(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Return the row count and columns of each of the four sources."""
    run = _begin_first_run(_create_warehouse(spark, root), folder)
    steps.profile(run)
    return create_summary_df(
        spark,
        _get_dataset_descriptions(run, PROFILE, "file_profiles"),
        _DESCRIPTION_SCHEMA,
    )


def land_snapshot(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Land both deliveries concurrently, simulate a retry of the first, and return one row per snapshot."""
    first_run, second_run = _land_deliveries(_create_warehouse(spark, root), folder)
    steps.land(first_run)
    snapshots = [
        entry
        for run in (first_run, second_run)
        for entry in _get_dataset_descriptions(run, MANIFEST, "landed_files")
    ]
    return create_summary_df(spark, snapshots, f"run_id STRING, {_DESCRIPTION_SCHEMA}")


def load_raw(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land both deliveries, load them into the raw tables in order, and return the loaded row counts."""
    load_jobs = []
    for run in _land_deliveries(_create_warehouse(spark, root), folder):
        steps.load_raw(run)
        load_jobs += [
            {"run_id": run.run_id, **load_job}
            for load_job in run.log.latest(LOAD)["load_jobs"]
        ]
    schema = "run_id STRING, dataset STRING, domain STRING, target_table STRING, status STRING, loaded_rows BIGINT"
    return create_summary_df(spark, load_jobs, schema)


def build_layers(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build staging and the mart using the folder's tables as the raw layer, and return the seven row counts."""
    run = _begin_first_run(_create_warehouse(spark, root), folder)
    run.delivery.require_complete()
    layers.build(run, run.delivery.read, load_id=run.run_id)
    counts = run.log.latest(TRANSFORM)["output_tables"]
    return create_summary_df(
        spark, counts, "layer STRING, table_name STRING, row_count BIGINT"
    )


def dq_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build all layers and return the results of the eleven mandatory checks with the overall status."""
    run = _begin_first_run(_create_warehouse(spark, root), folder)
    with _suppress_data_errors():
        for step in (steps.land, steps.load_raw, steps.transform, steps.check_quality):
            step(run)
    overall_status = run.log.latest(QUALITY)["overall_status"]
    schema = """
        name STRING, status STRING, message STRING, metric_value BIGINT, expected_value BIGINT, overall_status STRING
    """
    return create_summary_df(
        spark,
        [
            {**result, "overall_status": overall_status}
            for result in job.rule_results(run)
        ],
        schema,
    )


def refresh_all(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the refresh from source files to validated mart, and return one row per source, table and check."""
    return job.overview(
        _complete_run(_begin_first_run(_create_warehouse(spark, root), folder))
    ).drop("attempt")


def refresh_all_upsert(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Refresh from both deliveries in order, upserting the mart, and return the second run's overview."""
    *_, second_run = _upsert_deliveries(_create_warehouse(spark, root), folder)
    return job.overview(second_run).drop("attempt")


def publish_tables(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Refresh from both deliveries, publishing after each, and return a summary of the published Parquet tables."""
    warehouse = _create_warehouse(spark, root)
    for _ in _upsert_deliveries(warehouse, folder):
        publishing.publish(warehouse)
    return publishing.describe(spark, publishing.catalogue_path(warehouse))


def erase_lapsed_users(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Refresh from both deliveries, erase the IDs of inactive users, and return per-table counts."""
    *_, second_run = _upsert_deliveries(_create_warehouse(spark, root), folder)
    return erasure.erase_lapsed_users(second_run.warehouse, cutoff)


def refresh_resume(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Simulate an interruption between the staging and mart writes, then resume from persisted state alone."""

    def interrupt_run() -> None:
        raise InterruptedError("stopped before the mart")

    warehouse = _create_warehouse(spark, root)
    _begin_first_run(warehouse, folder)
    with suppress(InterruptedError):
        for step in (
            steps.profile,
            steps.land,
            steps.load_raw,
            partial(steps.transform, before_mart=interrupt_run),
        ):
            step(Run.reopen(spark, warehouse.root, FIRST_RUN))
    with _suppress_data_errors():
        job.resume(spark, warehouse.root, FIRST_RUN)
    return job.overview(Run.reopen(spark, warehouse.root, FIRST_RUN))


def upsert_mart(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert each delivery's enriched bookings, skipping ambiguous merges, and return the stored mart."""
    table = _create_warehouse(spark, root).table(MART)
    for batch_df in _enrich_deliveries(spark, folder):
        with _suppress_data_errors():
            layers.merge_into(table, batch_df)
    return table.read()


def upsert_merge_log(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge both deliveries, simulate a retry of the second, and return each merge's status and counts."""
    table = _create_warehouse(spark, root).table(MART)
    first_df, second_df = _enrich_deliveries(spark, folder)
    merge_log = []
    for merge_number, batch_df in enumerate([first_df, second_df, second_df], start=1):
        try:
            status, counts = "merged", layers.merge_into(table, batch_df)
        except AmbiguousMerge as error:
            status, counts = "refused", error.counts
        merge_log.append(
            {
                "merge_number": merge_number,
                "status": status,
                **asdict(counts),
                "mart_rows": table.read().count(),
            }
        )
    schema = """
        merge_number BIGINT, status STRING, batch_rows BIGINT, ambiguous_keys BIGINT,
        inserted_rows BIGINT, updated_rows BIGINT, kept_rows BIGINT, mart_rows BIGINT
    """
    return create_summary_df(spark, merge_log, schema)


def mart_incremental_refresh(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load the first delivery and apply the next incrementally. The returned mart matches a full rebuild from both."""
    incremental_mart = incremental.IncrementalMart(
        spark, _create_warehouse(spark, root).root, grain="month"
    )
    incremental_mart.load(Staging.from_folder(spark, folder))
    incoming = Staging.following(spark, folder)
    incremental_mart.apply(incoming.typed(BOOKINGS), incoming.typed(SEARCHES))
    return incremental_mart.mart.read()


def mart_list_change(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build staging and the mart, then apply provider and airport updates. The returned mart matches a full rebuild."""
    run = _begin_first_run(_create_warehouse(spark, root), folder)
    layers.build(run, run.delivery.read, load_id=run.run_id)
    providers, airports = (
        read_table(spark, folder, name) for name in ("providers_next", "airports_next")
    )
    lists.apply(run.warehouse, clean_providers(providers), clean_airports(airports))
    return run.warehouse.table(MART).read()


def mart_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bookings that the next delivery inserts, updates or deletes in the mart."""
    incoming = Staging.following(spark, folder)
    affected = incremental.filter_affected_staging(
        Staging.from_folder(spark, folder), incoming
    )
    return build_change_feed(affected.mart, affected.plus(incoming).mart, mart.KEY)


def mart_stale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart bookings that are withdrawn, outdated or missing their search after upserting both deliveries."""
    incoming = Staging.following(spark, folder)
    affected = incremental.filter_affected_staging(
        Staging.from_folder(spark, folder), incoming
    )

    def materialise_timestamps(staging: Staging) -> DataFrame:
        return materialise(
            staging.mart.select(mart.KEY, "booking_updated_at", "search_created_at")
        )

    tasks = [
        partial(materialise_timestamps, staging)
        for staging in (affected, incoming, affected.plus(incoming))
    ]
    merged_df, batch_df, rebuilt_df = run_concurrently(spark, tasks)
    with _suppress_data_errors():
        merged_df = upsert(merged_df, batch_df, mart.KEY).applied_to(merged_df)
    return incremental.find_stale_rows(merged_df, rebuilt_df)


def _create_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or scratch_folder(spark, "warehouse"))


def _begin_first_run(
    warehouse: Warehouse, folder: str, mart_mode: str = "replace"
) -> Run:
    return Run.begin(
        warehouse,
        FIRST_RUN,
        Delivery.first(warehouse.spark, folder),
        mart_mode=mart_mode,
    )


def _begin_second_run(
    warehouse: Warehouse, folder: str, mart_mode: str = "replace"
) -> Run:
    return Run.begin(
        warehouse,
        SECOND_RUN,
        Delivery.following(warehouse.spark, folder),
        mart_mode=mart_mode,
    )


def _land_deliveries(warehouse: Warehouse, folder: str) -> list[Run]:
    runs = [_begin_first_run(warehouse, folder), _begin_second_run(warehouse, folder)]
    run_concurrently(warehouse.spark, [partial(steps.land, run) for run in runs])
    return runs


def _complete_run(run: Run) -> Run:
    with _suppress_data_errors():
        job.finish(run)
    return run


def _upsert_deliveries(warehouse: Warehouse, folder: str) -> Iterator[Run]:
    """Refresh from each delivery in order, upserting the mart, and yield each run."""
    for begin_run in (_begin_first_run, _begin_second_run):
        yield _complete_run(begin_run(warehouse, folder, mart_mode="upsert"))


def _get_dataset_descriptions(
    run: Run, artifact: str, entries_field: str
) -> list[dict]:
    entries = run.log.latest(artifact)[entries_field]
    return [
        {**entry, "run_id": run.run_id, "column_names": ",".join(entry["columns"])}
        for entry in entries
    ]


def _enrich_deliveries(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Build and materialise the mart rows of each delivery independently."""
    first_staging = Staging.from_folder(spark, folder)
    second_staging = Staging.following(spark, folder)
    return run_concurrently(
        spark,
        [
            lambda: materialise(first_staging.mart),
            lambda: materialise(second_staging.mart),
        ],
    )


@contextmanager
def _suppress_data_errors() -> Iterator[None]:
    """Log and suppress quality gate and ambiguous merge errors. All other errors propagate."""
    try:
        yield
    except FarehouseError as error:
        if not isinstance(error.__cause__ or error, (QualityGateError, AmbiguousMerge)):
            raise
        logging.getLogger(__name__).error("%s", error)
