"""The five steps of the refresh pipeline.

Steps share state only through persisted tables and reports, so each can run as a separate Spark
application. A step logs its report last, so an interrupted step leaves no report. Each step returns
the summary that is recorded in the run report.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Callable
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from farehouse.errors import QualityGateError, MissingInputError
from farehouse.operators.checks import FAIL, PASS, PENDING, CheckResult, run_checks
from farehouse.quality import mandatory
from farehouse.refresh import layers
from farehouse.refresh.warehouse import Run, Summary
from farehouse.session import run_concurrently
from farehouse.sources.delivery import DATASETS, Dataset, iter_leaf_fields
from farehouse.sources.files import FileSystem
from farehouse.sources.run_log import (
    LOAD,
    MANIFEST,
    PROFILE,
    QUALITY,
    RAW_MANIFEST,
    TRANSFORM,
)
from farehouse.sources.tables import Table, target_rows_per_file, remove_unused


def profile(run: Run) -> Summary:
    """Validate that all sources exist and report the row count and columns of each."""
    run.delivery.require_complete()
    profiles = _for_each_dataset(
        run,
        lambda dataset: _describe(
            run, dataset, run.delivery.read(dataset.name).count()
        ),
    )
    return run.conclude(
        PROFILE, {"files_profiled": len(profiles)}, file_profiles=profiles
    )


def land(run: Run) -> Summary:
    """Snapshot every source under the run id, preserving its rows and schema, and log a manifest.

    Each ``landing_path`` is a plain Parquet directory. Rerunning this step for the same run overwrites
    only the snapshots whose source files have changed.
    """
    run.delivery.require_complete()

    def snapshot_dataset(dataset: Dataset) -> dict[str, Any]:
        source_df = run.delivery.read(dataset.name)
        table = run.warehouse.landing(run.run_id, dataset.name)
        row_count, fingerprint = _fingerprint_source(source_df)
        if table.written_by() != fingerprint:
            table.replace(
                table.draft(source_df, target_rows_per_file(run.spark, row_count)),
                fingerprint,
            )
        (location,) = table.locations()
        size_bytes = FileSystem(run.spark).size(run.delivery.paths[dataset.name])
        return {
            **_describe(run, dataset, row_count),
            "landing_path": location,
            "file_size_bytes": size_bytes,
        }

    landed = _for_each_dataset(run, snapshot_dataset)
    summary = run.conclude(
        MANIFEST,
        {"run_id": run.run_id, "landed_file_count": len(landed)},
        landed_files=landed,
    )
    remove_unused(run.spark, f"{run.warehouse.root}/landing/{run.run_id}")
    return summary


def load_raw(run: Run) -> Summary:
    """Overwrite the raw tables with the snapshots listed in the run's manifest."""
    landed = _get_report_entries(run, MANIFEST, "landed_files")
    missing = [
        entry["dataset"]
        for entry in landed
        if not entry.get("landing_path") or not _get_snapshot_table(run, entry).exists()
    ]
    if missing:
        raise MissingInputError(
            f"run {run.run_id} has no snapshot of: " + ", ".join(missing)
        )
    load_id = f"{run.run_id}/{uuid.uuid4().hex}"

    def load_snapshot(entry: dict[str, Any]) -> dict[str, Any]:
        observation = Observation()
        snapshot_df = (
            _get_snapshot_table(run, entry)
            .read()
            .observe(observation, count("*").alias("rows"))
        )
        run.warehouse.raw(entry["dataset"]).replace(snapshot_df, written_by=load_id)
        return {
            "dataset": entry["dataset"],
            "domain": entry["domain"],
            "landing_path": entry["landing_path"],
            "target_table": f"raw.{entry['dataset']}",
            "status": "loaded",
            "loaded_rows": observation.get["rows"],
        }

    load_results = run_concurrently(
        run.spark, [partial(load_snapshot, entry) for entry in landed]
    )
    run.report(RAW_MANIFEST, load_id=load_id, tables=load_results)
    return run.conclude(
        LOAD, {"table_count": len(load_results)}, load_jobs=load_results
    )


def transform(run: Run, before_mart: Callable[[], None] | None = None) -> Summary:
    """Build the staging and mart layers from the raw tables this run loaded; see :func:`layers.build`."""
    _get_report_entries(run, RAW_MANIFEST, "tables")
    load_id = run.log.latest(RAW_MANIFEST)["load_id"]
    mismatched = [
        dataset.name
        for dataset in DATASETS
        if run.warehouse.raw(dataset.name).written_by() != load_id
    ]
    if mismatched:
        raise MissingInputError(
            f"these raw tables no longer hold what run {run.run_id} loaded: "
            + ", ".join(mismatched)
        )
    return layers.build(
        run, lambda dataset: run.warehouse.raw(dataset).read(), load_id, before_mart
    )


def check_quality(run: Run) -> Summary:
    """Run the mandatory data quality checks on the persisted tables.

    The report is logged before :class:`QualityGateError` is raised, and nothing is rolled back. Business
    rules are skipped if an upstream report is missing, and remain pending in non-strict mode.
    """
    results = _upstream_checks(run)
    if not run.strict:
        results.append(
            CheckResult(
                "mandatory_business_rules",
                PENDING,
                "A lenient run skips the rules.",
                None,
                0,
            )
        )
    elif mandatory.verdict(results, strict=True) == FAIL:
        results.append(
            CheckResult(
                "mandatory_business_rules",
                FAIL,
                "Skipped, as a step left no report.",
                None,
                0,
            )
        )
    else:
        check_actions = [
            partial(run_checks, run.warehouse.table(name).read, checks)
            for name, checks in mandatory.CHECKS.items()
        ]
        results += [
            result
            for table_results in run_concurrently(run.spark, check_actions)
            for result in table_results
        ]
    status = mandatory.verdict(results, run.strict)
    summary = {"overall_status": status}
    run.conclude(
        QUALITY, summary, **summary, checks=[asdict(result) for result in results]
    )
    if status == FAIL:
        raise QualityGateError(
            (result.name for result in results if result.status == FAIL),
            run.log.path_of(QUALITY),
        )
    return summary


STEPS: dict[str, Callable[[Run], Summary]] = {
    "profile": profile,
    "extract-upload": land,
    "load-raw": load_raw,
    "transform": transform,
    "dq": check_quality,
}


def _for_each_dataset(
    run: Run, action: Callable[[Dataset], dict[str, Any]]
) -> list[dict[str, Any]]:
    sorted_datasets = sorted(DATASETS, key=lambda dataset: dataset.file_name)
    return run_concurrently(
        run.spark, [partial(action, dataset) for dataset in sorted_datasets]
    )


def _describe(run: Run, dataset: Dataset, row_count: int) -> dict[str, Any]:
    columns = [
        path[-1] for path, _ in iter_leaf_fields(run.delivery.read(dataset.name).schema)
    ]
    return {
        "file_name": dataset.file_name,
        "dataset": dataset.name,
        "domain": dataset.domain,
        "source_path": run.delivery.paths[dataset.name],
        "row_count": row_count,
        "column_count": len(columns),
        "columns": columns,
    }


def _get_report_entries(run: Run, artifact: str, field: str) -> list[dict[str, Any]]:
    entries = (run.log.latest(artifact) or {}).get(field)
    if not entries:
        raise MissingInputError(
            f"the {artifact} of run {run.run_id} is missing or empty; run the step before this one"
        )
    return entries


def _fingerprint_source(df: DataFrame) -> tuple[int, str]:
    """Return a source's row count and a fingerprint of its files and schema. Reads only Parquet footers."""
    file_hash = xxhash64(
        *(
            f"_metadata.{name}"
            for name in ("file_path", "file_size", "file_modification_time")
        )
    )
    row_count, combined_hash = (
        df.groupBy(file_hash.alias("file"))
        .count()
        .agg(F.sum("count"), bit_xor("file"))
        .first()
    )
    return row_count or 0, f"{combined_hash}/{zlib.crc32(df.schema.json().encode())}"


def _get_snapshot_table(run: Run, entry: dict[str, Any]) -> Table:
    """Return the table that owns a landing path, so reads still work after an erasure rewrites the data."""
    return Table(run.spark, posixpath.dirname(entry["landing_path"]))


def _upstream_checks(run: Run) -> list[CheckResult]:
    logged_artifacts = run.log.positions()

    def check_report_exists(name: str, artifact: str, enforced: bool) -> CheckResult:
        status = (
            (PASS if artifact in logged_artifacts else FAIL) if enforced else PENDING
        )
        return CheckResult(name, status, f"The run has to have logged its {artifact}.")

    return [
        check_report_exists("extract_manifest_exists", MANIFEST, enforced=True),
        check_report_exists("load_raw_report_exists", LOAD, enforced=run.strict),
        check_report_exists("transform_report_exists", TRANSFORM, enforced=run.strict),
    ]
