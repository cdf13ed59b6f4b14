"""Run a refresh end to end, or resume an interrupted one."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from farehouse.audit import evidence
from farehouse.errors import StepFailedError
from farehouse.operators.checks import FAIL, PASS
from farehouse.quality.mandatory import CHECKS
from farehouse.refresh.steps import STEPS
from farehouse.refresh.warehouse import Run, Summary, Warehouse
from farehouse.session import create_summary_df
from farehouse.sources.delivery import Delivery
from farehouse.sources.run_log import (
    EVIDENCE,
    QUALITY,
    REQUEST,
    RUN,
    STEP_REPORTS,
    read_log,
)

_LOGGER = logging.getLogger(__name__)

# Step -> (report field that lists its entries, entry name field, entry metric field).
_OVERVIEW_FIELDS = {
    "profile": ("file_profiles", "dataset", "row_count"),
    "extract-upload": ("landed_files", "dataset", "row_count"),
    "load-raw": ("load_jobs", "dataset", "loaded_rows"),
    "transform": ("output_tables", "table_name", "row_count"),
    "dq": ("checks", "name", "metric_value"),
}


def refresh(
    delivery: Delivery,
    warehouse: Warehouse,
    run_id: str,
    strict: bool = True,
    mart_mode: str = "replace",
) -> Run:
    """Run all five steps, raising :class:`StepFailedError` on the first failure.

    A run report and an audit of the run's reports are logged on both success and failure. Tables
    published before a failure are not rolled back.
    """
    run = Run.begin(warehouse, run_id, delivery, strict, mart_mode)
    finish(run)
    return run


def resume(spark: SparkSession, root: str, run_id: str) -> Run:
    """Resume an interrupted or failed run as a new attempt, skipping completed steps."""
    run = Run.reopen(spark, root, run_id).next_attempt()
    finish(run)
    return run


def finish(run: Run) -> None:
    """Execute the remaining steps of a started run, then log its run report and audit."""
    completed_steps = finished_steps(run)
    for name, step in STEPS.items():
        try:
            if name not in completed_steps:
                completed_steps[name] = step(run)
        except Exception as error:
            _finalise_run(run, completed_steps, name, str(error))
            raise StepFailedError(name, error, run.log.path_of(RUN)) from error
    _finalise_run(run, completed_steps)
    _LOGGER.info(
        "Run %s passed; the run report is %s", run.run_id, run.log.path_of(RUN)
    )


def finished_steps(run: Run) -> dict[str, Summary]:
    """Return the summaries of the steps that do not need to be rerun, keyed by step name."""
    reports = _current_reports(run)
    return {
        step: report["summary"]
        for step, report in reports.items()
        if report.get("overall_status") != FAIL
    }


def summary(run: Run) -> Summary:
    """Return the summaries of completed steps and the paths of the latest step, run and audit reports."""
    report_paths = {
        artifact: run.log.path_of(artifact)
        for artifact in (*STEP_REPORTS.values(), RUN, EVIDENCE)
    }
    existing_paths = {artifact: path for artifact, path in report_paths.items() if path}
    return {
        "run_id": run.run_id,
        "steps": finished_steps(run),
        "reports": existing_paths,
    }


def overview(run: Run) -> DataFrame:
    """Return one row per source, table and quality rule in the run's reports, with the attempt that produced it."""
    rows = []
    for step, report in _current_reports(run).items():
        entries_field, name_field, metric_field = _OVERVIEW_FIELDS[step]
        for entry in rule_results(run) if step == "dq" else report[entries_field]:
            row = {
                "step": step,
                "name": entry[name_field],
                "metric_value": entry[metric_field],
                "attempt": report["attempt"],
            }
            rows.append({**row, "status": entry["status"] if step == "dq" else "done"})
    return create_summary_df(
        run.spark,
        rows,
        "step STRING, name STRING, metric_value BIGINT, status STRING, attempt BIGINT",
    )


def rule_results(run: Run) -> list[dict[str, Any]]:
    """Return the mandatory rule results from the run's quality report, excluding checks on other reports."""
    rule_names = {check.name for checks in CHECKS.values() for check in checks}
    return [
        result
        for result in run.log.latest(QUALITY)["checks"]
        if result["name"] in rule_names
    ]


def _current_reports(run: Run) -> dict[str, dict[str, Any]]:
    """Return each step's latest report, stopping at the first that is missing or older than its input."""
    positions = run.log.positions()
    reports = {}
    previous_position = positions.get(REQUEST, 0)
    for step, artifact in STEP_REPORTS.items():
        if positions.get(artifact, 0) <= previous_position:
            break
        reports[step], previous_position = run.log.latest(artifact), positions[artifact]
    return reports


def _finalise_run(
    run: Run,
    completed_steps: dict[str, Summary],
    failed_step: str | None = None,
    error: str | None = None,
) -> None:
    run.report(
        RUN,
        overall_status=FAIL if failed_step else PASS,
        failed_step=failed_step,
        error_message=error,
        executed_order=list(completed_steps),
        results=[
            {"step": step, "result": summary}
            for step, summary in completed_steps.items()
        ],
    )
    try:
        _log_audit(run)
    except Exception:
        _LOGGER.exception(
            "The reports of run %s could not be audited; its outcome stands.",
            run.run_id,
        )


def _log_audit(run: Run) -> None:
    checks = evidence.evidence(read_log(run.spark, run.log.path)).toArrow()
    audit_summary = evidence.summarise_checks(run.spark.createDataFrame(checks)).first()
    run.report(
        EVIDENCE,
        **audit_summary.asDict(),
        checks=checks.drop_columns("run_key").to_pylist(),
    )
