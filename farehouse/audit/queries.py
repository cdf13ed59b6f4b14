"""Audit queries over the ``run_reports`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.audit import evidence, operations
from farehouse.sources.delivery import read_table
from farehouse.sources.files import scratch_folder


def _read_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_reports")


def _materialise_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return evidence.save_evidence(
        _read_run_reports(spark, data_dir),
        output_dir or scratch_folder(spark, "evidence"),
    )


def audit_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the eleven check results per run, saving them and each run's verdict under ``output_dir``."""
    checks_df = _materialise_evidence(spark, data_dir, output_dir)
    return checks_df.select(
        "run_key", "name", "status", "message", "metric_value", "expected_value"
    )


def audit_failure_causes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the evidence and return each failed check's cause: a missing or malformed report, or mismatched values."""
    return (
        _materialise_evidence(spark, data_dir, output_dir)
        .filter("cause IS NOT NULL")
        .drop("status", "message")
    )


def audit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each of a run's six reports exists and is readable."""
    return evidence.check_completeness(_read_run_reports(spark, data_dir))


def audit_step_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's steps ran in the expected order and match its recorded results."""
    return evidence.check_step_order(_read_run_reports(spark, data_dir))


def audit_run_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's manifest, load report and run report have the same run id."""
    return evidence.check_run_id_consistency(_read_run_reports(spark, data_dir))


def audit_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's load and transform table counts against its run report."""
    return evidence.check_step_counts(_read_run_reports(spark, data_dir))


def audit_dq_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's quality gate is recorded as passed."""
    return evidence.check_quality_status(_read_run_reports(spark, data_dir))


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's overall audit status, with its counts of passed, failed and pending checks."""
    return evidence.verdicts(_read_run_reports(spark, data_dir)).drop("started_at")


def dq_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each run's quality status from its checks and compare it with the recorded status."""
    return operations.recompute_quality_verdicts(_read_run_reports(spark, data_dir))


def run_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily run counts and durations by outcome: pass, the failed step or unknown."""
    return operations.summarise_daily_outcomes(_read_run_reports(spark, data_dir))


def run_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run for dropped or duplicated rows between the landing, raw and staging layers."""
    return operations.reconcile_row_counts(_read_run_reports(spark, data_dir))


def dq_check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly failure and violation counts for each quality check across all runs."""
    return operations.summarise_check_history(_read_run_reports(spark, data_dir))
