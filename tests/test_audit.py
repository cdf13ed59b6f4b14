"""Test audit checks on runs that each have one known defect. The invalid report bodies are synthetic."""

from __future__ import annotations

import json

from pyspark.sql.functions import col

from farehouse.audit import evidence
from farehouse.functions.documents import parse_json_object
from farehouse.sources.tables import Table
from tests.rows import create_source_df, make_log_rows, make_valid_reports
from tests.support import assert_same, records, table, to_sorted_tuples


def make_modified_reports(artifact: str, old: str, new: str) -> dict:
    reports = make_valid_reports()
    assert old in json.dumps(reports[artifact])
    return reports | {artifact: json.dumps(reports[artifact]).replace(old, new, 1)}


DEFECT_CASES = {
    "sound": (make_valid_reports(), set()),
    "cut short": (
        make_modified_reports("profile_summary", "}", ""),
        {"profile_summary_exists"},
    ),
    "other run id": (
        make_modified_reports("load_raw_report", "run-1", "run-2"),
        {"run_id_consistency_across_reports"},
    ),
    "steps swapped": (
        make_modified_reports(
            "run_all_report", '"transform", "dq"', '"dq", "transform"'
        ),
        {"run_all_step_order_consistency"},
    ),
    "wrong count": (
        make_modified_reports("run_all_report", '"table_count": 2', '"table_count": 3'),
        {"load_raw_step_count_consistency"},
    ),
    "quoted count": (
        make_modified_reports("run_all_report", ": 4", ': "4"'),
        {"transform_step_count_consistency"},
    ),
    "gate failed": (
        make_modified_reports("dq_report", "pass", "fail"),
        {"dq_overall_status_pass"},
    ),
    "no body": (
        make_valid_reports() | {"dq_report": None},
        {"dq_report_exists", "dq_overall_status_pass"},
    ),
}


def test_each_defect_fails_only_expected_checks(spark):
    log_df = create_source_df(
        spark,
        "run_reports",
        [
            row
            for run, (reports, _) in DEFECT_CASES.items()
            for row in make_log_rows(run, reports)
        ],
    )
    failed_df = (
        evidence.evidence(log_df).filter("status != 'pass'").select("run_key", "name")
    )
    assert set(to_sorted_tuples(failed_df)) == {
        (run, name) for run, (_, names) in DEFECT_CASES.items() for name in names
    }


def test_saved_evidence_includes_failure_causes(spark, tmp_path):
    runs = {
        run: DEFECT_CASES[run][0]
        for run in ("other run id", "steps swapped", "no body")
    }
    runs["no manifest"] = {
        name: body
        for name, body in make_valid_reports().items()
        if name != "extract_upload_manifest"
    }
    log_df = create_source_df(
        spark,
        "run_reports",
        [row for run, reports in runs.items() for row in make_log_rows(run, reports)],
    )
    failed_df = evidence.save_evidence(log_df, str(tmp_path)).filter(
        "status = 'fail' AND name NOT LIKE '%exists'"
    )
    assert to_sorted_tuples(
        failed_df.select("run_key", "cause", "artifacts", "error")
    ) == [
        ("no body", "unreadable_report", "dq_report", "dq_report: the body is null"),
        ("no manifest", "missing_report", "extract_upload_manifest", None),
        (
            "other run id",
            "content",
            "extract_upload_manifest,load_raw_report,run_all_report",
            None,
        ),
        ("steps swapped", "content", "run_all_report", None),
    ]
    failures = {row["run_key"]: row for row in records(failed_df)}
    assert [
        failures["other run id"][name] for name in evidence.RUN_ID_CHECK.details
    ] == ["run-1", "run-2", "run-1"]
    assert (
        failures["steps swapped"]["executed_order"]
        == "profile,extract-upload,load-raw,dq,transform"
    )


def test_incomplete_non_strict_run_is_pending(spark):
    reports = {
        "profile_summary": {},
        "extract_upload_manifest": {},
        "run_all_report": {"executed_order": [], "results": []},
    }
    log_df = create_source_df(
        spark, "run_reports", make_log_rows("early", reports, strict=False)
    )
    assert to_sorted_tuples(evidence.verdicts(log_df).drop("started_at")) == [
        ("early", 11, 4, 0, 7, "pending")
    ]


def test_malformed_latest_report_does_not_fall_back_to_earlier_version(spark):
    log_df = create_source_df(
        spark,
        "run_reports",
        make_log_rows("run", make_valid_reports())
        + make_log_rows("run", {"profile_summary": "{"}, seconds=1),
    )
    invalid_df = evidence.check_completeness(log_df).filter("NOT usable")
    assert to_sorted_tuples(invalid_df) == [
        ("run", "profile_summary_exists", "fail", True, False)
    ]


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    valid = ["{}", ' {"a": [1]}\n', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": [1',
    ]
    bodies_df = table(spark, "body STRING", [(body,) for body in valid + invalid])
    assert [
        row["body"]
        for row in records(bodies_df.filter(parse_json_object(col("body")).isNotNull()))
    ] == valid


def test_saved_evidence_includes_all_verdicts(spark, tmp_path, unruly_folder):
    log_df = spark.read.parquet(f"{unruly_folder}/run_reports.parquet")
    evidence.save_evidence(log_df, str(tmp_path))
    assert_same(
        Table(spark, f"{tmp_path}/verdicts").read(),
        evidence.verdicts(log_df).drop("started_at"),
    )
