"""Eleven completeness and consistency checks on a run's reports.

The fields that the checks need are extracted from each run's latest reports, and each check is an
expression over them, so auditing any number of runs takes one shuffle. Load, transform and quality
checks stay pending in a non-strict run. A malformed report fails its checks without failing
the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    size,
    try_variant_get,
    when,
)

from farehouse.audit.reports import get_latest_reports
from farehouse.functions.documents import (
    find_first,
    get_integer,
    get_object_keys,
    get_array,
    get_as_text,
    get_string,
)
from farehouse.operators.checks import FAIL, PASS, PENDING
from farehouse.sources.run_log import (
    LOAD,
    MANIFEST,
    PROFILE,
    QUALITY,
    RUN,
    STEP_REPORTS,
    TRANSFORM,
)
from farehouse.sources.tables import Table

REQUIRED_REPORTS = (PROFILE, MANIFEST, RUN)
STRICT_REQUIRED_REPORTS = (LOAD, TRANSFORM, QUALITY)
AUDITED_REPORTS = (*REQUIRED_REPORTS, *STRICT_REQUIRED_REPORTS)
STATUSES = (PASS, FAIL, PENDING)


class RunCheck(NamedTuple):
    """A check on one or more ``reports`` that passes when the SQL predicate ``holds`` is true for a run.

    ``details`` maps output column names to SQL expressions for the compared values.
    """

    name: str
    message: str
    reports: tuple[str, ...]
    holds: str
    strict_only: bool
    details: dict[str, str]

    @property
    def status(self) -> str:
        """SQL expression for the status of the check."""
        status_expr = f"if({self.holds}, '{PASS}', '{FAIL}')"
        return (
            f"if(strict, {status_expr}, '{PENDING}')"
            if self.strict_only
            else status_expr
        )

    @property
    def faults(self) -> dict[str, str]:
        """SQL expressions listing the tested, missing and unreadable reports and any parse errors, sorted by report."""

        def build_list_expr(template: str) -> str:
            return f"concat_ws(',', {', '.join(template.format(report) for report in sorted(self.reports))})"

        return {
            "tested": build_list_expr("'{0}'"),
            "missing": build_list_expr("if({0}_present, NULL, '{0}')"),
            "unreadable": build_list_expr("if({0}_usable, NULL, '{0}')"),
            "flaws": build_list_expr("if({0}_usable, NULL, '{0}: ' || {0}_flaw)"),
        }


def _build_comparison_exprs(metric: str, expected: str) -> dict[str, str]:
    return {
        "metric_value": f"nvl2({expected}, bigint({metric}), NULL)",
        "expected_value": f"nvl2({metric}, bigint({expected}), NULL)",
    }


EXISTENCE_CHECKS = [
    RunCheck(
        f"{artifact}_exists",
        f"The latest {artifact} of the run has to be a JSON object.",
        reports=(artifact,),
        holds=f"{artifact}_usable",
        strict_only=artifact in STRICT_REQUIRED_REPORTS,
        details={"present": f"{artifact}_present", "usable": f"{artifact}_usable"},
    )
    for artifact in AUDITED_REPORTS
]
STEP_ORDER_CHECK = RunCheck(
    "run_all_step_order_consistency",
    "Steps have to run in the prescribed order, each with a recorded result.",
    reports=(RUN,),
    holds="executed = recorded AND executed = slice(prescribed, 1, array_size(executed))",
    strict_only=False,
    details=_build_comparison_exprs("array_size(executed)", "array_size(recorded)"),
)
RUN_ID_CHECK = RunCheck(
    "run_id_consistency_across_reports",
    "Manifest, load report and run report have to carry one run id.",
    reports=(MANIFEST, LOAD, RUN),
    holds="manifest_run_id != '' AND manifest_run_id = load_run_id AND manifest_run_id = step_run_id",
    strict_only=True,
    details={
        name: f"nullif({name}, '')"
        for name in ("manifest_run_id", "load_run_id", "step_run_id")
    },
)
LOAD_COUNT_CHECK = RunCheck(
    "load_raw_step_count_consistency",
    "The load report has to list as many loads as the run report counts.",
    reports=(LOAD, RUN),
    holds="loads_listed = loads_counted",
    strict_only=True,
    details=_build_comparison_exprs("if(strict, loads_listed, NULL)", "loads_counted"),
)
TRANSFORM_COUNT_CHECK = RunCheck(
    "transform_step_count_consistency",
    "The transform report has to list as many tables as the run report counts.",
    reports=(TRANSFORM, RUN),
    holds="tables_listed = tables_counted",
    strict_only=True,
    details=_build_comparison_exprs(
        "if(strict, tables_listed, NULL)", "tables_counted"
    ),
)
QUALITY_STATUS_CHECK = RunCheck(
    "dq_overall_status_pass",
    "The quality gate has to have passed.",
    reports=(QUALITY,),
    holds=f"gate_status = '{PASS}'",
    strict_only=True,
    details={
        "metric_value": "if(strict, gate_status, NULL)",
        "expected_value": f"if(strict AND gate_fields > 0, '{PASS}', NULL)",
    },
)
ALL_CHECKS = [
    *EXISTENCE_CHECKS,
    STEP_ORDER_CHECK,
    RUN_ID_CHECK,
    LOAD_COUNT_CHECK,
    TRANSFORM_COUNT_CHECK,
    QUALITY_STATUS_CHECK,
]

# Evidence columns that hold the values a check compared, cast to strings.
DETAIL_COLUMNS = (
    "metric_value",
    "expected_value",
    *RUN_ID_CHECK.details,
    "executed_order",
    "recorded_steps",
    "expected_prefix",
)
_STEP_LIST_EXPRS = {
    "executed_order": "executed_names",
    "recorded_steps": "recorded_names",
    "expected_prefix": "slice(prescribed, 1, array_size(executed))",
}


def _extract_run_facts(log_df: DataFrame) -> DataFrame:
    """Extract the check inputs, one row per run. Spark prunes reports whose columns are unused."""
    manifest, load, transform, quality, run = map(
        col, (MANIFEST, LOAD, TRANSFORM, QUALITY, RUN)
    )
    entries = F.filter(
        get_array(run, "$.results"),
        lambda entry: get_object_keys(entry, "$").isNotNull(),
    )

    def find_step_entry(step: str) -> Column:
        return find_first(
            col("entries"),
            lambda entry: (get_as_text(entry, "$.step") == step)
            & get_object_keys(entry, "$.result").isNotNull(),
        )

    fact_exprs = {
        **{
            f"{artifact}_present": isnotnull(f"{artifact}_at")
            for artifact in AUDITED_REPORTS
        },
        **{f"{artifact}_usable": isnotnull(artifact) for artifact in AUDITED_REPORTS},
        **{f"{artifact}_flaw": col(f"{artifact}_flaw") for artifact in AUDITED_REPORTS},
        "executed_names": F.transform(
            get_array(run, "$.executed_order"), lambda step: get_string(step, "$")
        ),
        "recorded_names": F.transform(
            "entries", lambda entry: get_string(entry, "$.step")
        ),
        "prescribed": lit(list(STEP_REPORTS)),
        "executed": try_variant_get(run, "$.executed_order", "array<string>"),
        "recorded": F.transform("entries", lambda entry: get_as_text(entry, "$.step")),
        "manifest_run_id": get_as_text(manifest, "$.run_id"),
        "load_run_id": get_as_text(load, "$.run_id"),
        "step_run_id": get_as_text(
            find_step_entry("extract-upload"), "$.result.run_id"
        ),
        "loads_listed": array_size(get_array(load, "$.load_jobs")),
        "loads_counted": get_integer(
            find_step_entry("load-raw"), "$.result.table_count"
        ),
        "tables_listed": array_size(get_array(transform, "$.output_tables")),
        "tables_counted": get_integer(
            find_step_entry("transform"), "$.result.output_table_count"
        ),
        "gate_fields": size(get_object_keys(quality, "$")),
        "gate_status": get_string(quality, "$.overall_status"),
    }
    runs_df = get_latest_reports(log_df, AUDITED_REPORTS).withColumn("entries", entries)
    return runs_df.select(
        "run_key",
        "strict",
        "started_at",
        *[expr.alias(name) for name, expr in fact_exprs.items()],
    )


def _evaluate_checks(log_df: DataFrame, checks: Sequence[RunCheck]) -> DataFrame:
    def build_struct(check: RunCheck) -> str:
        details = "".join(f", {expr} AS {name}" for name, expr in check.details.items())
        return f"struct('{check.name}' AS name, {check.status} AS status{details})"

    return _extract_run_facts(log_df).selectExpr(
        "run_key", f"inline(array({', '.join(map(build_struct, checks))}))"
    )


def check_completeness(log_df: DataFrame) -> DataFrame:
    """Check that each report is ``present`` and ``usable``, returning six rows per run."""
    return _evaluate_checks(log_df, EXISTENCE_CHECKS)


def check_step_order(log_df: DataFrame) -> DataFrame:
    """Check that the executed steps are a prefix of the expected order and match the results, one row per run."""
    return _evaluate_checks(log_df, [STEP_ORDER_CHECK])


def check_run_id_consistency(log_df: DataFrame) -> DataFrame:
    """Return one row per run with the three run ids from its reports and whether they match."""
    return _evaluate_checks(log_df, [RUN_ID_CHECK])


def check_step_counts(log_df: DataFrame) -> DataFrame:
    """Check the load and transform table counts against the run report, returning two rows per run."""
    return _evaluate_checks(log_df, [LOAD_COUNT_CHECK, TRANSFORM_COUNT_CHECK])


def check_quality_status(log_df: DataFrame) -> DataFrame:
    """Check that the quality report records a pass, returning one row per run."""
    return _evaluate_checks(log_df, [QUALITY_STATUS_CHECK])


def evidence(log_df: DataFrame) -> DataFrame:
    """Return all eleven check results per run, with their messages and :data:`DETAIL_COLUMNS`.

    A failed check's ``cause`` is missing_report, unreadable_report or content, in that order of precedence.
    ``artifacts`` lists the affected reports, and ``error`` holds the parse errors of the unreadable ones.
    """

    def normalise_details(check: RunCheck) -> RunCheck:
        details = dict(check.details)
        if check is STEP_ORDER_CHECK:
            template = (
                f"nvl2({details['metric_value']}, array_join({{}}, ',', ''), NULL)"
            )
            details |= {
                name: template.format(expr) for name, expr in _STEP_LIST_EXPRS.items()
            }
        string_exprs = {
            name: f"string({details.get(name, 'NULL')})" for name in DETAIL_COLUMNS
        }
        return check._replace(
            details={"message": f"'{check.message}'", **string_exprs, **check.faults}
        )

    failure_expr = f"""
        CASE WHEN status != '{FAIL}' THEN NULL
            WHEN missing != '' THEN array('missing_report', missing, NULL)
            WHEN unreadable != '' THEN array('unreadable_report', unreadable, flaws)
            ELSE array('content', tested, NULL)
        END
    """
    checks_df = _evaluate_checks(
        log_df, [normalise_details(check) for check in ALL_CHECKS]
    ).withColumn("fault", F.expr(failure_expr))
    failure_cols = [
        col("fault")[i].alias(name)
        for i, name in enumerate(("cause", "artifacts", "error"))
    ]
    return checks_df.select(
        "run_key", "name", "status", "message", *failure_cols, *DETAIL_COLUMNS
    )


def verdicts(log_df: DataFrame) -> DataFrame:
    """Return one row per run with its start time, check counts by status and overall status.

    The outcome recorded by the run itself is ignored. ``log_df`` may be a streaming DataFrame.
    """
    status_exprs = ", ".join(check.status for check in ALL_CHECKS)
    runs_df = _extract_run_facts(log_df).selectExpr(
        "run_key", "started_at", f"array({status_exprs}) AS statuses"
    )
    count_exprs = [
        f"bigint(size(filter(statuses, s -> s = '{status}'))) AS {status}_count"
        for status in STATUSES
    ]
    return _with_overall_status(
        runs_df.selectExpr(
            "run_key",
            "started_at",
            "bigint(size(statuses)) AS total_checks",
            *count_exprs,
        )
    )


def summarise_checks(checks: DataFrame) -> DataFrame:
    """Aggregate existing :func:`evidence` rows into check counts and an overall status per run."""
    count_exprs = [
        count_if(col("status") == status).alias(f"{status}_count")
        for status in STATUSES
    ]
    return _with_overall_status(
        checks.groupBy("run_key").agg(count("*").alias("total_checks"), *count_exprs)
    )


def save_evidence(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``checks`` and ``verdicts`` tables under ``output_dir`` and return the checks."""
    checks_table = Table(log_df.sparkSession, f"{output_dir}/checks")
    checks_table.replace(evidence(log_df))
    Table(log_df.sparkSession, f"{output_dir}/verdicts").replace(
        summarise_checks(checks_table.read())
    )
    return checks_table.read()


def _with_overall_status(counts_df: DataFrame) -> DataFrame:
    overall_status = (
        when(col("fail_count") > 0, FAIL)
        .when(col("pending_count") > 0, PENDING)
        .otherwise(PASS)
    )
    return counts_df.withColumn("overall_status", overall_status)
