"""Data quality checks. Each check counts violations in a table and passes if there are none."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, zeroifnull

from farehouse.operators.joins import union_by_name

PASS, FAIL, PENDING = "pass", "fail", "pending"


@dataclass(frozen=True)
class NoRowsWhere:
    """Counts the rows for which the SQL condition ``violation`` is true."""

    name: str
    message: str
    violation: str


@dataclass(frozen=True)
class UniqueKey:
    """Counts the values of ``key`` that occur more than once, treating nulls as equal."""

    name: str
    message: str
    key: str


Check = NoRowsWhere | UniqueKey


@dataclass(frozen=True)
class CheckResult:
    """The result of one check. ``error`` holds the reason if the check could not be evaluated."""

    name: str
    status: str
    message: str
    metric_value: int | None = None
    expected_value: int | None = None
    error: str | None = None


def compute_check_metrics(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return ``name``, ``metric_value`` and the table's ``row_count`` for each check.

    All row conditions are evaluated in one pass without a shuffle; a unique key check shuffles only its key.
    """
    row_checks = [check for check in checks if isinstance(check, NoRowsWhere)]
    metric_dfs = [
        df.groupBy(check.key)
        .agg(count("*").alias("rows"))
        .agg(
            zeroifnull(F.sum("rows")).alias("row_count"),
            count_if(col("rows") > 1).alias(check.name),
        )
        for check in checks
        if isinstance(check, UniqueKey)
    ]
    if row_checks:
        violation_counts = [
            count_if(expr(check.violation)).alias(check.name) for check in row_checks
        ]
        metric_dfs.append(df.agg(count("*").alias("row_count"), *violation_counts))
    return union_by_name(
        wide_df.unpivot("row_count", None, "name", "metric_value")
        for wide_df in metric_dfs
    )


def run_checks(
    read_table: Callable[[], DataFrame], checks: Sequence[Check]
) -> list[CheckResult]:
    """Run the checks for one table. A check that raises fails with its error and does not affect the others.

    Checks are evaluated together, and retried individually only if that raises, to isolate the failure.
    """
    try:
        metrics = dict(
            compute_check_metrics(read_table(), checks)
            .select("name", "metric_value")
            .collect()
        )
    except Exception as error:
        if len(checks) == 1:
            return [
                CheckResult(
                    checks[0].name, FAIL, checks[0].message, None, 0, str(error)
                )
            ]
        return [
            result for check in checks for result in run_checks(read_table, [check])
        ]
    return [
        CheckResult(
            check.name,
            FAIL if metrics[check.name] else PASS,
            check.message,
            metrics[check.name],
            0,
        )
        for check in checks
    ]


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count`` and ``distinct_rows``."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = row_counts.groupBy(col(key).cast("string").alias("key_value")).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return key_counts.filter("row_count > 1")
