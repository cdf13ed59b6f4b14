"""Helpers for discovering the library's queries and comparing their results with DuckDB."""

from __future__ import annotations

import importlib
import inspect
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.session import create_summary_df
from farehouse.statements import statement

PACKAGES = ("plans", "refresh", "quality", "audit", "analytics", "streaming", "models")
QUERIES = {
    name: query
    for module in (
        importlib.import_module(f"farehouse.{package}.queries") for package in PACKAGES
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def data_folder(name: str) -> str:
    """Return the path of the named data directory under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@cache
def _connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    return _connection(data_dir).sql(sql).to_arrow_table()


def expected(data_dir: str, name: str, select_sql: str = "FROM result") -> pa.Table:
    """Run the named reference SQL statement, optionally applying ``select_sql`` to its result."""
    return run_sql(data_dir, f"WITH result AS ({statement(name)}) {select_sql}")


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame from tuples. Naive timestamps are interpreted as UTC."""
    column_names = StructType.fromDDL(schema).names
    return create_summary_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with naive UTC timestamps regardless of the system time zone."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in arrow_table.to_pylist()
    ]


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by non-float values first so the order is robust to rounding errors."""

    def sort_key(row: tuple) -> tuple:
        return [repr(value) for value in row if not isinstance(value, float)], repr(row)

    return sorted((tuple(row.values()) for row in records(result)), key=sort_key)


def assert_same(actual: DataFrame | pa.Table, reference: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding errors."""
    actual, reference = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, reference)
    )
    assert _columns(actual) == _columns(reference)
    assert actual.num_rows == reference.num_rows
    for row, reference_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(reference)
    ):
        assert row == reference_row or all(
            map(_close, row, reference_row)
        ), f"{row} != {reference_row}"


def measure_data_transfer(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run ``action`` and return the bytes its jobs ``shuffled`` and ``collected`` (as results or for broadcasts)."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    )
    # Stage info may be missing: Spark evicts skipped stages first once it reaches its retention limit.
    for stage_id in filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(shuffled=stage.shuffleWriteBytes(), collected=stage.resultSize())
    return metrics


def _columns(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].removeprefix("large_"))
        for field in arrow_table.schema
    ]


def _close(actual, reference) -> bool:
    if isinstance(actual, float) and isinstance(reference, float):
        return math.isclose(actual, reference, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(reference)
        )
    return actual == reference
