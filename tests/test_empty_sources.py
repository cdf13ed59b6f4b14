"""Test that every query handles empty source tables."""

from __future__ import annotations

import pytest

from tests.support import QUERIES

# These reports return one row per source, table, column or check even when the input is empty.
FIXED_ROW_COUNTS = {
    "source_profile": 4,
    "land_snapshot": 8,
    "load_raw": 8,
    "build_layers": 7,
    "dq_report": 11,
    "refresh_all": 30,
    "refresh_all_upsert": 30,
    "refresh_resume": 30,
    "upsert_merge_log": 3,
    "publish_tables": 11,
    "erase_lapsed_users": 6,
    "dq_raw_violations": 10,
    "dq_violation_counts": 8,
    "column_profile": 40,
    "delivery_drift": 12,
}


@pytest.fixture(scope="module")
def results(spark, run_side_by_side, empty_folder):
    return run_side_by_side(QUERIES, spark, empty_folder)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_sources_return_no_rows_or_zero_counts(results, name):
    rows = results[name].result().to_pylist()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    assert not any(
        row.get(column)
        for row in rows
        for column in ("row_count", "metric_value", "mart_rows", "distance")
    )
