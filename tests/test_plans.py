"""Test physical plan properties that affect performance on a cluster."""

from __future__ import annotations

import re

import pytest

from farehouse.analytics import conversion
from farehouse.analytics import queries as analytics
from farehouse.audit import queries as audit
from farehouse.operators.reuse import materialise
from farehouse.plans import queries as plans
from farehouse.quality import queries as quality
from tests.support import data_folder


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def shuffle_keys(plan: str) -> list[str]:
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)#", plan))


def test_search_clean_shuffles_once_with_partial_aggregation(spark, plan_of):
    plan = plan_of(plans.search_clean(spark, data_folder("sf0.001")))
    assert shuffle_keys(plan) == ["request_id"]
    assert "partial_max" in plan


def test_large_mart_shuffles_searches_once_and_broadcasts_only_dimensions(
    spark, settings, plan_of
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8kb"})
    plan = plan_of(plans.booking_enriched(spark, data_folder("sf0.01")))
    assert shuffle_keys(plan) == ["booking_id", "request_id", "request_id"]
    assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (1, 3)


def test_no_broadcast_when_all_tables_exceed_threshold(spark, settings, plan_of):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1b"})
    assert "Broadcast" not in plan_of(
        plans.booking_enriched(spark, data_folder("sf0.001"))
    )


def test_audit_summary_shuffles_once(spark, plan_of):
    assert shuffle_keys(
        plan_of(audit.audit_summary(spark, data_folder("sf0.001")))
    ) == ["run_key"]


def test_cohort_retention_uses_column_pruning_and_predicate_pushdown(
    spark, settings, plan_of
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    tables = [
        materialise(query(spark, data_folder("sf0.001")))
        for query in (plans.search_clean, plans.booking_clean)
    ]
    plan = plan_of(conversion.compute_cohort_retention(*tables))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "request_id:string",
        "request_id:string,user_id:string,created_at:timestamp",
    ]
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(created_at)]" in plan


@pytest.mark.parametrize(
    "query",
    [
        plans.search_reject,
        quality.column_profile,
        quality.delivery_drift,
        analytics.booking_attribution,
        analytics.booking_search_recovery,
        analytics.abandoned_searches,
        analytics.search_bursts,
        analytics.fare_outliers,
    ],
)
def test_plan_avoids_python_udfs_and_non_equi_joins(
    spark, unruly_folder, at_scale, plan_of, query
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", plan_of(query(spark, unruly_folder))
    )
