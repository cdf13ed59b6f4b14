"""Test warehouse maintenance jobs: dimension updates, publishing and user data erasure."""

from __future__ import annotations

import json
from datetime import timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farehouse.errors import IncompleteErasureError
from farehouse.plans import queries as plans
from farehouse.plans.dimensions import clean_airports, clean_providers
from farehouse.refresh import erasure, job, lists, publishing, queries
from farehouse.refresh.warehouse import MART, Warehouse
from farehouse.sources import files
from farehouse.sources.delivery import Delivery
from farehouse.sources.tables import Table
from tests.rows import (
    AIRPORTS,
    DAY,
    PROVIDERS,
    at,
    booking,
    create_source_df,
    search,
    write_folder,
)
from tests.support import assert_same, records, to_sorted_tuples

CUTOFF = at(DAY).replace(tzinfo=timezone.utc)
FACTS = {
    "flight_bookings": [
        booking("early"),
        booking(None, 40 * DAY, provider_id=2, request_id="R2"),
    ],
    "flight_searches": [
        search("R1", 0, user_id="lapsed"),
        search("R1", -1, user_id="lapsed"),
        search("R2", 0, user_id="active"),
        search("R3", DAY, user_id="active", price=-1.0),
    ],
}


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    target = Warehouse(spark, str(tmp_path / "a warehouse"))
    job.refresh(
        Delivery.first(spark, write_folder(tmp_path / "data", **FACTS)), target, "run-1"
    )
    return target


def stored_users(warehouse: Warehouse) -> set[str]:
    parquet_files = map(pq.ParquetFile, Path(warehouse.root).rglob("*.parquet"))
    return {
        row.get("user_id")
        for parquet_file in parquet_files
        for row in parquet_file.read().to_pylist()
    } - {None}


def test_dimension_update_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, warehouse
):
    mart = warehouse.table(MART)
    providers = [*PROVIDERS, {"id": 2, "name": "a"}, {"id": 2, "name": "b"}]
    providers_df = clean_providers(create_source_df(spark, "providers", providers))
    february_paths = mart.locations({"2026-02"})
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "replace", None)
        lists.apply(warehouse, providers=providers_df)
    expected_df = plans.booking_enriched(
        spark, write_folder(tmp_path / "later", **FACTS, providers=providers)
    )
    for _ in range(2):
        lists.apply(warehouse, providers=providers_df)
        assert_same(mart.read(), expected_df)
    assert mart.locations({"2026-02"}) == february_paths
    assert_same(warehouse.table("provider_clean").read(), providers_df)


def test_airport_code_case_or_whitespace_change_does_not_rewrite_mart(spark, warehouse):
    paths_before = warehouse.table(MART).locations()
    reformatted_airports = [
        row | {"airport_code": f" {row['airport_code'].swapcase()}"} for row in AIRPORTS
    ]
    lists.apply(
        warehouse,
        airports=clean_airports(
            create_source_df(spark, "airports", reformatted_airports)
        ),
    )
    assert warehouse.table(MART).locations() == paths_before


def test_external_reader_finds_all_current_tables_via_catalogue(
    spark, tmp_path, unruly_folder
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    report_rows = records(queries.publish_tables(spark, unruly_folder, warehouse.root))
    entries = map(
        json.loads,
        Path(warehouse.root, "published", "catalogue.json").read_text().splitlines(),
    )
    locations = {
        (entry["layer"], entry["table_name"]): entry["location"] for entry in entries
    }
    assert len(report_rows) == len(locations) == 11
    for layer, name, table in warehouse.current_tables():
        actual = pq.read_table(locations[layer, name])
        assert (
            actual.schema.remove_metadata()
            == table.read().toArrow().schema.remove_metadata()
        )
        assert sorted(map(repr, records(actual))) == sorted(
            map(repr, records(table.read()))
        )
        entry = {
            "layer": layer,
            "table_name": name,
            "location": locations[layer, name],
            "row_count": actual.num_rows,
        }
        assert (
            entry | {"column_names": ",".join(sorted(actual.column_names))}
            in report_rows
        )


def test_publish_is_idempotent_and_new_session_reads_tables_by_name(spark, warehouse):
    publishing.publish(warehouse)
    paths_before = sorted(Path(warehouse.root).rglob("*.parquet"))
    publishing.publish(warehouse)
    assert sorted(Path(warehouse.root).rglob("*.parquet")) == paths_before
    publishing.register(spark, publishing.catalogue_path(warehouse))
    new_session = spark.newSession()
    assert new_session.sql("SELECT * FROM mart.booking_enriched").count() == 2
    assert (
        new_session.table("staging.booking_reject").columns
        == warehouse.table("booking_reject").read().columns
    )


def test_erasure_removes_lapsed_user_ids_from_all_files_when_retried(warehouse):
    publishing.publish(warehouse)
    tables_before = {
        name: table.read().drop("user_id").toArrow()
        for _, name, table in warehouse.current_tables()
    }
    original_publish = Table._publish

    def fail_on_mart_publish(table, version):
        if table.path.endswith(MART):
            raise InterruptedError("stopped by the test")
        original_publish(table, version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", fail_on_mart_publish)
        erasure.erase_lapsed_users(warehouse, CUTOFF)
    counts_df = erasure.erase_lapsed_users(warehouse, CUTOFF)
    assert to_sorted_tuples(counts_df.filter("erased_rows > 0")) == [
        ("mart", MART, None, 2, 1, 1, 1)
    ]
    assert stored_users(warehouse) == {"active"}
    for _, name, table in warehouse.current_tables():
        assert_same(table.read().drop("user_id"), tables_before[name])
    paths_after_erasure = sorted(Path(warehouse.root).rglob("*.parquet"))
    assert (
        erasure.erase_lapsed_users(warehouse, CUTOFF)
        .filter("erased_rows > 0")
        .isEmpty()
    )
    assert sorted(Path(warehouse.root).rglob("*.parquet")) == paths_after_erasure


def test_erasure_reports_but_does_not_delete_files_written_by_another_application(
    warehouse, monkeypatch
):
    (landing_path,) = warehouse.landing("run-1", "search").locations()
    monkeypatch.setattr(files, "_OWN_FOLDERS", set())
    with pytest.raises(IncompleteErasureError) as exc_info:
        erasure.erase_lapsed_users(warehouse, CUTOFF)
    assert landing_path in exc_info.value.paths and all(
        Path(path).exists() for path in exc_info.value.paths
    )
    assert to_sorted_tuples(warehouse.table(MART).read().select("user_id")) == [
        ("active",),
        (None,),
    ]
