"""Test the tables and logs written by successful, failed and interrupted refresh runs."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farehouse.__main__ import main
from farehouse.audit import evidence, operations
from farehouse.errors import QualityGateError, MissingInputError, StepFailedError
from farehouse.plans import queries as plans
from farehouse.plans.staging import Staging
from farehouse.refresh import inventory, job, layers, queries, steps
from farehouse.refresh.incremental import IncrementalMart
from farehouse.refresh.warehouse import MART, STAGING_TABLES, Run, Warehouse
from farehouse.sources import run_log
from farehouse.sources.delivery import DATASETS, Delivery
from tests.rows import (
    AIRPORTS,
    DAY,
    PROVIDERS,
    booking,
    search,
    typed_bookings,
    typed_searches,
    write_folder,
    write_table,
)
from tests.support import assert_same, to_sorted_tuples


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def sound_folder(tmp_path) -> str:
    return write_folder(
        tmp_path / "sound",
        flight_bookings=[booking(), booking(None)],
        flight_searches=[search(), search()],
    )


@pytest.fixture
def sound(spark, sound_folder) -> Delivery:
    return Delivery.first(spark, sound_folder)


def stop(*_, **__):
    raise InterruptedError("stopped by the test")


def test_valid_delivery_passes_refresh_and_run_log_audit(sound, warehouse):
    run = job.refresh(sound, warehouse, "run-1")
    assert run.log.latest(run_log.RUN)["executed_order"] == list(run_log.STEP_REPORTS)
    report = run.log.latest(run_log.EVIDENCE)
    assert (report["overall_status"], report["pass_count"], len(report["checks"])) == (
        "pass",
        11,
        11,
    )
    assert to_sorted_tuples(
        operations.reconcile_row_counts(warehouse.run_reports())
    ) == [
        ("run-1", "booking", 2, 2, 2, 0, "pass"),
        ("run-1", "search", 2, 2, 1, 1, "pass"),
    ]
    assert operations.recompute_quality_verdicts(warehouse.run_reports()).first().agrees
    warehouse.create_views()
    assert to_sorted_tuples(
        warehouse.spark.sql("SELECT reject_reason FROM search_reject")
    ) == [("duplicate_not_latest",)]


def test_refresh_reports_all_missing_sources_and_logs_failure(spark, sound, warehouse):
    incomplete_delivery = Delivery(
        spark,
        sound.paths
        | {"booking": f"{warehouse.root}/absent", "provider": f"{warehouse.root}/gone"},
    )
    with pytest.raises(StepFailedError, match="profile.*provider.*booking"):
        job.refresh(incomplete_delivery, warehouse, "run-1")
    log = warehouse.log("run-1")
    assert (
        log.latest(run_log.RUN)["failed_step"],
        log.latest(run_log.RUN)["results"],
    ) == ("profile", [])
    assert log.latest(run_log.EVIDENCE)["overall_status"] == "fail"
    assert [path.name for path in Path(warehouse.root).iterdir()] == ["reports"]


def test_failed_quality_check_fails_run_but_keeps_tables_and_report(
    spark, tmp_path, warehouse
):
    delivery = Delivery.first(
        spark,
        write_folder(tmp_path / "undated", flight_bookings=[booking(created_at=None)]),
    )
    with pytest.raises(StepFailedError, match="dq") as exc_info:
        job.refresh(delivery, warehouse, "run-1")
    assert exc_info.value.__cause__.names == [
        "booking_created_at_timestamp_compatibility"
    ]
    assert warehouse.log("run-1").latest(run_log.QUALITY)["overall_status"] == "fail"
    for error, artifact in [
        (exc_info.value, run_log.RUN),
        (exc_info.value.__cause__, run_log.QUALITY),
    ]:
        assert (
            error.report in str(error)
            and json.loads(Path(error.report).read_text())["artifact"] == artifact
        )
    assert warehouse.table(MART).read().count() == 1
    with pytest.raises(StepFailedError, match="dq"):
        job.resume(spark, warehouse.root, "run-1")


def test_non_strict_run_leaves_quality_rules_pending(spark, tmp_path, warehouse):
    delivery = Delivery.first(
        spark,
        write_folder(tmp_path / "undated", flight_bookings=[booking(created_at=None)]),
    )
    log = job.refresh(delivery, warehouse, "run-1", strict=False).log
    assert [check["status"] for check in log.latest(run_log.QUALITY)["checks"]] == [
        "pass",
        "pending",
        "pending",
        "pending",
    ]
    assert log.latest(run_log.EVIDENCE)["overall_status"] == "pending"


def test_audit_error_does_not_change_run_status(sound, warehouse, monkeypatch):
    monkeypatch.setattr(evidence, "evidence", stop)
    assert (
        job.refresh(sound, warehouse, "run-1").log.latest(run_log.RUN)["overall_status"]
        == "pass"
    )


def test_steps_reject_inputs_from_another_run(sound, warehouse):
    superseded_run = Run.begin(warehouse, "run-1", sound)
    steps.land(superseded_run)
    steps.load_raw(superseded_run)
    job.refresh(sound, warehouse, "run-2")
    new_run = Run.begin(warehouse, "run-3", sound)
    assert job.finished_steps(new_run) == {}
    for step, run in [
        (steps.load_raw, new_run),
        (steps.transform, new_run),
        (steps.transform, superseded_run),
    ]:
        with pytest.raises(MissingInputError):
            step(run)
    with pytest.raises(
        QualityGateError, match="transform_report_exists, mandatory_business_rules"
    ):
        steps.check_quality(new_run)
    assert job.finished_steps(Run.begin(warehouse, "run-2", sound)) == {}


@pytest.mark.parametrize(
    "landed",
    [
        [],
        [{"dataset": "booking"}],
        [{"dataset": "booking", "landing_path": "/no/such/place"}],
    ],
)
def test_load_raw_requires_manifest_with_existing_snapshots(sound, warehouse, landed):
    run = Run.begin(warehouse, "run-1", sound)
    run.report(run_log.MANIFEST, landed_files=landed)
    with pytest.raises(MissingInputError):
        steps.load_raw(run)


def test_landing_merges_schemas_across_source_files(spark, tmp_path, sound, warehouse):
    write_table(tmp_path / "parts" / "a.parquet", "providers", PROVIDERS)
    pq.write_table(
        pa.table({"id": [2, 3], "remark": ["new", None]}),
        tmp_path / "parts" / "b.parquet",
    )
    run = Run.begin(
        warehouse,
        "run-1",
        Delivery(spark, sound.paths | {"provider": str(tmp_path / "parts")}),
    )
    steps.land(run)
    (landed,) = [
        entry
        for entry in run.log.latest(run_log.MANIFEST)["landed_files"]
        if entry["dataset"] == "provider"
    ]
    assert (landed["row_count"], landed["columns"]) == (
        3,
        ["id", "name", "slug", "is_active", "remark"],
    )


def test_landing_rerun_leaves_one_plain_parquet_copy_per_source(
    spark, sound_folder, sound, warehouse
):
    steps.land(Run.begin(warehouse, "run-1", sound))
    write_table(Path(sound.paths["booking"]), "flight_bookings", [booking("corrected")])
    run = Run.begin(warehouse, "run-1", Delivery.first(spark, sound_folder))
    steps.land(run)
    for entry in run.log.latest(run_log.MANIFEST)["landed_files"]:
        source_df = spark.read.parquet(entry["source_path"])
        assert_same(spark.read.parquet(entry["landing_path"]), source_df)
        landed_df = spark.read.parquet(
            f"{warehouse.root}/landing/run-1/{entry['dataset']}",
            recursiveFileLookup=True,
        )
        assert landed_df.count() == source_df.count() == entry["row_count"]


def test_rejects_are_published_in_place(sound, warehouse):
    job.refresh(sound, warehouse, "run-1")
    (clean_path,), (reject_path,) = (
        warehouse.table(name).locations() for name in ("search_clean", "search_reject")
    )
    assert (
        Path(clean_path).parent == Path(reject_path).parent
        and Path(clean_path).with_name("_SUCCESS").exists()
    )


def test_landing_retains_earlier_snapshots_and_raw_holds_only_latest(
    spark, unruly_folder, warehouse
):
    queries.load_raw(spark, unruly_folder, warehouse.root)
    first = Delivery.first(spark, unruly_folder)
    second = Delivery.following(spark, unruly_folder)
    for dataset in DATASETS:
        for table, delivery in [
            (warehouse.landing(queries.FIRST_RUN, dataset.name), first),
            (warehouse.raw(dataset.name), second),
        ]:
            source_df = delivery.read(dataset.name)
            assert table.read().schema == source_df.schema
            assert sorted(map(repr, table.read().collect())) == sorted(
                map(repr, source_df.collect())
            )


def test_resumed_run_matches_uninterrupted_run_and_lands_only_once(
    spark, unruly_folder, warehouse
):
    queries.refresh_resume(spark, unruly_folder, warehouse.root)
    for name in (*STAGING_TABLES, MART):
        actual_df = warehouse.table(name).read()
        expected_df = getattr(plans, name)(spark, unruly_folder)
        assert actual_df.dtypes == expected_df.dtypes
        assert_same(
            actual_df.drop("rejected_at_utc"), expected_df.drop("rejected_at_utc")
        )
    for table_path in (f"landing/{queries.FIRST_RUN}/search", "raw/search"):
        assert (
            len(list(Path(warehouse.root, table_path, "_versions").glob("*.json"))) == 1
        )


def test_resume_does_not_repeat_completed_merge(spark, sound, warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        StepFailedError, match="transform"
    ):
        patch.setattr(layers, "row_counts", stop)
        job.refresh(sound, warehouse, "run-1", mart_mode="upsert")
    assert warehouse.log("run-1").latest(run_log.TRANSFORM) is None
    assert job.resume(spark, warehouse.root, "run-1").attempt == 2
    assert to_sorted_tuples(warehouse.table(MART).read().select("booking_id")) == [
        ("B1",),
        (None,),
    ]


def test_ambiguous_merge_fails_run_and_leaves_mart_unchanged(
    spark, tmp_path, warehouse
):
    folder = write_folder(
        tmp_path / "data",
        flight_bookings=[booking()],
        flight_bookings_next=[booking(provider_id=2), booking("B2")],
        providers=[*PROVIDERS, {"id": 2}, {"id": 2}],
    )
    assert queries.refresh_all_upsert(spark, folder, warehouse.root).count() == 12
    assert (
        warehouse.log(queries.SECOND_RUN).latest(run_log.RUN)["failed_step"]
        == "transform"
    )
    assert to_sorted_tuples(
        warehouse.table(MART).read().select("booking_id", "provider_id")
    ) == [("B1", 1)]
    assert to_sorted_tuples(queries.upsert_merge_log(spark, folder)) == [
        (1, "merged", 1, 0, 1, 0, 0, 1),
        (2, "refused", 3, 1, 0, 0, 1, 1),
        (3, "refused", 3, 1, 0, 0, 1, 1),
    ]


def test_incremental_updates_are_idempotent_and_handle_versions_and_late_arriving_searches(
    spark, tmp_path, monkeypatch, either_size
):
    initial_bookings = [
        booking("replayed", 9),
        booking("withdrawn", 1),
        booking("invalid", 9, total=-1.0),
        booking("waiting", request_id="late"),
    ]
    incremental = IncrementalMart(spark, str(tmp_path / "live"))
    incremental.load(
        Staging.from_folder(
            spark, write_folder(tmp_path / "data", flight_bookings=initial_bookings)
        )
    )
    bookings = typed_bookings(
        spark,
        booking("replayed", 1, total=5.0),
        booking("withdrawn", 3 * DAY, total=-1.0),
        booking("invalid", 1),
    )
    searches = typed_searches(spark, search("late"))
    mart_before = incremental.mart.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental.mart, "replace_keys", stop)
        incremental.apply(bookings, searches)
    assert_same(incremental.mart.read(), mart_before)
    for _ in range(2):
        incremental.apply(bookings, searches)
        assert to_sorted_tuples(
            incremental.mart.read().select("booking_id", "total", "user_id")
        ) == [("replayed", 120.0, None), ("waiting", 120.0, "U1")]


def test_replayed_or_stale_rows_do_not_rewrite_files(spark, tmp_path, either_size):
    bookings = [booking("kept", 9), booking("invalid", 9, total=-1.0), booking(None)]
    folder = write_folder(
        tmp_path / "data", flight_bookings=bookings, flight_searches=[search()]
    )
    incremental = IncrementalMart(spark, str(tmp_path / "live"))
    incremental.load(Staging.from_folder(spark, folder))
    files_before = sorted((tmp_path / "live").rglob("*.parquet"))
    incremental.apply(
        typed_bookings(spark, *bookings, booking("kept", 1)),
        typed_searches(spark, search()),
    )
    assert sorted((tmp_path / "live").rglob("*.parquet")) == files_before


def test_run_id_with_path_traversal_is_rejected(sound, warehouse):
    with pytest.raises(ValueError):
        Run.begin(warehouse, "../elsewhere", sound)


def test_cli_runs_steps_in_sequence_from_drop_folder(
    spark, tmp_path, warehouse, capsys
):
    drop_folder = tmp_path / "drop"
    for dataset, rows in zip(DATASETS, [AIRPORTS, PROVIDERS, [booking()], [search()]]):
        write_table(drop_folder / dataset.file_name, dataset.table_name, rows)
    assert (
        inventory.inventory(inventory.list_folder(spark, str(drop_folder), "run-1"))
        .first()
        .can_load
    )
    run_args = ["--root", warehouse.root, "--run-id", "run-1"]
    assert main(["profile", *run_args, "--sources", str(drop_folder)]) == 0
    assert main(["transform", *run_args]) == 1
    assert "raw_table_manifest" in capsys.readouterr().err
    assert main(["resume", *run_args]) == 0
    summary = json.loads(capsys.readouterr().out)
    assert (
        summary["steps"]["dq"] == {"overall_status": "pass"}
        and Path(summary["reports"][run_log.RUN]).exists()
    )
    assert main(["publish", *run_args]) == 0
    assert Path(warehouse.root, "published", "catalogue.json").exists()


def test_cli_reports_failed_step(tmp_path, warehouse, capsys):
    assert main(["run-all", "--root", warehouse.root, "--sources", str(tmp_path)]) == 1
    assert "stopped at step profile" in capsys.readouterr().err
