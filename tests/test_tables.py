"""Tests for versioned table storage and scratch directories."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr, lit

from farehouse.errors import FarehouseError, MissingInputError, WriteConflictError
from farehouse.operators.reuse import materialise, scratch_scope
from farehouse.session import run_concurrently
from farehouse.sources import files as file_module
from farehouse.sources.files import FileSystem, scratch_folder
from farehouse.sources.tables import (
    COMPACTION_INTERVAL,
    RETAINED_VERSIONS,
    TimePartitionSpec,
    Table,
    remove_unused,
    unused_paths,
)
from tests.rows import DAY, at
from tests.support import table, to_sorted_tuples

SCHEMA = "key STRING, seen TIMESTAMP"
ROWS = [("a", at(0)), ("b", at(1)), ("c", at(DAY)), (None, None)]


@pytest.fixture
def stored(spark, tmp_path) -> Table:
    daily_table = Table(spark, str(tmp_path / "daily"), TimePartitionSpec("seen"))
    daily_table.replace(table(spark, SCHEMA, ROWS))
    return daily_table


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        Table(spark, str(tmp_path / "none")).read()


def test_create_if_absent_stores_schema_and_leaves_existing_table_unchanged(
    spark, tmp_path, stored
):
    empty_table = Table(spark, str(tmp_path / "empty"))
    for target_table in (empty_table, stored):
        target_table.create_if_absent(spark.range(1).schema)
    assert (empty_table.read().dtypes, empty_table.read().count()) == (
        [("id", "bigint")],
        0,
    )
    assert to_sorted_tuples(stored.read()) == ROWS


def test_overwriting_table_from_itself_preserves_reader_snapshot(stored):
    snapshot_df = stored.read()
    stored.replace(snapshot_df.filter("key = 'a'").withColumn("extra", lit(1)))
    assert to_sorted_tuples(stored.read()) == [("a", at(0), 1)]
    assert to_sorted_tuples(snapshot_df) == ROWS


def test_failed_write_leaves_table_unchanged(stored):
    with pytest.raises(Exception, match="broken on purpose"):
        stored.replace(
            stored.read().withColumn(
                "key", expr("if(key = 'c', raise_error('broken on purpose'), key)")
            )
        )
    assert to_sorted_tuples(stored.read()) == ROWS


def test_replace_keys_rewrites_only_files_with_matching_keys(
    spark, tmp_path, stored, either_size
):
    original_files = set(stored.read().inputFiles())
    stored.append(table(spark, SCHEMA, [("same day", at(2))]), "batch-1")
    unaffected_files = set(stored.read().inputFiles()) - original_files | set(
        stored.read({"2026-02-26"}).inputFiles()
    )
    stored.replace_keys(
        table(spark, "key STRING", [("a",), (None,)]),
        table(spark, SCHEMA, [("a", at(DAY))]),
    )
    assert to_sorted_tuples(stored.read()) == [
        ("a", at(DAY)),
        ("b", at(1)),
        ("c", at(DAY)),
        ("same day", at(2)),
    ]
    assert len(unaffected_files) == 2 and unaffected_files < set(
        stored.read().inputFiles()
    )
    assert [path.rpartition("=")[2] for path in unused_paths(spark, str(tmp_path))] == [
        "2026-02-25",
        "undated",
    ]


def test_deleting_keys_preserves_other_files_in_same_directory(spark, tmp_path):
    unpartitioned_table = Table(spark, str(tmp_path / "a data-folder" / "plain"))
    unpartitioned_table.replace(
        unpartitioned_table.draft(table(spark, SCHEMA, ROWS), rows_per_file=1)
    )
    original_files = set(unpartitioned_table.read().inputFiles())
    for key in "ab":
        unpartitioned_table.replace_keys(
            table(spark, "key STRING", [(key,)]), table(spark, SCHEMA, [])
        )
    assert to_sorted_tuples(unpartitioned_table.read()) == ROWS[2:]
    assert len(original_files & set(unpartitioned_table.read().inputFiles())) == 2


def test_sync_keys_does_not_rewrite_unchanged_rows(spark, stored):
    original_locations = stored.locations({"2026-02-25", "undated"})
    updates_df = table(spark, SCHEMA, [("a", at(0)), (None, None), ("c", at(DAY + 1))])
    stored.sync_keys(updates_df.select("key"), updates_df)
    assert to_sorted_tuples(stored.read()) == [
        ("a", at(0)),
        ("b", at(1)),
        ("c", at(DAY + 1)),
        (None, None),
    ]
    assert stored.locations({"2026-02-25", "undated"}) == original_locations


def test_directory_count_stays_bounded_across_many_small_appends(spark, stored):
    for batch_id in range(50):
        stored.append(
            table(spark, SCHEMA, [(f"k{batch_id}", at(batch_id))]), f"batch-{batch_id}"
        )
        assert (
            len(list(Path(stored.path).glob("data-*")))
            <= COMPACTION_INTERVAL + RETAINED_VERSIONS + 2
        )
    assert stored.read().count() == 54


def test_cleanup_only_removes_data_written_by_current_application(
    spark, tmp_path, stored, monkeypatch
):
    (unowned_dir,) = Path(stored.path).glob("data-*")
    monkeypatch.setattr(file_module, "_OWN_FOLDERS", set())
    for _ in range(RETAINED_VERSIONS + 1):
        stored.replace(table(spark, SCHEMA, ROWS[:1]))
    assert remove_unused(spark, str(tmp_path)) == [str(unowned_dir)]
    assert len(list(Path(stored.path).glob("data-*"))) == 2
    assert (
        not FileSystem(spark).remove_own(stored.path)
        and to_sorted_tuples(stored.read()) == ROWS[:1]
    )


def test_append_is_idempotent_even_after_compaction(spark, stored):
    for _ in range(2):
        stored.append(table(spark, SCHEMA, [("d", at(2))]), "batch-1")
        stored.compact()
    assert stored.read().count() == 5
    assert len(stored.read({"2026-02-25"}).inputFiles()) == 1


def test_new_table_instance_resolves_latest_version(spark, stored):
    for batch_id in range(5):
        stored.append(table(spark, SCHEMA, []), f"batch-{batch_id}")
        assert Table(spark, stored.path).written_by() == f"batch-{batch_id}"


def test_append_with_mismatched_partition_spec_raises(spark, stored):
    with pytest.raises(FarehouseError, match="partitioned by"):
        Table(spark, stored.path, TimePartitionSpec("seen", "month")).append(
            table(spark, SCHEMA, ROWS), "batch-1"
        )


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    fs = FileSystem(spark)
    path = str(tmp_path / "version.json")
    fs.publish_text(path, "first")
    with pytest.raises(WriteConflictError):
        fs.publish_text(path, "second")
    assert fs.read_text(path) == "first"


def test_scratch_data_is_written_to_checkpoint_dir_and_removed_on_scope_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch_scope():
        (df,) = run_concurrently(spark, [lambda: materialise(spark.range(3))])
        scratch_file = Path(urlparse(df.inputFiles()[0]).path)
        assert (
            scratch_file.is_relative_to(urlparse(checkpoint_dir).path)
            and scratch_file.exists()
        )
    assert not scratch_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark):
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        conf={}, sparkContext=mock_context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    with pytest.raises(FarehouseError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "rows")
