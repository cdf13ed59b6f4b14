"""Tests for how much data is shuffled or collected when updating a large table."""

from __future__ import annotations

from pyspark.sql.functions import broadcast

from farehouse.operators.places import RowPositionBitmap, with_row_position
from farehouse.operators.reuse import input_size, materialise
from farehouse.plans.facts import SEARCHES
from farehouse.refresh.incremental import LatestVersions
from farehouse.sources.tables import Table
from tests.rows import search, typed_searches
from tests.support import assert_same, to_sorted_tuples, measure_data_transfer


def generate_searches(spark, id_range: range, seconds: float = 0):
    # Use long synthetic IDs so that they dominate the row size.
    ids_df = spark.range(id_range.start, id_range.stop, id_range.step, 2).selectExpr(
        "sha2(string(id), 256) AS request_id",
        "sha2(string(id), 512) AS session_id",
        "sha2(string(id), 384) AS user_id",
    )
    template_df = typed_searches(spark, search(seconds=seconds))
    return materialise(
        ids_df.crossJoin(broadcast(template_df.drop(*ids_df.columns))).select(
            *template_df.columns
        )
    )


def test_row_position_bitmap_distinguishes_files_blocks_and_bit_offsets(
    spark, either_size
):
    df = with_row_position(materialise(spark.range(0, 10_000, 1, 2)))
    bitmap = RowPositionBitmap.of(df.filter("id % 7 = 0").union(df.filter("id = 63")))
    assert len(bitmap.files()) == 2
    assert sorted(to_sorted_tuples(bitmap.pick(df).select("id"))) == [
        (i,) for i in range(0, 10_000, 7)
    ]
    assert sorted(to_sorted_tuples(bitmap.omit(df).select("id"))) == [
        (i,) for i in range(10_000) if i % 7
    ]


def test_batch_above_broadcast_threshold_does_not_shuffle_existing_rows(
    spark, tmp_path, settings
):
    initial_df = generate_searches(spark, range(30_000))
    updates_df = generate_searches(spark, range(29_500, 31_500), seconds=1)
    versions = LatestVersions(spark, str(tmp_path), SEARCHES)
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    load_metrics = measure_data_transfer(spark, lambda: versions.absorb(initial_df))
    update_metrics = measure_data_transfer(spark, lambda: versions.absorb(updates_df))
    assert 0 < update_metrics["shuffled"] < load_metrics["shuffled"] / 4
    assert_same(versions.clean.read(), SEARCHES.clean(initial_df.union(updates_df)))


def test_large_batch_keys_are_not_collected_for_broadcast(spark, tmp_path, settings):
    initial_df = generate_searches(spark, range(30_000))
    updates_df = generate_searches(spark, range(29_000, 49_000), seconds=1)
    target_table = Table(spark, str(tmp_path / "searches"))
    keys_df = updates_df.select("request_id")
    target_table.replace(initial_df)
    settings({"spark.sql.autoBroadcastJoinThreshold": str(input_size(updates_df) // 2)})

    def upsert() -> None:
        assert materialise(target_table.read_keys(keys_df)).count() == 1000
        target_table.replace_keys(keys_df, updates_df)

    assert (
        0
        < measure_data_transfer(spark, upsert)["collected"]
        < input_size(materialise(keys_df)) / 2
    )
    assert_same(target_table.read(), SEARCHES.newest(initial_df.union(updates_df)))
