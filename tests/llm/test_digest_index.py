"""Tests for exact deduplication within a batch and against previous batches."""

from __future__ import annotations

import hashlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from farehouse.llm import queries
from farehouse.llm.digest_index import DigestIndex
from farehouse.llm.statements import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.support import (
    documents,
    lower,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_same, data_folder, run_sql, to_sorted_tuples


def test_keeps_one_row_with_max_id_per_text_with_edge_cases_and_hot_key(
    spark, tmp_path, at_scale
):
    rows = [
        *make_edge_case_rows(),
        (30, generate_text(2, 90), "a"),
        (31, "\xc9", "a"),
        (32, "\xe9", "a"),
        (None, "alone", "a"),
    ]
    rows += [(i, "Hot \xc9" if i % 2 else "hOT \xc9", "a") for i in range(100, 500)]
    ids_by_digest: dict[str, list] = {}
    for doc_id, text, _ in rows:
        ids_by_digest.setdefault(
            hashlib.sha256(lower(text).encode()).hexdigest(), []
        ).append(doc_id)
    expected = []
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    docs = documents(spark, rows)
    index = DigestIndex(spark, str(tmp_path))
    assert Counter(to_sorted_tuples(index.add(docs).drop("key"))) == Counter(expected)
    deduplicated_df = index.deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        ids[0] for ids in ids_by_digest.values()
    )


def test_new_session_drops_indexed_texts_and_appends_only_new_digests(spark, tmp_path):
    folder = str(tmp_path / "the corpus's index")
    DigestIndex(spark, folder, buckets=3).add(
        documents(spark, [(i, f"text {i}") for i in range(40)])
    )
    new_session = spark.newSession()
    batch_df = documents(new_session, [(50, "TEXT 1"), (51, "new"), (52, "New")])
    for _ in range(2):
        result_df = (
            DigestIndex(new_session, folder, buckets=5)
            .add(batch_df)
            .select("doc_id", "keep_id", "kept")
        )
        assert to_sorted_tuples(result_df) == [
            (50, 1, False),
            (51, 52, False),
            (52, 52, True),
        ]
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in Path(folder).rglob("*.parquet")
    ]
    assert (
        sum(map(len, digests_per_file)) == 41
        and len(list(filter(None, digests_per_file))) == 3 + 1
    )
    assert all(digests == sorted(digests) for digests in digests_per_file)
    assert spark.catalog.listTables(pattern="digest*") == []


def test_anti_join_uses_sort_merge_and_shuffles_only_the_batch(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(documents(spark, [(1, "known")]))
    with index.table() as table_name:
        plan = get_physical_plan(
            index.unknown(
                spark.range(9).selectExpr("binary(string(id)) AS digest"), table_name
            )
        )
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        DigestIndex(spark, str(tmp_path)).deduplicate(documents(spark, [])).count() == 0
    )


def test_query_matches_reference_sql(spark):
    folder = data_folder("sf0.01")
    assert_same(
        queries.exact_duplicate_groups(spark, folder),
        run_sql(folder, EXACT_DUPLICATE_GROUPS_SQL),
    )
