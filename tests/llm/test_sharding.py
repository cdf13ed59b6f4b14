"""Check that shards respect the size limit and match the shard directory, and that rows round-trip unchanged."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from farehouse.llm import queries, sharding
from farehouse.llm.sharding import ShardedCorpus
from tests.llm.support import delivered, documents, make_edge_case_rows
from tests.support import assert_same, data_folder, records, to_sorted_tuples

SHARD_SIZE_LIMIT = 2000


def make_rows(count: int) -> list[tuple]:
    return [(doc_id, "\xe9" * (doc_id % 90), "a") for doc_id in range(100, 100 + count)]


def write_sharded_corpus(spark, folder: Path, rows: list[tuple]) -> ShardedCorpus:
    corpus = ShardedCorpus(spark, str(folder))
    corpus.write(documents(spark, rows), SHARD_SIZE_LIMIT)
    return corpus


def test_splits_only_oversized_buckets_until_within_limit_despite_heavy_duplication(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_SHARDS", 0)
    rows = [*make_edge_case_rows(), *make_rows(400), *[(7, "again" * 20, "a")] * 200]
    corpus = write_sharded_corpus(spark, tmp_path, rows)
    assert_same(corpus.read().drop("shard"), documents(spark, rows))
    shard_sizes = Counter()
    directory = records(corpus.directory())
    for row in records(corpus.read()):
        shard_sizes[row["shard"]] += max(1, len((row["text"] or "").encode()))
    assert shard_sizes == Counter(
        {entry["shard"]: entry["n_bytes"] for entry in directory}
    )
    assert all(
        entry["n_bytes"] <= SHARD_SIZE_LIMIT or entry["n_docs"] == 1
        for entry in directory
    )
    assert sum(2 ** (62 - entry["depth"]) for entry in directory) == 2**62
    for entry in directory:
        sizes_under_parent = [
            other["n_bytes"]
            for other in directory
            if other["prefix"].startswith(entry["prefix"][:-1])
        ]
        assert sum(sizes_under_parent) > SHARD_SIZE_LIMIT
    assert len(list(Path(corpus.folder, "shards").rglob("*.parquet"))) == len(
        +shard_sizes
    )
    assert [corpus.lookup(doc_id).count() for doc_id in (7, 150, None, 99)] == [
        200,
        1,
        1,
        0,
    ]


def test_corpus_growth_preserves_shards_within_size_limit(spark, tmp_path):
    old_prefixes, new_prefixes = (
        {
            row.prefix
            for row in write_sharded_corpus(
                spark, tmp_path / str(count), make_rows(count)
            )
            .directory()
            .collect()
        }
        for count in (300, 340)
    )
    assert old_prefixes & new_prefixes and old_prefixes != new_prefixes
    assert all(prefix.startswith(tuple(old_prefixes)) for prefix in new_prefixes)


def test_empty_input_creates_one_empty_shard(spark, tmp_path):
    corpus = write_sharded_corpus(spark, tmp_path, [])
    assert (
        to_sorted_tuples(corpus.directory()) == [(1, "", 0, 0, 0)]
        and corpus.read().count() == 0
    )


def test_reshards_repartitioned_input_with_existing_shard_column(spark, tmp_path):
    corpus = ShardedCorpus(spark, str(tmp_path))
    corpus.write(
        documents(spark, make_rows(50))
        .repartition(3)
        .withColumnRenamed("score", "shard"),
        SHARD_SIZE_LIMIT,
    )
    assert_same(
        corpus.read().groupBy("shard").count(),
        corpus.directory().selectExpr("shard", "n_docs AS count"),
    )


def test_query_assigns_every_document_to_a_shard(spark):
    assignments_df = queries.shard_assignment(spark, data_folder("sf0.01")).select(
        "doc_id", "n_bytes", "shard_bytes"
    )
    doc_sizes = {
        row["doc_id"]: len(row["text"].encode()) for row in delivered("documents")
    }
    assert sorted(to_sorted_tuples(assignments_df)) == [
        (doc_id, size, sum(doc_sizes.values()))
        for doc_id, size in sorted(doc_sizes.items())
    ]
