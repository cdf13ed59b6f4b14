"""Tests for each corpus pipeline stage, using documents with known outcomes. The low-quality text is synthetic."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.support import documents, make_edge_case_rows, generate_text, token_ids
from tests.support import records, table


def write_corpus(spark, folder: Path, rows: list[tuple]) -> str:
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    labels = [(row[0], 1) for row in rows if row[0] in range(100, 160)]
    table(spark, "doc_id BIGINT, quality INT", labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_stages_drop_expected_rows_and_failed_run_resumes(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *(
            (seed, generate_text(seed, 400), "abc"[seed % 3])
            for seed in range(100, 190)
        ),
    ]
    rows += [
        (seed, generate_text(seed, 400).replace(" ", " | "), "a")
        for seed in range(200, 210)
    ]
    rows += [
        (300, generate_text(100, 400).capitalize(), "b"),
        (301, f"{generate_text(101, 400)} and more", "c"),
    ]
    input_dir = write_corpus(spark, tmp_path, rows)
    run_dir = tmp_path / "run"

    def inject_failure(spark, docs, sf_dir):
        return docs.selectExpr("raise_error('stopped by the test') IS NULL AS stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:3], ("source_mixing", inject_failure)],
        )
        corpus_pipeline.run(spark, input_dir, str(run_dir))
    sequences = records(corpus_pipeline.run(spark, input_dir, str(run_dir)))
    assert [
        len(list((run_dir / name).iterdir())) for name, _ in corpus_pipeline.STAGES
    ] == [1, 1, 1, 2, 1]

    stage_outputs = [
        records(spark.read.parquet(str(max((run_dir / name).iterdir()))))
        for name, _ in corpus_pipeline.STAGES[:4]
    ]
    assert all(
        list(output[0]) == documents(spark, []).columns for output in stage_outputs
    )
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(row["doc_id"] for row in output) for output in stage_outputs
    )
    assert filtered == Counter(
        [-5, None, 20, 20, 20, 21, 21, *range(100, 190), 300, 301]
    )
    assert filtered - exact_deduped == {
        20: 2,
        100: 1,
    } and exact_deduped - near_deduped == {301: 1}
    assert (
        mixed.keys() < near_deduped.keys()
        and max(mixed[doc_id] for doc_id in range(100, 190)) == 3
    )
    packed_tokens = Counter()
    expected_tokens = Counter()
    for row in sequences:
        for doc_id, length in zip(row["doc_ids"], row["lengths"]):
            packed_tokens[doc_id] += length
    for row in stage_outputs[-1]:
        expected_tokens[row["doc_id"]] += (
            len(token_ids("byte_bpe_50k.json", row["text"])) + 1
        )
    assert (
        packed_tokens == expected_tokens
        and max(row["n_tokens"] for row in sequences) == 2048
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
