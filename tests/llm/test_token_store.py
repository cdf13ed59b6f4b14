"""Check that token ids match full-text tokenization and round-trip through ORC."""

from __future__ import annotations

import json
import zlib
from itertools import accumulate
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from farehouse.llm import queries, vocabulary
from farehouse.llm.token_store import ROWS_PER_INDEX_ENTRY, TokenStore
from farehouse.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    delivered,
    documents,
    make_edge_case_rows,
    generate_text,
    token_ids,
)
from tests.support import data_folder, records, to_sorted_tuples

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
VOCABULARIES = {name: Vocabulary.from_file(name, end_id=1) for name in (WORDS, BYTES)}
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZs9\xe9\xdf\x85\xa0\u0301\u0130\u03a3\u1680\u2003\u3000\u1100\u1161",
    "'ll",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.just(" ") | st.text(max_size=2),
    max_size=40,
).map("".join)


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", VOCABULARIES)
@hypothesis.settings(max_examples=400, deadline=None, database=None, derandomize=True)
@hypothesis.given(st.lists(TEXT_STRATEGY, min_size=1))
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    assert encode_texts(VOCABULARIES[name], texts) == [
        [*token_ids(name, text), 1] for text in texts
    ]


def test_token_ids_are_correct_when_fragment_cache_overflows(monkeypatch):
    monkeypatch.setattr(vocabulary, "CACHED_FRAGMENTS", 50)
    for seed in range(3):
        assert encode_texts(VOCABULARIES[BYTES], [generate_text(seed, 500)]) == [
            [*token_ids(BYTES, generate_text(seed, 500)), 1]
        ]


def test_tokenizer_with_prefix_space_encodes_full_texts():
    definition = json.loads(VOCABULARIES[BYTES].definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    prefix_space_vocab = Vocabulary(json.dumps(definition), 1)
    texts = [generate_text(1, 50), EDGE_CASE_TEXTS[-2]]
    assert encode_texts(prefix_space_vocab, texts) == [
        [*token_ids(BYTES, f" {text}"), 1] for text in texts
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_documents_round_trip_in_doc_id_order(spark, tmp_path, settings, rows):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, rows), VOCABULARIES[WORDS])
    stored = sorted(records(store.read()), key=lambda row: row["start"])
    assert [row["doc_id"] for row in stored] == sorted(
        (row[0] for row in rows), key=lambda id: (id is not None, id)
    )
    assert [row["start"] for row in stored] == [
        0,
        *accumulate(row["n_tokens"] for row in stored),
    ][:-1]
    expected = [(doc_id, [*token_ids(WORDS, text), 1]) for doc_id, text, _ in rows]
    assert sorted(((row["doc_id"], row["ids"]) for row in stored), key=repr) == sorted(
        expected, key=repr
    )


def test_stripes_are_read_in_parallel_and_lookup_scans_at_most_one_row_group(
    spark, tmp_path, settings
):
    settings(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    )
    docs = spark.range(30_000).selectExpr(
        "2 * id AS doc_id", "sha2(string(id), 256) AS text"
    )
    store = TokenStore(spark, str(tmp_path))
    store.write(docs, VOCABULARIES[WORDS], stripe_bytes=100_000)

    (file,) = Path(store.folder, "tokens").glob("*.orc")
    orc = spark._jvm.org.apache.orc.OrcFile
    hadoop_conf = spark._jsc.hadoopConfiguration()
    reader = orc.createReader(
        spark._jvm.org.apache.hadoop.fs.Path(str(file)), orc.readerOptions(hadoop_conf)
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert len(reader.getStripes()) > 2 and all(
        kind in footer for kind in ("DIRECT_V2", "ROW_INDEX", "BLOOM_FILTER")
    )
    settings({"spark.sql.files.maxPartitionBytes": "100000"})
    assert store.read().selectExpr("spark_partition_id()").distinct().count() > 2

    def count_matched_and_scanned_rows(doc_id: int) -> tuple[int, int]:
        result_df = store.lookup([doc_id])
        rows = result_df.collect()
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return len(rows), scan.metrics().apply("numOutputRows").value()

    assert count_matched_and_scanned_rows(30_100) == (1, ROWS_PER_INDEX_ENTRY)
    # Odd ids are absent but fall within a row group's min/max range, so only the Bloom filter can prune the group.
    assert count_matched_and_scanned_rows(30_101) == (0, 0)


def test_query_returns_offset_length_and_checksum_per_document(spark):
    expected, offset = [], 0
    for row in sorted(delivered("documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*token_ids(WORDS, row["text"]), 1], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(
            to_sorted_tuples(queries.token_store_digests(spark, data_folder("sf0.01")))
        )
        == expected
    )
