"""Queries that run each operator with default settings on a data folder's full ``documents`` or ``pages`` table.

Queries that write data take an ``output_dir``. It defaults to a scratch folder that exists for the
lifetime of the application.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from farehouse.llm import (
    mixing,
    near_duplicates,
    packing,
    quality,
    toxicity,
    url_filter,
)
from farehouse.llm.batches import Batches, map_batches
from farehouse.llm.corpus import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    load_packing_vocabulary,
    read_table,
    read_trusted_ids,
)
from farehouse.llm.digest_index import DigestIndex
from farehouse.llm.sharding import ShardedCorpus, text_bytes
from farehouse.llm.token_store import TokenStore
from farehouse.llm.vocabulary import Vocabulary
from farehouse.llm.warc import WarcArchive
from farehouse.session import create_summary_df
from farehouse.sources.files import scratch_folder

URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)
FOLDS = 5


def token_store_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids to ORC, read them back and return each document's offset, token count and checksum."""
    store = TokenStore(spark, output_dir or scratch_folder(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"),
        Vocabulary.from_file("word_bpe_49k.json", end_id=1),
    )
    return map_batches(
        store.read(),
        _compute_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC, fetch them by URL and return each record's type, payload size and digest."""
    pages_df = read_table(spark, data_dir, "pages")
    archive = WarcArchive(spark, output_dir or scratch_folder(spark, "archive"))
    archive.write(pages_df)
    size = length("payload").cast("long").alias("payload_bytes")
    return archive.fetch(archive.find_urls(pages_df)).select(
        "page_id", size, "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its longest matching rule, falling back to its hostname."""
    pages_df = read_table(spark, data_dir, "pages")
    rules_df = create_summary_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return url_filter.judge(pages_df, rules_df, url_filter.find_suspect_hosts(pages_df))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at an 85% Jaccard similarity threshold over five-word shingles."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents"), near_duplicates.SimilarityConfig(85)
    ).drop("key")


def shard_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write shards of at most 64 MiB, read them back and return each document's size and shard metadata."""
    corpus = ShardedCorpus(spark, output_dir or scratch_folder(spark, "shards"))
    corpus.write(read_table(spark, data_dir, "documents"))
    directory_df = corpus.directory().withColumnsRenamed(
        {"n_docs": "shard_docs", "n_bytes": "shard_bytes"}
    )
    assignments_df = corpus.read().select(
        "doc_id", text_bytes().alias("n_bytes"), "shard"
    )
    return assignments_df.join(directory_df, "shard").select(
        "doc_id", "n_bytes", *directory_df.columns
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document and their target shards, using the default source weights."""
    return mixing.plan_mix(
        read_table(spark, data_dir, "documents"), mixing.cyclic_weights(*SOURCE_WEIGHTS)
    ).report()


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the documents to a digest index and map each one to the canonical document for its text."""
    index = DigestIndex(spark, output_dir or scratch_folder(spark, "digests"))
    return index.add(read_table(spark, data_dir, "documents")).drop("key")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, its quality score against the trusted documents and whether it is kept."""
    docs_df = read_table(spark, data_dir, "documents")
    return quality.fit(docs_df, read_trusted_ids(spark, data_dir)).judge(docs_df)


def sequence_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence, offset and token id checksum of every document piece."""
    pieces_df = packing.split_into_pieces(
        read_table(spark, data_dir, "documents"),
        load_packing_vocabulary(),
        SEQUENCE_TOKENS,
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).drop("pool")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the labels from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    model = toxicity.fit(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs_df).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def _compute_checksums(batches: Batches) -> Batches:
    for batch in batches:
        token_ids, offsets = (
            batch["ids"].values.to_numpy().astype("<u4"),
            batch["ids"].offsets.to_pylist(),
        )
        checksums = np.array(
            [zlib.crc32(token_ids[start:stop]) for start, stop in pairwise(offsets)],
            np.int64,
        )
        yield batch.drop_columns("ids").append_column("ids_crc32", pa.array(checksums))
