"""Pipeline that turns raw documents into packed training sequences using :mod:`farehouse.llm`.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every stage
except the last preserves the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.llm import mixing, near_duplicates, packing, quality
from farehouse.llm.corpus import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    load_packing_vocabulary,
    read_table,
    read_trusted_ids,
)
from farehouse.llm.digest_index import DigestIndex
from farehouse.operators.reuse import scratch_scope
from farehouse.sources.files import FileSystem, scratch_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and resemble the trusted examples."""
    return quality.fit(docs, read_trusted_ids(spark, sf_dir)).keep(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the one with the largest id."""
    return DigestIndex(spark, scratch_folder(spark, "digests")).deduplicate(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest id per cluster."""
    return near_duplicates.deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving the total word count."""
    return mixing.plan_mix(docs, mixing.cyclic_weights(*SOURCE_WEIGHTS)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and source documents."""
    chunks = packing.split_into_pieces(docs, load_packing_vocabulary(), SEQUENCE_TOKENS)
    return packing.build_sequences(packing.pack_pieces(chunks, SEQUENCE_TOKENS))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training sequences.

    Each stage is checkpointed as Parquet under ``root`` and read back. Completed stages are
    skipped, so an interrupted run resumes when it is given the same ``root``.
    """
    root = root or scratch_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    fs = FileSystem(spark)
    for name, stage in STAGES:
        attempt_paths = [
            f"{root}/{name}/{attempt}" for attempt in fs.names(f"{root}/{name}")
        ]
        if not attempt_paths or not fs.exists(f"{attempt_paths[-1]}/_SUCCESS"):
            attempt_paths.append(f"{root}/{name}/attempt-{len(attempt_paths):04d}")
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(attempt_paths[-1])
        docs = spark.read.parquet(attempt_paths[-1])
    return docs
