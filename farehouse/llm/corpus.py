"""Readers for corpus tables, and default settings shared by the corpus queries and pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.llm.vocabulary import Vocabulary
from farehouse.session import configure

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read the corpus's ``documents``, ``pages`` or ``labels`` table."""
    return configure(spark).read.parquet(f"{corpus_dir}/{table_name}.parquet")


def read_trusted_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``doc_id`` of each document labelled as high quality."""
    return (
        read_table(spark, corpus_dir, "labels").filter("quality = 1").select("doc_id")
    )


def load_packing_vocabulary() -> Vocabulary:
    """Load the byte-level BPE vocabulary for training sequences. Id 0 is the end-of-document token."""
    return Vocabulary.from_file("byte_bpe_50k.json", end_id=0)
