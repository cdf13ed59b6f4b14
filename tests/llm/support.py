"""Helpers for building test documents. All text defined here is synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import data_folder, table

# Names that the operators use for intermediate or output columns.
COLLIDING_COLUMNS = """
    key row serial kept score size digest members salt bucket node rank host path address label trusted count payload
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "\xc9t\xe9 \xe0  K\xf6ln\xa0 \u0130stanbul \u03a3\u039f\u03a6\u039f\u03a3, e\u0301t\u2003 e.",
    "it's 12,5.\n\n<|endoftext|> \x00 \x1c \U0001f600 \u6771\u4eac\u3000\u99c5",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta vo ri pe du ba zo".split()

    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 3, 4])))

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, edge-case and very long texts, and duplicate ids and rows."""
    rows = [
        (doc_id, text, "a" if doc_id % 2 else None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (-5, generate_text(1, 40_000), "b"),
        (2**40, "x" * 30_000, "b"),
        (None, generate_text(2, 90), "a"),
    ]
    return (
        rows
        + [(20, generate_text(3, 70), "c")] * 3
        + [(21, generate_text(4, 60), "c"), (21, generate_text(5, 80), "c")]
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, with extra columns to expose name collisions."""
    return with_colliding_columns(
        table(spark, "doc_id BIGINT, text STRING, source STRING", rows)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("own") for name in [*COLLIDING_COLUMNS, "a.b"]})


def delivered(table_name: str, scale_factor: str = "sf0.01") -> list[dict]:
    """Read a source table's rows from the data folder for the given scale factor."""
    return pq.read_table(
        Path(data_folder(scale_factor), f"{table_name}.parquet")
    ).to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def token_ids(tokenizer_file: str, text: str | None) -> list[int]:
    """Return reference token ids by encoding the full text with the tokenizers library."""
    return _tokenizer(tokenizer_file).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(tokenizer_file: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file)))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lose_shuffle_files(spark: SparkSession) -> None:
    """Unregister all shuffle outputs to simulate the loss of every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
