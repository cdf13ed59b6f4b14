"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.llm.shipping import ship_library

BATCH_BYTES = 3 << 20
RECORDS_PER_CHUNK = 256

Batches = Iterator[pa.RecordBatch]


def runs(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split ``weights`` into consecutive ``(start, stop)`` ranges that sum below ``limit`` without their last item."""
    prefix_sums = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(np.diff(prefix_sums // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(weights)])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, keeping memory usage low and bounded.

    Spark's default batches of 10,000 texts, and the arrays derived from them, use hundreds of megabytes
    of off-heap memory. The session's batch size is therefore capped at :data:`BATCH_BYTES`, and each
    worker releases unused Arrow memory before waiting for the next task.
    """
    ship_library(df.sparkSession.sparkContext)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batch for batch in batches if batch.num_rows)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their start offsets plus the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the output of :func:`to_flat_bytes` without copying ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return the flattened words and the index of each word's text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty).dictionary_encode(),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of dictionaries, for steps that read or write files.

    Rows are transferred in Arrow batches and deserialised in small chunks. Keys not in ``schema`` are ignored.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_records(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, RECORDS_PER_CHUNK):
                yield from batch.slice(start, RECORDS_PER_CHUNK).to_pylist()

    def process_partition(batches: Batches) -> Batches:
        results = func(iter_records(batches))
        while chunk := list(islice(results, RECORDS_PER_CHUNK)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return map_batches(df, process_partition, schema)
