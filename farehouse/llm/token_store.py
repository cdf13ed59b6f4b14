"""ORC storage for token ids, sorted by document id.

ORC run-length encodes and bit-packs the ids, and keeps a row index and a Bloom filter on ``doc_id``
for each row group. A scan runs one task per stripe, and a lookup uses predicate pushdown to skip
the files, stripes and row groups that cannot contain the requested ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from farehouse.llm.batches import Batches, map_batches
from farehouse.llm.text import null_to_empty
from farehouse.llm.vocabulary import Vocabulary

STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX_ENTRY = 1000

_TOKEN_SCHEMA = "doc_id long, part int, part_offset long, n_tokens long, ids array<int>"
_PART_SCHEMA = "part int, part_start long"


@dataclass(frozen=True)
class TokenStore:
    """A directory with the ORC token files in ``tokens`` and each file's global token offset in ``parts``."""

    spark: SparkSession
    folder: str

    def write(
        self, docs: DataFrame, vocabulary: Vocabulary, stripe_bytes: int = STRIPE_BYTES
    ) -> None:
        """Write the token ids of each full text, followed by the end-of-document id. Fails if the store exists.

        A null text is treated as empty and gets only the end-of-document id. Null document ids sort first;
        rows with the same id are all stored, contiguously. Empty input creates an empty store. Other columns
        are ignored.
        """
        texts = docs.select(
            col("doc_id").cast("long"), null_to_empty("text").alias("text")
        )
        # Include the input partition id so that the rows of a hot doc_id can span several files.
        partitioned = texts.withColumn(
            "origin", spark_partition_id()
        ).repartitionByRange("doc_id", "origin")
        ordered = partitioned.sortWithinPartitions("doc_id", "origin", "text")
        tokens = map_batches(ordered, partial(_encode_part, vocabulary), _TOKEN_SCHEMA)
        tokens.write.options(**_orc_options(stripe_bytes)).orc(f"{self.folder}/tokens")
        # One row per file, so the window and the later broadcast are bounded by the number of shuffle partitions.
        part_sizes = self._tokens().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
        part_sizes.select("part", part_start.alias("part_start")).write.orc(
            f"{self.folder}/parts"
        )

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each document."""
        parts = self.spark.read.schema(_PART_SCHEMA).orc(f"{self.folder}/parts")
        start = col("part_start") + col("part_offset")
        return (
            self._tokens()
            .join(broadcast(parts), "part")
            .select("doc_id", start.alias("start"), "n_tokens", "ids")
        )

    def lookup(self, doc_ids: Sequence[int]) -> DataFrame:
        """Return the :meth:`read` rows for a few documents, decoding only the row groups that may contain them."""
        return self.read().filter(col("doc_id").isin(list(doc_ids)))

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKEN_SCHEMA).orc(f"{self.folder}/tokens")


def _orc_options(stripe_bytes: int) -> dict[str, str | int | float]:
    return {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.encoding.strategy": "COMPRESSION",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.create.index": "true",
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }


def _encode_part(vocabulary: Vocabulary, batches: Batches) -> Batches:
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        ids, offsets = vocabulary.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(batch.num_rows, partition_id, np.int32),
                "part_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.view(np.int32)
                ),
            }
        )
        tokens_written += len(ids)
