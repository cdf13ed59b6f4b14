"""Base class and file source shared by all streaming jobs."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farehouse.operators.reuse import materialise, scratch_scope
from farehouse.session import configure
from farehouse.sources.files import FileSystem
from farehouse.sources.tables import TimePartitionSpec, Table


@dataclass(frozen=True)
class Inbox:
    """A landing directory that completed Parquet files are moved into. ``files_per_batch`` rate-limits a backlog."""

    path: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the directory as a stream with an explicit schema."""
        reader = spark.readStream.schema(schema)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables under ``root``. Tables are partitioned by event-time ``grain``.

    On restart, Spark replays the last unfinished micro-batch. Jobs must therefore be idempotent:
    reprocessing a fully or partially applied batch must give the same tables as processing it once.
    """

    # The schema of the files in each inbox.
    schemas: tuple[str, ...]
    # Whether the plan aggregates in Spark's state store. If so, each batch contains the updated groups.
    is_stateful = False
    # If False, each batch is materialised first to avoid recomputing it.
    reads_batch_once = False

    def __init__(self, spark: SparkSession, root: str, grain: str = "day"):
        self.spark = configure(spark)
        self.root = root
        self.grain = grain

    @abstractmethod
    def stream(self, *source_dfs: DataFrame) -> DataFrame:
        """Build the streaming plan from the raw rows of each inbox."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, write_id: str) -> None:
        """Apply one micro-batch to the job's tables. ``write_id`` uniquely identifies the batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(self, *inboxes: Inbox, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, such as "1 minute". If None, stop once caught up.

        A stateful job's state partition count is fixed by ``spark.sql.shuffle.partitions`` on its first start.
        """
        source_dfs = [
            inbox.stream(self.spark, schema)
            for inbox, schema in zip(inboxes, self.schemas, strict=True)
        ]
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.stream(*source_dfs)
            .writeStream.option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        return writer.outputMode("update" if self.is_stateful else "append").start()

    @scratch_scope()
    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so the write ID also includes the query ID.
        query_id = json.loads(
            FileSystem(self.spark).read_text(f"{self.root}/checkpoint/metadata")
        )["id"]
        # Read back with the job's own session, because AQE is disabled in a stateful query's session.
        df = (
            batch_df
            if self.reads_batch_once
            else materialise(batch_df, reader=self.spark)
        )
        self.absorb(df, f"{query_id}/batch-{batch_id}")

    def _table(self, name: str, time_column: str) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{name}",
            TimePartitionSpec(time_column, self.grain),
        )
