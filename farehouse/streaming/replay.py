"""Replay static tables through a streaming job for backfills or testing."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, monotonically_increasing_id, spark_partition_id

from farehouse.errors import FarehouseError
from farehouse.operators.reuse import is_scan, materialise
from farehouse.session import run_concurrently
from farehouse.sources.files import FileSystem
from farehouse.sources.tables import target_rows_per_file
from farehouse.streaming.base import Inbox, StreamJob


def replay(job: StreamJob, *dfs: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay ``dfs`` through a new job, one DataFrame per inbox, and return the job's result.

    Rows are written unchanged to ``<root>/inbox-<n>``. The job processes about ``1 / num_batches`` of them
    and stops, then resumes from its checkpoint and processes the rest at the same rate. Afterwards
    it can continue with live files in the same inboxes.
    """
    fs = FileSystem(job.spark)
    paths = [f"{job.root}/inbox-{index}" for index in range(len(dfs))]
    if fs.exists(paths[0]):
        raise FarehouseError(
            f"{job.root} was fed before; start its job on the inboxes there, or take a new root"
        )
    # Rows are split by position, which is only deterministic for a plain scan.
    dfs = [df if is_scan(df) else materialise(df) for df in dfs]
    row_counts = run_concurrently(job.spark, [df.count for df in dfs])

    def write_to_inbox(
        df: DataFrame, row_count: int, path: str, is_first: bool
    ) -> None:
        batch_size = max(1, math.ceil(row_count / num_batches))
        position = monotonically_increasing_id() % 2**33
        in_first_batch = (
            floor(position / batch_size) + spark_partition_id()
        ) % num_batches == 0
        writer = df.filter(in_first_batch == is_first).write.mode("append")
        writer.option(
            "maxRecordsPerFile",
            min(batch_size, target_rows_per_file(job.spark, batch_size)),
        ).parquet(path)

    inboxes = []
    for is_first in (True, False):
        run_concurrently(
            job.spark,
            [
                partial(write_to_inbox, *args, is_first)
                for args in zip(dfs, row_counts, paths)
            ],
        )
        inboxes = inboxes or [
            Inbox(path, files_per_batch=len(fs.names(path))) for path in paths
        ]
        job.start(*inboxes).awaitTermination()
    return job.result()
