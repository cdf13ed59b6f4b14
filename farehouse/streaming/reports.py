"""Streaming job that audits runs as their reports arrive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from farehouse.audit import evidence
from farehouse.sources import run_log
from farehouse.sources.tables import Table
from farehouse.streaming.base import StreamJob


class RunAudit(StreamJob):
    """Maintains an audit verdict for every run seen so far, including incomplete runs.

    A report can be superseded at any time, with ties broken by its body text, so streaming state could
    never be evicted. The job is therefore stateless: it appends reports to a table and re-audits
    each batch's runs from the files that contain their reports.
    """

    schemas = (run_log.SCHEMA,)

    @cached_property
    def reports(self) -> Table:
        """All reports received so far. ``body`` is null unless the audit needs it."""
        return self._table("run_reports", "written_at")

    @cached_property
    def verdicts(self) -> Table:
        """One row per run."""
        return self._table("run_verdicts", "started_at")

    def stream(self, reports_df: DataFrame) -> DataFrame:
        return reports_df.withColumn(
            "body", when(col("artifact").isin(*evidence.AUDITED_REPORTS), col("body"))
        )

    def absorb(self, batch_df: DataFrame, write_id: str) -> None:
        self.reports.append(batch_df, write_id)
        run_keys_df = batch_df.select("run_key").distinct()
        self.verdicts.sync_keys(
            run_keys_df, evidence.verdicts(self.reports.read_keys(run_keys_df))
        )

    def result(self) -> DataFrame:
        return self.verdicts.read().drop("started_at")
