"""Pivot the run log into one row per run with its latest reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr

from farehouse.functions.documents import describe_parse_error, parse_json_object


def get_latest_reports(log_df: DataFrame, artifacts: Sequence[str]) -> DataFrame:
    """Return one row of latest reports per ``run_key``, using a single streaming-compatible aggregation.

    A run is ``strict`` if any of its rows is, and ``started_at`` is its earliest write time. The latest
    report of an artifact is chosen by write time, with ties broken by the greatest body; there is no
    fallback to an earlier report. Each artifact produces three columns: ``<artifact>_at`` is the report's
    write time, or null if the run has none. ``<artifact>`` is its parsed body, or null if that is not
    a valid JSON object, in which case ``<artifact>_flaw`` describes the parse error.
    """
    latest_exprs = [
        expr(f"max(if(artifact = '{name}', struct(written_at, body), NULL)) AS {name}")
        for name in artifacts
    ]
    runs_df = log_df.groupBy("run_key").agg(
        bool_or("strict").alias("strict"),
        F.min("written_at").alias("started_at"),
        *latest_exprs,
    )
    return runs_df.select(
        "run_key",
        "strict",
        "started_at",
        *[col(f"{name}.written_at").alias(f"{name}_at") for name in artifacts],
        *[parse_json_object(col(f"{name}.body")).alias(name) for name in artifacts],
        *[
            describe_parse_error(col(f"{name}.body")).alias(f"{name}_flaw")
            for name in artifacts
        ],
    )
