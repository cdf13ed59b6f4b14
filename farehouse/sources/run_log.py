"""Append-only log of the reports written by refresh runs."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from farehouse.session import configure
from farehouse.sources.files import FileSystem

SCHEMA = (
    "run_key STRING, strict BOOLEAN, artifact STRING, body STRING, written_at TIMESTAMP"
)

# Report types.
PROFILE = "profile_summary"
MANIFEST = "extract_upload_manifest"
RAW_MANIFEST = "raw_table_manifest"
LOAD = "load_raw_report"
TRANSFORM = "transform_report"
QUALITY = "dq_report"
RUN = "run_all_report"
EVIDENCE = "validation_evidence_report"
REQUEST = "run_request"
RESTART = "run_restart"

# Refresh steps in execution order, mapped to the report each one logs on completion.
STEP_REPORTS = {
    "profile": PROFILE,
    "extract-upload": MANIFEST,
    "load-raw": LOAD,
    "transform": TRANSFORM,
    "dq": QUALITY,
}


class RunLog:
    """A run's reports, stored as sequentially numbered single-line JSON files under ``<log_dir>/<run_key>``.

    Steps look up individual reports directly. Use :func:`read_log` to read the same files as a DataFrame.
    """

    def __init__(self, spark: SparkSession, log_dir: str, run_key: str):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", run_key):
            raise ValueError(f"{run_key!r} cannot name a folder and is no valid run id")
        self.path = f"{log_dir}/{run_key}"
        self.run_key = run_key
        self._files = FileSystem(spark)

    def append(self, artifact: str, body: dict[str, Any], strict: bool) -> None:
        """Append a report. Earlier reports of the same type are superseded but remain in the log."""
        row = {
            "run_key": self.run_key,
            "strict": strict,
            "artifact": artifact,
            "body": json.dumps(body),
            "written_at": datetime.now(timezone.utc).isoformat(),
        }
        sequence_number = len(self._files.names(self.path)) + 1
        self._files.publish_text(self._file(sequence_number, artifact), json.dumps(row))

    def positions(self) -> dict[str, int]:
        """Return the latest sequence number for each report type."""
        entries = (
            name.removesuffix(".json").split("-", 1)
            for name in self._files.names(self.path)
        )
        return {artifact: int(sequence_number) for sequence_number, artifact in entries}

    def path_of(self, artifact: str) -> str | None:
        """Return the path of the latest report of the given type, or ``None`` if there is none."""
        sequence_number = self.positions().get(artifact)
        return sequence_number and self._file(sequence_number, artifact)

    def latest(self, artifact: str) -> dict[str, Any] | None:
        """Return the body of the latest report of the given type, or ``None`` if there is none."""
        path = self.path_of(artifact)
        return path and json.loads(json.loads(self._files.read_text(path))["body"])

    def _file(self, sequence_number: int, artifact: str) -> str:
        return f"{self.path}/{sequence_number:06d}-{artifact}.json"


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all reports under ``log_dir``, which can be the log root or a single run's directory."""
    return configure(spark).read.schema(SCHEMA).json(log_dir, recursiveFileLookup=True)
