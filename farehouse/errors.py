"""Exceptions that callers can handle."""

from __future__ import annotations

from collections.abc import Iterable


class FarehouseError(Exception):
    """Base class for this package's exceptions."""


class MissingInputError(FarehouseError):
    """A source, table or report that a job depends on is missing."""


class WriteConflictError(FarehouseError):
    """A concurrent writer committed first. No data from the failed write is visible."""


class IncompleteErasureError(FarehouseError):
    """The tables are erased, but superseded ``paths`` that another application wrote still have to be deleted."""

    def __init__(self, paths: Iterable[str]):
        self.paths = list(paths)
        super().__init__(
            "delete these superseded copies to complete the erasure: "
            + ", ".join(self.paths)
        )


class QualityGateError(FarehouseError):
    """The quality gate failed; see the ``report`` file for details. Published tables are not rolled back."""

    def __init__(self, check_names: Iterable[str], report_path: str):
        self.names = list(check_names)
        self.report = report_path
        super().__init__(
            f"quality checks failed: {', '.join(self.names)} (see {report_path})"
        )


class StepFailedError(FarehouseError):
    """A refresh failed at ``step``; see the ``report`` file for details. ``__cause__`` holds the original error."""

    def __init__(self, step: str, cause: BaseException, report_path: str):
        self.step, self.report = step, report_path
        super().__init__(
            f"refresh stopped at step {step}: {cause}; the run report is {report_path}"
        )
