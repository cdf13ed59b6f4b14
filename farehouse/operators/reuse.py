"""Materialise intermediate results and decide when doing so is worthwhile."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.files import ScratchFolder

_NARROW_PLAN_NODES = {"Project", "Filter", "Union", "SubqueryAlias", "View"}
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def broadcast_limit(spark: SparkSession) -> int:
    """Return ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def input_size(df: DataFrame) -> int:
    """Return the size in bytes of the largest input table of ``df``, from plan statistics and without running a job."""
    return max(
        node.stats().sizeInBytes()
        for node, is_leaf in _walk_logical_plan(df)
        if is_leaf
    )


def is_small(df: DataFrame) -> bool:
    """Return whether every input table of ``df`` is within the broadcast threshold.

    Data small enough to broadcast cannot overload a single task, so operators skip skew
    handling for it.
    """
    return input_size(df) <= broadcast_limit(df.sparkSession)


def materialise(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and read it back, by default in the same session.

    This truncates the lineage, survives executor loss, and gives downstream steps accurate size
    statistics and column pruning. The files are kept until the :func:`scratch_scope` or the application ends.
    """
    scratch_dir = ScratchFolder(df.sparkSession, "rows")
    if scope := _SCOPE.get():
        scope.callback(scratch_dir.remove)
    df.write.parquet(f"{scratch_dir.path}/data")
    return (
        (reader or df.sparkSession)
        .read.schema(df.schema)
        .parquet(f"{scratch_dir.path}/data")
    )


def materialise_if_needed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` unless it is already cheap to read several times.

    Small inputs and plain scans are returned unchanged; the result of a large shuffle is materialised.
    """
    return df if is_small(df) or is_scan(df) else materialise(df)


def is_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a scan with only narrow transformations, so its row order is stable across reads."""
    return all(
        is_leaf or node.nodeName() in _NARROW_PLAN_NODES
        for node, is_leaf in _walk_logical_plan(df)
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up data materialised in a block or decorated function, so that long-running jobs do not leak files."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def _walk_logical_plan(df: DataFrame) -> Iterator[tuple[object, bool]]:
    """Yield ``(node, is_leaf)`` for each node in the analysed logical plan of ``df``."""
    stack = [df._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        jvm_children = node.children()
        children = [jvm_children.apply(index) for index in range(jvm_children.size())]
        stack.extend(children)
        yield node, not children
