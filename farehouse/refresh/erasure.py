"""Enforce the user ID retention policy across a warehouse."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, when

from farehouse.errors import IncompleteErasureError, MissingInputError
from farehouse.operators.joins import lookup, union_by_name
from farehouse.operators.reuse import materialise, scratch_scope
from farehouse.plans.facts import SEARCHES
from farehouse.refresh import publishing
from farehouse.refresh.warehouse import MART, Warehouse
from farehouse.session import run_concurrently, create_summary_df
from farehouse.sources.files import FileSystem
from farehouse.sources.tables import Table, remove_unused

_TABLES_WITH_USER_IDS = ("search", "search_clean", "search_reject", MART)
_COUNTS_SCHEMA = """
    layer STRING, table_name STRING, run_id STRING,
    row_count BIGINT, erased_rows BIGINT, anonymous_rows BIGINT, users_left BIGINT
"""


@scratch_scope()
def erase_lapsed_users(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Null out the IDs of users with no landed search at or after ``cutoff``, and return per-table counts.

    All other data is unchanged. Each table is replaced atomically, so an interrupted job can be rerun.
    Published copies are refreshed, and superseded copies written by this application are deleted.
    Copies written by other applications are left to their owner and listed in :class:`IncompleteErasureError`.
    """
    spark = warehouse.spark
    fs = FileSystem(warehouse.spark)
    run_ids = fs.names(f"{warehouse.root}/landing")
    snapshots = {
        run_id: table
        for run_id in run_ids
        if (table := warehouse.landing(run_id, "search")).exists()
    }
    if not snapshots:
        raise MissingInputError(f"no searches were landed under {warehouse.root}")
    user_activity = union_by_name(
        SEARCHES.typed(table.read()).select("user_id", "created_at")
        for table in snapshots.values()
    )
    active = materialise(
        user_activity.filter(col("created_at") >= cutoff)
        .selectExpr("user_id AS _user")
        .distinct()
    )

    tables = [
        ("landing", "search", table, run_id) for run_id, table in snapshots.items()
    ]
    tables += [
        (*entry, None)
        for entry in warehouse.current_tables()
        if entry[1] in _TABLES_WITH_USER_IDS and entry[2].exists()
    ]
    counts = run_concurrently(
        spark, [partial(_erase_expired_ids, active, *entry) for entry in tables]
    )
    if fs.exists(publishing.catalogue_path(warehouse)):
        publishing.publish(warehouse)
    layers = ["raw", "staging", "mart"]
    layers += [
        *(f"published/{layer}" for layer in layers),
        *(f"landing/{run_id}" for run_id in run_ids),
    ]
    remaining_paths = [
        path
        for layer_path in (f"{warehouse.root}/{layer}" for layer in layers)
        for path in remove_unused(spark, layer_path)
        if path.removeprefix(f"{layer_path}/").partition("/")[0]
        in _TABLES_WITH_USER_IDS
    ]
    if remaining_paths:
        raise IncompleteErasureError(remaining_paths)
    return create_summary_df(spark, counts, _COUNTS_SCHEMA)


def _erase_expired_ids(
    active: DataFrame, layer: str, name: str, table: Table, run_id: str | None
) -> dict[str, Any]:
    """Null out expired user IDs in one table and return its counts.

    The table is rewritten only if it has expired IDs, preserving its layout and ``written_by`` marker.
    """
    df = table.read().withColumn("_user", col("user_id").cast("string"))
    flagged_df = lookup(df, active.withColumn("_is_active", lit(True)), ["_user"])
    retained_user_id = when(col("_is_active"), col("user_id"))
    counts = flagged_df.agg(
        count("*").alias("row_count"),
        (count("user_id") - count(retained_user_id)).alias("erased_rows"),
        (count("*") - count(retained_user_id)).alias("anonymous_rows"),
        count_distinct(retained_user_id).alias("users_left"),
    ).first()
    if counts.erased_rows:
        table.as_stored().replace(
            flagged_df.withColumn("user_id", retained_user_id).drop(
                "_user", "_is_active"
            ),
            table.written_by(),
        )
    return {"layer": layer, "table_name": name, "run_id": run_id, **counts.asDict()}
