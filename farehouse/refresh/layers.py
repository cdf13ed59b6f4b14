"""Write the six staging tables and the mart."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull

from farehouse.operators.merge import MergeCounts, upsert
from farehouse.operators.reuse import materialise, scratch_scope
from farehouse.plans import mart
from farehouse.plans.facts import (
    FACTS,
    REJECT_REASON,
    REJECTED_AT,
    Fact,
    with_rejected_at,
)
from farehouse.plans.staging import RawReader, Staging
from farehouse.refresh.warehouse import MART, STAGING_TABLES, Run, Summary, Warehouse
from farehouse.session import run_concurrently
from farehouse.sources.delivery import DATASETS
from farehouse.sources.run_log import TRANSFORM
from farehouse.sources.tables import FILE, Table, write_split


@scratch_scope()
def build(
    run: Run,
    read_raw: RawReader,
    load_id: str,
    before_mart: Callable[[], None] | None = None,
) -> Summary:
    """Overwrite staging, overwrite or upsert the mart, and log the row counts of all seven tables.

    ``load_id`` identifies the raw batch. A restart skips the merge if that batch is already merged,
    since merging it again would duplicate bookings with a null ID. The ``before_mart`` hook runs
    after staging is written and can raise to abort the mart write.
    """
    warehouse = run.warehouse
    raw_dfs = {dataset.name: read_raw(dataset.name) for dataset in DATASETS}
    staging_counts = store_staging(
        warehouse, Staging.from_raw(raw_dfs.get), datetime.now(timezone.utc)
    )
    if before_mart is not None:
        before_mart()
    table = warehouse.table(MART)
    enriched_df = _enrich_from_staging(warehouse)
    if run.mart_mode == "replace":
        table.replace(enriched_df, load_id)
    elif table.written_by() != load_id:
        merge_into(table, materialise(enriched_df), load_id)
    counts = row_counts(warehouse, staging_counts)
    return run.conclude(
        TRANSFORM, {"output_table_count": len(counts)}, output_tables=counts
    )


def store_staging(
    warehouse: Warehouse, staging: Staging, rejected_at: datetime
) -> dict[str, int]:
    """Overwrite the six staging tables and return the row counts observed during the writes.

    Each fact is ranked and written once, so every row goes to exactly one table.
    """

    def write_fact(fact: Fact) -> dict[str, int]:
        table_names = (f"{fact.name}_clean", f"{fact.name}_reject")
        observation = Observation()
        count_exprs = count_if(isnull(REJECT_REASON)).alias(table_names[0]), F.count(
            REJECT_REASON
        ).alias(table_names[1])
        df = with_rejected_at(staging.judged(fact), rejected_at).observe(
            observation, *count_exprs
        )
        for name, pending_write in zip(
            table_names,
            write_split(
                df, warehouse.table(table_names[0]), REJECT_REASON, REJECTED_AT
            ),
        ):
            warehouse.table(name).replace(pending_write)
        return observation.get

    def write_dimension(name: str, df: DataFrame) -> dict[str, int]:
        observation = Observation()
        warehouse.table(name).replace(df.observe(observation, F.count("*").alias(name)))
        return observation.get

    writes = [
        *(partial(write_fact, fact) for fact in FACTS),
        partial(write_dimension, "provider_clean", staging.providers),
        partial(write_dimension, "airport_reference_clean", staging.airports),
    ]
    return {
        name: count
        for counts in run_concurrently(warehouse.spark, writes)
        for name, count in counts.items()
    }


def _enrich_from_staging(warehouse: Warehouse) -> DataFrame:
    table_names = (
        "booking_clean",
        "search_clean",
        "provider_clean",
        "airport_reference_clean",
    )
    return mart.enrich(*(warehouse.table(name).read() for name in table_names))


def merge_into(
    table: Table, batch_df: DataFrame, written_by: str | None = None
) -> MergeCounts:
    """Upsert a materialised batch of enriched bookings into the mart, creating an empty table first if needed.

    A single scan of the target keys yields the merge counts and the files containing matched bookings.
    Only those files are rewritten, and bookings are never deleted. An ambiguous merge raises
    :class:`~farehouse.operators.merge.AmbiguousMerge` before any rows are written.
    """
    table.create_if_absent(batch_df.schema)
    changes = upsert(table.read_with_files(), batch_df, mart.KEY, place=FILE)
    table.replace_keys(changes.keys, changes.rows, written_by, files=changes.places)
    return changes.counts


def row_counts(
    warehouse: Warehouse, staging_counts: dict[str, int]
) -> list[dict[str, Any]]:
    """Return the layer, name and row count of each staging table (from ``staging_counts``) and the stored mart."""
    counts = [("staging", name, staging_counts[name]) for name in STAGING_TABLES]
    counts.append(("mart", MART, warehouse.table(MART).read().count()))
    return [
        {
            "layer": layer,
            "table_name": name,
            "table": f"{layer}.{name}",
            "row_count": row_count,
        }
        for layer, name, row_count in counts
    ]
