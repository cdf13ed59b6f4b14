"""Apply provider and airport dimension updates to a stored mart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farehouse.operators.joins import union_by_name, semi_join
from farehouse.operators.merge import find_changed_keys
from farehouse.operators.reuse import materialise, scratch_scope
from farehouse.plans import mart
from farehouse.refresh.warehouse import MART, Warehouse
from farehouse.sources.tables import FILE

# Dimension table -> (key column, foreign key columns in the mart).
_DIMENSION_JOIN_KEYS = {
    "provider_clean": ("provider_id", ["provider_id"]),
    "airport_reference_clean": (
        "airport_code",
        ["origin_airport_code", "destination_airport_code"],
    ),
}


@scratch_scope()
def apply(
    warehouse: Warehouse,
    providers: DataFrame | None = None,
    airports: DataFrame | None = None,
) -> None:
    """Overwrite one or both clean dimension tables and update the mart to match a full rebuild.

    Only bookings that reference a changed dimension key are rejoined. They are read from the mart, so
    the booking and search tables are not scanned. The dimensions are overwritten last, so a retry after
    an interruption detects the same changes and completes the update.
    """
    new_dimensions = {
        name: df
        for name, df in zip(_DIMENSION_JOIN_KEYS, (providers, airports))
        if df is not None
    }
    if not new_dimensions:
        return
    table = warehouse.table(MART).as_stored()
    current_dimensions = {
        name: warehouse.table(name).read() for name in _DIMENSION_JOIN_KEYS
    }
    affected_dfs = []
    for name, df in new_dimensions.items():
        key, foreign_keys = _DIMENSION_JOIN_KEYS[name]
        changed_keys = materialise(
            find_changed_keys(current_dimensions[name], df, [key])
        )
        affected_dfs += [
            table.read().join(changed_keys.toDF(column), column, "left_semi")
            for column in foreign_keys
        ]
    affected_ids = materialise(union_by_name(affected_dfs).select(mart.KEY).distinct())
    files = table.files_holding(affected_ids)
    updated_df = mart.rejoin_dimensions(
        semi_join(table.read_files(files).drop(FILE), affected_ids),
        *(current_dimensions | new_dimensions).values(),
    )
    table.replace_keys(affected_ids, updated_df, table.written_by(), files)
    for name, df in new_dimensions.items():
        warehouse.table(name).replace(df)
