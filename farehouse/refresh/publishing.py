"""Publish warehouse tables for sessions and tools that do not use this library.

Each table is exported as one plain Parquet folder under ``published/<layer>``. The JSON Lines file
``published/catalogue.json`` has one record per table with its ``layer``, ``table_name`` and
``location``. It is replaced last, so it never references a partially written folder.
"""

from __future__ import annotations

import hashlib
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from farehouse.operators.joins import union_by_name
from farehouse.refresh.warehouse import Warehouse
from farehouse.session import run_concurrently
from farehouse.sources.files import FileSystem
from farehouse.sources.tables import Table


def catalogue_path(warehouse: Warehouse) -> str:
    """Return the path of the catalogue that lists the published tables."""
    return f"{warehouse.root}/published/catalogue.json"


def publish(warehouse: Warehouse) -> None:
    """Export the raw, staging and mart tables that changed since the last publish, then write the catalogue."""
    fs = FileSystem(warehouse.spark)

    def export_table(layer: str, name: str, table: Table) -> str:
        published_table = Table(
            warehouse.spark, f"{warehouse.root}/published/{layer}/{name}"
        )
        fingerprint = hashlib.sha256(
            repr((table.locations(), table.read().schema.json())).encode()
        ).hexdigest()
        if published_table.written_by() != fingerprint:
            published_table.replace(table.read(), fingerprint)
        return json.dumps(
            {
                "layer": layer,
                "table_name": name,
                "location": fs.location(*published_table.locations()),
            }
        )

    lines = run_concurrently(
        warehouse.spark,
        [partial(export_table, *entry) for entry in warehouse.current_tables()],
    )
    fs.replace_text(catalogue_path(warehouse), "\n".join(lines) + "\n")


def register(spark: SparkSession, catalogue_file: str) -> None:
    """Register the published tables in the session catalog as permanent views, e.g. ``mart.booking_enriched``."""
    for entry in _read_catalogue_entries(spark, catalogue_file):
        view_name = f"`{entry['layer']}`.`{entry['table_name']}`"
        location = entry["location"].replace("`", "``")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{entry['layer']}`")
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.`{location}`"
        )


def describe(spark: SparkSession, catalogue_file: str) -> DataFrame:
    """Return each catalogue entry with its row count and column names, read directly from its Parquet files."""

    def describe_table(entry: dict[str, str]) -> DataFrame:
        df = spark.read.parquet(entry["location"])
        return df.agg(
            *(lit(value).alias(name) for name, value in entry.items()),
            count("*").alias("row_count"),
            lit(",".join(sorted(df.columns))).alias("column_names"),
        )

    return union_by_name(
        run_concurrently(
            spark,
            [
                partial(describe_table, entry)
                for entry in _read_catalogue_entries(spark, catalogue_file)
            ],
        )
    )


def _read_catalogue_entries(
    spark: SparkSession, catalogue_file: str
) -> list[dict[str, str]]:
    return [
        json.loads(line)
        for line in FileSystem(spark).read_text(catalogue_file).splitlines()
    ]
