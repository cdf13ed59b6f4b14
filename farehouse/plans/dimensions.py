"""The provider and airport dimension tables.

Neither is filtered or deduplicated. A duplicate key is a source data error that fans out mart
rows, and the quality gate is responsible for reporting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from farehouse.plans.raw_columns import RawColumns


def clean_providers(providers: DataFrame) -> DataFrame:
    """Rename and cast the raw provider columns to the staging schema."""
    raw = RawColumns(providers.schema)
    return providers.select(
        raw.integer("id").alias("provider_id"),
        raw.text("name").alias("provider_name"),
        raw.text("slug").alias("provider_slug"),
        raw.integer("is_active").alias("is_active"),
    )


def clean_airports(airports: DataFrame) -> DataFrame:
    """Normalise the airport and country codes of the raw airports."""
    raw = RawColumns(airports.schema)
    return airports.select(
        raw.code("airport_code").alias("airport_code"),
        raw.text("city").alias("city"),
        raw.code("country_code").alias("country_code"),
        raw.text("timezone").alias("timezone"),
    )
