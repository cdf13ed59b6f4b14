"""Column profiling and distribution drift between deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    least,
    length,
    lit,
    posexplode,
    struct,
    to_date,
    try_divide,
    when,
)
from pyspark.sql.types import FractionalType, StringType

from farehouse.functions.text import is_blank
from farehouse.operators.joins import union_by_name
from farehouse.plans.facts import Fact
from farehouse.sources.delivery import iter_leaf_fields


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, exact distinct and top-value counts per leaf column, plus blank count and max length for strings.

    All metrics are derived from value counts collected in a single scan.
    """
    names, values, string_positions = [], [], []
    for position, (path, data_type) in enumerate(iter_leaf_fields(df.schema)):
        value = col(".".join(f"`{part}`" for part in path))
        if isinstance(data_type, FractionalType):
            # Adding zero normalises -0.0 to 0.0, so both count as the same value.
            value += 0
        if isinstance(data_type, StringType):
            string_positions.append(position)
        names.append(".".join(path))
        values.append(value.cast("string"))
    exploded_df = df.select(posexplode(array(*values)).alias("position", "value"))
    value_counts = exploded_df.groupBy("position", "value").count()
    column_placeholders = df.sparkSession.range(len(names), numPartitions=1).selectExpr(
        "int(id) AS position", "0L AS count"
    )
    value = col("value")
    is_string = col("position").isin(string_positions)
    return (
        union_by_name([value_counts, column_placeholders])
        .groupBy("position")
        .agg(
            lit(names)[col("position")].alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(when(value.isNull(), col("count")).otherwise(0)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.max(when(value.isNotNull(), col("count")).otherwise(0)).alias(
                "top_count"
            ),
            when(
                is_string, F.sum(when(is_blank(value), col("count")).otherwise(0))
            ).alias("blank_count"),
            when(is_string, F.max(length(value))).cast("bigint").alias("max_length"),
        )
        .drop("position")
    )


def drift(old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's total variation distance between two deliveries, and count added and removed values.

    Null counts as a value. The distance is 0 for identical distributions, 1 for disjoint ones,
    and null if either input is empty.
    """
    exploded_values = posexplode(
        array(*[col(name).cast("string") for name in columns])
    ).alias("position", "value")
    combined_df = old_df.select(exploded_values, lit(True).alias("is_old")).union(
        new_df.select(exploded_values, lit(False))
    )
    value_counts = combined_df.groupBy("position", "value").agg(
        count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new")
    )
    column_placeholders = old_df.sparkSession.range(
        len(columns), numPartitions=1
    ).selectExpr("int(id) AS position")
    frequency_diff = try_divide("old", lit(old_df.count())) - try_divide(
        "new", lit(new_df.count())
    )
    return (
        union_by_name([value_counts, column_placeholders])
        .groupBy(lit(list(columns))[col("position")].alias("column_name"))
        .agg(
            when(
                count(frequency_diff) > 0,
                least(F.sum(F.abs(frequency_diff)) / 2, lit(1.0)),
            ).alias("distance"),
            count_if(col("old") == 0).alias("new_values"),
            count_if(col("new") == 0).alias("lost_values"),
        )
    )


def redelivered_keys(fact: Fact, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count the keys in a new delivery by creation date and relation to the previous delivery.

    ``relation`` compares the latest version on each side: new_key, newer_version, same_version or
    older_version. Dates that were already reported need restating if they receive new keys or newer versions.
    """

    def get_latest_versions(typed_df: DataFrame, alias: str) -> DataFrame:
        keyed_df = typed_df.filter(isnotnull(fact.key))
        return fact.newest(keyed_df).select(
            fact.key, struct(*fact.order(typed_df)).alias(alias)
        )

    incoming_version = col("sent")
    existing_version = col("known")
    relation = (
        when(existing_version.isNull(), "new_key")
        .when(incoming_version > existing_version, "newer_version")
        .when(incoming_version < existing_version, "older_version")
        .otherwise("same_version")
    )
    return (
        get_latest_versions(new_df, "sent")
        .join(get_latest_versions(old_df, "known"), fact.key, "left")
        .groupBy(
            to_date("sent.created_at").alias("created_date"), relation.alias("relation")
        )
        .agg(count("*").alias("key_count"))
    )
