"""Diagnostic reports on rows rejected during cleaning.

These reports avoid ranking every row: an aggregation finds the latest version of each key,
and the superseded count is the total row count minus the number of latest versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    struct,
    to_date,
    when,
    zeroifnull,
)

from farehouse.functions.numeric import finite_or_null
from farehouse.operators.joins import union_by_name
from farehouse.operators.rules import all_violations
from farehouse.plans.facts import BOOKINGS, REASON, SUPERSEDED, Fact
from farehouse.quality.links import with_match_counts


def daily_outcomes(fact: Fact, typed_df: DataFrame) -> DataFrame:
    """Count rows by creation date and outcome (clean or the reject reason)."""
    created_date = to_date("created_at").alias("created_date")
    all_rows = typed_df.select(
        created_date, lit(SUPERSEDED).alias("outcome"), lit(1).alias("rows")
    )
    # Subtract each key's latest version from the superseded count and add it to its actual outcome.
    adjustments = expr(
        f"stack(2, '{SUPERSEDED}', -1, coalesce({REASON}, 'clean'), 1) AS (outcome, rows)"
    )
    adjustment_rows = fact.newest(typed_df).select(created_date, adjustments)
    outcome_counts = (
        union_by_name([all_rows, adjustment_rows])
        .groupBy("created_date", "outcome")
        .agg(F.sum("rows").alias("row_count"))
    )
    share = col("row_count") / F.sum("row_count").over(
        Window.partitionBy("created_date")
    )
    return outcome_counts.filter("row_count > 0").select(
        lit(fact.name).alias("dataset"), "*", share.alias("share")
    )


def rule_overlap(fact: Fact, typed_df: DataFrame) -> DataFrame:
    """Count rows by the full set of rules they violate, to show how many a single fix would recover."""
    violated_rules = all_violations(fact.rules).alias("broken_rules")
    combined_df = typed_df.select(violated_rules, lit(False).alias("is_newest")).union(
        fact.newest(typed_df).select(violated_rules, lit(True))
    )
    return (
        combined_df.filter("broken_rules != ''")
        .groupBy(lit(fact.name).alias("dataset"), "broken_rules")
        .agg(
            size(split("broken_rules", ",")).cast("bigint").alias("rule_count"),
            count_if(~col("is_newest")).alias("row_count"),
            count_if("is_newest").alias("newest_rows"),
        )
    )


def lost_keys(fact: Fact, typed_df: DataFrame) -> DataFrame:
    """Find keys missing from the clean table because an invalid version supersedes a valid one."""
    versions = typed_df.filter(isnotnull(fact.key)).select(
        col(fact.key).alias("key_value"),
        struct(*fact.order(typed_df), REASON).alias("version"),
    )
    is_valid = isnull(f"version.{REASON}")
    key_stats = versions.groupBy("key_value").agg(
        F.max("version")[REASON].alias(REASON),
        count("*").alias("versions"),
        count_if(is_valid).alias("valid_versions"),
        F.max(when(is_valid, col("version")[fact.recency[0]])).alias("last_valid_at"),
    )
    dropped_keys = key_stats.filter(isnotnull(REASON) & (col("valid_versions") > 0))
    return dropped_keys.select(lit(fact.name).alias("dataset"), "*")


def reconcile_bookings(
    typed_df: DataFrame, providers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Reconcile booking row counts and amounts from source to mart per currency, exposing join fan-out.

    This does not require building the mart. A booking has at most one clean search, so its mart row
    count is the product of its provider and airport match counts, each floored at one.
    """
    is_clean = col(REASON).isNull()
    fan_out = expr(
        "greatest(provider_matches, 1) * greatest(origin_matches, 1) * greatest(destination_matches, 1)"
    )
    latest_df = with_match_counts(
        BOOKINGS.newest(typed_df), providers, airports
    ).select(
        "currency",
        is_clean.alias("is_clean"),
        when(is_clean, fan_out).alias("copies"),
        when(is_clean, finite_or_null("total")).alias("total"),
    )
    raw_df = typed_df.select("currency", lit(True).alias("is_raw"))
    totals = (
        union_by_name([raw_df, latest_df])
        .groupBy("currency")
        .agg(
            count("is_raw").alias("raw_rows"),
            (count("is_raw") - count("is_clean")).alias("duplicate_rows"),
            count_if(~col("is_clean")).alias("invalid_rows"),
            count_if("is_clean").alias("clean_rows"),
            zeroifnull(F.sum("copies")).alias("mart_rows"),
            zeroifnull(F.sum("total")).alias("clean_total"),
            zeroifnull(F.sum(col("total") * col("copies"))).alias("mart_total"),
        )
    )
    return totals.withColumn("balanced", col("mart_rows") == col("clean_rows"))


def hotspots(
    typed_searches: DataFrame, min_failed: int = 3, min_rate_ratio: int = 5
) -> DataFrame:
    """Find days when a reject reason's rate in a channel or market is at least ``min_rate_ratio`` times its baseline."""
    dated_searches = typed_searches.filter("created_at IS NOT NULL").withColumn(
        "created_date", to_date("created_at")
    )
    slice_keys = ["slice_column", "slice_value"]
    daily_counts = (
        dated_searches.unpivot(
            ["created_date", REASON], ["environment", "market"], *slice_keys
        )
        .groupBy(*slice_keys, "created_date", REASON)
        .agg(count("*").alias("day_failed"))
    )
    day_total, reason_total, slice_total = (
        F.sum("day_failed").over(Window.partitionBy(*slice_keys, *extra_keys))
        for extra_keys in (["created_date"], [REASON], [])
    )
    comparison_df = daily_counts.select(
        *slice_keys,
        "created_date",
        REASON,
        day_total.alias("day_rows"),
        "day_failed",
        (slice_total - day_total).alias("other_rows"),
        (reason_total - col("day_failed")).alias("other_failed"),
    )
    # Compare rates by cross-multiplying. Use decimals because the products can overflow a long on large tables.
    scaled_day_rate = col("day_failed").cast("decimal(18)") * col("other_rows")
    scaled_baseline_rate = col("other_failed").cast("decimal(18)") * col("day_rows")
    is_spike = (
        (col("day_failed") >= min_failed)
        & (col("other_rows") > 0)
        & (scaled_day_rate >= min_rate_ratio * scaled_baseline_rate)
    )
    return comparison_df.filter(col(REASON).isNotNull() & is_spike)
