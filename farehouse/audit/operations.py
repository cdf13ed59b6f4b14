"""Operational health metrics for refresh runs, derived from the run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    to_date,
    try_sum,
    try_variant_get,
    when,
    zeroifnull,
)

from farehouse.audit.reports import get_latest_reports
from farehouse.functions.documents import (
    get_integer,
    get_array,
    parse_json_object,
    get_as_text,
    get_string,
)
from farehouse.functions.temporal import seconds_between, week_start
from farehouse.operators.checks import FAIL, PASS, PENDING
from farehouse.sources.run_log import LOAD, MANIFEST, QUALITY, RUN, TRANSFORM


def _parse_report_array(artifact: str, path: str, element_schema: str) -> Column:
    """Parse a JSON array in a report as an array of structs. Non-object elements become null."""
    return try_variant_get(artifact, path, f"array<struct<{element_schema}>>")


def recompute_quality_verdicts(log_df: DataFrame) -> DataFrame:
    """Recompute each run's quality status from its checks and compare it with the recorded status.

    A strict run requires every check to pass; a non-strict run also accepts pending checks.
    """
    runs_df = get_latest_reports(log_df, [QUALITY]).select(
        "run_key",
        "strict",
        _parse_report_array(QUALITY, "$.checks", "name STRING, status STRING").alias(
            "checks"
        ),
        get_string(col(QUALITY), "$.overall_status").alias("recorded_status"),
    )
    is_acceptable = (
        f"c.status <=> '{PASS}' OR (NOT strict AND c.status <=> '{PENDING}')"
    )
    verdict = struct(
        expr(
            f"if(forall(checks, c -> {is_acceptable}), '{PASS}', '{FAIL}') AS overall_status"
        ),
        expr(
            f"array_join(filter(checks, c -> c.status = '{FAIL}').name, ',') AS failed_checks"
        ),
    )
    # Use inline to drop runs with null checks. Spark would push a filter down and parse each report again.
    verdicts_df = runs_df.select(
        "run_key",
        "strict",
        inline(when(isnotnull("checks"), array(verdict))),
        "recorded_status",
    )
    return verdicts_df.withColumn("agrees", expr("overall_status <=> recorded_status"))


def reconcile_row_counts(log_df: DataFrame) -> DataFrame:
    """Reconcile the landed, loaded and staged row counts for each run and fact dataset."""
    runs_df = get_latest_reports(log_df, [MANIFEST, LOAD, TRANSFORM]).select(
        "run_key",
        isnotnull(TRANSFORM).alias("was_transformed"),
        _parse_report_array(
            MANIFEST, "$.landed_files", "dataset STRING, row_count VARIANT"
        ).alias("files"),
        _parse_report_array(
            LOAD, "$.load_jobs", "dataset STRING, loaded_rows VARIANT"
        ).alias("loads"),
        _parse_report_array(
            TRANSFORM, "$.output_tables", "table STRING, row_count VARIANT"
        ).alias("tables"),
    )

    def get_row_count(array_col: str, predicate: str, count_field: str) -> Column:
        return get_integer(
            expr(f"get(filter({array_col}, e -> {predicate}), 0).{count_field}"), "$"
        )

    def build_counts_struct(dataset: str) -> Column:
        matches_dataset = f"e.dataset = '{dataset}'"
        table_name_expr = "substring_index(e.table, '.', -1)"
        return struct(
            lit(dataset).alias("dataset"),
            get_row_count("files", matches_dataset, "row_count").alias("landed_rows"),
            get_row_count("loads", matches_dataset, "loaded_rows").alias("loaded_rows"),
            get_row_count(
                "tables", f"{table_name_expr} = '{dataset}_clean'", "row_count"
            ).alias("clean_rows"),
            get_row_count(
                "tables", f"{table_name_expr} = '{dataset}_reject'", "row_count"
            ).alias("reject_rows"),
        )

    dataset_counts = array(
        build_counts_struct("booking"), build_counts_struct("search")
    )
    counts_df = runs_df.select(
        "run_key", inline(when(col("was_transformed"), dataset_counts))
    )
    landed_rows = col("landed_rows")
    loaded_rows = col("loaded_rows")
    staged_rows = col("clean_rows").cast("decimal(20)") + col("reject_rows")
    status = (
        when(
            landed_rows.isNull() | loaded_rows.isNull() | staged_rows.isNull(),
            "unknown",
        )
        .when((landed_rows == loaded_rows) & (loaded_rows == staged_rows), PASS)
        .otherwise(FAIL)
    )
    return counts_df.withColumn("status", status)


def summarise_daily_outcomes(log_df: DataFrame) -> DataFrame:
    """Aggregate run counts, retried run counts and durations by day, mode and outcome.

    The outcome is the failed step if there is one, otherwise pass or unknown. A run counts as retried
    if it wrote the same artifact at two different times.
    """
    artifacts_df = log_df.groupBy("run_key", "artifact").agg(
        bool_or("strict").alias("strict"),
        F.min("written_at").alias("first_at"),
        F.max("written_at").alias("last_at"),
        F.max(when(col("artifact") == RUN, struct("written_at", "body"))).alias(
            "report"
        ),
    )
    runs_df = artifacts_df.groupBy("run_key").agg(
        bool_or("strict").alias("strict"),
        bool_or(col("first_at") != col("last_at")).alias("retried"),
        to_date(F.min("first_at")).alias("run_date"),
        seconds_between(F.min("first_at"), F.max("last_at")).alias("seconds"),
        parse_json_object(F.max("report")["body"]).alias("report"),
    )
    pass_outcome = when(get_as_text(col("report"), "$.overall_status") == PASS, PASS)
    outcome = coalesce(
        get_string(col("report"), "$.failed_step"), pass_outcome, lit("unknown")
    )
    return runs_df.groupBy("run_date", "strict", outcome.alias("outcome")).agg(
        count("*").alias("runs"),
        count_if("retried").alias("retried_runs"),
        avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def summarise_check_history(log_df: DataFrame) -> DataFrame:
    """Aggregate evaluation, failure and violation counts by week and quality check."""
    checks_df = get_latest_reports(
        log_df.filter(col("artifact") == QUALITY), [QUALITY]
    ).select(
        week_start(f"{QUALITY}_at").alias("week_start"),
        explode(get_array(col(QUALITY), "$.checks")).alias("check"),
    )
    check = col("check")
    status = get_as_text(check, "$.status")
    is_failed = status == FAIL
    named_checks_df = checks_df.withColumn("name", get_string(check, "$.name")).filter(
        "name IS NOT NULL"
    )
    return named_checks_df.groupBy("week_start", "name").agg(
        count("*").alias("evaluations"),
        count_if(is_failed).alias("fail_count"),
        count_if(status == PENDING).alias("pending_count"),
        count_if(is_failed & get_as_text(check, "$.metric_value").isNull()).alias(
            "unmeasured_count"
        ),
        try_sum(
            zeroifnull(when(is_failed, get_integer(check, "$.metric_value")))
        ).alias("violations"),
        (count_if(is_failed) / count("*")).alias("fail_rate"),
    )
