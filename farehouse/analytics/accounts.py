"""Account analytics: burst detection, sessionisation and identity resolution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    when,
    zeroifnull,
)

from farehouse.analytics.selections import filter_signed_in_searches
from farehouse.functions.temporal import add_duration
from farehouse.operators.components import connected_components
from farehouse.operators.joins import lookup, union_by_name
from farehouse.operators.reuse import materialise, materialise_if_needed
from farehouse.operators.sequences import along, last_before, sum_before

VISIT_INACTIVITY_GAP = timedelta(minutes=30)


def detect_search_bursts(
    searches: DataFrame,
    window_duration: timedelta = timedelta(minutes=10),
    bot_threshold: int = 20,
) -> DataFrame:
    """Compute each user's peak search count in a sliding window to flag crawlers and reseller feeds.

    Each search emits +1 when it is made and -1 after ``window_duration``, so the windowed count
    is a running sum regardless of how dense the burst is.
    """
    deltas = (
        filter_signed_in_searches(searches)
        .withColumn("expires_at", add_duration("created_at", window_duration))
        .selectExpr(
            "user_id", "stack(2, created_at, 1, expires_at, -1) AS (at, change)"
        )
        .groupBy("user_id", "at")
        .agg(count_if(col("change") > 0).alias("made"), F.sum("change").alias("change"))
    )
    running_counts = along(
        deltas, ["user_id"], ["at"], carried=sum_before("change")
    ).filter("made > 0")
    peaks = running_counts.groupBy("user_id").agg(
        expr("sum(made) AS searches"),
        expr("max(carried + change) AS peak_searches"),
        expr("min_by(at, struct(-(carried + change), at)) AS peak_at"),
    )
    return peaks.withColumn("is_automated", col("peak_searches") >= bot_threshold)


def visits(
    activity: DataFrame,
    summaries: DataFrame | None = None,
    inactivity_gap: timedelta = VISIT_INACTIVITY_GAP,
) -> DataFrame:
    """Sessionise ``(user_id, created_at, request_id)`` rows into visits, splitting on gaps over ``inactivity_gap``.

    ``summaries`` are disjoint, pre-aggregated visits representing events missing from ``activity``. Activity
    rows may extend or merge them. Their ``requests`` must exclude requests that the visit has in ``activity``.
    """
    events = activity.select("user_id", "created_at", "request_id").distinct()
    intervals = events.selectExpr(
        "user_id", "created_at AS started_at", "created_at AS ended_at", "request_id"
    )
    if summaries is None:
        intervals = intervals.selectExpr(
            "*", "0L AS requests", "timestamp(NULL) AS covered_until"
        )
    else:
        intervals = union_by_name(
            [intervals, summaries.withColumn("covered_until", col("ended_at"))]
        )
    order_cols = ["started_at", "covered_until", "request_id"]
    lagged_intervals = along(
        intervals,
        ["user_id"],
        order_cols,
        previous=last_before("ended_at"),
        covered=last_before("covered_until"),
    )
    is_same_visit = add_duration(
        greatest("previous", "covered"), inactivity_gap
    ) >= col("started_at")
    with_visit_starts = lagged_intervals.select(
        *intervals.columns,
        when(is_same_visit, None).otherwise(col("started_at")).alias("opens"),
    )
    return (
        along(
            with_visit_starts, ["user_id"], order_cols, open_since=last_before("opens")
        )
        .groupBy("user_id", coalesce("opens", "open_since").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            (count_distinct("request_id") + zeroifnull(F.sum("requests"))).alias(
                "requests"
            ),
        )
    )


def find_identity_clusters(searches: DataFrame) -> DataFrame:
    """Cluster users who share sessions, directly or transitively. The cluster id is its minimum user id.

    Each session links its users to one representative (``host``) rather than pairwise, so the edge count
    is linear in the session's users. Attributing each session to its host also avoids double counting.
    """
    user_sessions = materialise(
        searches.filter("user_id IS NOT NULL")
        .select("user_id", "session_id")
        .distinct()
    )
    session_members = user_sessions.filter("session_id IS NOT NULL")
    sessions = materialise_if_needed(
        session_members.groupBy("session_id").agg(
            F.min("user_id").alias("host"), count("*").alias("users")
        )
    )
    edges = lookup(
        session_members, sessions.filter("users > 1"), ["session_id"], "inner"
    ).filter("user_id != host")
    components = connected_components(
        edges.selectExpr("user_id AS a", "host AS b")
    ).toDF("user_id", "component")
    host_flags = user_sessions.selectExpr("user_id", "0 AS hosted").union(
        sessions.selectExpr("host", "1")
    )
    users = materialise_if_needed(
        host_flags.groupBy("user_id")
        .agg(F.sum("hosted").alias("hosted"))
        .join(components, "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    clusters = users.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"),
        count("*").alias("cluster_users"),
        F.sum("hosted").alias("cluster_sessions"),
    )
    return lookup(users.drop("hosted"), clusters, ["component"], "inner").drop(
        "component"
    )
