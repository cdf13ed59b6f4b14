"""Sessionise the search stream into user visits."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_trunc,
    explode,
    expr,
    sequence,
    to_date,
    when,
)

from farehouse.analytics.accounts import VISIT_INACTIVITY_GAP, visits
from farehouse.analytics.selections import filter_signed_in_searches
from farehouse.functions.temporal import add_duration
from farehouse.operators.joins import semi_join
from farehouse.operators.reuse import materialise
from farehouse.operators.versions import newest
from farehouse.plans.facts import SEARCHES, filter_valid
from farehouse.sources.delivery import SEARCH_SCHEMA
from farehouse.sources.tables import UNDATED_PARTITION, Table
from farehouse.streaming.base import StreamJob


class UserVisits(StreamJob):
    """Maintains each user's visits, including open ones. A late-arriving search can extend a visit or merge two."""

    schemas = (SEARCH_SCHEMA,)

    @cached_property
    def activity(self) -> Table:
        """The user ID, timestamp and request ID of each search."""
        return self._table("user_activity", "created_at")

    @cached_property
    def visits(self) -> Table:
        """One row per visit. The few that span partitions go in the undated partition, which every batch reads."""
        return self._table("user_visits", "filed_at")

    def stream(self, searches_df: DataFrame) -> DataFrame:
        return filter_signed_in_searches(
            filter_valid(SEARCHES.typed(searches_df))
        ).select("user_id", "created_at", "request_id")

    def absorb(self, batch_df: DataFrame, write_id: str) -> None:
        # Commit visits first: they must be computed from the activity table as it was before this batch.
        if not self.visits.exists():
            self.visits.replace(self._filed(visits(batch_df)), write_id)
        elif self.visits.written_by() != write_id:
            self._regroup(batch_df, write_id)
        self.activity.append(batch_df, write_id)

    def result(self) -> DataFrame:
        return self.visits.read().drop("filed_at")

    def _regroup(self, batch_df: DataFrame, write_id: str) -> None:
        """Merge the batch with adjacent stored visits, and replace those visits with the result."""
        partition_spec = self.activity.periods
        partitions = partition_spec.between(
            batch_df,
            add_duration("created_at", -VISIT_INACTIVITY_GAP),
            add_duration("created_at", VISIT_INACTIVITY_GAP),
        ) | {UNDATED_PARTITION}
        adjacent_df = materialise(
            _find_adjacent_visits(
                batch_df, self.visits.read(partitions).drop("filed_at")
            )
        )
        activity_df = self.activity.read(
            partition_spec.between(adjacent_df, col("started_at"), col("ended_at"))
        )
        merged_df = self._filed(_merge_visits(batch_df, adjacent_df, activity_df))
        keys_df = adjacent_df.select("user_id", "started_at")
        self.visits.replace_keys(
            keys_df, merged_df, write_id, self.visits.files_holding(keys_df, partitions)
        )

    def _filed(self, visits_df: DataFrame) -> DataFrame:
        in_single_partition = date_trunc(self.grain, "started_at") == date_trunc(
            self.grain, "ended_at"
        )
        return visits_df.withColumn(
            "filed_at", when(in_single_partition, col("started_at"))
        )


def _find_adjacent_visits(batch_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Return the stored visits within the inactivity gap of their user's daily activity ranges in the batch."""
    ranges_df = batch_df.groupBy("user_id", to_date("created_at")).agg(
        add_duration(F.min("created_at"), -VISIT_INACTIVITY_GAP).alias("since"),
        add_duration(F.max("created_at"), VISIT_INACTIVITY_GAP).alias("until"),
    )
    overlaps = expr(
        "stored.user_id = span.user_id AND ended_at >= since AND started_at <= until"
    )
    return visits_df.alias("stored").join(
        ranges_df.alias("span"), overlaps, "left_semi"
    )


def _merge_visits(
    batch_df: DataFrame, adjacent_df: DataFrame, activity_df: DataFrame
) -> DataFrame:
    """Sessionise a batch together with its adjacent stored visits.

    A continuously active account has one unbounded visit that is too large to re-sort for every batch.
    Each user's largest visit is therefore passed in pre-aggregated. Its searches are only fetched if
    their request ID also appears in the other events being merged, to avoid double-counting.
    """
    largest_df = newest(adjacent_df, ["user_id"], ["requests", "started_at"])
    events_df = batch_df.unionByName(
        _filter_activity_in_visits(
            activity_df,
            adjacent_df.join(largest_df, ["user_id", "started_at"], "left_anti"),
        )
    )
    duplicates_df = _filter_activity_in_visits(
        semi_join(
            activity_df, events_df.select("user_id", "request_id").dropna().distinct()
        ),
        largest_df,
    )
    counts_df = duplicates_df.groupBy("user_id").agg(
        count_distinct("request_id").alias("fetched")
    )
    summaries_df = largest_df.join(counts_df, "user_id", "left").withColumn(
        "requests", expr("requests - zeroifnull(fetched)")
    )
    return visits(
        events_df.unionByName(duplicates_df), summaries=summaries_df.drop("fetched")
    )


def _filter_activity_in_visits(
    activity_df: DataFrame, visits_df: DataFrame
) -> DataFrame:
    """Return activity within the given visits. Joining on day bounds fan-out, as visits are at least 30 minutes apart."""
    visit_days_df = visits_df.withColumn(
        "day", explode(sequence(to_date("started_at"), to_date("ended_at")))
    )
    join_condition = "seen.user_id = visit.user_id AND to_date(created_at) = day AND created_at BETWEEN started_at AND ended_at"
    return activity_df.alias("seen").join(
        visit_days_df.alias("visit"), expr(join_condition), "left_semi"
    )
