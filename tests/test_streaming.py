"""Streaming jobs under late rows, and under stops at the worst moments."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.errors import StreamingQueryException

from farehouse.sources.tables import Table
from farehouse.streaming.base import Inbox
from farehouse.streaming.bookings import BookingMart, Conversions
from farehouse.streaming.replay import replay
from farehouse.streaming.reports import RunAudit
from farehouse.streaming.searches import (
    LatestSearches,
    QualityMonitor,
    RouteDemand,
    SearchQuarantine,
)
from farehouse.streaming.visits import UserVisits
from tests.rows import (
    DAY,
    MINUTE,
    at,
    booking,
    create_source_df,
    make_log_rows,
    search,
    make_valid_reports,
    make_edge_case_tables,
    write_folder,
    write_table,
)
from tests.support import assert_same, expected, to_sorted_tuples

JOBS = [
    (SearchQuarantine, ["flight_searches"], "stream_search_quarantine"),
    (LatestSearches, ["flight_searches"], "search_clean"),
    (QualityMonitor, ["flight_searches"], "stream_quality_monitor"),
    (RouteDemand, ["flight_searches"], "stream_route_demand"),
    (UserVisits, ["flight_searches"], "stream_user_visits"),
    (BookingMart, ["flight_bookings"], "booking_enriched"),
    (
        Conversions,
        ["flight_searches", "flight_bookings"],
        "stream_search_booking_match",
    ),
    (RunAudit, ["run_reports"], "audit_summary"),
]


@pytest.fixture
def deliver(tmp_path):
    """Puts rows into one inbox per table and lets a job catch up with them."""
    numbers = itertools.count()

    def deliver_to(job, **tables: list[dict]) -> None:
        for name, rows in tables.items():
            write_table(tmp_path / name / f"{next(numbers)}.parquet", name, rows)
        job.start(*[Inbox(str(tmp_path / name)) for name in tables]).awaitTermination()

    return deliver_to


@pytest.mark.parametrize(
    ("kind", "sources", "statement"), JOBS, ids=[kind.__name__ for kind, *_ in JOBS]
)
def test_a_batch_that_is_stopped_halfway_and_again_at_its_end_counts_once(
    spark, tmp_path, monkeypatch, deliver, at_scale, kind, sources, statement
):
    tables = make_edge_case_tables(seed=2)

    def new_job():
        return kind(spark, str(tmp_path / "job"), grain="month")

    if kind is BookingMart:
        new_job().prepare(
            *[
                create_source_df(spark, name, tables[name])
                for name in ("flight_searches", "providers", "airports")
            ]
        )
    deliver(new_job(), **{name: tables[name][::2] for name in sources})
    publish = Table._publish
    absorb = kind.absorb
    published = itertools.count()

    def stop_after_one_table(table, version):
        if next(published) == 0:
            publish(table, version)
        raise InterruptedError("stopped by the test")

    def stop_before_the_checkpoint(*arguments):
        absorb(*arguments)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Table, "_publish", stop_after_one_table)
        deliver(new_job(), **{name: tables[name][1::2] for name in sources})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(kind, "absorb", stop_before_the_checkpoint)
        deliver(new_job(), **dict.fromkeys(sources, []))
    deliver(new_job(), **dict.fromkeys(sources, []))
    assert_same(
        new_job().result(),
        expected(write_folder(tmp_path / "all", **tables), statement),
    )


def test_a_late_search_fuses_two_visits_across_midnight(
    spark, tmp_path, deliver, either_size
):
    job = UserVisits(spark, str(tmp_path / "job"))
    gap = 30 * MINUTE
    deliver(
        job,
        flight_searches=[
            search("R1", -2 * gap),
            search("R2", -gap),
            search("R1", gap),
            search("R3", 2 * gap + 0.000001),
        ],
    )
    assert job.result().count() == 3
    deliver(job, flight_searches=[search(None, 0)])
    assert to_sorted_tuples(job.result()) == [
        ("U1", at(-2 * gap), at(gap), 2),
        ("U1", *[at(2 * gap + 0.000001)] * 2, 1),
    ]


def test_long_visits_count_each_request_once_in_any_order_of_arrival(
    spark, tmp_path, deliver, at_scale
):
    chance = random.Random(4)
    rows = [
        search(
            f"R{chance.randrange(60)}",
            chance.randrange(-60, 60) * 10 * MINUTE,
            user_id=chance.choice("aaab"),
        )
        for _ in range(200)
    ]
    job = UserVisits(spark, str(tmp_path / "job"))
    for first in range(4):
        deliver(job, flight_searches=rows[first::4])
    assert_same(
        job.result(),
        expected(
            write_folder(tmp_path / "all", flight_searches=rows), "stream_user_visits"
        ),
    )


def test_an_older_valid_version_does_not_bring_a_withdrawn_search_back(
    spark, tmp_path, deliver, at_scale
):
    job = LatestSearches(spark, str(tmp_path / "job"))
    for row, clean_rows in [
        (search("R1", 0), 1),
        (search("R1", 3 * DAY, price=-1.0), 0),
        (search("R1", DAY), 0),
    ]:
        deliver(job, flight_searches=[row])
        assert job.result().count() == clean_rows


def test_a_booking_waits_for_its_search_and_is_matched_once(spark, tmp_path, deliver):
    job = Conversions(spark, str(tmp_path / "job"), grain="hour")
    deliver(
        job,
        flight_searches=[],
        flight_bookings=[booking("in time", DAY), booking("too late", DAY + 0.000001)],
    )
    assert job.result().isEmpty()
    for _ in range(2):
        deliver(job, flight_searches=[search("R1", 0)], flight_bookings=[])
        assert to_sorted_tuples(job.result()) == [("in time", "R1", at(0), at(DAY))]


def test_a_running_job_works_off_a_backlog_in_paced_batches(spark, tmp_path):
    for number in range(3):
        write_table(
            tmp_path / "inbox" / f"{number}.parquet",
            "flight_searches",
            [search(), search(price=-1.0)],
        )
    job = SearchQuarantine(spark, str(tmp_path / "job"))
    query = job.start(
        Inbox(str(tmp_path / "inbox"), files_per_batch=1), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.accepted.written_by().endswith("/batch-2")
    assert (job.accepted.read().count(), job.quarantine.read().count()) == (3, 3)


def test_the_first_batch_of_a_new_checkpoint_is_not_taken_for_that_of_the_old(
    spark, tmp_path
):
    old, new = (
        SearchQuarantine(spark, str(tmp_path / name)) for name in ("old", "new")
    )
    new.accepted, new.quarantine = old.accepted, old.quarantine
    for job, inbox in [(old, tmp_path / "first"), (new, tmp_path / "second")]:
        write_table(inbox / "0.parquet", "flight_searches", [search(inbox.name)])
        job.start(Inbox(str(inbox))).awaitTermination()
    assert to_sorted_tuples(old.accepted.read().select("request_id")) == [
        ("first",),
        ("second",),
    ]


def test_a_replay_takes_several_batches_from_files_that_stay_where_they_were_written(
    spark, tmp_path
):
    job = SearchQuarantine(spark, str(tmp_path / "job"))
    write_table(
        tmp_path / "source.parquet",
        "flight_searches",
        [search(f"R{number}") for number in range(9)],
    )
    replay(job, spark.read.parquet(str(tmp_path / "source.parquet")))
    assert (
        job.accepted.written_by().endswith("/batch-2")
        and job.accepted.read().count() == 9
    )
    assert {path.name for path in (tmp_path / "job").iterdir()} == {
        "accepted",
        "checkpoint",
        "inbox-0",
        "quarantine",
    }


def test_the_run_audit_holds_no_state_and_still_settles_a_tie_by_the_body(
    spark, tmp_path, deliver
):
    job = RunAudit(spark, str(tmp_path / "job"))
    for reports, failures in [
        (make_valid_reports(), 0),
        ({"profile_summary": "[]"}, 0),
        ({"profile_summary": "~"}, 1),
    ]:
        deliver(job, run_reports=make_log_rows("run", reports))
        assert job.result().first().fail_count == failures
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()
