"""Tests for type casting, validation and deduplication, using rows with hand-computed expected results."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, NumberFormatException
from pyspark.sql.functions import lit

from farehouse.plans import queries
from farehouse.plans.facts import BOOKINGS, SEARCHES, rejected
from tests.rows import (
    AIRPORTS,
    SCHEMAS,
    at,
    booking,
    create_source_df,
    search,
    typed_bookings,
    typed_searches,
    write_folder,
)
from tests.support import assert_same, records, to_sorted_tuples

INVALID_DATES = [
    None,
    "",
    "2026-02-30",
    "2026-03",
    "2026",
    "0000-01-01",
    "2026-03-05 junk",
    "2026/03/05",
    "+2026-03-05",
]
SHARED_CASES = [
    ({}, None),
    ({"origin": " bbb\N{NO-BREAK SPACE}"}, "origin_equals_destination"),
    ({"origin": "", "destination": " "}, "origin_equals_destination"),
    ({"origin": None, "destination": None}, None),
    ({"return_date": " \t\N{IDEOGRAPHIC SPACE}"}, None),
    ({"created_at": None}, None),
    ({"departure_date": "\n2026-3-5 "}, None),
    *(({"departure_date": text}, "invalid_departure_date") for text in INVALID_DATES),
]
BOOKING_CASES = [
    *SHARED_CASES,
    *(
        ({"currency": text}, "invalid_currency")
        for text in ["EURO", "T1", "", "\N{EURO SIGN}", "\xc9UR"]
    ),
    ({"currency": " zzz\n"}, None),
    ({"currency": None, "total": None}, None),
    ({"total": 0.0}, None),
    ({"total": math.nan}, None),
    ({"total": -1.0}, "negative_total"),
    *(({"is_one_way": flag}, "direction_flag_mismatch") for flag in [0, 2, None]),
    ({"return_date": "soon", "is_one_way": 0}, None),
    ({"currency": "EURO", "total": -1.0, "is_one_way": 0}, "invalid_currency"),
]
SEARCH_CASES = [
    *SHARED_CASES,
    ({"direction_type": " OneWay "}, None),
    ({"direction_type": None}, None),
    ({"direction_type": ""}, "direction_return_date_mismatch"),
    (
        {"direction_type": "roundtrip", "selected_currency": "EURO"},
        "direction_return_date_mismatch",
    ),
    (
        {"selected_currency": "EURO", "price_currency": "T1"},
        "invalid_selected_currency",
    ),
    ({"price_currency": "T1", "price": -1.0}, "invalid_price_currency"),
    ({"price": -1.0, "departure_date": None}, "negative_cheapest_price"),
    ({"passenger_types": None, "price_detay": None}, None),
]


def test_booking_quality_reason_is_first_failed_rule(spark):
    typed_df = typed_bookings(
        spark, *(booking(**overrides) for overrides, _ in BOOKING_CASES)
    )
    assert [row["quality_reason"] for row in records(typed_df)] == [
        reason for _, reason in BOOKING_CASES
    ]


def test_search_quality_reason_is_first_failed_rule(spark):
    typed_df = typed_searches(
        spark, *(search(**overrides) for overrides, _ in SEARCH_CASES)
    )
    assert [row["quality_reason"] for row in records(typed_df)] == [
        reason for _, reason in SEARCH_CASES
    ]


def test_unparseable_return_date_still_implies_round_trip(spark):
    (row,) = records(
        typed_bookings(spark, booking(return_date="soon", departure_date="2026-3-5"))
    )
    assert (row["departure_date"], row["return_date"], row["direction_type"]) == (
        date(2026, 3, 5),
        None,
        "roundtrip",
    )


def test_nanoseconds_are_truncated_to_exact_microseconds(spark):
    typed_df = typed_bookings(spark, booking(created_at=1_767_225_665_658_764_999))
    assert records(typed_df)[0]["created_at"] == datetime(2026, 1, 1, 0, 1, 5, 658764)


def test_case_normalisation_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        (row,) = records(
            typed_searches(spark, search(origin="i\xe9", direction_type="I\xc9"))
        )
    finally:
        locale.setDefault(original_locale)
    assert (row["origin"], row["direction_type"]) == ("I\xc9", "i\xe9")


def test_invalid_latest_version_excludes_key_from_clean_table(spark, either_size):
    typed_df = typed_bookings(
        spark,
        booking("lost", 1),
        booking("lost", 2, total=-1.0),
        booking("kept", 1, total=-1.0),
        booking("kept", 2),
    )
    assert to_sorted_tuples(
        BOOKINGS.clean(typed_df).select("booking_id", "updated_at")
    ) == [("kept", at(2))]
    assert to_sorted_tuples(
        rejected(BOOKINGS.judged(typed_df)).select("booking_id", "reject_reason")
    ) == [
        ("kept", "duplicate_not_latest"),
        ("lost", "duplicate_not_latest"),
        ("lost", "negative_total"),
    ]


def test_null_ids_are_deduplicated_as_one_key(spark, either_size):
    classified_df = BOOKINGS.judged(typed_bookings(spark, *[booking(None)] * 40))
    assert (
        classified_df.filter("reject_reason IS NULL").count(),
        rejected(classified_df).count(),
    ) == (1, 39)


def test_tie_break_prefers_greatest_string_and_nan(spark):
    searches_df = typed_searches(
        spark, search(session_id="10"), search(session_id="9"), search(session_id=None)
    )
    assert records(SEARCHES.clean(searches_df))[0]["session_id"] == "9"
    bookings_df = typed_bookings(
        spark, booking(total=math.inf), booking(total=math.nan), booking(total=None)
    )
    assert math.isnan(records(BOOKINGS.clean(bookings_df))[0]["total"])


@pytest.mark.parametrize(
    ("fact", "typed_rows"),
    [(BOOKINGS, queries.booking_typed), (SEARCHES, queries.search_typed)],
)
def test_union_of_clean_and_rejected_rows_equals_typed_rows(
    spark, folder, fact, typed_rows
):
    typed_df = typed_rows(spark, folder)
    rejected_df = rejected(fact.judged(typed_df.repartition(5))).drop(
        "reject_reason", "rejected_at_utc"
    )
    assert_same(
        fact.clean(typed_df).union(rejected_df), typed_df.drop("quality_reason")
    )


def test_rejected_rows_share_one_rejection_timestamp(spark, unruly_folder):
    (timestamp_row,) = to_sorted_tuples(
        queries.booking_reject(spark, unruly_folder)
        .select("rejected_at_utc")
        .distinct()
    )
    assert timestamp_row != (None,)
    rejected_df = queries.search_reject(
        spark, unruly_folder, at(5).replace(tzinfo=timezone.utc)
    )
    assert to_sorted_tuples(rejected_df.select("rejected_at_utc").distinct()) == [
        (at(5),)
    ]


def test_staging_output_is_independent_of_source_column_types_and_order(spark):
    source_df = create_source_df(
        spark, "flight_bookings", [booking("7", 1.5, provider_id=3)]
    )
    drifted_df = source_df.selectExpr(
        "'extra' AS remark",
        "string(status_code) AS status_code",
        "timestamp_micros(updated_at div 1000) AS updated_at",
        "string(created_at) AS created_at",
        "decimal(total) AS total",
        "is_one_way = 1 AS is_one_way",
        "date(return_date) AS return_date",
        "date(departure_date) AS departure_date",
        "2.6d AS provider_id",
        "int(id) AS id",
        *["currency", "destination", "origin", "request_id"],
    )
    assert_same(BOOKINGS.typed(drifted_df), BOOKINGS.typed(source_df))


def test_reads_nanosecond_parquet_timestamps(spark, tmp_path):
    table = pa.Table.from_pylist([booking(seconds=1.5)], SCHEMAS["flight_bookings"])
    ns_table = table.drop_columns("created_at").append_column(
        "created_at", table["created_at"].cast(pa.timestamp("ns"))
    )
    pq.write_table(ns_table, tmp_path / "flight_bookings.parquet")
    assert records(queries.booking_typed(spark, str(tmp_path)))[0]["created_at"] == at(
        1.5
    )


def test_missing_column_or_non_numeric_string_raises(spark):
    raw_df = create_source_df(spark, "flight_bookings", [booking()])
    with pytest.raises(AnalysisException, match="currency"):
        BOOKINGS.typed(raw_df.drop("currency"))
    with pytest.raises(NumberFormatException):
        BOOKINGS.clean(
            BOOKINGS.typed(raw_df.withColumn("status_code", lit("open")))
        ).collect()


def test_mart_keeps_unmatched_bookings_and_fans_out_on_duplicate_airports(
    spark, tmp_path
):
    folder = write_folder(
        tmp_path,
        flight_bookings=[
            booking("twice"),
            booking("alone", request_id=None, provider_id=9, origin="ZZZ"),
        ],
        flight_searches=[search(), search(None)],
        airports=[*AIRPORTS, {"airport_code": "aaa", "city": "Aspen"}],
    )
    mart_df = queries.booking_enriched(spark, folder)
    assert to_sorted_tuples(
        mart_df.select(
            "booking_id",
            "origin_city",
            "destination_country_code",
            "provider_name",
            "user_id",
        )
    ) == [
        ("alone", None, "XB", None, None),
        ("twice", "Alder", "XB", "Kite Air", "U1"),
        ("twice", "Aspen", "XB", "Kite Air", "U1"),
    ]


def test_point_in_time_mart_includes_booking_invalidated_later(spark, tmp_path):
    folder = write_folder(
        tmp_path,
        flight_bookings=[booking("B1", 1), booking("B1", 5, total=-1.0)],
        flight_searches=[search(seconds=5)],
    )
    snapshot_df = queries.mart_as_of(spark, folder, at(5).replace(tzinfo=timezone.utc))
    assert to_sorted_tuples(snapshot_df.select("booking_id", "total", "user_id")) == [
        ("B1", 120.0, None)
    ]
    assert queries.booking_enriched(spark, folder).isEmpty()


def test_cast_error_in_unbooked_search_fails_mart_at_any_input_size(
    spark, tmp_path, either_size
):
    folder = write_folder(
        tmp_path,
        flight_bookings=[booking()],
        flight_searches=[search(), search("unbooked")],
    )
    searches = pq.read_table(tmp_path / "flight_searches.parquet").drop_columns(
        "created_at"
    )
    pq.write_table(
        searches.append_column("created_at", pa.array(["1", "oops"])),
        tmp_path / "flight_searches.parquet",
    )
    with pytest.raises(NumberFormatException):
        queries.booking_enriched(spark, folder).collect()
