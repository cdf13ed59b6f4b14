"""Tests for inferring data quality rules from synthetic data with known constraints."""

from __future__ import annotations

import re
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, lit, udf, when

from farehouse.operators.reuse import materialise
from farehouse.quality import queries, suggestions
from tests.rows import search, write_folder
from tests.support import data_folder, run_sql, to_sorted_tuples

AIRPORTS = ["".join(letters) for letters in product("ABCDE", "FGHIJ", "KLMN")]


def make_conforming_df(spark, num_rows: int):
    # The second channel is a synthetic value containing everything that would need escaping in SQL.
    channel = when(col("id") % 2 == 0, "web").otherwise("it's \\ ${spark.master}")
    return (
        spark.range(num_rows)
        .withColumn("channel", channel)
        .selectExpr(
            "format_string('K%05d', id) AS key",
            "channel",
            "array('XA', 'XB', 'XC')[id % 3] AS market",
            "array('EUR', 'EUR', 'USD')[id % 3] AS currency",
            "10 + id % 500 / 10d AS price",
            "date'2026-01-01' + int(id % 11) AS leaves",
            "date'2026-01-01' + int(id % 11 + id % 7) AS returns",
        )
    )


def test_each_rule_type_is_inferred_and_detects_violations(spark):
    rules = suggestions.learn(make_conforming_df(spark, 3000))
    assert rules.violations(make_conforming_df(spark, 3000), "key").isEmpty()

    def get_violations(column: str, value_expr: str) -> list[tuple]:
        df = make_conforming_df(spark, 1).withColumn(column, expr(value_expr))
        return to_sorted_tuples(
            rules.violations(df, "key").select("kind", "column_name", "observed")
        )

    assert get_violations("channel", "'fax'") == [("value_set", "channel", "fax")]
    assert get_violations("key", "'K-0001'") == [("format", "key", "6:A0-")]
    assert get_violations("key", "'100001'") == [("format", "key", "6:0")]
    assert get_violations("price", "900d") == [("range", "price", "900.0")]
    assert get_violations("price", "-0.5d") == [("range", "price", "-0.5")]
    assert get_violations("currency", "'USD'") == [("dependency", "currency", "USD")]
    assert ("order", "returns", "-2.0") in get_violations("returns", "date'2025-12-30'")
    assert get_violations("price", "double(NULL)") == []


def test_scorecard_reports_rule_support_and_row_counts(spark):
    df = make_conforming_df(spark, 3000).union(
        make_conforming_df(spark, 30).withColumn("currency", lit("USD"))
    )
    scorecard_df = (
        suggestions.learn(df)
        .scorecard(df)
        .filter("kind = 'dependency'")
        .drop("kind", "column_name")
    )
    assert to_sorted_tuples(scorecard_df) == [
        ("currency = EUR where market = XA", 1000 / 1010, 1010, 1010, 10),
        ("currency = EUR where market = XB", 1000 / 1010, 1010, 1010, 10),
        ("currency = USD where market = XC", 1.0, 1010, 1010, 0),
    ]


def test_rules_inferred_from_small_batch_report_sample_size(spark):
    rules_df = suggestions.learn(make_conforming_df(spark, 12)).rules.filter(
        "kind = 'value_set'"
    )
    assert to_sorted_tuples(rules_df.select("column_name", "learned_rows")) == [
        ("channel", 12),
        ("currency", 12),
        ("market", 12),
    ]


def test_format_is_computed_once_per_distinct_value(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    spark.udf.register(
        "counted_shape", lambda text: call_count.add(1) or str(len(text))
    )
    monkeypatch.setattr(suggestions, "_shape", lambda name: f"counted_shape({name})")
    rules_df = suggestions.learn(
        make_conforming_df(spark, 3000).select("market", "currency")
    ).rules.filter("kind = 'format'")
    assert to_sorted_tuples(rules_df.select("column_name", "learned_rows")) == [
        ("currency", 3000),
        ("market", 3000),
    ]
    assert call_count.value == 5


def test_validation_evaluates_input_once_and_codegen_stays_below_jit_limit(
    spark, settings, capsys
):
    call_count = spark.sparkContext.accumulator(0)
    jit_method_size_limit = 8000
    df = make_conforming_df(spark, 300).withColumns(
        {f"key_{i}": col("key") for i in range(15)}
    )
    instrumented_df = df.withColumn(
        "market", udf(lambda text: call_count.add(1) or text)("market")
    )
    rules = suggestions.learn(df)
    assert to_sorted_tuples(rules.violations(instrumented_df, "key")) == []
    assert call_count.value == 300
    settings({"spark.sql.adaptive.enabled": "false"})
    rules.violations(materialise(df), "key").explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < jit_method_size_limit


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> str:
    """Write a baseline batch (100 origins, fares near 100 EUR or 10,000 JPY) and a second batch with anomalies."""

    def make_search(index: int, **overrides) -> dict:
        currency, price = ("EUR", 100.0) if index % 7 < 4 else ("JPY", 10_000.0)
        row = {
            "price": price + index % 9,
            "price_currency": currency,
            "origin": AIRPORTS[index % 100],
        }
        return search(f"R{index:04d}", **row | overrides)

    next_batch = [make_search(i) for i in range(2000, 2070)] + [
        make_search(2100, environment="web_app"),
        make_search(2107, origin="ZZZ"),
        make_search(2114, price=10_000.0),
        make_search(2121, origin="123", selected_currency="EURO"),
    ]
    baseline_batch = [make_search(i) for i in range(2000)]
    return write_folder(
        tmp_path_factory.mktemp("deliveries"),
        flight_searches=baseline_batch,
        flight_searches_next=next_batch,
    )


def test_detects_new_channel_unknown_airport_and_100x_fare_outlier(spark, deliveries):
    violations_df = queries.dq_rule_suggestions(spark, deliveries).select(
        "key_value", "kind", "column_name", "observed"
    )
    assert to_sorted_tuples(violations_df) == [
        ("R2100", "format", "environment", "7:a_"),
        ("R2100", "value_set", "environment", "web_app"),
        ("R2107", "value_set", "origin", "ZZZ"),
        ("R2114", "range", "cheapest_price", "10000.0"),
        ("R2121", "format", "origin", "3:0"),
        ("R2121", "format", "selected_currency", "4:A"),
        ("R2121", "value_set", "origin", "123"),
        ("R2121", "value_set", "selected_currency", "EURO"),
    ]


def test_scorecard_counts_all_applicable_rows_per_rule(spark, deliveries):
    scorecard_df = queries.dq_rule_scorecard(spark, deliveries).select(
        "rule", "learned_rows", "checked_rows", "broken_rows"
    )
    assert {
        ("origin is one of 100 known values", 2000, 74, 2),
        ("environment is one of 1 known values", 2000, 74, 1),
        (
            "cheapest_price BETWEEN 66.67 AND 162.0 where price_currency = EUR",
            1144,
            44,
            1,
        ),
        (
            "cheapest_price BETWEEN 6666.67 AND 15012.0 where price_currency = JPY",
            856,
            30,
            0,
        ),
    } <= set(to_sorted_tuples(scorecard_df))


def test_value_sets_are_inferred_for_airports_and_channels_but_not_ids(spark):
    scorecard_df = queries.dq_rule_scorecard(spark, data_folder("sf0.01")).filter(
        "dataset = 'search' AND kind = 'value_set'"
    )
    violation_counts = dict(
        to_sorted_tuples(scorecard_df.select("column_name", "broken_rows"))
    )
    assert {"origin", "destination"} < violation_counts.keys() and not {
        "request_id",
        "session_id",
        "user_id",
    } & violation_counts.keys()
    new_channel_sql = (
        "SELECT count(*) FROM flight_searches_next WHERE environment = 'web_app'"
    )
    assert (
        violation_counts["environment"]
        >= to_sorted_tuples(run_sql(data_folder("sf0.01"), new_channel_sql))[0][0]
        > 0
    )


def test_edge_case_rows_are_included_in_validation(spark, unruly_folder, at_scale):
    scorecard_df = queries.dq_rule_scorecard(spark, unruly_folder).filter(
        "rule LIKE 'environment is one of%'"
    )
    non_null_count = run_sql(
        unruly_folder, "SELECT count(environment) FROM flight_searches_next"
    )
    assert to_sorted_tuples(scorecard_df.select("checked_rows")) == to_sorted_tuples(
        non_null_count
    )
