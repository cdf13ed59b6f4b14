"""Test the Bloom filter cascade against set membership and URL verdicts against brute force. Hosts are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col

from farehouse.llm import queries, url_filter
from farehouse.llm.cascade import BloomFilterCascade
from farehouse.llm.statements import URL_VERDICTS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    lower,
    get_physical_plan,
    with_colliding_columns,
)
from tests.support import assert_same, data_folder, run_sql, table, to_sorted_tuples

RULES = [
    ("net", "/", "block"),
    ("A.net", "/en/", "allow"),
    ("b.a.net", "/en", "block"),
    ("a.org", "/de", "allow"),
    ("org", "/de/x", "block"),
    ("c.com", None, "allow"),
    ("c.com", "", "block"),
    ("net", "/", "block"),
    (None, "/", "block"),
    ("com", "/", None),
]
BLOCKED = ["b.org", "a.net", None]


def judged(spark, urls: list[tuple], rules=RULES, blocklist=BLOCKED):
    return url_filter.judge(
        with_colliding_columns(table(spark, "page_id BIGINT, url STRING", urls)),
        table(spark, "host STRING, path STRING, verdict STRING", rules),
        table(spark, "host STRING", [(host,) for host in blocklist]),
    )


def brute_force_url_filter(page_id: int | None, url: str | None) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (
            len(rule_host + (path_prefix or "")),
            len(rule_host),
            verdict,
            lower(rule_host) + (path_prefix or ""),
        )
        for rule_host, path_prefix, verdict in RULES
        if rule_host
        and verdict
        and f".{host}".endswith(f".{lower(rule_host)}")
        and path.startswith(path_prefix or "")
    ]
    if matching_rules:
        return page_id, host, path, max(matching_rules)[3], max(matching_rules)[2]
    return (
        page_id,
        host,
        path,
        None,
        "block" if f".{host}".endswith((".b.org", ".a.net")) else "allow",
    )


def test_cascade_is_exact_over_its_universe_and_uses_few_bits_per_key(spark):
    universe_df = spark.range(50_000).select(col("id").cast("string").alias("key"))
    members_df = spark.range(0, 60_000, 30).select(
        col("id").cast("string").alias("key")
    )
    cascade = BloomFilterCascade.build(members_df, universe_df)
    matched_df = universe_df.filter(cascade.holds(col("key")))
    assert sorted(int(row.key) for row in matched_df.collect()) == list(
        range(0, 50_000, 30)
    )
    assert (
        len(cascade.levels) > 3
        and sum(64 * len(level.words) for level in cascade.levels) < 16 * 2000
    )


@pytest.mark.parametrize("keys_per_cascade", [1000, 3])
def test_applies_longest_matching_rule_and_falls_back_to_blocklist(
    spark, monkeypatch, keys_per_cascade
):
    monkeypatch.setattr(url_filter, "KEYS_PER_CASCADE", keys_per_cascade)
    rng = random.Random(1)

    def random_url() -> str:
        labels = rng.choices(["a", "b", "C", "xa", "\xc9"], k=rng.randrange(4))
        host = ".".join(
            [
                *labels,
                rng.choice(["net", "NET", "org", "com", "net:80", "planet", "net."]),
            ]
        )
        suffix = rng.choice(
            ["", "/", "/en/", "/en", "/EN/", "/de/x?/", "?/en/", "#/", "/a://b.net/"]
        )
        return f"http://{host}{suffix}"

    urls = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "://net/"),
        *[(7, "http://a.net/" + "long/" * 20_000)] * 2,
    ]
    urls += [(page_id, random_url()) for page_id in range(10, 1500)]
    assert sorted(to_sorted_tuples(judged(spark, urls)), key=repr) == sorted(
        (brute_force_url_filter(*page) for page in urls), key=repr
    )


def test_query_runs_in_jvm_without_join_or_shuffle(spark):
    assert not re.search(
        "Join|Exchange|Python|Arrow",
        get_physical_plan(queries.url_verdicts(spark, data_folder("sf0.001"))),
    )


def test_empty_lists_allow_all_urls_and_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(judged(spark, [(1, "http://a.net/")], [], [])) == [
        (1, "a.net", "/", None, "allow")
    ]
    assert judged(spark, []).count() == 0


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.1")
    assert_same(
        queries.url_verdicts(spark, data_dir), run_sql(data_dir, URL_VERDICTS_SQL)
    )
