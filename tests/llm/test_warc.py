"""Round-trip tests for WARC archives. All URLs and pages are synthetic."""

from __future__ import annotations

import gzip
import re
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from farehouse.errors import WriteConflictError
from farehouse.llm import capture_index, queries
from farehouse.llm.gzip_members import GzipMemberReader
from farehouse.llm.statements import ARCHIVED_PAGES_SQL
from farehouse.llm.warc import WarcArchive
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_colliding_columns
from tests.support import (
    assert_same,
    data_folder,
    records,
    run_sql,
    table,
    to_sorted_tuples,
)

CRAWL_TIME = datetime(2026, 5, 1, tzinfo=timezone.utc)
PAGES = [
    *(
        (
            page_id,
            f"http://site{page_id % 7}.example.org/{page_id}",
            f"<p>{page_id}</p>",
        )
        for page_id in range(100, 400)
    ),
    *(
        (page_id, "https://hot.example.com/", "<p>same</p>")
        for page_id in range(400, 700)
    ),
    *((page_id, text, text) for page_id, text in enumerate(EDGE_CASE_TEXTS)),
    (None, "http://example.org.uk:8080/no id", "<p>same</p>"),
    (10, "http://example.org/a\r\nWARC-Type: revisit", "a\r\n\r\nWARC/1.1\r\n\r\n"),
    (11, "http://example.org:81/" + "long" * 5000, generate_text(1, 200_000)),
    *[(12, "http://example-two.org/", "twice")] * 2,
]


def pages(spark, rows):
    return with_colliding_columns(
        table(spark, "page_id BIGINT, url STRING, html STRING", rows)
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> WarcArchive:
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    archive_dir = str(tmp_path_factory.mktemp("archive") / "a crawl")
    WarcArchive(session, archive_dir).write(
        pages(session, PAGES), CRAWL_TIME, file_bytes=10_000, lines_per_block=10
    )
    return WarcArchive(spark, archive_dir)


def test_pages_round_trip_and_duplicate_payloads_refer_to_max_page_id(spark, archive):
    max_ids = {
        html or "": page_id
        for page_id, _, html in sorted(PAGES, key=lambda page: page[0] or 0)
    }
    expected = [
        (
            page_id,
            url,
            None if page_id == max_ids[html or ""] else max_ids[html or ""],
            (html or "").encode(),
        )
        for page_id, url, html in PAGES
    ]
    fetched_rows = records(archive.fetch(archive.find_urls(pages(spark, PAGES))))
    actual = [
        (row["page_id"], row["url"], row["refers_to"], row["payload"])
        for row in fetched_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(
        row["record_type"] == ("response" if row["refers_to"] is None else "revisit")
        for row in fetched_rows
    )


def test_files_are_well_formed_and_revisits_reference_responses(archive):
    headers = []
    for file in Path(archive.folder, "records").iterdir():
        remaining = gzip.decompress(file.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            raw_header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(
                dict(re.findall(r"\n(\S+): ([^\r]*)", raw_header.decode("ascii")))
            )
            remaining = remaining[int(headers[-1]["Content-Length"]) :]
            assert raw_header.startswith(b"WARC/1.1\r\n") and remaining.startswith(
                b"\r\n\r\n"
            )
            remaining = remaining[4:]
    by_type = {
        warc_type: [h for h in headers if h["WARC-Type"] == warc_type]
        for warc_type in ("response", "revisit")
    }
    digests = {
        h["WARC-Record-ID"]: h["WARC-Payload-Digest"] for h in by_type["response"]
    }
    assert all(
        digests[h["WARC-Refers-To"]] == h["WARC-Payload-Digest"]
        for h in by_type["revisit"]
    )
    assert (len(by_type["response"]), len(by_type["revisit"])) == (
        len(PAGES) - 301,
        301,
    )
    assert {h["WARC-Date"] for h in headers} == {"2026-05-01T00:00:00Z"}


def test_surt_key_reverses_host_and_canonicalises_url(spark):
    urls = [
        "http://www.A.org:80/x?Y#z",
        "HTTPS://me@a.org/x?Y",
        "a.org",
        "http://b.a.org:81/ c",
        "",
    ]
    keys_df = table(spark, "url STRING", [(url,) for url in urls]).select(
        capture_index.to_surt_key(col("url"))
    )
    assert [key for (key,) in keys_df.collect()] == [
        "org,a)/x?Y",
        "org,a)/x?Y",
        "org,a)/",
        "org,a,b:81)/%20c",
        ")/",
    ]


def test_domain_lookup_includes_subdomains_and_excludes_similar_domains(spark, archive):
    matched_df = archive.find_domains(
        table(spark, "domain STRING", [("Example.org",), ("nowhere.net",)])
    )
    assert sorted(row.page_id for row in matched_df.collect()) == [
        10,
        11,
        *range(100, 400),
    ]


def test_lookup_reads_one_directory_and_one_block(spark, archive, monkeypatch):
    files = sorted(
        records(spark.read.parquet(f"{archive.folder}/index/files")),
        key=lambda file: file["file"],
    )
    assert (
        sum(file["first"] == file["last"] == "com,example,hot)/" for file in files) > 1
    )
    original_read, calls = GzipMemberReader.read, []
    monkeypatch.setattr(
        GzipMemberReader,
        "read",
        lambda self, *args: calls.append(args) or original_read(self, *args),
    )
    ranges = capture_index._assign_ranges_to_files(
        files, [{"low": "org,example,site4)/200", "high": "org,example,site4)/200 "}]
    )
    (capture,) = capture_index._scan_ranges(
        f"file:{archive.folder}/index/blocks", files, ranges
    )
    assert '"page_id":200' in capture["entry"] and len(calls) == 2


def test_small_payloads_can_skip_deduplication_and_archive_is_write_once(
    spark, tmp_path
):
    pages_df = pages(
        spark, [(1, "a", "x"), (2, "b", "x"), (3, "c", "\xe9"), (4, "d", "\xe9")]
    )
    small_archive = WarcArchive(spark, str(tmp_path))
    small_archive.write(pages_df, min_revisit_bytes=2)
    fetched_df = small_archive.fetch(small_archive.find_urls(pages_df)).select(
        "page_id", "refers_to"
    )
    assert to_sorted_tuples(fetched_df) == [(1, None), (2, None), (3, 4), (4, None)]
    with pytest.raises(WriteConflictError):
        small_archive.write(pages_df)


def test_task_retry_writes_identical_bytes_regardless_of_row_order(spark, tmp_path):
    outputs = []
    for name, rows in [("first", PAGES[290:310]), ("again", PAGES[309:289:-1])]:
        WarcArchive(spark, str(tmp_path / name)).write(
            pages(spark, rows).coalesce(1), CRAWL_TIME
        )
        outputs.append(
            {file.name: file.read_bytes() for file in (tmp_path / name).rglob("*.gz")}
        )
    assert outputs[0] == outputs[1] and len(outputs[0]) == 2


def test_empty_archive_returns_no_rows(spark, tmp_path):
    empty_archive = WarcArchive(spark, str(tmp_path))
    empty_archive.write(pages(spark, []))
    assert (
        empty_archive.fetch(empty_archive.find_urls(pages(spark, PAGES))).count() == 0
    )


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    assert_same(
        queries.archived_pages(spark, data_dir), run_sql(data_dir, ARCHIVED_PAGES_SQL)
    )
