"""Store web pages in WARC 1.1 archives (ISO 28500) and look them up through a capture index.

Each record is a separate gzip member. Payloads are deduplicated: each is stored in a response record,
and its other captures are revisit records whose index entries also hold that response's location.
Fetching a page therefore takes at most two range reads.
"""

from __future__ import annotations

import base64
import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache, partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    from_json,
    sha1,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from farehouse.errors import FarehouseError, WriteConflictError
from farehouse.llm.batches import map_records
from farehouse.llm.capture_index import LINES_PER_BLOCK, CaptureIndex
from farehouse.llm.gzip_members import GzipMemberReader, GzipMemberWriter
from farehouse.llm.tables import compute_group_sizes, salted_join
from farehouse.llm.text import null_to_empty
from farehouse.operators.reuse import materialise
from farehouse.operators.skew import get_shuffle_partitions
from farehouse.sources.files import FileSystem

FILE_BYTES = 1 << 30
FETCH_SPAN_BYTES = 1 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_WRITTEN_RECORD_SCHEMA = f"page_id long, url string, digest binary, members long, is_revisit boolean, record {_LOCATION_TYPE}"
_CAPTURE_SCHEMA = (
    f"page_id long, url string, record {_LOCATION_TYPE}, response {_LOCATION_TYPE}"
)
_PAGE_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


@dataclass(frozen=True)
class WarcArchive:
    """An archive folder with WARC files under ``records`` and a capture index under ``index``."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        file_bytes: int = FILE_BYTES,
        lines_per_block: int = LINES_PER_BLOCK,
    ) -> None:
        """Write one record per page, with the full ``html`` as its UTF-8 payload. Fails if the archive exists.

        Among pages with identical payloads of at least ``min_revisit_bytes``, those with the largest id become
        response records and the rest revisit records; null ids sort lowest. Null html is treated as empty, and
        a null or empty URL is recorded as ``about:blank``. Duplicate rows each get a record. Empty input
        produces an empty archive, and extra columns are ignored.
        """
        fs = FileSystem(self.spark)
        if fs.exists(self._records):
            raise WriteConflictError(f"{self.folder} holds an archive already")
        fs.make_folder(self._records)
        date = (
            (captured_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        # Sort deterministically so that a retried task writes the same bytes.
        sorted_df = _mark_revisits(pages, min_revisit_bytes).sortWithinPartitions(
            "page_id", "url", "digest"
        )
        written_df = materialise(
            map_records(
                sorted_df,
                partial(_write_warc_files, self._records, date, file_bytes),
                _WRITTEN_RECORD_SCHEMA,
            )
        )
        responses_by_digest = written_df.filter(
            "members > 1 AND NOT is_revisit"
        ).groupBy("digest", "members")
        responses = materialise(
            responses_by_digest.agg(F.min("record").alias("response"))
        )
        resolved_df = salted_join(
            written_df.drop("members"), responses, "digest", "record", "left"
        )
        captures = resolved_df.selectExpr(
            "page_id", "url", "record", "if(is_revisit, response, NULL) AS response"
        )
        self._index.write(captures, lines_per_block)

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Return the captures of each ``url``, ignoring scheme, fragment, ``www.`` and host case."""
        return _parse_index_entries(self._index.find_urls(urls))

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Return the captures for each ``domain`` and its subdomains."""
        return _parse_index_entries(self._index.find_domains(domains))

    def fetch(self, captures: DataFrame) -> DataFrame:
        """Read captures as ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload``.

        A revisit record resolves to the payload of the page that it ``refers_to``. The job fails if a
        payload does not match its record's digest.
        """
        offset_bucket = floor(col("record.offset") / FETCH_SPAN_BYTES)
        partitioned_df = captures.repartition(
            get_shuffle_partitions(captures), "record.file", offset_bucket
        ).sortWithinPartitions("record")
        return map_records(
            partitioned_df, partial(_fetch_pages, self._records), _PAGE_SCHEMA
        )

    @property
    def _records(self) -> str:
        return FileSystem(self.spark).uri(f"{self.folder}/records")

    @property
    def _index(self) -> CaptureIndex:
        return CaptureIndex(self.spark, f"{self.folder}/index")


def _parse_index_entries(entries: DataFrame) -> DataFrame:
    return entries.select(from_json("entry", _CAPTURE_SCHEMA).alias("capture")).select(
        "capture.*"
    )


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Flag revisits. Only duplicate digests are joined, so Spark can broadcast them when there are few."""
    payloads = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha1("payload")))
    original_page = F.max(struct("page_id", "url")).alias("original")
    duplicate_groups = compute_group_sizes(
        payloads.filter(F.length("payload") >= min_bytes), "digest", original_page
    ).filter("members > 1")
    salted_df = payloads.withColumn("spread", xxhash64("page_id", spark_partition_id()))
    joined_df = salted_join(
        salted_df, materialise(duplicate_groups), "digest", "spread", "left"
    ).drop("spread")
    return joined_df.withColumn(
        "is_revisit",
        expr("original IS NOT NULL AND NOT (page_id <=> original.page_id)"),
    )


def _write_warc_files(
    folder: str, date: str, file_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    for file_index, first_page in enumerate(pages):
        file_name = (
            f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        )
        with GzipMemberWriter(folder, file_name) as writer:
            warcinfo_headers = {
                "WARC-Record-ID": _record_id(date, file_name),
                "Content-Type": "application/warc-fields",
            }
            writer.append(
                _serialise_record(
                    "warcinfo",
                    date,
                    warcinfo_headers,
                    b"software: farehouse\r\nformat: WARC File Format 1.1\r\n",
                )
            )
            for page in chain([first_page], pages):
                offset, length = writer.append(_build_page_record(page, date))
                yield page | {
                    "payload": None,
                    "record": {"file": file_name, "offset": offset, "length": length},
                }
                if writer.size >= file_bytes:
                    break


def _build_page_record(page: dict, date: str) -> bytes:
    digest = base64.b32encode(page["digest"]).decode()
    original = page["original"]
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page["payload"])
    )
    headers = {
        "WARC-Record-ID": _record_id(date, page["page_id"], page["url"], digest),
        "WARC-Target-URI": _target(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if not page["is_revisit"]:
        return _serialise_record(
            "response", date, headers, http_headers + _BLANK_LINE + page["payload"]
        )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            date, original["page_id"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": _target(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialise_record("revisit", date, headers, http_headers + _BLANK_LINE)


def _serialise_record(
    record_type: str, date: str, headers: dict, block: bytes
) -> bytes:
    headers = {"WARC-Type": record_type, "WARC-Date": date, **headers}
    headers |= {
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _record_id(*key_parts) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def _target(url: str | None) -> str:
    """Percent-encode a URL as a header value, which must not contain line breaks or spaces."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's WARC headers and its HTTP body."""
    header_bytes, _, rest = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, rest[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]


def _fetch_pages(folder: str, captures: Iterator[dict]) -> Iterator[dict]:
    read_record = GzipMemberReader(folder).read
    read_response = lru_cache(maxsize=16)(GzipMemberReader(folder).read)
    for capture in captures:
        headers, payload = _parse_record(read_record(**capture["record"]))
        if headers["WARC-Type"] == "revisit":
            _, payload = _parse_record(read_response(**capture["response"]))
        digest = _digest(payload)
        if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise FarehouseError(
                f"the payload of {capture['record']} does not match its digest"
            )
        page_id, refers_to = (
            headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
        )
        yield {
            "page_id": page_id and int(page_id),
            "url": capture["url"],
            "record_type": headers["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "payload_digest": digest,
            "payload": payload,
        }
