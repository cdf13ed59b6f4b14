"""A two-level index from URLs to their captures.

Each line holds a SURT (reversed-host) key and its JSON entry. Lines are sorted and stored in gzip blocks.
Each index file ends with a sparse block index, one entry per block, and a small manifest lists the files'
key ranges. A lookup binary-searches the manifest, then a block index, and reads only the blocks that
may contain its keys.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import islice
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    substring_index,
    to_json,
)

from farehouse.llm.batches import map_records
from farehouse.llm.gzip_members import GzipMemberReader, GzipMemberWriter
from farehouse.llm.text import ascii_lower, null_to_empty
from farehouse.sources.files import FileSystem

LINES_PER_BLOCK = 3000

_SPAN_SCHEMA = "first string, last string, file string, offset long, length long"
_RANGE_SCHEMA = "file int, low string, high string"
_URL_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[^/?#]*)?/?([^#]*)"
)


def to_surt_key(url: Column) -> Column:
    """Build a SURT key, which sorts a domain next to its subdomains.

    For example, ``http://www.A.org:80/x?y#z`` becomes ``org,a)/x?y``.
    """
    host, port, path_and_query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    labels = split(regexp_replace(ascii_lower(host), r"^www\.", ""), r"\.")
    key = concat(
        array_join(reverse(labels), ","),
        regexp_replace(port, r"^:(80|443)\z", ""),
        lit(")/"),
        path_and_query,
    )
    return regexp_replace(key, r"[\x00-\x20]", "%20")


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored under ``folder``: index files in ``blocks``, their key-range manifest in ``files``."""

    spark: SparkSession
    folder: str

    def write(
        self, captures: DataFrame, lines_per_block: int = LINES_PER_BLOCK
    ) -> None:
        """Index materialised ``captures`` by ``url``, treating null as empty. Each entry includes all columns.

        Lines are sorted by key and entry, so the captures of a hot URL or host span many files and blocks.
        """
        FileSystem(self.spark).make_folder(self._blocks)
        lines = captures.select(
            to_surt_key(null_to_empty("url")).alias("key"),
            to_json(struct("*")).alias("entry"),
        )
        sorted_lines = lines.repartitionByRange("key", "entry").sortWithinPartitions(
            "key", "entry"
        )
        files = map_records(
            sorted_lines,
            partial(_write_index_file, self._blocks, lines_per_block),
            _SPAN_SCHEMA,
        )
        files.write.parquet(f"{self.folder}/files")

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Return the JSON ``entry`` of each capture whose SURT key matches any ``url``, once per capture."""
        key = to_surt_key(null_to_empty("url"))
        return self._find(
            urls.select(key.alias("low"), concat(key, lit(" ")).alias("high"))
        )

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Return the JSON ``entry`` of each capture on a ``domain`` or its subdomains, once per matching domain."""
        prefix = substring_index(to_surt_key(null_to_empty("domain")), ")", 1)
        # The prefix is followed by ")" (end of host), "," (subdomain) or ":" (port).
        bounds = [
            (concat(prefix, lit(sep)), concat(prefix, lit(chr(ord(sep) + 1))))
            for sep in "),:"
        ]
        ranges = array(
            *(struct(low.alias("low"), high.alias("high")) for low, high in bounds)
        )
        return self._find(domains.select(inline(ranges)))

    def _find(self, ranges: DataFrame) -> DataFrame:
        """Return the entries in each half-open key range ``[low, high)``."""
        # One row per index file, so the write-time shuffle partition count bounds what is collected and sent to tasks.
        files = [
            row.asDict()
            for row in self.spark.read.schema(_SPAN_SCHEMA)
            .parquet(f"{self.folder}/files")
            .collect()
        ]
        files.sort(key=itemgetter("first", "last"))
        file_ranges = map_records(
            ranges.distinct(), partial(_assign_ranges_to_files, files), _RANGE_SCHEMA
        )
        sorted_ranges = file_ranges.repartitionById(
            max(1, len(files)), "file"
        ).sortWithinPartitions("low")
        return map_records(
            sorted_ranges, partial(_scan_ranges, self._blocks, files), "entry string"
        )

    @property
    def _blocks(self) -> str:
        return FileSystem(self.spark).uri(f"{self.folder}/blocks")


def _write_index_file(
    folder: str, lines_per_block: int, lines: Iterator[dict]
) -> Iterator[dict]:
    """Write a partition's blocks and block index, then yield its key range and the block index's location."""
    block = list(islice(lines, lines_per_block))
    if not block:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.cdxj.gz"

    def write_span(first_key: str, last_key: str, content: str) -> dict:
        offset, length = writer.append(content.encode())
        return {
            "first": first_key,
            "last": last_key,
            "file": file_name,
            "offset": offset,
            "length": length,
        }

    with GzipMemberWriter(folder, file_name) as writer:
        block_index = []
        while block:
            content = "".join(f"{line['key']} {line['entry']}\n" for line in block)
            block_index.append(write_span(block[0]["key"], block[-1]["key"], content))
            block = list(islice(lines, lines_per_block))
        file_span = write_span(
            block_index[0]["first"], block_index[-1]["last"], json.dumps(block_index)
        )
    yield file_span


def _find_overlapping_spans(spans: Sequence[dict], key_range: dict) -> range:
    """Binary-search sorted ``spans`` for the indices of those that overlap ``key_range``."""
    start = bisect_left(spans, key_range["low"], key=itemgetter("last"))
    return range(
        start, bisect_left(spans, key_range["high"], start, key=itemgetter("first"))
    )


def _assign_ranges_to_files(
    files: Sequence[dict], ranges: Iterator[dict]
) -> Iterator[dict]:
    return (
        key_range | {"file": file_id}
        for key_range in ranges
        for file_id in _find_overlapping_spans(files, key_range)
    )


def _scan_ranges(
    folder: str, files: Sequence[dict], ranges: Iterator[dict]
) -> Iterator[dict]:
    """Yield the entries in each key range. Expects sorted ranges, so each block is read and decompressed once."""
    reader = GzipMemberReader(folder)
    get_location = itemgetter("file", "offset", "length")

    @lru_cache(maxsize=1)
    def read_block_index(file_id: int) -> list[dict]:
        return json.loads(reader.read(*get_location(files[file_id])))

    @lru_cache(maxsize=2)
    def read_block(*location) -> tuple[tuple[str, ...], ...]:
        return tuple(
            zip(
                *(
                    line.split(" ", 1)
                    for line in reader.read(*location).decode().split("\n")[:-1]
                )
            )
        )

    for key_range in ranges:
        spans = read_block_index(key_range["file"])
        for block_id in _find_overlapping_spans(spans, key_range):
            keys, entries = read_block(*get_location(spans[block_id]))
            for entry in entries[
                bisect_left(keys, key_range["low"]) : bisect_left(
                    keys, key_range["high"]
                )
            ]:
                yield {"entry": entry}
