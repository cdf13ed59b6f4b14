"""URL allowlist and blocklist filtering, without joining pages to the lists.

Each URL has only a few candidate keys: its host and path truncated to the label count and path length
of some list entry. The candidate keys of all pages form the universe of a
:class:`~farehouse.llm.cascade.BloomFilterCascade`, which gives an exact membership test for those keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    col,
    concat,
    concat_ws,
    explode,
    get,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from farehouse.llm.cascade import BloomFilterCascade
from farehouse.llm.text import ascii_lower, evaluate_once, null_to_empty
from farehouse.operators.reuse import materialise

# Limits the data serialised with each task to about 6 MB. Longer lists are applied in several passes.
KEYS_PER_CASCADE = 2_000_000

# Keywords that indicate adult, gambling, pharmacy, advertising and spam sites when a whole word in a host name.
SUSPECT_WORDS = (
    "adult",
    "porn",
    "xxx",
    "casino",
    "bets",
    "poker",
    "pills",
    "viagra",
    "ads",
    "spam",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def judge(
    pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matching ``rule`` and ``verdict`` (allow or block).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lower-cased, and
    the path from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule ``(host, path, verdict)`` matches its host and all subdomains when its path is a prefix of the page's.
    The longest rule wins; ties go to the longer host, then to block. If no rule matches, ``rule`` is null and the
    page is allowed unless its host or a parent domain is a ``host`` in ``blocked_hosts``. Entries with no host or
    any other verdict are ignored; a null path is treated as empty. Rows are evaluated independently, regardless
    of id. Empty input gives empty output, and other columns are ignored.
    """
    entries = _build_rule_entries(
        rules.filter(col("verdict").isin("allow", "block")),
        col("verdict"),
        null_to_empty("path"),
    )
    if blocked_hosts is not None:
        entries = entries.union(
            _build_rule_entries(blocked_hosts, lit("host"), lit(""))
        )
    entries = materialise(entries.distinct())
    candidates = _build_candidate_keys(entries)
    urls = parse_urls(pages)
    universe = urls.select(explode(candidates["key"]).alias("key"))
    n_passes = math.ceil(entries.count() / KEYS_PER_CASCADE)
    with_matches = urls.withColumn("fits", F.slice(candidates, 1, 0))
    for pass_idx in range(n_passes):
        cascade = BloomFilterCascade.build(
            entries.filter(pmod(xxhash64("key"), lit(n_passes)) == pass_idx), universe
        )
        matches = concat(
            "fits",
            F.filter(candidates, lambda candidate: cascade.holds(candidate["key"])),
        )
        with_matches = (
            materialise(with_matches) if pass_idx else with_matches
        ).withColumn("fits", matches)
    return with_matches.withColumn("best", array_max("fits")).select(
        *urls.columns,
        when(col("best.is_rule"), col("best.name")).alias("rule"),
        when(col("best.kind") != "allow", "block").otherwise("allow").alias("verdict"),
    )


def parse_urls(pages: DataFrame) -> DataFrame:
    """Return ``page_id`` with the ``host`` and ``path`` of its URL, parsed as described in :func:`judge`."""
    host, path = (
        regexp_extract(null_to_empty("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    return pages.select(
        "page_id", evaluate_once(host, ascii_lower).alias("host"), path.alias("path")
    )


def find_suspect_hosts(pages: DataFrame) -> DataFrame:
    """Build a fallback blocklist from the hosts in ``pages`` that contain one of :data:`SUSPECT_WORDS`."""
    has_suspect_word = col("host").rlike(f"(^|[.-])({'|'.join(SUSPECT_WORDS)})[.-]")
    return parse_urls(pages).filter(has_suspect_word).select("host").distinct()


def _build_rule_entries(df: DataFrame, kind: Column, path: Column) -> DataFrame:
    """Return each entry's ``key`` and shape: its ``kind``, number of host ``labels`` and path ``length``."""
    host = ascii_lower(null_to_empty("host"))
    return df.filter(host != "").select(
        _key(kind, host, path).alias("key"),
        kind.alias("kind"),
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("length"),
    )


def _build_candidate_keys(entries: DataFrame) -> Column:
    """Build a candidate from a URL's ``host`` and ``path`` for each entry shape. The maximum takes precedence."""
    # Safe to collect: there are few distinct host label counts and path lengths, however long the lists are.
    shapes = entries.select("kind", "labels", "length").distinct().collect() or [
        ("host", 1, 0)
    ]
    kinds, label_counts, path_lengths = (
        lit(list(values)) for values in zip(*sorted(shapes))
    )

    def build_candidate(kind: Column, idx: Column) -> Column:
        host = call_function(
            "substring_index", col("host"), lit("."), -get(label_counts, idx)
        )
        path = left("path", get(path_lengths, idx))
        return struct(
            (kind != "host").alias("is_rule"),
            (length(host) + length(path)).alias("length"),
            length(host).alias("host_length"),
            kind.alias("kind"),
            concat(host, path).alias("name"),
            _key(kind, host, path).alias("key"),
        )

    return transform(kinds, build_candidate)


def _key(kind: Column, host: Column, path: Column) -> Column:
    # "?" is a safe delimiter because it never occurs in a host or path.
    return concat_ws("?", kind, host, path)
