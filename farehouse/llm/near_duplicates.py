"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

Documents with the same shingle set become one *node*, and nodes that match in a band share a
*bucket*. Candidate pairs are never materialised. Texts are sent to *tiles* of bounded size instead, and
each tile compares its full shingle sets and returns a spanning forest. There are two passes:

1. Each node goes to one tile, along with the leader (smallest node) of each of its buckets. This fully
   resolves small clusters and connects large ones, at a cost linear in their size.
2. A bucket that still spans several components and tiles is unresolved. Its *outsiders* (nodes outside
   its largest component) are pruned if too few of their shingles occur in other components to allow a
   link, which rules out documents that only share a passage. The rest are compared with every block of
   their buckets, so no candidate goes unchecked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from farehouse.llm.batches import Batches, map_batches
from farehouse.llm.bloom import build_bloom_prefilter
from farehouse.llm.superminhash import (
    SIGNATURE_SLOTS,
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
    find_spanning_links,
)
from farehouse.llm.tables import (
    KEY_TYPE,
    fetch_by_key,
    compute_group_sizes,
    salted_join,
    kept_rows,
    row_key,
)
from farehouse.llm.text import null_to_empty
from farehouse.operators.components import connected_components
from farehouse.operators.reuse import materialise

BLOCK_SHINGLES = 1 << 19
BLOCK_NODES = 512
LINKS_PER_BATCH = 10_000

_SKETCH_SCHEMA = (
    f"key {KEY_TYPE}, n_shingles long, fingerprint binary, bands array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``width``-word shingles reach a Jaccard similarity of ``percent``."""

    percent: int = 80
    width: int = 5
    miss_rate: float = 1e-5

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band with a false-negative rate of at most ``miss_rate`` at the threshold."""
        band_sizes = range(1, SIGNATURE_SLOTS + 1)
        miss_rates = {
            rows: (1 - (self.percent / 100) ** rows) ** (SIGNATURE_SLOTS // rows)
            for rows in band_sizes
        }
        return max(
            (rows for rows in band_sizes if miss_rates[rows] <= self.miss_rate),
            default=1,
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and flag one row to keep per cluster.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id), ``kept`` and ``key`` per row.

    Whole texts are compared after ASCII lowercasing. A text shorter than the shingle width is one shingle;
    a null or wordless text has none and matches nothing. Exactly one row per cluster is ``kept``: the one
    with the smallest id, nulls last, and only one copy of a duplicate row. Empty input gives empty
    output, and other columns are ignored.
    """
    texts = docs.select(row_key().alias("key"), null_to_empty("text").alias("text"))
    sketches = map_batches(
        texts, partial(_compute_sketches, similarity), _SKETCH_SCHEMA
    )
    rows = materialise(sketches.withColumn("serial", monotonically_increasing_id()))
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key", "serial")
    sketch_aggs = [first(name).alias(name) for name in ("n_shingles", "bands")]
    nodes = compute_group_sizes(
        rows, "fingerprint", F.min(sort_key).alias("head"), *sketch_aggs
    )
    nodes = materialise(nodes.withColumn("node", col("head.serial")))

    linked_nodes = nodes.select("node", "head").join(
        _find_components(nodes, texts, similarity), "node"
    )
    representatives = materialise(
        compute_group_sizes(
            linked_nodes, "component", F.min("head").alias("group_head")
        )
    )
    node_representatives = salted_join(
        linked_nodes, representatives, "component", "node"
    ).select("node", "group_head")
    duplicates = nodes.join(node_representatives, "node", "left").filter(
        "members > 1 OR group_head IS NOT NULL"
    )
    duplicates = materialise(
        duplicates.select(
            "fingerprint", "members", coalesce("group_head", "head").alias("head")
        )
    )
    representative = coalesce(when(col("n_shingles") > 0, col("head")), sort_key)
    return salted_join(rows, duplicates, "fingerprint", "serial", "left").select(
        "key.doc_id",
        "n_shingles",
        representative["key"]["doc_id"].alias("component_id"),
        (representative["serial"] == col("serial")).alias("kept"),
        "key",
    )


def deduplicate(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns."""
    return kept_rows(docs, find_near_duplicates(docs, similarity))


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and its connected ``component`` for every node with at least one link."""
    node_bands = nodes.select("node", explode("bands").alias("bucket"))
    buckets = materialise(
        compute_group_sizes(node_bands, "bucket", F.min("node").alias("leader")).filter(
            "members > 1"
        )
    )
    memberships = materialise(
        salted_join(node_bands, buckets, "bucket", "node").drop("members")
    )
    candidates = memberships.groupBy("node").agg(collect_set("leader").alias("leaders"))
    candidates = candidates.join(nodes.select("node", "n_shingles", "head.key"), "node")
    node_blocks = _assign_blocks(
        candidates, array_min("leaders"), guests=size("leaders")
    )
    texts = materialise(
        fetch_by_key(node_blocks.select("key", "node"), texts).drop("key")
    )

    tile_nodes = node_blocks.selectExpr(
        "block AS tile", "explode(array_append(leaders, node)) AS node"
    )
    components = connected_components(_verify_candidates(tile_nodes, texts, similarity))
    unresolved = _filter_unresolved_buckets(memberships, node_blocks, components)
    if not unresolved.isEmpty():
        unresolved = _prune_candidates(unresolved, texts, similarity)
    if unresolved.isEmpty():
        return components
    cross_block_links = _verify_candidates(
        _build_cross_block_candidates(unresolved), texts, similarity
    )
    return connected_components(
        cross_block_links.union(components.select("node", "component"))
    )


def _assign_blocks(
    nodes: DataFrame, blocking_key: Column, guests: Column | int = 0
) -> DataFrame:
    """Add a ``block`` column, hashing the nodes of each blocking key into as few blocks as their size requires.

    ``guests`` is the number of extra nodes replicated alongside each node, which count towards block capacity.
    """
    keyed_nodes = materialise(nodes.withColumn("anchor", blocking_key))
    block_fraction = (1 + guests) * greatest(
        col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_NODES)
    )
    block_counts = materialise(
        compute_group_sizes(
            keyed_nodes, "anchor", ceil(F.sum(block_fraction)).alias("blocks")
        )
    )
    block = xxhash64("anchor", pmod(xxhash64("anchor", "node"), col("blocks")))
    return materialise(
        salted_join(keyed_nodes, block_counts, "anchor", "node").select(
            *nodes.columns, block.alias("block")
        )
    )


def _verify_candidates(
    tile_nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return links ``(a, b)`` that form a spanning forest of the similar nodes in each ``tile``."""
    tile_nodes = materialise(tile_nodes.distinct())
    tiles = salted_join(
        tile_nodes, texts, "node", "tile", sizes=compute_group_sizes(tile_nodes, "node")
    ).repartition("tile")
    return map_batches(
        tiles.sortWithinPartitions("tile"),
        partial(_find_tile_links, similarity),
        "a long, b long",
    )


def _filter_unresolved_buckets(
    memberships: DataFrame, node_blocks: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the memberships of buckets in which two nodes have been neither compared nor connected.

    ``lead`` is the bucket's largest component, and ``outsider`` flags the nodes in any other component.
    """
    component_sizes = materialise(compute_group_sizes(components, "component"))
    nodes = node_blocks.drop("leaders", "key").join(
        salted_join(components, component_sizes, "component", "node"), "node", "left"
    )
    component_key = struct(
        coalesce("members", lit(1)).alias("size"),
        coalesce("component", "node").alias("component"),
    )
    # Skip leaders, which have already been compared with every node in their bucket.
    non_leaders = memberships.filter("node != leader").join(
        nodes.withColumn("party", component_key).drop("members"), "node"
    )
    non_leaders = materialise(
        non_leaders.select("bucket", "node", "n_shingles", "block", "party")
    )
    is_unresolved = (F.min("party") != F.max("party")) & (
        F.min("block") != F.max("block")
    )
    buckets = compute_group_sizes(
        non_leaders,
        "bucket",
        F.max("party").alias("lead"),
        is_unresolved.alias("is_open"),
    ).filter("is_open")
    unresolved = salted_join(non_leaders, materialise(buckets), "bucket", "node")
    is_outsider = (col("party") != col("lead")).alias("outsider")
    return materialise(
        unresolved.select(
            "bucket", "node", "n_shingles", "party.component", "lead", is_outsider
        )
    )


def _prune_candidates(
    memberships: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop outsiders that cannot link to another component, and any buckets left without outsiders.

    The number of a node's shingles that occur in other components is an upper bound on its
    intersection with any node in those components.
    """
    nodes = memberships.groupBy("node", "component", "n_shingles").agg(
        bool_or("outsider").alias("outsider")
    )
    schema = "node long, component long, n_shingles long, outsider boolean, shingles array<long>"
    shingle_sets = map_batches(
        materialise(nodes.join(texts, "node")),
        partial(_with_shingles, similarity),
        schema,
    )
    shingles = shingle_sets.withColumn("shingle", explode("shingles")).drop("shingles")
    outsider_count = count_if("outsider").alias("members")
    shingle_stats = shingles.groupBy("shingle").agg(
        outsider_count, (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared_shingles = materialise(shingle_stats.filter("is_shared AND members > 0"))
    candidates = (
        salted_join(shingles.filter("outsider"), shared_shingles, "shingle", "node")
        .groupBy("node", "n_shingles")
        .count()
        .filter(100 * col("count") >= similarity.percent * col("n_shingles"))
    )
    outsiders = materialise(
        memberships.filter("outsider").join(candidates, "node", "left_semi")
    )
    lead_members = memberships.filter("NOT outsider")
    unresolved_buckets = outsiders.select("bucket").distinct()
    lead_members = salted_join(
        lead_members,
        unresolved_buckets,
        "bucket",
        "node",
        "left_semi",
        compute_group_sizes(lead_members, "bucket"),
    )
    return materialise(outsiders.unionByName(lead_members))


def _build_cross_block_candidates(memberships: DataFrame) -> DataFrame:
    """Assign nodes to tiles (block pairs) so that each outsider is compared with every node in its buckets."""
    nodes = memberships.groupBy("node", "n_shingles").agg(
        F.max("lead").alias("lead"), bool_or("outsider").alias("strays")
    )
    memberships = memberships.join(
        _assign_blocks(nodes, xxhash64("lead", "strays")).select("node", "block"),
        "node",
    )
    memberships = materialise(
        memberships.withColumn("side", struct("bucket", "outsider"))
    )
    # Pair outsiders with every block in their bucket, and other nodes only with blocks that contain an outsider.
    outsider_flags = explode(expr("if(outsider, array(true, false), array(true))"))
    target_blocks = memberships.select(
        "bucket", "block", outsider_flags.alias("outsider")
    )
    target_blocks = target_blocks.select(
        struct("bucket", "outsider").alias("side"), col("block").alias("host")
    ).distinct()
    block_pairs = salted_join(
        memberships,
        target_blocks,
        "side",
        "node",
        sizes=compute_group_sizes(memberships, "side"),
    )
    return block_pairs.select(
        xxhash64(least("block", "host"), greatest("block", "host")).alias("tile"),
        "node",
    )


def _compute_sketches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in batches:
        shingle_sets = build_shingle_sets(batch["text"], similarity.width)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        band_keys = compute_band_keys(
            compute_signatures(shingle_sets), similarity.band_rows
        )
        offsets = np.append(0, np.cumsum(sizes > 0) * band_keys.shape[1]).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": sizes,
                "fingerprint": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "bands": pa.ListArray.from_arrays(
                    offsets, band_keys[sizes > 0].ravel()
                ),
            }
        )


def _with_shingles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in batches:
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in build_shingle_sets(batch["text"], similarity.width)
        ]
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array(shingle_sets)
        )


def _find_tile_links(similarity: SimilarityConfig, batches: Batches) -> Batches:
    def iter_tile_rows() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            shingle_sets = build_shingle_sets(batch["text"], similarity.width)
            yield from zip(
                batch["tile"].to_pylist(), batch["node"].to_pylist(), shingle_sets
            )

    links: list[dict] = []
    for _, tile_rows in groupby(iter_tile_rows(), itemgetter(0)):
        _, nodes, shingle_sets = zip(*tile_rows)
        links += [
            {"a": nodes[a], "b": nodes[b]}
            for a, b in find_spanning_links(shingle_sets, similarity.percent)
        ]
        if len(links) >= LINKS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(links)
            links = []
    if links:
        yield pa.RecordBatch.from_pylist(links)
