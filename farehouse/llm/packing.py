"""Pack documents into training sequences, splitting only those longer than one sequence.

Pieces are hash-partitioned into pools of a few thousand, so each pool follows the corpus's length
distribution and partitions are not skewed. An island-model genetic algorithm packs each pool. Islands
run in separate tasks, and between epochs a shuffle migrates each island's best packing to its
neighbour. The search uses only piece lengths; token ids are shuffled once, by pool.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from farehouse.llm.batches import Batches, from_flat_bytes, map_batches
from farehouse.llm.bin_evolution import Island
from farehouse.llm.text import null_to_empty
from farehouse.llm.vocabulary import Vocabulary
from farehouse.operators.reuse import materialise
from farehouse.operators.skew import get_shuffle_partitions

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PACKING_SCHEMA = (
    "pool long, island int, lengths array<int>, bins array<int>, cost array<long>"
)


@dataclass(frozen=True)
class PackingSearchConfig:
    """Search settings for each pool of about ``pool_size`` pieces. ``generations`` is per epoch and island."""

    pool_size: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 20
    seed: int = 0


def split_into_pieces(
    docs_df: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each full text, append the end token and split it into pieces of at most ``capacity`` tokens.

    Only documents over ``capacity`` are split, and only their first piece may be short. Each output row
    has ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document, its ``length``, and
    the token ``ids`` as little-endian unsigned 32-bit integers. Null text is treated as empty and yields
    only the end token. Rows with a null or duplicate id are processed normally; other columns are ignored.
    """
    texts_df = docs_df.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return map_batches(
        texts_df, partial(_tokenize_and_split, vocabulary, capacity), _PIECE_SCHEMA
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    config: PackingSearchConfig = PackingSearchConfig(),
) -> DataFrame:
    """Assign each piece a ``pool``, a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Each ``length`` must be between 1 and ``capacity``. Every row, including duplicates, is assigned exactly
    once, and empty input gives empty output. Existing columns with any of the three output names are
    overwritten; all others are preserved.
    """
    df = pieces_df.drop("pool", "sequence_id", "offset").select(
        struct("*").alias("row")
    )
    df = materialise(df.withColumn("serial", monotonically_increasing_id()))
    num_pools = max(1, math.ceil(df.count() / config.pool_size))
    df = df.withColumns(
        {"pool": pmod(xxhash64("serial"), lit(num_pools)), "length": col("row.length")}
    )
    pool_window = Window.partitionBy("pool").orderBy(desc("length"), "serial")
    sequence_window = Window.partitionBy("pool", "sequence_id").orderBy("item")
    return (
        df.withColumn("item", row_number().over(pool_window))
        .join(
            _find_best_packings(df, num_pools, capacity, config).hint("merge"), "pool"
        )
        .selectExpr(
            "row",
            "pool",
            "item",
            "shiftleft(pool, 32) + element_at(bins, item) AS sequence_id",
        )
        .withColumn(
            "offset", F.sum("row.length").over(sequence_window) - col("row.length")
        )
        .select("row.*", "sequence_id", "offset", "pool")
    )


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and each piece's document id, index and length."""
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    ).alias("parts")
    # Sequences never span pools, so including the pool in the grouping key avoids a shuffle.
    sequences_df = packed_df.groupBy("pool", "sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.piece").alias("pieces"),
        col("parts.length").alias("lengths"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _find_best_packings(
    df: DataFrame, num_pools: int, capacity: int, config: PackingSearchConfig
) -> DataFrame:
    """Return the lowest-cost ``bins`` assignment found for each ``pool``, ordered by descending piece length."""
    lengths = sort_array(collect_list(col("length").cast("int")), asc=False).alias(
        "lengths"
    )
    islands = explode(sequence(lit(0), lit(config.islands - 1))).alias("island")
    packings_df = (
        df.groupBy("pool")
        .agg(lengths)
        .select("*", islands, lit(None).cast("array<int>").alias("bins"))
    )
    # These rows are small but compute-heavy, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = min(get_shuffle_partitions(df), 2 * num_pools * config.islands)
    for epoch in range(config.epochs):
        grouped = packings_df.repartition(num_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        packings_df = grouped.applyInArrow(
            _make_epoch_runner(capacity, config, epoch), _PACKING_SCHEMA
        )
    return packings_df.groupBy("pool").agg(
        F.min(struct("cost", "bins"))["bins"].alias("bins")
    )


def _make_epoch_runner(capacity: int, config: PackingSearchConfig, epoch: int):
    """Build a function that evolves one island for one epoch. It is deterministic, so task retries are safe."""

    def run_epoch(population: pa.Table) -> pa.Table:
        pool_id, island_id, lengths = (
            population[name][0] for name in ("pool", "island", "lengths")
        )
        pool_id, island_id, lengths = (
            pool_id.as_py(),
            island_id.as_py(),
            lengths.values.to_numpy(),
        )
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, pool_id, island_id, epoch]),
        )
        initial_packings = [
            bins.values.to_numpy() for bins in population["bins"].drop_null()
        ]
        elite, *others = island.evolve(
            initial_packings, config.population, config.generations
        )
        outputs = [(island_id, elite)]
        if epoch < config.epochs - 1:
            outputs += [
                ((island_id + 1) % config.islands, elite),
                *((island_id, bins) for bins in others),
            ]
        return pa.table(
            {
                "pool": [pool_id] * len(outputs),
                "island": pa.array(
                    [target_island for target_island, _ in outputs], pa.int32()
                ),
                "lengths": [lengths] * len(outputs),
                "bins": [bins for _, bins in outputs],
                "cost": [list(island.cost(bins)) for _, bins in outputs],
            }
        )

    return run_epoch


def _tokenize_and_split(
    vocabulary: Vocabulary, capacity: int, batches: Batches
) -> Batches:
    for batch in batches:
        token_ids, offsets = vocabulary.encode(batch["text"])
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_idx = np.repeat(np.arange(batch.num_rows), piece_counts)
        piece_idx = (
            np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
        )
        boundaries = np.append(
            0, offsets[doc_idx + 1] - capacity * (piece_counts[doc_idx] - 1 - piece_idx)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": boundaries[:-1] - offsets[doc_idx],
                "length": np.diff(boundaries),
                "ids": from_flat_bytes(
                    token_ids.astype("<u4", copy=False), 4 * boundaries
                ).cast(pa.binary()),
            }
        )
