"""Check the bin-packing search against best-fit decreasing, and that token ids round-trip through packed sequences."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa

from farehouse.llm import packing, queries
from farehouse.llm.bin_evolution import Island
from farehouse.llm.corpus import load_packing_vocabulary
from farehouse.llm.packing import PackingSearchConfig
from tests.llm.support import (
    delivered,
    documents,
    lose_shuffle_files,
    make_edge_case_rows,
    token_ids,
    with_colliding_columns,
)
from tests.support import data_folder, records

HARD_TO_PACK_LENGTHS = np.sort(
    np.random.default_rng(0).integers(200, 700, 400).astype(np.int32)
)[::-1]


def split_token_chunks(text: str | None, capacity: int) -> list[np.ndarray]:
    ids = np.array([*token_ids("byte_bpe_50k.json", text), 0], "<u4")
    return np.split(ids, range(len(ids) % capacity or capacity, len(ids), capacity))


def count_sequences(placements: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for row in placements:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


def test_evolution_uses_fewer_bins_than_best_fit_decreasing_within_capacity():
    island = Island(HARD_TO_PACK_LENGTHS, 2048, np.random.default_rng(1))
    (greedy,) = island.evolve([], size=4, generations=0)
    population = island.evolve([greedy], size=4, generations=100)
    assert island.cost(population[0])[0] < island.cost(greedy)[0]
    assert all(
        np.bincount(bins, HARD_TO_PACK_LENGTHS).max() <= 2048 for bins in population
    )


def test_crossover_copies_full_bins_intact_and_reinserts_displaced_items():
    island = Island(np.array([5, 4, 3, 3, 3, 2]), 10, np.random.default_rng(0))
    receiver = np.array([0, 0, 1, 1, 1, 2], np.int32)
    donor = np.array([0, 1, 2, 1, 1, 3], np.int32)
    child = island.cross(receiver, donor)
    assert {frozenset(np.flatnonzero(child == bin_id)) for bin_id in child} == {
        frozenset({1, 3, 4}),
        frozenset({0, 2, 5}),
    }


def test_best_packing_migrates_to_next_island():
    initial_state = {
        "pool": [0],
        "island": [2],
        "lengths": [HARD_TO_PACK_LENGTHS],
        "bins": pa.nulls(1, pa.list_(pa.int32())),
    }
    population = packing._make_epoch_runner(
        2048, PackingSearchConfig(islands=3, generations=3), epoch=0
    )(pa.table(initial_state)).to_pylist()
    (migrant,) = [row for row in population if row["island"] == 0]
    assert len(population) == 5 and migrant["cost"] == min(
        row["cost"] for row in population
    )


def test_packs_each_token_exactly_once_with_edge_cases_and_heavy_duplication(spark):
    rows = [*make_edge_case_rows(), *[(7, "said again and again", "a")] * 300]
    pieces_df = with_colliding_columns(
        packing.split_into_pieces(
            documents(spark, rows), load_packing_vocabulary(), 256
        )
    )
    placements_df = packing.pack_pieces(
        pieces_df, 256, PackingSearchConfig(pool_size=200)
    )
    placements = records(placements_df)
    assert (
        max(Counter(row["pool"] for row in placements if row["doc_id"] == 7).values())
        < 150
    )
    lose_shuffle_files(spark)
    assert sorted(records(placements_df), key=repr) == sorted(placements, key=repr)
    sequences = records(packing.build_sequences(placements_df))
    actual = Counter()
    for row in sequences:
        chunks = np.split(
            np.frombuffer(row["ids"], "<u4"), np.cumsum(row["lengths"])[:-1]
        )
        actual.update(zip(row["doc_ids"], row["pieces"], map(bytes, chunks)))
        assert len(row["ids"]) == 4 * row["n_tokens"]
    assert actual == Counter(
        (doc_id, chunk_index, bytes(ids))
        for doc_id, text, _ in rows
        for chunk_index, ids in enumerate(split_token_chunks(text, 256))
    )
    assert count_sequences(placements, 256) == len(sequences)


def test_empty_input_returns_no_sequences(spark):
    pieces_df = packing.split_into_pieces(
        documents(spark, []), load_packing_vocabulary(), 256
    )
    assert packing.build_sequences(packing.pack_pieces(pieces_df, 256)).count() == 0


def test_query_splits_only_long_documents_and_packs_near_lower_bound(spark):
    placements = records(queries.sequence_placements(spark, data_folder("sf0.01")))
    expected = []
    for row in delivered("documents"):
        chunks = split_token_chunks(row["text"], 2048)
        for chunk_index, (start, ids) in enumerate(
            zip([0, *accumulate(map(len, chunks))], chunks)
        ):
            expected.append(
                (row["doc_id"], chunk_index, start, len(ids), zlib.crc32(ids))
            )
    assert sorted(tuple(row.values())[:5] for row in placements) == sorted(expected)
    assert (
        count_sequences(placements, 2048)
        <= math.ceil(sum(row["length"] for row in placements) / 2048) + 1
    )
