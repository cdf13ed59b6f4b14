"""Check signatures against sequential SuperMinHash and duplicate groups against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm import near_duplicates, queries, superminhash
from farehouse.llm.near_duplicates import SimilarityConfig
from farehouse.llm.superminhash import SIGNATURE_SLOTS, compute_signatures
from tests.llm.support import (
    delivered,
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import data_folder, to_sorted_tuples


def shingles(text: str | None) -> set[tuple]:
    words = split_words(lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_deduplicate(rows: list[tuple], percent: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        is_candidate = set_a and 100 * min(len(set_a), len(set_b)) >= percent * max(
            len(set_a), len(set_b)
        )
        if (
            is_candidate
            and b not in groups[a]
            and (100 + percent) * len(set_a & set_b)
            >= percent * (len(set_a) + len(set_b))
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_signatures_match_full_fisher_yates_shuffle_per_element():
    sets = [
        np.random.default_rng(size).integers(2**63, size=size).astype(np.uint64)
        for size in (3000, 1, 40, 2)
    ]
    for elements, signature in zip(sets, compute_signatures(sets)):
        expected = [2**64 - 1] * SIGNATURE_SLOTS
        draws = [superminhash.draws(elements, rank) for rank in range(SIGNATURE_SLOTS)]
        hashes, swap_indices = (np.array(arrays).T.tolist() for arrays in zip(*draws))
        for element_hashes, element_swaps in zip(hashes, swap_indices):
            slots = list(range(SIGNATURE_SLOTS))
            for rank, (hash_value, swap_index) in enumerate(
                zip(element_hashes, element_swaps)
            ):
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                expected[slots[rank]] = min(expected[slots[rank]], hash_value)
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**63, size=(600, 60)).astype(np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :45]))
        == compute_signatures(list(unions[:, 15:]))
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / SIGNATURE_SLOTS


@pytest.mark.parametrize(("percent", "size"), [(80, 5), (80, 400), (85, 20), (85, 400)])
def test_pairs_at_similarity_threshold_share_an_lsh_band(percent, size):
    unions = (
        np.random.default_rng(1).integers(2**63, size=(2000, size)).astype(np.uint64)
    )
    sides = unions, unions[:, : size * percent // 100]
    left_keys, right_keys = (
        superminhash.compute_band_keys(
            compute_signatures(list(side)), SimilarityConfig(percent).band_rows
        )
        for side in sides
    )
    assert (left_keys == right_keys).any(axis=1).all()


def test_spanning_links_use_inclusive_threshold_when_matrix_is_chunked(monkeypatch):
    monkeypatch.setattr(superminhash, "MATRIX_CELLS", 20)
    words = generate_text(1, 104).split()
    shingle_sets = superminhash.build_shingle_sets(
        pa.array([" ".join(part) for part in (words, words[:89], words[16:])]), 5
    )
    assert [len(elements) for elements in shingle_sets] == [100, 85, 84]
    assert superminhash.find_spanning_links(shingle_sets, 85) == [(0, 1)]


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force_for_clusters_chains_and_shared_passages(
    spark, at_scale, monkeypatch, percent
):
    # With blocks this small, most edges are only found in the second pass.
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 12)
    rng = random.Random(percent)
    texts = [generate_text(1, 100)] * 150 + [
        apply_random_edits(generate_text(2, 150), rng.randrange(1, 6), rng)
        for _ in range(200)
    ]
    texts += [apply_random_edits(text, 1, rng) for text in rng.sample(texts[150:], 60)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + seed, rng.randrange(3, 40))}"
        for seed in range(150)
    ]
    texts += [
        " ".join(generate_text(4, 900).split()[start : start + 100])
        for start in range(0, 800, 7)
    ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    result_df = near_duplicates.find_near_duplicates(
        documents(spark, rows), SimilarityConfig(percent)
    ).drop("key")
    assert sorted(to_sorted_tuples(result_df)) == brute_force_deduplicate(rows, percent)


def test_second_pass_finds_edge_between_non_leader_documents(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 1)
    # Every bucket for the shared passage is led by one of the many long-suffix documents, which match no other.
    rows = [
        (seed, f"{generate_text(0, 104)} {generate_text(seed, 20)}")
        for seed in range(1, 80)
    ]
    rows += [
        (seed, f"{generate_text(0, 104)} {generate_text(seed, 8)}")
        for seed in (100, 101)
    ]
    result_df = near_duplicates.find_near_duplicates(
        documents(spark, rows), SimilarityConfig(85)
    )
    assert to_sorted_tuples(
        result_df.filter("NOT kept").select("doc_id", "component_id")
    ) == [(101, 100)]


def test_reports_every_edge_case_row_and_keeps_one_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        (30, generate_text(2, 90), "a"),
        (31, apply_random_edits(generate_text(1, 40_000), 50, random.Random(0)), "b"),
    ]
    docs = documents(spark, rows)
    actual = to_sorted_tuples(near_duplicates.find_near_duplicates(docs).drop("key"))
    assert Counter(row[:2] for row in actual) == Counter(
        (doc_id, len(shingles(text))) for doc_id, text, _ in rows
    )
    dropped = Counter(
        (doc_id, component) for doc_id, _, component, is_kept in actual if not is_kept
    )
    assert dropped == {(4, 3): 1, (20, 20): 2, (None, 30): 1, (31, -5): 1}
    deduplicated_df = near_duplicates.deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        doc_id for doc_id, *_, is_kept in actual if is_kept
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.deduplicate(documents(spark, [])).count() == 0


def test_query_matches_brute_force_grouping(spark):
    expected = brute_force_deduplicate(
        [(row["doc_id"], row["text"]) for row in delivered("documents")], 85
    )
    assert (
        sorted(
            to_sorted_tuples(
                queries.near_duplicate_groups(spark, data_folder("sf0.01"))
            )
        )
        == expected
    )
