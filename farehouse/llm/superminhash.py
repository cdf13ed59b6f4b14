"""Shingling, SuperMinHash signatures and exact Jaccard comparisons for the texts within one task.

In SuperMinHash (Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity
Estimation", 2017) each element iterates over its own random permutation of the signature slots and
generates a candidate value between j and j + 1 for the j-th slot. This makes the slots negatively
correlated, which lowers the variance. A signature is complete as soon as every slot has a value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from farehouse.llm.batches import runs, split_words

SIGNATURE_SLOTS = 256
ELEMENTS_PER_CHUNK = 1 << 15
MATRIX_CELLS = 1 << 22

_SPLITMIX_GAMMA = 0x9E3779B97F4A7C15
_EMPTY_SLOT = np.iinfo(np.uint64).max


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields a single shingle, and a text with no words yields none.
    """
    words, text_idx = split_words(pc.ascii_lower(texts))
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    word_counts = np.bincount(text_idx, minlength=len(texts))
    # Zero padding separates the texts and completes the shingle of a short text.
    padded = np.zeros(len(words) + shingle_size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words)) + shingle_size * text_idx] = word_hashes[
        words.indices.to_numpy()
    ]
    shingles = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        shingles ^= shingles >> np.uint64(29)
        shingles *= np.uint64(_SPLITMIX_GAMMA)
        shingles += padded[offset : offset + len(shingles)]
    starts = np.cumsum(word_counts + shingle_size) - word_counts - shingle_size
    stops = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        _sorted_unique(shingles[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def compute_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return :data:`SIGNATURE_SLOTS` values per set. Slots match with probability equal to the Jaccard similarity."""
    sizes = np.array([len(elements) for elements in sets], np.int64)
    signatures = np.full((len(sets), SIGNATURE_SLOTS), _EMPTY_SLOT)
    # Batch sets of similar size together, since they need a similar number of iterations.
    order = np.argsort(sizes)[np.count_nonzero(sizes == 0) :]
    for start, stop in runs(sizes[order], ELEMENTS_PER_CHUNK):
        indices = order[start:stop]
        signatures[indices] = _compute_chunk_signatures(
            np.concatenate([sets[i] for i in indices]), sizes[indices]
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """Return a 64-bit LSH key for each full band of ``rows`` slots, salted so that keys differ between bands."""
    bands = signatures[:, : SIGNATURE_SLOTS - SIGNATURE_SLOTS % rows].reshape(
        len(signatures), -1, rows
    )
    keys = splitmix64(np.arange(1, bands.shape[1] + 1, dtype=np.uint64))
    for row in range(rows):
        keys = splitmix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def find_spanning_links(
    sets: Sequence[np.ndarray], threshold_pct: int
) -> list[tuple[int, int]]:
    """Return a spanning forest over the pairs with Jaccard similarity of at least ``threshold_pct`` percent.

    Expects a small number of non-empty sets. Intersection sizes come from a matrix product over the shared elements.
    """
    sizes = np.array([len(elements) for elements in sets])
    _, col_idx, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[col_idx] > 1
    row_idx = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    col_idx = np.cumsum(doc_freq > 1)[col_idx[is_shared]] - 1
    num_cols = np.count_nonzero(doc_freq > 1)
    chunk_size = max(1, MATRIX_CELLS // len(sets))
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, num_cols, chunk_size):
        in_chunk = (col_idx >= start) & (col_idx < start + chunk_size)
        incidence = np.zeros((len(sets), min(chunk_size, num_cols - start)), np.float32)
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    edges, unvisited = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        for node in frontier:
            neighbours = np.flatnonzero(
                unvisited
                & (
                    100 * intersections[node]
                    >= threshold_pct * (sizes + sizes[node] - intersections[node])
                )
            )
            unvisited[neighbours] = False
            frontier += neighbours.tolist()
            edges += [(node, neighbour) for neighbour in neighbours.tolist()]
    return edges


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def draws(elements: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's candidate value at ``rank``, in 32-bit fixed point, and its Fisher-Yates swap index."""
    random_bits = splitmix64(elements + np.uint64((rank + 1) * _SPLITMIX_GAMMA % 2**64))
    swap_idx = (
        (random_bits >> np.uint64(32)) * np.uint64(SIGNATURE_SLOTS - rank)
        >> np.uint64(32)
    ).view(np.int64) + rank
    return random_bits & np.uint64(0xFFFFFFFF) | np.uint64(rank << 32), swap_idx


def _compute_chunk_signatures(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute signatures with vectorized Fisher-Yates shuffles, stopping early for sets whose slots are all filled."""
    signatures = np.full((len(sizes), SIGNATURE_SLOTS), _EMPTY_SLOT)
    set_idx = np.repeat(np.arange(len(sizes)), sizes)
    candidates, swap_idx = draws(elements, 0)
    np.minimum.at(signatures.ravel(), set_idx * SIGNATURE_SLOTS + swap_idx, candidates)
    # Long texts fill every slot at rank 0, so their permutations never need to be stored.
    is_active = (signatures == _EMPTY_SLOT).any(axis=1)[set_idx]
    elements = elements[is_active]
    set_idx = set_idx[is_active]
    permutations = np.tile(np.arange(SIGNATURE_SLOTS, dtype=np.uint8), len(elements))
    offsets = SIGNATURE_SLOTS * np.arange(len(elements))
    permutations[offsets + swap_idx[is_active]] = 0
    for rank in range(1, SIGNATURE_SLOTS):
        if not len(elements):
            break
        candidates, swap_idx = draws(elements, rank)
        np.minimum.at(
            signatures.ravel(),
            set_idx * SIGNATURE_SLOTS + permutations[offsets + swap_idx],
            candidates,
        )
        permutations[offsets + swap_idx] = permutations[offsets + rank]
        is_active = (signatures == _EMPTY_SLOT).any(axis=1)[set_idx]
        elements = elements[is_active]
        set_idx = set_idx[is_active]
        offsets = offsets[is_active]
    return signatures


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
