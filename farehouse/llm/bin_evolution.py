"""A single island of an island-model grouping genetic algorithm for bin packing.

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing", 1996, where genes are whole
bins. A packing is an array with the bin id of each item, and items are sorted by decreasing length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from dataclasses import dataclass

import numpy as np

INJECTED_BINS = 12
DISSOLVED_BINS = 8
SWAP_TRIALS = 200

_UNASSIGNED = -1


@dataclass(frozen=True)
class Island:
    """The item lengths, bin capacity and random number generator of one island."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Add one child per generation, keeping the best ``size`` packings, and return them fittest first.

        An empty population is seeded with best-fit decreasing, so the best result is never worse than that.
        If a packing reaches the lower bound on the bin count, stop early and return only that packing.
        """
        population = population or [
            self._refit(np.full(len(self.lengths), _UNASSIGNED, np.int32))
        ]
        ranked = sorted(
            (self.cost(packing), packing.tobytes()) for packing in population
        )
        lower_bound = max(
            -(-int(self.lengths.sum()) // self.capacity),
            int((2 * self.lengths > self.capacity).sum()),
        )
        for _ in range(generations):
            if ranked[0][0][0] == lower_bound:
                del ranked[1:]
                break
            tournament_winners = self.random.integers(len(ranked), size=(2, 2)).min(
                axis=1
            )
            receiver, donor = (
                np.frombuffer(ranked[winner][1], np.int32)
                for winner in tournament_winners
            )
            child = self.mutate(self.cross(receiver, donor))
            insort(ranked, (self.cost(child), child.tobytes()))
            del ranked[size:]
        return [np.frombuffer(packing_bytes, np.int32) for _, packing_bytes in ranked]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Score a packing by bin count. Ties favour uneven loads, because a nearly empty bin is easier to eliminate."""
        bin_loads = self._fills(packing)
        return int(np.count_nonzero(bin_loads)), -int(bin_loads @ bin_loads)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover by injecting donor bins that are fuller than the receiver bins holding their items.

        Receiver bins that would duplicate an item are removed, and their remaining items are reinserted.
        """
        fuller_bins = np.unique(
            donor[self._fills(donor)[donor] > self._fills(receiver)[receiver]]
        )
        is_injected = np.isin(
            donor, self.random.permutation(fuller_bins)[:INJECTED_BINS]
        )
        child = np.where(
            np.isin(receiver, receiver[is_injected]), _UNASSIGNED, receiver
        )
        donor_bins, inverse_indices = np.unique(donor[is_injected], return_inverse=True)
        child[is_injected] = np.flatnonzero(self._fills(child) == 0)[: len(donor_bins)][
            inverse_indices
        ]
        return self._refit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, weighted by free capacity, and reinsert their items."""
        bin_loads = self._fills(packing)
        cum_weights = np.cumsum(
            np.where(bin_loads > 0, self.capacity + 1 - bin_loads, 0)
        )
        removed_bins = np.searchsorted(
            cum_weights,
            self.random.integers(cum_weights[-1], size=DISSOLVED_BINS),
            side="right",
        )
        return self._refit(
            np.where(np.isin(packing, removed_bins), _UNASSIGNED, packing)
        )

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths, len(packing) + 1)[1:].astype(
            np.int64
        )

    def _refit(self, packing: np.ndarray) -> np.ndarray:
        """Swap unassigned items with shorter packed items where capacity allows, then place the rest by best fit."""
        slack = self.capacity - self._fills(packing)
        unassigned = sorted(
            (int(self.lengths[item]), item)
            for item in np.flatnonzero(packing == _UNASSIGNED).tolist()
        )
        if not unassigned:
            return packing
        for item in self.random.permutation(
            np.flatnonzero((packing != _UNASSIGNED) & (slack[packing] > 0))
        )[:SWAP_TRIALS].tolist():
            length = int(self.lengths[item])
            bin_id = packing[item]
            num_candidates = bisect_right(
                unassigned, (length + int(slack[bin_id]), len(packing))
            )
            if num_candidates and unassigned[num_candidates - 1][0] > length:
                replacement_length, replacement_item = unassigned.pop(
                    num_candidates - 1
                )
                packing[replacement_item] = bin_id
                slack[bin_id] -= replacement_length - length
                insort(unassigned, (length, item))
        open_bins = np.flatnonzero(
            (slack >= unassigned[0][0]) & (slack < self.capacity)
        )
        bins_by_slack = sorted(zip(slack[open_bins].tolist(), open_bins.tolist()))
        empty_bins = iter(
            np.flatnonzero(slack == self.capacity)[: len(unassigned)].tolist()
        )
        for length, item in reversed(unassigned):
            best_fit = bisect_left(bins_by_slack, (length, 0))
            bin_slack, bin_id = (
                bins_by_slack.pop(best_fit)
                if best_fit < len(bins_by_slack)
                else (self.capacity, next(empty_bins))
            )
            packing[item] = bin_id
            if bin_slack > length:
                insort(bins_by_slack, (bin_slack - length, bin_id))
        return packing
