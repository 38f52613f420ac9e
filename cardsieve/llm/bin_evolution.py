"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), for one island of an island model.

A packing is an array of bin indices, one per item. Genes are whole bins rather than individual items.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 12
_MAX_REMOVED_BINS = 4


@dataclass(frozen=True)
class Island:
    lengths: np.ndarray
    capacity: int
    rng: np.random.Generator

    def first_population(self, size: int) -> list[np.ndarray]:
        """Seed the population with best-fit decreasing, adding increasingly randomized variants unless it is optimal."""
        unassigned = np.full(len(self.lengths), _UNASSIGNED)
        baseline = self.best_fit(unassigned, disorder=0)
        if self.is_optimal(baseline):
            return [baseline]
        return [
            baseline,
            *(self.best_fit(unassigned, disorder=i / size) for i in range(1, size)),
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the population with elitism and return the ``size`` fittest packings, best first."""
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(generations):
            parents = [packings_by_cost[cost] for cost in sorted(packings_by_cost)]
            if self.is_optimal(parents[0]):
                break
            # Binary tournament selection: each parent is the fitter of two random candidates.
            for receiver, donor in self.rng.integers(
                len(parents), size=(size, 2, 2)
            ).min(axis=2):
                partial_packing = self.mutate(
                    self.inject(parents[receiver], parents[donor])
                )
                child = self.best_fit(
                    partial_packing, disorder=self.rng.choice([0, 0.5])
                )
                packings_by_cost[self.cost(child)] = child
            packings_by_cost = {
                cost: packings_by_cost[cost] for cost in sorted(packings_by_cost)[:size]
            }
        return [packings_by_cost[cost] for cost in sorted(packings_by_cost)[:size]]

    def inject(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: copy well-filled donor bins and remove the receiver bins that share items with them."""
        loads = self.fills(donor)
        well_filled = np.flatnonzero(loads >= loads.mean())
        injected = _in_bins_mask(
            donor,
            self.rng.choice(well_filled, self.rng.integers(1, _MAX_INJECTED_BINS + 1)),
        )
        child = np.where(
            _in_bins_mask(receiver, receiver[injected]), _UNASSIGNED, receiver
        )
        child[injected] = receiver.max() + 1 + donor[injected]
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items of a few bins, sampled in proportion to their remaining capacity."""
        loads = self.fills(packing)
        slack = np.where(loads > 0, self.capacity - loads, 0)
        if not slack.any():
            return packing
        removed_bins = self.rng.choice(
            len(slack), _MAX_REMOVED_BINS, p=slack / slack.sum()
        )
        return np.where(_in_bins_mask(packing, removed_bins), _UNASSIGNED, packing)

    def best_fit(self, packing: np.ndarray, disorder: float) -> np.ndarray:
        """Place unassigned items by best-fit decreasing, jittering the order by ``disorder``. Renumbers the bins."""
        items = np.flatnonzero(packing == _UNASSIGNED)
        items = items[
            np.argsort(
                -self.lengths[items]
                * (1 + disorder * self.rng.uniform(-1, 1, len(items)))
            )
        ]
        loads = self.fills(packing)
        partial_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = sorted(
            zip((self.capacity - loads[partial_bins]).tolist(), partial_bins.tolist())
        )
        num_bins, assignments = len(loads), []
        for length in self.lengths[items].tolist():
            best_idx = bisect_left(open_bins, (length,))
            if best_idx < len(open_bins):
                slack, bin_id = open_bins.pop(best_idx)
            else:
                slack = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            if slack > length:
                insort(open_bins, (slack - length, bin_id))
            assignments.append(bin_id)
        result = packing.copy()
        result[items] = assignments
        return (np.cumsum(np.bincount(result) > 0) - 1)[result]

    def fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then more uneven loads, which are closer to freeing a bin."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Check whether the bin count meets the lower bound from total length or from items over half capacity."""
        min_bins = max(
            -(-self.lengths.sum() // self.capacity),
            np.count_nonzero(2 * self.lengths > self.capacity),
        )
        return packing.max() < min_bins


def _in_bins_mask(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
    bin_mask = np.zeros(packing.max() + 2, bool)
    bin_mask[bins] = True
    return bin_mask[packing]
