"""A single island of a grouping genetic algorithm for bin packing, based on Falkenauer (1996).

An individual is an array that maps each item to a bin, and its genes are the bins. Items are sorted
by decreasing length, so applying best fit to any subset in index order is best-fit decreasing.
"""

from collections import defaultdict
from operator import itemgetter

import numpy as np

_DISPLACED = -1
_BINS_INJECTED = 24
_BINS_DISSOLVED = 12


class Island:
    """Evolves packings for one set of items, with lengths from 1 to ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng

    def loads(self, bins: np.ndarray) -> np.ndarray:
        is_assigned = bins != _DISPLACED
        return np.bincount(bins[is_assigned], self._lengths[is_assigned]).astype(
            np.int64
        )

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return a cost favoring fewer bins, then uneven loads, which make a bin easier to empty."""
        loads = self.loads(bins)
        return len(loads), -int(loads @ loads)

    def fewest_bins_possible(self) -> int:
        """Return the Martello-Toth L2 lower bound on the number of bins."""
        is_large = 2 * self._lengths > self._capacity
        residuals = self._capacity - self._lengths[is_large]
        small_lengths = self._lengths[~is_large]
        demand = np.bincount(
            np.append(small_lengths, residuals), np.append(small_lengths, -residuals)
        )
        overflow = max(np.cumsum(demand[::-1]).max(), 0)
        return int(is_large.sum() + np.ceil(overflow / self._capacity))

    def _best_fit(self, bins: np.ndarray) -> np.ndarray:
        """Assign each displaced item to the fullest bin it fits in, opening a new bin if needed."""
        residuals = self._capacity - self.loads(bins)
        bins_by_residual = defaultdict(list)
        residual_mask = 0
        bin_count = len(residuals)
        for bin_id, residual in zip(
            np.flatnonzero(residuals).tolist(), residuals[residuals > 0].tolist()
        ):
            bins_by_residual[residual].append(bin_id)
            residual_mask |= 1 << residual

        items = np.flatnonzero(bins == _DISPLACED)
        assignments = []
        for length in self._lengths[items].tolist():
            if feasible_mask := residual_mask >> length:
                residual = length + (feasible_mask & -feasible_mask).bit_length() - 1
                assignments.append(bins_by_residual[residual].pop())
                if not bins_by_residual[residual]:
                    residual_mask ^= 1 << residual
            else:
                residual = self._capacity
                assignments.append(bin_count)
                bin_count += 1
            bins_by_residual[residual - length].append(assignments[-1])
            residual_mask |= 1 << residual - length
        bins[items] = assignments
        return (np.cumsum(np.bincount(bins) > 0, dtype=np.int32) - 1)[bins]

    def _fill_exactly(self, bins: np.ndarray) -> np.ndarray:
        """Build full bins of two or three displaced items, which best fit alone often misses."""
        items = np.flatnonzero(bins == _DISPLACED)
        bin_count = bins.max() + 1
        items_by_length = defaultdict(list)
        for item, length in zip(items.tolist(), self._lengths[items].tolist()):
            items_by_length[length].append(item)
        counts = np.bincount(self._lengths[items], minlength=self._capacity + 1)
        for length in self._lengths[items].tolist():
            if not counts[length]:
                continue
            counts[length] -= 1
            bin_items = [items_by_length[length].pop()]
            residual = self._capacity - length
            if complements := self._lengths_that_sum_to(residual, counts):
                np.subtract.at(counts, complements, 1)
                bins[
                    bin_items + [items_by_length[other].pop() for other in complements]
                ] = bin_count
                bin_count += 1
        return bins

    def _lengths_that_sum_to(self, target: int, counts: np.ndarray) -> list[int]:
        if counts[target]:
            return [target]
        pairs = counts[: target + 1] * counts[target::-1]
        if target % 2 == 0 and counts[target // 2] < 2:
            pairs[target // 2] = 0
        return [first := int(pairs.argmax()), target - first] if pairs.any() else []

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population.

        The first packing is plain best-fit decreasing. The rest start from an increasing fraction
        of exactly filled bins.
        """
        full_bins = self._fill_exactly(
            np.full(len(self._lengths), _DISPLACED, np.int32)
        )
        population = []
        for fraction in np.linspace(0, 1, count):
            is_used = self._random.random(len(full_bins)) < fraction
            population.append(
                self._best_fit(np.where(is_used[full_bins], full_bins, _DISPLACED))
            )
        return population

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's well-filled bins, and repack the receiver bins they overlap."""
        loads = self.loads(donor)
        well_filled = np.flatnonzero(loads >= np.median(loads))
        is_injected = np.isin(
            donor, self._random.choice(well_filled, _BINS_INJECTED), kind="table"
        )
        is_displaced = np.isin(receiver, receiver[is_injected], kind="table")
        child = np.where(is_displaced, _DISPLACED, receiver)
        return self._best_fit(np.where(is_injected, donor + receiver.max() + 1, child))

    def mutate(self, bins: np.ndarray) -> np.ndarray:
        """Repack a sample of bins, some weighted by residual capacity and some drawn uniformly."""
        residuals = self._capacity - self.loads(bins) + 1e-9
        underfilled = self._random.choice(
            len(residuals), 2 * _BINS_DISSOLVED, p=residuals / residuals.sum()
        )
        removed_bins = np.append(
            underfilled, self._random.integers(len(residuals), size=_BINS_DISSOLVED)
        )
        partial_packing = np.where(
            np.isin(bins, removed_bins, kind="table"), _DISPLACED, bins
        )
        return self._best_fit(self._fill_exactly(partial_packing))

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the best ``size`` individuals, best first.

        Stops early once a packing reaches the lower bound on the number of bins.
        """
        ranked = sorted(
            ((self.cost(bins), bins) for bins in population), key=itemgetter(0)
        )
        lower_bound = self.fewest_bins_possible()
        for _ in range(generations):
            if ranked[0][0][0] == lower_bound:
                break
            receiver, donor = (
                ranked[i][1] for i in np.sort(self._random.choice(len(ranked), 2))
            )
            for child in (self.crossover(receiver, donor), self.mutate(receiver)):
                if (cost := self.cost(child)) not in map(itemgetter(0), ranked):
                    ranked = sorted([*ranked, (cost, child)], key=itemgetter(0))[:size]
        return [bins for _, bins in ranked[:size]]
