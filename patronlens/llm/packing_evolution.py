"""Per-island logic of the grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

A packing is an array that maps each item to its bin. Genes are whole bins rather than items: crossover and mutation
move or remove bins and then reinsert the displaced items.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

UNPLACED = -1


class Island:
    """Evolves a population of packings. Item `sizes` must be positive, sorted descending and at most `capacity`."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self.sizes = sizes
        self.capacity = capacity
        self.random = rng

    def first_population(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and best fit on randomly perturbed item orders.

        Including best-fit decreasing guarantees that the final result is no worse than that baseline.
        """
        noise = [
            self.random.normal(1, 0.02 * i, len(self.sizes))
            for i in range(population_size)
        ]
        orders = [np.argsort(-self.sizes * factors, kind="stable") for factors in noise]
        return [
            self.best_fit(np.full(len(self.sizes), UNPLACED), order) for order in orders
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the best `population_size` packings in ascending order of cost.

        Each generation produces one child, which may replace the worst packing.
        """
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda entry: entry[0],
        )
        for _ in range(generations):
            # Select each parent by binary tournament.
            recipient, donor = (
                ranked[rank][1]
                for rank in self.random.integers(len(ranked), size=(2, 2)).min(axis=1)
            )
            child = self.mutate(self.crossover(recipient, donor))
            cost = self.cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda entry: entry[0])
            del ranked[population_size:]
        return [packing for _, packing in ranked[:population_size]]

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, so ties favour packings with a nearly empty bin."""
        loads = self._fills(packing)
        return len(loads) - float(np.mean((loads / self.capacity) ** 2))

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled `donor` bins into `recipient`, drop overlapping bins, and best-fit the displaced items.

        A donor bin is eligible only if it is fuller than the recipient's bin for at least one of its items.
        """
        recipient_loads = self._fills(recipient)
        donor_loads = self._fills(donor)
        candidate_bins = self.random.permutation(
            np.unique(donor[donor_loads[donor] > recipient_loads[recipient]])
        )
        fullest_bins = candidate_bins[
            np.argsort(-donor_loads[candidate_bins], kind="stable")[
                : self.random.integers(1, 5)
            ]
        ]
        is_injected = np.isin(donor, fullest_bins)
        child = np.where(
            np.isin(recipient, recipient[is_injected]), UNPLACED, recipient
        )
        child[is_injected] = len(recipient_loads) + donor[is_injected]
        return self.best_fit(child, np.flatnonzero(child == UNPLACED))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove some of the emptiest bins and a few random ones, then repack their items tightly, bin by bin."""
        loads = self._fills(packing)
        num_underfilled = max(1, np.count_nonzero(loads < self.capacity))
        emptiest_bins = np.argsort(loads, kind="stable")[
            : round(num_underfilled ** self.random.uniform(0.3, 1))
        ]
        random_bins = self.random.integers(
            len(loads), size=self.random.integers(2, 8 + 2 * len(emptiest_bins))
        )
        items = np.flatnonzero(
            np.isin(packing, np.concatenate([emptiest_bins, random_bins]))
        )
        unplaced = _UnplacedItemIndex(
            items.tolist(), self.sizes[items].tolist(), self.capacity
        )
        child, bin_id = packing.copy(), len(loads)
        while size := unplaced.largest(self.capacity):
            free_space = self.capacity
            while size:
                child[unplaced.take(size)] = bin_id
                free_space -= size
                size = (
                    unplaced.completing(free_space)
                    or unplaced.largest(free_space - unplaced.smallest())
                    or unplaced.largest(free_space)
                )
            bin_id += 1
        return _renumber_bins(child)

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of the unplaced `items`, in order, to the fullest bin it fits in, opening a new bin if needed."""
        loads = np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)
        usable_bins = np.flatnonzero(
            (loads > 0)
            & (loads + self.sizes[items].min(initial=self.capacity) <= self.capacity)
        )
        open_bins = sorted(
            zip((self.capacity - loads[usable_bins]).tolist(), usable_bins.tolist())
        )
        num_bins = len(loads)
        packing = packing.copy()
        for item, size in zip(items.tolist(), self.sizes[items].tolist()):
            idx = bisect_left(open_bins, (size,))
            free_space, bin_id = (
                open_bins.pop(idx)
                if idx < len(open_bins)
                else (self.capacity, num_bins)
            )
            packing[item], num_bins = bin_id, max(num_bins, bin_id + 1)
            if free_space > size:
                insort(open_bins, (free_space - size, bin_id))
        return _renumber_bins(packing)

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.sizes)


class _UnplacedItemIndex:
    """Unplaced items indexed by size. Available sizes are also kept in a bitset, so finding a fit takes a few shifts."""

    def __init__(self, items: list[int], sizes: list[int], capacity: int):
        self._capacity = capacity
        self._items = defaultdict(list)
        for item, size in zip(items, sizes):
            self._items[size].append(item)
        self._sizes = sum(1 << size for size in self._items)
        self._mirrored = sum(1 << (capacity - size) for size in self._items)

    def take(self, size: int) -> int:
        item = self._items[size].pop()
        if not self._items[size]:
            self._sizes ^= 1 << size
            self._mirrored ^= 1 << (self._capacity - size)
        return item

    def largest(self, free_space: int) -> int:
        """Return the largest available size that fits in `free_space`, or 0 if there is none."""
        return _highest_bit(self._sizes, free_space)

    def smallest(self) -> int:
        return _highest_bit(self._sizes & -self._sizes, self._capacity)

    def completing(self, free_space: int) -> int:
        """Return a size that fills `free_space` exactly, alone or with one more item, or 0 if there is none.

        Prefers pairs of similar size to save the small items for later.
        """
        if self._sizes >> free_space & 1:
            return free_space
        pair_bitset = self._sizes & self._mirrored >> (self._capacity - free_space)
        has_two_halves = len(self._items.get(free_space // 2, ())) > 1
        return _highest_bit(
            pair_bitset, free_space // 2 if has_two_halves else (free_space - 1) // 2
        )


def _highest_bit(bits: int, limit: int) -> int:
    return max(0, (bits & ((2 << max(limit, 0)) - 1)).bit_length() - 1)


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    """Return the packing with its bins renumbered consecutively from 0."""
    return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]
