"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), planned from a length histogram.

Chunks of the same length are interchangeable, as are sequences with the same remaining capacity. The plan
therefore needs only the chunk count per length, and operates on runs of consecutive sequences. Its size
and cost depend on the capacity and the number of groups, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops within this relative gap of the minimum sequence count for the rounded sizes.
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 60
_EPSILON = 1e-9


class Quota(NamedTuple):
    """Assigns `size` chunks of length `group`, from rank `first`, to a run: `per_sequence` each, from `offset`."""

    group: int
    first: int
    size: int
    first_sequence: int
    per_sequence: int
    offset: int


class _Run(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int

    def split(self, count: int) -> tuple["_Run", "_Run"]:
        return self._replace(sequences=count), _Run(
            self.room, self.first + count, self.sequences - count
        )


def plan_packing(
    counts: Mapping[int, int], capacity: int, groups: int, small_length: int
) -> list[Quota]:
    """Plan chunk placement from the counts per length. Chunks up to `small_length` skip linear grouping."""
    plan = _PackingPlan(counts, capacity)
    large_counts = {
        length: count
        for length, count in counts.items()
        if small_length < length < capacity
    }
    lengths_by_size = linear_groups(large_counts, groups)
    demands = {size: lengths.total() for size, lengths in lengths_by_size.items()}
    for sizes, n_sequences in choose_configurations(demands, capacity):
        plan.substitute([lengths_by_size[size] for size in sizes], n_sequences)
    # Place the rest: full chunks, the few large ones left by fractional configurations, and all small ones.
    for length in sorted(counts, reverse=True):
        plan.best_fit(length)
    return plan.quotas


def linear_groups(counts: Mapping[int, int], groups: int) -> dict[int, Counter]:
    """Split the chunks, longest first, into equal-count groups, and round each group up to its maximum length.

    Returns the counts of the original lengths for each rounded size. Groups with the same rounded size are merged.
    """
    per_group = -(-sum(counts.values()) // groups)
    lengths_by_size: dict[int, Counter] = {}
    free_slots = size = 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not free_slots:
                free_slots, size = per_group, length
            assigned = min(count, free_slots)
            lengths_by_size.setdefault(size, Counter())[length] += assigned
            count = count - assigned
            free_slots = free_slots - assigned
    return lengths_by_size


def choose_configurations(
    demands: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each configuration (the rounded sizes in one sequence) and the number of sequences that use it.

    Solves the configuration LP by the simplex method with column generation (Gilmore and
    Gomory, 1961) and rounds down. Less than one sequence per size is left unplaced.
    """
    if not demands:
        return
    sizes = np.array(list(demands))
    unmet_demand = np.array(list(demands.values()))
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / np.diag(basis))
    # Perturb the demands so that ties do not stall the simplex on degenerate pivots.
    amounts = inverse @ (unmet_demand + np.linspace(1e-4, 2e-4, len(sizes)))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _OPTIMALITY_GAP:
            break
        direction = inverse @ entering
        ratios = np.where(
            direction > _EPSILON, amounts / np.maximum(direction, _EPSILON), np.inf
        )
        leaving = int(ratios.argmin())
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        amounts = np.maximum(amounts - ratios[leaving] * direction, 0)
        basis[leaving], inverse[leaving], amounts[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )

    for configuration, amount in zip(basis, amounts):
        used = configuration > 0
        if n_sequences := min(
            int(amount + 0.01), int((unmet_demand[used] // configuration[used]).min())
        ):
            unmet_demand -= n_sequences * configuration
            yield np.repeat(sizes, configuration).tolist(), n_sequences


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack: return the count of each size that maximises total price within `capacity`."""
    # The lower half of `value` represents negative remaining capacity, which is infeasible.
    value = np.append(np.full(capacity, -np.inf), np.zeros(capacity + 1))
    last_added = np.zeros(capacity + 1, int)
    min_size = int(sizes.min())
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        candidates = value[capacity + capacities[:, None] - sizes] + prices
        last_added[capacities] = candidates.argmax(axis=1)
        value[capacity + capacities] = np.maximum(
            candidates[capacities - start, last_added[capacities]], 0
        )
    configuration = np.zeros(len(sizes), int)
    remaining = capacity
    while value[capacity + remaining] > 0:
        configuration[last_added[remaining]] += 1
        remaining -= sizes[last_added[remaining]]
    return configuration


class _PackingPlan:
    """Tracks the assigned quotas and the open runs of sequences, sorted by ascending remaining capacity."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.quotas: list[Quota] = []
        self._counts, self._capacity = counts, capacity
        self._placed: Counter = Counter()
        self._open: list[_Run] = []
        self._sequences = 0

    def substitute(self, slots: list[Counter], n_sequences: int) -> None:
        """Open `n_sequences` sequences, and fill each of their `slots` from the original lengths in its group."""
        runs = [self._start(n_sequences)]
        for lengths in slots:
            runs = [subrun for run in runs for subrun in self._one_each(run, lengths)]
        self._keep_open(*runs)

    def best_fit(self, length: int) -> None:
        """Place each remaining chunk of this length in the fullest sequence it fits, opening a new one if needed."""
        while remaining := self._counts[length] - self._placed[length]:
            best_idx = bisect_left(self._open, (length,))
            if best_idx < len(self._open):
                run = self._open.pop(best_idx)
            else:
                run = self._start(-(-remaining // (self._capacity // length)))
            # A sequence stays the best fit until it cannot hold another chunk of this length.
            per_sequence = min(run.room // length, remaining)
            used, rest = run.split(min(run.sequences, remaining // per_sequence))
            self._keep_open(self._put(used, length, per_sequence), rest)

    def _one_each(self, run: _Run, lengths: Counter) -> Iterator[_Run]:
        while run.sequences:
            length = max(+lengths)
            used, run = run.split(min(run.sequences, lengths[length]))
            lengths[length] -= used.sequences
            yield self._put(used, length, 1)

    def _start(self, n_sequences: int) -> _Run:
        self._sequences += n_sequences
        return _Run(self._capacity, self._sequences - n_sequences, n_sequences)

    def _put(self, run: _Run, length: int, per_sequence: int) -> _Run:
        size = run.sequences * per_sequence
        offset = self._capacity - run.room
        self.quotas.append(
            Quota(length, self._placed[length], size, run.first, per_sequence, offset)
        )
        self._placed[length] += size
        return run._replace(room=run.room - length * per_sequence)

    def _keep_open(self, *runs: _Run) -> None:
        for run in runs:
            if run.room and run.sequences:
                insort(self._open, run)
