"""Bin packing by linear grouping, computed from a histogram of piece lengths.

1. Sort the large pieces, split them into groups of equal count, and round each length up to its
   group's maximum, which leaves few distinct sizes.
2. Solve a linear program for how often to use each configuration (sizes that fit in one sequence).
3. Replace the rounded sizes with the actual lengths, which never need more space.
4. Pack the small pieces and any remaining large ones with best-fit decreasing.

Identical sequences are stored as one batch, so time and memory scale with capacity, not corpus size.
"""

import bisect
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
_PIVOTS_PER_SIZE = 20


class SequenceBatch(NamedTuple):
    """``count`` sequences with the same ``free`` space and ``contents``, as (length, copies)."""

    free: int
    contents: tuple[tuple[int, int], ...]
    count: int


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int, large_share: float, groups: int
) -> list[SequenceBatch]:
    """Build a packing plan, treating pieces longer than ``large_share * capacity`` as large."""
    large_counts = {
        size: n
        for size, n in length_counts.items()
        if large_share * capacity < size < capacity
    }
    queues = round_up_lengths(large_counts, groups)
    batches = []
    for sizes, num_sequences in solve_configuration_lp(
        {size: _count_queued_pieces(q) for size, q in queues.items()}, capacity
    ):
        batches.extend(_assign_actual_lengths(sizes, num_sequences, queues, capacity))
    remaining_counts = Counter(
        {length: n for length, n in length_counts.items() if length not in large_counts}
    )
    for queue in queues.values():
        for length, count in queue:
            remaining_counts[length] += count
    return pack_best_fit_decreasing(batches, remaining_counts, capacity)


def round_up_lengths(length_counts: Mapping[int, int], groups: int) -> dict[int, deque]:
    """Map each rounded size to a queue of its actual (length, count) pairs, longest first."""
    group_size = -(-sum(length_counts.values()) // groups)
    queues, free_slots = {}, 0
    for length, count in sorted(length_counts.items(), reverse=True):
        while count:
            if not free_slots:
                queue = queues.setdefault(length, deque())
                free_slots = group_size
            num_enqueued = min(count, free_slots)
            queue.append((length, num_enqueued))
            count = count - num_enqueued
            free_slots = free_slots - num_enqueued
    return queues


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return (sizes, sequence count) per chosen configuration, rounded down to stay within demand.

    Uses the simplex method with column generation: a knapsack over the current dual prices selects
    each entering configuration. Every basis is feasible, so the pivot limit never drops a piece.
    """
    if not demand:
        return []
    sizes = np.array(list(demand))
    remaining = np.array(list(demand.values()))
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = basis_inv @ entering
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            np.argmin((basis_inv @ remaining)[eligible_rows] / direction[eligible_rows])
        ]
        pivot_row = basis_inv[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        basis_inv[leaving], basis[leaving] = pivot_row, entering

    configurations = []
    for copies, fractional_count in zip(basis, basis_inv @ remaining):
        max_sequences = (remaining[copies > 0] // copies[copies > 0]).min()
        if (
            num_sequences := int(min(fractional_count + _TOLERANCE, max_sequences))
        ) > 0:
            remaining = remaining - num_sequences * copies
            configurations.append((np.repeat(sizes, copies).tolist(), num_sequences))
    return configurations


def pack_best_fit_decreasing(
    batches: list[SequenceBatch], length_counts: Mapping[int, int], capacity: int
) -> list[SequenceBatch]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new one."""
    batches = sorted(batches)
    for length, count in sorted(length_counts.items(), reverse=True):
        while count:
            index = bisect.bisect_left(batches, length, key=lambda batch: batch.free)
            batch = (
                batches.pop(index)
                if index < len(batches)
                else SequenceBatch(capacity, (), count)
            )
            # A sequence remains the best fit as long as it has space for another piece.
            copies = min(batch.free // length, count)
            num_sequences = min(batch.count, count // copies)
            contents = (*batch.contents, (length, copies))
            bisect.insort(
                batches,
                SequenceBatch(batch.free - copies * length, contents, num_sequences),
            )
            if num_sequences < batch.count and batch.contents:
                bisect.insort(
                    batches, batch._replace(count=batch.count - num_sequences)
                )
            count -= num_sequences * copies
    return batches


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the count of each size that maximizes the total dual price of one sequence."""
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, int)
    step = sizes.min()
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(
            residuals >= 0, best_value[residuals] + dual_prices, 0
        )
        best_value[capacities], last_item[capacities] = candidate_values.max(
            axis=1
        ).clip(0), candidate_values.argmax(axis=1)
    copies = np.zeros(len(sizes), int)
    free_space = capacity
    while best_value[free_space] > 0:
        copies[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return copies


def _assign_actual_lengths(
    sizes: list[int], num_sequences: int, queues: Mapping[int, deque], capacity: int
) -> list[SequenceBatch]:
    batches = [SequenceBatch(capacity, (), num_sequences)]
    for size in sizes:
        batches = [
            SequenceBatch(batch.free - length, (*batch.contents, (length, 1)), count)
            for batch in batches
            for length, count in _dequeue_pieces(queues[size], batch.count)
        ]
    return batches


def _dequeue_pieces(queue: deque, num_pieces: int) -> Iterator[tuple[int, int]]:
    while num_pieces:
        length, count = queue.popleft()
        if count > num_pieces:
            queue.appendleft((length, count - num_pieces))
        num_dequeued = min(count, num_pieces)
        num_pieces -= num_dequeued
        yield length, num_dequeued


def _count_queued_pieces(queue: deque) -> int:
    return sum(count for _, count in queue)
