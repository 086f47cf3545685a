"""Sequence packing as a cutting stock problem (Gilmore and Gomory 1961).

The plan lists which chunk lengths share a sequence, and how often. It is computed from the length histogram
alone, so its size and cost do not depend on the corpus size.
"""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-9


def price_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each of the ascending ``sizes``."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for sub_capacity, num_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right")
    ):
        if num_fitting:
            values = (
                best_value[sub_capacity - sizes[:num_fitting]] + prices[:num_fitting]
            )
            best_item = values.argmax()
            if values[best_item] > 0:
                best_value[sub_capacity], last_item[sub_capacity] = (
                    values[best_item],
                    best_item,
                )
    patterns = np.eye(len(sizes))
    remaining_capacity = capacity - sizes
    while len(active := np.flatnonzero(last_item[remaining_capacity] >= 0)):
        added_items = last_item[remaining_capacity[active]]
        patterns[active, added_items] += 1
        remaining_capacity[active] -= sizes[added_items]
    return patterns


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, optimality_gap: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, meeting the demand with the fewest bins to within ``optimality_gap``.

    Returns the patterns, one per row, and their fractional usage counts. Uses the revised simplex method with
    column generation: the knapsack subproblem generates patterns from the dual prices, and those worth more than
    one bin enter the basis.
    """
    basis = np.diag(capacity // sizes).astype(float)
    basis_inverse = np.diag(1 / np.diag(basis))
    # Perturb the demand slightly so that ties in the ratio test do not cause cycling.
    usage = basis_inverse @ (
        demand / demand.sum() + 1e-9 * np.random.default_rng(0).random(len(sizes))
    )
    lower_bound = usage @ basis @ sizes / capacity
    while True:
        prices = basis_inverse.sum(axis=0)
        candidates = price_patterns(sizes, prices, capacity)
        # Lower bound on the optimal number of bins (Farley 1990).
        lower_bound = max(lower_bound, usage.sum() / (candidates @ prices).max())
        if usage.sum() <= lower_bound * (1 + optimality_gap):
            return basis.astype(np.int64), np.linalg.solve(basis.T, demand).clip(0)
        while (values := candidates @ prices).max() > 1 + optimality_gap / 2:
            entering = candidates[values.argmax()]
            direction = basis_inverse @ entering
            decreasing = np.flatnonzero(direction > _TOLERANCE)
            leaving = decreasing[(usage[decreasing] / direction[decreasing]).argmin()]
            step = usage[leaving] / direction[leaving]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            usage = (usage - step * direction).clip(0)
            basis_inverse -= np.outer(direction, pivot_row)
            basis[leaving], usage[leaving], basis_inverse[leaving] = (
                entering,
                step,
                pivot_row,
            )
            prices += (1 - direction.sum()) * pivot_row


def round_patterns(
    patterns: np.ndarray,
    usage: np.ndarray,
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
) -> list[tuple[np.ndarray, int]]:
    """Round fractional pattern usage to integer counts that meet the demand exactly.

    Rounds down, then up where demand remains, then packs the remainder greedily, largest size first.
    """
    remaining_demand = demand.copy()
    counts = np.zeros(len(usage), np.int64)
    for target_counts in (np.floor(usage + 1e-6), np.ceil(usage - 1e-6)):
        for i in np.argsort(-(usage % 1), kind="stable"):
            pattern = patterns[i]
            extra = min(
                int(target_counts[i]) - counts[i],
                (remaining_demand[pattern > 0] // pattern[pattern > 0]).min(),
            )
            counts[i] += extra
            remaining_demand -= extra * pattern
    solution = [
        (pattern, int(count)) for pattern, count in zip(patterns, counts) if count
    ]
    while remaining_demand.any():
        pattern, remaining_capacity = np.zeros_like(remaining_demand), capacity
        for item in np.flatnonzero(remaining_demand)[::-1]:
            pattern[item] = min(
                remaining_demand[item], remaining_capacity // sizes[item]
            )
            remaining_capacity -= pattern[item] * sizes[item]
        count = int((remaining_demand[pattern > 0] // pattern[pattern > 0]).min())
        solution.append((pattern, count))
        remaining_demand -= count * pattern
    return solution


class PackingPlan:
    """Maps each chunk's rank, in ascending order of length, to a sequence and offset.

    Lengths are rounded up to at most ``max_size_classes`` sizes for the linear program. Each size in each rounded
    pattern is then assigned a run of consecutive ranks. Patterns whose padding fraction exceeds ``max_padding``
    are discarded, and their chunks are concatenated after the other sequences.
    """

    def __init__(
        self, histogram: np.ndarray, max_size_classes: int, max_padding: float
    ):
        self.capacity = len(histogram) - 1
        tokens = histogram * np.arange(len(histogram))
        self._ranks_below = np.cumsum(histogram) - histogram
        self._tokens_below = np.cumsum(tokens) - tokens

        units = min(max_size_classes, self.capacity)
        lengths = np.flatnonzero(histogram)
        sizes, class_starts = np.unique(
            -(-lengths * units // self.capacity), return_index=True
        )
        demand = np.add.reduceat(histogram[lengths], class_starts)
        next_rank = self._ranks_below[lengths[class_starts]]
        runs, self.patterned, concat_offset = [], 0, 0
        for pattern, count in round_patterns(
            *solve_relaxation(sizes, demand, units), sizes, demand, units
        ):
            items = np.flatnonzero(pattern)[::-1]
            item_tokens = self._tokens(next_rank[items], count * pattern[items])
            is_dense = item_tokens.sum() >= (1 - max_padding) * count * self.capacity
            for i, item in enumerate(items):
                runs.append(
                    (
                        next_rank[item],
                        pattern[item],
                        i,
                        is_dense,
                        self.patterned if is_dense else concat_offset,
                    )
                )
                concat_offset += 0 if is_dense else item_tokens[i]
            self.patterned += count if is_dense else 0
            next_rank += count * pattern
        self._first, self._share, self._depth, self._tight, self._base = np.array(
            runs, np.int64
        ).T
        self._by_rank = np.argsort(self._first)

    def place(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's starting sequence and offset. Only concatenated chunks can cross a sequence boundary."""
        run = self._by_rank[
            np.searchsorted(self._first[self._by_rank], ranks, "right") - 1
        ]
        repeat, slot = np.divmod(ranks - self._first[run], self._share[run])
        offset = self._tokens(ranks - slot, slot)
        for lag in range(1, self._depth[run].max(initial=0) + 1):
            active = np.flatnonzero(self._depth[run] >= lag)
            prev = run[active] - lag
            offset[active] += self._tokens(
                self._first[prev] + repeat[active] * self._share[prev],
                self._share[prev],
            )
        concat_offset = self._base[run] + self._tokens(
            self._first[run], ranks - self._first[run]
        )
        packed_offset = (self._base[run] + repeat) * self.capacity + offset
        return np.divmod(
            np.where(
                self._tight[run],
                packed_offset,
                self.patterned * self.capacity + concat_offset,
            ),
            self.capacity,
        )

    def _tokens(self, start_rank: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Count the tokens in ``count`` consecutive chunks starting at ``start_rank``."""
        ranks = np.stack([start_rank, start_rank + count])
        length = np.searchsorted(self._ranks_below, ranks, "right") - 1
        start_offset, end_offset = (
            self._tokens_below[length] + (ranks - self._ranks_below[length]) * length
        )
        return end_offset - start_offset
