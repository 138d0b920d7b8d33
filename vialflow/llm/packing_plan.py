"""Plan the bin packing of pieces into sequences. Only the length histogram is needed, so the plan's
size and cost depend on the sequence capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PackingPattern:
    """A layout with `lengths[n]` pieces of length `n`, repeated `sequences` times."""

    lengths: Counter
    sequences: int

    @property
    def filled(self) -> int:
        return sum(length * n_pieces for length, n_pieces in self.lengths.items())


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that together use every piece in the histogram exactly once.

    Each sequence starts with the longest remaining piece, and its free space is looked up among
    the sums of one, two and three available lengths. An exact fit is repeated while enough pieces
    remain. Starting lengths with no exact fit are deferred and packed by best-fit decreasing.
    """
    inventory = _PieceInventory(histogram, capacity)
    patterns = []
    residuals = Counter()
    while inventory.counts.any():
        lengths = _find_exact_fit(inventory, capacity)
        if lengths:
            n_sequences = min(
                int(inventory.counts[n]) // n_pieces for n, n_pieces in lengths.items()
            )
            patterns.append(PackingPattern(lengths, n_sequences))
            for length, n_pieces in lengths.items():
                inventory.take(length, n_pieces * n_sequences)
        else:
            longest = int(np.flatnonzero(inventory.counts)[-1])
            residuals[longest] = int(inventory.counts[longest])
            inventory.take(longest, residuals[longest])
    return patterns + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack by best-fit decreasing, handling equal-length pieces and identical sequences in bulk."""

    def free_space(pattern: PackingPattern) -> int:
        return capacity - pattern.filled

    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit_idx = bisect_left(patterns, length, key=free_space)
            is_new = best_fit_idx == len(patterns)
            target = (
                PackingPattern(Counter(), remaining)
                if is_new
                else patterns.pop(best_fit_idx)
            )
            n_pieces = min(free_space(target) // length, remaining)
            n_sequences = min(target.sequences, remaining // n_pieces)
            insort(
                patterns,
                PackingPattern(
                    target.lengths + Counter({length: n_pieces}), n_sequences
                ),
                key=free_space,
            )
            if not is_new and n_sequences < target.sequences:
                insort(
                    patterns,
                    PackingPattern(target.lengths, target.sequences - n_sequences),
                    key=free_space,
                )
            remaining -= n_pieces * n_sequences
    return patterns


class _PieceInventory:
    """Remaining piece counts by length, with an index of the sums those lengths can form.

    `ways[k][total]` counts the ordered `k`-tuples of available lengths that sum to `total`, so one
    lookup shows whether a gap has a complement. It is updated whenever a length is exhausted.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self.ways = [(np.arange(capacity + 1) == 0).astype(np.int64)]
        for _ in range(3):
            self.ways.append(
                np.convolve(self.ways[-1], self.counts > 0)[: capacity + 1]
            )

    def take(self, length: int, n_pieces: int) -> None:
        self.counts[length] -= n_pieces
        if self.counts[length]:
            return
        # Remove tuples containing this length, by inclusion-exclusion over its positions.
        for size, coefficients in ((3, (-3, 3, -1)), (2, (-2, 1)), (1, (-1,))):
            for occurrences, coefficient in enumerate(coefficients, start=1):
                affected = self.ways[size][occurrences * length :]
                affected += coefficient * self.ways[size - occurrences][: len(affected)]

    def complement(
        self, gap: int, size: int, available: np.ndarray
    ) -> list[int] | None:
        """Return `size` lengths from the `available` counts that sum to `gap`, or None."""
        if not self.ways[size][gap]:
            return None
        if not size:
            return []
        candidates = np.flatnonzero(
            available[: gap + 1] * (self.ways[size - 1][gap::-1] > 0)
        )
        # Try even splits first to save short pieces for the gaps that need them.
        for shortest in candidates[candidates * size <= gap][::-1].tolist():
            available[shortest] -= 1
            rest = self.complement(gap - shortest, size - 1, available)
            available[shortest] += 1
            if rest is not None:
                return [shortest, *rest]
        return None


def _find_exact_fit(inventory: _PieceInventory, capacity: int) -> Counter | None:
    """Greedily add the longest pieces that fit until up to three more fill the gap exactly."""
    available = inventory.counts.copy()
    selected = []
    gap = capacity
    while available[: gap + 1].any():
        selected.append(int(np.flatnonzero(available[: gap + 1])[-1]))
        available[selected[-1]] -= 1
        gap -= selected[-1]
        for size in range(len(inventory.ways)):
            complement = inventory.complement(gap, size, available)
            if complement is not None:
                return Counter(selected + complement)
    return None
