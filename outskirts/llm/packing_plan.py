"""Bin packing on a length histogram: exact fits first, then best-fit decreasing.

The plan size depends on the capacity, not on the number of pieces. Each pattern is repeated as often as the counts
allow, so there are at most a few patterns per distinct length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

# Lengths of the pieces packed into one sequence, in descending order.
Pattern = tuple[int, ...]

_MAX_COMPLEMENT = 3


class SumIndex:
    """Subset-sum index over the available lengths, for combinations of up to three pieces.

    Sums are small integers, so they index the table directly. ``_ways[k, s]`` counts the combinations of ``k`` pieces
    that sum to ``s``, considering at most three pieces of each length.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.available = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` pieces of the given length. A negative count removes pieces."""
        previous_count = self.available[length]
        self.available[length] += count
        delta = min(previous_count + count, _MAX_COMPLEMENT) - min(
            previous_count, _MAX_COMPLEMENT
        )
        for _ in range(delta):
            self._ways[1:, length:] += self._ways[:-1, :-length].copy()
        for _ in range(-delta):
            for size in range(1, _MAX_COMPLEMENT + 1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.available[: limit + 1]).max(initial=0))

    def complement(self, gap: int) -> Pattern | None:
        """Return the fewest available pieces (at most three) that fill ``gap`` exactly, or None."""
        sizes = np.flatnonzero(self._ways[:, gap])
        return self._choose(int(sizes[0]), gap) if len(sizes) else None

    def _choose(self, size: int, total: int) -> Pattern | None:
        """Pick ``size`` pieces summing to ``total``, maximizing the shortest: short pieces are easier to pack later."""
        if not size:
            return ()
        candidates = np.flatnonzero(self.available[: total // size + 1])
        for length in candidates[self._ways[size - 1, total - candidates] > 0][
            ::-1
        ].tolist():
            self.add(length, -1)
            rest = self._choose(size - 1, total - length)
            self.add(length, 1)
            if rest is not None:
                return (*rest, length)
        return None


def plan_sequences(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern needed to pack exactly ``counts[length]`` pieces of each length."""
    index = SumIndex(counts, capacity)
    plan = Counter()
    residuals = {}
    while first_length := index.longest(capacity):
        pattern = _exact_pattern(index, first_length, capacity)
        required_counts = Counter(pattern or [first_length])
        repeats = min(
            int(index.available[length]) // n_required
            for length, n_required in required_counts.items()
        )
        for length, n_required in required_counts.items():
            index.add(length, -n_required * repeats)
        if pattern:
            plan[pattern] += repeats
        else:
            residuals[first_length] = repeats
    # Exact fits can use up short pieces that the residuals need, so fall back to plain best fit if it packs better.
    return min(
        plan + best_fit(residuals, capacity),
        best_fit(counts, capacity),
        key=Counter.total,
    )


def best_fit(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Pack with best-fit decreasing, updating sequences with the same pattern as a group."""
    groups: list[tuple[int, Pattern, int]] = [(capacity, (), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, pattern, n_sequences = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                groups,
                (
                    gap - per_sequence * length,
                    pattern + per_sequence * (length,),
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(groups, (gap, pattern, n_sequences - n_filled))
            remaining -= per_sequence * n_filled
    return Counter(
        {pattern: n_sequences for _, pattern, n_sequences in groups if pattern}
    )


def _exact_pattern(index: SumIndex, first_length: int, capacity: int) -> Pattern | None:
    """Return an exact fit containing ``first_length``, or None. Add long pieces until the gap has a complement."""
    selected = []
    gap = capacity
    length = first_length
    complement = None
    while length and complement is None:
        selected.append(length)
        index.add(length, -1)
        gap -= length
        complement = index.complement(gap)
        length = index.longest(gap // _MAX_COMPLEMENT)
    for length in selected:
        index.add(length, 1)
    return (
        None
        if complement is None
        else tuple(sorted((*selected, *complement), reverse=True))
    )
