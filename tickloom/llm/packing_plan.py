"""Bin packing planner that decides which piece lengths share a sequence, using only the length histogram.

Each combination of lengths is repeated as often as the counts allow, so plan size and planning time depend on the
sequence capacity rather than on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from math import comb
from typing import NamedTuple

import numpy as np

_MAX_PARTS = 3


class Pattern(NamedTuple):
    """A group of ``repeats`` sequences that each contain ``lengths[n]`` pieces of length ``n``."""

    lengths: Counter[int]
    repeats: int


def plan_packing(counts: np.ndarray) -> list[Pattern]:
    """Pack ``counts[n]`` pieces of each length ``n >= 1`` into sequences of ``len(counts) - 1`` tokens.

    Each sequence starts with the longest remaining pieces and is completed by up to three pieces that fill it exactly.
    Pieces with no exact fit are deferred and packed by best-fit decreasing at the end.
    """
    sum_index = _SubsetSumIndex(counts)
    capacity = len(counts) - 1
    patterns, deferred_counts = [], {}
    while longest := sum_index.longest(capacity, Counter()):
        if lengths := _fill_exactly(sum_index, capacity):
            patterns.append(Pattern(lengths, sum_index.take_all(lengths)))
        else:
            deferred_counts[longest] = sum_index.take_all(Counter([longest]))
    return patterns + _best_fit(deferred_counts, capacity)


class _SubsetSumIndex:
    """Subset-sum index of the remaining pieces: ``ways[k][s]`` counts the ``k``-tuples of lengths that sum to ``s``.

    Sums are small integers, so each table is indexed directly by the sum.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64)
        self.ways = [
            np.eye(1, len(counts), dtype=np.int64)[0],
            (counts > 0).astype(np.int64),
        ]
        while len(self.ways) <= _MAX_PARTS:
            self.ways.append(np.convolve(self.ways[-1], self.ways[1])[: len(counts)])

    def longest(self, free_space: int, selected: Counter[int]) -> int:
        """Return the largest length up to ``free_space`` that has more pieces remaining than ``selected``, or 0."""
        candidates = np.flatnonzero(self.counts[: free_space + 1])
        return next(
            (
                int(length)
                for length in candidates[::-1]
                if self.counts[length] > selected[length]
            ),
            0,
        )

    def complete(
        self, free_space: int, num_parts: int, selected: Counter[int]
    ) -> Counter[int] | None:
        """Return ``selected`` plus ``num_parts`` pieces that sum to ``free_space``, or None if there is no exact fit.

        The most balanced splits are tried first, to conserve short pieces.
        """
        if not self.ways[num_parts][free_space]:
            return None
        if not num_parts:
            return selected
        min_length = -(-free_space // num_parts)
        is_feasible = (
            self.ways[1][min_length : free_space + 1]
            * self.ways[num_parts - 1][free_space - min_length :: -1]
        )
        for length in map(int, min_length + np.flatnonzero(is_feasible)):
            if self.counts[length] > selected[length]:
                if lengths := self.complete(
                    free_space - length, num_parts - 1, selected + Counter([length])
                ):
                    return lengths
        return None

    def take_all(self, lengths: Counter[int]) -> int:
        """Consume a combination of lengths as many times as possible and return the number of repeats."""
        repeats = min(
            int(self.counts[length]) // copies for length, copies in lengths.items()
        )
        for length, copies in lengths.items():
            self.counts[length] -= copies * repeats
            if not self.counts[length]:
                self._forget(length)
        return repeats

    def _forget(self, length: int) -> None:
        """Remove the tuples containing ``length`` from the index, using inclusion-exclusion."""
        for num_parts in range(_MAX_PARTS, 0, -1):
            for uses in range(1, num_parts + 1):
                shift = uses * length
                self.ways[num_parts][shift:] += (
                    (-1) ** uses
                    * comb(num_parts, uses)
                    * self.ways[num_parts - uses][:-shift]
                )


def _fill_exactly(sum_index: _SubsetSumIndex, capacity: int) -> Counter[int] | None:
    selected, free_space = Counter(), capacity
    while length := sum_index.longest(free_space, selected):
        selected[length] += 1
        free_space -= length
        for num_parts in range(_MAX_PARTS + 1):
            if lengths := sum_index.complete(free_space, num_parts, selected):
                return lengths
    return None


def _best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Run best-fit decreasing on groups of identical sequences, kept sorted by free space."""

    def get_free_space(pattern: Pattern) -> int:
        return capacity - sum(
            length * copies for length, copies in pattern.lengths.items()
        )

    patterns: list[Pattern] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, length, key=get_free_space)
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else Pattern(Counter(), remaining)
            )
            copies = min(get_free_space(best_fit) // length, remaining)
            num_filled = min(best_fit.repeats, remaining // copies)
            insort(
                patterns,
                Pattern(best_fit.lengths + Counter({length: copies}), num_filled),
                key=get_free_space,
            )
            if best_fit.lengths and num_filled < best_fit.repeats:
                insort(
                    patterns,
                    Pattern(best_fit.lengths, best_fit.repeats - num_filled),
                    key=get_free_space,
                )
            remaining -= copies * num_filled
    return patterns
