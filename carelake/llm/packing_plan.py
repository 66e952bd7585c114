"""Bin packing of chunks into fixed-capacity sequences, using only a histogram of chunk lengths.

Runtime and plan size depend on the capacity and barely on the number of chunks, because each combination is found
once and then repeated as many times as the remaining counts allow.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """A combination of chunk lengths and the number of sequences that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return packing patterns that use every chunk exactly once.

    Each sequence starts with the longest remaining chunk and is completed by up to three chunks that fill the gap
    exactly. If there is no exact fit, the closest combination is reserved with it, so that no other sequence takes
    the short chunks that fit there. These residuals are repacked with best-fit decreasing, unless that would need
    more sequences.
    """
    index = _SubsetSumIndex(length_counts, capacity)
    exact_fits, partial_fits = [], []
    while longest := index.longest(capacity):
        lengths = [index.take(longest)]
        while (gap := capacity - sum(lengths)) and (longest := index.longest(gap)):
            best_sum = index.largest_sum(gap)
            needs_more_chunks = (
                best_sum < gap
                and gap > (_MAX_COMPLEMENT_PIECES - 1) * longest + index.shortest()
            )
            lengths += (
                [index.take(longest)] if needs_more_chunks else index.take_sum(best_sum)
            )
        (partial_fits if gap else exact_fits).append(
            PackingPattern(tuple(lengths), 1 + index.take_again(lengths))
        )

    residuals: Counter[int] = Counter()
    for lengths, n_sequences in partial_fits:
        for length in lengths:
            residuals[length] += n_sequences
    return exact_fits + min(
        best_fit_decreasing(residuals, capacity),
        partial_fits,
        key=lambda plan: sum(count for _, count in plan),
    )


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each chunk, longest first, to the fullest sequence that has room. Identical sequences are batched."""
    patterns_by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    patterns_by_gap[capacity].append(PackingPattern((), sum(length_counts.values())))
    for length in sorted(length_counts, reverse=True):
        remaining = length_counts[length]
        while remaining:
            gap = next(
                gap for gap in range(length, capacity + 1) if patterns_by_gap.get(gap)
            )
            lengths, n_sequences = patterns_by_gap[gap].pop()
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            patterns_by_gap[gap - per_sequence * length].append(
                PackingPattern(lengths + (length,) * per_sequence, n_filled)
            )
            if n_filled < n_sequences:
                patterns_by_gap[gap].append(
                    PackingPattern(lengths, n_sequences - n_filled)
                )
            remaining -= per_sequence * n_filled
    return [
        pattern
        for patterns in patterns_by_gap.values()
        for pattern in patterns
        if pattern.lengths
    ]


class _SubsetSumIndex:
    """Tracks the available chunks and the number of ways to reach each sum with one, two or three of them."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int) -> None:
        self._stock = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in length_counts.items():
            self._change(length, count)

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self._stock[: limit + 1]).max(initial=0))

    def shortest(self) -> int:
        return int(np.flatnonzero(self._stock)[0])

    def largest_sum(self, limit: int) -> int:
        return int(np.flatnonzero(self._ways[:, : limit + 1].any(axis=0))[-1])

    def take(self, length: int) -> int:
        self._change(length, -1)
        return length

    def take_sum(self, target: int) -> list[int]:
        """Remove the fewest chunks that sum to ``target`` and return their lengths.

        Chunks of similar length are preferred, which saves the shortest ones for small gaps.
        """
        lengths = []
        for n_chunks in range(int(np.argmax(self._ways[:, target] > 0)), 0, -1):
            candidates = np.flatnonzero(
                (self._stock[: target + 1] > 0)
                & (self._ways[n_chunks - 1, target::-1] > 0)
            )
            for length in candidates[
                np.argsort(np.abs(n_chunks * candidates - target), kind="stable")
            ].tolist():
                self._change(length, -1)
                if self._ways[n_chunks - 1, target - length]:
                    break
                self._change(length, 1)
            lengths.append(length)
            target -= length
        return lengths

    def take_again(self, lengths: list[int]) -> int:
        """Remove a combination as many times as the available chunks allow and return the number of repeats."""
        required_counts = Counter(lengths)
        n_repeats = int(
            min(
                self._stock[length] // count
                for length, count in required_counts.items()
            )
        )
        for length, count in required_counts.items():
            self._change(length, -n_repeats * count)
        return n_repeats

    def _change(self, length: int, delta: int) -> None:
        """Adjust the count for a length. At most three chunks per length are indexed, since no sum needs more."""
        before, after = (
            min(count, _MAX_COMPLEMENT_PIECES)
            for count in (self._stock[length], self._stock[length] + delta)
        )
        self._stock[length] += delta
        for _ in range(before, after):
            for n_chunks in range(_MAX_COMPLEMENT_PIECES, 0, -1):
                self._ways[n_chunks, length:] += self._ways[n_chunks - 1, :-length]
        for _ in range(after, before):
            for n_chunks in range(1, _MAX_COMPLEMENT_PIECES + 1):
                self._ways[n_chunks, length:] -= self._ways[n_chunks - 1, :-length]
