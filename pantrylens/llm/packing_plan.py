"""Bin packing plans for training sequences, computed from the length histogram alone.

Planning time and plan size depend on the capacity rather than the number of pieces, because each
layout is applied in bulk, as many times as the remaining piece counts allow.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A packing pattern of ``pieces[length]`` pieces per length, repeated ``sequences`` times."""

    pieces: Counter[int]
    sequences: int


class _PieceInventory:
    """Unassigned pieces, indexed to find up to three whose lengths add up to a target."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        present = np.sign(self.counts)
        # For each sum, the number of ordered pairs of available lengths that add up to it.
        self._pair_sums = np.convolve(present, present)

    def take(self, pieces: Counter[int]) -> Layout:
        """Remove ``pieces`` as many times as the counts allow and return the resulting layout."""
        n_sequences = min(
            int(self.counts[length]) // count for length, count in pieces.items()
        )
        for length, count in pieces.items():
            self.counts[length] -= n_sequences * count
            if not self.counts[length]:
                self._pair_sums[length : length + len(self.counts)] -= 2 * np.sign(
                    self.counts
                )
                self._pair_sums[2 * length] -= 1
        return Layout(pieces, n_sequences)

    def fill(self, free_space: int) -> tuple[Counter[int], int]:
        """Greedily select the longest pieces until up to three more fill ``free_space`` exactly.

        Return the selected pieces and any space left unfilled.
        """
        pieces, available = Counter(), self.counts.copy()
        while (fitting_lengths := np.flatnonzero(available[: free_space + 1])).size:
            longest = int(fitting_lengths[-1])
            if pieces and free_space <= 3 * longest:
                for complement in map(
                    Counter, self._complements(free_space, fitting_lengths, available)
                ):
                    if all(
                        available[length] >= count
                        for length, count in complement.items()
                    ):
                        return pieces + complement, 0
            count = min(int(available[longest]), max(1, free_space // longest - 3))
            pieces[longest] += count
            available[longest] -= count
            free_space -= count * longest
        return pieces, free_space

    def _complements(
        self, target: int, lengths: np.ndarray, available: np.ndarray
    ) -> Iterator[tuple]:
        """Yield tuples of up to three lengths that sum to ``target``.

        Even splits come first, to save short pieces for last.
        """

        def iter_pairs(total: int) -> Iterator[tuple[int, int]]:
            shorter = lengths[lengths <= total // 2][::-1]
            return (
                (int(a), total - int(a))
                for a in shorter[available[total - shorter] > 0]
            )

        yield (target,)
        if self._pair_sums[target]:
            yield from iter_pairs(target)
        shortest = lengths[lengths <= target // 3][::-1]
        for first in shortest[self._pair_sums[target - shortest] > 0].tolist():
            yield from ((first, *pair) for pair in iter_pairs(target - first))


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Plan layouts for exactly ``histogram[length]`` pieces of each length from 1 to ``capacity``.

    Sequences that can be filled exactly are selected first, and the remaining pieces are packed
    with best-fit decreasing. In the rare case where this greedy plan needs more sequences than
    best-fit decreasing alone, the latter is used for all pieces.
    """
    inventory = _PieceInventory(histogram, capacity)
    full_layouts = []
    residual = Counter()
    while inventory.counts.any():
        pieces, free_space = inventory.fill(capacity)
        layout = inventory.take(pieces)
        if free_space:
            residual.update(
                {length: count * layout.sequences for length, count in pieces.items()}
            )
        else:
            full_layouts.append(layout)
    plans = full_layouts + best_fit_decreasing(residual, capacity), best_fit_decreasing(
        histogram, capacity
    )
    return min(plans, key=lambda plan: sum(layout.sequences for layout in plan))


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack pieces by descending length, each into the fullest sequence that has room for it."""

    def get_free_space(entry: tuple[int, Layout]) -> int:
        return entry[0]

    bins = [(capacity, Layout(Counter(), sum(histogram.values())))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, (pieces, n_sequences) = bins.pop(
                bisect_left(bins, length, key=get_free_space)
            )
            per_sequence = min(free_space // length, remaining)
            n_updated = min(n_sequences, remaining // per_sequence)
            remaining -= n_updated * per_sequence
            updated_layout = Layout(pieces + Counter({length: per_sequence}), n_updated)
            insort(
                bins,
                (free_space - per_sequence * length, updated_layout),
                key=get_free_space,
            )
            if n_updated < n_sequences:
                insort(
                    bins,
                    (free_space, Layout(pieces, n_sequences - n_updated)),
                    key=get_free_space,
                )
    return [layout for _, layout in bins if layout.pieces]
