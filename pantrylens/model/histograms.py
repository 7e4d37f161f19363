"""Histogram aggregation and split selection for level-wise random forest training.

A tree is a list with one array of splits per level. In a level of ``width`` nodes, splitting node
``n`` moves the rows of its smaller child to ``n + width``; the larger child keeps index ``n``.
A split is encoded as ``2 * (feature * BINS + bin)``, plus 1 if the moved rows are above that bin.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
# Sentinel split for leaves: no row is above the last bin, so no rows move.
NO_SPLIT = 2 * (BINS - 1) + 1

# Gains below this fraction of the squared mean label are floating-point noise.
_ROUNDING = 1e-14
# Lookup table of Poisson(1) bootstrap weights, indexed by 16 random bits.
_COPIES = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_LEAST_DRAW_IN_SAMPLE = int(np.searchsorted(_COPIES, 1))
# Rows with similar labels reach few nodes per level, so traversal drops empty nodes at these widths.
_THINNED_WIDTHS = (16, 64)


class BootstrapSample(NamedTuple):
    """Node indices, bootstrap weights, labels and feature bins of the rows sampled for a tree."""

    nodes: np.ndarray
    copies: np.ndarray
    labels: np.ndarray
    bin_pairs: np.ndarray


class Block:
    """A batch of binned rows sized for the CPU cache. ``number`` seeds its bootstrap sampling."""

    def __init__(self, number: int, bins: bytes, labels: bytes) -> None:
        self.number = number
        self.labels = np.frombuffer(labels)
        self.columns = columns = np.frombuffer(bins, np.uint8).reshape(
            -1, len(self.labels)
        )
        above = np.packbits(
            columns[:, None] > np.arange(BINS, dtype=np.uint8)[:, None], axis=2
        )
        self.moved_by_split = np.stack([~above, above], axis=2).reshape(
            -1, above.shape[2]
        )
        pairs = columns[::2].astype(np.uint16) * BINS
        pairs[: len(columns) // 2] += columns[1::2]
        # Pack each row's label and bins into a word-aligned record so one copy fetches both.
        self._pair_count = len(pairs)
        self._records = np.zeros(
            (len(self.labels), 1 + math.ceil(len(pairs) / 4)), np.uint64
        )
        labels_view, pairs_view = self._fields(self._records)
        labels_view[:], pairs_view[:] = self.labels, pairs

    def sample(
        self, seed: int, tree: int, levels: Sequence[np.ndarray]
    ) -> BootstrapSample:
        """Return the in-bag rows moved by the last level, or all of them if ``levels`` is empty."""
        nodes, draws = self._nodes_and_draws(seed, tree, levels)
        mask = draws >= _LEAST_DRAW_IN_SAMPLE
        if levels:
            mask &= nodes >= len(levels[-1])
        row_indices = np.flatnonzero(mask)
        return BootstrapSample(
            nodes.take(row_indices, mode="wrap"),
            _COPIES.take(draws.take(row_indices, mode="wrap"), mode="wrap").astype(
                float
            ),
            *self._fields(self._records.take(row_indices, axis=0, mode="wrap")),
        )

    def all_rows(
        self, seed: int, tree: int, levels: Sequence[np.ndarray]
    ) -> BootstrapSample:
        """Return all rows in block order. Out-of-bag rows have a bootstrap weight of 0."""
        nodes, draws = self._nodes_and_draws(seed, tree, levels)
        weights = _COPIES.take(draws, mode="wrap").astype(float)
        return BootstrapSample(
            nodes, weights, self.labels, self._fields(self._records)[1]
        )

    def copies(self, seed: int, tree: int, rows: np.ndarray) -> np.ndarray:
        """Return the tree's bootstrap weights for the given row indices."""
        return _COPIES.take(
            self._draws(seed, tree).take(rows, mode="wrap"), mode="wrap"
        )

    def _nodes_and_draws(
        self, seed: int, tree: int, levels: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's node after ``levels`` and its random draw (constant across levels)."""
        return reached_nodes(
            self.moved_by_split, levels, len(self.labels)
        ), self._draws(seed, tree)

    def _draws(self, seed: int, tree: int) -> np.ndarray:
        count = len(self.labels)
        rng = np.random.PCG64([seed % 2**64, tree, self.number])
        return rng.random_raw(math.ceil(count / 4)).view(np.uint16)[:count]

    def _fields(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return records.view(float)[:, -1], records.view(np.uint16).T[: self._pair_count]


def reached_nodes(
    moved_by_split: np.ndarray, levels: Sequence[np.ndarray], count: int
) -> np.ndarray:
    """Return the node reached by each of ``count`` rows. Row sets are represented as bitmaps."""
    nodes = np.zeros(count, np.min_scalar_type(2 ** len(levels) - 1))
    bitmaps = np.empty((2 ** len(levels), moved_by_split.shape[1]), np.uint8)
    bitmaps[0] = 255
    active = np.zeros(1, np.intp)
    for splits in levels:
        width = len(splits)
        if width in _THINNED_WIDTHS:
            non_empty = np.flatnonzero(bitmaps[: len(active)].max(axis=1, initial=0))
            bitmaps[: len(non_empty)], active = bitmaps[non_empty], active[non_empty]
        retained = bitmaps[: len(active)]
        moved = bitmaps[len(active) : 2 * len(active)]
        moved_by_split.take(splits[active], axis=0, out=moved, mode="clip")
        active = np.concatenate([active, active + width])
        moved &= retained
        retained ^= moved
        nodes += np.unpackbits(
            np.bitwise_or.reduce(moved), count=count
        ) * nodes.dtype.type(width)
    return nodes


def bin_sums(
    samples: Iterable[BootstrapSample], width: int, features: int
) -> np.ndarray:
    """Sum counts and labels by node, feature and bin for the new nodes in a level of ``width``."""
    first_node = width // 2
    # A single complex addition updates the count (real) and label sum (imaginary) for two features.
    sums = np.zeros((math.ceil(features / 2), width - first_node, BINS, BINS), complex)
    for nodes, weights, labels, bin_pairs in samples:
        offsets = (nodes - first_node).astype(np.uint32) * BINS**2
        updates = weights.astype(complex)
        np.multiply(weights, labels, out=updates.imag)
        for pair_sums, bins in zip(sums, bin_pairs, strict=True):
            np.add.at(pair_sums.reshape(-1), (offsets + bins).astype(np.intp), updates)
    by_feature = [pair_sums.sum(axis=axis) for pair_sums in sums for axis in (2, 1)]
    return np.stack(by_feature[:features], axis=1).view(float)


def node_sums(samples: Iterable[BootstrapSample], width: int) -> np.ndarray:
    """Return the weighted count, label sum and sum of squared labels for each node."""
    sums = np.zeros((3, width))
    for nodes, weights, labels, _ in samples:
        indices = nodes.astype(np.intp)
        weighted_labels = weights * labels
        block_sums = np.zeros_like(sums)
        for power_sums, powers in zip(
            block_sums,
            (weights, weighted_labels, weighted_labels * labels),
            strict=True,
        ):
            np.add.at(power_sums, indices, powers)
        sums += block_sums
    return sums


def add_sibling_histograms(children: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Return ``bin_sums`` for a full level, deriving each sibling as parent minus smaller child."""
    siblings = (parents - children).view(complex)
    siblings[siblings.real == 0] = 0
    return np.concatenate([siblings.view(float), children])


def best_splits(sums: np.ndarray, width: int, min_leaf_rows: int) -> np.ndarray:
    """Select each node's split by maximum variance reduction, given ``bin_sums`` over all rows."""
    left = sums.view(complex).reshape(width, -1, BINS).cumsum(axis=2)
    total = left[:, :, -1:]
    right = total - left
    left_mean, right_mean, mean = (
        stats.imag / np.maximum(stats.real, 1) for stats in (left, right, total)
    )
    gains = (
        left.real
        * right.real
        * ((right_mean - left_mean) / np.maximum(total.real, 1)) ** 2
    )
    gains[
        (np.minimum(left.real, right.real) < min_leaf_rows)
        | (gains < _ROUNDING * mean**2)
    ] = 0
    best_idx = gains.reshape(width, -1).argmax(axis=1)
    is_right_smaller = (right.real <= left.real).reshape(width, -1)[
        np.arange(width), best_idx
    ]
    return np.where(gains.any(axis=(1, 2)), 2 * best_idx + is_right_smaller, NO_SPLIT)
