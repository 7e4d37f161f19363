"""Aggregate forest statistics over groups of rows that follow the same path in every tree.

Trees become more similar as the training set grows, so these groups are few and large. Each group
is routed using one representative row, then aggregated for all trees at once with matrix
multiplication. Every row still contributes to every tree, weighted by its bootstrap sample count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from pantrylens.model.histograms import BINS, Block, reached_nodes

# Pickle by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The distinct splits at each level, each paired with the distinct nodes where any tree applies it.
ForestSplits = list[list[tuple[int, np.ndarray]]]

# Grouping is only worthwhile when the average node is shared by more than this many trees.
_TREES_PER_NODE = 3
# Limits memory use: each distinct node in a level needs one bit per row in the block.
_MAX_NODES = 10_000
# Approximate cost of sorting a row and of setting up a group, in visits (one row through one tree).
_VISITS_PER_ROW = 40
_VISITS_PER_GROUP = 40_000
# These row and bit limits keep matrix products exact in doubles, and so reproducible across machines.
_PART_ROWS = 2**15
_HALF_BITS = 32
_CACHED_ROWS = 128
_CACHE_LINE_BYTES = 64


def shared_forks(levels: Sequence[np.ndarray]) -> ForestSplits | None:
    """Deduplicate each level's splits across trees, or return None if too few are shared."""
    forest_splits, nodes = [], 0
    for splits in levels:
        distinct, inverse = np.unique(
            splits.astype(np.int64) << 32 | nodes, return_inverse=True
        )
        if len(distinct) >= min(splits.size / _TREES_PER_NODE, _MAX_NODES):
            return None
        forest_splits.append(
            [
                (split, distinct[run] % 2**32)
                for split, run in _run_slices(distinct >> 32)
            ]
        )
        inverse = inverse.reshape(splits.shape)
        nodes = np.hstack([inverse, inverse + len(distinct)])
    return forest_splits


def group_rows(
    chunks: Iterable[tuple[np.ndarray, int]], forest_splits: ForestSplits
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's group ID and the index of a representative row for each group.

    Each chunk is a ``(moved_by_split, row count)`` pair. When a split separates two rows, it moves
    only one of them, so rows moved by the same splits across all trees reach the same node in
    every tree.
    """
    signatures = [
        _encode_split_bits(moved_by_split, count, forest_splits)
        for moved_by_split, count in chunks
    ]
    encoded = pa.concat_arrays(signatures).dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    representatives = np.empty(len(encoded.dictionary), np.intp)
    representatives[group_ids] = np.arange(len(group_ids))
    return group_ids, representatives


class GroupedRows:
    """The rows of a task's blocks, grouped by the node they reach below ``levels`` in each tree."""

    def __init__(
        self,
        blocks: Sequence[Block],
        seed: int,
        levels: Sequence[np.ndarray],
        forest_splits: ForestSplits,
    ) -> None:
        self._blocks = blocks
        self._seed = seed
        self._levels = levels
        self._columns = np.hstack([block.columns for block in blocks])
        self._labels = np.hstack([block.labels for block in blocks])
        chunks = ((block.moved_by_split, len(block.labels)) for block in blocks)
        self._groups, self._chosen = group_rows(chunks, forest_splits)

    def saves_time(self, trees: int) -> bool:
        """Estimate whether aggregating by group is faster than by tree for this many trees."""
        visits_saved = len(self._labels) * (trees - _VISITS_PER_ROW)
        return visits_saved > len(self._chosen) * _VISITS_PER_GROUP

    def bin_sums(self, trees: Sequence[int]) -> np.ndarray:
        """Compute the equivalent of ``histograms.bin_sums`` over each given tree's samples."""
        num_nodes = 2 ** len(self._levels)
        num_features = len(self._columns)
        first_node = num_nodes // 2
        sums = np.zeros(
            (len(trees), num_nodes - first_node, num_features * BINS), complex
        )
        for rows, sample_counts, tree_indices, nodes in self._parts(trees, first_node):
            stats = np.column_stack(
                [np.ones(len(rows)), *_split_high_low(self._labels[rows])]
            )
            bin_indices, products = [], []
            for feature, bins in enumerate(self._columns.take(rows, axis=1)):
                order = bins.argsort(kind="stable")
                sorted_stats = stats.take(order, axis=0)
                for bin_id, run in _run_slices(bins[order]):
                    bin_indices.append(feature * BINS + bin_id)
                    products.append(
                        _chunked_matmul(sorted_stats[run].T, sample_counts, order[run])
                    )
            counts, high, low = np.array(products).swapaxes(0, 1)
            sums[tree_indices, nodes, np.array(bin_indices)[:, None]] += counts + 1j * (
                high + low
            )
        return sums.reshape(len(trees), -1, num_features, BINS).view(float)

    def node_sums(self, trees: Sequence[int]) -> np.ndarray:
        """Compute the equivalent of ``histograms.node_sums`` over all rows for each given tree."""
        sums = np.zeros((len(trees), 3, 2 ** len(self._levels)))
        for rows, sample_counts, tree_indices, nodes in self._parts(trees, 0):
            powers = np.vstack(
                [_split_high_low(self._labels[rows] ** power) for power in range(3)]
            )
            products = _chunked_matmul(powers, sample_counts, np.arange(len(rows)))
            sums[tree_indices, :, nodes] += (products[::2] + products[1::2]).T
        return sums

    def _parts(
        self, trees: Sequence[int], first_node: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each group in chunks, for the trees where its node index is at least ``first_node``.

        Each chunk holds its row indices, their sample counts per tree, the indices of those trees
        in ``trees``, and the node reached in each tree as an offset from ``first_node``.
        """
        representatives = self._chosen
        representative_block = Block(
            0,
            self._columns[:, representatives].tobytes(),
            self._labels[representatives].tobytes(),
        )
        tree_splits = ([level[tree] for level in self._levels] for tree in trees)
        nodes = np.column_stack(
            [
                reached_nodes(
                    representative_block.moved_by_split, splits, len(representatives)
                )
                for splits in tree_splits
            ]
        )
        row_mask = (nodes >= first_node).any(axis=1)[self._groups]
        rows = np.flatnonzero(row_mask)
        sample_counts = self._copies(trees, row_mask)
        group_ids = self._groups[rows].astype(np.min_scalar_type(len(representatives)))
        order = group_ids.argsort(kind="stable")
        for group_id, run in _run_slices(group_ids[order]):
            tree_indices = np.flatnonzero(nodes[group_id] >= first_node)
            members = order[run]
            for chunk in np.split(members, range(_PART_ROWS, len(members), _PART_ROWS)):
                chunk_counts = sample_counts.take(chunk, axis=0)
                if len(tree_indices) < len(trees):
                    chunk_counts = chunk_counts.take(tree_indices, axis=1)
                yield rows[chunk], chunk_counts, tree_indices, nodes[
                    group_id, tree_indices
                ] - first_node

    def _copies(self, trees: Sequence[int], row_mask: np.ndarray) -> np.ndarray:
        """Return the bootstrap sample counts of the selected rows, indexed by row and tree."""
        sample_counts = np.empty((np.count_nonzero(row_mask), len(trees)), np.uint8)
        offset = 0
        block_ends = np.cumsum([len(block.labels) for block in self._blocks])
        for block, block_mask in zip(
            self._blocks, np.split(row_mask, block_ends[:-1]), strict=True
        ):
            rows = np.flatnonzero(block_mask)
            if len(rows):
                # Pad each array row, since power-of-two strides cause CPU cache conflict misses.
                counts_by_tree = np.empty(
                    (len(trees), len(rows) + _CACHE_LINE_BYTES), np.uint8
                )
                for tree_counts, tree in zip(counts_by_tree, trees, strict=True):
                    tree_counts[: len(rows)] = block.copies(self._seed, tree, rows)
                sample_counts[offset : offset + len(rows)] = counts_by_tree.T[
                    : len(rows)
                ]
                offset += len(rows)
        return sample_counts


def _encode_split_bits(
    moved_by_split: np.ndarray, count: int, forest_splits: ForestSplits
) -> pa.Array:
    """Encode each row as one bit per split, set if that split moved the row in any tree."""
    num_bytes = moved_by_split.shape[1]
    node_masks = np.full((1, num_bytes), 255, np.uint8)
    moved_masks = {}
    for level in forest_splits:
        left_masks, right_masks = [], []
        for split, nodes in level:
            parent_masks = node_masks.take(nodes, axis=0)
            split_mask = moved_by_split[split]
            moved_masks[split] = moved_masks.get(split, 0) | (
                np.bitwise_or.reduce(parent_masks) & split_mask
            )
            if level is not forest_splits[-1]:
                left_masks.append(parent_masks & ~split_mask)
                right_masks.append(parent_masks & split_mask)
        node_masks = np.concatenate([node_masks[:0], *left_masks, *right_masks])
    signatures = np.zeros((len(moved_masks) // 8 + 1, count), np.uint8)
    for bit_index, mask in enumerate(moved_masks.values()):
        signatures[bit_index // 8] += np.unpackbits(mask, count=count) * np.uint8(
            2 ** (bit_index % 8)
        )
    row_buffer = pa.py_buffer(np.ascontiguousarray(signatures.T))
    return pa.Array.from_buffers(pa.binary(len(signatures)), count, [None, row_buffer])


def _run_slices(sorted_values: np.ndarray) -> list[tuple[int, slice]]:
    """Return a ``(value, slice)`` pair for each run of equal values in a sorted array."""
    edges = [
        0,
        *(np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1).tolist(),
        len(sorted_values),
    ]
    return [
        (int(sorted_values[start]), slice(start, end))
        for start, end in pairwise(edges)
        if end
    ]


def _chunked_matmul(
    stats: np.ndarray, sample_counts: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute ``stats @ sample_counts[rows]`` in chunks that fit in the CPU cache."""
    total = stats[:, :_CACHED_ROWS] @ sample_counts.take(
        rows[:_CACHED_ROWS], axis=0
    ).astype(float)
    for start in range(_CACHED_ROWS, len(rows), _CACHED_ROWS):
        chunk = slice(start, start + _CACHED_ROWS)
        total += stats[:, chunk] @ sample_counts.take(rows[chunk], axis=0).astype(float)
    return total


def _split_high_low(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split values into high- and low-order parts, each quantized to a shared fixed-point scale."""

    def quantize(array: np.ndarray, bits: int) -> np.ndarray:
        return np.ldexp(
            np.rint(np.ldexp(array, bits - max_exponent)), max_exponent - bits
        )

    _, max_exponent = np.frexp(np.abs(values).max())
    high = quantize(values, _HALF_BITS)
    return high, quantize(values - high, 2 * _HALF_BITS)
