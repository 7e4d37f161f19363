"""Vectorized batch scoring for random forests.

Predictions match Spark ML's ``transform``, which traverses every tree one row at a time.
When the trees share most splits, they are traversed once per group of rows with identical paths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from pantrylens.model.histograms import reached_nodes
from pantrylens.model.row_groups import group_rows, shared_forks

_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
# Each tree needs about 60 array operations, whose overhead dominates on a single Arrow batch.
_BATCHES_AT_ONCE = 12
# Limit the chunk size so a tree traversal fits in the CPU cache.
_PART_ROWS = 30_000


def batch_prediction(
    forest: RandomForestRegressionModel, features: Sequence[str]
) -> Column:
    """Predict each row from the given feature columns as its mean leaf value across all trees."""
    split_ids: dict[tuple[int, float], int] = {}
    tree_strings = forest.toDebugString.split("  Tree ")[1:]
    trees = [
        _parse_tree(tree_string, forest.getMaxDepth(), split_ids)
        for tree_string in tree_strings
    ]
    splits_by_level = zip(*(levels for levels, _ in trees), strict=True)
    forest_splits = shared_forks([np.stack(splits) for splits in splits_by_level])

    def iter_split_masks(values: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        for chunk in np.split(
            values, range(_PART_ROWS, values.shape[1], _PART_ROWS), axis=1
        ):
            right_masks = [
                ~(chunk[feature] <= threshold) for feature, threshold in split_ids
            ]
            yield np.packbits(
                [np.zeros(chunk.shape[1], bool), *right_masks], axis=1
            ), chunk.shape[1]

    def predict(values: np.ndarray) -> np.ndarray:
        totals = []
        for moved_by_split, count in iter_split_masks(values):
            totals.append(np.zeros(count))
            for levels, leaves in trees:
                totals[-1] += leaves.take(
                    reached_nodes(moved_by_split, levels, count), mode="wrap"
                )
        return np.concatenate(totals) / len(trees)

    @F.arrow_udf("double")
    def mean_leaf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch_group in batched(batches, _BATCHES_AT_ONCE):
            columns = zip(*batch_group, strict=True)
            values = np.array(
                [pa.chunked_array(column).to_numpy() for column in columns]
            )
            if forest_splits is None:
                yield pa.array(predict(values))
            else:
                group_ids, representatives = group_rows(
                    iter_split_masks(values), forest_splits
                )
                yield pa.array(predict(values.take(representatives, axis=1))[group_ids])

    return mean_leaf(*(F.col(name).cast("double") for name in features))


def _parse_tree(
    tree_string: str, max_depth: int, split_ids: dict[tuple[int, float], int]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Parse a tree's debug string into its split IDs per level and its leaf values.

    New splits are added to ``split_ids`` in place. ID 0 means no split.
    """
    levels = [np.zeros(2**depth, np.int32) for depth in range(max_depth)]
    leaves, stack = np.zeros(2**max_depth), [(0, 0)]
    for feature, threshold, value in _NODE.findall(tree_string):
        depth, node = stack.pop()
        if value:
            leaves[node] = float(value)
        else:
            levels[depth][node] = split_ids.setdefault(
                (int(feature), float(threshold)), len(split_ids) + 1
            )
            stack += [(depth + 1, node + 2**depth), (depth + 1, node)]
    return levels, leaves
