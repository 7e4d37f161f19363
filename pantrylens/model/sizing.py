"""Size forest training jobs to fit the cluster's resources.

Spark's random forest has two main memory costs: each task builds a histogram for every active tree
node, regardless of its row count, and each row is cached with a few integers per tree.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

from pantrylens.runtime import heap_per_core_mb

_MIN_ROWS_PER_TASK = 4_000
_MAX_ROWS_PER_TASK = 200_000
# A row's sample count, plus its node ID at each of the three levels Spark keeps cached.
_CACHED_BYTES_PER_ROW_AND_TREE = 16
# Fixed overhead regardless of row count: the trees being built and their in-flight copies.
_BASE_MB_PER_TREE = 2
_HEAP_SHARE_FOR_CACHE = 0.5
_HEAP_SHARE_FOR_HISTOGRAMS = 0.2
# Block training tasks send sums for every possible node, which suits many rows and shallow trees.
_MIN_ROWS_PER_BLOCK_TASK = 50_000
_MAX_ROWS_PER_BLOCK_TASK = 1_000_000
_MIN_BLOCK_TASKS = 12
MAX_DEPTH_IN_BLOCKS = 10
# Enough concurrency to keep cores busy while one fit finishes a level or assembles its model.
_BLOCK_FITS_AT_ONCE = 3
# Approximate cost of starting a task and of reading a row, in visits (one row through one tree).
_VISITS_PER_TASK_START = 15_000_000
_VISITS_PER_READ = 10


def should_use_block_training(rows: int, max_depth: int) -> bool:
    """Return whether to train with ``grow_trees`` instead of Spark ML's regressor."""
    return rows > _MIN_ROWS_PER_BLOCK_TASK and max_depth <= MAX_DEPTH_IN_BLOCKS


def block_task_count(rows: int) -> int:
    """Return the partition count for ``grow_trees``. Like ``task_count``, it ignores cluster size."""
    base_tasks = min(_MIN_BLOCK_TASKS, math.ceil(rows / _MIN_ROWS_PER_BLOCK_TASK))
    return max(base_tasks, math.ceil(rows / _MAX_ROWS_PER_BLOCK_TASK))


def tree_group_count(rows: int, trees: int, cores: int) -> int:
    """Return how many tasks to split each partition's trees across to minimize time per level.

    Grouping does not affect a tree's sums, so this number can safely depend on the cluster.
    """
    num_partitions = block_task_count(rows)

    def estimate_duration(num_groups: int) -> float:
        waves = math.ceil(num_partitions * num_groups / cores)
        visits = (
            rows / num_partitions * (_VISITS_PER_READ + math.ceil(trees / num_groups))
        )
        return waves * (_VISITS_PER_TASK_START + visits)

    return min(range(1, trees + 1), key=estimate_duration)


def task_count(rows: int, min_tasks: int) -> int:
    """Return the training partition count: ``min_tasks``, adjusted for small or large datasets.

    The partition count affects the bootstrap samples, so it must not depend on the cluster.
    """
    base_tasks = min(min_tasks, math.ceil(rows / _MIN_ROWS_PER_TASK))
    return max(base_tasks, math.ceil(rows / _MAX_ROWS_PER_TASK))


@dataclass(frozen=True)
class FitBudget:
    """Settings that trade memory for speed without affecting the fitted forest."""

    histogram_mb: int
    cache_node_ids: bool
    fits_at_once: int


def estimate_fit_budget(spark: SparkSession, rows: int, trees: int) -> FitBudget:
    """Estimate this cluster's memory budget for fitting ``trees`` trees to ``rows`` rows."""
    per_core_mb = heap_per_core_mb(spark)
    available_mb = (
        per_core_mb * spark.sparkContext.defaultParallelism * _HEAP_SHARE_FOR_CACHE
    )
    required_mb = trees * (
        _BASE_MB_PER_TREE + rows * _CACHED_BYTES_PER_ROW_AND_TREE / 2**20
    )
    return FitBudget(
        histogram_mb=min(max(int(per_core_mb * _HEAP_SHARE_FOR_HISTOGRAMS), 1), 256),
        cache_node_ids=required_mb <= available_mb,
        fits_at_once=max(int(available_mb / required_mb), 1),
    )


def fits_at_once(spark: SparkSession, rows: int, trees: int, max_depth: int) -> int:
    """Return how many fits to run concurrently. Block training needs no per-tree cache."""
    if should_use_block_training(rows, max_depth):
        return _BLOCK_FITS_AT_ONCE
    return estimate_fit_budget(spark, rows, trees).fits_at_once
