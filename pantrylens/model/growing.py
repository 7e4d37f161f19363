"""Train a random forest on a large dataset with one aggregation per tree level.

The algorithm matches Spark ML: each tree uses a Poisson bootstrap sample of all rows, and each node
picks the best of 31 thresholds per feature. Spark ML caches values per row and tree and processes
them one at a time. This implementation caches each row as one byte per feature plus its label,
regenerates bootstrap weights from the seed, and aggregates whole blocks of rows. Only the smaller
child of each split is aggregated; its sibling is derived by subtraction from the parent histogram.
Only the splits and leaf statistics are collected to the driver. When trees share most of their
splits, a task aggregates its rows for many trees at once (see ``row_groups``).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.model.dataset import Target
from pantrylens.model.histograms import (
    BINS,
    Block,
    best_splits,
    bin_sums,
    node_sums,
    add_sibling_histograms,
)
from pantrylens.model.row_groups import GroupedRows, shared_forks
from pantrylens.runtime import cached, scratch_folder

_BLOCK_ROWS = 32_768
# Each tree in an aggregation batch uses one byte of memory per row in the task.
_TREES_AT_ONCE = 200
# Candidate thresholds lie between values that differ by at least about 0.1%.
_STEPS_PER_DOUBLING = 1024
_TASK_SUMS = "tree bigint, task bigint, sums binary"
_TOTALS = "tree bigint, sums binary, splits binary"


@dataclass(frozen=True)
class GrownTrees:
    """Bin edges per feature (``cuts``), splits per level and tree, and leaf ``node_sums``."""

    cuts: list[np.ndarray]
    levels: list[np.ndarray]
    leaf_sums: np.ndarray


def grow_trees(
    rows: DataFrame,
    target: Target,
    num_partitions: int,
    trees: int,
    max_depth: int,
    min_leaf_rows: int,
    seed: int,
    tree_groups: int = 1,
) -> GrownTrees:
    """Train the trees on all ``rows``. Deterministic given the data, partition count and seed."""
    spark = rows.sparkSession
    bin_edges = _compute_bin_edges(rows, target)
    tree_ranges = [range(start, trees, tree_groups) for start in range(tree_groups)]
    levels, totals_df = [], None
    with cached(
        _blocks(rows, target, bin_edges, num_partitions)
    ) as blocks_df, scratch_folder(spark) as temp_dir:
        for width in (2**depth for depth in range(max_depth)):
            aggregate_fn = partial(bin_sums, width=width, features=len(bin_edges))
            split_fn = partial(best_splits, width=width, min_leaf_rows=min_leaf_rows)
            sums_df = _aggregate_per_task(
                blocks_df,
                Block.sample,
                aggregate_fn,
                GroupedRows.bin_sums,
                levels,
                tree_ranges,
                seed,
            )
            _totals(sums_df, trees, totals_df, split_fn).write.parquet(
                f"{temp_dir}/{width}"
            )
            totals_df = spark.read.schema(_TOTALS).parquet(f"{temp_dir}/{width}")
            levels.append(_collect_by_tree(totals_df, "splits", np.int16))
        aggregate_fn = partial(node_sums, width=2**max_depth)
        sums_df = _aggregate_per_task(
            blocks_df,
            Block.all_rows,
            aggregate_fn,
            GroupedRows.node_sums,
            levels,
            tree_ranges,
            seed,
        )
        leaves_df = _totals(sums_df, trees)
        return GrownTrees(
            bin_edges,
            levels,
            _collect_by_tree(leaves_df, "sums", float).reshape(trees, 3, -1),
        )


def _compute_bin_edges(rows: DataFrame, target: Target) -> list[np.ndarray]:
    """Compute edges that divide each feature into up to ``BINS`` roughly equal-frequency bins."""
    columns = (*target.features, target.label)
    value = F.col("value")
    values = F.array(*(F.col(name).cast("double") for name in columns))
    log_bucket = F.rint(F.log2(F.abs(value)) * _STEPS_PER_DOUBLING)
    buckets = (
        rows.select(F.posexplode(values).alias("column", "value"))
        .groupBy("column", (value > 0).alias("is_positive"), log_bucket.alias("step"))
        .agg(
            F.count("*").alias("rows"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .toArrow()
        .to_pandas()
    )
    if not np.isfinite(buckets[["low", "high"]]).all(axis=None):
        raise ValueError("Features and labels must be finite numbers.")
    bin_edges = []
    for feature_idx in range(len(target.features)):
        feature_buckets = buckets[buckets.column == feature_idx].sort_values("low")
        counts, low, high = feature_buckets[["rows", "low", "high"]].to_numpy().T
        edges = (high[:-1] + low[1:]) / 2
        if len(edges) >= BINS:
            edge_numbers = np.arange(1, BINS)
            mid_ranks = (counts.cumsum() - counts / 2)[1:]
            nearest = np.searchsorted(
                mid_ranks, edge_numbers * counts.sum() / BINS, side="right"
            )
            # A very frequent value can produce duplicate edges; shift them to the following values.
            edge_indices = np.maximum.accumulate(nearest - edge_numbers) + edge_numbers
            edges = edges[edge_indices[edge_indices < len(edges)]]
        bin_edges.append(edges)
    return bin_edges


def _blocks(
    rows: DataFrame, target: Target, bin_edges: list[np.ndarray], num_partitions: int
) -> DataFrame:
    """Pack binned rows into one record per ``Block``. Layout depends only on keys and values."""
    columns = (*target.features, target.label)
    block_size = _BLOCK_ROWS

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = [np.empty((len(bin_edges), 0), np.uint8)]
        labels = [np.empty(0)]
        for batch in batches:
            *features, label = (column.to_numpy() for column in batch.columns)
            bins.append(
                np.array(list(map(np.searchsorted, bin_edges, features)), np.uint8)
            )
            labels.append(label.copy())
        bins, labels = np.hstack(bins), np.hstack(labels)
        order = np.lexsort((*bins, labels))
        for block_idx in range(math.ceil(len(order) / block_size)):
            row_indices = order[block_idx * block_size : (block_idx + 1) * block_size]
            block_id = block_idx * num_partitions + TaskContext.get().partitionId()
            record = [
                [block_id],
                [bins[:, row_indices].tobytes()],
                [labels[row_indices].tobytes()],
            ]
            yield pa.record_batch(record, ["number", "bins", "labels"])

    partitioned_df = rows.repartition(num_partitions, *target.key)
    values_df = partitioned_df.select(*(F.col(name).cast("double") for name in columns))
    return values_df.mapInArrow(
        pack_blocks, "number bigint, bins binary, labels binary"
    )


def _aggregate_per_task(
    blocks_df: DataFrame,
    sample_fn: Callable,
    aggregate_fn: Callable,
    grouped_aggregate_fn: Callable,
    levels: list[np.ndarray],
    tree_ranges: list[range],
    seed: int,
) -> DataFrame:
    """Return one row per task and tree, applying ``aggregate_fn`` to the task's block samples.

    ``grouped_aggregate_fn`` computes the same sums from ``GroupedRows`` and is used when faster.
    """
    forks = shared_forks(levels)
    tree_count = sum(map(len, tree_ranges))
    batch_size = _TREES_AT_ONCE

    def compute_tree_sums(blocks: list[Block], trees: range) -> Iterator[np.ndarray]:
        grouped = None if forks is None else GroupedRows(blocks, seed, levels, forks)
        if grouped and grouped.saves_time(tree_count):
            for tree_batch in batched(trees, batch_size):
                yield from grouped_aggregate_fn(grouped, tree_batch)
        else:
            for tree in trees:
                splits = [level[tree] for level in levels]
                yield aggregate_fn(
                    sample_fn(block, seed, tree, splits) for block in blocks
                )

    def aggregate_partition(
        trees: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = [Block(**record) for batch in batches for record in batch.to_pylist()]
        for tree, sums in (
            zip(trees, compute_tree_sums(blocks, trees), strict=True) if blocks else ()
        ):
            record = [[tree], [blocks[0].number], [sums.tobytes()]]
            yield pa.record_batch(record, ["tree", "task", "sums"])

    dfs = (
        blocks_df.mapInArrow(partial(aggregate_partition, trees), _TASK_SUMS)
        for trees in tree_ranges
    )
    return reduce(DataFrame.union, dfs)


def _totals(
    sums_df: DataFrame,
    trees: int,
    parents: DataFrame | None = None,
    split_fn: Callable | None = None,
) -> DataFrame:
    """Merge each tree's partial sums across tasks and optionally select splits with ``split_fn``.

    If ``parents`` is given, sibling histograms are derived by subtraction. Summing in task order
    keeps floating-point rounding deterministic.
    """
    has_parents = parents is not None
    if has_parents:
        sums_df = sums_df.unionByName(
            parents.select("tree", F.lit(-1).alias("task"), "sums")
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record.as_py() for batch in batches for record in batch.to_struct_array()
        )
        for tree, tree_records in groupby(records, itemgetter("tree")):
            first = np.frombuffer(next(tree_records)["sums"])
            rest = sum(np.frombuffer(record["sums"]) for record in tree_records)
            total = add_sibling_histograms(rest, first) if has_parents else first + rest
            splits = split_fn(total).astype(np.int16).tobytes() if split_fn else b""
            yield pa.record_batch(
                [[tree], [total.tobytes()], [splits]], ["tree", "sums", "splits"]
            )

    cores = sums_df.sparkSession.sparkContext.defaultParallelism
    sorted_df = sums_df.repartition(min(trees, cores), "tree").sortWithinPartitions(
        "tree", "task"
    )
    return sorted_df.mapInArrow(merge_partial_sums, _TOTALS)


def _collect_by_tree(totals_df: DataFrame, name: str, kind: type) -> np.ndarray:
    records = sorted(totals_df.select("tree", name).collect())
    return np.stack([np.frombuffer(buffer, kind) for _, buffer in records])
