"""Connected-component labelling of grid cells, in a fixed number of passes for any region shape.

The grid is partitioned into square blocks, and each task labels the regions of one block. A region
can only extend into another block through a boundary cell, so each later pass processes only
boundary cells, in much larger blocks, until one block covers the grid. Task size is bounded by the
geometry rather than the data: at most ``4 * BLOCK_GROWTH_FACTOR`` lines of cells across a block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.runtime import checkpoint

INITIAL_BLOCK_SIZE = 128
BLOCK_GROWTH_FACTOR = 64


def label_regions(
    cells: DataFrame,
    extent: int,
    block_size: int = INITIAL_BLOCK_SIZE,
    growth_factor: int = BLOCK_GROWTH_FACTOR,
) -> DataFrame:
    """Add ``region``, a unique ID for each connected component of edge-adjacent cells.

    ``cells`` must hold distinct ``cell_row`` and ``cell_col`` pairs in ``[-extent, extent]``.
    """
    # Cell IDs are row-major, with a padding column so that adjacency does not wrap between rows.
    stride = 2 * extent + 2
    cell_id = (F.col("cell_row") + extent) * stride + F.col("cell_col") + extent
    row = F.expr(f"cell div {stride}")
    column = F.col("cell") % stride

    def merge_in_blocks(df: DataFrame, size: int) -> DataFrame:
        blocks_df = df.withColumns(
            {"up": F.floor(row / size), "across": F.floor(column / size)}
        )
        return blocks_df.groupBy("up", "across").applyInArrow(
            _make_block_merger(stride), "cell bigint, was bigint, region bigint"
        )

    initial_df = cells.select(cell_id.alias("cell"), cell_id.alias("region"))
    labels_df = merge_in_blocks(initial_df, block_size).drop("was")
    while block_size < stride:
        labels_df = checkpoint(labels_df)
        boundary_df = labels_df.filter(
            _is_on_block_boundary(row, block_size)
            | _is_on_block_boundary(column, block_size)
        )
        block_size *= growth_factor
        label_mapping_df = (
            merge_in_blocks(boundary_df, block_size)
            .filter(F.col("was") != F.col("region"))
            .select(F.col("was").alias("region"), F.col("region").alias("merged"))
            .distinct()
        )
        labels_df = labels_df.join(label_mapping_df, "region", "left").select(
            "cell", F.coalesce("merged", "region").alias("region")
        )
    return labels_df.select(
        (row - extent).alias("cell_row"), (column - extent).alias("cell_col"), "region"
    )


def _is_on_block_boundary(coordinate: Column, block_size: int) -> Column:
    return (coordinate % block_size).isin(0, block_size - 1)


def _make_block_merger(stride: int) -> Callable[[pa.Table], pa.Table]:
    """Build an ``applyInArrow`` function that merges a block's adjacent regions with union-find."""

    def merge(block: pa.Table) -> pa.Table:
        block = block.sort_by("cell")
        cell_ids = block["cell"].to_numpy()
        region_ids = block["region"].to_numpy()
        labels, nodes = np.unique(region_ids, return_inverse=True)
        neighbour_ids = np.concatenate([cell_ids + 1, cell_ids + stride])
        neighbour_idx = np.minimum(
            np.searchsorted(cell_ids, neighbour_ids), len(cell_ids) - 1
        )
        has_neighbour = cell_ids[neighbour_idx] == neighbour_ids
        left = np.tile(nodes, 2)[has_neighbour]
        right = nodes[neighbour_idx[has_neighbour]]

        parent = np.arange(len(labels))
        while (parent[left] != parent[right]).any():
            edge_roots = parent[left], parent[right]
            np.minimum.at(parent, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return pa.table(
            {"cell": cell_ids, "was": region_ids, "region": labels[parent[nodes]]}
        )

    return merge
