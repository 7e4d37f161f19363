"""Exact distributed ranks, row numbers and ntiles that avoid single-task sorts.

An unpartitioned window, or a window over a heavily skewed group, sorts all of its rows in a single
task. This module instead uses a bounded sample of sort keys, the *pivots*, as range boundaries.
One aggregation over the key columns counts each range; rows are then ranked within their range
and offset by the row count of the preceding ranges. Pivots and counts are embedded in the plan as
literals, so task retries are deterministic. Sampling affects partition balance, never results.

These functions evaluate their input eagerly. An input that requires a join or shuffle is computed
once and checkpointed; otherwise only its key columns are checkpointed. Keys may be numbers,
strings, booleans or timestamps.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantrylens.runtime import (
    checkpoint,
    counted_checkpoint,
    requires_shuffle,
    shuffle_partitions,
)

# Using several ranges per partition and several samples per range smooths out sampling variance.
_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 6
_MAX_RANGES = 50_000
# The session's shuffle partition count is used, subject to these limits.
_MIN_ROWS_PER_PARTITION = 10_000
_MAX_ROWS_PER_PARTITION = 20_000_000


@dataclass(frozen=True)
class Descending:
    """Sort a column descending, nulls last. A plain column name sorts ascending, nulls first."""

    column: str


Order = Sequence[str | Descending]


def with_rank(
    rows: DataFrame, name: str, order: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank by ``order``, either globally or ``within`` each group.

    Ties share a rank and leave gaps (1, 1, 3), so a unique sort key gives 1-based row numbers.
    Takes one shuffle, which also leaves the result sorted by group and rank.
    """
    key = _SortKey(rows, [*within, *order])
    rows, ranges = _materialize_with_ranges(rows, key)
    sizes = ranges.measure(len(within))
    offsets = list(accumulate((size.rows for size in sizes), initial=0))
    group_offsets = _range_group_offsets(
        sizes, [pivot[: len(within)] for pivot in ranges.pivots]
    )

    # A hot key is almost certain to be sampled as a pivot. Its rows can be ranked without sorting,
    # so salt them across as many partitions as they fill.
    range_id = F.col("_range")
    at_pivot = F.col("_at_pivot")
    tie_count = _lookup([max(size.at_pivot, 1) for size in sizes], range_id)
    salted_pos = (
        _lookup(offsets[1:], range_id)
        - 1
        - F.pmod(F.xxhash64(*rows.columns), tie_count)
    )
    position = F.when(at_pivot, salted_pos).otherwise(_lookup(offsets, range_id))
    partition_id = (position / (ranges.row_count // ranges.partitions + 1)).cast("int")

    rank_offset = (
        F.when(at_pivot, _lookup(group_offsets[1:], range_id) - tie_count)
        .when(
            ranges.matches_pivot(range_id - 1, len(within)),
            _lookup(group_offsets, range_id),
        )
        .otherwise(0)
    )
    range_window = Window.partitionBy("_partition", "_range", *within)
    local_rank = F.rank().over(range_window.orderBy(key.sort_columns[len(within) :]))
    return (
        ranges.locate(rows)
        .withColumn("_at_pivot", ranges.matches_pivot(range_id))
        .withColumns({"_partition": partition_id, "_before": rank_offset})
        .repartitionById(ranges.partitions, "_partition")
        .withColumn(name, F.col("_before") + F.when(at_pivot, 1).otherwise(local_rank))
        .sortWithinPartitions("_partition", "_range", *key.sort_columns)
        .select(*rows.columns, name)
    )


def with_row_number(rows: DataFrame, name: str, order: Order) -> DataFrame:
    """Add 1-based row numbers. ``order`` must have no ties; string keys may be of any length.

    The sorted rows are checkpointed, and only the partition sizes are embedded in the plan.
    """
    sort_columns = _SortKey(rows, order).sort_columns
    # The ID holds the partition ID in its upper bits and the row index in its lower 33 bits.
    sorted_df = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    indexed_df = checkpoint(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, 33).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    counts = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = list(accumulate(counts, initial=1))
    return indexed_df.withColumn(
        name, _lookup(offsets, partition_id) + F.col(name) % 2**33
    )


def part_number(
    rows: DataFrame, order: Order, get_ends: Callable[[int], Sequence[int]]
) -> Column:
    """Return an expression that assigns ``rows`` to consecutive buckets, numbered from 1.

    ``order`` must have no ties. ``get_ends`` takes the row count and returns the end position of
    every bucket except the last. Only the keys at those positions are collected; the expression
    compares each row against them, so the table itself is neither sorted nor shuffled.
    """
    key = _SortKey(rows, order)
    ranges = _Ranges(*counted_checkpoint(rows.select(key.names)), key)
    return ranges.part_number(get_ends(ranges.row_count))


def ntile_end_positions(row_count: int, tiles: int) -> list[int]:
    """Return each ntile's end position. Sizes differ by at most 1, with larger tiles first."""
    base_size, remainder = divmod(row_count, tiles)
    return [tile * base_size + min(tile, remainder) for tile in range(1, tiles + 1)]


def with_tile(rows: DataFrame, name: str, order: Order, tiles: int) -> DataFrame:
    """Add SQL ``NTILE(tiles)`` without sorting or shuffling rows. ``order`` must have no ties."""
    rows, ranges = _materialize_with_ranges(rows, _SortKey(rows, order))
    return rows.withColumn(
        name, ranges.part_number(ntile_end_positions(ranges.row_count, tiles)[:-1])
    )


def with_range_id(
    rows: DataFrame, name: str, order: Order, keys_from: DataFrame
) -> DataFrame:
    """Add a range ID that splits the rows into many small, consecutive ranges by ``order``.

    Pivots are sampled from ``keys_from``, either ``rows`` itself or a cheaper source of its keys.
    """
    key = _SortKey(rows, order)
    keys_df = keys_from.select(key.names)
    return (
        _Ranges(keys_df, keys_df.count(), key)
        .locate(rows)
        .withColumnRenamed("_range", name)
    )


def _materialize_with_ranges(
    rows: DataFrame, key: _SortKey
) -> tuple[DataFrame, _Ranges]:
    """Return ``rows``, checkpointed if recomputing it needs a shuffle, and its key ranges."""
    if not requires_shuffle(rows):
        return rows, _Ranges(*counted_checkpoint(rows.select(key.names)), key)
    checkpointed_df, row_count = counted_checkpoint(rows)
    return checkpointed_df, _Ranges(checkpointed_df.select(key.names), row_count, key)


class _SortKey:
    """A composite sort key that supports comparing rows against given key values."""

    def __init__(self, rows: DataFrame, order: Order) -> None:
        self._descending = [isinstance(item, Descending) for item in order]
        self.names = [
            item.column if isinstance(item, Descending) else item for item in order
        ]
        self.sort_columns = [
            F.desc(name) if descending else F.asc(name)
            for name, descending in zip(self.names, self._descending, strict=True)
        ]
        # Epoch microseconds round-trip through Python and JSON regardless of time zone.
        timestamp_cols = {name for name, dtype in rows.dtypes if dtype == "timestamp"}
        self.values = [
            F.unix_micros(name) if name in timestamp_cols else F.col(name)
            for name in self.names
        ]

    def follows(self, other: Sequence) -> Column:
        """Return whether the row sorts after the key ``other``, given as columns or literals."""
        is_after = F.lit(False)
        components = zip(self.values, map(F.lit, other), self._descending, strict=True)
        for left, right, descending in reversed(list(components)):
            low, high = (left, right) if descending else (right, left)
            is_after = F.coalesce(low < high, high.isNotNull()) | (
                left.eqNullSafe(right) & is_after
            )
        return is_after


class _RangeSize(NamedTuple):
    rows: int = 0
    in_pivot_group: int = 0
    at_pivot: int = 0


class _Ranges:
    """Key ranges bounded by sampled pivots. Range ``i`` covers ``(pivots[i - 1], pivots[i]]``."""

    def __init__(self, keys_df: DataFrame, row_count: int, key: _SortKey) -> None:
        self.row_count = row_count
        self.partitions = max(
            min(
                shuffle_partitions(keys_df),
                2 + self.row_count // _MIN_ROWS_PER_PARTITION,
            ),
            self.row_count // _MAX_ROWS_PER_PARTITION,
        )
        self._keys, self._key = keys_df, key

        sample_size = (
            min(_RANGES_PER_PARTITION * self.partitions, _MAX_RANGES)
            * _SAMPLES_PER_RANGE
        )
        sample_df = (
            keys_df.sample(min(0.5, sample_size / max(self.row_count, 1)), seed=0)
            .orderBy(key.sort_columns)
            .limit(2 * sample_size)
            .select(key.values)
        )
        self.pivots = list(
            dict.fromkeys(map(tuple, sample_df.collect()[::_SAMPLES_PER_RANGE]))
        )
        self._types = [dtype for _, dtype in sample_df.dtypes]

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``_range`` ID using a binary search unrolled into generated code.

        Each step resolves one bit of the ID and includes only the pivots reachable at that depth,
        so every pivot appears in the plan once.
        """
        probe_cols = [f"_probe_{i}" for i in range(len(self._types))]
        index = F.col("_range")
        is_after = self._key.follows([F.col(name) for name in probe_cols])
        df = rows.withColumn("_range", F.lit(0))
        for bit in reversed(range(len(self.pivots).bit_length())):
            level_pivots = self.pivots[2**bit - 1 :: 2 ** (bit + 1)]
            next_bit = ((index < len(level_pivots)) & is_after).cast("int")
            df = df.withColumns(
                dict(zip(probe_cols, self._pick(level_pivots, index), strict=True))
            )
            df = df.withColumn("_range", index * 2 + next_bit)
        return df.drop(*probe_cols)

    def matches_pivot(self, index: Column, prefix_length: int | None = None) -> Column:
        """Return whether pivot ``index`` exists and matches the row's full key or key prefix."""
        pairs = list(zip(self._key.values, self._pick(self.pivots, index), strict=True))
        conditions = (
            value.eqNullSafe(pivot_value)
            for value, pivot_value in pairs[:prefix_length]
        )
        return reduce(and_, conditions, index.between(0, len(self.pivots) - 1))

    def measure(self, num_group_columns: int = 0) -> list[_RangeSize]:
        """Count each range's rows: in total, in its pivot's group, and equal to its pivot."""
        range_id = F.col("_range")
        counts_df = (
            self.locate(self._keys)
            .groupBy(range_id)
            .agg(
                F.count("*"),
                F.count_if(self.matches_pivot(range_id, num_group_columns)),
                F.count_if(self.matches_pivot(range_id)),
            )
        )
        sizes = {index: _RangeSize(*counts) for index, *counts in counts_df.collect()}
        return [sizes.get(index, _RangeSize()) for index in range(len(self.pivots) + 1)]

    def part_number(self, ends: Sequence[int]) -> Column:
        """Return a row's 1-based bucket, given the end position of every bucket except the last."""
        boundary_keys = self._keys_at([end for end in ends if end > 0])
        after_flags = [
            self._key.follows(boundary_keys[end]) if end else F.lit(True)
            for end in ends
        ]
        return sum((flag.cast("long") for flag in after_flags), F.lit(1).cast("long"))

    def _keys_at(self, positions: Sequence[int]) -> dict[int, list]:
        """Return the key at each 1-based position, sorting only the ranges that contain them."""
        offsets = list(accumulate((size.rows for size in self.measure()), initial=0))
        offset = F.lit(None).cast("long")
        for index in {bisect_left(offsets, position) - 1 for position in positions}:
            in_range = self._is_past_pivot(index - 1) & ~self._is_past_pivot(index)
            offset = F.when(in_range, offsets[index]).otherwise(offset)
        row_num = F.row_number().over(
            Window.partitionBy("_start").orderBy(self._key.sort_columns)
        )
        matched_df = (
            self._keys.withColumn("_start", offset)
            .filter(F.col("_start").isNotNull())
            .withColumn("_position", F.col("_start") + row_num)
            .filter(F.col("_position").isin(list(positions)))
            .select("_position", *self._key.values)
        )
        return {position: key for position, *key in matched_df.collect()}

    def _pick(self, pivots: Sequence[tuple], index: Column) -> list[Column]:
        return [
            _lookup([pivot[i] for pivot in pivots], index, dtype)
            for i, dtype in enumerate(self._types)
        ]

    def _is_past_pivot(self, index: int) -> Column:
        exists = 0 <= index < len(self.pivots)
        return self._key.follows(self.pivots[index]) if exists else F.lit(index < 0)


def _range_group_offsets(
    sizes: Sequence[_RangeSize], pivot_groups: Sequence[tuple]
) -> list[int]:
    """For each range, count the rows in earlier ranges that belong to the previous pivot's group.

    That is the only group that can span the range's lower boundary.
    """
    offsets, prev_group = [0], None
    for size, group in zip(sizes[:-1], pivot_groups, strict=True):
        offsets.append(
            size.in_pivot_group + (offsets[-1] if group == prev_group else 0)
        )
        prev_group = group
    return offsets


def _lookup(values: Sequence, index: Column, dtype: str = "bigint") -> Column:
    """Return the value at the 0-based ``index``, or null if it is out of bounds."""
    # One JSON string avoids a JVM call per element; Spark constant-folds it into an array.
    return F.get(F.from_json(F.lit(json.dumps(values)), f"array<{dtype}>"), index)
