"""A Parquet table store with atomic multi-table commits.

Data files are immutable. A commit writes new directories and then publishes a small manifest
that lists the current directories of every table::

    <root>/county_labor/write=<id>/year=2023/part-*.parquet
    <root>/_manifests/0000000007.json

As a result, a job can read a table while overwriting it, an interrupted job leaves the last commit
intact, and readers get snapshot isolation. A store supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.runtime import map_concurrently, summary_frame
from pantrylens.sources.files import Folder, Journal
from pantrylens.sources.readers import MissingTableError
from pantrylens.sources.schemas import LONG, Table

# One partition per year in this range. Others use the fallback, with the year kept in ``odd_year``.
_PARTITION_YEAR_RANGE = (1900, 2199)
_FALLBACK_PARTITION = -1


@dataclass(frozen=True)
class Write:
    """A pending overwrite of a whole table, or of only the listed partitions."""

    table: Table
    rows: DataFrame
    partitions: Collection[int] | None = None


class Store:
    """A snapshot of the store when it was opened, plus the commits made through this instance.

    Jobs that commit repeatedly can set ``keep_versions`` to the number of recent versions to retain.
    Directories written by this instance are then deleted once no retained version references them.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_versions: int | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._manifests = Journal(spark, f"{self.root}/_manifests")
        self._row_counts: dict[str, tuple[list[str], int]] = {}
        self._own_writes: set[tuple[str, str]] = set()
        self._writes_in_use: deque[set[tuple[str, str]]] = deque(maxlen=keep_versions)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifests.number

    @property
    def _folders(self) -> dict[str, list[str]]:
        return self._manifests.latest

    def has(self, table: Table) -> bool:
        """Return whether ``table`` has been committed."""
        return table.name in self._folders

    def read(self, table: Table, missing_ok: bool = False) -> DataFrame:
        """Read a table. Declared columns that are missing from older files are read as null.

        An uncommitted table raises ``MissingTableError``, or reads as empty with ``missing_ok``.
        """
        if not self.has(table) and not missing_ok:
            raise MissingTableError(
                f"The store at {self.root} has no table {table.name}. Run the build first."
            )
        return self._read(table, self._folders.get(table.name, []))

    def read_touched(
        self, table: Table, changes_df: DataFrame
    ) -> tuple[DataFrame, list[int]]:
        """Return the stored rows and partition values of the partitions ``changes_df`` affects."""
        partitions = {
            row[0]
            for row in changes_df.select(_partition_expr(table)).distinct().collect()
        }
        folders = self._folders.get(table.name, [])
        affected_folders = [
            folder for folder in folders if _parse_partition_value(folder) in partitions
        ]
        return self._read(table, affected_folders), sorted(partitions)

    def row_count(self, table: Table) -> int:
        """Return the row count of a committed table, cached until the table changes."""
        folders, count = self._row_counts.get(table.name, (None, 0))
        if folders != self._folders[table.name]:
            count = self.read(table).count()
            self._row_counts[table.name] = self._folders[table.name], count
        return count

    def commit(self, *writes: Write) -> None:
        """Run the writes concurrently, then commit them atomically."""
        folder = f"write=w{uuid.uuid4().hex}"
        table_names = [write.table.name for write in writes]
        table_folders = map_concurrently(
            self.spark, lambda write: self._write(write, folder), writes
        )
        self._manifests.append(
            self._folders | dict(zip(table_names, table_folders, strict=True))
        )
        if self._writes_in_use.maxlen:
            self._own_writes.update((name, folder) for name in table_names)
            self._remove_own_expired_writes()

    def superseded_folders(self) -> list[str]:
        """List data directories this snapshot does not reference, for a retention policy to expire.

        They may still be in use by readers of older snapshots or by a commit in progress.
        """
        unreferenced = []
        for name, active_folders in self._folders.items():
            base_path = f"{self.root}/{name}"
            partitioned_writes = {
                folder.split("/")[0] for folder in active_folders if "/" in folder
            }
            for write in Folder(self.spark, base_path).names():
                paths = (
                    self._partitions(base_path, write)
                    if write in partitioned_writes
                    else [write]
                )
                unreferenced += [
                    f"{base_path}/{path}"
                    for path in paths
                    if path not in active_folders
                ]
        return sorted(unreferenced)

    def _read(self, table: Table, folders: list[str]) -> DataFrame:
        base_path = f"{self.root}/{table.name}"

        def scan(stored_table: Table, selected_folders: list[str]) -> DataFrame:
            if not selected_folders:
                return summary_frame(self.spark, [], stored_table.schema)
            reader = self.spark.read.schema(stored_table.schema).option(
                "basePath", base_path
            )
            paths = [f"{base_path}/{name}" for name in selected_folders]
            return reader.parquet(*paths).select(stored_table.schema.names)

        fallback_folders = [
            name for name in folders if name.endswith(f"={_FALLBACK_PARTITION}")
        ]
        df = scan(table, [name for name in folders if name not in fallback_folders])
        if not fallback_folders:
            return df
        fallback_df = scan(table.with_columns(odd_year=LONG), fallback_folders).drop(
            table.partition_by
        )
        return df.unionByName(
            fallback_df.withColumnRenamed("odd_year", table.partition_by)
        )

    def _remove_own_expired_writes(self) -> None:
        self._writes_in_use.append(
            {
                (name, path.split("/")[0])
                for name, paths in self._folders.items()
                for path in paths
            }
        )
        for name, folder in self._own_writes.difference(*self._writes_in_use):
            Folder(self.spark, f"{self.root}/{name}").remove(folder)
            self._own_writes.remove((name, folder))

    def _write(self, write: Write, folder: str) -> list[str]:
        """Write one table's new files and return its updated directory list for the manifest."""
        table = write.table
        base_path = f"{self.root}/{write.table.name}"
        df, partition_cols = _with_partition(
            write.rows.select(table.schema.names), table
        )
        # Sorting by key improves compression and lets key lookups skip most Parquet pages.
        sort_cols = partition_cols + [
            name for name in table.key if name not in partition_cols
        ]
        df.sortWithinPartitions(sort_cols).write.parquet(
            f"{base_path}/{folder}", partitionBy=partition_cols
        )
        if not partition_cols:
            return [folder]
        new_folders = self._partitions(base_path, folder)
        if write.partitions is None:
            return new_folders
        replaced = set(write.partitions)
        if not replaced.issuperset(map(_parse_partition_value, new_folders)):
            raise ValueError(
                f"Rows for {table.name} lie outside the partitions being replaced."
            )
        existing_folders = self._folders.get(table.name, ())
        return [
            path
            for path in existing_folders
            if _parse_partition_value(path) not in replaced
        ] + new_folders

    def _partitions(self, base_path: str, folder: str) -> list[str]:
        names = Folder(self.spark, f"{base_path}/{folder}").names()
        return [f"{folder}/{name}" for name in sorted(names) if "=" in name]


def _partition_expr(table: Table) -> Column:
    """Build the partition expression. The partition count is bounded regardless of the data."""
    value = F.col(table.partition_by).cast(table.schema[table.partition_by].dataType)
    if table.buckets:
        return F.pmod(F.xxhash64(value), table.buckets)
    return F.when(value.between(*_PARTITION_YEAR_RANGE), value).otherwise(
        _FALLBACK_PARTITION
    )


def _with_partition(df: DataFrame, table: Table) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with its partition values set for writing, and the partition column names."""
    if table.partition_by is None:
        return df, []
    partition = _partition_expr(table)
    if table.buckets:
        return df.withColumn("bucket", partition), ["bucket"]
    output_df = df.withColumn(
        "odd_year", F.when(partition == _FALLBACK_PARTITION, F.col(table.partition_by))
    )
    return output_df.withColumn(table.partition_by, partition), [table.partition_by]


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
