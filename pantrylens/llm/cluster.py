"""Materialized tables, size-aware broadcasts and code distribution via the shared folder."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

import pantrylens
from pantrylens.runtime import resolve_output_folder, shuffle_partitions
from pantrylens.sources.files import Folder

#: Session config key for the maximum size, in bytes, of a materialized table to broadcast.
BROADCAST_LIMIT = "spark.pantrylens.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_FIELD_BYTES = 16
_BUNDLE_ROWS = 20_000
_BUNDLES_PER_PARTITION = 4
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_code: WeakSet[SparkContext] = WeakSet()


@dataclass(frozen=True)
class MaterializedTable:
    """A table in the shared folder, with its row count and estimated size recorded on write."""

    rows: DataFrame
    count: int
    size: int

    @property
    def lookup(self) -> DataFrame:
        """The rows with a join hint: broadcast if within the size limit, otherwise sort-merge."""
        return (
            F.broadcast(self.rows)
            if self.size <= self._limit
            else self.rows.hint("merge")
        )

    def screen(self, rows: DataFrame, *key: str) -> DataFrame:
        """Pre-filter ``rows`` so an inner join with ``lookup`` shuffles fewer unmatched rows.

        The join keys are broadcast as a Bloom filter, so matching rows are never dropped. Its size
        is capped at the broadcast limit, so the false positive rate grows with the number of keys.
        """
        if self.size <= self._limit:
            return rows
        key_hash = F.xxhash64(
            *(F.col(name).cast(self.rows.schema[name].dataType) for name in key)
        )
        word, mask = _bloom_word_and_mask(
            key_hash, words=max(1, self._limit // (2 * _FIELD_BYTES))
        )
        bloom = store(
            self.rows.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )
        might_contain = (F.col("_word") == word) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(F.broadcast(bloom.rows), might_contain, "left_semi")

    @property
    def _limit(self) -> int:
        return int(
            self.rows.sparkSession.conf.get(
                BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_BYTES)
            )
        )


def store(rows: DataFrame, extra_bytes: Column | int = 0) -> MaterializedTable:
    """Materialize ``rows`` as Parquet in the shared folder, so they survive executor loss.

    ``extra_bytes`` is the per-row size of variable-length data, such as strings and arrays.
    """
    spark = rows.sparkSession
    path = resolve_output_folder(spark)
    metrics = Observation()
    row_bytes = F.lit(extra_bytes).cast("long") + _FIELD_BYTES * len(rows.columns)
    observed = rows.observe(
        metrics, F.count("*").alias("count"), F.sum(row_bytes).alias("size")
    )
    with releasing_shuffles(spark):
        observed.write.parquet(path, compression="zstd")
    materialized = spark.read.schema(rows.schema).parquet(path)
    return MaterializedTable(
        materialized, metrics.get["count"], metrics.get["size"] or 0
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def bundled(rows: DataFrame, count: int, *key: str) -> DataFrame:
    """Add a ``bundle`` column that hashes many small groups into fewer buckets of bounded size.

    ``count`` is the total row count. Python is then called once per bundle rather than per group.
    """
    min_bundles = _BUNDLES_PER_PARTITION * shuffle_partitions(rows)
    return rows.withColumn(
        "bundle", F.pmod(F.xxhash64(*key), max(min_bundles, count // _BUNDLE_ROWS))
    )


def publish(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Write a uniquely named file into the shared folder and return its path."""
    folder = Folder(spark, resolve_output_folder(spark))
    name = f"pantrylens-{uuid.uuid4().hex}{suffix}"
    folder.publish(name, content)
    return f"{folder.path}/{name}"


def ship_code(spark: SparkSession) -> None:
    """Make this library importable in Python workers, even where it is not installed."""
    package = Path(pantrylens.__file__).parent
    if spark.sparkContext in _contexts_with_code or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(publish(spark, zip_buffer.getvalue(), ".zip"))
    _contexts_with_code.add(spark.sparkContext)


def _bloom_word_and_mask(key_hash: Column, words: int) -> tuple[Column, Column]:
    """Map a hash to an index among ``words`` 64-bit words and a mask with up to three bits set."""
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return F.pmod(F.shiftright(key_hash, 18), words), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
