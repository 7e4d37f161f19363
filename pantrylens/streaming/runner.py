"""Run streaming queries into result tables, with checkpointing so they resume after a restart."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pantrylens.sources.exports import export_parquet
from pantrylens.sources.schemas import Table
from pantrylens.sources.store import Store
from pantrylens.streaming.results import apply_totals, read_result

# Number of micro-batches a reader's snapshot is retained for before its files may be deleted.
RETAINED_VERSIONS = 20

# Use RocksDB because state is kept for every key seen and would outgrow the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_stream_start_lock = Lock()


def run_append_stream(
    stream_df: DataFrame, folder: str, name: str, interval: str | None = None
) -> DataFrame:
    """Append each stream row exactly once to the Parquet table ``name`` and return the table."""
    spark = stream_df.sparkSession
    path = f"{folder}/{name}"
    _run_stream(
        spark,
        stream_df.writeStream.format("parquet").option("path", path),
        folder,
        name,
        interval,
    )
    return spark.read.schema(stream_df.schema).parquet(path)


def run_update_stream(
    stream_df: DataFrame,
    folder: str,
    table: Table,
    interval: str | None = None,
    apply_batch: Callable[[DataFrame, Store, Table], None] = apply_totals,
) -> DataFrame:
    """Apply the changed rows of each micro-batch to ``table`` and return the result.

    Each job has its own store so that jobs can run concurrently. Batches are replayed after a
    failure, so ``apply_batch`` must be idempotent.
    """
    spark = stream_df.sparkSession
    root = f"{folder}/{table.name}"
    store = Store(spark, root, RETAINED_VERSIONS)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        # Materialize the batch so repeated reads do not rerun the stateful operator. This also moves
        # downstream work to the caller's session, since the stream's session has AQE disabled.
        export_parquet(batch, root, "last_batch")
        changes_df = spark.read.schema(batch.schema).parquet(f"{root}/last_batch")
        apply_batch(changes_df, store, table)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    _run_stream(spark, writer, folder, table.name, interval)
    return read_result(store, table)


def _run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    name: str,
    interval: str | None,
) -> None:
    """Process all available data and return, or run until stopped if ``interval`` is set."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = f"{folder}/_progress/{name}"
    with _state_store_defaults(spark):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them at startup."""
    with _stream_start_lock:
        unset_keys = _STATE_SETTINGS.keys() - spark.conf.getAll.keys()
        try:
            for name in unset_keys:
                spark.conf.set(name, _STATE_SETTINGS[name])
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)
