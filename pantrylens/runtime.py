"""Helpers for running jobs on a cluster: shared scratch space, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pantrylens.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one, since a
    folder on a single machine is neither shared nor safe from the loss of that machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pantrylens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_folder(spark)}/pantrylens-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the shared directory and delete it on exit."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    name = f"pantrylens-{uuid.uuid4().hex}"
    try:
        yield f"{shared_folder.path}/{name}"
    finally:
        shared_folder.remove(name)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def counted_checkpoint(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count its rows in a single pass."""
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, F.count("*").alias("rows")))
    return checkpointed_df, observation.get["rows"]


def requires_shuffle(rows: DataFrame) -> bool:
    """Return whether the physical plan contains an exchange, as in joins and aggregations."""
    return "Exchange " in rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. An already cached DataFrame stays cached."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def heap_per_core_mb(spark: SparkSession) -> int:
    """Return the JVM heap available per core, in MB."""
    sc = spark.sparkContext
    if _is_local(spark):
        heap_mb = sc._jvm.Runtime.getRuntime().maxMemory() // 2**20
        return heap_mb // sc.defaultParallelism
    heap_mb = sc._jsc.getConf().getSizeAsMb("spark.executor.memory", "1g")
    return heap_mb // int(sc.getConf().get("spark.executor.cores", "1"))


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 6,
) -> list[Result]:
    """Run a Spark action per item concurrently, so straggler tasks do not leave the cluster idle.

    Results preserve the order of ``items``. Jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def summary_frame(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
