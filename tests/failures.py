"""Fault injection helpers that simulate job crashes and executor loss."""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch

from pyspark.sql import SparkSession


class Stopped(Exception):
    """The made-up failure that interrupts a job."""


def inject_failure(
    target: object, name: str, on_call: int = 1, after: bool = False
) -> AbstractContextManager:
    """Patch a function to fail on call number ``on_call``, either before or ``after`` it runs."""
    original = getattr(target, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        should_fail = next(call_counter) == on_call
        result = None if should_fail and not after else original(*args, **kwargs)
        if should_fail:
            raise Stopped
        return result

    return patch.object(target, name, failing_wrapper)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and shuffle outputs to simulate losing every executor."""
    java_context = spark.sparkContext._jsc
    for rdd in list(java_context.getPersistentRDDs().values()):
        rdd.unpersist(True)
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
