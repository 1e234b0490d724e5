"""Spark session configuration and concurrent job execution."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_DEFAULTS = {
    # Decoding costs far more per byte than a plain scan, so even small inputs are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Several copies of each Arrow batch sent to Python are held in memory, all outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_PARALLEL_JOBS = 8


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure an existing session for the library. Every source calls this; it is idempotent."""
    # JSON allows duplicate keys in an object; the last value must take precedence at every nesting level.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    for setting, value in _DEFAULTS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
    # Pickle task functions by value, so executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently, so that small jobs do not leave the cluster idle.

    Waits for all steps to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
