"""Spark session configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 10
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Settings that the jobs rely on, regardless of who created the session.
JOB_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A hot key's rows compress well, so Spark's default thresholds detect the skew too late.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Prefer shuffled hash join to sort-merge when every partition of one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # The JVM does not JIT-compile larger generated methods; interpreting them is ten times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A Python task holds several copies of its Arrow batch, and long strings fill a batch quickly.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Streaming state keeps a row per key indefinitely and outgrows the heap, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Allow duplicate keys in JSON objects; the last value wins.
    ALLOW_DUPLICATE_KEYS_CONF: "true",
}

# Additional settings for sessions created by this library.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the shop's jobs; ``master`` defaults to ``spark-submit``'s."""
    builder = SparkSession.builder.appName("tillworks")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply ``JOB_SETTINGS`` to a session without overriding values that are already set."""
    for name, value in JOB_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so small tables do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
