"""Spark session defaults and a helper for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

SQL_DEFAULTS = {
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # List a year of daily partitions in a few tasks instead of one task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Streaming state holds one row per booking or ingredient, which is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static configs that can only be set at session startup.
STARTUP_DEFAULTS = {
    # Loops and micro-batches reuse more distinct plans than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``SQL_DEFAULTS`` never override the cluster's configuration."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_DEFAULTS, **(settings or {})}).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_streaming_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session configured for streaming, leaving the original unchanged.

    Adaptive query execution (AQE) cannot coalesce or split state partitions, and each one is
    checkpointed in every micro-batch. A cluster therefore gets at least one partition per core,
    and local mode at most one per core.
    """
    configured_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        min(configured_partitions, num_cores)
        if is_local(spark)
        else max(configured_partitions, num_cores)
    )
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in {
        **SQL_DEFAULTS,
        **spark.conf.getAll,
        _SHUFFLE_PARTITIONS_SETTING: str(num_partitions),
    }.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently, so small jobs do not leave executors idle."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
