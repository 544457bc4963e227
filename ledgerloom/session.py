"""SparkSession configuration and helpers for running concurrent jobs in one session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_SETTINGS = {
    _SHUFFLE_CLEANUP_KEY: "true",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job runs a few hundred distinct codegen stages; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Deduplication state grows with the stream, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. `settings` extend and override the defaults."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("ledgerloom")
        .config(map=merged_settings)
        .getOrCreate()
    )


def enable_shuffle_cleanup(spark: SparkSession) -> None:
    """Enable shuffle file cleanup after each query on an externally created session.

    Spark otherwise keeps shuffle files until the next garbage collection, so a multi-step job
    would need disk space for all of them at once. An explicitly set value is not overridden.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that their Spark jobs share the cluster.

    Waits for all steps to finish, then returns their results or raises the first exception.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
