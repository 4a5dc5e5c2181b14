"""Spark session setup for the CLI, and helpers for running jobs in any session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    # A sum that overflows its column type must fail instead of returning null.
    "spark.sql.ansi.enabled": "true",
    # Split skewed join partitions at runtime when one vault, token or address dominates.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Live views keep one state row per entity; with RocksDB, that state does not need to fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An index has dozens of tables, each with its own generated code that is reused in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

CONCURRENT_JOBS = 12


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings, merged with ``overrides``."""
    builder = SparkSession.builder.appName("eventledger").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the entire DataFrame for reuse and unpersist it on exit."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run the actions in a thread pool so their Spark jobs share the cluster, and return the results in input order.

    The jobs inherit the caller's job group, so stopping a stream or cancelling a run also cancels them.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
