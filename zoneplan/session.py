"""Helpers for building a Spark session and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

# Results do not depend on these settings, so the library also runs on a session built elsewhere.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions (a hot zone or market) even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A full job exceeds the default codegen cache of 100 classes, causing repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A task uses several times the Arrow batch size in off-heap memory; Spark defaults to 64 MiB.
    ARROW_BATCH_LIMIT: str(8 << 20),
    # Recording the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings.

    If ``master`` is omitted, spark-submit determines it.
    """
    builder = SparkSession.builder.appName("zoneplan")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings.

    Overrides are visible to all threads, so they must not affect query results. A lock serialises
    these blocks; otherwise the last to exit could restore another thread's overrides.
    """
    with _SETTINGS_LOCK:
        original_settings = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent steps in threads and return their results in order.

    This lets one step's Spark jobs use the cores left idle while another's final tasks finish. On
    failure, cancel pending steps and wait for running ones.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Each step gets its own copy of the caller's local properties, isolating it from the rest.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
