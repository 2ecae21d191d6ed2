"""Utilities for configuring Spark sessions and running independent actions concurrently."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Query plans build several small hash tables per task, and each allocates at least one memory page.
    "spark.buffer.pageSize": "4m",
    # Recording the Python call site of every Column costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets streaming and iterative jobs, which run in separate sessions, reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

MAX_CONCURRENT_ACTIONS = 8

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_open_writes: list[SparkSession] = []
_open_writes_lock = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def setting_changed(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override one SQL setting of the session, restoring it on exit."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already configures them.

    By default Spark sorts each task's rows by partition before writing, which spills for full trip records.
    With concurrent writers, a task that writes few partitions keeps one file open for each instead.
    Contexts may overlap across threads; the last to exit restores the session's configuration.
    """
    with _open_writes_lock:
        manages_setting = (
            spark in _open_writes or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if manages_setting:
            _open_writes.append(spark)
            spark.conf.set(_OPEN_FILES_SETTING, "20")
    try:
        yield
    finally:
        with _open_writes_lock:
            if manages_setting:
                _open_writes.remove(spark)
                if spark not in _open_writes:
                    spark.conf.unset(_OPEN_FILES_SETTING)


def child_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session that inherits the parent's SQL settings and applies overrides without affecting the parent."""
    child = spark.newSession()
    inherited = child.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited.get(key) != value:
            child.conf.set(key, value)
    for key, value in settings.items():
        child.conf.set(key, value)
    return child


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that small ones don't leave the cluster idle.

    Returns their results in order. Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
