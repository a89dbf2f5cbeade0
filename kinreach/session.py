"""Spark session configuration and concurrent execution of independent jobs."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_JOBS = 8
MAX_OPEN_FILES_PER_TASK = 64

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when all of one side's partitions fit this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Tasks that write to at most this many output partitions skip the sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # A run generates more classes than the default cache size of 100, and streaming micro-batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, each streaming query gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_unsorted_write_contexts: dict[SparkSession, list[ExitStack]] = {}
_lock = threading.Lock()


def build_session(
    app_name: str = "kinreach",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with adaptive query execution. Resources and master come from spark-submit unless given."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers for partitioned writes in this block, regardless of the session configuration.

    By default a task first sorts all its rows by output partition, which fills its memory and spills several times
    its input size. Here it keeps one file open per partition and sorts only the rows that remain after reaching
    ``MAX_OPEN_FILES_PER_TASK``. Blocks may overlap across threads: the last one to exit restores the original setting.
    """
    writer_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES_PER_TASK)
    }
    with _lock:
        exit_stack = ExitStack()
        exit_stack.enter_context(settings(spark, writer_conf))
        _unsorted_write_contexts.setdefault(spark, []).append(exit_stack)
    try:
        yield
    finally:
        with _lock:
            _unsorted_write_contexts[spark].pop().close()
            if not _unsorted_write_contexts[spark]:
                del _unsorted_write_contexts[spark]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent actions concurrently so that small jobs share the cluster. Return results in input order."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
