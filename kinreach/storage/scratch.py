"""Intermediate tables stored in the cluster's shared checkpoint directory, so that they survive executor loss."""

import re
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kinreach.session import unsorted_writes
from kinreach.storage.folders import Folder, make_unique_name

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_own_roots: dict[str, str] = {}
_lock = threading.Lock()
_scoped_scratch_root: ContextVar[str | None] = ContextVar("block_root", default=None)


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="kinreach-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique folder under this process's scratch root in the checkpoint directory, without creating it."""
    with _lock:
        checkpoint_dir = _shared_folder(spark)
        root = _own_roots.setdefault(
            checkpoint_dir,
            (Folder(spark, checkpoint_dir) / make_unique_name("kinreach")).path,
        )
    return Folder(spark, _scoped_scratch_root.get() or root) / make_unique_name(label)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch tables on exit, so that long-running streams do not accumulate them."""
    root = new_scratch_folder(spark, "block")
    token = _scoped_scratch_root.set(root.path)
    try:
        yield
    finally:
        _scoped_scratch_root.reset(token)
        _delete_scratch_folder(root)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates lineage, survives executor loss, and gives the optimizer accurate sizes and column pruning.
    """
    path = new_scratch_folder(rows.sparkSession, "table").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, *columns: str) -> DataFrame:
    """Materialize ``rows`` partitioned by ``columns`` for partition pruning. These columns come last in the result."""
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "table").path
    with unsorted_writes(spark):
        rows.write.partitionBy(*columns).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def release_scratch(spark: SparkSession) -> None:
    """Delete all scratch folders created by this process, invalidating any DataFrames that read them."""
    with _lock:
        while _own_roots:
            _delete_scratch_folder(Folder(spark, _own_roots.popitem()[1]))


def _delete_scratch_folder(scratch_folder: Folder) -> None:
    file_system, path = scratch_folder.locate()
    file_system.delete(path, True)
