"""Helpers for running streaming queries that apply micro-batches to a table store."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kinreach.storage.folders import Folder
from kinreach.storage.scratch import short_lived_scratch
from kinreach.storage.tables import TableStore, StoreVersion

DEFAULT_INTERVAL_SECONDS = 60


def paced(
    stream: DataFrame, checkpoint_dir: Folder, interval_seconds: float
) -> DataStreamWriter:
    """Return a stream writer with a processing-time trigger that resumes from ``checkpoint_dir`` on restart."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir.path)
    return writer.trigger(processingTime=f"{int(interval_seconds * 1000)} milliseconds")


def start_store_stream(
    stream: DataFrame,
    store: TableStore,
    update_fn: Callable[[StoreVersion, DataFrame], None],
    interval_seconds: float,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store exactly once.

    Spark replays the last batch if the query stopped before checkpointing it. The batch ID is committed atomically
    with the tables, so a replayed batch is detected and leaves the store unchanged.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = store.latest()
        if version.progress.get("batch", -1) >= batch_id:
            # A stateful query commits its state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(store.root.spark):
            update_fn(version, batch_df)
        version.progress["batch"] = batch_id
        version.commit()

    return (
        paced(stream, store.root / "progress", interval_seconds)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[Callable[[], None]]:
    """Yield a function that blocks until the queries have processed all available files. Stop them on exit."""

    def process_all_available() -> None:
        for query in queries:
            query.processAllAvailable()

    try:
        yield process_all_available
    finally:
        for query in queries:
            query.stop()


def drain_and_stop(*queries: StreamingQuery) -> None:
    """Wait until the queries have processed all available files, then stop them."""
    with running(*queries) as process_all_available:
        process_all_available()
