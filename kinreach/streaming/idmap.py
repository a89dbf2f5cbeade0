"""Helpers for streams that depend on the ID map, which can be a static table or another stream.

A day's bids can arrive before that day's ID map. Jobs store every bid, whether or not it maps to a user yet, and
apply it once its ID mappings arrive. Until then the bids are pending, and each batch logs the pending counts.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from kinreach.events import log_event
from kinreach.operators.activity import sightings
from kinreach.operators.bounded import collect_bounded, create_local_df
from kinreach.session import unsorted_writes
from kinreach.storage.scratch import materialize_partitioned
from kinreach.storage.tables import Table, TableStore, StoreVersion
from kinreach.streaming.batches import start_store_stream


class BatchIdMap(NamedTuple):
    """A batch's ID map: mappings by day, the batch's ``new`` mappings, and whether a day ``was_mapped`` before it."""

    on_days: Callable[[Collection[date | str]], DataFrame]
    new: DataFrame
    new_days: list[str]
    was_mapped: Callable[[str], bool]


class _BatchParts(NamedTuple):
    """A micro-batch split into the job's input rows, distinct ID mappings, and bid counts (``day``, ``bids``)."""

    rows: DataFrame
    pairs: DataFrame
    bid_counts: DataFrame


def start_store_stream_with_idmap(
    stream: DataFrame,
    idmap_df: DataFrame,
    store: TableStore,
    update_fn: Callable[[StoreVersion, DataFrame, BatchIdMap], None],
    interval_seconds: float,
    sighting_keys: Sequence[str] = (),
) -> StreamingQuery:
    """Run ``start_store_stream`` with a static or streaming ID map. Rows of ``stream`` with an aguserid are bids.

    If ``sighting_keys`` is set, ``update_fn`` receives the batch pre-aggregated on those keys by ``sightings``.
    """
    if not idmap_df.isStreaming:
        empty_df = create_local_df(idmap_df.sparkSession, [], idmap_df.schema)
        static_idmap = BatchIdMap(
            lambda days: idmap_df.filter(col("log_day").isin(list(days))),
            empty_df,
            [],
            lambda day: True,
        )

        def update_with_static_idmap(
            version: StoreVersion, batch_df: DataFrame
        ) -> None:
            update_fn(
                version,
                sightings(batch_df, sighting_keys) if sighting_keys else batch_df,
                static_idmap,
            )

        return start_store_stream(
            stream, store, update_with_static_idmap, interval_seconds
        )

    idmap_table = Table("pairs", idmap_df.schema, partition="log_day")

    def update_with_streaming_idmap(version: StoreVersion, batch_df: DataFrame) -> None:
        mapped_days = {day for day in version.partitions(idmap_table) if day}
        with unsorted_writes(batch_df.sparkSession), unsorted_writes(store.root.spark):
            parts = (
                _materialize_batch_parts(batch_df, sighting_keys)
                if sighting_keys
                else _split_batch(batch_df)
            )
            appended = version.append(idmap_table, parts.pairs)
            idmap = BatchIdMap(
                lambda days: version.read(idmap_table, days),
                appended.rows,
                appended.partitions,
                lambda day: day in mapped_days,
            )
            update_fn(version, parts.rows, idmap)
        _track_pending_bids(version, parts.bid_counts, appended.partitions)

    combined_stream = stream.unionByName(
        idmap_df.select(struct("*").alias("pair")), allowMissingColumns=True
    )
    return start_store_stream(
        combined_stream, store, update_with_streaming_idmap, interval_seconds
    )


def held_bids(store: TableStore) -> dict[str, int]:
    """Return the number of pending bids for each day whose ID map has not arrived yet."""
    return store.latest().progress.get("held_bids", {})


def _split_batch(batch_df: DataFrame) -> _BatchParts:
    input_df = batch_df.filter(isnull("pair")).drop("pair")
    idmap_df = batch_df.filter(isnotnull("pair")).select("pair.*")
    bid_counts = input_df.filter(isnotnull("aguserid")).select(
        col("log_day").cast("string"), lit(1)
    )
    return _BatchParts(input_df, idmap_df.distinct(), bid_counts.toDF("day", "bids"))


def _materialize_batch_parts(
    batch_df: DataFrame, group_keys: Sequence[str]
) -> _BatchParts:
    """Aggregate rows and deduplicate ID mappings in one pass, partitioning the result so each part is read separately.

    Filters on a micro-batch are not pushed down to its sources, so each use would re-read and parse all input files.
    """
    is_bid = isnotnull("aguserid")
    partition_cols = {
        "kind": when(isnotnull("pair"), "pair").when(is_bid, "bid").otherwise("other"),
        "day": when(is_bid, col("log_day").cast("string")),
    }
    materialized_df = materialize_partitioned(
        sightings(batch_df, [*group_keys, "pair"]).withColumns(partition_cols),
        *partition_cols
    )
    kind = col("kind")
    return _BatchParts(
        materialized_df.filter(kind != "pair").drop("pair", *partition_cols),
        materialized_df.filter(kind == "pair").select("pair.*"),
        materialized_df.filter(kind == "bid").select("day", "bids"),
    )


def _track_pending_bids(
    version: StoreVersion, bid_counts: DataFrame, newly_mapped_days: list[str]
) -> None:
    mapped_days, pending_counts = {
        *version.progress.get("mapped_days", []),
        *newly_mapped_days,
    }, version.progress.get("held_bids", {})
    unmapped_df = bid_counts.filter(
        isnull("day") | ~col("day").isin(sorted(mapped_days))
    )
    for day, count in collect_bounded(unmapped_df.groupBy("day").sum("bids")):
        pending_counts[day] = pending_counts.get(day, 0) + count
    pending_counts = {
        day: count for day, count in pending_counts.items() if day not in mapped_days
    }
    version.progress.update(mapped_days=sorted(mapped_days), held_bids=pending_counts)
    if pending_counts:
        log_event("bids_held", pending_counts)
