"""Replay archived logs unchanged, in their original landing format, so that jobs can be rerun on them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, spark_partition_id

from kinreach.functions.times import partition_epoch_hour
from kinreach.operators.bounded import collect_distinct_values
from kinreach.session import get_shuffle_partitions, run_concurrently, unsorted_writes
from kinreach.sources.archive import Archive
from kinreach.sources.landing import LandingZone, read_file_stream
from kinreach.storage.folders import Folder


def restore_bids(bid_log: DataFrame, landing: LandingZone) -> None:
    with unsorted_writes(bid_log.sparkSession):
        bid_log.write.partitionBy("tenant", "log_day").parquet(landing.bids.path)


def restore_idmap(
    idmap_lines: DataFrame, landing: LandingZone, compression: str = "none"
) -> None:
    with unsorted_writes(idmap_lines.sparkSession):
        idmap_lines.write.partitionBy("log_day").text(landing.idmap.path, compression)


def restore_conversions(match_lines: DataFrame, landing: LandingZone) -> None:
    partition_cols = landing.conversion_levels
    lines = match_lines.select("line", *partition_cols)
    if len(partition_cols) > 1:
        _repartition_by_folder(lines, partition_cols).write.partitionBy(
            *partition_cols
        ).text(landing.conversions.path)
    else:
        with unsorted_writes(lines.sparkSession):
            lines.write.partitionBy(*partition_cols).text(landing.conversions.path)


def restore_tags(tag_lines: DataFrame, landing: LandingZone) -> None:
    with unsorted_writes(tag_lines.sparkSession):
        tag_lines.write.partitionBy("cid", "run_day").text(landing.tags.path)


def restore_logs(
    archive: Archive,
    landing: LandingZone,
    day_prefix: str | None = None,
    cid: str | None = None,
) -> None:
    """Restore the bid, ID map and conversion logs for audience runs, optionally for one period and campaign."""
    restore_tasks = [
        partial(restore_bids, archive.bid_log(day_prefix), landing),
        partial(restore_idmap, archive.idmap_lines(day_prefix), landing),
        partial(restore_conversions, archive.match_lines(cid), landing),
    ]
    run_concurrently(archive.spark, restore_tasks)


def _repartition_by_folder(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Cluster rows by output partition to avoid small files. Skewed partitions are split by source partition ID."""
    tagged_df = df.withColumn("origin", spark_partition_id())
    return tagged_df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *partition_cols, "origin"
    ).drop("origin")


class FileStreamReplay:
    """Replay a DataFrame as numbered file batches, moved one at a time into the source folder of ``stream``."""

    def __init__(
        self, df: DataFrame, number: Column, root: Folder, file_format: str = "parquet"
    ):
        self._inbox = (root / "inbox").create()
        self._waiting = root / "waiting"
        with unsorted_writes(df.sparkSession):
            df.withColumn("delivery", number).write.partitionBy("delivery").save(
                self._waiting.path, file_format
            )
        self.stream = read_file_stream(self._inbox / "*", df.schema, file_format)

    def land(self, number: int) -> None:
        """Atomically move a batch into the source folder, so that a running stream sees all its files at once."""
        for folder in self._waiting.glob(f"delivery={number}"):
            folder.move_to(self._inbox / str(number))


def batch_id_by_arrival(log_df: DataFrame, num_batches: int) -> Column:
    """Return a batch ID column that spreads whole hourly partitions evenly across batches in chronological order."""
    hours = collect_distinct_values(
        log_df.select(partition_epoch_hour().alias("hour")), "hour"
    )
    start_hours = (
        [
            hours[len(hours) * batch_id // num_batches]
            for batch_id in range(1, num_batches)
        ]
        if hours
        else []
    )
    return sum(
        (
            (partition_epoch_hour() >= start_hour).cast("int")
            for start_hour in start_hours
        ),
        lit(0),
    )


def batch_id_round_robin(num_batches: int) -> Column:
    """Return a batch ID column that assigns rows to batches round-robin."""
    return monotonically_increasing_id() % num_batches
