"""Load raw logs into validated tables. Each load writes its ``table`` and ``quarantine`` folders atomically."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from kinreach.functions.times import hour_of
from kinreach.reports.inputs import count_bids_by_filter_status
from kinreach.session import run_concurrently, unsorted_writes
from kinreach.sources import lines
from kinreach.sources.bids import verdict
from kinreach.storage.folders import Folder


def load_bids(bid_log: DataFrame, target: Folder) -> DataFrame:
    """Write web bids partitioned by day, quarantine bids with invalid timestamps, and return the filter counts.

    Web bids get a ``bid_hour`` column. Partitioning by ``verdict`` first produces both outputs in one scan of the
    wide rows.
    """
    destinations = {"web_bids": "table", "bad_time": "quarantine"}
    classified_bids = bid_log.withColumn("verdict", verdict()).filter(
        col("verdict").isin(list(destinations))
    )
    classified_bids = classified_bids.withColumn(
        "bid_hour", when(col("verdict") == "web_bids", hour_of(col("time")))
    )

    def write_outputs(path: str) -> None:
        with unsorted_writes(bid_log.sparkSession):
            classified_bids.write.partitionBy("verdict", "log_day").parquet(path)
        staging_folder = Folder(target.spark, path)
        for status, destination in destinations.items():
            (staging_folder / f"verdict={status}").create().move_to(
                staging_folder / destination
            )

    target.write_once(write_outputs)
    return count_bids_by_filter_status(bid_log)


def load_idmap(idmap_lines: DataFrame, target: Folder) -> DataFrame:
    """Write deduplicated ID pairs partitioned by day, quarantine malformed lines, and return the stored pairs."""
    pairs = lines.parse_id_pairs(idmap_lines).distinct()
    return _load(
        pairs,
        "log_day",
        lines.get_malformed_lines(idmap_lines, lines.IDMAP_FORMAT),
        target,
    )


def load_conversions(match_lines: DataFrame, target: Folder) -> DataFrame:
    """Write conversions partitioned by campaign, quarantine malformed lines, and return the stored conversions."""
    malformed_df = lines.get_malformed_lines(match_lines, lines.MATCH_FORMAT)
    return _load(
        lines.conversions(match_lines).hint("rebalance", "cid"),
        "cid",
        malformed_df,
        target,
    ).fillna("", "cid")


def _load(
    valid_df: DataFrame, partition_col: str, malformed_df: DataFrame, target: Folder
) -> DataFrame:
    def write_outputs(path: str) -> None:
        write_tasks = [
            partial(valid_df.write.partitionBy(partition_col).parquet, f"{path}/table"),
            partial(malformed_df.hint("rebalance").write.parquet, f"{path}/quarantine"),
        ]
        run_concurrently(target.spark, write_tasks)

    target.write_once(write_outputs)
    return (
        target.spark.read.schema(valid_df.schema)
        .parquet((target / "table").path)
        .select(valid_df.columns)
    )
