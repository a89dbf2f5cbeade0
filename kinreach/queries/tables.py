"""Queries that build tables incrementally from scratch. Each reprocesses some input, as after a restart."""

from pyspark.sql import DataFrame, SparkSession

from kinreach.operators.bounded import collect_distinct_values
from kinreach.plans import merges
from kinreach.sources.archive import Archive
from kinreach.sources.replay import batch_id_by_arrival
from kinreach.storage.scratch import new_scratch_folder
from kinreach.storage.tables import TableStore

NUM_CONVERSION_BATCHES = 3


def tag_store_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the tag files one run day at a time and return each user's current tag per campaign."""
    tag_lines = Archive(spark, sf_dir).tag_lines()
    store = TableStore(new_scratch_folder(spark, "tags"))
    for run_day in _repeat_last_batch(collect_distinct_values(tag_lines, "run_day")):
        merges.upsert_tags(store, tag_lines, run_day)
    return store.read(merges.CURRENT_TAGS_TABLE)


def idmap_history_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the daily ID map snapshots and return the validity intervals of each ID pair.

    The merge stops halfway, then restarts from the first snapshot.
    """
    idmap_lines = Archive(spark, sf_dir).idmap_lines()
    store_dir = new_scratch_folder(spark, "pair_history")
    days = collect_distinct_values(idmap_lines, "log_day")
    for days_to_merge in (days[: len(days) // 2], days):
        store = TableStore(store_dir)
        for day in days_to_merge:
            merges.merge_idmap_snapshot(store, idmap_lines, day)
    return TableStore(store_dir).read(merges.PAIR_HISTORY_TABLE)


def converter_table_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the hourly conversion partitions in three batches and return each campaign's converters."""
    match_lines = Archive(spark, sf_dir).match_lines()
    store = TableStore(new_scratch_folder(spark, "converters"))
    batch_id_col = batch_id_by_arrival(match_lines, NUM_CONVERSION_BATCHES)
    for batch_id in _repeat_last_batch(list(range(NUM_CONVERSION_BATCHES))):
        merges.upsert_converters(store, match_lines.filter(batch_id_col == batch_id))
    return store.read(merges.CONVERTERS_TABLE)


def activity_table_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the bid log one day at a time and return each cookie's activity by event date."""
    bid_log = Archive(spark, sf_dir).bid_log()
    store = TableStore(new_scratch_folder(spark, "activity"))
    for log_day in _repeat_last_batch(collect_distinct_values(bid_log, "log_day")):
        merges.merge_bid_day(store, bid_log, log_day)
    return store.read(merges.COOKIE_ACTIVITY_TABLE)


def _repeat_last_batch(batches: list) -> list:
    return batches + batches[-1:]
