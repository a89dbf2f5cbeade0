"""Incremental merges that keep tables up to date without rescanning the full logs.

Each job commits its progress atomically with the data, so replaying a batch is a no-op and a failed job leaves the
previous table version readable. Each job returns whether it changed anything.
"""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from kinreach import schemas
from kinreach.functions.times import parse_date, format_partition_hour, parse_timestamp
from kinreach.operators.activity import activity, sightings
from kinreach.operators.bounded import (
    collect_distinct_values,
    create_local_df,
    materialize_lookup,
)
from kinreach.operators.joins import bloom_prefilter, skew_join
from kinreach.schemas import BOOLEAN, DATE, INT, LONG, MOMENT, STRING, make_schema
from kinreach.session import run_concurrently
from kinreach.sources import lines
from kinreach.sources.bids import web_bids
from kinreach.storage.folders import InputNotReadyError
from kinreach.storage.tables import Table, TableStore

CURRENT_TAGS_TABLE = Table(
    "current_tags",
    make_schema(
        cid=STRING,
        uid=STRING,
        tag=STRING,
        first_day=DATE,
        last_day=DATE,
        runs=INT,
        active=BOOLEAN,
    ),
    partition="cid",
)
PAIR_HISTORY_TABLE = Table(
    "pair_history",
    make_schema(agsid=STRING, aguserid=STRING, valid_from=DATE, valid_to=DATE),
    partition="valid_to",
)
CONVERTERS_TABLE = Table(
    "converters",
    make_schema(
        cid=STRING,
        agsid=STRING,
        conversions=LONG,
        first_hour=STRING,
        last_hour=STRING,
        channel=STRING,
        device=STRING,
    ),
    partition="cid",
)
MERGED_FOLDERS_TABLE = Table(
    "merged_folders", make_schema(cid=STRING, log_day=DATE, log_hour=INT)
)
MALFORMED_CONVERSIONS_TABLE = Table("malformed_conversions", schemas.MATCH_LINES_SCHEMA)
COOKIE_OBSERVATIONS_TABLE = Table(
    "cookie_sightings",
    make_schema(
        bid_date=DATE,
        aguserid=STRING,
        value=STRING,
        bids=LONG,
        hours=INT,
        last_time=MOMENT,
    ),
    partition="bid_date",
)
COOKIE_ACTIVITY_TABLE = Table(
    "cookie_activity",
    make_schema(
        bid_date=DATE,
        aguserid=STRING,
        bidcount=LONG,
        hourcount=LONG,
        sitecount=LONG,
        last_time=STRING,
    ),
    partition="bid_date",
    key=("bid_date", "aguserid"),
)


def upsert_tags(
    store: TableStore,
    tag_lines: DataFrame,
    run_day: date,
    concurrent_task: Callable[[], None] = lambda: None,
    campaigns: Collection[str] | None = None,
) -> bool:
    """Upsert one run day's tag files into ``CURRENT_TAGS_TABLE``, rewriting only campaigns with a new file.

    ``concurrent_task`` is always called. It runs in parallel with the merge, which commits only if both succeed.
    Pass ``campaigns`` to skip a scan of the files; it must list exactly the campaigns that have lines on that day.
    """
    version = store.latest()
    merged_days = version.progress.setdefault("run_days", {})
    day_lines = tag_lines.filter(col("run_day") == run_day)
    batch_cids = (
        collect_distinct_values(day_lines, "cid")
        if campaigns is None
        else sorted(set(campaigns))
    )
    cids = [
        cid for cid in batch_cids if run_day.isoformat() not in merged_days.get(cid, [])
    ]
    if not cids:
        concurrent_task()
        return False
    for cid in cids:
        merged_days.setdefault(cid, []).append(run_day.isoformat())

    entries = lines.parse_tag_entries(day_lines.filter(col("cid").isin(cids))).filter(
        col("uid") != ""
    )
    day_col = lit(run_day)
    updates = entries.select("cid", "uid", "tag").withColumns(
        {"first_day": day_col, "last_day": day_col, "runs": lit(0)}
    )
    # Count the day as one run even if the user has duplicate lines. Group by uid first because it sorts fastest.
    run_count = F.sum("runs") + F.max((col("runs") == 0).cast("int"))
    merged = (
        updates.unionByName(version.read(CURRENT_TAGS_TABLE, cids).drop("active"))
        .groupBy("uid", "cid")
        .agg(
            F.max(struct("last_day", "tag"))["tag"].alias("tag"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            run_count.cast("int").alias("runs"),
        )
    )
    latest_days = [(cid, date.fromisoformat(max(merged_days[cid]))) for cid in cids]
    merged = merged.join(
        create_local_df(
            tag_lines.sparkSession, latest_days, make_schema(cid=STRING, latest=DATE)
        ),
        "cid",
    )
    merged = merged.withColumn("active", col("last_day") == col("latest"))
    run_concurrently(
        tag_lines.sparkSession,
        [partial(version.replace, CURRENT_TAGS_TABLE, merged, cids), concurrent_task],
    )
    version.commit()
    return True


def merge_idmap_snapshot(store: TableStore, idmap_lines: DataFrame, day: date) -> bool:
    """Merge the next daily snapshot into ``PAIR_HISTORY_TABLE`` (SCD Type 2). Closed rows are never reread.

    A day with no lines is skipped, so a missing delivery does not close every pair.
    """
    version = store.latest()
    merged_days = version.progress.setdefault("snapshots", [])
    day_lines = idmap_lines.filter(col("log_day") == day)
    if day.isoformat() in merged_days or day_lines.isEmpty():
        return False
    if merged_days and day.isoformat() < merged_days[-1]:
        raise ValueError(
            f"snapshots must be merged in order, but {day} lies before {merged_days[-1]}"
        )
    merged_days.append(day.isoformat())

    snapshot = lines.parse_id_pairs(day_lines).select(
        "agsid", "aguserid", col("log_day").alias("valid_from")
    )
    open_partitions = [None]
    is_expired = F.max("valid_from") < lit(day)
    history = (
        snapshot.unionByName(
            version.read(PAIR_HISTORY_TABLE, open_partitions).drop("valid_to")
        )
        .groupBy("agsid", "aguserid")
        .agg(
            F.min("valid_from").alias("valid_from"),
            when(is_expired, lit(day)).alias("valid_to"),
        )
    )
    version.replace(PAIR_HISTORY_TABLE, history, open_partitions)
    version.commit()
    return True


def upsert_converters(store: TableStore, match_lines: DataFrame) -> bool:
    """Upsert complete hourly conversion partitions into ``CONVERTERS_TABLE``, skipping those already merged.

    Partitions may arrive in any order. A campaign's hour is never split across batches, so ``last_hour`` alone
    determines which batch supplies the channel and device.
    """
    version = store.latest()
    partition_cols = MERGED_FOLDERS_TABLE.schema.names
    batch_partitions = match_lines.select(partition_cols).distinct()
    new_partitions = materialize_lookup(
        batch_partitions.join(
            version.read(MERGED_FOLDERS_TABLE), partition_cols, "left_anti"
        )
    )
    cids = collect_distinct_values(new_partitions, "cid")
    if not cids:
        return False

    new_lines = match_lines.join(new_partitions, partition_cols, "left_semi")
    hour = format_partition_hour()
    updates = lines.conversions(new_lines).withColumns(
        {"conversions": lit(1), "first_hour": hour, "last_hour": hour}
    )
    merged = (
        updates.unionByName(
            version.read(CONVERTERS_TABLE, cids), allowMissingColumns=True
        )
        .groupBy("agsid", "cid")
        .agg(
            F.sum("conversions").alias("conversions"),
            F.min("first_hour").alias("first_hour"),
            F.max(struct("last_hour", "evid", "channel", "device")).alias("last"),
        )
        .select("*", "last.*")
    )
    write_tasks = [
        partial(version.replace, CONVERTERS_TABLE, merged, cids),
        partial(version.append, MERGED_FOLDERS_TABLE, new_partitions.hint("rebalance")),
        partial(
            version.append,
            MALFORMED_CONVERSIONS_TABLE,
            lines.get_malformed_lines(new_lines, lines.MATCH_FORMAT),
        ),
    ]
    run_concurrently(match_lines.sparkSession, write_tasks)
    version.commit()
    return True


def read_stored_conversions(store: TableStore, cids: Collection[str]) -> DataFrame:
    """Read ``CONVERTERS_TABLE`` as a substitute for the conversion log.

    Each row aggregates a user's ``conversions`` for one campaign; ``log_day`` is the date of the first one.
    """
    version = store.latest()
    if not version.number:
        raise InputNotReadyError(f"{store.root.path} holds no converter table")
    first_day = parse_date(col("first_hour")).alias("log_day")
    return version.read(CONVERTERS_TABLE, cids).select(
        "cid", "agsid", "conversions", first_day
    )


def merge_bid_day(store: TableStore, bid_log: DataFrame, log_day: date) -> bool:
    """Merge the web bids that arrived on ``log_day`` into ``COOKIE_ACTIVITY_TABLE``, partitioned by event date.

    Distinct counts are not additive, so the underlying observations are stored too. Only cookies with new bids are
    recomputed.
    """
    version = store.latest()
    merged_days = version.progress.setdefault("log_days", [])
    if log_day.isoformat() in merged_days:
        return False
    merged_days.append(log_day.isoformat())

    key_cols = ["bid_date", "aguserid"]
    latest_cols = ["last_time"]
    bids = web_bids(bid_log.filter(col("log_day") == log_day))
    bids = bids.withColumns(
        {"bid_date": parse_date(col("time")), "last_time": parse_timestamp(col("time"))}
    )
    appended = version.append(
        COOKIE_OBSERVATIONS_TABLE, sightings(bids, key_cols, latest=latest_cols)
    )
    if not appended.partitions:
        return False
    affected_keys = appended.rows.select(key_cols).distinct()
    existing_df = skew_join(
        bloom_prefilter(appended.earlier, appended.rows, key_cols),
        affected_keys,
        key_cols,
        "left_semi",
    )
    observations = appended.rows.unionByName(existing_df)
    updates = activity(observations, key_cols, latest=latest_cols).withColumn(
        "last_time", col("last_time").cast("string")
    )
    version.upsert(COOKIE_ACTIVITY_TABLE, updates)
    version.commit()
    return True
