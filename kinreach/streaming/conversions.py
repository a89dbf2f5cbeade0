"""Streaming jobs that deduplicate conversion events and aggregate pre-conversion browsing activity."""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    col,
    collect_set,
    count,
    explode,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from kinreach.functions.times import parse_date, format_partition_hour, parse_timestamp
from kinreach.operators.activity import COOKIE_KEYS, sightings
from kinreach.operators.bounded import collect_bounded, collect_distinct_values
from kinreach.operators.joins import skew_join
from kinreach.operators.lead_ups import lead_ups
from kinreach.schemas import DATE, INT, LONG, MOMENT, STRING, make_schema
from kinreach.session import settings, run_concurrently
from kinreach.sources import lines
from kinreach.sources.bids import web_bids
from kinreach.storage.scratch import materialize
from kinreach.storage.tables import AppendResult, Table, TableStore, StoreVersion
from kinreach.streaming.batches import (
    DEFAULT_INTERVAL_SECONDS,
    start_store_stream,
    paced,
)
from kinreach.streaming.idmap import BatchIdMap, start_store_stream_with_idmap

# State is never evicted, so keep it on executor disks with RocksDB and checkpoint only each batch's changes.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

EVENT_KEY = ("cid", "agsid", "evid")
EVENTS = Table(
    "events",
    make_schema(
        cid=STRING,
        agsid=STRING,
        evid=STRING,
        first_hour=STRING,
        channel=STRING,
        device=STRING,
        deliveries=LONG,
        first_day=DATE,
    ),
    partition="first_day",
    key=("first_day", *EVENT_KEY),
)

CONVERSION_KEY = ("cid", "agsid", "conversion_hour")
CONVERSION_HOURS = Table(
    "conversion_hours",
    make_schema(cid=STRING, agsid=STRING, conversion_hour=STRING, conversion_day=DATE),
    partition="conversion_day",
)
HOURLY_SIGHTINGS = Table(
    "hourly_sightings",
    make_schema(
        bid_date=DATE,
        bid_hour=INT,
        log_day=DATE,
        aguserid=STRING,
        value=STRING,
        bids=LONG,
        last_time=MOMENT,
    ),
    partition="bid_date",
)
PRE_CONVERSION_ACTIVITY = Table(
    "lead_ups",
    make_schema(
        cid=STRING,
        agsid=STRING,
        conversion_hour=STRING,
        bidcount=LONG,
        hourcount=LONG,
        sitecount=LONG,
        last_time=STRING,
        conversion_day=DATE,
    ),
    partition="conversion_day",
    key=("conversion_day", *CONVERSION_KEY),
)


def keep_events(
    line_stream: DataFrame,
    store: TableStore,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Deduplicate conversion events into ``EVENTS``, keeping each event's first delivery and its delivery count.

    Events are tracked in Spark's RocksDB state store with no watermark, since duplicates can arrive at any time.
    Only changed events are upserted. If an event's ``first_day`` moves earlier, it is deleted from later partitions.
    """
    first_delivery = F.min(
        struct(format_partition_hour().alias("first_hour"), "channel", "device")
    )
    events = lines.conversions(line_stream).groupBy(*EVENT_KEY)
    events = events.agg(
        first_delivery.alias("first"),
        count("*").alias("deliveries"),
        collect_set("log_day").alias("days"),
    )

    def upsert_events(version: StoreVersion, changed_df: DataFrame) -> None:
        changed_df = materialize(
            changed_df.select("*", "first.*", array_min("days").alias("first_day"))
        )
        later_days = explode(array_remove("days", col("first_day"))).alias("first_day")
        version.upsert(
            EVENTS, changed_df, outdated=changed_df.select(*EVENT_KEY, later_days)
        )

    with settings(line_stream.sparkSession, ROCKSDB_STATE_CONFIG):
        return start_store_stream(events, store, upsert_events, interval_seconds)


def keep_quarantine(
    line_stream: DataFrame,
    store: TableStore,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Append malformed conversion lines, with their partition columns, to the store's ``quarantine`` folder."""
    malformed_df = lines.get_malformed_lines(line_stream, lines.MATCH_FORMAT)
    writer = paced(malformed_df, store.root / "quarantine_progress", interval_seconds)
    return writer.start((store.root / "quarantine").path, "parquet")


def start_pre_conversion_stream(
    line_stream: DataFrame,
    bid_stream: DataFrame,
    idmap_df: DataFrame,
    store: TableStore,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Maintain ``PRE_CONVERSION_ACTIVITY``: each converter's web activity in the 24 hours before each conversion hour.

    Either side can arrive first or arbitrarily late, so a stream-stream join would keep every bid in state forever,
    with all bids of a placeholder ID skewed into one partition. Instead, both sides are stored by date, with bids
    pre-aggregated by hour, and each batch recomputes only the conversions that are new or whose user has new bids
    on the same or previous day. If ``idmap_df`` is streaming, bids also count as new when their ID mapping arrives.
    """
    conversions = lines.conversions(line_stream).filter(col("agsid") != "")
    conversions = conversions.select(
        "cid",
        "agsid",
        format_partition_hour().alias("conversion_hour"),
        col("log_day").alias("conversion_day"),
    )
    bid_time = col("time")
    bids = web_bids(bid_stream).select(
        parse_date(bid_time).alias("bid_date"),
        "bid_hour",
        *COOKIE_KEYS,
        "site",
        parse_timestamp(bid_time).alias("last_time"),
    )

    def update_activity(
        version: StoreVersion, batch_df: DataFrame, idmap: BatchIdMap
    ) -> None:
        is_bid = col("bid_date").isNotNull()
        hourly_df = sightings(
            batch_df.filter(is_bid),
            ["bid_date", "bid_hour", *COOKIE_KEYS],
            latest=["last_time"],
        )
        append_tasks = [
            partial(version.append, HOURLY_SIGHTINGS, hourly_df),
            partial(
                version.append,
                CONVERSION_HOURS,
                batch_df.filter(~is_bid).select(conversions.columns).distinct(),
            ),
        ]
        new_bids, new_conversions = run_concurrently(
            idmap_df.sparkSession, append_tasks
        )
        stale_df = _get_conversions_with_new_bids(version, new_bids, idmap)
        affected_df = materialize(stale_df.unionByName(new_conversions.rows).distinct())
        lookback_dates = set(
            map(
                str,
                _with_adjacent_days(
                    collect_distinct_values(affected_df, "conversion_day"), -1
                ),
            )
        )
        if log_days := [
            day
            for day, bid_dates in version.progress["bid_dates"].items()
            if lookback_dates.intersection(bid_dates)
        ]:
            version.upsert(
                PRE_CONVERSION_ACTIVITY,
                lead_ups(
                    affected_df,
                    version.read(HOURLY_SIGHTINGS, lookback_dates),
                    idmap.on_days(log_days),
                ),
            )

    combined_stream = conversions.unionByName(bids, allowMissingColumns=True)
    return start_store_stream_with_idmap(
        combined_stream, idmap_df, store, update_activity, interval_seconds
    )


def _get_conversions_with_new_bids(
    version: StoreVersion, new_bids: AppendResult, idmap: BatchIdMap
) -> DataFrame:
    """Return the stored conversions of users with new bids, limited to the bid dates and the day after each.

    Also records each log_day's bid dates in ``version.progress``, for use when that day gets new ID mappings.
    """
    bid_dates = version.progress.setdefault("bid_dates", {})
    new_date_pairs = collect_bounded(
        new_bids.rows.selectExpr("string(log_day)", "string(bid_date)").distinct()
    )
    for log_day, bid_date in new_date_pairs:
        bid_dates[log_day] = sorted({*bid_dates.get(log_day, []), bid_date})
    affected_dates = {
        *new_bids.partitions,
        *(bid_date for day in idmap.new_days for bid_date in bid_dates.get(day, [])),
    }

    idmap_df = idmap.on_days({log_day for log_day, _ in new_date_pairs})
    users_with_new_bids = skew_join(
        idmap_df, new_bids.rows.select(*COOKIE_KEYS).distinct(), COOKIE_KEYS
    ).select("agsid")
    candidates_df = version.read(
        CONVERSION_HOURS,
        _with_adjacent_days(map(date.fromisoformat, affected_dates), +1),
    )
    return candidates_df.join(
        users_with_new_bids.union(idmap.new.select("agsid")).distinct(),
        "agsid",
        "left_semi",
    )


def _with_adjacent_days(days: Iterable[date], offset: int) -> set[date]:
    """Return ``days`` plus each day shifted by ``offset`` (+1 or -1), clamped to the supported date range."""
    boundary = date.max if offset > 0 else date.min
    return {
        included_day
        for day in days
        for included_day in (day, day if day == boundary else day + timedelta(offset))
    }
