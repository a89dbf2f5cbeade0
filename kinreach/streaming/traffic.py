"""Streaming bid metrics: usable traffic per hour and the reach of published audiences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    substring,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from kinreach.functions.times import (
    HOURS_PER_DAY,
    parse_date,
    partition_epoch_hour,
    hour_bitmask,
    epoch_hour,
    hours_in,
)
from kinreach.operators.activity import COOKIE_KEYS
from kinreach.operators.joins import bloom_prefilter, skew_join
from kinreach.schemas import DATE, INT, LONG, STRING, make_schema
from kinreach.sources.bids import is_complete, web_bids
from kinreach.storage.scratch import materialize
from kinreach.storage.tables import Table, TableStore, StoreVersion
from kinreach.streaming.batches import DEFAULT_INTERVAL_SECONDS, start_store_stream
from kinreach.streaming.idmap import BatchIdMap, start_store_stream_with_idmap

HOURLY_VISITORS = Table(
    "hourly_visitors",
    make_schema(
        tenant=STRING,
        bid_hour=STRING,
        aguserid=STRING,
        bids=LONG,
        incomplete=LONG,
        late=LONG,
    ),
    partition="bid_hour",
)
HOURLY_TRAFFIC = Table(
    "hourly_traffic",
    make_schema(
        tenant=STRING, bid_hour=STRING, bids=LONG, ids=LONG, incomplete=LONG, late=LONG
    ),
)

MEMBER_KEY = ("cid", "agsid")
COOKIE_HOURS = Table(
    "cookie_hours",
    make_schema(log_day=DATE, aguserid=STRING, hours=INT),
    partition="log_day",
)
MEMBER_HOURS = Table(
    "member_hours",
    make_schema(cid=STRING, agsid=STRING, log_day=DATE, hours=INT),
    partition="log_day",
)
# A member gets an additional row only when late data contains an earlier hour.
FIRST_HOURS = Table("first_hours", make_schema(cid=STRING, agsid=STRING, hour=LONG))
AUDIENCE_REACH = Table(
    "audience_reach",
    make_schema(
        cid=STRING, log_day=DATE, log_hour=INT, seen=LONG, first_seen=LONG, reached=LONG
    ),
)


def start_hourly_traffic_stream(
    bid_stream: DataFrame,
    store: TableStore,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Maintain ``HOURLY_TRAFFIC``: web bid and distinct cookie counts per exchange and event-time hour.

    Each micro-batch adds its counts to the stored totals. A cookie increments ``ids`` only on its first occurrence
    in an hour, so a batch reads only the visitor partitions for the hours it contains.
    """
    visitor_keys = ["tenant", "bid_hour", "aguserid"]
    metric_cols = ["bids", "ids", "incomplete", "late"]

    def process_batch(version: StoreVersion, bids: DataFrame) -> None:
        visitors = bids.groupBy(*visitor_keys).agg(
            count("*").alias("bids"),
            count_if("incomplete").alias("incomplete"),
            count_if("late").alias("late"),
        )
        appended = version.append(
            HOURLY_VISITORS, visitors.hint("rebalance", "bid_hour")
        )
        returning_visitors = (
            bloom_prefilter(appended.earlier, appended.rows, visitor_keys)
            .select(*visitor_keys, lit(0).alias("ids"))
            .distinct()
        )
        deltas = (
            appended.rows.join(returning_visitors, visitor_keys, "left")
            .fillna(1, "ids")
            .select(HOURLY_TRAFFIC.schema.names)
        )
        grouped_by_hour = deltas.unionByName(version.read(HOURLY_TRAFFIC)).groupBy(
            "tenant", "bid_hour"
        )
        version.replace(
            HOURLY_TRAFFIC,
            grouped_by_hour.agg(*(F.sum(name).alias(name) for name in metric_cols)),
        )

    bid_date = parse_date(col("time"))
    bids = web_bids(bid_stream).select(
        "tenant",
        substring("time", 1, len("yyyy-MM-dd HH")).alias("bid_hour"),
        "aguserid",
        (~is_complete()).alias("incomplete"),
        (partition_epoch_hour() > epoch_hour(bid_date, col("bid_hour"))).alias("late"),
    )
    return start_store_stream(bids, store, process_batch, interval_seconds)


def start_audience_reach_stream(
    bid_stream: DataFrame,
    member_pairs: DataFrame,
    store: TableStore,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Maintain ``AUDIENCE_REACH``: active members, new members and cumulative reach per campaign and partition hour.

    ``member_pairs`` may be static or streaming. Each micro-batch reads the ID pairs and hours for the days it affects,
    plus each member's first-seen hour. If out-of-order data changes that hour, the member is counted in the earlier
    hour instead.
    """

    def process_batch(
        version: StoreVersion, bids: DataFrame, idmap: BatchIdMap
    ) -> None:
        new_hours = _record_new_member_hours(version, bids, idmap)
        first_hour_agg = F.min("hour").alias("hour")
        previous_hour_agg = F.min("hour").alias("former")
        stored_first_hours = (
            version.read(FIRST_HOURS)
            .join(new_hours, list(MEMBER_KEY), "left_semi")
            .groupBy(*MEMBER_KEY)
            .agg(previous_hour_agg)
        )
        first_hours = (
            new_hours.groupBy(*MEMBER_KEY)
            .agg(first_hour_agg)
            .join(stored_first_hours, list(MEMBER_KEY), "left")
        )
        first_hours = materialize(
            first_hours.filter(isnull("former") | (col("hour") < col("former")))
        )
        version.append(FIRST_HOURS, first_hours)

        counts = (
            version.read(AUDIENCE_REACH)
            .select("cid", partition_epoch_hour().alias("hour"), "seen", "first_seen")
            .union(new_hours.select("cid", "hour", lit(1), lit(0)))
            .union(first_hours.select("cid", "hour", lit(0), lit(1)))
            .union(
                first_hours.dropna(subset="former").select(
                    "cid", "former", lit(0), lit(-1)
                )
            )
        )
        version.replace(AUDIENCE_REACH, _compute_reach(counts))

    bids = web_bids(bid_stream).select(*COOKIE_KEYS, "log_hour")
    return start_store_stream_with_idmap(
        bids, member_pairs, store, process_batch, interval_seconds
    )


def _record_new_member_hours(
    version: StoreVersion, bids: DataFrame, idmap: BatchIdMap
) -> DataFrame:
    """Store each member's active hours that no earlier batch recorded, and return one row per member and epoch ``hour``."""
    cookie_hours = bids.groupBy(*COOKIE_KEYS).agg(
        bit_or(hour_bitmask(col("log_hour"))).alias("hours")
    )
    appended = version.append(COOKIE_HOURS, cookie_hours)
    from_new_bids = skew_join(
        idmap.on_days(appended.partitions), appended.rows, COOKIE_KEYS
    )
    from_new_pairs = skew_join(
        idmap.new, version.read(COOKIE_HOURS, idmap.new_days), COOKIE_KEYS
    )
    member_day_keys = [*MEMBER_KEY, "log_day"]
    batch_hours = materialize(
        from_new_bids.unionByName(from_new_pairs).select(*member_day_keys, "hours")
    )
    stored_hours = version.read(
        MEMBER_HOURS, {*appended.partitions, *idmap.new_days}
    ).join(batch_hours, member_day_keys, "left_semi")
    combined = batch_hours.unionByName(
        stored_hours.withColumnRenamed("hours", "earlier"), allowMissingColumns=True
    )
    new_hours_mask = (
        bit_or("hours")
        .bitwiseAND(bitwise_not(zeroifnull(bit_or("earlier"))))
        .alias("hours")
    )
    new_hours = (
        combined.groupBy(member_day_keys).agg(new_hours_mask).filter(col("hours") != 0)
    )
    exploded_hours = version.append(MEMBER_HOURS, new_hours).rows.withColumn(
        "log_hour", explode(hours_in(col("hours")))
    )
    return exploded_hours.select(*MEMBER_KEY, partition_epoch_hour().alias("hour"))


def _compute_reach(counts: DataFrame) -> DataFrame:
    hourly_counts = counts.groupBy("cid", "hour").agg(
        F.sum("seen").alias("seen"), F.sum("first_seen").alias("first_seen")
    )
    return hourly_counts.withColumns(
        {
            "log_day": date_from_unix_date(
                floor(col("hour") / HOURS_PER_DAY).cast("int")
            ),
            "log_hour": pmod("hour", HOURS_PER_DAY).cast("int"),
            "reached": F.sum("first_seen").over(
                Window.partitionBy("cid").orderBy("hour")
            ),
        }
    )
