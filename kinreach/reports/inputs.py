"""Data quality reports for the raw logs: dropped, late, duplicate and unmatched records."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
    zeroifnull,
)

from kinreach.functions.text import LineFormat, digest
from kinreach.functions.times import (
    parse_date,
    partition_epoch_hour,
    epoch_hour,
    hour_of,
    is_readable,
)
from kinreach.operators.activity import COOKIE_KEYS
from kinreach.operators.joins import skew_join
from kinreach.sources.bids import FILTER_STATUSES, is_complete, verdict
from kinreach.sources.lines import IDMAP_FORMAT, MATCH_FORMAT, TAG_FORMAT
from kinreach.storage.scratch import materialize

BID_PARTITION_COLUMNS = ("tenant", "log_day")


def count_bids_by_filter_status(bid_log: DataFrame) -> DataFrame:
    """Count total rows, rows in each filter status and rows used for training, per exchange and day."""

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    # Training also accepts empty ids. Only those few rows need a time check here, since verdict() skips it for them.
    valid_time = (col("verdict") == "web_bids") | (
        (col("verdict") == "empty_id") & is_readable(col("time"))
    )
    classified = bid_log.withColumn("verdict", verdict()).withColumn(
        "trainable", is_complete() & valid_time
    )
    status_counts = classified.groupBy(
        *BID_PARTITION_COLUMNS, "verdict", "trainable"
    ).count()
    return status_counts.groupBy(*BID_PARTITION_COLUMNS).agg(
        F.sum("count").alias("total"),
        *(
            sum_counts_if(col("verdict") == status).alias(status)
            for status in FILTER_STATUSES
        ),
        sum_counts_if(col("trainable")).alias("training_bids"),
    )


def summarize_bid_delivery(bid_log: DataFrame) -> DataFrame:
    """Count early, on-time, late and duplicate bids per exchange and day, with arrival delay measured in hours.

    Duplicates are the total minus the first occurrences. Rows are compared by hash to avoid shuffling wide rows.
    """
    time = col("time")
    delays = bid_log.withColumn(
        "delay",
        when(
            is_readable(time),
            partition_epoch_hour() - epoch_hour(parse_date(time), hour_of(time)),
        ),
    )
    delay = col("delay")
    delay_stats = delays.groupBy(*BID_PARTITION_COLUMNS).agg(
        count("*").alias("total"),
        count_if(delay.isNull()).alias("unreadable"),
        count_if(delay < 0).alias("early"),
        count_if(delay == 0).alias("on_time"),
        count_if(delay > 0).alias("late"),
        F.max(delay).alias("max_delay"),
    )
    row_hash = digest(
        *(
            name
            for name in bid_log.columns
            if name not in (*BID_PARTITION_COLUMNS, "log_hour")
        )
    )
    first_seen = bid_log.groupBy("tenant", row_hash).agg(
        F.min("log_day").alias("log_day")
    )
    first_seen = first_seen.groupBy(*BID_PARTITION_COLUMNS).count()
    duplicates = col("total") - zeroifnull("count")
    return (
        delay_stats.join(first_seen, list(BID_PARTITION_COLUMNS), "left")
        .withColumn("repeats", duplicates)
        .drop("count")
    )


def summarize_malformed_lines(
    idmap_lines: DataFrame, match_lines: DataFrame, tag_lines: DataFrame
) -> DataFrame:
    """Count malformed lines per text source, day and field count, with their share of that day's lines."""
    reports = [
        _count_malformed_by_field_count(
            "idmap_lines", idmap_lines, "log_day", IDMAP_FORMAT
        ),
        _count_malformed_by_field_count(
            "match_lines", match_lines, "log_day", MATCH_FORMAT
        ),
        _count_malformed_by_field_count("tag_lines", tag_lines, "run_day", TAG_FORMAT),
    ]
    return reduce(DataFrame.unionByName, reports)


def _count_malformed_by_field_count(
    source: str, lines: DataFrame, day_column: str, line_format: LineFormat
) -> DataFrame:
    grouped = lines.groupBy(
        col(day_column).alias("folder_day"),
        line_format.field_count(col("line")).alias("field_count"),
    )
    share = col("bad_lines") / F.sum("bad_lines").over(Window.partitionBy("folder_day"))
    shares = grouped.agg(count("*").alias("bad_lines")).withColumn("share", share)
    return shares.filter(~line_format.accepts(col("field_count"))).select(
        lit(source).alias("source"), "*"
    )


def id_fanout(pairs: DataFrame) -> DataFrame:
    """Return a histogram of ids by fan-out, with each bin's share of the pairs, per day and side of the id map."""
    ids = pairs.distinct().unpivot("log_day", ["agsid", "aguserid"], "side", "id")
    fanout = ids.groupBy("log_day", "side", "id").agg(count("*").alias("partners"))
    pair_count = col("ids") * col("partners")
    share = pair_count / F.sum(pair_count).over(Window.partitionBy("log_day", "side"))
    histogram = fanout.groupBy("log_day", "side", "partners").agg(
        count("*").alias("ids")
    )
    return histogram.withColumn("pair_share", share)


def compute_id_match_rate(bids: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the bids and cookies that match the id map, and the rows a join would produce, per exchange and day.

    Both sides are pre-aggregated per cookie, so the join here never fans out.
    """
    cookie_bids = bids.groupBy("tenant", *COOKIE_KEYS).agg(count("*").alias("bids"))
    fanout = pairs.distinct().groupBy(*COOKIE_KEYS).agg(count("*").alias("partners"))
    joined = cookie_bids.join(fanout, list(COOKIE_KEYS), "left").fillna(0, "partners")
    is_matched = col("partners") > 0
    counts = joined.groupBy(*BID_PARTITION_COLUMNS).agg(
        F.sum("bids").alias("bids"),
        count("*").alias("ids"),
        F.sum(when(is_matched, col("bids")).otherwise(0)).alias("matched_bids"),
        count_if(is_matched).alias("matched_ids"),
        F.sum(col("bids") * col("partners")).alias("joined_rows"),
    )
    return counts.withColumn("match_rate", col("matched_bids") / col("bids"))


def count_conversions_by_source(conversions: DataFrame) -> DataFrame:
    """Count conversions, distinct events, converters and first-time converters per campaign, day, channel and device."""
    group_keys = ["cid", "log_day", "channel", "device"]
    events = materialize(conversions.groupBy(*group_keys, "agsid", "evid").count())
    first_conversions = events.groupBy("cid", "agsid").agg(
        F.min("log_day").alias("first_day")
    )
    return (
        skew_join(events, first_conversions, ["cid", "agsid"])
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("conversions"),
            count_distinct(nullif("evid", lit(""))).alias("events"),
            count_distinct("agsid").alias("converters"),
            count_distinct(
                when(col("log_day") == col("first_day"), col("agsid"))
            ).alias("new_converters"),
        )
    )
