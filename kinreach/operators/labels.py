"""Per-campaign conversion labels.

Labels are attached with a single join for all campaigns. Rows are replicated per campaign only after that join, and
after aggregation where possible, so shuffle volume does not grow with the number of campaigns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from kinreach.operators.activity import COOKIE_KEYS
from kinreach.operators.bounded import cross_join_campaigns
from kinreach.operators.joins import salted_join, skew_join
from kinreach.storage.scratch import materialize


def converters(conversions: DataFrame, cids: Sequence[str] | None = None) -> DataFrame:
    """Count conversions per campaign and agsid, including repeats, and add first_day if the input has a log_day.

    Each row counts as one conversion unless the input has a pre-aggregated ``conversions`` column.
    """
    if cids is not None:
        conversions = conversions.filter(col("cid").isin(list(cids)))
    date_aggs = (
        [F.min("log_day").alias("first_day")]
        if "log_day" in conversions.columns
        else []
    )
    count = (
        F.sum("conversions") if "conversions" in conversions.columns else F.count("*")
    )
    return conversions.groupBy("cid", "agsid").agg(
        count.alias("conversions"), *date_aggs
    )


def with_converted_campaigns(
    users: DataFrame, conversions: DataFrame, cids: Sequence[str], so_far: bool = False
) -> DataFrame:
    """Add ``converted``, an array of the distinct campaigns in ``cids`` in which the row's agsid converted.

    With ``so_far``, only conversions on or before the row's log_day count, which prevents leakage from later days.
    """
    entries = collect_list(struct("cid", "first_day") if so_far else struct("cid"))
    history = (
        converters(conversions, cids)
        .groupBy("agsid")
        .agg(sort_array(entries).alias("converted"))
    )
    eligible = (
        F.filter("converted", lambda entry: entry.first_day <= col("log_day"))
        if so_far
        else col("converted")
    )
    joined = skew_join(users, history, ["agsid"], "left")
    return joined.withColumn("converted", coalesce(eligible["cid"], array()))


def count_labels(
    labeled_df: DataFrame,
    cids: Sequence[str],
    by: Sequence[str],
    weight: Column | int = 1,
) -> DataFrame:
    """Count negatives and positives per campaign and ``by`` group in the output of ``with_converted_campaigns``."""
    counts = cross_join_campaigns(
        labeled_df.groupBy(*by, "converted").agg(F.sum(lit(weight)).alias("count")),
        cids,
    )
    is_positive = array_contains("converted", col("cid"))
    return counts.groupBy("cid", *by).agg(
        F.sum(when(is_positive, 0).otherwise(col("count"))).alias("negatives"),
        F.sum(when(is_positive, col("count")).otherwise(0)).alias("positives"),
    )


def join_pair_conversions(
    pairs: DataFrame, campaign_converters: DataFrame
) -> DataFrame:
    """Deduplicate pairs and add a map of each agsid's conversions by campaign, for ``campaign_conversion_count``."""
    by_campaign = map_from_entries(collect_list(struct("cid", "conversions"))).alias(
        "by_campaign"
    )
    return skew_join(
        pairs.distinct(),
        campaign_converters.groupBy("agsid").agg(by_campaign),
        ["agsid"],
        "left",
    )


def campaign_conversion_count() -> Column:
    """Return the conversion count for the row's cid. Expects ``join_pair_conversions`` output with a cid column."""
    return zeroifnull(try_element_at("by_campaign", col("cid")))


def label_pairs(
    pairs: DataFrame, conversions: DataFrame, cids: Sequence[str]
) -> DataFrame:
    """Return one row per distinct pair and campaign, with the agsid's conversion count and binary label."""
    count = campaign_conversion_count()
    return cross_join_campaigns(
        join_pair_conversions(pairs, converters(conversions, cids)), cids
    ).select(
        "cid",
        "log_day",
        "agsid",
        "aguserid",
        (count > 0).cast("int").alias("label"),
        count.alias("conversions"),
    )


def get_converter_pairs(pairs: DataFrame, campaign_converters: DataFrame) -> DataFrame:
    """Materialize each campaign's converters with their distinct pairs, dropping other pairs before deduplicating."""
    return materialize(skew_join(pairs, campaign_converters, ["agsid"]).distinct())


def get_converter_bids(
    bids: DataFrame, pairs: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Return one row per bid, paired agsid and campaign in which that agsid converted, weighted by conversion count."""
    weights = converters(conversions).select(
        "cid", "agsid", col("conversions").alias("weight")
    )
    converter_pairs = get_converter_pairs(pairs, weights)
    bid_columns = ["site", "time", "bid_hour", "ip", "browser"]
    joined = salted_join(
        bids.select(*COOKIE_KEYS, *bid_columns), converter_pairs, COOKIE_KEYS
    )
    return joined.select("cid", "log_day", "agsid", "aguserid", *bid_columns, "weight")
