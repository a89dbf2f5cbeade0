"""Converter web activity in the 24-hour lookback window before the hour of each conversion.

A range join would replicate every bid into up to 24 windows. Instead, each bid is emitted twice, for its own date and
for the next, with a 24-bit mask (``marks``) of the hours on that date whose window contains it. Bids, hours and sites
are counted per bitmask, and each conversion sums the counts whose mask has the bit for its hour set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    date_add,
    getbit,
    inline,
    lit,
    struct,
)

from kinreach.functions.times import HOURS_PER_DAY, hour_bitmask, hour_of
from kinreach.operators.activity import COOKIE_KEYS
from kinreach.operators.crowds import count_distinct_by_bitmask, find_hot_cookies
from kinreach.operators.joins import bloom_prefilter, skew_join
from kinreach.storage.scratch import materialize

CONVERTER_DAY_KEY = ("agsid", "conversion_day")
COOKIE_DAY_KEY = (*COOKIE_KEYS, "conversion_day")

# Few users convert on a given day, so the user threshold for hot cookie candidates is lower than the default.
CONVERTER_CROWD_SIZE = 20


def lead_ups(
    conversions: DataFrame, hourly_sightings: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add bidcount, hourcount, sitecount and last_time to conversions, dropping those with no bids in their window.

    ``conversions`` must be materialized and deduplicated.
    """
    converters = conversions.select(*CONVERTER_DAY_KEY).distinct()
    converter_pairs = skew_join(
        bloom_prefilter(pairs, conversions, ["agsid"]), converters, ["agsid"]
    )
    converter_pairs = materialize(converter_pairs.distinct())
    sightings_df = _with_lookback_bitmask(
        bloom_prefilter(hourly_sightings, converter_pairs, COOKIE_KEYS)
    )
    counts = _get_active_hours(sightings_df, converter_pairs).unionByName(
        _sites(sightings_df, converter_pairs), allowMissingColumns=True
    )
    sums = [F.sum(name).alias(name) for name in ("bidcount", "hourcount", "sitecount")]
    return (
        conversions.join(counts, list(CONVERTER_DAY_KEY))
        .filter(getbit("marks", hour_of(col("conversion_hour"))) == 1)
        .groupBy(*conversions.columns)
        .agg(*sums, F.max("last_time").cast("string").alias("last_time"))
    )


def _with_lookback_bitmask(hourly_sightings: DataFrame) -> DataFrame:
    """Emit each row twice, with bitmasks of the later hours on its date and the next date's hours up to its own."""
    next_day_mask = 2 * hour_bitmask(col("bid_hour")) - 1
    day_masks = [
        (col("bid_date"), 2**HOURS_PER_DAY - 1 - next_day_mask),
        (date_add("bid_date", 1), next_day_mask),
    ]
    structs = (
        struct(day.alias("conversion_day"), mask.alias("marks"))
        for day, mask in day_masks
    )
    return hourly_sightings.select("*", inline(array(*structs)))


def _get_active_hours(seen: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per converter and hour with bids. Each hour has a unique bitmask."""
    aggs = [F.sum("bids").alias("bids"), F.max("last_time").alias("last_time")]
    cookie_hours = seen.groupBy(*COOKIE_DAY_KEY, "marks").agg(*aggs)
    user_hours = (
        pairs.join(cookie_hours, list(COOKIE_DAY_KEY))
        .groupBy(*CONVERTER_DAY_KEY, "marks")
        .agg(*aggs)
    )
    return user_hours.withColumnRenamed("bids", "bidcount").withColumn(
        "hourcount", lit(1)
    )


def _sites(seen: DataFrame, pairs: DataFrame) -> DataFrame:
    cookie_sites = seen.groupBy(*COOKIE_DAY_KEY, "value").agg(
        bit_or("marks").alias("marks")
    )
    hot_cookies = find_hot_cookies(cookie_sites, pairs, crowd_size=CONVERTER_CROWD_SIZE)
    return count_distinct_by_bitmask(
        cookie_sites, pairs, CONVERTER_DAY_KEY, hot_cookies
    ).withColumnRenamed("values", "sitecount")
