"""Approximate aggregations using bounded, mergeable sketches, where an exact result would shuffle every id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
)

# 2^14 registers give a standard error of 0.8%, in at most 16 KB per site and day.
HLL_PRECISION_BITS = 14

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

HEAVY_HITTER_COLUMNS = ("aguserid", "ip", "site")
# Tracking this many items bounds each count's error at 0.025% of all bids, so the threshold below reports every
# value with a share of at least 0.5% and none with less than 0.4%.
MAX_TRACKED_ITEMS = 10_000
HEAVY_HITTER_MIN_SHARE = 0.0045
MERGE_GROUPS = 256


def build_daily_site_sketches(bids: DataFrame) -> DataFrame:
    """Return the bid count and a HyperLogLog sketch of visitors per non-empty site and day."""
    visitor_sketch = hll_sketch_agg("aguserid", HLL_PRECISION_BITS).alias("visitors")
    return (
        bids.filter(col("site") != "")
        .groupBy("site", "log_day")
        .agg(count("*").alias("bids"), visitor_sketch)
    )


def estimate_site_reach(sketches: DataFrame) -> DataFrame:
    """Return each site's bid count and estimated distinct visitors per day and across all days (period 'all')."""
    daily = sketches.select(
        "site", col("log_day").cast("string").alias("period"), "bids", "visitors"
    )
    overall = sketches.groupBy("site").agg(
        lit("all").alias("period"),
        F.sum("bids").alias("bids"),
        hll_union_agg("visitors").alias("visitors"),
    )
    return daily.unionByName(overall).select(
        "site", "period", "bids", hll_sketch_estimate("visitors").alias("reach")
    )


def estimate_activity_quantiles(users: DataFrame) -> DataFrame:
    """Estimate the daily ``PERCENTILES`` of the three activity counts and the two hourly rates."""
    measures = {
        name: col(name).cast("double")
        for name in ("hourcount", "sitecount", "bidcount")
    }
    measures["bids_per_hour"] = col("bidcount") / col("hourcount")
    measures["sites_per_hour"] = col("sitecount") / col("hourcount")
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summaries = [
        struct(
            lit(name).alias("measure"),
            percentile_approx(value, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for name, value in measures.items()
    ]
    percentile_estimates = explode(
        map_from_arrays(lit(list(PERCENTILES)), "estimates")
    ).alias("percent", "estimate")
    return (
        users.groupBy("log_day")
        .agg(count("*").alias("users"), array(*summaries).alias("summaries"))
        .select("log_day", "users", inline("summaries"))
        .select("log_day", "measure", "users", percentile_estimates)
        .select("log_day", "measure", "percent", "users", "estimate")
    )


def find_heavy_hitters(bids: DataFrame) -> DataFrame:
    """Find cookie ids, IPs and sites whose estimated share of a day's bids is at least ``HEAVY_HITTER_MIN_SHARE``.

    Only frequent-item sketches are shuffled. They are merged in two stages, so no single task has to read a sketch
    from every input partition.
    """
    partial_agg = bids.withColumn(
        "merge_group", pmod(spark_partition_id(), lit(MERGE_GROUPS))
    )
    partial_agg = partial_agg.groupBy("log_day", "merge_group").agg(
        count("*").alias("bids"),
        *(
            expr(f"approx_top_k_accumulate({field}, {MAX_TRACKED_ITEMS})").alias(field)
            for field in HEAVY_HITTER_COLUMNS
        ),
    )
    merged = partial_agg.groupBy("log_day").agg(
        F.sum("bids").alias("day_bids"),
        *(
            expr(f"approx_top_k_combine({field}, {MAX_TRACKED_ITEMS})").alias(field)
            for field in HEAVY_HITTER_COLUMNS
        ),
    )
    most_frequent = inline(
        expr(f"approx_top_k_estimate(sketch, {int(2 / HEAVY_HITTER_MIN_SHARE)})")
    )
    return (
        merged.unpivot(
            ["log_day", "day_bids"], list(HEAVY_HITTER_COLUMNS), "field", "sketch"
        )
        .select(
            "log_day", "field", most_frequent.alias("value", "estimate"), "day_bids"
        )
        .filter(
            col("value").isNotNull()
            & (col("estimate") >= HEAVY_HITTER_MIN_SHARE * col("day_bids"))
        )
    )
