"""Training data reports: label balance, converter coverage, label leakage and feature relevance."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_set,
    count_if,
    log,
    size,
    when,
)

from kinreach.functions import buckets
from kinreach.functions.times import hour_bitmask
from kinreach.models.encoding import TRAINING_TABLE_KEYS, explode_features, profiles
from kinreach.models.naive_bayes import filter_tables_with_both_labels
from kinreach.operators.activity import COOKIE_KEYS, USER_KEYS
from kinreach.operators.bounded import cross_join_campaigns
from kinreach.operators.features import IP_FEATURES, UA_HOUR_FEATURES, MODEL_FEATURES
from kinreach.operators.joins import bloom_prefilter, skew_join
from kinreach.operators.labels import (
    get_converter_pairs,
    converters,
    count_labels,
    with_converted_campaigns,
)
from kinreach.storage.scratch import materialize

CANDIDATE_FEATURES = (*MODEL_FEATURES, *IP_FEATURES, *UA_HOUR_FEATURES)
MUTUAL_INFORMATION_DECIMALS = 12


def validate_training_tables(training_rows: DataFrame) -> DataFrame:
    """Report each training table's label balance, constant features, encoded width, profiles and trainability."""
    cardinalities = [size(collect_set(feature)) for feature in MODEL_FEATURES]
    has_both_labels = (col("positives") > 0) & (col("negatives") > 0)
    table_stats = (
        profiles(training_rows)
        .groupBy(*TRAINING_TABLE_KEYS)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            sum((count == 1).cast("int") for count in cardinalities).alias(
                "constant_features"
            ),
            sum(count - 1 for count in cardinalities).alias("width"),
            F.count("*").alias("profiles"),
            count_if(has_both_labels).alias("mixed_profiles"),
        )
    )
    return table_stats.withColumn("trainable", has_both_labels)


def compute_converter_coverage(
    bids: DataFrame,
    pairs: DataFrame,
    conversions: DataFrame,
    days: DataFrame,
    cids: Sequence[str],
) -> DataFrame:
    """Count all converters, those in the id map and those with training bids, per campaign and log_day in ``days``."""
    campaign_converters = materialize(converters(conversions, cids))
    totals = campaign_converters.groupBy("cid").agg(
        F.sum("conversions").alias("conversions"), F.count("*").alias("converters")
    )
    daily_counts = _aggregate_converter_days(bids, pairs, campaign_converters).groupBy(
        "cid", "log_day"
    )
    daily_counts = daily_counts.agg(
        F.count("*").alias("mapped"), F.count("bids").alias("active")
    )
    campaign_days = cross_join_campaigns(days.select("log_day").distinct(), cids)
    return (
        campaign_days.join(totals, "cid", "left")
        .join(daily_counts, ["cid", "log_day"], "left")
        .fillna(0)
    )


def compare_conversion_weighting(
    bids: DataFrame, pairs: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Compare each converter's bid buckets with bids counted once and with bids counted once per conversion."""
    users = _aggregate_converter_days(
        bids, pairs, materialize(converters(conversions))
    ).dropna(subset="bids")
    bid_count = col("bids")
    weighted_count = col("bids") * col("conversions")
    hours = col("hours")
    return users.select(
        "cid",
        *USER_KEYS,
        "conversions",
        "bids",
        buckets.bidnum(bid_count).alias("bidnum_once"),
        buckets.bidnum(weighted_count).alias("bidnum_repeated"),
        buckets.bidhourrate(bid_count, hours).alias("bidhourrate_once"),
        buckets.bidhourrate(weighted_count, hours).alias("bidhourrate_repeated"),
    )


def _aggregate_converter_days(
    bids: DataFrame, pairs: DataFrame, campaign_converters: DataFrame
) -> DataFrame:
    """Aggregate ``bids`` and ``hours`` per converter and day in the id map. Both are null on days without bids.

    ``campaign_converters`` must be materialized. Converters are few, so the id map and then the bids are prefiltered
    to them before any shuffle.
    """
    converter_pairs = get_converter_pairs(
        bloom_prefilter(pairs, campaign_converters, ["agsid"]), campaign_converters
    )
    active_hours = bit_or(hour_bitmask(col("bid_hour"))).alias("hours")
    cookies = (
        bloom_prefilter(bids, converter_pairs, COOKIE_KEYS)
        .groupBy(*COOKIE_KEYS)
        .agg(F.count("*").alias("bids"), active_hours)
    )
    users = skew_join(converter_pairs, cookies, COOKIE_KEYS, "left").groupBy(
        "cid", *USER_KEYS, "conversions"
    )
    return users.agg(
        F.sum("bids").alias("bids"), bit_count(bit_or("hours")).alias("hours")
    )


def filter_gap(user_features: DataFrame) -> DataFrame:
    """Report daily training/serving skew: users seen only in scoring or training, and users whose features differ."""
    pivoted_features = [
        F.max(when(col("use") == use, col(feature))).alias(f"{use}_{feature}")
        for use in ("scoring", "training")
        for feature in MODEL_FEATURES
    ]
    in_scoring = col("scoring_hourcount").isNotNull()
    in_training = col("training_hourcount").isNotNull()
    mismatches = {
        feature: col(f"scoring_{feature}") != col(f"training_{feature}")
        for feature in MODEL_FEATURES
    }
    return (
        user_features.groupBy(*USER_KEYS)
        .agg(*pivoted_features)
        .groupBy("log_day")
        .agg(
            count_if(~in_training).alias("only_scoring"),
            count_if(~in_scoring).alias("only_training"),
            count_if(in_scoring & in_training).alias("in_both"),
            count_if(reduce(or_, mismatches.values())).alias("changed"),
            *(
                count_if(changed).alias(f"changed_{feature}")
                for feature, changed in mismatches.items()
            ),
        )
    )


def compute_mutual_information(
    examples: DataFrame, conversions: DataFrame, cids: Sequence[str]
) -> DataFrame:
    """Compute mutual information (nats) between each candidate feature and the label, per campaign with both labels."""
    feature_values = with_converted_campaigns(examples, conversions, cids).select(
        "converted", explode_features(CANDIDATE_FEATURES)
    )
    counts = filter_tables_with_both_labels(
        count_labels(feature_values, cids, ["feature", "value"]), ["cid"]
    )
    total_examples = col("all_negatives") + col("all_positives")
    marginal_prob = (col("negatives") + col("positives")) / total_examples

    def mi_term(label: str) -> Column:
        conditional_prob = col(label) / col(f"all_{label}")
        joint_prob = col(label) / total_examples
        return when(
            joint_prob > 0, joint_prob * log(conditional_prob / marginal_prob)
        ).otherwise(0)

    mutual_info = F.round(
        F.sum(mi_term("negatives") + mi_term("positives")), MUTUAL_INFORMATION_DECIMALS
    )
    cardinality = F.count("*").cast("int")
    return counts.groupBy("cid", "feature").agg(
        cardinality.alias("categories"), mutual_info.alias("information")
    )
