"""Challenger naive Bayes model with additional IP address, bucketed hour and user agent features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from kinreach.models import naive_bayes
from kinreach.operators.activity import (
    COOKIE_KEYS,
    USER_KEYS,
    sightings,
    aggregate_user_activity,
)
from kinreach.operators.bounded import (
    collect_distinct_values,
    cross_join_campaigns,
    materialize_lookup,
)
from kinreach.operators.features import (
    IP_FEATURES,
    UA_HOUR_FEATURES,
    ALL_ATTRIBUTES,
    candidate_feature_columns,
)
from kinreach.operators.joins import skew_join
from kinreach.operators.labels import count_labels, with_converted_campaigns
from kinreach.operators.user_agents import FamilyRules, with_ua_family
from kinreach.storage.scratch import materialize

WIDE_FEATURES = (
    "sitenum",
    "bidnum",
    "bidhourrate",
    "sitehourrate",
    *IP_FEATURES,
    *UA_HOUR_FEATURES,
)

# Sentinel indicator appended to every example so that label totals are counted in the same pass.
_EVERY_CASE = ""


def wide_cases(
    bids_df: DataFrame, pairs_df: DataFrame, rules: FamilyRules
) -> DataFrame:
    """Build ``indicators`` such as 'sitenum=3' per day and agsid: one per non-null feature and user agent family.

    The rule table bounds the number of families, and therefore the array length. The result is materialized.
    """
    sightings_df = materialize(sightings(bids_df, COOKIE_KEYS, ALL_ATTRIBUTES))
    user_agents_df = bids_df.select(*COOKIE_KEYS, "ua")
    ua_families = skew_join(
        pairs_df.distinct(),
        with_ua_family(user_agents_df, rules).distinct(),
        COOKIE_KEYS,
    ).groupBy(*USER_KEYS)
    ua_families = ua_families.agg(
        collect_set(concat(lit("uafamily="), "uafamily")).alias("families")
    )
    feature_indicators = [
        concat(lit(f"{name}="), col(name).cast("int").cast("string"))
        for name in WIDE_FEATURES
    ]
    indicators = concat(
        array_compact(array(*feature_indicators)), sort_array("families")
    ).alias("indicators")
    features_df = aggregate_user_activity(
        sightings_df, pairs_df, USER_KEYS, ALL_ATTRIBUTES
    ).select(*USER_KEYS, *candidate_feature_columns())
    return materialize(
        features_df.join(ua_families, list(USER_KEYS)).select(*USER_KEYS, indicators)
    )


def fit(
    examples_df: DataFrame, conversions_df: DataFrame, cids: Sequence[str]
) -> DataFrame:
    """Fit a model for each campaign with both labels, returning the slot, priors and thetas per indicator.

    All campaigns train on the same examples, so an indicator has the same slot in every model.
    """
    labeled_df = with_converted_campaigns(examples_df, conversions_df, cids).withColumn(
        "indicator", explode(array_append("indicators", _EVERY_CASE))
    )
    campaign_window = Window.partitionBy("cid")
    counts_df = count_labels(labeled_df, cids, ["indicator"]).withColumns(
        {
            "all_negatives": F.max("negatives").over(campaign_window),
            "all_positives": F.max("positives").over(campaign_window),
        }
    )
    total_negatives = col("all_negatives")
    total_positives = col("all_positives")
    return counts_df.filter(
        (col("indicator") != _EVERY_CASE)
        & (total_negatives > 0)
        & (total_positives > 0)
    ).select(
        "cid",
        "indicator",
        (row_number().over(campaign_window.orderBy("indicator")) - 1).alias("slot"),
        naive_bayes.smoothed_probability(
            total_negatives, total_negatives + total_positives
        ).alias("prior0"),
        naive_bayes.smoothed_probability(
            total_positives, total_negatives + total_positives
        ).alias("prior1"),
        naive_bayes.smoothed_probability(col("negatives"), total_negatives).alias(
            "theta0"
        ),
        naive_bayes.smoothed_probability(col("positives"), total_positives).alias(
            "theta1"
        ),
    )


def score(examples_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compute p0 for every example and model. Examples are encoded once, ignoring out-of-vocabulary indicators."""
    slot_weights = struct(
        "slot",
        naive_bayes.absent_log_odds().alias("absent"),
        (naive_bayes.present_log_odds() - naive_bayes.absent_log_odds()).alias("gain"),
    )
    scorecards_df = models_df.groupBy("cid").agg(
        F.max(naive_bayes.prior_log_odds()).alias("prior"),
        sort_array(collect_list(slot_weights)).alias("slots"),
    )
    all_absent_log_odds = aggregate("slots.absent", "prior", lambda acc, x: acc + x)
    scorecards_df = materialize_lookup(
        scorecards_df.select(
            "cid",
            all_absent_log_odds.alias("none_set"),
            col("slots.gain").alias("gains"),
        )
    )

    vocabulary = lit(collect_distinct_values(models_df, "indicator")).cast(
        "array<string>"
    )
    active_slots = transform(
        "indicators", lambda name: (array_position(vocabulary, name) - 1).cast("int")
    )
    encoded_df = cross_join_campaigns(
        examples_df.select(*USER_KEYS, active_slots.alias("own_slots")),
        naive_bayes.list_scored_campaigns(scorecards_df),
    )
    log_odds = aggregate(
        "own_slots", "none_set", lambda acc, slot: acc + zeroifnull(get("gains", slot))
    )
    return encoded_df.join(scorecards_df, "cid").select(
        "cid", *USER_KEYS, naive_bayes.negative_class_probability(log_odds).alias("p0")
    )
