"""Performance reports for the current models on each day's users.

Users are aggregated by feature profile before being joined to campaigns, so only profiles are scored, and the
window functions below run over score levels or feature values, never over individual users.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    floor,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    map_values,
    map_zip_with,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from kinreach.models import naive_bayes
from kinreach.models.encoding import (
    explode_features,
    lookup_feature_value,
    profiles,
    count_feature_values,
)
from kinreach.operators.bounded import (
    create_local_df,
    cross_join_campaigns,
    materialize_lookup,
)
from kinreach.operators.features import MODEL_FEATURES
from kinreach.operators.labels import with_converted_campaigns
from kinreach.operators.selection import count_users_by_profile
from kinreach.schemas import CAMPAIGNS_SCHEMA

RUN_COLUMNS = ("cid", "log_day")
MAX_CALIBRATION_BIN = 9


def count_unseen_value_drops(users: DataFrame, scorecards: DataFrame) -> DataFrame:
    """Count users dropped from scoring for unseen feature values, in total and by feature, per campaign and day."""
    counts = cross_join_campaigns(
        count_users_by_profile(users), naive_bayes.list_scored_campaigns(scorecards)
    ).join(scorecards, "cid")
    return counts.groupBy(*RUN_COLUMNS).agg(
        F.sum("users").alias("users"),
        _sum_users_if(naive_bayes.log_odds().isNull()).alias("dropped"),
        *(
            _sum_users_if(lookup_feature_value(name, "points").isNull()).alias(
                f"unseen_{name}"
            )
            for name in MODEL_FEATURES
        ),
    )


def compute_reach_curve(
    users: DataFrame, scorecards: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Count users and converters per campaign, day and score level, with running totals from the best (lowest) p0."""
    levels = _score_labelled_profiles(users, scorecards, conversions).groupBy(
        *RUN_COLUMNS, naive_bayes.round_score().alias("p0")
    )
    score_window = Window.partitionBy(*RUN_COLUMNS).orderBy("p0")
    return levels.agg(
        F.sum("users").alias("users"),
        _sum_users_if(col("converter")).alias("converters"),
    ).select(
        *RUN_COLUMNS,
        row_number().over(score_window).alias("level"),
        "p0",
        "users",
        "converters",
        F.sum("users").over(score_window).alias("reach"),
        F.sum("converters").over(score_window).alias("converters_reached"),
    )


def compute_audience_cutoff(
    users: DataFrame, scorecards: DataFrame, audience_sizes: Mapping[str, int]
) -> DataFrame:
    """Find the score cutoff that fills each campaign's daily audience, with user counts below and at or below it.

    Scores have low cardinality, so their histogram is bounded in size and gives the exact cutoff.
    """
    scored = naive_bayes.score_for_campaigns(count_users_by_profile(users), scorecards)
    levels = scored.groupBy(
        *RUN_COLUMNS, naive_bayes.round_score().alias("cutoff")
    ).agg(F.sum("users").alias("users"))
    run_window = Window.partitionBy(*RUN_COLUMNS)
    total = F.sum("users").over(run_window)
    reach = F.sum("users").over(run_window.orderBy("cutoff"))
    return (
        levels.join(
            create_local_df(
                users.sparkSession, list(audience_sizes.items()), CAMPAIGNS_SCHEMA
            ),
            "cid",
        )
        .select(
            *RUN_COLUMNS,
            total.alias("scored"),
            least("audience_size", total).alias("target"),
            "cutoff",
            (reach - col("users")).alias("below"),
            reach.alias("at_or_below"),
        )
        .filter((col("below") < col("target")) & (col("at_or_below") >= col("target")))
    )


def compute_calibration(
    users: DataFrame, scorecards: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Compute the predicted and observed conversion rates and the lift per campaign and p0 bin of width 0.1."""
    bin_index = floor(
        naive_bayes.round_score().cast(f"decimal(10, {naive_bayes.SCORE_DECIMALS})")
        * 10
    )
    bins = _score_labelled_profiles(users, scorecards, conversions).groupBy(
        "cid", least(bin_index, lit(MAX_CALIBRATION_BIN)).cast("int").alias("band")
    )
    bins = bins.agg(
        F.sum("users").alias("cases"),
        _sum_users_if(col("converter")).alias("converted"),
        (F.sum(col("users") * (1 - col("p0"))) / F.sum("users")).alias("predicted"),
    )
    campaign_window = Window.partitionBy("cid")
    observed_rate = col("converted") / col("cases")
    base_rate = F.sum("converted").over(campaign_window) / F.sum("cases").over(
        campaign_window
    )
    return bins.withColumns(
        {"observed": observed_rate, "lift": try_divide(observed_rate, base_rate)}
    )


def compute_feature_drift(users: DataFrame, training_rows: DataFrame) -> DataFrame:
    """Compute the population stability index per campaign, day and feature against the current model's negatives."""
    trainable = naive_bayes.filter_tables_with_both_labels(
        count_feature_values(profiles(training_rows))
    )
    negative_counts = map_from_entries(
        collect_list(struct("value", "negatives"))
    ).alias("baseline")
    baselines = (
        naive_bayes.get_latest_models(trainable)
        .filter(col("negatives") > 0)
        .groupBy("cid", "feature")
        .agg(negative_counts)
    )
    daily_counts = (
        users.select("log_day", explode_features())
        .groupBy("log_day", "feature", "value")
        .count()
    )
    daily_counts = daily_counts.groupBy("log_day", "feature").agg(
        map_from_entries(collect_list(struct("value", "count"))).alias("daily")
    )

    def laplace_smooth(_: Column, baseline: Column, current: Column) -> Column:
        return struct(
            (zeroifnull(baseline) + 1).alias("before"),
            (zeroifnull(current) + 1).alias("now"),
        )

    smoothed = daily_counts.join(materialize_lookup(baselines), "feature").select(
        *RUN_COLUMNS,
        "feature",
        inline(map_values(map_zip_with("baseline", "daily", laplace_smooth))),
    )
    feature_window = Window.partitionBy(*RUN_COLUMNS, "feature")
    shares = smoothed.withColumns(
        {
            name: col(name) / F.sum(name).over(feature_window)
            for name in ("before", "now")
        }
    )
    psi = F.sum((col("now") - col("before")) * log(col("now") / col("before")))
    return shares.groupBy(*RUN_COLUMNS, "feature").agg(
        count("*").cast("int").alias("categories"), psi.alias("psi")
    )


def _score_labelled_profiles(
    users: DataFrame, scorecards: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Return scored profile counts, split by whether their users ever converted in the campaign."""
    labelled = with_converted_campaigns(
        users, conversions, naive_bayes.list_scored_campaigns(scorecards)
    )
    scored = naive_bayes.score_for_campaigns(
        count_users_by_profile(labelled, "converted"), scorecards
    )
    return scored.withColumn("converter", array_contains("converted", col("cid"))).drop(
        "converted"
    )


def _sum_users_if(condition: Column) -> Column:
    return F.sum(when(condition, col("users")).otherwise(0))
