"""Bernoulli naive Bayes over one-hot features, fitted for many training tables in a single job.

Fitting only requires counts, and the log odds are a sum with one term per feature. Each model therefore reduces to a
single-row *scorecard*, and scoring takes a broadcast join and five map lookups, without building a feature vector.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    inline,
    lit,
    log,
    log1p,
    struct,
    when,
)

from kinreach.models.encoding import (
    TRAINING_TABLE_KEYS,
    index_feature_values,
    lookup_feature_value,
    profiles,
    count_feature_values,
    value_map_aggs,
)
from kinreach.operators.bounded import (
    collect_bounded,
    cross_join_campaigns,
    materialize_lookup,
)
from kinreach.operators.features import MODEL_FEATURES

# Scores are rounded to this many decimals before comparison so that ties do not depend on floating-point noise.
SCORE_DECIMALS = 9


def smoothed_probability(
    count: Column, total: Column, smoothing: Column | float = 1.0
) -> Column:
    """Return the probability of a binary outcome with additive (Laplace) smoothing."""
    return (count + smoothing) / (total + 2 * smoothing)


def filter_tables_with_both_labels(
    counts_df: DataFrame, keys: Sequence[str] = TRAINING_TABLE_KEYS
) -> DataFrame:
    """Filter feature value counts to tables with both labels, adding per-table all_negatives and all_positives."""
    feature_window = Window.partitionBy(*keys, "feature")
    totals = {
        f"all_{label}": F.sum(label).over(feature_window)
        for label in ("negatives", "positives")
    }
    return counts_df.withColumns(totals).filter(
        (col("all_negatives") > 0) & (col("all_positives") > 0)
    )


def fit_from_counts(
    counts_df: DataFrame,
    keys: Sequence[str] = TRAINING_TABLE_KEYS,
    smoothing: Column | float = 1.0,
) -> DataFrame:
    """Fit models from ``count_feature_values`` output, returning encoder rows with prior0, prior1, theta0 and theta1.

    Tables with only one label produce no model. A dropped value has null thetas; its row marks it as seen in training.
    """
    total_negatives = col("all_negatives")
    total_positives = col("all_positives")
    has_slot = ~col("dropped")
    return index_feature_values(
        filter_tables_with_both_labels(counts_df, keys), keys
    ).select(
        *keys,
        "feature",
        "value",
        "row_count",
        "idx",
        "slot",
        smoothed_probability(
            total_negatives, total_negatives + total_positives, smoothing
        ).alias("prior0"),
        smoothed_probability(
            total_positives, total_negatives + total_positives, smoothing
        ).alias("prior1"),
        when(
            has_slot, smoothed_probability(col("negatives"), total_negatives, smoothing)
        ).alias("theta0"),
        when(
            has_slot, smoothed_probability(col("positives"), total_positives, smoothing)
        ).alias("theta1"),
    )


def fit(training_df: DataFrame, keys: Sequence[str] = TRAINING_TABLE_KEYS) -> DataFrame:
    """Fit a model for every training table that has both labels."""
    return fit_from_counts(
        count_feature_values(profiles(training_df, keys), keys), keys
    )


def get_latest_models(models_df: DataFrame) -> DataFrame:
    """Return the model with the latest run_day for each campaign."""
    latest_run_day = F.max("run_day").over(Window.partitionBy("cid"))
    return (
        models_df.withColumn("latest", latest_run_day)
        .filter(col("run_day") == col("latest"))
        .drop("latest")
    )


def parameters(
    models_df: DataFrame, keys: Sequence[str] = TRAINING_TABLE_KEYS
) -> DataFrame:
    """Unpivot the models to one row per label and slot, with its prior and theta."""
    label_structs = [
        struct(
            lit(label).alias("label"),
            *(col(f"{name}{label}").alias(name) for name in ("prior", "theta")),
        )
        for label in (0, 1)
    ]
    params_df = models_df.dropna(subset="slot").select(
        "*", inline(array(*label_structs))
    )
    return params_df.select(
        *keys, "label", "slot", "feature", "value", "prior", "theta"
    )


def present_log_odds() -> Column:
    """Return a slot's contribution to the conversion log odds when it is set."""
    return log(col("theta1") / col("theta0"))


def absent_log_odds() -> Column:
    """Return a slot's contribution to the conversion log odds when it is not set."""
    return log1p(-col("theta1")) - log1p(-col("theta0"))


def prior_log_odds() -> Column:
    """Return the prior log odds of conversion."""
    return log(col("prior1") / col("prior0"))


def build_scorecards(models_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one row per model with its prior log odds and, per feature, a map from value to log odds contribution."""
    feature_window = Window.partitionBy(*keys, "feature").orderBy("idx")
    all_absent_log_odds = F.sum(absent_log_odds()).over(
        feature_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    points = coalesce(all_absent_log_odds, lit(0.0)) + coalesce(
        present_log_odds() - absent_log_odds(), lit(0.0)
    )
    grouped_models = (
        models_df.repartition(*keys).withColumn("points", points).groupBy(*keys)
    )
    return materialize_lookup(
        grouped_models.agg(
            F.max(prior_log_odds()).alias("base_points"),
            *value_map_aggs("points", "points"),
        )
    )


def log_odds(features: Sequence[str] = MODEL_FEATURES) -> Column:
    """Return the conversion log odds of a row joined to a scorecard, or null if a value was unseen in training."""
    return sum(
        (lookup_feature_value(feature, "points") for feature in features),
        col("base_points"),
    )


def negative_class_probability(positive_log_odds: Column) -> Column:
    """Return the score p0, the probability of label 0. Lower scores mean a user is more similar to converters."""
    return 1 / (1 + exp(positive_log_odds))


def round_score(p0: Column | str = "p0") -> Column:
    """Round a score to the precision used for ranking and comparison."""
    return F.round(p0, SCORE_DECIMALS)


def score(
    df: DataFrame, scorecards_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add p0 using the scorecard that matches on ``join_keys``. Rows with an unseen value get a null p0."""
    return df.join(scorecards_df, list(join_keys)).select(
        *df.columns, negative_class_probability(log_odds()).alias("p0")
    )


def list_scored_campaigns(scorecards_df: DataFrame) -> list[str]:
    """Return the sorted IDs of campaigns that have a scorecard."""
    return sorted({row.cid for row in collect_bounded(scorecards_df.select("cid"))})


def score_for_campaigns(df: DataFrame, scorecards_df: DataFrame) -> DataFrame:
    """Score every row against each campaign's scorecard, adding cid and p0 and dropping rows with an unseen value."""
    return score(
        cross_join_campaigns(df, list_scored_campaigns(scorecards_df)),
        scorecards_df,
        ["cid"],
    ).dropna(subset="p0")
