"""Holdout evaluation of the naive Bayes model. Each method scores profiles, not users, so it scans the input once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    inline,
    lead,
    lit,
    log1p,
    row_number,
    struct,
    try_divide,
    when,
)

from kinreach.models import naive_bayes
from kinreach.models.encoding import (
    TRAINING_TABLE_KEYS,
    label_count_aggs,
    profiles,
    count_feature_values,
)
from kinreach.operators.features import MODEL_FEATURES
from kinreach.storage.scratch import materialize

SMOOTHING_GRID = (0.1, 1.0, 10.0, 100.0)


def evaluate_on_next_run(training_df: DataFrame) -> DataFrame:
    """Compute the AUC and log loss of each model on its campaign's next training table."""
    test_df = _build_next_run_test_sets(training_df).withColumn(
        "log_odds", naive_bayes.log_odds()
    )
    return quality(test_df, [*TRAINING_TABLE_KEYS, "test_day"])


def run_feature_ablation(training_df: DataFrame) -> DataFrame:
    """Compute ``evaluate_on_next_run`` metrics with each feature excluded, on the rows the full model can score.

    The model treats features as independent, so excluding one only drops its term and requires no refit.
    """

    def build_variant(excluded_feature: str) -> Column:
        log_odds = naive_bayes.log_odds(
            [feature for feature in MODEL_FEATURES if feature != excluded_feature]
        )
        return struct(
            lit(excluded_feature).alias("left_out"),
            when(col("scorable"), log_odds).alias("log_odds"),
        )

    variants = map(build_variant, ("none", *MODEL_FEATURES))
    test_df = _build_next_run_test_sets(training_df).withColumn(
        "scorable", naive_bayes.log_odds().isNotNull()
    )
    test_df = test_df.select(
        *TRAINING_TABLE_KEYS, "negatives", "positives", inline(array(*variants))
    )
    scored_count = (col("positives") + col("negatives")).alias("scored")
    return quality(test_df, [*TRAINING_TABLE_KEYS, "left_out"]).select(
        *TRAINING_TABLE_KEYS, "left_out", scored_count, "auc", "log_loss"
    )


def cross_validate_smoothing(
    training_df: DataFrame, smoothing_grid: Sequence[float] = SMOOTHING_GRID
) -> DataFrame:
    """Compute leave-one-day-out log loss per campaign and smoothing value, and flag each campaign's best value."""
    holdout_df = materialize(profiles(training_df))
    model_keys = [*TRAINING_TABLE_KEYS, "smoothing"]
    counts_df = _leave_one_day_out_counts(holdout_df).withColumn(
        "smoothing", explode(lit(list(smoothing_grid)))
    )
    scorecards_df = naive_bayes.build_scorecards(
        naive_bayes.fit_from_counts(
            counts_df.repartition(*model_keys), model_keys, col("smoothing")
        ),
        model_keys,
    )
    scored_df = (
        holdout_df.join(scorecards_df, list(TRAINING_TABLE_KEYS))
        .withColumn("log_odds", naive_bayes.log_odds())
        .dropna(subset="log_odds")
    )
    row_count = F.sum(col("negatives") + col("positives"))
    losses_df = scored_df.groupBy("cid", "smoothing").agg(
        row_count.alias("scored"), (F.sum(_log_loss()) / row_count).alias("log_loss")
    )
    loss_window = Window.partitionBy("cid").orderBy(
        F.round("log_loss", naive_bayes.SCORE_DECIMALS), "smoothing"
    )
    return losses_df.withColumn("best", row_number().over(loss_window) == 1)


def quality(test_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute auc, log_loss and counts of scored positives, scored negatives and skipped rows per key.

    Rows with a null ``log_odds`` are skipped. AUC uses cumulative sums over distinct scores to avoid comparing
    every positive with every negative.
    """
    score_level = naive_bayes.round_score(
        naive_bayes.negative_class_probability(col("log_odds"))
    ).alias("level")
    levels_df = test_df.groupBy(*keys, score_level).agg(
        *label_count_aggs(), F.sum(_log_loss()).alias("loss")
    )
    is_scored = col("level").isNotNull()
    positives, negatives = (
        when(is_scored, col(name)).otherwise(0) for name in ("positives", "negatives")
    )
    higher_ranked_positives = (
        F.sum(positives).over(Window.partitionBy(*keys).orderBy("level"))
        - positives / 2
    )
    return (
        levels_df.withColumn("wins", negatives * higher_ranked_positives)
        .groupBy(*keys)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.sum(
                when(is_scored, 0).otherwise(col("positives") + col("negatives"))
            ).alias("skipped"),
            try_divide(
                F.sum("wins"), F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
            try_divide(F.sum("loss"), F.sum(positives + negatives)).alias("log_loss"),
        )
    )


def _build_next_run_test_sets(training_df: DataFrame) -> DataFrame:
    """Join each table's profiles (test_day) to the scorecard fitted on its campaign's previous table (run_day)."""
    profiles_df = materialize(profiles(training_df))
    scorecards_df = naive_bayes.build_scorecards(
        naive_bayes.fit_from_counts(count_feature_values(profiles_df)),
        TRAINING_TABLE_KEYS,
    )
    next_day = lead("run_day").over(Window.partitionBy("cid").orderBy("run_day"))
    day_pairs_df = (
        profiles_df.select(*TRAINING_TABLE_KEYS)
        .distinct()
        .withColumn("test_day", next_day)
    )
    return (
        profiles_df.withColumnRenamed("run_day", "test_day")
        .join(day_pairs_df, ["cid", "test_day"])
        .join(scorecards_df, list(TRAINING_TABLE_KEYS))
    )


def _leave_one_day_out_counts(profiles_df: DataFrame) -> DataFrame:
    """Compute each fold's feature value counts by subtracting the held-out table from its campaign's totals."""
    totals_df = count_feature_values(profiles_df, ["cid"]).join(
        profiles_df.select(*TRAINING_TABLE_KEYS).distinct(), "cid"
    )
    negated_holdout_df = count_feature_values(profiles_df).withColumns(
        {name: -col(name) for name in ("negatives", "positives")}
    )
    fold_counts_df = (
        totals_df.unionByName(negated_holdout_df)
        .groupBy(*TRAINING_TABLE_KEYS, "feature", "value")
        .agg(*label_count_aggs())
    )
    return fold_counts_df.filter(col("negatives") + col("positives") > 0)


def _log_loss() -> Column:
    """Return the total log loss of a profile's rows, in a form that does not overflow for large log odds."""
    log_odds = col("log_odds")
    misclassified_count = when(log_odds > 0, col("negatives")).otherwise(
        col("positives")
    )
    row_count = col("negatives") + col("positives")
    margin = F.abs(log_odds)
    return misclassified_count * margin + row_count * log1p(exp(-margin))
