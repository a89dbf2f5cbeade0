"""Queries that score users with each campaign's current model and report on the scores."""

from pyspark.sql import DataFrame, SparkSession

from kinreach.models import naive_bayes
from kinreach.operators.allocation import allocate_exclusive_audiences
from kinreach.operators.features import user_features
from kinreach.operators.labels import with_converted_campaigns
from kinreach.operators.selection import select_top_users, score_and_rank_profiles
from kinreach.reports import scoring, selections
from kinreach.session import run_concurrently
from kinreach.sources.archive import Archive
from kinreach.storage.scratch import materialize


def user_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute ``p0``, the probability of not converting, per active user, day and campaign."""
    users, scorecards = _build_features_and_scorecards(Archive(spark, sf_dir))
    return naive_bayes.score_for_campaigns(users, scorecards).select(
        "cid", "log_day", "agsid", "p0"
    )


def audience_new_prospects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select each active campaign's daily audience from the users who have not converted yet."""
    archive = Archive(spark, sf_dir)
    (users, scorecards), audience_sizes = (
        _build_features_and_scorecards(archive),
        archive.audience_sizes(),
    )
    users = materialize(
        with_converted_campaigns(
            users, archive.conversions(), list(audience_sizes), so_far=True
        )
    )
    return select_top_users(
        users, score_and_rank_profiles(users, scorecards, audience_sizes)
    ).select("cid", "log_day", "agsid", "p0", "place")


def audience_exclusive_allocation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allocate each day's users to disjoint audiences, with the active campaigns selecting in turn."""
    archive = Archive(spark, sf_dir)
    users, scorecards = _build_features_and_scorecards(archive)
    return allocate_exclusive_audiences(
        materialize(users), scorecards, archive.audience_sizes()
    )


def audience_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the future converters that each day's audience of new prospects would have included."""
    archive = Archive(spark, sf_dir)
    return selections.backtest_audiences(
        *_build_features_and_scorecards(archive),
        archive.conversions(),
        archive.audience_sizes()
    )


def audience_traits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare feature value frequencies in each daily audience with those among all scored users."""
    archive = Archive(spark, sf_dir)
    return selections.compute_audience_traits(
        *_build_features_and_scorecards(archive), archive.audience_sizes()
    )


def unseen_value_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the users each model cannot score because they have a feature value unseen in training."""
    return scoring.count_unseen_value_drops(
        *_build_features_and_scorecards(Archive(spark, sf_dir))
    )


def score_reach_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the users and converters reached at each score threshold, to help choose an audience size."""
    archive = Archive(spark, sf_dir)
    return scoring.compute_reach_curve(
        *_build_features_and_scorecards(archive), archive.conversions()
    )


def approx_audience_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the score threshold that fills each active campaign's audience, without ranking individual users."""
    archive = Archive(spark, sf_dir)
    return scoring.compute_audience_cutoff(
        *_build_features_and_scorecards(archive), archive.audience_sizes()
    )


def model_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted and observed conversion rates. Models trained on downsampled negatives overpredict."""
    archive = Archive(spark, sf_dir)
    return scoring.compute_calibration(
        *_build_features_and_scorecards(archive), archive.conversions()
    )


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure feature drift between each day's users and the non-converters the current models were trained on."""
    archive = Archive(spark, sf_dir)
    return scoring.compute_feature_drift(
        user_features(archive.bid_log(), archive.pairs()), archive.training_rows()
    )


def _build_features_and_scorecards(archive: Archive) -> list[DataFrame]:
    """Return daily user features and each campaign's scorecard, fitted on its latest table with both classes."""
    return run_concurrently(
        archive.spark,
        [
            lambda: user_features(archive.bid_log(), archive.pairs()),
            lambda: naive_bayes.build_scorecards(
                naive_bayes.get_latest_models(naive_bayes.fit(archive.training_rows())),
                ["cid"],
            ),
        ],
    )
