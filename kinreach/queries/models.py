"""Holdout evaluation of the audience model, and training of challenger models.

Queries that save models accept an output ``folder``. If it is omitted, the models are discarded when the job ends.
"""

from pyspark.sql import DataFrame, SparkSession

from kinreach.models import challengers, evaluation, segments, spark_ml, wide
from kinreach.operators.activity import USER_KEYS
from kinreach.operators.features import user_features
from kinreach.operators.user_agents import FamilyRules
from kinreach.plans import artifacts
from kinreach.queries.rehearsal import resolve_output_folder
from kinreach.reports.selections import compute_rollback_impact
from kinreach.session import run_concurrently
from kinreach.sources.archive import Archive
from kinreach.storage.folders import Folder
from kinreach.storage.scratch import materialize


def model_next_run_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's AUC and log loss on its campaign's next training table."""
    return evaluation.evaluate_on_next_run(Archive(spark, sf_dir).training_rows())


def model_feature_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeat the next-run evaluation with one feature removed at a time to measure its contribution."""
    return evaluation.run_feature_ablation(Archive(spark, sf_dir).training_rows())


def model_smoothing_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each campaign's best smoothing parameter by cross-validation over its run days."""
    return evaluation.cross_validate_smoothing(Archive(spark, sf_dir).training_rows())


def spark_ml_model_scores(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Save each campaign's current encoder and model in Spark ML format, then reload them and score all users."""
    archive = Archive(spark, sf_dir)
    model_dir = resolve_output_folder(spark, folder, "spark_ml_models")
    return spark_ml.score(
        _archive_models_and_build_features(archive, model_dir, latest_only=True),
        model_dir,
    ).select("cid", *USER_KEYS, "p0")


def model_archive_compare(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive every run's model in Spark ML format and report the impact of rolling back to an earlier one."""
    archive = Archive(spark, sf_dir)
    model_dir = resolve_output_folder(spark, folder, "spark_ml_models")
    users = _archive_models_and_build_features(archive, model_dir, latest_only=False)
    audience_sizes = archive.audience_sizes()
    active_models = {
        (cid, run_day): model
        for (cid, run_day), model in spark_ml.list_archived_models(model_dir).items()
        if cid in audience_sizes
    }
    return compute_rollback_impact(
        users,
        spark_ml.score_profiles(users, active_models),
        list(active_models),
        audience_sizes,
    )


def wide_model_scores(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit and save a wide naive Bayes model per active campaign, then score all users with the saved models."""
    archive = Archive(spark, sf_dir)
    wide_features = wide.wide_cases(
        archive.web_bids(), archive.pairs(), FamilyRules(archive.ua_rules())
    )
    models = wide.fit(wide_features, archive.conversions(), archive.cids())
    return wide.score(
        wide_features,
        artifacts.save(
            models, resolve_output_folder(spark, folder, "wide_models"), "cid"
        ),
    )


def logistic_model_train(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit and save a regularised logistic regression per campaign, and return the saved weights."""
    weights = challengers.train_logistic(Archive(spark, sf_dir).training_rows())
    return artifacts.save(
        weights, resolve_output_folder(spark, folder, "logistic_models"), "cid"
    )


def tree_model_scores(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit and save a random forest on each campaign's earlier training rows, then score its latest rows."""
    return challengers.fit_and_score_forests(
        Archive(spark, sf_dir).training_rows(),
        resolve_output_folder(spark, folder, "forests"),
    )


def user_segments(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster each user-day into one of eight activity segments and save the segment means."""
    archive = Archive(spark, sf_dir)
    users = materialize(
        user_features(archive.bid_log(), archive.pairs()).select(
            *USER_KEYS, *segments.COUNT_COLUMNS
        )
    )
    segmented_users = segments.with_segments(users)
    artifacts.save(
        segments.segment_means(segmented_users),
        resolve_output_folder(spark, folder, "segment_means"),
    )
    return segmented_users


def _archive_models_and_build_features(
    archive: Archive, model_dir: Folder, latest_only: bool
) -> DataFrame:
    """Archive the models and materialize the user features concurrently, and return the features."""
    actions = [
        lambda: materialize(user_features(archive.bid_log(), archive.pairs())),
        lambda: spark_ml.archive(archive.training_rows(), model_dir, latest_only),
    ]
    return run_concurrently(archive.spark, actions)[0]
