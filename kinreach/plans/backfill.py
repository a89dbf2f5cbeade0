"""Backfill point-in-time audiences for all campaigns, using only the data available on each historical day."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinreach.models import naive_bayes
from kinreach.models.encoding import count_feature_values
from kinreach.operators.features import (
    MODEL_FEATURES,
    build_scoring_and_training_features,
)
from kinreach.operators.labels import count_labels, with_converted_campaigns
from kinreach.plans import stages
from kinreach.session import DEFAULT_SPARK_CONF, settings
from kinreach.storage.scratch import materialize_partitioned
from kinreach.storage.tables import TableStore
from kinreach.storage.workspace import RUN_KEY, Run, Workspace, build_runs_df

# The requested days may cover only a small range of the archive files, so one split per core would leave most idle.
SPLITS_PER_CORE = 4


def backfill(
    source: stages.LogSource,
    sizes: Mapping[str, int],
    workspace: Workspace,
    run_time: datetime,
) -> list[Run]:
    """Write a model, an audience and a tag file per campaign and day, and return the completed runs.

    Models are trained on all of a day's users, each counted once and labelled only by conversions up to that day.
    This makes the features campaign-independent, so one scan of the bids covers training and scoring for every
    campaign. Runs with a missing label are reported and skipped. Completed outputs are reused, so an interrupted
    backfill resumes where it stopped.
    """
    return backfill_runs(
        source, stages.list_daily_runs(source, sizes), sizes, workspace, run_time
    )


def backfill_runs(
    source: stages.LogSource,
    runs: list[Run],
    sizes: Mapping[str, int],
    workspace: Workspace,
    run_time: datetime,
    converter_store: TableStore | None = None,
) -> list[Run]:
    """Run ``backfill`` for the given runs only, reading labels from ``converter_store`` if provided."""
    runs_without_audience = workspace.audiences.unfinished(
        workspace.tag_files.unfinished(runs)
    )
    if pending_runs := workspace.unlabelled.unfinished(runs_without_audience):
        _select_audiences(
            stages.RunLogs(source, pending_runs, converter_store), sizes, workspace
        )
    runs_with_audience = workspace.audiences.finished(runs)
    stages.write_tag_files(
        workspace.tag_files.unfinished(runs_with_audience), workspace, run_time
    )
    return runs_with_audience


def _get_feature_spark_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings for smaller input splits and hash joins on small partitions, omitting any already set."""
    hash_join_conf_key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    min_partitions = str(SPLITS_PER_CORE * spark.sparkContext.defaultParallelism)
    defaults = {
        "spark.sql.files.minPartitionNum": min_partitions,
        hash_join_conf_key: DEFAULT_SPARK_CONF[hash_join_conf_key],
    }
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def _select_audiences(
    logs: stages.RunLogs, sizes: Mapping[str, int], workspace: Workspace
) -> None:
    with settings(workspace.spark, _get_feature_spark_conf(workspace.spark)):
        features = materialize_partitioned(
            build_scoring_and_training_features(logs.bids(), logs.pairs()), "use"
        )
    if untrained_runs := workspace.models.unfinished(logs.runs):
        models = _fit_models(
            features.filter(col("use") == "training"), logs, untrained_runs
        )
        trained_runs = stages.save_models(models, untrained_runs, workspace)
        workspace.unlabelled.mark(set(untrained_runs) - set(trained_runs))
    if runs := workspace.models.finished(logs.runs):
        scorecards = naive_bayes.build_scorecards(workspace.models.read(runs), RUN_KEY)
        stages.select_audiences(
            features.filter(col("use") == "scoring"), scorecards, runs, sizes, workspace
        )


def _fit_models(users: DataFrame, logs: stages.RunLogs, runs: list[Run]) -> DataFrame:
    labelled_users = with_converted_campaigns(
        users, logs.conversions(), logs.cids, so_far=True
    )
    profiles = count_labels(labelled_users, logs.cids, ["log_day", *MODEL_FEATURES])
    profiles = profiles.join(
        build_runs_df(users.sparkSession, runs), ["cid", "log_day"]
    )
    return naive_bayes.fit_from_counts(count_feature_values(profiles, RUN_KEY), RUN_KEY)
