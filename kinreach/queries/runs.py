"""Queries that run the audience pipeline end to end, stage by stage, or for all campaigns at once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from kinreach.events import Listener, log_event
from kinreach.functions.tags import message_uid, tagged_uid
from kinreach.models import naive_bayes
from kinreach.operators.bounded import collect_bounded, collect_distinct_values
from kinreach.operators.features import MODEL_FEATURES
from kinreach.plans import stages
from kinreach.plans.audience_run import LARGE_AUDIENCE, STANDARD_AUDIENCE, AudienceRun
from kinreach.plans.backfill import backfill
from kinreach.plans.daily_cycle import DailyCycle
from kinreach.plans.merges import CURRENT_TAGS_TABLE
from kinreach.queries.rehearsal import (
    RUN_TIME,
    create_landing_zone,
    create_topic,
    resolve_output_folder,
    stopped_at,
    create_unthrottled_publisher,
)
from kinreach.schemas import INT, STRING
from kinreach.session import run_concurrently
from kinreach.sources import replay
from kinreach.sources.archive import Archive
from kinreach.sources.landing import UNDATED_PARTITION_COLUMNS
from kinreach.storage.scratch import new_scratch_folder
from kinreach.storage.topics import FolderSink
from kinreach.storage.workspace import RUN_KEY, Run, Workspace


def audience_run(
    spark: SparkSession,
    sf_dir: str,
    day: str = "2024-02-29",
    cid: str = "4101",
    size: int = STANDARD_AUDIENCE,
) -> DataFrame:
    """Run the pipeline from raw logs to the topic for one campaign and day. Return each message with its score."""
    landing = create_landing_zone(spark, UNDATED_PARTITION_COLUMNS)
    topic = create_topic(spark)
    replay.restore_logs(Archive(spark, sf_dir), landing, day, cid)
    workspace = Workspace(new_scratch_folder(spark, "workspace"))
    job = AudienceRun(
        Run(cid, day),
        landing,
        workspace,
        create_unthrottled_publisher(topic),
        size,
        RUN_TIME,
    )
    job.execute()
    return job.with_scores(topic.messages(chunk=INT))


def audience_run_staged(
    spark: SparkSession,
    sf_dir: str,
    day: str = "2024-03-01",
    cid: str = "4207",
    size: int = LARGE_AUDIENCE,
) -> DataFrame:
    """Run the pipeline as four separate stages that share only persisted outputs.

    Simulates a crash while the tag file is being written, then retries that stage.
    """
    run = Run(cid, day)
    workspace_dir = new_scratch_folder(spark, "workspace")
    topic = create_topic(spark)

    def create_job(listener: Listener = log_event) -> AudienceRun:
        workspace = Workspace(workspace_dir, listener)
        return AudienceRun(
            run,
            Archive(spark, sf_dir),
            workspace,
            create_unthrottled_publisher(topic),
            size,
            RUN_TIME,
        )

    create_job().execute("trainfile")
    create_job().execute("model")
    if Workspace(workspace_dir).models.finished([run]):
        with stopped_at("tags_staged") as crash_listener:
            create_job(crash_listener).execute("predict")
        create_job().execute("predict")
        create_job().execute("publish")
    return create_job().with_scores(topic.messages()).drop("topic")


def training_table_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a training table per active campaign and day from the raw logs, and return the stored rows."""
    archive = Archive(spark, sf_dir)
    landing = create_landing_zone(spark, UNDATED_PARTITION_COLUMNS)
    replay.restore_logs(archive, landing)
    workspace = Workspace(new_scratch_folder(spark, "workspace"))
    runs = stages.list_daily_runs(landing, archive.cids())
    stages.build_training_tables(stages.RunLogs(landing, runs), workspace)
    return _select_with_period_as_date(
        workspace.training_tables.read(runs),
        "log_day",
        "agsid",
        *MODEL_FEATURES,
        "label"
    )


def model_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a model for every stored training table with both classes, and return the saved parameters."""
    workspace = Workspace(new_scratch_folder(spark, "workspace"))
    models = workspace.models.read(
        train_archived_tables(Archive(spark, sf_dir), workspace)
    )
    parameters = naive_bayes.parameters(models, RUN_KEY)
    return _select_with_period_as_date(
        parameters, "run_day", "label", "slot", "feature", "value", "prior", "theta"
    )


def audience_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a tag file per active campaign and day using its latest saved model. Return one row per tag line."""
    archive = Archive(spark, sf_dir)
    landing = create_landing_zone(spark)
    workspace = Workspace(new_scratch_folder(spark, "workspace"))
    scorecards, audience_sizes, *_ = run_concurrently(
        spark,
        [
            lambda: train_and_load_scorecards(archive, workspace),
            archive.audience_sizes,
            lambda: replay.restore_bids(archive.bid_log(), landing),
            lambda: replay.restore_idmap(archive.idmap_lines(), landing),
        ],
    )
    runs = stages.list_daily_runs(
        landing,
        [
            cid
            for cid in naive_bayes.list_scored_campaigns(scorecards)
            if cid in audience_sizes
        ],
    )
    stages.select_audiences(
        stages.build_scoring_set(stages.RunLogs(landing, runs)),
        scorecards,
        runs,
        audience_sizes,
        workspace,
    )
    stages.write_tag_files(runs, workspace, RUN_TIME)
    tag_lines = workspace.tag_files.read(runs).withColumn(
        "agsid", tagged_uid(col("line"))
    )
    return _select_with_period_as_date(
        tag_lines.join(workspace.audiences.read(runs), [*RUN_KEY, "agsid"]),
        "log_day",
        "agsid",
        "p0",
        "line",
    )


def audience_run_all_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill every active campaign and day, and return one row per audience member.

    Simulates a crash after the first tag file, then restarts the backfill.
    """
    archive = Archive(spark, sf_dir)
    workspace_dir = new_scratch_folder(spark, "workspace")
    audience_sizes = archive.audience_sizes()
    with stopped_at("tags_finished") as crash_listener:
        backfill(
            archive, audience_sizes, Workspace(workspace_dir, crash_listener), RUN_TIME
        )
    workspace = Workspace(workspace_dir)
    runs = backfill(archive, audience_sizes, workspace, RUN_TIME)
    return _select_with_period_as_date(
        workspace.audiences.read(runs), "log_day", "agsid", "p0", "place"
    )


def audience_daily_cycle(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Run all active campaigns day by day, rerunning the last day. Return each user's current tag and message count."""
    archive = Archive(spark, sf_dir)
    workspace_dir = resolve_output_folder(spark, folder, "workspace")
    topic = FolderSink(workspace_dir / "topic")
    days = collect_distinct_values(archive.bid_log(), "log_day")
    cycle = DailyCycle(
        archive,
        archive.audience_sizes(),
        Workspace(workspace_dir),
        create_unthrottled_publisher(topic),
    )
    for day in days + days[-1:]:
        cycle.run_day(day)
    message_counts = (
        topic.messages(cid=STRING)
        .groupBy(message_uid(col("value")).alias("uid"), "cid")
        .count()
    )
    tags = cycle.tag_store.read(CURRENT_TAGS_TABLE).join(
        message_counts, ["uid", "cid"], "left"
    )
    return tags.select(
        *CURRENT_TAGS_TABLE.schema.names, zeroifnull("count").alias("messages")
    )


def train_archived_tables(archive: Archive, workspace: Workspace) -> list[Run]:
    """Run the model stage on all archived training tables and return the runs that produced a model."""
    training_rows = (
        archive.training_rows()
        .withColumn("period", col("run_day").cast("string"))
        .drop("run_day")
    )
    runs = sorted(
        Run(*row) for row in collect_bounded(training_rows.select(*RUN_KEY).distinct())
    )
    return stages.train_models(training_rows, runs, workspace)


def train_and_load_scorecards(archive: Archive, workspace: Workspace) -> DataFrame:
    """Train and save models on the archived tables, then load each campaign's latest model as a scorecard."""
    train_archived_tables(archive, workspace)
    return stages.load_current_scorecards(workspace)


def _select_with_period_as_date(
    df: DataFrame, day_column: str, *columns: str
) -> DataFrame:
    return df.select("cid", col("period").cast("date").alias(day_column), *columns)
