"""Run each CLI command end to end and check its output against the job's reference SQL."""

import logging

import pytest
from pyspark.ml import Estimator

from kinreach import cli
from kinreach.operators.bounded import collect_distinct_values
from kinreach.plans import merges
from kinreach.queries.rehearsal import RUN_TIME
from kinreach.queries.runs import train_archived_tables
from kinreach.sources import replay
from kinreach.sources.archive import Archive
from kinreach.sources.landing import LandingZone
from kinreach.storage.folders import Folder, InputNotReadyError, OutputExistsError
from kinreach.storage.tables import TableStore
from kinreach.storage.topics import FolderSink
from kinreach.storage.workspace import Run, Workspace
from kinreach.streaming import conversions, traffic, training, users
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    run_sql,
    run_named_statement,
)

SEND_NOW_ARGS = f"--pause 0 --time {RUN_TIME.isoformat()}"


@pytest.fixture(scope="module")
def landing(spark, odd_archive, tmp_path_factory):
    archive = Archive(spark, odd_archive)
    zone = LandingZone(Folder(spark, tmp_path_factory.mktemp("landing")))
    replay.restore_logs(archive, zone)
    replay.restore_tags(archive.tag_lines(), zone)
    return f"--landing {zone.root.path}"


@pytest.fixture
def command(spark):
    def run_command(command_line):
        args = cli.parse_args(command_line.split())
        args.command(spark, args)

    return run_command


@pytest.mark.parametrize(
    "log, rows",
    [
        ("bids --days 2024-03", "web_bids WHERE month(log_day) = 3"),
        ("idmap", "pairs"),
        ("conversions", "conversion_rows"),
    ],
)
def test_load(spark, odd_archive, landing, command, tmp_path, log, rows):
    command(f"load {log} {landing} --target {tmp_path}/loaded")
    [(expected,)] = run_sql(odd_archive, f"SELECT count(*) FROM {rows}")
    assert spark.read.parquet(f"{tmp_path}/loaded/table").count() == expected


@pytest.mark.parametrize(
    "name, table, log, day_column, statement",
    [
        (
            "tags",
            merges.CURRENT_TAGS_TABLE,
            Archive.tag_lines,
            "run_day",
            "current_tags",
        ),
        (
            "idmap-history",
            merges.PAIR_HISTORY_TABLE,
            Archive.idmap_lines,
            "log_day",
            "pair_history",
        ),
        (
            "converters",
            merges.CONVERTERS_TABLE,
            Archive.match_lines,
            "log_day",
            "converter_table",
        ),
        (
            "activity",
            merges.COOKIE_ACTIVITY_TABLE,
            Archive.bid_log,
            "log_day",
            "cookie_activity",
        ),
    ],
)
def test_merge(
    spark,
    odd_archive,
    landing,
    command,
    folder,
    name,
    table,
    log,
    day_column,
    statement,
):
    missing_day = "2024-04-01"
    for day in [
        *collect_distinct_values(log(Archive(spark, odd_archive)), day_column),
        missing_day,
    ]:
        command(f"merge {name} {day} {landing} --store {folder.path}")
    assert_matches_statement(TableStore(folder).read(table), odd_archive, statement)
    assert missing_day not in str(TableStore(folder).latest().progress)


@pytest.mark.parametrize(
    "name, table, statement",
    [
        ("traffic", traffic.HOURLY_TRAFFIC, "hourly_traffic"),
        ("events", conversions.EVENTS, "conversion_events"),
        ("features", users.FEATURES, "user_features"),
        ("reach", traffic.AUDIENCE_REACH, "audience_reach"),
        ("models --campaigns 4101 4207 007 7 55 66", training.MODELS, "daily_models"),
        ("lead-ups", conversions.PRE_CONVERSION_ACTIVITY, "conversion_lead_ups"),
    ],
)
def test_stream(odd_archive, landing, command, folder, name, table, statement):
    command(f"stream {name} {landing} --store {folder.path} --once")
    actual = TableStore(folder).read(table).drop("first_day", "conversion_day")
    assert_matches_statement(actual, odd_archive, statement)


def test_stream_scores_uses_latest_workspace_models(
    spark, odd_archive, landing, command, folder
):
    train_archived_tables(Archive(spark, odd_archive), Workspace(folder / "workspace"))
    command(
        f"stream scores {landing} --store {folder.path}/store --workspace {folder.path}/workspace --once"
    )
    assert_matches_statement(
        TableStore(folder / "store").read(users.SCORES), odd_archive, "scores_with_bids"
    )


def test_downstream_tag_jobs_consume_run_tag_file(
    spark, landing, command, folder, caplog
):
    workspace = Workspace(folder / "workspace")
    run = Run("4101", "2024-02")
    topics = {name: FolderSink(folder / name) for name in ("run", "stream", "once")}
    publish_args = {
        name: f"--topic-folder {topic.root.path} {SEND_NOW_ARGS}"
        for name, topic in topics.items()
    }
    command(
        f"run 2024-02 4101 --size 7 {landing} --workspace {workspace.root.path} {publish_args['run']}"
    )
    command(
        f"stream-tags --landing {workspace.root.path} --progress {folder.path}/progress {publish_args['stream']} --once"
    )
    command(
        f"merge tags 2024-02-01 --landing {workspace.root.path} --store {folder.path}/tags"
    )
    with caplog.at_level(logging.INFO, "kinreach"):
        command(
            f"publish-at-once 2024-02 4101 --workspace {workspace.root.path} {publish_args['once']}"
        )

    assert len(topics["stream"].root.glob("delivery-*")) == 5
    assert_same_rows(topics["stream"].messages(), topics["run"].messages())
    assert_same_rows(topics["once"].messages(), topics["run"].messages())
    assert f'"messages": {topics["once"].messages().count()}' in caplog.text
    members = (
        workspace.audiences.read([run])
        .select("agsid")
        .filter("agsid <> '' AND agsid NOT LIKE '%,%'")
    )
    assert members.count() >= 5
    assert_same_rows(
        TableStore(folder / "tags").read(merges.CURRENT_TAGS_TABLE).select("uid"),
        members,
    )


def test_converter_table_and_match_log_produce_same_training_table(
    spark, odd_archive, landing, command, folder
):
    merges.upsert_converters(
        TableStore(folder / "converters"), Archive(spark, odd_archive).match_lines()
    )
    command_prefix = f"run 2024-02-29 4101 trainfile {landing} --topic-folder {folder.path}/topic --workspace {folder.path}"
    command(f"{command_prefix}/log")
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(LandingZone, "match_lines")
        command(f"{command_prefix}/table --converters {folder.path}/converters")
    tables = [
        Workspace(folder / name).training_tables.read([Run("4101", "2024-02-29")])
        for name in ("log", "table")
    ]
    assert_same_rows(*tables)


def test_cycle_allows_adding_a_campaign_to_a_completed_day(
    odd_archive, landing, command, folder, capsys
):
    path_args = f"{landing} --workspace {folder.path} --topic-folder {folder.path}"
    for day, campaigns in [
        ("02-27", "4101=7"),
        ("02-27", "4101=7 7=20"),
        ("02-29", "4101=7"),
    ]:
        command(f"cycle 2024-{day} {campaigns} {path_args} {SEND_NOW_ARGS}")
    expected_runs = {("4101", "02-27"), ("7", "02-27"), ("4101", "02-29")}
    reference_rows = run_named_statement(odd_archive, "backfilled_audiences")
    members = [
        (agsid,)
        for cid, day, agsid, *_ in reference_rows
        if (cid, f"{day:%m-%d}") in expected_runs and "," not in agsid
    ]
    assert_same_rows(
        FolderSink(folder).messages().selectExpr("split_part(value, '\t', 3)"), members
    )

    command(f"superseded {folder.path}/current_tags")
    [superseded_path] = capsys.readouterr().out.split()
    assert (
        superseded_path.endswith("part=4101")
        and Folder(folder.spark, superseded_path).exists()
    )


@pytest.mark.parametrize(
    "kind, days, statement",
    [
        ("agents", "--days 2024-02-27", "daily_agent_vectors"),
        ("wide", "", "wide_scores"),
        ("spark-ml", "--days 2024-02-28", None),
        ("logistic", "--days 2024-02-28", None),
        ("forests", "--days 2024-02-28", None),
        ("segments", "--days 2024-02-27", None),
    ],
)
def test_apply_uses_saved_model_without_refitting(
    spark, odd_archive, command, tmp_path, monkeypatch, kind, days, statement
):
    common_args = f"{kind} --archive {odd_archive} --model {tmp_path}/model"
    command(f"fit {common_args} {days}")
    monkeypatch.delattr(Estimator, "fit")
    monkeypatch.delattr(Archive, "training_rows")
    monkeypatch.delattr(Archive, "match_lines")
    command(f"apply {common_args} --output {tmp_path}/result")
    result = spark.read.parquet(f"{tmp_path}/result")
    if statement:
        assert_matches_statement(result, odd_archive, statement)
    elif kind == "spark-ml":
        assert_same_rows(
            result,
            [
                row
                for row in run_named_statement(odd_archive, "user_scores")
                if row[0] in ("4101", "7")
            ],
        )
    else:
        rows_per_user, valid_condition = (
            (1, "segment BETWEEN 0 AND 7")
            if kind == "segments"
            else (2, "p1 BETWEEN 0 AND 1")
        )
        all_users = run_sql(odd_archive, "SELECT log_day, agsid FROM users")
        assert_same_rows(
            result.filter(valid_condition).select("log_day", "agsid"),
            rows_per_user * all_users,
        )


@pytest.mark.parametrize("kind", ["agents", "spark-ml"])
def test_apply_requires_saved_model_and_fit_does_not_overwrite(
    odd_archive, command, tmp_path, kind
):
    common_args = (
        f"{kind} --archive {odd_archive} --model {tmp_path}/model --days 2024-02-28"
    )
    with pytest.raises(InputNotReadyError):
        command(f"apply {common_args} --output {tmp_path}/result")
    (tmp_path / "model/cid=7/run_day=2024-02-28").mkdir(parents=True)
    with pytest.raises(OutputExistsError):
        command(f"fit {common_args}")


def test_publish_devices(odd_archive, command, folder):
    path_args = f"--outbox {folder.path}/outbox --topic-folder {folder.path}"
    command(
        f"publish-devices {odd_archive}/device_tags.parquet {path_args} {SEND_NOW_ARGS}"
    )
    assert_matches_statement(
        FolderSink(folder).messages(), odd_archive, "device_messages"
    )


def test_backfill(odd_archive, landing, command, folder):
    command(f"backfill 4101=7 {landing} --workspace {folder.path}")
    audiences = Workspace(folder).audiences
    reference_rows = run_named_statement(odd_archive, "backfilled_audiences")
    expected = [
        (*member, cid, str(day))
        for cid, day, *member in reference_rows
        if cid == "4101"
    ]
    assert_same_rows(audiences.read(audiences.runs()), expected)


def test_query_writes_result_and_does_not_overwrite(
    spark, odd_archive, command, tmp_path
):
    command_line = (
        f"query idmap_fanout --archive {odd_archive} --output {tmp_path}/result"
    )
    command(command_line)
    assert_matches_statement(
        spark.read.parquet(f"{tmp_path}/result"), odd_archive, "id_fanout"
    )
    with pytest.raises(OutputExistsError):
        command(command_line)
