from dataclasses import replace
from pathlib import Path

import pytest

from kinreach import cli
from kinreach.operators.features import MODEL_FEATURES
from kinreach.plans import stages
from kinreach.plans.backfill import backfill
from kinreach.queries import runs
from kinreach.queries.rehearsal import RUN_TIME, stopped_at
from kinreach.sources.archive import Archive
from kinreach.storage.folders import OutputExistsError
from kinreach.storage.workspace import Run, Workspace
from tests import brute_force
from tests.support import (
    RecordingListener,
    assert_same_rows,
    run_sql,
    run_named_statement,
)

RUN = Run("4101", "2024-02-29")
FEATURE_COLUMNS_SQL = ", ".join(MODEL_FEATURES)


def read_published_messages(job):
    return job.with_scores(job.publisher.sink.messages()).drop("topic")


def compute_expected_messages(job, users):
    """Compute the expected messages from the job's stored training table with the brute-force model.

    Each row of ``users`` is an agsid followed by the five model features.
    """
    training_rows = (
        job.workspace.training_tables.read([job.run])
        .select(*MODEL_FEATURES, "label")
        .collect()
    )
    model = brute_force.fit_naive_bayes([(row[:5], row.label) for row in training_rows])
    scores = {features: model(features) for features in {user[1:] for user in users}}
    ranked = sorted(
        (round(p0, 9), user[0], p0)
        for user in users
        if (p0 := scores[user[1:]]) is not None
    )
    tag = f"{{X:MO!Y:LK!Z:01!C:{job.run.cid}!V:1!T:2403020630}}|~|2024-03-02 06:30:00"
    return [
        (agsid, p0, f"-1\t\t{agsid}\t{tag}")
        for _, agsid, p0 in ranked[: job.size]
        if "," not in agsid
    ]


def get_users_for_day(archive, day=RUN.period):
    return run_sql(
        archive,
        f"SELECT agsid, {FEATURE_COLUMNS_SQL} FROM users WHERE log_day = '{day}'",
    )


def get_part_file_mtimes(*folders):
    return {
        file: file.stat().st_mtime_ns
        for folder in folders
        for file in Path(folder.path).rglob("part-*")
    }


def test_interrupted_backfill_resumes_without_rewriting_saved_models(
    spark, odd_archive, folder
):
    archive = Archive(spark, odd_archive)
    listener = RecordingListener()
    sizes = archive.audience_sizes()
    with stopped_at("models_finished", occurrence=3) as interrupting_listener:
        backfill(archive, sizes, Workspace(folder, interrupting_listener), RUN_TIME)
    workspace = Workspace(folder, listener)
    model_folders = list(
        map(
            workspace.models.folder,
            workspace.models.finished(stages.list_daily_runs(archive, sizes)),
        )
    )
    mtimes_before = get_part_file_mtimes(*model_folders)
    completed_runs = backfill(archive, sizes, workspace, RUN_TIME)
    assert (
        len(model_folders) == 3
        and get_part_file_mtimes(*model_folders) == mtimes_before
    )
    assert {"cid": "55", "period": "2024-02-29"} in listener.named("label_missing")[0][
        "runs"
    ]
    expected = run_named_statement(odd_archive, "backfilled_audiences")
    tags = [
        (f"{agsid},{{X:MO!Y:LK!Z:01!C:{cid}!V:1!T:2403020630}}", cid, str(day))
        for cid, day, agsid, *_ in expected
    ]
    assert_same_rows(workspace.tag_files.read(completed_runs), tags)


def test_training_reports_missing_labels_and_does_not_overwrite_models(
    spark, odd_archive, folder
):
    workspace = Workspace(folder, RecordingListener())
    runs.train_archived_tables(Archive(spark, odd_archive), workspace)
    untrainable_runs = run_sql(
        odd_archive, "SELECT cid, run_day::TEXT FROM stored_tables WHERE NOT trainable"
    )
    assert_same_rows(
        [run.values() for run in workspace.listener.named("label_missing")[0]["runs"]],
        untrainable_runs,
    )
    with pytest.raises(OutputExistsError):
        runs.train_archived_tables(Archive(spark, odd_archive), workspace)


@pytest.mark.parametrize("wrong", ["2024-02-29 4101 polish", "2024-02-30 4101"])
def test_cli_rejects_unknown_stages_and_invalid_dates(wrong):
    with pytest.raises(SystemExit):
        cli.parse_args(
            f"run {wrong} --landing a --workspace b --topic-folder c".split()
        )
