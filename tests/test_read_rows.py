"""Check that the steps of the daily cycle avoid redundant reads."""

from datetime import date

import pytest

from kinreach import schemas
from kinreach.plans.daily_cycle import DailyCycle
from kinreach.plans.merges import CURRENT_TAGS_TABLE
from kinreach.queries.rehearsal import create_unthrottled_publisher
from kinreach.sources.archive import Archive
from kinreach.storage.folders import Folder
from kinreach.storage.scratch import materialize_partitioned
from kinreach.storage.topics import FolderSink
from kinreach.storage.workspace import Run, Workspace
from tests.support import (
    RecordingListener,
    assert_same_rows,
    make_df,
    measured,
    write_archive,
)

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)
ENTRIES = [("u", "t")] * 50 + [("", ""), (None, "t"), ("u", None)]


@pytest.mark.parametrize("entries, messages, set_aside", [(ENTRIES, 51, 2), ([], 0, 0)])
def test_publisher_reads_each_staged_entry_once(
    spark, folder, entries, messages, set_aside
):
    sink = FolderSink(folder / "topic")
    listener = RecordingListener()
    publisher = create_unthrottled_publisher(sink, listener=listener)
    with measured(spark) as metrics:
        chunk_sizes = publisher.send_in_chunks(
            make_df(spark, schemas.DEVICE_TAGS_SCHEMA, entries), folder / "outbox"
        )
    assert listener.named("publication_planned") == [
        {"messages": messages, "set_aside": set_aside}
    ]
    assert sum(chunk_sizes) == sink.messages().count() == messages
    assert metrics["read_rows"] == messages


def test_entries_staged_before_crash_are_counted_on_retry(spark, folder, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    sink = FolderSink(folder / "topic")
    entries_df = make_df(spark, schemas.DEVICE_TAGS_SCHEMA, ENTRIES)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "write_json", raise_connection_error)
        create_unthrottled_publisher(sink).send_in_chunks(entries_df, folder / "outbox")
    assert (
        sum(
            create_unthrottled_publisher(sink).send_in_chunks(
                entries_df, folder / "outbox"
            )
        )
        == sink.messages().count()
        == 51
    )


def test_rerun_of_completed_day_reads_no_rows_and_empty_audience_keeps_tags_active(
    spark, folder, tmp_path
):
    workspace = Workspace(folder / "workspace")
    publisher = create_unthrottled_publisher(FolderSink(folder / "topic"))
    member_rows = [
        ("u", 0.5, 1, cid, str(day))
        for cid, day in [("", FIRST), ("a/b", FIRST), ("", SECOND)]
    ]
    runs = [Run(cid, str(day)) for cid in ("", "a/b") for day in (FIRST, SECOND)]
    workspace.audiences.write(
        make_df(spark, workspace.audiences.schema, member_rows), runs
    )
    cycle = DailyCycle(
        Archive(spark, write_archive(tmp_path)), {"": 1, "a/b": 1}, workspace, publisher
    )
    for day in (FIRST, SECOND):
        cycle.run_day(day)
    with measured(spark) as metrics:
        cycle.run_day(SECOND)
        tag_rows = cycle.tag_store.read(CURRENT_TAGS_TABLE).drop("tag").collect()
    assert_same_rows(
        tag_rows,
        [("", "u", FIRST, SECOND, 2, True), ("a/b", "u", FIRST, FIRST, 1, True)],
    )
    assert metrics["read_rows"] == len(tag_rows)


def test_materialize_partitioned_enables_partition_pruning(spark):
    rows = [("scoring", "u"), ("scoring", "u"), ("training", None), ("scoring", None)]
    partitioned_df = materialize_partitioned(
        make_df(spark, "use string, agsid string", rows).coalesce(1), "use"
    )
    with measured(spark) as metrics:
        assert_same_rows(
            partitioned_df.filter("use = 'training'").select("use", "agsid"),
            [("training", None)],
        )
    assert metrics["read_rows"] == 1
