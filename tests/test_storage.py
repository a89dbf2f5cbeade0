from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from kinreach.schemas import INT, STRING, make_schema
from kinreach.session import run_concurrently
from kinreach.storage import scratch, tables
from kinreach.storage.folders import (
    InputNotReadyError,
    OutputExistsError,
    format_partition_name,
    partition_value,
)
from kinreach.storage.tables import Table, TableStore
from kinreach.storage.workspace import Run, Workspace
from tests.support import assert_same_rows, make_df

COUNTS_TABLE = Table(
    "counts", make_schema(kind=STRING, name=STRING, number=INT), partition="kind"
)
KEYED_TABLE = Table(
    "keyed", COUNTS_TABLE.schema, partition="kind", key=("kind", "name")
)


@pytest.mark.parametrize("value", ["4101", "", "a/b=c%41 {x}*", "雾"])
def test_partition_value_round_trips_through_escaped_name(value):
    name = format_partition_name("cid", value)
    assert partition_value(name) == value
    assert not set(name) & set("/*{}")


def test_write_once_allows_retry_after_failure_and_rejects_overwrite(spark, folder):
    def fail_after_writing(path):
        spark.range(1).write.parquet(path)
        raise RuntimeError("lost")

    target = folder / "output"
    with pytest.raises(RuntimeError):
        target.write_once(fail_after_writing)
    assert not target.exists()
    target.write_once(spark.range(3).write.parquet)
    with pytest.raises(OutputExistsError):
        target.write_once(spark.range(5).write.parquet)
    assert spark.read.parquet(target.require_finished().path).count() == 3


def test_run_outputs_are_isolated_write_once_and_may_be_empty(spark, folder):
    outputs = Workspace(folder).tag_files
    rows = [
        ("x", "007", "2024-02-29"),
        ("y", "", "2024-02"),
        ("z", "a/b", "2024-02-29"),
    ]
    runs = [Run(*row[1:]) for row in rows]
    empty_run = Run("7", "2024-02-29")
    outputs.write(make_df(spark, outputs.schema, rows), [*runs, empty_run])
    assert_same_rows(outputs.read([*runs, empty_run]), rows)
    assert_same_rows(outputs.read(runs[:1]), rows[:1])
    assert outputs.read([empty_run]).isEmpty()
    assert runs[1].first_day == date(2024, 2, 1)
    with pytest.raises(OutputExistsError):
        outputs.write(make_df(spark, outputs.schema, []), [empty_run])
    with pytest.raises(InputNotReadyError):
        outputs.read([Run("8", "2024-02-29")])


def test_store_changes_are_invisible_until_committed(spark, folder):
    store = TableStore(folder)
    version = store.latest()
    version.append(
        COUNTS_TABLE,
        make_df(spark, COUNTS_TABLE.schema, [("a", "x", 1), (None, "y", 2)]),
    )
    version.progress["batch"] = 0
    assert store.read(COUNTS_TABLE).isEmpty()
    version.commit()

    uncommitted = store.latest()
    uncommitted.replace(COUNTS_TABLE, make_df(spark, COUNTS_TABLE.schema, []))
    reopened = TableStore(folder)
    assert_same_rows(reopened.read(COUNTS_TABLE), [("a", "x", 1), (None, "y", 2)])
    assert_same_rows(reopened.latest().read(COUNTS_TABLE, [None]), [(None, "y", 2)])
    assert reopened.latest().progress == {"batch": 0}


def test_upsert_writes_only_changed_rows(spark, folder):
    store = TableStore(folder)
    version = store.latest()
    version.append(
        KEYED_TABLE,
        make_df(
            spark,
            KEYED_TABLE.schema,
            [("a", "x", 1), ("a", "y", 2), ("a", "z", 3), ("b", "x", 4)],
        ),
    )
    version.commit()
    folders_before = version.live_folders()
    stale_keys = make_df(spark, "kind string, name string", [("a", "x"), ("a", "y")])
    version.upsert(
        KEYED_TABLE, make_df(spark, KEYED_TABLE.schema, [("a", "x", 9)]), stale_keys
    )
    version.commit()
    assert_same_rows(
        store.read(KEYED_TABLE), [("a", "x", 9), ("a", "z", 3), ("b", "x", 4)]
    )
    [delta_folder] = version.live_folders() ^ folders_before
    assert {
        row.name for row in spark.read.parquet((folder / delta_folder).path).collect()
    } == {"x", "y"}


def test_compaction_preserves_deletes_and_supersedes_only_committed_folders(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 2)
    store = TableStore(folder)
    for number in range(5):
        version, stale_keys = store.latest(), make_df(
            spark, "kind string, name string", [("a", f"own{number - 1}")]
        )
        version.upsert(
            KEYED_TABLE,
            make_df(
                spark,
                KEYED_TABLE.schema,
                [("a", "x", number), ("a", f"own{number}", 0)],
            ),
            stale_keys,
        )
        assert not any(
            old_folder.path.endswith(tuple(version.live_folders()))
            for old_folder in store.superseded()
        )
        version.commit()
        assert_same_rows(
            store.read(KEYED_TABLE), [("a", "x", number), ("a", f"own{number}", 0)]
        )
    assert len(store.superseded()) == len(folder.glob("data/*/part=*")) - 2 > 0


def test_second_concurrent_commit_fails(folder):
    first = TableStore(folder).latest()
    second = TableStore(folder).latest()
    first.commit()
    with pytest.raises(OutputExistsError):
        second.commit()


def test_many_appends_are_compacted(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 3)
    version = TableStore(folder).latest()
    rows = [("a", "x", number) for number in range(6)]
    for row in rows:
        append_result = version.append(
            COUNTS_TABLE, make_df(spark, COUNTS_TABLE.schema, [row])
        )
    assert_same_rows(append_result.earlier, rows[:-1])
    assert_same_rows(version.read(COUNTS_TABLE), rows)
    assert len(version.live_folders()) <= 3


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_own_roots", {})
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    (tmp_path / "of_another_job").mkdir()
    materialized_df = scratch.materialize(spark.range(4))
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    scratch.release_scratch(spark)
    assert list(Path(tmp_path).iterdir()) == [tmp_path / "of_another_job"]


def test_short_lived_scratch_deletes_only_tables_created_in_its_scope(spark):
    def materialize_and_list_files():
        return [
            Path(urlparse(file).path)
            for file in scratch.materialize(spark.range(4)).inputFiles()
        ]

    files_before = materialize_and_list_files()
    with scratch.short_lived_scratch(spark):
        scoped_files = (
            materialize_and_list_files()
            + run_concurrently(spark, [materialize_and_list_files])[0]
        )
        assert all(map(Path.exists, scoped_files))
    assert all(map(Path.exists, files_before + materialize_and_list_files()))
    assert not any(map(Path.exists, scoped_files))


def test_scratch_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={scratch.CHECKPOINT_DIR_CONF_KEY: "hdfs:///shared"}, sparkContext=context
    )
    assert scratch._shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF_KEY):
        scratch.new_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "table"
        )
