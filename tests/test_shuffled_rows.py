"""Tests for the number of rows shuffled by the steps of a daily run."""

from datetime import date

import pytest

from kinreach import schemas
from kinreach.operators.features import build_scoring_and_training_features
from kinreach.plans.merges import CURRENT_TAGS_TABLE, upsert_tags
from kinreach.storage.tables import TableStore
from tests.support import assert_same_rows, make_df, measured

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)
USERS = [f"u{number}" for number in range(1000)]


def test_upsert_shuffles_each_tag_once_and_counts_each_day_once(spark, folder):
    store = TableStore(folder)
    for day, tags in [(SECOND, "ab"), (FIRST, "yz")]:
        lines = make_df(
            spark,
            schemas.TAG_LINES_SCHEMA,
            [(f"{uid},{tag}", "c", day) for uid in USERS for tag in tags],
        )
        stored_count = store.read(CURRENT_TAGS_TABLE).count()
        with measured(spark) as metrics:
            upsert_tags(store, lines, day)
        assert metrics["shuffled_rows"] < stored_count + 1.5 * len(USERS)
    assert_same_rows(
        store.read(CURRENT_TAGS_TABLE),
        [("c", uid, "b", FIRST, SECOND, 2, True) for uid in USERS],
    )


def test_tags_are_committed_only_if_concurrent_task_succeeds(spark, folder):
    def fail():
        raise ConnectionError

    store = TableStore(folder)
    lines = make_df(spark, schemas.TAG_LINES_SCHEMA, [("u,a", "c", FIRST)])
    calls = []
    with pytest.raises(ConnectionError):
        upsert_tags(store, lines, FIRST, fail)
    assert store.read(CURRENT_TAGS_TABLE).isEmpty()
    assert [
        upsert_tags(store, lines, FIRST, lambda: calls.append(FIRST)) for _ in range(2)
    ] == [True, False]
    assert len(calls) == 2 and store.read(CURRENT_TAGS_TABLE).count() == 1


def test_scoring_and_training_features_are_shuffled_in_one_row(spark):
    pairs = make_df(
        spark,
        "log_day date, agsid string, aguserid string",
        [(FIRST, uid, uid) for uid in USERS],
    )
    shuffled_rows = []
    for ip, uses in [(None, ["scoring"]), ("ip", ["scoring", "training"])]:
        bids = [
            (uid, "site", "2024-03-01 10:00:00", ip, "b", "ua", False, "t", FIRST, 10)
            for uid in USERS
        ]
        with measured(spark) as metrics:
            rows = build_scoring_and_training_features(
                make_df(spark, schemas.BID_LOG_SCHEMA, bids), pairs
            ).collect()
        counts = [
            (row.agsid, row.use, row.hourcount, row.sitecount, row.bidcount)
            for row in rows
        ]
        assert_same_rows(counts, [(uid, use, 1, 1, 1) for uid in USERS for use in uses])
        shuffled_rows.append(metrics["shuffled_rows"])
    assert shuffled_rows[1] - shuffled_rows[0] < len(USERS) / 10
