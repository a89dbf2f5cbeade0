"""Merges and streaming queries produce the same tables regardless of batch order and restarts."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from kinreach import schemas
from kinreach.models import naive_bayes
from kinreach.operators.audiences import get_current_member_pairs, get_current_members
from kinreach.plans import merges
from kinreach.sources import replay
from kinreach.sources.archive import Archive
from kinreach.sources.landing import LandingZone, read_file_stream
from kinreach.sources.lines import parse_id_pairs
from kinreach.storage.scratch import materialize
from kinreach.storage.tables import TableStore, StoreVersion
from kinreach.streaming import conversions, tags, traffic, training, users
from kinreach.streaming.batches import drain_and_stop
from kinreach.streaming.idmap import held_bids
from tests.odd_tables import DAYS, RUN_DAYS
from tests.support import assert_matches_statement, assert_same_rows, make_df, run_sql


@pytest.fixture
def tables(spark, odd_archive):
    return Archive(spark, odd_archive)


@pytest.fixture
def store(folder):
    return TableStore(folder / "store")


def make_interleaved_deliveries(log_df, folder):
    """Split a log into two batches that each span every day and hour, and return the replay and its stream."""
    file_replay = replay.FileStreamReplay(
        log_df, replay.batch_id_round_robin(2), folder
    )
    return file_replay, file_replay.stream


def test_tag_upsert_is_order_independent_and_idempotent(tables, store):
    run_days = [RUN_DAYS[2], RUN_DAYS[0], RUN_DAYS[2], RUN_DAYS[1]]
    assert [merges.upsert_tags(store, tables.tag_lines(), day) for day in run_days] == [
        True,
        True,
        False,
        True,
    ]
    assert_matches_statement(
        store.read(merges.CURRENT_TAGS_TABLE), tables.path, "current_tags"
    )


def test_uncommitted_upsert_leaves_table_unchanged(tables, store, monkeypatch):
    merges.upsert_tags(store, tables.tag_lines(), RUN_DAYS[0])
    rows_before = store.read(merges.CURRENT_TAGS_TABLE).collect()
    with monkeypatch.context() as patch:
        patch.setattr(StoreVersion, "commit", lambda _: None)
        merges.upsert_tags(store, tables.tag_lines(), RUN_DAYS[1])
    assert_same_rows(store.read(merges.CURRENT_TAGS_TABLE), rows_before)
    assert all(
        merges.upsert_tags(store, tables.tag_lines(), day) for day in RUN_DAYS[1:]
    )
    assert_matches_statement(
        store.read(merges.CURRENT_TAGS_TABLE), tables.path, "current_tags"
    )


def test_snapshot_merge_is_idempotent_and_rejects_out_of_order_days(tables, store):
    assert merges.merge_idmap_snapshot(store, tables.idmap_lines(), DAYS[1])
    assert not merges.merge_idmap_snapshot(store, tables.idmap_lines(), DAYS[1])
    with pytest.raises(ValueError, match="in order"):
        merges.merge_idmap_snapshot(store, tables.idmap_lines(), DAYS[0])


def test_converter_upsert_deduplicates_overlapping_batches(tables, store):
    lines_df = tables.match_lines()
    for batch_filter in (
        "log_hour = 23",
        "log_day > '2024-02-25' OR cid = '7'",
        "true",
    ):
        assert merges.upsert_converters(store, lines_df.filter(batch_filter))
    assert not merges.upsert_converters(store, lines_df)
    assert_matches_statement(
        store.read(merges.CONVERTERS_TABLE), tables.path, "converter_table"
    )
    assert (
        store.read(merges.MALFORMED_CONVERSIONS_TABLE).count()
        == lines_df.count() - tables.conversions().count()
    )


def test_bid_day_merge_is_order_independent(tables, store):
    for day in [date(2024, 3, 2), *reversed(DAYS), DAYS[1]]:
        merges.merge_bid_day(store, tables.bid_log(), day)
    assert_matches_statement(
        store.read(merges.COOKIE_ACTIVITY_TABLE), tables.path, "cookie_activity"
    )


def test_bid_streams_are_independent_of_row_order(tables, folder):
    bid_replay, bid_stream = make_interleaved_deliveries(tables.bid_log(), folder)
    feature_store, traffic_store, reach_store = (
        TableStore(folder / name) for name in ("features", "hours", "reach")
    )
    for batch_id in (1, 0):
        bid_replay.land(batch_id)
        drain_and_stop(
            users.start_features_stream(bid_stream, tables.pairs(), feature_store, 0),
            traffic.start_hourly_traffic_stream(bid_stream, traffic_store, 0),
            traffic.start_audience_reach_stream(
                bid_stream,
                get_current_member_pairs(tables.tag_lines(), tables.pairs()),
                reach_store,
                0,
            ),
        )
    assert_matches_statement(
        feature_store.read(users.FEATURES), tables.path, "user_features"
    )
    assert_matches_statement(
        traffic_store.read(traffic.HOURLY_TRAFFIC), tables.path, "hourly_traffic"
    )
    assert_matches_statement(
        reach_store.read(traffic.AUDIENCE_REACH), tables.path, "audience_reach"
    )


def test_bids_are_buffered_and_counted_until_id_map_arrives(tables, folder):
    bid_replay, bid_stream = make_interleaved_deliveries(
        tables.bid_log(), folder / "bids"
    )
    idmap_replay, idmap_stream = make_interleaved_deliveries(
        tables.idmap_lines(), folder / "idmap"
    )
    conversion_replay, conversion_stream = make_interleaved_deliveries(
        tables.match_lines(), folder / "lines"
    )
    feature_store, reach_store, activity_store, model_store = (
        TableStore(folder / name) for name in ("users", "reach", "joined", "models")
    )
    pair_stream = parse_id_pairs(idmap_stream)
    members_df = materialize(get_current_members(tables.tag_lines()))
    buffered_counts = []
    for arrivals in (
        [(bid_replay, 0), (conversion_replay, 0)],
        [(idmap_replay, 0), (bid_replay, 1)],
        [(idmap_replay, 1), (conversion_replay, 1)],
    ):
        for file_replay, batch_id in arrivals:
            file_replay.land(batch_id)
        drain_and_stop(
            users.start_features_stream(bid_stream, pair_stream, feature_store, 0),
            traffic.start_audience_reach_stream(
                bid_stream, pair_stream.join(members_df, "agsid"), reach_store, 0
            ),
            conversions.start_pre_conversion_stream(
                conversion_stream, bid_stream, pair_stream, activity_store, 0
            ),
            training.start_training_stream(
                bid_stream,
                pair_stream,
                conversion_stream,
                tables.cids(),
                model_store,
                0,
            ),
        )
        buffered_counts.append(held_bids(feature_store))
    bids_per_day = dict(
        run_sql(
            tables.path, "SELECT log_day::TEXT, count(*) FROM web_bids GROUP BY ALL"
        )
    )
    assert buffered_counts[0].keys() == bids_per_day.keys() and buffered_counts[-1] == {
        "2024-03-02": bids_per_day["2024-03-02"]
    }
    assert_matches_statement(
        feature_store.read(users.FEATURES), tables.path, "user_features"
    )
    assert_matches_statement(
        reach_store.read(traffic.AUDIENCE_REACH), tables.path, "audience_reach"
    )
    activity_df = activity_store.read(conversions.PRE_CONVERSION_ACTIVITY).drop(
        "conversion_day"
    )
    assert_matches_statement(activity_df, tables.path, "conversion_lead_ups")
    assert_matches_statement(
        model_store.read(training.MODELS), tables.path, "daily_models"
    )


def test_single_bid_batch_prunes_partitions_and_writes_only_affected_users(
    spark, tables, folder, monkeypatch
):
    day = DAYS[1]
    [(cookie,)] = run_sql(
        tables.path, f"SELECT max(aguserid) FROM user_bids WHERE log_day = '{day}'"
    )
    late_bid = (
        cookie,
        "new.example",
        f"{day} 07:00:00",
        "ip",
        "b",
        "ua",
        False,
        "late",
        day,
        7,
    )
    bid_replay = replay.FileStreamReplay(
        tables.bid_log().union(make_df(spark, schemas.BID_LOG_SCHEMA, [late_bid])),
        (col("tenant") == "late").cast("int"),
        folder,
    )
    feature_store, traffic_store, reach_store = (
        TableStore(folder / name) for name in ("features", "hours", "reach")
    )
    read_calls, original_read = [], StoreVersion.read
    monkeypatch.setattr(
        StoreVersion,
        "read",
        lambda *args: read_calls.append(args[1:]) or original_read(*args),
    )
    for batch_id in (0, 1):
        read_calls.clear()
        folders_before = feature_store.latest().live_folders()
        bid_replay.land(batch_id)
        drain_and_stop(
            users.start_features_stream(
                bid_replay.stream, tables.pairs(), feature_store, 0
            ),
            traffic.start_hourly_traffic_stream(bid_replay.stream, traffic_store, 0),
            traffic.start_audience_reach_stream(
                bid_replay.stream,
                tables.pairs().withColumn("cid", lit("1")),
                reach_store,
                0,
            ),
        )
    [written_folder] = [
        name
        for name in feature_store.latest().live_folders() ^ folders_before
        if "features" in name
    ]
    affected_users = run_sql(
        tables.path,
        f"SELECT agsid FROM pairs WHERE log_day = '{day}' AND aguserid = '{cookie}'",
    )
    assert_same_rows(
        spark.read.parquet((feature_store.root / written_folder).path).select("agsid"),
        affected_users,
    )
    assert {table.name for table, *filters in read_calls if not filters} == {
        "hourly_traffic",
        "first_hours",
        "audience_reach",
    }
    assert {
        partition for _, *filters in read_calls if filters for partition in filters[0]
    } <= {str(day), f"{day} 07", "all"}


def test_conversion_join_is_independent_of_arrival_order(tables, folder, store):
    conversion_replay, conversion_stream = make_interleaved_deliveries(
        tables.match_lines(), folder / "lines"
    )
    bid_replay, bid_stream = make_interleaved_deliveries(
        tables.bid_log(), folder / "bids"
    )
    for file_replay, batch_id in [
        (conversion_replay, 0),
        (bid_replay, 0),
        (bid_replay, 1),
        (conversion_replay, 1),
    ]:
        file_replay.land(batch_id)
        drain_and_stop(
            conversions.start_pre_conversion_stream(
                conversion_stream, bid_stream, tables.pairs(), store, 0
            )
        )
    actual_df = store.read(conversions.PRE_CONVERSION_ACTIVITY).drop("conversion_day")
    assert_matches_statement(actual_df, tables.path, "conversion_lead_ups")


def test_batch_retry_after_crash_is_idempotent(tables, folder, store, monkeypatch):
    def commit_and_crash(version, original_commit=StoreVersion.commit):
        original_commit(version)
        raise ConnectionError

    landing = LandingZone(folder)
    replay.restore_conversions(tables.match_lines(), landing)
    conversion_stream = read_file_stream(
        landing.conversions, schemas.MATCH_LINES_SCHEMA, "text", max_files=50
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoreVersion, "commit", commit_and_crash)
        drain_and_stop(conversions.keep_events(conversion_stream, store, 0))
    drain_and_stop(
        conversions.keep_events(conversion_stream, store, 0),
        conversions.keep_quarantine(conversion_stream, store, 0),
    )
    assert store.latest().progress["batch"] >= 2
    assert store.root.glob(
        "progress/state/0/*/*.changelog"
    ), "the state should lie in RocksDB"
    assert_matches_statement(
        store.read(conversions.EVENTS).drop("first_day"),
        tables.path,
        "conversion_events",
    )
    quarantined_df = tables.spark.read.parquet((store.root / "quarantine").path)
    assert (
        quarantined_df.count()
        == tables.match_lines().count() - tables.conversions().count()
    )


def test_score_is_deleted_on_unseen_feature_value_and_restored_on_known_value(
    spark, folder, store
):
    day = DAYS[0]
    training_rows = [
        ("a", 1, 1.0, 1.0, 0, 1, 0, "1", day),
        ("b", 1, 1.0, 3.0, 1, 1, 1, "1", day),
    ]
    scorecards = naive_bayes.build_scorecards(
        naive_bayes.fit(make_df(spark, schemas.TRAINING_ROWS_SCHEMA, training_rows)),
        ["cid"],
    )
    bid_rows = [
        ("c", "site", f"{day} 07:00:00", "ip", "b", "ua", False, "alpha", day, hour)
        for hour in range(3)
    ]
    bid_replay = replay.FileStreamReplay(
        make_df(spark, schemas.BID_LOG_SCHEMA, bid_rows), col("log_hour"), folder
    )
    pairs_df = make_df(
        spark, "log_day date, agsid string, aguserid string", [(day, "s", "c")]
    )
    bid_counts = []
    for batch_id in range(3):
        bid_replay.land(batch_id)
        drain_and_stop(
            users.start_scoring_stream(
                bid_replay.stream, pairs_df, scorecards, store, 0
            )
        )
        bid_counts.append([row.bidcount for row in store.read(users.SCORES).collect()])
    assert bid_counts == [[1], [], [3]]
