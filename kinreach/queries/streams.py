"""Queries that run the streaming jobs over a replay of the archive.

Archived rows are written to the source folder as files, one micro-batch at a time. The stream is stopped after the
first batch and restarted from its checkpoint for the remaining batches.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, unix_date
from pyspark.sql.streaming import StreamingQuery

from kinreach.operators.audiences import get_current_member_pairs
from kinreach.plans.ingest import load_idmap
from kinreach.queries.rehearsal import create_topic, create_unthrottled_publisher
from kinreach.queries.runs import train_and_load_scorecards
from kinreach.session import run_concurrently
from kinreach.sources.archive import Archive
from kinreach.sources.lines import parse_id_pairs
from kinreach.sources.replay import (
    FileStreamReplay,
    batch_id_by_arrival,
    batch_id_round_robin,
)
from kinreach.storage.scratch import materialize, new_scratch_folder
from kinreach.storage.tables import TableStore
from kinreach.storage.workspace import Workspace
from kinreach.streaming import conversions, tags, traffic, training, users
from kinreach.streaming.batches import running

NUM_LOG_BATCHES = 3
NUM_TAG_BATCHES = 5
NO_WAIT = 0

# Only the columns a job reads are replayed. These bid columns are common to all jobs.
BID_COLUMNS = ("aguserid", "time", "app", "log_day", "log_hour")


def stream_tag_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish tag files as they arrive and return all messages in the topic."""
    tag_lines = Archive(spark, sf_dir).tag_lines().select("line")
    tag_replay = FileStreamReplay(
        tag_lines,
        batch_id_round_robin(NUM_TAG_BATCHES),
        new_scratch_folder(spark, "tag_files"),
        "text",
    )
    topic = create_topic(spark)
    checkpoint_dir = new_scratch_folder(spark, "progress")
    _run_replay(
        [tag_replay],
        lambda: [
            tags.start_publishing_stream(
                tag_replay.stream, create_unthrottled_publisher(topic), checkpoint_dir
            )
        ],
        NUM_TAG_BATCHES,
    )
    return topic.messages()


def stream_user_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the feature table incrementally from the bid stream. The final table matches the batch features."""
    archive = Archive(spark, sf_dir)
    store = _create_store(spark)
    bid_replay, pairs = run_concurrently(
        spark,
        [
            lambda: _create_bid_replay(archive, "site"),
            lambda: _materialize_pairs_by_day(archive),
        ],
    )
    _run_replay(
        [bid_replay],
        lambda: [users.start_features_stream(bid_replay.stream, pairs, store, NO_WAIT)],
    )
    return store.read(users.FEATURES)


def stream_user_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the score table incrementally from the bid stream, using each campaign's latest saved model."""
    archive = Archive(spark, sf_dir)
    store = _create_store(spark)
    bid_replay, pairs, scorecards = run_concurrently(
        spark,
        [
            lambda: _create_bid_replay(archive, "site"),
            lambda: _materialize_pairs_by_day(archive),
            lambda: train_and_load_scorecards(
                archive, Workspace(new_scratch_folder(spark, "workspace"))
            ),
        ],
    )
    _run_replay(
        [bid_replay],
        lambda: [
            users.start_scoring_stream(
                bid_replay.stream, pairs, scorecards, store, NO_WAIT
            )
        ],
    )
    return store.read(users.SCORES)


def stream_hourly_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count streamed web bids, cookies, incomplete bids and late bids per exchange and event-time hour."""
    bid_replay = _create_bid_replay(
        Archive(spark, sf_dir), "tenant", "site", "ip", "browser"
    )
    store = _create_store(spark)
    _run_replay(
        [bid_replay],
        lambda: [
            traffic.start_hourly_traffic_stream(bid_replay.stream, store, NO_WAIT)
        ],
    )
    return store.read(traffic.HOURLY_TRAFFIC)


def stream_audience_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the members of each campaign's latest audience seen in the bid stream, by hour."""
    archive = Archive(spark, sf_dir)
    store = _create_store(spark)
    bid_replay, member_pairs = run_concurrently(
        spark,
        [
            lambda: _create_bid_replay(archive),
            lambda: materialize(
                get_current_member_pairs(archive.tag_lines(), archive.pairs())
            ),
        ],
    )
    _run_replay(
        [bid_replay],
        lambda: [
            traffic.start_audience_reach_stream(
                bid_replay.stream, member_pairs, store, NO_WAIT
            )
        ],
    )
    return store.read(traffic.AUDIENCE_REACH)


def stream_conversion_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate conversion events, regardless of how often or how late they are redelivered."""
    conversion_replay = _create_log_replay(Archive(spark, sf_dir).match_lines())
    store = _create_store(spark)
    start_fns = (conversions.keep_events, conversions.keep_quarantine)
    _run_replay(
        [conversion_replay],
        lambda: [
            start(conversion_replay.stream, store, NO_WAIT) for start in start_fns
        ],
    )
    return store.read(conversions.EVENTS).drop("first_day")


def stream_conversion_bid_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the conversion and bid streams to get each user's web activity in the 24 hours before a conversion."""
    archive = Archive(spark, sf_dir)
    store = _create_store(spark)
    conversion_replay, bid_replay, pairs = run_concurrently(
        spark,
        [
            lambda: _create_log_replay(archive.match_lines()),
            lambda: _create_bid_replay(archive, "site"),
            lambda: _materialize_pairs_by_day(archive),
        ],
    )
    _run_replay(
        [conversion_replay, bid_replay],
        lambda: [
            conversions.start_pre_conversion_stream(
                conversion_replay.stream, bid_replay.stream, pairs, store, NO_WAIT
            )
        ],
    )
    return store.read(conversions.PRE_CONVERSION_ACTIVITY).drop("conversion_day")


def stream_model_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train each active campaign's daily models from streams of bids, conversions and late-arriving ID maps."""
    archive = Archive(spark, sf_dir)
    store = _create_store(spark)
    delayed_batch_id = 1 + pmod(unix_date("log_day"), NUM_LOG_BATCHES - 1)
    bid_replay, idmap_replay, conversion_replay, cids = run_concurrently(
        spark,
        [
            lambda: _create_bid_replay(archive, "site", "ip", "browser"),
            lambda: FileStreamReplay(
                archive.idmap_lines(),
                delayed_batch_id,
                new_scratch_folder(spark, "deliveries"),
            ),
            lambda: _create_log_replay(archive.match_lines()),
            archive.cids,
        ],
    )
    input_streams = (
        bid_replay.stream,
        parse_id_pairs(idmap_replay.stream),
        conversion_replay.stream,
    )
    _run_replay(
        [bid_replay, idmap_replay, conversion_replay],
        lambda: [training.start_training_stream(*input_streams, cids, store, NO_WAIT)],
    )
    return store.read(training.MODELS)


def _create_store(spark: SparkSession) -> TableStore:
    return TableStore(new_scratch_folder(spark, "store"))


def _materialize_pairs_by_day(archive: Archive) -> DataFrame:
    """Store the ID pairs partitioned by day, so micro-batches avoid reparsing the ID map and can prune partitions."""
    return load_idmap(archive.idmap_lines(), new_scratch_folder(archive.spark, "pairs"))


def _create_log_replay(log_df: DataFrame) -> FileStreamReplay:
    return FileStreamReplay(
        log_df,
        batch_id_by_arrival(log_df, NUM_LOG_BATCHES),
        new_scratch_folder(log_df.sparkSession, "deliveries"),
    )


def _create_bid_replay(archive: Archive, *extra_columns: str) -> FileStreamReplay:
    return _create_log_replay(archive.bid_log().select(*BID_COLUMNS, *extra_columns))


def _run_replay(
    replays: Sequence[FileStreamReplay],
    start_queries: Callable[[], list[StreamingQuery]],
    num_batches: int = NUM_LOG_BATCHES,
) -> None:
    for batch_ids in ([0], range(1, num_batches)):
        with running(*start_queries()) as process_available:
            for batch_id in batch_ids:
                for replay in replays:
                    replay.land(batch_id)
                process_available()
