from collections import Counter
from dataclasses import replace
from math import sqrt
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import collect_list, input_file_name, lit

from kinreach.plans import publish
from kinreach.plans.publish import MessageLossError, Publisher
from kinreach.queries import publishing
from kinreach.queries.rehearsal import stopped_at, create_unthrottled_publisher
from kinreach.schemas import DEVICE_TAGS_SCHEMA, INT
from kinreach.storage.topics import FolderSink, KafkaSink
from tests.support import (
    RecordingListener,
    assert_matches_statement,
    assert_same_rows,
    make_df,
)


def assert_balanced_chunks(chunk_ids):
    chunk_sizes = Counter(chunk_ids)
    assert set(chunk_sizes) <= set(range(5))
    assert all(
        abs(chunk_sizes[chunk_id] - len(chunk_ids) / 5) <= 3 * sqrt(len(chunk_ids))
        for chunk_id in range(5)
    )


def copies(spark, num_rows):
    return spark.range(num_rows).select(
        lit("same").alias("uid"), lit("{tag}").alias("tag")
    )


class LossySink(FolderSink):
    """A sink that writes only the first three messages of each delivery."""

    def send(self, messages, delivery):
        return super().send(messages.limit(3), delivery)


def test_partially_delivered_chunk_is_not_marked_as_sent(spark, folder):
    with pytest.raises(MessageLossError):
        create_unthrottled_publisher(LossySink(folder / "topic")).send_in_chunks(
            copies(spark, 100), folder / "outbox"
        )
    assert not folder.glob("outbox/sent-*")


def test_tag_publish_sends_each_entry_once_in_balanced_chunks(spark, archive):
    messages_df = publishing.tag_publish(spark, archive)
    assert_matches_statement(messages_df.drop("chunk"), archive, "tag_file_messages")
    for row in (
        messages_df.groupBy("cid", "run_day").agg(collect_list("chunk")).collect()
    ):
        assert_balanced_chunks(row[2])


def test_device_tag_publish(spark, archive):
    messages_df = publishing.device_tag_publish(spark, archive)
    assert_matches_statement(messages_df.drop("chunk"), archive, "device_messages")
    assert_balanced_chunks([row.chunk for row in messages_df.collect()])


def test_chunks_of_duplicate_rows_are_throttled_reported_and_balanced(
    spark, folder, monkeypatch
):
    listener = RecordingListener()
    sink = FolderSink(folder / "topic")
    monkeypatch.setattr(
        publish, "time", MagicMock(sleep=lambda seconds: listener("pause", seconds))
    )
    chunk_sizes = Publisher(sink, listener=listener).send_in_chunks(
        copies(spark, 5000), folder / "outbox"
    )
    chunk_ids = [row.chunk for row in sink.messages(chunk=INT).collect()]
    assert_balanced_chunks(chunk_ids)
    assert chunk_sizes == [chunk_ids.count(chunk_id) for chunk_id in range(5)]
    expected_events = [
        [("chunk_sent", {"chunk": chunk_id, "messages": size}), ("pause", 60)]
        for chunk_id, size in enumerate(chunk_sizes)
    ]
    assert listener[1:] == sum(expected_events, [])


def test_rows_with_nulls_are_rejected_and_counted(spark, folder):
    listener = RecordingListener()
    invalid_rows = [(None, "t"), ("u", None), (None, None)]
    publisher = replace(
        create_unthrottled_publisher(FolderSink(folder / "topic"), listener=listener),
        chunks=2,
    )
    chunk_sizes = publisher.send_in_chunks(
        make_df(spark, DEVICE_TAGS_SCHEMA, [*invalid_rows, ("", "")]), folder / "outbox"
    )
    assert sorted(chunk_sizes) == [0, 1]
    assert listener.named("publication_planned") == [{"messages": 1, "set_aside": 3}]
    assert_same_rows(
        spark.read.parquet(
            f"{folder.path}/outbox/entries/chunk={publish.REJECTED_CHUNK}"
        ),
        invalid_rows,
    )


def test_restart_resumes_from_first_unsent_chunk(spark, folder):
    listener = RecordingListener()
    sink = FolderSink(folder / "topic")
    with stopped_at("chunk_sent", occurrence=2) as failing_listener:
        create_unthrottled_publisher(sink, listener=failing_listener).send_in_chunks(
            copies(spark, 100), folder / "outbox"
        )
    assert {row.chunk for row in sink.messages(chunk=INT).collect()} == {0, 1}
    create_unthrottled_publisher(sink, listener=listener).send_in_chunks(
        copies(spark, 100), folder / "outbox"
    )
    assert [event["chunk"] for event in listener.named("chunk_sent")] == [2, 3, 4]
    assert sink.messages().count() == 100


def test_crash_between_send_and_sent_marker_does_not_duplicate_messages(spark, folder):
    class FailAfterSendSink(FolderSink):
        def send(self, messages, delivery):
            super().send(messages, delivery)
            raise ConnectionError

    with pytest.raises(ConnectionError):
        create_unthrottled_publisher(
            FailAfterSendSink(folder / "topic")
        ).send_in_chunks(copies(spark, 100), folder / "outbox")
    sink = FolderSink(folder / "topic")
    create_unthrottled_publisher(sink).send_in_chunks(
        copies(spark, 100), folder / "outbox"
    )
    assert sink.messages().count() == 100
    create_unthrottled_publisher(sink).send_in_chunks(
        copies(spark, 10), folder / "another_outbox"
    )
    assert sink.messages().count() == 110


def test_folder_sink_respects_batch_size(spark, folder):
    sink = FolderSink(folder, batch_size=7)
    create_unthrottled_publisher(sink).send_at_once(copies(spark, 100))
    rows_per_file = [
        row[1] for row in sink.messages().groupBy(input_file_name()).count().collect()
    ]
    assert (max(rows_per_file), sum(rows_per_file)) == (7, 100)


def test_kafka_sink_writes_keyless_batches_with_leader_acks_and_returns_count(
    spark, monkeypatch
):
    captured_options = {}
    original_save = DataFrameWriter.save

    def save_to_noop(writer, **options):
        captured_options.update(options, columns=writer._df.columns)
        original_save(writer, format="noop", mode="append")

    monkeypatch.setattr(DataFrameWriter, "save", save_to_noop)
    sink = KafkaSink("broker.example:9092", producer_settings={"linger.ms": "5"})
    assert (
        create_unthrottled_publisher(sink).send_at_once(
            copies(spark, 100).withColumn("key", lit("a"))
        )
        == 100
    )
    assert captured_options == {
        "columns": ["topic", "value"],
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.acks": "1",
        "kafka.enable.idempotence": "false",
        "kafka.batch.size": "500000",
        "kafka.linger.ms": "5",
    }
