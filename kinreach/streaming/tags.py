"""Streaming job that publishes tag files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kinreach.plans.publish import Publisher
from kinreach.sources.lines import parse_tag_entries
from kinreach.storage.folders import Folder, make_unique_name
from kinreach.streaming.batches import paced


def start_publishing_stream(
    line_stream: DataFrame, publisher: Publisher, checkpoint_dir: Folder
) -> StreamingQuery:
    """Publish each micro-batch of tag lines as one delivery, triggering every ``publisher.pause_seconds``.

    The delivery ID combines the stream ID and the batch ID, so a batch replayed after a restart keeps the same ID
    and an idempotent sink writes it only once.
    """
    if not (checkpoint_dir / "stream.json").exists():
        checkpoint_dir.write_json("stream.json", {"name": make_unique_name("stream")})
    stream_id = checkpoint_dir.read_json("stream.json")["name"]

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        sent_count = publisher.send_at_once(batch_df, f"{stream_id}-{batch_id}")
        publisher.listener("batch_sent", {"batch": batch_id, "messages": sent_count})

    return (
        paced(
            parse_tag_entries(line_stream),
            checkpoint_dir / "batches",
            publisher.pause_seconds,
        )
        .foreachBatch(publish_batch)
        .start()
    )
