"""Publish tags as messages, either in a single batch or in throttled, resumable chunks."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from kinreach.events import Listener, log_event
from kinreach.functions.tags import TOPIC, USER_CHANNEL, format_tag_message
from kinreach.operators.bounded import collect_bounded
from kinreach.storage.folders import Folder, make_unique_name
from kinreach.storage.topics import MessageSink

# Sentinel chunk number for outbox rows that cannot be sent.
REJECTED_CHUNK = -1


class MessageLossError(ConnectionError):
    """Raised when a sink does not accept all the messages sent to it."""


@dataclass(frozen=True)
class Publisher:
    """Publishes *entries*: rows with a uid, a tag and optional metadata columns. Skips rows with a null uid or tag.

    Attributes:
        sink: Destination for the messages.
        channel: Identifies the uid's ID type to the tag consumer.
        chunks: Number of chunks in a throttled publication, which limits load on the tag consumer.
        pause_seconds: Delay after each chunk and between streaming micro-batches.
        clock: Returns the send timestamp; called once per delivery.
    """

    sink: MessageSink
    channel: str = USER_CHANNEL
    chunks: int = 5
    pause_seconds: float = 60
    clock: Callable[[], datetime] = datetime.now
    listener: Listener = log_event

    def __post_init__(self) -> None:
        if self.chunks < 1 or self.pause_seconds < 0:
            raise ValueError(
                "a publication needs at least one chunk and a pause that is not negative"
            )

    def send_at_once(self, entries: DataFrame, delivery_id: str | None = None) -> int:
        """Send all entries in a single delivery and return the number of messages the sink accepted."""
        payload = format_tag_message(self.channel, col("uid"), col("tag"), self.clock())
        messages = entries.dropna(subset=["uid", "tag"]).withColumns(
            {"topic": lit(TOPIC), "value": payload}
        )
        return self.sink.send(
            messages.drop("uid", "tag"), delivery_id or make_unique_name("whole")
        )

    def send_in_chunks(self, entries: DataFrame, outbox: Folder) -> list[int]:
        """Send the entries in sequential chunks and return the message count of each chunk.

        Entries are assigned to chunks once and staged in the outbox, partitioned by chunk. A receipt is written
        after each chunk is sent, so a retry with the same outbox resumes from the first chunk without a receipt.
        """
        staged_df, counts = self._deal(entries, outbox / "entries")
        if not (outbox / "plan.json").exists():
            counts = counts or dict(collect_bounded(staged_df.groupBy("chunk").count()))
            sizes = [
                counts.get(chunk, 0)
                for chunk in range(max([self.chunks - 1, *counts]) + 1)
            ]
            rejected_count = counts.get(REJECTED_CHUNK, 0)
            outbox.write_json(
                "plan.json",
                {
                    "name": make_unique_name("paced"),
                    "sizes": sizes,
                    "set_aside": rejected_count,
                },
            )
            self.listener(
                "publication_planned",
                {"messages": sum(sizes), "set_aside": rejected_count},
            )
        plan = outbox.read_json("plan.json")
        for chunk, size in enumerate(plan["sizes"]):
            if (outbox / f"sent-{chunk}.json").exists():
                continue
            sent_count = self.send_at_once(
                staged_df.filter(col("chunk") == chunk), f"{plan['name']}-{chunk}"
            )
            if sent_count != size:
                raise MessageLossError(
                    f"the sink took {sent_count} of the {size} messages of chunk {chunk}"
                )
            receipt = {"chunk": chunk, "messages": size}
            outbox.write_json(f"sent-{chunk}.json", receipt)
            self.listener("chunk_sent", receipt)
            time.sleep(self.pause_seconds)
        return plan["sizes"]

    def _deal(
        self, entries: DataFrame, folder: Folder
    ) -> tuple[DataFrame, dict[int, int]]:
        """Assign entries to chunks, stage them in ``folder``, and return them with the row count per chunk.

        Counts are collected during the write, so they are empty if the entries were already staged.
        Chunk assignment hashes row position rather than content, so duplicate lines are also distributed evenly.
        """
        is_valid = col("uid").isNotNull() & col("tag").isNotNull()
        chunk_id = pmod(xxhash64(monotonically_increasing_id()), lit(self.chunks)).cast(
            "int"
        )
        chunked_df = entries.withColumn(
            "chunk", when(is_valid, chunk_id).otherwise(REJECTED_CHUNK)
        )
        counts = {}
        if not folder.is_finished():
            observation = Observation()
            count_exprs = [
                count_if(col("chunk") == chunk).alias(str(chunk))
                for chunk in range(REJECTED_CHUNK, self.chunks)
            ]
            folder.write_once(
                chunked_df.observe(observation, *count_exprs)
                .write.partitionBy("chunk")
                .parquet
            )
            counts = {int(chunk): size for chunk, size in observation.get.items()}
        return folder.spark.read.schema(chunked_df.schema).parquet(folder.path), counts
