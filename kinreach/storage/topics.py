"""Sinks for tag messages: Kafka, or a file-based substitute for a Kafka topic."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import DataType

from kinreach.operators.bounded import create_local_df
from kinreach.schemas import STRING, make_schema
from kinreach.storage.folders import Folder

MESSAGES_PER_BATCH = 5000
TYPICAL_MESSAGE_BYTES = 100


class MessageSink(Protocol):
    """A sink for keyless messages: rows with a topic, a value and optional metadata columns."""

    def send(self, messages: DataFrame, delivery_id: str) -> int:
        """Send all messages and return the number accepted. Retries reuse the same ``delivery_id``."""


@dataclass(frozen=True)
class FolderSink:
    """An idempotent sink that writes each delivery to its own folder and skips those already written, giving
    exactly-once semantics. ``batch_size`` is the maximum number of messages per file; 0 means no limit.
    """

    root: Folder
    batch_size: int = 0

    def send(self, messages: DataFrame, delivery_id: str) -> int:
        """Write and count the messages in one job. If the delivery already exists, return its stored row count."""
        target = self.root / f"delivery-{delivery_id}"
        if target.is_finished():
            return (
                self.root.spark.read.schema(messages.schema)
                .parquet(target.path)
                .count()
            )
        observation = Observation()
        observed_df = messages.observe(observation, count("*").alias("messages"))
        target.write_once(
            observed_df.write.option("maxRecordsPerFile", self.batch_size).parquet
        )
        return observation.get["messages"]

    def messages(self, **metadata_types: DataType) -> DataFrame:
        """Read all delivered messages, with the given metadata columns followed by topic and value."""
        schema = make_schema(**metadata_types, topic=STRING, value=STRING)
        paths = [folder.path for folder in self.root.glob("delivery-*")]
        spark = self.root.spark
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(spark, [], schema)
        )


@dataclass(frozen=True)
class KafkaSink:
    """A sink that writes through Spark's Kafka connector, which must be on the classpath.

    Executors send asynchronously in batches and wait only for the leader's acknowledgement. A retried task or
    delivery sends duplicate messages, which is safe because setting a tag is idempotent.
    """

    brokers: str
    batch_size: int = MESSAGES_PER_BATCH
    producer_settings: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        """Return the connector options. Kafka's ``batch.size`` is measured in bytes, not messages."""
        producer_config = {
            "bootstrap.servers": self.brokers,
            "acks": "1",
            "enable.idempotence": "false",
            "batch.size": str(self.batch_size * TYPICAL_MESSAGE_BYTES),
            "linger.ms": "200",
            **self.producer_settings,
        }
        return {f"kafka.{name}": value for name, value in producer_config.items()}

    def send(self, messages: DataFrame, delivery_id: str) -> int:
        """Send and count the messages in one job, blocking until the brokers have acknowledged all of them."""
        observation = Observation()
        records = messages.select("topic", "value").observe(
            observation, count("*").alias("messages")
        )
        records.write.save(format="kafka", mode="append", **self.options())
        return observation.get["messages"]
