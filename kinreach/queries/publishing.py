"""Queries that publish stored tags to the tag topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, zeroifnull

from kinreach.functions.tags import DEVICE_CHANNEL, TOPIC, USER_CHANNEL
from kinreach.operators.audiences import TAG_FILE_KEY, get_new_member_tags
from kinreach.operators.bounded import create_local_df
from kinreach.queries.rehearsal import (
    create_landing_zone,
    create_topic,
    stopped_at,
    create_unthrottled_publisher,
)
from kinreach.schemas import DATE, INT, LONG, STRING, make_schema
from kinreach.sources import lines, replay
from kinreach.sources.archive import Archive
from kinreach.storage.scratch import new_scratch_folder
from kinreach.storage.topics import (
    MESSAGES_PER_BATCH,
    FolderSink,
    KafkaSink,
    MessageSink,
)

BROKERS_CONF_KEY = "spark.kinreach.brokers"


def tag_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish all tag files in five chunks and return the topic's messages.

    Simulates a crash after the second chunk, then resumes.
    """
    entries = lines.parse_tags_for_publishing(
        _restore_and_read_tag_files(spark, sf_dir)
    )
    topic = create_topic(spark)
    outbox = new_scratch_folder(spark, "outbox")
    with stopped_at("chunk_sent", occurrence=2) as crash_listener:
        create_unthrottled_publisher(topic, listener=crash_listener).send_in_chunks(
            entries, outbox
        )
    create_unthrottled_publisher(topic).send_in_chunks(entries, outbox)
    return topic.messages(cid=STRING, run_day=DATE, chunk=INT)


def tag_publish_at_once(
    spark: SparkSession, sf_dir: str, topic: FolderSink | None = None
) -> DataFrame:
    """Publish all tag files without chunking and return the total, sent and rejected line counts per file."""
    entries = lines.parse_tags_for_publishing(
        _restore_and_read_tag_files(spark, sf_dir)
    )
    topic = topic or create_topic(spark)
    create_unthrottled_publisher(topic).send_at_once(entries)
    input_counts = entries.groupBy(*TAG_FILE_KEY).agg(
        count("*").alias("lines"), count_if(isnull("uid")).alias("rejected")
    )
    file_counts = input_counts.join(
        topic.messages(cid=STRING, run_day=DATE).groupBy(*TAG_FILE_KEY).count(),
        list(TAG_FILE_KEY),
        "left",
    )
    return file_counts.select(
        *TAG_FILE_KEY, "lines", zeroifnull("count").alias("sent"), "rejected"
    )


def tag_publish_newcomers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish only the users added since the campaign's previous tag file and return the topic's messages."""
    topic = create_topic(spark)
    entries = get_new_member_tags(Archive(spark, sf_dir).tag_lines())
    create_unthrottled_publisher(topic).send_in_chunks(
        entries, new_scratch_folder(spark, "outbox")
    )
    return topic.messages(cid=STRING, run_day=DATE)


def device_tag_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish pending device tags on the device channel in five chunks and return the topic's messages."""
    topic = create_topic(spark)
    publisher = create_unthrottled_publisher(topic, DEVICE_CHANNEL)
    publisher.send_in_chunks(
        Archive(spark, sf_dir).device_tags(), new_scratch_folder(spark, "outbox")
    )
    return topic.messages(chunk=INT)


def tag_broker_delivery(
    spark: SparkSession, sf_dir: str, sink: MessageSink | None = None
) -> DataFrame:
    """Publish user and device tags in batches of 5,000 and return the destination and counts per channel.

    ``sink`` defaults to the Kafka brokers configured in ``spark.kinreach.brokers``. If that is unset, messages are
    written to a folder, one file per batch. The ``sink`` column reports which sink type was used.
    """
    archive = Archive(spark, sf_dir)
    brokers = spark.conf.get(BROKERS_CONF_KEY, None)
    sink = sink or (
        KafkaSink(brokers)
        if brokers
        else FolderSink(new_scratch_folder(spark, "topic"), MESSAGES_PER_BATCH)
    )
    sink_type = "kafka" if isinstance(sink, KafkaSink) else "folder"
    is_rejected = isnull("uid") | isnull("tag")
    tags_by_channel = {
        USER_CHANNEL: lines.parse_tags_for_publishing(archive.tag_lines()),
        DEVICE_CHANNEL: archive.device_tags(),
    }
    counts = [
        (
            sink_type,
            TOPIC,
            channel,
            create_unthrottled_publisher(sink, channel).send_at_once(tags),
            tags.filter(is_rejected).count(),
        )
        for channel, tags in tags_by_channel.items()
    ]
    return create_local_df(
        spark,
        counts,
        make_schema(
            sink=STRING, topic=STRING, channel=STRING, sent=LONG, rejected=LONG
        ),
    )


def tag_file_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse every tag file entry, splitting its tag into body, campaign, version and timestamp."""
    return lines.unpack_tags(
        lines.parse_tag_entries(_restore_and_read_tag_files(spark, sf_dir))
    )


def _restore_and_read_tag_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the archived tag lines as text files and read them back."""
    landing = create_landing_zone(spark)
    replay.restore_tags(Archive(spark, sf_dir).tag_lines(), landing)
    return landing.tag_lines()
