"""Shared CLI options, and helpers that build objects from their parsed values."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from kinreach.functions.times import prefix_date_range
from kinreach.plans.publish import Publisher
from kinreach.sources.archive import Archive
from kinreach.sources.landing import LandingZone
from kinreach.storage.folders import Folder
from kinreach.storage.topics import FolderSink, KafkaSink

Command = Callable[[SparkSession, Namespace], None]
CommandFactory = Callable[[str, Command], ArgumentParser]
"""Registers a subcommand from its name and handler. The handler's docstring becomes the help text."""


def period(text: str) -> str:
    """Validate that ``text`` is a date or a date prefix, and return it unchanged."""
    prefix_date_range(text)
    return text


def add_log_source_args(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", help="folder of the raw logs")
    source_group.add_argument("--archive", help="folder of the logs as Parquet tables")


def get_log_source(spark: SparkSession, arguments: Namespace) -> Archive | LandingZone:
    return (
        Archive(spark, arguments.archive)
        if arguments.archive
        else LandingZone(Folder(spark, arguments.landing))
    )


def add_time_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--time",
        type=datetime.fromisoformat,
        help="time in stamps and messages (default: now)",
    )


def now(arguments: Namespace) -> datetime:
    return arguments.time or datetime.now()


def add_publisher_args(parser: ArgumentParser) -> None:
    sink_group = parser.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--brokers", help="Kafka bootstrap servers")
    sink_group.add_argument(
        "--topic-folder", help="folder that takes the messages instead of Kafka"
    )
    parser.add_argument(
        "--chunks", type=int, default=Publisher.chunks, help="default: %(default)s"
    )
    parser.add_argument(
        "--pause",
        type=float,
        default=Publisher.pause_seconds,
        help="seconds (default: %(default)s)",
    )
    add_time_arg(parser)


def publisher(spark: SparkSession, arguments: Namespace, channel: str) -> Publisher:
    sink = (
        KafkaSink(arguments.brokers)
        if arguments.brokers
        else FolderSink(Folder(spark, arguments.topic_folder))
    )
    return Publisher(
        sink, channel, arguments.chunks, arguments.pause, lambda: now(arguments)
    )
