"""Shared helpers for replaying jobs over archived logs: a fixed clock, scratch outputs and crash simulation."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import datetime
from itertools import count
from typing import Any

from pyspark.sql import SparkSession

from kinreach.events import Listener, log_event
from kinreach.functions.tags import USER_CHANNEL
from kinreach.plans.publish import Publisher
from kinreach.sources.landing import HOURLY_PARTITION_COLUMNS, LandingZone
from kinreach.storage.folders import Folder
from kinreach.storage.scratch import new_scratch_folder
from kinreach.storage.topics import FolderSink, MessageSink

# Fixed timestamp for all tags and messages, so results are deterministic for a given archive.
RUN_TIME = datetime(2024, 3, 2, 6, 30)


class _CrashSimulator(Exception):
    """Raised to simulate a job crash at a chosen point."""


@contextmanager
def stopped_at(event: str, occurrence: int = 1) -> Iterator[Listener]:
    """Yield a listener that simulates a crash by aborting the ``with`` block on the nth ``occurrence`` of ``event``."""
    occurrence_counter = count(1)

    def listener(event_name: str, payload: dict[str, Any]) -> None:
        log_event(event_name, payload)
        if event_name == event and next(occurrence_counter) == occurrence:
            raise _CrashSimulator

    with suppress(_CrashSimulator):
        yield listener


def resolve_output_folder(spark: SparkSession, path: str | None, label: str) -> Folder:
    """Return the persistent folder at ``path``, or a scratch folder if no path is given."""
    return Folder(spark, path) if path else new_scratch_folder(spark, label)


def create_landing_zone(
    spark: SparkSession,
    conversion_partition_columns: tuple[str, ...] = HOURLY_PARTITION_COLUMNS,
) -> LandingZone:
    return LandingZone(
        new_scratch_folder(spark, "landing"), conversion_partition_columns
    )


def create_topic(spark: SparkSession) -> FolderSink:
    return FolderSink(new_scratch_folder(spark, "topic"))


def create_unthrottled_publisher(
    sink: MessageSink, channel: str = USER_CHANNEL, listener: Listener = log_event
) -> Publisher:
    """Create a publisher with throttling disabled and its clock fixed at ``RUN_TIME``."""
    return Publisher(
        sink, channel, pause_seconds=0, clock=lambda: RUN_TIME, listener=listener
    )
