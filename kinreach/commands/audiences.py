"""Commands that build audiences and publish tags."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from kinreach import schemas
from kinreach.commands import options
from kinreach.events import log_event
from kinreach.functions.tags import DEVICE_CHANNEL, USER_CHANNEL
from kinreach.operators.training_set import TrainingOptions
from kinreach.plans.audience_run import STAGES, STANDARD_AUDIENCE, AudienceRun
from kinreach.plans.backfill import backfill
from kinreach.plans.daily_cycle import DailyCycle
from kinreach.sources.lines import parse_tag_entries
from kinreach.storage.folders import Folder
from kinreach.storage.tables import TableStore
from kinreach.storage.workspace import Run, Workspace


def add_to(add_command: options.CommandFactory) -> None:
    run_parser = add_command("run", _run_campaign)
    run_parser.add_argument(
        "day",
        type=options.period,
        help="a date such as 2024-02-29, or the start of one such as 2024-02",
    )
    run_parser.add_argument("cid", help="the campaign")
    stage_group = run_parser.add_mutually_exclusive_group()
    stage_group.add_argument(
        "stage", nargs="?", choices=STAGES, help="default: all four"
    )
    stage_group.add_argument(
        "--resume", action="store_true", help="run only what is not finished yet"
    )
    run_parser.add_argument(
        "--size",
        type=int,
        default=STANDARD_AUDIENCE,
        help="users to tag (default: %(default)s)",
    )
    run_parser.add_argument(
        "--negative-rate",
        type=float,
        default=TrainingOptions.negative_rate,
        help="default: %(default)s",
    )
    run_parser.add_argument(
        "--count-once",
        action="store_true",
        help="do not repeat a converter's bids per conversion",
    )
    run_parser.add_argument(
        "--exclude-converters",
        action="store_true",
        help="tag only users who have not converted",
    )
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on malformed lines and unreadable times",
    )
    run_parser.add_argument(
        "--converters",
        metavar="STORE",
        help="take the labels from this merged converter table",
    )
    options.add_publisher_args(run_parser)

    cycle_parser = add_command("cycle", _run_daily_cycle)
    cycle_parser.add_argument(
        "day", type=date.fromisoformat, help="the day whose logs are complete"
    )
    cycle_parser.add_argument(
        "campaigns", type=campaign, nargs="+", metavar="CID[=SIZE]"
    )
    options.add_publisher_args(cycle_parser)

    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument(
        "campaigns", type=campaign, nargs="+", metavar="CID[=SIZE]"
    )
    options.add_time_arg(backfill_parser)

    for parser in (run_parser, cycle_parser, backfill_parser):
        options.add_log_source_args(parser)
        parser.add_argument(
            "--workspace",
            required=True,
            help="folder for training tables, models and tag files",
        )

    publish_parser = add_command("publish-at-once", _publish_tag_file)
    publish_parser.add_argument(
        "day", type=options.period, help="the period of a finished run"
    )
    publish_parser.add_argument("cid", help="the campaign")
    publish_parser.add_argument(
        "--workspace", required=True, help="folder that holds the run's tag file"
    )
    options.add_publisher_args(publish_parser)

    devices_parser = add_command("publish-devices", _publish_devices)
    devices_parser.add_argument("table", help="Parquet with the columns uid and tag")
    devices_parser.add_argument(
        "--outbox",
        required=True,
        help="progress folder; give the same one again to resume",
    )
    options.add_publisher_args(devices_parser)


def campaign(text: str) -> tuple[str, int]:
    """Parse ``CID[=SIZE]`` into a campaign ID and an audience size."""
    cid, _, size = text.partition("=")
    return cid, int(size or STANDARD_AUDIENCE)


def _run_campaign(spark: SparkSession, arguments: Namespace) -> None:
    """Run the audience pipeline, or a single stage of it, for one campaign and day."""
    job = AudienceRun(
        Run(arguments.cid, arguments.day),
        options.get_log_source(spark, arguments),
        Workspace(Folder(spark, arguments.workspace)),
        options.publisher(spark, arguments, USER_CHANNEL),
        arguments.size,
        options.now(arguments),
        training=TrainingOptions(
            arguments.negative_rate, count_repeats=not arguments.count_once
        ),
        exclude_converters=arguments.exclude_converters,
        strict=arguments.strict,
        converter_store=(
            TableStore(Folder(spark, arguments.converters))
            if arguments.converters
            else None
        ),
    )
    if arguments.resume:
        job.resume()
    else:
        job.execute(arguments.stage)


def _run_daily_cycle(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest a day's conversions, then build, publish and record that day's audiences for the given campaigns."""
    workspace = Workspace(Folder(spark, arguments.workspace))
    publisher = options.publisher(spark, arguments, USER_CHANNEL)
    DailyCycle(
        options.get_log_source(spark, arguments),
        dict(arguments.campaigns),
        workspace,
        publisher,
    ).run_day(arguments.day)


def _publish_tag_file(spark: SparkSession, arguments: Namespace) -> None:
    """Publish a run's tag file in a single batch, and log the number of messages the sink accepted."""
    run = Run(arguments.cid, arguments.day)
    entries = parse_tag_entries(
        Workspace(Folder(spark, arguments.workspace)).tag_files.read([run])
    )
    sent_count = options.publisher(spark, arguments, USER_CHANNEL).send_at_once(entries)
    log_event("tags_sent", {**run._asdict(), "messages": sent_count})


def _backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill tag files for all days of the given campaigns."""
    workspace = Workspace(Folder(spark, arguments.workspace))
    backfill(
        options.get_log_source(spark, arguments),
        dict(arguments.campaigns),
        workspace,
        options.now(arguments),
    )


def _publish_devices(spark: SparkSession, arguments: Namespace) -> None:
    """Publish a Parquet table of device tags."""
    tags = spark.read.parquet(arguments.table)
    schemas.check_schema(tags.schema, schemas.DEVICE_TAGS_SCHEMA, arguments.table)
    options.publisher(spark, arguments, DEVICE_CHANNEL).send_in_chunks(
        tags, Folder(spark, arguments.outbox)
    )
