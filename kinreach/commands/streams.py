"""Commands that stream from a landing zone until stopped. On restart, they resume from their checkpoints."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinreach.commands import options
from kinreach.functions.tags import USER_CHANNEL
from kinreach.operators.audiences import get_current_members
from kinreach.plans.stages import load_current_scorecards
from kinreach.sources.landing import LandingZone
from kinreach.sources.lines import parse_id_pairs
from kinreach.storage.folders import Folder
from kinreach.storage.scratch import materialize
from kinreach.storage.tables import TableStore
from kinreach.storage.workspace import Workspace
from kinreach.streaming import conversions, tags, traffic, training, users
from kinreach.streaming.batches import DEFAULT_INTERVAL_SECONDS, running


def add_to(add_command: options.CommandFactory) -> None:
    table_parser = add_command("stream", _stream_table)
    table_parser.add_argument(
        "table",
        choices=[
            "traffic",
            "events",
            "features",
            "scores",
            "reach",
            "lead-ups",
            "models",
        ],
    )
    table_parser.add_argument(
        "--store", required=True, help="folder of the table and the stream's progress"
    )
    table_parser.add_argument(
        "--workspace",
        help="for scores and reach: the folder with the models or tag files to use",
    )
    table_parser.add_argument(
        "--campaigns",
        nargs="+",
        metavar="CID",
        help="for models: the campaigns to train",
    )
    table_parser.add_argument(
        "--interval",
        type=float,
        default=DEFAULT_INTERVAL_SECONDS,
        help="seconds between batches",
    )

    tags_parser = add_command("stream-tags", _stream_tag_files)
    tags_parser.add_argument(
        "--progress", required=True, help="folder of the stream's progress"
    )
    options.add_publisher_args(tags_parser)

    for parser in (table_parser, tags_parser):
        parser.add_argument(
            "--landing",
            required=True,
            help="folder of the raw logs; for tag files also a workspace",
        )
        parser.add_argument(
            "--once",
            action="store_true",
            help="stop when all files that are there are handled",
        )


def _stream_table(spark: SparkSession, arguments: Namespace) -> None:
    """Update a table as logs and ID maps arrive. Saved models and audiences are loaded once, at startup."""
    _await_queries(
        spark,
        _start_streaming_queries(
            LandingZone(Folder(spark, arguments.landing)), arguments
        ),
        arguments.once,
    )


def _stream_tag_files(spark: SparkSession, arguments: Namespace) -> None:
    """Publish tag files as they arrive, one file per pause interval."""
    lines = LandingZone(Folder(spark, arguments.landing)).arriving_tag_lines(
        max_files=1
    )
    publisher = options.publisher(spark, arguments, USER_CHANNEL)
    _await_queries(
        spark,
        [
            tags.start_publishing_stream(
                lines, publisher, Folder(spark, arguments.progress)
            )
        ],
        arguments.once,
    )


def _start_streaming_queries(
    landing: LandingZone, arguments: Namespace
) -> list[StreamingQuery]:
    spark = landing.root.spark
    sink_args = TableStore(Folder(spark, arguments.store)), (
        0 if arguments.once else arguments.interval
    )
    if arguments.table == "traffic":
        return [
            traffic.start_hourly_traffic_stream(landing.arriving_bids(), *sink_args)
        ]
    if arguments.table == "events":
        lines = landing.arriving_match_lines()
        return [
            conversions.keep_events(lines, *sink_args),
            conversions.keep_quarantine(lines, *sink_args),
        ]
    if arguments.table == "scores" and not arguments.workspace:
        raise SystemExit("scores need --workspace")
    if arguments.table == "models" and not arguments.campaigns:
        raise SystemExit("models need --campaigns")

    bids = landing.arriving_bids()
    id_pairs = parse_id_pairs(landing.arriving_idmap_lines())
    match arguments.table:
        case "features":
            return [users.start_features_stream(bids, id_pairs, *sink_args)]
        case "scores":
            scorecards = load_current_scorecards(
                Workspace(Folder(spark, arguments.workspace))
            )
            return [users.start_scoring_stream(bids, id_pairs, scorecards, *sink_args)]
        case "reach":
            tag_source = (
                LandingZone(Folder(spark, arguments.workspace))
                if arguments.workspace
                else landing
            )
            member_pairs = id_pairs.join(
                materialize(get_current_members(tag_source.tag_lines())), "agsid"
            )
            return [traffic.start_audience_reach_stream(bids, member_pairs, *sink_args)]
        case "models":
            return [
                training.start_training_stream(
                    bids,
                    id_pairs,
                    landing.arriving_match_lines(),
                    arguments.campaigns,
                    *sink_args,
                )
            ]
        case _:
            return [
                conversions.start_pre_conversion_stream(
                    landing.arriving_match_lines(), bids, id_pairs, *sink_args
                )
            ]


def _await_queries(
    spark: SparkSession, queries: list[StreamingQuery], once: bool
) -> None:
    with running(*queries) as process_all_available:
        if once:
            process_all_available()
        else:
            spark.streams.awaitAnyTermination()
