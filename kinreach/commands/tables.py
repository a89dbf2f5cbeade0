"""Commands that load raw logs into tables and merge them into incrementally maintained tables."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from kinreach.commands import options
from kinreach.events import log_event
from kinreach.operators.bounded import collect_bounded
from kinreach.plans import ingest, merges
from kinreach.storage.folders import Folder
from kinreach.storage.tables import TableStore


def add_to(add_command: options.CommandFactory) -> None:
    load_parser = add_command("load", _load)
    load_parser.add_argument("log", choices=["bids", "idmap", "conversions"])
    load_parser.add_argument(
        "--days",
        type=options.period,
        help="for bids and idmap: a date or the start of one",
    )
    load_parser.add_argument(
        "--target", required=True, help="new folder for the table and its quarantine"
    )
    options.add_log_source_args(load_parser)

    merge_parser = add_command("merge", _merge)
    merge_parser.add_argument(
        "table", choices=["tags", "idmap-history", "converters", "activity"]
    )
    merge_parser.add_argument(
        "day", type=date.fromisoformat, help="the day whose folders are complete"
    )
    merge_parser.add_argument(
        "--store", required=True, help="folder of the maintained table"
    )
    options.add_log_source_args(merge_parser)

    superseded_parser = add_command("superseded", _list_superseded)
    superseded_parser.add_argument(
        "store", help="folder of a maintained table or of a stream"
    )


def _load(spark: SparkSession, arguments: Namespace) -> None:
    """Load a raw log into a validated table, and quarantine malformed records."""
    logs = options.get_log_source(spark, arguments)
    target = Folder(spark, arguments.target)
    match arguments.log:
        case "bids":
            for counts in collect_bounded(
                ingest.load_bids(logs.bid_log(arguments.days), target)
            ):
                log_event("bids_loaded", counts.asDict())
        case "idmap":
            ingest.load_idmap(logs.idmap_lines(arguments.days), target)
        case "conversions":
            ingest.load_conversions(logs.match_lines(), target)


def _merge(spark: SparkSession, arguments: Namespace) -> None:
    """Merge one day of data into a maintained table. Merging the same day again is a no-op."""
    logs = options.get_log_source(spark, arguments)
    store = TableStore(Folder(spark, arguments.store))
    day = arguments.day
    match arguments.table:
        case "tags":
            changed = merges.upsert_tags(store, logs.tag_lines(), day)
        case "idmap-history":
            changed = merges.merge_idmap_snapshot(
                store, logs.idmap_lines(day.isoformat()), day
            )
        case "converters":
            match_lines = logs.match_lines()
            changed = merges.upsert_converters(
                store, match_lines.filter(match_lines.log_day == day)
            )
        case _:
            changed = merges.merge_bid_day(store, logs.bid_log(day.isoformat()), day)
    log_event("day_merged", {"table": arguments.table, "day": day, "changed": changed})


def _list_superseded(spark: SparkSession, arguments: Namespace) -> None:
    """Print the data folders that a store no longer reads, one per line, for a retention job to remove."""
    for folder in TableStore(Folder(spark, arguments.store)).superseded():
        print(folder.path)
