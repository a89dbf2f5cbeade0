"""Command-line entry point: ``python -m kinreach --help``, or ``spark-submit kinreach/__main__.py``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from kinreach.commands import audiences, models, queries, streams, tables
from kinreach.commands.options import Command
from kinreach.session import build_session
from kinreach.storage.scratch import release_scratch


def main(argv: Sequence[str] | None = None) -> None:
    arguments = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kinreach").setLevel(logging.INFO)
    spark = build_session()
    try:
        arguments.command(spark, arguments)
    finally:
        release_scratch(spark)
        spark.stop()


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command line. The result's ``command`` is the subcommand's handler, which takes (spark, arguments)."""
    parser = ArgumentParser(
        "kinreach", description="Find and tag users who browse like converters."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    for module in (audiences, tables, streams, models, queries):
        module.add_to(add_command)
    return parser.parse_args(argv)
