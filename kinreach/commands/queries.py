"""Command that runs a predefined query by name."""

import inspect
import pkgutil
from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from kinreach import queries
from kinreach.commands import options
from kinreach.storage.folders import Folder


def add_to(add_command: options.CommandFactory) -> None:
    registry = discover_queries()
    parser = add_command("query", _query)
    parser.add_argument(
        "name", choices=registry, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--archive", required=True, help="folder of the logs as Parquet tables"
    )
    parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: show its first rows)",
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(registry[name]).splitlines()[0]}"
        for name in sorted(registry)
    )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``kinreach.queries`` that take an archive path (``sf_dir``), keyed by name."""
    modules = [
        import_module(info.name)
        for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "sf_dir" in inspect.signature(function).parameters
    }


def _query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a report or dry-run a job against an archive."""
    result = discover_queries()[arguments.name](spark, arguments.archive)
    if arguments.output:
        Folder(spark, arguments.output).write_once(result.write.parquet)
    else:
        result.show(truncate=False)
