"""Commands that fit and persist a dictionary or model, and apply a saved one."""

from argparse import Namespace

from pyspark.sql import SparkSession

from kinreach.commands import options
from kinreach.plans.saved_models import MODEL_TYPES, ModelInputs
from kinreach.sources.archive import Archive
from kinreach.storage.folders import Folder


def add_to(add_command: options.CommandFactory) -> None:
    fit_parser = add_command("fit", _fit_model)
    apply_parser = add_command("apply", _apply_model)
    for parser in (fit_parser, apply_parser):
        parser.add_argument("kind", choices=MODEL_TYPES)
        parser.add_argument(
            "--archive", required=True, help="folder of the logs as Parquet tables"
        )
        parser.add_argument(
            "--days",
            type=options.period,
            help="a date or the start of one (default: all)",
        )
        parser.add_argument(
            "--model", required=True, help="folder of the saved dictionary or models"
        )
    apply_parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )


def _fit_model(spark: SparkSession, arguments: Namespace) -> None:
    """Fit the user-agent dictionary, Spark ML models or a challenger model, and save the result to a folder."""
    MODEL_TYPES[arguments.kind].fit(
        _build_inputs(spark, arguments), Folder(spark, arguments.model)
    )


def _apply_model(spark: SparkSession, arguments: Namespace) -> None:
    """Encode or score data with a previously saved dictionary or model."""
    result = MODEL_TYPES[arguments.kind].apply(
        _build_inputs(spark, arguments), Folder(spark, arguments.model)
    )
    Folder(spark, arguments.output).write_once(result.write.parquet)


def _build_inputs(spark: SparkSession, arguments: Namespace) -> ModelInputs:
    return ModelInputs(Archive(spark, arguments.archive), arguments.days)
