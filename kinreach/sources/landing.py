"""Batch and streaming readers for the raw logs in the landing zone, which is partitioned as follows::

bids/tenant=<exchange>/log_day=<date>/                     Parquet; log_hour is a data column or a subpartition
idmap/log_day=<date>/                                      text, plain or compressed
conversions/cid=<campaign>/log_day=<date>/log_hour=<h>/    text, plain or compressed
tags/cid=<campaign>/run_day=<date>/                        text, plain or compressed

A workspace stores the tag files of its runs in the same layout, so it can also be read as a landing zone for tags.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kinreach import schemas
from kinreach.functions.times import prefix_start_date
from kinreach.operators.bounded import create_local_df
from kinreach.session import run_concurrently
from kinreach.storage.folders import (
    Folder,
    InputNotReadyError,
    format_partition_name,
    partition_value,
)

HOURLY_PARTITION_COLUMNS = ("cid", "log_day", "log_hour")
UNDATED_PARTITION_COLUMNS = ("cid",)

_TAG_FOLDER_SCHEMA = schemas.make_schema(
    line=schemas.STRING, cid=schemas.STRING, run_day=schemas.STRING
)


@dataclass(frozen=True)
class LandingZone:
    """Reads the raw logs with explicit schemas, listing only the partitions of the requested days or campaign.

    ``conversion_levels`` names the partition columns of the conversion log, which may have been compacted.
    """

    root: Folder
    conversion_levels: tuple[str, ...] = HOURLY_PARTITION_COLUMNS

    @property
    def bids(self) -> Folder:
        return self.root / "bids"

    @property
    def idmap(self) -> Folder:
        return self.root / "idmap"

    @property
    def conversions(self) -> Folder:
        return self.root / "conversions"

    @property
    def tags(self) -> Folder:
        return self.root / "tags"

    def days(self) -> list[date]:
        """Return the days that have an id map and can therefore be processed."""
        return [
            date.fromisoformat(partition_value(folder.name))
            for folder in _glob_folders(self.idmap, "log_day=*")
        ]

    def bid_log(self, day_prefix: str | None = None) -> DataFrame:
        """Read the bids of all exchanges. Each partition's schema is validated, since exchanges write independently."""
        folders = _glob_folders(self.bids, f"tenant=*/log_day={day_prefix or ''}*")
        run_concurrently(
            self.root.spark,
            [partial(_check_bid_folder_schema, folder) for folder in folders],
        )
        return _read_folders(self.bids, folders, schemas.BID_LOG_SCHEMA, "parquet")

    def idmap_lines(self, day_prefix: str | None = None) -> DataFrame:
        folders = _glob_folders(self.idmap, f"log_day={day_prefix or ''}*")
        return _read_folders(self.idmap, folders, schemas.IDMAP_LINES_SCHEMA, "text")

    def match_lines(self, cid: str | None = None) -> DataFrame:
        folders = _glob_folders(
            self.conversions,
            "cid=*" if cid is None else format_partition_name("cid", cid),
        )
        return _read_folders(self.conversions, folders, self._match_schema(), "text")

    def tag_lines(self) -> DataFrame:
        return _normalize_run_day(
            _read_folders(
                self.tags, _glob_folders(self.tags, "cid=*"), _TAG_FOLDER_SCHEMA, "text"
            )
        )

    def arriving_bids(self, max_files: int | None = None) -> DataFrame:
        return read_file_stream(self.bids, schemas.BID_LOG_SCHEMA, "parquet", max_files)

    def arriving_idmap_lines(self, max_files: int | None = None) -> DataFrame:
        return read_file_stream(
            self.idmap, schemas.IDMAP_LINES_SCHEMA, "text", max_files
        )

    def arriving_match_lines(self, max_files: int | None = None) -> DataFrame:
        return read_file_stream(
            self.conversions, self._match_schema(), "text", max_files
        )

    def arriving_tag_lines(self, max_files: int | None = None) -> DataFrame:
        return _normalize_run_day(
            read_file_stream(self.tags, _TAG_FOLDER_SCHEMA, "text", max_files)
        )

    def _match_schema(self) -> StructType:
        return StructType(
            [
                schemas.MATCH_LINES_SCHEMA[name]
                for name in ("line", *self.conversion_levels)
            ]
        )


def read_file_stream(
    folder: Folder, schema: StructType, file_format: str, max_files: int | None = None
) -> DataFrame:
    """Read a folder as a file stream. The schema may include partition columns from ``name=value`` subfolders."""
    reader = folder.spark.readStream.schema(schema).format(file_format)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _align_to_schema(reader.load(folder.path), schema)


def _glob_folders(base_folder: Folder, pattern: str) -> list[Folder]:
    if not base_folder.exists():
        raise InputNotReadyError(f"{base_folder.path} does not exist")
    return base_folder.glob(pattern)


def _read_folders(
    base_folder: Folder, folders: list[Folder], schema: StructType, file_format: str
) -> DataFrame:
    if not folders:
        return create_local_df(base_folder.spark, [], schema)
    reader = (
        base_folder.spark.read.schema(schema)
        .option("basePath", base_folder.path)
        .format(file_format)
    )
    return _align_to_schema(reader.load([folder.path for folder in folders]), schema)


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Restore column order and empty strings: Spark puts partition columns last and reads their empty values as null."""
    return df.select(schema.names).fillna(
        "", [name for name in ("tenant", "cid") if name in schema.names]
    )


def _normalize_run_day(tag_lines: DataFrame) -> DataFrame:
    """Convert ``run_day`` to a date. A multi-day run is partitioned by its date prefix, which maps to its first day."""
    return tag_lines.withColumn("run_day", prefix_start_date(tag_lines["run_day"]))


def _check_bid_folder_schema(folder: Folder) -> None:
    expected = StructType(
        [
            field
            for field in schemas.BID_LOG_SCHEMA
            if field.name not in ("tenant", "log_day")
        ]
    )
    actual = folder.spark.read.option("mergeSchema", "true").parquet(folder.path).schema
    schemas.check_schema(actual, expected, folder.path)
