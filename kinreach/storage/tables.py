"""Versioned Parquet tables with incremental batch updates.

An update writes only the changed rows or partitions to new folders, then commits a small JSON manifest that lists
the live folders and the job's progress. Readers see the previous snapshot until the manifest is committed, so an
interrupted update has no effect and is safe to retry. A store supports only one writer at a time.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from kinreach.operators.bounded import create_local_df
from kinreach.schemas import BOOLEAN, LONG, make_schema
from kinreach.storage.folders import Folder, partition_value, make_unique_name

# A partition with at least this many folders is compacted into one before the next append.
MAX_FOLDERS_PER_PARTITION = 32

# Metadata columns on upserted rows: the version that wrote the row and a tombstone flag.
_CHANGE_SCHEMA = make_schema(_version=LONG, _deletes=BOOLEAN)


@dataclass(frozen=True)
class Table:
    """A table definition. ``partition`` names the partition column used for selective reads and overwrites.

    An upsert replaces all rows with the same ``key``, which must include the partition column.
    """

    name: str
    schema: StructType
    partition: str | None = None
    key: tuple[str, ...] = ()


class AppendResult(NamedTuple):
    """The appended rows (read back from storage), the affected partitions, and those partitions' previous rows."""

    rows: DataFrame
    partitions: list[str]
    earlier: DataFrame


class StoreVersion:
    """A snapshot of a store's tables. Changes are visible only through this object until ``commit``."""

    def __init__(self, root: Folder, number: int):
        self.root = root
        self.number = number
        manifest = (
            (root / "versions").read_json(_version_file_name(number)) if number else {}
        )
        self.progress: dict[str, Any] = manifest.get("progress", {})
        self._folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})

    def partitions(self, table: Table) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return list(self._live(table))

    def read(self, table: Table, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        partition_folders = self._live(table)
        partition_values = (
            partition_folders
            if partitions is None
            else set(map(_partition_label, partitions))
        )
        folders = [
            folder
            for value in partition_values
            for folder in partition_folders.get(value, [])
        ]
        if not table.key:
            return self._load(table.schema, folders)
        df = self._load(StructType([*table.schema, *_CHANGE_SCHEMA]), folders)
        if any(len(partition_folders.get(value, [])) > 1 for value in partition_values):
            is_latest = col("_version").eqNullSafe(
                F.max("_version").over(Window.partitionBy(*table.key))
            )
            df = df.withColumn("_latest", is_latest).filter("_latest")
        return df.filter(isnull("_deletes")).select(table.schema.names)

    def append(self, table: Table, df: DataFrame) -> AppendResult:
        """Append rows. Existing data is rewritten only when a partition needs compaction."""
        partition_folders = self._live(table)
        new_folders = self._write(table, df)
        if to_compact := [
            value
            for value in new_folders
            if len(partition_folders.get(value, [])) >= MAX_FOLDERS_PER_PARTITION
        ]:
            self.replace(table, self.read(table, to_compact), to_compact)
        existing_df = self.read(table, new_folders)
        for value, folder in new_folders.items():
            partition_folders.setdefault(value, []).append(folder)
        return AppendResult(
            self._load(table.schema, new_folders.values()),
            list(new_folders),
            existing_df,
        )

    def replace(
        self, table: Table, df: DataFrame, partitions: Iterable[Any] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        partition_folders = self._live(table)
        new_folders = self._write(table, df)
        for value in (
            list(partition_folders)
            if partitions is None
            else map(_partition_label, partitions)
        ):
            partition_folders.pop(value, None)
        for value, folder in new_folders.items():
            partition_folders.setdefault(value, []).append(folder)

    def upsert(
        self, table: Table, df: DataFrame, outdated: DataFrame | None = None
    ) -> AppendResult:
        """Upsert ``df`` by key and delete any ``outdated`` keys not in it. Call at most once per table per commit.

        Only the change records are written and returned. Readers resolve each key to its latest version.
        """
        changes = df.select(table.schema.names)
        if outdated is not None:
            tombstones = outdated.select(*table.key, lit(True).alias("_deletes"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self.append(
            table, changes.withColumn("_version", lit(self.number + 1).cast("long"))
        )

    def commit(self) -> None:
        """Atomically commit all changes and the job's progress. Fails if another writer committed first."""
        manifest = {"progress": self.progress, "folders": self._folders}
        (self.root / "versions").write_json(
            _version_file_name(self.number + 1), manifest
        )
        self.number += 1

    def live_folders(self) -> set[str]:
        """Return the data folders referenced by this version, relative to the store root."""
        return {
            folder
            for table in self._folders.values()
            for folders in table.values()
            for folder in folders
        }

    def _live(self, table: Table) -> dict[str, list[str]]:
        return self._folders.setdefault(table.name, {})

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        target = (
            self.root / "data" / make_unique_name(f"{self.number + 1}-{table.name}")
        )
        partition_col = (
            col(table.partition).cast("string") if table.partition else lit("all")
        )
        columns = [
            *table.schema.names,
            *(name for name in _CHANGE_SCHEMA.names if name in df.columns),
        ]
        df.select(*columns, partition_col.alias("part")).write.partitionBy(
            "part"
        ).parquet(target.path)
        return {
            partition_value(folder.name): _relative_path(folder)
            for folder in target.glob("part=*")
        }

    def _load(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.root.spark, [], schema)
        return self.root.spark.read.schema(schema).parquet(
            *((self.root / name).path for name in folders)
        )


class TableStore:
    """A set of tables under one root folder that are versioned and committed together."""

    def __init__(self, root: Folder):
        self.root = root
        manifest_files = (root / "versions").glob("*.json")
        self._number = max(
            (int(file.name.removesuffix(".json")) for file in manifest_files), default=0
        )

    def latest(self) -> StoreVersion:
        """Return the latest committed version, for reading or as the base of an update."""
        while (self.root / "versions" / _version_file_name(self._number + 1)).exists():
            self._number += 1
        return StoreVersion(self.root, self._number)

    def read(self, table: Table) -> DataFrame:
        return self.latest().read(table)

    def superseded(self) -> list[Folder]:
        """Return the data folders not referenced by the latest version, excluding those of an in-progress update."""
        latest = self.latest()
        live_folders = latest.live_folders()
        unreferenced = [
            folder
            for folder in self.root.glob("data/*/part=*")
            if _relative_path(folder) not in live_folders
        ]
        return [
            folder
            for folder in unreferenced
            if int(folder.parent.name.partition("-")[0]) <= latest.number
        ]


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _partition_label(partition: Any) -> str:
    return "" if partition is None else str(partition)


def _relative_path(data_folder: Folder) -> str:
    return "/".join(data_folder.path.split("/")[-3:])
