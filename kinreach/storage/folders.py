"""Folder operations on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Callable
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Spark's partition folder name for null or empty values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class OutputExistsError(FileExistsError):
    """Raised when an output path already exists."""


class InputNotReadyError(FileNotFoundError):
    """Raised when a required input is missing or incomplete."""


def format_partition_name(column: str, value: str) -> str:
    """Return the ``column=value`` partition folder name, escaped so that Spark reads back the original value."""
    escaped = re.sub(
        r"[^\w.\-\x80-\U0010ffff]", lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{column}={escaped or _HIVE_DEFAULT_PARTITION}"


def partition_value(name: str) -> str:
    """Parse the value from a ``column=value`` partition folder name."""
    value = name.partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)


def make_unique_name(prefix: str) -> str:
    """Return a file name with a UUID suffix to avoid collisions between runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


class Folder:
    """A Hadoop path with the operations needed to commit job outputs atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.locate()[1].getParent().toString() or ".")

    def locate(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` of this folder."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self.locate()
        return file_system.exists(path)

    def create(self) -> "Folder":
        file_system, path = self.locate()
        file_system.mkdirs(path)
        return self

    def glob(self, pattern: str) -> list["Folder"]:
        """List the entries under this folder that match a Hadoop glob pattern, sorted by name."""
        file_system, path = (self / pattern).locate()
        return [
            Folder(self.spark, status.getPath().toString())
            for status in file_system.globStatus(path) or []
        ]

    def is_finished(self) -> bool:
        return (self / SUCCESS_MARKER).exists()

    def require_finished(self) -> "Folder":
        if not self.is_finished():
            raise InputNotReadyError(f"{self.path} is missing or unfinished")
        return self

    def require_absent(self) -> None:
        if self.exists():
            raise OutputExistsError(
                f"{self.path} already exists and is never overwritten"
            )

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        target.require_absent()
        file_system, path = self.locate()
        target_path = target.locate()[1]
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def finish_as(self, target: "Folder") -> None:
        """Commit a staging folder by adding the success marker and renaming it to ``target``."""
        file_system, marker_path = (self / SUCCESS_MARKER).locate()
        file_system.createNewFile(marker_path)
        self.move_to(target)

    def write_once(self, write_fn: Callable[[str], Any]) -> None:
        """Run ``write_fn`` on a hidden staging folder, then rename it, so partial output never blocks a retry."""
        self.require_absent()
        staging_dir = self.parent / make_unique_name("_staging")
        write_fn(staging_dir.path)
        staging_dir.finish_as(self)

    def write_json(self, name: str, content: Any) -> None:
        """Atomically write a small JSON file to this folder."""
        staging_file = self / make_unique_name("_staging")
        file_system, path = staging_file.locate()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(content, default=str).encode())
        finally:
            stream.close()
        staging_file.move_to(self / name)

    def read_json(self, name: str) -> Any:
        file_system, path = (self / name).locate()
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
