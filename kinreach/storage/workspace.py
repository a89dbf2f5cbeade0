"""Storage for audience run outputs: one write-once folder per output type, campaign and period."""

from collections.abc import Collection
from datetime import date, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod
from pyspark.sql.types import StructType

from kinreach.events import Listener, log_event
from kinreach.functions.times import prefix_date_range
from kinreach.operators.bounded import create_local_df
from kinreach.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TRAINING_TABLE_SCHEMA,
    make_schema,
)
from kinreach.session import get_shuffle_partitions
from kinreach.storage.folders import (
    Folder,
    format_partition_name,
    partition_value,
    make_unique_name,
)

RUN_KEY = ("cid", "period")

# A model table holds the categorical encoder (row_count, idx, slot) and the corresponding naive Bayes parameters,
# one row per feature value. Storing both in one folder keeps them in sync.
MODEL_SCHEMA = make_schema(
    feature=STRING,
    value=INT,
    row_count=LONG,
    idx=INT,
    slot=INT,
    prior0=DOUBLE,
    prior1=DOUBLE,
    theta0=DOUBLE,
    theta1=DOUBLE,
)
AUDIENCE_SCHEMA = make_schema(agsid=STRING, p0=DOUBLE, place=LONG)
TAG_FILE_SCHEMA = make_schema(line=STRING)
TAG_FILE_PARTS = 5


class Run(NamedTuple):
    """A campaign ID and a period. The period is a date or a date prefix, such as ``2024-02`` for a month."""

    cid: str
    period: str

    @property
    def first_day(self) -> date:
        return prefix_date_range(self.period)[0]


def build_runs_df(spark: SparkSession, runs: Collection[Run]) -> DataFrame:
    """Build a DataFrame of cid, period and log_day. Join on log_day to fan out a day's rows to each of its runs."""
    rows = [(*run, run.first_day) for run in runs]
    return create_local_df(
        spark, rows, make_schema(cid=STRING, period=STRING, log_day=DATE)
    )


class RunOutputs:
    """Per-run outputs of one type. A single Spark job writes multiple runs, but each is committed separately."""

    file_format = "parquet"
    period_level = "period"

    def __init__(self, root: Folder, schema: StructType, listener: Listener):
        self.root = root
        self.schema = StructType([*schema, *make_schema(cid=STRING, period=STRING)])
        self.listener = listener

    def folder(self, run: Run) -> Folder:
        return (
            self.root
            / format_partition_name("cid", run.cid)
            / format_partition_name(self.period_level, run.period)
        )

    def runs(self) -> list[Run]:
        """List all runs with a committed output, sorted by campaign and period."""
        return self.finished(sorted(_list_run_folders(self.root)))

    def finished(self, runs: Collection[Run]) -> list[Run]:
        return [run for run in runs if self.folder(run).is_finished()]

    def unfinished(self, runs: Collection[Run]) -> list[Run]:
        return [run for run in runs if not self.folder(run).is_finished()]

    def with_rows(self, runs: Collection[Run]) -> list[Run]:
        """Return the runs with non-empty output. Only those have part files, so no data is scanned."""
        return [run for run in runs if self.folder(run).glob("part-*")]

    def require_absent(self, runs: Collection[Run]) -> None:
        for run in runs:
            self.folder(run).require_absent()

    def write(self, df: DataFrame, runs: Collection[Run]) -> None:
        """Write each run's rows, failing if any output already exists. Runs without rows get an empty output."""
        self.require_absent(runs)
        if not runs:
            return
        staging_dir = self.root / make_unique_name("_staging")
        output_df = (
            self._in_files(df, len(runs))
            .select(self.schema.names)
            .withColumnRenamed("period", self.period_level)
        )
        output_df.write.partitionBy("cid", self.period_level).format(
            self.file_format
        ).save(staging_dir.path)
        self.listener(f"{self.root.name}_staged", {"runs": len(runs)})
        staged_folders = _list_run_folders(staging_dir)
        for run in runs:
            if run in staged_folders:
                staged_folders[run].finish_as(self.folder(run))
            else:
                self.mark([run])
            self.listener(f"{self.root.name}_finished", run._asdict())

    def mark(self, runs: Collection[Run]) -> None:
        """Commit an empty output for each run."""
        for run in runs:
            (self.root / make_unique_name("_staging")).finish_as(self.folder(run))

    def read(self, runs: Collection[Run]) -> DataFrame:
        """Read the outputs of ``runs`` with their cid and period. Fails if any output is missing or incomplete."""
        spark = self.root.spark
        paths = [self.folder(run).require_finished().path for run in runs]
        paths = [path for path in paths if Folder(spark, path).glob("part-*")]
        if not paths:
            return create_local_df(spark, [], self.schema)
        storage_schema = StructType(
            [*self.schema[:-1], *make_schema(**{self.period_level: STRING})]
        )
        reader = (
            spark.read.schema(storage_schema)
            .option("basePath", self.root.path)
            .format(self.file_format)
        )
        return reader.load(paths).toDF(*self.schema.names).fillna("", "cid")

    def _in_files(self, df: DataFrame, num_runs: int) -> DataFrame:
        return df.hint("rebalance", *RUN_KEY)


class TagFiles(RunOutputs):
    """Tag files in the landing zone layout. Each is split into part files, which a stream sends one at a time."""

    file_format = "text"
    period_level = "run_day"

    def _in_files(self, df: DataFrame, num_runs: int) -> DataFrame:
        num_buckets = min(num_runs, get_shuffle_partitions(df.sparkSession))
        split_key = col("place") if "place" in df.columns else F.hash("line")
        partition_id = pmod(F.hash(*RUN_KEY), num_buckets) * TAG_FILE_PARTS + pmod(
            split_key, TAG_FILE_PARTS
        )
        return df.repartitionById(
            num_buckets * TAG_FILE_PARTS, partition_id.cast("int")
        )


class Workspace:
    """The root folder for the outputs passed between the stages of audience runs."""

    def __init__(self, root: Folder, listener: Listener = log_event):
        self.root = root
        self.spark = root.spark
        self.listener = listener
        self.training_tables = RunOutputs(
            root / "training_tables", TRAINING_TABLE_SCHEMA, listener
        )
        self.models = RunOutputs(root / "models", MODEL_SCHEMA, listener)
        self.audiences = RunOutputs(root / "audiences", AUDIENCE_SCHEMA, listener)
        self.tag_files = TagFiles(root / "tags", TAG_FILE_SCHEMA, listener)
        # Markers for runs that a backfill found to be missing a label, so that a restart does not rescan their days.
        self.unlabelled = RunOutputs(root / "unlabelled", StructType(), listener)

    def outputs(self) -> list[RunOutputs]:
        """Return the outputs of each stage in pipeline order."""
        return [self.training_tables, self.models, self.audiences, self.tag_files]

    def outbox(self, run: Run) -> Folder:
        """Return the folder that tracks publishing progress for a run's tag file."""
        return (
            self.root
            / "outboxes"
            / format_partition_name("cid", run.cid)
            / format_partition_name("period", run.period)
        )

    def new_quarantine(self) -> Folder:
        """Return a unique quarantine folder for the input rows rejected by one attempt."""
        return self.root / "quarantine" / _timestamped_name()

    def report(self, event: str, **details: Any) -> None:
        """Save an event as a JSON report in the workspace and notify the listener."""
        (self.root / "reports" / event).write_json(
            f"{_timestamped_name()}.json", details
        )
        self.listener(event, details)


def _list_run_folders(root: Folder) -> dict[Run, Folder]:
    return {
        Run(*map(partition_value, folder.path.split("/")[-2:])): folder
        for folder in root.glob("cid=*/*=*")
    }


def _timestamped_name() -> str:
    return make_unique_name(f"{datetime.now():%Y%m%dT%H%M%S}")
