"""Stages of the audience pipeline. Each processes any number of campaigns and days in one pass over its input."""

from collections.abc import Collection, Mapping
from datetime import date, datetime
from functools import cached_property, partial
from os.path import commonprefix
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from kinreach.functions.tags import build_audience_tag, format_tag_line
from kinreach.models import naive_bayes
from kinreach.operators import selection
from kinreach.operators.bounded import collect_bounded, materialize_lookup
from kinreach.operators.features import user_features
from kinreach.operators.labels import converters, with_converted_campaigns
from kinreach.operators.training_set import TrainingOptions, training_set
from kinreach.plans.merges import read_stored_conversions
from kinreach.schemas import check_schema
from kinreach.session import run_concurrently
from kinreach.sources import bids, lines
from kinreach.storage.folders import Folder
from kinreach.storage.scratch import materialize
from kinreach.storage.tables import TableStore
from kinreach.storage.workspace import RUN_KEY, Run, Workspace, build_runs_df

# Columns that locate a quarantined bid in the source log. Storing only these avoids rereading the wide columns.
BID_LOCATOR_COLUMNS = ("tenant", "log_day", "log_hour", "aguserid", "time")


class LogSource(Protocol):
    """A source of raw logs, such as a landing zone or an archive."""

    def days(self) -> list[date]: ...

    def bid_log(self, day_prefix: str | None = None) -> DataFrame: ...

    def idmap_lines(self, day_prefix: str | None = None) -> DataFrame: ...

    def match_lines(self, cid: str | None = None) -> DataFrame: ...


class MalformedInputError(ValueError):
    """Raised when malformed input is found in strict mode."""


def list_daily_runs(source: LogSource, cids: Collection[str]) -> list[Run]:
    """Return one run per campaign for each day in the source."""
    return [Run(cid, day.isoformat()) for day in source.days() for cid in cids]


class RunLogs:
    """The input logs for a set of runs. For a multi-day period, bids and ID pairs are assigned to its first day.

    If ``converter_store`` is provided, labels are read from the converter table instead of the conversion log.
    """

    def __init__(
        self,
        source: LogSource,
        runs: Collection[Run],
        converter_store: TableStore | None = None,
    ):
        self.source = source
        self.converter_store = converter_store
        self.runs = list(runs)
        self.cids = sorted({run.cid for run in runs})
        self._days = sorted({run.first_day for run in runs})
        periods = sorted({run.period for run in runs})
        self._spans_days = any(run.period != run.first_day.isoformat() for run in runs)
        if self._spans_days and len(periods) > 1:
            raise ValueError(
                f"a period of several days must be run on its own, not among {periods}"
            )
        common_prefix = commonprefix(periods)
        self._day_prefix = common_prefix if len(common_prefix) >= len("yyyy") else None

    @cached_property
    def bid_log(self) -> DataFrame:
        return self._wanted(self.source.bid_log(self._day_prefix))

    @cached_property
    def idmap_lines(self) -> DataFrame:
        return self._wanted(self.source.idmap_lines(self._day_prefix))

    @cached_property
    def match_lines(self) -> DataFrame:
        match_lines = self.source.match_lines(
            self.cids[0] if len(self.cids) == 1 else None
        )
        return match_lines.filter(col("cid").isin(self.cids))

    def bids(self) -> DataFrame:
        return self._as_one_day(self.bid_log)

    def pairs(self) -> DataFrame:
        return lines.parse_id_pairs(self._as_one_day(self.idmap_lines))

    def conversions(self) -> DataFrame:
        if self.converter_store:
            return read_stored_conversions(self.converter_store, self.cids)
        return lines.conversions(self.match_lines)

    def _wanted(self, rows: DataFrame) -> DataFrame:
        return (
            rows if self._spans_days else rows.filter(col("log_day").isin(self._days))
        )

    def _as_one_day(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("log_day", lit(self._days[0])) if self._spans_days else rows
        )


def set_aside_bad_input(
    logs: RunLogs, workspace: Workspace, strict: bool = False
) -> dict[str, int]:
    """Quarantine and count malformed lines and bids with invalid timestamps. If ``strict``, raise if there are any."""
    quarantine = workspace.new_quarantine()
    rejected_dfs = {
        "unreadable_times": bids.get_invalid_time_bids(logs.bid_log).select(
            *BID_LOCATOR_COLUMNS
        ),
        "malformed_idmap_lines": lines.get_malformed_lines(
            logs.idmap_lines, lines.IDMAP_FORMAT
        ),
    }
    if not logs.converter_store:
        rejected_dfs["malformed_match_lines"] = lines.get_malformed_lines(
            logs.match_lines, lines.MATCH_FORMAT
        )
    write_tasks = [
        partial(_write_and_count, df, quarantine / name)
        for name, df in rejected_dfs.items()
    ]
    counts = dict(zip(rejected_dfs, run_concurrently(workspace.spark, write_tasks)))
    workspace.report("input_set_aside", folder=quarantine.path, **counts)
    if strict and any(counts.values()):
        raise MalformedInputError(f"{counts}; the rows are in {quarantine.path}")
    return counts


def build_training_tables(
    logs: RunLogs,
    workspace: Workspace,
    options: TrainingOptions = TrainingOptions(),
    strict: bool = False,
) -> None:
    """Write each run's training table of converters and sampled non-converters (stage 1)."""
    workspace.training_tables.require_absent(logs.runs)
    runs_df = build_runs_df(workspace.spark, logs.runs)
    inputs = (
        bids.training_bids(logs.bids()),
        logs.pairs(),
        converters(logs.conversions()),
    )
    _, training_df = run_concurrently(
        workspace.spark,
        [
            partial(set_aside_bad_input, logs, workspace, strict),
            partial(training_set, *inputs, runs_df, options),
        ],
    )
    workspace.training_tables.write(
        training_df.join(runs_df, ["cid", "log_day"]), logs.runs
    )


def train_models(
    training_tables: DataFrame, runs: Collection[Run], workspace: Workspace
) -> list[Run]:
    """Fit and save each run's encoder and model, and return the successfully trained runs (stage 2)."""
    check_schema(
        training_tables.schema, workspace.training_tables.schema, "training tables"
    )
    return save_models(naive_bayes.fit(training_tables, RUN_KEY), runs, workspace)


def save_models(
    models: DataFrame, runs: Collection[Run], workspace: Workspace
) -> list[Run]:
    """Save the fitted models, report runs with a missing label, and return the trained runs."""
    workspace.models.require_absent(runs)
    models = materialize_lookup(models)
    fitted_runs = {
        Run(*row)
        for row in collect_bounded(models.filter(col("idx") == 0).select(*RUN_KEY))
    }
    if unlabelled_runs := [run._asdict() for run in runs if run not in fitted_runs]:
        workspace.report("label_missing", runs=unlabelled_runs)
    trained_runs = [run for run in runs if run in fitted_runs]
    workspace.models.write(models, trained_runs)
    return trained_runs


def load_current_scorecards(workspace: Workspace) -> DataFrame:
    """Load each campaign's latest saved model as a scorecard."""
    latest_run_by_cid = {run.cid: run for run in workspace.models.runs()}
    return naive_bayes.build_scorecards(
        workspace.models.read(latest_run_by_cid.values()), ["cid"]
    )


def build_scoring_set(logs: RunLogs, exclude_converters: bool = False) -> DataFrame:
    """Materialize the user features for the runs.

    With ``exclude_converters``, add the campaigns each user converted in so that audience selection can filter on them.
    """
    users = user_features(logs.bids(), logs.pairs())
    return materialize(
        with_converted_campaigns(users, logs.conversions(), logs.cids)
        if exclude_converters
        else users
    )


def select_audiences(
    users: DataFrame,
    scorecards: DataFrame,
    runs: Collection[Run],
    sizes: Mapping[str, int],
    workspace: Workspace,
) -> None:
    """Score the output of ``build_scoring_set`` and write each run's top lookalike users (stage 3a).

    ``scorecards`` holds either one scorecard per run or one per campaign, shared by all of that campaign's runs.
    """
    workspace.audiences.require_absent(runs)
    runs_df = build_runs_df(workspace.spark, runs)
    profiles = selection.count_eligible_profiles(
        users, sorted({run.cid for run in runs})
    ).join(runs_df, ["cid", "log_day"])
    join_keys = [name for name in RUN_KEY if name in scorecards.columns]
    profiles = selection.rank_profiles(
        naive_bayes.score(profiles, scorecards, join_keys), sizes
    )
    skipped_count = F.sum(when(col("p0").isNull(), col("users")).otherwise(0))
    counts_df = profiles.groupBy(*RUN_KEY).agg(
        (F.sum("users") - skipped_count).alias("scored"), skipped_count.alias("skipped")
    )
    workspace.report(
        "users_scored",
        runs=[row.asDict() for row in sorted(collect_bounded(counts_df))],
    )
    workspace.audiences.write(
        selection.select_top_users(users, profiles).join(runs_df, ["cid", "log_day"]),
        runs,
    )


def write_tag_files(
    runs: Collection[Run], workspace: Workspace, run_time: datetime
) -> None:
    """Write each run's stored audience as a text file of tags (stage 3b)."""
    line = format_tag_line(col("agsid"), build_audience_tag(col("cid"), run_time))
    workspace.tag_files.write(
        workspace.audiences.read(runs).withColumn("line", line), runs
    )


def _write_and_count(rows: DataFrame, folder: Folder) -> int:
    rows.hint("rebalance").write.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path).count()
