"""Daily pipeline for all campaigns: ingest conversions, build models and audiences, then publish and upsert tags."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kinreach.plans import merges
from kinreach.plans.backfill import backfill_runs
from kinreach.plans.publish import Publisher
from kinreach.plans.stages import LogSource
from kinreach.session import unsorted_writes
from kinreach.sources.lines import parse_tags_for_publishing
from kinreach.storage.folders import format_partition_name
from kinreach.storage.tables import TableStore
from kinreach.storage.workspace import Run, Workspace

END_OF_DAY = time(23, 59)


@dataclass(frozen=True)
class DailyCycle:
    """Runs the daily pipeline. All state is persisted in the workspace, so each day can run in a separate process."""

    source: LogSource
    sizes: Mapping[str, int]
    workspace: Workspace
    publisher: Publisher

    @property
    def converter_store(self) -> TableStore:
        return TableStore(self.workspace.root / "converters")

    @property
    def tag_store(self) -> TableStore:
        return TableStore(self.workspace.root / "current_tags")

    def run_day(self, day: date) -> None:
        """Run the pending steps for a day whose logs are complete. Campaigns with a missing label are skipped."""
        runs, run_time = [
            Run(cid, day.isoformat()) for cid in self.sizes
        ], datetime.combine(day, END_OF_DAY)
        with unsorted_writes(self.workspace.spark):
            self._take_in_conversions(day)
            if runs := backfill_runs(
                self.source,
                runs,
                self.sizes,
                self.workspace,
                run_time,
                self.converter_store,
            ):
                tag_lines = self.workspace.tag_files.read(runs).select(
                    "line", "cid", lit(day).alias("run_day")
                )
                tagged_cids = [
                    run.cid for run in self.workspace.tag_files.with_rows(runs)
                ]
                merges.upsert_tags(
                    self.tag_store,
                    tag_lines,
                    day,
                    partial(self._publish, tag_lines, runs, day),
                    tagged_cids,
                )

    def _take_in_conversions(self, day: date) -> None:
        """Upsert the conversion partitions after the stored watermark, up to and including ``day``."""
        watermark = self.converter_store.latest().progress.get(
            "complete_through", date.min.isoformat()
        )
        if watermark < day.isoformat():
            is_unprocessed = (col("log_day") > lit(watermark).cast("date")) & (
                col("log_day") <= day
            )
            merges.upsert_converters(
                self.converter_store, self.source.match_lines().filter(is_unprocessed)
            )
            version = self.converter_store.latest()
            version.progress["complete_through"] = day.isoformat()
            version.commit()

    def _publish(self, tag_lines: DataFrame, runs: list[Run], day: date) -> None:
        """Publish all of the day's tag files together, spreading each file across the chunks.

        An outbox's campaigns are fixed at creation, so campaigns added on a rerun of the day get a new outbox.
        """
        outbox_root = (
            self.workspace.root
            / "outboxes"
            / format_partition_name("day", day.isoformat())
        )
        cid_groups = [
            manifest.parent.read_json(manifest.name)
            for manifest in outbox_root.glob("*/campaigns.json")
        ]
        if new_cids := sorted({run.cid for run in runs}.difference(*cid_groups)):
            (outbox_root / f"{len(cid_groups):04d}").write_json(
                "campaigns.json", new_cids
            )
            cid_groups.append(new_cids)
        for outbox_index, cids in enumerate(cid_groups):
            entries = parse_tags_for_publishing(tag_lines.filter(col("cid").isin(cids)))
            self.publisher.send_in_chunks(entries, outbox_root / f"{outbox_index:04d}")
