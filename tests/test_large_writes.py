"""Partitioned log writes avoid a sort, even in a session with Spark's default settings."""

from datetime import date

import pytest
from pyspark.sql.functions import isnotnull, isnull

from kinreach.plans.ingest import load_bids
from kinreach.session import settings, unsorted_writes
from kinreach.sources import replay
from kinreach.sources.archive import Archive
from kinreach.sources.landing import UNDATED_PARTITION_COLUMNS, LandingZone
from tests.support import assert_same_rows, make_match_line, measured, write_archive

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
DAYS = [date(2024, 3, day) for day in range(1, 5)]
# Synthetic test data. Every tenth bid has a null timestamp.
TIMES = [None, *["2024-03-01 10:00:00"] * 9]
BIDS = [
    (f"u{n}", "s", TIMES[n % 10], "ip", "b", "ua", False, f"t{n % 7}", DAYS[n % 4], 10)
    for n in range(2000)
]


@pytest.fixture(autouse=True)
def sorts_spill_early(spark):
    with settings(spark, {MAX_FILE_WRITERS_KEY: "0"}):
        conf = spark.sparkContext._jsc.sc().env().conf()
        threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
        conf.set(threshold_key, "500")
        yield
        conf.remove(threshold_key)


def test_restoring_and_loading_bids_does_not_spill(spark, tmp_path, folder):
    bids_df = Archive(spark, write_archive(tmp_path, bid_log=BIDS)).bid_log()
    landing = LandingZone(folder / "landing")
    with measured(spark) as metrics:
        replay.restore_bids(bids_df, landing)
        load_bids(landing.bid_log(), folder / "loaded")
    assert metrics["spilled"] == 0
    for subfolder, condition in [
        ("table", isnotnull("time")),
        ("quarantine", isnull("time")),
    ]:
        stored_df = spark.read.parquet((folder / "loaded" / subfolder).path)
        assert_same_rows(stored_df.select(bids_df.columns), bids_df.filter(condition))


def test_overlapping_unsorted_writes_restore_config_on_last_exit(spark):
    first_context = unsorted_writes(spark)
    second_context = unsorted_writes(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) != "0"
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"


def test_staging_replay_batches_does_not_spill(spark, tmp_path, folder):
    bids_df = Archive(spark, write_archive(tmp_path, bid_log=BIDS)).bid_log()
    batch_id = replay.batch_id_by_arrival(bids_df, 3)
    with measured(spark) as metrics:
        replay.FileStreamReplay(bids_df, batch_id, folder / "deliveries")
    assert metrics["spilled"] == 0
    staged_df = spark.read.parquet((folder / "deliveries" / "waiting").path)
    assert_same_rows(staged_df, bids_df.withColumn("delivery", batch_id))


def test_restoring_logs_does_not_spill(spark, tmp_path, folder):
    idmap_rows = [(f"a{n}\tu{n}", DAYS[n % 4]) for n in range(2000)]
    conversion_rows = [
        (make_match_line(f"a{n}"), f"c{n % 3}", DAYS[0], 0) for n in range(2000)
    ]
    archive = Archive(
        spark,
        write_archive(
            tmp_path, bid_log=BIDS, idmap_lines=idmap_rows, match_lines=conversion_rows
        ),
    )
    landing = LandingZone(folder / "landing", UNDATED_PARTITION_COLUMNS)
    with measured(spark) as metrics:
        replay.restore_logs(archive, landing)
    assert metrics["spilled"] == 0 and spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
    assert_same_rows(landing.bid_log(), BIDS)
    assert_same_rows(landing.idmap_lines(), idmap_rows)
    assert_same_rows(landing.match_lines(), [row[:2] for row in conversion_rows])
