import gzip
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kinreach import schemas
from kinreach.plans import ingest
from kinreach.queries.training import training_table_validate
from kinreach.sources import replay
from kinreach.sources.archive import Archive
from kinreach.sources.landing import LandingZone
from kinreach.storage.folders import InputNotReadyError, OutputExistsError
from tests.support import assert_same_rows, make_df, make_match_line

DAY = date(2024, 2, 29)
BID = (
    "c",
    "site",
    "2024-02-29 07:00:00",
    "ip",
    "browser",
    "ua",
    False,
    "alpha",
    DAY,
    7,
)


def test_bid_log_round_trips_and_prunes_partitions_by_day_prefix(
    spark, odd_archive, folder
):
    archive = Archive(spark, odd_archive)
    landing = LandingZone(folder)
    replay.restore_bids(archive.bid_log(), landing)
    assert_same_rows(landing.bid_log(), archive.bid_log())
    march_bids = landing.bid_log("2024-03")
    assert_same_rows(march_bids, archive.bid_log("2024-03"))
    assert all("log_day=2024-03" in file for file in march_bids.inputFiles())
    assert landing.bid_log("2020").isEmpty()


def test_bid_log_supports_hourly_partitions(spark, folder):
    landing = LandingZone(folder)
    make_df(spark, schemas.BID_LOG_SCHEMA, [BID]).write.partitionBy(
        "tenant", "log_day", "log_hour"
    ).parquet(landing.bids.path)
    assert_same_rows(landing.bid_log(), [BID])


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda bids: bids.drop("ip"), "ip is absent"),
        (
            lambda bids: bids.withColumn("app", lit("no")),
            "app is string, expected boolean",
        ),
        (
            lambda bids: bids.withColumn("price", lit(1)),
            "price is int, expected absent",
        ),
    ],
)
def test_schema_mismatch_in_one_exchange_is_rejected(spark, folder, damage, complaint):
    landing = LandingZone(folder)
    bids = make_df(spark, schemas.BID_LOG_SCHEMA, [BID])
    replay.restore_bids(bids, landing)
    damage(bids.drop("tenant", "log_day")).write.parquet(
        f"{landing.bids.path}/tenant=omega/log_day={DAY}"
    )
    with pytest.raises(schemas.SchemaMismatchError, match=f"omega.*{complaint}"):
        landing.bid_log()


def test_schema_mismatch_in_training_rows_is_rejected(spark, odd_archive, tmp_path):
    training_df = Archive(spark, odd_archive).training_rows()
    training_df.withColumn("sitenum", col("sitenum").cast("int")).write.parquet(
        f"{tmp_path}/training_rows.parquet"
    )
    with pytest.raises(schemas.SchemaMismatchError, match="sitenum"):
        training_table_validate(spark, str(tmp_path))


def test_missing_log_raises_input_not_ready(folder):
    with pytest.raises(InputNotReadyError):
        LandingZone(folder).idmap_lines()


def test_load_bids_reported_counts_match_written_rows(spark, odd_archive, folder):
    archive = Archive(spark, odd_archive)
    target = folder / "bids"
    counts = (
        ingest.load_bids(archive.bid_log(), target)
        .agg(F.sum("web_bids"), F.sum("bad_time"))
        .first()
    )
    table, quarantine = (
        spark.read.parquet((target / name).path) for name in ("table", "quarantine")
    )
    assert (table.count(), quarantine.count()) == tuple(counts)
    assert_same_rows(table.select(archive.web_bids().columns), archive.web_bids())
    with pytest.raises(OutputExistsError):
        ingest.load_bids(archive.bid_log(), target)


def test_load_idmap_reads_plain_and_gzip_text_and_quarantines_short_lines(
    spark, tmp_path, folder
):
    day_folder = tmp_path / "idmap" / f"log_day={DAY}"
    day_folder.mkdir(parents=True)
    # Synthetic lines, some deliberately truncated or padded.
    (day_folder / "a.txt").write_text("s1\tc1\nshort\n\n\x01s2 \t c2\t\t\n")
    (day_folder / "b.txt.gz").write_bytes(gzip.compress(b"s1\tc1\textra\r\ns3\t\r\n"))
    pairs = ingest.load_idmap(LandingZone(folder).idmap_lines(), folder / "pairs")
    assert_same_rows(pairs, [(DAY, "s1", "c1"), (DAY, "s2", "c2")])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/pairs/quarantine"),
        [("short", DAY), ("", DAY), ("s3\t", DAY)],
    )
    assert (tmp_path / "pairs" / "table" / f"log_day={DAY}").is_dir()


def test_load_conversions_reads_campaign_and_hour_from_partition_path(
    spark, tmp_path, folder
):
    truncated_line = make_match_line("s2", device="")
    for cid in ("007", "8"):
        hour_folder = (
            tmp_path / "conversions" / f"cid={cid}" / f"log_day={DAY}" / "log_hour=05"
        )
        hour_folder.mkdir(parents=True)
        (hour_folder / "lines").write_text(
            f"{make_match_line(' s1 ', cid='other')}\n{truncated_line}\n"
        )
    conversions = ingest.load_conversions(
        LandingZone(folder).match_lines("007"), folder / "loaded"
    )
    assert_same_rows(
        conversions, [("007", DAY, 5, "other", "s1", "e", "display", "pc", 1)]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/loaded/quarantine"),
        [(truncated_line, "007", DAY, 5)],
    )
