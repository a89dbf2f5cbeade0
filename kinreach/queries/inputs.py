"""Raw log ingestion queries and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from kinreach.plans import ingest
from kinreach.queries.rehearsal import create_landing_zone
from kinreach.reports import inputs
from kinreach.sources import replay
from kinreach.sources.archive import Archive
from kinreach.storage.scratch import new_scratch_folder


def bid_log_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load raw exchange logs into a web bids table. Return the count each filter dropped per exchange and day."""
    landing_zone = create_landing_zone(spark)
    replay.restore_bids(Archive(spark, sf_dir).bid_log(), landing_zone)
    return ingest.load_bids(landing_zone.bid_log(), new_scratch_folder(spark, "bids"))


def idmap_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the gzipped ID map files into a table of ID pairs, deduplicated per day."""
    landing_zone = create_landing_zone(spark)
    replay.restore_idmap(
        Archive(spark, sf_dir).idmap_lines(), landing_zone, compression="gzip"
    )
    return ingest.load_idmap(
        landing_zone.idmap_lines(), new_scratch_folder(spark, "pairs")
    )


def match_log_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the hourly conversion logs of all campaigns into a typed conversions table."""
    landing_zone = create_landing_zone(spark)
    replay.restore_conversions(Archive(spark, sf_dir).match_lines(), landing_zone)
    return ingest.load_conversions(
        landing_zone.match_lines(), new_scratch_folder(spark, "conversions")
    )


def malformed_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize malformed ID map, conversion and tag lines by day and field count."""
    archive = Archive(spark, sf_dir)
    return inputs.summarize_malformed_lines(
        archive.idmap_lines(), archive.match_lines(), archive.tag_lines()
    )


def bid_delivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count early, late and duplicate bids per exchange and day. All three distort the activity counts."""
    return inputs.summarize_bid_delivery(Archive(spark, sf_dir).bid_log())


def idmap_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the fan-out on each side of the ID map. Every additional match duplicates bids in the join."""
    return inputs.id_fanout(Archive(spark, sf_dir).pairs())


def id_match_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of each exchange's daily web traffic that matches a user in the ID map."""
    archive = Archive(spark, sf_dir)
    return inputs.compute_id_match_rate(archive.web_bids(), archive.pairs())


def conversions_by_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each campaign's daily conversions and new converters by channel and device."""
    return inputs.count_conversions_by_source(Archive(spark, sf_dir).conversions())
