"""Reports on the published tag files."""

from pyspark.sql import DataFrame, SparkSession

from kinreach.operators.audiences import compute_audience_turnover
from kinreach.reports import audiences
from kinreach.sources.archive import Archive


def audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the audience overlap for each pair of campaigns per run day."""
    return audiences.overlap(Archive(spark, sf_dir).tag_lines())


def audience_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report additions to and removals from each campaign's audience between consecutive runs."""
    return compute_audience_turnover(Archive(spark, sf_dir).tag_lines())


def audience_conversion_lift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the subsequent conversion rate of each tag file's users with that of all other known users."""
    archive = Archive(spark, sf_dir)
    return audiences.compute_conversion_lift(
        archive.tag_lines(), archive.pairs(), archive.conversions()
    )


def audience_top_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 sites by reach for each campaign's latest audience."""
    archive = Archive(spark, sf_dir)
    return audiences.get_top_sites(
        archive.tag_lines(), archive.pairs(), archive.web_bids()
    )
