"""Approximate traffic statistics."""

from pyspark.sql import DataFrame, SparkSession

from kinreach.operators import sketches
from kinreach.operators.features import user_features
from kinreach.plans import artifacts
from kinreach.sources.archive import Archive
from kinreach.storage.scratch import new_scratch_folder


def approx_site_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each site's daily and overall unique visitors using only the stored daily sketches."""
    daily_sketches = sketches.build_daily_site_sketches(
        Archive(spark, sf_dir).web_bids()
    )
    return sketches.estimate_site_reach(
        artifacts.save(
            daily_sketches, new_scratch_folder(spark, "site_sketches"), "log_day"
        )
    )


def approx_activity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily quantiles of the raw activity metrics, for validating the hard-coded bucket boundaries."""
    archive = Archive(spark, sf_dir)
    return sketches.estimate_activity_quantiles(
        user_features(archive.bid_log(), archive.pairs())
    )


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the heavy hitters in each day's web bids: placeholder IDs, gateways and high-traffic sites."""
    return sketches.find_heavy_hitters(Archive(spark, sf_dir).web_bids())
