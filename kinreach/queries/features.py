"""Feature queries for web users matched in the ID map."""

from pyspark.sql import DataFrame, SparkSession

from kinreach.operators import features
from kinreach.sources.archive import Archive


def user_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily scoring set: each user's hour, site and bid counts, and the bucketed model features."""
    archive = Archive(spark, sf_dir)
    return features.user_features(archive.bid_log(), archive.pairs())


def user_features_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user features aggregated by month, as computed for a run with a monthly period."""
    archive = Archive(spark, sf_dir)
    return features.build_monthly_features(archive.bid_log(), archive.pairs())


def user_ip_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's daily IP address count and the bucketed bids and sites per address."""
    archive = Archive(spark, sf_dir)
    return features.build_ip_features(archive.bid_log(), archive.pairs())


def user_agent_hour_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's daily active-hour and user-agent counts, with their buckets."""
    archive = Archive(spark, sf_dir)
    return features.build_ua_hour_features(archive.bid_log(), archive.pairs())
