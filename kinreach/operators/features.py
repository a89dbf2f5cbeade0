"""Daily per-user browsing features, computed from the web bids in a raw bid log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring, trunc

from kinreach.functions import buckets
from kinreach.operators.activity import (
    COOKIE_KEYS,
    USER_KEYS,
    activity,
    sightings,
    aggregate_subset_activity,
    aggregate_user_activity,
)
from kinreach.operators.joins import skew_join
from kinreach.sources.bids import has_cookie, is_complete, web_bids

MODEL_FEATURES = ("hourcount", "sitenum", "bidnum", "bidhourrate", "sitehourrate")
IP_FEATURES = ("ipnum", "bidiprate", "siteiprate")
UA_HOUR_FEATURES = ("hournum", "uanum")
ALL_ATTRIBUTES = ("site", "ip", "ua")


def feature_columns() -> list[Column]:
    """Return the three activity counts and the audience model's buckets, derived from the output of ``activity``."""
    hour_count = col("hourcount")
    site_count = col("sitecount")
    bid_count = col("bidcount")
    return [
        hour_count,
        site_count,
        buckets.sitenum(site_count),
        bid_count,
        buckets.bidnum(bid_count),
        buckets.bidhourrate(bid_count, hour_count),
        buckets.sitehourrate(site_count, hour_count),
    ]


def ip_feature_columns() -> list[Column]:
    """Return the IP address count, its bucket, and the bucketed bids and sites per IP address."""
    ip_count = col("ipcount")
    return [
        ip_count,
        buckets.ipnum(ip_count),
        buckets.bidiprate(col("bidcount"), ip_count),
        buckets.siteiprate(col("sitecount"), ip_count),
    ]


def ua_hour_feature_columns() -> list[Column]:
    """Return the bucketed hour count, the user agent count and its bucket, which is null for a count of exactly 8."""
    ua_count = col("uacount")
    return [buckets.hournum(col("hourcount")), ua_count, buckets.uanum(ua_count)]


def candidate_feature_columns() -> list[Column]:
    """Return all ten features and their counts, derived from ``activity`` computed with ``ALL_ATTRIBUTES``."""
    return [*feature_columns(), *ip_feature_columns(), *ua_hour_feature_columns()]


def user_features(bid_log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the model features per day and agsid. A bid counts for every agsid paired with its cookie that day."""
    return _aggregate_web_activity(bid_log, pairs, ("site",)).select(
        *USER_KEYS, *feature_columns()
    )


def build_monthly_features(bid_log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute ``user_features`` per month. A pair applies to its whole month, and each hour of day counts once."""
    month = trunc("log_day", "month")
    features = user_features(
        bid_log.withColumn("log_day", month), pairs.withColumn("log_day", month)
    )
    return features.select(
        substring(col("log_day").cast("string"), 1, 7).alias("period"),
        *features.columns[1:]
    )


def build_scoring_and_training_features(
    bid_log: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compute ``user_features`` for the bids valid for scoring and for those valid for training, in one pass.

    The ``use`` column is 'scoring' or 'training'.
    """
    filters = {"scoring": has_cookie(), "training": is_complete()}
    return aggregate_subset_activity(bid_log, pairs, filters, "use").select(
        *USER_KEYS, "use", *feature_columns()
    )


def build_ip_features(bid_log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute ``ip_feature_columns`` per day and agsid."""
    return _aggregate_web_activity(bid_log, pairs, ("site", "ip")).select(
        *USER_KEYS, *ip_feature_columns()
    )


def build_ua_hour_features(bid_log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the active hour count and ``ua_hour_feature_columns`` per day and agsid."""
    return _aggregate_web_activity(bid_log, pairs, ("ua",)).select(
        *USER_KEYS, "hourcount", *ua_hour_feature_columns()
    )


def build_candidate_features(bid_log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute ``candidate_feature_columns`` per day and agsid."""
    return _aggregate_web_activity(
        bid_log, pairs, ALL_ATTRIBUTES, count_early=True
    ).select(*USER_KEYS, *candidate_feature_columns())


def build_cluster_features(bid_log: DataFrame, cookie_clusters: DataFrame) -> DataFrame:
    """Compute the model features and active cookie count per day and identity cluster. Each bid counts once."""
    keys = ("log_day", "cluster")
    attributes = ("site", "aguserid")
    sightings_df = skew_join(
        sightings(web_bids(bid_log), COOKIE_KEYS, attributes),
        cookie_clusters,
        ["aguserid"],
    )
    return activity(sightings_df, keys, attributes).select(
        *keys, col("aguseridcount").alias("active_ids"), *feature_columns()
    )


def _aggregate_web_activity(
    bid_log: DataFrame,
    pairs: DataFrame,
    attributes: Sequence[str],
    count_early: bool = False,
) -> DataFrame:
    sightings_df = sightings(web_bids(bid_log), COOKIE_KEYS, attributes)
    return aggregate_user_activity(
        sightings_df,
        pairs,
        USER_KEYS,
        attributes,
        bid_log.filter(has_cookie()),
        count_early,
    )
