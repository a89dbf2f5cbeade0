"""Filters that select valid web traffic from the bid log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from kinreach.functions.times import hour_of, is_readable

FILTER_STATUSES = ("not_web", "null_id", "empty_id", "bad_time", "web_bids")


def is_web() -> Column:
    """Check whether the bid comes from a browser. Null if the exchange did not set ``app``."""
    return col("app") == lit(False)


def has_cookie() -> Column:
    """Check whether the bid has the non-empty cookie id that scoring requires. Null if the id is null."""
    return col("aguserid") != ""


def is_complete() -> Column:
    """Check whether all fields required for training are non-null. Empty strings are accepted."""
    return (
        col("aguserid").isNotNull()
        & col("site").isNotNull()
        & col("ip").isNotNull()
        & col("browser").isNotNull()
    )


def verdict() -> Column:
    """Return the row's status from ``FILTER_STATUSES``: the first filter that rejects it, or 'web_bids' if none does."""
    return (
        when(~is_web().eqNullSafe(True), "not_web")
        .when(col("aguserid").isNull(), "null_id")
        .when(~has_cookie(), "empty_id")
        .when(~is_readable(col("time")), "bad_time")
        .otherwise("web_bids")
    )


def get_valid_time_bids(bid_log: DataFrame) -> DataFrame:
    """Return web bids with a parseable timestamp, adding its hour of day as ``bid_hour``."""
    return bid_log.filter(is_web() & is_readable(col("time"))).withColumn(
        "bid_hour", hour_of(col("time"))
    )


def web_bids(bid_log: DataFrame) -> DataFrame:
    """Return the bids used for scoring: ``get_valid_time_bids`` rows whose id is neither null nor empty."""
    return get_valid_time_bids(bid_log.filter(has_cookie()))


def training_bids(bid_log: DataFrame) -> DataFrame:
    """Return the bids used for training: ``get_valid_time_bids`` rows with a non-null id, site, IP and browser."""
    return get_valid_time_bids(bid_log.filter(is_complete()))


def get_invalid_time_bids(bid_log: DataFrame) -> DataFrame:
    """Return web bids with a non-null id that are dropped because their timestamp cannot be parsed."""
    return bid_log.filter(
        is_web() & col("aguserid").isNotNull() & ~is_readable(col("time"))
    )
