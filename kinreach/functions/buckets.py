"""Bucketing of activity counts into categorical model features.

Null inputs return null. Values that match no bucket also return null, or fail the job if ``strict`` is set.
"""

from dataclasses import dataclass
from math import inf, nextafter

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, raise_error, try_divide, when


def _handle_unmatched_value(name: str, value: Column, strict: bool) -> Column:
    return (
        raise_error(concat(lit(f"{name} has no bucket for "), value.cast("string")))
        if strict
        else lit(None)
    )


@dataclass(frozen=True)
class CountBuckets:
    """Bucketizes a count. Counts from 1 to ``own_up_to`` map to themselves, counts in an inclusive
    (low, high, bucket) range map to that bucket, and all other counts map to the default bucket ``rest``.
    """

    name: str
    own_up_to: int
    ranges: tuple[tuple[int, float, int], ...] = ()
    rest: int | None = None

    def __call__(self, count: Column, strict: bool = False) -> Column:
        bucket = when(count.between(1, self.own_up_to), count)
        for low, high, bucket_id in self.ranges:
            bucket = bucket.when(count.between(low, high), bucket_id)
        fallback = (
            _handle_unmatched_value(self.name, count, strict)
            if self.rest is None
            else self.rest
        )
        return bucket.when(count.isNotNull(), fallback).cast("double").alias(self.name)


@dataclass(frozen=True)
class RateBuckets:
    """Maps a positive ratio to the index of the first limit it does not exceed, or ``len(limits)`` if there is none."""

    name: str
    limits: tuple[float, ...]

    def __call__(
        self, numerator: Column, denominator: Column, strict: bool = False
    ) -> Column:
        ratio = try_divide(numerator, denominator)
        bucket = when(ratio <= 0, _handle_unmatched_value(self.name, ratio, strict))
        for bucket_id, limit in enumerate((*self.limits, inf)):
            bucket = bucket.when(ratio <= limit, bucket_id)
        return bucket.cast("int").alias(self.name)


def _exclusive_upper_bound(limit: float) -> float:
    """Return the largest float below ``limit``, so that an inclusive comparison excludes ``limit`` itself."""
    return nextafter(limit, 0)


# Manually chosen bucket boundaries. Stored training tables and models depend on these exact values.
bidhourrate = RateBuckets("bidhourrate", (2, 5, 9, 12, 50))
sitehourrate = RateBuckets("sitehourrate", (_exclusive_upper_bound(0.9), 1.2, 2))
bidiprate = RateBuckets("bidiprate", (12, 36))
siteiprate = RateBuckets("siteiprate", (1, 2, 3, 4, 7))
ipnum = CountBuckets("ipnum", own_up_to=6, rest=0)
sitenum = CountBuckets("sitenum", own_up_to=5, ranges=((6, 13, 6),), rest=0)
bidnum = CountBuckets("bidnum", own_up_to=3, ranges=((4, 8, 4),), rest=0)
hournum = CountBuckets("hournum", own_up_to=14, ranges=((15, 19, 15), (20, inf, 16)))
uanum = CountBuckets("uanum", own_up_to=4, ranges=((5, 7, 5), (9, inf, 6)))
