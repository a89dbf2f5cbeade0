"""Log timestamp helpers. All logs share one timezone-naive clock, so nothing here depends on the session time zone."""

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    getbit,
    length,
    lit,
    lpad,
    replace,
    sequence,
    substring,
    unix_date,
)

HOURS_PER_DAY = 24

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_date(time: Column) -> Column:
    """Parse the date from a ``yyyy-MM-dd HH...`` string, or return null if it is not a valid calendar date."""
    return substring(time, 1, 10).try_cast("date")


def hour_of(time: Column) -> Column:
    """Extract the hour of day from a ``yyyy-MM-dd HH...`` string."""
    return substring(time, 12, 2).try_cast("int")


def parse_timestamp(time: Column) -> Column:
    """Cast a valid time string to a timestamp, which round-trips to the same string.

    Unlike on a string, ``max`` on a timestamp does not require a sort-based aggregation.
    """
    return time.try_cast("timestamp_ntz")


def is_readable(time: Column) -> Column:
    """Check whether the string is a valid timestamp in exactly ``yyyy-MM-dd HH:mm:ss`` format. Never returns null."""
    return time.rlike(_TIMESTAMP_PATTERN) & parse_date(time).isNotNull()


def epoch_hour(day: Column, hour: Column) -> Column:
    """Return the number of hours since the Unix epoch, for ordering and subtracting hours."""
    return unix_date(day).cast("long") * HOURS_PER_DAY + hour


def format_hour(day: Column, hour: Column) -> Column:
    """Format an hour as ``yyyy-MM-dd HH``, whose lexicographic order is chronological."""
    return concat(day.cast("string"), lit(" "), lpad(hour.cast("string"), 2, "0"))


def partition_epoch_hour() -> Column:
    """Return the ``epoch_hour`` of the hourly partition that a row arrived in."""
    return epoch_hour(col("log_day"), col("log_hour"))


def format_partition_hour() -> Column:
    """Format the hourly partition that a row arrived in, using ``format_hour``."""
    return format_hour(col("log_day"), col("log_hour"))


def hour_bitmask(hour: Column) -> Column:
    """Encode an hour of day as one bit, so that ``bit_or`` aggregates hours into a fixed-size, mergeable bitmask."""
    return call_function("shiftleft", lit(1), hour)


def hours_in(hour_bits: Column) -> Column:
    """Decode a bitmask built from ``hour_bitmask`` into an ascending array of hours of day."""
    return F.filter(
        sequence(lit(0), lit(HOURS_PER_DAY - 1)),
        lambda hour: getbit(hour_bits, hour) == 1,
    )


def prefix_start_date(prefix: Column) -> Column:
    """Return the first date of the prefix's ``prefix_date_range``."""
    padded = concat(prefix, substring(lit("0000-00-00"), length(prefix) + 1, 10))
    return replace(padded, lit("-00"), lit("-01")).cast("date")


def prefix_date_range(prefix: str) -> tuple[date, date]:
    """Return the first and last dates matching a prefix such as ``2024-02-29``, ``2024-02-2`` or ``2024-02``."""
    if re.match(r"[1-9][0-9]{3}", prefix):
        year_start = date(int(prefix[:4]), 1, 1)
        days_in_year = (year_start.replace(month=12, day=31) - year_start).days + 1
        year_dates = (year_start + timedelta(offset) for offset in range(days_in_year))
        if matching_dates := [
            day for day in year_dates if day.isoformat().startswith(prefix)
        ]:
            return matching_dates[0], matching_dates[-1]
    raise ValueError(f"{prefix!r} is neither a yyyy-MM-dd date nor the start of one")
