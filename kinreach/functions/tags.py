"""Formatting and parsing of audience tags and tag messages."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split_part,
    substring_index,
    when,
)

from kinreach.functions.text import strip_ends

# The formats, topic and channels that the real-time tag consumer expects.
TAG_TEMPLATE = "{X:MO!Y:LK!Z:01!C:%s!V:1!T:%s}"
TAG_STAMP_FORMAT = "%y%m%d%H%M"
ITEM_SEPARATOR = "!"
SEND_TIME_SEPARATOR = "|~|"
SEND_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
TOPIC = "topic_tagdata"
USER_CHANNEL = "-1"
DEVICE_CHANNEL = "100"


def build_audience_tag(cid: Column, run_time: datetime) -> Column:
    """Build the tag that marks a user as a member of a campaign's audience."""
    return format_string(TAG_TEMPLATE, cid, lit(run_time.strftime(TAG_STAMP_FORMAT)))


def format_tag_line(uid: Column, tag: Column) -> Column:
    """Format a tag file line as ``uid,tag``."""
    return concat(uid, lit(","), tag)


def tagged_uid(line: Column) -> Column:
    """Extract the uid from an audience tag line built by ``format_tag_line``, even if the uid contains commas."""
    return left(line, length(line) - length(substring_index(line, ",", -1)) - 1)


def extract_tag_item(tag: Column, key: str) -> Column:
    """Extract the value of a tag's first ``key:value`` item, or null if the key or enclosing braces are missing."""
    items = when(tag.startswith("{") & tag.endswith("}"), strip_ends(tag))
    pattern = rf"(?:\A|{ITEM_SEPARATOR}){key}:([^{ITEM_SEPARATOR}]*)"
    return get(regexp_extract_all(items, lit(pattern), 1), 0)


def format_tag_message(
    channel: str, uid: Column, tag: Column, send_time: datetime
) -> Column:
    """Format the message for one tag. The consumer does not accept commas in tags, so they become item separators."""
    return concat(
        lit(f"{channel}\t\t"),
        uid,
        lit("\t"),
        replace(tag, lit(","), lit(ITEM_SEPARATOR)),
        lit(SEND_TIME_SEPARATOR + send_time.strftime(SEND_TIME_FORMAT)),
    )


def message_uid(message: Column) -> Column:
    """Extract the uid from a tag message."""
    return split_part(message, lit("\t"), lit(3))
