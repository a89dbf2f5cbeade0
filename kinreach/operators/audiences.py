"""Membership of published audiences, parsed from their tag files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from kinreach.operators.bounded import materialize_lookup
from kinreach.sources.lines import parse_tag_entries

TAG_FILE_KEY = ("cid", "run_day")


def members(tag_lines_df: DataFrame) -> DataFrame:
    """Return the non-empty uids in each tag file, including duplicates."""
    return (
        parse_tag_entries(tag_lines_df)
        .filter(col("uid") != "")
        .select(*TAG_FILE_KEY, "uid")
    )


def compute_audience_turnover(tag_lines_df: DataFrame) -> DataFrame:
    """Return the uids added to or removed from each tag file relative to the campaign's previous file.

    Each entry is emitted for its own file and as the baseline for the next, so one aggregation diffs all files.
    """
    run_day_window = Window.partitionBy("cid").orderBy("run_day")
    adjacent_days = {
        "previous_day": lag("run_day").over(run_day_window),
        "next_day": lead("run_day").over(run_day_window),
    }
    files_df = materialize_lookup(
        tag_lines_df.select(*TAG_FILE_KEY).distinct().withColumns(adjacent_days)
    )

    def build_comparison(
        day_col: str, previous_day_col: str, is_current: bool
    ) -> Column:
        return struct(
            col(day_col).alias("run_day"),
            col(previous_day_col).alias("previous_day"),
            lit(is_current).alias("now"),
        )

    comparisons = array(
        build_comparison("run_day", "previous_day", True),
        build_comparison("next_day", "run_day", False),
    )
    return (
        members(tag_lines_df)
        .join(files_df, list(TAG_FILE_KEY))
        .select("cid", "uid", inline(comparisons))
        .dropna(subset="run_day")
        .groupBy(*TAG_FILE_KEY, "uid", "previous_day")
        .agg(bool_or("now").alias("now"), bool_or(~col("now")).alias("before"))
        .filter(col("now") != col("before"))
        .select(
            *TAG_FILE_KEY,
            "uid",
            when(col("now"), "added").otherwise("removed").alias("change"),
            "previous_day"
        )
    )


def get_new_member_tags(tag_lines_df: DataFrame) -> DataFrame:
    """Return one entry per uid added by each tag file, keeping the maximum tag, which has the latest timestamp."""
    member_keys = [*TAG_FILE_KEY, "uid"]
    tags_df = (
        parse_tag_entries(tag_lines_df)
        .groupBy(*member_keys)
        .agg(F.max("tag").alias("tag"))
    )
    return tags_df.join(
        compute_audience_turnover(tag_lines_df).filter(col("change") == "added"),
        member_keys,
        "left_semi",
    )


def get_current_members(tag_lines_df: DataFrame) -> DataFrame:
    """Return the distinct (cid, agsid) rows in each campaign's latest tag file."""
    latest_files_df = materialize_lookup(
        tag_lines_df.groupBy("cid").agg(F.max("run_day").alias("run_day"))
    )
    return (
        members(tag_lines_df.join(latest_files_df, list(TAG_FILE_KEY)))
        .select("cid", col("uid").alias("agsid"))
        .distinct()
    )


def get_current_member_pairs(tag_lines_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return the distinct (cid, log_day, agsid, aguserid) rows for current audience members."""
    return pairs_df.distinct().join(get_current_members(tag_lines_df), "agsid")
