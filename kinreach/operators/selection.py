"""Audience selection: the users most similar to each campaign's converters.

Users with the same five features get the same score, so only the few thousand distinct feature combinations
(*profiles*) are scored and ranked. Their cumulative user counts determine each audience's cutoff. Users beyond the
cutoff are filtered out map-side; only the audience and the users tied with its last member are shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, asc_nulls_last, col, count, row_number

from kinreach.models import naive_bayes
from kinreach.operators.bounded import (
    create_local_df,
    cross_join_campaigns,
    materialize_lookup,
)
from kinreach.operators.features import MODEL_FEATURES
from kinreach.operators.ranking import top_n_per_group
from kinreach.schemas import CAMPAIGNS_SCHEMA

AUDIENCE_KEY = ("cid", "log_day")
PROFILE_KEY = ("log_day", *MODEL_FEATURES)

# Maximum number of tied users ranked in a single task. Larger ties are range-partitioned by id first.
MAX_TIE_PER_TASK = 100_000


def count_users_by_profile(users: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count ``users`` per day and combination of the five features."""
    return users.groupBy(*PROFILE_KEY, *extra_group_cols).agg(count("*").alias("users"))


def count_eligible_profiles(users: DataFrame, cids: list[str]) -> DataFrame:
    """Count users per campaign and profile, excluding the campaign's converters if there is a ``converted`` column."""
    if "converted" not in users.columns:
        return cross_join_campaigns(count_users_by_profile(users), cids)
    counts = _exclude_converters(
        cross_join_campaigns(count_users_by_profile(users, "converted"), cids)
    )
    return counts.groupBy("cid", *PROFILE_KEY).agg(F.sum("users").alias("users"))


def rank_profiles(scored_profiles: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Add audience_size, the rounded score ``level``, and the number of users ``before`` and ``tied`` at that level.

    Campaigns without a size are dropped. Profiles with a null p0 are kept and ranked last.
    """
    sizes_df = create_local_df(
        scored_profiles.sparkSession, list(sizes.items()), CAMPAIGNS_SCHEMA
    )
    rank_window = Window.partitionBy(*AUDIENCE_KEY).orderBy(asc_nulls_last("level"))
    tied_count = F.sum("users").over(
        rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    profiles = scored_profiles.join(sizes_df, "cid").withColumn(
        "level", naive_bayes.round_score()
    )
    return materialize_lookup(
        profiles.withColumns(
            {
                "before": F.sum("users").over(rank_window) - tied_count,
                "tied": tied_count,
            }
        )
    )


def score_and_rank_profiles(
    users: DataFrame, scorecards: DataFrame, sizes: Mapping[str, int]
) -> DataFrame:
    """Score each day's profiles with one scorecard per campaign and rank them with ``rank_profiles``."""
    return rank_profiles(
        naive_bayes.score(
            count_eligible_profiles(users, list(sizes)), scorecards, ["cid"]
        ),
        sizes,
    )


def select_top_users(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return audience members with features, p0 and ``place``, given materialized users and ``rank_profiles`` output.

    Ties go to the lower agsid, so a smaller audience is always a subset of a larger one.
    """
    top_profiles = profiles.filter(
        col("p0").isNotNull() & (col("before") < col("audience_size"))
    )
    candidates = _exclude_converters(users.join(top_profiles, list(PROFILE_KEY)))
    if top_profiles.filter(col("tied") > MAX_TIE_PER_TASK).isEmpty():
        rank = col("before") + row_number().over(
            Window.partitionBy(*AUDIENCE_KEY, "level").orderBy("agsid")
        )
        ranked = candidates.withColumn("place", rank).filter(
            col("place") <= col("audience_size")
        )
    else:
        ranked = top_n_per_group(
            candidates, AUDIENCE_KEY, "level", "agsid", col("audience_size")
        )
    return ranked.select(*AUDIENCE_KEY, "agsid", *MODEL_FEATURES, "p0", "place")


def _exclude_converters(df: DataFrame) -> DataFrame:
    return (
        df.filter(~array_contains("converted", col("cid")))
        if "converted" in df.columns
        else df
    )
