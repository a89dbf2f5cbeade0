"""Allocation of users to mutually exclusive audiences, so that no two campaigns bid for the same user.

The result is equivalent to campaigns selecting users round-robin from their own rankings until their audiences are
full. Instead of simulating that sequence, the algorithm solves for each campaign's *cutoff*, the rank at which its
audience fills. Given the cutoffs, each user is assigned to the campaign that ranks them best within its cutoff.
Cutoffs start unbounded and only decrease, and each iteration finalizes at least the next campaign to fill, so the
number of iterations is bounded by the number of campaigns.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    try_element_at,
)
from pyspark.sql.types import MapType

from kinreach.operators.activity import USER_KEYS
from kinreach.operators.bounded import (
    collect_bounded,
    create_local_df,
    materialize_lookup,
)
from kinreach.operators.selection import (
    AUDIENCE_KEY,
    select_top_users,
    score_and_rank_profiles,
)
from kinreach.schemas import CAMPAIGNS_SCHEMA, DATE, LONG, STRING, make_schema
from kinreach.storage.scratch import materialize

# Maximum number of consecutive ranks in one window partition when numbering audience members.
PLACES_PER_BLOCK = 100_000
_MAX_LONG = 2**63 - 1

Cutoffs = dict[date, dict[str, int]]


def allocate_exclusive_audiences(
    users_df: DataFrame, scorecards_df: DataFrame, sizes: Mapping[str, int]
) -> DataFrame:
    """Assign each user in a materialized users table to at most one audience per day.

    ``own_place`` is the user's rank in the campaign's own ranking, and ``place`` is their rank in the final audience.
    If two campaigns give a user the same rank, the lower cid wins.
    """
    # A campaign only skips users who are already assigned, so it never needs a rank beyond the sum of all sizes.
    max_rank = min(sum(sizes.values()), _MAX_LONG)
    ranked_df = select_top_users(
        users_df,
        score_and_rank_profiles(
            users_df, scorecards_df, dict.fromkeys(sizes, max_rank)
        ),
    )
    offer = struct(col("place").alias("own_place"), "cid", "p0")
    offers_df = materialize(
        ranked_df.groupBy(*USER_KEYS).agg(
            sort_array(collect_list(offer)).alias("offers")
        )
    )

    cutoffs: Cutoffs = {}
    while True:
        assigned_df = _select_first_eligible_offers(offers_df, cutoffs)
        blocks_df = _blocks(assigned_df, sizes)
        size = col("audience_size")
        offset = col("before")
        cutoff_blocks_df = blocks_df.filter(
            (col("total") > size) & (offset < size) & (offset + col("count") >= size)
        )
        last_members_df = _with_audience_rank(assigned_df, cutoff_blocks_df).filter(
            col("place") == size
        )
        if not (
            cutoff_updates := collect_bounded(
                last_members_df.select("log_day", "cid", "own_place")
            )
        ):
            return _with_audience_rank(assigned_df, blocks_df).select(
                *USER_KEYS, "cid", "p0", "own_place", "place"
            )
        for day, cid, cutoff_rank in cutoff_updates:
            cutoffs.setdefault(day, {})[cid] = cutoff_rank


def _select_first_eligible_offers(offers_df: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    rows = [(day, list(day_cutoffs.items())) for day, day_cutoffs in cutoffs.items()]
    cutoffs_df = create_local_df(
        offers_df.sparkSession,
        rows,
        make_schema(log_day=DATE, cutoffs=MapType(STRING, LONG)),
    )

    def is_within_cutoff(offer: Column) -> Column:
        return offer["own_place"] <= coalesce(
            try_element_at("cutoffs", offer["cid"]), lit(_MAX_LONG)
        )

    assigned_df = offers_df.join(cutoffs_df, "log_day", "left").select(
        *USER_KEYS, inline(F.slice(F.filter("offers", is_within_cutoff), 1, 1))
    )
    return assigned_df.withColumn("block", floor(col("own_place") / PLACES_PER_BLOCK))


def _blocks(assigned_df: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Compute each block's member ``count`` and offset (``before``), plus its audience's ``total`` and target size."""
    audience_window = Window.partitionBy(*AUDIENCE_KEY)
    offset = F.sum("count").over(audience_window.orderBy("block")) - col("count")
    blocks_df = assigned_df.groupBy(*AUDIENCE_KEY, "block").count()
    blocks_df = blocks_df.withColumns(
        {"before": offset, "total": F.sum("count").over(audience_window)}
    )
    return materialize_lookup(
        blocks_df.join(
            create_local_df(
                assigned_df.sparkSession, list(sizes.items()), CAMPAIGNS_SCHEMA
            ),
            "cid",
        )
    )


def _with_audience_rank(assigned_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    block_keys = [*AUDIENCE_KEY, "block"]
    audience_rank = col("before") + row_number().over(
        Window.partitionBy(*block_keys).orderBy("own_place")
    )
    return assigned_df.join(blocks_df, block_keys).withColumn("place", audience_rank)
