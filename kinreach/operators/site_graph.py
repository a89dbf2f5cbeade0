"""Per-campaign site affinity and personalised PageRank on the bipartite user-site graph."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    zeroifnull,
)

from kinreach.operators.bounded import collect_bounded, create_local_df
from kinreach.operators.labels import with_converted_campaigns
from kinreach.operators.site_links import SiteLinks
from kinreach.schemas import BOOLEAN, DOUBLE, LONG, STRING, make_schema
from kinreach.storage.scratch import materialize

PAGERANK_ITERATIONS = 10
RESTART_PROBABILITY = 0.15
CAMPAIGNS_PER_WALK = 32

PAGERANK_SCHEMA = make_schema(
    cid=STRING, agsid=STRING, score=DOUBLE, is_converter=BOOLEAN
)


def site_affinity(
    links: SiteLinks, conversions: DataFrame, cids: Sequence[str]
) -> DataFrame:
    """Compute the smoothed ratio of converter to non-converter visit rates for each site a campaign's converters visit.

    Every user is also counted under a null campaign, so the same aggregation yields the total visitor counts.
    """
    campaigns = explode(array_append("converted", lit(None).cast("string"))).alias(
        "cid"
    )
    users = _build_user_vertices(links, conversions, cids).select(
        "agsid", campaigns, lit(1).alias("converters")
    )
    user_counts = dict(collect_bounded(users.groupBy("cid").count()))
    totals = [
        (cid, count, user_counts[None] - count)
        for cid, count in user_counts.items()
        if cid is not None
    ]
    totals = create_local_df(
        users.sparkSession,
        totals,
        make_schema(cid=STRING, all_converters=LONG, all_others=LONG),
    )

    non_converter_count = F.max("converters").over(Window.partitionBy("site")) - col(
        "converters"
    )
    sites = (
        links.to_sites(users, by=["cid"])
        .withColumn("others", non_converter_count)
        .join(totals, "cid")
    )
    converter_share = (col("converters") + 1) / (col("all_converters") + 2)
    non_converter_share = (col("others") + 1) / (col("all_others") + 2)
    return sites.select(
        "cid",
        "site",
        "converters",
        "others",
        (converter_share / non_converter_share).alias("affinity"),
    )


def compute_pagerank_scores(
    links: SiteLinks,
    conversions: DataFrame,
    cids: Sequence[str],
    steps: int = PAGERANK_ITERATIONS,
) -> DataFrame:
    """Run personalised PageRank seeded with each campaign's converters. One iteration goes from user to site to user.

    Campaigns are batched with one score column each, so a batch shares the same two joins per iteration. Site scores
    are materialized in every iteration, so losing an executor recomputes at most one iteration.
    """
    users = _build_user_vertices(links, conversions, cids)
    packed_links = links.packed(users)
    seed_counts = sorted(
        collect_bounded(
            users.select(explode("converted").alias("cid")).groupBy("cid").count()
        )
    )
    batch_scores = [
        _run_pagerank(
            packed_links,
            users,
            dict(seed_counts[offset : offset + CAMPAIGNS_PER_WALK]),
            steps,
        )
        for offset in range(0, len(seed_counts), CAMPAIGNS_PER_WALK)
    ]
    return reduce(
        DataFrame.unionByName,
        batch_scores,
        create_local_df(users.sparkSession, [], PAGERANK_SCHEMA),
    )


def _build_user_vertices(
    links: SiteLinks, conversions: DataFrame, cids: Sequence[str]
) -> DataFrame:
    """Materialize the users with a unique id (``number``), their degree (``links``) and ``converted`` campaigns."""
    users = with_converted_campaigns(links.per_user(), conversions, cids)
    return materialize(users.withColumn("number", monotonically_increasing_id()))


def _run_pagerank(
    links: SiteLinks, users: DataFrame, seed_counts: dict[str, int], steps: int
) -> DataFrame:
    users = users.select(
        col("agsid").alias("name"), col("number").alias("agsid"), "links", "converted"
    )
    score_cols = {f"score_{index}": cid for index, cid in enumerate(seed_counts)}
    initial_scores = {
        name: array_contains("converted", cid).cast("int") / seed_counts[cid]
        for name, cid in score_cols.items()
    }
    restarts = users.filter(size("converted") > 0).select(
        "agsid",
        *(
            (RESTART_PROBABILITY * score).alias(f"restart_{name}")
            for name, score in initial_scores.items()
        ),
    )
    # Summing a constant 1 alongside the scores gives each destination vertex its degree.
    contributions = [
        lit(1).alias("links"),
        *((col(name) / col("links")).alias(name) for name in score_cols),
    ]
    updated_scores = [
        ((1 - RESTART_PROBABILITY) * col(name) + zeroifnull(f"restart_{name}")).alias(
            name
        )
        for name in score_cols
    ]

    scores = users.withColumns(initial_scores)
    for _ in range(steps):
        site_scores = materialize(
            links.to_sites(scores.select("agsid", *contributions))
        )
        user_scores = links.to_users(site_scores.select("site", *contributions))
        scores = user_scores.join(restarts, "agsid", "left").select(
            "agsid", "links", *updated_scores
        )

    campaign_structs = [
        struct(lit(cid).alias("cid"), col(name).alias("score"))
        for name, cid in score_cols.items()
    ]
    scores = scores.select("agsid", *score_cols).join(
        users.select("agsid", "name", "converted"), "agsid"
    )
    return scores.select(
        col("name").alias("agsid"), "converted", inline(array(*campaign_structs))
    ).select(
        "cid",
        "agsid",
        "score",
        array_contains("converted", col("cid")).alias("is_converter"),
    )
