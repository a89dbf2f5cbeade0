"""Reports for reviewing audiences before publishing: feature composition, backtests and rollback impact."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from kinreach.models.encoding import explode_features
from kinreach.operators.bounded import (
    create_local_df,
    cross_join_campaigns,
    materialize_lookup,
)
from kinreach.operators.features import MODEL_FEATURES
from kinreach.operators.labels import converters, with_converted_campaigns
from kinreach.operators.selection import (
    AUDIENCE_KEY,
    PROFILE_KEY,
    select_top_users,
    score_and_rank_profiles,
    rank_profiles,
    count_users_by_profile,
)
from kinreach.schemas import DATE, STRING, make_schema
from kinreach.storage.scratch import materialize


def compute_audience_traits(
    users: DataFrame, scorecards: DataFrame, audience_sizes: Mapping[str, int]
) -> DataFrame:
    """Count scored users and members per audience and feature value, and compute the value's ``emphasis``.

    ``emphasis`` is the value's share of members divided by its share of scored users. Above 1, it is over-represented.
    """
    users = materialize(users)
    profiles = score_and_rank_profiles(users, scorecards, audience_sizes)
    members = (
        select_top_users(users, profiles)
        .groupBy("cid", *PROFILE_KEY)
        .agg(count("*").alias("members"))
    )
    counts = profiles.dropna(subset="p0").unionByName(members, allowMissingColumns=True)
    value_counts = counts.select(
        *AUDIENCE_KEY, explode_features(), "users", "members"
    ).groupBy(*AUDIENCE_KEY, "feature", "value")
    value_counts = value_counts.agg(
        F.sum("users").alias("users"), zeroifnull(F.sum("members")).alias("members")
    )
    feature_window = Window.partitionBy(*AUDIENCE_KEY, "feature")
    member_share, user_share = (
        col(name) / F.sum(name).over(feature_window) for name in ("members", "users")
    )
    return value_counts.withColumn("emphasis", member_share / user_share)


def backtest_audiences(
    users: DataFrame,
    scorecards: DataFrame,
    conversions: DataFrame,
    audience_sizes: Mapping[str, int],
) -> DataFrame:
    """Measure how many later converters an audience of each day's prospects would have captured, per campaign.

    ``prospects`` counts the scored users who had not converted by that day, and ``later_converters`` those of them who
    converted afterwards. ``members`` and ``hits`` are the same counts within the audience. ``recall`` is the share of
    later converters captured, and ``lift`` compares it with that of a random audience of the same size.
    """
    users = materialize(
        with_converted_campaigns(users, conversions, list(audience_sizes), so_far=True)
    )
    profiles = score_and_rank_profiles(users, scorecards, audience_sizes)
    scored = profiles.dropna(subset="p0")
    first_conversions = materialize(converters(conversions, list(audience_sizes)))
    converts_later = col("first_day") > col("log_day")

    members = select_top_users(users, profiles).join(
        first_conversions, ["cid", "agsid"], "left"
    )
    later_converters = (
        users.join(first_conversions, "agsid")
        .filter(converts_later)
        .join(scored, ["cid", *PROFILE_KEY], "left_semi")
    )
    counts = (
        members.select(
            *AUDIENCE_KEY,
            lit(1).alias("members"),
            converts_later.cast("int").alias("hits")
        )
        .unionByName(
            scored.select(*AUDIENCE_KEY, col("users").alias("prospects")),
            allowMissingColumns=True,
        )
        .unionByName(
            later_converters.select(*AUDIENCE_KEY, lit(1).alias("later_converters")),
            allowMissingColumns=True,
        )
        .groupBy(*AUDIENCE_KEY)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("prospects", "later_converters", "members", "hits")
            )
        )
    )
    recall = try_divide("hits", "later_converters")
    return counts.withColumns(
        {"recall": recall, "lift": recall * col("prospects") / col("members")}
    )


def compute_rollback_impact(
    users: DataFrame,
    scores: DataFrame,
    models: Sequence[tuple[str, date]],
    audience_sizes: Mapping[str, int],
) -> DataFrame:
    """Compare the daily scored users and audience of each model (cid, run_day) with the campaign's latest model.

    ``scores`` holds each model's p0 for the profiles of the materialized ``users``. ``shared`` counts the members of
    both audiences, and ``p0_shift`` is the mean absolute difference between the two scores. Each model gets a
    surrogate cid so that audience selection treats it as a separate campaign.
    """
    model_ids = {model: str(index) for index, model in enumerate(models)}
    latest_run_days = dict(sorted(models))
    model_lookup = [
        (model_id, cid, run_day, model_ids[cid, latest_run_days[cid]])
        for (cid, run_day), model_id in model_ids.items()
    ]
    model_lookup = create_local_df(
        users.sparkSession,
        model_lookup,
        make_schema(cid=STRING, owner=STRING, run_day=DATE, latest=STRING),
    )
    profile_counts = materialize_lookup(count_users_by_profile(users))
    scored = scores.withColumnRenamed("cid", "owner").join(
        model_lookup, ["owner", "run_day"]
    )
    scored = scored.join(profile_counts, list(MODEL_FEATURES))
    profiles = rank_profiles(
        scored,
        {model_id: audience_sizes[cid] for (cid, _), model_id in model_ids.items()},
    )

    latest_scores = profiles.select(
        col("cid").alias("latest"), *PROFILE_KEY, col("p0").alias("latest_p0")
    )
    abs_diff = F.abs(col("p0") - col("latest_p0"))
    weight = when(isnotnull("latest_p0"), col("users"))
    shifts = profiles.join(latest_scores, ["latest", *PROFILE_KEY], "left").groupBy(
        *AUDIENCE_KEY
    )
    shifts = shifts.agg(
        F.sum("users").alias("scored"),
        (F.sum(weight * abs_diff) / F.sum(weight)).alias("p0_shift"),
    )

    in_latest = F.max(col("cid") == col("latest")).over(
        Window.partitionBy("owner", "log_day", "agsid")
    )
    members = (
        select_top_users(users, profiles)
        .join(model_lookup, "cid")
        .withColumn("in_latest", in_latest)
        .groupBy(*AUDIENCE_KEY)
    )
    members = members.agg(
        count("*").alias("audience"), count_if("in_latest").alias("shared")
    )

    model_days = cross_join_campaigns(
        profile_counts.select("log_day").distinct(), list(model_ids.values())
    ).join(model_lookup, "cid")
    impact = model_days.join(shifts, list(AUDIENCE_KEY), "left").join(
        members, list(AUDIENCE_KEY), "left"
    )
    totals = [zeroifnull(name).alias(name) for name in ("scored", "audience", "shared")]
    return impact.select(
        col("owner").alias("cid"), "run_day", "log_day", *totals, "p0_shift"
    )
