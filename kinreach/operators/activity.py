"""Exact activity counts per ID: bids, distinct hours of day, and distinct sites, IP addresses or user agents.

Bids are first pre-aggregated into *sightings*: one row per ID and value of a *trait* (a bid attribute such as site).
Every large aggregation includes the value in its grouping key, so even a hot key with a third of all bids is spread
across partitions, and values are never collected into a set. Sightings can be merged by summing bid counts and
OR-ing hour bitmasks, so incremental jobs can persist them.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    getbit,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from kinreach.functions.text import digest
from kinreach.functions.times import hour_bitmask
from kinreach.operators.crowds import (
    count_distinct_by_bitmask,
    find_hot_cookies,
    with_ordered_id,
    get_cookie_key_columns,
    with_single_cookie_flag,
)
from kinreach.operators.joins import skew_join
from kinreach.session import run_concurrently
from kinreach.sources.bids import get_valid_time_bids
from kinreach.storage.scratch import materialize

COOKIE_KEYS = ("log_day", "aguserid")
USER_KEYS = ("log_day", "agsid")
SITE_TRAITS = ("site",)
# These traits are hashed because values can be thousands of characters long and only the distinct count is needed.
HASHED_TRAITS = frozenset({"ua"})


def sightings(
    bids_df: DataFrame,
    keys: Sequence[str] = COOKIE_KEYS,
    traits: Sequence[str] = SITE_TRAITS,
    latest: Sequence[str] = (),
) -> DataFrame:
    """Compute the bid count, hour bitmask and max of each ``latest`` column per key and trait value, including null.

    With multiple traits, a ``trait`` column holds the index of the trait each value belongs to. If any trait is in
    ``HASHED_TRAITS``, its values are hashed and the values of all traits are cast to binary.
    """
    values = [digest(name) if name in HASHED_TRAITS else col(name) for name in traits]
    if HASHED_TRAITS.intersection(traits):
        values = [value.cast("binary") for value in values]
    value = posexplode(array(*values)) if len(traits) > 1 else values[0]
    bid_values_df = bids_df.select(
        *keys,
        value.alias(*_value_key_columns(traits)),
        lit(1).alias("bids"),
        hour_bitmask(col("bid_hour")).alias("hours"),
        *latest,
    )
    return _aggregate_by_value(bid_values_df, keys, traits, latest)


def activity(
    sightings_df: DataFrame,
    keys: Sequence[str],
    traits: Sequence[str] = SITE_TRAITS,
    latest: Sequence[str] = (),
    summed: Sequence[str] = (),
) -> DataFrame:
    """Compute hourcount, bidcount, a ``<trait>count`` for each trait and the max of each ``latest`` column per key.

    ``sightings_df`` may contain duplicate values for a key, for example after a join or across multiple batches.
    Columns listed in ``summed`` are totaled per key.
    """
    sum_aggs = [F.sum(name).alias(name) for name in summed]
    return _count_distinct_values(
        _aggregate_by_value(sightings_df, keys, traits, latest, *sum_aggs),
        keys,
        traits,
        latest,
        *sum_aggs,
    )


def aggregate_user_activity(
    sightings_df: DataFrame,
    pairs_df: DataFrame,
    keys: Sequence[str] = USER_KEYS,
    traits: Sequence[str] = SITE_TRAITS,
    bid_log_df: DataFrame | None = None,
    preaggregate: bool = False,
) -> DataFrame:
    """Compute ``activity`` per user from the sightings of all their cookies.

    ``pairs_df`` maps the user ``keys`` to cookies and may contain duplicates. The join key is the set of columns
    common to both inputs. Sightings fan out to every user of their cookie, except for cookies returned by
    ``find_hot_cookies``. Passing the source ``bid_log_df`` makes it faster to rule out hot cookies.

    ``preaggregate`` costs an extra pass over the pairs but avoids shuffling the values of single-cookie users.
    It requires values to be unique per cookie, as they are in the output of a single ``sightings`` call.
    """
    hot_cookies_df = find_hot_cookies(sightings_df, pairs_df, bid_log_df)
    if hot_cookies_df is not None:
        return _skewed_activity(sightings_df, pairs_df, keys, traits, hot_cookies_df)
    if preaggregate:
        return _preaggregated_activity(sightings_df, pairs_df, keys, traits)
    return activity(
        sightings_df.join(
            pairs_df.distinct(), get_cookie_key_columns(sightings_df, pairs_df)
        ),
        keys,
        traits,
    )


def aggregate_subset_activity(
    bid_log_df: DataFrame,
    pairs_df: DataFrame,
    subsets: Mapping[str, Column],
    subset_col: str,
) -> DataFrame:
    """Compute user activity for overlapping subsets of the bids with valid times, labeled in ``subset_col``.

    Each subset's counts are separate columns of the same sighting row, so many subsets cost little more than one.
    """
    measures = {}
    merge_aggs = []
    subset_structs = []
    site_count_aggs = []
    subset_total_structs = []
    for name, predicate in subsets.items():
        bids_col = f"{name}_bids"
        hours_col = f"{name}_hours"
        sites_col = f"{name}_sites"
        measures |= {
            bids_col: predicate.cast("int"),
            hours_col: when(predicate, hour_bitmask(col("bid_hour"))),
        }
        merge_aggs += [
            F.sum(bids_col).alias(bids_col),
            bit_or(hours_col).alias(hours_col),
        ]
        subset_fields = (
            lit(name).alias(subset_col),
            col(bids_col).alias("bids"),
            col(hours_col).alias("hours"),
        )
        subset_structs.append(struct(*subset_fields))
        site_count_aggs.append(count_if(col(bids_col) > 0).alias(sites_col))
        subset_total_structs.append(
            struct(*subset_fields, col(sites_col).alias("sitecount"))
        )

    def unpivot_subsets(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        return df.select(*id_cols, "value", inline(array(*subset_structs))).filter(
            col("bids") > 0
        )

    keys = (*USER_KEYS, subset_col)
    sightings_df = (
        get_valid_time_bids(bid_log_df)
        .withColumns(measures)
        .groupBy(*COOKIE_KEYS, col("site").alias("value"))
        .agg(*merge_aggs)
    )
    hot_cookies_df = find_hot_cookies(sightings_df, pairs_df, bid_log_df)
    if hot_cookies_df is not None:
        pairs_df, hot_cookies_df = (
            df.withColumn(subset_col, explode(lit(list(subsets))))
            for df in (pairs_df, hot_cookies_df)
        )
        return _skewed_activity(
            unpivot_subsets(sightings_df, COOKIE_KEYS),
            pairs_df,
            keys,
            SITE_TRAITS,
            with_ordered_id(hot_cookies_df),
        )
    # Put aguserid first in the join key: sorting is only fast with a high-cardinality leading key, unlike log_day.
    user_sightings_df = (
        sightings_df.join(pairs_df.distinct(), ["aguserid", "log_day"])
        .groupBy(*USER_KEYS, "value")
        .agg(*merge_aggs)
    )
    totals_df = (
        user_sightings_df.groupBy(*USER_KEYS)
        .agg(*merge_aggs, *site_count_aggs)
        .select(*USER_KEYS, inline(array(*subset_total_structs)))
    )
    active_df = totals_df.filter(col("bids") > 0)
    return _count_hours(
        active_df.select(*keys, "hours", col("bids").alias("bidcount"), "sitecount")
    )


def _preaggregated_activity(
    sightings_df: DataFrame,
    pairs_df: DataFrame,
    keys: Sequence[str],
    traits: Sequence[str],
) -> DataFrame:
    """Compute activity, pre-aggregating each single-cookie user to one row since their values are already distinct."""
    is_single_cookie = col("only_cookie")
    trait = _trait_column(traits)
    # Every trait covers all bids, so only the first trait's rows need the bid count and hours.
    sightings_df = sightings_df.withColumns(
        {name: when(trait == 0, col(name)) for name in ("bids", "hours")}
    )
    user_sightings_df = sightings_df.join(
        with_single_cookie_flag(pairs_df, keys),
        get_cookie_key_columns(sightings_df, pairs_df),
    )

    partial_counts = {
        f"{name}_tally": when(is_single_cookie, (trait == index).cast("int"))
        for index, name in enumerate(traits)
    }
    collapsed_keys = {
        "trait": when(is_single_cookie, 0).otherwise(trait),
        "value": when(~is_single_cookie, col("value")),
    }
    users_df = activity(
        user_sightings_df.withColumns(partial_counts).withColumns(collapsed_keys),
        keys,
        traits,
        summed=list(partial_counts),
    )
    counts = {
        f"{name}count": coalesce(f"{name}_tally", f"{name}count") for name in traits
    }
    return users_df.withColumns(counts).drop(*partial_counts)


def _skewed_activity(
    sightings_df: DataFrame,
    pairs_df: DataFrame,
    keys: Sequence[str],
    traits: Sequence[str],
    hot_cookies_df: DataFrame,
) -> DataFrame:
    """Compute activity under skew, using per-cookie totals for bids and hours and trait bitmasks for distinct counts."""
    cookie_keys = get_cookie_key_columns(sightings_df, pairs_df)
    sightings_df, pairs_df = run_concurrently(
        sightings_df.sparkSession,
        [partial(materialize, df) for df in (sightings_df, pairs_df.distinct())],
    )
    totals_df = skew_join(
        pairs_df,
        sightings_df.groupBy(*cookie_keys).agg(*_total_aggs(traits)),
        cookie_keys,
    )
    bitmask_df = sightings_df.withColumn(
        "marks", call_function("shiftleft", lit(1), _trait_column(traits))
    )
    counts = {
        f"{name}count": getbit("marks", lit(index)) * col("values")
        for index, name in enumerate(traits)
    }
    distinct_counts_df = count_distinct_by_bitmask(
        bitmask_df, pairs_df, keys, hot_cookies_df
    ).withColumns(counts)
    sum_aggs = [F.sum(name).alias(name) for name in ("bidcount", *counts)]
    partials_df = totals_df.unionByName(distinct_counts_df, allowMissingColumns=True)
    return _count_hours(
        partials_df.groupBy(*keys).agg(bit_or("hours").alias("hours"), *sum_aggs)
    )


def _value_key_columns(traits: Sequence[str]) -> tuple[str, ...]:
    return ("trait", "value") if len(traits) > 1 else ("value",)


def _trait_column(traits: Sequence[str]) -> Column:
    return col("trait") if len(traits) > 1 else lit(0)


def _aggregate_by_value(
    sightings_df: DataFrame,
    keys: Sequence[str],
    traits: Sequence[str],
    latest: Sequence[str],
    *sum_aggs: Column,
) -> DataFrame:
    return sightings_df.groupBy(*keys, *_value_key_columns(traits)).agg(
        F.sum("bids").alias("bids"),
        bit_or("hours").alias("hours"),
        *_max_aggs(latest),
        *sum_aggs,
    )


def _count_distinct_values(
    merged_df: DataFrame,
    keys: Sequence[str],
    traits: Sequence[str],
    latest: Sequence[str],
    *sum_aggs: Column,
) -> DataFrame:
    count_aggs = [
        count_if(_trait_column(traits) == index).alias(f"{name}count")
        for index, name in enumerate(traits)
    ]
    return _count_hours(
        merged_df.groupBy(*keys).agg(
            *_total_aggs(traits, latest), *count_aggs, *sum_aggs
        )
    )


def _max_aggs(columns: Sequence[str]) -> list[Column]:
    return [F.max(name).alias(name) for name in columns]


def _total_aggs(traits: Sequence[str], latest: Sequence[str] = ()) -> list[Column]:
    """Return aggregates that total sightings. Every trait covers all bids, so bidcount uses only the first trait."""
    bids = when(_trait_column(traits) == 0, col("bids"))
    return [
        bit_or("hours").alias("hours"),
        F.sum(bids).alias("bidcount"),
        *_max_aggs(latest),
    ]


def _count_hours(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn(
        "hours", bit_count("hours").cast("long")
    ).withColumnRenamed("hours", "hourcount")
