"""Skew handling for hot cookies, which have too many users and sites to join directly.

A placeholder cookie may have millions of both, so replicating its sites to each of its users is infeasible. Instead,
each hot cookie is assigned an id, and each user and site gets a *cookie set* (the ``crowd`` column): the sorted ids of
its hot cookies. A user has a site if their cookie sets overlap, which is evaluated per set rather than per row. Any
number of hot cookies is supported, and results are exact regardless of which cookies are classified as hot.
"""

from collections.abc import Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kinreach.operators.bounded import materialize_lookup
from kinreach.operators.joins import skew_join
from kinreach.session import get_shuffle_partitions
from kinreach.storage.scratch import materialize

# Cookies with fewer users are never hot. The sample used to detect the others holds about this many pairs of each.
CROWD_SIZE = 500
SAMPLED_PAIRS_PER_HOT_COOKIE = 20
# Such cookies still use a regular join if its output is small, in absolute terms or relative to the number of pairs.
FEW_COPIES = 1_000_000
COPIES_PER_PAIR = 10
# The sets containing a given cookie are split into slices of about this size, up to several slices per partition.
COOKIE_SETS_PER_SLICE = 32
SLICES_PER_PARTITION = 4


def get_cookie_key_columns(seen: DataFrame, pairs: DataFrame) -> list[str]:
    """Return the cookie join key: the columns common to ``seen`` and ``pairs``."""
    return [name for name in pairs.columns if name in seen.columns]


def find_hot_cookies(
    seen: DataFrame,
    pairs: DataFrame,
    bid_log: DataFrame | None = None,
    crowd_size: int | None = None,
) -> DataFrame | None:
    """Return the cookies with too many rows in ``seen`` to join to their users, each with an id ``number``, or None.

    Cheap checks run first: whether any cookie has more than ``crowd_size`` users, and whether those cookies have
    many rows in ``bid_log``, the source of ``seen``. The latter check reads only the id columns.
    """
    cookie_keys = get_cookie_key_columns(seen, pairs)
    candidates = _find_high_fanout_cookies(pairs, cookie_keys, crowd_size or CROWD_SIZE)
    if candidates.isEmpty():
        return None
    pair_count = cache(pairs.count)
    for df in [seen] if bid_log is None else [bid_log, seen]:
        # Unlike the inner join, the semi join is pushed below the aggregation that produces the sightings.
        candidate_rows = df.join(candidates, cookie_keys, "left_semi").join(
            candidates, cookie_keys
        )
        join_sizes = materialize_lookup(
            candidate_rows.groupBy(*cookie_keys).agg(F.sum("users").alias("copies"))
        )
        estimated_rows = join_sizes.agg(F.sum("copies")).first()[0] or 0
        if (
            estimated_rows <= FEW_COPIES
            or estimated_rows <= COPIES_PER_PAIR * pair_count()
        ):
            return None
    return with_ordered_id(join_sizes.orderBy(desc("copies")).select(*cookie_keys))


def with_single_cookie_flag(pairs: DataFrame, user_keys: Sequence[str]) -> DataFrame:
    """Deduplicate (user, aguserid) pairs and add ``only_cookie``, which is true only if the user has no other cookie.

    Users with very many pairs are detected by sampling and grouped per cookie, so no task collects all their cookies.
    """
    flagged = skew_join(
        pairs,
        _find_high_fanout_cookies(pairs, user_keys, CROWD_SIZE),
        user_keys,
        "left",
    )
    salt = when(isnotnull("users"), col("aguserid")).alias("apart")
    grouped = flagged.groupBy(*user_keys, salt).agg(
        collect_set("aguserid").alias("cookies")
    )
    grouped = grouped.withColumn(
        "only_cookie", isnull("apart") & (size("cookies") == 1)
    )
    return grouped.select(
        *user_keys, explode("cookies").alias("aguserid"), "only_cookie"
    )


def with_ordered_id(cookies: DataFrame) -> DataFrame:
    """Add ``number``, a unique id that increases in row order."""
    return materialize_lookup(
        cookies.withColumn("number", monotonically_increasing_id())
    )


def exclude_hot_cookies(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """Drop the rows that belong to the hot cookies in ``crowded``."""
    return rows.join(crowded, get_cookie_key_columns(rows, crowded), "left_anti")


def cookie_sets_overlap(left: Column | str, right: Column | str) -> Column:
    """Return whether two cookie sets share a cookie. Null is treated as the empty set."""
    return arrays_overlap(left, right).eqNullSafe(True)


def sums(rows: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum the columns in ``names``."""
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in names))


class HotCookieSets:
    """Hot cookie sets per key. ``members`` materializes each key that has hot cookies, with its set in ``crowd``."""

    def __init__(self, rows: DataFrame, crowded: DataFrame, keys: Sequence[str]):
        grouped = rows.join(crowded, get_cookie_key_columns(rows, crowded)).groupBy(
            *keys
        )
        self.members = materialize(
            grouped.agg(sort_array(collect_set("number")).alias("crowd"))
        )

    def receive(
        self, source_df: DataFrame, names: Sequence[str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Sum the ``names`` columns per member and ``by`` over the source rows whose cookie set overlaps the member's.

        Two sets match only at their first shared cookie, so matches never need to be enumerated or deduplicated. That
        check depends only on the preceding cookies, so sets with a common prefix are processed together. The remaining
        cross product is distributed over all partitions in slices and aggregated within each partition.
        """
        prefixes, slices = self._steps_and_slices
        prefix_keys = ["number", "earlier"]
        slice_keys = ["number", "slice"]
        partitions = get_shuffle_partitions(source_df.sparkSession)
        targets = prefixes.select(prefix_keys).distinct().join(slices, "number")
        targets = targets.select(
            *prefix_keys, pmod(xxhash64("earlier"), "slices").alias("slice")
        )
        sources = sums(
            _explode_cookie_sets(sums(source_df, ["crowd", *by], names)),
            [*prefix_keys, *by],
            names,
        ).join(slices, "number")
        all_slices = explode(sequence(lit(0), col("slices") - 1)).alias("slice")
        sources = sources.select(
            "number", all_slices, col("earlier").alias("senders_earlier"), *by, *names
        )

        joined = targets.repartition(partitions, *slice_keys).join(
            sources.repartition(partitions, *slice_keys), slice_keys
        )
        prefix_sums = sums(
            joined.filter(~cookie_sets_overlap("earlier", "senders_earlier")),
            [*prefix_keys, *by],
            names,
        )
        set_sums = sums(
            skew_join(prefixes, prefix_sums, prefix_keys), ["crowd", *by], names
        )
        return skew_join(self.members, set_sums, ["crowd"]).drop("crowd")

    @cached_property
    def _steps_and_slices(self) -> tuple[DataFrame, DataFrame]:
        prefixes = materialize(
            _explode_cookie_sets(self.members.select("crowd").distinct())
        )
        target_slices = ceil(count_distinct("earlier") / COOKIE_SETS_PER_SLICE)
        max_slices = lit(
            SLICES_PER_PARTITION * get_shuffle_partitions(prefixes.sparkSession)
        )
        return prefixes, materialize_lookup(
            prefixes.groupBy("number").agg(
                least(target_slices, max_slices).alias("slices")
            )
        )


def count_distinct_by_bitmask(
    seen: DataFrame,
    pairs: DataFrame,
    user_keys: Sequence[str],
    crowded: DataFrame | None,
) -> DataFrame:
    """Count distinct values per user and bitmask. Sum ``values`` over the rows with a bit set to get that bit's count.

    Each row of ``seen`` assigns a cookie's ``value`` an integer bitmask, ``marks``, whose bits the caller defines.
    For a user, a value's bitmask is the bitwise OR across all of their cookies. ``pairs`` may contain duplicates.
    """
    cookie_keys = get_cookie_key_columns(seen, pairs)
    pairs = pairs.distinct()
    if crowded is None:
        return _count_by_bitmask(
            _merge_bitmasks(seen.join(pairs, cookie_keys), user_keys), user_keys
        )

    # Wrap the value in a struct to make joins on it null-safe.
    seen = seen.withColumn("value", struct("value"))
    value_keys = [*(name for name in user_keys if name in cookie_keys), "value"]
    bits = F.filter(
        lit([1 << bit for bit in range(31)]),
        lambda bit: bit.bitwiseAND(col("marks")) != 0,
    )
    hot_bits = seen.join(crowded, cookie_keys, "left_semi").withColumn(
        "marks", explode(bits)
    )
    user_sets = HotCookieSets(pairs, crowded, user_keys)
    hot_values = HotCookieSets(hot_bits, crowded, [*value_keys, "marks"]).members
    hot_counts = user_sets.receive(
        hot_values.withColumn("values", lit(1)), ["values"], by=["marks"]
    )

    cold_pairs = skew_join(
        exclude_hot_cookies(pairs, crowded), user_sets.members, user_keys, "left"
    )
    cold_values = _merge_bitmasks(
        exclude_hot_cookies(seen, crowded).join(cold_pairs, cookie_keys),
        [*user_keys, "crowd"],
    )
    hot_masks = hot_values.groupBy(*value_keys).agg(
        collect_list(struct("marks", "crowd")).alias("givers")
    )

    def clear_hot_bits(mask: Column, entry: Column) -> Column:
        return when(
            cookie_sets_overlap("crowd", entry["crowd"]),
            mask.bitwiseAND(bitwise_not(entry["marks"])),
        ).otherwise(mask)

    cold_mask = coalesce(aggregate("givers", "marks", clear_hot_bits), "marks")
    cold_values = skew_join(cold_values, hot_masks, value_keys, "left").withColumn(
        "marks", cold_mask
    )
    return _count_by_bitmask(cold_values, user_keys).unionByName(hot_counts)


def _explode_cookie_sets(cookie_sets: DataFrame) -> DataFrame:
    """Explode each cookie set into one row per cookie id (``number``), with the preceding ids in ``earlier``."""
    exploded = cookie_sets.select("*", posexplode("crowd").alias("position", "number"))
    return exploded.withColumn("earlier", F.slice("crowd", 1, col("position"))).drop(
        "position"
    )


def _find_high_fanout_cookies(
    pairs: DataFrame, keys: Sequence[str], crowd_size: int
) -> DataFrame:
    """Return the keys with more than about ``crowd_size`` pairs, with the sample-based estimate in ``users``."""
    fraction = min(1.0, SAMPLED_PAIRS_PER_HOT_COOKIE / crowd_size)
    estimates = (
        pairs.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("users"))
    )
    return materialize_lookup(estimates.filter(col("users") > crowd_size))


def _merge_bitmasks(seen: DataFrame, owner: Sequence[str]) -> DataFrame:
    return seen.groupBy(*owner, "value").agg(bit_or("marks").alias("marks"))


def _count_by_bitmask(values: DataFrame, owner: Sequence[str]) -> DataFrame:
    return values.groupBy(*owner, "marks").agg(count("*").alias("values"))
