"""Exact, model-free set similarity join that finds users who visit nearly the same sites as a single converter.

Site ids are assigned in ascending order of frequency, and users with identical site sets share a *profile*. A
profile's suffix (the ``tail`` column) at one of its sites is that site and all later ones. The intersection of two
profiles is contained in their suffixes at the first common site. Prefix filtering therefore only has to compare
suffixes that start with the same site and are long enough to reach the threshold.

Small profiles are compared by these suffixes. Identical suffixes are deduplicated, which leaves few at the most popular
sites. Large profiles are joined as ids only, and the candidate pairs are then verified from their cookies. The sites of
a hot cookie are never replicated to its users, who are instead paired with every profile that passes the size filter.
All candidate joins are tiled to handle skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    call_function,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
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

from kinreach.operators.activity import COOKIE_KEYS
from kinreach.operators.bounded import materialize_lookup
from kinreach.operators.crowds import (
    count_distinct_by_bitmask,
    find_hot_cookies,
    exclude_hot_cookies,
)
from kinreach.operators.joins import skew_join
from kinreach.session import get_shuffle_partitions
from kinreach.storage.scratch import materialize

# Maximum number of sites in a small profile. Like the tile size, this affects performance but not results.
FEW_SITES = 64
TILE_SIDE = 2000
PROFILE_PAIR_KEY = ("profile", "their_profile")


def find_site_neighbours(
    visits: DataFrame, pairs: DataFrame, converters: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Per campaign, return non-converters whose site Jaccard ``similarity`` to a converter is at least ``threshold``.

    The threshold must be positive. ``converter`` is the campaign's most similar converter; ties go to the lowest agsid.
    """
    cookie_sites = materialize(
        visits.select(*COOKIE_KEYS, col("site").alias("value"), lit(1).alias("marks"))
    )
    pairs = materialize(pairs.filter(col("agsid") != "").distinct())
    hot_cookies = _find_hot_cookies_with_many_sites(cookie_sites, pairs)
    users = materialize(_collect_user_sites(cookie_sites, pairs, hot_cookies))
    profiles = materialize(
        users.groupBy("sites", "size").agg(F.min("agsid").alias("profile"))
    )
    user_profiles = materialize(
        skew_join(users, profiles, ["sites", "size"]).select("agsid", "profile")
    )
    seeds = materialize(
        user_profiles.join(converters, "agsid")
        .groupBy("profile", "cid")
        .agg(F.min("agsid").alias("agsid"))
    )

    small_matches = _match_small_profiles(
        profiles.filter(col("size") <= FEW_SITES), seeds, threshold
    )
    size_filtered = profiles.filter(col("size") / (FEW_SITES + 1) >= threshold)
    candidates = _find_large_profile_candidates(
        size_filtered.filter(~_has_hot_cookie()), seeds, threshold
    )
    if hot_cookies is not None:
        candidates = candidates.unionByName(
            _find_hot_cookie_candidates(size_filtered, seeds, threshold)
        )
    large_matches = _with_exact_similarity(
        materialize(candidates), cookie_sites, pairs
    ).filter(col("similarity") >= threshold)
    large_matches = skew_join(
        large_matches, _prefix_right_columns(seeds), ["their_profile"]
    )

    best_matches = _select_best_matches(
        small_matches.unionByName(large_matches.select(small_matches.columns)),
        ["profile"],
    )
    best_matches = best_matches.withColumnsRenamed(
        {"their_cid": "cid", "their_agsid": "converter"}
    )
    prospects = skew_join(user_profiles, best_matches, ["profile"]).join(
        converters, ["cid", "agsid"], "left_anti"
    )
    return prospects.select("cid", "agsid", "converter", "similarity")


def _find_hot_cookies_with_many_sites(
    seen: DataFrame, pairs: DataFrame
) -> DataFrame | None:
    if (hot_cookies := find_hot_cookies(seen, pairs)) is None:
        return None
    site_counts = (
        seen.join(hot_cookies, list(COOKIE_KEYS))
        .groupBy(*COOKIE_KEYS, "number")
        .count()
    )
    return materialize_lookup(
        site_counts.filter(col("count") > FEW_SITES).drop("count")
    )


def _collect_user_sites(
    seen: DataFrame, pairs: DataFrame, crowded: DataFrame | None
) -> DataFrame:
    """Return each user's sorted ``sites`` and true site count, ``size``. Negative ids represent a hot cookie's sites."""
    site_frequencies = seen.groupBy("value").count().orderBy("count", "value")
    site_ids = materialize(
        site_frequencies.select("value", monotonically_increasing_id().alias("site"))
    )
    regular_pairs = pairs if crowded is None else exclude_hot_cookies(pairs, crowded)
    edges = skew_join(
        skew_join(seen, site_ids, ["value"]), regular_pairs, COOKIE_KEYS
    ).select("agsid", "site")
    sites = sort_array(collect_set("site")).alias("sites")
    if crowded is None:
        return (
            edges.groupBy("agsid")
            .agg(sites)
            .withColumn("size", size("sites").cast("long"))
        )
    placeholder_edges = pairs.join(crowded, list(COOKIE_KEYS)).select(
        "agsid", (-1 - col("number")).alias("site")
    )
    return (
        edges.union(placeholder_edges)
        .groupBy("agsid")
        .agg(sites)
        .join(_count_distinct_sites(seen, pairs, ["agsid"], "size"), "agsid")
    )


def _has_hot_cookie() -> Column:
    return col("sites")[0] < 0


def _match_small_profiles(
    profiles: DataFrame, seeds: DataFrame, threshold: float
) -> DataFrame:
    """Return the best-matching converter per campaign for each suffix of a profile.

    Suffixes that start after the first common site underestimate the similarity, so the maximum per profile is exact.
    """
    suffix_key = ["site", "size", "tail"]
    suffixes = _explode_prefix_sites(profiles, threshold).withColumn(
        "tail", F.slice("sites", -col("rest"), col("rest"))
    )
    suffixes = suffixes.select("profile", *suffix_key)

    def set_site_bit(bitmask: Column, site: Column) -> Column:
        return bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), (site % 64).cast("int"))
        )

    signature_cols = {
        "rest": size("tail"),
        "bits": aggregate("tail", lit(0).cast("long"), set_site_bit),
    }
    distinct_suffixes = materialize(
        suffixes.select(suffix_key).distinct().withColumns(signature_cols)
    )
    seed_suffixes = (
        suffixes.join(seeds, "profile")
        .groupBy(*suffix_key, "cid")
        .agg(F.min("agsid").alias("agsid"))
    )
    candidates = _tiled_join_on_site(
        distinct_suffixes, materialize(seed_suffixes.withColumns(signature_cols))
    )

    # Each bit set in only one bitmask implies at least one site that the suffixes do not share.
    hamming_distance = bit_count(col("bits").bitwiseXOR(col("their_bits")))
    max_overlap = least(
        "rest", "their_rest", (col("rest") + col("their_rest") - hamming_distance) / 2
    )
    similarity = when(
        _jaccard_similarity(max_overlap) >= threshold,
        _jaccard_similarity(size(array_intersect("tail", "their_tail"))),
    )
    best_matches = _select_best_matches(
        candidates.withColumn("similarity", similarity).filter(
            col("similarity") >= threshold
        ),
        suffix_key,
    )
    return skew_join(suffixes, best_matches, suffix_key).drop(*suffix_key)


def _find_large_profile_candidates(
    profiles: DataFrame, seeds: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate pairs that include a large profile and share enough prefix sites to allow a match."""
    prefix_sites = materialize(_explode_prefix_sites(profiles, threshold).drop("sites"))
    prefix_matches = _tiled_join_on_site(
        prefix_sites, prefix_sites.join(seeds, "profile", "left_semi")
    )
    prefix_matches = prefix_matches.filter(
        _passes_size_filter(threshold) & (greatest("size", "their_size") > FEW_SITES)
    )
    # The join finds every common site up to the last prefix match. After that, the shorter suffix bounds the overlap.
    max_overlap = count("*") + F.min(least("rest", "their_rest")) - 1
    candidates = prefix_matches.groupBy(*PROFILE_PAIR_KEY, "size", "their_size").agg(
        max_overlap.alias("at_most")
    )
    return candidates.filter(_jaccard_similarity(col("at_most")) >= threshold).drop(
        "at_most"
    )


def _find_hot_cookie_candidates(
    profiles: DataFrame, seeds: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate pairs that have a hot cookie on either side and pass the size filter."""
    all_profiles = profiles.select(
        "profile", "size", _has_hot_cookie().alias("in_crowd"), lit(0).alias("site")
    )
    seed_profiles = all_profiles.join(seeds, "profile", "left_semi")
    candidates = _tiled_join_on_site(all_profiles.filter("in_crowd"), seed_profiles)
    candidates = candidates.unionByName(
        _tiled_join_on_site(
            all_profiles.filter("NOT in_crowd"), seed_profiles.filter("in_crowd")
        )
    )
    return candidates.filter(_passes_size_filter(threshold)).select(
        *PROFILE_PAIR_KEY, "size", "their_size"
    )


def _with_exact_similarity(
    candidates: DataFrame, seen: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add the exact ``similarity``. The union size is counted by treating a pair as one user with the cookies of both."""
    candidate_users = candidates.select(
        *PROFILE_PAIR_KEY, explode(array(*PROFILE_PAIR_KEY)).alias("agsid")
    )
    candidate_cookies = materialize(
        skew_join(candidate_users, pairs, ["agsid"]).drop("agsid")
    )
    union_sizes = candidates.join(
        _count_distinct_sites(seen, candidate_cookies, PROFILE_PAIR_KEY, "united"),
        list(PROFILE_PAIR_KEY),
    )
    return union_sizes.withColumn(
        "similarity",
        _jaccard_similarity(col("size") + col("their_size") - col("united")),
    )


def _count_distinct_sites(
    seen: DataFrame, pairs: DataFrame, owner: Sequence[str], name: str
) -> DataFrame:
    counts = count_distinct_by_bitmask(
        seen, pairs, owner, find_hot_cookies(seen, pairs)
    )
    return counts.groupBy(*owner).agg(F.sum(col("marks") * col("values")).alias(name))


def _explode_prefix_sites(profiles: DataFrame, threshold: float) -> DataFrame:
    """Return one row per ``site`` whose suffix, of length ``rest``, is long enough to reach the threshold."""
    exploded = profiles.select("*", posexplode("sites").alias("position", "site"))
    exploded = exploded.withColumn(
        "rest", (col("size") - col("position")).cast("int")
    ).drop("position")
    return exploded.filter(col("rest") / col("size") >= threshold)


def _tiled_join_on_site(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join on ``site``, salting into tiles of about ``TILE_SIDE`` rows per side that spread across all partitions."""
    axes = ("row", "column")
    num_partitions = get_shuffle_partitions(left_df.sparkSession)
    grid_rows, grid_columns = (
        df.groupBy("site").agg(ceil(count("*") / TILE_SIDE).alias(axis))
        for df, axis in zip((left_df, right_df), axes)
    )
    grid_sizes = materialize_lookup(grid_rows.join(grid_columns, "site"))

    def assign_tiles(df: DataFrame, salt_axis: str, replicate_axis: str) -> DataFrame:
        salted = skew_join(df, grid_sizes, ["site"]).withColumn(
            salt_axis, pmod(xxhash64(*df.columns), salt_axis)
        )
        return salted.withColumn(
            replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
        )

    tile_key = ["site", *axes]
    left_tiles = assign_tiles(left_df, *axes)
    right_tiles = assign_tiles(_prefix_right_columns(right_df), *axes[::-1])
    return (
        left_tiles.repartition(num_partitions, *tile_key)
        .join(right_tiles.repartition(num_partitions, *tile_key), tile_key)
        .drop(*axes)
    )


def _prefix_right_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"their_{name}" for name in df.columns if name != "site"}
    )


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (col("size") + col("their_size") - overlap)


def _passes_size_filter(threshold: float) -> Column:
    return _jaccard_similarity(least("size", "their_size")) >= threshold


def _select_best_matches(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    converter = min_by("their_agsid", struct(-col("similarity"), "their_agsid")).alias(
        "their_agsid"
    )
    return matches.groupBy(*keys, "their_cid").agg(
        converter, F.max("similarity").alias("similarity")
    )
