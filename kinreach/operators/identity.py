"""Identity graph algorithms over the id map: clustering ids and finding the shortest path to a converter.

Both algorithms use only joins and partial aggregations, and never enumerate the pairs of ids that share a cookie.
Every step is materialized, so losing an executor recomputes at most one step.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from kinreach.operators.components import find_connected_components
from kinreach.operators.joins import skew_join
from kinreach.session import run_concurrently
from kinreach.storage.scratch import materialize

# Compact the incremental distance tables into one when this many have accumulated.
MAX_DISTANCE_TABLES = 16


def build_identity_edges(pairs: DataFrame) -> DataFrame:
    """Materialize the distinct (agsid, aguserid) pairs across all days, excluding those with an empty id."""
    valid_pairs = pairs.filter((col("agsid") != "") & (col("aguserid") != ""))
    return materialize(valid_pairs.select("agsid", "aguserid").distinct())


def assign_cookie_clusters(edges: DataFrame) -> DataFrame:
    """Return each aguserid with its ``cluster``: the smallest agsid in its connected component."""
    min_users = edges.groupBy("aguserid").agg(F.min("agsid").alias("low"))
    user_edges = skew_join(edges, min_users, ["aguserid"]).filter(
        col("agsid") != col("low")
    )
    roots = find_connected_components(
        user_edges.select(col("agsid").alias("high"), "low")
    )
    resolved = skew_join(
        min_users, roots.withColumnRenamed("node", "low"), ["low"], "left"
    )
    return resolved.select("aguserid", coalesce("root", "low").alias("cluster"))


def assign_user_clusters(edges: DataFrame) -> DataFrame:
    """Return each agsid with its cluster and the cluster's agsid and aguserid counts."""
    cookies = materialize(assign_cookie_clusters(edges))
    users = (
        skew_join(edges, cookies, ["aguserid"]).select("agsid", "cluster").distinct()
    )
    sizes = users.groupBy("cluster").agg(count("*").alias("agsids"))
    sizes = sizes.join(
        cookies.groupBy("cluster").agg(count("*").alias("aguserids")), "cluster"
    )
    return skew_join(users, sizes, ["cluster"]).select(
        "agsid", "cluster", "agsids", "aguserids"
    )


def find_nearest_converters(edges: DataFrame, converters: DataFrame) -> DataFrame:
    """Return the nearest converter and hop count per campaign for each non-converter reachable via shared cookies.

    Ties go to the smallest converter id. The graph is simplified first: cookies with identical user sets are
    deduplicated, and each *leaf* (a user with a single shared cookie) is collapsed into that cookie. Distances are then
    propagated using path doubling: along a chain of ids, each iteration doubles the paths' length until they reach a
    branch node, so a chain of a thousand ids takes about ten iterations. Each remaining branch node on a shortest path
    takes one more iteration, which materializes only the improved distances.
    """
    edges = _deduplicate_shared_edges(edges)
    leaves = edges.filter("is_leaf").select(
        "agsid", _cookie_node().alias("node"), lit(1).alias("away")
    )
    non_leaves = edges.filter(~col("is_leaf")).select(
        "agsid", _user_node().alias("node"), lit(0).alias("away")
    )
    user_nodes = leaves.unionByName(non_leaves.distinct())
    seeds = converters.join(user_nodes, "agsid").selectExpr(
        "cid", "node", "bigint(away) AS distance", "agsid AS converter"
    )
    distances = _compute_shortest_paths(
        materialize(seeds),
        materialize(_build_initial_paths(edges.filter(~col("is_leaf")))),
    )
    reachable = skew_join(user_nodes, distances, ["node"]).join(
        converters, ["cid", "agsid"], "left_anti"
    )
    hops = ((col("distance") + col("away")) / 2).cast("int")
    return reachable.select("cid", "agsid", hops.alias("hops"), "converter")


def _user_node() -> Column:
    """Return the user's node id. Users and cookies share one graph, so a prefix prevents id collisions."""
    return concat(lit("u"), "agsid")


def _cookie_node() -> Column:
    return concat(lit("c"), "aguserid")


def _deduplicate_shared_edges(edges: DataFrame) -> DataFrame:
    """Materialize the edges of one cookie per distinct set of two or more users, with an ``is_leaf`` flag per user.

    Sets are compared by size and two independent 64-bit checksums, so a cookie's users are never collected.
    """
    checksums = {
        f"checksum_{seed}": bit_xor(xxhash64(lit(seed), "agsid")) for seed in (1, 2)
    }
    cookies = (
        edges.groupBy("aguserid")
        .agg(count("*"), *checksums.values())
        .toDF("aguserid", "users", *checksums)
    )
    deduped = (
        cookies.filter(col("users") > 1)
        .groupBy("users", *checksums)
        .agg(F.min("aguserid").alias("aguserid"))
    )
    shared_edges = skew_join(
        edges, deduped.select("aguserid"), ["aguserid"], "left_semi"
    )
    leaf_flags = shared_edges.groupBy("agsid").agg((count("*") == 1).alias("is_leaf"))
    return materialize(skew_join(shared_edges, leaf_flags, ["agsid"]))


def _compute_shortest_paths(distances: DataFrame, paths: DataFrame) -> DataFrame:
    """Return each reachable node's minimum distance and converter per campaign, from materialized seeds and paths."""
    while not paths.filter("open").isEmpty():
        updates = [
            _min_distance_per_node([distances, _propagate_distances(distances, paths)]),
            _double_paths(paths),
        ]
        distances, paths = run_concurrently(
            paths.sparkSession, [partial(materialize, df) for df in updates]
        )
    visited = [distances]
    while not (
        frontier := materialize(
            _filter_improved_distances(
                _propagate_distances(visited[-1], paths), visited
            )
        )
    ).isEmpty():
        visited = (
            [*visited, frontier]
            if len(visited) < MAX_DISTANCE_TABLES
            else [materialize(_min_distance_per_node(visited)), frontier]
        )
    return _min_distance_per_node(visited)


def _build_initial_paths(edges: DataFrame) -> DataFrame:
    """Build the paths of length 1 in both directions. A path runs ``node``, ``first``, ..., ``last``, ``end``.

    A path is ``open`` if its end node has degree 2, so that it can be extended in exactly one way.
    """
    user, cookie = _user_node(), _cookie_node()
    both_directions = array(
        *(
            struct(a.alias("node"), b.alias("end"))
            for a, b in ((user, cookie), (cookie, user))
        )
    )
    directed_edges = edges.select(inline(both_directions))
    endpoints = directed_edges.groupBy("end").agg((count("*") == 2).alias("open"))
    return skew_join(directed_edges, endpoints, ["end"]).select(
        "node",
        col("end").alias("first"),
        col("node").alias("last"),
        "end",
        lit(1).cast("long").alias("length"),
        col("end").alias("least"),
        "open",
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each open path with the path that continues from its end node without backtracking.

    Both halves have the same minimum node (``least``) only if the path has completed a cycle, which closes it.
    """
    left = paths.filter("open").alias("here")
    right = paths.alias("onward")
    join_condition = (col("here.end") == col("onward.node")) & (
        col("here.last") != col("onward.first")
    )
    doubled = left.join(right, join_condition).select(
        "here.node",
        "here.first",
        "onward.last",
        "onward.end",
        (col("here.length") + col("onward.length")).alias("length"),
        least("here.least", "onward.least").alias("least"),
        (col("onward.open") & (col("here.least") != col("onward.least"))).alias("open"),
    )
    return paths.filter(~col("open")).unionByName(doubled)


def _propagate_distances(distances: DataFrame, paths: DataFrame) -> DataFrame:
    """Return candidate distances for the nodes whose paths end at a node in ``distances``."""
    joined = paths.join(distances.withColumnRenamed("node", "end"), "end")
    return joined.select(
        "cid", "node", (col("distance") + col("length")).alias("distance"), "converter"
    )


def _min_distance_per_node(tables: list[DataFrame]) -> DataFrame:
    nearest = (
        reduce(DataFrame.unionByName, tables)
        .groupBy("cid", "node")
        .agg(F.min(_distance_struct()).alias("winner"))
    )
    return nearest.select("cid", "node", "winner.*")


def _filter_improved_distances(
    candidates: DataFrame, visited: list[DataFrame]
) -> DataFrame:
    """Return the best candidate per campaign and node, unless ``visited`` already has an equal or better one."""
    existing = (
        reduce(DataFrame.unionByName, visited)
        .select("cid", "node", _distance_struct())
        .toDF("held_in", "held_by", "held")
    )
    not_improved = (
        (col("cid") == col("held_in"))
        & (col("node") == col("held_by"))
        & (col("held") <= _distance_struct())
    )
    return _min_distance_per_node([candidates]).join(
        existing, not_improved, "left_anti"
    )


def _distance_struct() -> Column:
    return struct("distance", "converter")
