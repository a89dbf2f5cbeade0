"""The bipartite user-site graph, with aggregation of values along its edges in either direction."""

import math
from collections.abc import Sequence
from copy import copy
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    xxhash64,
)

from kinreach.operators.activity import COOKIE_KEYS
from kinreach.operators.bounded import materialize_lookup
from kinreach.operators.crowds import (
    HotCookieSets,
    find_hot_cookies,
    cookie_sets_overlap,
    sums,
    exclude_hot_cookies,
)
from kinreach.operators.joins import skew_join
from kinreach.session import get_shuffle_partitions, run_concurrently
from kinreach.storage.scratch import materialize

EDGE_COLUMNS = ("agsid", "site")

# The adjacency list of a user with more edges than this is split into chunks of roughly this size or less.
LINKS_PER_PACK = 10_000
# Approximate maximum number of edges in a block of adjacency lists. One task aggregates each block per user.
EDGES_PER_BLOCK = 2_000_000


def count_site_visits(bids: DataFrame) -> DataFrame:
    """Count bids per day, cookie and site, excluding null and empty sites."""
    return (
        bids.filter(col("site") != "")
        .groupBy(*COOKIE_KEYS, "site")
        .agg(count("*").alias("bids"))
    )


class SiteLinks:
    """Distinct edges from each non-empty agsid to the sites its cookies visited on days they were paired with it.

    Regular edges are materialized as an edge list. Edges through a hot cookie are implicit: each user and site stores
    its set of hot cookies, and a user and a site are connected if their sets intersect.
    """

    def __init__(self, visits: DataFrame, pairs: DataFrame):
        visits, pairs = visits.select(*COOKIE_KEYS, "site"), pairs.filter(
            col("agsid") != ""
        )
        self._crowds: dict[str, HotCookieSets] = {}
        self._packs: dict[str, DataFrame] = {}
        self._blocks = 0
        hot_cookies = find_hot_cookies(visits, pairs)
        if hot_cookies is None:
            self._listed = materialize(_build_user_site_edges(visits, pairs))
            return

        visits = materialize(visits)
        set_builders = [
            partial(HotCookieSets, df, hot_cookies, [vertex_col])
            for vertex_col, df in zip(EDGE_COLUMNS, (pairs, visits))
        ]
        self._crowds = dict(
            zip(EDGE_COLUMNS, run_concurrently(visits.sparkSession, set_builders))
        )
        edges = _build_user_site_edges(
            exclude_hot_cookies(visits, hot_cookies),
            exclude_hot_cookies(pairs, hot_cookies),
        )
        for vertex_col, cookie_sets in self._crowds.items():
            edges = skew_join(
                edges,
                cookie_sets.members.withColumnRenamed("crowd", f"{vertex_col}_crowd"),
                [vertex_col],
                "left",
            )
        self._listed = materialize(
            edges.filter(~cookie_sets_overlap("agsid_crowd", "site_crowd")).select(
                *EDGE_COLUMNS
            )
        )

    def packed(self, users: DataFrame) -> "SiteLinks":
        """Return a copy optimized for iteration, with numeric vertex ids and adjacency lists in both directions.

        ``users`` must be materialized and assign a unique ``number`` to every agsid in the graph. A site's values are
        then shuffled once per block of users instead of once per edge, and summed per user within each partition.
        """
        sites = self._listed.select("site")
        if self._crowds:
            sites = sites.union(self._crowds["site"].members.select("site"))
        sites = materialize(
            sites.distinct().withColumn("number", monotonically_increasing_id())
        )

        links = copy(self)
        links._listed = materialize(
            _encode_vertex_ids(
                _encode_vertex_ids(self._listed, sites, "site"), users, "agsid"
            )
        )
        user_adjacency = _build_user_adjacency(links._listed)
        links._blocks = _compute_num_blocks(links._listed)
        links._packs = {
            "agsid": user_adjacency,
            "site": _build_site_adjacency(user_adjacency, links._blocks),
        }
        links._crowds = {
            vertex_col: copy(cookie_sets)
            for vertex_col, cookie_sets in self._crowds.items()
        }
        for (vertex_col, cookie_sets), vertex_ids in zip(
            links._crowds.items(), (users, sites)
        ):
            cookie_sets.members = materialize(
                _encode_vertex_ids(cookie_sets.members, vertex_ids, vertex_col)
            )
        return links

    def to_sites(self, values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Sum the non-key columns of ``values`` over each site's visitors, grouped by site and ``by``."""
        return self._passed_on(values, "agsid", "site", by)

    def to_users(self, values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Sum the non-key columns of ``values`` over each user's sites, grouped by agsid and ``by``."""
        return self._passed_on(values, "site", "agsid", by)

    def per_user(self) -> DataFrame:
        """Return each agsid with its degree in ``links``."""
        counts = self._listed.select("agsid", lit(1).alias("links"))
        if self._crowds:
            sites = self._crowds["site"].members.withColumn("links", lit(1))
            counts = counts.unionByName(self._crowds["agsid"].receive(sites, ["links"]))
        return sums(counts, ["agsid"], ["links"])

    def _passed_on(
        self, values: DataFrame, source: str, target: str, by: Sequence[str]
    ) -> DataFrame:
        value_cols = [name for name in values.columns if name not in (source, *by)]
        values = materialize(values) if self._crowds else values
        target_vertex = explode(target) if self._packs else col(target)
        messages = self._along_listed(values, source).select(
            target_vertex.alias(target), *by, *value_cols
        )
        if self._crowds:
            hot_cookie_values = values.join(self._crowds[source].members, source)
            messages = messages.unionByName(
                self._crowds[target].receive(hot_cookie_values, value_cols, by)
            )
        return sums(messages, [target, *by], value_cols)

    def _along_listed(self, values: DataFrame, source: str) -> DataFrame:
        if not self._packs:
            return skew_join(self._listed, values, [source])
        if source == "agsid":
            # Values just aggregated per user are already partitioned by the join key and need no shuffle.
            return self._packs[source].join(values, source)
        return skew_join(self._packs[source], values, [source]).repartitionById(
            self._blocks, "block"
        )


def _build_user_site_edges(visits: DataFrame, pairs: DataFrame) -> DataFrame:
    return (
        visits.join(pairs.distinct(), list(COOKIE_KEYS))
        .select(*EDGE_COLUMNS)
        .distinct()
    )


def _encode_vertex_ids(
    df: DataFrame, vertex_ids: DataFrame, vertex_col: str
) -> DataFrame:
    return (
        skew_join(df, vertex_ids.select(vertex_col, "number"), [vertex_col])
        .drop(vertex_col)
        .withColumnRenamed("number", vertex_col)
    )


def _compute_num_blocks(edges: DataFrame) -> int:
    spark = edges.sparkSession
    parallelism = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(math.ceil(edges.count() / EDGES_PER_BLOCK), parallelism)


def _build_user_adjacency(edges: DataFrame) -> DataFrame:
    chunk_counts = edges.groupBy("agsid").agg(
        ceil(count("*") / LINKS_PER_PACK).alias("packs")
    )
    high_degree_users = materialize_lookup(chunk_counts.filter(col("packs") > 1))
    chunks = edges.join(high_degree_users, "agsid", "left").groupBy(
        "agsid", pmod(xxhash64("site"), "packs")
    )
    return materialize(
        chunks.agg(sort_array(collect_list("site")).alias("site")).select(*EDGE_COLUMNS)
    )


def _build_site_adjacency(user_adjacency: DataFrame, num_blocks: int) -> DataFrame:
    """Collect each site's users per ``block``. Each chunk hashes to one block, so a high-degree user can span many."""
    block_id = pmod(xxhash64(*EDGE_COLUMNS), num_blocks).cast("int")
    edges = (
        user_adjacency.withColumn("block", block_id)
        .repartitionById(num_blocks, "block")
        .withColumn("site", explode("site"))
    )
    return materialize(
        edges.groupBy("site", "block").agg(
            sort_array(collect_list("agsid")).alias("agsid")
        )
    )
