from collections import defaultdict
from datetime import date
from random import Random

import pytest

from kinreach.operators import components, identity, site_graph, site_links
from kinreach.queries import graphs
from kinreach.session import settings
from tests import brute_force
from tests.support import assert_same_rows, make_df, measured, run_sql

LINKS_SQL = (
    "SELECT DISTINCT agsid, aguserid FROM pairs WHERE agsid <> '' AND aguserid <> ''"
)
ACTIVE_CONVERTERS_SQL = "SELECT cid, list(agsid) FROM converter_rows JOIN campaigns USING (cid) GROUP BY cid"


def make_chain(prefix, num_users, closed=False):
    """Return (user, cookie) edges that connect users in a path, or in a cycle if ``closed``.

    User IDs are shuffled so that the minimum ID can fall at any position.
    """
    user_ids = Random(num_users).sample(
        [f"{prefix}{i}" for i in range(num_users)], num_users
    )
    return [
        (user_ids[(i + offset) % num_users], f"{prefix}{i}")
        for i in range(num_users - 1 + closed)
        for offset in (0, 1)
    ]


def make_edge_case_graph():
    rng = Random(1)
    star = [(f"star{i}", "hub") for i in range(200)]
    lollipop = [
        *make_chain("loop", 9, closed=True),
        ("loop3", "stick"),
        ("tail", "stick"),
    ]
    random_edges = [
        (f"t{rng.randrange(60)}", f"t{rng.randrange(60)}") for _ in range(110)
    ]
    cycles = (
        make_chain("ring", 16, closed=True)
        + make_chain("odd", 11, closed=True)
        + make_chain("twin", 2, closed=True)
    )
    return sorted(
        {
            *make_chain("long", 300),
            *star,
            *lollipop,
            *random_edges,
            *cycles,
            ("alone", "own"),
            ("long7", "private"),
        }
    )


def expected_linked_rows(edges, converters):
    graph = brute_force.build_adjacency_maps(edges)
    nearest_by_campaign = (
        (cid, brute_force.find_nearest_sources(graph, agsids))
        for cid, agsids in converters
    )
    return [
        (cid, user, hops, source)
        for cid, nearest in nearest_by_campaign
        for user, (hops, source) in nearest.items()
        if hops
    ]


@pytest.fixture
def stored_tables(monkeypatch):
    """Record the DataFrames that the identity graph algorithms materialize."""
    materialized_dfs = []
    materialize = identity.materialize
    for module in (identity, components):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
        )
    return materialized_dfs


def test_clustering_converges_quickly_on_chains_cycles_and_stars(spark, stored_tables):
    edges = make_edge_case_graph()
    actual = identity.assign_user_clusters(
        make_df(spark, "agsid string, aguserid string", edges)
    )
    assert_same_rows(actual, brute_force.connected_components(edges))
    assert len(stored_tables) < 15


def test_nearest_converters_converge_quickly_on_chains_cycles_and_stars(
    spark, stored_tables
):
    edges = make_edge_case_graph()
    converters = [
        (
            "1",
            [
                "long0",
                "ring0",
                "odd5",
                "twin0",
                "star9",
                "star10",
                "tail",
                "t1",
                "alone",
                "unmapped",
            ],
        ),
        (
            "2",
            [
                "long1",
                "long2",
                "long3",
                "ring1",
                "ring2",
                "loop0",
                *(f"t{i}" for i in range(0, 60, 7)),
            ],
        ),
    ]
    seeds = make_df(
        spark,
        "cid string, agsid string",
        [(cid, agsid) for cid, agsids in converters for agsid in agsids],
    )
    actual = identity.find_nearest_converters(
        make_df(spark, "agsid string, aguserid string", edges), seeds
    )
    expected = expected_linked_rows(edges, converters)
    assert_same_rows(actual, expected)
    assert max(hops for _, _, hops, _ in expected) >= 150
    assert len(stored_tables) < 35


def test_nearest_converters_converge_quickly_with_parallel_cookies_or_leaf_users(
    spark, stored_tables
):
    parallel_chain = [
        (f"a{hop + offset}", f"a{hop}{suffix}")
        for hop in range(256)
        for suffix in "xy"
        for offset in (0, 1)
    ]
    chain_with_leaves = [
        (user, f"b{hop}")
        for hop in range(256)
        for user in (f"b{hop}", f"b{hop + 1}", f"extra{hop}")
    ]
    seeds = make_df(
        spark, "cid string, agsid string", [("1", "a0"), ("1", "b0"), ("2", "extra7")]
    )
    actual = identity.find_nearest_converters(
        make_df(
            spark, "agsid string, aguserid string", parallel_chain + chain_with_leaves
        ),
        seeds,
    )
    assert_same_rows(
        actual,
        expected_linked_rows(
            parallel_chain + chain_with_leaves, [("1", ["a0", "b0"]), ("2", ["extra7"])]
        ),
    )
    assert len(stored_tables) < 30


def test_traversal_between_branch_nodes_materializes_only_the_frontier(
    spark, stored_tables, monkeypatch
):
    monkeypatch.setattr(identity, "MAX_DISTANCE_TABLES", 5)
    ladder = [
        (f"{side}{(hop + offset) % 8}", f"rung{hop}")
        for hop in range(8)
        for side in "lr"
        for offset in (0, 1)
    ]
    ladder += [(f"{side}{hop}", f"pair{hop}") for hop in range(8) for side in "lr"]
    seeds = make_df(spark, "cid string, agsid string", [("1", "l0")])
    actual = identity.find_nearest_converters(
        make_df(spark, "agsid string, aguserid string", ladder), seeds
    )
    assert_same_rows(actual, expected_linked_rows(ladder, [("1", ["l0"])]))
    num_nodes = 32
    assert (
        sum(df.count() for df in stored_tables if "distance" in df.columns)
        < 2 * num_nodes
    )


def test_identity_clusters(spark, archive):
    assert_same_rows(
        graphs.identity_clusters(spark, archive),
        brute_force.connected_components(run_sql(archive, LINKS_SQL)),
    )


def test_converter_linked_ids(spark, archive):
    expected = expected_linked_rows(
        run_sql(archive, LINKS_SQL), run_sql(archive, ACTIVE_CONVERTERS_SQL)
    )
    assert_same_rows(graphs.converter_linked_ids(spark, archive), expected)


def test_cluster_features_count_every_bid_once(spark, archive):
    edges = run_sql(archive, LINKS_SQL)
    cluster_by_user = {
        user: cluster for user, cluster, *_ in brute_force.connected_components(edges)
    }
    cluster_by_cookie = {cookie: cluster_by_user[user] for user, cookie in edges}
    grouped_bids = defaultdict(list)
    for day, *bid in run_sql(
        archive, "SELECT log_day, aguserid, bid_hour, site FROM web_bids"
    ):
        if bid[0] in cluster_by_cookie:
            grouped_bids[day, cluster_by_cookie[bid[0]]].append(bid)
    expected = [
        (*key, *(len(set(column)) for column in zip(*rows)), len(rows))
        for key, rows in grouped_bids.items()
    ]
    actual = graphs.cluster_features(spark, archive)
    assert_same_rows(
        actual.select(
            "log_day", "cluster", "active_ids", "hourcount", "sitecount", "bidcount"
        ),
        expected,
    )


def test_site_graph_scores(spark, archive, monkeypatch):
    monkeypatch.setattr(site_graph, "CAMPAIGNS_PER_WALK", 4)
    monkeypatch.setattr(site_links, "LINKS_PER_PACK", 10)
    edges = run_sql(archive, "SELECT agsid, site FROM user_sites")
    expected = [
        (cid, user, score, user in converters)
        for cid, converters in run_sql(archive, ACTIVE_CONVERTERS_SQL)
        for user, score in brute_force.random_walk_scores(
            edges, set(converters)
        ).items()
    ]
    assert_same_rows(graphs.site_graph_scores(spark, archive), expected)


def test_pagerank_does_not_shuffle_string_ids_or_scores_per_edge(spark):
    rng, day = Random(0), date(2024, 3, 1)
    users, sites = (
        [rng.randbytes(30).hex() for _ in range(count)] for count in (1000, 100)
    )
    edges = [(user, site) for user in users for site in rng.sample(sites, 40)]
    visits = make_df(
        spark,
        "log_day date, aguserid string, site string",
        [(day, *edge) for edge in edges],
    )
    pairs = make_df(
        spark,
        "log_day date, aguserid string, agsid string",
        [(day, user, user) for user in users],
    )
    conversions = make_df(
        spark, "cid string, agsid string", [("c", user) for user in users[:50]]
    )
    graph = site_links.SiteLinks(visits, pairs)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        scores = (
            site_graph.compute_pagerank_scores(graph, conversions, ["c"])
            .select("agsid", "score")
            .collect()
        )
    assert_same_rows(
        scores, brute_force.random_walk_scores(edges, set(users[:50])).items()
    )
    assert metrics["shuffled"] < 40 * len(edges) * site_graph.PAGERANK_ITERATIONS


def test_site_neighbours_have_exact_similarity_and_high_recall(spark, archive):
    sites_by_user = {
        user: set(sites)
        for user, sites in run_sql(
            archive, "SELECT agsid, list(site) FROM user_sites GROUP BY ALL"
        )
    }
    converters = {
        cid: sites_by_user.keys() & set(agsids)
        for cid, agsids in run_sql(archive, ACTIVE_CONVERTERS_SQL)
    }

    def jaccard(user, other):
        return len(sites_by_user[user] & sites_by_user[other]) / len(
            sites_by_user[user] | sites_by_user[other]
        )

    rows = graphs.converter_site_neighbours(spark, archive).collect()
    actual = {(cid, user): similarity for cid, user, _, similarity in rows}
    assert 0 < len(actual) == len(rows)
    for cid, user, converter, similarity in rows:
        assert converter in converters[cid] and user not in converters[cid]
        assert similarity == jaccard(user, converter) >= 0.5
    for cid, seeds in converters.items():
        max_similarity = {
            user: max((jaccard(user, other) for other in seeds), default=0)
            for user in sites_by_user.keys() - seeds
        }
        hits = [
            actual.get((cid, user), 0) >= similarity - 0.05
            for user, similarity in max_similarity.items()
            if similarity >= 0.5
        ]
        assert sum(hits) >= 0.95 * len(hits) - 1
