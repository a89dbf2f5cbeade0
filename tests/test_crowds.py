"""Test that skew handling for hot cookies changes the execution plan but never the results."""

from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql.functions import col, explode, expr, lit, spark_partition_id, when

from kinreach.operators import crowds, lead_ups
from kinreach.operators.activity import (
    COOKIE_KEYS,
    USER_KEYS,
    sightings,
    aggregate_user_activity,
)
from kinreach.operators.site_graph import site_affinity, compute_pagerank_scores
from kinreach.operators.site_links import SiteLinks, count_site_visits
from kinreach.queries import audiences, graphs, streams, training
from kinreach.sources.archive import Archive
from tests import brute_force
from tests.support import assert_matches_statement, assert_same_rows, make_df, run_sql

DAY = date(2024, 2, 29)
HOT_KEY_SIZE = 100_000


def set_hot_key_threshold(monkeypatch, threshold=1):
    """Treat every cookie with more than ``threshold`` ID-map pairs as a hot key."""
    for name, value in {
        "CROWD_SIZE": threshold,
        "FEW_COPIES": 0,
        "COPIES_PER_PAIR": 0,
    }.items():
        monkeypatch.setattr(crowds, name, value)
    monkeypatch.setattr(lead_ups, "CONVERTER_CROWD_SIZE", 1)


@pytest.fixture
def bids(spark):
    """Bids for two placeholder cookies with ``HOT_KEY_SIZE`` sites each, half of which overlap."""
    cookie = when(col("id") < HOT_KEY_SIZE, "first").otherwise("second")
    site = (
        when(col("id") < HOT_KEY_SIZE, col("id"))
        .otherwise(col("id") - HOT_KEY_SIZE // 2)
        .cast("string")
    )
    df = spark.range(2 * HOT_KEY_SIZE).select(lit(DAY), cookie, site, lit(7))
    return df.toDF("log_day", "aguserid", "site", "bid_hour")


@pytest.fixture
def pairs(spark):
    """ID-map pairs linking each of ``HOT_KEY_SIZE`` users to both placeholder cookies."""
    df = spark.range(HOT_KEY_SIZE).select(
        lit(DAY), col("id").cast("string"), explode(lit(["first", "second"]))
    )
    return df.toDF("log_day", "agsid", "aguserid")


@pytest.mark.parametrize(
    "traits, size", [(("site",), 1), (("site", "ip", "ua"), 1), (("site",), 2)]
)
def test_skew_aware_activity_plan_matches_plain_join(
    spark, odd_archive, monkeypatch, traits, size
):
    archive = Archive(spark, odd_archive)
    inputs = sightings(archive.web_bids(), COOKIE_KEYS, traits), archive.pairs()
    assert crowds.find_hot_cookies(*inputs) is None
    plain_join_df = aggregate_user_activity(*inputs, USER_KEYS, traits)
    set_hot_key_threshold(monkeypatch, size)
    assert crowds.find_hot_cookies(*inputs).count() >= 9
    assert_same_rows(aggregate_user_activity(*inputs, USER_KEYS, traits), plain_join_df)


@pytest.mark.parametrize(
    "query, statement",
    [
        (graphs.site_affinity, "site_affinity"),
        (audiences.audience_top_sites, "audience_top_sites"),
        (training.train_predict_filter_gap, "filter_gap"),
        (streams.stream_conversion_bid_join, "conversion_lead_ups"),
    ],
)
def test_queries_match_reference_sql_with_hot_cookies(
    spark, odd_archive, monkeypatch, query, statement
):
    set_hot_key_threshold(monkeypatch)
    assert_matches_statement(query(spark, odd_archive), odd_archive, statement)


def test_pagerank_on_implicit_edges_matches_explicit_edge_list(
    spark, odd_archive, monkeypatch
):
    set_hot_key_threshold(monkeypatch)
    archive = Archive(spark, odd_archive)
    graph = SiteLinks(count_site_visits(archive.web_bids()), archive.pairs())
    converters = {
        row[0]
        for row in run_sql(
            odd_archive, "SELECT agsid FROM converter_rows WHERE cid = '7'"
        )
    }
    expected = brute_force.random_walk_scores(
        run_sql(odd_archive, "SELECT agsid, site FROM user_sites"), converters, steps=3
    )
    actual = compute_pagerank_scores(graph, archive.conversions(), ["7"], steps=3)
    assert_same_rows(actual.select("agsid", "score"), expected.items())


def test_user_activity_avoids_twenty_billion_row_join(bids, pairs):
    counts = (
        aggregate_user_activity(sightings(bids), pairs)
        .groupBy("hourcount", "sitecount", "bidcount")
        .count()
    )
    assert_same_rows(
        counts, [(1, 3 * HOT_KEY_SIZE // 2, 2 * HOT_KEY_SIZE, HOT_KEY_SIZE)]
    )


def test_site_affinity_avoids_twenty_billion_row_join(spark, bids, pairs):
    conversions = make_df(spark, "cid string, agsid string", [("1", "5"), ("1", "6")])
    affinity_df = site_affinity(
        SiteLinks(count_site_visits(bids), pairs), conversions, ["1"]
    )
    assert_same_rows(
        affinity_df.groupBy("converters", "others").count(),
        [(2, HOT_KEY_SIZE - 2, 3 * HOT_KEY_SIZE // 2)],
    )


def test_pre_conversion_activity_avoids_twenty_billion_row_join(bids, pairs):
    last_time = str(datetime(2024, 2, 29, 7, 30))
    bids = bids.withColumns(
        {"bid_date": col("log_day"), "last_time": lit(last_time).cast("timestamp_ntz")}
    )
    hourly_activity = sightings(
        bids, ["bid_date", "bid_hour", *COOKIE_KEYS], latest=["last_time"]
    )
    conversions = pairs.filter("aguserid = 'first'").select(
        "agsid",
        lit("2024-03-01 07").alias("conversion_hour"),
        lit(date(2024, 3, 1)).alias("conversion_day"),
    )
    grouped = lead_ups.lead_ups(conversions, hourly_activity, pairs).groupBy(
        "bidcount", "hourcount", "sitecount", "last_time"
    )
    assert_same_rows(
        grouped.count(),
        [(2 * HOT_KEY_SIZE, 1, 3 * HOT_KEY_SIZE // 2, last_time, HOT_KEY_SIZE)],
    )


def test_two_hundred_hot_cookies_do_not_cause_join_explosion(spark):
    """Each cookie has 2,000 users of its own and 2,000 sites, half of which it shares with the next cookie."""
    df = spark.range(200 * 2000).select(
        "id", lit(DAY).alias("log_day"), expr("string(id div 2000) AS aguserid")
    )
    bids = df.select(
        *COOKIE_KEYS,
        expr("string(id - id div 2000 * 1000) AS site"),
        lit(7).alias("bid_hour"),
    )
    pairs = df.select(*COOKIE_KEYS, col("id").cast("string").alias("agsid"))
    assert crowds.exclude_hot_cookies(
        pairs, crowds.find_hot_cookies(sightings(bids), pairs)
    ).isEmpty()
    assert_same_rows(
        aggregate_user_activity(sightings(bids), pairs).groupBy("sitecount").count(),
        [(2000, 400_000)],
    )
    visitors = SiteLinks(count_site_visits(bids), pairs).to_sites(
        pairs.select("agsid", lit(1).alias("users"))
    )
    assert_same_rows(visitors.groupBy("users").count(), [(2000, 2000), (4000, 199_000)])


def test_randomly_overlapping_hot_cookies_give_exact_counts_and_balanced_partitions(
    spark, monkeypatch
):
    rng = Random(0)
    captured_dfs = []
    original_sums = crowds.sums
    cookies_by_user, cookies_by_site = (
        [set(rng.sample(range(16), rng.randint(1, 9))) for _ in range(1500)]
        for _ in range(2)
    )

    def make_edges_df(node_column, cookie_sets):
        rows = [
            (DAY, str(cookie), str(i))
            for i, cookies in enumerate(cookie_sets)
            for cookie in cookies
        ]
        return make_df(
            spark, f"log_day date, aguserid string, {node_column} string", rows
        )

    set_hot_key_threshold(monkeypatch)
    monkeypatch.setattr(
        crowds,
        "sums",
        lambda df, *args: captured_dfs.append(df) or original_sums(df, *args),
    )
    expected = [
        (
            str(i),
            sum(bool(user_cookies & site_cookies) for site_cookies in cookies_by_site),
        )
        for i, user_cookies in enumerate(cookies_by_user)
    ]
    assert_same_rows(
        SiteLinks(
            make_edges_df("site", cookies_by_site),
            make_edges_df("agsid", cookies_by_user),
        ).per_user(),
        expected,
    )

    [joined_df] = [df for df in captured_dfs if "senders_earlier" in df.columns]
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4
    assert sum(partition_sizes) < sum(degree for _, degree in expected) / 2
