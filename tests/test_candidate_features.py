"""Test that pre-aggregating single-cookie users shuffles fewer rows without changing any count."""

from datetime import date

from kinreach import schemas
from kinreach.operators import crowds
from kinreach.operators.activity import (
    COOKIE_KEYS,
    USER_KEYS,
    sightings,
    aggregate_user_activity,
)
from kinreach.operators.features import (
    ALL_ATTRIBUTES,
    candidate_feature_columns,
    build_candidate_features,
)
from kinreach.session import settings
from kinreach.sources.bids import web_bids
from tests.support import assert_same_rows, make_df, measured

DAY = date(2024, 3, 1)


def bid_log(spark, visits):
    rows = [
        (cookie, site, f"{DAY} {hour}:00:00", ip, "b", ua)
        for cookie, site, ip, ua, hour in visits
    ]
    return make_df(
        spark, schemas.BID_LOG_SCHEMA, [(*row, False, "t", DAY, 23) for row in rows]
    )


def make_idmap_df(spark, pairs):
    return make_df(
        spark,
        "log_day date, agsid string, aguserid string",
        [(DAY, *pair) for pair in pairs],
    )


def test_single_cookie_users_skip_the_shuffle_by_user(spark):
    users = [f"u{i}" for i in range(100)]
    values = [str(i) for i in range(10)]
    bids = bid_log(
        spark, [(user, value, value, value, 10) for user in users for value in values]
    )
    pairs = make_idmap_df(spark, zip(users, users))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with measured(spark) as optimized_metrics:
            actual = build_candidate_features(bids, pairs).collect()
        with measured(spark) as baseline_metrics:
            expected = aggregate_user_activity(
                sightings(web_bids(bids), COOKIE_KEYS, ALL_ATTRIBUTES),
                pairs,
                USER_KEYS,
                ALL_ATTRIBUTES,
            )
            assert_same_rows(
                actual, expected.select(*USER_KEYS, *candidate_feature_columns())
            )
    attribute_row_count = len(users) * len(values) * len(ALL_ATTRIBUTES)
    assert [
        metrics["shuffled_rows"] // attribute_row_count
        for metrics in (optimized_metrics, baseline_metrics)
    ] == [2, 3]


def test_counts_handle_nulls_duplicates_and_shared_cookies(spark):
    visits = [("a", "s", None, None, 10)] * 2 + [
        ("a", None, "", None, 11),
        ("b", "s", "", "", 12),
    ]
    bids = bid_log(spark, [*visits, ("", "s", "i", "u", 10), (None, "s", "i", "u", 10)])
    pairs = [
        ("one", "a"),
        ("one", "a"),
        ("one", None),
        ("two", "a"),
        ("two", "b"),
        ("", "b"),
        ("", ""),
        (None, "b"),
    ]
    actual = build_candidate_features(
        bids, make_idmap_df(spark, [*pairs, ("idle", "c")])
    )
    assert_same_rows(
        actual.select(
            "agsid", "hourcount", "bidcount", "sitecount", "ipcount", "uacount"
        ),
        [
            ("one", 2, 3, 2, 2, 1),
            ("two", 3, 4, 2, 2, 2),
            ("", 1, 1, 1, 1, 1),
            (None, 1, 1, 1, 1, 1),
        ],
    )


def test_single_cookie_flag_deduplicates_pairs_of_a_high_fanout_user(spark):
    hub_pairs = [("hub", str(i)) for i in range(4 * crowds.CROWD_SIZE)]
    actual = crowds.with_single_cookie_flag(
        make_idmap_df(spark, [*hub_pairs, *hub_pairs, ("one", "0")]), USER_KEYS
    )
    assert_same_rows(
        actual.drop("log_day"),
        [*((*pair, False) for pair in hub_pairs), ("one", "0", True)],
    )
