from collections import defaultdict
from datetime import date
from random import Random

import pytest

from kinreach.operators import crowds, neighbours
from tests.support import make_df

DAY = date(2024, 3, 1)


def assert_best_converters(
    spark, sites_by_cookie, id_pairs, converters_by_cid, threshold=0.5
):
    site_masks = defaultdict(int)
    for user, cookie in id_pairs:
        site_masks[user] |= sum(1 << site for site in sites_by_cookie[cookie])
    expected = set()
    for cid, seeds in converters_by_cid.items():
        for user in site_masks.keys() - set(seeds):
            user_mask = site_masks[user]
            neg_jaccard, seed = min(
                (
                    -(user_mask & site_masks[s]).bit_count()
                    / (user_mask | site_masks[s]).bit_count(),
                    s,
                )
                for s in seeds
            )
            if -neg_jaccard >= threshold:
                expected.add((cid, user, seed, -neg_jaccard))

    visits = [
        (DAY, cookie, f"site{site}")
        for cookie, sites in sites_by_cookie.items()
        for site in sites
    ]
    actual_rows = neighbours.find_site_neighbours(
        make_df(spark, "log_day date, aguserid string, site string", visits),
        make_df(
            spark,
            "log_day date, agsid string, aguserid string",
            [(DAY, *pair) for pair in id_pairs],
        ),
        make_df(
            spark,
            "cid string, agsid string",
            [(cid, seed) for cid, seeds in converters_by_cid.items() for seed in seeds],
        ),
        threshold,
    ).collect()
    similarities = {(row.cid, row.agsid): row.similarity for row in actual_rows}
    matched_count = sum(
        similarities.get((cid, user), 0) >= max_similarity - 0.05
        for cid, user, _, max_similarity in expected
    )
    assert matched_count == len(expected) > 0
    assert sorted(map(tuple, actual_rows)) == sorted(expected)


def test_finds_nearest_of_thousands_of_converters_with_skewed_sites(spark):
    rng = Random(0)
    weights = [rank**-1.5 for rank in range(1, 201)]
    sites_by_cookie = {
        f"u{user}": set(rng.choices(range(200), weights, k=rng.randint(1, 25)))
        for user in range(5000)
    }
    users = list(sites_by_cookie)
    assert_best_converters(
        spark,
        sites_by_cookie,
        list(zip(users, users)),
        {"1": users[:4000], "2": users[3950:4050]},
    )


@pytest.mark.parametrize("threshold, crowd_size", [(0.3, 500), (0.5, 10)])
def test_results_are_exact_with_large_profiles_shared_cookies_and_tiling(
    spark, monkeypatch, threshold, crowd_size
):
    for name, value in {
        "CROWD_SIZE": crowd_size,
        "FEW_COPIES": 0,
        "COPIES_PER_PAIR": 0,
    }.items():
        monkeypatch.setattr(crowds, name, value)
    monkeypatch.setattr(neighbours, "FEW_SITES", 6)
    monkeypatch.setattr(neighbours, "TILE_SIDE", 8)
    rng = Random(1)
    sites_by_cookie = {
        f"u{user}": set(rng.sample(range(30), rng.randint(1, 16)))
        for user in range(400)
    }
    users = list(sites_by_cookie)
    shared_cookies = {
        "few": {1, 2},
        "many": set(range(9)),
        "overlapping": set(range(5, 17)),
    }
    id_pairs = [
        *zip(users, users),
        *(
            (user, cookie)
            for cookie in shared_cookies
            for user in rng.sample(users, 40)
        ),
    ]
    assert_best_converters(
        spark,
        sites_by_cookie | shared_cookies,
        id_pairs,
        {"1": users[:150], "2": users[140:170]},
        threshold,
    )
