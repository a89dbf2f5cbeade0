from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, when

from kinreach.operators import sketches
from kinreach.operators.user_agents import FamilyRules, build_family_dictionary
from kinreach.plans import artifacts
from kinreach.queries import estimates, user_agents
from kinreach.sources.archive import Archive
from tests.support import (
    RecordingListener,
    assert_same_rows,
    run_sql,
    run_named_statement,
)


def test_site_reach_is_close_to_exact_distinct_count(spark, archive):
    exact_sql = """
        SELECT site, coalesce(log_day::TEXT, 'all'), count(*), count(DISTINCT aguserid)
        FROM web_bids WHERE site <> '' GROUP BY site, ROLLUP (log_day)
    """
    exact_reach = {row[:3]: row[3] for row in run_sql(archive, exact_sql)}
    actual = estimates.approx_site_reach(spark, archive).collect()
    assert_same_rows([row[:3] for row in actual], exact_reach)
    assert all(
        abs(row.reach - exact_reach[row[:3]]) <= 0.03 * exact_reach[row[:3]]
        for row in actual
    )


def test_large_daily_sketches_merge_without_double_counting(spark):
    bids = spark.range(300_000).select(
        lit("big").alias("site"),
        date_add(lit("2024-02-28"), (col("id") >= 150_000).cast("int")).alias(
            "log_day"
        ),
        F.hex(col("id") % 200_000).alias("aguserid"),
    )
    reach = {
        row.period: row.reach
        for row in sketches.estimate_site_reach(
            sketches.build_daily_site_sketches(bids)
        ).collect()
    }
    assert (
        abs(reach["2024-02-28"] - 150_000) < 4_500
        and abs(reach["all"] - 200_000) < 6_000
    )


def test_quantiles_are_within_rank_error_bound(spark, archive):
    exact_sql = """
        SELECT log_day, measure, list(value ORDER BY value) FROM (
            SELECT log_day,
                   unnest(['hourcount', 'sitecount', 'bidcount', 'bids_per_hour', 'sites_per_hour']) AS measure,
                   unnest([hourcount, sitecount, bidcount, bidcount / hourcount, sitecount / hourcount]) AS value
            FROM users
        ) GROUP BY ALL
    """
    sorted_values = {row[:2]: row[2] for row in run_sql(archive, exact_sql)}
    actual = estimates.approx_activity_quantiles(spark, archive).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, percent) for key in sorted_values for percent in sketches.PERCENTILES],
    )
    for row in actual:
        values = sorted_values[row[:2]]
        rank = len(values) * row.percent / 100
        tolerance = len(values) / 1000 + 1
        assert row.users == len(values) and row.estimate in values
        assert (
            bisect_left(values, row.estimate) <= rank + tolerance
            and bisect_right(values, row.estimate) >= rank - tolerance
        )


def test_heavy_hitters_include_all_frequent_and_no_rare_values(spark, archive):
    exact_sql = """
        SELECT log_day, field, value, count(*), any_value(day_bids) FROM (
            SELECT log_day, unnest(['aguserid', 'ip', 'site']) AS field, unnest([aguserid, ip, site]) AS value, day_bids
            FROM (SELECT *, count(*) OVER (PARTITION BY log_day) AS day_bids FROM web_bids)
        ) WHERE value IS NOT NULL GROUP BY ALL
    """
    exact_counts = {row[:3]: row[3:] for row in run_sql(archive, exact_sql)}
    actual = {
        row[:3]: row for row in estimates.approx_heavy_keys(spark, archive).collect()
    }
    assert actual.keys() >= {
        key
        for key, (bids, day_bids) in exact_counts.items()
        if bids >= 0.005 * day_bids
    }
    for key, row in actual.items():
        bids, day_bids = exact_counts[key]
        assert (
            row.day_bids == day_bids
            and bids >= 0.004 * day_bids
            and abs(row.estimate - bids) <= 0.001 * day_bids
        )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    value = (
        when(bucket < 50, "heavy")
        .when(bucket < 89, "light")
        .when(bucket > 2000, F.hex("id"))
    )
    bids = spark.range(400_000, numPartitions=6).select(
        lit("2024-02-29").cast("date").alias("log_day"),
        *(value.alias(field) for field in sketches.HEAVY_HITTER_COLUMNS),
    )
    actual = sketches.find_heavy_hitters(bids).collect()
    assert [row.value for row in actual] == ["heavy"] * 3
    assert all(abs(row.estimate - 2000) <= 200 for row in actual)


def test_sampled_dictionary_approximates_full_log_distribution(spark, sample_archive):
    full_dictionary = run_named_statement(sample_archive, "agent_dictionary")
    assert_same_rows(
        user_agents.ua_dictionary_sampled(spark, sample_archive), full_dictionary
    )
    sampled = (
        user_agents.ua_dictionary_sampled(spark, sample_archive, sample_size=20_000)
        .orderBy("numua")
        .collect()
    )
    assert sampled == sorted(sampled, key=lambda row: (-row.sampled, row.uafamily))
    counts = {row.uafamily: row.sampled for row in sampled}
    total_bids = sum(bids for *_, bids in full_dictionary)
    assert sum(counts.values()) == 20_000
    assert all(
        abs(counts.get(family, 0) / 20_000 - bids / total_bids) < 0.01
        for family, _, bids in full_dictionary
    )


def test_families_exceeding_vector_size_are_reported(spark, odd_archive, folder):
    archive = Archive(spark, odd_archive)
    listener = RecordingListener()
    rules = FamilyRules(archive.ua_rules())
    artifacts.save(
        build_family_dictionary(archive.bid_log(), rules), folder / "dictionary"
    )
    artifacts.encode_user_agents(
        archive.bid_log(), rules, folder / "dictionary", listener
    )
    overflow_families = sorted(
        family
        for family, index, _ in run_named_statement(odd_archive, "agent_dictionary")
        if index >= 50
    )
    assert overflow_families and listener.named("families_beyond_vector") == [
        {"families": overflow_families}
    ]
