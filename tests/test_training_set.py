from collections import Counter
from datetime import date
from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kinreach.operators.bounded import cross_join_campaigns
from kinreach.operators.features import MODEL_FEATURES
from kinreach.operators.labels import converters
from kinreach.operators.training_set import (
    TrainingOptions,
    sample_negatives,
    training_set,
)
from kinreach.queries.runs import training_table_build
from kinreach.queries.training import negative_pair_sample
from kinreach.sources.archive import Archive
from kinreach.storage.workspace import Run, build_runs_df
from tests.support import assert_same_rows, make_df, run_sql

POSITIVES_SQL = """
    SELECT cid, log_day, agsid, hourcount, sitenum,
           (CASE WHEN bids <= 3 THEN bids WHEN bids <= 8 THEN 4 ELSE 0 END)::DOUBLE,
           len([1 FOR bound IN [2, 5, 9, 12, 50] IF bids > bound * hourcount]), sitehourrate, 1
    FROM (SELECT *, bidcount * conversions AS bids FROM training_users JOIN converter_rows USING (agsid))
    JOIN campaigns USING (cid)
"""
CANDIDATES_SQL = """
    SELECT cid, log_day, agsid, aguserid FROM (FROM campaigns, pairs) ANTI JOIN converter_rows USING (cid, agsid)
"""
EXPECTED_NEGATIVES_SQL = f"""
    SELECT cid, log_day, sum(1 - pow(1 - rate, bidding_pairs)) FROM (
        SELECT cid, log_day, rate, count(*) AS bidding_pairs
        FROM (SELECT *, least(1, greatest(0.001, 500 / count(*) OVER (PARTITION BY cid, log_day))) AS rate
              FROM ({CANDIDATES_SQL}))
        SEMI JOIN training_bids USING (log_day, aguserid) GROUP BY cid, log_day, rate, agsid
    ) GROUP BY cid, log_day
"""


def test_training_table_has_all_converters_and_deterministic_unbiased_negatives(
    spark, archive
):
    rows = training_table_build(spark, archive).collect()
    assert_same_rows(
        [row for row in rows if row.label == 1], run_sql(archive, POSITIVES_SQL)
    )
    assert len({row[:3] for row in rows}) == len(rows)
    negative_counts = Counter(row[:2] for row in rows if row.label == 0)
    for cid, day, expected in run_sql(archive, EXPECTED_NEGATIVES_SQL):
        assert abs(negative_counts.pop((cid, day)) - expected) <= 4 * sqrt(expected)
    assert not negative_counts
    assert_same_rows(training_table_build(spark, archive), rows)


def test_training_set_matches_training_bid_features_without_sampling_or_repeats(
    spark, odd_archive
):
    archive = Archive(spark, odd_archive)
    options = TrainingOptions(negative_rate=1, count_repeats=False)
    runs = build_runs_df(spark, [Run("4101", "2024-02-29")])
    training_df = training_set(
        archive.training_bids(),
        archive.pairs(),
        converters(archive.conversions()),
        runs,
        options,
    )
    expected_sql = f"SELECT agsid, {', '.join(MODEL_FEATURES)} FROM training_users WHERE log_day = '2024-02-29'"
    assert_same_rows(
        training_df.select("agsid", *MODEL_FEATURES), run_sql(odd_archive, expected_sql)
    )


def test_negative_pair_sample_draws_from_non_converting_pairs(spark, sample_archive):
    candidates = set(run_sql(sample_archive, CANDIDATES_SQL))
    sample = list(map(tuple, negative_pair_sample(spark, sample_archive).collect()))
    assert len(set(sample)) == len(sample) and set(sample) <= candidates
    assert abs(len(sample) - len(candidates) / 1000) <= 4 * sqrt(len(candidates) / 1000)


def test_sampling_ignores_partitioning_and_duplicates_and_is_independent_per_campaign(
    spark,
):
    pairs = spark.range(20_000).select(
        lit(date(2024, 2, 29)), F.hex(col("id") % 9000), F.hex("id")
    )
    candidates = cross_join_campaigns(
        pairs.toDF("log_day", "agsid", "aguserid"), ["1", "2"]
    )
    empty_converters = make_df(spark, "cid string, agsid string", [])
    sample = sample_negatives(candidates, empty_converters, 0.1)
    assert_same_rows(
        sample_negatives(
            candidates.union(candidates).repartition(7), empty_converters, 0.1
        ),
        sample,
    )
    assert sample.count() == pytest.approx(4000, abs=250)
    assert sample.groupBy("aguserid").count().filter(
        "count = 2"
    ).count() == pytest.approx(200, abs=60)
