from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    md5,
    repeat,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from kinreach.operators import activity, bounded, joins, selection
from kinreach.operators.activity import sightings
from kinreach.operators.ranking import top_n_per_group
from kinreach.operators.sampling import sample_rows
from kinreach.queries.scoring import audience_new_prospects
from kinreach.session import settings
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    get_executed_plan,
    make_df,
)

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOIN_CONFIG = {
    **NO_BROADCAST_CONFIG,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
}


def make_skewed_df(spark):
    """Return a DataFrame of 60,000 rows, half of which have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    text = md5(col("id").cast("string"))
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), text.alias("text")
    )


def make_placeholder_bids(spark, num_sites):
    return spark.range(num_sites, numPartitions=8).select(
        lit("2024-02-29").cast("date").alias("log_day"),
        when(col("id") > 0, "placeholder").otherwise("private").alias("aguserid"),
        md5(col("id").cast("string")).alias("site"),
        (col("id") % 24).cast("int").alias("bid_hour"),
    )


def test_cookie_with_many_users_and_sites_avoids_join_explosion(spark):
    num_users = num_sites = 100_000
    bids_df = make_placeholder_bids(spark, num_sites + 1)
    day = bids_df.first().log_day
    pairs_df = spark.range(num_users).select(
        lit(day), col("id").cast("string"), lit("placeholder")
    )
    pairs_df = make_df(
        spark, "log_day date, agsid string, aguserid string", [(day, "0", "private")]
    ).union(pairs_df)
    counts_df = (
        activity.aggregate_user_activity(sightings(bids_df), pairs_df)
        .groupBy("hourcount", "sitecount", "bidcount")
        .count()
    )
    assert_same_rows(
        counts_df,
        [
            (24, num_sites, num_sites, num_users - 1),
            (24, num_sites + 1, num_sites + 1, 1),
        ],
    )


def test_hot_cookie_triggers_skew_join_optimization(spark):
    bids_df = make_placeholder_bids(spark, 50_000)
    day = bids_df.first().log_day
    pairs_df = make_df(
        spark,
        "log_day date, agsid string, aguserid string",
        [(day, "s", "placeholder")],
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONFIG):
        assert "skew=true" in get_executed_plan(
            activity.aggregate_user_activity(sightings(bids_df), pairs_df)
        )


def test_skew_join_splits_skewed_partitions_when_plain_join_does_not(spark):
    skewed_df = make_skewed_df(spark)
    lookup_df = skewed_df.groupBy("key").count()
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONFIG):
        plain_join_df = skewed_df.join(lookup_df, "key")
        skew_join_df = joins.skew_join(skewed_df, lookup_df, ["key"])
        assert "skew=true" not in get_executed_plan(plain_join_df)
        assert "skew=true" in get_executed_plan(skew_join_df)
        assert_same_rows(skew_join_df, plain_join_df)


def test_salted_join_preserves_rows_and_distributes_hot_key(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 0)
    skewed_df = make_skewed_df(spark)
    lookup_df = spark.range(50_000).select(
        col("id").alias("key"), explode(lit(["a", "b"])).alias("partner")
    )
    with settings(
        spark, {**NO_BROADCAST_CONFIG, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = joins.salted_join(skewed_df, lookup_df, ["key"])
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) < 1.2 * sum(partition_sizes) / 8
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))


def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    assert joins.bloom_prefilter(spark.range(10), spark.range(3), ["id"]).count() == 3
    df = spark.range(105_000)
    keys_df = spark.range(5_000)
    for num_words, min_false_positives, max_false_positives in [
        (1024, 0, 2_000),
        (1, 100_000, 100_000),
    ]:
        monkeypatch.setattr(joins, "FILTER_WORDS", num_words)
        filtered_df = joins.bloom_prefilter(df, keys_df, ["id"])
        assert filtered_df.filter("id < 5000").count() == 5_000
        assert (
            min_false_positives
            <= filtered_df.filter("id >= 5000").count()
            <= max_false_positives
        )


def test_tables_over_row_limit_are_not_truncated_or_broadcast(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_LISTED_ROWS", 5)
    with settings(spark, NO_BROADCAST_CONFIG):
        assert "BroadcastHashJoin" in get_executed_plan(
            spark.range(9).join(bounded.materialize_lookup(spark.range(5)), "id")
        )
        over_limit_df = spark.range(9).join(
            bounded.materialize_lookup(spark.range(7)), "id"
        )
        assert "Broadcast" not in get_executed_plan(over_limit_df)
        assert over_limit_df.count() == 7
    with pytest.raises(ValueError, match="at most 5 rows"):
        bounded.collect_bounded(spark.range(7))


def test_materialize_lookup_checks_size_before_collecting_wide_rows(spark, monkeypatch):
    wide_df = spark.range(20).select(
        "id", repeat(lit("x"), 10_000).alias("text"), struct("id").alias("nested")
    )
    arrow_tables = []
    original_to_arrow = type(wide_df).toArrow

    def spy_to_arrow(df):
        arrow_tables.append(original_to_arrow(df))
        return arrow_tables[-1]

    monkeypatch.setattr(type(wide_df), "toArrow", spy_to_arrow)
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 50_000)
    assert sorted(bounded.materialize_lookup(wide_df).collect()) == wide_df.collect()
    assert arrow_tables[-1].nbytes < 1000
    for subset_df in (wide_df.filter("id < 3"), wide_df.filter("id < 0")):
        lookup_df = bounded.materialize_lookup(subset_df)
        assert (
            sorted(lookup_df.collect()) == subset_df.collect()
            and not lookup_df.inputFiles()
        )


@pytest.mark.parametrize("ranges", [1, 8, 37])
def test_top_n_per_group_matches_row_number_window(spark, ranges):
    rng = Random(0)
    limits = {"cut": 700, "one": 1, "all": 10**10}
    ids = [
        "",
        "～",
        "\U0001f600",
        '"\\',
        *(f"{rng.getrandbits(40):x}" for _ in range(1500)),
    ]
    scores = [0.1, 0.5, 0.5, 0.5, 0.9]
    rows = [
        (group, limit, rng.choice(scores), id_)
        for group, limit in limits.items()
        for id_ in ids
    ]
    rows = make_df(
        spark, "name string, size long, score double, id string", rows
    ).repartition(5)
    rank = row_number().over(Window.partitionBy("name").orderBy("score", "id"))
    with settings(spark, {"spark.sql.shuffle.partitions": str(ranges)}):
        ranked_df = top_n_per_group(rows, ["name"], "score", "id", col("size"))
        assert_same_rows(
            ranked_df, rows.withColumn("place", rank).filter("place <= size")
        )


def test_top_n_per_group_distributes_tied_rows_across_partitions(spark):
    df = spark.range(40_000).select(
        lit("only").alias("name"), lit(0.5).alias("score"), F.hex("id").alias("id")
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"},
    ):
        ranked_df = top_n_per_group(df, ["name"], "score", "id", lit(40_000))
        assert (
            ranked_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 5_000
        )


def test_audiences_are_unchanged_when_ties_exceed_task_limit(
    spark, archive, monkeypatch
):
    monkeypatch.setattr(selection, "MAX_TIE_PER_TASK", 0)
    assert_matches_statement(
        audience_new_prospects(spark, archive), archive, "new_prospects"
    )


def test_sample_rows_is_exact_unbiased_and_independent_of_partitioning(spark, tmp_path):
    df = spark.range(40_000, numPartitions=2).select(
        "id", (col("id") < 10_000).alias("early")
    )
    df.write.option("parquet.block.size", 10_000).parquet(f"{tmp_path}/rows")
    stored_df = spark.read.parquet(f"{tmp_path}/rows")
    sample = sample_rows(stored_df, ["id", "early"], 8_000).collect()
    assert len(sample) == len(set(sample)) == 8_000
    assert sum(row.early for row in sample) == pytest.approx(2_000, abs=200)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        assert_same_rows(sample_rows(stored_df, ["id", "early"], 8_000), sample)
    assert sample_rows(stored_df, ["early"], 8_000).count() == 8_000
    assert sample_rows(stored_df, ["early"], 50_000).count() == 40_000
