from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from kinreach.llm.sharding import (
    assign_shards,
    build_uniform_topology,
    compute_placement,
    write_shards,
)
from tests.llm.corpora import LONG_ROW, EDGE_CASE_ROWS, documents, with_extra_columns
from tests.support import assert_same_rows, get_executed_plan

NUM_KEYS = 40_000
UNEVEN_TOPOLOGY = {
    "east": {"a": {0: 1, 1: 3}, "b": {2: 2}, "off": {5: 0}},
    "west": {"a": {3: 1}},
    "north": {"c": {4: 1, 6: 2}},
}


def collect_placements(spark, *topologies) -> list:
    return (
        spark.range(NUM_KEYS)
        .select(*(compute_placement(col("id"), topology) for topology in topologies))
        .collect()
    )


def test_keys_are_distributed_in_proportion_to_shard_weights(spark):
    shares = {
        shard: count / NUM_KEYS
        for shard, count in Counter(
            placement.shard
            for [placement] in collect_placements(spark, UNEVEN_TOPOLOGY)
        ).items()
    }
    assert shares == pytest.approx(
        {0: 0.1, 1: 0.3, 2: 0.2, 3: 0.1, 4: 0.1, 6: 0.2}, abs=0.01
    )


def test_adding_shard_in_new_region_moves_keys_only_to_that_shard(spark):
    target_shards = [
        new.shard
        for old, new in collect_placements(
            spark, build_uniform_topology(24), build_uniform_topology(25)
        )
        if old != new
    ]
    assert set(target_shards) == {24} and len(target_shards) == pytest.approx(
        NUM_KEYS / 25, rel=0.1
    )


def test_key_movement_is_limited_to_reweighted_subtrees(spark):
    expanded = {**UNEVEN_TOPOLOGY, "north": {"c": {4: 1, 6: 2, 7: 2}}}
    rebalanced = {**UNEVEN_TOPOLOGY, "north": {"c": {4: 2, 6: 1}}}
    placements = collect_placements(spark, UNEVEN_TOPOLOGY, expanded, rebalanced)
    assert {new.region for old, new, _ in placements if old != new} == {"north"}
    assert {(old.shard, new.shard) for old, _, new in placements if old != new} == {
        (6, 4)
    }


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [
        *((doc_id, "same") for doc_id in range(500)),
        *((7, f"t{n}") for n in range(300)),
        *EDGE_CASE_ROWS,
        LONG_ROW,
    ]
    docs = with_extra_columns(documents(spark, rows), "shard", "slot")
    assigned_df = assign_shards(docs, UNEVEN_TOPOLOGY)
    actual = assigned_df.collect()
    assert_same_rows([(row.doc_id, row.text) for row in actual], rows)
    shard_sizes = Counter(row.shard for row in actual)
    assert {(row.shard, row.slot) for row in actual} == {
        (shard, n) for shard in shard_sizes for n in range(shard_sizes[shard])
    }
    assert_same_rows(assign_shards(docs.repartition(3), UNEVEN_TOPOLOGY), actual)
    assert "Python" not in get_executed_plan(assigned_df)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    assigned_df = assign_shards(documents(spark, EDGE_CASE_ROWS), UNEVEN_TOPOLOGY)
    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=2)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(assigned_df.columns),
        assigned_df,
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), UNEVEN_TOPOLOGY).collect() == []


@pytest.mark.parametrize(
    "topology", [{}, {"r": {"a": {0: -1, 1: 1}}}, {"r": {"a": {0: 1}, "b": {0: 1}}}]
)
def test_invalid_topology_raises(spark, topology):
    with pytest.raises(ValueError):
        compute_placement(lit(1), topology)
