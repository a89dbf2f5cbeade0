"""Sharding by a weighted hash tree, after the straw draws of CRUSH (Weil et al., 2006). Only SQL functions run.

A key descends from the root to a region, a rack and a shard. At each level every child draws an exponential waiting
time from the hash of the key and its own name, at a rate equal to its weight, and the earliest wins. A draw never
depends on a sibling, so when weights change, rows move only into or out of the subtrees whose weights changed.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    floor,
    log,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from kinreach.llm.frames import nested_literal, private_name, with_struct_fields

# Shard weights by region, rack and shard number.
Topology = Mapping[str, Mapping[str, Mapping[int, float]]]

# Slots are numbered in about this many separate lanes in all, so that no task sorts a whole shard.
NUM_SLOT_BUCKETS = 65_536

_TREE_TYPE = (
    "array<struct<name: string, weight: double, children: array<struct<name: string, weight: double, "
    "children: array<struct<name: int, weight: double>>>>>>"
)


def build_uniform_topology(
    shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> Topology:
    """Shards of equal weight that fill one rack and one region after the other."""
    regions: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        regions.setdefault(f"region-{rack // racks_per_region}", {}).setdefault(
            f"rack-{rack}", {}
        )[shard] = 1.0
    return regions


def compute_placement(key: Column, topology: Topology) -> Column:
    """The ``region``, ``rack`` and ``shard`` of a key. Null is a key like any other.

    Shards get keys in proportion to their weights. A shard that opens a new region takes keys only into itself. One
    that is added to a region draws keys into that region, where they spread over all its shards.
    """

    def descend(children: Column, *path: Column) -> Column:
        def draw(child: Column, index: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key, *path, child["name"]), 12) + 0.5
            ) / 2**52
            return struct(
                (-log(uniform) / child["weight"]).alias("wait"), index.alias("index")
            )

        return F.slice(children, array_min(transform(children, draw))["index"] + 1, 1)

    def in_region(region: Column) -> Column:
        def in_rack(rack: Column) -> Column:
            shard = descend(rack["children"], region["name"], rack["name"])[0]
            return struct(
                region["name"].alias("region"),
                rack["name"].alias("rack"),
                shard["name"].alias("shard"),
            )

        return transform(descend(region["children"], region["name"]), in_rack)[0]

    # Each winner is the only element of an array, so that a lambda can name it and its draws are made just once.
    return transform(
        descend(nested_literal(_build_topology_tree(topology), _TREE_TYPE)), in_region
    )[0]


def assign_shards(
    rows: DataFrame, topology: Topology, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Add each row's ``region``, ``rack`` and ``shard``, and its ``slot`` in the shard, gapless from 0.

    Slots follow a hash of ``key`` and ``content``, which shuffles a shard the same way in every run. Rows that share
    a key, or have none, share a shard but spread over its lanes; only rows that repeat both columns are neighbours,
    in no fixed order. The input is read twice.
    """
    draw, lane, base = map(private_name, ("draw", "lane", "base"))
    lanes = math.ceil(NUM_SLOT_BUCKETS / len(_get_shard_weights(topology)))
    placed = with_struct_fields(
        rows.withColumn(draw, xxhash64(key, content)),
        compute_placement(col(key), topology),
    )
    placed = placed.withColumn(
        lane, col("shard").cast("long") * lanes + pmod(draw, lanes)
    )

    earlier = (
        Window.partitionBy("shard")
        .orderBy(lane)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bases = (
        placed.groupBy("shard", lane)
        .count()
        .select(lane, zeroifnull(F.sum("count").over(earlier)).alias(base))
    )
    slot = col(base) + row_number().over(Window.partitionBy(lane).orderBy(draw)) - 1
    # There is one base per lane, however many rows there are.
    return (
        placed.join(broadcast(bases), lane)
        .withColumn("slot", slot)
        .drop(draw, lane, base)
    )


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write to a new folder with one subfolder per region, rack and shard. Each file holds its slots in order."""
    files = assigned.repartition("shard", floor(col("slot") / rows_per_file))
    levels = ["region", "rack", "shard"]
    writer = files.sortWithinPartitions(*levels, "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy(*levels).parquet(path)


def _get_shard_weights(topology: Topology) -> dict[int, float]:
    listed = [
        entry
        for racks in topology.values()
        for shards in racks.values()
        for entry in shards.items()
    ]
    weights = dict(listed)
    if (
        len(weights) < len(listed)
        or not any(weights.values())
        or min(weights.values()) < 0
    ):
        raise ValueError(
            "a topology needs distinct shards, no negative weight and at least one positive weight"
        )
    return weights


def _build_topology_tree(topology: Topology) -> list[dict]:
    """The regions as nested nodes that weigh as much as their shards. Nodes without weight are left out."""

    def nodes(level: Mapping) -> list[dict]:
        return [
            child for child in map(node, level, level.values()) if child["weight"] > 0
        ]

    def node(name: str | int, below: Mapping | float) -> dict:
        if not isinstance(below, Mapping):
            return {"name": name, "weight": float(below)}
        children = nodes(below)
        return {
            "name": name,
            "weight": math.fsum(child["weight"] for child in children),
            "children": children,
        }

    _get_shard_weights(topology)
    return nodes(topology)
