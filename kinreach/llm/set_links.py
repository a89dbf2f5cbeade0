"""Verification stage of the Jaccard similarity join: exact comparison of the sets that share a signature.

Near-duplicates share dozens of signatures, so this avoids a self-join on signature. Instead, signatures that occur in
overlapping groups of sets are clustered into *cells*, and each set is shuffled once to each of its few cells. Large
cells are split into *blocks*, and each unit of work compares a single pair of blocks, called a *tile*.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from kinreach.llm.arrays import Lists, ranges
from kinreach.llm.batches import apply_in_arrow
from kinreach.llm.frames import repartition_by_bucket, stored
from kinreach.llm.partenum import PartEnum
from kinreach.operators.joins import skew_join
from kinreach.session import get_shuffle_partitions

BLOCK_SHINGLES = 400_000
# Blocks shrink by up to this factor if partitions would otherwise stay idle.
MAX_BLOCK_SHRINK_FACTOR = 10
# Added to each set's shingle count to get its weight. This also bounds the number of tiny sets in a block.
SET_OVERHEAD = 200
# Maximum number of hubs per cell, selected one per iteration. Any remaining members are compared in tiles.
MAX_HUBS = 8

_FLOAT_TOLERANCE = 1e-9


def find_similar_pairs(
    sets: DataFrame, scheme: PartEnum, block_shingles: int
) -> DataFrame:
    """Return each pair of similar sets once, as node IDs ``high`` > ``low`` and the intersection size ``overlap``."""
    members = _assign_cells(sets).withColumn("in_core", lit(False))
    tiles = _group_by_tile(members, sets, _compute_block_size(members, block_shingles))
    return apply_in_arrow(
        tiles, _TileJoin(scheme).pairs, "high long, low long, overlap long"
    ).distinct()


def find_spanning_edges(
    sets: DataFrame, scheme: PartEnum, block_shingles: int
) -> DataFrame:
    """Return far fewer edges (``high`` > ``low``) than ``find_similar_pairs``, with the same connected components.

    The members of a large cell are first compared with its most representative member, the *hub*. Those similar to the
    hub form a *core*: they are already connected, so they are never compared with each other. If many members remain,
    another hub is selected among them. This keeps the work linear for very large near-duplicate clusters, even when
    several of them share a cell.
    """
    members = _assign_cells(sets)
    block_shingles = _compute_block_size(members, block_shingles)
    hub_distances = reduce(
        DataFrame.union, _iter_hub_layers(members, sets, scheme, block_shingles)
    )
    core_members = hub_distances.filter("in_core")
    non_core_members = members.join(core_members, ["cell", "node"], "left_anti").select(
        "cell", "node", "weight", lit(False)
    )
    tiles = _group_by_tile(
        stored(_build_boundary_cells(hub_distances, scheme).union(non_core_members)),
        sets,
        block_shingles,
    )
    tile_edges = apply_in_arrow(tiles, _TileJoin(scheme).forest, "high long, low long")
    hub_edges = core_members.select(
        greatest("node", "hub").alias("high"), least("node", "hub").alias("low")
    )
    return tile_edges.unionByName(hub_edges.filter(col("high") > col("low")))


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Assign nodes to cells so that all nodes with a common signature share a cell, and materialize the result.

    Nodes are grouped by ``leader``, the minimum node ID for each signature. Each group is then assigned to the minimum
    leader of any of its members. Stopping label propagation there keeps long chains of unrelated texts from collapsing
    into one cell.
    """
    node_signatures = sets.select("node", explode("prefix").alias("signature"))
    leaders = node_signatures.groupBy("signature").agg(
        F.min("node").alias("leader"), count("*").alias("holders")
    )
    node_leaders = skew_join(
        node_signatures, leaders.filter(col("holders") > 1), ["signature"]
    )
    node_leaders = stored(node_leaders.select("node", "leader").distinct())
    min_leaders = node_leaders.withColumn(
        "least", F.min("leader").over(Window.partitionBy("node"))
    )
    cells = skew_join(
        node_leaders,
        min_leaders.groupBy("leader").agg(F.min("least").alias("cell")),
        ["leader"],
    )
    node_weights = sets.select(
        "node", "commonness", (col("n_shingles") + SET_OVERHEAD).alias("weight")
    )
    return stored(cells.select("cell", "node").distinct().join(node_weights, "node"))


def _compute_block_size(members: DataFrame, max_block_size: int) -> int:
    """Return the average weight per shuffle partition, clamped to the allowed range of block sizes."""
    partition_weight = (
        members.agg(F.sum("weight")).first()[0] or 0
    ) // get_shuffle_partitions(members.sparkSession)
    return min(
        max_block_size,
        max(partition_weight, max_block_size // MAX_BLOCK_SHRINK_FACTOR, 1),
    )


def _iter_hub_layers(
    members: DataFrame, sets: DataFrame, scheme: PartEnum, block_shingles: int
) -> Iterator[DataFrame]:
    """Yield hub distances for each iteration, removing one core from each large cell at a time.

    A cell is processed again only if both its core and its remaining members exceed the block size.
    """
    in_core = col("in_core")
    for _ in range(MAX_HUBS):
        yield (layer := _compute_hub_distances(members, sets, scheme, block_shingles))
        min_weights = layer.groupBy("cell").agg(
            least(_sum_weight_where(in_core), _sum_weight_where(~in_core)).alias(
                "lighter"
            )
        )
        active_cells = min_weights.filter(col("lighter") > block_shingles)
        if active_cells.isEmpty():
            return
        members = skew_join(
            layer.filter(~in_core), active_cells, ["cell"], "left_semi"
        ).select(members.columns)


def _compute_hub_distances(
    members: DataFrame, sets: DataFrame, scheme: PartEnum, block_shingles: int
) -> DataFrame:
    """Materialize the members of large cells with their ``hub``, Jaccard ``distance`` to it and ``in_core`` flag."""
    hub = max_by("node", struct("commonness", "node")).alias("hub")
    large_cells = (
        members.groupBy("cell")
        .agg(hub, F.sum("weight").alias("load"))
        .filter(col("load") > block_shingles)
    )
    hub_pairs = skew_join(members, large_cells, ["cell"]).join(
        _select_nonempty_shingles(sets), "node"
    )
    hub_pairs = skew_join(
        hub_pairs, _select_nonempty_shingles(sets).toDF("hub", "hub_shingles"), ["hub"]
    )
    hub_pairs = hub_pairs.withColumn(
        "overlap", size(array_intersect("shingles", "hub_shingles")).cast("long")
    )
    overlap = col("overlap")
    union = size("shingles") - overlap + size("hub_shingles")
    in_core = (100 * overlap >= scheme.percent * union).alias("in_core")
    return stored(
        hub_pairs.select(
            *members.columns, "hub", (1 - overlap / union).alias("distance"), in_core
        )
    )


def _build_boundary_cells(hub_distances: DataFrame, scheme: PartEnum) -> DataFrame:
    """Build a new cell per hub from the core and non-core members that could match across the core boundary.

    Pruning uses the triangle inequality: Jaccard distance is a metric, so the distance between two sets is at least
    the difference between their distances to the hub.
    """
    in_core = col("in_core")
    distance = col("distance")
    bounds = hub_distances.groupBy("cell", "hub").agg(
        F.max(when(in_core, distance)).alias("last_inside"),
        F.min(when(~in_core, distance)).alias("first_outside"),
    )
    lower_bound = when(in_core, col("first_outside") - distance).otherwise(
        distance - col("last_inside")
    )
    candidates = skew_join(hub_distances, bounds, ["cell", "hub"]).filter(
        lower_bound <= 1 - scheme.percent / 100 + _FLOAT_TOLERANCE
    )
    # Negative IDs avoid collisions: all other cell IDs are node IDs, which are never negative.
    return candidates.select(
        (-1 - col("hub")).alias("cell"), "node", "weight", "in_core"
    ).distinct()


def _sum_weight_where(condition: Column) -> Column:
    return F.sum(when(condition, col("weight")).otherwise(0))


def _group_by_tile(
    members: DataFrame, sets: DataFrame, block_shingles: int
) -> GroupedData:
    """Group sets by tile, with one group per pair of blocks in a cell.

    Core blocks are numbered last. If a cell has any, each of its tiles pairs one core block with one non-core block.
    """
    in_core = col("in_core")
    n_outer = col("outer_blocks")
    n_core = col("core_blocks")
    outer_block_ids = sequence(lit(0), n_outer - 1)
    core_block_ids = sequence(n_outer, n_outer + n_core - 1)
    block_counts = members.groupBy("cell").agg(
        *(
            ceil(_sum_weight_where(condition) / block_shingles)
            for condition in (~in_core, in_core)
        )
    )
    block_counts = block_counts.toDF("cell", "outer_blocks", "core_blocks").filter(
        n_outer > 0
    )
    node_hash = xxhash64("node")
    assigned = skew_join(members, block_counts, ["cell"]).join(
        _select_nonempty_shingles(sets), "node"
    )
    assigned = assigned.select(
        "cell",
        "node",
        "shingles",
        (n_outer + n_core).alias("blocks"),
        when(in_core, n_outer + pmod(node_hash, n_core))
        .otherwise(pmod(node_hash, n_outer))
        .alias("block"),
        explode(
            when(in_core | (n_core == 0), outer_block_ids).otherwise(core_block_ids)
        ).alias("other"),
    )
    tile_cols = {
        "first_block": least("block", "other"),
        "second_block": greatest("block", "other"),
    }
    num_tasks = get_shuffle_partitions(sets.sparkSession)
    task = pmod(
        F.hash("cell") + col("first_block") * col("blocks") + col("second_block"),
        num_tasks,
    )
    return repartition_by_bucket(
        assigned.withColumns(tile_cols).withColumn("task", task), "task", num_tasks
    ).groupBy("task", "cell", *tile_cols)


def _select_nonempty_shingles(sets: DataFrame) -> DataFrame:
    return sets.filter(size("shingles") > 0).select("node", "shingles")


@dataclass(frozen=True)
class _TileJoin:
    scheme: PartEnum

    def forest(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest that links each node to the minimum node of its connected component in the tile."""
        nodes = tile["node"].to_numpy()
        labels = nodes.copy()
        for row, matches, _ in self._partners(tile):
            if (labels[matches] != labels[row]).any():
                merged_labels = np.unique(np.append(labels[matches], labels[row]))
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
        return pa.table({"high": nodes, "low": labels}).filter(nodes != labels)

    def pairs(self, tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        pair_chunks = [np.empty((3, 0), np.int64)]
        for row, matches, overlaps in self._partners(tile):
            node, matched_nodes = nodes[row], nodes[matches]
            pair_chunks.append(
                np.stack(
                    [
                        np.maximum(node, matched_nodes),
                        np.minimum(node, matched_nodes),
                        overlaps,
                    ]
                )
            )
        return pa.table(list(np.hstack(pair_chunks)), names=["high", "low", "overlap"])

    def _partners(self, tile: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each row index of the first block with its matches in the second block and their intersection sizes."""
        sets = Lists.from_arrow(tile["shingles"])
        num_rows = len(tile)
        sizes = sets.sizes
        blocks = tile["block"].to_numpy()
        diffs, postings = _diff_from_majority(sets)
        diff_sizes = diffs.sizes
        posting_sizes = postings.sizes
        is_candidate = blocks == tile["second_block"][0].as_py()
        for row in np.flatnonzero(blocks == tile["first_block"][0].as_py()):
            is_candidate[row] = False
            row_diff = diffs.values[diffs.offsets[row] : diffs.offsets[row + 1]]
            shared_counts = np.bincount(
                postings.values[
                    ranges(postings.offsets[row_diff], posting_sizes[row_diff])
                ],
                minlength=num_rows,
            )
            distances = len(row_diff) + diff_sizes - 2 * shared_counts
            matches = np.flatnonzero(
                is_candidate
                & (distances <= self.scheme.max_distance(sizes[row], sizes))
            )
            yield row, matches, (sizes[row] + sizes[matches] - distances[matches]) // 2


def _diff_from_majority(sets: Lists) -> tuple[Lists, Lists]:
    """Return each set's symmetric difference from the majority features, and an inverted index of those diffs.

    Two sets have the same symmetric difference as their diffs do, and the diffs of near-duplicates are small.
    """
    num_sets, set_ids = len(sets.sizes), sets.owners
    _, features, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_majority_feature = 2 * frequencies > num_sets
    is_majority_entry = is_majority_feature[features]
    is_missing = np.ones((num_sets, is_majority_feature.sum()), bool)
    is_missing[
        set_ids[is_majority_entry],
        (np.cumsum(is_majority_feature) - 1)[features[is_majority_entry]],
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    set_ids = np.concatenate([set_ids[~is_majority_entry], missing_rows])
    features = np.concatenate(
        [
            features[~is_majority_entry],
            np.flatnonzero(is_majority_feature)[missing_cols],
        ]
    )
    by_set = np.argsort(set_ids)
    by_feature = np.argsort(features)
    return (
        Lists.grouped(features[by_set], set_ids[by_set], num_sets),
        Lists.grouped(set_ids[by_feature], features[by_feature], len(frequencies)),
    )
