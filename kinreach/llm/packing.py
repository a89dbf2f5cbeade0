"""Best-fit bin packing of token pieces into training sequences, with certified bin counts.

Pieces are hash-partitioned into partitions of bounded size. Each partition runs best-fit decreasing and compares its
bin count with a lower bound. A partition that meets its bound is provably optimal and is final. The others keep their
full bins and shuffle the rest into new partitions to be repacked; a repacking is accepted only if it saves a bin.
Packing uses only the lengths, and the tokens are joined back at the end.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from kinreach.llm.arrays import sizes_to_offsets, find_run_offsets
from kinreach.llm.batches import apply_in_arrow
from kinreach.llm.bins import best_fit_decreasing, lower_bound
from kinreach.llm.frames import private_name, stored, with_struct_fields

_PLACEMENT_SCHEMA = "item long, length long, sequence_id long, offset long, partition long, bound long, gap long, is_full boolean"


class PackingStats(NamedTuple):
    """Totals across all partitions for the initial packing or one exchange round."""

    partitions: int
    with_gap: int
    sequences: int
    lower_bound: int
    loose_sequences: int
    loose_pieces: int


class PackingResult(NamedTuple):
    pieces: DataFrame
    attempts: list[PackingStats]


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 50_000,
    max_exchanges: int = 3,
) -> PackingResult:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence, contiguous from 0.

    The input must have a ``length`` column. ``certified`` is true if the piece's sequence is full or its partition met
    the lower bound. Duplicate rows are separate pieces, and pieces of equal length are placed in input order. A length
    that is null, below 1 or above ``capacity`` raises ``ValueError``. Exchange rounds stop early once one fails to
    reduce the sequence count.
    """
    item_col = private_name("item")
    placement_col = private_name("place")
    pieces = stored(pieces.withColumn(item_col, monotonically_increasing_id()))
    items_df = pieces.select(
        col(item_col).alias("item"),
        col("length").cast("long"),
        col(item_col).alias("sequence_id"),
    )
    length = col("length")
    is_certified = col("is_full") | (col("gap") == 0)
    invalid_count_expr = count("*") - count_if(length.between(1, capacity))
    num_pending, num_invalid = items_df.agg(
        count_if(length < capacity), invalid_count_expr
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have no length from 1 to {capacity}")

    attempt_dfs, attempt_stats = [], []
    pending_df = items_df.filter(length < capacity)
    num_sequences = num_pending
    for attempt in range(1 + max_exchanges):
        partition_id = pmod(
            xxhash64("sequence_id", lit(attempt)),
            max(math.ceil(num_pending / partition_pieces), 1),
        )
        partitioned_df = pending_df.select(
            "item", "length", "sequence_id", partition_id.alias("partition")
        )
        attempt_dfs.append(
            stored(
                apply_in_arrow(
                    partitioned_df.groupBy("partition"),
                    _Packer(capacity).repack,
                    _PLACEMENT_SCHEMA,
                )
            )
        )
        attempt_stats.append(
            stats := _compute_packing_stats(
                attempt_dfs[-1].withColumn("certified", is_certified)
            )
        )
        if stats.with_gap < 2 or (attempt and stats.sequences == num_sequences):
            break
        pending_df = attempt_dfs[-1].filter(~is_certified)
        num_sequences = stats.loose_sequences
        num_pending = stats.loose_pieces

    final_dfs = [df.filter(is_certified) for df in attempt_dfs[:-1]] + attempt_dfs[-1:]
    placements_df = reduce(DataFrame.union, final_dfs).select(
        "item", "sequence_id", "offset", is_certified.alias("certified")
    )
    placements_df = placements_df.union(
        items_df.filter(length == capacity).select(
            "item", "sequence_id", lit(0), lit(True)
        )
    )
    placements_df = placements_df.select(
        col("item").alias(item_col),
        struct("sequence_id", "offset", "certified").alias(placement_col),
    )
    return PackingResult(
        with_struct_fields(
            pieces.join(placements_df, item_col), col(placement_col)
        ).drop(item_col, placement_col),
        attempt_stats,
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` output into one row per sequence.

    Each row has the concatenated ``ids``, the total ``length`` and the start offsets of its ``pieces``.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "piece", "ids"))).alias(
        "parts"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"]))
    piece_offsets = transform("parts", lambda part: part.dropFields("ids"))
    return sequences_df.select(
        "sequence_id", "length", ids.alias("ids"), piece_offsets.alias("pieces")
    )


def _compute_packing_stats(placements_df: DataFrame) -> PackingStats:
    is_first = col("offset") == 0
    is_uncertified = ~col("certified")
    partition_stats_df = placements_df.groupBy("partition").agg(
        lit(1).alias("partitions"),
        F.max((col("gap") > 0).cast("int")).alias("with_gap"),
        count_if(is_first).alias("sequences"),
        F.max("bound").alias("lower_bound"),
        count_if(is_first & is_uncertified).alias("loose_sequences"),
        count_if(is_uncertified).alias("loose_pieces"),
    )
    return PackingStats(
        *partition_stats_df.agg(
            *(zeroifnull(F.sum(name)) for name in PackingStats._fields)
        ).first()
    )


@dataclass(frozen=True)
class _Packer:
    capacity: int

    def repack(self, partition: pa.Table) -> pa.Table:
        """Repack a partition, keeping the existing assignment unless the new one uses fewer bins.

        A bin's ``sequence_id`` is the ID of its first item.
        """
        partition = partition.sort_by("item")
        items = partition["item"].to_numpy()
        lengths = partition["length"].to_numpy()
        existing_bins = np.unique(
            partition["sequence_id"].to_numpy(), return_inverse=True
        )[1]
        bins = min(
            existing_bins, best_fit_decreasing(lengths, self.capacity), key=np.max
        )
        min_bins = lower_bound(lengths, self.capacity)

        order = np.argsort(bins, kind="stable")
        items = items[order]
        lengths = lengths[order]
        bins = bins[order]
        bin_offsets = find_run_offsets(bins)
        token_offsets = sizes_to_offsets(lengths)
        return pa.table(
            {
                "item": items,
                "length": lengths,
                "sequence_id": items[bin_offsets[bins]],
                "offset": token_offsets[:-1] - token_offsets[bin_offsets[bins]],
                "partition": partition["partition"],
                "bound": np.full(len(items), min_bins),
                "gap": np.full(len(items), len(bin_offsets) - 1 - min_bins),
                "is_full": (np.diff(token_offsets[bin_offsets]) == self.capacity)[bins],
            }
        )
