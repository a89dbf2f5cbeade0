"""Exact top-N per group for N in the millions, without sorting a whole group in a single task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    lit,
    row_number,
    try_element_at,
    when,
    xxhash64,
)

from kinreach.operators.bounded import materialize_lookup
from kinreach.session import get_shuffle_partitions

MAX_RANGES = 4096
SAMPLES_PER_RANGE = 16


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    tiebreak_col: str,
    n: Column,
) -> DataFrame:
    """Return the first ``n`` rows of each group by (score, tiebreak) ascending, with their 1-based rank in ``place``.

    Designed for low-cardinality scores, where very large ties are common. The tiebreak values are split into ranges,
    and rows are bucketed by score and range. Cumulative bucket counts give each bucket's rank offset. Only buckets
    that start before the cutoff are shuffled, and each is ranked independently.

    ``df`` is scanned three times, so it should be cheap to compute. The group, score and tiebreak columns must not
    contain nulls.
    """
    bucket_key = [*group_cols, score_col, "_range"]
    bucketed = df.withColumns(
        {"_size": n, "_range": _range_bucket_id(df, group_cols, tiebreak_col)}
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(score_col, "_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = materialize_lookup(
        bucketed.groupBy(*bucket_key, "_size")
        .count()
        .withColumn("_before", coalesce(F.sum("count").over(preceding_window), lit(0)))
        .filter(col("_before") < col("_size"))
        .select(*bucket_key, "_before")
    )
    rank = col("_before") + row_number().over(
        Window.partitionBy(*bucket_key).orderBy(tiebreak_col)
    )
    ranked = bucketed.join(bucket_offsets, bucket_key).withColumn("place", rank)
    return ranked.filter(col("place") <= col("_size")).select(*df.columns, "place")


def _range_bucket_id(df: DataFrame, group_cols: Sequence[str], column: str) -> Column:
    """Return an order-preserving bucket id that splits a column into ranges of similar size.

    The bounds come from a small random sample. They affect task balance but not the ranking.
    """
    num_ranges = min(get_shuffle_partitions(df.sparkSession), MAX_RANGES)
    samples = (
        df.orderBy(xxhash64(column, *group_cols))
        .select(column)
        .take(num_ranges * SAMPLES_PER_RANGE)
    )
    bounds = sorted(row[0] for row in samples)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    sorted_bounds = from_json(
        lit(json.dumps(bounds)), f"array<{df.schema[column].dataType.simpleString()}>"
    )
    step_sizes = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            try_element_at(sorted_bounds, index + step) <= col(column), index + step
        ).otherwise(index)

    return aggregate(step_sizes, lit(0), binary_search_step)
