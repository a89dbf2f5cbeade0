"""Size-checked helpers for collecting and broadcasting small tables."""

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinreach.storage.scratch import materialize

MAX_LISTED_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_FIELD = 16


def collect_bounded(rows: DataFrame) -> list[Row]:
    """Collect a small metadata table, such as campaigns, days, folders or rules, to the driver.

    These tables should not grow with traffic, so exceeding ``MAX_LISTED_ROWS`` raises instead of truncating.
    """
    collected = rows.limit(MAX_LISTED_ROWS + 1).collect()
    if len(collected) > MAX_LISTED_ROWS:
        raise ValueError(
            f"expected at most {MAX_LISTED_ROWS} rows of {', '.join(rows.columns)}"
        )
    return collected


def collect_distinct_values(rows: DataFrame, column: str) -> list[Any]:
    """Return the sorted distinct values of a low-cardinality column such as cid or log_day."""
    return sorted(row[0] for row in collect_bounded(rows.select(column).distinct()))


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from local rows without Python workers, adding a broadcast hint if it is small enough."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return _from_arrow(
        spark, pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table, as a broadcast table if it is small enough and in scratch storage otherwise.

    A single task reads the first rows and checks their size. Each row is wrapped in an array that is left empty
    unless the whole table fits, so oversized data never reaches the driver.
    """
    head = (
        rows.limit(MAX_LISTED_ROWS + 1)
        .coalesce(1)
        .withColumn("_task", spark_partition_id())
    )
    count, size = (
        agg.over(Window.partitionBy("_task"))
        for agg in (F.count("*"), F.sum(_estimate_row_bytes(rows)))
    )
    fits = (count <= MAX_LISTED_ROWS) & (size <= MAX_BROADCAST_BYTES)
    wrapped = (
        head.select(array_repeat(struct(*rows.columns), fits.cast("int")))
        .toArrow()[0]
        .combine_chunks()
    )
    collected = wrapped.flatten()
    if len(collected) < len(wrapped):
        return materialize(rows)
    return _from_arrow(
        rows.sparkSession, pa.Table.from_struct_array(collected), rows.schema
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of a materialized table is within the broadcast limit."""
    return (
        rows.select(F.sum(_estimate_row_bytes(rows))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def cross_join_campaigns(
    rows: DataFrame, cids: Sequence[str], column: str = "cid"
) -> DataFrame:
    """Replicate every row for each campaign in ``cids``, without a shuffle.

    Callers should aggregate first where possible, so that only aggregated rows are replicated.
    """
    return rows.withColumn(column, explode(lit(list(cids)).cast("array<string>")))


def _estimate_row_bytes(rows: DataFrame) -> Column:
    text = concat_ws("", *(col(name).cast("string") for name in rows.columns))
    return octet_length(text) + _BYTES_PER_FIELD * len(rows.columns)


def _from_arrow(spark: SparkSession, table: pa.Table, schema: StructType) -> DataFrame:
    df = spark.createDataFrame(table, schema)
    return (
        broadcast(df) if table.num_rows and table.nbytes <= MAX_BROADCAST_BYTES else df
    )
