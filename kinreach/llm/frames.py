"""DataFrame helpers shared by the corpus operators."""

import json
import math
import uuid
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    inline,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from kinreach.session import settings, get_shuffle_partitions
from kinreach.storage.scratch import materialize

BUCKETS_PER_TASK = 8

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and let Spark clean up its upstream shuffle files."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def private_name(label: str) -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"{label}_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing existing columns of the same name."""
    temp_col = private_name("result")
    struct_df = df.withColumn(temp_col, struct_expr)
    return struct_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def row_key() -> Column:
    """Return a non-null composite key of doc_id and text. Including both keeps duplicate texts from causing skew."""
    return struct(
        xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")
    )


def estimate_bucket_count(docs: DataFrame, text_bytes_per_bucket: float) -> int:
    """Scan the corpus and derive a bucket count from its text size, with at least one bucket per shuffle partition."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(total_bytes / text_bytes_per_bucket),
        get_shuffle_partitions(docs.sparkSession),
    )


def repartition_by_bucket(
    df: DataFrame, bucket_col: str, num_buckets: int
) -> DataFrame:
    """Assign bucket ids to partitions round-robin, keeping buckets per partition balanced and bounded at any scale."""
    num_partitions = max(
        math.ceil(num_buckets / BUCKETS_PER_TASK),
        get_shuffle_partitions(df.sparkSession),
    )
    return df.withColumn(bucket_col, col(bucket_col).cast("int")).repartitionById(
        num_partitions, bucket_col
    )


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Convert nested lists and dicts to a single literal column."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from the library's own in-memory rows without using Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = nested_literal(
        [dict(zip(schema.names, row)) for row in rows], ArrayType(schema)
    )
    return spark.range(1, numPartitions=1).select(inline(records))
