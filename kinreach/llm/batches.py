"""Helpers for running NumPy code over a text column, in blocks small enough to bound worker memory usage."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kinreach.llm.arrays import sizes_to_offsets, find_run_offsets

BLOCK_BYTES = 2**21


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as the empty string."""
    return coalesce("text", lit("")).cast("binary").alias("text")


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) blocks without splitting texts. Only a block's last text can overrun ``block_bytes``."""
    starts = sizes_to_offsets(np.asarray(pc.binary_length(texts)))[:-1]
    bounds = find_run_offsets(starts // block_bytes).tolist()
    for row_slice in map(slice, bounds, bounds[1:]):
        yield row_slice, texts[row_slice].to_pylist()
        # Python workers are reused, so memory retained by Arrow's allocator would raise every later job's peak usage.
        pa.default_memory_pool().release_unused()


def per_text(
    compute: Callable[..., Sequence],
    fields: str,
    *others: Column,
    block_bytes: int = BLOCK_BYTES
) -> Column:
    """Apply ``compute`` to the ``text`` column in an Arrow UDF, returning a struct with the DDL schema ``fields``.

    ``compute`` takes a block of texts and the matching Arrow slices of ``others``, and returns one array per field.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct_array(columns: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def compute_in_blocks(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(texts, block_bytes)
        return pa.concat_arrays(
            [
                to_struct_array(compute(block, *(col[rows] for col in extra_cols)))
                for rows, block in blocks
            ]
        )

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF again for a filter on its result.
    return arrow_udf(compute_in_blocks, schema).asNondeterministic()(
        text_bytes(), *others
    )


def apply_in_arrow(
    grouped_data: GroupedData, method: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call ``applyInArrow`` with a bound method, wrapped so Spark does not count ``self`` and pass the grouping key."""
    return grouped_data.applyInArrow(lambda group: method(group), schema)
