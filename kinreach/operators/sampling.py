"""Simple random samples of an exact size."""

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kinreach.functions.draws import draw
from kinreach.operators.ranking import top_n_per_group
from kinreach.storage.scratch import materialize

# The first pass oversamples by this many standard deviations, so a second pass is almost never needed.
OVERSAMPLING_STDDEVS = 8


def sample_rows(
    parquet_df: DataFrame, columns: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``columns`` from exactly ``size`` rows of a Parquet table without replacement, or all rows if it has fewer.

    No key is required. Each row gets a pseudo-random value derived from its position in its file, so duplicate rows
    are sampled independently and the result does not depend on how files are split into tasks. The rows with the
    lowest values are selected.
    """
    total_rows = parquet_df.count()
    if total_rows <= size:
        return parquet_df.select(*columns)
    position_cols = [
        col(f"_metadata.{field}") for field in ("file_name", "file_size", "row_index")
    ]
    randomized = parquet_df.select(*columns, draw(seed, *position_cols).alias("_draw"))
    fraction = (size + OVERSAMPLING_STDDEVS * sqrt(size)) / total_rows
    while (
        candidates := materialize(randomized.filter(col("_draw") < fraction))
    ).count() < size:
        fraction *= 2
    single_group = candidates.withColumns({"_list": lit(0), "_score": lit(0)})
    return top_n_per_group(
        single_group, ["_list"], "_score", "_draw", lit(size)
    ).select(*columns)
