"""Deterministic pseudo-random numbers hashed from row keys, so that task retries and reruns give the same values."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_FRACTION_BITS = 53


def draw(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) that is independent across keys and seeds."""
    return shiftrightunsigned(
        xxhash64(lit(seed), *key_cols), 64 - _FRACTION_BITS
    ) / float(2**_FRACTION_BITS)
