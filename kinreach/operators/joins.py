"""Equi-joins for skewed inputs, where a single key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from kinreach.operators.bounded import fits_broadcast
from kinreach.session import get_shuffle_partitions

# A key is salted once its row count reaches this fraction of the average shuffle partition.
HOT_PARTITION_SHARE = 0.25
MIN_HOT_SHARE = 0.001
# Salts are hashed to partitions, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 32
MAX_SALTS = 4096

# The Bloom filter is a table of at most this many 64-bit words (32 MB with their indices), regardless of key count.
# Its false positive rate is about 1% at ten million keys and about 30% at fifty million.
FILTER_WORDS = 2**21


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split the partition of a hot key.

    Spark splits skewed partitions only if both sides come directly from a shuffle and no downstream operator relies on
    the join's partitioning. A lookup that was just aggregated by the join key violates the first condition, and
    grouping by that key afterwards violates the second. Adding the key's hash to the join key satisfies both without
    changing the result.
    """
    key_hash = F.hash(*on)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup.withColumn("_key_hash", key_hash), ["_key_hash", *on], how
    )
    return joined.drop("_key_hash")


def salted_join(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join raw rows that cannot be pre-aggregated, salting hot keys. ``lookup`` should be materialized.

    The lookup is broadcast if it fits. Otherwise ``df`` goes through ``bloom_prefilter``, and one shuffle-free pass
    finds its hot keys, whose number is bounded. Rows with those keys are salted across all partitions, and only their
    lookup rows are replicated. Keys with less than ``MIN_HOT_SHARE`` of the rows are left to AQE.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on))
    df, partitions = bloom_prefilter(df, lookup, on), get_shuffle_partitions(
        df.sparkSession
    )
    num_salts = min(SALTS_PER_PARTITION * partitions, MAX_SALTS)
    hot_hashes = _find_hot_key_hashes(
        df, on, max(HOT_PARTITION_SHARE / partitions, MIN_HOT_SHARE)
    )
    key_salts = when(xxhash64(*on).isin(hot_hashes), num_salts).otherwise(1)
    # Hashing the input partition id spreads duplicate rows; like the row content, it is stable across task retries.
    salted = df.withColumn(
        "_salt",
        pmod(xxhash64(spark_partition_id(), *df.columns), key_salts).cast("int"),
    )
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), key_salts - 1)))
    return salted.join(replicated, [*on, "_salt"]).drop("_salt")


def bloom_prefilter(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop most rows that have no match in the materialized ``lookup``, before they are aggregated or shuffled.

    Only a Bloom filter of the lookup keys is broadcast, with its size bounded by ``FILTER_WORDS``. There are no false
    negatives, but false positives may remain, so the caller must still perform the exact join.
    """
    word, bits = _bloom_position(xxhash64(*on))
    bloom_filter = lookup.groupBy(word.alias("_word")).agg(bit_or(bits).alias("_bits"))
    may_match = (word == col("_word")) & (bits.bitwiseAND(col("_bits")) == bits)
    return df.join(broadcast(bloom_filter), may_match, "left_semi")


def _bloom_position(key_hash: Column) -> tuple[Column, Column]:
    """Return a key's word index, from the low bits of its hash, and a mask of three bits, from the high bits."""
    first, second, third = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            (shiftrightunsigned(key_hash, offset) % 64).cast("int"),
        )
        for offset in (46, 52, 58)
    )
    return pmod(key_hash, lit(FILTER_WORDS)), first.bitwiseOR(second).bitwiseOR(third)


def _find_hot_key_hashes(
    df: DataFrame, on: Sequence[str], min_share: float
) -> list[int]:
    """Return the hashes of the keys with about ``min_share`` of the rows or more, at most ``1 / min_share`` of them."""
    max_keys = int(1 / min_share)
    stats = (
        df.select(xxhash64(*on).alias("key"))
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k(key, {max_keys}, {32 * max_keys})").alias("top"),
        )
        .first()
    )
    return [
        entry["item"]
        for entry in stats.top
        if entry["count"] >= min_share * stats.total
    ]
