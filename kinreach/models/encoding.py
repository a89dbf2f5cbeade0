"""Categorical encoder that maps the feature values in each training table to one-hot vector slots.

The five features have low cardinality, so any number of users aggregates to at most 24 * 7 * 5 * 6 * 4
*profiles* (distinct feature combinations). All later steps operate on profiles, across all training tables at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    inline,
    lead,
    lit,
    map_from_entries,
    row_number,
    struct,
    transform,
    try_element_at,
    when,
)

from kinreach.operators.bounded import materialize_lookup
from kinreach.operators.features import MODEL_FEATURES

TRAINING_TABLE_KEYS = ("cid", "run_day")

# Order in which the per-feature one-hot blocks are concatenated into a vector.
VECTOR_FEATURE_ORDER = ("bidnum", "hourcount", "sitenum", "bidhourrate", "sitehourrate")


def profiles(
    training_df: DataFrame, keys: Sequence[str] = TRAINING_TABLE_KEYS
) -> DataFrame:
    """Count negative and positive labels per training table and combination of the five features."""
    label = col("label")
    return training_df.groupBy(*keys, *MODEL_FEATURES).agg(
        count_if(label == 0).alias("negatives"), count_if(label == 1).alias("positives")
    )


def label_count_aggs() -> list[Column]:
    """Return aggregate expressions that sum the negative and positive label counts."""
    return [
        F.sum("negatives").alias("negatives"),
        F.sum("positives").alias("positives"),
    ]


def explode_features(features: Sequence[str] = MODEL_FEATURES) -> Column:
    """Return a generator expression that unpivots the feature columns into (feature, value) rows."""
    entries = (
        struct(lit(name).alias("feature"), col(name).cast("int").alias("value"))
        for name in features
    )
    return inline(array(*entries))


def count_feature_values(
    profiles_df: DataFrame, keys: Sequence[str] = TRAINING_TABLE_KEYS
) -> DataFrame:
    """Count labels per training table, feature and value, partitioned by table for downstream window functions."""
    values_df = profiles_df.repartition(*keys).select(
        *keys, explode_features(), "negatives", "positives"
    )
    return values_df.groupBy(*keys, "feature", "value").agg(*label_count_aggs())


def index_feature_values(
    counts_df: DataFrame, keys: Sequence[str] = TRAINING_TABLE_KEYS
) -> DataFrame:
    """Add row_count, idx, dropped and slot to the output of ``count_feature_values``.

    Each feature's values are indexed by descending frequency, with ties broken by their string form. The last value
    is implied by the others, so it is dropped and has a null slot. A constant feature therefore gets no slots.
    """
    frequency_window = Window.partitionBy(*keys, "feature").orderBy(
        desc("row_count"), col("value").cast("string")
    )
    slot_window = Window.partitionBy(*keys).orderBy(
        array_position(lit(list(VECTOR_FEATURE_ORDER)), col("feature")), "idx"
    )
    has_slot = ~col("dropped")
    return (
        counts_df.withColumn("row_count", col("negatives") + col("positives"))
        .withColumns(
            {
                "idx": row_number().over(frequency_window) - 1,
                "dropped": lead("value").over(frequency_window).isNull(),
            }
        )
        .withColumn(
            "slot", when(has_slot, count_if(has_slot).over(slot_window) - 1).cast("int")
        )
    )


def fit(training_df: DataFrame, keys: Sequence[str] = TRAINING_TABLE_KEYS) -> DataFrame:
    """Fit an encoder for every training table, including those with only one label."""
    return index_feature_values(
        count_feature_values(profiles(training_df, keys), keys), keys
    )


def value_map_aggs(entry_col: str, suffix: str) -> list[Column]:
    """Return aggregates that build a small ``<feature>_<suffix>`` map per feature, from value to ``entry_col``."""
    return [
        map_from_entries(
            collect_list(when(col("feature") == name, struct("value", entry_col)))
        ).alias(f"{name}_{suffix}")
        for name in MODEL_FEATURES
    ]


def lookup_feature_value(feature: str, suffix: str) -> Column:
    """Look up the row's feature value in a ``value_map_aggs`` map, returning null if it was unseen in training."""
    return try_element_at(f"{feature}_{suffix}", col(feature).cast("int"))


def with_one_hot_vectors(
    df: DataFrame, encoder_df: DataFrame, keys: Sequence[str] = TRAINING_TABLE_KEYS
) -> DataFrame:
    """Add a one-hot ``features`` array using the encoder of each row's training table; null if any value is unseen.

    Use ``pyspark.ml.functions.array_to_vector`` to convert it to input for any Spark ML estimator.
    """
    zeros = array_repeat(
        lit(0), F.max("idx").over(Window.partitionBy(*keys, "feature"))
    )
    block = transform(
        "zeros", lambda _, position: (position == col("idx")).cast("double")
    )
    blocks_df = encoder_df.withColumn("zeros", zeros).withColumn("block", block)
    blocks_df = materialize_lookup(
        blocks_df.groupBy(*keys).agg(*value_map_aggs("block", "blocks"))
    )
    vector = concat(
        *(lookup_feature_value(feature, "blocks") for feature in VECTOR_FEATURE_ORDER)
    )
    return df.join(blocks_df, list(keys)).select(*df.columns, vector.alias("features"))
