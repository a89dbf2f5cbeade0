"""Incremental training of each campaign's daily model from bids, ID maps and conversions that arrive in any order.

A naive Bayes model depends only on counts. Each micro-batch subtracts the changed users' old examples from the stored
counts, adds their updated examples, and refits the affected days from aggregates whose size does not grow with the
number of users.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from kinreach.models import naive_bayes
from kinreach.models.encoding import label_count_aggs, count_feature_values
from kinreach.operators.activity import COOKIE_KEYS, USER_KEYS
from kinreach.operators.bounded import collect_distinct_values
from kinreach.operators.features import MODEL_FEATURES
from kinreach.operators.labels import converters, count_labels, with_converted_campaigns
from kinreach.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TRAINING_TABLE_SCHEMA,
    make_schema,
)
from kinreach.sources import lines
from kinreach.sources.bids import training_bids
from kinreach.storage.tables import AppendResult, Table, TableStore, StoreVersion
from kinreach.streaming.batches import DEFAULT_INTERVAL_SECONDS
from kinreach.streaming.idmap import BatchIdMap, start_store_stream_with_idmap
from kinreach.streaming.users import BID_COLUMNS, recompute_changed_features

MODEL_KEY = ("cid", "log_day")

_FEATURE_FIELDS = [TRAINING_TABLE_SCHEMA[feature] for feature in MODEL_FEATURES]
_EXAMPLE_GROUP_SCHEMA = StructType(
    [*make_schema(log_day=DATE, converted=ArrayType(STRING)), *_FEATURE_FIELDS]
)

CONVERSION_DAYS = Table(
    "conversion_days", make_schema(cid=STRING, agsid=STRING, log_day=DATE)
)
TRAINING_EXAMPLES = Table(
    "cases",
    StructType([*_EXAMPLE_GROUP_SCHEMA, *make_schema(agsid=STRING)]),
    partition="log_day",
    key=USER_KEYS,
)
EXAMPLE_COUNTS = Table(
    "case_counts",
    StructType([*_EXAMPLE_GROUP_SCHEMA, *make_schema(cases=LONG)]),
    partition="log_day",
)
MODELS = Table(
    "models",
    make_schema(
        cid=STRING,
        log_day=DATE,
        label=INT,
        slot=INT,
        feature=STRING,
        value=INT,
        cases=LONG,
        prior=DOUBLE,
        theta=DOUBLE,
    ),
    partition="log_day",
)


def start_training_stream(
    bid_stream: DataFrame,
    pairs: DataFrame,
    line_stream: DataFrame,
    cids: Sequence[str],
    store: TableStore,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Incrementally update ``MODELS`` to match a backfill over all data received so far."""
    conversions = lines.conversions(line_stream).select(CONVERSION_DAYS.schema.names)
    events = (
        training_bids(bid_stream)
        .select(*BID_COLUMNS)
        .unionByName(conversions, allowMissingColumns=True)
    )

    def process_batch(
        version: StoreVersion, batch_df: DataFrame, idmap: BatchIdMap
    ) -> None:
        upserted = version.upsert(
            TRAINING_EXAMPLES, _get_changed_examples(version, batch_df, idmap, cids)
        )
        if days := upserted.partitions:
            _update_example_counts(version, upserted)
            version.replace(
                MODELS, _fit_models(version.read(EXAMPLE_COUNTS, days), cids), days
            )

    # Conversions have no cookie, so they are treated as sightings keyed by campaign and user.
    return start_store_stream_with_idmap(
        events,
        pairs,
        store,
        process_batch,
        interval_seconds,
        sighting_keys=[*COOKIE_KEYS, "cid", "agsid"],
    )


def _get_changed_examples(
    version: StoreVersion, batch_df: DataFrame, idmap: BatchIdMap, cids: Sequence[str]
) -> DataFrame:
    """Return examples with updated features, plus newly converted users' examples from the conversion day onward."""
    is_bid = isnotnull("aguserid")
    feature_struct = struct(*MODEL_FEATURES)
    first_conversions = converters(batch_df.filter(~is_bid), cids).withColumnRenamed(
        "first_day", "log_day"
    )
    new_conversions = version.append(CONVERSION_DAYS, first_conversions).rows
    example_days = version.partitions(TRAINING_EXAMPLES)
    conversion_days = (
        collect_distinct_values(new_conversions.dropna(subset="log_day"), "log_day")
        if example_days
        else []
    )
    days_to_relabel = [
        day
        for day in example_days
        if conversion_days and day >= conversion_days[0].isoformat()
    ]

    features = recompute_changed_features(
        version, batch_df.filter(is_bid), idmap
    ).select(*USER_KEYS, feature_struct.alias("new"))
    examples_to_relabel = version.read(TRAINING_EXAMPLES, days_to_relabel).join(
        new_conversions, "agsid", "left_semi"
    )
    users = features.join(
        examples_to_relabel.select(*USER_KEYS, feature_struct.alias("stored")),
        list(USER_KEYS),
        "full",
    )
    users = users.withColumn("profile", coalesce("new", "stored")).select(
        *USER_KEYS, "profile.*"
    )
    return with_converted_campaigns(
        users, version.read(CONVERSION_DAYS), cids, so_far=True
    )


def _update_example_counts(version: StoreVersion, upserted: AppendResult) -> None:
    retractions = upserted.earlier.join(
        upserted.rows, list(USER_KEYS), "left_semi"
    ).select(*_EXAMPLE_GROUP_SCHEMA.names, lit(-1))
    counts = (
        version.read(EXAMPLE_COUNTS, upserted.partitions)
        .union(retractions)
        .union(upserted.rows.select(*_EXAMPLE_GROUP_SCHEMA.names, lit(1)))
    )
    counts = counts.groupBy(_EXAMPLE_GROUP_SCHEMA.names).agg(
        F.sum("cases").alias("cases")
    )
    version.replace(
        EXAMPLE_COUNTS, counts.filter(col("cases") > 0), upserted.partitions
    )


def _fit_models(example_counts: DataFrame, cids: Sequence[str]) -> DataFrame:
    label_counts = count_labels(
        example_counts, cids, ["log_day", *MODEL_FEATURES], weight=col("cases")
    )
    parameters = naive_bayes.parameters(
        naive_bayes.fit_from_counts(
            count_feature_values(label_counts, MODEL_KEY), MODEL_KEY
        ),
        MODEL_KEY,
    )
    class_count = when(col("label") == 1, col("positives")).otherwise(col("negatives"))
    return parameters.join(
        label_counts.groupBy(*MODEL_KEY).agg(*label_count_aggs()), list(MODEL_KEY)
    ).withColumn("cases", class_count)
