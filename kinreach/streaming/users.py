"""Incremental updates of user features and scores from the bid stream.

Bids may arrive arbitrarily late, so there is no watermark that would let a state store evict old state. State is
instead kept in a sightings table partitioned by day: each micro-batch reads only the partitions it affects, and old
partitions cost only disk space. Only the affected users' rows are written. The ID pairs may be static or streaming.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from kinreach.models import naive_bayes
from kinreach.operators.activity import (
    COOKIE_KEYS,
    USER_KEYS,
    sightings,
    aggregate_user_activity,
)
from kinreach.operators.bounded import create_local_df
from kinreach.operators.features import feature_columns
from kinreach.operators.joins import bloom_prefilter, skew_join
from kinreach.schemas import DATE, DOUBLE, INT, LONG, STRING, make_schema
from kinreach.sources.bids import web_bids
from kinreach.storage.scratch import materialize
from kinreach.storage.tables import AppendResult, Table, TableStore, StoreVersion
from kinreach.streaming.batches import DEFAULT_INTERVAL_SECONDS
from kinreach.streaming.idmap import BatchIdMap, start_store_stream_with_idmap

BID_COLUMNS = (*COOKIE_KEYS, "site", "bid_hour")

SIGHTINGS = Table(
    "sightings",
    make_schema(log_day=DATE, aguserid=STRING, value=STRING, bids=LONG, hours=INT),
    partition="log_day",
)
FEATURES = Table(
    "features",
    make_schema(
        log_day=DATE,
        agsid=STRING,
        hourcount=LONG,
        sitecount=LONG,
        sitenum=DOUBLE,
        bidcount=LONG,
        bidnum=DOUBLE,
        bidhourrate=INT,
        sitehourrate=INT,
    ),
    partition="log_day",
    key=USER_KEYS,
)
SCORES = Table(
    "scores",
    make_schema(cid=STRING, log_day=DATE, agsid=STRING, bidcount=LONG, p0=DOUBLE),
    partition="log_day",
    key=USER_KEYS,
)


def start_features_stream(
    bid_stream: DataFrame,
    pairs: DataFrame,
    store: TableStore,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Incrementally update ``FEATURES`` to match the user features computed over all bids received so far."""

    def process_batch(
        version: StoreVersion, bids: DataFrame, idmap: BatchIdMap
    ) -> None:
        version.upsert(
            FEATURES, recompute_changed_features(version, sightings(bids), idmap)
        )

    return start_store_stream_with_idmap(
        web_bids(bid_stream).select(*BID_COLUMNS),
        pairs,
        store,
        process_batch,
        interval_seconds,
    )


def start_scoring_stream(
    bid_stream: DataFrame,
    pairs: DataFrame,
    scorecards: DataFrame,
    store: TableStore,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Maintain ``SCORES`` for every campaign. A user's row is deleted if a feature changes to a value unseen in training."""

    def process_batch(
        version: StoreVersion, bids: DataFrame, idmap: BatchIdMap
    ) -> None:
        features = materialize(
            recompute_changed_features(version, sightings(bids), idmap)
        )
        version.upsert(
            SCORES,
            naive_bayes.score_for_campaigns(features, scorecards),
            outdated=features,
        )

    return start_store_stream_with_idmap(
        web_bids(bid_stream).select(*BID_COLUMNS),
        pairs,
        store,
        process_batch,
        interval_seconds,
    )


def recompute_changed_features(
    version: StoreVersion, new_sightings: DataFrame, idmap: BatchIdMap
) -> DataFrame:
    """Append a batch's sightings and recompute features only for users with new bids or new ID pairs.

    If the batch contains a day's first ID pairs, all users for that day are computed. Days with no pairs yet are not read.
    """
    appended = version.append(SIGHTINGS, new_sightings)
    newly_mapped_days = [day for day in idmap.new_days if not idmap.was_mapped(day)]
    already_mapped_days = [
        day
        for day in sorted({*appended.partitions, *idmap.new_days})
        if idmap.was_mapped(day)
    ]
    if not newly_mapped_days and not already_mapped_days:
        return create_local_df(version.root.spark, [], FEATURES.schema)
    affected_pairs = idmap.on_days(newly_mapped_days)
    if already_mapped_days:
        affected_pairs = affected_pairs.unionByName(
            _get_affected_user_pairs(appended, idmap, already_mapped_days)
        )
    candidate_sightings = bloom_prefilter(
        version.read(SIGHTINGS, newly_mapped_days + already_mapped_days),
        affected_pairs,
        COOKIE_KEYS,
    )
    return aggregate_user_activity(candidate_sightings, affected_pairs).select(
        *USER_KEYS, *feature_columns()
    )


def _get_affected_user_pairs(
    appended: AppendResult, idmap: BatchIdMap, days: list[str]
) -> DataFrame:
    """Materialize and return all ID pairs of users with ``appended`` sightings or new pairs on the given days."""
    day_filter = col("log_day").isin(days)
    bid_days = [day for day in days if day in appended.partitions]
    pairs_with_new_bids = skew_join(
        idmap.on_days(bid_days),
        appended.rows.filter(day_filter).select(*COOKIE_KEYS).distinct(),
        COOKIE_KEYS,
    )
    # Materializing gives Spark size statistics, so a small batch's users can filter the day's pairs without a shuffle.
    affected_users = materialize(
        pairs_with_new_bids.select(*USER_KEYS)
        .union(idmap.new.filter(day_filter).select(*USER_KEYS))
        .distinct()
    )
    return materialize(
        skew_join(idmap.on_days(days), affected_users, USER_KEYS, "left_semi")
    )
