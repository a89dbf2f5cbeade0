"""Training sets: all converters and a sample of non-converters, with their features."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    map_keys,
)

from kinreach.functions.draws import draw
from kinreach.operators.activity import COOKIE_KEYS, sightings, aggregate_user_activity
from kinreach.operators.bounded import materialize_lookup
from kinreach.operators.features import MODEL_FEATURES, feature_columns
from kinreach.operators.joins import bloom_prefilter, skew_join
from kinreach.operators.labels import campaign_conversion_count, join_pair_conversions
from kinreach.storage.scratch import materialize

PAIR_KEY = ("cid", "log_day", "agsid", "aguserid")


@dataclass(frozen=True)
class TrainingOptions:
    """Options for building training sets.

    Attributes:
        negative_rate: Fraction of non-converting pairs to sample.
        min_negative_pairs: Minimum expected number of sampled negative pairs. The rate is raised to meet it, so
            low-volume days stay usable.
        count_repeats: Count a converter's bids once per conversion, as all stored training sets do. This leaks
            the label into the bid features; disable it for new campaigns.
        seed: Random seed for sampling.
    """

    negative_rate: float = 0.001
    min_negative_pairs: int = 500
    count_repeats: bool = True
    seed: int = 0

    def rate_among(self, negative_count: Column) -> Column:
        """Return the sampling probability for the given number of non-converting pairs."""
        min_rate = self.min_negative_pairs / greatest(negative_count, lit(1))
        return least(lit(1.0), greatest(lit(self.negative_rate), min_rate))


def sample_negatives(
    candidates: DataFrame, converters: DataFrame, rate: Column | float, seed: int = 0
) -> DataFrame:
    """Sample each distinct (cid, log_day, agsid, aguserid) with probability ``rate``, excluding converters.

    Sampling is applied first, so only the sampled rows are shuffled.
    """
    sampled = (
        candidates.filter(draw(seed, *PAIR_KEY) < rate).select(*PAIR_KEY).distinct()
    )
    return skew_join(sampled, converters, ["cid", "agsid"], "left_anti").select(
        *PAIR_KEY
    )


def training_set(
    bids: DataFrame,
    pairs: DataFrame,
    converters: DataFrame,
    runs: DataFrame,
    options: TrainingOptions,
) -> DataFrame:
    """Build labelled features for every (cid, log_day) in ``runs``. All runs and both labels share one scan of bids."""
    training_pairs = materialize(
        _select_training_pairs(
            materialize(join_pair_conversions(pairs, converters)), runs, options
        )
    )
    keys = ("cid", "log_day", "agsid", "conversions")
    users = aggregate_user_activity(
        sightings(bloom_prefilter(bids, training_pairs, COOKIE_KEYS)),
        training_pairs,
        keys,
    )
    if options.count_repeats:
        users = users.withColumn(
            "bidcount", col("bidcount") * greatest("conversions", lit(1))
        )
    label = (col("conversions") > 0).cast("int").alias("label")
    return users.select(*keys, *feature_columns()).select(
        "cid", "log_day", "agsid", *MODEL_FEATURES, label
    )


def _select_training_pairs(
    pairs: DataFrame, runs: DataFrame, options: TrainingOptions
) -> DataFrame:
    """Return all positive pairs with their conversion counts and sampled negatives with 0, without shuffling pairs."""
    candidates = pairs.join(
        _compute_sampling_rates(pairs, runs, options), "log_day"
    ).withColumn("conversions", campaign_conversion_count())
    is_selected = (col("conversions") > 0) | (
        draw(options.seed, *PAIR_KEY) < col("rate")
    )
    return candidates.filter(is_selected).select(*PAIR_KEY, "conversions")


def _compute_sampling_rates(
    pairs: DataFrame, runs: DataFrame, options: TrainingOptions
) -> DataFrame:
    """Compute each run's sampling rate. Every pair is also counted under a null campaign to get the daily totals."""
    campaigns = array_append(
        coalesce(map_keys("by_campaign"), array()), lit(None).cast("string")
    )
    pair_counts = (
        pairs.select(explode(campaigns).alias("cid"), "log_day")
        .groupBy("cid", "log_day")
        .count()
    )
    requested_runs = runs.select(
        "cid", "log_day", lit(0).alias("count"), lit(True).alias("wanted")
    )
    counts = (
        pair_counts.unionByName(requested_runs, allowMissingColumns=True)
        .repartition("log_day")
        .groupBy("cid", "log_day")
    )
    counts = counts.agg(F.sum("count").alias("count"), F.max("wanted").alias("wanted"))
    rate = options.rate_among(
        F.max("count").over(Window.partitionBy("log_day")) - col("count")
    )
    return materialize_lookup(
        counts.withColumn("rate", rate)
        .filter("wanted")
        .select("cid", "log_day", "rate")
    )
