"""Queries that label, sample, encode and validate training data."""

from pyspark.sql import DataFrame, SparkSession

from kinreach.models import encoding
from kinreach.operators import features, labels
from kinreach.operators.bounded import cross_join_campaigns
from kinreach.operators.training_set import TrainingOptions, sample_negatives
from kinreach.reports import training
from kinreach.sources.archive import Archive


def pair_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label every ID pair for each active campaign. The label is 1 if its agsid converted in that campaign."""
    archive = Archive(spark, sf_dir)
    return labels.label_pairs(archive.pairs(), archive.conversions(), archive.cids())


def negative_pair_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 0.1% of non-converting pairs per active campaign and day, independently of input partitioning."""
    archive = Archive(spark, sf_dir)
    candidates = cross_join_campaigns(archive.pairs(), archive.cids())
    return sample_negatives(
        candidates,
        labels.converters(archive.conversions()),
        TrainingOptions.negative_rate,
    )


def converter_bids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training bids of each campaign's converters, weighted by conversion count."""
    archive = Archive(spark, sf_dir)
    return labels.get_converter_bids(
        archive.training_bids(), archive.pairs(), archive.conversions()
    )


def converter_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the converters remaining after the ID map and bid joins, per active campaign and day."""
    archive = Archive(spark, sf_dir)
    return training.compute_converter_coverage(
        archive.training_bids(),
        archive.pairs(),
        archive.conversions(),
        archive.idmap_lines(),
        archive.cids(),
    )


def converter_repeat_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how counting a converter's bids once per conversion shifts their buckets, causing label leakage."""
    archive = Archive(spark, sf_dir)
    return training.compare_conversion_weighting(
        archive.training_bids(), archive.pairs(), archive.conversions()
    )


def train_predict_filter_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the daily training-serving skew that different bid filters cause in the same users' features."""
    archive = Archive(spark, sf_dir)
    return training.filter_gap(
        features.build_scoring_and_training_features(archive.bid_log(), archive.pairs())
    )


def feature_information(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mutual information between each of the ten candidate features and conversion, per active campaign."""
    archive = Archive(spark, sf_dir)
    candidate_features = features.build_candidate_features(
        archive.bid_log(), archive.pairs()
    )
    return training.compute_mutual_information(
        candidate_features, archive.conversions(), archive.cids()
    )


def training_table_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the schema, then report each training table's class balance, constant features and encoded width."""
    return training.validate_training_tables(Archive(spark, sf_dir).training_rows())


def feature_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index each feature's values by frequency, per stored training table."""
    encoder = encoding.fit(Archive(spark, sf_dir).training_rows())
    return encoder.select(
        *encoding.TRAINING_TABLE_KEYS, "feature", "value", "row_count", "idx", "dropped"
    )


def feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode every stored training row using the encoder fitted on its own table."""
    training_rows = Archive(spark, sf_dir).training_rows()
    return encoding.with_one_hot_vectors(
        training_rows, encoding.fit(training_rows)
    ).select(*encoding.TRAINING_TABLE_KEYS, "agsid", "label", "features")
