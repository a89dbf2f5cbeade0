"""Spark ML challengers to the naive Bayes model, one per campaign.

They are trained on feature profiles weighted by row count. This is equivalent to training on the raw rows, but each
iteration processes only a few thousand records regardless of the size of the training tables.
"""

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, posexplode, when, zeroifnull

from kinreach.models.encoding import (
    label_count_aggs,
    lookup_feature_value,
    profiles,
    count_feature_values,
    value_map_aggs,
)
from kinreach.operators.bounded import (
    collect_bounded,
    collect_distinct_values,
    create_local_df,
    cross_join_campaigns,
    materialize_lookup,
)
from kinreach.operators.features import MODEL_FEATURES
from kinreach.schemas import DOUBLE, INT, STRING, make_schema
from kinreach.session import run_concurrently
from kinreach.storage.folders import SUCCESS_MARKER, Folder, format_partition_name
from kinreach.storage.scratch import materialize

# L2 regularization strength: the objective is the mean log loss plus this times the sum of the squared weights.
REG_PARAM = 0.005

LOGISTIC_WEIGHTS_SCHEMA = make_schema(
    cid=STRING, feature=STRING, value=INT, weight=DOUBLE
)


def train_logistic(training_rows: DataFrame) -> DataFrame:
    """Fit a logistic regression for each campaign that has both labels.

    Returns one weight per campaign and feature value, with the intercept stored as the feature 'intercept'.
    """
    spark = training_rows.sparkSession
    profiles_df = materialize(profiles(training_rows, ["cid"]))
    feature_values = sorted(
        collect_bounded(
            count_feature_values(profiles_df, ["cid"]).select("cid", "feature", "value")
        )
    )

    def fit_campaign_weights(cid: str) -> list[tuple]:
        indicators = [
            (feature, value)
            for row_cid, feature, value in feature_values
            if row_cid == cid
        ]
        model = _fit_logistic(_build_weighted_examples(profiles_df, cid), indicators)
        weights = {
            **dict(zip(indicators, model.coefficients.toArray().tolist())),
            ("intercept", 0): model.intercept,
        }
        return [(cid, *indicator, weight) for indicator, weight in weights.items()]

    campaign_weights = run_concurrently(
        spark,
        [
            partial(fit_campaign_weights, cid)
            for cid in _list_trainable_campaigns(profiles_df)
        ],
    )
    return create_local_df(
        spark,
        [row for weights in campaign_weights for row in weights],
        LOGISTIC_WEIGHTS_SCHEMA,
    )


def _fit_logistic(
    examples_df: DataFrame, indicators: list[tuple[str, int]]
) -> LogisticRegressionModel:
    features_col = _assemble_features(
        [col(feature) == value for feature, value in indicators]
    )
    # Spark multiplies the L2 penalty by 1/2, so double the parameter.
    estimator = LogisticRegression(
        weightCol="rows", regParam=2 * REG_PARAM, standardization=False, maxIter=300
    )
    return estimator.fit(examples_df.select("label", "rows", features_col))


def score_logistic(users: DataFrame, weights: DataFrame) -> DataFrame:
    """Score every user for each campaign, adding cid and p1. Feature values without a weight contribute zero."""
    intercept = F.max(when(col("feature") == "intercept", col("weight"))).alias(
        "intercept"
    )
    scorecards_df = materialize_lookup(
        weights.groupBy("cid").agg(intercept, *value_map_aggs("weight", "weights"))
    )
    log_odds = sum(
        (
            zeroifnull(lookup_feature_value(feature, "weights"))
            for feature in MODEL_FEATURES
        ),
        col("intercept"),
    )
    joined_df = cross_join_campaigns(
        users, collect_distinct_values(scorecards_df, "cid")
    ).join(scorecards_df, "cid")
    return joined_df.select(
        "cid", *users.columns, (1 / (1 + exp(-log_odds))).alias("p1")
    )


def fit_and_score_forests(training_rows: DataFrame, model_folder: Folder) -> DataFrame:
    """Fit a random forest on each campaign's earlier runs, save it, and score the latest run with the saved model.

    Returns cid, agsid, label and p1, the predicted conversion probability.
    """
    is_latest_run = col("run_day") == F.max("run_day").over(Window.partitionBy("cid"))
    profiles_df = materialize(
        profiles(training_rows).withColumn("latest", is_latest_run)
    )
    train_forests(profiles_df.filter(~col("latest")), model_folder)
    join_keys = ["cid", "run_day", *MODEL_FEATURES]
    predictions_df = predict_forest_probabilities(
        profiles_df.filter("latest").select(join_keys), model_folder
    )
    return training_rows.join(predictions_df, join_keys).select(
        "cid", "agsid", "label", "p1"
    )


def train_forests(profiles_df: DataFrame, model_folder: Folder) -> None:
    """Save a forest per campaign whose materialized ``profiles`` have both labels, then write the success marker."""

    def train_campaign(cid: str) -> None:
        examples_df = _build_weighted_examples(profiles_df, cid).select(
            "label", "rows", _raw_feature_vector()
        )
        (model_folder / format_partition_name("cid", cid)).write_once(
            _build_forest_regressor().fit(examples_df).save
        )

    cids = _list_trainable_campaigns(profiles_df)
    run_concurrently(model_folder.spark, [partial(train_campaign, cid) for cid in cids])
    model_folder.write_json(SUCCESS_MARKER, cids)


def list_forest_campaigns(model_folder: Folder) -> list[str]:
    """Return the ids of the campaigns that have a saved forest."""
    return model_folder.require_finished().read_json(SUCCESS_MARKER)


def predict_forest_probabilities(
    profiles_df: DataFrame, model_folder: Folder
) -> DataFrame:
    """Add p1 to materialized rows with a cid and the five features. Campaigns without a saved forest are dropped."""

    def predict_campaign(cid: str) -> DataFrame:
        forest = RandomForestRegressionModel.load(
            (model_folder / format_partition_name("cid", cid)).path
        )
        predictions_df = forest.transform(
            profiles_df.filter(col("cid") == cid).select("*", _raw_feature_vector())
        )
        return predictions_df.select(
            *profiles_df.columns, col("prediction").alias("p1")
        )

    prediction_dfs = run_concurrently(
        model_folder.spark,
        [partial(predict_campaign, cid) for cid in list_forest_campaigns(model_folder)],
    )
    empty_df = profiles_df.limit(0).withColumn("p1", lit(0.0))
    return materialize_lookup(reduce(DataFrame.unionByName, prediction_dfs, empty_df))


def _raw_feature_vector() -> Column:
    return _assemble_features([col(feature) for feature in MODEL_FEATURES])


def _build_forest_regressor() -> RandomForestRegressor:
    """Build a regression forest for the 0/1 label, so that leaf values are conversion rates.

    Spark's classification trees merge leaves with the same majority class, which prunes every split when conversions
    are rare. The trees are randomized by feature subsampling only, because bootstrapping would sample whole profiles
    rather than rows. With this many bins Spark computes split points from all profiles instead of a sample, which
    makes reruns deterministic.
    """
    return RandomForestRegressor(
        weightCol="rows",
        numTrees=32,
        maxDepth=5,
        minWeightFractionPerNode=0.01,
        featureSubsetStrategy="2",
        bootstrap=False,
        maxBins=256,
        seed=1,
    )


def _list_trainable_campaigns(profiles_df: DataFrame) -> list[str]:
    label_counts_df = profiles_df.groupBy("cid").agg(*label_count_aggs())
    return collect_distinct_values(
        label_counts_df.filter((col("negatives") > 0) & (col("positives") > 0)), "cid"
    )


def _build_weighted_examples(profiles_df: DataFrame, cid: str) -> DataFrame:
    """Return one example per profile and observed label, with its count in ``rows`` as the sample weight."""
    label_counts = posexplode(array("negatives", "positives")).alias("label", "rows")
    return (
        profiles_df.filter(col("cid") == cid)
        .select(*MODEL_FEATURES, label_counts)
        .filter(col("rows") > 0)
    )


def _assemble_features(columns: list[Column]) -> Column:
    """Build the ``features`` vector column. Its size metadata saves the estimators a Spark job to infer the size."""
    vector = array_to_vector(array(*(column.cast("double") for column in columns)))
    return vector.alias("features", metadata={"ml_attr": {"num_attrs": len(columns)}})
