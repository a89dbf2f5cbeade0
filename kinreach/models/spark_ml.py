"""The audience model as standard Spark ML stages, for interoperability with tools that read saved Spark ML models.

Scores match those of ``naive_bayes``, which fits all campaigns in one job and is used by pipeline runs. This module
fits each campaign separately, and can score with any encoder and classifier that accept the five features.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date, lit

from kinreach.models.encoding import TRAINING_TABLE_KEYS, VECTOR_FEATURE_ORDER
from kinreach.operators.bounded import collect_bounded, materialize_lookup
from kinreach.operators.features import MODEL_FEATURES
from kinreach.session import run_concurrently
from kinreach.storage.folders import (
    Folder,
    InputNotReadyError,
    format_partition_name,
    partition_value,
)


def fit(training_table: DataFrame) -> tuple[PipelineModel, NaiveBayesModel]:
    """Fit a one-hot encoder and a naive Bayes classifier on one table. The encoder skips rows with unseen values.

    Spark's ``OneHotEncoder`` rejects constant features, so they are indexed but not one-hot encoded.
    """
    index_cols = [f"{name}_index" for name in VECTOR_FEATURE_ORDER]
    indexer = StringIndexer(
        inputCols=list(VECTOR_FEATURE_ORDER),
        outputCols=index_cols,
        handleInvalid="skip",
    ).fit(training_table)
    non_constant_cols = [
        index_col
        for index_col, values in zip(index_cols, indexer.labelsArray)
        if len(values) > 1
    ]
    one_hot_cols = [f"{index_col}_block" for index_col in non_constant_cols]
    one_hot_stages = (
        [OneHotEncoder(inputCols=non_constant_cols, outputCols=one_hot_cols)]
        if non_constant_cols
        else []
    )
    # Vectors cannot be empty. If all features are constant, a multinomial model on a single 0 yields just the priors.
    assembler = VectorAssembler(
        inputCols=one_hot_cols or index_cols[:1], outputCol="features"
    )
    classifier = NaiveBayes(modelType="bernoulli" if one_hot_cols else "multinomial")
    encoder = Pipeline(stages=[indexer, *one_hot_stages, assembler]).fit(training_table)
    return encoder, classifier.fit(encoder.transform(training_table))


def train(training_table: DataFrame, folder: Folder) -> None:
    """Fit on one table and atomically save the ``encoder`` and ``model`` to a new folder."""
    encoder, model = fit(training_table)

    def save(path: str) -> None:
        encoder.save(f"{path}/encoder")
        model.save(f"{path}/model")

    folder.write_once(save)


def archive(training_df: DataFrame, root: Folder, latest_only: bool = False) -> None:
    """Train on every table with both labels, or only each campaign's latest, saving to ``cid=/run_day=`` folders.

    Fails before fitting anything if any of the models is already archived.
    """
    tables_df = training_df.groupBy(*TRAINING_TABLE_KEYS).agg(
        (F.min("label") < F.max("label")).alias("trainable")
    )
    model_keys = sorted(
        map(
            tuple,
            collect_bounded(tables_df.filter("trainable").select(*TRAINING_TABLE_KEYS)),
        )
    )
    model_keys = list(dict(model_keys).items()) if latest_only else model_keys
    folders = [
        root
        / format_partition_name("cid", cid)
        / format_partition_name("run_day", str(day))
        for cid, day in model_keys
    ]
    for folder in folders:
        folder.require_absent()
    table_dfs = (
        training_df.filter((col("cid") == cid) & (col("run_day") == day))
        for cid, day in model_keys
    )
    run_concurrently(
        root.create().spark,
        [partial(train, df, folder) for df, folder in zip(table_dfs, folders)],
    )


def list_archived_models(
    root: Folder, latest_only: bool = False
) -> dict[tuple[str, date], Folder]:
    """Return archived model folders keyed by (cid, run_day), optionally only the latest for each campaign."""
    if not root.exists():
        raise InputNotReadyError(f"{root.path} holds no models")
    folders = {
        (
            partition_value(folder.parent.name),
            date.fromisoformat(partition_value(folder.name)),
        ): folder
        for folder in root.glob("cid=*/run_day=*")
    }
    return (
        {model_key: folders[model_key] for model_key in dict(sorted(folders)).items()}
        if latest_only
        else folders
    )


def load(folder: Folder) -> PipelineModel:
    """Load a folder's saved ``encoder`` and ``model`` as a single ``PipelineModel``."""
    return PipelineModel(
        [
            PipelineModel.load((folder / "encoder").path),
            NaiveBayesModel.load((folder / "model").path),
        ]
    )


def score_profiles(
    users_df: DataFrame, folders: Mapping[tuple[str, date], Folder]
) -> DataFrame:
    """Add cid, run_day and p0 to the distinct profiles of materialized users, per archived model that scores them."""
    profiles_df = materialize_lookup(users_df.select(*MODEL_FEATURES).distinct())

    def score_with_model(cid: str, run_day: date) -> DataFrame:
        output_cols = {
            "cid": lit(cid),
            "run_day": lit(run_day),
            "p0": vector_to_array(col("probability"))[0],
        }
        return (
            load(folders[cid, run_day])
            .transform(profiles_df)
            .withColumns(output_cols)
            .select(*MODEL_FEATURES, *output_cols)
        )

    score_dfs = run_concurrently(
        users_df.sparkSession,
        [partial(score_with_model, *model_key) for model_key in folders],
    )
    empty_df = profiles_df.limit(0).withColumns(
        {"cid": lit(""), "run_day": current_date(), "p0": lit(0.0)}
    )
    return materialize_lookup(reduce(DataFrame.unionByName, score_dfs, empty_df))


def score(users_df: DataFrame, root: Folder) -> DataFrame:
    """Score a materialized users table with each campaign's latest archived model, adding cid, run_day and p0."""
    return users_df.join(
        score_profiles(users_df, list_archived_models(root, latest_only=True)),
        list(MODEL_FEATURES),
    )
