from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, when

from kinreach.models import challengers, encoding, naive_bayes, segments
from kinreach.operators.features import MODEL_FEATURES
from kinreach.queries import models
from kinreach.sources.archive import Archive
from tests import brute_force
from tests.support import assert_same_rows, make_df, run_sql

FEATURE_COLUMNS_SQL = ", ".join(MODEL_FEATURES)
COUNTS_SCHEMA = "hourcount long, sitecount long, bidcount long"


def test_encoding_and_scores_match_spark_ml(spark, sample_archive):
    df = Archive(spark, sample_archive).training_rows().filter("cid = '4101'")
    train_df = df.filter("run_day = '2024-02-19'")
    feature_cols = list(encoding.VECTOR_FEATURE_ORDER)
    index_cols = [f"{name}_index" for name in feature_cols]
    one_hot_cols = [f"{name}_block" for name in feature_cols]
    stages = [
        StringIndexer(
            inputCols=feature_cols, outputCols=index_cols, handleInvalid="skip"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=one_hot_cols, outputCol="features"),
        NaiveBayes(modelType="bernoulli"),
    ]
    predictions_df = Pipeline(stages=stages).fit(train_df).transform(df)
    expected_df = predictions_df.select(
        "run_day",
        "agsid",
        vector_to_array("features"),
        vector_to_array("probability")[0],
    )

    encoded_df = encoding.with_one_hot_vectors(
        df, encoding.fit(train_df, ["cid"]), ["cid"]
    )
    scored_df = naive_bayes.score(
        encoded_df,
        naive_bayes.build_scorecards(naive_bayes.fit(train_df), ["cid"]),
        ["cid"],
    )
    assert_same_rows(
        scored_df.dropna(subset="p0").select("run_day", "agsid", "features", "p0"),
        expected_df,
    )
    assert 0 < expected_df.count() < df.count()


def test_logistic_weights_minimize_regularized_loss(spark, archive):
    weights = defaultdict(dict)
    for row in models.logistic_model_train(spark, archive).collect():
        weights[row.cid][row.feature, row.value] = row.weight
    campaigns_sql = f"SELECT cid, list([{FEATURE_COLUMNS_SQL}, label]) FROM training_rows GROUP BY cid HAVING min(label) < max(label)"
    for cid, rows in run_sql(archive, campaigns_sql):
        active_terms = [
            {("intercept", 0), *zip(MODEL_FEATURES, map(int, row))} for row in rows
        ]
        terms, actual_weights = sorted(set().union(*active_terms)), weights.pop(cid)
        assert sorted(actual_weights) == terms
        x, y = (
            np.array([[term in row for term in terms] for row in active_terms], float),
            np.array(rows)[:, -1],
        )
        l2_penalty = np.array(
            [0.005 * (feature != "intercept") for feature, _ in terms]
        )

        optimal_weights = np.zeros(len(terms))
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ optimal_weights))
            hessian = x.T @ (x * (p * (1 - p))[:, None]) / len(y) + np.diag(
                2 * l2_penalty
            )
            optimal_weights -= np.linalg.solve(
                hessian, x.T @ (p - y) / len(y) + 2 * l2_penalty * optimal_weights
            )
        actual_loss, min_loss = (
            np.mean(np.logaddexp(0, x @ w) - y * (x @ w)) + l2_penalty @ w**2
            for w in (
                np.array([actual_weights[term] for term in terms]),
                optimal_weights,
            )
        )
        assert actual_loss == pytest.approx(min_loss, abs=1e-5)
    assert not weights


def test_forest_holdout_auc_is_comparable_to_naive_bayes(spark, data_dir):
    archive = str(data_dir / "sf0.1")
    forest_p1 = {
        (row.cid, row.agsid): row.p1
        for row in models.tree_model_scores(spark, archive).collect()
    }
    for cid in ("4101", "4207", "4313"):
        rows = f"SELECT run_day = '2024-02-25', agsid, label, {FEATURE_COLUMNS_SQL} FROM training_rows WHERE cid = '{cid}'"
        rows = run_sql(archive, rows)
        predict_p0 = brute_force.fit_naive_bayes(
            [(row[3:], row[2]) for row in rows if not row[0]]
        )
        test_rows = [row for row in rows if row[0] and predict_p0(row[3:]) is not None]
        baseline_auc = brute_force.auc(
            (-predict_p0(row[3:]), row[2]) for row in test_rows
        )
        assert (
            brute_force.auc((forest_p1[cid, row[1]], row[2]) for row in test_rows)
            >= baseline_auc - 0.015
        )


def test_forests_score_all_test_rows_without_label_leakage(spark, odd_archive, folder):
    test_rows_sql = """
        SELECT cid, agsid, label FROM training_rows
        JOIN (SELECT cid, max(run_day) AS latest FROM training_rows GROUP BY cid) USING (cid)
        QUALIFY run_day = latest AND count(DISTINCT label) FILTER (run_day < latest) OVER (PARTITION BY cid) = 2
    """
    scores_df = models.tree_model_scores(spark, odd_archive)
    assert_same_rows(
        scores_df.filter("p1 BETWEEN 0 AND 1").drop("p1"),
        run_sql(odd_archive, test_rows_sql),
    )

    df = (
        Archive(spark, odd_archive)
        .training_rows()
        .filter("cid = '4101'")
        .repartition(3)
    )
    flipped_label = when(col("run_day") == "2024-02-28", 1 - col("label")).otherwise(
        col("label")
    )
    rescored_df = challengers.fit_and_score_forests(
        df.withColumn("label", flipped_label), folder
    )
    assert_same_rows(
        rescored_df.drop("label"), scores_df.filter("cid = '4101'").drop("label")
    )


def test_segments_are_non_empty_converged_and_deterministic(spark, archive):
    actual_rows = models.user_segments(spark, archive).collect()
    user_rows = run_sql(
        archive, "SELECT log_day, agsid, hourcount, sitecount, bidcount FROM users"
    )
    assert_same_rows([row[:5] for row in actual_rows], user_rows)
    points = np.log([row[2:5] for row in actual_rows])
    assignments = np.array([row.segment for row in actual_rows])
    assert set(assignments) == set(range(8))
    assert len({row[2:] for row in actual_rows}) == len(
        {row[2:5] for row in actual_rows}
    )
    centroids = np.array(
        [points[assignments == segment_id].mean(axis=0) for segment_id in range(8)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances.min(axis=1).sum()
        >= 0.995 * squared_distances[np.arange(len(points)), assignments].sum()
    )
    assert_same_rows(models.user_segments(spark, archive), actual_rows)


@pytest.mark.parametrize("distinct_points", [1, 3, 8, 9])
def test_segment_count_equals_distinct_points_capped_at_k(spark, distinct_points):
    rows = [(1, 1, 1)] * 5000 + [
        (1, 1, extra_bids + 1) for extra_bids in range(distinct_points)
    ]
    segments_df = (
        segments.with_segments(make_df(spark, COUNTS_SCHEMA, rows))
        .select("segment")
        .distinct()
    )
    assert_same_rows(
        segments_df, [(segment_id,) for segment_id in range(min(distinct_points, 8))]
    )


def test_empty_clusters_are_reseeded(spark):
    points_df = make_df(
        spark,
        f"{COUNTS_SCHEMA}, users long",
        [(1, 1, 1, 5), (1, 1, 10, 1), (1, 1, 100, 1)],
    )
    centroids = segments._reseed_empty_clusters(
        points_df, [[0.0, 0.0, 0.0], [50.0, 50.0, 50.0]], 3
    )
    assert np.allclose(centroids, np.log([(1, 1, 1), (1, 1, 10), (1, 1, 100)]))
