"""A random forest trained with Spark ML and evaluated as a SQL expression, so that it can score array elements."""

from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    get,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from kinreach.llm.frames import nested_literal
from kinreach.operators.bounded import collect_bounded
from kinreach.storage.scratch import new_scratch_folder

_NODE_TYPE = (
    "struct<feature: int, threshold: double, left: int, right: int, share: double>"
)


class Forest(NamedTuple):
    """Trees as node lists, root first. A leaf has a negative ``left``; ``share`` is its fraction of positive rows."""

    trees: list[list[dict]]

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array, averaged over all trees.

        ``features`` is evaluated at every node, so it should be a plain column or a lambda argument.
        """
        levels = array_repeat(lit(0), max(map(_tree_depth, self.trees)))

        def add_tree_score(acc: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_leaf = node["left"] < 0
                goes_left = features[node["feature"]] <= node["threshold"]
                return (
                    when(is_leaf, node)
                    .when(goes_left, tree[node["left"]])
                    .otherwise(tree[node["right"]])
                )

            return acc + aggregate(levels, tree[0], descend)["share"]

        return aggregate(
            nested_literal(self.trees, f"array<array<{_NODE_TYPE}>>"),
            lit(0.0),
            add_tree_score,
        ) / len(self.trees)


def fit_forest(
    train_df: DataFrame, num_trees: int, max_depth: int, path: str | None = None
) -> Forest:
    """Train on the ``features`` array and boolean ``label``, saving the model to a new ``path`` or a scratch folder."""
    spark = train_df.sparkSession
    path = path or new_scratch_folder(spark, "forest").path
    vectors_df = train_df.select(
        array_to_vector(col("features")).alias("features"), col("label").cast("double")
    )
    RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=0
    ).fit(vectors_df).save(path)
    return load_forest(spark, path)


def load_forest(spark: SparkSession, path: str) -> Forest:
    """Load a binary random forest classifier saved in Spark ML format."""
    class_counts = col("nodeData.impurityStats")
    nodes_df = spark.read.parquet(f"{path}/data").select(
        "treeID",
        "nodeData.id",
        struct(
            col("nodeData.split.featureIndex").alias("feature"),
            get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
            col("nodeData.leftChild").alias("left"),
            col("nodeData.rightChild").alias("right"),
            zeroifnull(
                try_divide(class_counts[1], class_counts[0] + class_counts[1])
            ).alias("share"),
        ),
    )
    nodes_by_tree: dict[int, list[dict]] = {}
    for tree_id, _, node in sorted(collect_bounded(nodes_df)):
        nodes_by_tree.setdefault(tree_id, []).append(node.asDict())
    return Forest(list(nodes_by_tree.values()))


def _tree_depth(tree: list[dict], index: int = 0) -> int:
    node = tree[index]
    return (
        0
        if node["left"] < 0
        else 1 + max(_tree_depth(tree, node["left"]), _tree_depth(tree, node["right"]))
    )
