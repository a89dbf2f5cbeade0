"""Activity segmentation with k-means, as an alternative to the manually defined buckets.

Users with identical counts are aggregated into one weighted point, so each iteration processes far fewer rows.
"""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, avg, col, count, log

from kinreach.operators.bounded import collect_bounded
from kinreach.storage.scratch import materialize

COUNT_COLUMNS = ("hourcount", "sitecount", "bidcount")
NUM_SEGMENTS = 8

# Spark seeds k-means per partition, so results are only reproducible with a fixed partitioning.
POINT_PARTITIONS = 8
CENTROID_DECIMALS = 9

Centroid = Sequence[float]


def with_segments(
    users_df: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add ``segment`` to a materialized users table by clustering on the three log-transformed counts.

    No segment is left empty unless there are fewer distinct points than segments.
    """
    points_df = materialize(
        users_df.groupBy(*COUNT_COLUMNS).agg(count("*").alias("users"))
    )
    first_points = [
        row[0]
        for row in points_df.orderBy(*COUNT_COLUMNS)
        .select(_log_count_vector())
        .take(num_segments + 1)
    ]
    if len(first_points) <= num_segments:
        return users_df.withColumn("segment", _nearest_centroid_index(first_points))
    sorted_df = points_df.repartition(
        POINT_PARTITIONS, *COUNT_COLUMNS
    ).sortWithinPartitions(*COUNT_COLUMNS)
    estimator = KMeans(
        k=num_segments, weightCol="users", seed=seed, maxIter=200, tol=0.005
    )
    model = estimator.fit(
        sorted_df.withColumn("features", array_to_vector(_log_count_vector()))
    )
    centroids = [
        centroid.round(CENTROID_DECIMALS).tolist()
        for centroid in model.clusterCenters()
    ]
    return users_df.withColumn(
        "segment",
        _nearest_centroid_index(
            _reseed_empty_clusters(points_df, centroids, num_segments)
        ),
    )


def segment_means(segmented_df: DataFrame) -> DataFrame:
    """Compute the user count and the mean of each log-transformed count per segment."""
    mean_aggs = [avg(log(name)).alias(f"log_{name}") for name in COUNT_COLUMNS]
    return segmented_df.groupBy("segment").agg(count("*").alias("users"), *mean_aggs)


def with_nearest_segment(users_df: DataFrame, means_df: DataFrame) -> DataFrame:
    """Add ``segment`` using saved ``segment_means`` as the centroids, without refitting."""
    centroids = [
        [row[f"log_{name}"] for name in COUNT_COLUMNS]
        for row in sorted(collect_bounded(means_df))
    ]
    return users_df.withColumn("segment", _nearest_centroid_index(centroids))


def _reseed_empty_clusters(
    points_df: DataFrame, centroids: list[Centroid], num_segments: int
) -> list[Centroid]:
    """Reseed each empty cluster with the highest-cost point and return the centroids sorted by activity."""
    while True:
        centroids = sorted(centroids, key=sum)
        centroids = [
            centroids[row[0]]
            for row in sorted(
                points_df.select(_nearest_centroid_index(centroids))
                .distinct()
                .take(num_segments)
            )
        ]
        if len(centroids) == num_segments:
            return centroids
        cost = col("users") * array_min(_squared_distances(centroids))
        centroids.append(
            points_df.orderBy(cost.desc(), *COUNT_COLUMNS)
            .select(_log_count_vector())
            .first()[0]
        )


def _log_count_vector() -> Column:
    return array(*(log(name) for name in COUNT_COLUMNS))


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    def squared_distance(centroid: Centroid) -> Column:
        diffs = [
            log(name) - coordinate for name, coordinate in zip(COUNT_COLUMNS, centroid)
        ]
        return sum(diff * diff for diff in diffs)

    return array(*map(squared_distance, centroids)).cast("array<double>")


def _nearest_centroid_index(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
