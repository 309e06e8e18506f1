"""K-means clustering for low-dimensional data, with results independent of partitioning."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Initial centroids are chosen on a grid of up to _GRID_CELLS cells, which spans _GRID_BOUND
# standard deviations on either side of the mean.
_GRID_CELLS = 32_768
_GRID_BOUND = 4.0
_RESTARTS = 16


def standardise_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale each feature to mean 0 and variance 1. Constant features become 0."""
    stats = df.agg(
        *[F.struct(F.avg(f), F.stddev_pop(f), F.min(f) < F.max(f)) for f in features]
    ).first()
    return df.withColumns(
        {
            feature: (
                (F.col(feature) - mean) / stddev if varies and stddev else F.lit(0.0)
            )
            for feature, (mean, stddev, varies) in zip(features, stats)
        }
    )


def assign_clusters(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    output_column: str,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add each point's cluster index as ``output_column``. The features should be standardised.

    Lloyd's algorithm runs as one aggregation per iteration, until the fraction of points reassigned
    to another cluster is at most ``tolerance``. It is initialised from the best of many restarts on
    a fixed-size grid summary, so it converges quickly and avoids poor local optima. MLlib would
    rescan the data for every restart, and its initialisation depends on partitioning.
    """
    cells, weights = _summarise_grid(df, features)
    if not len(cells):
        return df.withColumn(output_column, F.lit(0))
    centroids = _initialise_centroids(cells, weights, k)
    prev_centroids = None
    while True:
        nearest = _nearest_centroid_index(features, centroids)
        is_reassigned = (
            F.lit(True)
            if prev_centroids is None
            else nearest != _nearest_centroid_index(features, prev_centroids)
        )
        clusters = sorted(
            df.groupBy(nearest)
            .agg(
                F.count("*").alias("size"),
                F.count_if(is_reassigned).alias("moved"),
                _centroid(features),
            )
            .collect()
        )
        means = np.array([cluster.mean for cluster in clusters])
        if len(means) < k and (outlier := _find_farthest_point(df, features, means)):
            prev_centroids = None
            centroids = np.vstack([means, outlier])
        elif sum(c.moved for c in clusters) > tolerance * sum(c.size for c in clusters):
            prev_centroids, centroids = centroids, means
        else:
            return df.withColumn(
                output_column, _nearest_centroid_index(features, prev_centroids)
            )


def _centroid(features: Sequence[str]) -> Column:
    # Round to nine decimals to remove floating-point differences from partition summation order.
    return F.array(*[F.round(F.avg(feature), 9) for feature in features]).alias("mean")


def _squared_distances(features: Sequence[str], centroids: np.ndarray) -> Column:
    """Return an array of squared Euclidean distances to the centroids."""
    return F.array(
        *[
            sum((F.col(f) - float(x)) ** 2 for f, x in zip(features, centroid))
            for centroid in centroids
        ]
    )


def _nearest_centroid_index(features: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _find_farthest_point(
    df: DataFrame, features: Sequence[str], centroids: np.ndarray
) -> list[float] | None:
    """Return the point farthest from its nearest centroid, or None if all lie on a centroid."""
    distance = F.array_min(_squared_distances(features, centroids))
    max_distance, *point = df.agg(F.max(F.struct(distance, *features))).first()[0]
    return point if max_distance > 1e-16 else None


def _summarise_grid(
    df: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and point count of each non-empty grid cell. Outliers go in outer cells."""
    num_buckets = int(_GRID_CELLS ** (1 / len(features)) + 1e-9) - 2
    bucket_args = (F.lit(-_GRID_BOUND), F.lit(_GRID_BOUND), F.lit(num_buckets))
    cell_keys = [F.width_bucket(feature, *bucket_args) for feature in features]
    cells_df = df.groupBy(*cell_keys).agg(
        _centroid(features), F.count("*").alias("size")
    )
    summary = sorted(cells_df.collect())
    return np.array([row.mean for row in summary]), np.array(
        [row.size for row in summary], float
    )


def _initialise_centroids(cells: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-cost centroids from several weighted k-means++ runs on the grid cells."""
    rng = np.random.default_rng(0)

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def compute_cost(centroids: np.ndarray) -> float:
        return weights @ compute_squared_distances(centroids).min(axis=1)

    def run_trial() -> np.ndarray:
        centroids, sampling_weights = cells[:0], weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * compute_squared_distances(centroids).min(
                axis=1
            )
        while True:
            nearest = compute_squared_distances(centroids).argmin(axis=1)
            cluster_weights = [
                weights * (nearest == cluster) for cluster in np.unique(nearest)
            ]
            means = np.array([w @ cells / w.sum() for w in cluster_weights])
            if compute_cost(means) >= compute_cost(centroids):
                return means
            centroids = means

    return min((run_trial() for _ in range(_RESTARTS)), key=compute_cost)
