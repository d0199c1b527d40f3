"""K-means clustering of daily load shapes across all series."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gridframe.arrays import to_matrix
from gridframe.models.curves import (
    HOURS_PER_DAY,
    sample_curves,
    refine_centroids,
    squared_distances,
    complete_day_curves,
)
from gridframe.schemas import SERIES_KEYS
from gridframe.session import materialize
from gridframe.sources.table import save

_SAMPLE_SIZE = 2000
_RESTARTS = 8
_SAMPLE_ITERATIONS = 20
_MAX_ITERATIONS = 300
# K-means has converged once at most this fraction of the shapes would change cluster.
_CONVERGENCE_THRESHOLD = 0.01
_MEAN_CURVE = f"array({', '.join(f'avg(curve[{hour}])' for hour in range(HOURS_PER_DAY))}) AS mean_curve"


def cluster_shapes(history: DataFrame, k: int, clusters_path: str) -> DataFrame:
    """Assign each complete day with positive mean load a `cluster` and `distance` to its mean.

    A day's shape is its load curve normalized by the daily mean, so zones of different sizes are
    comparable. There are `k` clusters, or one per distinct shape if that is fewer. Their mean
    curves and sizes are written to `clusters_path`.

    A small sample is used only to initialize the centroids. Each later iteration scans all shapes
    and collects at most `k` rows to the driver.
    """
    shapes = materialize(
        complete_day_curves(history, "coast")
        .selectExpr(
            "*",
            f"aggregate(curve, 0D, (sum, load) -> sum + load) / {HOURS_PER_DAY} AS mean_coast",
        )
        .filter("mean_coast > 0")
        .withColumn("curve", F.expr("transform(curve, load -> load / mean_coast)"))
    )
    sample = sample_curves(shapes, max(_SAMPLE_SIZE, k))
    if len(sample):
        centroids, means = _run_kmeans(
            shapes, _init_centroids(sample, min(k, len(sample)))
        )
    else:
        centroids = means = np.zeros((1, HOURS_PER_DAY))

    clustered = shapes.withColumn("match", _assign_cluster(centroids, means)).select(
        "*", "match.*"
    )
    cluster_size = F.expr("count(*) AS n_shapes")
    save(
        clustered.groupBy("cluster").agg(cluster_size, F.expr(_MEAN_CURVE)),
        clusters_path,
    )
    return clustered.selectExpr(
        *SERIES_KEYS, "day AS shape_day", "mean_coast", "cluster", "distance"
    )


def _init_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Run k-means++ several times on the sample and return the lowest-inertia centroids."""
    rng = np.random.default_rng(0)

    def fit_candidate() -> np.ndarray:
        centroids = sample[[rng.integers(len(sample))]]
        while len(centroids) < k:
            weights = _exact_distances(sample, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, sample[rng.choice(len(sample), p=weights / weights.sum())]]
            )
        return refine_centroids(sample, centroids, _SAMPLE_ITERATIONS)

    candidates = [fit_candidate() for _ in range(_RESTARTS)]
    return min(
        candidates,
        key=lambda centroids: squared_distances(sample, centroids).min(axis=1).sum(),
    )


def _run_kmeans(
    shapes: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means to convergence and return the centroids and the means of their clusters."""
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        clusters = _kmeans_step(
            shapes, centroids, centroids if prev_centroids is None else prev_centroids
        )
        reassigned_fraction = sum(row.n_moved for row in clusters) / sum(
            row.n_shapes for row in clusters
        )
        if prev_centroids is not None and reassigned_fraction <= _CONVERGENCE_THRESHOLD:
            return prev_centroids, centroids
        means = [row.mean_curve for row in clusters]
        # Reseed empty clusters with the shape farthest from its assigned centroid.
        reseeded = [max(row.farthest for row in clusters).curve] * (
            len(centroids) - len(means)
        )
        prev_centroids = None if reseeded else centroids
        centroids = np.array(means + reseeded)
    raise RuntimeError(f"the load shapes did not settle in {_MAX_ITERATIONS} passes")


def _kmeans_step(
    shapes: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> list[Row]:
    """Collect cluster statistics for `centroids`, counting reassignments since `prev_centroids`."""
    assignments = {
        "now": _assign_cluster(centroids, centroids),
        "before": _assign_cluster(prev_centroids, prev_centroids),
    }
    clusters = (
        shapes.withColumns(assignments)
        .groupBy("now.cluster")
        .agg(
            F.expr("count(*) AS n_shapes"),
            F.expr("count_if(now.cluster != before.cluster) AS n_moved"),
            F.expr("max(struct(now.distance, curve)) AS farthest"),
            F.expr(_MEAN_CURVE),
        )
    )
    return sorted(clusters.collect())


def _assign_cluster(centroids: np.ndarray, means: np.ndarray) -> Column:
    """Return the `cluster` whose centroid is nearest to `curve`, and the `distance` to its mean."""

    @F.arrow_udf("cluster int, distance double")
    def nearest_cluster_udf(column: pa.Array) -> pa.Array:
        curves = to_matrix(column, HOURS_PER_DAY)
        cluster = _exact_distances(curves, centroids).argmin(axis=1).astype(np.int32)
        distance = np.linalg.norm(curves - means[cluster], axis=1)
        return pa.StructArray.from_arrays([cluster, distance], ["cluster", "distance"])

    return nearest_cluster_udf("curve")


def _exact_distances(curves: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute exact Euclidean distances, which distinguish even near-identical shapes."""
    return np.column_stack(
        [np.linalg.norm(curves - centroid, axis=1) for centroid in centroids]
    )
