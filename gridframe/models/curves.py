"""Daily curves of 24 hourly values, and k-means helpers for clustering them."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.arrays import to_matrix
from gridframe.functions.clock import FEATURE_ZONE, hour_of_day, local_day
from gridframe.schemas import SERIES_KEYS

HOURS_PER_DAY = 24

# Caps each distance matrix at 32 MB.
_MAX_DISTANCES_PER_BATCH = 1 << 22


def complete_day_curves(hourly: DataFrame, value_col: str) -> DataFrame:
    """Build a `curve` per series and UTC-5 `day` where `value_col` is finite for all 24 hours."""
    by_hour = ", ".join(
        f"max(if(hour = {hour}, {value_col}, NULL))" for hour in range(HOURS_PER_DAY)
    )
    # Repartition first: a partial aggregate would pad each value to a full day before the shuffle.
    return (
        hourly.filter(f"abs({value_col}) < double('infinity')")
        .withColumns(
            {"day": local_day("date", FEATURE_ZONE), "hour": hour_of_day("date")}
        )
        .repartition(*SERIES_KEYS, "day")
        .groupBy(*SERIES_KEYS, "day")
        .agg(F.expr(f"array({by_hour}) AS curve"), F.expr("count(*) AS n_hours"))
        .filter(f"n_hours = {HOURS_PER_DAY}")
        .drop("n_hours")
    )


def sample_curves(daily_curves: DataFrame, size: int) -> np.ndarray:
    """Sample up to `size` curves deterministically by hash, after rounding and deduplicating."""
    rounded = daily_curves.selectExpr(
        "transform(curve, value -> rint(value * 1e9) / 1e9) AS curve"
    )
    sampled = rounded.distinct().orderBy(F.xxhash64("curve")).limit(size)
    return to_matrix(sampled.toArrow()["curve"].combine_chunks(), HOURS_PER_DAY)


def squared_distances(curves: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances by matrix product, which is fast but loses precision."""
    sq_distances = curves @ (-2 * others.T)
    sq_distances += (curves * curves).sum(axis=1)[:, None]
    sq_distances += (others * others).sum(axis=1)
    return np.maximum(sq_distances, 0, out=sq_distances)


def batch_slices(n_curves: int, n_others: int) -> list[slice]:
    """Split curves into batches whose distances to `n_others` curves fit in memory."""
    batch_size = max(_MAX_DISTANCES_PER_BATCH // max(n_others, 1), 1)
    return [
        slice(start, start + batch_size) for start in range(0, n_curves, batch_size)
    ]


def nearest_centroid(curves: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each curve's nearest centroid."""
    labels = np.empty(len(curves), dtype=np.int32)
    for batch in batch_slices(len(curves), len(centroids)):
        labels[batch] = squared_distances(curves[batch], centroids).argmin(axis=1)
    return labels


def refine_centroids(
    sample: np.ndarray, centroids: np.ndarray, n_iterations: int
) -> np.ndarray:
    """Run k-means iterations on the sample. Empty clusters keep their previous centroid."""
    for _ in range(n_iterations):
        labels = nearest_centroid(sample, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, sample)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
