"""Nearest-neighbour search for earlier days whose temperature curve matches a forecast day's.

History days are clustered into Voronoi *cells* by nearest centroid, and each forecast day probes
only some of the cells. Most pairs of days are never compared, and comparisons are not materialized
as rows: tasks compute distances in NumPy and emit only each day's top matches.

`likely_similar_days` is approximate: it probes the nearest few of many small cells, and scales
roughly linearly with the data. `similar_days` is exact, but its cost grows much faster.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gridframe.arrays import to_matrix
from gridframe.models.curves import (
    HOURS_PER_DAY,
    nearest_centroid,
    sample_curves,
    refine_centroids,
    batch_slices,
    squared_distances,
    complete_day_curves,
)
from gridframe.operators.dedupe import top_n_per_group
from gridframe.session import run_concurrently, materialize

# Caps the size of the centroids (1.5 MB) and the cell size tables, all of which are broadcast.
MAX_CELLS = 8192
# A cell with more history or forecast days than this is split across several tasks.
DAYS_PER_TILE = 16384
# Distances are rounded so that equal ones tie regardless of floating-point summation order.
DISTANCE_DECIMALS = 11

_MIN_DAYS_PER_CELL = 64
_DAYS_PER_SMALL_CELL = 16
_RECALL_SAMPLE_DAYS = 128
_SAMPLES_PER_CELL = 12
_KMEANS_ITERATIONS = 5
# Tolerance for rounding error in `squared_distances`, relative to a curve's squared norm.
_ROUNDING_TOLERANCE = 1e-12

_FORECAST_DAY_KEY = ["series_id", "forecast_day"]
_MATCH_ORDER = ["distance", "match_series_id", "match_day"]
_MATCH_SCHEMA = (
    "series_id bigint, forecast_day date, match_series_id bigint, match_day date, distance double,"
    " cell int"
)


def likely_similar_days(
    forecast: DataFrame,
    history: DataFrame,
    k: int,
    measure: str = "temp",
    recall: float = 0.97,
) -> DataFrame:
    """Find the approximate `k` nearest earlier history days for each complete forecast day.

    The number of cells needed for the target `recall` depends on the data, and is estimated from
    the exact neighbours of 128 sampled forecast days. Only cells containing an earlier day are
    probed, and at least `k` of them, so every day gets `k` matches or as many as exist.
    """
    candidates, queries = _build_daily_curves(forecast, history, k, measure)
    centroids_bc = _fit_centroids(
        candidates, candidates.count() // _DAYS_PER_SMALL_CELL
    )
    candidates, cells = _build_cell_index(candidates, centroids_bc)
    first_days = np.full(len(centroids_bc.value), np.datetime64("NaT", "D"))
    for row in cells.collect():
        first_days[row.cell] = row.first_day

    def cell_distances(curves: pa.Array, days: pa.Array) -> np.ndarray:
        has_earlier = first_days < days.to_numpy(zero_copy_only=False)[:, None]
        sq_dists = squared_distances(
            to_matrix(curves, HOURS_PER_DAY), centroids_bc.value
        )
        return np.where(has_earlier, sq_dists, np.inf)

    n_probes = min(
        max(_estimate_n_probes(recall, queries, candidates, k, cell_distances), k),
        len(first_days),
    )

    @F.arrow_udf("array<int>")
    def find_nearest_cells(curves: pa.Array, days: pa.Array) -> pa.Array:
        cell_lists = []
        for batch in batch_slices(len(curves), len(first_days)):
            sq_dists = cell_distances(curves[batch], days[batch])
            threshold = np.partition(sq_dists, n_probes - 1, axis=1)[
                :, n_probes - 1, None
            ]
            cell_lists.append(
                _mask_to_cell_lists((sq_dists <= threshold) & np.isfinite(sq_dists))
            )
        return pa.chunked_array(cell_lists, pa.list_(pa.int32())).combine_chunks()

    query_cells = materialize(
        queries.withColumn("cells", find_nearest_cells("curve", "forecast_day"))
    )
    probes = query_cells.withColumn("cell", F.explode("cells")).drop("cells")
    return _top_k_matches(_search_cells(probes, candidates, cells, k), k)


def similar_days(
    forecast: DataFrame,
    history: DataFrame,
    k: int,
    measure: str = "temp",
    reach: float = 1.0,
) -> DataFrame:
    """Find the `k` nearest earlier history days, across all series, for each complete forecast day.

    Searching a day's own cell first gives an upper bound on the distance to its true neighbours.
    The other cells that intersect this radius are searched next. A `reach` below 1 scales the
    radius down; each match is then at most `1 / reach` times as far as the true neighbour.
    """
    candidates, queries = _build_daily_curves(forecast, history, k, measure)
    n_days = candidates.count()
    centroids_bc = _fit_centroids(
        candidates, min(2 * math.isqrt(n_days), n_days // _MIN_DAYS_PER_CELL)
    )
    candidates, cells = _build_cell_index(candidates, centroids_bc)
    queries = _with_nearest_cell(queries, centroids_bc)
    initial_matches = materialize(
        top_n_per_group(
            _search_cells(queries, candidates, cells, k),
            _FORECAST_DAY_KEY,
            _MATCH_ORDER,
            k,
        )
    )
    radii = initial_matches.filter(F.col("position") == k).select(
        *_FORECAST_DAY_KEY, "distance"
    )
    radius = F.coalesce(F.col("distance") * reach, F.lit(math.inf))
    query_cells = materialize(
        queries.join(radii, _FORECAST_DAY_KEY, "left").select(
            *_FORECAST_DAY_KEY,
            "curve",
            _cells_within_radius(centroids_bc)("curve", "cell", radius).alias("cells"),
        )
    )
    probes = query_cells.withColumn("cell", F.explode("cells")).drop("cells")
    return _top_k_matches(
        initial_matches.drop("position").unionByName(
            _search_cells(probes, candidates, cells, k)
        ),
        k,
    )


def _build_daily_curves(
    forecast: DataFrame, history: DataFrame, k: int, measure: str
) -> list[DataFrame]:
    """Materialize the daily curves of the candidate history days and of the forecast days."""
    # Among series with an identical curve on the same day, only the first `k` can be a match.
    candidates = top_n_per_group(
        complete_day_curves(history, measure), ["curve", "day"], ["series_id"], k
    )
    return run_concurrently(
        history.sparkSession,
        lambda: materialize(candidates.drop("position")),
        lambda: materialize(
            complete_day_curves(forecast, measure).withColumnRenamed(
                "day", "forecast_day"
            )
        ),
    )


def _fit_centroids(candidates: DataFrame, n_requested: int) -> Broadcast:
    """Fit k-means on a sample and broadcast up to `min(n_requested, MAX_CELLS)` centroids."""
    centroids = np.zeros((1, HOURS_PER_DAY))
    n_cells = min(n_requested, MAX_CELLS)
    if n_cells > 1:
        sample = sample_curves(candidates, n_cells * _SAMPLES_PER_CELL)
        centroids = np.unique(
            refine_centroids(sample, sample[:n_cells], _KMEANS_ITERATIONS), axis=0
        )
    return candidates.sparkSession.sparkContext.broadcast(centroids)


def _with_nearest_cell(days: DataFrame, centroids_bc: Broadcast) -> DataFrame:
    @F.arrow_udf("int")
    def assign_cell(curves: pa.Array) -> pa.Array:
        return pa.array(
            nearest_centroid(to_matrix(curves, HOURS_PER_DAY), centroids_bc.value)
        )

    return materialize(days.withColumn("cell", assign_cell("curve")))


def _build_cell_index(
    candidates: DataFrame, centroids_bc: Broadcast
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates with their `cell`, and each cell's `n_shards` and `first_day`."""
    candidates = _with_nearest_cell(candidates, centroids_bc)
    cells = candidates.groupBy("cell").agg(
        _n_splits().alias("n_shards"), F.min("day").alias("first_day")
    )
    return candidates, materialize(cells)


def _estimate_n_probes(
    recall: float,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    cell_distances: Callable,
) -> int:
    """Estimate how many nearest cells to probe to reach `recall`, using a sample of queries."""
    sample = (
        queries.orderBy(F.xxhash64(*_FORECAST_DAY_KEY))
        .limit(_RECALL_SAMPLE_DAYS)
        .toArrow()
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_in_tile(sample, pa.table(batch), k).to_batches()

    matches = candidates.mapInArrow(brute_force_search, _MATCH_SCHEMA)
    ground_truth = top_n_per_group(
        matches, _FORECAST_DAY_KEY, _MATCH_ORDER, k
    ).collect()
    if not ground_truth:
        return 1
    sample_keys = zip(*(sample[name].to_pylist() for name in _FORECAST_DAY_KEY))
    key_to_idx = {key: i for i, key in enumerate(sample_keys)}
    sq_dists = cell_distances(
        *(sample[name].combine_chunks() for name in ("curve", "forecast_day"))
    )
    ranks = sq_dists.argsort(axis=1).argsort(axis=1)
    probes_needed = [
        ranks[key_to_idx[row.series_id, row.forecast_day], row.cell] + 1
        for row in ground_truth
    ]
    return int(np.quantile(probes_needed, recall, method="higher"))


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_group(matches, _FORECAST_DAY_KEY, _MATCH_ORDER, k)
    return top_k.select(
        *_FORECAST_DAY_KEY, "position", "match_series_id", "match_day", "distance"
    )


def _mask_to_cell_lists(mask: np.ndarray) -> pa.ListArray:
    """Convert a boolean (days, cells) mask to a list of cell indices per day."""
    offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, mask.nonzero()[1].astype(np.int32))


def _cells_within_radius(centroids_bc: Broadcast) -> Callable:
    """Build a UDF that maps a `curve`, its `cell` and a radius to the other cells in that radius.

    The distance to another cell is bounded below by the distance to the hyperplane halfway between
    that cell's centroid and the centroid of the curve's own cell.
    """

    @F.arrow_udf("array<int>")
    def find_cells(curve_col: pa.Array, cells: pa.Array, radii: pa.Array) -> pa.Array:
        curves = to_matrix(curve_col, HOURS_PER_DAY)
        centroids = centroids_bc.value
        own_cell = cells.to_numpy()[:, None]
        radius = radii.to_numpy()[:, None]
        cell_lists = []
        for batch in batch_slices(len(curves), len(centroids)):
            tolerance = _rounding_error_bound(curves[batch], centroids)
            sq_dists = squared_distances(curves[batch], centroids)
            sq_dist_diffs = sq_dists - np.take_along_axis(
                sq_dists, own_cell[batch], axis=1
            )
            centroid_dists = np.sqrt(
                squared_distances(centroids[own_cell[batch, 0]], centroids) + tolerance
            )
            is_within = sq_dist_diffs <= 2 * centroid_dists * radius[batch] + tolerance
            np.put_along_axis(is_within, own_cell[batch], False, axis=1)
            cell_lists.append(_mask_to_cell_lists(is_within))
        return pa.chunked_array(cell_lists, pa.list_(pa.int32())).combine_chunks()

    return find_cells


def _search_cells(
    probes: DataFrame, candidates: DataFrame, cells: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` matches per tile for each forecast day and `cell` in `probes`.

    Large cells are salted on both sides: candidates by `shard` and probes by `lane`. A tile is one
    (lane, shard) pair, and a task holds only one tile in memory at a time.
    """

    def group_by_tile(
        days: DataFrame, day_col: str, salt_col: str, replica_col: str
    ) -> GroupedData:
        return (
            days.join(F.broadcast(split_counts), "cell")
            .withColumn(
                salt_col, F.expr(f"pmod(hash(series_id, {day_col}), n_{salt_col}s)")
            )
            .withColumn(
                replica_col, F.expr(f"explode(sequence(0, n_{replica_col}s - 1))")
            )
            .groupBy("cell", "lane", "shard")
        )

    eligible_probes = probes.join(F.broadcast(cells), "cell").filter(
        "forecast_day > first_day"
    )
    split_counts = materialize(
        eligible_probes.groupBy("cell", "n_shards").agg(_n_splits().alias("n_lanes"))
    )
    probe_tiles = group_by_tile(
        eligible_probes.drop("n_shards"), "forecast_day", "lane", "shard"
    )
    tiles = probe_tiles.cogroup(group_by_tile(candidates, "day", "shard", "lane"))
    return tiles.applyInArrow(
        lambda left, right: _top_k_in_tile(left, right, k), _MATCH_SCHEMA
    )


def _n_splits() -> Column:
    return F.expr(f"int(ceil(count(*) / {DAYS_PER_TILE}))")


def _top_k_in_tile(probes: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find each probe's `k` nearest earlier days: shortlist by matrix product, then re-rank."""
    candidates = candidates.sort_by([("series_id", "ascending"), ("day", "ascending")])
    curves, candidate_curves = (
        to_matrix(table["curve"].combine_chunks(), HOURS_PER_DAY)
        for table in (probes, candidates)
    )
    days = probes["forecast_day"].to_numpy()
    candidate_days = candidates["day"].to_numpy()
    results = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]
    for batch in (
        batch_slices(len(curves), len(candidate_curves))
        if len(candidate_curves)
        else ()
    ):
        is_earlier = candidate_days < days[batch, None]
        sq_dists = np.where(
            is_earlier, squared_distances(curves[batch], candidate_curves), np.inf
        )
        kth = min(k, len(candidate_curves)) - 1
        threshold = np.partition(sq_dists, kth, axis=1)[
            :, kth, None
        ] + _rounding_error_bound(curves[batch], candidate_curves)
        probe_idx, match_idx = np.nonzero(is_earlier & (sq_dists <= threshold))
        probe_idx += batch.start
        sq_diffs = (
            (curves[probe_idx, hour] - candidate_curves[match_idx, hour]) ** 2
            for hour in range(HOURS_PER_DAY)
        )
        distance = np.sqrt(sum(sq_diffs)).round(DISTANCE_DECIMALS)
        order = np.lexsort((match_idx, distance, probe_idx))
        top_k = order[
            np.arange(len(probe_idx)) - np.searchsorted(probe_idx, probe_idx) < k
        ]
        results.append((probe_idx[top_k], match_idx[top_k], distance[top_k]))
    probe_idx, match_idx, distance = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "series_id": probes["series_id"].take(probe_idx),
            "forecast_day": probes["forecast_day"].take(probe_idx),
            "match_series_id": candidates["series_id"].take(match_idx),
            "match_day": candidates["day"].take(match_idx),
            "distance": distance,
            "cell": candidates["cell"].take(match_idx),
        }
    )


def _rounding_error_bound(curves: np.ndarray, others: np.ndarray) -> np.ndarray:
    max_sq_norm = (others * others).sum(axis=1).max()
    return _ROUNDING_TOLERANCE * (
        1 + max_sq_norm + (curves * curves).sum(axis=1, keepdims=True)
    )
