"""Hamming-distance similarity join on 64-bit fingerprints, using per-segment popcounts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segment
popcounts. Flipping a bit changes one coordinate by one, so the Manhattan distance between two
points is a lower bound on the Hamming distance between their fingerprints.

Points within Manhattan distance r differ in at most r coordinates. If the coordinates are split
into g groups, such points match on at least g - r groups, so they share a unit cell in one of the
grids spanned by g - r groups. The range join therefore only needs to compare points within a cell,
and has no false negatives.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.llm.tables import crowded_keys

_BITS = 64
# Shuffling and sorting a row costs about as much as this many comparisons inside a task.
_COMPARISONS_PER_ROW = 32


def hamming_links(
    fingerprints: DataFrame, max_bits: int, segment_bits: int = 2, tile_rows: int = 1000
) -> DataFrame:
    """Return `(left, right)` edges that connect fingerprints within Hamming distance `max_bits`.

    Each cell emits a spanning forest rather than all matching pairs, which yields the same
    connected components. Cells several times larger than `tile_rows` are split into tiles, and
    each pair of tiles is compared separately.

    `fingerprints` must have distinct bigints in `fingerprint` and is scanned several times.
    """
    if (
        _BITS % segment_bits
        or not 0 <= max_bits < _BITS // segment_bits
        or segment_bits == _BITS
    ):
        raise ValueError("the segments must divide 64 bits, and outnumber max_bits")
    masks = F.lit(_grid_masks(fingerprints.count(), max_bits, segment_bits))
    cells = (
        fingerprints.select(popcount_point(segment_bits).alias("point"), "fingerprint")
        .withColumn("mask", F.explode(masks))
        .withColumn(
            "cell", F.xxhash64("mask", F.col("point").bitwiseAND(F.col("mask")))
        )
    )
    return (
        _split_skewed_cells(cells, tile_rows)
        .repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
        .mapInArrow(partial(_link_cells, max_bits=max_bits), "left long, right long")
    )


def popcount_point(segment_bits: int) -> Column:
    """Replace each segment of `fingerprint` with its unary-encoded popcount.

    With this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    coordinates = []
    for offset in range(0, _BITS, segment_bits):
        count = (
            f"bit_count(shiftright(fingerprint, {offset}) & {(1 << segment_bits) - 1}L)"
        )
        coordinates.append(f"shiftleft(shiftleft(1L, {count}) - 1, {offset})")
    return F.expr(" | ".join(coordinates))


def _grid_masks(n_points: int, max_bits: int, segment_bits: int) -> list[int]:
    """Return a coordinate bitmask per grid. Larger inputs use more grids with smaller cells."""
    n_segments = _BITS // segment_bits
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(n_groups: int) -> float:
        cell_rows = n_points * collision_prob ** (
            n_segments * (1 - max_bits / n_groups)
        )
        return math.comb(n_groups, max_bits) * (_COMPARISONS_PER_ROW + cell_rows / 2)

    n_groups = min(range(max_bits + 1, n_segments + 1), key=estimate_cost)
    segments = [
        ((1 << segment_bits) - 1) << offset for offset in range(0, _BITS, segment_bits)
    ]
    groups = [sum(segments[start::n_groups]) for start in range(n_groups)]
    masks = [
        sum(subset) for subset in itertools.combinations(groups, n_groups - max_bits)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_skewed_cells(cells: DataFrame, tile_rows: int) -> DataFrame:
    """Split each skewed cell into tiles and replace it with one cell per pair of tiles."""
    n_tiles = F.ceil(F.col("crowd") / tile_rows)
    tile = F.pmod(F.xxhash64("fingerprint"), n_tiles)
    pair_keys = F.transform(
        F.array_remove(F.sequence(F.lit(0), n_tiles - 1), tile),
        lambda other: F.xxhash64("cell", F.least(tile, other), F.greatest(tile, other)),
    )
    return cells.join(
        crowded_keys(cells, "cell", 3 * tile_rows), "cell", "left"
    ).select(
        F.explode(F.coalesce(pair_keys, F.array("cell"))).alias("cell"),
        "point",
        "fingerprint",
    )


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for rows sorted by cell.

    The last cell of each batch is buffered because it may continue in the next batch.
    """
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        last_cell_start = np.searchsorted(rows[0], rows[0, -1])
        yield _spanning_forest(rows[:, :last_cell_start], max_bits)
        buffered = rows[:, last_cell_start:]
    yield _spanning_forest(buffered, max_bits)


def _spanning_forest(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    cells, points, fingerprints = rows.view(np.uint64)
    roots = np.arange(len(cells))
    left = np.arange(len(cells))
    for gap in itertools.count(1):
        left = left[left + gap < len(cells)]
        left = left[cells[left] == cells[left + gap]]
        if not len(left):
            break
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + gap]) <= max_bits
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + gap])
            <= max_bits
        ]
        roots = _union_roots(roots, matches, matches + gap)
    non_roots = np.flatnonzero(roots != np.arange(len(cells)))
    return pa.record_batch(
        [rows[2, non_roots], rows[2, roots[non_roots]]], ["left", "right"]
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each `left[i]` and `right[i]`, and return each row's root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
