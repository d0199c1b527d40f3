"""Sequence packing from a length histogram using non-negative least squares (Krell et al. 2021).

The cost depends only on the sequence length, not on the number of pieces.
"""

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

# There are about capacity^2 / 12 patterns: 88,000 at 1,024 tokens and 5.6 million at this limit.
MAX_CAPACITY = 8192

_PRICING_PASSES = 40
_GRADIENT_STEPS = 150
_TOLERANCE = 1e-3


class Layout(NamedTuple):
    """A packing layout shared by `repeats` sequences, as `runs` of (piece length, piece count)."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_layouts(histogram: np.ndarray) -> list[Layout]:
    """Plan layouts that provide exactly `histogram[n]` slots of each length n.

    The last histogram index is the sequence capacity. Fitted repeat counts are rounded in
    descending order and capped by the pieces still available. Remaining pieces are packed using
    best-fit decreasing.
    """
    capacity = len(histogram) - 1
    patterns = full_patterns(capacity)
    repeats = fit_repeats(patterns, histogram)
    remaining, layouts = histogram.tolist(), []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        runs = tuple(Counter(filter(None, patterns[:, index].tolist())).items())
        if count := min(
            round(repeats[index]), *(remaining[length] // n for length, n in runs)
        ):
            layouts.append(Layout(runs, count))
            for length, n in runs:
                remaining[length] -= n * count
    return layouts + best_fit(remaining)


def full_patterns(capacity: int) -> np.ndarray:
    """Enumerate all patterns of up to three pieces that exactly fill a sequence.

    Each column holds the piece lengths of one pattern, with 0 for an unused slot.
    """
    if not 0 < capacity <= MAX_CAPACITY:
        raise ValueError(f"the capacity must be from 1 to {MAX_CAPACITY} tokens")
    patterns = []
    for shortest in range(capacity // 3 + 1):
        middle = np.arange(shortest, (capacity - shortest) // 2 + 1, dtype=np.int32)
        patterns.append(
            [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        )
    return np.hstack(patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern repeat counts that minimize squared error against `histogram`.

    Fitting all patterns at once would produce counts that round to zero, so this uses column
    generation: for each length, every pass adds the pattern that would reduce the error fastest
    to a working set, then refits the counts on that set.
    """
    repeats = np.zeros(patterns.shape[1])
    for _ in range(_PRICING_PASSES):
        used = np.flatnonzero(repeats)
        gains = _residual_counts(patterns[:, used], repeats[used], histogram)[
            patterns
        ].sum(axis=0)
        candidates = np.flatnonzero(gains > _TOLERANCE)
        if not len(candidates):
            break
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        best_rank = np.full(len(histogram), len(candidates))
        for lengths in patterns[:, candidates]:
            np.minimum.at(best_rank, lengths, np.arange(len(candidates)))
        active = np.union1d(used, candidates[best_rank[best_rank < len(candidates)]])
        repeats[active] = _projected_gradient_descent(
            patterns[:, active], repeats[active], histogram
        )
    return repeats


def best_fit(histogram: list[int]) -> list[Layout]:
    """Pack pieces using best-fit decreasing, assigning equal-length pieces in bulk."""
    capacity = len(histogram) - 1
    by_space: dict[int, list[Layout]] = defaultdict(
        list, {capacity: [Layout((), sum(histogram))]}
    )
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if by_space.get(space)
            )
            runs, repeats = by_space[free_space].pop()
            count = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // count)
            by_space[free_space - count * length].append(
                Layout((*runs, (length, count)), n_filled)
            )
            if n_filled < repeats:
                by_space[free_space].append(Layout(runs, repeats - n_filled))
            remaining -= count * n_filled
    return [
        layout for layouts in by_space.values() for layout in layouts if layout.runs
    ]


def _residual_counts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the piece count minus the allocated slot count for each length."""
    residual = histogram - np.bincount(
        patterns.ravel(), np.tile(repeats, 3), len(histogram)
    )
    residual[0] = 0
    return residual


def _projected_gradient_descent(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, using inverse row sums of A'A as step sizes."""
    patterns = np.ascontiguousarray(patterns, np.intp)
    length_counts = np.bincount(patterns.ravel(), minlength=len(histogram))
    length_counts[0] = 0
    step_size = 1 / length_counts[patterns].sum(axis=0)
    lookahead = repeats
    for iteration in range(_GRADIENT_STEPS):
        gains = _residual_counts(patterns, lookahead, histogram)[patterns].sum(axis=0)
        updated = np.maximum(lookahead + step_size * gains, 0)
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats
