"""Column expressions that run in linear or near-linear time on very long documents."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_text() -> Column:
    """Replace invalid UTF-8 in `text` with U+FFFD. Spark allows it, but Python rejects it."""
    return F.make_valid_utf8("text").alias("text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan in log2(n) passes. `combine` must be associative."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(totals[i - stride], x)
            ),
        )

    def scan(items: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return let(values, scan)


def run_boundaries(positions: Column) -> Column:
    """Return half-open bounds for runs of consecutive `positions`: [2, 3, 7] -> [2, 4, 7, 8]."""

    def find_boundaries(indices: Column) -> Column:
        shifted = F.transform(indices, lambda position: position + 1)
        return F.sort_array(
            F.concat(F.array_except(indices, shifted), F.array_except(shifted, indices))
        )

    return let(positions, find_boundaries)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by `start`, then by the position of their `kind` in `kinds`."""

    def with_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), span["kind"])
        return F.struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]
