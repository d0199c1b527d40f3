"""Hourly joins between feeds, and per-series lookup joins."""

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.clock import shift_timestamp
from gridframe.operators.evaluation import with_computed


def join_hourly(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner-join DataFrames on `keys` and `date`.

    Hours missing from any input are dropped, and duplicate hours fan out. The hour is part of the
    join key, so a large series is spread across all tasks.
    """
    return reduce(lambda left, right: left.join(right, [*keys, "date"]), dfs)


def with_lagged_value(
    df: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    value_col: str,
    lag: timedelta,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the `value_col` of `source` exactly `lag` before each row's `date`.

    Unmatched rows are dropped. This joins on series and hour because the `lag` window function
    would offset by rows rather than hours, and would need a whole series in one task.
    """
    shifted = with_computed(source, "date", shift_timestamp("date", lag))
    return join_hourly(
        [df, shifted.selectExpr(*keys, "date", f"{value_col} AS {output_col}")], keys
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join a possibly skewed `df` to a `lookup` table with one row per key.

    The lookup grows with the number of keys, so there is no broadcast hint. Spark broadcasts it if
    it is small enough, and otherwise splits skewed partitions. That skew-join optimization applies
    only if no adjacent aggregation shares the join's partitioning. Using a struct as the join key
    gives the join its own partitioning, so the split is always possible.
    """
    join_key = F.struct(*keys)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return df.withColumn("_key", join_key).join(keyed_lookup, "_key", how).drop("_key")
