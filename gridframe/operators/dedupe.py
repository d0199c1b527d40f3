"""Deduplication and top-N selection of whole rows by an explicit sort order.

Spark tables have no row order, so "first" and "last" always require sort columns. Each selection
is a rank filter, which Spark also applies map-side for ranks up to 1,000. However large a group
is, each task shuffles only its own top-ranked rows.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.functions.clock import require_instant
from gridframe.schemas import SERIES_KEYS


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return each group's first `n` rows by `order`, with their 1-based rank in `rank_col`."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by `order`, including any null values in that row."""
    return top_n_per_group(df, keys, order, 1, "_rank").drop("_rank")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key by `order`, including any null values in that row."""
    return deduplicate(df, keys, [F.desc(name) for name in order])


def published(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Keep rows with non-null interval and publish times, published by `as_of` if given."""
    valid = df.filter("interval_start_utc IS NOT NULL AND publish_time IS NOT NULL")
    return (
        valid
        if as_of is None
        else valid.filter(F.col("publish_time") <= require_instant(as_of))
    )


def deduplicate_vintages(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Deduplicate by interval and publish time, keeping the latest reissue (highest `row_id`)."""
    return keep_last(
        published(df), [*keys, "interval_start_utc", "publish_time"], ["row_id"]
    )


def latest_vintage(
    df: DataFrame, as_of: datetime | None = None, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the latest vintage of each interval. Nulls are not filled from older vintages."""
    interval_keys = [*keys, "interval_start_utc"]
    return keep_last(published(df, as_of), interval_keys, ["publish_time", "row_id"])


def opening_vintage(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the latest vintage of the earliest interval in each hour (`date`)."""
    order = ["interval_start_utc", F.desc("publish_time"), F.desc("row_id")]
    return deduplicate(df, [*keys, "date"], order)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply `union_by_name`, recording each DataFrame's name in `label_col`."""
    return union_by_name(
        df.withColumn(label_col, F.lit(name)) for name, df in dfs.items()
    )


def merge_by_priority(
    sources: Mapping[str, DataFrame],
    keys: Sequence[str],
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Return one row per key, from the first of `sources` that contains the key.

    That row is kept even if it has null values, and the `source` column records its origin.
    `order` breaks ties within a source.
    """
    priority = F.array_position(F.lit(list(sources)), F.col("source"))
    return deduplicate(union_with_label(sources, "source"), keys, [priority, *order])
