"""Order-dependent operations that spread each series across multiple tasks.

A window partitioned by series alone runs each series in a single task. The operators built on this
module split a series into fixed time *blocks* instead. Rows are processed per block, and only the
small block summaries (about nine per year) go through a window over the whole series.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.functions.clock import HOUR, time_slot
from gridframe.operators.evaluation import with_computed

BLOCK_HOURS = 1024
BLOCK = BLOCK_HOURS * HOUR


def block_index(timestamp: Column | str) -> Column:
    """Return the index of the block containing `timestamp`."""
    return time_slot(timestamp, BLOCK)


def repartition_by_block(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition hourly rows by series and block, adding the block index as `_block`.

    Call this before a wide per-series aggregation. After a shuffle by hour, a series is scattered
    across all partitions, so a partial aggregate would widen its rows rather than combine them.
    """
    indexed = with_computed(df, "_block", block_index("date")).filter(
        "_block IS NOT NULL"
    )
    return indexed.repartition(*keys, "_block")


def with_position(
    df: DataFrame, keys: Sequence[str], per_series: DataFrame | None = None
) -> DataFrame:
    """Add `position`, the 1-based row number within each series, ordered by `date`.

    `df` must have one row per series and non-null hour. The columns of `per_series`, a table with
    at most one row per series, are also added. They are joined to the block summaries, which avoids
    shuffling `df` for a separate join.
    """
    block_keys = [*keys, "_block"]
    rows = repartition_by_block(df, keys)
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_block"))
    summaries = (
        rows.groupBy(*block_keys)
        .count()
        .withColumn("_before", running_count - F.col("count"))
    )
    if per_series is not None:
        summaries = summaries.join(per_series, list(keys), "left")
    return (
        rows.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*block_keys).orderBy("date")),
        )
        .join(summaries.drop("count"), block_keys)
        .withColumn("position", F.expr("_before + position"))
        .drop("_block", "_before")
    )


def with_following_min(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    output_col: str,
    width: timedelta = BLOCK,
) -> DataFrame:
    """Add `output_col`, the minimum `value_col` over a series' later rows (null for its last row).

    `df` must have one row per series and `time_col`. `width` is the block duration.
    """

    def min_over_following(
        column: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        desc_window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        return F.min(column).over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    block_keys = [*keys, "_block"]
    rows = with_computed(df, "_block", time_slot(time_col, width))
    summaries = (
        rows.groupBy(*block_keys)
        .agg(F.min(value_col).alias("_least"))
        .withColumn("_least", min_over_following("_least", keys, "_block"))
    )
    return (
        rows.withColumn(output_col, min_over_following(value_col, block_keys, time_col))
        .join(summaries, block_keys)
        .withColumn(output_col, F.least(output_col, "_least"))
        .drop("_block", "_least")
    )
