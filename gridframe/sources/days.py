"""Tables partitioned by UTC day, so that updates touch only the affected partitions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridframe.functions.clock import utc_day
from gridframe.schemas import SERIES_HOUR_KEYS
from gridframe.sources.table import Table

# Spark sorts each task's rows for a partitioned write. This many narrow rows take about 200 MB.
ROWS_PER_TASK = 1_000_000


def with_utc_day(df: DataFrame, time_col: str = "date") -> DataFrame:
    """Add the partition column `utc_day`, the UTC date of `time_col`."""
    return df.withColumn("utc_day", utc_day(time_col))


def repartition_by_day(
    df: DataFrame, day_col: str, id_col: str = "row_id"
) -> DataFrame:
    """Repartition by day for writing, with at most about `ROWS_PER_TASK` rows per task.

    A rebalance sizes partitions by compressed bytes, which greatly underestimates a feed's size in
    memory. Large feeds are therefore range-partitioned by day and ID, based on their row count.
    """
    n_tasks = math.ceil(df.count() / ROWS_PER_TASK)
    if n_tasks <= 1:
        return df.hint("rebalance", day_col)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(max(n_tasks, n_cores), day_col, id_col)


def daily_table(
    df: DataFrame, path: str, order: Sequence[str] = SERIES_HOUR_KEYS
) -> Table:
    """Return a table at `path` with the schema of `df`, partitioned by `utc_day`."""
    return Table.like(df, path, partition="utc_day", order=order)


def collect_distinct_days(df: DataFrame) -> list[str]:
    """Collect the sorted distinct `utc_day` values. The date range bounds the result size."""
    days_df = df.select("utc_day").distinct().selectExpr("string(utc_day)")
    return sorted(day for (day,) in days_df.collect())


def list_days_from(table: Table, start_day: str) -> list[str]:
    """List the table's day partitions on or after `start_day`."""
    return [day for day in table.partitions() if day >= start_day]
