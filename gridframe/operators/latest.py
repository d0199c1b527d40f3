"""Find the archive days containing each key's latest rows, so that scans can prune the rest."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.clock import require_instant


def find_latest_days_as_of(
    df: DataFrame,
    keys: Sequence[str],
    day: Column,
    known_at_col: str,
    as_of_times: Sequence[datetime],
) -> list[list[date]]:
    """For each as-of time, return the sorted, distinct values of the latest known `day` per key.

    One scan of the required columns covers all as-of times, and only distinct days are collected.
    """
    known_at = F.col(known_at_col)
    max_day_exprs = [
        F.max(F.when(known_at <= require_instant(as_of), day)) for as_of in as_of_times
    ]
    latest_days = (
        df.filter(known_at <= max(as_of_times))
        .groupBy(*keys)
        .agg(F.array(*max_day_exprs).alias("days"))
        .select(F.posexplode("days"))
        .dropna()
        .distinct()
    )
    days = [[] for _ in as_of_times]
    for as_of_index, latest_day in sorted(latest_days.collect()):
        days[as_of_index].append(latest_day)
    return days
