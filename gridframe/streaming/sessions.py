"""Sessionize wind and solar readings. Gaps between sessions indicate outages."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.operators.chains import (
    to_intervals,
    merge_intervals,
    split_intervals_by_block,
)
from gridframe.operators.dedupe import union_by_name, union_with_label
from gridframe.operators.joins import join_lookup
from gridframe.schemas import (
    ACTUAL_RENEWABLES,
    BIGINT,
    SERIES_KEYS,
    SERIES_INTERVAL_KEYS,
    TIMESTAMP,
)
from gridframe.session import materialize
from gridframe.sources.days import list_days_from, collect_distinct_days, with_utc_day
from gridframe.sources.inputs import Inputs
from gridframe.sources.table import Step
from gridframe.streaming.job import StreamJob
from gridframe.streaming.tables import UPSERT_TYPES, UpsertTable

_SESSION_KEYS = (*SERIES_KEYS, "last_time")


class ReportingSessions(StreamJob):
    """Maintain sessions per series in which consecutive readings are at most `gap` apart.

    New timestamps are merged with existing sessions within `gap`, so a late reading can merge two
    sessions. Sessions are partitioned by end date, which keeps the merge candidates in the most
    recent partitions.
    """

    inputs = ("wind_solar_readings",)

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta):
        super().__init__(spark, folder)
        self.gap = gap
        self.times = self._daily_table("times", "interval_start_utc")
        sessions = self._daily_table(
            "sessions",
            "first_time",
            last_time=TIMESTAMP,
            n_intervals=BIGINT,
            **UPSERT_TYPES
        )
        self.sessions = UpsertTable(sessions, _SESSION_KEYS, "last_time")

    def select(self, streams: Inputs) -> DataFrame:
        readings = streams["wind_solar_readings"].dropna(
            how="all", subset=ACTUAL_RENEWABLES
        )
        return with_utc_day(
            readings.select(*SERIES_INTERVAL_KEYS).dropna(), "interval_start_utc"
        )

    def merge(self, batch: DataFrame, step: Step) -> None:
        days = collect_distinct_days(batch)
        if not days:
            return
        existing_times = join_lookup(
            self.times.read(days),
            batch.select(*SERIES_KEYS).distinct(),
            SERIES_KEYS,
            "left_semi",
        )
        batch_times = batch.select(*SERIES_INTERVAL_KEYS).distinct()
        new_times = materialize(
            batch_times.join(existing_times, list(SERIES_INTERVAL_KEYS), "left_anti")
        )
        earliest_end = datetime.fromisoformat(days[0]) - self.gap
        candidate_days = list_days_from(
            self.sessions.table, earliest_end.date().isoformat()
        )
        existing_sessions = self.sessions.read(
            candidate_days, only=new_times.select(*SERIES_KEYS)
        )
        intervals = [
            to_intervals(new_times, "interval_start_utc"),
            split_intervals_by_block(existing_sessions),
        ]
        merged_sessions = merge_intervals(
            union_by_name(intervals), SERIES_KEYS, self.gap
        )
        # Write the timestamps last, so a batch retried after a failure still treats them as new.
        self.sessions.add(_diff_sessions(existing_sessions, merged_sessions), step)
        self.times.append(with_utc_day(new_times, "interval_start_utc"), step)

    def result(self) -> DataFrame:
        return self.sessions.read().drop("utc_day")


def _diff_sessions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return upserts for new or updated sessions, and tombstones for those whose end changed."""
    return (
        union_with_label({"before": before, "after": after}, "origin")
        .groupBy(*_SESSION_KEYS)
        .agg(
            F.expr("min(first_time) AS first_time"),
            F.expr("max(n_intervals) AS n_intervals"),
            F.expr("every(origin = 'before') AS is_deleted"),
            F.expr("count(*) = 1 OR min(n_intervals) < max(n_intervals) AS is_changed"),
        )
        .filter("is_changed")
    )
