"""Streaming job that runs the end-to-end refresh pipeline on the five raw feeds."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.clock import DAY, require_instant
from gridframe.operators.dedupe import union_with_label
from gridframe.plans.run_inputs import refresh_from_landing
from gridframe.plans.store import Store
from gridframe.schemas import BIGINT, RAW_FEEDS, SERIES_KEYS, STRING, TIMESTAMP, struct
from gridframe.sources.inputs import Inputs
from gridframe.sources.landing import RunLanding
from gridframe.sources.table import Step, Table
from gridframe.streaming.job import StreamJob

_EARLY_ROWS_SCHEMA = struct(
    as_of=TIMESTAMP,
    feed=STRING,
    series_id=BIGINT,
    n_rows=BIGINT,
    last_published=TIMESTAMP,
)

# A batch spans few day partitions, so use concurrent file writers to avoid a sort in each task.
_LANDING_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


class ContinuousRefresh(StreamJob):
    """Write each batch to the landing zone, then refresh the store as of `clock()`.

    The clock is independent of event times and file timestamps. If it has not advanced, the last
    run is repeated, so a late feed still completes its hours. Rows published after the as-of time
    are counted in `early_rows` and take effect once the clock reaches their publish time. A run
    only looks back to yesterday, so after longer downtime each missed day is backfilled first.
    """

    inputs = RAW_FEEDS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid_series: DataFrame,
        clock: Callable[[], datetime],
    ):
        super().__init__(spark, folder)
        self.grid_series = grid_series
        self.clock = clock
        self.store = Store.at(spark, folder)
        self.landing = RunLanding(spark, f"{folder}/landing")
        self.early_rows = Table(spark, f"{folder}/early_rows", _EARLY_ROWS_SCHEMA)

    def select(self, streams: Inputs) -> DataFrame:
        return union_with_label(streams, "feed")

    def merge(self, batch: DataFrame, step: Step) -> None:
        run_times = _get_run_times_until(
            require_instant(self.clock()), self.store.log.last_run()
        )
        # Micro-batches use their own SparkSession, so these settings do not affect the caller's.
        for name, value in _LANDING_SETTINGS.items():
            batch.sparkSession.conf.set(name, value)
        landed_df = union_with_label(self.landing.add_stacked(batch, step), "feed")
        self.early_rows.append(_summarize_early_rows(landed_df, run_times[-1]), step)
        static_inputs = {"grid_series": self.grid_series}
        refresh_from_landing(
            self.landing, static_inputs, self.store, run_times, f"batch {step.number}"
        )

    def result(self) -> DataFrame:
        return self.store.read()


def _get_run_times_until(now: datetime, last_run: datetime | None) -> list[datetime]:
    if last_run is None:
        return [now]
    missed_runs = (
        last_run + days * DAY for days in range(1, (now - last_run) // DAY + 1)
    )
    return [*missed_runs, max(now, last_run)]


def _summarize_early_rows(batch: DataFrame, as_of: datetime) -> DataFrame:
    publish_time = F.coalesce("publish_time", "fetched_at")
    return (
        batch.filter(publish_time > as_of)
        .groupBy("feed", *SERIES_KEYS)
        .agg(F.count("*").alias("n_rows"), F.max(publish_time).alias("last_published"))
        .withColumn("as_of", F.lit(as_of))
    )
