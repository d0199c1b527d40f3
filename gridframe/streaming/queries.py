"""Entry points that replay a folder of input tables through each streaming job.

Each input is split into `deliveries` chunks in ID order, and the query restarts after each chunk.
The job writes its tables under `out`, which must be a new path and defaults to a scratch folder.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridframe.defaults import DAILY_SCHEDULE, DELIVERIES
from gridframe.models.features import fit_scaler
from gridframe.operators.blocks import repartition_by_block
from gridframe.plans.store import BOOTSTRAP_INPUTS, Store
from gridframe.schemas import RAW_FEEDS, SERIES_KEYS
from gridframe.session import new_scratch_path
from gridframe.sources.inputs import read_input, read_inputs, read_raw
from gridframe.sources.stored import read_history
from gridframe.sources.table import save
from gridframe.streaming.feeds import (
    AlignedForecasts,
    HourlyRenewables,
    PriceCurve,
    WeatherHours,
)
from gridframe.streaming.job import StreamJob
from gridframe.streaming.refresh import ContinuousRefresh
from gridframe.streaming.replay import (
    assign_deliveries_by_arrival,
    assign_deliveries_by_publication,
    write_deliveries,
    replay,
)
from gridframe.streaming.scoring import PredictLoad
from gridframe.streaming.sessions import ReportingSessions
from gridframe.streaming.stored import AppendHistory, ReplaceForecast


def stream_hourly_renewables(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DELIVERIES,
    out: str | None = None,
) -> DataFrame:
    """Stream wind and solar readings and their revisions, and return the hourly averages."""
    return _replay(HourlyRenewables(spark, _folder(spark, out)), data_dir, deliveries)


def stream_price_curve(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DELIVERIES,
    out: str | None = None,
) -> DataFrame:
    """Return the hourly hub price per series, preferring real-time prices over day-ahead."""
    job = PriceCurve(
        spark, _folder(spark, out), read_input(spark, data_dir, "grid_series")
    )
    return _replay(job, data_dir, deliveries)


def stream_weather_hours(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DELIVERIES,
    out: str | None = None,
) -> DataFrame:
    """Parse streamed responses and return the latest weather per series and hour."""
    return _replay(WeatherHours(spark, _folder(spark, out)), data_dir, deliveries)


def stream_align_forecasts(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DELIVERIES,
    out: str | None = None,
) -> DataFrame:
    """Join the latest forecasts from the load stream and the wind and solar stream."""
    return _replay(AlignedForecasts(spark, _folder(spark, out)), data_dir, deliveries)


def stream_append_history(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DELIVERIES,
    out: str | None = None,
) -> DataFrame:
    """Return the stored history with new hours inserted from streamed CSV lines."""
    job = AppendHistory(spark, _folder(spark, out))
    job.adopt(read_history(spark, data_dir))
    return _replay(job, data_dir, deliveries)


def stream_replace_forecast(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DELIVERIES,
    out: str | None = None,
) -> DataFrame:
    """Build a load forecast in which each publication overwrites all rows from its start onward."""
    return _replay(ReplaceForecast(spark, _folder(spark, out)), data_dir, deliveries)


def stream_reporting_sessions(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = timedelta(minutes=30),
    deliveries: int = DELIVERIES,
    out: str | None = None,
) -> DataFrame:
    """Return the sessions of continuous wind and solar reporting for each series."""
    return _replay(
        ReportingSessions(spark, _folder(spark, out), gap), data_dir, deliveries
    )


def stream_refresh_tables(
    spark: SparkSession,
    data_dir: str,
    schedule: Sequence[datetime] = DAILY_SCHEDULE[1:],
    out: str | None = None,
) -> DataFrame:
    """Stream all five feeds, refreshing after each delivery, and return the history and forecast.

    Each delivery contains the rows published up to a timestamp in `schedule` and is processed as of
    that timestamp. The last delivery also includes all rows published later.
    """
    folder = _folder(spark, out)
    grid_series = read_input(spark, data_dir, "grid_series")
    store = Store.at(spark, folder)
    run_times = sorted(schedule)
    store.adopt(read_inputs(spark, data_dir, BOOTSTRAP_INPUTS))
    tables = {
        feed: assign_deliveries_by_publication(
            read_raw(spark, data_dir, feed), feed, run_times[:-1]
        )
        for feed in RAW_FEEDS
    }
    for delivery_id in write_deliveries(spark, folder, tables):
        job = ContinuousRefresh(
            spark, folder, grid_series, lambda now=run_times[delivery_id]: now
        )
        job.start(f"{folder}/inbox").awaitTermination()
    return store.read()


def _replay(job: StreamJob, data_dir: str, deliveries: int) -> DataFrame:
    tables = {name: read_raw(job.spark, data_dir, name) for name in job.inputs}
    return replay(
        job,
        {
            name: assign_deliveries_by_arrival(df, deliveries)
            for name, df in tables.items()
        },
    )


def _folder(spark: SparkSession, out: str | None) -> str:
    return out or new_scratch_path(spark, "stream")
