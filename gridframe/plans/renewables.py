"""Wind and solar feeds: sub-hourly readings and hourly forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame

from gridframe.functions.clock import FEATURE_ZONE, window_bounds, in_time_range
from gridframe.operators.dedupe import latest_vintage, opening_vintage, published
from gridframe.operators.resample import hourly_mean, truncate_to_hour
from gridframe.schemas import (
    ACTUAL_RENEWABLES,
    FORECAST_RENEWABLES,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
)

RENEWABLE_DAYS_AHEAD = 8


def get_actuals_window(as_of: datetime) -> tuple[datetime, datetime]:
    """Return the start and end of the time window for a run's readings."""
    return window_bounds(as_of, 1, 1, FEATURE_ZONE)


def get_forecast_window(
    as_of: datetime, days_ahead: int = RENEWABLE_DAYS_AHEAD
) -> tuple[datetime, datetime]:
    """Return the start and end of the time window for a run's forecasts."""
    return window_bounds(as_of, 0, days_ahead, FEATURE_ZONE)


def average_readings(latest_readings: DataFrame) -> DataFrame:
    """Compute hourly means and counts from readings already deduplicated per interval."""
    means = hourly_mean(
        latest_readings, SERIES_KEYS, "interval_start_utc", ACTUAL_RENEWABLES
    )
    return means.withColumnsRenamed(
        {"n_actual_wind_mw": "n_wind", "n_actual_solar_mw": "n_solar"}
    )


def hourly_renewable_means(
    readings: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute hourly means from the latest reading per interval, keeping incomplete hours."""
    return average_readings(latest_vintage(readings, as_of))


def renewable_actuals(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return yesterday's and today's hourly wind and solar output, for hours that have both."""
    recent_df = readings.filter(
        in_time_range("interval_start_utc", *get_actuals_window(as_of))
    )
    return (
        hourly_renewable_means(recent_df, as_of)
        .dropna(subset=ACTUAL_RENEWABLES)
        .select(*SERIES_HOUR_KEYS, *ACTUAL_RENEWABLES)
    )


def renewable_forecast(
    forecasts: DataFrame, as_of: datetime, days_ahead: int = RENEWABLE_DAYS_AHEAD
) -> DataFrame:
    """Return one wind and solar forecast per hour for `days_ahead` days from the start of today.

    Each hour uses its earliest interval, and is dropped if that row is missing either value.
    """
    horizon_df = forecasts.filter(
        in_time_range("interval_start_utc", *get_forecast_window(as_of, days_ahead))
    )
    return (
        opening_vintage(
            truncate_to_hour(published(horizon_df, as_of), "interval_start_utc")
        )
        .dropna(subset=FORECAST_RENEWABLES)
        .select(*SERIES_HOUR_KEYS, *FORECAST_RENEWABLES)
    )
