"""Report entry points that read from a directory of input tables.

Reports that quarantine rows write under `out`, which defaults to a new scratch directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridframe.defaults import AS_OF
from gridframe.plans.features import FORECAST_INPUTS, PAST_INPUTS, RUN_INPUTS
from gridframe.reports import (
    alignment,
    forecast_error,
    history_quality,
    load,
    prices,
    sketches,
    validation,
)
from gridframe.schemas import FLAT_FEEDS, HISTORY_VALUES, SERIES_KEYS
from gridframe.session import new_scratch_path
from gridframe.sources.inputs import read_input, read_inputs
from gridframe.sources.stored import read_forecast, read_history


def validate_feeds(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate the four flat feeds, quarantine invalid rows, and count by feed, series and status."""
    inputs = read_inputs(spark, data_dir, [*FLAT_FEEDS, "grid_series"])
    return validation.validate_feeds(
        inputs, f"{out or new_scratch_path(spark, 'checks')}/checked"
    )


def validate_weather_responses(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Check every weather response for malformed JSON, invalid local times and missing measures."""
    quarantine_path = f"{out or new_scratch_path(spark, 'checks')}/rejected_responses"
    responses = read_input(spark, data_dir, "weather_responses")
    return validation.validate_responses(responses, quarantine_path)


def feed_time_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the time range and row count of each of a run's feeds and joined tables."""
    return alignment.feed_time_coverage(read_inputs(spark, data_dir, RUN_INPUTS), as_of)


def alignment_loss_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the hours dropped or duplicated by a run's feed join, and the feeds responsible."""
    return alignment.alignment_losses(read_inputs(spark, data_dir, RUN_INPUTS), as_of)


def forecast_horizon_limits(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the feed limiting each series' forecast horizon, and the hours gained by extending it."""
    return alignment.horizon_limits(
        read_inputs(spark, data_dir, FORECAST_INPUTS), as_of
    )


def feed_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the age of the latest publication per series and feed, to detect stale feeds."""
    return alignment.feed_freshness(read_inputs(spark, data_dir, RUN_INPUTS), as_of)


def ignored_history_revisions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find stored history values that differ from the current feed values."""
    inputs = read_inputs(spark, data_dir, [*PAST_INPUTS, "stored_history"])
    return alignment.ignored_revisions(inputs, inputs["stored_history"], as_of)


def history_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing hours in the stored history, to plan backfills."""
    return history_quality.gap_report(read_input(spark, data_dir, "stored_history"))


def history_edge_rows(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    """Return each series' `n` earliest and `n` latest stored rows."""
    edge_rows = history_quality.head_and_tail_rows(
        read_input(spark, data_dir, "stored_history"), n
    )
    return edge_rows.select(
        *SERIES_KEYS, "edge", "position", "row_id", "date", "coast", "lmp", "temp"
    )


def load_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect load outliers in the history that would distort the scaling range and model training."""
    return history_quality.load_outliers(read_history(spark, data_dir))


def load_forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare earlier load forecast vintages with the final one, by lead time in days."""
    return forecast_error.load_revisions(read_input(spark, data_dir, "load_forecasts"))


def renewable_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wind and solar forecasts with measured output, by lead time in days."""
    inputs = read_inputs(
        spark, data_dir, ["wind_solar_forecasts", "wind_solar_readings"]
    )
    return forecast_error.renewable_errors(*inputs.values())


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weather forecasts with later observations, by measure and lead time in days."""
    return forecast_error.weather_errors(
        read_input(spark, data_dir, "weather_responses")
    )


def stored_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasts stored by earlier runs with the history for the same hours."""
    forecast = read_forecast(spark, data_dir)
    history = read_history(spark, data_dir)
    return forecast_error.stored_forecast_errors(forecast, history)


def day_ahead_realtime_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the day-ahead price approximates the real-time price, per hub and day."""
    return prices.market_spread(read_input(spark, data_dir, "hub_prices"))


def price_spike_episodes(
    spark: SparkSession, data_dir: str, threshold: float = 200.0
) -> DataFrame:
    """Find episodes of consecutive real-time prices at or above `threshold` at each series' hub."""
    inputs = read_inputs(spark, data_dir, ["hub_prices", "grid_series"])
    return prices.spike_episodes(inputs["hub_prices"], inputs["grid_series"], threshold)


def daily_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize energy, peak load, temperature and load-weighted price per series and local day."""
    return load.daily_summary(read_history(spark, data_dir))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' weekday and weekend load profile by hour of day."""
    return load.load_profile(read_history(spark, data_dir))


def steepest_net_load_ramps(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return each series' `n` largest one-hour increases in net load (load minus wind and solar)."""
    return load.steepest_ramps(read_history(spark, data_dir), n)


def feature_load_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series' load with each weather, price, wind and solar feature."""
    return load.feature_correlation(read_history(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per location and market."""
    return sketches.price_quantiles(read_input(spark, data_dir, "hub_prices"))


def approx_publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the publication delay of readings, which determines the lookback a run needs."""
    return sketches.publication_delays(
        read_input(spark, data_dir, "wind_solar_readings")
    )


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and interval counts for each flat feed, per day and overall."""
    return sketches.feed_cardinality(read_inputs(spark, data_dir, FLAT_FEEDS))
