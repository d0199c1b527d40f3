"""Entry points for the feed, feature and store jobs, reading from a directory of input tables.

Jobs that persist tables write under `out`, or under a new scratch directory if it is not set.
"""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridframe.defaults import AS_OF, BARS_END, BARS_START, DAY_AFTER, NIGHT_BEFORE
from gridframe.functions.calendar import with_calendars
from gridframe.functions.clock import LOCAL_ZONE
from gridframe.operators.resample import fill_hourly, truncate_to_hour, reindex_hourly
from gridframe.plans import (
    backtest,
    bars,
    history,
    load,
    prices,
    recovery,
    renewables,
    weather,
)
from gridframe.plans.features import (
    FORECAST,
    FORECAST_INPUTS,
    PAST,
    PAST_INPUTS,
    RUN_INPUTS,
    build_feature_table,
    split_past_forecast,
)
from gridframe.plans.refresh import (
    REFRESH_INPUTS,
    Batch,
    catch_up,
    diff_forecast,
    diff_history,
    prepare_batches,
    refresh,
)
from gridframe.plans.run_inputs import read_landed_inputs
from gridframe.plans.store import Store, append_unseen, replace_from_start
from gridframe.schemas import (
    HISTORY_MEASURES,
    LOAD_MEASURES,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    WEATHER_MEASURES,
)
from gridframe.session import run_concurrently, new_scratch_path
from gridframe.sources.inputs import Inputs, read_input, read_inputs
from gridframe.sources.landing import TEXT_FORMATS, RunLanding
from gridframe.sources.stored import read_history
from gridframe.sources.table import save


def load_feed(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return past and forecast load from the latest vintages available at `as_of`."""
    feed = load.load_feed(read_input(spark, data_dir, "load_forecasts"), as_of)
    return split_past_forecast(feed, as_of).select(
        *SERIES_HOUR_KEYS, "side", *LOAD_MEASURES
    )


def price_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days_back: int = 1
) -> DataFrame:
    """Return past and forecast hourly hub prices.

    Uses real-time prices where available, falling back to today's or the latest day-ahead prices.
    """
    inputs = read_inputs(spark, data_dir, ["hub_prices", "grid_series"])
    feed = prices.build_price_feed(
        inputs["hub_prices"], inputs["grid_series"], as_of, days_back
    )
    return split_past_forecast(feed, as_of).select(
        *SERIES_HOUR_KEYS, "side", "lmp", "location"
    )


def renewable_actuals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return hourly means of the latest wind and solar readings for yesterday and today."""
    return renewables.renewable_actuals(
        read_input(spark, data_dir, "wind_solar_readings"), as_of
    )


def renewable_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days_ahead: int = renewables.RENEWABLE_DAYS_AHEAD,
) -> DataFrame:
    """Return the latest wind and solar forecast for each hour of the forecast window."""
    forecasts = read_input(spark, data_dir, "wind_solar_forecasts")
    return renewables.renewable_forecast(forecasts, as_of, days_ahead)


def weather_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Return past and forecast weather from the latest responses, quarantining malformed ones."""
    quarantine_path = f"{out or new_scratch_path(spark, 'weather')}/malformed_responses"
    responses = read_input(spark, data_dir, "weather_responses")
    feed = weather.build_weather_feed(responses, as_of, quarantine_path=quarantine_path)
    return split_past_forecast(feed, as_of).select(
        *SERIES_HOUR_KEYS, "side", *WEATHER_MEASURES
    )


def past_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build hourly load, price, wind, solar, weather and calendar features for recent hours."""
    return build_feature_table(read_inputs(spark, data_dir, PAST_INPUTS), as_of, PAST)


def forecast_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build hourly load, price, wind, solar, weather and calendar features for forecast hours."""
    return build_feature_table(
        read_inputs(spark, data_dir, FORECAST_INPUTS), as_of, FORECAST
    )


def landed_past_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Land the feeds as daily CSV and JSON files, and build the past features from those files."""
    feeds = read_inputs(spark, data_dir, PAST_INPUTS)
    grid_series = feeds.pop("grid_series")
    landing = RunLanding(spark, out or new_scratch_path(spark, "landing"), TEXT_FORMATS)
    landing.land(feeds)
    landed, latest, _ = read_landed_inputs(landing, [as_of], [PAST])
    return build_feature_table(
        {**landed, "grid_series": grid_series}, as_of, PAST, latest[as_of]
    )


def latest_load_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load vintage for each series and interval in the archive."""
    return load.get_latest_load_vintage(read_input(spark, data_dir, "load_forecasts"))


def hourly_renewable_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all archived wind and solar readings to hourly means with completeness counts."""
    return renewables.hourly_renewable_means(
        read_input(spark, data_dir, "wind_solar_readings")
    )


def latest_day_ahead_prices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each series' most recently published day of day-ahead prices for all trading hubs."""
    return prices.latest_day_ahead_prices(
        read_input(spark, data_dir, "hub_prices"), as_of
    )


def merged_price_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly price curve per series and trading hub, preferring real-time to day-ahead."""
    return prices.merged_price_curve(read_input(spark, data_dir, "hub_prices"))


def point_in_time_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's load, wind, solar and price forecasts as of the previous afternoon."""
    return backtest.point_in_time_forecasts(
        read_inputs(spark, data_dir, backtest.BACKTEST_INPUTS)
    )


def calendar_features(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = ("UTC-5", LOCAL_ZONE)
) -> DataFrame:
    """Compute calendar features for each load hour in several time zones, for comparison."""
    intervals = read_input(spark, data_dir, "load_forecasts")
    hours = (
        truncate_to_hour(intervals, "interval_start_utc")
        .select(*SERIES_HOUR_KEYS)
        .distinct()
    )
    return with_calendars(hours, zones)


def regular_price_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = BARS_START,
    end: datetime = BARS_END,
    tickers: Collection[str] | None = None,
    strict: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Return a closing price per ticker and hour in the range, and save a data quality report."""
    stock_bars = read_input(spark, data_dir, "stock_bars")
    series = bars.regular_price_series(stock_bars, start, end, tickers, strict)
    save(series.faults, f"{out or new_scratch_path(spark, 'bars')}/bar_faults")
    return series.prices


def price_bar_faults(
    spark: SparkSession,
    data_dir: str,
    start: datetime = BARS_START,
    end: datetime = BARS_END,
) -> DataFrame:
    """Report unparseable timestamps, hours with multiple bars and null prices for each ticker."""
    return bars.regular_price_series(
        read_input(spark, data_dir, "stock_bars"), start, end
    ).faults


def standardize_times(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Normalize mixed-format timestamps to UTC-5 hours, keeping the original wall-clock time."""
    return bars.standardize_times(read_input(spark, data_dir, "stock_bars"), strict)


def refresh_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Run one refresh and return the updated history and forecast tables."""
    store = _open_store(spark, out)
    refresh(read_inputs(spark, data_dir, REFRESH_INPUTS), store, as_of)
    return store.read().drop("written_as_of")


def append_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Append a run's new hours to the stored history and return a per-hour diff."""
    store = _open_store(spark, out)
    inputs = read_inputs(spark, data_dir, [*PAST_INPUTS, "stored_history"])
    batch = _bootstrap_and_prepare_batch(store, inputs, as_of, PAST)
    append_unseen(store.history, batch.rows, batch.days)
    return diff_history(store.history.read(), batch)


def replace_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Overwrite the stored forecast from a run's first hour onward and return a per-hour diff."""
    store = _open_store(spark, out)
    inputs = read_inputs(spark, data_dir, [*FORECAST_INPUTS, "stored_forecast"])
    batch = _bootstrap_and_prepare_batch(store, inputs, as_of, FORECAST)
    before_df = store.forecast.read()
    replace_from_start(store.forecast, batch.rows, batch.days)
    return diff_forecast(before_df, store.forecast.read())


def replay_refresh_runs(
    spark: SparkSession,
    data_dir: str,
    instants: Sequence[datetime] = (NIGHT_BEFORE, AS_OF, DAY_AFTER),
    out: str | None = None,
) -> DataFrame:
    """Replay scheduled runs against an empty store and return the final history and forecast."""
    store = _open_store(spark, out)
    catch_up(read_inputs(spark, data_dir, RUN_INPUTS), store, instants)
    return store.read()


def refresh_audit_log(
    spark: SparkSession,
    data_dir: str,
    instants: Sequence[datetime] = (AS_OF, DAY_AFTER),
    out: str | None = None,
) -> DataFrame:
    """Run several refreshes against the stored tables and return the run log."""
    store = _open_store(spark, out)
    catch_up(read_inputs(spark, data_dir, REFRESH_INPUTS), store, instants)
    return store.log.read()


def resume_stopped_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, out: str | None = None
) -> DataFrame:
    """Fail a run between writes, retry it, check a rerun is a no-op, and return store checksums."""
    out = out or new_scratch_path(spark, "store")
    inputs = read_inputs(spark, data_dir, REFRESH_INPUTS)
    recovery.simulate_forecast_write_failure(inputs, Store.at(spark, out), as_of)
    retry_executed = refresh(inputs, Store.at(spark, out), as_of)
    rerun_executed = refresh(inputs, Store.at(spark, out), as_of)
    if rerun_executed or not retry_executed:
        raise RuntimeError(
            "the restart must finish the run, and the repeat must find it finished"
        )
    return recovery.compute_store_checksums(Store.at(spark, out), as_of)


def backfill_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rebuild the hourly history from the full archive, using each feed's final values."""
    store = _open_store(spark, out)
    history.backfill(read_inputs(spark, data_dir, PAST_INPUTS), store.history)
    return store.history.read().drop("written_as_of", "utc_day")


def compact_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rewrite history into daily partitions with one row per hour, quarantining the other rows."""
    out = out or new_scratch_path(spark, "compact")
    stored_df = read_input(spark, data_dir, "stored_history")
    return history.compact(
        stored_df, f"{out}/compact_history", f"{out}/set_aside_history"
    ).read()


def fill_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex history to a complete hourly grid, then forward-fill and backward-fill the gaps."""
    return fill_hourly(read_history(spark, data_dir), SERIES_KEYS, HISTORY_MEASURES)


def forward_fill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex history to a complete hourly grid; forward-fill only, to avoid look-ahead bias."""
    return fill_hourly(
        read_history(spark, data_dir), SERIES_KEYS, HISTORY_MEASURES, backward=False
    )


def reindex_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex history to an hourly grid, leaving gaps null, for tools that require every hour."""
    return reindex_hourly(read_history(spark, data_dir), SERIES_KEYS)


def history_forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine history and forecast into one indexed timeline per series."""
    inputs = read_inputs(spark, data_dir, ["stored_history", "stored_forecast"])
    return history.build_timeline(inputs["stored_history"], inputs["stored_forecast"])


def _open_store(spark: SparkSession, out: str | None) -> Store:
    return Store.at(spark, out or new_scratch_path(spark, "store"))


def _bootstrap_and_prepare_batch(
    store: Store, inputs: Inputs, as_of: datetime, side: str
) -> Batch:
    _, batches = run_concurrently(
        store.history.spark,
        lambda: store.adopt(inputs),
        lambda: prepare_batches(inputs, as_of, [side]),
    )
    return batches[side]
