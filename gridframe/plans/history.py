"""Maintenance of the hourly history table: backfill from the archive and compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.operators.blocks import with_position
from gridframe.operators.dedupe import deduplicate, latest_vintage, merge_by_priority
from gridframe.operators.joins import join_hourly
from gridframe.operators.resample import truncate_to_hour
from gridframe.plans.prices import filter_series_hub, hourly_prices
from gridframe.plans.renewables import hourly_renewable_means
from gridframe.plans.store import with_storage_columns
from gridframe.plans.weather import newest_weather
from gridframe.schemas import (
    ACTUAL_RENEWABLES,
    FORECAST_RENEWABLES,
    HISTORY_VALUES,
    LOAD_MEASURES,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    WEATHER_MEASURES,
)
from gridframe.session import run_concurrently, materialize
from gridframe.sources.days import daily_table, with_utc_day
from gridframe.sources.inputs import Inputs
from gridframe.sources.table import Table, save
from gridframe.sources.weather import flatten_weather


def build_final_history(inputs: Inputs) -> DataFrame:
    """Join the final values of the four archived feeds, keeping only hours present in all four."""
    intervals = latest_vintage(inputs["load_forecasts"]).dropna(subset=LOAD_MEASURES)
    load = deduplicate(
        truncate_to_hour(intervals, "interval_start_utc"),
        SERIES_HOUR_KEYS,
        ["interval_start_utc"],
    )
    price = hourly_prices(
        filter_series_hub(inputs["hub_prices"], inputs["grid_series"])
    )
    renewables = hourly_renewable_means(inputs["wind_solar_readings"])
    weather = newest_weather(
        truncate_to_hour(flatten_weather(inputs["weather_responses"]))
    )
    feeds = [load, price, renewables.dropna(subset=ACTUAL_RENEWABLES), weather]
    return join_hourly(feeds, SERIES_KEYS).selectExpr(
        *SERIES_HOUR_KEYS, *HISTORY_VALUES
    )


def backfill(inputs: Inputs, history: Table) -> None:
    """Rebuild a history table from the archive, overwriting only the affected daily partitions."""
    history.replace(with_storage_columns(build_final_history(inputs)))


def compact(stored: DataFrame, table_path: str, rejected_path: str) -> Table:
    """Deduplicate history by series and hour, and write it partitioned by UTC day.

    The first row written is kept, and `n_copies` is the hour's original row count. Duplicates and
    rows with a null date are written to `rejected_path` with a `reason`. Rows to keep are selected
    from the key columns alone and joined back on `row_id`, which avoids skew from sending all of
    an hour's duplicates to one task.
    """
    first_row_ids = materialize(
        truncate_to_hour(stored)
        .groupBy(*SERIES_HOUR_KEYS)
        .agg(F.expr("min(row_id) AS row_id"), F.expr("count(*) AS n_copies"))
        .select("row_id", "n_copies")
    )
    deduplicated = with_utc_day(
        truncate_to_hour(stored).join(first_row_ids, "row_id").drop("row_id")
    )
    rejected = stored.join(first_row_ids, "row_id", "left_anti").selectExpr(
        "*", "if(date IS NULL, 'undated', 'repeated_hour') AS reason"
    )
    table = daily_table(deduplicated, table_path)
    run_concurrently(
        stored.sparkSession,
        lambda: table.overwrite(deduplicated),
        lambda: save(rejected, rejected_path),
    )
    return table


def build_timeline(stored_history: DataFrame, stored_forecast: DataFrame) -> DataFrame:
    """Merge history and forecast into one numbered timeline per series, preferring history."""
    sources = {
        "history": truncate_to_hour(stored_history),
        "forecast": truncate_to_hour(stored_forecast),
    }
    dedupe_order = [F.expr("if(source = 'history', row_id, NULL)"), F.desc("row_id")]
    merged = merge_by_priority(sources, SERIES_HOUR_KEYS, dedupe_order)
    return with_position(merged, SERIES_KEYS).selectExpr(
        *SERIES_HOUR_KEYS,
        "position",
        "source",
        *LOAD_MEASURES,
        "lmp",
        "location",
        *ACTUAL_RENEWABLES,
        *FORECAST_RENEWABLES,
        *WEATHER_MEASURES,
    )
