"""Point-in-time day-ahead forecasts for backtesting without look-ahead bias."""

from datetime import timedelta

from pyspark.sql import DataFrame

from gridframe.functions.clock import (
    DAY,
    LOCAL_ZONE,
    local_day,
    midnight,
    shift_timestamp,
)
from gridframe.operators.dedupe import deduplicate, opening_vintage
from gridframe.operators.resample import truncate_to_hour
from gridframe.plans.prices import IS_DAY_AHEAD, filter_series_hub
from gridframe.schemas import FORECAST_RENEWABLES, LOAD_MEASURES, SERIES_HOUR_KEYS
from gridframe.sources.inputs import Inputs

BACKTEST_INPUTS = (
    "load_forecasts",
    "wind_solar_forecasts",
    "hub_prices",
    "grid_series",
)
# The time of day, in UTC, of the afternoon run.
CUTOFF_TIME = timedelta(hours=20, minutes=30)


def point_in_time_forecasts(
    inputs: Inputs, cutoff_time: timedelta = CUTOFF_TIME, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return load, wind, solar and price as of `cutoff` for each hour with a load forecast.

    The cutoff is `cutoff_time` UTC on the day before the hour's local date. It depends only on the
    hour, so a filter and per-hour deduplication are enough and no range join is needed.
    """
    cutoff = shift_timestamp(
        midnight(local_day("date", zone), "UTC"), cutoff_time - DAY
    )

    def filter_by_cutoff(feed: DataFrame, time_col: str) -> DataFrame:
        return (
            truncate_to_hour(feed, time_col)
            .withColumn("cutoff", cutoff)
            .filter("publish_time <= cutoff")
        )

    load, renewables = (
        opening_vintage(filter_by_cutoff(inputs[name], "interval_start_utc"))
        for name in ("load_forecasts", "wind_solar_forecasts")
    )
    day_ahead = filter_series_hub(inputs["hub_prices"], inputs["grid_series"]).filter(
        IS_DAY_AHEAD
    )
    price = deduplicate(
        filter_by_cutoff(day_ahead, "price_time"), SERIES_HOUR_KEYS, ["row_id"]
    )
    return (
        load.selectExpr(
            *SERIES_HOUR_KEYS,
            "cutoff",
            "publish_time AS load_published",
            *LOAD_MEASURES
        )
        .join(
            renewables.select(*SERIES_HOUR_KEYS, *FORECAST_RENEWABLES),
            list(SERIES_HOUR_KEYS),
            "left",
        )
        .join(
            price.selectExpr(*SERIES_HOUR_KEYS, "spp AS lmp"),
            list(SERIES_HOUR_KEYS),
            "left",
        )
    )
