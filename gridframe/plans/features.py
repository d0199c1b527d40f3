"""Hourly features built by aligning and joining the load, price, renewables and weather feeds.

A run at `as_of` has two *sides*: past and forecast. Load, price and weather are split at `as_of`.
Wind and solar are not split by time: actuals go to the past side and forecasts to the forecast
side, and the join drops the out-of-range hours of both.
"""

from collections.abc import Sequence
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.calendar import with_calendar
from gridframe.functions.clock import (
    HOUR,
    LOCAL_ZONE,
    floor_hour,
    require_instant,
    local_date_at,
)
from gridframe.operators.dedupe import deduplicate, union_with_label
from gridframe.operators.joins import join_hourly
from gridframe.plans.load import load_feed, get_load_window
from gridframe.plans.prices import (
    find_latest_auction_days,
    find_last_priced_hour,
    build_price_feed,
    summarize_price_days,
)
from gridframe.plans.renewables import renewable_actuals, renewable_forecast
from gridframe.plans.weather import find_latest_fetch_days, build_weather_feed
from gridframe.schemas import (
    FORECAST_VALUES,
    HISTORY_VALUES,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
)
from gridframe.session import run_concurrently, materialize
from gridframe.sources.inputs import Inputs
from gridframe.sources.weather import FORECAST_KIND

PAST = "past"
FORECAST = "forecast"
BOTH_SIDES = (PAST, FORECAST)
SIDE_VALUES = {PAST: HISTORY_VALUES, FORECAST: FORECAST_VALUES}

_SHARED_INPUTS = ("load_forecasts", "hub_prices", "grid_series", "weather_responses")
PAST_INPUTS = (*_SHARED_INPUTS, "wind_solar_readings")
FORECAST_INPUTS = (*_SHARED_INPUTS, "wind_solar_forecasts")
RUN_INPUTS = (*_SHARED_INPUTS, "wind_solar_readings", "wind_solar_forecasts")


class LatestDays(NamedTuple):
    """The days containing each series' latest `auctions` and weather `fetches` for a run.

    `outline` is the `summarize_price_days` result used to find the auctions, if any.
    `last_hour` is the run's `last_offered_hour`, if already computed.
    """

    auctions: list[date]
    fetches: list[date]
    outline: DataFrame | None = None
    last_hour: datetime | None = None


def find_latest_days(
    inputs: Inputs, as_of_times: Sequence[datetime]
) -> dict[datetime, LatestDays]:
    """Find the `LatestDays` for each run in a single scan of each archive's key columns."""
    prices = inputs["hub_prices"]
    responses = inputs["weather_responses"]
    auction_days, fetch_days = run_concurrently(
        prices.sparkSession,
        lambda: find_latest_auction_days(prices, as_of_times),
        lambda: find_latest_fetch_days(responses, as_of_times),
    )
    return dict(zip(as_of_times, map(LatestDays, auction_days, fetch_days)))


def find_latest_days_with_summary(
    inputs: Inputs, as_of_times: Sequence[datetime]
) -> dict[datetime, LatestDays]:
    """Run `find_latest_days` and attach a price summary so each run scans the prices only once."""
    price_summary = materialize(summarize_price_days(inputs["hub_prices"], as_of_times))
    latest = find_latest_days({**inputs, "hub_prices": price_summary}, as_of_times)
    return {
        as_of: days._replace(outline=price_summary) for as_of, days in latest.items()
    }


def split_past_forecast(
    df: DataFrame, as_of: datetime, sides: Sequence[str] = BOTH_SIDES
) -> DataFrame:
    """Add a `side` column and filter to `sides`. Rows at or before `as_of` are labelled past."""
    is_past = F.col("date") <= require_instant(as_of)
    if len(sides) == 1:
        side_filter = is_past if sides[0] == PAST else ~is_past
        return df.filter(side_filter).withColumn("side", F.lit(sides[0]))
    side = F.when(is_past, PAST).otherwise(FORECAST)
    return df.filter("date IS NOT NULL").withColumn("side", side)


def build_hourly_feeds(
    inputs: Inputs,
    as_of: datetime,
    sides: Sequence[str] = BOTH_SIDES,
    latest: LatestDays | None = None,
    last_hour: datetime | None = None,
) -> dict[str, DataFrame]:
    """Build a run's `load`, `price`, `renewables` and `weather` feeds.

    Rows are split by side and then truncated to the hour. Load and weather may contain duplicate
    hours, ordered by their `arrival` column. Pass `last_hour` to avoid processing later hours when
    they are not needed.
    """
    latest = latest or find_latest_days(inputs, [as_of])[as_of]
    last_day = None
    if last_hour is not None:
        last_day = local_date_at(last_hour, LOCAL_ZONE)
        within_horizon = F.col("interval_start_utc") < last_hour + HOUR
        forecast_names = inputs.keys() & {"load_forecasts", "wind_solar_forecasts"}
        inputs = {
            **inputs,
            **{name: inputs[name].filter(within_horizon) for name in forecast_names},
        }
    load = load_feed(inputs["load_forecasts"], as_of)
    prices = inputs["hub_prices"]
    grid_series = inputs["grid_series"]
    price = build_price_feed(
        prices, grid_series, as_of, days=latest.auctions, outline=latest.outline
    )
    responses = inputs["weather_responses"]
    weather = build_weather_feed(
        responses, as_of, days=latest.fetches, last_day=last_day
    )
    renewables = {}
    if PAST in sides:
        renewables[PAST] = renewable_actuals(inputs["wind_solar_readings"], as_of)
    if FORECAST in sides:
        renewables[FORECAST] = renewable_forecast(inputs["wind_solar_forecasts"], as_of)

    def split_and_truncate(feed: DataFrame, arrival_expr: str) -> DataFrame:
        columns = {"arrival": F.expr(arrival_expr), "date": floor_hour("date")}
        return split_past_forecast(feed, as_of, sides).withColumns(columns)

    return {
        "load": split_and_truncate(load, "date"),
        "price": split_past_forecast(price, as_of, sides),
        "renewables": union_with_label(renewables, "side"),
        "weather": split_and_truncate(
            weather, f"struct(request_kind = '{FORECAST_KIND}', day_pos, hour_pos)"
        ),
    }


def build_feature_table(
    inputs: Inputs, as_of: datetime, side: str, latest: LatestDays | None = None
) -> DataFrame:
    """Join one side's feeds on series and hour, and add calendar features.

    Hours missing from any feed are dropped, so day-ahead prices limit the forecast horizon.
    Duplicate hours in load or weather fan out to one row per combination.
    """
    feeds = build_hourly_feeds(inputs, as_of, [side], latest).values()
    joined = join_hourly((feed.drop("side", "arrival") for feed in feeds), SERIES_KEYS)
    return with_calendar(joined.selectExpr(*SERIES_HOUR_KEYS, *SIDE_VALUES[side]))


def last_offered_hour(
    inputs: Inputs, as_of: datetime, sides: Sequence[str], latest: LatestDays
) -> datetime:
    """Return an upper bound on a batch's hours: the hour of `as_of` or the last priced hour."""
    as_of_hour = require_instant(as_of).astimezone(timezone.utc)
    as_of_hour = as_of_hour.replace(minute=0, second=0, microsecond=0)
    if FORECAST not in sides:
        return as_of_hour
    _, end = get_load_window(as_of)
    prices = inputs["hub_prices"] if latest.outline is None else latest.outline
    return find_last_priced_hour(prices, as_of, latest.auctions, end) or as_of_hour


def build_run_batch(
    inputs: Inputs,
    as_of: datetime,
    sides: Sequence[str] = BOTH_SIDES,
    latest: LatestDays | None = None,
) -> DataFrame:
    """Build a run's batch for the stored tables, with one row per `side`, series and hour.

    For duplicate hours, the past side keeps the first row and the forecast side keeps the last.
    Deduplicating before the join prevents fan-out. Both sides share one scan of each feed.

    The other forecasts extend days beyond the last price. The join would drop those hours anyway,
    so they are filtered out before the sort and shuffle.
    """
    latest = latest or find_latest_days(inputs, [as_of])[as_of]
    last_hour = latest.last_hour or last_offered_hour(inputs, as_of, sides, latest)
    keys = [*SERIES_KEYS, "side"]
    dedupe_order = [F.expr(f"if(side = '{PAST}', arrival, NULL)"), F.desc("arrival")]
    feeds = build_hourly_feeds(inputs, as_of, sides, latest, last_hour)
    for name in ("load", "weather"):
        feeds[name] = deduplicate(feeds[name], [*keys, "date"], dedupe_order).drop(
            "arrival"
        )
    value_cols = dict.fromkeys(name for side in sides for name in SIDE_VALUES[side])
    return join_hourly(feeds.values(), keys).selectExpr(*keys, "date", *value_cols)
