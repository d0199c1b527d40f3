"""Read run inputs from years of landed feeds, pruning to the day partitions each run needs.

A series' latest auction and latest weather response are used regardless of age. Their partitions
are found by scanning the key columns of those two feeds, so no lookback limit is needed.
"""

from collections.abc import Collection, Iterable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import functions as F

from gridframe.functions.clock import FEATURE_ZONE, days_between, local_date_at
from gridframe.plans.features import (
    BOTH_SIDES,
    FORECAST,
    PAST,
    LatestDays,
    find_latest_days,
    last_offered_hour,
)
from gridframe.plans.load import get_load_window
from gridframe.plans.prices import get_real_time_days
from gridframe.plans.refresh import execute_runs
from gridframe.plans.renewables import get_actuals_window, get_forecast_window
from gridframe.plans.store import Store
from gridframe.schemas import REAL_TIME
from gridframe.session import run_concurrently
from gridframe.sources.inputs import Inputs
from gridframe.sources.landing import REAL_TIME_PRICES, RunLanding
from gridframe.sources.price_days import read_available_days


class LandedInputs(NamedTuple):
    """Input `feeds`, each run's `latest` days, and the reason for each `skipped` real-time day."""

    feeds: Inputs
    latest: dict[datetime, LatestDays]
    skipped: dict[date, str]


def read_landed_inputs(
    landing: RunLanding,
    instants: Sequence[datetime],
    sides: Collection[str] = BOTH_SIDES,
) -> LandedInputs:
    """Read the landing zone partitions required by the runs at `instants`.

    A real-time price partition that is missing or has an unreadable file is skipped entirely, with
    day-ahead prices as the fallback. Any other required file that is unreadable raises an error.
    """
    fetch_days = landing.days(
        "weather_responses", until=local_date_at(max(instants), "UTC")
    )
    archives = {
        "hub_prices": landing.read("hub_prices"),
        "weather_responses": landing.read("weather_responses", fetch_days),
    }
    latest = find_latest_days(archives, instants)
    run_days = [_needed_days(as_of, latest[as_of], sides) for as_of in instants]
    days = {
        name: sorted({day for run in run_days for day in run[name]})
        for name in run_days[0]
    }

    real_time_dfs, skipped = read_available_days(
        landing.spark,
        days.pop(REAL_TIME_PRICES),
        landing.days(REAL_TIME_PRICES),
        lambda day: landing.read(REAL_TIME_PRICES, [day]),
    )
    feeds = {name: landing.read(name, feed_days) for name, feed_days in days.items()}
    for prices in real_time_dfs:
        # This table is real-time only. A literal `market` lets the auction lookup prune these rows.
        prices = prices.withColumn("market", F.lit(REAL_TIME))
        feeds["hub_prices"] = feeds["hub_prices"].unionByName(prices)
    return LandedInputs(feeds, latest, skipped)


def refresh_from_landing(
    landing: RunLanding,
    other_inputs: Inputs,
    store: Store,
    instants: Iterable[datetime],
    trigger: str | None = None,
) -> list[datetime]:
    """Call `execute_runs` with the raw feeds from `landing` and the rest from `other_inputs`."""
    landed = read_landed_inputs(landing, sorted(set(instants)))
    feeds, latest, skipped = _prune_later_partitions(landing, landed)
    return list(
        execute_runs(
            {**other_inputs, **feeds}, store, latest.keys(), trigger, latest, skipped
        )
    )


def _prune_later_partitions(landing: RunLanding, landed: LandedInputs) -> LandedInputs:
    """Prune day partitions beyond the last hour that any run can write.

    Forecasts are only needed up to the last priced hour, and readings up to the last as-of time.
    """
    feeds, latest, skipped = landed
    tasks = [
        partial(last_offered_hour, feeds, run, BOTH_SIDES, latest[run])
        for run in latest
    ]
    last_hours = run_concurrently(landing.spark, *tasks)
    cutoffs = {
        "load_forecasts": max(last_hours),
        "wind_solar_forecasts": max(last_hours),
        "wind_solar_readings": max(latest.keys()),
    }
    pruned_feeds = {
        name: feeds[name].filter(
            F.col(landing.partition) <= local_date_at(end, "UTC").isoformat()
        )
        for name, end in cutoffs.items()
    }
    latest = {
        run: latest[run]._replace(last_hour=hour)
        for run, hour in zip(latest, last_hours)
    }
    return LandedInputs({**feeds, **pruned_feeds}, latest, skipped)


def _needed_days(
    as_of: datetime, latest: LatestDays, sides: Collection[str]
) -> dict[str, list[date]]:
    load_start, load_end = get_load_window(as_of)
    if FORECAST not in sides:
        load_end = as_of + timedelta.resolution
    return {
        "load_forecasts": _utc_days(load_start if PAST in sides else as_of, load_end),
        "wind_solar_readings": (
            _utc_days(*get_actuals_window(as_of)) if PAST in sides else []
        ),
        "wind_solar_forecasts": (
            _utc_days(*get_forecast_window(as_of)) if FORECAST in sides else []
        ),
        "weather_responses": latest.fetches,
        "hub_prices": [*latest.auctions, local_date_at(as_of, FEATURE_ZONE)],
        REAL_TIME_PRICES: get_real_time_days(as_of),
    }


def _utc_days(start: datetime, end: datetime) -> list[date]:
    return days_between(
        local_date_at(start, "UTC"), local_date_at(end - timedelta.resolution, "UTC")
    )
