"""The price feed: 15-minute real-time prices and hourly day-ahead prices at trading hubs.

An hour's real-time price is the mean of its non-null prices, including duplicate rows. Its
day-ahead price comes from the first row received. Real time takes priority even when its price is
null. Both markets are reduced in one aggregation, so choosing between them needs no second
shuffle.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.clock import (
    DAY,
    FEATURE_ZONE,
    LOCAL_ZONE,
    days_between,
    floor_hour,
    from_micros,
    local_day,
    require_instant,
    local_date_at,
    in_time_range,
)
from gridframe.operators.joins import join_lookup
from gridframe.operators.latest import find_latest_days_as_of
from gridframe.operators.resample import truncate_to_hour
from gridframe.schemas import DAY_AHEAD, REAL_TIME, SERIES_KEYS, TRADING_HUB

IS_REAL_TIME = f"market = '{REAL_TIME}'"
IS_DAY_AHEAD = f"market = '{DAY_AHEAD}'"
HUB = ("series_id", "location")
HUB_HOUR_KEYS = (*HUB, "date")


def filter_trading_hubs(prices: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Filter to published trading-hub prices, optionally only those published by `as_of`."""
    hub_prices = prices.filter(
        f"location_type = '{TRADING_HUB}' AND publish_time IS NOT NULL"
    )
    return (
        hub_prices
        if as_of is None
        else hub_prices.filter(F.col("publish_time") <= require_instant(as_of))
    )


def filter_series_hub(prices: DataFrame, grid_series: DataFrame) -> DataFrame:
    """Filter prices to each series' hub in `grid_series`. Unlisted series are dropped."""
    hub_lookup = grid_series.selectExpr("series_id", "hub AS location")
    return join_lookup(filter_trading_hubs(prices), hub_lookup, HUB, "left_semi")


def to_partial_aggregates(hub_prices: DataFrame) -> DataFrame:
    """Convert each price row to an hourly partial aggregate for `aggregate_price_totals`."""
    valid_prices = hub_prices.filter(
        f"location IS NOT NULL AND ({IS_REAL_TIME} OR {IS_DAY_AHEAD})"
    )
    return truncate_to_hour(valid_prices, "price_time").selectExpr(
        *HUB_HOUR_KEYS,
        f"bigint({IS_REAL_TIME}) AS real_time_rows",
        f"bigint({IS_REAL_TIME} AND spp IS NOT NULL) AS real_time_prices",
        f"if({IS_REAL_TIME}, spp, NULL) AS real_time_sum",
        f"bigint({IS_DAY_AHEAD}) AS day_ahead_rows",
        f"if({IS_DAY_AHEAD}, row_id, NULL) AS day_ahead_id",
        f"if({IS_DAY_AHEAD}, spp, NULL) AS day_ahead",
    )


def aggregate_price_totals(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per hub and hour.

    The output has the same columns as the input, so it can be re-aggregated.
    """
    return partial_aggregates.groupBy(*HUB_HOUR_KEYS).agg(
        F.expr("sum(real_time_rows) AS real_time_rows"),
        F.expr("sum(real_time_prices) AS real_time_prices"),
        F.expr("sum(real_time_sum) AS real_time_sum"),
        F.expr("sum(day_ahead_rows) AS day_ahead_rows"),
        F.expr("min(day_ahead_id) AS day_ahead_id"),
        F.expr("min_by(day_ahead, day_ahead_id) AS day_ahead"),
    )


def resolve_prices(totals: DataFrame) -> DataFrame:
    """Add the `real_time` price and the selected market's name (`source`), `lmp` and `n_rows`."""
    return totals.selectExpr(
        "*", "try_divide(real_time_sum, real_time_prices) AS real_time"
    ).selectExpr(
        "*",
        "if(real_time_rows > 0, 'real_time', 'day_ahead') AS source",
        "if(real_time_rows > 0, real_time, day_ahead) AS lmp",
        "if(real_time_rows > 0, real_time_rows, day_ahead_rows) AS n_rows",
    )


def hourly_prices(prices: DataFrame) -> DataFrame:
    """Compute the real-time, day-ahead and selected price for each trading hub and hour."""
    return resolve_prices(
        aggregate_price_totals(to_partial_aggregates(filter_trading_hubs(prices)))
    )


def merged_price_curve(prices: DataFrame) -> DataFrame:
    """Return one price per series, trading hub and hour, preferring real-time over day-ahead."""
    return hourly_prices(prices).select(*HUB_HOUR_KEYS, "source", "lmp", "n_rows")


def find_latest_auction_days(
    prices: DataFrame, as_of_times: Sequence[datetime]
) -> list[list[date]]:
    """For each as-of time, find every series' latest auction day, with no lookback limit."""
    auctions = filter_trading_hubs(prices).filter(IS_DAY_AHEAD)
    return find_latest_days_as_of(
        auctions, SERIES_KEYS, F.col("market_day"), "publish_time", as_of_times
    )


def get_real_time_days(as_of: datetime, lookback_days: int = 1) -> list[date]:
    """Return the market days for which a run at `as_of` reads real-time prices."""
    run_date = local_date_at(as_of, FEATURE_ZONE)
    return days_between(run_date - lookback_days * DAY, run_date)


def summarize_price_days(
    prices: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Summarize the hub prices available to runs at `as_of_times` by series, market and day.

    Each row holds its day's earliest `publish_time` and latest `price_time`, and never spans local
    midnight. Used in place of the raw prices, the summary yields the same latest auction days.
    When `before` is a local midnight, `find_last_priced_hour` may return a later hour from the
    summary than from the raw prices, but never an earlier one.
    """
    real_time_days = sorted(
        {day for as_of in as_of_times for day in get_real_time_days(as_of)}
    )
    return (
        filter_trading_hubs(prices, max(as_of_times))
        .filter(
            F.expr(IS_DAY_AHEAD)
            | (F.expr(IS_REAL_TIME) & F.col("market_day").isin(real_time_days))
        )
        .withColumn("local_day", local_day("price_time", LOCAL_ZONE))
        .groupBy(*SERIES_KEYS, "location_type", "market", "market_day", "local_day")
        .agg(
            F.expr("min(publish_time) AS publish_time"),
            F.expr("max(price_time) AS price_time"),
        )
    )


def latest_day_ahead_prices(prices: DataFrame, as_of: datetime) -> DataFrame:
    """Return hourly day-ahead prices at all hubs for each series' latest auction day."""
    auctions = _filter_day_ahead_prices(
        prices, as_of, *find_latest_auction_days(prices, [as_of])
    )
    latest = join_lookup(
        auctions, _filter_latest_auction(auctions), SERIES_KEYS
    ).filter("market_day = latest_day")
    return (
        truncate_to_hour(latest, "price_time")
        .filter("location IS NOT NULL")
        .groupBy(*HUB_HOUR_KEYS, "market_day")
        .agg(F.expr("min_by(spp, row_id) AS lmp"))
    )


def build_price_feed(
    prices: DataFrame,
    grid_series: DataFrame,
    as_of: datetime,
    lookback_days: int = 1,
    days: Sequence[date] | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Build each series' hourly price at its own hub from the prices published by `as_of`.

    Each hour uses, in priority order: the real-time price from today or the previous
    `lookback_days` days, today's day-ahead price, then the latest auction price. Missing real-time
    days are allowed. Prices are read in one scan of those days. `days` and `outline` are optional
    precomputed results of `find_latest_auction_days` and `summarize_price_days`.
    """
    outline = prices if outline is None else outline
    days = find_latest_auction_days(outline, [as_of])[0] if days is None else days
    run_date = local_date_at(as_of, FEATURE_ZONE)
    is_today = f"market_day = DATE '{run_date}'"
    lmp_expr = f"""CASE
        WHEN bool_or({IS_REAL_TIME}) THEN avg(spp) FILTER (WHERE {IS_REAL_TIME})
        WHEN bool_or({is_today}) THEN min_by(spp, row_id) FILTER (WHERE {is_today})
        ELSE min_by(spp, row_id) END AS lmp"""
    candidates = _filter_candidate_prices(prices, as_of, days, lookback_days)
    hub_lookup = grid_series.selectExpr("series_id", "hub AS location").join(
        _filter_latest_auction(_filter_day_ahead_prices(outline, as_of, days)),
        list(SERIES_KEYS),
        "left",
    )
    return (
        truncate_to_hour(join_lookup(candidates, hub_lookup, HUB), "price_time")
        .filter(f"{IS_REAL_TIME} OR {is_today} OR market_day = latest_day")
        .groupBy("series_id", "date", "location")
        .agg(F.expr(lmp_expr))
        .select("series_id", "date", "lmp", "location")
    )


def find_last_priced_hour(
    prices: DataFrame, as_of: datetime, days: Sequence[date], before: datetime
) -> datetime | None:
    """Return a run's last priced hour from `as_of` until `before`, across all series and hubs.

    `days` are the run's auction days from `find_latest_auction_days`.
    """
    upcoming_prices = _filter_candidate_prices(prices, as_of, days).filter(
        in_time_range("price_time", as_of, before)
    )
    (last_hour_micros,) = upcoming_prices.select(
        F.unix_micros(floor_hour(F.max("price_time")))
    ).first()
    return None if last_hour_micros is None else from_micros(last_hour_micros)


def _filter_candidate_prices(
    prices: DataFrame, as_of: datetime, days: Sequence[date], lookback_days: int = 1
) -> DataFrame:
    return filter_trading_hubs(prices, as_of).filter(
        (
            F.expr(IS_REAL_TIME)
            & F.col("market_day").isin(get_real_time_days(as_of, lookback_days))
        )
        | (
            F.expr(IS_DAY_AHEAD)
            & F.col("market_day").isin(local_date_at(as_of, FEATURE_ZONE), *days)
        )
    )


def _filter_day_ahead_prices(
    prices: DataFrame, as_of: datetime, days: Sequence[date]
) -> DataFrame:
    return filter_trading_hubs(prices, as_of).filter(
        F.expr(IS_DAY_AHEAD) & F.col("market_day").isin(list(days))
    )


def _filter_latest_auction(auctions: DataFrame) -> DataFrame:
    """Return each series' latest market day across all its hubs."""
    return auctions.groupBy(*SERIES_KEYS).agg(F.expr("max(market_day) AS latest_day"))
