"""Price reports: the day-ahead to real-time spread, and price spike episodes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.clock import LOCAL_ZONE, local_day
from gridframe.operators.chains import to_intervals, merge_intervals
from gridframe.operators.dedupe import keep_last
from gridframe.plans.prices import HUB, IS_REAL_TIME, filter_series_hub, hourly_prices
from gridframe.schemas import SERIES_KEYS

_SETTLEMENT_INTERVAL = timedelta(minutes=15)


def market_spread(prices: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Summarize the day-ahead to real-time spread per hub and local day, for hours with both prices."""
    return (
        hourly_prices(prices)
        .filter("real_time IS NOT NULL AND day_ahead IS NOT NULL")
        .groupBy(*HUB, local_day("date", zone).alias("local_day"))
        .agg(
            F.expr("count(*) AS n_hours"),
            F.expr("avg(real_time) AS mean_real_time"),
            F.expr("avg(day_ahead) AS mean_day_ahead"),
            F.expr("avg(abs(real_time - day_ahead)) AS mean_abs_spread"),
            F.expr("max(abs(real_time - day_ahead)) AS max_abs_spread"),
        )
    )


def spike_episodes(
    prices: DataFrame, grid_series: DataFrame, threshold: float
) -> DataFrame:
    """Find episodes of consecutive real-time prices at or above `threshold` at each series' hub."""
    real_time = filter_series_hub(prices, grid_series).filter(
        f"{IS_REAL_TIME} AND price_time IS NOT NULL"
    )
    latest_prices = keep_last(
        real_time, [*SERIES_KEYS, "price_time"], ["publish_time", "row_id"]
    )
    # Negate the price so that min(peak) picks the highest price, breaking ties by earliest time.
    spikes = latest_prices.filter(F.col("spp") >= threshold).selectExpr(
        *SERIES_KEYS,
        "price_time",
        "spp AS price_sum",
        "struct(-spp AS negated, price_time) AS peak",
    )
    aggregations = {"price_sum": F.sum("price_sum"), "peak": F.min("peak")}
    episodes = merge_intervals(
        to_intervals(spikes, "price_time"),
        SERIES_KEYS,
        _SETTLEMENT_INTERVAL,
        aggregations,
    )
    return episodes.selectExpr(
        *SERIES_KEYS,
        "first_time",
        "last_time",
        "n_intervals",
        "price_sum / n_intervals AS mean_price",
        "-peak.negated AS peak_price",
        "peak.price_time AS peak_time",
    )
