"""Resampling of stock bars to hourly closing prices, including nights and weekends.

The range and hourly grid use the exchange's wall-clock time, ignoring its UTC offset. Filling
introduces look-ahead bias: a close is labelled with the start of its hour, and hours before the
first bar are backward-filled. These series are therefore only for context and charts, and are
excluded from the feature tables.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.clock import (
    FEATURE_ZONE,
    HOUR,
    as_utc,
    floor_hour,
    format_instant,
)
from gridframe.functions.time_text import parse_instant, parse_wall_clock
from gridframe.operators.dedupe import union_by_name
from gridframe.operators.evaluation import with_computed
from gridframe.operators.resample import fill_hourly
from gridframe.session import materialize


class InvalidBarsError(ValueError):
    """Raised in strict mode when a bar timestamp is unparseable or an hour has multiple bars."""


@dataclass(frozen=True)
class RegularSeries:
    """Hourly `prices` and per-ticker counts of data quality issues (`faults`).

    `n_unreadable` counts bars with unparseable timestamps, `n_crowded_hours` counts hours with
    multiple distinct bars, and `n_null_prices` counts prices that are still null after filling.
    """

    prices: DataFrame
    faults: DataFrame


def regular_price_series(
    bars: DataFrame,
    start: datetime,
    end: datetime,
    tickers: Collection[str] | None = None,
    strict: bool = False,
) -> RegularSeries:
    """Resample closing prices to every hour from `start` to `end`, both naive wall-clock times.

    Only bars in [`start`, `end`) are used. If an hour has multiple bars, the latest is kept.
    """
    if start.tzinfo or end.tzinfo or end < start:
        raise ValueError(f"{start} to {end} is not a range of wall clocks")
    if tickers is not None:
        bars = bars.filter(F.col("ticker").isin(*tickers))
    # Treat wall-clock times as UTC so that DST transitions do not skip or repeat an hour.
    start_utc, end_utc = (bound.replace(tzinfo=timezone.utc) for bound in (start, end))
    timestamp = F.col("time")
    hourly_bars = materialize(
        bars.transform(
            with_computed, "time", as_utc(parse_wall_clock(F.col("bar_time")))
        )
        .filter(timestamp.isNull() | ((timestamp >= start_utc) & (timestamp < end_utc)))
        .groupBy("ticker", floor_hour(timestamp).alias("date"))
        .agg(
            F.expr("max_by(close_price, struct(time, row_id)) AS price"),
            F.expr("count(DISTINCT row_id) AS n_bars"),
        )
    )
    violations = hourly_bars.filter("date IS NULL OR n_bars > 1").selectExpr(
        "ticker",
        "if(date IS NULL, n_bars, 0) AS n_unreadable",
        "bigint(date IS NOT NULL) AS n_crowded_hours",
    )
    if strict:
        _raise_on_invalid_bars(violations)

    span = (start_utc.replace(minute=0, second=0, microsecond=0), end_utc)
    prices = fill_hourly(hourly_bars, ["ticker"], ["price"], span).select(
        "ticker", format_instant("date", "UTC").alias("date"), "price"
    )
    # One non-null price fills a ticker's entire range, so the remaining nulls can be counted
    # without running the fill.
    n_hours = (span[1] - span[0]) // HOUR + 1
    n_null_prices = F.expr(f"if(count(price) = 0, {n_hours}L, 0L) AS n_null_prices")
    null_counts = (
        hourly_bars.filter("date IS NOT NULL").groupBy("ticker").agg(n_null_prices)
    )
    count_cols = ("n_unreadable", "n_crowded_hours", "n_null_prices")
    faults = (
        union_by_name([violations, null_counts])
        .groupBy("ticker")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
    )
    return RegularSeries(prices, faults)


def standardize_times(bars: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each distinct bar's timestamp into `wall_clock`, `instant` and its hour (`date`).

    `date_text` is that hour formatted in UTC-5. Unparseable timestamps produce nulls, or fail the
    job if `strict` is set.
    """
    raw_time = F.col("bar_time")
    return (
        bars.select("row_id", "ticker", "bar_time")
        .distinct()
        .select(
            "row_id",
            "ticker",
            parse_wall_clock(raw_time, strict).alias("wall_clock"),
            parse_instant(raw_time, strict).alias("instant"),
        )
        .withColumn("date", floor_hour("instant"))
        .withColumn("date_text", format_instant("date", FEATURE_ZONE))
    )


def _raise_on_invalid_bars(violations: DataFrame) -> None:
    n_unparseable, n_multi_bar_hours, ticker = violations.selectExpr(
        "sum(n_unreadable)", "sum(n_crowded_hours)", "min(ticker)"
    ).first()
    if ticker is not None:
        raise InvalidBarsError(
            f"{n_unparseable} unreadable times and {n_multi_bar_hours} hours with several bars, as in {ticker}"
        )
