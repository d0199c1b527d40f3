"""Monitoring metrics over full archives, using fixed-size sketches that merge map-side."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.clock import utc_day, whole_periods
from gridframe.operators.dedupe import published, union_with_label
from gridframe.schemas import ACTUAL_RENEWABLES, EVENT_TIME_COLUMNS, SERIES_KEYS
from gridframe.sources.inputs import Inputs

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# HyperLogLog distinct counts use 2**14 registers, for a standard error of 0.8%.
_REGISTER_BITS = 14


def price_quantiles(prices: DataFrame) -> DataFrame:
    """Compute the exact price count, min and max, and four approximate quantiles, per location and market."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    summary = (
        prices.dropna(subset=["location", "market", "spp"])
        .groupBy("location", "market")
        .agg(
            F.expr("count(*) AS n_prices"),
            F.expr("min(spp) AS min_price"),
            F.expr("max(spp) AS max_price"),
            _quantiles("spp", quantiles),
        )
    )
    return _expand_quantile_columns(summary, quantiles)


def publication_delays(readings: DataFrame) -> DataFrame:
    """Summarize seconds from interval start to publication for readings and revisions, per series."""
    quantiles = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}
    delay = whole_periods("interval_start_utc", "publish_time", timedelta(seconds=1))
    summary = (
        published(readings)
        .dropna(how="all", subset=ACTUAL_RENEWABLES)
        .withColumn("delay", delay)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(delay > 3600) AS n_over_hour"),
            F.expr("max(delay) AS max_delay"),
            _quantiles("delay", quantiles),
        )
    )
    return _expand_quantile_columns(summary, quantiles)


def feed_cardinality(feeds: Inputs) -> DataFrame:
    """Count rows and estimate distinct series and intervals per feed, by UTC day and overall (`all`).

    The overall estimates merge the daily sketches, so each feed is scanned only once.
    """
    event_times = {
        name: feed.selectExpr("series_id", f"{EVENT_TIME_COLUMNS[name]} AS time")
        for name, feed in feeds.items()
    }
    return (
        union_with_label(event_times, "feed")
        .filter("time IS NOT NULL")
        .groupBy("feed", utc_day("time").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("series_id", _REGISTER_BITS).alias("series"),
            F.hll_sketch_agg(F.xxhash64("series_id", "time"), _REGISTER_BITS).alias(
                "intervals"
            ),
        )
        .withColumn("period", F.expr("explode(array(string(day), 'all'))"))
        .groupBy("feed", "period")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(series)) AS n_series"),
            F.expr("hll_sketch_estimate(hll_union_agg(intervals)) AS n_intervals"),
        )
    )


def _quantiles(value_col: str, quantiles: Mapping[str, float]) -> Column:
    return F.percentile_approx(
        value_col, list(quantiles.values()), _QUANTILE_ACCURACY
    ).alias("_quantiles")


def _expand_quantile_columns(
    summary: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    quantile_cols = {
        name: F.get("_quantiles", index) for index, name in enumerate(quantiles)
    }
    return summary.withColumns(quantile_cols).drop("_quantiles")
