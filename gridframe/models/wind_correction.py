"""Per-series bias correction for wind forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.clock import HOUR, floor_hour, require_instant
from gridframe.operators.dedupe import latest_vintage
from gridframe.operators.joins import join_hourly, join_lookup
from gridframe.plans.renewables import hourly_renewable_means
from gridframe.schemas import SERIES_KEYS, SERIES_HOUR_KEYS


def correct_wind(
    forecasts: DataFrame, readings: DataFrame, holdout: datetime, min_pairs: int = 24
) -> DataFrame:
    """Regress actual on forecast wind before `holdout`, and correct the forecasts from then on.

    A series with fewer than `min_pairs` training pairs, or a constant forecast, uses slope 1 and
    intercept 0. Corrected values are clipped at 0.
    """
    interval_start = F.col("interval_start_utc")
    hourly = (
        latest_vintage(forecasts.filter(interval_start == floor_hour(interval_start)))
        .filter("wind_forecast_mw IS NOT NULL")
        .selectExpr(*SERIES_KEYS, "interval_start_utc AS date", "wind_forecast_mw")
    )
    is_training = F.col("date") < require_instant(holdout)
    actuals = hourly_renewable_means(readings.filter(interval_start < holdout + HOUR))
    is_usable = (
        f"count(*) >= {min_pairs} AND min(wind_forecast_mw) < max(wind_forecast_mw)"
    )
    coefficients = (
        join_hourly(
            [hourly.filter(is_training), actuals.filter("actual_wind_mw IS NOT NULL")],
            SERIES_KEYS,
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr(f"{is_usable} AS is_usable"),
            F.expr("regr_intercept(actual_wind_mw, wind_forecast_mw) AS intercept"),
            F.expr("regr_slope(actual_wind_mw, wind_forecast_mw) AS slope"),
        )
    )
    return (
        join_lookup(hourly.filter(~is_training), coefficients, SERIES_KEYS, "left")
        .selectExpr(
            *SERIES_HOUR_KEYS,
            "wind_forecast_mw",
            "coalesce(n_pairs, 0) AS n_pairs",
            "if(is_usable, intercept, 0) AS intercept",
            "if(is_usable, slope, 1) AS slope",
        )
        .selectExpr(
            "*", "greatest(0D, intercept + slope * wind_forecast_mw) AS corrected_mw"
        )
    )
