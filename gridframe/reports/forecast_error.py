"""Error metrics for load, wind, solar and weather forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.clock import DAY, whole_periods
from gridframe.operators.blocks import repartition_by_block
from gridframe.operators.dedupe import deduplicate, latest_vintage, deduplicate_vintages
from gridframe.operators.joins import join_lookup
from gridframe.operators.profile import row_per_column
from gridframe.plans.renewables import hourly_renewable_means
from gridframe.plans.weather import newest_weather
from gridframe.schemas import (
    ACTUAL_RENEWABLES,
    FORECAST_RENEWABLES,
    HISTORY_MEASURES,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    SERIES_INTERVAL_KEYS,
    WEATHER_MEASURES,
)
from gridframe.sources.weather import FORECAST_KIND, OBSERVED_KIND, flatten_weather

_IS_PUBLISHED_IN_ADVANCE = "publish_time <= interval_start_utc"


def load_revisions(load_forecasts: DataFrame) -> DataFrame:
    """Compare each interval's earlier load vintages with its final one, by lead time in days."""
    final_vintages = latest_vintage(load_forecasts).selectExpr(
        *SERIES_INTERVAL_KEYS, "publish_time AS final_time", "coast AS final"
    )
    return (
        join_lookup(
            deduplicate_vintages(load_forecasts.filter(_IS_PUBLISHED_IN_ADVANCE)),
            final_vintages,
            SERIES_INTERVAL_KEYS,
        )
        .filter("publish_time < final_time AND coast IS NOT NULL AND final IS NOT NULL")
        .groupBy(*SERIES_KEYS, _lead_days("publish_time", "interval_start_utc"))
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("avg(coast) AS mean_earlier"),
            F.expr("avg(final) AS mean_final"),
            F.expr("avg(abs(coast - final)) AS mean_abs_revision"),
            F.expr("max(abs(coast - final)) AS max_abs_revision"),
        )
    )


def renewable_errors(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute error metrics for on-the-hour wind and solar forecasts against hourly mean actuals."""
    vintages = deduplicate_vintages(forecasts.filter(_IS_PUBLISHED_IN_ADVANCE))
    joined = join_lookup(
        vintages.withColumnRenamed("interval_start_utc", "date"),
        hourly_renewable_means(readings),
        SERIES_HOUR_KEYS,
    ).select("*", _lead_days("publish_time", "date"))
    return _summarize_errors(
        joined, "resource", ["wind", "solar"], "{0}_forecast_mw - actual_{0}_mw"
    )


def weather_errors(responses: DataFrame) -> DataFrame:
    """Compute error metrics for archived weather forecasts against each timestamp's latest observation."""

    def flatten_by_kind(request_kind: str) -> DataFrame:
        filtered = responses.filter(F.col("request_kind") == request_kind)
        return flatten_weather(filtered).filter("date IS NOT NULL")

    observed = newest_weather(flatten_by_kind(OBSERVED_KIND)).selectExpr(
        *SERIES_HOUR_KEYS, f"struct({', '.join(WEATHER_MEASURES)}) AS observed"
    )
    fetched_in_advance = flatten_by_kind(FORECAST_KIND).filter("fetched_at <= date")
    forecasts = deduplicate(
        fetched_in_advance, ["response_id", "date"], ["day_pos", "hour_pos"]
    )
    joined = join_lookup(forecasts, observed, SERIES_HOUR_KEYS).select(
        "*", _lead_days("fetched_at", "date")
    )
    return _summarize_errors(
        joined, "measure", WEATHER_MEASURES, "{0} - observed.{0}"
    ).drop("bias")


def stored_forecast_errors(forecast: DataFrame, history: DataFrame) -> DataFrame:
    """Compare the stored forecast with the history for the same hours, per series and measure."""
    measures_struct = f"struct({', '.join(HISTORY_MEASURES)})"
    renamed = forecast.withColumnsRenamed(
        dict(zip(FORECAST_RENEWABLES, ACTUAL_RENEWABLES))
    )
    joined = renamed.selectExpr(
        *SERIES_HOUR_KEYS, f"{measures_struct} AS _forecast"
    ).join(
        history.selectExpr(*SERIES_HOUR_KEYS, f"{measures_struct} AS _actual"),
        list(SERIES_HOUR_KEYS),
    )
    value_templates = {"forecast": "_forecast.{}", "actual": "_actual.{}"}
    return (
        row_per_column(
            repartition_by_block(joined, SERIES_KEYS),
            SERIES_KEYS,
            "measure",
            HISTORY_MEASURES,
            value_templates,
        )
        .dropna(subset=list(value_templates))
        .groupBy(*SERIES_KEYS, "measure")
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("avg(forecast) AS mean_forecast"),
            F.expr("avg(actual) AS mean_actual"),
            F.expr("avg(abs(forecast - actual)) AS mae"),
            F.expr("max(abs(forecast - actual)) AS max_error"),
        )
    )


def _lead_days(publish_time_col: str, target_time_col: str) -> Column:
    return (
        whole_periods(publish_time_col, target_time_col, DAY)
        .cast("int")
        .alias("lead_days")
    )


def _summarize_errors(
    df: DataFrame, label_col: str, measures: Sequence[str], error_template: str
) -> DataFrame:
    """Compute bias, MAE and RMSE from `error_template`, a SQL expression with `{0}` as the measure name."""
    keys = [*SERIES_KEYS, "lead_days"]
    errors = df.selectExpr(
        *keys, *(f"{error_template.format(name)} AS {name}" for name in measures)
    )
    # Shuffle before unpivoting multiplies the rows. Rebalancing splits a skewed series across tasks.
    return (
        row_per_column(
            errors.hint("rebalance", *keys), keys, label_col, measures, {"error": "{}"}
        )
        .filter("error IS NOT NULL")
        .groupBy(*SERIES_KEYS, label_col, "lead_days")
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("avg(error) AS bias"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
    )
