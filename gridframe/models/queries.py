"""Entry points for scoring and training on a directory of input tables.

Functions that save a model write to `out`, or to a new scratch directory by default. Scoring
functions use the model in `model_tensors` unless another `predictor` is passed.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridframe.defaults import (
    AS_OF,
    DAILY_SCHEDULE,
    LOAD_HOLDOUT_START,
    WIND_HOLDOUT_START,
)
from gridframe.models import features
from gridframe.models.analogues import likely_similar_days, similar_days
from gridframe.models.backtest import backtest_predictions
from gridframe.models.load_shapes import cluster_shapes
from gridframe.models.scoring_run import predict_run
from gridframe.models.smoothing import smoothed_forecast
from gridframe.models.wind_correction import correct_wind
from gridframe.operators.blocks import repartition_by_block
from gridframe.plans.refresh import REFRESH_INPUTS, refresh
from gridframe.plans.store import Store
from gridframe.schemas import SERIES_KEYS
from gridframe.session import run_concurrently, materialize, new_scratch_path
from gridframe.sources.inputs import read_inputs
from gridframe.sources.stored import read_forecast, read_history
from gridframe.sources.table import save


def conform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the stored forecast to the model's 22 features, using their training names."""
    return features.conform(read_forecast(spark, data_dir))


def fit_minmax(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit and save the scaler: each series' historical range of every feature and of load."""
    scaler = save(_fit_history_scaler(spark, data_dir), f"{_folder(spark, out)}/scaler")
    return features.describe_scaler(scaler)


def scale_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the stored forecast's features by each series' historical minimum and range."""
    return features.scale(
        conform_features(spark, data_dir), _fit_history_scaler(spark, data_dir)
    )


def forecast_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how far forecast features fall outside their historical range."""
    return features.range_drift(
        conform_features(spark, data_dir), _fit_history_scaler(spark, data_dir)
    )


def similar_weather_days(
    spark: SparkSession, data_dir: str, k: int = 5, exact: bool = False
) -> DataFrame:
    """Find each forecast day's `k` nearest earlier days by temperature, across all series.

    Unless `exact` is set, the search is approximate: a few percent of the matches are close but
    not true nearest neighbours.
    """
    search = similar_days if exact else likely_similar_days
    return search(read_forecast(spark, data_dir), read_history(spark, data_dir), k)


def cluster_load_shapes(
    spark: SparkSession, data_dir: str, k: int = 6, out: str | None = None
) -> DataFrame:
    """Cluster the daily load curves of all series into up to `k` typical shapes."""
    return cluster_shapes(
        read_history(spark, data_dir), k, f"{_folder(spark, out)}/load_shapes"
    )


def smoothed_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 24 hours per series from load alone, as a fallback for a missing feed or model."""
    return smoothed_forecast(read_history(spark, data_dir))


def correct_wind_forecast(
    spark: SparkSession, data_dir: str, holdout: datetime = WIND_HOLDOUT_START
) -> DataFrame:
    """Fit each series' wind forecast bias and correct its forecasts from `holdout` onward."""
    inputs = read_inputs(
        spark, data_dir, ["wind_solar_forecasts", "wind_solar_readings"]
    )
    return correct_wind(
        inputs["wind_solar_forecasts"], inputs["wind_solar_readings"], holdout
    )


def _fit_history_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.fit_scaler(
        repartition_by_block(read_history(spark, data_dir), SERIES_KEYS)
    )


def _folder(spark: SparkSession, out: str | None) -> str:
    return out or new_scratch_path(spark, "model")
