"""Point-in-time backtesting: replay the scoring run at each timestamp in a schedule."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.clock import local_date_at
from gridframe.models.features import TARGET
from gridframe.models.scoring import Predictor, predict
from gridframe.models.scoring_run import current_scaler, read_run_forecast
from gridframe.plans.refresh import execute_runs
from gridframe.plans.store import Store
from gridframe.schemas import (
    BIGINT,
    DOUBLE,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    TIMESTAMP,
    struct,
)
from gridframe.session import materialize
from gridframe.sources.days import list_days_from
from gridframe.sources.inputs import Inputs
from gridframe.sources.table import Table, save

_PREDICTIONS_SCHEMA = struct(
    as_of=TIMESTAMP,
    series_id=BIGINT,
    date=TIMESTAMP,
    predicted_coast=DOUBLE,
    published_coast=DOUBLE,
)


class BacktestResult(NamedTuple):
    """All runs' `predictions`, with published forecasts and actuals, and `errors` per series."""

    predictions: DataFrame
    errors: DataFrame


def backtest_predictions(
    inputs: Inputs, store: Store, schedule: Sequence[datetime], predictor: Predictor
) -> BacktestResult:
    """Refresh `store` at each scheduled timestamp and predict from its state at that point.

    The store must have no previous runs. Each run sees only data published by its as-of time, and
    makes no predictions without a complete input sequence. Results are written to the store's
    `backtest_predictions` and `backtest_errors` tables.
    """
    if store.log.last_run() is not None:
        raise ValueError(
            f"{store.folder} has had runs, whose rows a backtest would see too early"
        )
    spark = store.history.spark
    predictions_table = Table(
        spark, f"{store.folder}/backtest_predictions", _PREDICTIONS_SCHEMA
    )
    for as_of in execute_runs(inputs, store, schedule):
        scaler = current_scaler(store.history, f"{store.folder}/history_scaler")
        scored = predict(
            read_run_forecast(store, as_of), scaler, predictor, keep=[TARGET]
        )
        predictions_table.append(
            scored.withColumns(
                {"as_of": F.lit(as_of), "published_coast": F.col(TARGET)}
            )
        )

    history_days = list_days_from(
        store.history, local_date_at(min(schedule), "UTC").isoformat()
    )
    actuals = store.history.read(history_days).selectExpr(
        *SERIES_HOUR_KEYS, f"{TARGET} AS later_coast"
    )
    joined = predictions_table.read().join(actuals, list(SERIES_HOUR_KEYS), "left")
    predictions = materialize(joined.select(*_PREDICTIONS_SCHEMA.names, "later_coast"))
    return BacktestResult(
        predictions,
        save(_error_metrics(predictions), f"{store.folder}/backtest_errors"),
    )


def _error_metrics(predictions: DataFrame) -> DataFrame:
    """Compute both forecasts' MSE and MAE per series, over hours that have both and an actual."""
    metrics = [F.count("*").alias("n_hours")]
    for source in ("predicted", "published"):
        error = F.col(f"{source}_coast") - F.col("later_coast")
        metrics.append(F.avg(error * error).alias(f"{source}_mse"))
        metrics.append(F.avg(F.abs(error)).alias(f"{source}_mae"))
    return predictions.dropna().groupBy(*SERIES_KEYS).agg(*metrics)
