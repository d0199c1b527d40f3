"""Score the forecast written by a refresh and save the predictions to the store."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.clock import local_date_at
from gridframe.models.features import SEQUENCE_LENGTH, fit_scaler, merge_scalers
from gridframe.models.load_model import LoadModel
from gridframe.models.scoring import Predictor, predict
from gridframe.plans.store import Store
from gridframe.schemas import SERIES_KEYS
from gridframe.session import materialize
from gridframe.sources.days import list_days_from, with_utc_day
from gridframe.sources.table import Table

logger = logging.getLogger(__name__)


class TooFewRowsError(ValueError):
    """No series has enough rows for a single prediction."""


def predict_run(store: Store, as_of: datetime, predictor: Predictor) -> None:
    """Predict load for the forecast rows written at `as_of`, save the result and log the run.

    The predictions table is left unchanged if no series has a full input sequence.
    """
    forecast = read_run_forecast(store, as_of)
    if (
        forecast.groupBy(*SERIES_KEYS)
        .count()
        .filter(F.col("count") >= SEQUENCE_LENGTH)
        .isEmpty()
    ):
        raise TooFewRowsError(
            f"no series has {SEQUENCE_LENGTH} forecast rows as of {as_of}"
        )
    scaler = current_scaler(store.history, f"{store.folder}/history_scaler")
    _save_predictions(store, as_of, predict(forecast, scaler, predictor))


def predict_run_with(store: Store, as_of: datetime, model: LoadModel) -> None:
    """Like `predict_run`, but with a trained model that applies its own scaling."""
    predictions = materialize(model.predict(read_run_forecast(store, as_of)))
    if predictions.isEmpty():
        raise TooFewRowsError(
            f"the model predicts none of the forecast rows as of {as_of}"
        )
    _save_predictions(store, as_of, predictions)


def current_scaler(history: Table, path: str) -> DataFrame:
    """Update and return the scaler for `history`, stored as a table at `path`.

    If the history has only had appends since the scaler was saved, only the new rows are read.
    """
    try:
        saved_scaler = Table.open(history.spark, path)
        changes = history.changes_since(saved_scaler.version().notes.get("history"))
    except FileNotFoundError:
        changes = None
    if changes is None or changes.removed is not None:
        scaler = fit_scaler(history.read())
    else:
        scaler = merge_scalers([saved_scaler.read(), fit_scaler(changes.added)])
    table = Table.like(scaler, path)
    table.overwrite(scaler, history=history.version().stamp)
    return table.read()


def read_run_forecast(store: Store, as_of: datetime) -> DataFrame:
    """Read the forecast rows written by the run at `as_of`."""
    forecast_days = list_days_from(
        store.forecast, local_date_at(as_of, "UTC").isoformat()
    )
    return store.forecast.read(forecast_days).filter(F.col("written_as_of") == as_of)


def _save_predictions(store: Store, as_of: datetime, predictions: DataFrame) -> None:
    store.predictions.overwrite(with_utc_day(predictions))
    store.log.record_predictions(as_of, store.predictions.read())
    logger.info("saved the predictions as of %s to %s", as_of, store.predictions.path)
