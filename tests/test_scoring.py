"""Test scoring with the supplied model against a reference implementation."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridframe.defaults import AS_OF
from gridframe.models import features, queries, scoring_run
from gridframe.plans.store import Store, with_storage_columns
from gridframe.schemas import SchemaError
from gridframe.sources.table import Table
from tests.plain_scoring import (
    predictions,
    run_named_query,
)
from tests.support import hour, create_input_df, collect_sorted_rows


@pytest.fixture(scope="module")
def history(rough):
    return run_named_query("hourly_history", rough)


@pytest.fixture(scope="module")
def forecast(rough):
    return run_named_query("hourly_forecast", rough)


@pytest.fixture(scope="module")
def scored(rough, history):
    predictions_pdf = predictions(history, history, rough)
    assert 0.2 < predictions_pdf.predicted_coast.notna().mean() < 1
    return predictions_pdf


def hours(spark, *rows):
    timestamped_rows = [{"date": hour(n), **row} for n, row in enumerate(rows)]
    return create_input_df(spark, "stored_history", timestamped_rows).drop("row_id")


def test_logs_saved_predictions_and_rejects_empty_results(spark, tmp_path):
    def make_stub_model(n_rows):
        prediction_col = F.lit(1.0).alias("predicted_coast")
        return SimpleNamespace(
            predict=lambda df: df.select("*", prediction_col).limit(n_rows)
        )

    store = Store.at(spark, tmp_path)
    forecast_df = create_input_df(
        spark, "stored_forecast", [{"date": hour(n)} for n in range(21, 26)]
    )
    store.forecast.append(with_storage_columns(forecast_df, AS_OF))
    for n_rows in (2, 3, 3):
        scoring_run.predict_run_with(store, AS_OF, make_stub_model(n_rows))
    with pytest.raises(scoring_run.TooFewRowsError):
        scoring_run.predict_run_with(store, AS_OF, make_stub_model(0))
    assert store.predictions.read().count() == 3
    assert collect_sorted_rows(store.log.read(), "total_rows") == [(2,), (3,)]


def test_saved_scaler_updates_after_history_append_or_overwrite(spark, tmp_path):
    def get_temp_stats():
        scaler = scoring_run.current_scaler(table, f"{tmp_path}/scaler")
        return collect_sorted_rows(scaler, "temp_n", "temp_min", "temp_range")

    table = Store.at(spark, tmp_path).history
    table.append(with_storage_columns(hours(spark, {"temp": 10})))
    assert get_temp_stats() == [(1, 10, 1)]
    table.append(
        with_storage_columns(hours(spark, {"date": hour(5), "temp": 4}, {"temp": None}))
    )
    assert get_temp_stats() == get_temp_stats() == [(2, 4, 6)]
    table.overwrite(with_storage_columns(hours(spark, {"temp": 7})))
    assert get_temp_stats() == [(1, 7, 1)]


def test_scaling_does_not_clip_and_uses_unit_range_for_constant_features(spark):
    scaler = features.fit_scaler(
        hours(spark, {"temp": 10, "dew": 5}, {"temp": 30, "dew": 5})
    )
    df = hours(
        spark,
        {"temp": 20, "dew": 5},
        {"temp": 40, "dew": 7},
        {"temp": 1, "series_id": 2},
    )
    scaled_df = features.scale(features.conform(df), scaler)
    assert collect_sorted_rows(scaled_df, "temp", "dew") == [
        (0.5, 0),
        (1.5, 2),
        (None, None),
    ]


def test_hurricane_flag_is_the_only_optional_feature(spark):
    df = hours(spark, {})
    assert collect_sorted_rows(features.conform(df), "is_hurricane") == [(0,)]
    flagged_df = df.withColumn("is_hurricane", F.lit(1))
    assert collect_sorted_rows(features.conform(flagged_df), "is_hurricane") == [(1,)]
    with pytest.raises(SchemaError, match="missing: temp, sealevelpressure"):
        features.conform(df.drop("temp", "pressure"))
