"""Reference pandas implementation of feature scaling and per-sequence scoring."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from gridframe import equivalent_sql
from gridframe.models.features import MODEL_FEATURES
from tests.support import run_duckdb_query

FEATURES = list(MODEL_FEATURES)


def run_named_query(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named SQL query in DuckDB and return a pandas DataFrame."""
    return run_duckdb_query(equivalent_sql.build_statement(name), data_dir).to_pandas()


def to_arrow_table(pdf: pd.DataFrame) -> pa.Table:
    """Convert a pandas DataFrame to an Arrow table, mapping NaN to null."""
    return pa.Table.from_pandas(pdf, preserve_index=False)


def with_features(hourly_pdf: pd.DataFrame) -> pd.DataFrame:
    """Add the model features to history or forecast rows and sort by series and timestamp."""
    local_time = (hourly_pdf.date - pd.Timedelta(hours=5)).dt
    renames = {"pressure": "sealevelpressure"}
    for source in ("wind", "solar"):
        renames |= dict.fromkeys(
            [f"{source}_forecast_mw", f"{source}_mw"], f"actual_{source}_mw"
        )
    date_parts = ("year", "month", "day", "dayofweek", "hour")
    calendar = {part: getattr(local_time, part) for part in date_parts}
    return (
        hourly_pdf.rename(columns=renames)
        .assign(**calendar, is_weekend=(local_time.dayofweek >= 5) * 1, is_hurricane=0)
        .assign(hour_sin=np.sin(2 * np.pi * local_time.hour / 24).round(12))
        .sort_values(["series_id", "date"])
    )


def load_reference_lstm(data_dir: str):
    """Load the LSTM from `data_dir` and return a function that scores a sequence or a batch."""
    rows = pq.read_table(f"{data_dir}/model_tensors.parquet").to_pylist()
    weights = {
        row["tensor"]: np.reshape(row["weights"], (row["n_rows"], -1)) for row in rows
    }

    def sigmoid(x):
        return np.exp(-np.logaddexp(0, -x))

    def predict(sequence):
        h = c = np.zeros(8)
        for x in np.moveaxis(sequence, -2, 0):
            z = (
                x @ weights["kernel"]
                + h @ weights["recurrent_kernel"]
                + weights["bias"][0]
            )
            i, f, g, o = np.split(z, 4, axis=-1)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
        return h @ weights["dense_kernel"][:, 0] + weights["dense_bias"][0, 0]

    return np.errstate(invalid="ignore")(predict)


def scaled_sequences(pdf: pd.DataFrame, history_pdf: pd.DataFrame):
    """Yield (end rows, scaled sequences, load min, load range) for each series with 24+ rows."""
    history_pdf = with_features(history_pdf)
    for series_id, series_pdf in with_features(pdf).groupby("series_id"):
        series_history = history_pdf.loc[
            history_pdf.series_id == series_id, [*FEATURES, "coast"]
        ]
        mins = series_history.min()
        ranges = (series_history.max() - series_history.min()).replace(0, 1)
        scaled = ((series_pdf[FEATURES] - mins) / ranges)[FEATURES].to_numpy(float)
        if len(series_pdf) >= 24:
            sequences = np.stack(
                [scaled[n : n + 24] for n in range(len(series_pdf) - 23)]
            )
            yield series_pdf.iloc[23:], sequences, mins.coast, ranges.coast


def predictions(
    pdf: pd.DataFrame, history_pdf: pd.DataFrame, data_dir: str
) -> pd.DataFrame:
    """Return `coast` and `predicted_coast` per sequence, with scaling fitted on `history_pdf`."""
    model = load_reference_lstm(data_dir)
    return pd.concat(
        end_rows[["series_id", "date", "coast"]].assign(
            predicted_coast=model(sequences) * load_range + load_min
        )
        for end_rows, sequences, load_min, load_range in scaled_sequences(
            pdf, history_pdf
        )
    )
