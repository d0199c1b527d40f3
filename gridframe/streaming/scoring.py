"""Incremental load prediction over a stream of forecast rows."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.models.features import SEQUENCE_LENGTH
from gridframe.models.scoring import Predictor, predict
from gridframe.operators.dedupe import keep_last, union_by_name
from gridframe.operators.joins import join_lookup
from gridframe.operators.resample import truncate_to_hour
from gridframe.schemas import (
    BIGINT,
    DOUBLE,
    FORECAST_VALUES,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    value_types,
)
from gridframe.session import run_concurrently, materialize
from gridframe.sources.days import list_days_from, collect_distinct_days, with_utc_day
from gridframe.sources.inputs import Inputs
from gridframe.sources.table import Step
from gridframe.streaming.job import StreamJob
from gridframe.streaming.tables import UPSERT_TYPES, MergeOnReadTable, UpsertTable

_SERIES_DAY_KEYS = [*SERIES_KEYS, "utc_day"]
_DEFAULT_LOOKBACK = timedelta(days=7)


class PredictLoad(StreamJob):
    """Score each sequence of forecast rows, and rescore it when late or corrected rows arrive.

    A row affects the sequences ending at that row and at each of the next 23, regardless of time
    gaps. Daily row counts identify the affected days, and only those days are rescored.
    """

    inputs = ("stored_forecast",)

    def __init__(
        self, spark: SparkSession, folder: str, scaler: DataFrame, predictor: Predictor
    ):
        super().__init__(spark, folder)
        self.scaler = scaler
        self.predictor = predictor
        rows = self._daily_table(
            "rows", "date", row_id=BIGINT, **value_types(FORECAST_VALUES)
        )
        predictions = self._daily_table(
            "predictions", "date", predicted_coast=DOUBLE, **UPSERT_TYPES
        )
        self.rows = MergeOnReadTable(
            rows, partial(keep_last, keys=SERIES_HOUR_KEYS, order=["row_id"])
        )
        self.predictions = UpsertTable(predictions, SERIES_HOUR_KEYS)

    def select(self, streams: Inputs) -> DataFrame:
        return with_utc_day(truncate_to_hour(streams["stored_forecast"]))

    def merge(self, batch: DataFrame, step: Step) -> None:
        _, changed_days = run_concurrently(
            self.spark,
            lambda: self.rows.add(batch, step),
            lambda: collect_distinct_days(batch),
        )
        if not changed_days:
            return
        needed_days = self._needed_days(batch, date.fromisoformat(changed_days[0]))
        forecast_df = self.rows.read(
            collect_distinct_days(needed_days),
            only=needed_days.select(_SERIES_DAY_KEYS),
        )
        scored_df = with_utc_day(predict(forecast_df, self.scaler, self.predictor))
        self.predictions.add(
            scored_df.join(
                needed_days.filter("is_stale"), _SERIES_DAY_KEYS, "left_semi"
            ),
            step,
        )

    def result(self) -> DataFrame:
        return self.predictions.read().drop("utc_day")

    def _needed_days(self, batch: DataFrame, first_changed_day: date) -> DataFrame:
        """Run `_days_to_score`, scanning older days only for series with too few lookback rows."""
        recent_days = list_days_from(
            self.rows.table, (first_changed_day - _DEFAULT_LOOKBACK).isoformat()
        )
        needed_days = materialize(
            _days_to_score(
                self.rows.read(recent_days, batch.select(*SERIES_KEYS)), batch
            )
        )
        rescan_series = needed_days.filter(
            f"is_stale AND rows_before < {SEQUENCE_LENGTH - 1}"
        )
        rescan_series = rescan_series.select(*SERIES_KEYS).distinct()
        if recent_days == self.rows.table.partitions() or rescan_series.isEmpty():
            return needed_days
        rescan_batch = join_lookup(batch, rescan_series, SERIES_KEYS, "left_semi")
        recomputed_days = _days_to_score(
            self.rows.read(only=rescan_series), rescan_batch
        )
        return materialize(
            needed_days.join(rescan_series, list(SERIES_KEYS), "left_anti").unionByName(
                recomputed_days
            )
        )


def _days_to_score(forecast_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the days to rescore per series (`is_stale`) and the lookback days they depend on."""
    counts = [
        forecast_df.selectExpr(*_SERIES_DAY_KEYS, "1 AS n_rows", "false AS is_changed"),
        batch.selectExpr(*_SERIES_DAY_KEYS, "0 AS n_rows", "true AS is_changed"),
    ]
    asc_window = Window.partitionBy(*SERIES_KEYS).orderBy("utc_day")
    desc_window = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("utc_day"))
    last_change_offset = F.expr("max(if(is_changed, rows_through, NULL))").over(
        asc_window
    )
    next_stale_offset = F.expr("min(if(is_stale, rows_before, NULL))").over(desc_window)
    return (
        union_by_name(counts)
        .groupBy(*_SERIES_DAY_KEYS)
        .agg(
            F.expr("sum(n_rows) AS n_rows"), F.expr("bool_or(is_changed) AS is_changed")
        )
        .withColumn("rows_through", F.sum("n_rows").over(asc_window))
        .withColumn("rows_before", F.expr("rows_through - n_rows"))
        .withColumn(
            "is_stale", F.col("rows_before") - last_change_offset < SEQUENCE_LENGTH - 1
        )
        .withColumn(
            "is_needed", next_stale_offset - F.col("rows_through") < SEQUENCE_LENGTH - 1
        )
        .filter("is_needed")
        .select(*_SERIES_DAY_KEYS, "is_stale", "rows_before")
    )
