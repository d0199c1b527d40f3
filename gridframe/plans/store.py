"""Storage layer: an insert-only history table, a last-write-wins forecast table and a run log."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridframe.functions.calendar import CALENDAR_TYPES, with_calendar
from gridframe.operators.dedupe import union_with_label
from gridframe.operators.joins import join_lookup
from gridframe.plans.run_log import RunLog
from gridframe.schemas import (
    ACTUAL_RENEWABLES,
    BIGINT,
    DATE,
    FORECAST_RENEWABLES,
    FORECAST_VALUES,
    HISTORY_VALUES,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    TIMESTAMP,
    struct,
    value_types,
)
from gridframe.session import run_concurrently
from gridframe.sources.days import list_days_from, with_utc_day
from gridframe.sources.inputs import Inputs
from gridframe.sources.stored import clean_forecast, clean_history
from gridframe.sources.table import Table

BOOTSTRAP_INPUTS = ("stored_history", "stored_forecast")


@dataclass(frozen=True)
class Store:
    """The pipeline's output tables under one directory. Each table is created on first write."""

    folder: str
    history: Table
    forecast: Table
    predictions: Table
    log: RunLog

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Store":
        """Open the store under `folder`, which does not need to exist yet."""

        def open_table(name: str, schema: StructType) -> Table:
            return Table(spark, f"{folder}/{name}", schema, "utc_day", SERIES_HOUR_KEYS)

        pred_schema = struct(
            series_id=BIGINT, date=TIMESTAMP, **value_types(["predicted_coast"])
        )
        return cls(
            folder=str(folder),
            history=open_table("history", _stored_schema(HISTORY_VALUES)),
            forecast=open_table("forecast", _stored_schema(FORECAST_VALUES)),
            predictions=open_table("predictions", pred_schema.add("utc_day", DATE)),
            log=RunLog(spark, folder),
        )

    def adopt(self, inputs: Inputs) -> None:
        """Bootstrap the tables from `stored_history` and `stored_forecast`, if present in `inputs`.

        Existing tables are left unchanged.
        """

        def bootstrap(
            table: Table, name: str, clean: Callable[[DataFrame], DataFrame]
        ) -> None:
            if name in inputs and not table.exists():
                table.append(with_storage_columns(clean(inputs[name])))

        run_concurrently(
            self.history.spark,
            lambda: bootstrap(self.history, "stored_history", clean_history),
            lambda: bootstrap(self.forecast, "stored_forecast", clean_forecast),
        )

    def read(self) -> DataFrame:
        """Union history and forecast, labeled by `table_name`.

        The wind and solar columns of both tables are renamed to `wind_mw` and `solar_mw`.
        """

        def read_table(
            table: Table, cols: Sequence[str], renewables: Sequence[str]
        ) -> DataFrame:
            df = table.read().selectExpr(
                *SERIES_HOUR_KEYS, "written_as_of", *cols, *CALENDAR_TYPES
            )
            return df.withColumnsRenamed(dict(zip(renewables, ("wind_mw", "solar_mw"))))

        history = read_table(self.history, HISTORY_VALUES, ACTUAL_RENEWABLES)
        forecast = read_table(self.forecast, FORECAST_VALUES, FORECAST_RENEWABLES)
        combined_df = union_with_label(
            {"history": history, "forecast": forecast}, "table_name"
        )
        return combined_df.selectExpr("table_name", *history.columns)


def with_storage_columns(
    hourly_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Add calendar features, the `written_as_of` audit column and the `utc_day` partition key."""
    enriched_df = with_calendar(hourly_df).withColumn(
        "written_as_of", F.lit(as_of).cast(TIMESTAMP)
    )
    return with_utc_day(enriched_df)


def append_unseen(table: Table, batch: DataFrame, days: Collection[str]) -> None:
    """Insert the rows of `batch` whose keys are not in the table. Existing rows are never updated.

    `batch` must have one row per series and hour, all within `days`. Only the keys of those
    partitions are read, and no existing file is rewritten. The operation is idempotent.
    """
    table.append(batch.join(table.read(days), list(SERIES_HOUR_KEYS), "left_anti"))


def replace_from_start(table: Table, batch: DataFrame, days: Collection[str]) -> None:
    """Overwrite each series from its first hour in `batch`, deleting rows past the batch's end.

    `batch` must have one row per series and hour, all within `days`. Series absent from the batch
    keep all their rows, and earlier partitions are untouched. The operation is idempotent.
    """
    affected_days = list_days_from(table, min(days)) if days else []
    start_hours = batch.groupBy(*SERIES_KEYS).agg(F.expr("min(date) AS _start"))
    retained_df = join_lookup(
        table.read(affected_days), start_hours, SERIES_KEYS, "left"
    ).filter("_start IS NULL OR date < _start")
    table.replace(retained_df.drop("_start").unionByName(batch), affected_days)


def _stored_schema(value_cols: Collection[str]) -> StructType:
    return struct(
        series_id=BIGINT,
        date=TIMESTAMP,
        **value_types(value_cols),
        **CALENDAR_TYPES,
        written_as_of=TIMESTAMP,
        utc_day=DATE,
    )
