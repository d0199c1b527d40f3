"""Streaming jobs for the insert-only history table and the upserted forecast table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.clock import HOUR, utc_day
from gridframe.operators.blocks import with_following_min
from gridframe.operators.dedupe import (
    deduplicate,
    keep_last,
    published,
    union_by_name,
    union_with_label,
)
from gridframe.operators.joins import join_lookup
from gridframe.plans.store import append_unseen
from gridframe.schemas import (
    BIGINT,
    HISTORY_VALUES,
    LOAD_MEASURES,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    STRING,
    TIMESTAMP,
    struct,
    value_types,
)
from gridframe.session import run_concurrently
from gridframe.sources.days import list_days_from, collect_distinct_days, with_utc_day
from gridframe.sources.history_csv import filter_invalid_lines, parse_lines
from gridframe.sources.inputs import Inputs
from gridframe.sources.table import Step, Table
from gridframe.streaming.job import StreamJob, cached
from gridframe.streaming.tables import UPSERT_TYPES, UpsertTable


class AppendHistory(StreamJob):
    """Insert new hours from CSV lines into the history table. Existing hours are never updated."""

    inputs = ("history_csv_lines",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        column_types = value_types(HISTORY_VALUES)
        self.history = self._daily_table(
            "history", "date", line_id=BIGINT, **column_types
        )
        quarantine_schema = struct(
            line_id=BIGINT, series_id=BIGINT, line_text=STRING, reason=STRING
        )
        self.quarantine = Table(spark, f"{folder}/quarantine", quarantine_schema)

    def adopt(self, history: DataFrame) -> None:
        """Bootstrap the table from an external hourly history, unless the table already exists."""
        if not self.history.exists():
            self.history.append(
                with_utc_day(history.withColumn("line_id", F.expr("bigint(NULL)")))
            )

    def select(self, streams: Inputs) -> DataFrame:
        return parse_lines(streams["history_csv_lines"])

    def merge(self, batch: DataFrame, step: Step) -> None:
        with cached(batch):
            valid_df = with_utc_day(batch.filter("status = 'ok'"))
            hourly_df = deduplicate(valid_df, SERIES_HOUR_KEYS, ["line_id"])
            days = collect_distinct_days(valid_df)
            run_concurrently(
                self.spark,
                lambda: append_unseen(self.history, hourly_df, days),
                lambda: self.quarantine.append(filter_invalid_lines(batch), step),
            )

    def result(self) -> DataFrame:
        return self.history.read().drop("utc_day")


class ReplaceForecast(StreamJob):
    """Maintain a load forecast where each publication overwrites all rows from its start onward.

    A publication is valid until the earliest start of any later publication. That cutoff can only
    move earlier, so superseded rows never become valid again, and the job only needs to store the
    current rows and each publication's start. Each batch upserts its valid rows and deletes the
    rows it supersedes.
    """

    inputs = ("load_forecasts",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.starts = self._daily_table("starts", "publish_time", date=TIMESTAMP)
        column_types = {
            "publish_time": TIMESTAMP,
            **value_types(LOAD_MEASURES),
            "row_id": BIGINT,
        }
        forecast = self._daily_table("forecast", "date", **column_types, **UPSERT_TYPES)
        self.forecast = UpsertTable(forecast, SERIES_HOUR_KEYS)

    def select(self, streams: Inputs) -> DataFrame:
        complete_df = published(streams["load_forecasts"]).dropna(subset=LOAD_MEASURES)
        return complete_df.withColumnRenamed("interval_start_utc", "date")

    def merge(self, batch: DataFrame, step: Step) -> None:
        first_day_exprs = (
            utc_day(F.min(time_col)).cast("string")
            for time_col in ("date", "publish_time")
        )
        first_day, first_publish_day = batch.select(*first_day_exprs).first()
        if first_day is None:
            return
        series = batch.select(*SERIES_KEYS).distinct()
        stored_df = self.forecast.read(
            list_days_from(self.forecast.table, first_day), only=series
        )
        combined_df = union_with_label({"batch": batch, "table": stored_df}, "origin")
        later_starts = self.starts.read(list_days_from(self.starts, first_publish_day))
        series_starts = join_lookup(later_starts, series, SERIES_KEYS, "left_semi")
        cutoffs = with_following_min(
            _get_publication_starts(union_by_name([combined_df, series_starts])),
            SERIES_KEYS,
            "publish_time",
            "date",
            "holds_until",
            HOUR,
        )
        latest_df = keep_last(
            combined_df, SERIES_HOUR_KEYS, ["publish_time", "row_id", "origin"]
        )
        changes = (
            join_lookup(latest_df, cutoffs.drop("date"), [*SERIES_KEYS, "publish_time"])
            .withColumn("is_deleted", F.expr("coalesce(date >= holds_until, false)"))
            .filter("is_deleted OR origin = 'batch'")
        )
        run_concurrently(
            self.spark,
            lambda: self.forecast.add(changes, step),
            lambda: self.starts.append(
                with_utc_day(_get_publication_starts(batch), "publish_time"), step
            ),
        )

    def result(self) -> DataFrame:
        return self.forecast.read().drop("row_id", "utc_day")


def _get_publication_starts(df: DataFrame) -> DataFrame:
    return df.groupBy(*SERIES_KEYS, "publish_time").agg(F.min("date").alias("date"))
