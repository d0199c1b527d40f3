"""Streaming jobs that maintain an hourly table from one feed or a pair of feeds."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.operators.dedupe import (
    latest_vintage,
    opening_vintage,
    published,
    union_with_label,
)
from gridframe.operators.joins import join_hourly
from gridframe.operators.resample import truncate_to_hour
from gridframe.plans.prices import (
    filter_series_hub,
    to_partial_aggregates,
    resolve_prices,
    aggregate_price_totals,
)
from gridframe.plans.renewables import average_readings
from gridframe.plans.weather import newest_weather
from gridframe.schemas import (
    ACTUAL_RENEWABLES,
    BIGINT,
    DOUBLE,
    FORECAST_RENEWABLES,
    INPUT_SCHEMAS,
    INT,
    LOAD_MEASURES,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    STRING,
    TIMESTAMP,
    WEATHER_MEASURES,
    value_types,
)
from gridframe.session import run_concurrently
from gridframe.sources.days import collect_distinct_days, with_utc_day
from gridframe.sources.inputs import Inputs
from gridframe.sources.table import Step, Table
from gridframe.sources.weather import (
    RESPONSE_COLUMNS,
    explode_hours,
    parse_responses,
    with_utc_timestamp,
)
from gridframe.streaming.job import StreamJob, cached
from gridframe.streaming.tables import UPSERT_TYPES, MergeOnReadTable, UpsertTable

_VINTAGE_TYPES = {
    "interval_start_utc": TIMESTAMP,
    "publish_time": TIMESTAMP,
    "row_id": BIGINT,
}


class HourlyRenewables(StreamJob):
    """Maintain hourly wind and solar averages for the hours that have both measures.

    A revision replaces an earlier reading, so the job stores the latest reading per interval and
    recomputes the averages for the affected hours.
    """

    inputs = ("wind_solar_readings",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        measure_types = value_types(ACTUAL_RENEWABLES)
        readings = self._daily_table(
            "readings", "date", **_VINTAGE_TYPES, **measure_types
        )
        hourly = self._daily_table(
            "hourly", "date", n_intervals=BIGINT, **measure_types, **UPSERT_TYPES
        )
        self.readings = MergeOnReadTable(readings, latest_vintage)
        self.hourly = UpsertTable(hourly, SERIES_HOUR_KEYS)

    def select(self, streams: Inputs) -> DataFrame:
        return truncate_to_hour(
            published(streams["wind_solar_readings"]), "interval_start_utc"
        )

    def merge(self, batch: DataFrame, step: Step) -> None:
        averages = average_readings(
            _append_and_read_changed_hours(self.readings, batch, step)
        )
        self.hourly.add(_mark_incomplete_as_deleted(averages, ACTUAL_RENEWABLES), step)

    def result(self) -> DataFrame:
        return self.hourly.read().drop("utc_day")


class PriceCurve(StreamJob):
    """Maintain the hourly hub price per series, preferring real-time prices over day-ahead.

    Each hourly row stores running aggregates, so individual price records are not retained.
    """

    inputs = ("hub_prices",)

    def __init__(self, spark: SparkSession, folder: str, grid_series: DataFrame):
        super().__init__(spark, folder)
        self.grid_series = grid_series
        prices = self._daily_table(
            "prices",
            "date",
            location=STRING,
            source=STRING,
            lmp=DOUBLE,
            n_rows=BIGINT,
            real_time_rows=BIGINT,
            real_time_prices=BIGINT,
            real_time_sum=DOUBLE,
            day_ahead_rows=BIGINT,
            day_ahead_id=BIGINT,
            day_ahead=DOUBLE,
        )
        self.prices = MergeOnReadTable(
            prices, lambda df: resolve_prices(aggregate_price_totals(df))
        )

    def select(self, streams: Inputs) -> DataFrame:
        return streams["hub_prices"]

    def merge(self, batch: DataFrame, step: Step) -> None:
        self.prices.add(
            to_partial_aggregates(filter_series_hub(batch, self.grid_series)), step
        )

    def result(self) -> DataFrame:
        return self.prices.read().select(
            *SERIES_HOUR_KEYS, "location", "source", "lmp", "n_rows"
        )


class WeatherHours(StreamJob):
    """Maintain the latest weather per series and hour. Malformed responses go to `quarantine`."""

    inputs = ("weather_responses",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        hours = self._daily_table(
            "hours",
            "date",
            response_id=BIGINT,
            request_kind=STRING,
            **value_types(WEATHER_MEASURES),
            fetched_at=TIMESTAMP,
            day_pos=INT,
            hour_pos=INT,
        )
        self.hours = MergeOnReadTable(hours, newest_weather)
        self.quarantine = Table(
            spark, f"{folder}/quarantine", INPUT_SCHEMAS["weather_responses"]
        )

    def select(self, streams: Inputs) -> DataFrame:
        parsed_df = parse_responses(streams["weather_responses"]).selectExpr(
            *RESPONSE_COLUMNS,
            "document",
            "document IS NULL AS is_malformed",
            "if(document IS NULL, body, NULL) AS body",
        )
        keep_cols = (*RESPONSE_COLUMNS, "is_malformed", "body")
        return with_utc_timestamp(explode_hours(parsed_df, keep_cols, outer=True))

    def merge(self, batch: DataFrame, step: Step) -> None:
        with cached(batch):
            self.hours.add(truncate_to_hour(batch), step)
            self.quarantine.append(batch.filter("is_malformed"), step)

    def result(self) -> DataFrame:
        return self.hours.read().drop("fetched_at", "day_pos", "hour_pos", "utc_day")


class AlignedForecasts(StreamJob):
    """Join the latest load and renewables forecasts for the hours where both are complete.

    Either side of the join can arrive arbitrarily late, so the job stores each side's current row
    per hour.
    """

    inputs = ("load_forecasts", "wind_solar_forecasts")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        measure_types = value_types([*LOAD_MEASURES, *FORECAST_RENEWABLES])
        sides = self._daily_table(
            "sides", "date", feed=STRING, **_VINTAGE_TYPES, **measure_types
        )
        time_types = {"load_published": TIMESTAMP, "renewables_published": TIMESTAMP}
        aligned = self._daily_table(
            "aligned", "date", **measure_types, **time_types, **UPSERT_TYPES
        )
        self.sides = MergeOnReadTable(
            sides, partial(opening_vintage, keys=[*SERIES_KEYS, "feed"])
        )
        self.aligned = UpsertTable(aligned, SERIES_HOUR_KEYS)

    def select(self, streams: Inputs) -> DataFrame:
        feeds = {
            "load": streams["load_forecasts"],
            "renewables": streams["wind_solar_forecasts"],
        }
        return truncate_to_hour(
            published(union_with_label(feeds, "feed")), "interval_start_utc"
        )

    def merge(self, batch: DataFrame, step: Step) -> None:
        current_df = _append_and_read_changed_hours(self.sides, batch, step)
        sides = [
            current_df.filter(f"feed = '{feed}'").selectExpr(
                *SERIES_HOUR_KEYS, *measures, f"publish_time AS {feed}_published"
            )
            for feed, measures in (
                ("load", LOAD_MEASURES),
                ("renewables", FORECAST_RENEWABLES),
            )
        ]
        joined_df = join_hourly(sides, SERIES_KEYS)
        self.aligned.add(
            _mark_incomplete_as_deleted(
                joined_df, [*LOAD_MEASURES, *FORECAST_RENEWABLES]
            ),
            step,
        )

    def result(self) -> DataFrame:
        return self.aligned.read().drop("utc_day")


def _append_and_read_changed_hours(
    table: MergeOnReadTable, batch: DataFrame, step: Step
) -> DataFrame:
    """Append a batch to the table and return the current rows for the affected hours."""
    _, days = run_concurrently(
        batch.sparkSession,
        lambda: table.add(batch, step),
        lambda: collect_distinct_days(with_utc_day(batch)),
    )
    return table.read(days, only=batch.select(*SERIES_HOUR_KEYS))


def _mark_incomplete_as_deleted(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    is_incomplete = " OR ".join(f"{name} IS NULL OR isnan({name})" for name in measures)
    return df.withColumn("is_deleted", F.expr(is_incomplete))
