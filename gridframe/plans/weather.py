"""Weather feed: select and flatten the latest responses fetched for each series."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.clock import (
    LOCAL_ZONE,
    on_utc_days,
    require_instant,
    to_micros,
    utc_day,
)
from gridframe.operators.dedupe import deduplicate, keep_last
from gridframe.operators.latest import find_latest_days_as_of
from gridframe.schemas import SERIES_HOUR_KEYS
from gridframe.session import materialize
from gridframe.sources.table import Step, Table
from gridframe.sources.weather import (
    FORECAST_KIND,
    OBSERVED_KIND,
    flatten,
    parse_responses,
)

_REQUEST_KEYS = ("series_id", "request_kind")
_IS_SUPPORTED_KIND = f"request_kind IN ('{OBSERVED_KIND}', '{FORECAST_KIND}')"


def find_latest_fetch_days(
    responses: DataFrame, instants: Sequence[datetime]
) -> list[list[date]]:
    """For each as-of time, return the UTC fetch days of every series' latest responses.

    There is no lookback limit.
    """
    df = responses.filter(_IS_SUPPORTED_KIND)
    return find_latest_days_as_of(
        df, _REQUEST_KEYS, utc_day("fetched_at"), "fetched_at", instants
    )


def get_latest_responses(
    responses: DataFrame, as_of: datetime, days: Sequence[date] | None = None
) -> DataFrame:
    """Return each series' latest observation and forecast responses fetched by `as_of`.

    Response bodies dominate the feed's size, so they are read only for the days returned by
    `find_latest_fetch_days`, which the caller may pass as `days`. Map-side aggregation means each
    task shuffles only its latest responses.
    """
    days = find_latest_fetch_days(responses, [as_of])[0] if days is None else days
    candidates_df = responses.filter(_IS_SUPPORTED_KIND).filter(
        on_utc_days("fetched_at", days)
        & (F.col("fetched_at") <= require_instant(as_of))
    )
    return keep_last(candidates_df, _REQUEST_KEYS, ["fetched_at", "response_id"])


def build_weather_feed(
    responses: DataFrame,
    as_of: datetime,
    zone: str = LOCAL_ZONE,
    quarantine_path: str | None = None,
    days: Sequence[date] | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Flatten the latest responses into hourly rows, without deduplicating on `date`.

    A malformed response yields no rows, with no fallback to an older response. If `quarantine_path`
    is set, malformed responses are appended to that table once per run. If `last_day` is set, rows
    after that day in `zone` are dropped.
    """
    parsed = parse_responses(get_latest_responses(responses, as_of, days))
    if quarantine_path is not None:
        parsed = materialize(
            parsed.withColumn("body", F.expr("if(document IS NULL, body, NULL)"))
        )
        malformed = parsed.filter("document IS NULL").drop("document")
        Table.like(malformed, quarantine_path).append(
            malformed, Step("feed", to_micros(as_of))
        )
    return flatten(parsed, zone, last_day).filter("date IS NOT NULL")


def latest_first_order() -> list[Column]:
    """Return the deduplication sort order: latest response first, then position in the body."""
    return [
        F.desc("fetched_at"),
        F.desc("response_id"),
        F.asc("day_pos"),
        F.asc("hour_pos"),
    ]


def newest_weather(rows: DataFrame) -> DataFrame:
    """Deduplicate flattened weather rows by series and `date`, preferring the latest response."""
    return deduplicate(rows, SERIES_HOUR_KEYS, latest_first_order())
