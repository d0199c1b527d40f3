"""Calendar features for hourly timestamps."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.clock import FEATURE_ZONE, hour_of_day, local_day
from gridframe.schemas import DOUBLE, INT

CALENDAR_TYPES = {
    "year": INT,
    "month": INT,
    "day": INT,
    "dayofweek": INT,
    "hour": INT,
    "is_weekend": INT,
    "hour_sin": DOUBLE,
}

_SATURDAY = 5
_HOUR_SINES = [round(math.sin(math.tau * hour / 24), 12) for hour in range(24)]


def weekend_flag(dayofweek: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0. Monday is day 0."""
    return (dayofweek >= _SATURDAY).cast("int")


def hour_sin(hour: Column) -> Column:
    """Return the cyclical sine encoding of the hour of day, rounded to 12 decimals.

    Uses a 24-value lookup table, because rounding a double allocates a decimal for every row.
    """
    return F.get(
        F.expr(f"array({', '.join(f'{sine}D' for sine in _HOUR_SINES)})"), hour
    )


def calendar_columns(
    instant: Column | str, zone: str = FEATURE_ZONE
) -> dict[str, Column]:
    """Return an instant's seven calendar features in `zone`, keyed by name. Monday is day 0."""
    day = local_day(instant, zone)
    hour = hour_of_day(instant, zone)
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "dayofweek": F.weekday(day),
        "hour": hour,
        "is_weekend": weekend_flag(F.weekday(day)),
        "hour_sin": hour_sin(hour),
    }


def with_calendar(df: DataFrame, zone: str = FEATURE_ZONE) -> DataFrame:
    """Add calendar features derived from the `date` column."""
    return df.withColumns(calendar_columns("date", zone))


def with_calendars(df: DataFrame, zones: Iterable[str]) -> DataFrame:
    """Explode each row by time zone, adding `zone` and the local calendar features of `date`."""

    def build_calendar_struct(zone: str) -> Column:
        columns = {"zone": F.lit(zone), **calendar_columns("date", zone)}
        return F.struct(*(column.alias(name) for name, column in columns.items()))

    return df.select("*", F.inline(F.array(*map(build_calendar_struct, zones))))
