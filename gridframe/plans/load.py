"""The load feed: hourly zonal load forecasts, with multiple vintages per interval."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.clock import LOCAL_ZONE, window_bounds, in_time_range
from gridframe.operators.dedupe import latest_vintage, deduplicate_vintages
from gridframe.schemas import LOAD_MEASURES, SERIES_INTERVAL_KEYS

LOAD_DAYS_AHEAD = 5


def get_load_window(
    as_of: datetime, zone: str = LOCAL_ZONE
) -> tuple[datetime, datetime]:
    """Return the start and end of the load window for a run at `as_of`."""
    return window_bounds(as_of, 1, LOAD_DAYS_AHEAD, zone)


def load_feed(
    load_forecasts: DataFrame, as_of: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each series' latest load forecast published by `as_of`.

    Covers yesterday through four days after today, in local time. `date` is the interval start.
    Intervals whose latest vintage has a null measure are dropped. Values for past hours are also
    forecasts, not metered load.
    """
    in_window = in_time_range("interval_start_utc", *get_load_window(as_of, zone))
    return (
        latest_vintage(load_forecasts.filter(in_window), as_of)
        .dropna(subset=LOAD_MEASURES)
        .selectExpr("series_id", "interval_start_utc AS date", *LOAD_MEASURES)
    )


def get_latest_load_vintage(load_forecasts: DataFrame) -> DataFrame:
    """Return each interval's latest vintage, with the vintage count and first publish time."""
    latest_expr = f"max_by(struct(publish_time, {', '.join(LOAD_MEASURES)}), publish_time) AS newest"
    return (
        deduplicate_vintages(load_forecasts)
        .groupBy(*SERIES_INTERVAL_KEYS)
        .agg(
            F.expr(latest_expr),
            F.expr("count(*) AS n_vintages"),
            F.expr("min(publish_time) AS first_published"),
        )
        .select(*SERIES_INTERVAL_KEYS, "newest.*", "n_vintages", "first_published")
    )
