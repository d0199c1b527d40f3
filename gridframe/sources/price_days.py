"""Read real-time prices from Parquet partitioned by market day, skipping corrupt partitions."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.clock import DAY, days_between
from gridframe.operators.dedupe import union_by_name
from gridframe.operators.resample import hourly_mean
from gridframe.schemas import INPUT_SCHEMAS, TRADING_HUB
from gridframe.session import run_concurrently, materialize
from gridframe.sources.files import Folder
from gridframe.sources.inputs import nan_as_null
from gridframe.sources.table import empty_dataframe

logger = logging.getLogger(__name__)

# Spark's error condition for a file that it cannot decode.
_UNREADABLE_FILE = "FAILED_READ_FILE"


@dataclass(frozen=True)
class PriceDays:
    """Hourly prices for the readable days, and the reason each remaining day was skipped."""

    hourly: DataFrame
    skipped: dict[date, str]


def scan_price_days(
    spark: SparkSession, folder: str, today: date, days_back: int = 1
) -> PriceDays:
    """Average recent trading-hub prices under `folder` by hour, using `read_available_days`."""
    schema = INPUT_SCHEMAS["hub_prices"]
    partition_folders = set(Folder(spark, folder).names())

    def read_day(day: date) -> DataFrame:
        prices_df = spark.read.schema(schema).parquet(f"{folder}/market_day={day}")
        return _average_hourly_prices(prices_df.withColumn("market_day", F.lit(day)))

    days = days_between(today - days_back * DAY, today)
    landed_days = [day for day in days if f"market_day={day}" in partition_folders]
    dfs, skipped = read_available_days(spark, days, landed_days, read_day)
    return PriceDays(
        union_by_name(dfs or [_average_hourly_prices(empty_dataframe(spark, schema))]),
        skipped,
    )


def read_available_days(
    spark: SparkSession,
    days: Sequence[date],
    landed_days: Collection[date],
    read_day: Callable[[date], DataFrame],
) -> tuple[list[DataFrame], dict[date, str]]:
    """Materialize `read_day` for each of `days`, returning the DataFrames and any skip reasons.

    A day that is not in `landed_days` or has an unreadable file is skipped entirely and logged.
    Spark's `ignoreCorruptFiles` would silently return partial data, so the days run as separate,
    concurrent jobs. Any other failure, such as executor loss, is raised.
    """
    days_to_read = [day for day in days if day in landed_days]
    results = run_concurrently(
        spark, *(partial(_try_materialize, read_day(day)) for day in days_to_read)
    )
    results_by_day = {
        **dict.fromkeys(days, "absent"),
        **dict(zip(days_to_read, results)),
    }

    skipped = {
        day: result for day, result in results_by_day.items() if isinstance(result, str)
    }
    for day, reason in skipped.items():
        logger.warning("skipped the real-time prices of %s: %s", day, reason)
    return [
        result for day, result in results_by_day.items() if day not in skipped
    ], skipped


def _try_materialize(rows: DataFrame) -> DataFrame | str:
    """Return the materialized DataFrame, or an error message if a source file is unreadable."""
    try:
        return materialize(rows)
    except Py4JJavaError as error:
        causes = [line for line in str(error).splitlines() if _UNREADABLE_FILE in line]
        if not causes:
            raise
        return f"unreadable: {causes[0].partition('] ')[2]}"


def _average_hourly_prices(prices_df: DataFrame) -> DataFrame:
    keys = ["series_id", "location", "market_day"]
    hub_prices_df = nan_as_null(prices_df).filter(
        f"location_type = '{TRADING_HUB}' AND location IS NOT NULL"
    )
    return hourly_mean(hub_prices_df, keys, "price_time", ["spp"]).selectExpr(
        *keys, "date", "spp AS lmp"
    )
