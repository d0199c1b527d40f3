"""Migration of legacy tables and downloads stored as one file per series or response."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.operators.dedupe import union_with_label
from gridframe.operators.resample import truncate_to_hour
from gridframe.plans.features import BOTH_SIDES, split_past_forecast
from gridframe.plans.store import Store
from gridframe.plans.weather import (
    find_latest_fetch_days,
    get_latest_responses,
    build_weather_feed,
)
from gridframe.reports.validation import validate_responses
from gridframe.schemas import FORECAST_VALUES, HISTORY_VALUES, SERIES_HOUR_KEYS
from gridframe.session import run_concurrently, reading_small_files, new_scratch_path
from gridframe.sources.files import Folder
from gridframe.sources.history_csv import read_series_files
from gridframe.sources.landing import LandingZone
from gridframe.sources.table import save
from gridframe.sources.weather import RESPONSE_COLUMNS
from gridframe.sources.weather_files import read_response_files


def bootstrap_store_from_csv(store: Store, folder: str) -> DataFrame:
    """Initialize a store from the CSV files under `<folder>/history` and `<folder>/forecast`.

    For duplicate hours in a file, history keeps the first record and forecast keeps the last.
    Records without a parseable date go to the store's `undated_records` table. Either file may be
    missing for a series. Existing tables are skipped, so the import is idempotent.
    Returns the rows of both stored tables with the source record count for each hour.
    """
    spark = store.history.spark
    if not {"history", "forecast"} & set(Folder(spark, folder).names()):
        raise FileNotFoundError(
            f"there is neither a history nor a forecast folder in {folder}"
        )
    with reading_small_files(spark):
        history, forecast = run_concurrently(
            spark,
            lambda: read_series_files(spark, f"{folder}/history", HISTORY_VALUES),
            lambda: read_series_files(spark, f"{folder}/forecast", FORECAST_VALUES),
        )
    records = union_with_label({"history": history, "forecast": forecast}, "table_name")
    # Each hour in a new table defaults to one source record. Save only the non-default counts:
    # as long as there are few of them, the join does not shuffle the stored tables.
    tables = {"history": store.history, "forecast": store.forecast}
    is_new_table = F.col("table_name").isin(
        [name for name in tables if not tables[name].exists()]
    )
    default_count = F.when(is_new_table, 1).otherwise(0)
    keys = ["table_name", *SERIES_HOUR_KEYS]
    counts = (
        truncate_to_hour(records)
        .groupBy(keys)
        .count()
        .filter(F.col("count") != default_count)
    )
    non_default_counts, *_ = run_concurrently(
        spark,
        lambda: save(counts, new_scratch_path(spark, "record-counts")),
        lambda: store.adopt({"stored_history": history, "stored_forecast": forecast}),
        lambda: save(records.filter("date IS NULL"), f"{store.folder}/undated_records"),
    )
    stored = store.read().drop("written_as_of")
    n_records = F.coalesce("count", default_count).alias("n_records")
    return stored.join(non_default_counts, keys, "left").select(
        *keys, n_records, *stored.drop(*keys).columns
    )


def land_weather_files(landing: LandingZone, folder: str) -> DataFrame:
    """Land the weather responses under `folder`, overwriting their days, and return the feed."""
    landing.land({"weather_responses": read_response_files(landing.spark, folder)})
    return landing.read("weather_responses")


def ingest_weather_files(
    landing: LandingZone, folder: str, as_of: datetime
) -> DataFrame:
    """Run `land_weather_files` and report each response's contribution to a run at `as_of`.

    Malformed and empty responses are also listed in the landing zone's `rejected_responses` table.
    """
    responses = land_weather_files(landing, folder)
    validated, (days,) = run_concurrently(
        landing.spark,
        lambda: validate_responses(responses, f"{landing.folder}/rejected_responses"),
        lambda: find_latest_fetch_days(responses, [as_of]),
    )
    latest_responses = get_latest_responses(responses, as_of, days).selectExpr(
        "response_id", "true AS is_chosen"
    )
    hourly_weather = split_past_forecast(
        build_weather_feed(responses, as_of, days=days), as_of
    )
    side_counts = [
        F.count_if(F.col("side") == side).alias(f"n_{side}") for side in BOTH_SIDES
    ]
    return (
        responses.selectExpr(
            *RESPONSE_COLUMNS, "bigint(octet_length(body)) AS body_bytes"
        )
        .join(validated.select("response_id", "status"), "response_id")
        .join(latest_responses, "response_id", "left")
        .join(
            hourly_weather.groupBy("response_id").agg(*side_counts),
            "response_id",
            "left",
        )
        .fillna({"body_bytes": 0, "is_chosen": False, "n_past": 0, "n_forecast": 0})
    )
