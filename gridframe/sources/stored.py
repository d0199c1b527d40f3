"""Read the history and forecast from earlier runs, deduplicated by series and hour.

The two tables resolve duplicates differently: history is first-write-wins, and the forecast is
last-write-wins.
"""

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators.dedupe import deduplicate, keep_last
from gridframe.operators.resample import truncate_to_hour
from gridframe.schemas import SERIES_HOUR_KEYS
from gridframe.sources.inputs import read_input


def clean_history(stored: DataFrame) -> DataFrame:
    """Deduplicate by series and hour, keeping the first row written and dropping null keys."""
    return deduplicate(_normalize_keys(stored), SERIES_HOUR_KEYS, ["row_id"]).drop(
        "row_id"
    )


def clean_forecast(stored: DataFrame) -> DataFrame:
    """Deduplicate by series and hour, keeping the last row written and dropping null keys."""
    return keep_last(_normalize_keys(stored), SERIES_HOUR_KEYS, ["row_id"]).drop(
        "row_id"
    )


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean the `stored_history` input table."""
    return clean_history(read_input(spark, folder, "stored_history"))


def read_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean the `stored_forecast` input table."""
    return clean_forecast(read_input(spark, folder, "stored_forecast"))


def _normalize_keys(stored: DataFrame) -> DataFrame:
    # Spark infers these filters below joins. Applying them to every branch enables shuffle reuse.
    return truncate_to_hour(stored).filter("series_id IS NOT NULL AND date IS NOT NULL")
