"""Entry points for the import, export and landing jobs, which read a folder of input tables.

Output is written under `out`, which defaults to a new scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from gridframe.functions.calendar import CALENDAR_TYPES
from gridframe.operators.blocks import with_position
from gridframe.schemas import (
    FORECAST_VALUES,
    HISTORY_VALUES,
    RAW_FEEDS,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
)
from gridframe.session import new_scratch_path
from gridframe.sources import history_csv, weather
from gridframe.sources.inputs import read_input, read_inputs
from gridframe.sources.landing import TEXT_FORMATS, LandingZone
from gridframe.sources.stored import read_forecast, read_history


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten archived weather responses into typed hourly rows with local and UTC times."""
    return weather.flatten_weather(read_input(spark, data_dir, "weather_responses"))


def import_history_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Import history from CSV text and return every line with its parse status."""
    out = out or new_scratch_path(spark, "import")
    lines_df = read_input(spark, data_dir, "history_csv_lines")
    return history_csv.import_lines(
        lines_df, f"{out}/imported_history", f"{out}/bad_lines"
    )


def export_history_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the history as CSV and read it back, numbering each series' rows in time order."""
    out = out or new_scratch_path(spark, "export")
    table = history_csv.export_csv(read_history(spark, data_dir), f"{out}/history_csv")
    return with_position(history_csv.read_export(table), SERIES_KEYS).selectExpr(
        *SERIES_HOUR_KEYS, "date_text", "position", *HISTORY_VALUES, *CALENDAR_TYPES
    )


def export_forecast_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the forecast as CSV and read it back."""
    path = f"{out or new_scratch_path(spark, 'export')}/forecast_csv"
    table = history_csv.export_csv(
        read_forecast(spark, data_dir), path, FORECAST_VALUES
    )
    return history_csv.read_export(table).selectExpr(
        *SERIES_HOUR_KEYS, "date_text", *FORECAST_VALUES, *CALENDAR_TYPES
    )


def land_feeds(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Land the raw feeds as daily CSV and JSON files, and return a manifest built from the files."""
    landing_zone = LandingZone(
        spark, out or new_scratch_path(spark, "landing"), TEXT_FORMATS
    )
    landing_zone.land(read_inputs(spark, data_dir, RAW_FEEDS))
    return landing_zone.manifest()
