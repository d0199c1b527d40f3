"""Column groups and the declared schema of every input table.

A *series* is one load zone with its price hub, its wind and solar area and its city. Power is in
MW, prices are per MWh, weather is in US units, and timestamps are instants.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()

SERIES_KEYS = ("series_id",)
SERIES_HOUR_KEYS = ("series_id", "date")
SERIES_INTERVAL_KEYS = ("series_id", "interval_start_utc")

LOAD_MEASURES = ("coast", "system_total")
ACTUAL_RENEWABLES = ("actual_wind_mw", "actual_solar_mw")
FORECAST_RENEWABLES = ("wind_forecast_mw", "solar_forecast_mw")
# The hourly measures in a weather response, named after the provider's JSON keys.
WEATHER_MEASURES = (
    "temp",
    "dew",
    "humidity",
    "precip",
    "snow",
    "windspeed",
    "pressure",
    "cloudcover",
    "visibility",
    "solarradiation",
    "solarenergy",
)
HISTORY_MEASURES = (*LOAD_MEASURES, "lmp", *ACTUAL_RENEWABLES, *WEATHER_MEASURES)
HISTORY_VALUES = (
    *LOAD_MEASURES,
    "lmp",
    "location",
    *ACTUAL_RENEWABLES,
    *WEATHER_MEASURES,
)
FORECAST_VALUES = (
    *LOAD_MEASURES,
    "lmp",
    "location",
    *FORECAST_RENEWABLES,
    *WEATHER_MEASURES,
)

# The price feed's two `market` values and its `location_type` value for hubs.
REAL_TIME = "REAL_TIME_15_MIN"
DAY_AHEAD = "DAY_AHEAD_HOURLY"
TRADING_HUB = "Trading Hub"

# Pairs of (stored, declared) types that Parquet reads without loss.
_LOSSLESS_CASTS = {
    (INT, BIGINT),
    (FloatType(), DOUBLE),
    (TimestampNTZType(), TIMESTAMP),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def value_types(names: Iterable[str]) -> dict[str, DataType]:
    """Map hourly value columns to their types: string for `location`, double for the rest."""
    return {name: STRING if name == "location" else DOUBLE for name in names}


def validate_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise a `SchemaError` listing every expected column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in expected:
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType.simpleString()
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif (
            actual_type.simpleString() != expected_type
            and (actual_type, field.dataType) not in _LOSSLESS_CASTS
        ):
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


INPUT_SCHEMAS = {
    "grid_series": struct(series_id=BIGINT, hub=STRING, city=STRING),
    "load_forecasts": struct(
        row_id=BIGINT,
        series_id=BIGINT,
        interval_start_utc=TIMESTAMP,
        interval_end_utc=TIMESTAMP,
        publish_time=TIMESTAMP,
        **value_types(LOAD_MEASURES),
    ),
    "hub_prices": struct(
        row_id=BIGINT,
        series_id=BIGINT,
        price_time=TIMESTAMP,
        location=STRING,
        location_type=STRING,
        market=STRING,
        market_day=DATE,
        publish_time=TIMESTAMP,
        spp=DOUBLE,
    ),
    "wind_solar_readings": struct(
        row_id=BIGINT,
        series_id=BIGINT,
        interval_start_utc=TIMESTAMP,
        publish_time=TIMESTAMP,
        **value_types(ACTUAL_RENEWABLES),
    ),
    "wind_solar_forecasts": struct(
        row_id=BIGINT,
        series_id=BIGINT,
        interval_start_utc=TIMESTAMP,
        publish_time=TIMESTAMP,
        **value_types(FORECAST_RENEWABLES),
    ),
    "weather_responses": struct(
        response_id=BIGINT,
        series_id=BIGINT,
        request_kind=STRING,
        fetched_at=TIMESTAMP,
        body=STRING,
    ),
    "stock_bars": struct(
        row_id=BIGINT,
        ticker=STRING,
        bar_time=STRING,
        open_price=DOUBLE,
        high_price=DOUBLE,
        low_price=DOUBLE,
        close_price=DOUBLE,
        volume=BIGINT,
    ),
    "stored_history": struct(
        row_id=BIGINT, series_id=BIGINT, date=TIMESTAMP, **value_types(HISTORY_VALUES)
    ),
    "stored_forecast": struct(
        row_id=BIGINT, series_id=BIGINT, date=TIMESTAMP, **value_types(FORECAST_VALUES)
    ),
    "history_csv_lines": struct(line_id=BIGINT, series_id=BIGINT, line_text=STRING),
    "model_tensors": struct(
        tensor=STRING, n_rows=INT, n_cols=INT, weights=ArrayType(DOUBLE)
    ),
}

# The event time column of each raw feed.
EVENT_TIME_COLUMNS = {
    "load_forecasts": "interval_start_utc",
    "hub_prices": "price_time",
    "wind_solar_readings": "interval_start_utc",
    "wind_solar_forecasts": "interval_start_utc",
    "weather_responses": "fetched_at",
}
RAW_FEEDS = tuple(EVENT_TIME_COLUMNS)
FLAT_FEEDS = tuple(name for name in RAW_FEEDS if name != "weather_responses")
# The publish time column of each raw feed, recording when a row became available.
PUBLISH_TIME_COLUMNS = {
    **dict.fromkeys(FLAT_FEEDS, "publish_time"),
    "weather_responses": "fetched_at",
}
