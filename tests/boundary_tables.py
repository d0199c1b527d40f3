"""Small synthetic tables with rows concentrated on window boundaries and many ties."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from gridframe.defaults import AS_OF, DAY_AFTER, NIGHT_BEFORE
from gridframe.schemas import (
    DAY_AHEAD,
    DOUBLE,
    INPUT_SCHEMAS,
    REAL_TIME,
    TRADING_HUB,
    WEATHER_MEASURES,
)
from tests.support import hour, write_input_table

_TICK = timedelta.resolution
# Local midnights that bound a run's windows (both UTC offsets), plus the hours around each run.
_BOUNDARY_HOURS = [
    24 * day + offset for day in (-2, -1, 0, 1, 5, 8) for offset in (5, 6)
]
_HOURS = [*_BOUNDARY_HOURS, -17, 19, 20, 21, 22, 44, 45]
_OFFSETS = [timedelta(0)] * 4 + [-_TICK, *(timedelta(minutes=n) for n in (15, 30, 45))]
_PUBLISH_TIMES = [hour(-100), hour(-3.5), NIGHT_BEFORE, AS_OF, AS_OF + _TICK, DAY_AFTER]
_WALL_CLOCK_TIMES = [
    "00:00:00",
    "01:00:00",
    "14:00:00",
    "14:30:00",
    "14:45:00",
    "15:00:00",
    "23:00:00",
]


def write_boundary_tables(data_dir: Path, seed: int = 0) -> None:
    """Generate and write the input tables for a pipeline run."""
    choice = random.Random(seed).choice

    def random_timestamp():
        return choice([hour(choice(_HOURS)) + choice(_OFFSETS)] * 30 + [None])

    def random_weather_body() -> str:
        days = [
            {
                "datetime": f"2025-11-0{choice('12334')}",
                "hours": [
                    {
                        "datetime": choice(_WALL_CLOCK_TIMES),
                        **dict.fromkeys(WEATHER_MEASURES, choice(range(99))),
                    }
                    for _ in range(9)
                ],
            }
            for _ in range(4)
        ]
        return json.dumps({"days": days})

    generators = {
        "series_id": lambda: choice(range(-2, 10)),
        "interval_start_utc": random_timestamp,
        "price_time": random_timestamp,
        "date": random_timestamp,
        "publish_time": lambda: choice([*_PUBLISH_TIMES, None]),
        "fetched_at": lambda: choice(_PUBLISH_TIMES),
        "location": lambda: choice(["A", "A", "B", "B", "a", None]),
        "location_type": lambda: choice([TRADING_HUB] * 8 + ["Load Zone", None]),
        "market": lambda: choice([REAL_TIME, DAY_AHEAD, DAY_AHEAD, DAY_AHEAD, None]),
        "market_day": lambda: choice(
            [date(2025, 11, day) for day in (1, 2, 3, 3, 4, 4)] + [None]
        ),
        "request_kind": lambda: choice(["yesterday", "next7days"]),
        "body": random_weather_body,
    }

    def random_row(table_name: str) -> dict:
        schema = INPUT_SCHEMAS[table_name]
        values = [-1.0, 0.0, 1.0, 2.5, 200.0, 300.0] * 3 + [None, float("nan")]
        measures = {
            field.name: choice(values) for field in schema if field.dataType == DOUBLE
        }
        return measures | {
            column: generators[column]()
            for column in schema.names
            if column in generators
        }

    row_counts = {
        "load_forecasts": 3000,
        "hub_prices": 9000,
        "wind_solar_readings": 3000,
        "wind_solar_forecasts": 3000,
        "weather_responses": 200,
        "stored_history": 250,
        "stored_forecast": 250,
    }
    for table_name, n_rows in row_counts.items():
        write_input_table(
            data_dir, table_name, [random_row(table_name) for _ in range(n_rows)]
        )
    write_input_table(
        data_dir,
        "grid_series",
        [{"series_id": n, "hub": choice("AB")} for n in range(-2, 9)],
    )
