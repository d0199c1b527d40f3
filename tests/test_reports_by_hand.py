"""Test reports and backtest tables on small synthetic inputs with hand-computed expected results.

`hour(0)` is Monday 2025-11-03 00:00 UTC. The preceding Sunday in Chicago, when DST ends, runs from
`hour(-19)` until `hour(6)`. The default as-of time is `hour(20.5)`.
"""

import json
import math
from datetime import date

import pytest

from gridframe.catalog import QUERIES
from gridframe.schemas import DAY_AHEAD, INPUT_SCHEMAS, REAL_TIME, TRADING_HUB
from tests.support import hour, collect_sorted_rows, write_input_table

NAN = float("nan")
SATURDAY, SUNDAY, MONDAY = (date(2025, 11, day) for day in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    """Run a query and return rounded, sorted tuples. Unspecified input tables get default rows."""

    def run_query(query_name, *columns, **tables):
        for table in INPUT_SCHEMAS:
            write_input_table(
                tmp_path,
                table,
                {"grid_series": [{"hub": "H"}], **tables}.get(table, []),
            )
        rows = collect_sorted_rows(QUERIES[query_name](spark, str(tmp_path)), *columns)
        return [
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    return run_query


def make_stored_row(event_hour, **values):
    return {"date": None if event_hour is None else hour(event_hour), **values}


def make_published_row(event_hour, published, **values):
    return {
        "interval_start_utc": hour(event_hour),
        "publish_time": hour(published),
        **values,
    }


def make_price_row(market, event_hour, spp, published=0, **values):
    defaults = {"location": "H", "location_type": TRADING_HUB, "market_day": MONDAY}
    timestamps = {"price_time": hour(event_hour), "publish_time": hour(published)}
    return {"market": market, "spp": spp, **defaults, **timestamps, **values}


def make_weather_response(request_kind, fetched_hour, *temps):
    """Build a weather response from (time, temperature) pairs for Monday in Chicago (UTC-6)."""
    hours = [
        {"datetime": f"{local_time}:00", "temp": temp} for local_time, temp in temps
    ]
    body = json.dumps({"days": [{"datetime": "2025-11-03", "hours": hours}]})
    return {
        "request_kind": request_kind,
        "fetched_at": hour(fetched_hour),
        "body": body,
    }


# Hour 19 has no price. Hour 20 has two load rows and two weather rows. Weather ends at hour 21.
RUN_INPUTS = {
    "load_forecasts": [
        make_published_row(h, 1, coast=h, system_total=9)
        for h in (19, 20, 20.5, 21, 22, 23, 24)
    ],
    "hub_prices": [
        make_price_row(DAY_AHEAD, h, None if h == 20 else 5, 2)
        for h in (20, 21, 22, 23)
    ],
    "wind_solar_readings": [
        make_published_row(h, 20.5, actual_wind_mw=3, actual_solar_mw=4)
        for h in (19, 20)
    ],
    "wind_solar_forecasts": [
        make_published_row(h, 20, wind_forecast_mw=1, solar_forecast_mw=1)
        for h in (21, 25)
    ],
    "weather_responses": [
        make_weather_response(
            "next7days", 4, ("13:00", 50), ("14:00", 51), ("14:15", 52), ("15:00", 53)
        ),
        make_weather_response("next7days", 21, ("16:00", 54)),
    ],
}


def test_feed_time_coverage(run):
    assert run("feed_time_coverage", **RUN_INPUTS) == [
        (1, "joined", "forecast", hour(21), hour(21), 1, 1),
        (1, "joined", "past", hour(20), hour(20), 4, 1),
        (1, "load", "forecast", hour(21), hour(24), 4, 4),
        (1, "load", "past", hour(19), hour(20), 3, 2),
        (1, "price", "forecast", hour(21), hour(23), 3, 3),
        (1, "price", "past", hour(20), hour(20), 1, 1),
        (1, "renewables", "forecast", hour(21), hour(25), 2, 2),
        (1, "renewables", "past", hour(19), hour(20), 2, 2),
        (1, "weather", "forecast", hour(21), hour(21), 1, 1),
        (1, "weather", "past", hour(19), hour(20), 3, 2),
    ]


def test_alignment_loss_report(run):
    assert run("alignment_loss_report", **RUN_INPUTS) == [
        (1, "forecast", hour(22), 1, 1, 0, 0, 0, "lost"),
        (1, "forecast", hour(23), 1, 1, 0, 0, 0, "lost"),
        (1, "forecast", hour(24), 1, 0, 0, 0, 0, "lost"),
        (1, "forecast", hour(25), 0, 0, 1, 0, 0, "lost"),
        (1, "past", hour(19), 1, 0, 1, 1, 0, "lost"),
        (1, "past", hour(20), 2, 1, 1, 2, 4, "multiplied"),
    ]


def test_forecast_horizon_limits(run):
    load_only_row = make_published_row(30, 1, coast=1, system_total=1, series_id=2)
    tables = {
        **RUN_INPUTS,
        "load_forecasts": [*RUN_INPUTS["load_forecasts"], load_only_row],
    }
    expected = [(1, "weather", hour(21), 2), (2, "price", None, None)]
    assert run("forecast_horizon_limits", **tables) == expected


def test_feed_freshness(run):
    assert run(
        "feed_freshness",
        **{**RUN_INPUTS, "wind_solar_forecasts": [make_published_row(30, 20.51)]},
    ) == [
        (1, "hub_prices", hour(2), 1110),
        (1, "load_forecasts", hour(1), 1170),
        (1, "weather_responses", hour(4), 990),
        (1, "wind_solar_forecasts", None, None),
        (1, "wind_solar_readings", hour(20.5), 0),
    ]


def test_ignored_history_revisions(run):
    within_tolerance = {"system_total": 9.0000005, "actual_wind_mw": 3, "dew": NAN}
    history = [
        make_stored_row(20, coast=18, lmp=7, temp=51, **within_tolerance),
        make_stored_row(20, coast=20),
        make_stored_row(19),
    ]
    assert run("ignored_history_revisions", stored_history=history, **RUN_INPUTS) == [
        (1, hour(20), "actual_solar_mw", None, 4),
        (1, hour(20), "coast", 18, 20),
        (1, hour(20), "lmp", 7, None),
    ]


def test_history_edge_rows(run):
    long_series = [make_stored_row(n, series_id=2) for n in range(30)]
    history = [
        make_stored_row(1.5, coast=NAN),
        make_stored_row(1, coast=2),
        make_stored_row(1, coast=3),
        make_stored_row(None),
        *long_series,
    ]
    columns = ("series_id", "edge", "position", "date", "coast")
    actual = run("history_edge_rows", *columns, stored_history=history)
    ascending = [(hour(1), 2), (hour(1), 3), (hour(1.5), None)]
    assert actual == [
        *((1, "earliest", n, *row) for n, row in enumerate(ascending, 1)),
        *((1, "latest", n, *row) for n, row in enumerate(ascending[::-1], 1)),
        *((2, "earliest", n + 1, hour(n), None) for n in range(24)),
        *((2, "latest", n + 1, hour(29 - n), None) for n in range(24)),
    ]


def test_load_forecast_revisions(run):
    vintages = [
        (24, 0),
        (24, 70),
        (24.01, 90),
        (30, NAN),
        (48, 130),
        (49, 999),
        (50, 100),
    ]
    rows = [
        make_published_row(48, published, coast=coast) for published, coast in vintages
    ]
    rows += [
        make_published_row(49, 40, coast=1),
        make_published_row(49, 41, coast=None),
    ]
    expected = [(1, 0, 2, 110, 100, 20, 30), (1, 1, 1, 70, 100, 30, 30)]
    assert run("load_forecast_revisions", load_forecasts=rows) == expected


def test_renewable_forecast_error(run):
    readings = [
        make_published_row(h, published, actual_wind_mw=mw)
        for h, published, mw in ((48, 49, 0), (48, 50, 8))
    ]
    readings.append(make_published_row(48.5, 49, actual_wind_mw=12, actual_solar_mw=0))
    forecasts = [
        make_published_row(h, published, wind_forecast_mw=wind, solar_forecast_mw=solar)
        for h, published, wind, solar in (
            (48, 24, 99, 99),
            (48, 24, 15, NAN),
            (48, 24.01, 11, 2),
            (48, 48, 3, None),
            (48, 48.01, 99, 99),
            (48.5, 30, 99, 99),
        )
    ]
    tables = {"wind_solar_readings": readings, "wind_solar_forecasts": forecasts}
    assert run("renewable_forecast_error", **tables) == [
        (1, "solar", 0, 1, 2, 2, 2),
        (1, "wind", 0, 2, -3, 4, 5),
        (1, "wind", 1, 1, 5, 5, 5),
    ]


def test_weather_forecast_error(run):
    responses = [
        make_weather_response("yesterday", 40, ("06:00", 0)),
        make_weather_response(
            "yesterday", 40, ("06:00", 50), ("06:00", 0), ("07:00", None)
        ),
        make_weather_response("yesterday", 39, ("06:00", 0), ("07:00", 0)),
        make_weather_response(
            "next7days", -12, ("06:00", 47), ("07:00", 9), ("06:30", 9)
        ),
        make_weather_response("next7days", -11.99, ("06:00", 51)),
        make_weather_response("next7days", 12, ("06:00", 43)),
        make_weather_response("next7days", 12.01, ("06:00", 0)),
    ]
    expected = [(1, "temp", 0, 2, 4, 5), (1, "temp", 1, 1, 3, 3)]
    assert run("weather_forecast_error", weather_responses=responses) == expected


def test_stored_forecast_error(run):
    history = [
        make_stored_row(0.5, coast=10, actual_wind_mw=5, temp=1),
        make_stored_row(0, coast=99),
    ]
    history += [
        make_stored_row(1, coast=20, actual_wind_mw=NAN),
        make_stored_row(2, coast=99),
    ]
    forecast = [
        make_stored_row(0, coast=99, temp=9),
        make_stored_row(0, coast=13, wind_forecast_mw=4),
    ]
    forecast += [make_stored_row(1, coast=19, wind_forecast_mw=99)]
    assert run(
        "stored_forecast_error", stored_history=history, stored_forecast=forecast
    ) == [
        (1, "actual_wind_mw", 1, 4, 5, 1, 1),
        (1, "coast", 2, 16, 15, 2, 3),
    ]


def test_day_ahead_realtime_spread(run):
    rows = [
        make_price_row(DAY_AHEAD, h, spp) for spp in (10, 99) for h in range(-19, 8)
    ]
    rows += [make_price_row(REAL_TIME, h, 8) for h in range(-19, 6)]
    rows += [make_price_row(REAL_TIME, 6, 40, row_id=500)] * 2 + [
        make_price_row(REAL_TIME, 6.25, 10)
    ]
    rows += [
        make_price_row(REAL_TIME, 6.5, NAN),
        make_price_row(REAL_TIME, 7, None),
        make_price_row(REAL_TIME, 8, 1),
    ]
    expected = [(1, "H", SUNDAY, 25, 8, 10, 2, 2), (1, "H", MONDAY, 1, 30, 10, 20, 20)]
    assert run("day_ahead_realtime_spread", hub_prices=rows) == expected


def test_price_spike_episodes(run):
    quarter_hour_prices = {
        0: 200,
        0.25: 500,
        0.5: 500,
        0.75: 199.9,
        1: 300,
        1.25: 900,
        1.5: NAN,
    }
    rows = [make_price_row(REAL_TIME, 1.25, 20, published=5)]
    rows += [
        make_price_row(REAL_TIME, h, spp) for h, spp in quarter_hour_prices.items()
    ]
    rows += [
        make_price_row(REAL_TIME, 0.75, 999, location="other"),
        make_price_row(DAY_AHEAD, 5, 999),
    ]
    assert run("price_spike_episodes", hub_prices=rows) == [
        (1, hour(0), hour(0.5), 3, 400, 500, hour(0.25)),
        (1, hour(1), hour(1), 1, 300, 300, hour(1)),
    ]


def test_point_in_time_forecasts(run):
    # Hour 5 is the last hour of Sunday in Chicago, so its cutoff is one day earlier than hour 6's.
    loads = [
        (5, -30, 1),
        (5, -27, 99),
        (6, -4, 99),
        (6, -3.5, 2),
        (6, -3.49, 99),
        (6.5, -3.5, 99),
    ]
    tables = {
        "load_forecasts": [
            make_published_row(h, published, coast=mw, system_total=NAN)
            for h, published, mw in loads
        ],
        "wind_solar_forecasts": [
            make_published_row(h, -5, wind_forecast_mw=7) for h in (5, 6, 7)
        ],
        "hub_prices": [
            make_price_row(DAY_AHEAD, 6, *vintage)
            for vintage in ((99, 0), (30, -5), (9, -6))
        ],
    }
    assert run("point_in_time_forecasts", **tables) == [
        (1, hour(5), hour(-27.5), hour(-30), 1, None, None, None, None),
        (1, hour(6), hour(-3.5), hour(-3.5), 2, None, 7, None, 30),
    ]


def test_correct_wind_forecast(run):
    training_keys = [
        (series_id, n)
        for series_id, n_pairs in ((1, 24), (2, 23))
        for n in range(n_pairs)
    ]
    readings = [
        make_published_row(n, n, actual_wind_mw=2 * n - 10, series_id=series_id)
        for series_id, n in training_keys
    ]
    forecasts = [
        make_published_row(n, -1, wind_forecast_mw=n, series_id=series_id)
        for series_id, n in training_keys
    ]
    future_forecasts = [
        (1, 24, 0, 99),
        (1, 24, 1, 20),
        (1, 25, 0, 3),
        (1, 26, 0, 9),
        (1, 26, 1, NAN),
    ]
    future_forecasts += [(1, 27.5, 0, 9), (2, 24, 0, 20)]
    forecasts += [
        make_published_row(h, published, wind_forecast_mw=mw, series_id=s)
        for s, h, published, mw in future_forecasts
    ]
    tables = {"wind_solar_readings": readings, "wind_solar_forecasts": forecasts}
    assert run("correct_wind_forecast", **tables) == [
        (1, hour(24), 20, 24, -10, 2, 30),
        (1, hour(25), 3, 24, -10, 2, 0),
        (2, hour(24), 20, 23, 0, 1, 20),
    ]


def test_forecast_range_drift(run):
    history = [
        make_stored_row(0, temp=40, dew=5, lmp=1),
        make_stored_row(1, temp=60, dew=5, lmp=9),
    ]
    forecast = [
        make_stored_row(2 + n, temp=temp, dew=7, lmp=9, snow=1)
        for n, temp in enumerate((30, 40, 65, NAN))
    ]
    actual = run(
        "forecast_range_drift", stored_history=history, stored_forecast=forecast
    )
    assert len(actual) == 22
    assert [row[1:] for row in actual if row[1] in ("temp", "dew", "lmp", "snow")] == [
        ("dew", 4, 0, 0, 4, 2),
        ("lmp", 4, 0, 0, 0, 0),
        ("snow", 4, 4, 0, 0, None),
        ("temp", 4, 1, 1, 1, 0.5),
    ]


def test_load_outliers(run):
    # Series 2 has too few days. The median absolute deviation is 2.5 in series 1 and 0 in series 3.
    loads_by_series = {
        1: (0, 97, 98, 99, 101, 102, 118, 119),
        2: (1, 2, 3, 4, 5, 999),
        3: (5,) * 7 + (999,),
    }
    history = [
        make_stored_row(24 * day, coast=coast, series_id=series_id)
        for series_id, loads in loads_by_series.items()
        for day, coast in enumerate(loads)
    ]
    assert run("load_outliers", stored_history=history) == [
        (1, hour(0), 0, 100, 2.5, round(-100 / 3.7065, 6)),
        (1, hour(168), 119, 100, 2.5, round(19 / 3.7065, 6)),
    ]


def test_load_profile(run):
    # At UTC-5, hour 4 is still Sunday 23:00.
    loads_by_hour = {4: 10, -20: 20, 5: 10, 29: 20, 53: 90, 77: NAN}
    history = [make_stored_row(h, coast=coast) for h, coast in loads_by_hour.items()]
    history += [make_stored_row(4, coast=999), make_stored_row(5, coast=0, series_id=2)]
    assert run("load_profile", stored_history=history) == [
        (1, 0, 0, 3, 40, 20, 10, 90, round(4 / 3, 6)),
        (1, 1, 23, 2, 15, 15, 10, 20, 0.5),
        (2, 0, 0, 1, 0, 0, 0, 0, None),
    ]


def test_daily_load_summary(run):
    history = [
        make_stored_row(-20, coast=0, lmp=5),
        make_stored_row(-19, coast=30, lmp=10),
    ]
    history += [
        make_stored_row(0, coast=10, lmp=50),
        make_stored_row(5, coast=30, temp=60),
        make_stored_row(6, coast=NAN),
    ]
    assert run("daily_load_summary", stored_history=history) == [
        (1, SATURDAY, 1, 24, 0, 0, hour(-20), None, None),
        (1, SUNDAY, 3, 25, 70, 30, hour(-19), None, 20),
    ]


def test_feature_load_correlation(run):
    history = [
        make_stored_row(n, coast=coast, temp=-2 * coast, dew=dew, snow=0.1, lmp=lmp)
        for n, (coast, dew, lmp) in enumerate(
            [(1, 0, 1), (2, 0, 2), (3, 1, NAN), (NAN, 9, 9)]
        )
    ]
    actual = run("feature_load_correlation", stored_history=history)
    assert len(actual) == 14
    assert [row[1:] for row in actual if row[2]] == [
        ("dew", 3, round(math.sqrt(3) / 2, 6)),
        ("lmp", 2, None),
        ("snow", 3, None),
        ("temp", 3, -1),
    ]


def test_history_gap_report(run):
    hours = (*range(-19, -14), -15.5, -13, 3000, 3001, None)
    assert run(
        "history_gap_report", stored_history=[make_stored_row(h) for h in hours]
    ) == [
        (1, hour(-14), hour(-14), 1, 5),
        (1, hour(-12), hour(2999), 3012, 1),
    ]


def test_steepest_net_load_ramps(run):
    totals_by_hour = {
        0: 0,
        1: 5,
        2: 10.0004,
        3: 9,
        4: 16,
        5: 17,
        6: 19,
        7: 22,
        9: 99,
        10: None,
        11: 999,
    }
    history = [
        make_stored_row(h, system_total=total, actual_wind_mw=6, actual_solar_mw=4)
        for h, total in totals_by_hour.items()
    ]
    assert run("steepest_net_load_ramps", stored_history=history) == [
        (1, 1, hour(4), 6, 7),
        (1, 2, hour(1), -5, 5),
        (1, 3, hour(2), 0.0004, 5),
        (1, 4, hour(7), 12, 3),
        (1, 5, hour(6), 9, 2),
    ]
