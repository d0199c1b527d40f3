"""Unit tests for each feed's transformation rules, with manually computed expected results."""

import json
from datetime import date, datetime

import pytest

from gridframe.plans.bars import InvalidBarsError, regular_price_series
from gridframe.plans.features import split_past_forecast
from gridframe.plans.history import compact
from gridframe.plans.load import load_feed, get_load_window
from gridframe.plans.prices import (
    find_latest_auction_days,
    find_last_priced_hour,
    build_price_feed,
    summarize_price_days,
)
from gridframe.plans.renewables import renewable_actuals, renewable_forecast
from gridframe.plans.weather import build_weather_feed
from gridframe.reports.validation import validate_feeds, validate_responses
from gridframe.schemas import DAY_AHEAD, FLAT_FEEDS, REAL_TIME, TRADING_HUB
from gridframe.sources.table import Table
from tests.support import create_df, hour, create_input_df, collect_sorted_rows

AS_OF = hour(20.5)
NAN = float("nan")


def create_publications_df(spark, feed_name, measures, rows):
    columns = ["interval_start_utc", "publish_time", *measures]
    return create_input_df(spark, feed_name, [dict(zip(columns, row)) for row in rows])


def test_split_labels_as_of_time_as_past_and_drops_null_dates(spark):
    df = create_df(
        spark, "date timestamp", [(hour(0),), (hour(1),), (hour(2),), (None,)]
    )
    expected = [(hour(0), "past"), (hour(1), "past"), (hour(2), "forecast")]
    assert collect_sorted_rows(split_past_forecast(df, hour(1))) == expected
    assert (
        collect_sorted_rows(split_past_forecast(df, hour(1), ["forecast"]))
        == expected[2:]
    )


def test_load_feed_uses_latest_available_publication_without_fallback(spark):
    rows = [
        (hour(1), hour(0), 1, 1),
        (hour(1), AS_OF, 2, 2),
        (hour(1), AS_OF, 3, 3),
        (hour(1), hour(21), 4, 4),
        (hour(2), hour(0), 5, 5),
        (hour(2), hour(1), 6, NAN),
        (hour(3), None, 7, 7),
    ]
    raw_df = create_publications_df(
        spark, "load_forecasts", ["coast", "system_total"], rows
    )
    assert collect_sorted_rows(load_feed(raw_df, AS_OF)) == [(1, hour(1), 3, 3)]


def test_hourly_actuals_require_both_wind_and_solar_values(spark):
    rows = [
        (hour(0), AS_OF, 10, None),
        (hour(0.5), AS_OF, None, 4),
        (hour(1), AS_OF, 5, None),
    ]
    raw_df = create_publications_df(
        spark, "wind_solar_readings", ["actual_wind_mw", "actual_solar_mw"], rows
    )
    assert collect_sorted_rows(renewable_actuals(raw_df, AS_OF)) == [
        (1, hour(0), 10, 4)
    ]


def test_forecast_drops_hour_when_first_interval_is_incomplete(spark):
    rows = [
        (hour(6), hour(0), None, 1),
        (hour(6.5), hour(1), 7, 2),
        (hour(7.5), hour(0), 8, 3),
    ]
    rows += [(hour(29), hour(0), 9, 9)]
    measures = ["wind_forecast_mw", "solar_forecast_mw"]
    raw_df = create_publications_df(spark, "wind_solar_forecasts", measures, rows)
    assert collect_sorted_rows(renewable_forecast(raw_df, AS_OF, days_ahead=1)) == [
        (1, hour(7), 8, 3)
    ]


def prices(spark, rows):
    columns = ["market", "market_day", "price_time", "spp", "location"]
    defaults = {
        "location": "HUB",
        "location_type": TRADING_HUB,
        "publish_time": hour(0),
    }
    rows = [
        (market, date(2025, 11, day), hour(n), *rest) for market, day, n, *rest in rows
    ]
    raw_df = create_input_df(
        spark, "hub_prices", [defaults | dict(zip(columns, row)) for row in rows]
    )
    feed_df = build_price_feed(
        raw_df, create_input_df(spark, "grid_series", [{"hub": "HUB"}]), AS_OF
    )
    return collect_sorted_rows(feed_df, "date", "lmp")


def test_price_feed_prefers_real_time_then_current_day_auction_then_latest_auction(
    spark,
):
    rows = [(REAL_TIME, 3, 0, 20), (REAL_TIME, 3, 0.25, 40), (REAL_TIME, 3, 1, NAN)]
    rows += [(DAY_AHEAD, 4, 2, 52), (DAY_AHEAD, 4, 3, 53), (DAY_AHEAD, 4, 3, 54)]
    rows += [(DAY_AHEAD, 3, 1, 41), (DAY_AHEAD, 3, 2, 42), (REAL_TIME, 1, 4, 60)]
    assert prices(spark, rows) == [
        (hour(0), 30),
        (hour(1), None),
        (hour(2), 42),
        (hour(3), 53),
    ]


def test_latest_auction_day_is_computed_across_all_hubs(spark):
    rows = [
        (DAY_AHEAD, 3, 1, 41),
        (DAY_AHEAD, 4, 30, 50),
        (DAY_AHEAD, 5, 55, 60, "OTHER"),
    ]
    assert prices(spark, rows) == [(hour(1), 41)]


def test_malformed_response_is_quarantined_without_fallback_to_older_response(
    spark, tmp_path
):
    body = json.dumps(
        {"days": [{"datetime": "2025-11-03", "hours": [{"datetime": "00:00:00"}]}]}
    )
    # The last three response bodies are synthetic invalid payloads.
    rows = [("next7days", 1, body), ("yesterday", 1, body)]
    malformed_body = body + ',"address":"x"'
    rows += [("yesterday", 2, malformed_body), ("other", 3, "{}"), ("other", 4, "{")]
    raw_df = create_input_df(
        spark,
        "weather_responses",
        [
            {"request_kind": kind, "fetched_at": hour(n), "body": text}
            for kind, n, text in rows
        ],
    )
    feed_df = build_weather_feed(raw_df, AS_OF, quarantine_path=tmp_path / "feed")
    assert collect_sorted_rows(feed_df, "request_kind", "date") == [
        ("next7days", hour(6))
    ]
    assert collect_sorted_rows(Table.open(spark, tmp_path / "feed").read(), "body") == [
        (malformed_body,)
    ]

    validate_responses(raw_df, tmp_path / "all")
    rejected_df = Table.open(spark, tmp_path / "all").read()
    expected = [("empty", "{}"), ("malformed", "{"), ("malformed", malformed_body)]
    assert collect_sorted_rows(rejected_df, "status", "body") == expected


def test_price_summary_matches_raw_results_with_late_duplicate_and_incomplete_rows(
    spark,
):
    def price(day, price_hour, published=0, **overrides):
        row = {
            "location": "HUB",
            "location_type": TRADING_HUB,
            "market": DAY_AHEAD,
            "spp": price_hour,
        }
        timestamps = {"price_time": hour(price_hour), "publish_time": hour(published)}
        return {**row, **timestamps, "market_day": date(2025, 11, day), **overrides}

    rows = [
        *[price(4, 30, row_id=99)] * 2,
        price(4, 31, published=22),
        price(4, 5000),
        price(5, 55, published=40, location=None),
        price(4, 32, series_id=2),
        price(5, 0, published=40, series_id=2, price_time=None),
        price(4, 60, published=41, series_id=2, market=REAL_TIME),
        *(
            price(6, 80, **{column: None})
            for column in ("market", "market_day", "publish_time")
        ),
        price(6, 80, location_type=None),
    ]
    prices_df = create_input_df(spark, "hub_prices", rows)
    as_of_times = [AS_OF, hour(44.5)]
    hubs_df = create_input_df(
        spark, "grid_series", [{"series_id": n, "hub": "HUB"} for n in (1, 2)]
    )
    summary_df = summarize_price_days(prices_df, as_of_times)
    auction_days = find_latest_auction_days(prices_df, as_of_times)
    assert find_latest_auction_days(summary_df, as_of_times) == auction_days
    for as_of, days, expected_last_hour in zip(
        as_of_times, auction_days, [hour(32), hour(60)]
    ):
        actual = collect_sorted_rows(
            build_price_feed(prices_df, hubs_df, as_of, days=days, outline=summary_df)
        )
        assert actual and actual == collect_sorted_rows(
            build_price_feed(prices_df, hubs_df, as_of, days=days)
        )
        assert (
            find_last_priced_hour(summary_df, as_of, days, get_load_window(as_of)[1])
            == expected_last_hour
        )
    assert summarize_price_days(prices_df.limit(0), as_of_times).isEmpty()


def test_validation_accepts_or_quarantines_every_row(spark, tmp_path):
    valid_row = {
        "interval_start_utc": hour(0),
        "publish_time": hour(0),
        "coast": 1,
        "system_total": 1,
    }
    rows = [
        valid_row,
        *[{**valid_row, "row_id": 9}] * 3,
        {**valid_row, "series_id": 2},
        {"coast": 1},
    ]
    rows += [{**valid_row, "interval_start_utc": hour(1), "coast": NAN}]
    inputs = {feed: create_input_df(spark, feed, []) for feed in FLAT_FEEDS}
    inputs["load_forecasts"] = create_input_df(spark, "load_forecasts", rows)
    inputs["grid_series"] = create_input_df(spark, "grid_series", [{"hub": "HUB"}])
    validate_feeds(inputs, tmp_path)

    table = Table.open(spark, tmp_path / "load_forecasts")
    assert collect_sorted_rows(table.read(["accepted"]), "row_id") == [(9,)]
    assert collect_sorted_rows(
        table.read(["quarantined"]), "row_id", "status", "n_rows"
    ) == [
        (1, "superseded", 1),
        (5, "unlisted", 1),
        (6, "no_time", 1),
        (7, "missing_value", 1),
        (9, "repeat", 1),
        (9, "repeat", 1),
    ]


def test_compaction_quarantines_duplicate_hours_and_null_dates(spark, tmp_path):
    rows = [{"date": hour(0.5)}, {"date": hour(0), "coast": 2}, {"coast": 3}]
    table = compact(
        create_input_df(spark, "stored_history", rows), tmp_path / "a", tmp_path / "b"
    )
    assert collect_sorted_rows(table.read(), "date", "coast", "n_copies") == [
        (hour(0), None, 2)
    ]
    quarantined_df = Table.open(spark, tmp_path / "b").read()
    assert collect_sorted_rows(quarantined_df, "coast", "reason") == [
        (2, "repeated_hour"),
        (3, "undated"),
    ]


def build_price_series(spark, rows, **options):
    bars = [
        {"ticker": ticker, "bar_time": bar_time, "close_price": close}
        for ticker, bar_time, close in rows
    ]
    start = datetime(2025, 6, 12, 8)
    end = datetime(2025, 6, 12, 12)
    return regular_price_series(
        create_input_df(spark, "stock_bars", bars), start, end, **options
    )


def test_close_prices_are_forward_then_backward_filled_for_selected_tickers(spark):
    rows = [
        ("A", "2025-06-12 09:30:00-04:00", 100),
        ("A", "2025-06-12 11:30:00-04:00", 102),
    ]
    rows += [("A", "2025-06-12 12:00:00-04:00", 999), ("B", "halted", 5)]
    series = build_price_series(spark, rows, tickers=["A"], strict=True)
    assert [price for *_, price in collect_sorted_rows(series.prices)] == [
        100,
        100,
        100,
        102,
        102,
    ]


def test_invalid_bars_are_reported_by_default_and_raise_in_strict_mode(spark):
    rows = [
        ("A", "2025-06-12 09:10:00", 1),
        ("A", "2025-06-12 09:30:00", None),
        ("B", "halted", 5),
    ]
    assert collect_sorted_rows(build_price_series(spark, rows).faults) == [
        ("A", 0, 1, 5),
        ("B", 1, 0, 0),
    ]
    with pytest.raises(InvalidBarsError, match="1 unreadable times and 1 hours"):
        build_price_series(spark, rows, strict=True)
