"""Test time zone handling, calendar features, and timestamp parsing and formatting."""

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridframe.functions import clock
from gridframe.functions.calendar import CALENDAR_TYPES, with_calendar
from gridframe.functions.time_text import (
    compose_wall_clock,
    parse_instant,
    parse_wall_clock,
)
from tests.support import create_df, collect_sorted_rows, parse_utc

INPUT_COLUMN = "x"


def evaluate_expression(spark, dtype, values, expression):
    df = create_df(spark, f"n int, {INPUT_COLUMN} {dtype}", enumerate(values))
    return [value for _, value in collect_sorted_rows(df.select("n", expression))]


def test_floor_hour_never_rounds_up(spark):
    timestamps = [
        parse_utc("2025-01-01 10:59:59.999999"),
        parse_utc("1969-12-31 23:30"),
        None,
    ]
    expected = [parse_utc("2025-01-01 10:00"), parse_utc("1969-12-31 23:00"), None]
    assert (
        evaluate_expression(
            spark, "timestamp", timestamps, clock.floor_hour(INPUT_COLUMN)
        )
        == expected
    )


@pytest.mark.parametrize(
    "zone", ["America/Chicago", "Europe/London", "Australia/Adelaide"]
)
def test_localize_matches_pandas_for_every_half_hour_of_a_year(spark, zone):
    local_times = pd.date_range("2024-01-01", "2025-01-01", freq="30min")
    actual = evaluate_expression(
        spark, "timestamp_ntz", local_times, clock.localize(F.col(INPUT_COLUMN), zone)
    )
    localized = local_times.tz_localize(zone, ambiguous=True, nonexistent="NaT")
    unambiguous_mask = local_times.tz_localize(
        zone, ambiguous="NaT", nonexistent="shift_forward"
    ).notna()
    backfilled = localized.to_series().bfill()
    assert actual == [
        ts if is_unambiguous else None
        for ts, is_unambiguous in zip(backfilled, unambiguous_mask)
    ]


def test_detects_dst_gaps_and_overlaps(spark):
    texts = [
        "2024-03-10 01:59",
        "2024-03-10 02:30",
        "2024-11-03 01:00",
        "2024-11-03 02:00",
    ]
    local_times = list(map(datetime.fromisoformat, texts))
    checks = (clock.is_skipped, clock.is_ambiguous)
    dst_flags = F.array(
        *(check(F.col(INPUT_COLUMN), clock.LOCAL_ZONE) for check in checks)
    )
    expected = [[False, False], [True, False], [False, True], [False, False]]
    assert (
        evaluate_expression(spark, "timestamp_ntz", local_times, dst_flags) == expected
    )


def test_local_date_depends_on_time_zone():
    as_of = parse_utc("2024-01-10 05:30")
    assert clock.local_date_at(as_of, clock.LOCAL_ZONE) == date(2024, 1, 9)
    assert clock.local_date_at(as_of, clock.FEATURE_ZONE) == date(2024, 1, 10)


def test_local_date_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        clock.local_date_at(datetime(2024, 1, 10), clock.LOCAL_ZONE)


def test_day_window_is_bounded_by_local_midnights_across_dst_transition(spark):
    start = parse_utc("2025-11-02 05:00")
    end = parse_utc("2025-11-04 06:00")
    epsilon = timedelta.resolution
    in_window = clock.in_day_window(
        INPUT_COLUMN, parse_utc("2025-11-03 20:30"), 1, 1, clock.LOCAL_ZONE
    )
    actual = evaluate_expression(
        spark, "timestamp", [start - epsilon, start, end - epsilon, end], in_window
    )
    assert actual == [False, True, True, False]


def test_whole_periods_are_floored(spark):
    origin = parse_utc("2025-01-01")
    timestamps = [
        origin + timedelta(seconds=seconds) for seconds in (-1.5, -1, -0.5, 0.5, 2)
    ]
    periods = clock.whole_periods(F.lit(origin), INPUT_COLUMN, timedelta(seconds=1))
    assert evaluate_expression(spark, "timestamp", timestamps, periods) == [
        -2,
        -1,
        -1,
        0,
        2,
    ]


def test_format_instant_ignores_dst_gap_in_session_time_zone(spark):
    time_in_session_gap = datetime(
        2025, 10, 5, 2, 15, tzinfo=ZoneInfo(clock.FEATURE_ZONE)
    )
    timestamps = [time_in_session_gap.astimezone(timezone.utc)]
    actual = evaluate_expression(
        spark,
        "timestamp",
        timestamps,
        clock.format_instant(INPUT_COLUMN, clock.FEATURE_ZONE),
    )
    assert actual == ["2025-10-05 02:15:00"]


def test_calendar_features_ignore_daylight_saving(spark):
    df = create_df(
        spark,
        "date timestamp",
        [(parse_utc("2024-01-01 04:00"),), (parse_utc("2024-01-06 05:00"),)],
    )
    assert collect_sorted_rows(with_calendar(df), *CALENDAR_TYPES) == [
        (2023, 12, 31, 6, 23, 1, -0.258819045103),
        (2024, 1, 6, 5, 0, 1, 0.0),
    ]


def test_valid_strings_parse_to_instants_and_local_times(spark):
    texts = [
        "2025-06-12 09:30:00-04:00",
        " 2025-06-12T09:30:00Z ",
        "2025-06-12 09:30:00",
    ]
    texts += ["2025-06-12 09:30:00+05:30", "2025-06-12 09:30:00-18:00"]
    utc_times = ["12 13:30", "12 09:30", "12 09:30", "12 04:00", "13 03:30"]
    expected = [parse_utc(f"2025-06-{text}") for text in utc_times]
    assert (
        evaluate_expression(spark, "string", texts, parse_instant(F.col(INPUT_COLUMN)))
        == expected
    )
    local_times = evaluate_expression(
        spark, "string", texts, parse_wall_clock(F.col(INPUT_COLUMN))
    )
    assert set(local_times) == {datetime(2025, 6, 12, 9, 30)}


@pytest.mark.parametrize("parse", [parse_instant, parse_wall_clock])
def test_malformed_strings_parse_to_null_or_raise_in_strict_mode(spark, parse):
    # Synthetic malformed inputs, most of which a plain cast would accept.
    texts = [
        None,
        "",
        "2025",
        "2025-06-12",
        "2025-06-31 10:00:00",
        "2025-06-12 24:00:00",
    ]
    texts += [
        "2025-06-12 9:30:00",
        "2025-06-12 09:30:00+18:01",
        "2025-06-12 09:30:00\n",
    ]
    assert set(
        evaluate_expression(spark, "string", texts, parse(F.col(INPUT_COLUMN)))
    ) == {None}
    with pytest.raises(Exception, match="unreadable time text: 'halted'"):
        create_df(spark, f"{INPUT_COLUMN} string", [("halted",)]).select(
            parse(F.col(INPUT_COLUMN), strict=True)
        ).collect()


def test_compose_wall_clock_returns_null_for_missing_or_invalid_time(spark):
    times = ["07:00:00", None, "25:00:00", "07:00"]
    actual = evaluate_expression(
        spark,
        "string",
        times,
        compose_wall_clock(F.lit("2025-03-09"), F.col(INPUT_COLUMN)),
    )
    assert actual == [datetime(2025, 3, 9, 7), None, None, None]
