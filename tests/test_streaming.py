"""Tests for streaming jobs: per-batch results, late data and recovery from mid-batch failures."""

import os
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gridframe.defaults import AS_OF, DAILY_SCHEDULE
from gridframe.models.features import fit_scaler
from gridframe.plans.refresh import REFRESH_INPUTS, catch_up, refresh
from gridframe.plans.store import Store
from gridframe.schemas import DAY_AHEAD, RAW_FEEDS, REAL_TIME, TRADING_HUB
from gridframe.sources.inputs import read_inputs
from gridframe.sources.landing import REAL_TIME_PRICES
from gridframe.streaming import queries, tables
from gridframe.streaming.feeds import (
    AlignedForecasts,
    HourlyRenewables,
    PriceCurve,
    WeatherHours,
)
from gridframe.streaming.refresh import ContinuousRefresh
from gridframe.streaming.scoring import PredictLoad
from gridframe.streaming.sessions import ReportingSessions
from gridframe.streaming.stored import AppendHistory, ReplaceForecast
from tests.support import (
    assert_tables_equal,
    hour,
    create_input_df,
    stopping_at,
    collect_sorted_rows,
    write_input_table,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes input rows, runs a job and returns its result.

    If `fail_after` is set, the job first fails after writing that table and is then restarted.
    """
    file_ids = count()

    def run_job(job, *inputs, fail_after=None):
        for name, rows in zip(job.inputs, inputs, strict=True):
            write_input_table(
                tmp_path / "inbox" / name / str(next(file_ids)), name, rows
            )
        if fail_after:
            with stopping_at(fail_after, after=True), pytest.raises(
                StreamingQueryException
            ):
                job.start(f"{tmp_path}/inbox").awaitTermination()
        job.start(f"{tmp_path}/inbox").awaitTermination()
        return job.result()

    return run_job


def make_published_row(at, published=0, **values):
    return {"interval_start_utc": hour(at), "publish_time": hour(published), **values}


def reading(at, published=0, wind=1.0, solar=1.0):
    return make_published_row(at, published, actual_wind_mw=wind, actual_solar_mw=solar)


def load(at, published=0, coast=1.0):
    return make_published_row(at, published, coast=coast, system_total=1.0)


def test_revision_replaces_reading_and_can_delete_hourly_row(spark, tmp_path, deliver):
    job = HourlyRenewables(spark, tmp_path)
    columns = ["date", "n_intervals", "actual_wind_mw"]
    initial_df = deliver(job, [reading(0, wind=10), reading(0.5, wind=20), reading(30)])
    assert collect_sorted_rows(initial_df, *columns) == [
        (hour(0), 2, 15),
        (hour(30), 1, 1),
    ]
    revisions = [
        reading(0, 99, wind=40),
        reading(0.5, -1, wind=0),
        reading(30, 99, solar=None),
    ]
    assert collect_sorted_rows(
        deliver(job, revisions, fail_after="readings"), *columns
    ) == [(hour(0), 2, 30)]


def test_running_stream_ingests_files_regardless_of_age(spark, tmp_path):
    job = HourlyRenewables(spark, tmp_path)
    (name,) = job.inputs
    inbox = tmp_path / "inbox"
    (inbox / name).mkdir(parents=True)
    query = job.start(str(inbox), every="1 second")
    try:
        for n, modified_at in enumerate([hour(0), hour(-24 * 400)]):
            write_input_table(tmp_path / "download", name, [reading(n)])
            os.utime(
                tmp_path / "download" / f"{name}.parquet", (0, modified_at.timestamp())
            )
            (tmp_path / "download").rename(inbox / name / str(n))
            query.processAllAvailable()
            assert job.result().count() == n + 1
    finally:
        query.stop()


def test_replayed_batch_does_not_double_count_prices(spark, tmp_path, deliver):
    def make_price_row(market, spp):
        time_fields = {"price_time": hour(0), "publish_time": hour(0)}
        location_fields = {"location": "H", "location_type": TRADING_HUB}
        return {"market": market, "spp": spp, **location_fields, **time_fields}

    job = PriceCurve(
        spark, tmp_path, create_input_df(spark, "grid_series", [{"hub": "H"}])
    )
    columns = ["source", "lmp", "n_rows"]
    assert collect_sorted_rows(
        deliver(job, [make_price_row(DAY_AHEAD, 9)]), *columns
    ) == [("day_ahead", 9, 1)]
    deliver(job, [make_price_row(REAL_TIME, 10)], fail_after="prices")
    result_df = deliver(
        job, [make_price_row(REAL_TIME, 30), make_price_row(DAY_AHEAD, 5)]
    )
    assert collect_sorted_rows(result_df, *columns) == [("real_time", 20, 2)]


def test_malformed_response_is_quarantined_once_and_keeps_existing_rows(
    spark, tmp_path, deliver
):
    def make_response(fetched, body):
        return {"request_kind": "yesterday", "fetched_at": hour(fetched), "body": body}

    job = WeatherHours(spark, tmp_path)
    body = '{"days":[{"datetime":"2025-11-03","hours":[{"datetime":"00:30:00","temp":%d}]}]}'
    deliver(job, [make_response(5, body % 50)])
    # Intentionally malformed JSON: one body is truncated and the other has trailing data.
    malformed_bodies = [body[:20], body % 60 + ',"stations":{}']
    late_rows = [
        make_response(4, body % 40),
        *(make_response(6, text) for text in malformed_bodies),
    ]
    result_df = deliver(job, late_rows, fail_after="quarantine")
    assert collect_sorted_rows(result_df, "date", "temp") == [(hour(6), 50)]
    assert collect_sorted_rows(job.quarantine.read(), "body") == [
        (text,) for text in malformed_bodies
    ]


def test_forecasts_join_in_any_arrival_order_and_newer_null_removes_match(
    spark, tmp_path, deliver
):
    job = AlignedForecasts(spark, tmp_path)
    wind_rows = [
        make_published_row(n, wind_forecast_mw=2.0, solar_forecast_mw=3.0)
        for n in (0, 500)
    ]
    assert deliver(job, [load(0)], wind_rows[1:]).isEmpty()
    assert deliver(job, [load(500)], wind_rows[:1], fail_after="sides").count() == 2
    assert collect_sorted_rows(deliver(job, [load(0, 1, coast=None)], []), "date") == [
        (hour(500),)
    ]


def test_append_history_inserts_each_new_hour_once(spark, tmp_path, deliver):
    def make_line(line_id, coast, time_of_day):
        return {
            "line_id": line_id,
            "line_text": f"{coast},,2025-11-03 {time_of_day}:00" + "," * 15,
        }

    job = AppendHistory(spark, tmp_path)
    job.adopt(
        create_input_df(spark, "stored_history", [{"date": hour(0), "coast": 1.0}])
    )
    # The last line has an intentionally non-numeric value.
    lines = [
        make_line(1, 2, "00:10"),
        make_line(3, 3, "01:00"),
        make_line(2, 4, "01:30"),
        make_line(4, "x", "02:00"),
    ]
    deliver(job, lines, fail_after="history")
    assert collect_sorted_rows(
        deliver(job, [make_line(5, 5, "01:00")]), "coast", "line_id"
    ) == [(1, None), (4, 2)]
    assert collect_sorted_rows(job.quarantine.read(), "line_id", "reason") == [
        (4, "bad_number")
    ]


def test_newer_publication_truncates_older_ones_in_any_arrival_order(
    spark, tmp_path, deliver
):
    job = ReplaceForecast(spark, tmp_path)
    initial_df = deliver(
        job, [load(n, 1, coast=n) for n in (0, 30, 60, 90)] + [load(60, 50, coast=5)]
    )
    assert collect_sorted_rows(initial_df, "coast") == [(0,), (5,), (30,)]
    assert collect_sorted_rows(deliver(job, [load(200, 2, coast=7)]), "coast") == [
        (0,),
        (5,),
        (30,),
    ]
    result_df = deliver(job, [load(20, 50, coast=6)], fail_after="forecast")
    assert collect_sorted_rows(result_df, "coast") == [(0,), (5,), (6,)]


def test_late_reading_merges_two_sessions_across_midnight(spark, tmp_path, deliver):
    job = ReportingSessions(spark, tmp_path, timedelta(minutes=30))
    empty_reading = reading(0, wind=None, solar=float("nan"))
    assert (
        deliver(
            job, [reading(-0.5), empty_reading, reading(0.5), reading(1.01)]
        ).count()
        == 3
    )
    assert collect_sorted_rows(
        deliver(job, [reading(0), reading(0), reading(0.5)], fail_after="sessions")
    ) == [
        (1, hour(-0.5), hour(0.5), 3),
        (1, hour(1.01), hour(1.01), 1),
    ]


def hub_price(at, published=0, market=REAL_TIME, **values):
    hub_fields = {"location": "H", "location_type": TRADING_HUB, "market": market}
    return {
        "price_time": hour(at),
        "publish_time": hour(published),
        "spp": 1,
        **hub_fields,
        **values,
    }


def weather(at, fetched=0):
    hours = f'[{{"datetime":"{at - 6:02}:00:00","temp":50}}]'
    body = f'{{"days":[{{"datetime":"2025-11-03","hours":{hours}}}]}}'
    return {"request_kind": "next7days", "fetched_at": hour(fetched), "body": body}


def create_grid_series_df(spark):
    return create_input_df(
        spark, "grid_series", [{"series_id": n, "hub": "H"} for n in (1, 2)]
    )


def predicting(spark, folder):
    scaler = fit_scaler(create_input_df(spark, "stored_history", []))
    return PredictLoad(spark, folder, scaler, lambda sequences: sequences[:, 0, 0])


ROW_FACTORIES = {
    "wind_solar_readings": reading,
    "hub_prices": hub_price,
    "weather_responses": weather,
    "load_forecasts": load,
    "wind_solar_forecasts": lambda *offsets: make_published_row(
        *offsets, wind_forecast_mw=1, solar_forecast_mw=1
    ),
    "stored_forecast": lambda at, _: {"date": hour(at)},
}
JOB_FACTORIES = {
    "renewables": HourlyRenewables,
    "prices": lambda spark, folder: PriceCurve(
        spark, folder, create_grid_series_df(spark)
    ),
    "weather": WeatherHours,
    "aligned": AlignedForecasts,
    "forecast": ReplaceForecast,
    "predictions": predicting,
    "sessions": lambda spark, folder: ReportingSessions(
        spark, folder, timedelta(hours=1)
    ),
}


@pytest.mark.parametrize("name", JOB_FACTORIES)
def test_late_row_is_applied_incrementally_without_rewrites(
    spark, tmp_path, deliver, name
):
    job = JOB_FACTORIES[name](spark, tmp_path / "job")
    keys = [(series_id, at) for series_id in (1, 2) for at in range(6, 30) if at != 27]
    initial_inputs = [
        [{**ROW_FACTORIES[feed](at, 0), "series_id": n} for n, at in keys]
        for feed in job.inputs
    ]
    before = collect_sorted_rows(deliver(job, *initial_inputs))
    existing_files = set(Path(job.folder).rglob("*.parquet"))

    after = collect_sorted_rows(
        deliver(job, *([ROW_FACTORIES[feed](27, 1)] for feed in job.inputs))
    )
    new_files = set(Path(job.folder).rglob("*.parquet")) - existing_files
    written_series_ids = [
        n
        for path in new_files
        for n in pq.ParquetFile(path).read()["series_id"].to_pylist()
    ]
    assert set(written_series_ids) == {1} and len(written_series_ids) <= 4
    assert after != before
    assert [row for row in after if row[0] == 2] == [
        row for row in before if row[0] == 2
    ]


def test_backlog_is_split_into_batches_and_compacted_to_current_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_APPENDS", 2)
    job = HourlyRenewables(spark, tmp_path)
    for n, wind in enumerate([1.0, 2.0, None]):
        rows = [reading(0, n, wind), reading(1, n, n), reading(30, n, wind)]
        write_input_table(
            tmp_path / "inbox" / job.inputs[0] / str(n), job.inputs[0], rows
        )
    job.start(f"{tmp_path}/inbox", max_batch_bytes=1).awaitTermination()
    assert job.hourly.table.version().steps == {"stream": 2}
    for rows in (job.result(), job.hourly.table.read()):
        assert collect_sorted_rows(rows, "date", "actual_wind_mw") == [(hour(1), 2)]


@pytest.mark.parametrize("column", ["publish_time", "spp", "row_id", "location"])
def test_stream_fails_on_file_with_missing_column(spark, tmp_path, column):
    inbox = tmp_path / "inbox" / "hub_prices"
    write_input_table(inbox, "hub_prices", [hub_price(0)])
    valid_table = pq.read_table(inbox / "hub_prices.parquet")
    pq.write_table(valid_table.drop_columns(column), inbox / "short.parquet")
    with pytest.raises(
        StreamingQueryException, match=f"short.parquet: column {column} is missing"
    ):
        PriceCurve(spark, tmp_path, create_grid_series_df(spark)).start(
            str(inbox.parent)
        ).awaitTermination()


def test_continuous_refresh_matches_batch_and_backfills_missed_days(
    spark, small, tmp_path
):
    run_times = list(DAILY_SCHEDULE[1:])
    streamed_df = queries.stream_refresh_tables(
        spark, small, run_times[::2], f"{tmp_path}/stream"
    )
    log_df = Store.at(spark, tmp_path / "stream").log.read()
    assert [
        as_of for (as_of,) in collect_sorted_rows(log_df.select("as_of").distinct())
    ] == run_times

    store = Store.at(spark, tmp_path / "batch")
    catch_up(read_inputs(spark, small, REFRESH_INPUTS), store, run_times)
    assert not streamed_df.filter(F.col("written_as_of") == run_times[0]).isEmpty()
    assert_tables_equal(streamed_df.toArrow(), store.read().toArrow())
    assert_tables_equal(log_df.toArrow(), store.log.read().toArrow())


def test_late_feed_completes_hour_regardless_of_age_and_each_batch_is_logged_once(
    spark, tmp_path, deliver
):
    month_ago = {
        "published": -720,
        "market": DAY_AHEAD,
        "market_day": date(2025, 10, 4),
    }
    first_batch = [
        [load(18), load(19)],
        [hub_price(18, **month_ago)],
        [reading(18), reading(19)],
        [],
        [],
    ]
    second_batch = [[], [], [], [], [weather(18, fetched=-720)]]
    job = ContinuousRefresh(
        spark, tmp_path, create_grid_series_df(spark), lambda: AS_OF
    )
    assert deliver(job, *first_batch).isEmpty()
    result_df = deliver(job, *second_batch, fail_after="run_log")
    assert collect_sorted_rows(result_df, "table_name", "date") == [
        ("history", hour(18))
    ]
    assert collect_sorted_rows(job.store.log.read(), "as_of", "total_rows") == [
        (AS_OF, 1)
    ]

    inputs = {
        name: create_input_df(spark, name, a + b)
        for name, a, b in zip(RAW_FEEDS, first_batch, second_batch)
    }
    store = Store.at(spark, tmp_path / "batch")
    refresh({**inputs, "grid_series": create_grid_series_df(spark)}, store, AS_OF)
    assert_tables_equal(result_df.toArrow(), store.read().toArrow())

    deliver(job, [load(19, 1)], [], [], [], [])
    assert (
        collect_sorted_rows(job.store.log.read(), "as_of", "total_rows")
        == [(AS_OF, 1)] * 2
    )


def test_as_of_time_ignores_future_timestamps_and_file_modification_times(
    spark, tmp_path
):
    for n, rows in enumerate([[load(0, 3), load(0, 24 * 365)], [load(0, 4)]]):
        for feed in RAW_FEEDS:
            folder = tmp_path / "inbox" / feed / str(n)
            write_input_table(folder, feed, rows if feed == "load_forecasts" else [])
            os.utime(folder / f"{feed}.parquet", (1, 1))
        job = ContinuousRefresh(
            spark, tmp_path, create_grid_series_df(spark), lambda now=hour(3 + n): now
        )
        job.start(f"{tmp_path}/inbox").awaitTermination()
        assert job.store.log.last_run() == hour(3 + n)
        assert job.store.log.table.version().number == n + 1
    expected_early_rows = [(hour(3), "load_forecasts", 1, 1, hour(24 * 365))]
    assert collect_sorted_rows(job.early_rows.read()) == expected_early_rows


def test_multi_feed_batch_is_read_once_and_never_cached(spark, tmp_path, monkeypatch):
    def fail_on_persist(*_):
        raise AssertionError("a backlog need not fit in the cache")

    for feed in RAW_FEEDS:
        row = {**ROW_FACTORIES[feed](18, 0), "market_day": date(2025, 11, 3)}
        write_input_table(tmp_path / "inbox" / feed, feed, [row])
    monkeypatch.setattr(type(spark.range(0)), "persist", fail_on_persist)
    job = ContinuousRefresh(
        spark, tmp_path, create_grid_series_df(spark), lambda: AS_OF
    )
    original_conf = spark.conf.getAll
    query = job.start(f"{tmp_path}/inbox")
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == len(
        RAW_FEEDS
    )
    assert collect_sorted_rows(job.result(), "table_name", "date") == [
        ("history", hour(18))
    ]
    assert spark.conf.getAll == original_conf


def test_retry_after_failure_between_feeds_ingests_and_counts_rows_exactly_once(
    spark, tmp_path, deliver
):
    job = ContinuousRefresh(
        spark, tmp_path, create_grid_series_df(spark), lambda: hour(3)
    )
    deliver(
        job,
        *([ROW_FACTORIES[feed](6, 4)] for feed in RAW_FEEDS),
        fail_after="wind_solar_readings",
    )
    manifest_df = job.landing.manifest([*RAW_FEEDS, REAL_TIME_PRICES])
    assert collect_sorted_rows(manifest_df, "n_rows") == [(1,)] * len(RAW_FEEDS)
    early_counts = collect_sorted_rows(job.early_rows.read(), "feed", "n_rows")
    assert early_counts == [(feed, 1) for feed in sorted(RAW_FEEDS)]
