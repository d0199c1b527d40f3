"""Tests for landing zone runs and file ingestion. All file corruption here is intentional."""

import os
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from gridframe import equivalent_sql
from gridframe.defaults import AS_OF, DAY_AFTER, NIGHT_BEFORE
from gridframe.functions.calendar import CALENDAR_TYPES
from gridframe.plans import queries
from gridframe.plans.adoption import bootstrap_store_from_csv, ingest_weather_files
from gridframe.plans.features import RUN_INPUTS
from gridframe.plans.prices import IS_DAY_AHEAD
from gridframe.plans.refresh import refresh
from gridframe.plans.run_inputs import read_landed_inputs, refresh_from_landing
from gridframe.plans.store import Store
from gridframe.schemas import (
    FORECAST_VALUES,
    HISTORY_VALUES,
    RAW_FEEDS,
    REAL_TIME,
    SchemaError,
)
from gridframe.sources.history_csv import csv_schema
from gridframe.sources.inputs import read_inputs
from gridframe.sources.landing import REAL_TIME_PRICES, RunLanding
from gridframe.sources.table import Table
from gridframe.sources.weather_files import read_response_files, response_file_name
from tests.support import (
    assert_tables_equal,
    hour,
    run_duckdb_query,
    collect_sorted_rows,
)


@pytest.fixture
def landed(spark, small, tmp_path):
    """Return the sample inputs, a landing zone containing their feeds, and an empty store."""
    inputs = read_inputs(spark, small, RUN_INPUTS)
    landing = RunLanding(spark, tmp_path / "in")
    landing.land({feed: inputs[feed] for feed in RAW_FEEDS})
    return inputs, landing, Store.at(spark, tmp_path / "store")


def corrupt_partition(landing, name, day):
    path = landing.read(name, [day]).inputFiles()[0]
    Path(urlparse(path).path).with_name("second.parquet").write_text(
        "not really Parquet"
    )


def test_corrupt_real_time_partition_falls_back_to_day_ahead_prices(
    spark, landed, tmp_path
):
    inputs, landing, store = landed
    corrupt_partition(landing, REAL_TIME_PRICES, date(2025, 11, 3))
    for name in (REAL_TIME_PRICES, "load_forecasts"):
        corrupt_partition(landing, name, date(2025, 3, 9))
    for _ in range(2):
        refresh_from_landing(
            landing, {"grid_series": inputs["grid_series"]}, store, [AS_OF]
        )

    ((as_of, day, reason),) = collect_sorted_rows(store.log.skipped_days.read())
    assert (as_of, day) == (AS_OF, date(2025, 11, 3)) and "second.parquet" in reason
    is_skipped = f"market <=> '{REAL_TIME}' AND market_day <=> DATE '2025-11-03'"
    expected = Store.at(spark, tmp_path / "expected")
    readable_df = inputs["hub_prices"].filter(f"NOT ({is_skipped})")
    refresh({**inputs, "hub_prices": readable_df}, expected, AS_OF)
    assert_tables_equal(store.read().toArrow(), expected.read().toArrow())


def test_corrupt_file_in_required_feed_fails_run_before_writing(landed):
    inputs, landing, store = landed
    corrupt_partition(landing, "wind_solar_forecasts", date(2025, 11, 4))
    with pytest.raises(Exception, match="second.parquet"):
        refresh_from_landing(landing, inputs, store, [AS_OF])
    assert not Path(store.folder).exists()


def test_day_ahead_filter_prunes_real_time_scans(landed, capsys):
    _, landing, _ = landed
    prices_df = read_landed_inputs(landing, [AS_OF]).feeds["hub_prices"]
    for df, n_real_time_days in [(prices_df, 2), (prices_df.filter(IS_DAY_AHEAD), 0)]:
        df.explain()
        assert capsys.readouterr().out.count("Scan ExistingRDD") == n_real_time_days


def test_refresh_from_landing_matches_sql_for_feeds_with_nulls_and_duplicates(
    spark, rough, tmp_path
):
    inputs = read_inputs(spark, rough, RUN_INPUTS)
    landing = RunLanding(spark, tmp_path / "in")
    landing.land({feed: inputs[feed] for feed in RAW_FEEDS})
    store = Store.at(spark, tmp_path / "store")
    refresh_from_landing(landing, inputs, store, [NIGHT_BEFORE, AS_OF, DAY_AFTER])
    expected = run_duckdb_query(
        equivalent_sql.build_statement("replay_refresh_runs"), rough
    )
    assert_tables_equal(store.read().toArrow(), expected)


def test_past_features_read_values_only_from_required_partitions(
    spark, small, tmp_path
):
    features_df = queries.landed_past_features(spark, small, out=str(tmp_path))
    days_by_feed = {}
    for path in map(Path, features_df.inputFiles()):
        days_by_feed.setdefault(path.parts[-5], set()).add(path.parent.name[-5:])
    assert days_by_feed["load_forecasts"] == {"11-02", "11-03"}
    assert days_by_feed["wind_solar_readings"] == {"11-02", "11-03", "11-04"}
    assert days_by_feed["hub_prices"] == {"11-03", "11-04"}
    assert "11-03" in days_by_feed["weather_responses"] <= {"11-02", "11-03"}


def write_series_csv(base_dir, table, series_id, *records, without=None):
    value_columns = HISTORY_VALUES if table == "history" else FORECAST_VALUES
    header = [
        name
        for name in (*csv_schema(value_columns).names, *CALENDAR_TYPES)
        if name != without
    ]
    lines = [header, *([record.get(name, "") for name in header] for record in records)]
    path = base_dir / "files" / table / f"series_id={series_id}" / "any name.csv"
    path.parent.mkdir(parents=True)
    path.write_text("".join(",".join(line) + "\n" for line in lines))


def test_bootstrap_keeps_first_history_record_and_last_forecast_record(spark, tmp_path):
    records = [
        {
            "date": "2025-11-02 19:30:00-05:00",
            "coast": "1",
            "location": '" a,""b""\nç"',
        },
        {"date": "soon", "coast": "2"},
        {"date": "2025-11-02 19:00:00-05:00", "coast": "NaN", "location": '""'},
    ]
    write_series_csv(tmp_path, "history", 7, *records)
    write_series_csv(tmp_path, "forecast", 7, *records)
    write_series_csv(tmp_path, "forecast", 8, records[0])
    store = Store.at(spark, tmp_path)
    columns = ("series_id", "n_records", "coast", "location")
    for _ in range(2):
        assert collect_sorted_rows(
            bootstrap_store_from_csv(store, tmp_path / "files"), "table_name", *columns
        ) == [
            ("forecast", 7, 2, None, None),
            ("forecast", 8, 1, 1, ' a,"b"\nç'),
            ("history", 7, 2, 1, ' a,"b"\nç'),
        ]
    undated_df = Table.open(spark, tmp_path / "undated_records").read()
    actual = collect_sorted_rows(
        undated_df, "table_name", "series_id", "date_text", "coast"
    )
    assert actual == [("forecast", 7, "soon", 2), ("history", 7, "soon", 2)]


def test_bootstrap_packs_small_files_into_few_tasks_and_preserves_spark_conf(
    spark, tmp_path
):
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    n_series = 100 * sc.defaultParallelism
    tracker = sc.statusTracker()
    for series_id in range(n_series):
        write_series_csv(
            tmp_path, "history", series_id, {"date": "2025-11-02 19:00:00-05:00"}
        )
    prior_job_ids = set(tracker.getJobIdsForGroup())
    result_df = bootstrap_store_from_csv(Store.at(spark, tmp_path), tmp_path / "files")
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - prior_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= n_series / 10
    assert collect_sorted_rows(result_df, "series_id", "n_records") == [
        (n, 1) for n in range(n_series)
    ]
    assert spark.conf.getAll == original_conf


def test_bootstrap_reports_zero_records_for_stored_hour_missing_from_new_files(
    spark, tmp_path
):
    store = Store.at(spark, tmp_path)
    record = {"date": "2025-11-02 19:00:00-05:00"}
    for series_id in (1, 2):
        write_series_csv(tmp_path / "first", "history", series_id, record)
    write_series_csv(tmp_path / "second", "history", 2, record)
    bootstrap_store_from_csv(store, tmp_path / "first" / "files")
    second_run_df = bootstrap_store_from_csv(store, tmp_path / "second" / "files")
    actual = collect_sorted_rows(second_run_df, "table_name", "series_id", "n_records")
    assert actual == [("history", 1, 0), ("history", 2, 1)]


def test_bootstrap_reports_missing_header_column_and_writes_nothing(spark, tmp_path):
    write_series_csv(tmp_path, "history", 1, {"date": "2025-11-02 19:00:00-05:00"})
    write_series_csv(
        tmp_path, "forecast", 2, {"date": "2025-11-02 19:00:00-05:00"}, without="dew"
    )
    store = Store.at(spark, tmp_path)
    with pytest.raises(
        SchemaError, match="series_id=2/any name.csv: the header lacks dew"
    ):
        bootstrap_store_from_csv(store, tmp_path / "files")
    assert not store.history.exists()


def test_weather_ingestion_includes_empty_files_and_ignores_modification_times(
    spark, tmp_path
):
    hours = (
        '{"datetime":"00:00:00"},\n{"datetime":"23:00:00"},\n{"datetime":"23:30:00"}'
    )
    body = f'{{"days":[{{"datetime":"2025-11-03",\n"hours":[{hours}]}}]}}'
    responses = [
        (1, 4, "next7days", hour(2.000001), body),
        (2, 4, "next7days", hour(2), "{}"),
        (3, 4, "yesterday", hour(3), ""),
        (4, 4, "yesterday", hour(1), body),
        (5, -4, "odd kind/+é_%", hour(1), body),
    ]
    for n, (*metadata, text) in enumerate(responses):
        path = tmp_path / "files" / str(n % 2) / response_file_name(*metadata)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        os.utime(path, (n, n))

    actual = collect_sorted_rows(
        ingest_weather_files(RunLanding(spark, tmp_path), tmp_path / "files", AS_OF)
    )
    assert [row[:5] for row in actual] == [
        (*metadata, len(text)) for *metadata, text in responses
    ]
    assert [row[5:] for row in actual] == [
        ("ok", True, 1, 2),
        ("empty", False, 0, 0),
        ("malformed", True, 0, 0),
        ("ok", False, 0, 0),
        ("ok", False, 0, 0),
    ]
    rejected_df = Table.open(spark, tmp_path / "rejected_responses").read()
    assert collect_sorted_rows(rejected_df, "response_id") == [(2,), (3,)]


def test_invalid_weather_file_name_raises(spark, tmp_path):
    (tmp_path / "monday.json").write_text("{}")
    with pytest.raises(
        Exception, match="not named like a weather response.*monday.json"
    ):
        read_response_files(spark, tmp_path).collect()
