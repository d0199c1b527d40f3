"""The store's merge rules, and runs that are repeated, stopped or out of order."""

import json
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from gridframe.defaults import AS_OF, DAY_AFTER, NIGHT_BEFORE
from gridframe.plans import queries
from gridframe.plans.features import build_run_batch
from gridframe.plans.history import backfill
from gridframe.plans.refresh import REFRESH_INPUTS, catch_up, refresh
from gridframe.plans.store import Store, append_unseen, replace_from_start
from gridframe.schemas import DAY_AHEAD, TRADING_HUB
from gridframe.sources.days import daily_table, collect_distinct_days, with_utc_day
from gridframe.sources.inputs import read_inputs
from tests.support import (
    with_read_counter,
    create_df,
    hour,
    create_input_df,
    collect_sorted_rows,
)


@pytest.fixture
def merge(spark, tmp_path):
    """Merge (series, hour, load) rows into one table by a rule, and return what it then holds."""

    def apply(rule, *rows):
        dated = [(series, hour(n), coast) for series, n, coast in rows]
        batch = with_utc_day(
            create_df(spark, "series_id long, date timestamp, coast double", dated)
        )
        table = daily_table(batch, tmp_path)
        rule(table, batch, collect_distinct_days(batch))
        return [
            (series, coast) for series, _, coast, _ in collect_sorted_rows(table.read())
        ]

    return apply


@pytest.fixture(scope="module")
def inputs(spark, small):
    return read_inputs(spark, small, REFRESH_INPUTS)


def test_history_never_revises_a_stored_hour(merge):
    merge(append_unseen, (1, 0, 1), (1, 1, None))
    for _ in range(2):
        assert merge(append_unseen, (1, 1, 9), (1, 30, 3)) == [
            (1, 1),
            (1, None),
            (1, 3),
        ]


def test_a_shorter_forecast_leaves_no_stale_hours_and_spares_other_series(merge):
    merge(replace_from_start, (1, 0, 1), (1, 1, 2), (1, 3, 3), (1, 80, 4), (2, 50, 5))
    expected = [(1, 1), (1, 8), (1, None), (2, 5)]
    for _ in range(2):
        assert merge(replace_from_start, (1, 1, 8), (1, 2, None)) == expected
    assert merge(replace_from_start) == expected


def test_the_drill_restarts_and_then_repeats_the_run_on_newly_opened_stores(
    spark, small
):
    calls = []

    def recorded(inputs, store, as_of):
        calls.append((store, store.log.last_run()))
        return refresh(inputs, store, as_of)

    with patch.object(queries, "refresh", recorded):
        checksums = queries.resume_stopped_refresh(spark, small)
    (restarted, before_restart), (repeated, before_repeat) = calls
    assert restarted is not repeated and (before_restart, before_repeat) == (
        None,
        AS_OF,
    )
    assert set(collect_sorted_rows(checksums, "log_rows")) == {(1,)}


def test_tasks_that_die_halfway_through_a_write_double_nothing(spark, tmp_path):
    def die_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("this task was lost on purpose")

    hours = spark.range(0, 400, 1, 4).selectExpr(
        "id AS series_id", "timestamp_seconds(0) AS date"
    )
    batch = with_utc_day(hours.mapInArrow(die_once, hours.schema))
    for rule in (append_unseen, replace_from_start):
        table = daily_table(batch, tmp_path / rule.__name__, order=())
        rule(table, batch, ["1970-01-01"])
        assert collect_sorted_rows(table.read(), "series_id") == [
            (n,) for n in range(400)
        ]


def test_a_repeated_or_earlier_run_writes_nothing(spark, inputs, tmp_path):
    store = Store.at(spark, tmp_path)
    refresh(inputs, store, AS_OF)
    files = set(Path(tmp_path).rglob("*"))
    assert not refresh(inputs, store, AS_OF)
    assert not refresh(inputs, store, NIGHT_BEFORE)
    assert set(Path(tmp_path).rglob("*")) == files


def test_runs_share_one_scan_of_the_prices_and_make_one_each(spark, inputs, tmp_path):
    prices, n_read = with_read_counter(inputs["hub_prices"])
    catch_up(
        {**inputs, "hub_prices": prices}, Store.at(spark, tmp_path), [AS_OF, DAY_AFTER]
    )
    assert n_read.value == 3 * inputs["hub_prices"].count()


def test_a_repeated_backfill_doubles_nothing_and_the_log_recounts(
    spark, inputs, tmp_path
):
    store = Store.at(spark, tmp_path)
    backfill(inputs, store.history)
    rebuilt = collect_sorted_rows(store.history.read(), "series_id", "date")
    refresh(inputs, store, AS_OF)
    backfill(inputs, store.history)
    assert collect_sorted_rows(store.history.read(), "series_id", "date") == rebuilt

    store.history.replace(store.history.read([]), store.history.partitions()[:1])
    refresh(inputs, store, DAY_AFTER)
    logged = store.log.read().filter(
        "table_name = 'history' AND logged_at LIKE '2025-11-04%'"
    )
    sizes = store.history.read().groupBy("series_id").count()
    assert collect_sorted_rows(
        logged, "series_id", "total_rows"
    ) == collect_sorted_rows(sizes)


def test_a_run_keeps_each_series_last_priced_hour_and_does_no_work_on_later_ones(spark):
    def issued(**values):
        places = [(series, hour(at)) for series in (1, 2) for at in (30, 54.75, 55)]
        row = {"publish_time": hour(0), **values}
        return [{**row, "series_id": n, "interval_start_utc": at} for n, at in places]

    # Made-up weather for hours 30, 54 and 55, on the local clock.
    times = {"2025-11-04": ["00:00:00"], "2025-11-05": ["00:30:00", "01:00:00"]}
    days = [
        {"datetime": day, "hours": [{"datetime": at} for at in times[day]]}
        for day in times
    ]
    body = json.dumps({"days": days})
    response = {"request_kind": "next7days", "fetched_at": hour(0), "body": body}
    price = {"location": "HUB", "location_type": TRADING_HUB, "market": DAY_AHEAD}
    price |= {"market_day": date(2025, 11, 4), "publish_time": hour(0)}
    rows = {
        "grid_series": [{"series_id": n, "hub": "HUB"} for n in (1, 2)],
        "hub_prices": [
            {**price, "series_id": n, "price_time": hour(at)}
            for n, at in [(1, 30), (2, 54.25)]
        ],
        "load_forecasts": issued(coast=1, system_total=1),
        "wind_solar_forecasts": issued(wind_forecast_mw=1, solar_forecast_mw=1),
        "wind_solar_readings": [],
        "weather_responses": [{**response, "series_id": n} for n in (1, 2)],
    }
    feeds = {name: create_input_df(spark, name, own) for name, own in rows.items()}
    is_priced = F.col("interval_start_utc") < hour(55)
    for name, value in [
        ("load_forecasts", "coast"),
        ("wind_solar_forecasts", "wind_forecast_mw"),
    ]:
        guarded = F.when(is_priced, F.col(value)).otherwise(
            F.raise_error("no price for this hour")
        )
        feeds[name] = feeds[name].localCheckpoint().withColumn(value, guarded)
    found = collect_sorted_rows(
        build_run_batch(feeds, AS_OF).localCheckpoint(), "series_id", "date"
    )
    assert found == [(1, hour(30)), (2, hour(54))]
