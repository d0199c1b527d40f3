"""Tests for flat feed validation: consistent statuses across strategies and bounded task sizes."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from gridframe.reports import validation
from gridframe.schemas import FLAT_FEEDS, INPUT_SCHEMAS
from gridframe.sources.table import Table
from tests.support import hour, create_input_df, collect_sorted_rows

BASE_PRICE_ROW = {
    "price_time": hour(0),
    "publish_time": hour(0),
    "location": "HUB",
    "market": "A",
    "market_day": date(2025, 11, 3),
    "spp": 1,
}


def classify_prices(prices_df):
    grid_series_df = create_input_df(
        prices_df.sparkSession, "grid_series", [{"hub": "HUB"}]
    )
    return validation.classify_rows(prices_df, "hub_prices", grid_series_df)


def generate_prices_df(spark, n_rows, row_id_expr="id", seconds_expr="id"):
    template_df = create_input_df(spark, "hub_prices", [BASE_PRICE_ROW]).drop(
        "row_id", "price_time"
    )
    key_exprs = [
        f"{row_id_expr} AS row_id",
        f"timestamp_seconds({seconds_expr}) AS price_time",
    ]
    prices_df = (
        spark.range(0, n_rows, 1, 4).selectExpr(*key_exprs).crossJoin(template_df)
    )
    return prices_df.select(*INPUT_SCHEMAS["hub_prices"].names).localCheckpoint()


def test_classification_plan_has_one_sort_and_no_aggregates(spark, capsys):
    classify_prices(generate_prices_df(spark, 100)).explain()
    plan = capsys.readouterr().out
    assert re.findall(r"Sort\w*|\w*Aggregate", plan) == ["Sort"]


def test_validate_feeds_uses_concurrent_writers_and_restores_config(spark, tmp_path):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    inputs = {
        table: create_input_df(spark, table, [])
        for table in (*FLAT_FEEDS, "grid_series")
    }
    with patch.object(
        Table, "replace", lambda *_: writer_limits.append(spark.conf.get(conf_key))
    ):
        assert validation.validate_feeds(inputs, tmp_path).isEmpty()
    assert writer_limits == ["3"] * len(FLAT_FEEDS)
    assert spark.conf.get(conf_key, None) is None


@pytest.mark.parametrize("crowd", [1000, 3, -1], ids=["sorted", "mixed", "folded"])
def test_duplicates_revisions_and_nulls_get_same_status_at_any_skew_threshold(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(validation, "_CROWD", crowd, raising=False)
    cases = [
        (1, {}, ["repeat", "superseded"]),
        (2, {}, ["ok", "repeat", "repeat"]),
        (3, {"location": None}, ["superseded"]),
        (4, {"location": None, "spp": float("nan")}, ["missing_value"]),
        (5, {"location": ""}, ["ok"]),
        (6, {"market": None}, ["ok"]),
        (7, {"price_time": None}, ["no_time", "repeat"]),
        (8, {"price_time": None}, ["no_time"]),
        (9, {"publish_time": None, "series_id": 2}, ["no_time"]),
        (10, {"series_id": 2}, ["unlisted"]),
        (11, {"series_id": 2}, ["repeat", "unlisted"]),
        (12, {"series_id": None}, ["unlisted"]),
        (None, {"market": "B"}, ["repeat"]),
        (None, {"market": "C"}, ["superseded"]),
    ]
    rows = [
        {**BASE_PRICE_ROW, "row_id": row_id, **overrides}
        for row_id, overrides, statuses in cases
        for _ in statuses
    ]
    status_counts = collect_sorted_rows(
        classify_prices(create_input_df(spark, "hub_prices", rows)),
        "row_id",
        "status",
        "n_rows",
    )
    row_statuses = [
        (row_id, status)
        for row_id, status, n_rows in status_counts
        for _ in range(n_rows)
    ]
    assert row_statuses == [
        (row_id, status) for row_id, _, statuses in cases for status in statuses
    ]


@pytest.mark.parametrize(("row_id", "fault"), [("id", "superseded"), ("0L", "repeat")])
def test_partitions_scale_with_feed_size_and_split_skewed_keys(
    spark, settings, monkeypatch, row_id, fault
):
    for name, value in {
        "_ROWS_PER_TASK": 500,
        "_CROWD": 100,
        "_COPIES_PER_PART": 50,
    }.items():
        monkeypatch.setattr(validation, name, value, raising=False)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    prices_df = generate_prices_df(
        spark, 10_000, f"if(id % 5 = 0, {row_id}, id)", "if(id % 5 = 0, 0, id)"
    )
    classified_df = (
        classify_prices(prices_df)
        .withColumn("task", F.spark_partition_id())
        .localCheckpoint()
    )
    assert dict(collect_sorted_rows(classified_df.groupBy("status").sum("n_rows"))) == {
        "ok": 8001,
        fault: 1999,
    }
    assert max(collect_sorted_rows(classified_df.groupBy("task").count(), "count")) < (
        700,
    )
