"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from gridframe.catalog import QUERIES
from gridframe.operators.joins import join_lookup

# Queries that build a single plan, write nothing, and collect at most a few dates to the driver.
SINGLE_PLAN_QUERIES = """
    load_feed price_feed renewable_actuals renewable_forecast past_features forecast_features
    latest_load_vintage hourly_renewable_means latest_day_ahead_prices merged_price_curve
    point_in_time_forecasts calendar_features standardize_times fill_history_gaps reindex_history
    history_forecast_timeline flatten_weather feed_time_coverage alignment_loss_report
    ignored_history_revisions history_null_counts history_gap_report history_edge_rows
    load_forecast_revisions renewable_forecast_error weather_forecast_error stored_forecast_error
    day_ahead_realtime_spread price_spike_episodes daily_load_summary load_profile
    steepest_net_load_ramps feature_load_correlation approx_feed_cardinality conform_features
    scale_forecast_features forecast_range_drift sliding_sequences correct_wind_forecast
""".split()


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name", ["load_feed", "renewable_actuals", "renewable_forecast"]
)
def test_run_window_filters_are_pushed_down(spark, small, explain, name):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", explain(QUERIES[name](spark, small), "formatted")
    )
    assert "GreaterThanOrEqual(interval_start_utc" in pushed_filters
    assert "LessThan(interval_start_utc" in pushed_filters
    assert "LessThanOrEqual(publish_time" in pushed_filters


def test_run_pushes_down_price_and_weather_date_filters_and_shuffles_bodies_once(
    spark, small, settings, explain
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = explain(QUERIES["past_features"](spark, small), "formatted")
    scans = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*)", plan)
    (body_filters,) = (filters for filters, columns in scans if "body:" in columns)
    assert (
        "GreaterThanOrEqual(fetched_at" in body_filters
        and "LessThan(fetched_at" in body_filters
    )
    price_filters = [filters for filters, columns in scans if "market_day:" in columns]
    assert price_filters and all(
        re.search(r"(In|EqualTo)\(market_day", filters) for filters in price_filters
    )
    assert sum("spp:" in columns for _, columns in scans) == 1
    assert len(re.findall(r"\) Exchange\nInput .*body#", plan)) == 1


def test_report_prunes_unused_columns(spark, small, explain):
    plan = explain(QUERIES["load_profile"](spark, small), "formatted")
    assert "struct<row_id:bigint,series_id:bigint,date:timestamp,coast:double>" in plan


def test_partial_deduplication_runs_before_shuffle(spark, small, explain):
    plan = explain(QUERIES["load_feed"](spark, small))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_filters_do_not_reparse_json(spark, small, explain):
    plan = explain(QUERIES["past_features"](spark, small))
    assert "from_json" in plan and not re.search("Filter .*from_json", plan)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("fill_history_gaps", "temp"),
        ("steepest_net_load_ramps", "system_total"),
    ],
)
def test_branches_share_one_scan_of_measure_columns(
    spark, small, settings, explain, name, column
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", explain(QUERIES[name](spark, small))
    )
    assert sum(column in scan for scan in scans) == 1


def test_skew_join_optimization_applies_between_two_aggregations(
    spark, settings, explain
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "id"
    )
    joined_df = (
        join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .sum("id", "count")
    )
    joined_df.collect()
    assert "skew=true" in explain(joined_df)
