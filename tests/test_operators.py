"""Test time series operators against hand-computed cases and plain Python on multi-block series."""

import math
import random
from fractions import Fraction

import pandas as pd
import pytest

from gridframe.functions.clock import HOUR
from gridframe.operators import dedupe
from gridframe.operators.blocks import BLOCK_HOURS
from gridframe.operators.chains import merge_intervals, split_intervals_by_block
from gridframe.operators.joins import join_hourly, join_lookup
from gridframe.operators.quantiles import exact_quantile
from gridframe.operators.resample import hourly_mean, reindex_hourly
from tests.support import create_df, hour, sort_nulls_last, collect_sorted_rows

HOURLY_SCHEMA = "key string, date timestamp, a double, b double"


def test_deduplication_keeps_entire_selected_row(spark):
    rows = [(1, 1, None), (1, 2, 5), (1, 3, None), (2, 4, 6)]
    df = create_df(spark, "key int, id int, a int", rows)
    assert collect_sorted_rows(dedupe.deduplicate(df, ["key"], ["id"])) == [
        (1, 1, None),
        (2, 4, 6),
    ]
    assert collect_sorted_rows(dedupe.keep_last(df, ["key"], ["id"])) == [
        (1, 3, None),
        (2, 4, 6),
    ]


def test_merge_by_priority_prefers_first_source_even_if_value_is_null(spark):
    sources = {
        "real_time": create_df(spark, "key int, price int", [(0, 30), (1, None)]),
        "today": create_df(spark, "price int, key int", [(41, 1), (42, 2)]),
        "latest": create_df(
            spark, "key int, price int, extra int", [(2, 52, 1), (3, 53, 1)]
        ),
    }
    merged_df = dedupe.merge_by_priority(sources, ["key"])
    assert collect_sorted_rows(merged_df, "key", "price", "source", "extra") == [
        (0, 30, "real_time", None),
        (1, None, "real_time", None),
        (2, 42, "today", None),
        (3, 53, "latest", 1),
    ]


def test_hourly_mean_ignores_nulls_per_measure(spark):
    rows = [("x", hour(0), 10, None), ("x", hour(0.5), 50, 4), ("x", None, 99, 99)]
    means_df = hourly_mean(
        create_df(spark, HOURLY_SCHEMA, rows), ["key"], "date", ["a", "b"]
    )
    assert collect_sorted_rows(means_df) == [("x", hour(0), 2, 2, 1, 30, 4)]


def test_join_hourly_drops_unmatched_hours_and_fans_out_on_duplicates(spark):
    load_df = create_df(
        spark, "key int, date int, a int", [(1, 0, 1), (1, 0, 2), (1, 1, 3)]
    )
    weather_df = create_df(spark, "key int, date int, b int", [(1, 0, 9), (2, 1, 8)])
    assert collect_sorted_rows(join_hourly([load_df, weather_df], ["key"])) == [
        (1, 0, 1, 9),
        (1, 0, 2, 9),
    ]


def test_left_lookup_join_keeps_unmatched_rows(spark):
    df = create_df(spark, "key int, a int", [(1, 1), (1, 2), (2, 3)])
    lookup_df = create_df(spark, "key int, b int", [(1, 7)])
    assert collect_sorted_rows(join_lookup(df, lookup_df, ["key"], "left")) == [
        (1, 1, 7),
        (1, 2, 7),
        (2, 3, None),
    ]


def test_reindexing_leaves_gaps_null_and_drops_rows_off_the_grid(spark):
    df = create_df(spark, HOURLY_SCHEMA, [("x", hour(n), n, n) for n in (1, 1.5, 9)])
    actual = collect_sorted_rows(
        reindex_hourly(df, ["key"], (hour(0), hour(2))), "date", "a"
    )
    assert actual == [(hour(0), None), (hour(1), 1), (hour(2), None)]


def test_reindexing_raises_on_duplicate_hour(spark):
    df = create_df(spark, HOURLY_SCHEMA, [("x", hour(1), 1, 2), ("x", hour(1), 3, 4)])
    with pytest.raises(Exception, match="repeated hour: x"):
        reindex_hourly(df, ["key"]).collect()


def compute_expected_sessions(key, times, max_gap):
    sessions = []
    for time in sorted(times):
        if sessions and time - sessions[-1][-1] <= max_gap:
            sessions[-1].append(time)
        else:
            sessions.append([time])
    next_starts = [session[0] for session in sessions[1:]] + [None]
    return [
        (key, session[0], session[-1], len(session), next_start)
        for session, next_start in zip(sessions, next_starts)
    ]


def test_new_timestamps_merge_into_multi_block_interval(spark):
    end = 5 * BLOCK_HOURS
    intervals = [(1, hour(0), hour(end), 9000)]
    intervals += [(1, hour(n), hour(n), 1) for n in (2500.25, end + 1, end + 3)]
    schema = "key int, first_time timestamp, last_time timestamp, n_intervals long"
    df = create_df(spark, schema, intervals)
    assert collect_sorted_rows(
        merge_intervals(split_intervals_by_block(df), ["key"], HOUR).drop("next_time")
    ) == [
        (1, hour(0), hour(end + 1), 9002),
        (1, hour(end + 3), hour(end + 3), 1),
    ]


@pytest.mark.parametrize("share", [Fraction(1, 2), Fraction(9, 10)])
def test_quantiles_are_exact_when_group_size_exceeds_sketch_accuracy(spark, share):
    rng = random.Random(2)
    sizes = (1, 2, 3, 10, 11, 5000, 120_000)
    groups = {n: sorted(rng.random() for _ in range(n)) for n in sizes}
    groups[0] = sorted([0.0] * 30_000 + [1.0] * 30_000)
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(spark, "key int, value double", rows).repartition(7)
    expected = [
        (key, len(v), v[math.ceil(share * len(v)) - 1], v[math.floor(share * len(v))])
        for key, v in groups.items()
    ]
    assert collect_sorted_rows(
        exact_quantile(df, ["key"], "value", share)
    ) == sort_nulls_last(expected)
