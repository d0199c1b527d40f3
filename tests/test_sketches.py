"""Test that approximate aggregates stay within their error bounds of the exact results."""

import numpy as np
import pandas as pd

from gridframe.reports import queries, sketches
from gridframe.schemas import EVENT_TIME_COLUMNS, FLAT_FEEDS
from tests.plain_scoring import run_named_query
from tests.support import collect_sorted_rows


def assert_quantiles(values, probabilities, estimates):
    assert list(estimates) == sorted(estimates)
    for probability, estimate in zip(probabilities, estimates, strict=True):
        assert (values == estimate).any()
        assert (values < estimate).sum() <= (probability + 0.002) * len(values) + 1
        assert (values <= estimate).sum() >= (probability - 0.002) * len(values) - 1


def test_price_quantiles(spark, rough):
    groups = (
        run_named_query("price_rows", rough)
        .dropna(subset="spp")
        .groupby(["location", "market"])
        .spp
    )
    actual = collect_sorted_rows(queries.approx_price_quantiles(spark, rough))
    assert len(actual) == groups.ngroups
    for location, market, n_prices, min_price, max_price, *estimates in actual:
        prices = groups.get_group((location, market))
        assert (n_prices, min_price, max_price) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        assert_quantiles(prices, [0.05, 0.5, 0.95, 0.99], estimates)


def test_publication_delays(spark, rough):
    readings_pdf = run_named_query("reading_rows", rough).dropna(
        subset=["time", "published"]
    )
    readings_pdf = readings_pdf.dropna(how="all", subset=["wind", "solar"])
    groups = np.floor(
        (readings_pdf.published - readings_pdf.time).dt.total_seconds()
    ).groupby(readings_pdf.series_id)
    actual = collect_sorted_rows(queries.approx_publication_delay(spark, rough))
    assert len(actual) == groups.ngroups
    for series_id, n_rows, n_over_hour, max_delay, *estimates in actual:
        delays = groups.get_group(series_id)
        assert (n_rows, n_over_hour, max_delay) == (
            len(delays),
            (delays > 3600).sum(),
            delays.max(),
        )
        assert_quantiles(delays, [0.5, 0.9, 0.99], estimates)


def test_feed_cardinality(spark, rough):
    expected = {}
    for feed in FLAT_FEEDS:
        time_col = EVENT_TIME_COLUMNS[feed]
        feed_pdf = pd.read_parquet(
            f"{rough}/{feed}.parquet", columns=["series_id", time_col]
        ).dropna()
        for period, group in [
            ("all", feed_pdf),
            *feed_pdf.groupby(feed_pdf[time_col].dt.strftime("%Y-%m-%d")),
        ]:
            expected[feed, period] = (
                len(group),
                group.series_id.nunique(),
                len(group.drop_duplicates()),
            )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_feed_cardinality(spark, rough))
    }
    assert actual.keys() == expected.keys()
    for key, (n_rows, *distinct_counts) in expected.items():
        assert actual[key][0] == n_rows
        np.testing.assert_allclose(actual[key][1:], distinct_counts, rtol=0.03)


def test_cardinality_estimate_is_accurate_far_beyond_sketch_size(spark):
    prices_df = spark.range(1_000_000).selectExpr(
        "id div 4 AS series_id", "timestamp_seconds(id % 2) AS price_time"
    )
    for *_, n_series, n_intervals in collect_sorted_rows(
        sketches.feed_cardinality({"hub_prices": prices_df})
    ):
        np.testing.assert_allclose(
            [n_series, n_intervals], [250_000, 500_000], rtol=0.03
        )
