"""Reports on feed coverage and freshness, join losses, and revisions not applied to history."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.clock import (
    HOUR,
    LOCAL_ZONE,
    in_day_window,
    require_instant,
    whole_periods,
)
from gridframe.operators.dedupe import union_with_label
from gridframe.operators.profile import row_per_column, time_coverage
from gridframe.plans.features import (
    BOTH_SIDES,
    FORECAST,
    PAST,
    build_hourly_feeds,
    build_run_batch,
)
from gridframe.schemas import (
    HISTORY_MEASURES,
    PUBLISH_TIME_COLUMNS,
    RAW_FEEDS,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
)
from gridframe.sources.inputs import Inputs
from gridframe.sources.stored import clean_history

_FEEDS = ("load", "price", "renewables", "weather")
_SIDE_HOUR_KEYS = ("series_id", "side", "date")


def count_rows_per_hour(
    inputs: Inputs, as_of: datetime, sides: Sequence[str] = BOTH_SIDES
) -> DataFrame:
    """Count each feed's rows (`n_<feed>`) per series, side and hour.

    `n_joined` is the product of the counts, which gives the join cardinality without running the join.
    """
    feeds = build_hourly_feeds(inputs, as_of, sides)
    return (
        union_with_label(
            {name: feeds[name].select(*_SIDE_HOUR_KEYS) for name in _FEEDS}, "feed"
        )
        .groupBy(*_SIDE_HOUR_KEYS)
        .agg(*(F.expr(f"count_if(feed = '{name}') AS n_{name}") for name in _FEEDS))
        .withColumn("n_joined", F.expr(" * ".join(f"n_{name}" for name in _FEEDS)))
    )


def feed_time_coverage(inputs: Inputs, as_of: datetime) -> DataFrame:
    """Return the time range and row count of each feed and the joined table, per series and side."""
    counts = count_rows_per_hour(inputs, as_of)
    unpivoted = row_per_column(
        counts, _SIDE_HOUR_KEYS, "feed", [*_FEEDS, "joined"], {"n": "n_{}"}
    )
    return time_coverage(
        unpivoted.filter("n > 0"), ["series_id", "feed", "side"], n_rows="n"
    )


def alignment_losses(inputs: Inputs, as_of: datetime) -> DataFrame:
    """Return the hours the join drops or duplicates, with per-feed counts to identify the cause."""
    return (
        count_rows_per_hour(inputs, as_of)
        .filter("n_joined != 1")
        .selectExpr("*", "if(n_joined = 0, 'lost', 'multiplied') AS outcome")
    )


def horizon_limits(inputs: Inputs, as_of: datetime) -> DataFrame:
    """Find the feed that ends first, limiting the joined forecast horizon, for each series.

    `last_date` is that feed's last hour, or null if it has no rows. `hours_to_gain` is the gap to
    the end of the next-shortest feed, which is what extending the limiting feed would add.
    """
    feed_end_template = (
        "struct(max(date) FILTER (WHERE n_{0} > 0) AS date, '{0}' AS feed)"
    )
    return (
        count_rows_per_hour(inputs, as_of, [FORECAST])
        .groupBy(*SERIES_KEYS)
        .agg(
            F.expr(
                f"sort_array(array({', '.join(map(feed_end_template.format, _FEEDS))})) AS ends"
            )
        )
        .selectExpr("*", "ends[0].feed AS limiting_feed", "ends[0].date AS last_date")
        .withColumn(
            "hours_to_gain", whole_periods("last_date", F.expr("ends[1].date"), HOUR)
        )
        .drop("ends")
    )


def feed_freshness(inputs: Inputs, as_of: datetime) -> DataFrame:
    """Return the latest publish time and its age at `as_of`, per series and raw feed.

    Covers every series in `grid_series`. Both values are null in the worst case, where a feed has
    published nothing for the series.
    """
    publish_times = {
        feed: inputs[feed].selectExpr(
            *SERIES_KEYS, f"{PUBLISH_TIME_COLUMNS[feed]} AS published"
        )
        for feed in RAW_FEEDS
    }
    latest = (
        union_with_label(publish_times, "feed")
        .filter(F.col("published") <= require_instant(as_of))
        .groupBy(*SERIES_KEYS, "feed")
        .agg(F.expr("max(published) AS last_published"))
    )
    feed_col = F.explode(F.lit(list(RAW_FEEDS))).alias("feed")
    expected = inputs["grid_series"].select(*SERIES_KEYS, feed_col)
    age = whole_periods("last_published", F.lit(as_of), timedelta(minutes=1))
    return expected.join(latest, [*SERIES_KEYS, "feed"], "left").withColumn(
        "age_minutes", age
    )


def ignored_revisions(
    inputs: Inputs, stored_history: DataFrame, as_of: datetime, tolerance: float = 1e-6
) -> DataFrame:
    """Find stored values that differ from a run's feeds. History never applies these revisions."""

    def pack_measures(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            *SERIES_HOUR_KEYS, f"struct({', '.join(HISTORY_MEASURES)}) AS {alias}"
        )

    # A run only covers yesterday and today in local time, so skip reading the rest of the history.
    recent = clean_history(
        stored_history.filter(in_day_window("date", as_of, 1, 1, LOCAL_ZONE))
    )
    incoming = build_run_batch(inputs, as_of, [PAST])
    joined = pack_measures(recent, "stored").join(
        pack_measures(incoming, "feed"), list(SERIES_HOUR_KEYS)
    )
    value_templates = {"stored_value": "stored.{}", "feed_value": "feed.{}"}
    return row_per_column(
        joined, SERIES_HOUR_KEYS, "measure", HISTORY_MEASURES, value_templates
    ).filter(
        "NOT stored_value <=> feed_value"
        f" AND coalesce(abs(stored_value - feed_value) > {tolerance}D, true)"
    )
