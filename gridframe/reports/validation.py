"""Row-level validation of the raw feeds: quarantine invalid rows and count failures."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.functions.clock import LOCAL_ZONE, is_ambiguous, is_skipped
from gridframe.operators.dedupe import union_with_label
from gridframe.operators.joins import join_lookup
from gridframe.schemas import (
    DOUBLE,
    EVENT_TIME_COLUMNS,
    FLAT_FEEDS,
    INPUT_SCHEMAS,
    SERIES_KEYS,
    WEATHER_MEASURES,
    validate_schema,
)
from gridframe.session import run_concurrently, materialize, writing_unsorted
from gridframe.sources.inputs import Inputs
from gridframe.sources.table import Table, save
from gridframe.sources.weather import (
    deduplicate_responses,
    explode_hours,
    parse_responses,
)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

_COPIES_PER_PART = 65_536
# Target row count per sort task, which amounts to tens of MB.
_ROWS_PER_TASK = 250_000
# Vintage keys are hashed into buckets. A bucket more than `_CROWD` rows above the mean is skewed.
_NUM_BUCKETS = 4096
_CROWD = 50_000


def classify_rows(df: DataFrame, feed: str, grid_series: DataFrame) -> DataFrame:
    """Add a validation `status` and an `n_rows` of 1 to each row of a flat feed.

    The first matching status applies:

    - `repeat`: a duplicate of another row;
    - `no_time`: the event time or publish time is null;
    - `unlisted`: the series is not in `grid_series`;
    - `superseded`: a later row has the same vintage key;
    - `missing_value`: a measure is null;
    - `ok`.

    A *vintage* is one publication of one interval. Duplicates and later versions of a row share its
    vintage key, so one sort by that key finds them all. This call eagerly scans the key columns for
    skew. Skewed keys are handled by aggregation instead, to avoid shuffling all their rows to one task.
    """
    schema = INPUT_SCHEMAS[feed]
    time_col = EVENT_TIME_COLUMNS[feed]
    validate_schema(df.schema, schema, feed)
    vintage_keys = [*SERIES_KEYS, time_col, "publish_time"]
    if feed == "hub_prices":
        vintage_keys += ["location", "market"]
    n_tasks, is_skewed = _plan_skew_handling(df, vintage_keys)
    known_series = grid_series.selectExpr("series_id", "true AS _listed")
    df = join_lookup(df.select(*schema.names), known_series, SERIES_KEYS, "left")
    flagged = _flag_duplicates_by_window(
        df.filter(~is_skewed), vintage_keys, n_tasks
    ).unionByName(_flag_duplicates_by_aggregation(df.filter(is_skewed), vintage_keys))
    has_null_measure = " OR ".join(
        f"{field.name} IS NULL" for field in schema if field.dataType == DOUBLE
    )
    status_expr = f"""CASE
        WHEN _repeat THEN 'repeat'
        WHEN {time_col} IS NULL OR publish_time IS NULL THEN 'no_time'
        WHEN _listed IS NULL THEN 'unlisted'
        WHEN NOT _last THEN 'superseded'
        WHEN {has_null_measure} THEN 'missing_value'
        ELSE 'ok' END AS status"""
    return flagged.selectExpr(*schema.names, status_expr, "1L AS n_rows")


def validate_feeds(inputs: Inputs, folder: str) -> DataFrame:
    """Validate the four flat feeds and count their rows per `feed`, series and `status`.

    Each feed is written to a table `<folder>/<feed>` with two partitions: `accepted` holds the `ok`
    rows, and `quarantined` holds every rejected row individually, with its status.
    """

    def validate_feed(feed: str) -> DataFrame:
        classified = classify_rows(
            inputs[feed], feed, inputs["grid_series"]
        ).selectExpr(
            "*", f"if(status = 'ok', '{ACCEPTED}', '{QUARANTINED}') AS verdict"
        )
        table = Table.like(classified, f"{folder}/{feed}", partition="verdict")
        table.replace(classified, [ACCEPTED, QUARANTINED])
        return table.read().selectExpr(
            *SERIES_KEYS, "status", "n_rows", f"{EVENT_TIME_COLUMNS[feed]} AS time"
        )

    spark = inputs["grid_series"].sparkSession
    with writing_unsorted(spark, n_partitions=2):
        validated = run_concurrently(
            spark, *(partial(validate_feed, feed) for feed in FLAT_FEEDS)
        )
    return (
        union_with_label(dict(zip(FLAT_FEEDS, validated)), "feed")
        .groupBy("feed", *SERIES_KEYS, "status")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("min(time) AS first_time"),
            F.expr("max(time) AS last_time"),
        )
    )


def _plan_skew_handling(
    df: DataFrame, vintage_keys: Sequence[str]
) -> tuple[int, Column]:
    """Return the number of sort tasks and a predicate for the rows to aggregate instead of sort.

    The predicate matches skewed buckets and buckets containing a null `row_id`, since all rows with
    a null id count as duplicates of each other regardless of their vintage key.
    """
    bucket = F.pmod(F.xxhash64(*vintage_keys), F.lit(_NUM_BUCKETS))
    bucket_counts = df.groupBy(bucket).agg(F.count("*"), F.count("row_id")).collect()
    total_rows = sum(n_rows for _, n_rows, _ in bucket_counts)
    skew_threshold = total_rows / _NUM_BUCKETS + _CROWD
    skewed_buckets = [
        bucket_id
        for bucket_id, n_rows, n_ids in bucket_counts
        if n_rows > skew_threshold or n_ids < n_rows
    ]
    return max(math.ceil(total_rows / _ROWS_PER_TASK), 1), bucket.isin(skewed_buckets)


def _flag_duplicates_by_window(
    df: DataFrame, vintage_keys: Sequence[str], n_tasks: int
) -> DataFrame:
    """Flag duplicates (`_repeat`) and, among the other rows, the latest of each vintage (`_last`)."""
    latest_first_window = Window.partitionBy(*vintage_keys).orderBy(F.desc("row_id"))
    return (
        df.repartition(n_tasks, *vintage_keys)
        .withColumn("_before", F.lag("row_id").over(latest_first_window))
        .selectExpr(
            *df.columns, "_before IS NULL AS _last", "_before <=> row_id AS _repeat"
        )
    )


def _flag_duplicates_by_aggregation(
    df: DataFrame, vintage_keys: Sequence[str]
) -> DataFrame:
    """Add the same flags as `_flag_duplicates_by_window`, using map-side partial aggregation."""
    latest_ids = df.groupBy(*vintage_keys).agg(F.expr("max(row_id) AS row_id"))
    first_values = [
        F.first(name).alias(name) for name in df.columns if name != "row_id"
    ]
    aggregated = (
        df.groupBy("row_id")
        .agg(F.expr("count(*) - 1 AS _repeats"), *first_values)
        .join(latest_ids.selectExpr("row_id", "true AS _last"), "row_id", "left")
        .selectExpr(
            *df.columns,
            "_last IS NOT NULL AS _last",
            "stack(2, false, 1L, true, _repeats) AS (_repeat, n_rows)",
        )
    )
    return _replicate_rows(aggregated.filter("n_rows > 0")).drop("n_rows")


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Replicate each row `n_rows` times, splitting very large counts across tasks."""
    chunks = F.expr(f"explode(sequence(n_rows, 1L, -{_COPIES_PER_PART}L))")
    copies = F.expr(f"explode(array_repeat(1L, int(least(_left, {_COPIES_PER_PART}))))")
    repartitioned = df.withColumn("_left", chunks).repartition("row_id", "_left")
    return repartitioned.withColumn("n_rows", copies).drop("_left")


def inspect_responses(responses: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return each weather response's `status` and its counts of days, hours and hours failing checks.

    The status is `malformed` if the body is not a well-formed JSON object, `empty` if it has no
    hours, and `ok` otherwise. `body` is kept only for responses that are not `ok`.
    """
    status_expr = """CASE WHEN document IS NULL THEN 'malformed'
        WHEN exists(document.days, day -> array_size(day.hours) > 0) THEN 'ok' ELSE 'empty' END"""
    parsed = (
        parse_responses(deduplicate_responses(responses))
        .withColumn("status", F.expr(status_expr))
        .withColumn("body", F.expr("if(status = 'ok', NULL, body)"))
    )
    response_cols = ("response_id", "series_id", "status", "body")
    has_null_measure = " OR ".join(f"{name} IS NULL" for name in WEATHER_MEASURES)
    wall_clock = F.col("wall_clock")
    return (
        explode_hours(parsed, response_cols, outer=True)
        .groupBy(*response_cols)
        .agg(
            F.expr("coalesce(max(day_pos) + 1L, 0L) AS n_days"),
            F.expr("count(hour_pos) AS n_hours"),
            F.expr("count(hour_pos) - count(wall_clock) AS n_bad_time"),
            F.count_if(is_ambiguous(wall_clock, zone)).alias("n_ambiguous"),
            F.count_if(is_skipped(wall_clock, zone)).alias("n_skipped"),
            F.expr(
                f"count(hour_pos) FILTER (WHERE {has_null_measure}) AS n_incomplete"
            ),
        )
    )


def validate_responses(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Run `inspect_responses` and quarantine malformed and empty responses with their bodies."""
    inspected = materialize(inspect_responses(responses))
    rejected = inspected.filter("status != 'ok'").select(
        "response_id", *SERIES_KEYS, "status", "body"
    )
    save(rejected, quarantine_path)
    return inspected.drop("body")
