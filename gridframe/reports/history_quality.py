"""Data quality reports for the stored history: gaps, load outliers, and head and tail rows."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridframe.functions.clock import HOUR, hour_of_day, shift_timestamp, whole_periods
from gridframe.operators.chains import to_intervals, merge_intervals
from gridframe.operators.dedupe import union_with_label, top_n_per_group
from gridframe.operators.joins import join_lookup
from gridframe.operators.quantiles import exact_quantile
from gridframe.operators.resample import truncate_to_hour
from gridframe.schemas import SERIES_KEYS, SERIES_HOUR_KEYS
from gridframe.session import materialize

# Scales the median absolute deviation (MAD) to the standard deviation for normally distributed data.
_MAD_SCALE_FACTOR = 1.4826


def head_and_tail_rows(stored_history: DataFrame, n: int) -> DataFrame:
    """Return each series' first and last `n` rows by non-null date, labeled and ranked per `edge`."""
    dated_rows = stored_history.filter("date IS NOT NULL")
    rows_by_edge = {
        "earliest": top_n_per_group(dated_rows, SERIES_KEYS, ["date", "row_id"], n),
        "latest": top_n_per_group(
            dated_rows, SERIES_KEYS, [F.desc("date"), F.desc("row_id")], n
        ),
    }
    return union_with_label(rows_by_edge, "edge")


def gap_report(stored_history: DataFrame) -> DataFrame:
    """Return each gap between stored hours, with the number of consecutive stored hours before it."""
    hours = truncate_to_hour(stored_history.select(*SERIES_HOUR_KEYS))
    return (
        merge_intervals(to_intervals(hours, "date"), SERIES_KEYS, HOUR)
        .filter("next_time IS NOT NULL")
        .select(
            *SERIES_KEYS,
            shift_timestamp("last_time", HOUR).alias("gap_start"),
            shift_timestamp("next_time", -HOUR).alias("gap_end"),
            (whole_periods("last_time", "next_time", HOUR) - 1).alias("n_hours"),
            (whole_periods("first_time", "last_time", HOUR) + 1).alias("hours_before"),
        )
    )


def load_outliers(
    history: DataFrame, min_score: float = 5.0, min_days: int = 7
) -> DataFrame:
    """Detect load outliers relative to the series' median for the same hour of day.

    `typical` is that median, computed for hours with at least `min_days` days of data. `spread` is
    the series' median absolute deviation from `typical`, and `score` is the row's robust z-score
    based on it. Medians are used because the outliers would inflate a mean.
    """
    # Each window partition has at most one row per day of history.
    hour_of_day_window = Window.partitionBy(*SERIES_KEYS, hour_of_day("date"))
    with_medians = materialize(
        history.filter("coast IS NOT NULL")
        .select(
            *SERIES_HOUR_KEYS,
            "coast",
            F.median("coast").over(hour_of_day_window).alias("typical"),
            F.count("*").over(hour_of_day_window).alias("n_days"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("n_days")
    )
    deviations = with_medians.selectExpr(
        *SERIES_KEYS, "abs(coast - typical) AS distance"
    )
    mad_by_series = exact_quantile(
        deviations, SERIES_KEYS, "distance", Fraction(1, 2)
    ).selectExpr(*SERIES_KEYS, "(lower + upper) / 2 AS spread")
    return (
        join_lookup(with_medians, mad_by_series, SERIES_KEYS)
        .selectExpr(
            "*", f"try_divide(coast - typical, {_MAD_SCALE_FACTOR}D * spread) AS score"
        )
        .filter(F.abs("score") > min_score)
    )
