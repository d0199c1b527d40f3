"""Load reports on the hourly history: daily summaries, profiles, ramps and feature correlations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridframe.functions.calendar import with_calendar
from gridframe.functions.clock import (
    HOUR,
    LOCAL_ZONE,
    local_day,
    midnight,
    whole_periods,
)
from gridframe.operators.blocks import repartition_by_block
from gridframe.operators.dedupe import top_n_per_group
from gridframe.operators.joins import with_lagged_value
from gridframe.operators.profile import row_per_column
from gridframe.schemas import (
    HISTORY_MEASURES,
    LOAD_MEASURES,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
)

_MIN_CORRELATION_PAIRS = 3


def daily_summary(history: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Summarize energy, peak load and load-weighted price per series and local day.

    Also reports the hour and temperature of the peak.
    """
    day_start = midnight("local_day", zone)
    day_end = midnight(F.date_add("local_day", 1), zone)
    return (
        history.filter("coast IS NOT NULL")
        .groupBy(*SERIES_KEYS, local_day("date", zone).alias("local_day"))
        .agg(
            F.expr("count(*) AS n_hours"),
            F.expr("sum(coast) AS energy_mwh"),
            F.expr("min_by(struct(coast, date, temp), struct(-coast, date)) AS peak"),
            F.expr("sum(coast * lmp) AS cost"),
            F.expr("sum(coast) FILTER (WHERE lmp IS NOT NULL) AS priced_mwh"),
        )
        .withColumn(
            "expected_hours", whole_periods(day_start, day_end, HOUR).cast("int")
        )
        .selectExpr(
            *SERIES_KEYS,
            "local_day",
            "n_hours",
            "expected_hours",
            "energy_mwh",
            "peak.coast AS peak_mw",
            "peak.date AS peak_date",
            "peak.temp AS peak_temp",
            "try_divide(cost, priced_mwh) AS weighted_lmp",
        )
    )


def load_profile(history: DataFrame) -> DataFrame:
    """Compute each series' weekday and weekend load profile by hour of day (UTC-5).

    Each group has at most one row per day of history, and each series has at most 48 groups.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    series_mean = F.sum("total").over(series_window) / F.sum("n_hours").over(
        series_window
    )
    return (
        with_calendar(history.filter("coast IS NOT NULL"))
        .groupBy(*SERIES_KEYS, "is_weekend", "hour")
        .agg(
            F.expr("count(*) AS n_hours"),
            F.expr("avg(coast) AS mean_coast"),
            F.expr("median(coast) AS median_coast"),
            F.expr("min(coast) AS min_coast"),
            F.expr("max(coast) AS max_coast"),
            F.expr("sum(coast) AS total"),
        )
        .withColumn("relative_load", F.try_divide("mean_coast", series_mean))
        .drop("total")
    )


def steepest_ramps(history: DataFrame, n: int) -> DataFrame:
    """Return each series' `n` largest one-hour increases in net load (load minus wind and solar)."""
    net_load = history.selectExpr(
        *SERIES_HOUR_KEYS, "system_total - actual_wind_mw - actual_solar_mw AS net_load"
    ).filter("net_load IS NOT NULL")
    ramps = (
        with_lagged_value(net_load, net_load, SERIES_KEYS, "net_load", HOUR, "before")
        .filter("net_load > before")
        .selectExpr(
            *SERIES_HOUR_KEYS, "net_load", "round(net_load - before, 3) AS ramp"
        )
    )
    return (
        top_n_per_group(ramps, SERIES_KEYS, [F.desc("ramp"), "date"], n)
        .filter("ramp > 0")
        .select(*SERIES_KEYS, "position", "date", "net_load", "ramp")
    )


def feature_correlation(history: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each series' load with price, wind, solar and weather measures.

    The correlation is null if there are fewer than three pairs or either variable is constant.
    """
    features = [name for name in HISTORY_MEASURES if name not in LOAD_MEASURES]
    value_templates = {
        "x": "if(coast IS NULL, NULL, {})",
        "y": "if({} IS NULL, NULL, coast)",
    }
    is_defined = (
        f"count(x) >= {_MIN_CORRELATION_PAIRS} AND min(x) < max(x) AND min(y) < max(y)"
    )
    # `corr` would raise a divide-by-zero error on a constant column, even in a branch that is not taken.
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return (
        row_per_column(
            repartition_by_block(history, SERIES_KEYS),
            SERIES_KEYS,
            "feature",
            features,
            value_templates,
        )
        .groupBy(*SERIES_KEYS, "feature")
        .agg(
            F.expr("count(x) AS n_pairs"),
            F.expr(f"if({is_defined}, {pearson}, NULL) AS correlation"),
        )
        .withColumn(
            "correlation", F.expr("sign(correlation) * least(abs(correlation), 1D)")
        )
    )
