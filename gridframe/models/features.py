"""The model's 22 input features, and min-max scaling fitted on each series' history.

A *scaler* is a table with one row per series and, for each feature and for the target, the columns
`<name>_n`, `<name>_min`, `<name>_max` and `<name>_range`.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.calendar import with_calendar
from gridframe.operators.blocks import with_position
from gridframe.operators.dedupe import union_by_name
from gridframe.operators.joins import join_lookup
from gridframe.operators.profile import row_per_column
from gridframe.schemas import SERIES_KEYS, SERIES_HOUR_KEYS, SchemaError

# The model's inputs, with the names and order used in training.
MODEL_FEATURES = (
    "temp",
    "dew",
    "humidity",
    "precip",
    "snow",
    "windspeed",
    "sealevelpressure",
    "cloudcover",
    "visibility",
    "solarradiation",
    "solarenergy",
    "lmp",
    "actual_wind_mw",
    "actual_solar_mw",
    "year",
    "month",
    "day",
    "dayofweek",
    "hour",
    "is_weekend",
    "is_hurricane",
    "hour_sin",
)
# Maps table column names to training feature names, where they differ.
TRAINING_NAMES = {
    "pressure": "sealevelpressure",
    "wind_forecast_mw": "actual_wind_mw",
    "solar_forecast_mw": "actual_solar_mw",
}
# Default values for optional feature columns.
FEATURE_DEFAULTS = {"is_hurricane": 0}
TARGET = "coast"
SEQUENCE_LENGTH = 24

_SCALED_COLUMNS = (*MODEL_FEATURES, TARGET)


def conform(
    hourly: DataFrame,
    keep: Sequence[str] = (),
    renames: Mapping[str, str] = TRAINING_NAMES,
    defaults: Mapping[str, float] = FEATURE_DEFAULTS,
) -> DataFrame:
    """Conform history or forecast rows to the model schema: keys, hour, `keep` and features."""
    pending_renames = {
        old: new for old, new in renames.items() if new not in hourly.columns
    }
    renamed = with_calendar(hourly).withColumnsRenamed(pending_renames)
    missing = [name for name in MODEL_FEATURES if name not in renamed.columns]
    if missing_required := [name for name in missing if name not in defaults]:
        raise SchemaError(f"model features are missing: {', '.join(missing_required)}")
    filled = renamed.withColumns({name: F.lit(defaults[name]) for name in missing})
    return filled.selectExpr(*SERIES_HOUR_KEYS, *keep, *MODEL_FEATURES)


def fit_scaler(history: DataFrame) -> DataFrame:
    """Fit a scaler on hourly history in one pass. A constant column gets a range of 1."""
    return _aggregate_scaler(
        conform(history, keep=[TARGET]), "count({0})", "min({0})", "max({0})"
    )


def merge_scalers(scalers: Iterable[DataFrame]) -> DataFrame:
    """Merge scalers fitted on separate parts of a history into one."""
    return _aggregate_scaler(
        union_by_name(scalers), "sum({0}_n)", "min({0}_min)", "max({0}_max)"
    )


def describe_scaler(scaler: DataFrame) -> DataFrame:
    """Unpivot a scaler to one row per series and `feature`."""
    fields = {
        "n_values": "{}_n",
        "min_value": "{}_min",
        "max_value": "{}_max",
        "scale_range": "{}_range",
    }
    return row_per_column(scaler, SERIES_KEYS, "feature", _SCALED_COLUMNS, fields)


def with_position_and_scaler(
    hourly: DataFrame, scaler: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Apply `conform`, adding each row's `position` in its series and the scaler columns."""
    numbered = with_position(hourly, SERIES_KEYS, per_series=scaler)
    return conform(numbered, ["position", *keep, *scaler.drop(*SERIES_KEYS).columns])


def scaled_feature_sql(name: str) -> str:
    """Return the SQL expression that scales a feature using the joined scaler columns."""
    return f"({name} - {name}_min) / {name}_range"


def apply_joined_scaler(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select the `keep` columns and scaled features from rows already joined to their scaler."""
    scaled_exprs = (f"{scaled_feature_sql(name)} AS {name}" for name in MODEL_FEATURES)
    return df.selectExpr(*keep, *scaled_exprs)


def scale(conformed: DataFrame, scaler: DataFrame) -> DataFrame:
    """Scale each feature as `(x - min) / range`, unclipped; null where history has no value."""
    return apply_joined_scaler(
        join_lookup(conformed, scaler, SERIES_KEYS, "left"), SERIES_HOUR_KEYS
    )


def unscale_target(df: DataFrame, scaled_col: str, output_col: str) -> DataFrame:
    """Inverse-scale `scaled_col` to load in `output_col`. Requires the joined scaler columns."""
    return df.withColumn(
        output_col, F.expr(f"{scaled_col} * {TARGET}_range + {TARGET}_min")
    )


def range_drift(conformed: DataFrame, scaler: DataFrame) -> DataFrame:
    """Count the hours outside the historical range, per series and feature.

    The model extrapolates for these hours. `worst_excess` is the largest distance outside the
    range, as a multiple of the range.
    """

    def feature_array_sql(template: str) -> str:
        return f"array({', '.join(map(template.format, MODEL_FEATURES))})"

    feature_arrays = conformed.selectExpr(
        *SERIES_KEYS, f"{feature_array_sql('{}')} AS features"
    )
    bounds = scaler.selectExpr(
        *SERIES_KEYS,
        *(
            f"{feature_array_sql('{}_' + stat)} AS {stat}s"
            for stat in ("min", "max", "range")
        ),
    )
    excess = "greatest(mins[pos] - x, x - maxs[pos], 0D) / ranges[pos]"
    return (
        join_lookup(feature_arrays, bounds, SERIES_KEYS, "left")
        .selectExpr("*", "posexplode(features) AS (pos, x)")
        .groupBy(*SERIES_KEYS, "pos")
        .agg(
            F.expr("count(*) AS n_hours"),
            F.expr("count_if(x IS NULL OR mins[pos] IS NULL) AS n_unscalable"),
            F.expr("count_if(x < mins[pos]) AS n_below"),
            F.expr("count_if(x > maxs[pos]) AS n_above"),
            F.expr(f"max({excess}) FILTER (WHERE x IS NOT NULL) AS worst_excess"),
        )
        .withColumn("pos", F.get(F.lit(list(MODEL_FEATURES)), "pos"))
        .withColumnRenamed("pos", "feature")
    )


def _aggregate_scaler(
    df: DataFrame, count_sql: str, min_sql: str, max_sql: str
) -> DataFrame:
    """Aggregate a scaler from three SQL templates, where `{0}` is the feature name."""
    statistics = {
        "n": count_sql,
        "min": f"double({min_sql})",
        "max": f"double({max_sql})",
        "range": f"if({min_sql} = {max_sql}, 1D, {max_sql} - {min_sql})",
    }
    agg_exprs = [
        F.expr(f"{template.format(name)} AS {name}_{stat}")
        for name in _SCALED_COLUMNS
        for stat, template in statistics.items()
    ]
    return df.groupBy(*SERIES_KEYS).agg(*agg_exprs)
