"""Exact quantiles of groups too large to sort in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridframe.operators.joins import join_lookup

_SKETCH_ACCURACY = 10_000
# Well above the sketch's rank error bound, even after rounding to integer ranks.
_QUANTILE_MARGIN = 4 / _SKETCH_ACCURACY


def exact_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, quantile: Fraction
) -> DataFrame:
    """Return the exact lower and upper `quantile` of `value_col` for each group.

    Of a group's `n_values` non-null values, `lower` is the smallest whose cumulative fraction is
    at least `quantile`, and `upper` the smallest whose cumulative fraction exceeds it. At 1/2,
    their mean is the median.

    A mergeable sketch gives bounds on the quantile. Clamping all values to those bounds preserves
    the quantile and leaves few distinct values to count and sort. `df` is read twice.
    """
    if not 0 < quantile < 1:
        raise ValueError(f"the share must lie between 0 and 1, not {quantile}")
    values = df.filter(F.isnotnull(value_col)).selectExpr(
        *keys, f"{value_col} AS _value"
    )
    bound_quantiles = [
        max(quantile - _QUANTILE_MARGIN, 0.0),
        min(quantile + _QUANTILE_MARGIN, 1.0),
    ]
    bounds = values.groupBy(*keys).agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("_value", bound_quantiles, _SKETCH_ACCURACY).alias(
            "_bracket"
        ),
    )
    clamped = F.expr("least(greatest(_value, _bracket[0]), _bracket[1]) AS _value")
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_value"))
    scaled_rank_diff = (
        running_count * quantile.denominator - F.col("n_values") * quantile.numerator
    )
    return (
        join_lookup(values, bounds, keys)
        .groupBy(*keys, "n_values", clamped)
        .count()
        .withColumn("_beyond", scaled_rank_diff)
        .groupBy(*keys, "n_values")
        .agg(
            F.expr("min(_value) FILTER (WHERE _beyond >= 0) AS lower"),
            F.expr("min(_value) FILTER (WHERE _beyond > 0) AS upper"),
        )
    )
