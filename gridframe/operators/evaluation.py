"""Prevent predicate pushdown where it would duplicate work."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but block pushdown of filters on that column.

    Catalyst pushes a filter down by inlining the expressions behind its columns. That repeats an
    expensive parse for every reference, and prevents exchange reuse between otherwise identical
    plan branches. The single-element `explode` added here acts as a pushdown barrier.
    """
    return df.withColumn(name, value).withColumn(
        name, F.expr(f"explode(array({name}))")
    )
