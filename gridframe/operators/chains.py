"""Interval merging (gaps and islands) for reporting periods, price spikes and stored runs."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.functions.clock import shift_timestamp, slot_start, time_slot
from gridframe.operators.blocks import BLOCK, block_index


def to_intervals(df: DataFrame, time_col: str) -> DataFrame:
    """Convert each row to a zero-length interval at `time_col`, with `n_intervals` set to 1."""
    return df.selectExpr(
        "*",
        f"{time_col} AS first_time",
        f"{time_col} AS last_time",
        "1L AS n_intervals",
    )


def split_intervals_by_block(intervals: DataFrame) -> DataFrame:
    """Split intervals at block boundaries into contiguous pieces that can be merged again.

    The first piece keeps the original `n_intervals`; the others get 0.
    """
    block = F.col("_block")
    blocks = F.explode(F.sequence(block_index("first_time"), block_index("last_time")))
    is_first = block == block_index("first_time")
    split_cols = {
        "first_time": F.greatest("first_time", slot_start(block, BLOCK)),
        "last_time": F.least("last_time", slot_start(block + 1, BLOCK)),
        "n_intervals": F.when(is_first, F.col("n_intervals")).otherwise(0),
    }
    return intervals.withColumn("_block", blocks).withColumns(split_cols).drop("_block")


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge each series' intervals that are at most `max_gap` apart.

    The input comes from `to_intervals` or `split_intervals_by_block`. Each merged interval has
    `first_time`, `last_time`, `n_intervals` and `next_time`, the start of the series' next one.
    `extra_aggs` maps additional columns to aggregates of themselves, which must be safe to reapply
    to partial results, such as `sum` or `max`.

    Intervals are merged map-side within time slots of width `max_gap`, then within blocks. Only
    the first and last merged interval of each block take part in the series-wide merge.
    """
    if max_gap <= timedelta(0) or max_gap.microseconds:
        raise ValueError(
            f"the gap must be a positive number of whole seconds, not {max_gap}"
        )
    agg_exprs = [
        F.expr("min(first_time) AS first_time"),
        F.expr("max(last_time) AS last_time"),
        F.expr("sum(n_intervals) AS n_intervals"),
        *(agg.alias(name) for name, agg in (extra_aggs or {}).items()),
    ]
    slots = (
        intervals.groupBy(*keys, time_slot("first_time", max_gap).alias("_slot"))
        .agg(*agg_exprs)
        .withColumns({"_block": block_index("first_time"), "next_time": F.lit(None)})
    )
    per_block = _merge_adjacent_intervals(slots, [*keys, "_block"], max_gap, agg_exprs)
    block_if_interior = F.expr("if(_opens_block OR next_time IS NULL, NULL, _block)")
    merged = _merge_adjacent_intervals(
        per_block.withColumn("_block", block_if_interior),
        [*keys, "_block"],
        max_gap,
        agg_exprs,
    )
    return merged.drop("_block", "_chain", "_opens_block")


def _merge_adjacent_intervals(
    intervals: DataFrame,
    partition_cols: Sequence[str],
    max_gap: timedelta,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("first_time")
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = F.coalesce("next_time", F.lead("first_time").over(window))
    gap_count = F.count_if(F.col("first_time") > shift_timestamp("_reach", max_gap))
    return (
        intervals.withColumns({"_reach": prev_max_end, "next_time": next_start})
        .withColumn("_chain", gap_count.over(window))
        .groupBy(*partition_cols, "_chain")
        .agg(
            *agg_exprs,
            F.expr("max_by(next_time, first_time) AS next_time"),
            F.expr("bool_or(_reach IS NULL) AS _opens_block"),
        )
    )
