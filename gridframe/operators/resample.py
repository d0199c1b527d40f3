"""Hourly resampling of time series: truncation, averaging, reindexing and gap filling."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridframe.functions.clock import (
    HOUR,
    floor_hour,
    require_instant,
    slot_start,
    time_slot,
)
from gridframe.operators.blocks import BLOCK_HOURS, block_index, repartition_by_block


def truncate_to_hour(df: DataFrame, time_col: str = "date") -> DataFrame:
    """Set `date` to `time_col` truncated to the hour, dropping rows with a null timestamp."""
    return df.filter(F.isnotnull(time_col)).withColumn("date", floor_hour(time_col))


def hourly_mean(
    df: DataFrame, keys: Sequence[str], time_col: str, measures: Sequence[str]
) -> DataFrame:
    """Compute the unweighted hourly mean of each measure, ignoring nulls per column.

    `n_intervals` is the hour's row count and `n_<measure>` is each measure's non-null count.
    """
    return (
        truncate_to_hour(df, time_col)
        .groupBy(*keys, "date")
        .agg(
            F.count("*").alias("n_intervals"),
            *(F.count(name).alias(f"n_{name}") for name in measures),
            *(F.avg(name).alias(name) for name in measures),
        )
    )


def build_hourly_spine(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generate one row per series and hour (`date`) from `first_date` to `last_date`, inclusive.

    Each span is split into blocks, which are distributed across tasks before exploding into hours.
    """
    hours_expr = f"""explode(sequence(greatest(_first, _block * {BLOCK_HOURS}),
        least(_last, (_block + 1) * {BLOCK_HOURS} - 1))) AS _hour"""
    return (
        spans.select(
            *keys,
            time_slot("first_date", HOUR).alias("_first"),
            time_slot("last_date", HOUR).alias("_last"),
            F.explode(
                F.sequence(block_index("first_date"), block_index("last_date"))
            ).alias("_block"),
        )
        .repartition(*keys, "_block")
        .selectExpr(*keys, hours_expr)
        .select(*keys, slot_start(F.col("_hour"), HOUR).alias("date"))
    )


def reindex_hourly(
    df: DataFrame, keys: Sequence[str], span: tuple[datetime, datetime] | None = None
) -> DataFrame:
    """Reindex each series to an hourly spine over its own range or `span`, leaving gaps null.

    Rows that do not match the spine are dropped. Duplicate hours in a series fail the job.
    """
    start, end = (F.min("date"), F.max("date")) if span is None else map(F.lit, span)
    spans = df.groupBy(*keys).agg(start.alias("first_date"), end.alias("last_date"))
    value_cols = ", ".join(name for name in df.columns if name not in (*keys, "date"))
    duplicate_error = (
        f"raise_error(concat_ws(' ', 'repeated hour:', {', '.join(keys)}, date))"
    )
    unique_rows = df.groupBy(*keys, "date").agg(
        F.expr(
            f"if(count(*) = 1, first(struct({value_cols})), {duplicate_error}) AS _row"
        )
    )
    reindexed = build_hourly_spine(spans, keys).join(
        unique_rows, [*keys, "date"], "left"
    )
    return reindexed.select(*keys, "date", "_row.*")


def fill_hourly(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    span: tuple[datetime, datetime] | None = None,
    backward: bool = True,
) -> DataFrame:
    """Add the missing hours to each series and forward-fill each measure.

    `df` must be hour-aligned, with at most one row per series and hour. The output covers each
    series' own range, or `span` (inclusive); rows outside `span` are ignored. With `backward`,
    leading nulls are backward-filled from the first non-null value. `is_added` flags hours missing
    from `df`, and `n_filled` counts the values filled in each row.

    Within a block, each row is exploded up to the next one, which avoids joining to a full hourly
    spine. Leading nulls in a block take that block's seed value.
    """
    if span is not None:
        df = df.filter(F.col("date").between(*map(require_instant, span)))
    block_keys = [*keys, "_block"]
    partitioned = repartition_by_block(df, keys).select(
        *block_keys, *measures, time_slot("date", HOUR).alias("_hour")
    )

    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in measures)
    block_window = Window.partitionBy(*block_keys).orderBy("_hour")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = partitioned.select(
        *block_keys,
        "_hour",
        F.expr(f"{non_null_count} AS _known"),
        F.row_number().over(block_window).alias("_place"),
        F.lead("_hour").over(block_window).alias("_next"),
        *(
            F.last(name, ignorenulls=True).over(running_window).alias(name)
            for name in measures
        ),
    )
    hours_expr = (
        "explode(sequence(if(_place > 1, _hour, _from), coalesce(_next - 1, _until)))"
    )
    return (
        _compute_block_fill_values(partitioned, keys, measures, span, backward)
        .join(forward_filled, block_keys, "left")
        .withColumn("_grid_hour", F.expr(hours_expr))
        .selectExpr(
            *keys,
            "_grid_hour",
            "_known",
            "NOT _grid_hour <=> _hour AS is_added",
            *(
                f"coalesce(if(_grid_hour >= _hour, {name}, NULL), _seed_{name}) AS {name}"
                for name in measures
            ),
        )
        .select(
            *keys,
            slot_start(F.col("_grid_hour"), HOUR).alias("date"),
            "is_added",
            F.expr(f"{non_null_count} - if(is_added, 0, _known) AS n_filled"),
            *measures,
        )
    )


def _compute_block_fill_values(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    span: tuple[datetime, datetime] | None,
    backward: bool,
) -> DataFrame:
    """Compute the hour range and seed fill values for every block, including empty blocks."""
    block_summaries = df.groupBy(*keys, "_block").agg(
        F.expr("min(_hour) AS _start"),
        F.expr("max(_hour) AS _end"),
        *(
            F.expr(
                f"{agg_func}({name}, if({name} IS NULL, NULL, _hour)) AS _{prefix}_{name}"
            )
            for name in measures
            for prefix, agg_func in (("first", "min_by"), ("last", "max_by"))
        ),
    )
    series_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    if span is None:
        start = F.min("_start").over(full_window)
        end = F.max("_end").over(full_window)
    else:
        start, end = (time_slot(F.lit(bound), HOUR) for bound in span)
    seed_cols = {
        name: F.last(f"_last_{name}", ignorenulls=True).over(preceding_window)
        for name in measures
    }
    if backward:
        seed_cols = {
            name: F.coalesce(
                value, F.first(f"_first_{name}", ignorenulls=True).over(full_window)
            )
            for name, value in seed_cols.items()
        }
    adjacent_blocks = {
        "_previous": F.lag("_block").over(series_window),
        "_next": F.lead("_block").over(series_window),
    }

    # Each summary row seeds its own block and the empty blocks before it. The last summary row
    # also seeds any trailing empty blocks.
    seeded_blocks_expr = f"""explode(sequence(
        coalesce(_previous + 1, floor(_start / {BLOCK_HOURS})),
        if(_next IS NULL, floor(_end / {BLOCK_HOURS}), _block)))"""
    return (
        block_summaries.withColumns(
            {**seed_cols, **adjacent_blocks, "_start": start, "_end": end}
        )
        .withColumn("_seeded", F.expr(seeded_blocks_expr))
        .selectExpr(
            *keys,
            "_seeded AS _block",
            f"greatest(_start, _seeded * {BLOCK_HOURS}) AS _from",
            f"least(_end, (_seeded + 1) * {BLOCK_HOURS} - 1) AS _until",
            *(
                f"coalesce(if(_seeded > _block, _last_{name}, NULL), {name}) AS _seed_{name}"
                for name in measures
            ),
        )
        .repartition(*keys, "_block")
    )
