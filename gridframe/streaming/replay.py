"""Replay archived tables through a streaming job to rebuild its tables or validate its output."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.schemas import PUBLISH_TIME_COLUMNS
from gridframe.session import run_concurrently
from gridframe.sources.files import Folder
from gridframe.streaming.job import StreamJob


def assign_deliveries_by_arrival(df: DataFrame, n_deliveries: int) -> DataFrame:
    """Add a `delivery` column by bucketing the ID (the first column) into equal-width ranges."""
    id_col = F.col(df.columns[0])
    min_id, max_id = (
        bound or 0 for bound in df.select(F.min(id_col), F.max(id_col)).first()
    )
    cutoffs = [
        min_id + (max_id - min_id) * i // n_deliveries for i in range(1, n_deliveries)
    ]
    return _with_delivery(df, id_col, cutoffs)


def assign_deliveries_by_publication(
    df: DataFrame, feed: str, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Add `delivery` by publish time: one bucket per inclusive cutoff, plus one for later rows."""
    return _with_delivery(df, F.col(PUBLISH_TIME_COLUMNS[feed]), cutoffs)


def replay(job: StreamJob, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the job on `tables`, one `delivery` at a time, and return its result.

    The query stops after each delivery and resumes from its checkpoint for the next.
    """
    for _ in write_deliveries(job.spark, job.folder, tables):
        job.start(f"{job.folder}/inbox").awaitTermination()
    return job.result()


def write_deliveries(
    spark: SparkSession, path: str, tables: Mapping[str, DataFrame]
) -> Iterator[int]:
    """Stage `tables`, then move one `delivery` at a time into `<path>/inbox` and yield its ID."""
    folder = Folder(spark, path)

    def stage_table(name: str) -> list[str]:
        tables[name].write.partitionBy("delivery").parquet(
            f"{folder.path}/pending/{name}"
        )
        folder.make(f"inbox/{name}")
        return [
            entry
            for entry in folder.names(f"pending/{name}")
            if entry.startswith("delivery=")
        ]

    staged_partitions = run_concurrently(
        spark, *(partial(stage_table, name) for name in tables)
    )
    partitions_by_table = dict(zip(tables, staged_partitions))
    all_partitions = {
        partition
        for partitions in partitions_by_table.values()
        for partition in partitions
    }
    for delivery_id in sorted(int(entry.partition("=")[2]) for entry in all_partitions):
        partition = f"delivery={delivery_id}"
        for name in tables:
            if partition in partitions_by_table[name]:
                folder.move(f"pending/{name}/{partition}", f"inbox/{name}/{partition}")
        yield delivery_id


def _with_delivery(df: DataFrame, order: Column, cutoffs: Sequence) -> DataFrame:
    """Add `delivery` as the number of `cutoffs` that `order` exceeds, or 0 if `order` is null."""
    exceeded_flags = (F.when(order > cutoff, 1).otherwise(0) for cutoff in cutoffs)
    return df.withColumn("delivery", sum(exceeded_flags, F.lit(0)))
