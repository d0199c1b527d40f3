"""Helpers for staging tables, size-checked broadcasts, and joining results back to documents."""

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.session import new_scratch_path

BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 64
_SKEW_SAMPLE_FRACTION = 0.01


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as Parquet in shared scratch storage, so later reads can prune columns."""
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_row_ids(df: DataFrame, purpose: str) -> DataFrame:
    """Stage `df` with a unique `row` id. Once written, the ids are stable across recomputation."""
    return staged(df.withColumn("row", F.monotonically_increasing_id()), purpose)


def stage_for_join(
    df: DataFrame, purpose: str, extra_bytes: Column | int = 0
) -> DataFrame:
    """Stage `df` and add a broadcast hint if its estimated size is at most `BROADCAST_BYTES`.

    `extra_bytes` is the size of a row's strings and arrays. Larger tables fall back to a shuffle
    join, where adaptive query execution handles skewed keys.
    """
    staged_df = staged(df, purpose)
    size_bytes = staged_df.agg(F.sum(F.lit(_ROW_BYTES) + extra_bytes)).first()[0] or 0
    return F.broadcast(staged_df) if size_bytes <= BROADCAST_BYTES else staged_df


def crowded_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Return hot keys whose estimated row count, given in `crowd`, is at least `min_rows`.

    The estimate comes from a sample, so use it only to distribute work, never to determine results.
    """
    estimated_counts = (
        df.select(key)
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .agg((F.count("*") / _SKEW_SAMPLE_FRACTION).alias("crowd"))
    )
    return stage_for_join(
        estimated_counts.filter(F.col("crowd") >= min_rows), "crowded-keys"
    )


def text_hash() -> Column:
    """Hash `text` to distinguish documents with a duplicate or null `doc_id`."""
    return F.xxhash64("text").alias("text_hash")


class AnnotatedDocs(NamedTuple):
    """Documents joined to their results, in temporary columns named to avoid collisions."""

    rows: DataFrame
    verdict: Column
    helpers: tuple[str, ...]


def join_verdicts(docs: DataFrame, verdicts: DataFrame) -> AnnotatedDocs:
    """Left-join `verdicts` as a struct. It must have at most one row per (`doc_id`, `text_hash`)."""
    verdict_col, hash_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("verdict", "hash")
    )
    verdict = F.col(verdict_col)
    join_cond = F.col("doc_id").eqNullSafe(verdict["doc_id"]) & (
        F.col(hash_col) == verdict["text_hash"]
    )
    verdict_structs = verdicts.select(F.struct("*").alias(verdict_col))
    annotated = docs.withColumn(hash_col, text_hash()).join(
        verdict_structs, join_cond, "left"
    )
    return AnnotatedDocs(annotated, verdict, (verdict_col, hash_col))
