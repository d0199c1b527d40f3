"""Pack document pieces into as few training sequences as the length patterns allow."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.llm.length_patterns import Layout, plan_layouts
from gridframe.llm.tables import staged

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "each",
)
_MIN_BUCKETS = 512


def pack_pieces(
    pieces: DataFrame, capacity: int, bucket_rows: int = 1_000_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous `offset` based on its `length`.

    Spark computes a length histogram, `plan_layouts` converts it into numbered slots, and the n-th
    piece of each length is assigned to the n-th slot of that length. Pieces are ranked in buckets
    of up to about `bucket_rows` rows, so task size stays bounded even if all pieces have the same
    length. The result does not depend on input partitioning.

    Every row gets its own slot, including duplicate rows and rows with null ids. Pieces of equal
    length are ordered by row hash. Existing `sequence_id` and `offset` columns are overwritten,
    other columns are preserved, and empty input produces empty output.

    Raises `ValueError` if any length is null or outside the range 1 to `capacity`.
    """
    piece_struct = F.struct("*").alias("piece")
    rows = pieces.drop("sequence_id", "offset").select("length", piece_struct)
    rows = staged(rows.withColumn("order", F.xxhash64("piece")), "pieces")
    n_buckets = max(_MIN_BUCKETS, -(-rows.count() // bucket_rows))
    rows = rows.withColumn("bucket", F.pmod("order", F.lit(n_buckets)))

    counts = staged(rows.groupBy("length", "bucket").count(), "length-counts")
    slots = _build_slots(
        pieces.sparkSession, plan_layouts(_length_histogram(counts, capacity))
    )

    base_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "bucket").orderBy("order")) - 1
    )
    ranked = rows.join(
        counts.withColumn("earlier", base_rank), ["length", "bucket"]
    ).withColumn("rank", F.col("earlier") + local_rank)
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return ranked.join(F.broadcast(slots), join_condition).selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated `ids` and per-piece `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _length_histogram(counts: DataFrame, capacity: int) -> np.ndarray:
    """Count pieces by length, collecting at most `capacity + 1` rows to the driver."""
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in counts.groupBy(length).agg(F.sum("count")).collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )
    return histogram


def _build_slots(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build the slot lookup table: one row per layout run, with its range of piece ranks."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for runs, repeats in layouts:
        offset = 0
        for length, count in runs:
            first_rank = next_rank[length]
            next_rank[length] += count * repeats
            slots.append(
                (length, first_rank, next_rank[length], sequence_id, offset, count)
            )
            offset += count * length
        sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
