"""Near-duplicate document grouping and deduplication using SimHash fingerprints."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridframe.llm.components import connected_components
from gridframe.llm.hamming_join import hamming_links
from gridframe.llm.tables import stage_for_join, staged, text_hash, join_verdicts
from gridframe.llm.texts import (
    NON_WHITESPACE,
    TextBatch,
    group_bounds,
    map_texts,
    group_indices,
    concat_ranges,
)
from gridframe.operators.joins import join_lookup

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint_documents(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return `doc_id`, `text_hash` and a bigint SimHash `fingerprint` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles, including duplicates, so a tie gives 0. A text with fewer
    than `shingle_words` words is a single shingle. Null or blank text has fingerprint 0.
    """
    texts = docs.select("doc_id", text_hash(), "text")
    return map_texts(
        texts,
        lambda batch: [_compute_fingerprints(batch, shingle_words)],
        "fingerprint long",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Assign each row to a group by linking fingerprints within Hamming distance `max_bits`.

    Returns the columns of `fingerprint_documents`, plus `component_id` (the group's smallest
    `doc_id`), `group_rows` and `leads` (true for that canonical document). Fingerprints are
    deduplicated before the search, so exact duplicates do not add to its cost.

    Null and empty texts form a regular group, and texts are never truncated. Null ids sort last, so
    `component_id` is null only if every id in the group is null. Ties on the smallest id are broken
    by the lowest text hash. Duplicate rows are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    fingerprints = staged(fingerprint_documents(docs, shingle_words), "fingerprints")
    sort_key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    distinct = staged(distinct, "distinct-fingerprints")

    roots = connected_components(hamming_links(distinct, max_bits)).toDF(
        "fingerprint", "root"
    )
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = (
        members.groupBy("root")
        .agg(F.min("first").alias("leader"), F.sum("n").alias("group_rows"))
        .filter(F.col("group_rows") > 1)
    )
    group_lookup = join_lookup(members, groups, ["root"]).select(
        "fingerprint", "leader", "group_rows"
    )
    canonical_key = F.coalesce("leader", sort_key)
    return fingerprints.join(
        stage_for_join(group_lookup, "groups"), "fingerprint", "left"
    ).select(
        *fingerprints.columns,
        canonical_key["doc_id"].alias("component_id"),
        F.coalesce("group_rows", F.lit(1)).alias("group_rows"),
        canonical_key.eqNullSafe(sort_key).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep the canonical row of each group from `near_duplicate_groups`, with all its columns.

    If several rows share the canonical id and text, a hash of the full row breaks the tie.
    """
    duplicates = (
        near_duplicate_groups(docs, shingle_words, max_bits)
        .filter(F.col("group_rows") > 1)
        .groupBy("doc_id", "text_hash", "leads")
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
    )
    duplicates = stage_for_join(duplicates, "near-duplicates")
    annotated, duplicate_info, temp_cols = join_verdicts(docs, duplicates)
    unique_docs = annotated.filter(duplicate_info.isNull()).drop(*temp_cols)
    if duplicates.filter("leads").isEmpty():
        return unique_docs
    deduped_canonical_docs = (
        annotated.filter(duplicate_info["leads"])
        .drop(*temp_cols)
        .select("doc_id", text_hash(), F.struct("*").alias("row"))
        .groupBy("doc_id", "text_hash")
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    )
    return unique_docs.union(deduped_canonical_docs.select("row.*"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes, counts = _shingle_hashes(TextBatch(texts, lower_ascii=True), shingle_words)
    bin_offsets = group_indices(counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(counts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


def _shingle_hashes(
    texts: TextBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the number of shingles per text."""
    words = texts.words()
    keep_mask = texts.marks(NON_WHITESPACE).copy()
    keep_mask[words.ends] = True
    normalized = texts.bytes[keep_mask]
    offsets = group_bounds(words.ends - words.starts + 1)
    normalized[offsets[1:] - 1] = ord(" ")
    buffer = normalized.tobytes()

    widths = np.minimum(words.counts(), shingle_words)
    counts = words.counts() - widths + (widths > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    spans = zip(
        offsets[starts].tolist(),
        (offsets[starts + np.repeat(widths, counts)] - 1).tolist(),
    )
    return (
        np.array([xxh64_intdigest(buffer[a:b], _SEED) for a, b in spans], "<u8"),
        counts,
    )
