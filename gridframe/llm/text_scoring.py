"""Corpus-wide key counts and text scoring with models too large to broadcast.

A model extracts 64-bit keys from each text, such as words or bytes in context, and a text's log
probability is the sum over its keys. A bounded set of the most frequent keys is broadcast and looked
up during the scan. The rest are resolved by an exact join, which is then free of hot keys.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.tables import staged, stage_with_row_ids
from gridframe.llm.texts import TextBatch, map_chunks, map_texts

# Returns a batch's keys and each text's start offset, followed by the total key count. Every text
# has at least one key, its end-of-text marker.
KeyExtractor = Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]

_COUNT_CHUNK_BYTES = 2 << 20
_MAX_BUFFERED_KEYS = 1 << 20
_PARTIAL_SCORE_SCHEMA = "struct<n:long,log10_p:double,rare:array<long>>"


class TextModel(NamedTuple):
    """A language model over text with A-Z lowercased.

    `seen` has the `key`, count `n` and `log10_p` of every key observed in training. `look_up`
    adds `log10_p` and `known` to any DataFrame with a `key` column.
    """

    cut: KeyExtractor
    seen: DataFrame
    look_up: Callable[[DataFrame], DataFrame]


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return each `key` in the corpus with its count `n`, pre-aggregating before the shuffle."""

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        for chunk in chunks:
            histogram = np.unique(
                extract_keys(TextBatch(chunk["text"], lower_ascii=True))[0],
                return_counts=True,
            )
            if len(keys) > _MAX_BUFFERED_KEYS:
                yield pa.record_batch({"key": keys, "n": counts})
                keys, counts = histogram
            else:
                keys, counts = _sum_by_key(
                    np.append(keys, histogram[0]), np.append(counts, histogram[1])
                )
        yield pa.record_batch({"key": keys, "n": counts})

    partial_counts = map_chunks(
        docs.select("text"), count_partition, "key long, n long", _COUNT_CHUNK_BYTES
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def train_unigrams(docs: DataFrame, smoothing: float = 0.5) -> tuple[TextModel, int]:
    """Train a unigram model with additive smoothing and return it with the training token count.

    Tokens are words split on ASCII whitespace and compared by 64-bit hash, plus one end-of-text
    marker per text. All unseen words share a single out-of-vocabulary entry.
    """
    counts = staged(count_keys(docs, _word_keys), "word-counts")
    n_tokens, n_distinct = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    denominator = n_tokens + smoothing * (n_distinct + 1)
    log10_p = F.log10((F.coalesce("n", F.lit(0)) + smoothing) / denominator).alias(
        "log10_p"
    )

    def look_up(keys: DataFrame) -> DataFrame:
        is_known = F.col("n").isNotNull().alias("known")
        return keys.join(counts, "key", "left").select(*keys.columns, log10_p, is_known)

    return TextModel(_word_keys, counts.select("*", log10_p), look_up), n_tokens


def score_texts(
    docs: DataFrame, models: Mapping[str, TextModel], max_broadcast_keys: int = 1 << 19
) -> DataFrame:
    """Return `doc_id` and, per model name, a struct of key count `n`, `n_known` and `log10_p`.

    All models share a single scan. `max_broadcast_keys` limits how many keys of each model are
    broadcast, and affects results only through floating-point rounding.

    Null text is treated as empty and has only the end-of-text marker. Texts are never truncated.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input produces
    empty output.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_models = [
        (model.cut, sc.broadcast(_most_frequent_keys(model.seen, max_broadcast_keys)))
        for model in models.values()
    ]

    def score_frequent_keys(batch: pa.Array) -> list[pa.Array]:
        texts = TextBatch(batch, lower_ascii=True)
        return [
            _partial_scores(*extract_keys(texts), *lookup.value)
            for extract_keys, lookup in broadcast_models
        ]

    schema = ", ".join(f"{name} {_PARTIAL_SCORE_SCHEMA}" for name in models)
    partial_scores = map_texts(
        docs.select("doc_id", "text"), score_frequent_keys, schema
    )
    scores = partial_scores = stage_with_row_ids(partial_scores, "partial-scores")
    for name, model in models.items():
        rare_scores = (
            model.look_up(
                partial_scores.select("row", F.explode(f"{name}.rare").alias("key"))
            )
            .groupBy("row")
            .agg(
                F.sum("log10_p").alias("rest"),
                F.count_if(~F.col("known")).alias("n_unknown"),
            )
        )
        partial = F.col(name)
        total = F.struct(
            partial["n"].alias("n"),
            (partial["n"] - F.coalesce("n_unknown", F.lit(0))).alias("n_known"),
            (partial["log10_p"] + F.coalesce("rest", F.lit(0.0))).alias("log10_p"),
        )
        scores = (
            scores.join(rare_scores, "row", "left")
            .withColumn(name, total)
            .drop("rest", "n_unknown")
        )
    return scores.drop("row")


def _word_keys(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    keys = np.insert(
        texts.hashes(words.starts, words.ends).view(np.int64), words.bounds[1:], 0
    )
    return keys, words.bounds + np.arange(len(texts) + 1)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key. The stable sort merges two sorted runs in linear time."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _most_frequent_keys(seen: DataFrame, limit: int) -> tuple[pd.Index, np.ndarray]:
    """Return up to `limit` top keys and their log probabilities, plus a trailing 0 for misses."""
    bucket_col = F.floor(4 * F.log2("n"))
    min_bucket, cumulative_keys = np.inf, 0
    for bucket, n_keys in sorted(
        seen.groupBy(bucket_col).count().collect(), reverse=True
    ):
        if (cumulative_keys := cumulative_keys + n_keys) <= limit:
            min_bucket = bucket
    frequent = seen.where(bucket_col >= min_bucket).select("key", "log10_p").toArrow()
    return pd.Index(frequent["key"].to_numpy()), np.append(
        frequent["log10_p"].to_numpy(), 0
    )


def _partial_scores(
    keys: np.ndarray, bounds: np.ndarray, frequent_keys: pd.Index, log10_p: np.ndarray
) -> pa.StructArray:
    lookup_indices = frequent_keys.get_indexer(keys)
    rare_indices = np.flatnonzero(lookup_indices < 0)
    fields = {
        "n": np.diff(bounds),
        "log10_p": np.add.reduceat(log10_p[lookup_indices], bounds[:-1]),
        "rare": pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, bounds), keys[rare_indices]
        ),
    }
    return pa.record_batch(fields).to_struct_array()
