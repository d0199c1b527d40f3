"""TF-IDF vectorization over the terms that discriminate between two classes of text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.llm.columns import valid_text
from gridframe.llm.texts import ALPHANUMERIC, TextBatch, map_chunks, mix64

_COUNT_CHUNK_BYTES = 2 << 20
_STEM_LENGTH_BYTES = 5
# Feature selection thresholds: the minimum G statistic (about one term in 100,000 reaches it by
# chance) and the minimum ratio between a term's frequencies in the two classes.
_MIN_G_STATISTIC = 20
_MIN_RATIO = 8


class SparseVectors(NamedTuple):
    """Sparse vectors in coordinate (COO) format, sorted by row and term."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class Vocabulary(NamedTuple):
    """Term hashes and their inverse document frequencies."""

    hashes: pd.Index
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return L2-normalized (1 + ln tf) * idf vectors, empty for texts with no known terms."""
        rows, terms, counts = _term_counts(texts, self.hashes)
        weights = (1 + np.log(counts)) * self.idf[terms]
        return SparseVectors(
            rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        )


def fit_vocabulary(docs: DataFrame, examples: DataFrame, max_terms: int) -> Vocabulary:
    """Select up to `max_terms` terms that predict `examples.label` (0 or 1); fit IDF on `docs`.

    A term is a lowercased word, or the first five bytes of a longer word, used as its stem. Without
    feature selection, a long text's many other words would dilute its few discriminative ones.
    """
    hashes = _select_discriminative_terms(examples, max_terms)
    hashes_bc = docs.sparkSession.sparkContext.broadcast(hashes)

    def count_doc_freqs(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the total document count.
        totals = np.zeros(len(hashes_bc.value) + 1, np.int64)
        for chunk in chunks:
            np.add.at(totals, _term_counts(chunk["text"], hashes_bc.value).terms, 1)
            totals[-1] += len(chunk)
        yield pa.record_batch({"term": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = map_chunks(
        docs.select(valid_text()), count_doc_freqs, "term long, n long"
    )
    terms, counts = partial_counts.groupBy("term").agg(F.sum("n")).toArrow().columns
    smoothed = np.ones(len(hashes) + 1)
    smoothed[terms.to_numpy()] += counts.to_numpy()
    return Vocabulary(hashes, 1 + np.log(smoothed[-1] / smoothed[:-1]))


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every term occurrence."""
    batch = TextBatch(pc.utf8_lower(texts))
    words = batch.words(ALPHANUMERIC)
    rows = words.rows()
    has_stem = words.ends - words.starts > _STEM_LENGTH_BYTES
    stems = mix64(
        batch.hashes(
            words.starts[has_stem], words.starts[has_stem] + _STEM_LENGTH_BYTES
        )
    )
    hashes = np.append(batch.hashes(words.starts, words.ends), stems)
    return np.append(rows, rows[has_stem]), hashes.view(np.int64)


def _term_counts(texts: pa.Array, vocab_hashes: pd.Index) -> SparseVectors:
    rows, hashes = _extract_terms(texts)
    terms = vocab_hashes.get_indexer(hashes)
    flat_idx, counts = np.unique(
        (rows * len(vocab_hashes) + terms)[terms >= 0], return_counts=True
    )
    return SparseVectors(*np.divmod(flat_idx, max(len(vocab_hashes), 1)), counts)


def _class_counts(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency for label 0 and label 1, per chunk."""
    for chunk in chunks:
        rows, hashes = _extract_terms(chunk["text"])
        terms, unique_hashes = pd.factorize(hashes)
        terms, rows = np.divmod(pd.unique(terms * len(chunk) + rows), len(chunk))
        labels = chunk["label"].to_numpy()[rows]
        counts = np.bincount(2 * terms + labels, minlength=2 * len(unique_hashes))
        yield pa.record_batch(
            {"hash": unique_hashes, "n_0": counts[::2], "n_1": counts[1::2]}
        )


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> pd.Index:
    class_sizes = dict(examples.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return pd.Index([], np.int64)

    def log_likelihood(doc_freq: Column, n: int) -> Column:
        return sum(
            F.coalesce(k * F.log(k / n), F.lit(0.0)) for k in (doc_freq, n - doc_freq)
        )

    n_0, n_1 = F.col("n_0"), F.col("n_1")
    alt_log_likelihood = log_likelihood(n_0, class_sizes[0]) + log_likelihood(
        n_1, class_sizes[1]
    )
    g_stat = 2 * (
        alt_log_likelihood - log_likelihood(n_0 + n_1, class_sizes[0] + class_sizes[1])
    )
    rates = n_0 / class_sizes[0], n_1 / class_sizes[1]
    labelled = examples.select(valid_text(), "label")
    top_terms = (
        map_chunks(
            labelled, _class_counts, "hash long, n_0 long, n_1 long", _COUNT_CHUNK_BYTES
        )
        .groupBy("hash")
        .agg(F.sum(n_0).alias("n_0"), F.sum(n_1).alias("n_1"))
        .where(
            (g_stat >= _MIN_G_STATISTIC)
            & (F.greatest(*rates) >= _MIN_RATIO * F.least(*rates))
        )
        .orderBy(g_stat.desc(), "hash")
        .limit(max_terms)
    )
    return pd.Index(top_terms.toArrow()["hash"].to_numpy())
