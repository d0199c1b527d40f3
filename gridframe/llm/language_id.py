"""Language identification using hyperdimensional n-gram profiles.

Each letter is assigned a random vector. An n-gram is encoded by binding its letter vectors, each
permuted once per position from the end, and a text's profile bundles (sums) its n-gram vectors. A
language's prototype bundles the profiles of its training texts. The predicted language is the one
whose prototype has the highest cosine similarity to the text's profile.

The vectors are sparse block codes (Laiho et al. 2015): each block holds a single +1 or -1, encoded
as a phase, with the upper half of the range representing -1. Permutation rotates the blocks.
Binding is blockwise convolution, which adds phases. Encoding an n-gram therefore costs one addition
per block rather than per dimension, regardless of alphabet size.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.columns import valid_text
from gridframe.llm.texts import (
    TextBatch,
    chunk_slices,
    map_chunks,
    mix64,
    group_indices,
)

UNDETERMINED = "und"

# Normalized profiles are summed as fixed-point integers so results do not depend on task order.
_FIXED_POINT = 1 << 20


class ProfileEncoder(NamedTuple):
    """Encodes texts as profile vectors with `blocks * block_size` dimensions."""

    gram_letters: int = 3
    blocks: int = 8
    block_size: int = 1024
    seed: int = 1

    @property
    def dimensions(self) -> int:
        """The number of dimensions in each vector."""
        return self.blocks * self.block_size

    def letter_phases(self, code_points: np.ndarray) -> np.ndarray:
        """Return the random vector of each letter, as one row of phases per block."""
        block = (
            self.seed * self.blocks + np.arange(self.blocks, dtype=np.uint64)[:, None]
        )
        hashes = mix64(
            mix64(block * np.uint64(sys.maxunicode + 1) + code_points.astype(np.uint64))
        )
        return (hashes % np.uint64(2 * self.block_size)).astype(np.uint16)

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Encode each text as a unit vector, or as a zero vector if it has no letters."""
        if self.block_size.bit_count() != 1 or self.block_size > 1 << 15:
            raise ValueError("block_size must be a power of two, at most 32,768")
        alphabet, letters, rows = self._letters(texts)
        phases = self.letter_phases(alphabet).take(letters, axis=1)
        n_grams, period = len(rows), 2 * self.block_size
        bin_offsets = rows * period
        profiles = np.empty((len(texts), self.blocks, self.block_size), np.float32)
        for block in range(self.blocks):
            phase_sum = np.zeros(n_grams, np.uint16)
            for position in range(self.gram_letters):
                rotation = self.gram_letters - 1 - position
                phase_sum += phases[
                    (block - rotation) % self.blocks, position : position + n_grams
                ]
            counts = np.bincount(
                bin_offsets + (phase_sum & period - 1), minlength=len(texts) * period
            )
            counts_by_sign = counts.reshape(len(texts), 2, self.block_size)
            profiles[:, block] = counts_by_sign[:, 0] - counts_by_sign[:, 1]
        return _normalize_rows(profiles.reshape(len(texts), self.dimensions))

    def _letters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the alphabet, the texts as alphabet indices, and the row index of each n-gram.

        Letters are lowercased, and each run of non-letters is collapsed to one space. Texts are
        padded with spaces so that no n-gram contains letters from two texts.
        """
        lowered = pc.utf8_lower(texts.fill_null(""))
        codes = np.frombuffer(
            TextBatch(lowered).raw.decode().encode("utf-32-le"), np.uint32
        )
        distinct = np.flatnonzero(np.bincount(codes)).astype(np.uint32)
        alphabet = np.append(
            np.uint32(ord(" ")), distinct[np.char.isalpha(distinct.view("U1"))]
        )
        code_to_index = np.zeros(max(distinct[-1], ord(" ")) + 1, np.intp)
        code_to_index[alphabet] = np.arange(len(alphabet))
        letters = code_to_index[codes]

        is_letter = letters > 0
        keep_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
        ends = np.searchsorted(
            keep_indices, np.cumsum(pc.utf8_length(lowered).to_numpy() + 1)
        )
        lengths = np.diff(ends, prepend=0)
        padding = max(self.gram_letters - 2, 0)
        pad_indices = [
            np.zeros(self.gram_letters - 1, np.intp),
            np.repeat(ends[lengths > 0], padding),
        ]
        padded = np.insert(letters[keep_indices], np.concatenate(pad_indices), 0)
        return alphabet, padded, group_indices(lengths + padding * (lengths > 0))


class LanguageModel(NamedTuple):
    """A trained model: languages in alphabetical order, each with a unit prototype vector."""

    encoder: ProfileEncoder
    languages: list[str]
    prototypes: np.ndarray


def train_language_model(
    examples: DataFrame,
    encoder: ProfileEncoder = ProfileEncoder(),
    max_languages: int = 1000,
) -> LanguageModel:
    """Train one prototype per `lang` by summing the profiles of `text` in a single pass.

    Rows with a null `lang` or no letters are ignored, and duplicate rows count each time. Fails if
    the examples contain more than `max_languages` languages, which bounds the model size.
    """
    dimensions = encoder.dimensions

    def sum_profiles(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for chunk in chunks:
            profiles = np.rint(encoder.profiles(chunk["text"]) * _FIXED_POINT).astype(
                np.int32
            )
            for language, profile in zip(chunk["lang"].to_pylist(), profiles):
                sums[language] += profile
            _validate_language_count(len(sums), max_languages)
        for language, total in sums.items():
            nonzero_dims = np.flatnonzero(total)
            columns = [
                pa.repeat(language, len(nonzero_dims)),
                nonzero_dims,
                total[nonzero_dims],
            ]
            yield pa.record_batch(columns, ["lang", "dimension", "total"])

    labelled = examples.filter(F.col("lang").isNotNull()).select("lang", valid_text())
    language_totals = (
        map_chunks(labelled, sum_profiles, "lang string, dimension long, total long")
        .groupBy("lang", "dimension")
        .agg(F.sum("total").alias("total"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("dimension", "total")).alias("entries"))
        .orderBy("lang")
        .limit(max_languages + 1)
        .toArrow()
    )
    _validate_language_count(language_totals.num_rows, max_languages)
    prototypes = np.zeros((language_totals.num_rows, dimensions))
    for prototype, entries in zip(prototypes, language_totals["entries"]):
        dimension, total = (field.to_numpy() for field in entries.values.flatten())
        prototype[dimension] = total
    prototypes = _normalize_rows(prototypes).astype(np.float32)
    return LanguageModel(encoder, language_totals["lang"].to_pylist(), prototypes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row, returning `doc_id`, `lang_pred` and `score`.

    `score` is the cosine similarity to the predicted language's prototype, clipped at 0. Ties are
    broken alphabetically. The result is `und` with score 0 if the text is null or has no letters,
    or if the model has no languages.

    Texts are never truncated. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    prediction = _predict_language(docs.sparkSession, model).alias("guess")
    return docs.select("doc_id", prediction).select("doc_id", "guess.*")


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_sigmas: float = 3.0
) -> DataFrame:
    """Filter `docs` to rows that match one of the model's languages, keeping all columns.

    The cosine similarity of unrelated profiles has a standard deviation of 1 / sqrt(dimensions).
    Rows must score above `min_sigmas` standard deviations, so texts that are null, empty or have
    no letters are dropped. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    threshold = min_sigmas / math.sqrt(model.encoder.dimensions)
    return docs.filter(_predict_language(docs.sparkSession, model)["score"] > threshold)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    encoder = model.encoder
    labels = [*model.languages, UNDETERMINED]
    prototypes = spark.sparkContext.broadcast(model.prototypes)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        best = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        for chunk in chunk_slices(texts) if len(prototypes.value) else ():
            profiles = encoder.profiles(texts[chunk])
            # Unlike matmul, einsum rounds each row the same way regardless of the rest of the batch.
            cosines = np.einsum("td,ld->tl", profiles, prototypes.value)
            best[chunk] = np.where(
                profiles.any(axis=1), cosines.argmax(axis=1), best[chunk]
            )
            scores[chunk] = cosines.max(axis=1).clip(0, 1)
        columns = [pa.array(labels).take(best), scores]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(valid_text())


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("rd,rd->r", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def _validate_language_count(n_languages: int, max_languages: int) -> None:
    if n_languages > max_languages:
        raise ValueError(
            f"the examples name more than max_languages = {max_languages} languages"
        )
