"""Per-document text statistics used by the quality rules."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gridframe.llm.texts import (
    NON_WHITESPACE,
    TextBatch,
    WordSpans,
    ngram_hashes,
    map_texts,
    mix64,
)

_REPEAT_WORDS = 5
_NOT_NEWLINE = bytes(byte != ord("\n") for byte in range(256))


def _byte_mask(characters: str) -> bytes:
    return bytes(chr(byte) in characters for byte in range(256))


# Byte mask for each signal. `word_chars` skips UTF-8 continuation bytes to count code points.
_COUNTED_BYTES = {
    "word_chars": bytes(
        NON_WHITESPACE[byte] and not 0x80 <= byte < 0xC0 for byte in range(256)
    ),
    "n_symbols": _byte_mask("#*$%&|<>"),
    "n_capitals": _byte_mask(string.ascii_uppercase),
    "n_marks": _byte_mask("!?"),
    "n_digits": _byte_mask(string.digits),
}
SIGNALS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)


def with_signals(docs: DataFrame) -> DataFrame:
    """Replace `text` with the `SIGNALS` columns, which are all 0 for null or blank text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_lines` counts
    non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words`
    counts words covered by a repeated 5-gram, and `n_stutters` counts words equal to the previous
    word. Lines, n-grams and words are compared by 64-bit hash.
    """
    return map_texts(
        docs, _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )


def _compute_signals(some: pa.Array) -> list[np.ndarray]:
    texts = TextBatch(some)
    words = texts.words()
    char_counts = [texts.count(mask) for mask in _COUNTED_BYTES.values()]
    rows_by_signal = (*_line_rows(texts, words), *_repeat_rows(texts, words))
    signal_counts = [np.bincount(rows, minlength=len(texts)) for rows in rows_by_signal]
    return [words.counts(), *char_counts, *signal_counts]


def _line_rows(texts: TextBatch, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch row index of each non-blank line and of each duplicate non-blank line."""
    lines = texts.words(_NOT_NEWLINE)
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    rows = lines.rows()[has_word]
    hashes = texts.hashes(lines.starts[has_word], lines.ends[has_word])
    return rows, rows[_row_scoped_keys(hashes, rows).duplicated()]


def _repeat_rows(texts: TextBatch, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch row index of each word in a repeated n-gram and each consecutive repeat."""
    hashes = texts.hashes(words.starts, words.ends)
    rows = words.rows()
    ngrams = ngram_hashes(hashes, _REPEAT_WORDS)
    starts = np.flatnonzero(rows[: len(ngrams)] == rows[_REPEAT_WORDS - 1 :])
    starts = starts[
        _row_scoped_keys(ngrams[starts], rows[starts]).duplicated(keep=False)
    ]
    in_repeated_ngram = np.zeros(len(rows), bool)
    in_repeated_ngram[starts[:, None] + np.arange(_REPEAT_WORDS)] = True
    return (
        rows[in_repeated_ngram],
        rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])],
    )


def _row_scoped_keys(hashes: np.ndarray, rows: np.ndarray) -> pd.Index:
    return pd.Index(mix64(hashes) + rows.view(np.uint64))
