"""Detect benchmark passages in training documents by winnowing (Schleimer et al. 2003).

The minimum k-gram hash in each sliding window is kept as a fingerprint. Identical windows have the
same minimum, so any shared span at least one window long also shares a fingerprint. Training and
benchmark fingerprints are joined, and each match is extended to the surrounding words.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.llm.columns import let, run_boundaries, valid_text
from gridframe.llm.tables import (
    stage_for_join,
    staged,
    stage_with_row_ids,
    text_hash,
    join_verdicts,
)
from gridframe.llm.texts import (
    ALPHANUMERIC,
    TextBatch,
    ngram_hashes,
    lists_by_row,
    map_texts,
    group_indices,
    concat_ranges,
)

# A fingerprint is the minimum hash shared by consecutive windows of `width` words. `words` holds
# the words those windows cover, beginning at word offset `start` in the text.
_WINNOWED_SCHEMA = (
    "n_words long, fingerprints array<struct<fingerprint:long,width:int,start:int,"
    "words:array<string>>>"
)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 5,
    filter_bytes: int = 8 << 20,
) -> DataFrame:
    """Find the overlap of each row in `docs` with `benchmark`, a table of `item_id` and `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A word
    matches if it is part of `window_words` consecutive words shared with an item, or of a full
    match of a shorter item. The result has `doc_id`, `text_hash`, `n_words`, `spans` (runs of
    matched words as start and exclusive end), `n_hit` and the sorted `item_ids`. Matches are
    verified against the actual words, so hash collisions cause no false positives.

    A bitmap of `filter_bytes` bytes filters out most training fingerprints before the join. Results
    are exact for any benchmark size; a very large one only makes the filter less selective.

    Null and empty texts have no words in either table, and long texts are never truncated. Null
    ids and duplicate rows in `docs` are preserved. Duplicate item ids are listed once, and items
    with a null id still match but are not listed. Other columns are ignored. An empty benchmark
    matches nothing, and empty `docs` produces an empty result.
    """
    benchmark_df = staged(
        _benchmark_fingerprints(benchmark, window_words, gram_words),
        "test-fingerprints",
    )
    widths = [row.width for row in benchmark_df.select("width").distinct().collect()]
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap(benchmark_df, filter_bytes)
    )

    def might_match(fingerprints: np.ndarray, *_: np.ndarray) -> np.ndarray:
        bit = fingerprints % (8 * filter_bytes)
        return (bitmap.value[bit >> 3] >> (bit & 7) & 1).astype(bool)

    fingerprinted = map_texts(
        docs.select("doc_id", text_hash(), valid_text()),
        lambda texts: _winnow_texts(texts, widths, gram_words, might_match),
        _WINNOWED_SCHEMA,
    )
    fingerprinted = stage_with_row_ids(fingerprinted, "training-fingerprints")

    benchmark_keys = stage_for_join(
        benchmark_df.select("fingerprint").distinct(), "tested"
    )
    candidates = fingerprinted.select("row", F.inline("fingerprints")).join(
        benchmark_keys, "fingerprint", "left_semi"
    )
    benchmark_windows = (
        _expand_to_windows(benchmark_df)
        .select("fingerprint", "window", "item_id")
        .distinct()
    )
    benchmark_windows = stage_for_join(
        benchmark_windows, "test-windows", F.octet_length("window")
    )
    overlaps = (
        _expand_to_windows(candidates)
        .join(benchmark_windows, ["fingerprint", "window"])
        .groupBy("row")
        .agg(
            _merged(F.collect_set(F.struct("start", "width"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    spans = F.coalesce("spans", F.array())
    n_hit = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    return fingerprinted.join(overlaps, "row", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        spans.alias("spans"),
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows of `docs` in which `find_overlaps` finds a match, preserving all columns."""
    overlaps = find_overlaps(docs, benchmark, window_words)
    contaminated = (
        overlaps.filter(F.col("n_hit") > 0).select("doc_id", "text_hash").distinct()
    )
    joined, verdict, temp_cols = join_verdicts(
        docs, stage_for_join(contaminated, "contaminated")
    )
    return joined.filter(verdict.isNull()).drop(*temp_cols)


def winnow(
    hashes: np.ndarray, rows: np.ndarray, width: int, gram_words: int
) -> np.ndarray:
    """Winnow word hashes using windows of `width` words that never cross a row boundary.

    Returns an array with four rows: the fingerprint, `width`, and the start offset and word count
    of the consecutive windows that have that fingerprint as their minimum.
    """
    n_windows = max(len(hashes) - width + 1, 0)
    gram_words = min(gram_words, width)
    ngrams = ngram_hashes(hashes, gram_words).view(np.int64)
    minima = ngrams[:n_windows].copy()
    for offset in range(1, width - gram_words + 1):
        np.minimum(minima, ngrams[offset : offset + n_windows], out=minima)

    within_row = rows[:n_windows] == rows[width - 1 :]
    continues_run = np.zeros(n_windows + 1, bool)
    continues_run[1:-1] = (minima[1:] == minima[:-1]) & (rows[:-width] == rows[width:])
    starts = np.flatnonzero(within_row & ~continues_run[:-1])
    ends = np.flatnonzero(within_row & ~continues_run[1:])
    return np.stack(
        [minima[starts], np.full(len(starts), width), starts, ends - starts + width]
    )


def _winnow_texts(
    text_array: pa.Array,
    widths: Iterable[int],
    gram_words: int,
    predicate: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, pa.Array]:
    """Compute `_WINNOWED_SCHEMA` columns, filtered by `predicate(fingerprint, width, n_words)`."""
    texts = TextBatch(text_array, lower_ascii=True)
    words = texts.words(ALPHANUMERIC)
    hashes = texts.hashes(words.starts, words.ends)
    rows = words.rows()
    by_width = (winnow(hashes, rows, width, gram_words) for width in widths)
    winnowed = np.hstack([np.empty((4, 0), np.int64), *by_width])
    winnowed = winnowed[
        :, predicate(winnowed[0], winnowed[1], words.counts()[rows[winnowed[2]]])
    ]
    fingerprints, width, starts, counts = winnowed[:, np.argsort(winnowed[2])]

    word_indices = concat_ranges(starts, counts)
    strings = texts.strings(words.starts[word_indices], words.ends[word_indices])
    fields = {
        "fingerprint": fingerprints,
        "width": width,
        "start": starts - words.bounds[rows[starts]],
        "words": lists_by_row(strings, group_indices(counts), len(counts)),
    }
    records = pa.record_batch(fields).to_struct_array()
    return words.counts(), lists_by_row(records, rows[starts], len(texts))


def _benchmark_fingerprints(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Fingerprint each benchmark item using the longest window that fits, up to `window_words`."""

    def is_longest_window(
        _: np.ndarray, widths: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        return widths == np.minimum(n_words, window_words)

    winnowed = map_texts(
        benchmark.select("item_id", valid_text()),
        lambda texts: _winnow_texts(
            texts, range(1, window_words + 1), gram_words, is_longest_window
        ),
        _WINNOWED_SCHEMA,
    )
    return winnowed.select("item_id", F.inline("fingerprints"))


def _build_bitmap(fingerprints: DataFrame, n_bytes: int) -> np.ndarray:
    """Build a bitmap with one bit set per fingerprint, collecting at most `n_bytes / 8` longs."""
    longs = (
        fingerprints.select(F.pmod("fingerprint", F.lit(8 * n_bytes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("index"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(-(-n_bytes // 8), "<i8")
    bitmap[longs["index"].to_numpy()] = longs["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per full `window` in which it is the minimum hash.

    Joining on windows, rather than comparing all pairs of texts that share a fingerprint, avoids a
    join explosion when a phrase is common on both sides.
    """
    shift = F.col("shift")
    shifts = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
    window = F.array_join(F.slice("words", shift + 1, F.col("width")), " ")
    return fingerprints.withColumn("shift", shifts).withColumns(
        {"start": F.col("start") + shift, "window": window}
    )


def _merged(windows: Column) -> Column:
    """Merge overlapping and adjacent windows into maximal spans."""

    def to_spans(boundaries: Column) -> Column:
        return F.zip_with(
            F.filter(boundaries, lambda _, i: i % 2 == 0),
            F.filter(boundaries, lambda _, i: i % 2 == 1),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    positions = F.transform(
        windows, lambda w: F.sequence(w["start"], w["start"] + w["width"] - 1)
    )
    return let(run_boundaries(F.flatten(positions)), to_spans)
