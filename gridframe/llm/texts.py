"""Vectorized word splitting and hashing for Arrow text batches, in bounded-size chunks."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000
_CHUNK_BYTES = 1 << 19
# Minimum size counted per text when chunking, which also caps the rows per chunk.
_MIN_TEXT_BYTES = 1024
_ALL_BYTES = bytes(range(256))

# Lookup tables for `bytes.translate`: 1 for each byte that can be part of a word.
NON_WHITESPACE = bytes(byte not in b" \t\n\x0b\x0c\r" for byte in _ALL_BYTES)
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in _ALL_BYTES)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte ranges of words. The words of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each word belongs to."""
        return group_indices(self.counts())


class TextBatch:
    """Newline-terminated texts in one contiguous UTF-8 buffer. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        filled = texts.cast(pa.string()).fill_null("")
        terminated = pc.binary_join_element_wise(filled, "", "\n")
        self.bounds = group_bounds(pc.binary_length(terminated).to_numpy())
        raw = terminated.buffers()[2].to_pybytes()[: self.bounds[-1]]
        self.raw = raw.lower() if lower_ascii else raw
        self.bytes = np.frombuffer(self.raw, np.uint8)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def marks(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match the lookup `table`."""
        return np.frombuffer(self.raw.translate(table), np.bool_)

    def count(self, table: bytes) -> np.ndarray:
        """Count the bytes that match `table` in each text, including its trailing newline."""
        return np.diff(np.searchsorted(np.flatnonzero(self.marks(table)), self.bounds))

    def words(self, table: bytes = NON_WHITESPACE) -> WordSpans:
        """Split the texts into words: maximal runs of bytes that match `table`."""
        edges = np.flatnonzero(np.diff(self.marks(table), prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return WordSpans(starts, ends, np.searchsorted(starts, self.bounds))

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """Extract the substring for each byte range."""
        offsets = group_bounds(ends - starts).astype(np.int32)
        data = self.bytes[concat_ranges(starts, ends - starts)]
        return pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range's full contents, read in 8-byte blocks."""
        blocks = np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))
        lengths = ends - starts
        hashes = mix64(blocks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * _GOLDEN_GAMMA

        long_spans = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        block_lengths = np.minimum(lengths[span_idx] - offsets, 8)
        block_hashes = mix64(
            blocks[starts[span_idx] + offsets] & _PREFIX_MASKS[block_lengths]
        )
        np.add.at(hashes, span_idx, mix64(block_hashes + offsets.view(np.uint64)))
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of `length` consecutive hashes, including those spanning two texts."""
    ngrams = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        ngrams *= _GOLDEN_GAMMA
        ngrams += hashes[offset : offset + len(ngrams)]
    return mix64(ngrams)


def group_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, for consecutive groups of the given sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` over all `i`."""
    bounds = group_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def lists_by_row(
    values: pa.Array | np.ndarray, rows: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group `values` into one list per row. They must already be sorted by `rows`."""
    bounds = group_bounds(np.bincount(rows, minlength=n_rows))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def chunk_slices(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about `chunk_bytes` each, to keep intermediate arrays small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = group_bounds(np.maximum(sizes, _MIN_TEXT_BYTES))[:-1] // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_chunks(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, splitting batches by `chunk_slices` on the `text` column.

    Lowers the session's Arrow batch size limit unless it is explicitly set, because the JVM and
    the Python workers each keep several off-heap buffers of that size.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch[row_slice]
                for row_slice in chunk_slices(batch["text"], chunk_bytes)
            )
            # Workers are reused across tasks, and Arrow would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(lambda batches: func(iter_chunks(batches)), schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], added_ddl: str
) -> DataFrame:
    """Replace `text` with the columns in `added_ddl`, computed by `func` per chunk of texts."""
    passthrough_schema = docs.drop("text").schema
    added_schema = StructType.fromDDL(added_ddl)
    names = passthrough_schema.names + added_schema.names
    types = to_arrow_schema(added_schema).types

    def process_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            added_columns = [
                (
                    values.cast(dtype)
                    if isinstance(values, pa.Array)
                    else pa.array(values, dtype)
                )
                for values, dtype in zip(func(chunk["text"]), types, strict=True)
            ]
            yield pa.record_batch(
                chunk.drop_columns("text").columns + added_columns, names
            )

    return map_chunks(
        docs,
        process_chunks,
        StructType(passthrough_schema.fields + added_schema.fields),
    )
