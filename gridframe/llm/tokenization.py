"""Turning documents into pieces of token ids that each fit one training sequence."""

import codecs
import itertools
import os
import re
import string
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from gridframe.llm.columns import valid_text
from gridframe.llm.texts import (
    TextBatch,
    group_bounds,
    map_chunks,
    group_indices,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 2 << 20
_CACHE_BYTES = 32 << 20
_CACHE_SLOTS = 1 << 22
# The tokenizer takes about a kilobyte for each word of a call.
_WORDS_PER_CALL = 4000
_WORDS_PER_STRING = 32
_LETTERS = set(string.ascii_letters.encode())
# The bytes with which a Unicode white-space character can start in UTF-8.
_WHITESPACE_LEAD_BYTES = {*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3}
# Latin, Greek and Cyrillic letters, on which all recent versions of Unicode agree.
_PLAIN_WORD = r"^ ?[^\P{L}\x{530}-\x{10FFFF}]+$"
# A byte-level vocabulary spells a visible byte as itself, and the others in order from U+0100.
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
_BYTE_TO_CHAR = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)
# No UTF-8 text holds this byte, so no merge does.
_SEPARATOR_BYTE = 0xFF
_PIECE_COLUMNS = {"doc_id": "long", "piece": "int", "start": "long", "length": "long"}


def default_tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that `TOKENIZER_DIR` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """`doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32) of every piece.

    A document is its token ids and then `end_id`, so a null or empty text is one token. One longer
    than `capacity` is cut into full pieces, of which only the first may be shorter. Null ids and
    repeated rows give pieces like any others, other columns are ignored, and no rows give no rows.

    `tokenizer_file` is a `tokenizers` JSON file on the submitting machine; executors get a copy.
    """
    vocabulary = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _WordEncoder(shared.value, end_id)
        for chunk in chunks:
            yield _split_into_pieces(
                chunk["doc_id"], *encoder.encode(TextBatch(chunk["text"])), capacity
            )

    schema = ", ".join(f"{name} {kind}" for name, kind in _PIECE_COLUMNS.items())
    texts = docs.select(docs["doc_id"].cast("long"), valid_text())
    return map_chunks(texts, tokenize, f"{schema}, ids binary", _CHUNK_BYTES)


class _WordEncoder:
    """Gives a tokenizer's ids, but asks it about each distinct word once rather than every time."""

    def __init__(self, vocabulary: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _splits_like_byte_level(self._tokenizer)
        self._merger = Tokenizer(self._tokenizer.model)
        self._end = _ids_to_binary(np.array([end_id], ID_TYPE), [1])
        self._forget()

    def encode(self, texts: TextBatch) -> tuple[pa.Buffer, np.ndarray]:
        """All texts' ids in one buffer, and how many each text has."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        cuts = np.zeros(len(texts.raw) + 1, bool)
        if self._cuts_words:
            added = self._tokenizer.get_added_tokens_decoder().values()
            cuts[:-1] = _safe_split_points(texts, [token.content for token in added])
        cuts[texts.bounds] = cuts[texts.bounds[1:] - 1] = True
        edges = np.flatnonzero(cuts).astype(np.int32)
        buffers = pa.py_buffer(edges), pa.py_buffer(texts.raw)
        places = self._learn(pa.StringArray.from_buffers(len(edges) - 1, *buffers))

        # Each text's closing newline is a word of its own, which stands for the end token.
        first_words = np.searchsorted(edges, texts.bounds)
        places[first_words[1:] - 1] = len(self._ids)
        _, offsets, data = (
            pa.concat_arrays([self._ids, self._end]).take(places).buffers()
        )
        return (
            data,
            np.diff(np.frombuffer(offsets, np.int32)[first_words]) // ID_TYPE.itemsize,
        )

    def _learn(self, words: pa.StringArray) -> np.ndarray:
        """Encode the words that are new, and return each word's place among the known ones.

        A hash only suggests the place. A word whose slot another has taken is encoded again.
        """
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        spelled = TextBatch(coded.dictionary)
        hashes = spelled.hashes(spelled.bounds[:-1], spelled.bounds[1:])
        slots = hashes.view(np.int64) & _CACHE_SLOTS - 1
        places = self._places[slots]
        is_new = pc.not_equal(self._words.take(places), distinct).to_numpy(
            zero_copy_only=False
        )
        new = distinct.filter(is_new)
        places[is_new] = self._places[slots[is_new]] = len(self._words) + np.arange(
            len(new)
        )

        firsts = range(0, len(new), _WORDS_PER_CALL)
        new_ids = [self._ids_of(new.slice(first, _WORDS_PER_CALL)) for first in firsts]
        self._words = pa.concat_arrays([self._words, new])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return places[coded.indices.to_numpy()]

    def _ids_of(self, words: pa.StringArray) -> pa.BinaryArray:
        """Plain words need no more splitting, so they go straight to the tokenizer's model."""
        is_plain = pc.and_(
            pc.match_substring_regex(words, _PLAIN_WORD), self._cuts_words
        )
        others = _encode_texts(
            self._tokenizer, words.filter(pc.invert(is_plain)).to_pylist()
        )
        runs = pa.concat_arrays(
            [self._merged(words.filter(is_plain)), _ids_to_binary(*others)]
        )
        order = np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable")
        return runs.take(np.argsort(order))

    def _merged(self, words: pa.StringArray) -> pa.BinaryArray:
        """The model's ids for each word. It gets many in a string, with a divider after each."""
        if not len(words):
            return pa.array([], pa.binary())
        texts = TextBatch(words)
        spelled, _ = codecs.charmap_decode(
            texts.raw.replace(b"\n", bytes([_SEPARATOR_BYTE])), "strict", _BYTE_TO_CHAR
        )
        edges = [*texts.bounds[:-1:_WORDS_PER_STRING].tolist(), len(spelled)]
        ids, _ = _encode_texts(
            self._merger, [spelled[a:b] for a, b in itertools.pairwise(edges)]
        )
        divides = ids == self._merger.token_to_id(_BYTE_TO_CHAR[_SEPARATOR_BYTE])
        return _ids_to_binary(
            ids[~divides], np.diff(np.flatnonzero(divides), prepend=-1) - 1
        )

    def _forget(self) -> None:
        """Keep just the empty word, at which all slots point."""
        self._words, self._ids = pa.array([""]), pa.array([b""])
        self._places = np.zeros(_CACHE_SLOTS, np.int32)


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, list[int]]:
    """All texts' ids in one array, and how many each text has."""
    runs = [
        found.ids
        for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(itertools.chain.from_iterable(runs), ID_TYPE), list(
        map(len, runs)
    )


def _splits_like_byte_level(tokenizer: Tokenizer) -> bool:
    """Whether `_safe_cuts` and the divider hold for a tokenizer. Any other is given whole texts."""
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(model, BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and not (model.dropout or model.ignore_merges)
        and "".join(tokenizer.get_vocab()).count(_BYTE_TO_CHAR[_SEPARATOR_BYTE]) == 1
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and all(
            tokenizer.token_to_id(char) is not None for char in ByteLevel.alphabet()
        )
        and all(re.fullmatch("[!-~]+", token.content) for token in added)
        and not any(token.content.isalpha() for token in added)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
    )


def _safe_split_points(texts: TextBatch, added_tokens: Sequence[str]) -> np.ndarray:
    """Marks the bytes before which a text can be cut without changing its ids.

    The byte-level pre-tokenizer always splits where letters end, before the last white space ahead
    of other text, and after it unless it is a space. Added tokens must not be cut.
    """

    def among(values: set[int]) -> np.ndarray:
        return texts.marks(bytes(byte in values for byte in range(256)))

    cuts = np.zeros(len(texts.raw), bool)
    after_letters = set(range(0x80)) - _LETTERS - set("".join(added_tokens).encode())
    cuts[1:] = among(_LETTERS)[:-1] & among(after_letters)[1:]
    text_follows = ~among(
        _WHITESPACE_LEAD_BYTES | {ord(token[0]) for token in added_tokens}
    )[1:]
    last_newline = (texts.bytes[:-1] == ord("\n")) & text_follows
    cuts[:-1] |= (texts.bytes[:-1] == ord(" ")) & text_follows | last_newline
    cuts[1:] |= last_newline
    return cuts


def _ids_to_binary(
    ids: np.ndarray | pa.Buffer, counts: Sequence[int]
) -> pa.BinaryArray:
    """Consecutive runs of `counts` ids, each as one binary value."""
    offsets = (ID_TYPE.itemsize * group_bounds(counts)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.Buffer, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-counts // capacity)
    doc = group_indices(n_pieces)
    piece = concat_ranges(0, n_pieces)
    end = counts[doc] - capacity * (n_pieces[doc] - 1 - piece)
    length = np.minimum(end, capacity)
    columns = [doc_ids.take(doc), piece.astype(np.int32), end - length, length]
    return pa.record_batch(
        [*columns, _ids_to_binary(ids, length)], [*_PIECE_COLUMNS, "ids"]
    )
