"""Tests for sequence packing: tokenizer parity, sequence integrity and packing efficiency."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridframe.llm import queries
from gridframe.llm.length_patterns import fit_repeats, full_patterns, plan_layouts
from gridframe.llm.packing import assemble_sequences, pack_pieces
from gridframe.llm.tokenization import default_tokenizer_file, tokenize_pieces
from tests.llm.corpus import documents, get_executed_plan
from tests.support import create_df, sort_nulls_last, collect_sorted_rows


def reference_token_ids(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def reference_pieces(docs):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for doc_id, text, *_ in docs:
        ids = reference_token_ids(tokenizer, text)
        ends = range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, zlib.crc32(
                ids[start:end].tobytes()
            )


def sequence_lengths(packed_df, capacity):
    """Return each sequence's length, asserting that its pieces are contiguous and fit `capacity`."""
    length_by_sequence = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == length_by_sequence[sequence_id]
        length_by_sequence[sequence_id] += length
    assert max(length_by_sequence.values()) <= capacity
    return list(length_by_sequence.values())


def test_report_matches_tokenizer_on_edge_cases(spark, corpus):
    packed_df = queries.pack_documents(spark, corpus.folder)
    assert collect_sorted_rows(
        packed_df.drop("sequence_id", "offset")
    ) == sort_nulls_last(reference_pieces(corpus.docs))
    lengths = sequence_lengths(packed_df, 1024)
    assert len(lengths) <= 1.02 * sum(lengths) / 1024


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_round_trip_through_packed_sequences(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    fragments = [
        *"   \n\n\t\u00a0\u2003\x1c.'é",
        "the",
        "s",
        "'ll",
        "42",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    packed_df = pack_pieces(tokenize_pieces(documents(spark, texts), path, 16, 2), 16)

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    reconstructed = defaultdict(bytes)
    for row in packed_df.orderBy("piece").collect():
        reconstructed[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    tokenizer = Tokenizer.from_file(path)
    assert reconstructed == {
        doc_id: reference_token_ids(tokenizer, text).tobytes()
        for doc_id, text in enumerate(texts)
    }


@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=24))
@settings(deadline=None, database=None, max_examples=50)
def test_layouts_allocate_exactly_one_slot_per_piece(counts):
    slot_counts = Counter()
    for runs, repeats in plan_layouts(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(length * n for length, n in runs) <= len(counts)
        for length, n in runs:
            slot_counts[length] += n * repeats
    assert slot_counts == Counter(dict(enumerate(counts, 1)))


def test_fit_repeats_satisfies_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 1000, 48))
    patterns = full_patterns(48)
    matrix = np.array(
        [np.bincount(pattern, minlength=49)[1:] for pattern in patterns.T]
    ).T
    repeats = fit_repeats(patterns, histogram)
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.1
        and np.abs(neg_gradient[repeats > 0]).max() < 0.1
    )


def test_pattern_packing_outperforms_best_fit(spark):
    # Best-fit packing would pair the 400-token pieces and need one sixth more sequences.
    pieces_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 400L, 312L) AS length"
    )
    packed_df = pack_pieces(pieces_df, 1024)
    assert sequence_lengths(packed_df, 1024) == [1024] * 3000
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), 1024)
    )


def test_short_duplicate_pieces_pack_into_fewest_sequences(spark):
    pieces_df = create_df(
        spark, "length long, offset string", [(1, "x")] * 3000 + [(3, None)] * 100
    )
    assert len(sequence_lengths(pack_pieces(pieces_df, 1024), 1024)) == math.ceil(
        3300 / 1024
    )


@pytest.mark.parametrize("length", [None, 9])
def test_null_or_oversized_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_df(spark, "length long", [(8,), (length,)]), 8)


def test_bucket_count_scales_with_piece_count(spark):
    pieces_df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 8L, 4L) AS length"
    )
    packed_df = pack_pieces(pieces_df, 16, bucket_rows=3)
    assert ", 2000)" in get_executed_plan(packed_df)
    assert sequence_lengths(packed_df, 16) == [16] * 2000
