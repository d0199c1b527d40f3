"""Test the word-by-word encoder against full-text tokenization."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridframe.llm import tokenization
from gridframe.llm.texts import TextBatch
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows
from tests.llm.test_packing import reference_token_ids


@pytest.fixture
def tokenizer():
    return Tokenizer.from_str(
        Path(tokenization.default_tokenizer_file()).read_text("utf-8")
    )


def assert_same_ids(tokenizer, *batches):
    encoder = tokenization._WordEncoder(tokenizer.to_str(), end_id=2)
    for texts in batches:
        expected = [reference_token_ids(tokenizer, text) for text in texts]
        ids, counts = encoder.encode(TextBatch(pa.array(texts, pa.string())))
        assert counts.tolist() == [len(token_ids) for token_ids in expected]
        assert np.array_equal(
            np.frombuffer(ids, "<u4", counts.sum()), np.concatenate(expected)
        )


def test_encoder_matches_tokenizer_across_unicode_scripts(tokenizer):
    code_points = [*range(0x700), *range(0x2000, 0x2070), 0x3000, 0x4E2D, 0x1F600]
    texts = [f"{c} a{c}b {c}{c}'s\n{c}the ÿ{c}" for c in map(chr, code_points)]
    assert_same_ids(tokenizer, texts, EDGE_CASE_TEXTS, ["?!"], [None])


def test_encoder_matches_tokenizer_on_random_words_and_whitespace(tokenizer):
    rng = random.Random(0)
    parts = [*"  \n\t .'àÿЖλ7", "the", "ing", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(2000)]
    assert_same_ids(tokenizer, texts[:1000], texts[1000:])


@pytest.mark.parametrize("limit, value", [("_CACHE_SLOTS", 4), ("_CACHE_BYTES", 1000)])
def test_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch, limit, value):
    monkeypatch.setattr(tokenization, limit, value)
    texts = [text for (text,) in read_sample_rows("sf0.001", "documents", "text")]
    assert_same_ids(tokenizer, texts[:40], texts[20:60], texts[:40])


def test_added_alphabetic_token_matches_inside_words(tokenizer):
    tokenizer.add_tokens(["zzq"])
    assert_same_ids(tokenizer, ["a buzzqword and zzq itself"])
