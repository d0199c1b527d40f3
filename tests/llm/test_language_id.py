"""Tests for hyperdimensional language profiles, using a dense reference and held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
import regex

from gridframe.llm import queries
from gridframe.llm.language_id import (
    ProfileEncoder,
    identify_languages,
    filter_identified,
    train_language_model,
)
from tests.llm.corpus import documents, is_held_out, random_text, read_sample_rows
from tests.support import (
    create_df,
    sort_nulls_last,
    get_sample_dir,
    collect_sorted_rows,
)


def dense_profile(encoder, text):
    """Compute a dense profile, binding blocks by negacyclic convolution and permuting by rotation."""
    block_size = encoder.block_size
    n = encoder.gram_letters

    def encode_letter(letter):
        phases = encoder.letter_phases(np.array([ord(letter)]))[:, 0]
        return np.vstack([np.eye(block_size), -np.eye(block_size)])[phases]

    def bind(left, right):
        convolved = np.array(
            [np.append(np.convolve(a, b), 0) for a, b in zip(left, right)]
        )
        return convolved[:, :block_size] - convolved[:, block_size:]

    profile = np.zeros((encoder.blocks, block_size))
    if words := regex.findall(r"\p{L}+", (text or "").lower()):
        padded = " " * (n - 1) + " ".join(words) + " " * (n - 1)
        for start in range(len(padded) - n + 1):
            ngram_vector = encode_letter(padded[start])
            for letter in padded[start + 1 : start + n]:
                ngram_vector = bind(
                    np.roll(ngram_vector, 1, axis=0), encode_letter(letter)
                )
            profile += ngram_vector
    return profile.ravel() / (np.linalg.norm(profile) or 1)


def examples(spark, **alphabets):
    rows = [
        (lang, random_text(seed, 50, alphabet))
        for lang, alphabet in alphabets.items()
        for seed in range(10)
    ]
    return create_df(spark, "lang string, text string", rows)


@pytest.mark.parametrize("gram_letters", [2, 3, 4])
def test_profiles_match_dense_reference(gram_letters):
    encoder = ProfileEncoder(gram_letters, blocks=5, block_size=16)
    texts = [None, "The cat,  the\nCAT!", "", "a", "42", " Grüße 漢字 😀 ok", None]
    expected = [dense_profile(encoder, text) for text in texts]
    np.testing.assert_allclose(encoder.profiles(pa.array(texts)), expected, atol=1e-6)
    assert not encoder.profiles(pa.array([None, "1"], pa.string())).any()


def test_accuracy_on_held_out_documents(spark):
    predictions_df = queries.identify_languages(spark, get_sample_dir("sf0.01")).filter(
        "held_out"
    )
    languages = dict(read_sample_rows("sf0.01", "documents", "doc_id", "lang"))
    correct = [
        languages[doc_id] == lang
        for doc_id, lang in collect_sorted_rows(predictions_df, "doc_id", "lang_pred")
    ]
    assert len(correct) > 150 and sum(correct) / len(correct) > 0.98


def test_only_edge_cases_without_letters_are_undetermined(spark, corpus):
    actual = collect_sorted_rows(queries.identify_languages(spark, corpus.folder))
    expected = [
        (
            doc.doc_id,
            is_held_out(doc.doc_id, 0),
            not regex.search(r"\p{L}", doc.text or ""),
        )
        for doc in corpus.docs
    ]
    assert sort_nulls_last(
        (*row[:2], row[2] == "und") for row in actual
    ) == sort_nulls_last(expected)
    assert all(0 <= row[3] <= 1 for row in actual)


def test_filter_drops_texts_matching_no_known_language(spark):
    docs_df = documents(
        spark,
        [
            random_text(99, 30, "abcde"),
            random_text(99, 300, "абвгдежзик"),
            "12 34",
            None,
        ],
    )
    model = train_language_model(examples(spark, one="abcde", two="vwxyz"))
    assert collect_sorted_rows(filter_identified(docs_df, model), "doc_id") == [(0,)]
    empty_model = train_language_model(examples(spark))
    assert collect_sorted_rows(filter_identified(docs_df, empty_model), "doc_id") == [
        (0,),
        (1,),
    ]
    assert set(
        collect_sorted_rows(
            identify_languages(docs_df, empty_model), "lang_pred", "score"
        )
    ) == {("und", 0)}


def test_ties_break_alphabetically_and_training_is_partition_independent(spark):
    tied_examples_df = examples(spark, b="abc", a="abc")
    model = train_language_model(tied_examples_df)
    assert np.array_equal(
        model.prototypes,
        train_language_model(tied_examples_df.repartition(7)).prototypes,
    )
    assert (
        identify_languages(documents(spark, ["abc cab"]), model).first().lang_pred
        == "a"
    )


def test_training_raises_when_max_languages_is_exceeded(spark):
    train_df = create_df(
        spark, "lang string, text string", [("a", "x"), ("b", "y"), ("c", "z")]
    )
    with pytest.raises(Exception, match="max_languages"):
        train_language_model(train_df, max_languages=2)
