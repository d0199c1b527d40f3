"""Test the PPM and unigram models against symbol-by-symbol reference implementations."""

import math
from collections import Counter, defaultdict

import pytest

from gridframe.llm import queries
from gridframe.llm.ppm import train_ppm
from gridframe.llm.text_scoring import score_texts, train_unigrams
from tests.llm.corpus import (
    split_on_whitespace,
    documents,
    is_held_out,
    lower_ascii,
    random_text,
)
from tests.support import sort_nulls_last, collect_sorted_rows

END_TOKEN = None


class ReferencePpm:
    """Reference PPMC model with explicit escape probabilities and symbol exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        for text in texts:
            for (context, symbol), n in self.events(text).items():
                for backoff in range(order + 1):
                    self.trie[context[backoff:]][symbol] += n

    def events(self, text):
        symbols = (*[END_TOKEN] * self.order, *lower_ascii(text).encode(), END_TOKEN)
        positions = range(self.order, len(symbols))
        return Counter((symbols[i - self.order : i], symbols[i]) for i in positions)

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            if counts := self.trie.get(context[backoff:]):
                denominator = sum(
                    n for s, n in counts.items() if s not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / denominator
                escape_prob *= len(counts) / denominator
                excluded |= counts.keys()
        return escape_prob / (257 - len(excluded))

    def score(self, text):
        return sum(
            n * math.log10(self.probability(*e)) for e, n in self.events(text).items()
        )


def tokenize(text):
    return [*split_on_whitespace(lower_ascii(text)), END_TOKEN]


def test_likelihood_scores_match_reference_models_on_edge_cases(spark, corpus):
    train_texts = [doc.text for doc in corpus.docs if not is_held_out(doc.doc_id, 1)]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    reference = ReferencePpm(train_texts, 4)

    def build_expected_row(doc):
        token_counts = [counts[token] for token in tokenize(doc.text)]
        unigram_score = sum(math.log10((n + 0.5) / denominator) for n in token_counts)
        token_stats = (
            len(token_counts),
            sum(n > 0 for n in token_counts),
            counts.total(),
        )
        return (
            doc.doc_id,
            is_held_out(doc.doc_id, 1),
            *token_stats,
            unigram_score,
            reference.score(doc.text),
        )

    actual = collect_sorted_rows(
        queries.score_likelihood(spark, corpus.folder).drop("bits_per_byte")
    )
    for row, expected in zip(
        actual, sort_nulls_last(map(build_expected_row, corpus.docs)), strict=True
    ):
        assert row[:5] == expected[:5]
        assert row[5:] == pytest.approx(expected[5:], rel=1e-9)


@pytest.mark.parametrize("order, broadcast_keys", [(0, 3), (2, 0), (6, 50)])
def test_ppm_matches_reference_across_orders_and_broadcast_limits(
    spark, order, broadcast_keys
):
    train_texts = [random_text(seed, 30, "abcé") for seed in range(20)] + ["", "a"]
    texts = [*train_texts[:3], random_text(99, 50, "abcdé"), "漢", None]
    model = train_ppm(documents(spark, train_texts), order)
    scores_df = score_texts(documents(spark, texts), {"ppm": model}, broadcast_keys)
    reference = ReferencePpm(train_texts, order)
    actual = [
        score for _, score in collect_sorted_rows(scores_df, "doc_id", "ppm.log10_p")
    ]
    assert actual == pytest.approx([reference.score(text) for text in texts], rel=1e-9)


@pytest.mark.parametrize(
    "context", [(97, 98), (122, 98), (122, 122), (END_TOKEN, END_TOKEN)]
)
def test_probabilities_sum_to_one_with_exclusion(context):
    reference = ReferencePpm(["abracadabra", "abba"], 2)
    assert sum(
        reference.probability(context, s) for s in [*range(256), END_TOKEN]
    ) == pytest.approx(1)


def test_models_trained_on_empty_input_are_uniform(spark):
    empty_df = documents(spark, [])
    models = {"ppm": train_ppm(empty_df), "words": train_unigrams(empty_df)[0]}
    scores = score_texts(documents(spark, ["a b"]), models).first()
    assert tuple(scores.ppm) == (4, 0, pytest.approx(-4 * math.log10(257)))
    assert tuple(scores.words) == (3, 0, 0.0)
