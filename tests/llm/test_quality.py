"""Tests for quality signals, exact binomial bounds and the false rejection rate guarantee."""

import math
import random
import re
from collections import Counter

import pytest

from gridframe.llm import queries
from gridframe.llm.binomial import binomial_cdf, upper_bound
from gridframe.llm.quality import evaluate_quality
from tests.llm.corpus import split_on_whitespace, random_text, read_sample_rows
from tests.support import (
    create_df,
    sort_nulls_last,
    get_sample_dir,
    collect_sorted_rows,
)


def reference_signals(text):
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_report_matches_reference_on_edge_cases(spark, corpus):
    actual = collect_sorted_rows(queries.judge_quality(spark, corpus.folder))
    expected = [(doc.doc_id, *reference_signals(doc.text or "")) for doc in corpus.docs]
    assert [row[:7] for row in actual] == sort_nulls_last(expected)
    assert all(
        kept == (not base_failed and not failed_rules)
        for *_, base_failed, kept, failed_rules in actual
    )


@pytest.mark.parametrize(
    "k, n, p", [(0, 10, 0.3), (3, 200, 0.05), (50, 50, 0.9), (480, 1000, 0.5)]
)
def test_binomial_cdf_equals_sum_of_pmf(k, n, p):
    expected = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    assert binomial_cdf(k, n, p) == pytest.approx(expected, rel=1e-9)


def test_binomial_functions_handle_extreme_counts_and_large_n():
    assert upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100))
    assert upper_bound(7, 7, 0.05) == 1
    assert binomial_cdf(50_000_000, 10**9, 0.05) == pytest.approx(0.5, abs=1e-3)


def test_per_stratum_thresholds_generalize_to_unlabelled_documents(spark):
    # Synthetic texts: symbols indicate low quality, but good `code` has far more than good prose.
    rng = random.Random(0)
    doc_specs = [("prose", 1, 0, 5)] * 3000 + [("prose", 0, 20, 200)] * 9000
    doc_specs += [("code", 1, 0, 60)] * 700 + [("code", 0, 150, 200)] * 100
    doc_specs += (
        [(None, 1, 0, 5)] * 500
        + [(None, 0, 150, 200)] * 50
        + [("rare", 1, 150, 200)] * 20
    )
    rows = [
        (
            doc_id,
            stratum,
            random_text(doc_id, 40) + "#" * rng.randint(min_symbols, max_symbols),
            label,
        )
        for doc_id, (stratum, label, min_symbols, max_symbols) in enumerate(doc_specs)
    ]
    docs_df = create_df(
        spark, "doc_id long, source string, text string, quality int", rows
    )
    result = evaluate_quality(
        docs_df, docs_df.filter("doc_id % 2 = 0"), stratum="source"
    )

    strata = {row.stratum: row for row in result.strata.collect()}
    assert strata.keys() == {"prose", "code", None}
    assert strata["prose"].slack == 1 < strata["code"].slack
    for row in strata.values():
        assert row.risk_bound == pytest.approx(
            upper_bound(row.n_rejected, row.n_good, 0.05 / 4)
        )
        assert row.risk_bound <= 0.05

    kept_by_id = dict(collect_sorted_rows(result.documents, "doc_id", "kept"))

    def retention_rate(stratum, label):
        kept_flags = [
            kept_by_id[row[0]]
            for row in rows[1::2]
            if (row[1], row[3]) == (stratum, label)
        ]
        return sum(kept_flags) / len(kept_flags)

    assert all(retention_rate(stratum, 1) >= 0.95 for stratum in [*strata, "rare"])
    assert all(retention_rate(stratum, 0) <= 0.05 for stratum in strata)


def test_learned_rules_classify_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.1")
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    ).documents.filter("NOT base_failed")
    kept_by_id = dict(
        collect_sorted_rows(evaluated_df.filter("doc_id % 2 = 1"), "doc_id", "kept")
    )
    label_rows = read_sample_rows("sf0.1", "labels", "doc_id", "quality")
    correct = [
        kept_by_id[doc_id] == label
        for doc_id, label in label_rows
        if doc_id in kept_by_id
    ]
    assert sum(correct) / len(correct) > 0.99
