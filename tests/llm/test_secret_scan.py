"""Tests for secret scanning. All keys, tokens and passwords here are fake."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridframe.llm import queries
from gridframe.llm.secret_scan import ALLOW_LIST, peak_entropy, scan_secrets
from tests.llm.corpus import documents, get_executed_plan, span_summary
from tests.support import sort_nulls_last, collect_sorted_rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}
RANDOM_TOKEN = "q8Zr3LwV0bTn6XyKd1MfH7sCe4GuJ9pA"


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_chars) in REFERENCE_PATTERNS.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_chars
    ]


def collect_secret_spans(spark, texts, **options):
    rows = scan_secrets(documents(spark, texts), **options).orderBy("doc_id").collect()
    return [[(span.kind, span.start, span.end) for span in row.spans] for row in rows]


def test_report_matches_reference_on_edge_cases(spark, corpus):
    report_df = queries.scan_secrets(spark, corpus.folder)
    kinds = list(REFERENCE_PATTERNS)
    expected = [
        (doc.doc_id, *span_summary(reference_spans(doc.text), kinds))
        for doc in corpus.docs
    ]
    assert collect_sorted_rows(report_df.drop("spans")) == sort_nulls_last(expected)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report_df))


def test_pattern_spans_match_reference_on_dense_fragments(spark):
    fragments = [
        "token",
        "API_key",
        "PassWd",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "QW3RTY9Z",
        "0af1b2c3d4e5",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, "😀", "\n"], k=k))
        for k in [60] * 300 + [30_000]
    ]
    texts.append("token=token: abcdefgh")
    for text, spans in zip(texts, collect_secret_spans(spark, texts)):
        pattern_spans = [span for span in spans if span[0] in REFERENCE_PATTERNS]
        assert pattern_spans == sorted(reference_spans(text), key=lambda span: span[1])


def test_incremental_entropy_matches_per_window_recomputation(spark):
    def entropy(window):
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abcdef"[: 1 + n % 6], k=n)) for n in [*range(1, 60), 5000]
    ]
    entropy_df = documents(spark, texts).select(
        "doc_id", peak_entropy(F.col("text"), "abcdef", 8)
    )
    for text, (_, peak) in zip(texts, collect_sorted_rows(entropy_df)):
        entropies = [entropy(text[i : i + 8]) for i in range(len(text) - 7)]
        assert peak == (pytest.approx(max(entropies), abs=1e-9) if entropies else None)


def test_entropy_scan_detects_each_encoding_and_padded_tokens(spark):
    texts = [
        f"😀 {RANDOM_TOKEN}.",
        "key 9F3B07D1A6C4E852F0B9",
        "otp KJ4XQ2MZ7TBW5RNA3YDF",
        "0" * 500 + RANDOM_TOKEN + "Z" * 500,
    ]
    assert collect_secret_spans(spark, texts, shapes=[]) == [
        [("entropy_base64", 2, 34)],
        [("entropy_hex", 4, 24)],
        [("entropy_base32", 4, 24)],
        [("entropy_base64", 0, 1032)],
    ]


def test_pattern_match_is_not_duplicated_as_entropy_finding(spark):
    assert collect_secret_spans(spark, [f"token={RANDOM_TOKEN}"]) == [
        [("assign", 0, 38)]
    ]


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "sphinx-of_blackquartz/judgemyvow",
        "quickBrownFoxJumpsOverLazyDog2024",
        f"sha256-{RANDOM_TOKEN}",
        f"{RANDOM_TOKEN}EXAMPLE",
    ]
    assert not any(collect_secret_spans(spark, false_positives))
    assert all(collect_secret_spans(spark, false_positives, allow_list=[]))
    custom_allow_list = [*ALLOW_LIST, "^q8Zr"]
    actual = collect_secret_spans(
        spark, [RANDOM_TOKEN, f"secret:{RANDOM_TOKEN}"], allow_list=custom_allow_list
    )
    assert actual == [[], [("assign", 0, 39)]]
