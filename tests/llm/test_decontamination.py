"""Tests for winnowing-based decontamination against a brute-force sliding-window search."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from gridframe.llm import queries
from gridframe.llm.decontamination import find_overlaps, winnow
from tests.llm.corpus import sha256_hex, documents, lower_ascii, random_text
from tests.support import sort_nulls_last, collect_sorted_rows


def extract_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def build_reference_matcher(benchmark, width=10):
    """Build a function that returns a text's matched word positions and benchmark item ids."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in benchmark:
        if words := extract_words(text):
            for start in range(max(len(words) - width, 0) + 1):
                item_ids_by_window[words[start : start + width]].add(item_id)
    lengths = set(map(len, item_ids_by_window))

    def find_matches(text):
        words = extract_words(text)
        positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_window.get(words[start : start + length]):
                    positions.update(range(start, start + length))
                    item_ids |= matched_ids
        return positions, item_ids - {None}

    return find_matches


def make_benchmark_df(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_report_matches_reference_on_edge_cases(spark, corpus):
    find_matches = build_reference_matcher(corpus.benchmark)

    def expected_row(doc):
        positions, item_ids = find_matches(doc.text)
        digest = sha256_hex(",".join(sorted(map(str, item_ids))))
        return (
            doc.doc_id,
            len(extract_words(doc.text)),
            len(positions),
            len(item_ids),
            digest,
            bool(positions),
        )

    actual = collect_sorted_rows(queries.find_benchmark_overlap(spark, corpus.folder))
    assert actual == sort_nulls_last(map(expected_row, corpus.docs))
    assert 5 < sum(row[-1] for row in actual) < 50


@pytest.mark.parametrize(
    "width, gram_words, filter_bytes", [(10, 5, 1 << 20), (7, 2, 1)]
)
def test_finds_all_spans_with_many_tied_hashes(spark, width, gram_words, filter_bytes):
    rng = random.Random(width)
    items = [" ".join(rng.choices("ab", k=rng.randint(6, 14))) for _ in range(12)]
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(300)]
    docs_df = documents(spark, texts)
    benchmark_df = make_benchmark_df(spark, items)
    find_matches = build_reference_matcher(enumerate(items), width)
    for row in find_overlaps(
        docs_df, benchmark_df, width, gram_words, filter_bytes
    ).collect():
        positions = {
            position for span in row.spans for position in range(span.start, span.end)
        }
        assert (positions, set(row.item_ids)) == find_matches(texts[row.doc_id])


def test_match_extends_to_exact_bounds_of_shared_passage(spark):
    item_words = random_text(0, 60).split()
    texts = [
        f"x y {' '.join(item_words[5:40])} z",
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
    ]
    overlaps_df = find_overlaps(
        documents(spark, texts).coalesce(1),
        make_benchmark_df(spark, [" ".join(item_words)]),
    )
    assert collect_sorted_rows(overlaps_df, "doc_id", "spans") == [
        (0, [{"start": 2, "end": 37}]),
        (1, []),
        (2, []),
    ]


def test_winnowing_density_is_two_sevenths_for_window_size_six():
    hashes = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    selected = winnow(hashes, np.zeros(len(hashes), np.int64), width=10, gram_words=5)
    assert selected.shape[1] / len(hashes) == pytest.approx(2 / 7, rel=0.03)
