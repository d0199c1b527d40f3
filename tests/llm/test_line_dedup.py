"""Tests for line deduplication against an in-memory reference implementation."""

import random
import re
from collections import defaultdict

import pytest

from gridframe.llm import line_dedup, queries, tables
from gridframe.llm.line_dedup import apply_bitmaps, keep_bitmaps
from tests.llm.corpus import sha256_hex, documents, lower_ascii, get_executed_plan
from tests.support import create_df, sort_nulls_last, collect_sorted_rows

BOILERPLATE_LINE = "All rights reserved by the École"


def reference_kept_lines(docs, min_documents=3, select_owner=max):
    """Return the lines that remain in each (doc_id, text) row after deduplication."""

    def normalize(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: select_owner(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= min_documents
    }
    return [
        [
            line
            for line in (text or "").split("\n")
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        for doc_id, text, *_ in docs
    ]


def run_line_dedup(docs_df, **options):
    return collect_sorted_rows(apply_bitmaps(docs_df, keep_bitmaps(docs_df, **options)))


def test_report_matches_reference_on_edge_cases(spark, corpus):
    def expected_row(doc, kept_lines):
        n_lines = (doc.text or "").count("\n") + 1
        return (
            doc.doc_id,
            n_lines,
            n_lines - len(kept_lines),
            sha256_hex("\n".join(kept_lines)),
        )

    expected = sort_nulls_last(
        map(expected_row, corpus.docs, reference_kept_lines(corpus.docs))
    )
    assert collect_sorted_rows(queries.dedup_lines(spark, corpus.folder)) == expected
    assert sum(row[2] for row in expected) > 20


def test_dedup_keys_ignore_only_ascii_case_and_surrounding_whitespace(spark):
    texts = [
        f"{BOILERPLATE_LINE}\n\t{BOILERPLATE_LINE}\r\nown\n\n{BOILERPLATE_LINE}\nend",
        BOILERPLATE_LINE.replace("All", "ALL"),
        f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
        f"{BOILERPLATE_LINE.lower()}\n {BOILERPLATE_LINE}",
        *["😀" * 19] * 3,
    ]
    docs_df = documents(spark, texts)
    assert collect_sorted_rows(keep_bitmaps(docs_df), "doc_id", "runs") == [
        (0, [0, 2, 2, 1]),
        (1, [0, 1]),
    ]
    assert run_line_dedup(docs_df) == list(enumerate(["own\n\nend", "", *texts[2:]]))


def test_duplicate_ids_count_as_one_document_and_null_ids_rank_last(spark):
    rows = [
        (1, BOILERPLATE_LINE),
        (1, BOILERPLATE_LINE),
        (1, f"x\n{BOILERPLATE_LINE}"),
        (None, BOILERPLATE_LINE),
        (None, None),
    ]
    schema = "doc_id long, text string"
    assert run_line_dedup(create_df(spark, schema, rows)) == sort_nulls_last(rows)
    with_third_doc = run_line_dedup(
        create_df(spark, schema, [*rows, (2, BOILERPLATE_LINE)])
    )
    assert with_third_doc == [
        (1, ""),
        (1, ""),
        (1, "x"),
        (2, BOILERPLATE_LINE),
        (None, ""),
        (None, None),
    ]


@pytest.mark.parametrize(
    "min_documents, first, broadcast_bytes", [(3, max, 1 << 20), (5, min, 0)]
)
def test_dedup_is_exact_for_skewed_lines(
    spark, settings, monkeypatch, min_documents, first, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    texts = [
        f"{BOILERPLATE_LINE}\nsome line with the number {rng.randrange(1500)}"
        for _ in range(4000)
    ]
    texts += ["a crowded line that just two documents hold\n" * 2000] * 2
    options = {"min_documents": min_documents, "largest_id_keeps": first is max}
    expected = reference_kept_lines(list(enumerate(texts)), min_documents, first)
    actual = run_line_dedup(documents(spark, texts), **options)
    assert [text for _, text in actual] == ["\n".join(lines) for lines in expected]


def test_plan_range_partitions_hashes_once_and_has_no_python_udfs(
    spark, corpus, monkeypatch
):
    plans, original_staged = [], tables.staged

    def spy(df, purpose):
        plans.append(get_executed_plan(df))
        return original_staged(df, purpose)

    monkeypatch.setattr(tables, "staged", spy)
    monkeypatch.setattr(line_dedup, "staged", spy)
    plans.append(get_executed_plan(queries.dedup_lines(spark, corpus.folder)))
    assert not re.search("Python|Arrow|Pandas", "".join(plans))
    assert re.findall(r" Exchange (\w+\(\w+)", plans[-2]) == [
        "hashpartitioning(doc_id",
        "rangepartitioning(high",
    ]
