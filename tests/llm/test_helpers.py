"""Tests for the text, array and table helpers shared by the operators."""

import itertools
import operator

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridframe.llm import tables
from gridframe.llm.columns import run_boundaries, prefix_scan
from gridframe.llm.texts import TextBatch, chunk_slices
from tests.llm.corpus import split_on_whitespace, get_executed_plan
from tests.support import create_df, collect_sorted_rows

TEXT_LISTS = st.lists(st.none() | st.text("ab\0é😀 \n\t", max_size=60), min_size=2)


@given(TEXT_LISTS)
@settings(deadline=None, database=None)
def test_words_match_whitespace_split_and_hash_consistently(texts):
    batch = TextBatch(pa.array(texts, pa.string())[1:])
    words = batch.words()
    expected = [split_on_whitespace(text) for text in texts[1:]]
    actual = batch.strings(words.starts, words.ends).to_pylist()
    assert words.counts().tolist() == [len(doc_words) for doc_words in expected]
    assert actual == [word for doc_words in expected for word in doc_words]
    hashes = batch.hashes(words.starts, words.ends).tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


def test_hash_depends_on_every_byte_of_long_word():
    words = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    batch = TextBatch(pa.array(words))
    assert len(set(batch.hashes(*batch.words()[:2]))) == 100


@given(TEXT_LISTS)
@settings(deadline=None, database=None)
def test_chunk_slices_cover_each_text_exactly_once(texts):
    slices = chunk_slices(pa.array(texts, pa.string()), chunk_bytes=50)
    assert [text for chunk in slices for text in texts[chunk]] == texts


def test_prefix_scan_and_run_boundaries(spark):
    arrays = [[], [5], [2, 3, 7], list(range(8)), list(range(0, 66, 2))]
    df = create_df(spark, "n int, v array<int>", enumerate(arrays))
    actual = collect_sorted_rows(
        df.select(
            "n", prefix_scan(F.col("v"), operator.add), run_boundaries(F.col("v"))
        )
    )
    assert [row[1] for row in actual] == [list(itertools.accumulate(v)) for v in arrays]
    assert [row[2] for row in actual] == [
        [],
        [5, 6],
        [2, 4, 7, 8],
        [0, 8],
        list(range(66)),
    ]


def test_stage_for_join_broadcasts_only_within_size_limit(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 1000)
    for n_rows, is_broadcast in ((10, True), (100, False)):
        joined_df = spark.range(1000).join(
            tables.stage_for_join(spark.range(n_rows), "side"), "id"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast


def test_detects_only_skewed_keys(spark):
    keys_df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert collect_sorted_rows(tables.crowded_keys(keys_df, "key", 1000), "key") == [
        (-1,)
    ]
