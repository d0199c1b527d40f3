"""Test k-NN toxicity scoring: exact neighbour search and accuracy on held-out documents."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from gridframe.llm import queries
from gridframe.llm.block_max import BlockMaxIndex
from gridframe.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import documents, is_held_out, random_text, read_sample_rows
from tests.support import (
    create_df,
    sort_nulls_last,
    get_sample_dir,
    collect_sorted_rows,
)


def build_index(matrix):
    examples, terms = np.nonzero(matrix)
    return BlockMaxIndex.build(
        terms, examples, matrix[examples, terms], matrix.shape[1]
    )


@pytest.mark.parametrize("k", [1, 15, 5000])
def test_index_search_matches_full_scan_including_ties(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (2000, 40)) * (rng.random((2000, 40)) < 0.05) / 4
    index = build_index(matrix)
    for query in matrix[:200]:
        scores = matrix @ query
        terms = np.flatnonzero(query)
        expected = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        top_ids, top_scores = index.search(terms, query[terms], k)
        assert (top_ids.tolist(), top_scores.tolist()) == (
            expected.tolist(),
            scores[expected].tolist(),
        )


def test_index_search_prunes_blocks_below_top_k_threshold():
    index = build_index(np.linspace(0.01, 1, 10_000)[:, None])
    original_score = BlockMaxIndex._score
    with patch.object(
        BlockMaxIndex, "_score", autospec=True, side_effect=original_score
    ) as spy:
        top_ids, _ = index.search(np.array([0]), np.array([1.0]), 3)
    assert top_ids.tolist() == [9999, 9998, 9997]
    assert sum(len(call.args[1]) for call in spy.call_args_list) < 10


@pytest.fixture(scope="module")
def insults(spark):
    """Return synthetic texts, their DataFrame and labels. Every fourth text has made-up insults."""
    rng = np.random.default_rng(0)
    toxic_terms = ["blorg", "snarf", "zunk", "grelb", "quib"]
    texts = [
        " ".join(
            [
                random_text(n, 20),
                *rng.choice(toxic_terms, rng.integers(1, 6) * (n % 4 == 0)),
            ]
        )
        for n in range(600)
    ]
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(n, int(n % 4 == 0)) for n in range(500)]
    )
    return texts, documents(spark, texts), labels_df


def test_evidence_matches_nearest_neighbours_by_corpus_wide_tf_idf(insults):
    texts, docs_df, labels_df = insults
    model = fit_toxicity(docs_df, labels_df, neighbours=5)
    toxic_terms = ["blorg", "snarf", "zunk", "grelb", "quib"]
    counts = np.array(
        [[text.split().count(term) for term in toxic_terms] for text in texts]
    )
    idf = 1 + np.log((len(texts) + 1) / (np.count_nonzero(counts, axis=0) + 1))
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    for row in score_toxicity(docs_df, model).collect():
        cosines = vectors @ vectors[row.doc_id]
        top_cosines = sorted(filter(None, cosines[model.doc_ids]), reverse=True)[:5]
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            top_cosines
        )
        assert [
            cosines[neighbour.doc_id] for neighbour in row.evidence
        ] == pytest.approx(top_cosines)
        assert (row.score >= 0.5) == (row.doc_id % 4 == 0)


def test_model_respects_size_limits_and_indexes_only_complete_examples(insults):
    texts, docs_df, labels_df = insults
    model = fit_toxicity(
        docs_df, labels_df, max_examples=300, max_terms=3, max_postings=25
    )
    vectors = model.vocabulary.vectors(
        pa.array([texts[doc_id] for doc_id in model.doc_ids])
    )
    assert len(model.vocabulary.hashes) == 3
    assert 22 < len(model.index.weights) == len(vectors.weights) <= 25


def test_edge_case_scores_depend_only_on_text(spark, corpus):
    actual = collect_sorted_rows(queries.score_toxicity(spark, corpus.folder))
    expected = [(doc.doc_id, is_held_out(doc.doc_id, 0)) for doc in corpus.docs]
    assert [row[:2] for row in actual] == sort_nulls_last(expected)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted, _ in actual
    )
    assert len({row[2] for row in actual if row[0] in (1000, 1001, 1002)}) == 1


def test_held_out_documents_are_classified_accurately_and_excluded_from_evidence(spark):
    scores_pdf = queries.score_toxicity(spark, get_sample_dir("sf0.1")).toPandas()
    evidence_ids = {
        int(entry.split(":")[0])
        for entry in ",".join(scores_pdf.evidence).split(",")
        if entry
    }
    assert evidence_ids and not any(is_held_out(doc_id, 0) for doc_id in evidence_ids)

    scores_pdf["toxic"] = scores_pdf.doc_id.map(
        dict(read_sample_rows("sf0.1", "labels", "doc_id", "toxic"))
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].dropna()
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.8
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.02
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.toxic.mean(), abs=0.02
    )
