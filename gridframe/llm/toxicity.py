"""Toxicity scoring with a k-nearest-neighbour (kNN) classifier.

Neighbours are retrieved from a block-max inverted index by exact cosine similarity of TF-IDF
vectors. Their votes are weighted by similarity and converted to a probability by a logistic
regression fitted on held-out examples. The neighbours are returned as evidence.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.llm.block_max import BlockMaxIndex
from gridframe.llm.columns import valid_text
from gridframe.llm.tables import stage_for_join, staged, text_hash
from gridframe.llm.texts import lists_by_row, map_texts, group_indices
from gridframe.llm.tfidf import Vocabulary, fit_vocabulary

_EVIDENCE_SCHEMA = "evidence array<struct<doc_id:long,toxic:int,cosine:double>>"
_CALIBRATION_SPLIT_MODULUS = 5
# Coefficients before calibration: intercept, toxic vote weight and non-toxic vote weight. A text
# with no neighbours gets a low score; otherwise the class with more weighted votes dominates.
_PRIOR_COEFFICIENTS = (-3.0, 8.0, -8.0)
_PRIOR_WEIGHT = 0.05
_NEWTON_STEPS = 100


class ToxicityModel(NamedTuple):
    """A fitted kNN model: indexed examples, their ids and labels, and calibration coefficients."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    curve: tuple[float, ...] = _PRIOR_COEFFICIENTS


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    max_postings: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model on `labels`, a table of `doc_id` and `toxic` (0 or 1), and the matching `docs`.

    At most `max_examples` labelled documents are sampled by id hash, and a fifth are held out for
    calibration. The rest are used to select at most `max_terms` terms and are indexed up to
    `max_postings`. These limits also bound the size of the broadcast model. Document frequencies
    are computed over all of `docs`.

    Label rows with a null are ignored. Duplicate texts are merged into one example, which is toxic
    if any of its labels is. If several texts share an id, the one with the lowest hash is used.
    Unless both classes are present, the model finds no neighbours and scores every text the same.
    """
    examples = _sample_examples(docs, labels, max_examples)
    is_holdout = F.pmod("text_hash", F.lit(_CALIBRATION_SPLIT_MODULUS)) == 0
    vocabulary = fit_vocabulary(docs, examples.filter(~is_holdout), max_terms)
    index_fields = _build_index(examples.filter(~is_holdout), vocabulary, max_postings)
    model = ToxicityModel(vocabulary, *index_fields, neighbours)

    holdout = _with_evidence(examples.filter(is_holdout).select("label", "text"), model)
    holdout_rows = sorted(holdout.select("label", *_vote_features()).collect())
    return model._replace(
        curve=_fit_logistic_regression(
            np.array(holdout_rows).reshape(-1, 1 + len(_PRIOR_COEFFICIENTS))
        )
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `evidence` (neighbour ids, labels and similarities).

    The score depends only on the text. Ties between neighbours are broken by lowest text hash.
    Null and empty texts are scored as having no neighbours, and long texts are never truncated.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input produces
    empty output.
    """
    log_odds = sum(
        coef * feature for coef, feature in zip(model.curve, _vote_features())
    )
    evidence = _with_evidence(docs.select("doc_id", valid_text()), model)
    return evidence.select(
        "doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"), "evidence"
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `text_hash`, `doc_id`, `label` and `text` for a sample, deduplicated by text."""
    label = (F.max("toxic") > 0).cast("int").alias("label")
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(label)
    # Pre-filter to about twice the sample size to keep the following top-k small.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(doc_labels.count(), 1)))
    sampled = (
        doc_labels.filter(bucket < 2 * max_examples)
        .orderBy(bucket, "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", valid_text()).join(
        stage_for_join(sampled, "sampled-labels"), "doc_id"
    )
    examples = (
        texts.groupBy("doc_id", "label")
        .agg(F.min_by("text", F.xxhash64("text")).alias("text"))
        .groupBy(text_hash())
        .agg(F.min("doc_id"), F.max("label"), F.first("text"))
    )
    return staged(examples.toDF("text_hash", "doc_id", "label", "text"), "examples")


def _build_index(
    examples: DataFrame, vocabulary: Vocabulary, max_postings: int
) -> tuple[BlockMaxIndex, np.ndarray, np.ndarray]:
    """Index the examples in `text_hash` order and return the index, document ids and labels."""
    vocabulary_bc = examples.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        rows, *entries = Vocabulary(*vocabulary_bc.value).vectors(texts)
        return [lists_by_row(values, rows, len(texts)) for values in entries]

    vectors = map_texts(examples, vectorize, "terms array<long>, weights array<double>")
    vectors = staged(vectors.filter(F.size("terms") > 0), "example-vectors")
    posting_counts = vectors.select("text_hash", F.size("terms")).toArrow()
    hashes, sizes = posting_counts.sort_by("text_hash").columns
    n_indexed = np.searchsorted(np.cumsum(sizes.to_numpy()), max_postings, side="right")
    if n_indexed < len(hashes):
        vectors = vectors.filter(F.col("text_hash") < hashes[n_indexed].as_py())

    table = vectors.toArrow().sort_by("text_hash")
    terms, weights = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "weights")
    )
    example_idx = group_indices(pc.list_value_length(table["terms"]).to_numpy())
    index = BlockMaxIndex.build(terms, example_idx, weights, len(vocabulary.hashes))
    return index, table["doc_id"].to_numpy(), table["label"].to_numpy()


def _with_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    # Broadcast plain tuples, because executors can only unpickle classes that they can import.
    model_state = (
        tuple(model.vocabulary),
        tuple(model.index),
        model.doc_ids,
        model.labels,
    )
    model_bc = docs.sparkSession.sparkContext.broadcast(model_state)
    k = model.neighbours

    def find_neighbours(texts: pa.Array) -> list[pa.Array]:
        vocabulary, index, doc_ids, labels = model_bc.value
        rows, terms, weights = Vocabulary(*vocabulary).vectors(texts)
        index = BlockMaxIndex(*index)
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        nearest = np.zeros((len(texts), k), np.int64)
        cosines = np.zeros((len(texts), k))
        for row in np.unique(rows):
            row_slice = slice(bounds[row], bounds[row + 1])
            example_idx, scores = index.search(terms[row_slice], weights[row_slice], k)
            nearest[row, : len(example_idx)], cosines[row, : len(example_idx)] = (
                example_idx,
                scores,
            )
        hits = np.nonzero(cosines)
        example_idx = nearest[hits]
        fields = {
            "doc_id": doc_ids[example_idx],
            "toxic": labels[example_idx],
            "cosine": cosines[hits],
        }
        return [
            lists_by_row(pa.record_batch(fields).to_struct_array(), hits[0], len(texts))
        ]

    return map_texts(docs, find_neighbours, _EVIDENCE_SCHEMA)


def _vote_features() -> list[Column]:
    """Return the regression features: intercept, then toxic and non-toxic weighted vote shares.

    The denominator is smoothed by 1, so that a few distant neighbours have little effect.
    """

    def sum_similarity(*labels: int) -> Column:
        neighbours = F.filter(
            "evidence", lambda neighbour: neighbour["toxic"].isin(*labels)
        )
        return F.aggregate(
            neighbours["cosine"], F.lit(0.0), lambda total, cosine: total + cosine
        )

    return [
        F.lit(1.0),
        *(sum_similarity(label) / (sum_similarity(0, 1) + 1) for label in (1, 0)),
    ]


def _fit_logistic_regression(samples: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression of column 0 on the rest, L2-regularized towards the prior."""
    labels, features = samples[:, 0], samples[:, 1:]
    coefs = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(_NEWTON_STEPS):
        predicted = 1 / (1 + np.exp(-features @ coefs))
        gradient = features.T @ (predicted - labels) + _PRIOR_WEIGHT * (
            coefs - _PRIOR_COEFFICIENTS
        )
        hessian = (features.T * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + _PRIOR_WEIGHT * np.eye(len(coefs)), gradient)
        coefs -= step / max(1, np.abs(step).max())
    return tuple(coefs.tolist())
