"""Exact top-k dot-product search using a block-max inverted index (Ding and Suel 2011).

Examples are numbered and partitioned into blocks. A term's postings within a block form a segment.
Storing each segment's maximum weight lets a query upper-bound a block's scores without scanning
it. Blocks are scored in descending order of bound until none can reach the k-th best score.
"""

from typing import NamedTuple

import numpy as np

from gridframe.llm.texts import concat_ranges

_BLOCK = 32
_FIRST_BATCH_BLOCKS = 8


class BlockMaxIndex(NamedTuple):
    """Postings sorted by term and example, split into segments that are grouped by term."""

    term_bounds: np.ndarray
    segment_bounds: np.ndarray
    segment_blocks: np.ndarray
    segment_maxima: np.ndarray
    examples: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls, terms: np.ndarray, examples: np.ndarray, weights: np.ndarray, n_terms: int
    ) -> "BlockMaxIndex":
        """Build an index from postings in any order. Weights must be positive."""
        order = np.lexsort((examples, terms))
        terms = terms[order]
        examples = examples[order]
        weights = weights[order]
        blocks = examples // _BLOCK
        segment_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        return cls(
            np.searchsorted(terms[segment_starts], np.arange(n_terms + 1)),
            np.append(segment_starts, len(terms)),
            blocks[segment_starts],
            np.maximum.reduceat(weights, segment_starts),
            examples,
            weights,
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` examples matching any term, with scores. Lower ids win ties."""
        segments, query_weights = _expand_groups(self.term_bounds, terms, weights)
        blocks = self.segment_blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self.segment_maxima[segments]
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _FIRST_BATCH_BLOCKS
        while len(pending):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending[:batch_size]] = True
            in_batch = block_mask[blocks]
            batch_ids, batch_scores = self._score(
                segments[in_batch], query_weights[in_batch]
            )
            ids = np.concatenate([ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top = np.lexsort((ids, -scores))[:k]
            ids = ids[top]
            scores = scores[top]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids, scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings, query_weights = _expand_groups(
            self.segment_bounds, segments, query_weights
        )
        examples, inverse = np.unique(self.examples[postings], return_inverse=True)
        return examples, np.bincount(inverse, query_weights * self.weights[postings])


def _expand_groups(
    offsets: np.ndarray, groups: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the member indices of `groups`, with each group's value repeated per member."""
    counts = offsets[groups + 1] - offsets[groups]
    return concat_ranges(offsets[groups], counts), np.repeat(values, counts)
