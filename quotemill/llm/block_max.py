"""Exact top-k inner product search on a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Term IDs and their positive weights.
SparseVector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Postings split into blocks of consecutive rows, with each term's maximum weight per block."""

    def __init__(
        self, vectors: Sequence[SparseVector], num_terms: int, block_rows: int = 512
    ):
        self._block_rows = block_rows
        self._blocks = len(vectors) // block_rows + 1
        row_ids = np.arange(len(vectors)).repeat(
            [len(row_terms) for row_terms, _ in vectors]
        )
        term_ids = np.concatenate(
            [np.empty(0, int), *(row_terms for row_terms, _ in vectors)]
        )
        weights = np.concatenate(
            [np.empty(0), *(row_weights for _, row_weights in vectors)]
        )
        term_blocks = term_ids * self._blocks + row_ids // block_rows
        order = term_blocks.argsort(kind="stable")
        self._places = (row_ids % block_rows)[order]
        self._weights = weights[order]
        self._starts = term_blocks[order].searchsorted(
            np.arange(num_terms * self._blocks + 1)
        )
        max_weights = np.zeros(num_terms * self._blocks)
        np.maximum.at(max_weights, term_blocks, weights)
        self._maxima = max_weights.reshape(num_terms, self._blocks)

    def top(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of up to ``k`` rows with the largest positive inner products.

        Ties go to the lowest row ID. Blocks are scanned in descending order of their upper bound,
        stopping once it falls below the k-th best score.
        """
        term_ids, weights = query
        row_ids, scores = np.empty(0, int), np.empty(0)
        upper_bounds = weights @ self._maxima[term_ids] * (1 + 1e-12)
        for block in np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]:
            if len(row_ids) == k and upper_bounds[block] < scores[-1]:
                break
            block_scores = self._products(term_ids * self._blocks + block, weights)
            row_offsets = np.flatnonzero(block_scores)
            row_ids = np.concatenate((row_ids, block * self._block_rows + row_offsets))
            scores = np.concatenate((scores, block_scores[row_offsets]))
            top_indices = np.lexsort((row_ids, -scores))[:k]
            row_ids = row_ids[top_indices]
            scores = scores[top_indices]
        return row_ids, scores

    def _products(self, term_blocks: np.ndarray, weights: np.ndarray) -> np.ndarray:
        starts = self._starts[term_blocks]
        counts = self._starts[term_blocks + 1] - starts
        postings = np.arange(counts.sum()) + (starts - counts.cumsum() + counts).repeat(
            counts
        )
        return np.bincount(
            self._places[postings], self._weights[postings] * weights.repeat(counts)
        )
