"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index.

All posting lists are split into blocks at the same example ids, and each block stores its maximum
weight (Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011). These maxima
give an upper bound on cosine similarity per block, so blocks that cannot reach the top k are skipped.
"""

from collections.abc import Sequence

import numpy as np

Vector = tuple[np.ndarray, np.ndarray]

# Round similarities to this many decimals so that floating-point summation order cannot break ties.
_DECIMALS = 12


def _expand_ranges(
    offsets: np.ndarray, range_ids: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in `[offsets[n], offsets[n + 1])` for each n in `range_ids`, each with its range's weight."""
    starts = offsets[range_ids]
    sizes = offsets[range_ids + 1] - starts
    shifts = (starts + sizes - sizes.cumsum()).repeat(sizes)
    return shifts + np.arange(len(shifts)), weights.repeat(sizes)


class BlockMaxIndex:
    """Index of (term ids, positive weights) vectors. Pruning works best when similar vectors are adjacent."""

    def __init__(self, vectors: Sequence[Vector], n_terms: int, block_size: int = 64):
        terms, weights = map(np.concatenate, zip(*vectors))
        example_ids = np.arange(len(vectors)).repeat(
            [len(vector_terms) for vector_terms, _ in vectors]
        )
        order = np.argsort(terms, kind="stable")
        self._examples = example_ids[order]
        self._weights = weights[order]
        self._n_blocks = -(-len(vectors) // block_size)
        cells, starts = np.unique(
            terms[order] * self._n_blocks + self._examples // block_size,
            return_index=True,
        )
        self._cell_blocks, self._cell_maxima = (
            cells % self._n_blocks,
            np.maximum.reduceat(self._weights, starts),
        )
        self._cell_starts = np.append(starts, len(order))
        self._term_starts = np.searchsorted(
            cells, np.arange(n_terms + 1) * self._n_blocks
        )

    def nearest(self, query: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` examples by positive cosine similarity. Ties go to the lower id."""
        cells, query_weights = _expand_ranges(self._term_starts, *query)
        blocks = self._cell_blocks[cells]
        upper_bounds = np.bincount(
            blocks, query_weights * self._cell_maxima[cells], self._n_blocks
        )
        block_order = np.argsort(-upper_bounds)
        block_ranks = np.argsort(block_order)[blocks]
        top_ids = np.empty(0, np.intp)
        scores = np.empty(0)
        n_scanned = 0
        n_candidate_blocks = np.count_nonzero(upper_bounds)
        while n_scanned < n_candidate_blocks:
            scan_end = min(n_candidate_blocks, 8 * (n_scanned + 1))
            mask = (block_ranks >= n_scanned) & (block_ranks < scan_end)
            postings, factors = _expand_ranges(
                self._cell_starts, cells[mask], query_weights[mask]
            )
            candidate_ids, inverse = np.unique(
                self._examples[postings], return_inverse=True
            )
            top_ids = np.concatenate((top_ids, candidate_ids))
            scores = np.concatenate(
                (
                    scores,
                    np.bincount(inverse, factors * self._weights[postings]).round(
                        _DECIMALS
                    ),
                )
            )
            top_indices = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_indices]
            scores = scores[top_indices]
            n_scanned = scan_end
            if len(top_ids) == k:
                n_candidate_blocks = np.count_nonzero(
                    upper_bounds >= scores[-1] - 10.0**-_DECIMALS
                )
        return top_ids, scores
