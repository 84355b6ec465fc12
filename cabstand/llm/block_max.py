"""Exact top-k search over sparse vectors, with a block-max inverted index (Ding and Suel, 2011).

Vectors are partitioned into blocks, and each term's postings are stored by block with their maximum
weight. These maxima give an upper bound on the score of any vector in a block. A query scans blocks
in descending order of upper bound and terminates early once a bound is below its k-th best score.
"""

from dataclasses import dataclass

import numpy as np

from cabstand.llm.arrays import Ragged, concat_ranges, find_runs

_BLOCK_SIZE = 64
# Maximum number of upper bounds (one per query and block) held in memory at once.
_MAX_BOUNDS = 1 << 18


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors stored as ``terms`` in ascending order, with a positive weight per term."""

    terms: Ragged
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.terms)

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.terms.offsets[rows + 1] - self.terms.offsets[rows]
        value_indices = concat_ranges(self.terms.offsets[rows], lengths)
        terms = Ragged.from_lengths(self.terms.values[value_indices], lengths)
        return SparseRows(terms, self.weights[value_indices])

    def norms(self) -> np.ndarray:
        return np.sqrt(self.terms.with_values(self.weights**2).sums())

    def normalised(self) -> "SparseRows":
        return SparseRows(
            self.terms, self.weights / np.repeat(self.norms(), self.terms.lengths)
        )


class BlockMaxIndex:
    """A block-max inverted index. Placing similar vectors together tightens bounds for speed."""

    def __init__(self, vectors: SparseRows) -> None:
        self._n_blocks = len(vectors) // _BLOCK_SIZE + 1
        blocks, offsets_in_block = np.divmod(vectors.terms.owners(), _BLOCK_SIZE)
        # A segment holds the postings of one term in one block.
        segments = vectors.terms.values * self._n_blocks + blocks
        order = np.argsort(segments, kind="stable")
        self._places = offsets_in_block[order]
        self._weights = vectors.weights[order]
        self._starts, self._lengths = find_runs(segments[order])
        self._segments = segments[order][self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and dot products of the top ``k`` vectors for each query.

        Ties are broken by lowest row index. If fewer than ``k`` vectors share a term with the
        query, its results are padded with index -1 and score 0.
        """
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        nonempty_queries = np.flatnonzero(queries.terms.lengths)
        batch_size = max(1, _MAX_BOUNDS // max(self._n_blocks, _BLOCK_SIZE))
        for start in range(0, len(nonempty_queries), batch_size):
            batch = nonempty_queries[start : start + batch_size]
            rows[batch], scores[batch] = self._search_together(queries.take(batch), k)
        return rows, scores

    def _search_together(
        self, queries: SparseRows, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        upper_bounds = self._bounds(queries)
        block_order = np.argsort(-upper_bounds, axis=1)
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        active = np.arange(len(queries))
        for blocks in block_order.T:
            upper_bound = upper_bounds[active, blocks[active]]
            active = active[(upper_bound > 0) & (upper_bound >= scores[active, -1])]
            if not len(active):
                break
            block_scores = self._scores_in_blocks(queries.take(active), blocks[active])
            has_candidate = block_scores.max(axis=1) >= scores[active, -1]
            to_update = active[has_candidate]
            candidate_rows = np.hstack(
                [
                    rows[to_update],
                    blocks[to_update, None] * _BLOCK_SIZE + np.arange(_BLOCK_SIZE),
                ]
            )
            candidate_scores = np.hstack(
                [scores[to_update], block_scores[has_candidate]]
            )
            top_k = np.lexsort((candidate_rows, -candidate_scores))[:, :k]
            rows[to_update] = np.take_along_axis(candidate_rows, top_k, axis=1)
            scores[to_update] = np.take_along_axis(candidate_scores, top_k, axis=1)
        return rows, scores

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        """Compute the score upper bound for each query and block."""
        start_keys = queries.terms.values * self._n_blocks
        starts = np.searchsorted(self._segments, start_keys)
        n_segments = (
            np.searchsorted(self._segments, start_keys + self._n_blocks) - starts
        )
        segments = concat_ranges(starts, n_segments)
        blocks = self._segments[segments] % self._n_blocks
        return _sparse_dot_products(
            queries, n_segments, blocks, self._maxima[segments], self._n_blocks
        )

    def _scores_in_blocks(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute each query's dot products with all vectors in its corresponding block."""
        segment_keys = (
            queries.terms.values * self._n_blocks + blocks[queries.terms.owners()]
        )
        segments = np.searchsorted(self._segments, segment_keys) % len(self._segments)
        n_postings = np.where(
            self._segments[segments] == segment_keys, self._lengths[segments], 0
        )
        postings = concat_ranges(self._starts[segments], n_postings)
        offsets_in_block = self._places[postings]
        weights = self._weights[postings]
        return _sparse_dot_products(
            queries, n_postings, offsets_in_block, weights, _BLOCK_SIZE
        )


def _sparse_dot_products(
    queries: SparseRows,
    n_matches: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    n_columns: int,
) -> np.ndarray:
    """Multiply each query term's weight by its matching weights, then sum by query and column.

    Bounds and scores are both summed in term order, so floating-point rounding cannot make a
    score exceed its upper bound.
    """
    flat_indices = np.repeat(queries.terms.owners(), n_matches) * n_columns + columns
    products = np.repeat(queries.weights, n_matches) * weights
    return np.bincount(flat_indices, products, len(queries) * n_columns).reshape(
        -1, n_columns
    )
