"""Exact top-k search over sparse vectors with positive weights, using a block-max inverted index.

Vectors are assigned sequential ids and grouped into blocks. Each posting list is split into
segments at the block boundaries, and each segment stores its maximum weight. The weighted sum of
these maxima over the query terms is an upper bound on every score in a block. Blocks are scored in
descending order of upper bound, until no remaining bound reaches the k-th best score
(Ding and Suel, SIGIR 2011; Mallia, Suel and Tonellotto, SIGIR 2024).
"""

import numpy as np

from firmlake.llm.arrays import Ragged, spans

BLOCK_VECTORS = 16


class BlockMaxIndex:
    """An inverted index with one vector per row of ``terms`` and ``weights`` in the same layout."""

    def __init__(self, terms: Ragged, weights: np.ndarray, vocab_size: int):
        order = np.argsort(terms.values, kind="stable")
        term_ids = terms.values[order]
        block_ids, self._place = np.divmod(
            terms.owners[order].astype(np.int32), BLOCK_VECTORS
        )
        self._weight = weights[order]
        starts = np.flatnonzero(
            np.diff(term_ids, prepend=-1) | np.diff(block_ids, prepend=-1)
        )
        self._piece_offsets = np.append(starts, len(order))
        self._piece_block = block_ids[starts]
        self._piece_max = np.maximum.reduceat(self._weight, starts)
        self._term_offsets = np.searchsorted(
            term_ids[starts], np.arange(vocab_size + 1)
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of the top ``k`` vectors that share a term with the query.

        Ties are broken by lowest id.
        """
        counts = self._term_offsets[terms + 1] - self._term_offsets[terms]
        segments = spans(self._term_offsets[terms], counts)
        query_weights = np.repeat(weights, counts)
        block_ids = self._piece_block[segments]
        upper_bounds = np.bincount(block_ids, query_weights * self._piece_max[segments])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        ids = np.empty(0, np.intp)
        scores = np.empty(0)
        batch_size = k
        while len(pending):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending[:batch_size]] = True
            in_batch = block_mask[block_ids]
            new_ids, new_scores = self._score(
                segments[in_batch], query_weights[in_batch], block_mask
            )
            ids = np.append(ids, new_ids)
            scores = np.append(scores, new_scores)
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids, scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray, block_mask: np.ndarray
    ) -> tuple:
        """Return the ids and exact scores of the vectors in the selected blocks' segments."""
        counts = self._piece_offsets[segments + 1] - self._piece_offsets[segments]
        postings = spans(self._piece_offsets[segments], counts)
        posting_blocks = np.repeat(
            (np.cumsum(block_mask) - 1)[self._piece_block[segments]], counts
        )
        products = np.repeat(query_weights, counts) * self._weight[postings]
        scores = np.bincount(
            posting_blocks * BLOCK_VECTORS + self._place[postings], products
        )
        hits = np.flatnonzero(scores)
        hit_blocks, hit_offsets = np.divmod(hits, BLOCK_VECTORS)
        return (
            np.flatnonzero(block_mask)[hit_blocks] * BLOCK_VECTORS + hit_offsets,
            scores[hits],
        )
