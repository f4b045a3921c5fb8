"""Exact top-k retrieval that groups documents by the query terms they contain.

Each term has a bitmap of its documents. Transposing the bitmaps of a query's terms gives each
document a presence mask, and summing the terms' maximum scores gives each distinct mask an upper
bound. Masks are scored in descending order of upper bound until none can enter the current top k.
"""

import numpy as np

from reqsync.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums


class TopKScores:
    """Tracks the top `k` positive scores in descending order, breaking ties by ascending key.

    Each column of `names` is a document key made of two integers.
    """

    def __init__(self, k: int):
        self.k = k
        self.scores = np.zeros(0, np.int64)
        self.names = np.zeros((2, 0), np.int64)

    @property
    def floor(self) -> int:
        """The minimum score that can still enter the top k."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def offer(self, scores: np.ndarray, names: np.ndarray) -> None:
        is_candidate = scores >= self.floor
        scores = np.append(self.scores, scores[is_candidate])
        names = np.hstack([self.names, names[:, is_candidate]])
        top_indices = np.lexsort((*names[::-1], -scores))[: self.k]
        self.scores, self.names = scores[top_indices], names[:, top_indices]


class Segment:
    """An inverted index of documents keyed by `names`, with postings `(docs[n], terms[n], impacts[n])`."""

    def __init__(
        self,
        names: np.ndarray,
        docs: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        n_terms: int,
    ):
        self._names = names
        self._width = -(-names.shape[1] // 8) * 8
        bit_indices = terms.astype(np.int64) * self._width + docs
        order = np.argsort(bit_indices)
        self._cells = bit_indices[order]
        self._impacts = impacts[order]
        self._bitmaps = np.zeros((n_terms, self._width // 8), np.uint8)
        np.add.at(
            self._bitmaps.ravel(),
            bit_indices >> 3,
            (128 >> (bit_indices & 7)).astype(np.uint8),
        )
        self._greatest = np.zeros(n_terms, np.int64)
        np.maximum.at(self._greatest, terms, impacts)

    def search(self, terms: np.ndarray, weights: np.ndarray, top_k: TopKScores) -> None:
        """Update `top_k` with every candidate document, scored as the sum of weight times impact."""
        max_scores = weights * self._greatest[terms]
        bitmaps = self._bitmaps[terms]
        # Skip documents with only non-essential terms, as they cannot reach the score threshold.
        term_order = np.argsort(max_scores)
        essential_terms = term_order[np.cumsum(max_scores[term_order]) >= top_k.floor]
        docs = np.flatnonzero(
            np.unpackbits(np.bitwise_or.reduce(bitmaps[essential_terms]))
        )
        if not len(docs):
            return
        masks = np.unpackbits(bitmaps, axis=1).T[docs]
        doc_order, starts, sizes = _group_equal(masks)
        upper_bounds = np.einsum("mt,t->m", masks[doc_order[starts]], max_scores)
        pending = np.argsort(-upper_bounds)
        batch_size = top_k.k
        while len(pending := pending[upper_bounds[pending] >= top_k.floor]):
            batch = doc_order[
                concat_ranges(starts[pending[:batch_size]], sizes[pending[:batch_size]])
            ]
            scores = self._score(docs[batch], masks[batch], terms, weights)
            top_k.offer(scores, self._names[:, docs[batch]])
            pending = pending[batch_size:]
            batch_size = 2 * batch_size

    def _score(
        self,
        docs: np.ndarray,
        masks: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        doc_indices, term_indices = np.nonzero(masks)
        postings = np.searchsorted(
            self._cells, terms[term_indices] * self._width + docs[doc_indices]
        )
        offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(docs)))
        return segment_sums(weights[term_indices] * self._impacts[postings], offsets)


def _group_equal(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices that group identical masks together, plus each group's start and size."""
    packed = np.packbits(masks, axis=1)
    order = np.lexsort(packed.T)
    is_new_group = (packed[order[1:]] != packed[order[:-1]]).any(axis=1)
    starts = np.flatnonzero(np.append(True, is_new_group))
    return order, starts, np.diff(starts, append=len(order))
