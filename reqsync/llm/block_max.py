"""Exact nearest neighbour search over sparse unit vectors using a block-max inverted index.

Similar vectors are clustered into blocks, and the index stores each term's maximum weight per
block (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). A query
uses these maxima to compute an upper bound per block. It scores the block with the highest bound
first, then prunes blocks whose bound is below its current top-k threshold. Queries are batched,
so a block's long posting lists are scored with a single matrix multiplication.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from reqsync.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)

BLOCK_SIZE = 1024
QUERY_BATCH_SIZE = 512

# Posting lists that cover at least 1 / DENSE_THRESHOLD of a block are stored as dense rows.
DENSE_THRESHOLD = 16

# Quantizing weights to multiples of this makes cosine sums exact, so term order cannot affect ties.
QUANTIZATION_STEP = 2.0**-26


class SparseVectors(NamedTuple):
    """Vectors in CSR format. Vector n's `terms` and positive `weights` start at `offsets[n]`."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray) -> Self:
        lengths = np.diff(self.offsets)[indices]
        positions = concat_ranges(self.offsets[indices], lengths)
        return SparseVectors(
            self.terms[positions], self.weights[positions], lengths_to_offsets(lengths)
        )

    def only(self, terms: np.ndarray) -> Self:
        mask = np.isin(self.terms, terms)
        return SparseVectors(
            self.terms[mask], self.weights[mask], lengths_to_offsets(mask)[self.offsets]
        )

    def dots(self, indices: np.ndarray, other: Self) -> np.ndarray:
        """Return the dot product of vector `indices[n]` with vector n of `other`, for each n."""
        self_keys = (
            offsets_to_segment_ids(self.offsets).astype(np.int64) << 32 | self.terms
        )
        other_keys = (
            indices[offsets_to_segment_ids(other.offsets)].astype(np.int64) << 32
            | other.terms
        )
        order = np.argsort(self_keys)
        sorted_keys = np.append(self_keys[order], -1)
        weights = np.append(self.weights[order], 0)
        pos = np.searchsorted(sorted_keys[:-1], other_keys)
        return segment_sums(
            (sorted_keys[pos] == other_keys) * weights[pos] * other.weights,
            other.offsets,
            float,
        )

    def squared_norms(self) -> np.ndarray:
        return segment_sums(self.weights**2, self.offsets, float)

    def normalized(self) -> Self:
        unit_weights = (
            self.weights
            / np.sqrt(self.squared_norms())[offsets_to_segment_ids(self.offsets)]
        )
        return SparseVectors(
            self.terms,
            np.round(unit_weights / QUANTIZATION_STEP) * QUANTIZATION_STEP,
            self.offsets,
        )


class Neighbours(NamedTuple):
    """Search results. Query n's `vectors` and `cosines` start at `offsets[n]`, nearest first."""

    vectors: np.ndarray
    cosines: np.ndarray
    offsets: np.ndarray

    def first(self, k: int) -> Self:
        counts = np.minimum(np.diff(self.offsets), k)
        indices = concat_ranges(self.offsets[:-1], counts)
        return Neighbours(
            self.vectors[indices], self.cosines[indices], lengths_to_offsets(counts)
        )


def cluster_into_blocks(
    vectors: SparseVectors, block_size: int = BLOCK_SIZE
) -> list[np.ndarray]:
    """Cluster similar vectors into blocks and return the vector indices of each block.

    Clusters are split near their mean along their first principal component. Search is exact for
    any grouping, but grouping similar vectors gives tighter bounds.
    """
    stack, blocks = [np.arange(vectors.size)], []
    while stack:
        if len(members := stack.pop()) <= block_size:
            blocks.append(members)
            continue
        terms, weights, offsets = vectors.take(members)
        projection = np.cos(np.arange(len(members)))
        vector_ids = offsets_to_segment_ids(offsets)
        for _ in range(8):
            direction = np.bincount(
                terms, weights * (projection - projection.mean())[vector_ids]
            )
            projection = segment_sums(weights * direction[terms], offsets, float)
        min_size = max(len(members) // 16, 1)
        split_index = np.clip(
            np.count_nonzero(projection < projection.mean()),
            min_size,
            len(members) - min_size,
        )
        stack += np.split(members[np.argsort(projection, kind="stable")], [split_index])
    return blocks


class BlockMaxIndex:
    """An inverted index over normalized `vectors`, grouped into `blocks`."""

    def __init__(self, vectors: SparseVectors, blocks: list[np.ndarray]):
        self._blocks = [_Block(members, vectors.take(members)) for members in blocks]

    def nearest(self, queries: SparseVectors, k: int) -> Neighbours:
        """Return each query's top `k` vectors by positive cosine. Ties go to the lower index."""
        starts = np.arange(QUERY_BATCH_SIZE, queries.size, QUERY_BATCH_SIZE)
        batches = map(queries.take, np.split(np.arange(queries.size), starts))
        vector_ids, cosines, counts = map(
            np.concatenate, zip(*(self._best(batch, k) for batch in batches))
        )
        return Neighbours(vector_ids, cosines, lengths_to_offsets(counts))

    def _best(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, ...]:
        top_scores = np.zeros((queries.size, k))
        query_ids, vector_ids, cosines = map(
            np.concatenate, zip(*self._candidates(queries, top_scores))
        )
        indices = np.flatnonzero(cosines >= top_scores.min(axis=1)[query_ids])
        indices = indices[
            np.lexsort((vector_ids[indices], -cosines[indices], query_ids[indices]))
        ]
        counts = np.bincount(query_ids[indices], minlength=queries.size)
        indices = indices[
            concat_ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, k))
        ]
        return vector_ids[indices], cosines[indices], np.minimum(counts, k)

    def _candidates(
        self, queries: SparseVectors, top_scores: np.ndarray
    ) -> Iterator[tuple]:
        """Yield query-vector pairs that reach the running top k, updating `top_scores` in place."""
        terms, positions = np.unique(queries.terms, return_inverse=True)
        queries = queries._replace(terms=positions)
        block_slots = [block.places(terms) for block in self._blocks]
        bounds = np.stack(
            [
                block.bounds(queries, slots)
                for block, slots in zip(self._blocks, block_slots)
            ]
        )
        is_best_block = np.arange(len(bounds))[:, None] == bounds.argmax(axis=0)
        for pass_mask in (is_best_block, ~is_best_block):
            for block, slots, bound, query_mask in zip(
                self._blocks, block_slots, bounds, pass_mask
            ):
                query_ids = np.flatnonzero(
                    query_mask & (bound > 0) & (bound >= top_scores.min(axis=1))
                )
                cosines = block.score(queries.take(query_ids), slots)
                merged = np.partition(
                    np.hstack([top_scores[query_ids], cosines]), cosines.shape[1], 1
                )
                top_scores[query_ids] = merged[:, cosines.shape[1] :]
                rows, columns = np.nonzero(
                    (cosines >= top_scores[query_ids, :1]) & (cosines > 0)
                )
                yield query_ids[rows], block.members[columns], cosines[rows, columns]


class _Block:
    """A block's posting lists, with one slot per term and a sentinel slot for absent terms."""

    def __init__(self, members: np.ndarray, vectors: SparseVectors):
        self.members = members
        vector_ids = offsets_to_segment_ids(vectors.offsets)
        weights = vectors.weights
        terms, slots = np.unique(vectors.terms, return_inverse=True)
        self._terms = np.append(terms, np.iinfo(np.int64).max)
        self._maxima = np.zeros(len(self._terms))
        np.maximum.at(self._maxima, slots, weights)
        self._squared_norm = vectors.squared_norms().max(initial=0)
        doc_freqs = np.bincount(slots, minlength=len(self._terms))
        is_dense = doc_freqs * DENSE_THRESHOLD >= max(len(members), 1)
        # Non-dense terms map to row 0, which stays all zeros.
        self._rows = np.cumsum(is_dense, dtype=np.int32) * is_dense
        dense_mask = is_dense[slots]
        self._dense = np.zeros((is_dense.sum() + 1, len(members)))
        self._dense[self._rows[slots[dense_mask]], vector_ids[dense_mask]] = weights[
            dense_mask
        ]
        sparse_indices = np.flatnonzero(~dense_mask)[
            np.argsort(slots[~dense_mask], kind="stable")
        ]
        self._lists = SparseVectors(
            vector_ids[sparse_indices],
            weights[sparse_indices],
            lengths_to_offsets(doc_freqs * ~is_dense),
        )

    def places(self, terms: np.ndarray) -> np.ndarray:
        slots = np.searchsorted(self._terms, terms)
        return np.where(self._terms[slots] == terms, slots, len(self._terms) - 1)

    def bounds(self, queries: SparseVectors, slots: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's cosine similarity with any vector in the block.

        The block-max bound is loose for long queries, so it is capped by the Cauchy-Schwarz bound
        over the shared terms.
        """
        maxima = self._maxima[slots][queries.terms]
        block_max_bound = segment_sums(queries.weights * maxima, queries.offsets, float)
        shared_sq_norms = segment_sums(
            queries.weights**2 * (maxima > 0), queries.offsets, float
        )
        return np.minimum(
            block_max_bound,
            np.sqrt(shared_sq_norms * self._squared_norm) + QUANTIZATION_STEP,
        )

    def score(self, queries: SparseVectors, slots: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of every query with every vector in the block."""
        query_ids = offsets_to_segment_ids(queries.offsets)
        slots = slots[queries.terms]
        dense_queries = np.zeros((queries.size, len(self._dense)))
        dense_queries[query_ids, self._rows[slots]] = queries.weights
        cosines = dense_queries @ self._dense
        vector_ids, weights, offsets = self._lists.take(slots)
        entry_ids = offsets_to_segment_ids(offsets)
        flat_indices = query_ids[entry_ids] * len(self.members) + vector_ids
        np.add.at(cosines.ravel(), flat_indices, queries.weights[entry_ids] * weights)
        return cosines
