"""Batched Viterbi segmentation of words into subword pieces.

Words of equal length are processed together, one character per step. The hashes of all substrings
ending at that position are looked up in the sorted piece hashes, and a vectorised argmax stores the
best final piece as the backpointer.

For a unigram model this gives the most likely segmentation. Byte-pair encoding (BPE) scores are not
probabilities, so maximising their sum does not reproduce the merges. However, a piece sequence is
the BPE output if and only if every adjacent pair, encoded on its own, yields that same pair
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). All other transitions therefore
score negative infinity, and the remaining path is the tokenization the model was trained with.
"""

from itertools import pairwise

import numpy as np

from reqsync.llm.piece_model import NORMAL, PieceModel

# Odd multiplier for polynomial hashes modulo 2**64: 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15
CHARACTER_BATCH_SIZE = 1 << 17
PAIR_CACHE_BITS = 21


class PieceTable:
    """Hash lookup of normal pieces, with sentinel ids for no match and for an unknown character."""

    def __init__(self, model: PieceModel):
        self.missing = len(model.pieces)
        self.bare = len(model.pieces) + 1
        ids = np.array(list(model.ids_of(NORMAL).values()))
        self.hashes = np.array([_hash(piece) for piece in model.pieces], np.uint64)
        self.lengths = np.array([*map(len, model.pieces), 0, 1])
        self.longest = int(self.lengths[ids].max())
        # By convention, an unknown character scores 10 less than the lowest-scoring piece.
        self.scores = np.array(
            [*model.scores, -np.inf, np.take(model.scores, ids).min() - 10]
        )
        self._ids = ids[np.argsort(self.hashes[ids])]
        self._keys = self.hashes[self._ids]

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._keys[:-1], hashes)
        return np.where(
            self._keys[positions] == hashes, self._ids[positions], self.missing
        )


class MergeRule:
    """Checks which pieces of a BPE model can be adjacent.

    Stores the merge sequence of each piece: the score of every merge and the first and last symbols
    before it. Two pieces can be adjacent unless the symbols at their boundary would merge first.
    """

    def __init__(self, model: PieceModel, table: PieceTable):
        self._table = table
        powers = [pow(HASH_BASE, n, 1 << 64) for n in range(table.longest + 1)]
        self._powers = np.array(powers, np.uint64)
        shape = (len(table.scores), table.longest)
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        self.unreachable = []
        ids = model.ids_of(NORMAL)
        scores = {piece: model.scores[piece_id] for piece, piece_id in ids.items()}
        for piece, piece_id in ids.items():
            if not (
                ids.keys() >= set(piece)
                and self._record_merges(piece_id, list(piece), ids, scores)
            ):
                self.unreachable.append(piece_id)

    def _record_merges(
        self, piece_id: int, symbols: list[str], ids: dict, scores: dict
    ) -> bool:
        """Record a piece's merge sequence and return whether its characters merge into it."""
        for step in range(len(symbols)):
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            pair_scores = [
                scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
            ]
            if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                break
            self._next_score[piece_id, step] = best_score
            position = pair_scores.index(best_score)
            symbols[position] += symbols.pop(position + 1)
        return len(symbols) == 1

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges, best and leftmost first; reject cross-boundary merges."""
        table = self._table
        allowed = np.ones(len(left), bool)
        left_step, right_step = np.zeros((2, len(left)), np.intp)
        pending = np.flatnonzero((left != table.bare) & (right != table.bare))
        while len(pending):
            left_state = left[pending], left_step[pending]
            right_state = right[pending], right_step[pending]
            tail = self._last[left_state]
            head = self._first[right_state]
            boundary_hash = (
                table.hashes[tail] * self._powers[table.lengths[head]]
                + table.hashes[head]
            )
            boundary_score = table.scores[table.probe(boundary_hash)]
            left_score = self._next_score[left_state]
            right_score = self._next_score[right_state]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[pending[crosses_boundary]] = False
            left_step[pending] += left_score >= right_score
            right_step[pending] += left_score < right_score
            pending = pending[
                ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return allowed


class Segmenter:
    def __init__(self, model: PieceModel):
        self.table = PieceTable(model)
        self._rule = MergeRule(model, self.table) if model.merging else None
        if self._rule:
            self.table.scores[self._rule.unreachable] = -np.inf
        self._verdicts = np.full(1 << PAIR_CACHE_BITS, -1)

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each character, or `table.missing` if none does."""
        pieces = np.empty(len(code_points), np.int32)
        lengths = np.diff(offsets)
        for length in np.unique(lengths[lengths > 0]):
            starts = offsets[:-1][lengths == length]
            batch_size = max(CHARACTER_BATCH_SIZE // length, 1)
            for batch_start in range(0, len(starts), batch_size):
                indices = (
                    np.arange(length)[:, None]
                    + starts[batch_start : batch_start + batch_size]
                )
                pieces[indices] = self._trace_back(
                    self._backpointers(code_points[indices])
                )
        return pieces

    def _backpointers(self, code_points: np.ndarray) -> np.ndarray:
        """Return the last piece of the best path to each position (row) of each word (column)."""
        table, (length, n_words) = self.table, code_points.shape
        word_ids = np.arange(n_words)
        symbols = code_points.astype(np.uint64) + np.uint64(1)
        best_scores = np.zeros((length + 1, n_words))
        backpointers = np.full((length + 1, n_words), table.bare)
        # Row n holds the hash of the last n characters.
        hashes = np.zeros((min(length, table.longest) + 1, n_words), np.uint64)
        for end in range(1, length + 1):
            max_len = min(end, table.longest)
            hashes[1 : max_len + 1] = (
                hashes[:max_len] * np.uint64(HASH_BASE) + symbols[end - 1]
            )
            pieces = table.probe(hashes[1 : max_len + 1])
            pieces[0, pieces[0] == table.missing] = table.bare
            path_scores = best_scores[end - max_len : end][::-1] + table.scores[pieces]
            if self._rule:
                reachable = path_scores > -np.inf
                prev_pieces = backpointers[end - max_len : end][::-1]
                allowed = self._may_follow(prev_pieces[reachable], pieces[reachable])
                path_scores[reachable] += np.where(allowed, 0, -np.inf)
            best = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best, word_ids],
                pieces[best, word_ids],
            )
        return backpointers

    def _trace_back(self, backpointers: np.ndarray) -> np.ndarray:
        path = np.full(backpointers.shape, self.table.missing)
        word_ids = np.arange(backpointers.shape[1])
        ends = np.full(backpointers.shape[1], len(backpointers) - 1)
        while len(word_ids):
            pieces = path[ends, word_ids] = backpointers[ends, word_ids]
            ends = ends - self.table.lengths[pieces]
            word_ids = word_ids[ends > 0]
            ends = ends[ends > 0]
        return path[1:]

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Apply the merge rule with caching. Each slot packs a pair key and a one-bit result."""
        pair_keys = left * len(self.table.scores) + right
        slots = pair_keys.view(np.uint64) * np.uint64(HASH_BASE) >> np.uint64(
            64 - PAIR_CACHE_BITS
        )
        entries = self._verdicts[slots]
        if (misses := entries >> 1 != pair_keys).any():
            entries[misses] = pair_keys[misses] << 1 | self._rule.allows(
                left[misses], right[misses]
            )
            self._verdicts[slots[misses]] = entries[misses]
        return entries & 1


def _hash(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value * HASH_BASE + ord(character) + 1) % (1 << 64)
    return value
