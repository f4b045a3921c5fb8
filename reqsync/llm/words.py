"""Word splitting and caching, so per-word work runs once per distinct word, not per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reqsync.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_code_points,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

MAX_CACHE_BYTES = 64 << 20

# UTF-8 byte translation table: lowercases ASCII letters and maps non-alphanumeric ASCII to 0.
_WORD_BYTES = bytes(n if n > 127 or chr(n).isalnum() else 0 for n in range(256)).lower()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words (possibly empty) and per-text offsets."""
    return flatten_lists(pc.ascii_split_whitespace(texts))


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and return the runs of a-z, 0-9 and non-ASCII bytes, with per-text offsets."""
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
    in_word = normalized != 0
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = to_binary_array(normalized[in_word], lengths_to_offsets(ends + 1 - starts))
    return words, np.searchsorted(starts, offsets)


def normalize_and_pad_letters(words: pa.Array) -> pa.Array:
    """Lowercase each word, pad it with spaces and collapse each run of non-letters to one space."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(words.cast(pa.string())), "", " "
    )
    return pc.replace_substring_regex(padded, r"[^\pL\pM]{2,}|[^\pL\pM ]", " ")


class CharacterBuffer:
    """Flattened code points of a batch of words, for extracting n-grams of any length."""

    def __init__(self, words: pa.Array):
        self.codes, offsets = flatten_code_points(words)
        self.owners = offsets_to_segment_ids(offsets)

    def ngram_starts(self, n: int) -> np.ndarray:
        """Return the start positions of the n-grams that lie within a single word."""
        end_word_ids = self.owners[n - 1 :]
        return np.flatnonzero(self.owners[: len(end_word_ids)] == end_word_ids)


class WordCache:
    """Size-bounded cache of `compute` results per word, backed by Arrow arrays.

    When full, it evicts the most recently added words, which tend to be rarer. Eviction costs time
    but never changes a result. `compute` should not be a bound method of the cache's owner: the
    reference cycle would keep both in memory after the job ends.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values of the distinct `words` and each word's index into those values."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.string())
        cache_to_distinct = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        hits = np.flatnonzero(cache_to_distinct >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[cache_to_distinct[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        values = self._values.take(cache_indices)
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            new_size = len(self._words) * 3 // 4
            self._words, self._values = self._words[:new_size], self._values[:new_size]
        return values, encoded.indices.to_numpy()

    def joined_lists(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Look up list values for `words` and concatenate them within each `offsets` segment."""
        values, positions = self.look_up(words)
        elements, word_offsets = flatten_lists(values.take(positions))
        return to_list_array(elements, word_offsets[offsets])
