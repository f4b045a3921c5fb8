"""Detect benchmark contamination in documents using approximate string matching.

An item allowed k edits is split into k + 1 seeds, so every match contains at least one seed
unchanged. A single Aho-Corasick pass over a text finds the seeds of all items, and the window around
each hit is verified with Myers' bit-parallel edit distance ("A Fast Bit-Vector Algorithm for
Approximate String Matching", 1999). No match within the edit budget is missed.

Templated items share seeds, so one common phrase can produce thousands of candidates. A q-gram
filter prunes them without false negatives: each edit changes at most three trigrams, so an item is
verified only if at most 3k of its trigrams are missing from the window (Ukkonen, "Approximate
String-Matching with q-grams and Maximal Matches", 1992).

Items and texts are normalized by lowercasing and collapsing each run of non-alphanumeric
characters to a single space.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsync.llm.arrays import (
    flatten_code_points,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from reqsync.llm.blocks import Item, iter_item_blocks
from reqsync.llm.columns import spare_name, text_digest, text_or_empty
from reqsync.llm.tasks import chunk_slices, with_arrow_columns
from reqsync.operators.joins import lookup_join
from reqsync.sinks.tables import append_rows, read_appended
from reqsync.workspace import materialize, new_scratch_path

LEAKS_SCHEMA = "array<struct<item_id: long, distance: int, length: int>>"
SPACE = ord(" ")

# A block's automaton takes about 50 times as much memory as the block itself.
BLOCK_CHARACTERS = 4 << 20

# Hits within a segment of this many characters go through the trigram filter as one batch.
SEGMENT_LENGTH = 256


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.06,
    whole_words_below: int = 20,
    block_characters: int = BLOCK_CHARACTERS,
    text: str = "text",
) -> DataFrame:
    """Find `benchmark` items (`item_id`, `text`) in each text and add `leaks` and `contaminated`.

    An item matches if its edit distance to any substring of the text is at most `error_rate` times
    the item's length. Items shorter than `whole_words_below` characters are matched together with
    their word boundaries. `leaks` lists `item_id`, the minimum `distance` and the item's `length`,
    sorted by ID. Very short items can match clean text by chance.

    Items that are null or have no alphanumeric characters never match, and duplicate items count
    once. Null or empty texts are clean, as are all texts if the benchmark is empty. Duplicate
    documents get identical results. Empty input gives empty output. Added columns overwrite those
    of the same name.

    Items are broadcast in blocks of about `block_characters`, with one pass over the documents per
    block. A single block requires no shuffle. For additional blocks, only the hits are persisted
    and then joined back to the documents at the end.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be from 0 to under 1")
    spark = docs.sparkSession
    digest_col = spare_name("digest")
    stored_leaks_col = spare_name("earlier")

    def search_block(df: DataFrame, items: Sequence[Item]) -> DataFrame:
        matcher_spec = (_Matcher, items, error_rate, whole_words_below)
        return with_arrow_columns(
            df, text_or_empty(text), f"leaks {LEAKS_SCHEMA}", *matcher_spec
        )

    blocks = iter_item_blocks(benchmark, block_characters)
    hits_path = new_scratch_path(spark, "hits")
    hits = None
    result = search_block(docs, next(blocks, []))
    for items in blocks:
        leak = F.explode("leaks").alias("leak")
        hits = search_block(docs.select(text), items).select(
            text_digest(text).alias(digest_col), leak
        )
        append_rows(hits.distinct(), hits_path)
    if hits is not None:
        grouped_hits = read_appended(spark, hits_path, hits.schema).groupBy(digest_col)
        leaks_by_digest = materialize(
            grouped_hits.agg(F.collect_set("leak").alias(stored_leaks_col))
        )
        merged_leaks = F.coalesce(F.array_union("leaks", stored_leaks_col), "leaks")
        joined = lookup_join(
            result.withColumn(digest_col, text_digest(text)),
            leaks_by_digest,
            digest_col,
        )
        result = joined.withColumn("leaks", merged_leaks).drop(
            digest_col, stored_leaks_col
        )
    return result.withColumns(
        {"leaks": F.sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )


def least_distance(pattern: str, texts: Iterable[str]) -> int:
    """Return the minimum edit distance between `pattern` and any substring of any of `texts`.

    Each column of the distance matrix is stored as two bit vectors marking its positive and
    negative vertical deltas, so a text character costs a few operations for any pattern length.
    """
    char_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) >> 1
    min_distance = len(pattern)
    for text in texts:
        vert_pos = all_rows_mask
        vert_neg = 0
        distance = len(pattern)
        for match_mask in map(char_masks.__getitem__, text):
            diag_zero = (
                (((match_mask & vert_pos) + vert_pos) ^ vert_pos)
                | match_mask
                | vert_neg
            )
            horiz_pos = vert_neg | (all_rows_mask ^ (diag_zero | vert_pos))
            horiz_neg = vert_pos & diag_zero
            if horiz_pos & last_row_mask:
                distance += 1
            elif horiz_neg & last_row_mask:
                distance -= 1
                min_distance = min(min_distance, distance)
            horiz_pos <<= 1
            vert_pos = ((horiz_neg << 1) | ~(diag_zero | horiz_pos)) & all_rows_mask
            vert_neg = horiz_pos & diag_zero & all_rows_mask
    return min_distance


def _trigrams(text: str) -> np.ndarray:
    """Hash each character trigram to 16 bits. Collisions only cause extra verification."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    multiplier = np.uint32(0x9E3779B1)
    hashes = (
        (code_points[:-2] * multiplier + code_points[1:-1]) * multiplier
        + code_points[2:]
    ) * multiplier
    return (hashes >> 16).astype(np.uint16)


def _merge_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, stop in sorted(windows):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


class _SearchPattern(NamedTuple):
    item_id: int | None
    pattern: str
    budget: int
    length: int


class _Matcher:
    def __init__(
        self, items: Sequence[Item], error_rate: float, whole_words_below: int
    ):
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        self._folded = np.where(
            np.strings.isalnum(code_points.view("<U1")), code_points, SPACE
        )
        texts = self._normalize(pa.array([text for _, text in items], pa.string()))
        self._items, seed_index = [], defaultdict(list)
        for (item_id, _), text in zip(items, texts):
            if not text:
                continue
            pattern = f" {text} " if len(text) < whole_words_below else text
            max_edits = int(error_rate * len(text))
            seed_bounds = (
                len(pattern) * i // (max_edits + 1) for i in range(max_edits + 2)
            )
            for start, stop in pairwise(seed_bounds):
                posting = (
                    len(self._items),
                    stop + max_edits,
                    len(pattern) - stop + max_edits,
                )
                seed_index[pattern[start:stop]].append(posting)
            self._items.append(_SearchPattern(item_id, pattern, max_edits, len(text)))
        # Map each seed to its exact-match items and to the window extents of its fuzzy-match items.
        self._pieces = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            exact_indices = tuple(
                index for index, *_ in postings if not self._items[index].budget
            )
            fuzzy_postings = np.array(
                [p for p in postings if self._items[p[0]].budget], np.int32
            )
            self._pieces.add_word(seed, (exact_indices, fuzzy_postings))
        self._pieces.make_automaton()
        trigrams = [_trigrams(item.pattern) for item in self._items]
        self._trigrams = np.concatenate([_trigrams(""), *trigrams])
        self._offsets = lengths_to_offsets(np.array(list(map(len, trigrams)), np.int64))
        self._spoilable = 3 * np.array([item.budget for item in self._items])

    def __call__(self, texts: pa.Array) -> list[list]:
        padded = (f" {text} " for text in self._normalize(texts))
        return [[self._leaks(text) if self._items else [] for text in padded]]

    def _leaks(self, text: str) -> list[tuple[int, int, int]]:
        distances, windows = {}, defaultdict(list)
        for _, hits in groupby(
            self._pieces.iter(text), lambda hit: hit[0] // SEGMENT_LENGTH
        ):
            candidates = []
            for hit_end, (exact_indices, fuzzy_postings) in hits:
                distances.update(dict.fromkeys(exact_indices, 0))
                if len(fuzzy_postings):
                    candidates.append(
                        fuzzy_postings * (1, -1, 1) + (0, hit_end + 1, hit_end + 1)
                    )
            for index, *window in (
                self._worth_verifying(text, candidates) if candidates else ()
            ):
                windows[index].append(window)
        for index, item_windows in windows.items():
            substrings = (
                text[start:stop] for start, stop in _merge_windows(item_windows)
            )
            distances[index] = least_distance(self._items[index].pattern, substrings)
        scored_items = (
            (self._items[index], distance) for index, distance in distances.items()
        )
        return list(
            {
                (item.item_id, d, item.length)
                for item, d in scored_items
                if d <= item.budget
            }
        )

    def _worth_verifying(
        self, text: str, candidates: list[np.ndarray]
    ) -> list[list[int]]:
        """Return one merged [item index, start, stop] row per item passing the trigram filter."""
        item_indices, starts, stops = np.maximum(np.concatenate(candidates), 0).T
        is_absent = np.ones(1 << 16, bool)
        is_absent[_trigrams(text[starts.min() : stops.max()])] = False
        item_indices, inverse = np.unique(item_indices, return_inverse=True)
        lengths = self._offsets[item_indices + 1] - self._offsets[item_indices]
        trigrams = self._trigrams[concat_ranges(self._offsets[item_indices], lengths)]
        passes_filter = (
            segment_sums(is_absent[trigrams], lengths_to_offsets(lengths))
            <= self._spoilable[item_indices]
        )
        min_starts = np.full(len(item_indices), len(text))
        max_stops = np.zeros(len(item_indices), int)
        np.minimum.at(min_starts, inverse, starts)
        np.maximum.at(max_stops, inverse, stops)
        return np.column_stack([item_indices, min_starts, max_stops])[
            passes_filter
        ].tolist()

    def _normalize(self, texts: pa.Array) -> Iterator[str]:
        for chunk in chunk_slices(texts):
            code_points, offsets = flatten_code_points(pc.utf8_lower(texts[chunk]))
            code_points = self._folded[code_points]
            keep_mask = code_points != SPACE
            keep_mask[1:] |= code_points[:-1] != SPACE
            joined = str(code_points[keep_mask], "utf-32-le")
            for start, stop in pairwise(
                lengths_to_offsets(segment_sums(keep_mask, offsets)).tolist()
            ):
                yield joined[start:stop].strip(" ")
