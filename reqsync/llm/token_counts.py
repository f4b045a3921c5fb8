"""Count byte-pair encoding (BPE) tokens using a heap and a linked list, without producing ids."""

import json
import re
from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reqsync.llm.arrays import segment_sums
from reqsync.llm.columns import text_or_empty
from reqsync.llm.tasks import with_arrow_columns
from reqsync.llm.vocabularies import read_vocabulary, splits_on_whitespace
from reqsync.llm.words import WordCache, split_words

PIECE_CACHE_SIZE = 1 << 18

# Tokenizer settings that require more than plain BPE merging.
UNSUPPORTED_MODEL_SETTINGS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_SETTINGS = ("single_word", "lstrip", "rstrip")


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add `n_tokens`, the token count of the full text under the given BPE tokenizer.

    No BOS or EOS token is added, and a special token appearing in the text counts as one token.
    Null or empty text has a count of 0. Rows of any length are counted without a shuffle, so empty
    input stays empty and duplicate rows get equal counts. Among pairs of equal rank, the leftmost
    is merged first. An existing `n_tokens` column is replaced.
    """
    tokenizer_json = read_vocabulary(docs.sparkSession, tokenizer_path)
    if unsupported := _unsupported_settings(json.loads(tokenizer_json)):
        raise ValueError(
            f"{tokenizer_path} is not plain byte-pair merging: {unsupported}"
        )
    return with_arrow_columns(
        docs, text_or_empty(text), "n_tokens long", _TokenCounter, tokenizer_json
    )


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair (leftmost on ties)."""
    get_rank, num_symbols = ranks.get, len(symbols)
    pair_ranks = map(get_rank, pairwise(symbols))
    heap = [(rank, index) for index, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    # A single sentinel node terminates both ends of the list, at indices `num_symbols` and -1.
    nodes = [*symbols, None]
    prev_index = list(range(-1, num_symbols))
    next_index = list(range(1, num_symbols + 1))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        num_merges += 1
        if (rank := get_rank((nodes[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := get_rank((merged, nodes[successor]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


def _unsupported_settings(config: dict) -> list[str]:
    model = config["model"]
    unsupported = [] if "merges" in model else ["no merges"]
    unsupported += [
        setting for setting in UNSUPPORTED_MODEL_SETTINGS if model.get(setting)
    ]
    for token in config["added_tokens"]:
        unsupported += [
            setting for setting in UNSUPPORTED_TOKEN_SETTINGS if token[setting]
        ]
        if token["normalized"] and config["normalizer"]:
            unsupported.append("normalized")
    return unsupported


class _TokenCounter:
    """Counts tokens by applying the configured normalizer and pre-tokenizer, then BPE per piece."""

    def __init__(self, tokenizer_json: bytes):
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._cutter = tokenizer.pre_tokenizer
        config = json.loads(tokenizer_json)
        model = config["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._known = frozenset(model["vocab"])
        self._word_end = model.get("end_of_word_suffix") or ""
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._count_piece = lru_cache(PIECE_CACHE_SIZE)(self._merge_piece)
        self._memo = (
            WordCache(self._count_each) if splits_on_whitespace(tokenizer) else None
        )

    def __call__(self, texts: pa.Array) -> list[np.ndarray | pa.Array]:
        if self._memo is None:
            return [self._count_each(texts)]
        words, offsets = split_words(texts)
        counts, indices = self._memo.look_up(words)
        return [segment_sums(counts.to_numpy()[indices], offsets)]

    def _count_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self._count, texts.to_numpy(zero_copy_only=False)), pa.int64()
        )

    def _count(self, text: str) -> int:
        segments = self._added.split(text)
        count = len(segments) - 1
        for segment in filter(None, segments):
            if self._normalizer:
                segment = self._normalizer.normalize_str(segment)
            pieces = (
                self._cutter.pre_tokenize_str(segment)
                if self._cutter
                else [(segment, None)]
            )
            for piece, _ in pieces:
                count += self._count_piece(piece)
        return count

    def _merge_piece(self, piece: str) -> int:
        raw_symbols = [*piece[:-1], piece[-1:] + self._word_end]
        symbols = [symbol for symbol in raw_symbols if symbol in self._known]
        return len(symbols) - count_merges(symbols, self._ranks)
