"""Select documents similar to a target dataset using importance resampling.

The corpus and the target are each modeled as a distribution over hashed word n-grams. A document's
weight is the mean log ratio of the two over its n-grams (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023). Adding Gumbel noise and taking the top scores samples
without replacement according to those weights. Logarithms are stored as integer thousandths, so
results do not depend on summation order.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.llm.arrays import offsets_to_segment_ids, segment_sums
from reqsync.llm.columns import spare_name, text_or_empty
from reqsync.llm.selection import key_literal, kth_smallest
from reqsync.llm.tasks import sum_counts, with_arrow_columns
from reqsync.llm.words import split_normalized_words
from reqsync.operators.ranking import add_row_numbers
from reqsync.workspace import materialize

LOG_SCALE = 1000

# Capped because the log ratios are broadcast, at eight bytes per bucket.
MAX_BUCKETS = 1 << 22


@dataclass(frozen=True)
class WordNgrams:
    """Hashes space-joined n-grams of 1 to `longest` normalized words into `buckets` with CRC-32."""

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"longest must be at least 1, and buckets from 1 to {MAX_BUCKETS}"
            )

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length in turn, yield the n-grams' bucket ids and the per-text offsets."""
        words, offsets = split_normalized_words(texts)
        text_indices = offsets_to_segment_ids(offsets)
        ngrams = words
        separator = pa.scalar(b" ", words.type)
        for shift in range(self.longest):
            if shift:
                ngrams = pc.binary_join_element_wise(
                    ngrams[:-1], words[shift:], separator
                )
            in_same_text = text_indices[: len(ngrams)] == text_indices[shift:]
            encoded = ngrams.dictionary_encode()
            distinct_ngrams = encoded.dictionary.to_numpy(zero_copy_only=False)
            buckets = (
                np.fromiter(map(zlib.crc32, distinct_ngrams), np.int64) % self.buckets
            )
            ngram_offsets = np.searchsorted(
                text_indices[shift:][in_same_text], np.arange(len(texts) + 1)
            )
            yield buckets[encoded.indices.to_numpy()[in_same_text]], ngram_offsets

    def count(self, texts: pa.Array) -> np.ndarray:
        return sum(
            np.bincount(buckets, minlength=self.buckets)
            for buckets, _ in self.of(texts)
        )


@dataclass(frozen=True)
class ImportanceModel:
    """The target-to-corpus log probability ratios (`gains`) for each bucket of `ngrams`."""

    ngrams: WordNgrams
    gains: np.ndarray


def fit_importance_model(
    docs: DataFrame,
    target: DataFrame,
    ngrams: WordNgrams = WordNgrams(),
    text: str = "text",
) -> ImportanceModel:
    """Fit the model on n-gram counts over the full texts of both tables, including duplicate rows.

    Counts use add-one smoothing, so either table may be empty. Each task emits at most one row per
    bucket.
    """
    corpus_counts, target_counts = (
        (
            sum_counts(df, text_or_empty(text), ngrams.buckets, lambda: ngrams.count)
            + 1
        ).tolist()
        for df in (docs, target)
    )
    corpus_total = float(sum(corpus_counts))
    target_total = float(sum(target_counts))
    ratios = (
        t * corpus_total / (c * target_total)
        for c, t in zip(corpus_counts, target_counts)
    )
    return ImportanceModel(
        ngrams, np.array([math.floor(LOG_SCALE * math.log(r)) for r in ratios])
    )


def score_importance(
    docs: DataFrame,
    model: ImportanceModel,
    seed: int = 2024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `n_words`, `n_features`, `weight` (mean log ratio) and `score` (weight plus Gumbel noise).

    The full text is scored, and text that is null or has no words gets weight 0. The noise depends
    only on the seed and the id, with a null id treated as empty, so duplicate rows get identical
    results. No shuffle is needed, empty input gives empty output, and existing columns with the
    output names are overwritten.
    """
    output_schema = "n_words long, n_features long, weight long"
    weighted_docs = with_arrow_columns(
        docs,
        text_or_empty(text),
        output_schema,
        partial,
        _compute_importance_weights,
        model,
    )
    return weighted_docs.withColumn(
        "score", F.col("weight") + _gumbel_noise(seed, text_or_empty(doc_id))
    )


def draw_highest(
    scored_docs: DataFrame,
    percent: float = 10,
    min_words: int = 20,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add a 1-based `rank` by descending score for the sampled rows, and null for the rest.

    Samples exactly `percent` percent, rounded down, of the `score_importance` rows with at least
    `min_words` words. Ties are broken by ascending id, nulls last; rows with the same score and id
    are ordered arbitrarily. All rows are returned, and empty input gives empty output. An existing
    `rank` column is overwritten.

    The input is materialized once with all its columns, so drop unneeded ones first. The cutoff is
    computed from the sort keys alone, and only the sampled rows are shuffled and sorted.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    row_id_col = spare_name("row")
    materialized = materialize(
        scored_docs.drop("rank").withColumn(row_id_col, F.monotonically_increasing_id())
    )
    sort_columns = {
        "shortfall": -F.col("score"),
        "nameless": F.isnull(doc_id).cast("long"),
        "doc_id": F.zeroifnull(F.col(doc_id).cast("long")),
        "row_no": F.col(row_id_col),
    }
    is_eligible = F.col("n_words") >= min_words
    keys = materialized.filter(is_eligible).select(
        *(expr.alias(name) for name, expr in sort_columns.items())
    )
    unranked = materialized.withColumn("rank", F.lit(None).cast("long"))
    if not (sample_size := math.floor(keys.count() * Fraction(str(percent)) / 100)):
        return unranked.drop(row_id_col)
    cutoff = key_literal(kth_smallest(keys, sample_size))
    sampled_keys = keys.filter(F.array(*sort_columns) <= cutoff).withColumn(
        "draw", F.lit(0)
    )
    ranks = add_row_numbers(sampled_keys, "draw", "rank", list(sort_columns)).select(
        "row_no", "rank"
    )
    is_sampled = is_eligible & (F.array(*sort_columns.values()) <= cutoff)
    sampled = materialized.filter(is_sampled).join(
        ranks.toDF(row_id_col, "rank"), row_id_col
    )
    return unranked.filter(~is_sampled).drop(row_id_col).union(sampled.drop(row_id_col))


def _compute_importance_weights(
    model: ImportanceModel, texts: pa.Array
) -> list[np.ndarray]:
    ngram_counts, log_ratio_sums = [], 0
    for buckets, offsets in model.ngrams.of(texts):
        ngram_counts.append(np.diff(offsets))
        log_ratio_sums += segment_sums(model.gains[buckets], offsets)
    return [
        ngram_counts[0],
        sum(ngram_counts),
        log_ratio_sums // np.maximum(sum(ngram_counts), 1),
    ]


def _gumbel_noise(seed: int, key: Column) -> Column:
    hash_prefix = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key), 256), 1, 8)
    uniform = (F.conv(hash_prefix, 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-LOG_SCALE * F.ln(-F.ln(uniform)))
