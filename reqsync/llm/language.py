"""Language identification using multinomial naive Bayes over hashed character n-grams.

N-grams are extracted from the lowercased letters of each word, padded with a space on both sides.

Naive Bayes is overconfident in its top prediction, even for text in an unknown language. To
compensate, a background class with a uniform distribution over buckets represents everything else.
It is never predicted, but absorbs the probability mass when no language fits better than chance.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsync.llm.arrays import segment_sums
from reqsync.llm.columns import text_or_empty
from reqsync.llm.tasks import chunk_slices, map_batches, with_arrow_columns
from reqsync.llm.words import (
    CharacterBuffer,
    WordCache,
    normalize_and_pad_letters,
    split_words,
)

UNDETERMINED = "und"

# The prior odds of a text being in none of the model's languages.
OTHER_LANGUAGE_ODDS = 0.01

# Caps the broadcast model matrix at 128 MB (4 bytes per cell), or 256 languages by default.
MAX_MODEL_CELLS = 1 << 25

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ngrams:
    """N-grams of 1 to `longest` characters, hashed into 2**`bucket_bits` buckets."""

    longest: int = 4
    bucket_bits: int = 17

    @property
    def buckets(self) -> int:
        return 1 << self.bucket_bits

    def of(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the coordinates of the sparse word-by-bucket matrix for each n-gram length."""
        letters = normalize_and_pad_letters(words)
        characters = CharacterBuffer(pc.if_else(pc.equal(letters, " "), "", letters))
        hashes = np.zeros(len(characters.codes) + 1, np.uint64)
        for n in range(1, self.longest + 1):
            hashes = (hashes[:-1] + characters.codes[n - 1 :]) * HASH_FACTOR
            starts = characters.ngram_starts(n)
            buckets = hashes[starts] >> np.uint64(64 - self.bucket_bits)
            yield characters.owners[starts].astype(np.intp), buckets.view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """`log_probabilities` has a row for each of the sorted `languages` and a column per bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: Ngrams


def fit_language_model(
    docs: DataFrame,
    ngrams: Ngrams = Ngrams(),
    smoothing: float = 0.1,
    lang: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Fit the model on the full text of all labeled rows containing a letter, including duplicates.

    Each task pre-aggregates its rows, so the data shuffled and collected is bounded by the model
    matrix, whose size is validated first. With no eligible rows, the model has no languages.
    """
    labeled = docs.select(F.col(lang).cast("string"), text_or_empty(text)).toDF(
        "lang", "text"
    )
    labeled = labeled.filter(F.col("lang").isNotNull())
    if labeled.select("lang").distinct().count() * ngrams.buckets > MAX_MODEL_CELLS:
        raise ValueError("too many languages for this many buckets: lower bucket_bits")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra cell after the last bucket holds the document count.
        counts_by_language = defaultdict(lambda: np.zeros(ngrams.buckets + 1))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                _add_counts(counts_by_language[language.as_py()], texts, ngrams)
        for language, counts in counts_by_language.items():
            cells = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(cells)),
                    "cell": cells,
                    "n": counts[cells],
                }
            )

    partial_counts = map_batches(
        labeled, count_ngrams, "lang string, cell long, n double"
    )
    cells = partial_counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    languages = cells["lang"].unique().sort()
    counts = np.zeros((len(languages), ngrams.buckets + 1))
    counts[
        pc.index_in(cells["lang"], languages).to_numpy(), cells["cell"].to_numpy()
    ] = cells["n"]
    smoothed = counts[:, :-1] + smoothing
    doc_counts = counts[:, -1]
    return LanguageModel(
        tuple(languages.to_pylist()),
        np.log(doc_counts / doc_counts.sum()),
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32),
        ngrams,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full text, and `lang_score`, its posterior.

    Gibberish and text in an unknown script score near 0. Texts that are null or have no letters
    get `und` with score 0, as do all texts if the model has no languages. Ties are broken by
    language name. Only the text is read, so duplicate rows get identical results. Empty input
    gives empty output. Added columns overwrite those of the same name.
    """
    if not model.languages:
        return docs.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)}
        )
    output_schema = "lang_pred string, lang_score double"
    return with_arrow_columns(
        docs, text_or_empty(text), output_schema, _Classifier, model
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _add_counts(counts: np.ndarray, texts: pa.Array, ngrams: Ngrams) -> None:
    counts[-1] += _has_letter(texts).sum()
    for chunk in chunk_slices(texts):
        words, word_counts = split_words(texts[chunk])[0].value_counts().flatten()
        weights = word_counts.to_numpy().astype(float)
        for word_indices, buckets in ngrams.of(words):
            counts[:-1] += np.bincount(buckets, weights[word_indices], ngrams.buckets)


class _Classifier:
    """Scores texts as the product of the sparse text-word and word-bucket matrices and the model."""

    def __init__(self, model: LanguageModel):
        self._languages = np.array(model.languages, object)
        uniform_log_probs = np.full(
            model.ngrams.buckets, -np.log(model.ngrams.buckets), np.float32
        )
        self._classes = [*model.log_probabilities, uniform_log_probs]
        self._log_priors = np.append(model.log_priors, np.log(OTHER_LANGUAGE_ODDS))
        self._memo = WordCache(partial(_score_words, model.ngrams, self._classes))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        words, offsets = split_words(texts)
        word_scores, positions = self._memo.look_up(words)
        scores_by_class = (
            word_scores.flatten().to_numpy().reshape(-1, len(self._classes)).T
        )
        scores = np.stack(
            [
                segment_sums(column[positions], offsets, float)
                for column in scores_by_class
            ]
        )
        scores += self._log_priors[:, None]
        posteriors = np.exp(scores[:-1] - np.logaddexp.reduce(scores))
        has_letter = _has_letter(texts)
        predictions = np.where(
            has_letter, self._languages[scores[:-1].argmax(axis=0)], UNDETERMINED
        )
        return [predictions, np.where(has_letter, posteriors.max(axis=0), 0.0)]


def _score_words(
    ngrams: Ngrams, classes: list[np.ndarray], words: pa.Array
) -> pa.Array:
    scores = np.zeros((len(words), len(classes)), np.float32)
    for word_indices, buckets in ngrams.of(words):
        for class_index, log_probs in enumerate(classes):
            scores[:, class_index] += np.bincount(
                word_indices, log_probs[buckets], len(words)
            )
    return pa.FixedSizeListArray.from_arrays(pa.array(scores.ravel()), scores.shape[1])
