"""TF-IDF vectors for full documents, using corpus-wide document frequencies.

A term's weight is its count times ln((documents + 1) / holders), where `holders` is its document
frequency. Terms missing from the corpus are assigned a document frequency of 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsync.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_value_counts,
)
from reqsync.llm.block_max import SparseVectors
from reqsync.llm.columns import text_digest
from reqsync.llm.tasks import chunk_slices, map_batches, with_arrow_columns
from reqsync.llm.words import split_words
from reqsync.operators.joins import lookup_join
from reqsync.workspace import materialize


@dataclass(frozen=True)
class PrefixStemmer:
    """Extracts alphanumeric tokens as terms, lowercased and truncated to `letters` characters.

    Prefix truncation stems any whitespace-delimited language, so an example also matches
    inflections and compounds of its words.
    """

    letters: int = 5

    def count(self, texts: pa.Array) -> tuple[pa.Array, SparseVectors]:
        """Return the distinct terms and each text's term counts, indexed into those terms."""
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        lowercased = pc.utf8_lower(words.dictionary.cast(pa.string()))
        tokens, token_offsets = split_words(
            pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", " ")
        )
        is_term = pc.binary_length(tokens).to_numpy() > 0
        stems = pc.utf8_slice_codeunits(
            tokens.filter(is_term), 0, self.letters
        ).dictionary_encode()
        term_offsets = lengths_to_offsets(is_term)[token_offsets]
        word_ids = words.indices.to_numpy()
        terms_per_word = np.diff(term_offsets)[word_ids]
        term_ids = stems.indices.to_numpy()[
            concat_ranges(term_offsets[word_ids], terms_per_word)
        ]
        doc_indices = np.repeat(offsets_to_segment_ids(offsets), terms_per_word)
        return stems.dictionary, SparseVectors(
            *segment_value_counts(term_ids, doc_indices, len(texts))
        )

    def as_columns(self, texts: pa.Array) -> list[pa.Array]:
        terms, (term_ids, counts, offsets) = self.count(texts)
        return [
            to_list_array(terms.take(term_ids), offsets),
            to_list_array(counts, offsets),
        ]


@dataclass(frozen=True)
class TfIdf:
    """A fitted TF-IDF model.

    `documents` is the corpus size and `holders` is the document frequency of each `vocabulary` term.
    """

    stems: PrefixStemmer
    documents: int
    vocabulary: pa.Array
    holders: np.ndarray

    def weigh(self, terms: pa.Array, counts: SparseVectors) -> SparseVectors:
        """Convert counts indexed into `terms` to TF-IDF weights indexed into the vocabulary.

        Out-of-vocabulary terms get index -1.
        """
        term_ids = pc.index_in(self.vocabulary, terms).fill_null(-1).to_numpy()
        vocab_ids = np.full(len(terms), -1, np.int32)
        vocab_ids[term_ids[term_ids >= 0]] = np.flatnonzero(term_ids >= 0)
        idf = np.log((self.documents + 1) / np.append(self.holders, 1)[vocab_ids])
        return SparseVectors(
            vocab_ids[counts.terms], counts.weights * idf[counts.terms], counts.offsets
        )


def with_terms(df: DataFrame, stemmer: PrefixStemmer) -> DataFrame:
    """Replace `text` with its distinct `terms` and their `counts`."""
    schema_ddl = "terms array<string>, counts array<long>"
    return with_arrow_columns(
        df, F.col("text"), schema_ddl, lambda: stemmer.as_columns
    ).drop("text")


def fit_tf_idf(
    texts_df: DataFrame,
    stemmer: PrefixStemmer,
    required_terms_df: DataFrame,
    max_terms: int,
) -> tuple[TfIdf, DataFrame | None]:
    """Fit a TF-IDF model by computing the document frequency of every term in `text`.

    If there are at most `max_terms` terms, the vocabulary includes them all. Otherwise it is limited
    to the `term` values in `required_terms_df`, and the remaining terms are returned as a DataFrame.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                terms, counts = stemmer.count(batch["text"][chunk])
                # Count a null sentinel term once per document to get the corpus size.
                terms = pa.concat_arrays([terms, pa.nulls(1, pa.string())])
                doc_freqs = np.append(np.bincount(counts.terms), counts.size)
                yield pa.record_batch({"term": terms, "holders": doc_freqs})

    partial_counts_df = map_batches(
        texts_df.select("text"), count_doc_freqs, "term string, holders long"
    )
    doc_freqs_df = materialize(
        partial_counts_df.groupBy("term").agg(F.sum("holders").alias("holders"))
    )
    num_terms, num_docs = doc_freqs_df.agg(F.count("term"), F.max("holders")).first()
    vocab_df = doc_freqs_df.filter(F.isnotnull("term"))
    oov_terms_df = None
    if num_terms > max_terms:
        required_terms_df = required_terms_df.distinct()
        oov_terms_df = materialize(
            vocab_df.join(required_terms_df, "term", "left_anti")
        )
        vocab_df = vocab_df.join(required_terms_df, "term", "left_semi")
    vocab_table = vocab_df.toArrow().sort_by("term")
    vocabulary = vocab_table["term"].combine_chunks().cast(pa.string())
    return (
        TfIdf(stemmer, num_docs or 1, vocabulary, vocab_table["holders"].to_numpy()),
        oov_terms_df,
    )


def norm_corrections(
    texts_df: DataFrame, tf_idf: TfIdf, oov_terms_df: DataFrame
) -> DataFrame:
    """Compute the squared-norm `correction` for out-of-vocabulary terms, per `digest` of `text`.

    This is needed because `TfIdf.weigh` assumes a document frequency of 1 for these terms.
    """
    distinct_df = texts_df.select(
        text_digest("text").alias("digest"), "text"
    ).dropDuplicates(["digest"])
    term_counts = F.inline(F.arrays_zip("terms", "counts")).alias("term", "count")
    postings_df = with_terms(distinct_df, tf_idf.stems).select("digest", term_counts)
    oov_postings_df = lookup_join(postings_df, oov_terms_df, "term", "inner")
    actual_idf, assumed_idf = (
        F.ln((tf_idf.documents + 1) / n) for n in (F.col("holders"), F.lit(1))
    )
    # Use decimals because floating-point sums depend on aggregation order.
    delta = (F.col("count") ** 2 * (actual_idf**2 - assumed_idf**2)).cast(
        "decimal(38,12)"
    )
    return oov_postings_df.groupBy("digest").agg(
        F.sum(delta).cast("double").alias("correction")
    )
