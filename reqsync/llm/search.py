"""Exact BM25 ranking of all documents for many queries, using integer scores.

The first pass computes the document frequency of each query term. In the second, each task indexes
its documents one segment at a time and searches them with presence masks, keeping a running top k
per query across segments. Tasks emit only those top results. Text and postings are never shuffled,
so a term that occurs in every document does not become a hot key.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsync.llm.arrays import offsets_to_segment_ids, segment_value_counts
from reqsync.llm.blocks import Item, select_items, iter_item_blocks
from reqsync.llm.columns import text_or_empty
from reqsync.llm.presence_masks import Segment, TopKScores
from reqsync.llm.tasks import WorkerSingleton, chunk_slices, map_batches, sum_counts
from reqsync.llm.words import split_normalized_words
from reqsync.operators.ranking import top_n_per_group
from reqsync.sinks.tables import append_rows, read_appended
from reqsync.workspace import materialize, new_scratch_path

BLOCK_CHARACTERS = 1 << 20

# Per-segment limits on the text size and on the total number of bits across all term bitmaps.
SEGMENT_BYTES = 16 << 20
SEGMENT_BITS = 1 << 26

# Task results are first merged in this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256

_HITS_SCHEMA = "item_id long, rank int, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring with integer parameters: `k1` in tenths and `b` in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100"
            )

    @staticmethod
    def weights(holders: np.ndarray, n_docs: int) -> np.ndarray:
        """Convert the document frequencies in `holders` to IDF weights, in thousandths."""
        ratios = (
            (2 * n_docs + 2) / (2 * doc_freq + 1) for doc_freq in holders.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def norms(
        self, doc_lengths: np.ndarray, n_docs: int, total_words: int
    ) -> np.ndarray:
        """Return each document's length normalization factor, where 100 is the mean length."""
        b = self.b_percent
        return np.array(
            [
                100 - b + b * length * n_docs // (total_words or 1)
                for length in doc_lengths.tolist()
            ]
        )

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the score contribution of each term frequency, in millionths of the term's weight."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    scoring: Bm25 = Bm25(),
    block_characters: int = BLOCK_CHARACTERS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find the top `k` documents with a positive score for each of `queries` (`item_id`, `text`).

    Returns `item_id`, a 1-based `rank`, `doc_id` and `score`. Full texts are tokenized with
    `split_normalized_words`, and each query's terms are deduplicated. Ties are broken by ascending
    id, nulls last.

    Each row of `docs` is a document, so duplicate rows are counted and returned separately.
    Documents with null text or no terms are excluded from both statistics and results. Duplicate
    queries count once, distinct queries with the same or a null id are ranked separately, and a
    query without terms matches nothing. Other columns are ignored, and the result is empty if
    either table is empty.

    Queries are broadcast in blocks of about `block_characters`, each of which takes two passes.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = docs.sparkSession
    hits_path = new_scratch_path(docs.sparkSession, "hits")
    texts = docs.select(F.col(doc_id).cast("long"), text_or_empty(text)).toDF(
        "doc_id", "text"
    )
    rank_order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for items in iter_item_blocks(
        materialize(select_items(queries).distinct()), block_characters
    ):
        hits = _top_k_per_task(texts, _QueryBlock(items), scoring, k)
        hits = hits.withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        merged = top_n_per_group(hits, ["item_no", "group"], rank_order, k)
        ranked = top_n_per_group(merged, "item_no", rank_order, k)
        rank = F.col("match_rank").alias("rank")
        append_rows(ranked.select("item_id", rank, "doc_id", "score"), hits_path)
    return read_appended(spark, hits_path, StructType.fromDDL(_HITS_SCHEMA))


class _QueryBlock:
    """A block of queries with their `ids`, shared `vocabulary` and per-query term ids (`terms`)."""

    def __init__(self, items: Sequence[Item]):
        ids, texts = zip(*items)
        words, offsets = split_normalized_words(pa.array(texts, pa.string()))
        encoded = words.dictionary_encode()
        terms, _, offsets = segment_value_counts(
            encoded.indices.to_numpy(), offsets_to_segment_ids(offsets), len(items)
        )
        self.ids = pa.array(ids, pa.int64())
        self.vocabulary = encoded.dictionary
        self.terms = np.split(terms, offsets[1:-1])

    def postings(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the document lengths and each posting's document index, term id and frequency."""
        words, offsets = split_normalized_words(texts)
        terms = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        terms, term_freqs, posting_offsets = segment_value_counts(
            terms[terms >= 0], offsets_to_segment_ids(offsets)[terms >= 0], len(texts)
        )
        return (
            np.diff(offsets),
            offsets_to_segment_ids(posting_offsets),
            terms,
            term_freqs,
        )

    def statistics(self, texts: pa.Array) -> np.ndarray:
        """Return per-term document frequencies, then the non-empty document and total word counts."""
        doc_lengths, _, terms, _ = self.postings(texts)
        doc_freqs = np.bincount(terms, minlength=len(self.vocabulary))
        return np.append(doc_freqs, [np.count_nonzero(doc_lengths), doc_lengths.sum()])


def _top_k_per_task(
    texts: DataFrame, queries: _QueryBlock, scoring: Bm25, k: int
) -> DataFrame:
    n_counters = len(queries.vocabulary) + 2
    statistics = sum_counts(
        texts, F.col("text"), n_counters, lambda: queries.statistics
    )
    ranker = WorkerSingleton(
        texts.sparkSession, _Ranker, queries, statistics, scoring, k
    )
    output_schema = "item_no long, item_id long, doc_id long, score long"
    return map_batches(texts, lambda batches: ranker.get().best(batches), output_schema)


class _Ranker:
    def __init__(
        self, queries: _QueryBlock, statistics: np.ndarray, scoring: Bm25, k: int
    ):
        self._queries = queries
        self._scoring = scoring
        self._k = k
        self._documents, self._total = statistics[-2:].tolist()
        self._weights = scoring.weights(statistics[:-2], self._documents)

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k_by_query = [TopKScores(self._k) for _ in self._queries.terms]
        max_docs = max(SEGMENT_BITS // (len(self._weights) + 1), 1)
        sub_batches = (
            batch[start : start + max_docs]
            for batch in batches
            for start in range(0, len(batch), max_docs)
        )
        for sub_batch in sub_batches:
            for segment_slice in chunk_slices(sub_batch["text"], SEGMENT_BYTES):
                segment = self._index(sub_batch[segment_slice])
                for terms, top_k in zip(self._queries.terms, top_k_by_query):
                    segment.search(terms, self._weights[terms], top_k)
        query_indices = np.repeat(
            np.arange(len(top_k_by_query)),
            [len(top_k.scores) for top_k in top_k_by_query],
        )
        is_null_id, doc_ids = np.hstack([top_k.names for top_k in top_k_by_query])
        yield pa.record_batch(
            {
                "item_no": query_indices,
                "item_id": self._queries.ids.take(query_indices),
                "doc_id": pa.array(doc_ids, mask=is_null_id == 1),
                "score": np.concatenate([top_k.scores for top_k in top_k_by_query]),
            }
        )

    def _index(self, rows: pa.RecordBatch) -> Segment:
        postings = []
        for chunk in chunk_slices(rows["text"]):
            doc_lengths, docs, terms, term_freqs = self._queries.postings(
                rows["text"][chunk]
            )
            norms = self._scoring.norms(doc_lengths, self._documents, self._total)
            postings.append(
                (
                    docs + chunk.start,
                    terms,
                    self._scoring.impacts(term_freqs, norms[docs]),
                )
            )
        doc_keys = np.stack(
            [rows["doc_id"].is_null().cast(pa.int64()), rows["doc_id"].fill_null(0)]
        )
        return Segment(
            doc_keys, *map(np.concatenate, zip(*postings)), len(self._weights)
        )
