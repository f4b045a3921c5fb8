"""Toxicity scoring by k-nearest-neighbour search with exact TF-IDF cosine similarity.

Vectors cover every word of the full text and are independent of the labels. `block_max` finds the
neighbours, and `votes` converts their distances and labels into a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reqsync.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from reqsync.llm.block_max import (
    BlockMaxIndex,
    Neighbours,
    SparseVectors,
    cluster_into_blocks,
)
from reqsync.llm.columns import spare_name, text_digest, text_or_empty
from reqsync.llm.tasks import WorkerSingleton, map_batches, with_arrow_columns
from reqsync.llm.terms import (
    PrefixStemmer,
    TfIdf,
    fit_tf_idf,
    norm_corrections,
    with_terms,
)
from reqsync.llm.votes import VotingModel, fit_voting_model
from reqsync.operators.joins import lookup_join
from reqsync.workspace import materialize

EVIDENCE_SCHEMA = "array<struct<example_id: long, toxic: int, similarity: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model. All fields are broadcast except `other_terms`, the out-of-vocabulary counts."""

    tf_idf: TfIdf
    example_ids: np.ndarray
    examples: SparseVectors
    blocks: list[np.ndarray]
    voters: VotingModel
    other_terms: DataFrame | None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 50,
    count_telling: bool = True,
    stems: PrefixStemmer = PrefixStemmer(),
    max_examples: int = 10_000,
    max_postings: int = 4_000_000,
    max_broadcast_terms: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Index the `docs` labelled 0 or 1 in `labels`, using document frequencies from all `docs`.

    The examples are broadcast, so they are sampled by a hash of the id: at most `max_examples`
    labelled documents with at most `max_postings` vector entries in total. Document frequencies
    are also broadcast, falling back to a join above `max_broadcast_terms` terms with identical
    results. If `count_telling` is false, votes ignore indicative terms and use distance only.

    Labels that are null, or have no id or no document, are ignored. Rows that share an id or a
    text are deduplicated into one example, which is toxic if any of them is. With no labels every
    score is 0.5, and with a single class it is that class's smoothed rate.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be at least 1")
    join_key = F.col(id_col).cast("long").alias("doc_id")
    texts = docs.select(join_key, text_or_empty(text_col).alias("text"))
    labels = labels.select(join_key, F.col(label_col).cast("int").alias("label"))
    sample = _bounded_sample(labels, max_examples)
    examples = _build_examples(
        texts.join(F.broadcast(sample), "doc_id"), stems, max_postings
    )
    required_terms = examples.select(F.explode("terms").alias("term"))
    tf_idf, other_terms = fit_tf_idf(texts, stems, required_terms, max_broadcast_terms)
    example_table = examples.toArrow().sort_by("doc_id")
    terms = example_table["terms"].combine_chunks().flatten().dictionary_encode()
    counts, offsets = flatten_lists(example_table["counts"].combine_chunks())
    term_counts = SparseVectors(terms.indices.to_numpy(), counts.to_numpy(), offsets)
    vectors = tf_idf.weigh(terms.dictionary, term_counts).normalized()
    blocks = cluster_into_blocks(vectors)
    example_labels = example_table["label"].to_numpy()
    nearest = _leave_one_out_neighbours(
        docs.sparkSession, vectors, blocks, neighbours + 1
    )
    voting_model = fit_voting_model(
        vectors, term_counts.weights, example_labels, nearest, neighbours, count_telling
    )
    return ToxicityModel(
        tf_idf,
        example_table["doc_id"].to_numpy(),
        vectors,
        blocks,
        voting_model,
        other_terms,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    max_evidence: int = 10,
    text_col: str = "text",
) -> DataFrame:
    """Add a `toxicity` probability and `evidence`, the top `max_evidence` voting neighbours.

    Each evidence entry has an `example_id`, a `toxic` label and a cosine `similarity`. Entries are
    sorted nearest first, with ties broken by lowest id. Texts are scored only as a whole. A text
    that is null, empty or shares no term with any example gets no evidence and is scored from the
    base rate. Duplicate rows get identical results, and empty input gives empty output. Existing
    columns with the same names are overwritten.
    """
    norm_col, digest_col, correction_col = map(
        spare_name, ("norm", "digest", "correction")
    )
    schema = f"toxicity double, evidence {EVIDENCE_SCHEMA}, {norm_col} double"
    broadcast_model = replace(model, other_terms=None)
    scored = with_arrow_columns(
        docs, text_or_empty(text_col), schema, _Scorer, broadcast_model, max_evidence
    )
    if model.other_terms is None:
        return scored.drop(norm_col)
    # Terms absent from all examples only rescale a text's cosines, so ranks and votes are the same.
    texts = docs.select(text_or_empty(text_col).alias("text"))
    corrections = norm_corrections(texts, model.tf_idf, model.other_terms).toDF(
        digest_col, correction_col
    )
    scale = F.coalesce(
        F.sqrt(F.col(norm_col) / (F.col(norm_col) + F.col(correction_col))), F.lit(1.0)
    )
    evidence = F.transform(
        "evidence", lambda e: e.withField("similarity", e.similarity * scale)
    )
    corrected = lookup_join(
        scored.withColumn(digest_col, text_digest(text_col)), corrections, digest_col
    )
    return corrected.withColumn("evidence", evidence).drop(
        norm_col, digest_col, correction_col
    )


def _bounded_sample(labels: DataFrame, max_examples: int) -> DataFrame:
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    # Pre-filter by hash so the final top-N stays small regardless of the number of partitions.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    candidates = valid_labels.filter(bucket < 2 * max_examples).groupBy("doc_id")
    return (
        candidates.agg(F.max("label").alias("label"))
        .orderBy(bucket, "doc_id")
        .limit(max_examples)
    )


def _build_examples(
    labelled: DataFrame, stems: PrefixStemmer, max_postings: int
) -> DataFrame:
    """Deduplicate by id, then by text, and return each example's `label`, `terms` and `counts`."""
    min_id = F.min("doc_id").alias("doc_id")
    max_label = F.max("label").alias("label")
    deduped_by_id = labelled.groupBy("doc_id").agg(
        F.min("text").alias("text"), max_label
    )
    examples = materialize(
        with_terms(deduped_by_id.groupBy("text").agg(min_id, max_label), stems)
    )
    # The unpartitioned window is safe because its input is bounded by the number of examples.
    running_total = F.sum("postings").over(Window.orderBy(F.xxhash64("doc_id")))
    sizes = examples.select("doc_id", F.size("terms").alias("postings"))
    within_limit = sizes.withColumn("fits", running_total <= max_postings).filter(
        "fits"
    )
    return examples.join(F.broadcast(within_limit), "doc_id", "left_semi")


def _leave_one_out_neighbours(
    spark: SparkSession, examples: SparseVectors, blocks: list, k: int
) -> Neighbours:
    worker_state = WorkerSingleton(
        spark, lambda: (examples, BlockMaxIndex(examples, blocks))
    )

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (indexed_vectors, index), query_ids = (
                worker_state.get(),
                batch["id"].to_numpy(),
            )
            vector_ids, cosines, offsets = index.nearest(
                indexed_vectors.take(query_ids), k + 1
            )
            not_self = vector_ids != query_ids[offsets_to_segment_ids(offsets)]
            nearest = Neighbours(
                vector_ids[not_self],
                cosines[not_self],
                lengths_to_offsets(not_self)[offsets],
            )
            vector_ids, cosines, offsets = nearest.first(k)
            batch = batch.append_column("vectors", to_list_array(vector_ids, offsets))
            yield batch.append_column("cosines", to_list_array(cosines, offsets))

    schema = "id long, vectors array<long>, cosines array<double>"
    results = (
        map_batches(spark.range(examples.size), find_neighbours, schema)
        .toArrow()
        .sort_by("id")
    )
    vector_ids, offsets = flatten_lists(results["vectors"].combine_chunks())
    cosines, _ = flatten_lists(results["cosines"].combine_chunks())
    return Neighbours(vector_ids.to_numpy(), cosines.to_numpy(), offsets)


class _Scorer:
    def __init__(self, model: ToxicityModel, max_evidence: int):
        self._tf_idf = model.tf_idf
        self._ids = model.example_ids
        self._voters = model.voters
        self._index = BlockMaxIndex(model.examples, model.blocks)
        self._shown = min(max_evidence, model.voters.neighbours)

    def __call__(self, texts: pa.Array) -> list:
        tf_idf_vectors = self._tf_idf.weigh(*self._tf_idf.stems.count(texts))
        queries = tf_idf_vectors.normalized()
        nearest = self._index.nearest(queries, self._voters.neighbours + 1)
        vector_ids, cosines, offsets = nearest.first(self._shown)
        fields = [
            self._ids[vector_ids],
            self._voters.labels[vector_ids],
            np.minimum(cosines, 1),
        ]
        evidence = pa.StructArray.from_arrays(
            fields, ["example_id", "toxic", "similarity"]
        )
        probabilities = self._voters.chances(queries, nearest)
        return [
            probabilities,
            to_list_array(evidence, offsets),
            tf_idf_vectors.squared_norms(),
        ]
