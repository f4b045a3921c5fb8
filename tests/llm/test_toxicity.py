"""Tests for toxicity scoring. All toxic words are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from reqsync.llm import queries
from reqsync.llm.arrays import lengths_to_offsets
from reqsync.llm.block_max import (
    BlockMaxIndex,
    SparseVectors,
    _Block,
    cluster_into_blocks,
)
from reqsync.llm.terms import PrefixStemmer
from reqsync.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.texts import collect_by_doc_id, documents, make_fuzz_texts, random_prose
from tests.tables import table

TOXIC_WORDS = ["quaxhead", "jibwhelp", "woxchump", "yuxweed"]


def labels(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    """Return a synthetic corpus in which every fifth text is toxic."""
    rng = random.Random(1)
    return [
        " ".join(
            [
                random_prose(rng, 40),
                *rng.choices(TOXIC_WORDS, k=0 if n % 5 else rng.randint(1, 5)),
            ]
        )
        for n in range(600)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(400)])
    return fit_toxicity_model(documents(spark, corpus), labels_df)


def test_index_finds_exact_neighbours_and_prunes_most_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 9, (3000, 40)) * (rng.random((3000, 40)) < 0.04) / 8
    rows, terms = np.nonzero(matrix)
    vectors = SparseVectors(
        terms, matrix[rows, terms], lengths_to_offsets(np.count_nonzero(matrix, axis=1))
    )
    vectors = vectors.normalized()
    matrix[rows, terms], blocks = vectors.weights, cluster_into_blocks(vectors, 32)
    original_score, block_scores = _Block.score, []
    monkeypatch.setattr(
        _Block,
        "score",
        lambda *args: block_scores.append(original_score(*args)) or block_scores[-1],
    )
    neighbours = BlockMaxIndex(vectors, blocks).nearest(vectors.take(np.arange(700)), 5)
    for exact_cosines, (start, stop) in zip(
        matrix[:700] @ matrix.T, pairwise(neighbours.offsets), strict=True
    ):
        top_k = np.argsort(-exact_cosines, kind="stable")[
            : min(5, np.count_nonzero(exact_cosines))
        ]
        assert neighbours.vectors[start:stop].tolist() == top_k.tolist()
        assert neighbours.cosines[start:stop].tolist() == exact_cosines[top_k].tolist()
    candidate_pair_count = sum(
        (matrix[:700] @ matrix[block].T).any(axis=1).sum() for block in blocks
    )
    assert sum(map(len, block_scores)) < candidate_pair_count / 2


def reference_tfidf_vectors(
    texts: list[str | None], stemmer: PrefixStemmer
) -> list[dict]:
    """Return L2-normalized TF-IDF vectors using a vocabulary built from `texts`."""
    word_pattern = regex.compile(r"[\pL\pM\pN]+")
    term_freqs = [
        Counter(w[: stemmer.letters] for w in word_pattern.findall((t or "").lower()))
        for t in texts
    ]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    idf = {term: math.log((len(texts) + 1) / doc_freqs[term]) for term in doc_freqs}
    vectors = [{term: tf[term] * idf[term] for term in tf} for tf in term_freqs]
    norms = [math.hypot(*vector.values()) for vector in vectors]
    return [
        {t: w / norm for t, w in vector.items()} for vector, norm in zip(vectors, norms)
    ]


@pytest.mark.parametrize(
    "stems, most_terms", [(PrefixStemmer(), 10**6), (PrefixStemmer(99), 10)]
)
def test_evidence_matches_brute_force_tfidf_neighbours(
    spark, corpus, stems, most_terms
):
    fuzz_texts = [
        text for text in make_fuzz_texts(60) if not set(text or "") & set("İΣ")
    ]
    texts = [
        *corpus[:300],
        *fuzz_texts,
        random_prose(random.Random(2), 30_000) + " jibwhelp",
        corpus[250],
    ]
    docs_df = documents(spark, texts)
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(200)])
    model = fit_toxicity_model(
        docs_df, labels_df, stems=stems, max_broadcast_terms=most_terms
    )
    assert len(model.example_ids) == 200 and (model.other_terms is None) == (
        most_terms > 10
    )
    vectors = reference_tfidf_vectors(texts, stems)
    for query, evidence in zip(
        vectors,
        collect_by_doc_id(score_toxicity(docs_df, model), "evidence"),
        strict=True,
    ):
        cosines = [
            sum(query.get(t, 0) * example[t] for t in example)
            for example in vectors[:200]
        ]
        actual = [neighbour.similarity for neighbour in evidence]
        assert actual == pytest.approx(
            sorted(filter(None, cosines), reverse=True)[:10], abs=1e-7
        )
        assert actual == pytest.approx(
            [cosines[neighbour.example_id] for neighbour in evidence], abs=1e-7
        )


def test_classifies_unlabelled_texts(spark, corpus, model):
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, corpus), model), "toxicity"
    )
    assert [score >= 0.3 for score in scores[400:]] == [
        n % 5 == 0 for n in range(400, 600)
    ]


def test_scores_empty_inflected_and_long_texts(spark, model):
    long_text = random_prose(random.Random(2), 200_000)
    docs_df = documents(
        spark, [None, "", "...", "You QUAXHEADS!", long_text, f"{long_text} jibwhelp"]
    )
    *empty_scores, inflected_score, clean_score, toxic_suffix_score = collect_by_doc_id(
        score_toxicity(docs_df, model), "toxicity"
    )
    assert len(set(empty_scores)) == 1 and 0 < empty_scores[0] < 0.1
    assert inflected_score > 0.5 and toxic_suffix_score > clean_score


def test_fit_respects_max_examples_and_ignores_invalid_labels(spark, corpus):
    valid_labels = [(n, int(n % 5 == 0)) for n in range(600)]
    invalid_labels = [(None, 1), (1, None), (2, 7), (900, 1)]
    docs_df = documents(spark, corpus)
    capped_model = fit_toxicity_model(
        docs_df.union(docs_df),
        labels(spark, valid_labels * 2 + invalid_labels),
        max_examples=150,
    )
    assert 149 <= len(capped_model.example_ids) <= 150
    assert (
        capped_model.voters.labels.tolist()
        == (capped_model.example_ids % 5 == 0).tolist()
    )


def test_index_respects_max_postings(spark, corpus, model):
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(400)])
    capped_model = fit_toxicity_model(
        documents(spark, corpus), labels_df, max_postings=200
    )
    assert set() < set(capped_model.example_ids) < set(model.example_ids)
    assert len(capped_model.examples.weights) <= 200


def test_fit_removes_exact_duplicates_and_downweights_near_duplicates(spark, corpus):
    duplicates = [f"{corpus[0]} {corpus[0]} {corpus[0]} {n % 20}" for n in range(200)]
    labels_df = labels(spark, [(n, int(n % 5 == 0 or n >= 400)) for n in range(600)])
    model = fit_toxicity_model(documents(spark, corpus[:400] + duplicates), labels_df)
    assert model.example_ids.tolist() == list(range(420))
    assert model.voters.shares.tolist() == [1 / 21] + [1] * 399 + [1 / 21] * 20
    discriminative_terms = model.tf_idf.vocabulary.take(
        model.voters.telling
    ).to_pylist()
    assert discriminative_terms == sorted(word[:5] for word in TOXIC_WORDS)


def test_distance_weighted_knn_scores_match_reference(spark, corpus):
    docs_df = documents(spark, corpus)
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(400)])
    model = fit_toxicity_model(docs_df, labels_df, neighbours=5, count_telling=False)
    vectors, (slope, unused_coefficient, intercept) = (
        reference_tfidf_vectors(corpus, PrefixStemmer()),
        model.voters.line,
    )
    assert slope > 0 and unused_coefficient == 0
    for query, score in zip(
        vectors[400:],
        collect_by_doc_id(score_toxicity(docs_df, model), "toxicity")[400:],
    ):
        cosines = np.array(
            [
                sum(query[t] * example.get(t, 0) for t in query)
                for example in vectors[:400]
            ]
        )
        nearest = np.argsort(-cosines)[:6]
        weights = np.sqrt(
            (cosines[nearest] - cosines[nearest[-1]]) / np.ptp(cosines[nearest])
        )
        toxic_fraction = (weights @ (nearest % 5 == 0) + 81 / 402) / (weights.sum() + 1)
        odds = math.exp(intercept) * (toxic_fraction / (1 - toxic_fraction)) ** slope
        assert score == pytest.approx(odds / (1 + odds), abs=1e-3)


def test_term_present_in_both_classes_is_weighted_by_density(spark):
    rng = random.Random(4)
    texts = [
        " ".join(
            [random_prose(rng, 60), *["woxchump"] * (4 if n % 5 == 0 else n % 9 == 1)]
        )
        for n in range(900)
    ]
    docs_df = documents(spark, texts)
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(700)])
    scores = collect_by_doc_id(
        score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df)), "toxicity"
    )
    assert [score >= 0.3 for score in scores[700:]] == [
        n % 5 == 0 for n in range(700, 900)
    ]


@pytest.mark.parametrize(
    "label, low, high", [(None, 0.5, 0.5), (0, 0, 0.1), (1, 0.9, 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, corpus, label, low, high):
    docs_df = documents(spark, corpus[:30])
    model = fit_toxicity_model(docs_df, labels(spark, [(n, label) for n in range(30)]))
    (score,) = set(collect_by_doc_id(score_toxicity(docs_df, model), "toxicity"))
    assert low <= score <= high


def test_held_out_sample_meets_accuracy_and_brier_score_thresholds(spark, data_dir):
    label_rows = pq.read_table(f"{data_dir}/labels.parquet").drop_null().to_pylist()
    label_by_doc_id = {row["doc_id"]: row["toxic"] for row in label_rows}
    result = queries.toxicity_scores(spark, data_dir).collect()
    held_out_ids = {
        row.doc_id for row in result if zlib.crc32(str(row.doc_id).encode()) % 4 == 2
    }
    assert held_out_ids == {row.doc_id for row in result if row.held_out}
    assert not held_out_ids & {
        neighbour.example_id for row in result for neighbour in row.evidence
    }
    eval_rows = [
        row for row in result if row.held_out and row.doc_id in label_by_doc_id
    ]
    assert (
        np.mean([row.predicted == label_by_doc_id[row.doc_id] for row in eval_rows])
        >= 0.95
    )
    assert (
        np.mean([(row.score - label_by_doc_id[row.doc_id]) ** 2 for row in eval_rows])
        < 0.05
    )
