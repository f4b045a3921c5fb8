import math
import random
from collections import Counter

import numpy as np
import pytest

from reqsync.llm import queries, search
from reqsync.llm.presence_masks import Segment, TopKScores
from reqsync.llm.search import Bm25, search_documents
from tests.llm.texts import (
    LARGE_DATA_CONF,
    documents,
    make_fuzz_texts,
    random_prose,
    tokenize_with_regex,
)
from tests.support import assert_same_rows, configured, connect_duckdb, values
from tests.tables import table


def query_table(spark, items):
    return table(spark, "item_id long, text string", items)


def reference_search(rows, items, k: int, k1_tenths: int, b: int) -> list[tuple]:
    docs = [
        (doc_id, tf)
        for doc_id, text in rows
        if (tf := Counter(tokenize_with_regex(text)))
    ]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    total_tokens = sum(term_freqs.total() for _, term_freqs in docs)

    def score(terms: set[str], term_freqs: Counter) -> int:
        length_norm = 100 - b + b * term_freqs.total() * len(docs) // total_tokens
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + k1_tenths * length_norm)
            )
            for term in terms & term_freqs.keys()
        )

    hits = []
    for item_id, text in set(items):
        terms = set(tokenize_with_regex(text))
        ranked = sorted(
            (-score(terms, term_freqs), doc_id is None, doc_id)
            for doc_id, term_freqs in docs
        )
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        ]
    return hits


def test_sample_documents_match_reference_sql(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(queries.expected_sql()["best_documents"]).fetchall()
    assert_same_rows(queries.best_documents(spark, data_dir), expected)


@pytest.mark.parametrize(
    "k, k1_tenths, b, block", [(7, 20, 50, 10**6), (500, 0, 100, 20_000)]
)
def test_edge_cases_across_segments_match_reference(
    spark, monkeypatch, k, k1_tenths, b, block
):
    monkeypatch.setattr(search, "SEGMENT_BYTES", 2000)
    rng = random.Random(1)
    texts = [
        *make_fuzz_texts(60),
        *(random_prose(rng, rng.randint(1, 60), "bd") for _ in range(200)),
    ]
    rows = [
        *enumerate([*texts, random_prose(rng, 50_000)], -9),
        *[(None, texts[90]), (3, texts[90])] * 2,
    ]
    items = [
        *enumerate(texts[::10]),
        (1, random_prose(rng, 5000)),
        (None, "BA, ba"),
        (7, "unheard"),
    ]
    docs = table(spark, "doc_id long, text string", rows).repartition(2)
    with configured(spark, LARGE_DATA_CONF):
        hits_df = search_documents(
            docs, query_table(spark, items * 2), k, Bm25(k1_tenths, b), block
        )
    assert_same_rows(hits_df, reference_search(rows, items, k, k1_tenths, b))


def test_breaks_ties_by_lowest_doc_id_regardless_of_row_order(spark):
    docs = documents(
        spark, ["other words" if n % 3 else "same text" for n in range(3000)]
    )
    with configured(spark, LARGE_DATA_CONF):
        descending_df = docs.repartition(3).sortWithinPartitions(docs.doc_id.desc())
        hits_df = search_documents(descending_df, query_table(spark, [(1, "Text")]), 20)
    assert values(hits_df, "doc_id") == list(range(0, 60, 3))


@pytest.mark.parametrize(
    "texts, items", [([None, "..."], [(1, "a")]), (["a"], [(1, None)])]
)
def test_returns_no_hits_when_documents_or_queries_have_no_terms(spark, texts, items):
    assert (
        search_documents(documents(spark, texts), query_table(spark, items)).collect()
        == []
    )


def test_masks_prune_most_documents_and_return_exact_top_k(monkeypatch):
    rng = np.random.default_rng(1)
    term_probs = 0.8 / np.arange(1, 101)
    impacts = rng.integers(5, 9, (5000, 100)) * (rng.random((5000, 100)) < term_probs)
    doc_indices, term_indices = np.nonzero(impacts)
    doc_keys = np.stack([np.zeros(5000, int), np.arange(5000)])
    segment = Segment(
        doc_keys, doc_indices, term_indices, impacts[doc_indices, term_indices], 100
    )
    score_batches = []
    original_score = segment._score
    monkeypatch.setattr(
        segment,
        "_score",
        lambda *args: score_batches.append(original_score(*args)) or score_batches[-1],
    )
    for n_terms in (1, 2, 5, 8, 9, 20, 70):
        query_terms = rng.permutation(100)[:n_terms]
        top_k = TopKScores(10)
        weights = (-10 * np.log(term_probs[query_terms])).astype(int)
        segment.search(query_terms, weights, top_k)
        exact_scores = impacts[:, query_terms] @ weights
        expected_ids = np.argsort(-exact_scores, kind="stable")[:10]
        assert (top_k.names[1].tolist(), top_k.scores.tolist()) == (
            expected_ids.tolist(),
            exact_scores[expected_ids].tolist(),
        )
    assert sum(map(len, score_batches)) < 7 * 5000 / 20
