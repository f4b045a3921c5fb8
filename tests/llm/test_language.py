"""Tests for language identification. The languages and random texts defined here are synthetic."""

import math
import random
import re
import zlib
from collections import Counter

import pytest

from reqsync.llm import queries
from reqsync.llm.language import Ngrams, fit_language_model, identify_language
from tests.llm.texts import collect_by_doc_id, documents, random_prose
from tests.support import assert_same_rows
from tests.tables import table


def labelled_table(spark, rows):
    return table(spark, "lang string, text string", rows)


def buckets(text: str, ngrams: Ngrams) -> Counter:
    counts = Counter()
    for letter_runs in filter(
        None, (re.findall(r"[^\W\d_]+", word) for word in text.lower().split())
    ):
        padded = f" {' '.join(letter_runs)} "
        for start in range(len(padded)):
            ngram_hash = 0
            for character in padded[start : start + ngrams.longest]:
                ngram_hash = (ngram_hash + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
                counts[ngram_hash >> 64 - ngrams.bucket_bits] += 1
    return counts


def test_identifies_language_of_held_out_sample_documents(
    spark, data_dir, sample_documents
):
    result = sorted(queries.document_languages(spark, data_dir).collect())
    is_correct = []
    for doc, row in zip(sample_documents, result, strict=True):
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, doc["text"] or ""))
        )
        assert 0 <= row.score <= 1
        if row.held_out and doc["lang"] and row.lang_pred != "und":
            is_correct.append(row.lang_pred == doc["lang"])
    assert sum(is_correct) / len(is_correct) > 0.98


def test_posteriors_match_reference_naive_bayes(spark):
    rng = random.Random(1)
    ngrams = Ngrams(longest=3, bucket_bits=10)
    letters_by_lang = {"xx": "bdkl", "yy": "klmñ", "zz": "bdmñ"}
    training_rows = [
        (lang, random_prose(rng, 30, letters_by_lang[lang]))
        for lang in ["xx", "xx", "xx", "yy", "zz"]
    ]
    texts = ["Ka", "ba-Lo, 12", "ÑU", "mi\tdo", "q"]
    model = fit_language_model(
        labelled_table(spark, training_rows), ngrams, smoothing=1
    )

    def log_joint(lang: str, text: str) -> float:
        lang_examples = [example for label, example in training_rows if label == lang]
        counts = buckets(" ".join(lang_examples), ngrams)
        text_buckets = buckets(text, ngrams).elements()
        likelihoods = (
            (counts[bucket] + 1) / (counts.total() + 1024) for bucket in text_buckets
        )
        return math.log(len(lang_examples) / len(training_rows)) + sum(
            map(math.log, likelihoods)
        )

    for row in identify_language(documents(spark, texts), model).collect():
        joint_probs = {
            lang: math.exp(log_joint(lang, row.text)) for lang in letters_by_lang
        }
        assert row.lang_pred == max(joint_probs, key=joint_probs.get)
        normalizer = (
            sum(joint_probs.values()) + 0.01 / 1024 ** buckets(row.text, ngrams).total()
        )
        assert row.lang_score == pytest.approx(
            max(joint_probs.values()) / normalizer, abs=1e-4
        )


def test_unknown_language_gets_known_label_with_near_zero_score(spark):
    rng = random.Random(1)
    model = fit_language_model(
        labelled_table(spark, [("xx", random_prose(rng, 50_000))])
    )
    texts = [
        random_prose(rng, 5),
        "Это предложение написано по-русски",
        "qwxzjchy" * 20,
    ]
    predictions_df = identify_language(documents(spark, texts), model)
    assert collect_by_doc_id(predictions_df, "lang_pred") == ["xx"] * 3
    assert collect_by_doc_id(predictions_df, "lang_score") == pytest.approx(
        [1, 0, 0], abs=1e-3
    )


def test_handles_edge_cases_ties_and_long_text_without_truncation(spark):
    invalid_rows = [(None, "aaa"), ("no", None), ("no", "1")]
    training_rows = [("yy", "aaa"), ("xx", "aaa"), ("zz", "ooo"), *invalid_rows]
    model = fit_language_model(labelled_table(spark, training_rows))
    texts = [None, "", "12 + ́", "aaa", "aaa " * 100_000 + "ooo " * 150_000]
    predictions_df = identify_language(documents(spark, texts), model)
    assert model.languages == ("xx", "yy", "zz")
    assert collect_by_doc_id(predictions_df, "lang_pred") == [
        "und",
        "und",
        "und",
        "xx",
        "zz",
    ]
    assert collect_by_doc_id(predictions_df, "lang_score") == pytest.approx(
        [0, 0, 0, 0.5, 1]
    )


def test_empty_model_predicts_undetermined(spark):
    predictions_df = identify_language(
        documents(spark, ["text"]), fit_language_model(labelled_table(spark, []))
    )
    assert_same_rows(predictions_df, [(0, "text", "und", 0.0)])


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="bucket_bits"):
        fit_language_model(labelled_table(spark, [(str(n), "a") for n in range(300)]))
