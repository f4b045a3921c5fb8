import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reqsync.llm.fingerprints import (
    combine,
    delete_text,
    fingerprint,
    fingerprint_documents,
    insert_text,
    fingerprint_similarity,
    to_hex,
)
from tests.llm.texts import collect_by_doc_id, documents, make_fuzz_texts, random_prose
from tests.tables import table


def plain_fingerprint(text: str | None) -> str:
    lanes = [0] * 64
    for paragraph in filter(
        None, (line.strip(" \t\r") for line in (text or "").split("\n"))
    ):
        seeds = (xxh64_intdigest(n.to_bytes(4, "little"), 42) for n in range(1, 17))
        digest = b"".join(
            xxh64_intdigest(paragraph.encode(), seed).to_bytes(8) for seed in seeds
        )
        for lane in range(64):
            lanes[lane] += int.from_bytes(digest[2 * lane : 2 * lane + 2], signed=True)
    return "".join(f"{lane % 2**32:08x}" for lane in lanes)


def evaluate_on_pairs(spark, pairs, expression) -> list:
    pairs_df = table(
        spark, "doc_id long, a string, b string", [(n, *p) for n, p in enumerate(pairs)]
    )
    return collect_by_doc_id(pairs_df.withColumn("result", expression), "result")


def test_fingerprints_match_reference(spark):
    long_text = "\n".join(f"paragraph {n % 3000}" for n in range(5000))
    texts = [*make_fuzz_texts(100), long_text]
    fingerprints_df = fingerprint_documents(documents(spark, texts))
    hex_df = fingerprints_df.withColumn("hex", to_hex(F.col("fingerprint")))
    assert collect_by_doc_id(hex_df, "hex") == list(map(plain_fingerprint, texts))


def test_ignores_paragraph_order_and_spacing_but_not_duplicates(spark):
    pairs = [
        ("a\nb", "b\r\n\n a\n"),
        (None, " \n"),
        ("a\nb", "a\nb\nb"),
        ("a\nb", "a b"),
        ("a", ""),
    ]
    is_equal = fingerprint(F.col("a")) == fingerprint(F.col("b"))
    assert evaluate_on_pairs(spark, pairs, is_equal) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_incremental_insert_and_delete_match_full_recompute(spark):
    a, b = F.col("a"), F.col("b")
    combined = fingerprint(F.concat_ws("\n", b, a))
    is_consistent = (insert_text(fingerprint(a), b) == combined) & (
        delete_text(combined, b) == fingerprint(a)
    )
    assert all(
        evaluate_on_pairs(
            spark, [("a\nb", "c\na"), ("", "x"), ("x", None)], is_consistent
        )
    )


def test_lanes_wrap_on_overflow(spark):
    wrapped = combine(F.lit([2**31 - 1, -(2**31)]), F.lit([1, -1]))
    assert spark.range(1).select(wrapped).first()[0] == [-(2**31), 2**31 - 1]


def test_similarity_approximates_paragraph_overlap(spark):
    rng = random.Random(1)
    lines = [random_prose(rng, 8) for _ in range(400)]
    pairs = [
        ("\n".join(lines[:200]), "\n".join(lines[n : n + 200]))
        for n in (0, 20, 100, 200)
    ]
    similarity = fingerprint_similarity(
        fingerprint(F.col("a")), fingerprint(F.col("b"))
    )
    identical, *shifted, both_empty, one_empty = evaluate_on_pairs(
        spark, [*pairs, ("", None), ("", "a")], similarity
    )
    assert (identical, both_empty, one_empty) == (1, 1, 0)
    assert shifted == pytest.approx([0.9, 0.5, 0], abs=0.25)
