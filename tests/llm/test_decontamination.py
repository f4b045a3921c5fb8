"""Tests for benchmark contamination detection. The items and their edited copies are synthetic."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reqsync.llm import decontamination, queries
from reqsync.llm.decontamination import find_leaks, least_distance
from reqsync.workspace import get_shared_folder
from tests.llm.texts import collect_by_doc_id, documents, random_prose
from tests.tables import table

BENCHMARK_ITEM = "Which river runs through the town of Varwick?"


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def reference_normalize(text: str | None) -> str:
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def reference_substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance to any substring of text, computing the full matrix row by row."""
    text_chars = np.array(list(text), str)
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != char))
        )
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def test_bit_parallel_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(300):
        pattern, text = (
            "".join(rng.choices("abc", k=rng.randint(n, 150))) for n in (1, 0)
        )
        assert least_distance(pattern, [text]) == reference_substring_distance(
            pattern, text
        )


@pytest.mark.parametrize("block_characters", [10_000, 150])
def test_finds_exactly_the_items_within_edit_distance_threshold(
    spark, block_characters
):
    rng = random.Random(1)
    items = [random_prose(rng, n_words) for n_words in (6, 8, 12, 16, 24)]
    texts = [
        random_prose(rng, rng.choice([0, 10]))
        + "".join(
            edited(rng, item, rng.randint(0, 12)) for item in rng.sample(items, 2)
        )
        for _ in range(150)
    ]
    distances = [
        [
            reference_substring_distance(item, reference_normalize(text))
            for item in items
        ]
        for text in texts
    ]
    expected = [
        [(n, d, len(items[n])) for n, d in enumerate(row) if d <= len(items[n]) / 10]
        for row in distances
    ]
    result_df = find_leaks(
        documents(spark, texts),
        benchmark(spark, enumerate(items)),
        0.1,
        20,
        block_characters,
    )
    assert collect_by_doc_id(result_df, "leaks") == expected
    assert {len(leaks) for leaks in expected} == {0, 1, 2}


def test_ignores_case_punctuation_and_empty_items(spark):
    reformatted_item = "1. WHICH river --\nruns through the town of «Varwick»"
    texts = [
        reformatted_item,
        random_prose(random.Random(1), 200_000) + BENCHMARK_ITEM,
        "Which river?",
        "",
        None,
    ]
    items_df = benchmark(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (2, None),
            (3, ""),
            (4, "?"),
        ],
    )
    result_df = find_leaks(documents(spark, texts), items_df)
    assert (
        collect_by_doc_id(result_df, "leaks")
        == [[(None, 0, 44), (1, 0, 44)]] * 2 + [[]] * 3
    )


def test_short_items_match_on_word_boundaries(spark):
    items_df = benchmark(
        spark, [(1, "Varwick Weir"), (2, "42"), (3, "the Old Salt Road")]
    )
    texts = [
        "varwick weir",
        "At Varwick weirs, 420.",
        "42: Varwick-Weir!",
        "On the Olde Salt Road",
    ]
    result_df = find_leaks(documents(spark, texts), items_df)
    assert collect_by_doc_id(result_df, "leaks") == [
        [(1, 0, 12)],
        [],
        [(1, 0, 12), (2, 0, 2)],
        [(3, 1, 17)],
    ]


def test_common_phrase_does_not_trigger_candidate_verification(monkeypatch):
    rng, verified_patterns = random.Random(1), []
    phrase = "read the following question with care and choose the one best answer"
    items = [f"{phrase} {random_prose(rng, rng.randint(15, 40))}" for _ in range(5000)]

    def spy_least_distance(pattern: str, segments) -> int:
        verified_patterns.append(pattern)
        return least_distance(pattern, segments)

    monkeypatch.setattr(decontamination, "least_distance", spy_least_distance)
    matcher = decontamination._Matcher(list(enumerate(items)), 0.06, 20)
    texts = [
        f"{random_prose(rng, 150)} {t} {random_prose(rng, 150)}"
        for t in (phrase, edited(rng, items[7], 6))
    ]
    expected_leak = (
        7,
        reference_substring_distance(items[7], reference_normalize(texts[1])),
        len(items[7]),
    )
    assert matcher(pa.array(texts)) == [[[], [expected_leak]]]
    assert len(verified_patterns) < 5


def test_additional_blocks_persist_matches_without_text(spark):
    items = [random_prose(random.Random(n), 20) for n in range(3)]
    shared_dir = Path(get_shared_folder(spark))
    docs = documents(spark, [*items, "clean"] * 5)
    existing_files = set(shared_dir.rglob("part-*"))
    result_df = find_leaks(docs, benchmark(spark, enumerate(items)), block_characters=1)
    assert collect_by_doc_id(result_df, "contaminated") == [True, True, True, False] * 5
    file_metadata = [
        pq.read_metadata(path)
        for path in set(shared_dir.rglob("part-*")) - existing_files
    ]
    assert sum(metadata.num_rows for metadata in file_metadata) == 4
    assert not any("text" in metadata.schema.names for metadata in file_metadata)


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_reports_no_contamination_without_valid_items(spark, items):
    result_df = find_leaks(documents(spark, [BENCHMARK_ITEM]), benchmark(spark, items))
    assert collect_by_doc_id(result_df, "contaminated") == [False]


def test_finds_leaks_in_sample_documents(spark, data_dir, sample_documents):
    items = pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    items = {item["item_id"]: reference_normalize(item["text"]) for item in items}
    leaks_per_doc = collect_by_doc_id(queries.benchmark_leaks(spark, data_dir), "leaks")
    assert 0 < sum(map(bool, leaks_per_doc)) < len(leaks_per_doc) / 10
    for doc, leaks in zip(sample_documents, leaks_per_doc, strict=True):
        text = reference_normalize(doc["text"])
        assert {
            (item_id, 0, len(item)) for item_id, item in items.items() if item in text
        } <= set(leaks)
        for item_id, distance, length in leaks:
            assert (
                reference_substring_distance(items[item_id], text)
                == distance
                <= 0.06 * length
            )
