import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reqsync.llm import queries
from reqsync.llm.boilerplate import drop_boilerplate, extract_host
from tests.llm.texts import LARGE_DATA_CONF, collect_by_doc_id
from tests.support import assert_same_rows, configured, connect_duckdb
from tests.tables import table


def pages(spark, *sites_and_texts):
    rows = [(doc_id, *page) for doc_id, page in enumerate(sites_and_texts)]
    return table(spark, "doc_id long, source string, text string", rows)


def test_sample_documents_match_reference_sql(spark, data_dir):
    result = queries.text_without_boilerplate(spark, data_dir).collect()
    assert any(row.n_dropped_lines for row in result)
    with connect_duckdb(data_dir) as connection:
        statement = queries.expected_sql()["text_without_boilerplate"]
        assert_same_rows(result, connection.sql(statement).fetchall())


def test_drops_only_lines_above_max_share_per_host(spark):
    texts = ["Menu\nown\n\nHalf", " Menu\r\n\nHalf\nHalf\nHalf", "Menu", None]
    docs = pages(spark, *(("a", text) for text in texts), ("b", "Menu"), ("b", ""))
    cleaned_df = drop_boilerplate(docs, max_share=0.5, min_pages=2)
    assert collect_by_doc_id(cleaned_df, "text") == [
        "own\n\nHalf",
        "\nHalf\nHalf\nHalf",
        "",
        None,
        "Menu",
        "",
    ]
    assert collect_by_doc_id(cleaned_df, "n_dropped_lines") == [1, 1, 1, 0, 0, 0]


def test_skewed_and_null_hosts_match_reference(spark):
    rng = random.Random(1)
    sites = ["hot"] * 5 + ["b", "c", None]
    generated_pages = [
        (rng.choice(sites), [str(int(rng.expovariate(0.05))) for _ in range(8)])
        for _ in range(1500)
    ]
    pages_per_site = Counter(site for site, _ in generated_pages)
    doc_freqs = Counter(
        (site, line) for site, lines in generated_pages for line in set(lines)
    )
    boilerplate = {
        key
        for key, count in doc_freqs.items()
        if count >= 3 and count / pages_per_site[key[0]] > 0.1
    }
    with configured(spark, LARGE_DATA_CONF):
        docs = pages(
            spark, *((site, "\n".join(lines)) for site, lines in generated_pages)
        )
        cleaned_texts = collect_by_doc_id(drop_boilerplate(docs, max_share=0.1), "text")
    expected_lines = (
        [line for line in lines if (site, line) not in boilerplate]
        for site, lines in generated_pages
    )
    assert cleaned_texts == list(map("\n".join, expected_lines))


def test_handles_long_boilerplate_only_pages(spark):
    long_text = "\n".join(map(str, range(50_000)))
    cleaned_df = drop_boilerplate(
        pages(spark, *[("a", long_text)] * 2, ("a", f"{long_text}\nlast"))
    )
    assert collect_by_doc_id(cleaned_df, "text") == ["", "", "last"]


def test_copies_count_once_deduplicates_line_and_host_counts(spark):
    texts = [
        *["Menu\nStory"] * 20,
        " Menu\n\nStory\r",
        "Menu\nOne",
        "Menu\nTwo",
        None,
        None,
    ]
    docs = pages(spark, *(("a", text) for text in texts))
    cleaned_df = drop_boilerplate(docs, max_share=0.5, copies_count_once=True)
    assert collect_by_doc_id(cleaned_df, "text") == [
        *["Story"] * 20,
        "\nStory\r",
        "One",
        "Two",
        None,
        None,
    ]


@pytest.mark.parametrize("others", [0, 10])
def test_line_frequency_ignores_pages_below_min_own_share(spark, others):
    near_duplicates = [f"A story in\ntwo lines\n{n}" for n in range(30)]
    unique_texts = [f"Another story, number {n}" for n in range(others)]
    texts = [f"Menu\n{text}" for text in [*near_duplicates, *unique_texts, "Hi"]]
    docs = pages(spark, *(("a", text) for text in [*texts, None, ""]))
    with configured(spark, LARGE_DATA_CONF):
        cleaned_texts = collect_by_doc_id(
            drop_boilerplate(docs, min_own_share=0.5), "text"
        )
    assert cleaned_texts == [
        *([*near_duplicates, *unique_texts, "Hi"] if others else texts),
        None,
        "",
    ]


@pytest.mark.parametrize("copies_count_once", [False, True])
def test_host_with_only_duplicates_is_spread_across_partitions(
    spark, copies_count_once
):
    docs = pages(spark, *[("mirror", "Same")] * 800)
    with configured(spark, LARGE_DATA_CONF):
        cleaned_df = drop_boilerplate(docs, copies_count_once=copies_count_once)
        partition_rows = cleaned_df.select(F.spark_partition_id(), "text").collect()
    assert max(Counter(partition_rows).values()) < 300


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "https://WWW.Example.org/a?b": "example.org",
        "http://user@m.example.org:8080#top": "m.example.org",
        "http://[::1]:80/": "[::1]",
        "Archive 7": "archive 7",
        None: None,
    }
    sites_df = table(spark, "site string", zip(expected_hosts))
    assert_same_rows(
        sites_df.select("site", extract_host(F.col("site"))), expected_hosts.items()
    )


def test_rejects_zero_max_share(spark):
    with pytest.raises(ValueError, match="max_share"):
        drop_boilerplate(pages(spark), max_share=0)
