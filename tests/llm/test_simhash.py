import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from reqsync.llm import queries
from reqsync.llm.simhash import (
    drop_near_copies,
    group_near_copies,
    simhash,
    find_spanning_edges,
)
from tests.llm.texts import LARGE_DATA_CONF, documents, make_fuzz_texts, random_prose
from tests.support import assert_same_rows, configured
from tests.tables import single_column_table, table


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall("[^ \t-\r]+", lowercased)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    bits = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * votes.count("1") > len(bits)] for votes in zip(*bits)), 2
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_edges(fingerprints: dict, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_simhash_matches_reference_on_fuzzed_and_long_texts():
    for text in [
        *make_fuzz_texts(300),
        "a b c d e",
        random_prose(random.Random(1), 70_000),
    ]:
        assert simhash((text or "").encode(), 4) == reference_simhash(text)


def test_sample_document_groups_match_brute_force(spark, data_dir, sample_documents):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"]) for doc in sample_documents
    }
    component_ids = reference_components(
        fingerprints, brute_force_edges(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_same_rows(queries.near_copy_groups(spark, data_dir), expected)


@pytest.mark.parametrize(
    "max_distance, slice_entries", [(4, 4096), (4, 3), (3, 2), (0, 2), (7, 5)]
)
def test_splitting_keys_preserves_connected_components(
    spark, max_distance, slice_entries
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(12)]
    while len(fingerprints) < 500:
        flipped_bits = rng.sample(
            range(64), rng.choice([max_distance, max_distance + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = {bits - 2**63: bits for bits in fingerprints}
    with configured(spark, LARGE_DATA_CONF):
        fingerprints_df = single_column_table(spark, "fingerprint long", signed)
        edges = find_spanning_edges(
            fingerprints_df, max_distance, slice_entries
        ).collect()
    assert reference_components(signed, edges) == reference_components(
        signed, brute_force_edges(signed, max_distance)
    )


def test_dense_component_is_not_expanded_into_all_pairs(spark):
    fingerprints = [1 << a | 1 << b for a, b in combinations(range(63), 2)]
    edges = find_spanning_edges(
        single_column_table(spark, "fingerprint long", fingerprints), 4
    ).collect()
    assert len(set(reference_components(fingerprints, edges).values())) == 1
    assert len(edges) < 6 * len(fingerprints)


def test_replication_is_bounded_for_unrelated_entries_of_skewed_key(spark, capsys):
    rng = random.Random(1)
    same_first_segment = [rng.getrandbits(41) << 22 for _ in range(3000)]
    edges_df = find_spanning_edges(
        single_column_table(spark, "fingerprint long", same_first_segment), 4, 16
    )
    edges_df.collect()
    edges_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < 35 * len(same_first_segment)


def test_groups_heavily_duplicated_text_into_one_component(spark):
    rng = random.Random(1)
    texts = [
        random_prose(rng, 20) if n % 3 else "The Same  old text again"
        for n in range(900)
    ]
    with configured(spark, LARGE_DATA_CONF):
        groups_df = group_near_copies(documents(spark, texts)).select(
            "doc_id", "component_id"
        )
        assert_same_rows(groups_df, [(n, n if n % 3 else 0) for n in range(900)])


def test_keeps_exactly_one_row_per_group(spark):
    long_text = random_prose(random.Random(1), 3000)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (1, None),
        (2, " "),
        (7, "twice"),
        (7, "twice"),
        (None, "nameless"),
        (None, "also nameless"),
    ]
    deduplicated_df = drop_near_copies(table(spark, "doc_id long, text string", rows))
    assert_same_rows(deduplicated_df, [rows[1], rows[3], *rows[6:]])


@pytest.mark.parametrize("most_keys, shuffles", [(1, 0), (0, 2)])
def test_shuffles_texts_only_when_broadcast_limit_is_exceeded(
    spark, capsys, monkeypatch, most_keys, shuffles
):
    monkeypatch.setattr("reqsync.llm.simhash.MAX_BROADCAST_KEYS", most_keys)
    rows = [(1, "one text"), (None, "one text"), (None, "another")]
    with configured(spark, LARGE_DATA_CONF):
        deduplicated_df = drop_near_copies(
            table(spark, "doc_id long, text string", rows)
        )
        deduplicated_df.explain()
        assert_same_rows(deduplicated_df, rows[::2])
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == shuffles
