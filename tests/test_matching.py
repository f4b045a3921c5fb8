"""Tests for name and key matching, using examples and brute-force checks on high-collision data."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from reqsync.functions.text import token_at, trailing_word
from reqsync.operators import resolve
from reqsync.operators.contacts import match_contacts
from reqsync.operators.reconcile import reconcile_by_substring
from reqsync.operators.spelling import fuzzy_match_names
from reqsync.plans.people import get_or_create_contacts
from reqsync.sinks.contact_book import ContactStore
from tests import tables
from tests.support import assert_same_rows, to_multiset, values
from tests.tables import single_column_table, table


def random_texts(
    seed: int, count: int, max_length: int, alphabet: str = "ab%é🌙"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def test_filter_roster_requires_unique_surname_or_full_name_match(spark):
    names = [
        "Vale, Zed",
        "REED, bo Q",
        "Reed, Cy",
        "Fox, Al",
        "Reed, Zed",
        "Moss, Di",
        "Al Fox",
        None,
    ]
    filtered_df = resolve.filter_roster(
        single_column_table(spark, "name string", names),
        tables.users(spark),
        "name",
        ["Fox"],
    )
    assert values(filtered_df, "name") == sorted(names[:4])


def test_resolve_owner_requires_unique_match(spark):
    expected = [
        ("Vale, Zed", "resolved", "Ada Vale", "Bo Reed"),
        ("Reed, Bo", "resolved", "Bo Reed", None),
        ("Reed, Cy", "ambiguous", "Reed, Cy", None),
        ("Reed, Cy", "ambiguous", "Reed, Cy", None),
        ("Moss, Di", "unmatched", "Moss, Di", None),
        (None, "unmatched", None, None),
    ]
    df = single_column_table(spark, "name string", [name for name, *_ in expected])
    assert_same_rows(resolve.resolve_owner(df, tables.users(spark), "name"), expected)


def test_resolve_user_falls_back_from_full_name_to_suffix(spark):
    expected_ids = {
        "cy reed": 3,
        "Zed Reed": 2,
        "Zed Ale": 1,
        "Di Moss": 5,
        "Zed %": None,
        "Zed ": None,
        None: None,
    }
    df = single_column_table(spark, "name string", expected_ids)
    resolved_df = resolve.resolve_user(
        df, tables.users(spark), trailing_word, user_id="name"
    )
    assert_same_rows(resolved_df, expected_ids.items())


def test_suffix_lookup_matches_brute_force(spark):
    user_names = random_texts(1, 150, 7)
    names = sorted(set(random_texts(2, 150, 5)))
    expected = []
    for name in names:
        exact_ids = [i for i, user in enumerate(user_names) if user == name]
        ids = exact_ids or [
            i for i, user in enumerate(user_names) if name and user.endswith(name)
        ]
        match_type = "exact" if exact_ids else "suffix" if ids else "none"
        expected.append((name, match_type, min(ids, default=None), len(ids)))
    users = table(spark, "user_id long, full_name string", enumerate(user_names))
    matched_df = resolve.match_users(
        single_column_table(spark, "name string", names), users, "name", F.col("name")
    )
    assert_same_rows(matched_df, expected)


def test_employee_lookup_matches_brute_force(spark):
    payroll_rows = list(
        zip(range(120), random_texts(3, 120, 5), random_texts(4, 120, 7))
    )
    payroll_rows += [
        payroll_rows[0],
        (None, "ab", "bébéb"),
        (7, None, "aa"),
        (8, "a", None),
    ]
    name_pairs = sorted(set(zip(random_texts(5, 200, 2), random_texts(6, 200, 5))))
    expected = []
    for given_name, surname in name_pairs:
        by_surname = [
            row for row in payroll_rows if surname and surname in (row[2] or "")
        ]
        by_full_name = [
            row for row in by_surname if row[1] is not None and given_name in row[1]
        ]
        ids = [row[0] for row in (by_surname if len(by_surname) == 1 else by_full_name)]
        min_id = min(
            (employee_id for employee_id in ids if employee_id is not None),
            default=None,
        )
        expected.append(
            (f"{given_name} {surname}", len(by_surname), len(by_full_name), min_id)
        )
    names = single_column_table(spark, "name string", [name for name, *_ in expected])
    employees = table(
        spark, "employee_id long, first_name string, last_name string", payroll_rows
    )
    matched_df = resolve.match_employees(
        names, employees, token_at("name", 1), token_at("name", 2)
    )
    assert_same_rows(matched_df, expected)


def test_reconcile_by_substring_matches_brute_force(spark):
    feed_keys = [*random_texts(7, 200, 8), "ab" * 2000, None]
    ledger_keys = random_texts(8, 40, 3)
    distinct_keys = {key for key in feed_keys if key is not None}
    expected = []
    for key in distinct_keys:
        ledger_hits = ledger_keys.count(key)
        feed_hits = sum(key in other for other in distinct_keys)
        status = "known" if ledger_hits else "shadowed" if feed_hits > 1 else "new"
        expected.append((key, ledger_hits, feed_hits, status))
    feed_df = single_column_table(spark, "k string", feed_keys)
    ledger_df = single_column_table(spark, "k string", ledger_keys)
    assert_same_rows(reconcile_by_substring(feed_df, ledger_df, "k"), expected)


@pytest.mark.parametrize("longest", [5, 12, 40])
def test_fuzzy_match_finds_all_names_within_two_edits(spark, longest):
    rng = random.Random(longest)
    known_names = sorted(set(random_texts(longest, 40, longest, "abé")))
    typed_names = set()
    for name in known_names * 8:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "🌙"])
                + name[pos + rng.randint(0, 1) :]
            )
        typed_names.add(name)
    distances = ((t, k, edit_distance(t, k)) for t in typed_names for k in known_names)
    matched_df = fuzzy_match_names(
        single_column_table(spark, "t string", typed_names),
        "t",
        single_column_table(spark, "k string", known_names),
        "k",
    )
    assert_same_rows(matched_df, [pair for pair in distances if pair[2] <= 2])


@pytest.mark.parametrize("typed_nulls, known_nulls", [(1, 5000), (1, 1), (5000, 1)])
def test_fuzzy_match_is_independent_of_relative_input_size(
    spark, typed_nulls, known_nulls
):
    def generate_typos(name: str) -> set[str]:
        edits = product(range(len(name) + 1), ("", "🌙"), (0, 1))
        return {
            name[:pos] + inserted + name[pos + deleted :]
            for pos, inserted, deleted in edits
        }

    originals = ["", "a", "bo ré", "abcdefghijklmnopq"]
    variants = sorted(
        {
            variant
            for name in originals
            for typo in generate_typos(name)
            for variant in generate_typos(typo)
        }
    )
    distances = ((v, o, edit_distance(v, o)) for v in variants for o in originals)
    expected = [pair for pair in distances if pair[2] <= 2]
    typed_df = single_column_table(
        spark, "t string", [*variants, "a", *[None] * typed_nulls]
    )
    nulls = [None] * (len(variants) + known_nulls)
    known_df = single_column_table(spark, "k string", [*originals, "a", *nulls])
    assert_same_rows(fuzzy_match_names(typed_df, "t", known_df, "k"), expected)
    assert fuzzy_match_names(typed_df.limit(0), "t", known_df, "k").isEmpty()


def test_get_or_create_contacts_deduplicates_names_and_is_idempotent(spark, output):
    managers = [
        "HAL MOOR",
        "Eve Lund",
        "eve lund",
        "Jo Ann Pike",
        "Eve",
        "Eve  Lund",
        None,
    ]
    df = tables.reviewed(spark, *({"hiring_manager": name} for name in managers))
    store = ContactStore(tables.contacts(spark, "Hal Moor", "Hal Moor"), output)
    first_run = get_or_create_contacts(df, store)
    assert_same_rows(
        first_run.drop("contact_id"),
        [
            ("hal moor", 1, "found", 1, None, None),
            ("eve lund", 2, "created", None, "eve", "lund"),
            ("jo ann pike", 1, "created", None, "jo", "ann"),
            ("eve", 1, "failed", None, None, None),
            ("eve  lund", 1, "failed", None, None, None),
        ],
    )
    rerun = get_or_create_contacts(df, store)
    assert to_multiset(rerun, "name_key", "contact_id") == to_multiset(
        first_run, "name_key", "contact_id"
    )
    assert values(rerun, "outcome") == ["failed"] * 2 + ["found"] * 3
    assert values(store.created(), "full_name") == ["Eve Lund", "Jo Ann Pike"]


def test_new_contact_ids_are_unique_and_independent_of_partitioning(
    spark, without_coalescing
):
    names = spark.range(20_000).select(F.format_string("Made Up%d", "id").alias("name"))
    existing_df = tables.contacts(spark, "Hal Moor").withColumn(
        "contact_id", F.lit(10**15)
    )
    created = to_multiset(
        match_contacts(names, existing_df, "name"), "contact_id", "full_name"
    )
    ids = {contact_id for contact_id, _ in created}
    assert len(ids) == 20_000 and min(ids) > 10**15
    rerun = match_contacts(names.repartition(3), existing_df, "name")
    assert to_multiset(rerun, "contact_id", "full_name") == created
