"""Tests for name matching learned from past review decisions. All names are fictional."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from reqsync.learning.decisions import (
    ALIAS_RARITY,
    build_alias_lists,
    backtest_names,
    correct_names,
    learn_names,
    match_names,
    read_name_model,
)
from reqsync.sources.tables import read_tables
from tests.support import assert_same_rows

USER_SCHEMA = "user_id long, full_name string, is_active boolean"
DECISION_SCHEMA = "typed_name string, user_id long"
USERS = [
    (1, "Robert Valemont", True),
    (2, "Robert Quillfeather", True),
    (3, "Marisa Tornquist", True),
    (4, "Edda Lindqvist", True),
    (5, "Edda Lindqvist", True),
    (6, "Robert Ashgrove", False),
    (7, "Golobirane", True),
    (8, "?", True),
]
DECISIONS = [
    *[("Bob Valemont", 1)] * 12,
    *[("HOLLOWAY, Marisa K", 3)] * 12,
    *[("Marisa Tornquist", 3)] * 12,
    ("Bob Pennywhistle", 1),
    ("Marisa Tornqist", 3),
    ("Ulric Strangeways", 2),
    ("Nora Valemont", None),
    ("Nobody Listed", 99),
    (None, 1),
    (" ", None),
]
EXPECTED = {
    "Quillfeather, Bob J": (2, "nickname", 0, True),
    "marisa holloway ": (3, "former_surname", 0, True),
    "Mari Holloway": (3, "shortened+former_surname", 0, False),
    "Robert Pennywhistle": (1, "former_surname", 0, True),
    "Bob Quilfeather": (2, "nickname", 1, False),
    "Edda Lindqvist": (4, "own_name", 0, False),
    "Golobirane": (7, "own_name", 0, True),
    "Ulric Strangeways": (None, None, None, False),
    "Nora Valemont": (None, None, None, False),
    "": (None, None, None, False),
    "ab " * 5000: (None, None, None, False),
}


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame(USERS, USER_SCHEMA).coalesce(1)


@pytest.fixture(scope="module")
def folder(spark, users, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("names"))
    learn_names(spark.createDataFrame(DECISIONS, DECISION_SCHEMA), users, path)
    return path


@pytest.fixture(scope="module")
def matches(spark, folder):
    typed_df = spark.createDataFrame(
        [(name,) for name in [*EXPECTED, None] * 2], "typed_name string"
    )
    return match_names(typed_df, read_name_model(spark, folder)).collect()


def test_aliases_are_learned_only_from_partial_name_matches(spark, folder):
    assert_same_rows(
        spark.read.parquet(f"{folder}/aliases"),
        [
            ("nickname", "robert", None, "bob", 12),
            ("former_surname", None, 3, "holloway", 12),
            ("former_surname", None, 1, "pennywhistle", 1),
        ],
    )


def test_aliases_generalize_to_unseen_spellings(matches):
    actual = [
        (m.typed_name, m.user_id, m.variation, m.edit_distance, m.is_match)
        for m in matches
    ]
    assert_same_rows(actual, [(name, *expected) for name, expected in EXPECTED.items()])


def test_probability_is_split_between_users_with_same_name(matches):
    probabilities = {match.typed_name: match.probability for match in matches}
    assert probabilities["Golobirane"] == pytest.approx(13 / 14)
    assert probabilities["Edda Lindqvist"] == pytest.approx(13 / 28)
    assert probabilities["Nora Valemont"] == 0


def test_precision_estimates_use_leave_one_out(spark, folder):
    assert_same_rows(
        read_name_model(spark, folder).precisions,
        [
            ("own_name", 0, 12, 12),
            ("own_name", 1, 1, 1),
            ("nickname", 0, 12, 12),
            ("former_surname", 0, 12, 12),
        ],
    )


def test_correct_names_skips_inactive_users_and_users_added_after_training(
    spark, folder
):
    users = spark.createDataFrame([*USERS, (9, "Bob Valemont", True)], USER_SCHEMA)
    unchanged = [
        ("Bob Valemont", "Bob Ashgrove"),
        (None, "Nora Valemont"),
        (None, "Nora Valemont"),
    ]
    df = spark.createDataFrame(
        [("Bob Quillfeather", "Marisa Holloway"), *unchanged],
        "owner string, coach string",
    )
    corrected_df = correct_names(
        df, ["owner", "coach"], users, read_name_model(spark, folder)
    )
    assert_same_rows(
        corrected_df, [("Robert Quillfeather", "Marisa Tornquist"), *unchanged]
    )


def test_rare_typos_do_not_become_aliases_for_high_volume_user(spark, users):
    typo = F.translate(F.format_string("%05d", "id"), "0123456789", "cdfghjklmn")
    given_name = F.when(F.col("id") % ALIAS_RARITY == 0, "Bob").otherwise(typo)
    decisions = spark.range(20_000).select(
        F.concat(given_name, F.lit(" Valemont")).alias("typed_name"),
        F.lit(1).cast("long").alias("user_id"),
    )
    assert_same_rows(
        build_alias_lists(decisions, users), [("nickname", "robert", None, "bob", 2000)]
    )


def test_backtest_meets_precision_and_recall_thresholds(spark, data_root, output):
    decisions, users = read_tables(
        spark, f"{data_root}/sf0.01", "name_reviews", "crm_users"
    )
    result = backtest_names(decisions, users, date(2024, 11, 18), output)
    report = result.report.first()
    assert report.held_out == decisions.filter("decided_at >= '2024-11-18'").count()
    assert report.precision > 0.95
    assert report.recall > max(0.75, report.recall_of_own_names + 0.25)
