import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from reqsync.operators import enrich, quality, reconcile, shape
from reqsync.operators.compare import compare_versions
from reqsync.operators.joins import (
    flag_existing_keys,
    keep_keys,
    lookup_join,
    new_records,
)
from reqsync.operators.ranking import top_n_per_group, add_row_numbers
from reqsync.settings import Site
from tests import tables
from tests.support import assert_same_rows, values
from tests.tables import single_column_table, table


def test_key_joins_do_not_duplicate_rows_or_match_nulls(spark):
    df = single_column_table(spark, "k long", [1, 2, 2, None])
    keys = single_column_table(spark, "k long", [1, 1, None])
    assert values(keep_keys(df, keys, "k"), "k") == [1]
    assert values(new_records(df, keys, "k"), "k") == [2, 2, None]
    assert values(flag_existing_keys(df, keys, "k", "found"), "found") == [
        False,
        False,
        False,
        True,
    ]


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint"):
        lookup_join(
            single_column_table(spark, "k long", [1]),
            single_column_table(spark, "k int", [1]),
            "k",
        )


def test_split_numeric_keys_strips_leading_zeros_and_separates_invalid_keys(spark):
    numeric_df, invalid_df = reconcile.split_numeric_keys(
        tables.ledger(spark, "1", "007", "2-A", None)
    )
    assert values(numeric_df, "req_number") == [1, 7]
    assert values(invalid_df, "client_req_number") == ["2-A", None]


def test_renames_columns_by_position_and_rejects_count_mismatch(spark):
    export = table(spark, "`Job No` string, export_date date, `Title.1` string", [])
    assert shape.rename_columns_by_position(export, ["key", "title"]).columns == [
        "key",
        "export_date",
        "title",
    ]
    with pytest.raises(ValueError, match="2 columns"):
        shape.rename_columns_by_position(export, ["key"])


def test_filter_not_in_keeps_nulls(spark):
    filtered_df = shape.filter_not_in(
        single_column_table(spark, "k long", [1, 2, None]), "k", [1]
    )
    assert values(filtered_df, "k") == [2, None]


def test_lookback_window_includes_start_date_and_future_dates(spark):
    today = datetime(2024, 11, 4, 23)
    timestamps = [
        today - timedelta(101),
        today - timedelta(100),
        today + timedelta(1),
        None,
    ]
    df = single_column_table(spark, "created timestamp_ntz", timestamps)
    filtered_df = shape.filter_recent(df, "created", F.lit(today.date()), 100)
    assert values(filtered_df, "created") == timestamps[1:3]


def test_overrides_evaluate_original_values_and_apply_last_matching_rule(spark):
    rules = [
        (F.col("a") > 0, {"a": 10, "b": "first"}),
        (F.col("a") == 2, {"b": "second"}),
    ]
    df = table(
        spark, "a int, b string", [(0, "own"), (1, "own"), (2, "own"), (None, "own")]
    )
    expected = [(0, "own"), (10, "first"), (10, "second"), (None, "own")]
    assert_same_rows(shape.apply_overrides(df, rules), expected)


def test_build_payload_serializes_nulls_and_conditionally_omits_fields(spark):
    df = table(spark, "a string, b string", [('say "hi"', None), ("pool", "x")])
    payloads = df.select(
        shape.build_payload(["a", "b"], {"b": F.col("a") == "pool"})
    ).collect()
    assert [json.loads(text) for (text,) in payloads] == [
        {"a": 'say "hi"', "b": None},
        {"a": "pool"},
    ]


def test_check_key_presence_requires_a_key_column(spark):
    with pytest.raises(ValueError, match="key columns"):
        reconcile.check_key_presence(
            tables.ledger(spark), {"users": tables.users(spark)}, ["client_req_number"]
        )


def test_annual_band_join_fans_out_on_exact_match_and_falls_back_to_numeric(spark):
    bands = tables.annual_bands(
        spark,
        ("03", "2.50", "3.50"),
        ("003", "9", "9"),
        ("7", "1", None),
        ("7", "2", "4"),
        ("11ENorth", "5", "6"),
        (None, "8", "8"),
    )
    grades = [
        ("3", None),
        ("7", None),
        ("11", "North Campus"),
        (None, "North Campus"),
        ("9", "X"),
    ]
    site = Site("North Campus", "North", grade_aliases={"11": "11E"})
    df = enrich.apply_site_overrides(
        table(spark, "pay_grade string, business_unit string", grades), [site]
    )
    assert_same_rows(
        enrich.add_pay_by_grade(df, bands).select(
            "pay_grade", "matched_by", "salary_low", "salary_high"
        ),
        [
            ("3", "numeric", 2, 4),
            ("7", "exact", 1, None),
            ("7", "exact", 2, 4),
            ("11ENorth", "exact", 5, 6),
            (None, "none", None, None),
            ("9", "none", None, None),
        ],
    )


def test_hourly_band_join_falls_back_to_first_band_for_grade(spark):
    bands = tables.hourly_bands(
        spark,
        ("G1", "K1", "$20", "EXEMPT"),
        ("G1", "K2", "$30", "EXEMPT"),
        ("G2", "K1", None, None),
        ("G2", "K2", "$40", "EXEMPT"),
    )
    join_keys = [("G1", "K9"), ("G1", "K1"), ("G1", "K2"), ("G2", "K9")]
    df = table(spark, "compensation_grade string, job_class_id string", join_keys)
    assert_same_rows(
        enrich.add_pay_by_grade_and_class(df, bands, ["K2"]).select(
            "rate_source", "salary_high", "flsa"
        ),
        [
            ("grade", 41600, "NON-EXEMPT"),
            ("band", 41600, "EXEMPT"),
            ("band", 62400, "NON-EXEMPT"),
            ("none", None, "NON-EXEMPT"),
        ],
    )


def test_superseded_rows_are_dropped_only_if_key_has_a_preferred_row(spark):
    df = table(
        spark,
        "k int, loses boolean",
        [(1, True), (1, False), (2, True), (3, True), (3, True)],
    )
    filtered_df = quality.drop_superseded(df, ["k"], F.col("loses"))
    assert_same_rows(filtered_df, [(1, False), (2, True), (3, True), (3, True)])


def test_check_range_bounds_are_inclusive(spark):
    df = single_column_table(
        spark, "pay double", [59_999, 60_000, 300_000, 300_001, None]
    )
    result = quality.check_range(df, "pay", (60_000, 300_000), [])
    assert_same_rows(result, [(5, 1, 1, 1, 59_999, 300_001, True)])


def test_check_row_limit_blocks_only_batches_over_limit(spark):
    df = single_column_table(spark, "batch int", [1] * 500 + [2] * 501)
    assert_same_rows(
        quality.check_row_limit(df, 500, ["batch"]), [(1, 500, False), (2, 501, True)]
    )


def test_check_unique_does_not_flag_exact_duplicates(spark):
    rows = [(1, "k", "x"), (1, "k", "x"), (2, None, "x"), (2, None, "y")]
    result = quality.check_unique(
        table(spark, "b int, k string, v string", rows), "k", ["v"], ["b"]
    )
    assert_same_rows(result, [(1, 2, 1, 1, False), (2, 2, 2, 1, True)])


def test_compare_versions_uses_null_safe_set_comparison(spark):
    rows = [
        ("same", False, "x"),
        ("same", True, "x"),
        ("same", True, "x"),
        ("more", False, "x"),
        ("more", True, "x"),
        ("more", True, None),
        ("gone", False, "x"),
    ]
    df = table(spark, "k string, new boolean, v string", rows)
    assert_same_rows(
        compare_versions(df, F.col("new"), ["k"], ["v"]),
        [("more", "v", True, True, None, None), ("gone", "v", True, False, "x", None)],
    )


def test_top_n_per_group_keeps_first_rows_in_sort_order(spark):
    df = table(spark, "k int, v int", [(1, 3), (1, 1), (1, 2), (2, 9)])
    assert_same_rows(
        top_n_per_group(df, "k", ["v"], 2), [(1, 1, 1), (1, 2, 2), (2, 9, 1)]
    )


def test_rows_are_numbered_across_partitions(spark, without_coalescing):
    df = spark.range(0, 3000, 1, 7).withColumn("g", F.when(F.col("id") % 3 > 0, "hot"))
    ranked_rows = add_row_numbers(df, "g", "rank", [F.desc("id")]).collect()
    for group in ("hot", None):
        ranks = [
            row.rank for row in sorted(ranked_rows, reverse=True) if row.g == group
        ]
        assert ranks == list(range(1, len(ranks) + 1))
    unordered_df = add_row_numbers(df.select("g"), "g", "rank").filter("g = 'hot'")
    assert values(unordered_df, "rank") == list(range(1, 2001))
