"""Reports on batches during review and after loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.functions.classify import all_matching_labels, first_matching_label
from reqsync.functions.dates import parse_date
from reqsync.functions.numbers import EXACT_DIGITS, to_whole
from reqsync.operators.compare import compare_versions
from reqsync.operators.joins import lookup_join
from reqsync.operators.ranking import get_latest_revisions
from reqsync.operators.reconcile import LEDGER_KEY, flag_in_ledger
from reqsync.operators.shape import map_columns

TRACKED_COLUMNS = ("flsa", "job_name", "record_owner", "salary_high")
DATE_COLUMN = "budgeted_start_date"
INTEGER_COLUMNS = ("position_number", "salary_low", "salary_high")


def diff_revisions(reviewed: DataFrame) -> DataFrame:
    """Return the keys added, removed or changed between each batch's first and last revision."""
    revision_bounds = (
        reviewed.groupBy("batch_id")
        .agg(F.min("revision").alias("first"), F.max("revision").alias("last"))
        .filter(F.col("first") < F.col("last"))
    )
    first_and_last = lookup_join(
        reviewed.filter(F.isnotnull(LEDGER_KEY)), revision_bounds, "batch_id", "inner"
    ).filter(F.col("revision").isin(F.col("first"), F.col("last")))
    key_cols = ["batch_id", LEDGER_KEY]
    differences = compare_versions(
        first_and_last, F.col("revision") == F.col("last"), key_cols, TRACKED_COLUMNS
    )
    changed_fields = all_matching_labels(
        {name: F.bool_or(F.col("field_name") == name) for name in TRACKED_COLUMNS}
    )
    edit_kind = first_matching_label(
        {"added": ~F.col("in_old"), "removed": ~F.col("in_new")}, "changed"
    )
    return (
        differences.withColumn("edit_kind", edit_kind)
        .groupBy(*key_cols, "edit_kind")
        .agg(
            F.when(F.col("edit_kind") == "changed", changed_fields).alias(
                "changed_fields"
            )
        )
    )


def find_coercions(reviewed: DataFrame) -> DataFrame:
    """Find feed B values that a load would default, truncate, reformat or fail to parse."""

    def build_coercion_struct(name: str, value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("field_name"),
            F.col(name).alias("raw_value"),
            value.cast("string").alias("new_value"),
        )

    coercions = [
        build_coercion_struct(name, to_whole(name, EXACT_DIGITS))
        for name in INTEGER_COLUMNS
    ]
    coercions.append(build_coercion_struct(DATE_COLUMN, parse_date(DATE_COLUMN)))
    raw_value = F.col("raw_value")
    new_value = F.col("new_value")
    change_kinds = {
        "defaulted": raw_value.isNull(),
        "invalid": new_value.isNull(),
        "truncated": (F.col("field_name") != DATE_COLUMN)
        & raw_value.rlike(r"\.[0,]*+[1-9]"),
    }
    return (
        reviewed.filter(F.col("feed") == "b")
        .select("batch_id", "revision", LEDGER_KEY, F.inline(F.array(*coercions)))
        .filter(~new_value.eqNullSafe(raw_value))
        .withColumn("change_kind", first_matching_label(change_kinds, "reformatted"))
    )


def load_outcomes(reviewed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each batch by whether all, some or none of its rows are in the ledger."""
    latest_rows = get_latest_revisions(reviewed).select(
        "batch_id", "revision", "feed", LEDGER_KEY
    )
    counts = (
        flag_in_ledger(latest_rows, ledger)
        .groupBy("batch_id", "revision")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("req_key").isNull()).alias("keyless_rows"),
            F.count_if("in_ledger").alias("loaded_rows"),
        )
    )
    loaded_count = F.col("loaded_rows")
    outcomes = {
        "loaded": loaded_count == F.col("row_count"),
        "not_loaded": loaded_count == 0,
    }
    return map_columns(
        counts, *counts.columns, outcome=first_matching_label(outcomes, "rows_failed")
    )
